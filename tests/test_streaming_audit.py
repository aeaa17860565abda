"""The streaming audit finds what the audit of the whole sheet finds, each conflict once."""

from __future__ import annotations

from quarterbook.plans.audit import attribute_audit, sheet_attributes
from quarterbook.sources.tables import read_table
from quarterbook.streaming import audit


def run(spark, scratch, schema):
    audit.audit_stream(audit.sheet_stream(spark, f"{scratch}/landing", schema, files_per_batch=2), f"{scratch}/out", f"{scratch}/checkpoint")
    return [(r.field, r.entity_id, r.samples) for r in spark.read.schema(audit.CONFLICT).parquet(f"{scratch}/out").collect()]


def test_conflicts_equal_the_audit_of_the_whole_sheet(spark, sf001, odd, scratch):
    for name, folder in (("a", sf001), ("b", odd)):
        sheet = read_table(spark, folder, "operator_movements")
        for k, part in enumerate(sheet.randomSplit([1.0, 1.0, 1.0], seed=1)):
            part.repartition(2).write.parquet(f"{scratch}/{name}/landing/{k}")
            got = run(spark, f"{scratch}/{name}", sheet.schema)
        want = {(r.field, r.entity_id): r for r in attribute_audit(sheet_attributes(sheet)).collect()}
        assert sorted((f, e) for f, e, _ in got) == sorted(want) and want
        values = {(f, r.entity_id, r[f]) for r in sheet_attributes(sheet).distinct().collect() for f in ("trade_name", "modality")}
        for field, entity, samples in got:
            assert len(samples) == 2 and samples == sorted(set(samples))
            assert all((field, entity, value) in values for value in samples)


def test_conflict_is_reported_by_the_batch_that_causes_it(spark, scratch):
    sheet = "registro_operadora string, nome_fantasia string, modalidade string"
    waves = [[("1", "A", None), ("2", "B", "m"), (None, "X", "m")], [("1.0", " A ", ""), ("2", "B", None)],
             [("1", "C", None)], [("1", "D", None), ("1", "A", "m"), (" 2", "B", "M")]]
    seen = []
    for k, rows in enumerate(waves):
        frame = spark.createDataFrame(rows, sheet)
        frame.coalesce(1).write.parquet(f"{scratch}/landing/{k}")
        seen.append(sorted(run(spark, scratch, frame.schema)))
    assert seen == [[], [], [("trade_name", 1, ["A", "C"])], [("modality", 2, ["M", "m"]), ("trade_name", 1, ["A", "C"])]]
