"""Jobs that write: snapshots, per-quarter outputs, the audit gate, the
operating result, the registry export, the quarantine and the cleaned ledger.

Operator names and amounts in these tests are made up.
"""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from quarterbook import jobs
from quarterbook.plans import audit, enrichment, operating, quality, snapshot_runs, statements
from quarterbook.sources import ledger, snapshots
from quarterbook.sources.tables import read_table

SHEET = ("registro_operadora string, nome_fantasia string, modalidade string, trimestre string, "
         "cd_conta_contabil string, diferenca double")


def test_family_snapshots_consolidate_to_the_one_pass_statement(spark, sf001, scratch):
    moves = ledger.movements(read_table(spark, sf001, "ledger_lines"), keep_unidentified=True)
    as_of = dt.date(2025, 12, 31)
    out = snapshot_runs.consolidate_from_snapshots(spark, moves, scratch, as_of)
    assert out["families"]["plan_result"]["rows"] > 0
    one_pass = statements.income_statement(moves, as_of)
    assert out["statement"].exceptAll(one_pass).count() == 0
    assert one_pass.exceptAll(out["statement"]).count() == 0
    quarters = spark.read.parquet(out["outputs"]["quarters"]).orderBy("seq").collect()
    assert [(r.year, r.quarter) for r in quarters] == sorted((r.year, r.quarter) for r in quarters)
    assert "period" not in spark.read.parquet(f"{out['outputs']['by_period']}/period={quarters[0].period}").columns


def test_same_day_rerun_replaces_the_snapshot(spark, scratch):
    day = dt.date(2025, 3, 1)
    df1 = spark.createDataFrame([(1,)], "x int")
    df2 = spark.createDataFrame([(2,), (3,)], "x int")
    snapshots.write_snapshot(df1, scratch, "plan_result", dt.date(2025, 2, 1))
    snapshots.write_snapshot(df1, scratch, "plan_result", day)
    path = snapshots.write_snapshot(df2, scratch, "plan_result", day)
    assert path.endswith("plan_result_01_03_2025")
    assert sorted(os.listdir(scratch)) == ["plan_result_01_02_2025", "plan_result_01_03_2025"]
    assert snapshots.load_latest_snapshot(spark, scratch, "plan_result").count() == 2


def test_missing_dataset_fails_with_its_name(spark, scratch):
    with pytest.raises(FileNotFoundError, match="taxes_profit_sharing"):
        snapshots.load_latest_snapshot(spark, scratch, "taxes_profit_sharing")


def test_latest_snapshot_rules(spark):
    files = spark.createDataFrame([
        ("saidas/x_01_02_2026.parquet",), ("saidas/x_31_01_2026.parquet",), ("saidas/x_final.parquet",),
        ("saidas/x_31_02_2027.parquet",), ("saidas/antigos/x_01_01_2030.parquet",),
        ("saidas/x_05_05_2030.PARQUET",), ("saidas/y_final.parquet",)], "path string")
    got = {r.dataset: r.path for r in snapshots.latest_snapshots(files, ["x", "y"], "saidas", ".parquet").collect()}
    assert got == {"x": "saidas/x_01_02_2026.parquet", "y": "saidas/y_final.parquet"}


def _gate_sheet(spark, ids: int, names: int):
    rows = [(str(1000 + i), f"Nome {j}", "Autogestão", "1T2024", "311", 1.0)
            for i in range(ids) for j in range(names)]
    return spark.createDataFrame(rows, SHEET)


def test_gate_caps_the_report(spark):
    sheet = _gate_sheet(spark, 22, 7)
    report = audit.audit_gate_report(audit.attribute_audit(audit.sheet_attributes(sheet))).collect()
    assert len(report) == 20 and all(r.remaining == 2 for r in report)
    assert all(len(r.samples) == 5 for r in report)
    assert list(report[0].samples) == sorted(report[0].samples)
    with pytest.raises(audit.AttributeConflict) as err:
        operating.operating_result_by_quarter(sheet, gate=True)
    assert len(err.value.report) == 20 and "2 more" in str(err.value)


def test_padding_blank_and_null_names_pass_the_audit(spark):
    sheet = spark.createDataFrame([
        ("77", "Alfa", "M", "1T2024", "311", 1.0), ("77", " Alfa ", "M", "1T2024", "41", 1.0),
        ("77", "", None, "2T2024", "311", 1.0), ("77", None, " M ", "2T2024", "311", 1.0)], SHEET)
    assert audit.attribute_audit(audit.sheet_attributes(sheet)).count() == 0


def test_operating_result_hand_worked(spark):
    rows = [("1", "Op", "Mod", "1T2024", a, v) for a, v in
            [("311", 1000.0), ("312", 200.0), ("32", -30.0), ("41", 700.0), ("3117", 11.0), ("31", 9999.0)]]
    rows.append(("2.0", "Two", None, " 1t2024 ", "3117", 5.0))
    rows.append(("3", "Three", None, None, "311", 5.0))
    out = {r.entity_id: r for r in operating.operating_result_by_quarter(spark.createDataFrame(rows, SHEET)).collect()}
    assert set(out) == {1, 2}
    one = out[1]
    assert (one.earned_premiums, one.acct_41, one.operating_margin) == (Decimal("1170.00"), Decimal("700.00"),
                                                                        Decimal("470.00"))
    assert out[2].earned_premiums == 0 and out[2].period == "1T2024" and out[2].trade_name == "Two"
    assert sorted(r.seq for r in out.values()) == [1, 2]


def test_operating_result_requires_its_columns(spark):
    bad = spark.createDataFrame([("1", "x")], "registro_operadora string, trimestre string")
    with pytest.raises(ValueError, match=r"\['cd_conta_contabil', 'diferenca', 'modalidade', 'nome_fantasia'\]"):
        operating.operating_result_by_quarter(bad)


def test_gated_job_writes_nothing_on_conflict(spark, scratch):
    out = f"{scratch}/operating"
    with pytest.raises(audit.AttributeConflict):
        operating.run_operating_result(spark, _gate_sheet(spark, 2, 2), out)
    assert not os.path.exists(out)


def test_gated_job_writes_per_quarter_and_summary(spark, scratch):
    sheet = spark.createDataFrame([("1", "A", "M", "2T2024", "311", 1.0), ("1", "A", "M", "1T/24", "41", 1.0),
                                   ("2", "B", "M", "2T2024", "41", 2.0)], SHEET)
    out = operating.run_operating_result(spark, sheet, f"{scratch}/op")
    quarters = spark.read.parquet(out["quarters"]).orderBy("seq").collect()
    assert [q.output for q in quarters] == ["2T2024", "1T_24"]
    assert spark.read.parquet(out["summary"]).count() == 3


def test_enrichment_writes_nothing_when_the_join_is_empty(spark, sf001, scratch):
    lines = read_table(spark, sf001, "ledger_lines")
    nobody = read_table(spark, sf001, "operators").where(F.lit(False))
    done = enrichment.run_enrichment(spark, lines, nobody, scratch, dt.date(2025, 1, 1))
    assert done["path"] is None and os.listdir(scratch) == []
    done = enrichment.run_enrichment(spark, lines, read_table(spark, sf001, "operators"), scratch,
                                     dt.date(2025, 1, 1))
    assert done["path"].endswith("enriched_ledger_01_01_2025") and done["rows"] > 0


def test_registry_export_round_trip(spark, scratch):
    ops = spark.createDataFrame([(1, "  Padded  ", "Mod, with comma"), (2, None, 'say "hi"'), (2, "", "x")],
                                "registro_operadora bigint, nome_fantasia string, modalidade string")
    done = enrichment.export_registry(ops, f"{scratch}/registry")
    back = enrichment.read_registry_export(spark, done["path"]).collect()
    assert done["rows"] == 3
    assert sorted((r.REGISTRO_OPERADORA, r.Nome_Fantasia, r.Modalidade) for r in back) == [
        ("1", "  Padded  ", "Mod, with comma"), ("2", "", 'say "hi"'), ("2", "", "x")]


def test_quarantine_job_writes_both_tables(spark, sf001, scratch):
    lines = read_table(spark, sf001, "ledger_lines")
    out = quality.run_quarantine(lines, f"{scratch}/quarantine", f"{scratch}/clean")
    bad = spark.read.parquet(out["quarantine"]).count()
    good = spark.read.parquet(out["clean"]).count()
    assert bad + good == lines.count() and bad > 0


def test_clean_ledger_rerun_replaces_the_table(spark, sf0001, scratch):
    lines = read_table(spark, sf0001, "ledger_lines")
    path = f"{scratch}/ledger"
    ledger.store_clean_ledger(ledger.clean_ledger(lines), path)
    ledger.store_clean_ledger(ledger.clean_ledger(lines), path)
    stored = spark.read.parquet(path)
    assert stored.count() == ledger.clean_ledger(lines).count()
    pruned = stored.where((F.col("year") == 2024) & (F.col("quarter") == 1))
    plan = pruned._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(year" in plan and "(year#" in plan and "(quarter#" in plan
    assert pruned.count() == ledger.clean_ledger(lines).where(F.col("period") == "1T2024").count()


def test_statement_job_reports_its_summary(spark, sf0001, scratch):
    moves = ledger.movements(read_table(spark, sf0001, "ledger_lines"), keep_unidentified=True)
    done = snapshot_runs.run_income_statement(spark, moves, scratch, dt.date(2025, 12, 31))
    assert done["rows"] == jobs.income_statement(spark, sf0001).count() and done["periods"] > 0


def test_statement_from_archives_writes_status_snapshots_and_quarters(spark, sf001, scratch):
    from quarterbook.plans import archive_jobs
    archives = read_table(spark, sf001, "ledger_archives")
    done = archive_jobs.run_statement_from_archives(spark, archives, scratch, dt.date(2025, 12, 31))
    status = {r.status for r in spark.read.parquet(done["status"]).collect()}
    assert {"ok", "unreadable", "bad_line", "no_csv"} <= status
    assert sorted(n for n in os.listdir(f"{scratch}/snapshots") if not n.startswith("_")) == sorted(
        [f"{d}_31_12_2025" for d in ("plan_result", "other_operating_result", "operating_adjustment",
                                     "financial_equity_result", "taxes_profit_sharing", "income_statement")])
    stored = spark.read.parquet(done["statement"])
    direct = jobs.income_statement_from_archives(spark, sf001)
    cols = direct.columns
    assert stored.select(*cols).exceptAll(direct).count() == 0 and direct.exceptAll(stored.select(*cols)).count() == 0


def test_enrichment_from_archives_writes_its_snapshot(spark, sf001, scratch):
    from quarterbook.plans import archive_jobs
    done = archive_jobs.run_enrichment_from_archives(spark, read_table(spark, sf001, "ledger_archives"),
                                                     read_table(spark, sf001, "operators"), scratch,
                                                     dt.date(2025, 6, 30))
    assert done["rows"] == jobs.enriched_ledger_from_archives(spark, sf001).count()


def test_operating_result_from_ledger_job(spark, sf001, odd, scratch):
    from quarterbook.plans import archive_jobs
    out = archive_jobs.run_operating_result_from_ledger(
        spark, read_table(spark, sf001, "ledger_lines"), read_table(spark, sf001, "operators"), f"{scratch}/ok")
    assert spark.read.parquet(out["summary"]).count() == jobs.operating_result_from_ledger(spark, sf001).count()
    with pytest.raises(audit.AttributeConflict):
        archive_jobs.run_operating_result_from_ledger(
            spark, read_table(spark, odd, "ledger_lines"), read_table(spark, odd, "operators"), f"{scratch}/bad")
    assert not os.path.exists(f"{scratch}/bad")


def test_sorts_and_id_casts(spark):
    from quarterbook.operators.relational import cast_entity_id, require_columns, sort_chronological
    df = spark.createDataFrame([("2", "1T2024"), ("1", "4T2023"), ("3", "5T2023"), ("1", "1T24")],
                               "entity_id string, period string")
    order = [(r.entity_id, r.period) for r in sort_chronological(df).collect()]
    # '1T24' and '1T2024' are the same quarter; the label text breaks the tie
    assert order == [("1", "4T2023"), ("2", "1T2024"), ("1", "1T24"), ("3", "5T2023")]
    ids = spark.createDataFrame([("311.0",), ("7.5",), ("x",), ("12",)], "entity_id string")
    assert sorted(r.entity_id for r in cast_entity_id(ids).collect()) == [12, 311]
    assert cast_entity_id(ids, drop=False).count() == 4
    assert require_columns(ids, ["entity_id", "other"], on_missing="skip") is None


def test_unfinished_snapshots_are_skipped(spark, scratch):
    from quarterbook.sources.snapshots import load_latest_snapshot
    spark.range(3).write.parquet(f"{scratch}/result_01_02_2024.parquet")
    spark.range(9).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(
        f"{scratch}/result_01_03_2024.parquet")
    assert load_latest_snapshot(spark, scratch, "result").count() == 3
