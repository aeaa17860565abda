"""The stored ledger, releases and the jobs that explain why a statement changed."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from quarterbook import jobs
from quarterbook.plans.families import FAMILIES, STATEMENT_MEASURES, account_weights
from quarterbook.plans.release import publish_statement, released_statement, statement_changes
from quarterbook.plans.statements import income_statement
from quarterbook.sources.ledger import clean_ledger, movements
from quarterbook.sources.snapshots import current_copy, write_snapshot
from quarterbook.sources.stored_ledger import read_index, read_stored_ledger, refresh_stored_ledger
from quarterbook.sources.tables import read_table


def same(a, b):
    b = b.select(*a.columns)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def files(root):
    return {os.path.join(folder, name): os.path.getmtime(os.path.join(folder, name))
            for folder, _, names in os.walk(root) for name in names}


@pytest.fixture()
def lines(spark, odd):
    return read_table(spark, odd, "ledger_lines")


def statuses(report):
    return {r.period: r.status for r in report.collect()}


def test_refresh_writes_only_the_quarters_that_changed(spark, lines, scratch):
    first = refresh_stored_ledger(lines.where("period <> '4T2025'"), scratch)
    assert set(statuses(first).values()) == {"new"}
    before = files(scratch)
    # the same lines in another order, and with the columns in another order
    again = refresh_stored_ledger(lines.where("period <> '4T2025'").select(*sorted(lines.columns)).repartition(5), scratch)
    assert set(statuses(again).values()) == {"unchanged"} and files(scratch) == before

    # one line gets another description, which no count or sum shows; one occurs once more; one quarter is new
    one = lines.where("period = '1T2024'").limit(1).cache()
    changed = (lines.where("period <> '1T2024'").unionByName(lines.where("period = '1T2024'").exceptAll(one))
               .unionByName(one.withColumn("descricao", F.lit("other")))
               .unionByName(lines.where("period = '3T2022'").limit(1)))
    report = statuses(refresh_stored_ledger(changed, scratch))
    assert {p: s for p, s in report.items() if s != "unchanged"} == {
        "1T2024": "changed", "3T2022": "changed", "4T2025": "new"}
    after = files(scratch)
    assert before.items() <= after.items()
    new_data = {path.split("period=")[1].split("/")[0] for path in after.keys() - before.keys() if "period=" in path}
    assert new_data == {"1T2024", "3T2022", "4T2025"}
    same(read_stored_ledger(spark, scratch), clean_ledger(changed))


def test_late_line_with_equal_sums_is_noticed(spark, lines, scratch):
    refresh_stored_ledger(lines, scratch)
    moved = lines.withColumn("member", F.when(F.col("period") == "2T2023", F.lit(None)).otherwise(F.col("member")))
    report = refresh_stored_ledger(moved, scratch).where("status <> 'unchanged'").collect()
    assert [(r.period, r.status, r.lines_before == r.lines_after) for r in report] == [("2T2023", "changed", True)]


def test_quarter_without_raw_lines_leaves_the_ledger(spark, lines, scratch):
    refresh_stored_ledger(lines, scratch)
    rest = lines.where("period <> '2T2023'")
    assert set(statuses(refresh_stored_ledger(rest, scratch)).values()) == {"unchanged"}
    same(read_stored_ledger(spark, scratch), clean_ledger(rest))


def test_dead_refresh_changes_nothing_and_the_next_one_completes_it(spark, lines, scratch, monkeypatch):
    old = lines.where("landed_at < TIMESTAMP_NTZ '2024-01-01 00:00:00'")
    refresh_stored_ledger(old, scratch)
    from pyspark.sql import SparkSession

    def dies(*_, **__):
        raise RuntimeError("lost")
    with monkeypatch.context() as patch:   # the data is written, the index is not
        patch.setattr(SparkSession, "createDataFrame", dies)
        with pytest.raises(RuntimeError):
            refresh_stored_ledger(lines, scratch)
    same(read_stored_ledger(spark, scratch), clean_ledger(old))
    os.makedirs(f"{scratch}/index/2")      # an index without its success mark
    same(read_stored_ledger(spark, scratch), clean_ledger(old))
    refresh_stored_ledger(lines, scratch)
    same(read_stored_ledger(spark, scratch), clean_ledger(lines))


def test_statement_from_the_stored_ledger_prunes_quarters_and_parses_no_text(spark, lines, scratch):
    refresh_stored_ledger(lines, scratch)
    statement = income_statement(read_stored_ledger(spark, scratch, keep_unidentified=True))
    same(statement, income_statement(movements(lines, keep_unidentified=True)))
    plan = statement._jdf.queryExecution().executedPlan().toString()
    assert "regexp" not in plan and "vl_saldo" not in plan
    filters = [part.split("]")[0] for part in plan.split("PartitionFilters: [")[1:]]
    assert filters and all("period" in f for f in filters)


def test_empty_ledger(spark, lines, scratch):
    assert read_index(spark, scratch).count() == 0 and read_stored_ledger(spark, scratch).count() == 0
    assert refresh_stored_ledger(lines.limit(0), scratch).count() == 0


def test_account_weights_add_up_to_the_statement(spark, odd):
    weights = account_weights("net_result")
    assert set(weights) == {a for f in FAMILIES for a in f.accounts} and set(weights.values()) == {1, -1}
    assert account_weights("claims") == {"411": 1, "414": 1}
    assert account_weights("tax_total") == {"6111": 1, "6112": 1, "6119": 1, "612": 1}


@pytest.mark.parametrize("folder", ["odd", "sf001"])
def test_restatements_against_a_ledger_whose_late_lines_add_nothing(spark, request, folder):
    tables = request.getfixturevalue(folder)
    lines = read_table(spark, tables, "ledger_lines")
    first = lines.groupBy("source_file").agg(F.min("landed_at").alias("first"))
    late = F.col("landed_at") > F.col("first")
    # the windows stay those of all lines
    silent = lines.join(first, "source_file").withColumn(
        "vl_saldo_final", F.when(late, F.col("vl_saldo_inicial")).otherwise(F.col("vl_saldo_final")))
    keys = ["entity_id", "period"]
    as_filed = income_statement(movements(silent, keep_unidentified=True)).select(
        *keys, F.col("plan_result").alias("first_plan_result"), F.col("net_result").alias("first_net_result"))
    now = income_statement(movements(lines, keep_unidentified=True)).select(*keys, "plan_result", "net_result")
    got = jobs.statement_restatements(spark, tables)
    same(got.drop("late_lines", "revision"), got.select(*keys).join(as_filed, keys).join(now, keys))
    assert got.where("revision <> net_result - first_net_result OR late_lines < 1").count() == 0
    # every row that a late line changed is there
    changed = as_filed.join(now, keys).where("first_net_result <> net_result").select(*keys)
    assert changed.exceptAll(got.select(*keys)).count() == 0 and got.count() > 0


LINE = ("source_file string, member string, landed_at timestamp_ntz, period string, data string, reg_ans string, "
        "cd_conta_contabil string, descricao string, vl_saldo_inicial string, vl_saldo_final string")


def ledger(spark, rows):
    """Made-up lines: (source file, landing day in 2025, quarter, operator, account, movement)."""
    return spark.createDataFrame([(f, "m", dt.datetime(2025, 1, day), p, None, e, a, "", "0,00", v)
                                  for f, day, p, e, a, v in rows], LINE)


def test_late_lines_that_cancel_out_still_give_a_row(spark):
    from quarterbook.plans.revisions import statement_restatements
    rows = [("a", 1, "1T2024", "7", "311", "10,00"), ("a", 2, "1T2024", "7", "311", "5,00"),
            ("a", 2, "1T2024", "7", "411", "5,00"), ("a", 2, "1T2024", "7", "99", "5,00"),
            ("a", 1, "1T2024", "8", "311", "1,00"), ("b", 9, "2T2024", "7", "311", "1,00"),
            ("b", 10, "2T2024", "9", "45", "3,00"), ("b", 10, "2T2024", "x", "45", "3,00")]
    got = {tuple(map(str, r)) for r in statement_restatements(ledger(spark, rows)).collect()}
    assert got == {("7", "1T2024", "2", "10.00", "10.00", "10.00", "10.00", "0.00"),
                   ("9", "2T2024", "1", "0.00", "0.00", "0.00", "-3.00", "-3.00")}


def test_bridge_by_hand(spark):
    from quarterbook.plans.revisions import net_result_bridge
    rows = [("a", 1, "4T2023", "7", "311", "10,00"), ("a", 1, "4T2023", "7", "45", "1,00"),
            ("a", 1, "1T2024", "7", "311", "4,00"), ("a", 1, "1T2024", "7", "411", "6,00"), ("a", 1, "1T2024", "7", "45", "1,00"),
            ("a", 1, "3T2024", "7", "311", "9,00"), ("a", 1, "1T2024", "8", "311", "9,00")]
    got = {tuple(map(str, r)) for r in net_result_bridge(movements(ledger(spark, rows), keep_unidentified=True)).collect()}
    assert got == {("7", "1T2024", "311", "10.00", "4.00", "-6.00", "1"), ("7", "1T2024", "411", "0.00", "6.00", "-6.00", "2")}


def test_bridge_adds_up_to_the_change(spark, sf001):
    bridge = jobs.net_result_bridge(spark, sf001).groupBy("entity_id", "period").agg(
        F.sum("effect").cast("decimal(38,2)").alias("change"))
    want = jobs.net_result_change(spark, sf001).where("change <> 0").select("entity_id", "period", "change")
    same(bridge.where("change <> 0"), want)


def test_release_is_published_whole_and_its_changes_rebuild_it(spark, lines, scratch):
    old = income_statement(movements(lines.where("landed_at < TIMESTAMP_NTZ '2025-06-01 00:00:00'"), keep_unidentified=True))
    new = income_statement(movements(lines, keep_unidentified=True))
    first = publish_statement(old, scratch, dt.date(2025, 6, 1))
    assert first.where("change <> 'added'").count() == 0 and first.count() == old.count()
    changes = publish_statement(new, scratch, dt.date(2025, 7, 1))
    keys = ["entity_id", "period"]
    kept = old.join(changes.select(*keys), keys, "left_anti")
    put = new.join(changes.where("change <> 'removed'").select(*keys), keys, "left_semi")
    same(kept.unionByName(put), new)
    same(released_statement(spark, scratch), new)
    restated = changes.where("change = 'restated'").first()
    a, b = (s.where((F.col("entity_id") == restated.entity_id) & (F.col("period") == restated.period)).first() for s in (old, new))
    assert restated.measures == [m for m in STATEMENT_MEASURES if a[m] != b[m]] and restated.measures
    assert statement_changes(new, new).count() == 0


def test_rerun_that_dies_leaves_the_copy_of_the_day(spark, scratch):
    day = dt.date(2025, 3, 1)
    path = write_snapshot(spark.range(3), scratch, "result", day)
    fails = spark.range(10).select(F.when(F.col("id") < 9, F.col("id")).otherwise(F.raise_error(F.lit("lost"))).alias("id"))
    with pytest.raises(Exception, match="lost"):
        write_snapshot(fails, scratch, "result", day)
    assert spark.read.parquet(current_copy(spark, path)).count() == 3
    write_snapshot(spark.range(5), scratch, "result", day)
    assert spark.read.parquet(current_copy(spark, path)).count() == 5
