"""Hand-worked cases: balance breaks between quarters, one output per quarter label, newest stored enrichment."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from quarterbook.plans.operating import operating_result_from_snapshot
from quarterbook.plans.quality import balance_continuity
from quarterbook.session import run_dir
from quarterbook.sources.ledger import movements
from quarterbook.sources.snapshots import write_by_period, write_snapshot


def test_breaks_need_the_quarter_just_before(spark):
    rows = [(1, "311", "4T2023", 2023, 4, "0", "10"), (1, "311", "1T2024", 2024, 1, "7", "8"),
            (1, "311", "1T2024", 2024, 1, "1", "1"), (1, "311", "2T2024", 2024, 2, "9", "5"),
            (1, "311", "4T2024", 2024, 4, "1", "1"), (1, "", "1T2024", 2024, 1, "3", "3")]
    clean = spark.createDataFrame(rows, "entity_id long, account string, period string, year int, quarter int, "
                                        "opening string, closing string")
    clean = clean.selectExpr("* except (opening, closing)", "cast(opening as decimal(38,2)) opening",
                             "cast(closing as decimal(38,2)) closing")
    assert [tuple(r) for r in balance_continuity(clean).collect()] == [
        (1, "311", "1T2024", Decimal("10.00"), Decimal("8.00"), Decimal("-2.00"))]


def test_labels_with_one_safe_name_get_their_own_outputs(spark):
    root = run_dir(spark, "labels")
    df = spark.createDataFrame([("1T:24", 1), ("1T/24", 2), ("1T/24", 3), ("2T2024", 4)], "period string, entity_id long")
    out = write_by_period(df, root, sanitize=True)
    quarters = {r.period: (r.output, r.rows) for r in spark.read.parquet(out["quarters"]).collect()}
    assert quarters["1T/24"] == ("1T_24", 2) and quarters["2T2024"] == ("2T2024", 1)
    other = quarters["1T:24"][0]
    assert other != "1T_24" and [r.entity_id for r in spark.read.parquet(f"{out['by_period']}/period={other}").collect()] == [1]


def test_result_comes_from_the_newest_stored_enrichment(spark):
    root = run_dir(spark, "enriched")
    for day, amount in ((dt.date(2025, 12, 31), "1"), (dt.date(2026, 1, 2), "5")):
        rows = [(7, "Alfa", "Cooperativa", "1T2024", "311", amount), (7, "Alfa", "Cooperativa", "1T2024", "41", "2")]
        df = spark.createDataFrame(rows, "entity_id long, trade_name string, modality string, period string, "
                                         "account string, movement string")
        write_snapshot(df.withColumn("movement", df.movement.cast("decimal(38,2)")), root, "enriched_ledger", day)
    (row,) = operating_result_from_snapshot(spark, root).collect()
    assert (row.earned_premiums, row.acct_41, row.operating_margin) == (5, 2, 3)


def test_a_movement_out_of_range_is_null(spark):
    big = "9" * 36 + ",00"
    lines = spark.createDataFrame([("300101", "311", "-" + big, big, "1T2024")],
                                  "reg_ans string, cd_conta_contabil string, vl_saldo_inicial string, "
                                  "vl_saldo_final string, period string")
    assert movements(lines).first().movement is None
