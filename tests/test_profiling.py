"""People profile: dedup order, incomplete rows, bands, quartiles.

The people rows are made up for the tests.
"""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from quarterbook.operators.relational import column_totals, dedup_first, top_values
from quarterbook.plans import profiling

SCHEMA = "linha bigint, cpf string, idade double, plano string, mensalidade double, dependentes bigint"


def test_hand_worked_describe(spark):
    df = spark.createDataFrame([(float(v),) for v in (1, 2, 3, 4)], "x double")
    row = profiling.describe_numeric(df, ["x"]).collect()[0]
    assert row["count"] == 4 and row.mean == 2.5 and abs(row["std"] - 1.290994) < 1e-6
    assert (row.p25, row.p50, row.p75) == (1.75, 2.5, 3.25) and (row["min"], row["max"]) == (1.0, 4.0)


def test_exact_quantiles_match_brute_force(spark):
    rng = random.Random(7)
    cols = {"a": [rng.gauss(0, 100) for _ in range(997)],
            "b": [float(rng.randint(0, 5)) for _ in range(400)],
            "c": [3.0]}
    rows = [(name, v) for name, vals in cols.items() for v in vals]
    stacked = spark.createDataFrame(rows, "column string, value double").repartition(7)
    got = {r.column: (r.q0, r.q1, r.q2) for r in profiling.exact_quantiles(stacked).collect()}
    for name, vals in cols.items():
        s = sorted(vals)
        want = []
        for p in profiling.QUARTILES:
            pos = (len(s) - 1) * p
            lo, hi = int(pos // 1), min(int(pos // 1) + 1, len(s) - 1)
            want.append(s[lo] + (s[hi] - s[lo]) * (pos - lo))
        assert all(abs(g - w) < 1e-9 for g, w in zip(got[name], want)), name


def test_approx_quartiles_are_values_within_rank_tolerance(spark):
    rng = random.Random(3)
    vals = [rng.uniform(0, 1000) for _ in range(5000)]
    df = spark.createDataFrame([(v,) for v in vals], "x double")
    row = profiling.describe_numeric(df, ["x"], approx=True).collect()[0]
    s = sorted(vals)
    for p, got in zip(profiling.QUARTILES, (row.p25, row.p50, row.p75)):
        assert got in set(vals)
        rank = s.index(got)
        assert abs(rank - (len(s) - 1) * p) <= 0.01 * len(s)


def test_first_row_without_age_loses_the_person(spark):
    people = spark.createDataFrame([
        (1, "111", None, "A", 10.0, 0), (2, "111", 40.0, "A", 20.0, 0),
        (3, None, 20.0, "B", 5.0, 1), (4, None, 30.0, "B", 7.0, 1),
        (5, "222", 25.0, None, 9.0, None)], SCHEMA)
    prof = profiling.profiled_people(people)
    assert sorted(r.linha for r in prof.collect()) == [5]
    first = dedup_first(people, "cpf", "linha")
    assert sorted(r.linha for r in first.collect()) == [1, 3, 5]


def test_table_without_key_is_not_deduplicated(spark):
    df = spark.createDataFrame([(1, 2.0), (1, 2.0)], "linha bigint, idade double")
    assert dedup_first(df, "cpf", "linha").count() == 2


def test_empty_band_appears_with_zero(spark):
    people = spark.createDataFrame([(1, "1", 20.0, None, 10.0, 0), (2, "2", 45.0, None, None, 0)], SCHEMA)
    bands = {r.band: r.total for r in profiling.group_sum_by_age_band(people).collect()}
    assert bands == {"<30": 10.0, "30-50": 0.0, ">50": 0.0}


def test_totals_top_values_and_groups(spark):
    people = spark.createDataFrame([
        (1, "1", 20.0, "A", 10.0, 1), (2, "2", 45.0, "A", 5.0, 1), (3, "3", 70.0, "", None, 9),
        (4, "4", 70.0, None, 3.0, 9)], SCHEMA)
    totals = {r.column: (r.total, r.mean) for r in column_totals(people).collect()}
    assert totals["mensalidade"] == (18.0, 6.0) and totals["dependentes"] == (20.0, 5.0)
    top = top_values(people, ["idade"], k=2).orderBy("position").collect()
    assert [r.value for r in top] == [70.0, 70.0]
    plans = {r.plano: r.total for r in profiling.group_sum_by_plan(people).collect()}
    assert plans == {"A": 15.0, "": 0.0}


def test_top_values_plan_limits_before_the_shuffle(spark, sf001):
    from quarterbook import jobs
    plan = jobs.top_values(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan or "TakeOrderedAndProject" in plan


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_profile_table_sections(spark, request, which):
    from quarterbook import jobs
    tables = request.getfixturevalue(which)
    sections = {r.section for r in jobs.profile_table(spark, tables).select("section").distinct().collect()}
    assert sections == {"totals", "top", "group", "describe"}


def test_numeric_schema_in_order(spark):
    df = spark.createDataFrame([], "a string, b bigint, c double, d date, e decimal(10,2), f boolean")
    assert [r.name for r in profiling.numeric_schema(df).orderBy("position").collect()] == ["b", "c", "e"]


def test_null_cpf_rows_form_one_group(spark):
    people = spark.createDataFrame([(9, None, 1.0, None, 1.0, 0), (3, None, 2.0, None, 1.0, 0)], SCHEMA)
    rows = dedup_first(people, "cpf", "linha").where(F.col("cpf").isNull()).collect()
    assert [r.linha for r in rows] == [3]


def test_bucketize_is_right_closed(spark):
    from quarterbook.operators.relational import bucketize
    df = spark.createDataFrame([(v,) for v in (0.0, 1.0, 30.0, 30.5, 50.0, 100.0, 100.5)], "age double")
    out = bucketize(df, "age", [0, 30, 50, 100], ["<30", "30-50", ">50"]).orderBy("age").collect()
    assert [(r.band, r.band_order) for r in out] == [(None, None), ("<30", 1), ("<30", 1), ("30-50", 2),
                                                     ("30-50", 2), (">50", 3), (None, None)]


def test_exact_quantiles_spread_a_hot_value(spark):
    # a third of the values are one number; the others are spread
    vals = [42.0] * 3000 + [float(i) for i in range(6000)]
    stacked = spark.createDataFrame([("x", v) for v in vals], "column string, value double").repartition(8)
    row = profiling.exact_quantiles(stacked).collect()[0]
    s = sorted(vals)
    want = []
    for p in profiling.QUARTILES:
        pos = (len(s) - 1) * p
        lo = int(pos)
        want.append(s[lo] + (s[min(lo + 1, len(s) - 1)] - s[lo]) * (pos - lo))
    assert (row.q0, row.q1, row.q2) == tuple(want)


def test_profile_is_written_as_one_table(spark, sf001, scratch):
    from quarterbook.sources.tables import read_table
    people = read_table(spark, sf001, "people")
    done = profiling.run_profile(people, f"{scratch}/profile")
    stored = spark.read.parquet(done["path"])
    assert {r.section for r in stored.select("section").distinct().collect()} == {"totals", "top", "group", "describe"}
    counts = {r.column: r.value for r in stored.where((F.col("section") == "describe") & (F.col("stat") == "count"))
              .collect()}
    assert counts["linha"] == done["profiled_rows"]
