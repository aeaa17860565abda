"""Generic relational steps on small made-up rows."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from quarterbook.operators import relational as R

MOVES = "entity_id bigint, period string, account string, movement decimal(38,2)"


def test_join_indicators_suffixes_clashing_measures(spark):
    a = spark.createDataFrame([(1, "1T2024", 5)], "entity_id bigint, period string, total int")
    b = spark.createDataFrame([(1, "1T2024", 7), (2, "1T2024", 9)], "entity_id bigint, period string, total int")
    out = R.join_indicators([a, b], ["entity_id", "period"], ["", "_taxes"])
    assert out.columns == ["entity_id", "period", "total", "total_taxes"]
    assert sorted((r.entity_id, r.total, r.total_taxes) for r in out.collect()) == [(1, 5, 7), (2, None, 9)]


def test_attach_measures_keeps_entities_without_measures(spark):
    entities = spark.createDataFrame([(1,), (2,)], "entity_id bigint")
    measures = spark.createDataFrame([(1, Decimal("3.00"))], "entity_id bigint, acct_41 decimal(38,2)")
    out = R.attach_measures(entities, measures, ["entity_id"], ["acct_41", "acct_311"])
    assert sorted((r.entity_id, r.acct_41, r.acct_311) for r in out.collect()) == [
        (1, Decimal("3.00"), Decimal("0.00")), (2, Decimal("0.00"), Decimal("0.00"))]


def test_pivot_and_group_sums(spark):
    df = spark.createDataFrame([(1, "p", "311", Decimal("1.00")), (1, "p", "311", Decimal("2.00")),
                                (1, "p", "3117", Decimal("9.00")), (2, "p", "41", Decimal("4.00"))], MOVES)
    piv = R.pivot_accounts(df, ["entity_id", "period"], ["311", "312"]).collect()
    assert [(r.entity_id, r.acct_311, r.acct_312) for r in piv] == [(1, Decimal("3.00"), Decimal("0.00"))]
    sums = {r.entity_id: (r.a, r.b) for r in
            R.sum_account_groups(df, ["entity_id"], {"a": ["311", "312"], "b": ["41"]}).collect()}
    assert sums == {1: (Decimal("3.00"), Decimal("0.00")), 2: (Decimal("0.00"), Decimal("4.00"))}


def test_first_attributes_skip_nulls_independently(spark):
    df = spark.createDataFrame([(1, None, "m1", 1), (1, "n2", None, 2), (1, "n3", "m3", 3)],
                               "entity_id bigint, name string, mod string, o int")
    row = R.first_attributes(df, ["entity_id"], ["name", "mod"], F.col("o")).collect()[0]
    assert (row.name, row.mod) == ("n2", "m1")


def test_limit_with_remainder_grouped_and_whole(spark):
    df = spark.createDataFrame([("a", i) for i in range(7)] + [("b", i) for i in range(2)], "g string, v int")
    grouped = R.limit_with_remainder(df, 3, ["v"], ["g"]).collect()
    assert sorted((r.g, r.v, r.remaining) for r in grouped) == [
        ("a", 0, 4), ("a", 1, 4), ("a", 2, 4), ("b", 0, 0), ("b", 1, 0)]
    whole = R.limit_with_remainder(df, 5, ["g", "v"]).collect()
    assert len(whole) == 5 and {r.remaining for r in whole} == {4}


def test_sample_values_are_sorted_and_capped(spark):
    df = spark.createDataFrame([(1, v) for v in ["e", "b", "a", "d", "c", "f", "a", None]], "k bigint, v string")
    row = R.sample_values(df, ["k"], "v", 3).collect()[0]
    assert list(row.samples) == ["a", "b", "c"]


def test_union_all_by_name_and_empty(spark):
    a = spark.createDataFrame([(1, "x")], "n int, s string")
    b = spark.createDataFrame([("y",)], "s string")
    out = R.union_all([a, b]).collect()
    assert sorted((r.n, r.s) for r in out if r.n is not None) == [(1, "x")] and len(out) == 2
    empty = R.union_all([], a.schema)
    assert empty.count() == 0 and empty.columns == ["n", "s"]
    with pytest.raises(ValueError):
        R.union_all([])


def test_canonicalize_rejects_two_headers_for_one_name(spark):
    df = spark.createDataFrame([(1, 2)], "REG_ANS int, reg_ans_2 int")
    with pytest.raises(ValueError):
        R.canonicalize_columns(df, [("REG_ANS", "REG_ANS")])
    ok = spark.createDataFrame([(1, 2)], "Reg_Ans_Operadora int, other int")
    assert R.canonicalize_columns(ok, [("REG_ANS", "REG_ANS")]).columns == ["REG_ANS", "other"]


def test_fill_zero_adds_absent_measures(spark):
    df = spark.createDataFrame([(1, None)], "entity_id bigint, acct_311 decimal(38,2)")
    row = R.fill_zero(df, ["acct_311", "acct_312"]).collect()[0]
    assert (row.acct_311, row.acct_312) == (Decimal("0.00"), Decimal("0.00"))
