"""Hand-worked cases of every cleaning rule."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from quarterbook import functions as qf


def _one(spark, expr, value, dtype="string"):
    df = spark.createDataFrame([(value,)], f"v {dtype}")
    return df.select(expr(F.col("v")).alias("out")).collect()[0].out


@pytest.mark.parametrize("raw,text,ident", [
    (" 123456.0 ", "123456", 123456), ("12.345-6", "123456", 123456), ("123.00", "12300", 12300),
    ("0300101", "0300101", 300101), ("300101\t", "300101", 300101), (" 300101 ", "300101", 300101),
    ("n/d", "", None), (None, "", None), ("99999999999999999999", "99999999999999999999", None),
])
def test_entity_ids(spark, raw, text, ident):
    assert _one(spark, qf.entity_id_text, raw) == text
    assert _one(spark, qf.entity_id, raw) == ident


@pytest.mark.parametrize("raw,code", [("3.1.1", "311"), ("311.0", "3110"), (" 41 ", "41"), (None, "")])
def test_account_codes(spark, raw, code):
    assert _one(spark, qf.account_code, raw) == code


@pytest.mark.parametrize("raw,amount", [
    ("1.234,56", "1234.56"), ("-1.234,56", "-1234.56"), ("R$ 1.000,00", "1000.00"), (",5", "0.50"),
    ("1234.56", "123456.00"), ("(1.234,56)", "1234.56"), ("1E3", "13.00"), ("1.234,56-", "0.00"),
    ("1,2,3", "0.00"), ("-", "0.00"), ("abc", "0.00"), ("", "0.00"), ("  ", "0.00"), (None, "0.00"),
    ("n/d", "0.00"), ("1,005", "1.01"), (" -12,5 ", "-12.50"),
])
def test_lenient_amounts(spark, raw, amount):
    assert _one(spark, qf.lenient_amount, raw) == Decimal(amount)


@pytest.mark.parametrize("raw,amount", [
    ("1234,56", "1234.56"), ("1234.56", "1234.56"), (" -5,5 ", "-5.50"), ("+7", "7.00"),
    ("1.234,56", None), ("R$ 10,00", None), ("(5,00)", None), ("abc", None), ("", None), (None, None),
])
def test_strict_amounts(spark, raw, amount):
    out = _one(spark, qf.strict_amount, raw)
    assert out == (Decimal(amount) if amount is not None else None)


@pytest.mark.parametrize("raw,label,year,quarter", [
    (" 1t2023 ", "1T2023", 2023, 1), ("4T79", "4T79", 2079, 4), ("1T80", "1T80", 1980, 1),
    ("5T2023", "5T2023", 9999, 9), ("1T202", "1T202", 9999, 9), (None, None, 9999, 9),
])
def test_periods(spark, raw, label, year, quarter):
    df = spark.createDataFrame([(raw,)], "v string")
    y, q = qf.parse_period("v")
    row = df.select(qf.period_label("v").alias("l"), y.alias("y"), q.alias("q")).collect()[0]
    assert (row.l, row.y, row.q) == (label, year, quarter)


@pytest.mark.parametrize("name,date", [
    ("x_01_02_2026", dt.date(2026, 2, 1)), ("x_31_01_2026", dt.date(2026, 1, 31)), ("x_final", None),
    ("x_31_02_2026", None), ("a_29_02_2024_copia_01_03_2024", dt.date(2024, 2, 29)), ("x_01_01_0000", None),
])
def test_snapshot_dates(spark, name, date):
    assert _one(spark, qf.snapshot_date, name) == date


@pytest.mark.parametrize("age,band,order", [
    (0.0, None, None), (1.0, "<30", 1), (30.0, "<30", 1), (31.0, "30-50", 2), (50.0, "30-50", 2),
    (100.0, ">50", 3), (101.0, None, None), (-3.0, None, None), (None, None, None),
])
def test_age_bands(spark, age, band, order):
    df = spark.createDataFrame([(age,)], "v double")
    label, rank = qf.age_band("v")
    row = df.select(label.alias("b"), rank.alias("o")).collect()[0]
    assert (row.b, row.o) == (band, order)


def test_safe_partition_labels(spark):
    assert _one(spark, qf.safe_partition_label, "1T/2023:[a]") == "1T_2023__a_"
    assert _one(spark, qf.safe_partition_label, "x" * 40) == "x" * 31


@pytest.mark.parametrize("raw,ident", [
    ("1000012.0", 1000012), (" 300101 ", 300101), ("7.5", None), ("abc", None), (None, None), ("", None),
])
def test_whole_number_ids(spark, raw, ident):
    assert _one(spark, qf.whole_number_id, raw) == ident


def test_blank_to_null_keeps_inner_text(spark):
    assert _one(spark, qf.blank_to_null, "  Alfa  Beta\t") == "Alfa  Beta"
    assert _one(spark, qf.blank_to_null, "   ") is None


def test_lenient_parse_round_trips_formatted_amounts(spark):
    # amounts formatted the Brazilian way read back to the same value
    values = [Decimal("0.00"), Decimal("-1234567.89"), Decimal("42.10"), Decimal("999999999.99")]
    df = spark.createDataFrame([(v,) for v in values], "v decimal(38,2)")
    text = F.translate(F.format_number(F.col("v"), 2), ",.", ".,")
    back = df.select(qf.lenient_amount(text).alias("b"), "v").collect()
    assert all(r.b == r.v for r in back)
