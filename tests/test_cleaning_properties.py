"""The cleaning expressions agree with plain-Python statements of the rules on
thousands of random strings built from the characters the rules care about."""

from __future__ import annotations

import random
import re
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from quarterbook import functions as qf

ALPHABET = list("0123456789") * 3 + list(".,-+ ()R$\tabE/") + [" ", "　", "n/d"]
WHITESPACE = "".join(ch for ch in map(chr, range(0x3001)) if ch.isspace())


def _strings(seed: int, count: int = 3000) -> list:
    rng = random.Random(seed)
    out = [None, "", " ", "\t"]
    for _ in range(count):
        out.append("".join(rng.choice(ALPHABET) for _ in range(rng.randint(1, 12))))
    return out


def _cents(text: str) -> Decimal:
    return Decimal(text).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)


def lenient_model(raw):
    if raw is None or raw.strip(WHITESPACE) == "":
        return Decimal("0.00")
    text = re.sub(r"[^0-9.\-]", "", raw.replace(".", "").replace(",", "."))
    if re.fullmatch(r"-?([0-9]+\.?[0-9]*|\.[0-9]+)", text):
        return _cents(text)
    return Decimal("0.00")


def strict_model(raw):
    if raw is None:
        return None
    text = raw.strip(WHITESPACE).replace(",", ".")
    if re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)", text):
        return _cents(text)
    return None


def id_model(raw):
    if raw is None:
        return "", None
    text = re.sub(r"[^0-9]", "", re.sub(r"\.0$", "", raw.strip(WHITESPACE)))
    value = int(text) if text and int(text) < 2 ** 63 else None
    return text, value


def account_model(raw):
    return "" if raw is None else re.sub(r"[^0-9]", "", raw)


def test_rules_agree_with_their_plain_statements(spark):
    values = _strings(11)
    df = spark.createDataFrame([(v,) for v in values], "v string")
    rows = df.select("v", qf.lenient_amount("v").alias("lenient"), qf.strict_amount("v").alias("strict"),
                     qf.entity_id_text("v").alias("id_text"), qf.entity_id("v").alias("id"),
                     qf.account_code("v").alias("account")).collect()
    assert len(rows) == len(values)
    for r in rows:
        assert r.lenient == lenient_model(r.v), r.v
        assert r.strict == strict_model(r.v), r.v
        assert (r.id_text, r.id) == id_model(r.v), r.v
        assert r.account == account_model(r.v), r.v


def test_quarantine_test_matches_the_lenient_rule(spark):
    values = _strings(5, 1500)
    df = spark.createDataFrame([(v,) for v in values], "v string")
    for r in df.select("v", qf.lenient_amount_valid("v").alias("ok")).collect():
        readable = r.v is not None and r.v.strip(WHITESPACE) != "" and re.fullmatch(
            r"-?([0-9]+\.?[0-9]*|\.[0-9]+)",
            re.sub(r"[^0-9.\-]", "", r.v.replace(".", "").replace(",", "."))) is not None
        assert r.ok == readable, r.v


def test_stripping_matches_python(spark):
    values = ["　 x  ", "\x1c\x1dy\x85", "  z  ", "​w​", None]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r.s for r in df.select(qf.strip(F.col("v")).alias("s")).collect()]
    assert got == [None if v is None else v.strip() for v in values]


def test_name_and_column_forms_agree(spark):
    # each rule has a SQL form (given a name) and a Column form (given a Column)
    values = _strings(23, 2000) + [" 1t2024 ", "4T79", "1T80", "5T2023", "x_31_02_2025", "x_29_02_2024",
                                   "r/2024/1T2024.zip", "1T/2023:[a]", "NA", "n/a", "#N/A", " 7.0 ", "12.5"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    rules = [qf.strip, qf.blank_to_null, qf.entity_id_text, qf.entity_id, qf.account_code, qf.lenient_amount,
             qf.lenient_amount_valid, qf.strict_amount, qf.whole_number_id, qf.null_tokens_to_null,
             qf.safe_partition_label, qf.period_year, qf.period_quarter, qf.period_label, qf.archive_period,
             qf.snapshot_date]
    cols = []
    for i, rule in enumerate(rules):
        cols += [rule("v").alias(f"n{i}"), rule(F.col("v")).alias(f"c{i}")]
    year_n, quarter_n = qf.parse_period("v")
    year_c, quarter_c = qf.parse_period(F.col("v"))
    cols += [year_n.alias("yn"), year_c.alias("yc"), quarter_n.alias("qn"), quarter_c.alias("qc")]
    for r in df.select("v", *cols).collect():
        for i, rule in enumerate(rules):
            assert r[f"n{i}"] == r[f"c{i}"], (rule.__name__, r.v)
        assert (r.yn, r.qn) == (r.yc, r.qc), r.v
    money = spark.createDataFrame([(1.005,), (2.675,), (None,), (-3.333,)], "v double")
    for r in money.select(qf.money("v").alias("n"), qf.money(F.col("v")).alias("c")).collect():
        assert r.n == r.c


def test_rules_do_not_depend_on_the_string_literal_setting(spark):
    values = _strings(31, 500) + ["1T/2023:[a]\\b", " 300101.0 ", "r/2024/1T2024.zip"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    rules = [qf.entity_id, qf.lenient_amount, qf.strict_amount, qf.whole_number_id, qf.safe_partition_label,
             qf.archive_period]
    default = df.select(*[r("v").alias(f"c{i}") for i, r in enumerate(rules)]).collect()
    spark.conf.set("spark.sql.parser.escapedStringLiterals", "true")
    try:
        legacy = df.select(*[r("v").alias(f"c{i}") for i, r in enumerate(rules)]).collect()
    finally:
        spark.conf.unset("spark.sql.parser.escapedStringLiterals")
    assert default == legacy


def test_rule_literals_refuse_quotes_and_backslashes():
    import pytest
    from quarterbook.functions import sql_rules
    assert sql_rules.literal("[.]0$") == "'[.]0$'"
    for bad in ("it's", "a\\b"):
        with pytest.raises(ValueError):
            sql_rules.literal(bad)
    assert sql_rules.quote("a`b") == "`a``b`"
