"""Ledger lines that occur more than once, among many that do not."""

from __future__ import annotations

from pyspark.sql import functions as F

from quarterbook.plans.quality import duplicate_ledger_lines, ledger_quality_by_member, possible_repeats

COLUMNS = ("source_file", "member", "landed_at", "period", "data", "reg_ans", "cd_conta_contabil", "descricao",
           "vl_saldo_inicial", "vl_saldo_final")


def lines(spark):
    """20,000 different lines; the first ten occur three times, with a null id or a null balance in turn."""
    n = F.col("id")
    values = {name: F.lit("x") for name in COLUMNS} | {
        "landed_at": F.lit("2023-05-01").cast("timestamp_ntz"), "cd_conta_contabil": F.lit("311"),
        "reg_ans": F.when(n % 2 == 0, n.cast("string")), "vl_saldo_inicial": F.when(n % 2 == 1, n.cast("string")),
        "vl_saldo_final": F.lit("1,00")}
    copies = F.explode(F.sequence(F.lit(1), F.when(n < 10, 3).otherwise(1)))
    return spark.range(20_000).select(n, copies).select(*[values[name].alias(name) for name in COLUMNS])


def test_lines_that_occur_once_are_not_compared_in_full(spark):
    found = possible_repeats(lines(spark))
    assert 30 <= found.count() <= 40
    assert sorted((r.reg_ans or "", r.vl_saldo_inicial or "", r.copies) for r in duplicate_ledger_lines(lines(spark)).collect()) == sorted(
        (str(n), "", 3) if n % 2 == 0 else ("", str(n), 3) for n in range(10))


def test_repeats_are_added_to_their_member(spark):
    assert [tuple(r) for r in ledger_quality_by_member(lines(spark)).collect()] == [("x", "x", 20_020, 20, 10_010, 0, 10_010, 0)]
    # a member without a name is a member as well, also when nothing repeats
    unnamed = lines(spark).where("reg_ans = '12'").withColumn("member", F.lit(None).cast("string"))
    assert [tuple(r) for r in ledger_quality_by_member(unnamed).collect()] == [("x", None, 1, 0, 0, 0, 1, 0)]
