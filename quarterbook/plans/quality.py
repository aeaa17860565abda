"""Data-quality jobs over raw ledger lines and the registry.

They report what the statement jobs silently absorb: exact repeats, unusable
ids, accounts and balances, late corrections, operators missing from the
registry and registry ids listed twice. The quarantine job splits raw lines
into a quarantine table with a reason and the cleaned ledger of the rest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import MONEY, account_code, blank_to_null, entity_id, lenient_amount_valid
from ..functions.periods import UNPARSED_YEAR
from ..sources.ledger import clean_ledger, movements, store_clean_ledger
from .families import statement_accounts

QUARANTINE_COLUMNS = ("source_file", "member", "landed_at", "period", "reg_ans", "cd_conta_contabil",
                      "vl_saldo_inicial", "vl_saldo_final")

FILTER_ROWS = 4096   # of 32,768 bits each: 16 MB for every executor, whatever the ledger's size

REASON_BAD_ID = "bad_id"
REASON_BAD_ACCOUNT = "bad_account"
REASON_BAD_OPENING = "bad_opening"
REASON_BAD_CLOSING = "bad_closing"


def line_checks(lines: DataFrame) -> dict:
    """Boolean failure tests of a raw line, each independent."""
    return {
        "bad_id": entity_id("reg_ans").isNull(),
        "bad_account": account_code("cd_conta_contabil") == "",
        "bad_opening": ~lenient_amount_valid("vl_saldo_inicial"),
        "bad_closing": ~lenient_amount_valid("vl_saldo_final"),
    }


def quarantine_reason(lines: DataFrame):
    """The first failing test, in the order id, account, opening, closing; NULL for a good line."""
    c = line_checks(lines)
    return (F.when(c["bad_id"], F.lit(REASON_BAD_ID))
            .when(c["bad_account"], F.lit(REASON_BAD_ACCOUNT))
            .when(c["bad_opening"], F.lit(REASON_BAD_OPENING))
            .when(c["bad_closing"], F.lit(REASON_BAD_CLOSING)))


def ledger_quarantine(lines: DataFrame) -> DataFrame:
    """Every raw line that fails a test, repeats kept, with its raw columns and reason."""
    return (lines.select(*QUARANTINE_COLUMNS, quarantine_reason(lines).alias("reason"))
            .where(F.col("reason").isNotNull()))


def good_lines(lines: DataFrame) -> DataFrame:
    return lines.where(quarantine_reason(lines).isNull())


def run_quarantine(lines: DataFrame, quarantine_path: str, clean_path: str) -> dict:
    """Write the quarantined lines to their own table and the good lines to the
    cleaned ledger (partitioned by year and quarter)."""
    ledger_quarantine(lines).write.mode("overwrite").parquet(quarantine_path)
    store_clean_ledger(clean_ledger(good_lines(lines)), clean_path)
    return {"quarantine": quarantine_path, "clean": clean_path}


def possible_repeats(lines: DataFrame) -> DataFrame:
    """All lines that occur more than once, and few others, so that the rest need not be compared in full.

    Short hashes are counted first. Those of repeated lines set the bits of a
    table of a fixed size, against which the lines are then filtered.
    """
    line_hash = F.xxhash64(*lines.columns)
    bucket, bit = F.shiftrightunsigned("_hash", 15).bitwiseAND(FILTER_ROWS - 1), F.col("_hash").bitwiseAND(32767)
    repeated = lines.groupBy(line_hash.alias("_hash")).count().where("count > 1")
    table = repeated.groupBy(bucket.alias("_bucket")).agg(F.bitmap_construct_agg(bit).alias("_bits"))
    byte = F.conv(F.hex(F.substring("_bits", F.shiftright(bit, 3).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    is_set = byte.bitwiseAND(F.expr("shiftleft(1, CAST(_hash & 7 AS INT))")) != 0
    hashed = lines.withColumn("_hash", line_hash).withColumn("_bucket", bucket)
    return hashed.join(F.broadcast(table), "_bucket").where(is_set).select(*lines.columns)


def repeated_lines(lines: DataFrame) -> DataFrame:
    """Each distinct raw line (all columns equal, NULLs equal) occurring more than once, with its ``copies``."""
    return possible_repeats(lines).groupBy(*lines.columns).agg(F.count(F.lit(1)).alias("copies")).where("copies > 1")


def duplicate_ledger_lines(lines: DataFrame) -> DataFrame:
    """The identifying columns of each line that occurs more than once, and its number of copies."""
    return repeated_lines(lines).select("source_file", "member", "period", "reg_ans", "cd_conta_contabil",
                                        "vl_saldo_inicial", "vl_saldo_final", "copies")


def ledger_quality_by_member(lines: DataFrame) -> DataFrame:
    """Per (source_file, member): lines, repeated lines, lines failing each
    test, and late lines (landed after the earliest line of the same archive).

    Lines are tested and counted per (member, landing time), a small table on
    which each archive's earliest landing is a window per archive. A last sum
    per member adds the copies of the lines that occur more than once.
    """
    keys = ["source_file", "member"]
    c = line_checks(lines)
    landings = lines.groupBy(*keys, "landed_at").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(c["bad_id"]).alias("bad_id"),
        F.count_if(c["bad_account"]).alias("bad_account"),
        F.count_if(c["bad_opening"] | c["bad_closing"]).alias("bad_balance"))
    # one row per (member, landing time): each archive's rows form a small window
    first = F.min("landed_at").over(Window.partitionBy("source_file"))
    marked = landings.withColumn("late", F.when(F.col("landed_at") > first, F.col("lines")).otherwise(0))
    repeats = repeated_lines(lines).select(*keys, (F.col("copies") - 1).alias("repeated"))
    counts = ("lines", "repeated", "bad_id", "bad_account", "bad_balance", "late")
    return (marked.drop("landed_at").unionByName(repeats, allowMissingColumns=True).groupBy(*keys)
            .agg(*[F.coalesce(F.sum(name), F.lit(0)).cast("bigint").alias(name) for name in counts]))


def balance_continuity(clean: DataFrame) -> DataFrame:
    """Accounts whose opening balance is not the closing balance of the quarter before.

    Balances are summed per operator, account and quarter first, so a window
    holds one row per quarter. Without lines in the calendar quarter just
    before there is nothing to compare with, and no row.
    """
    keys = ["entity_id", "account"]
    sums = (clean.where(F.col("account") != "")
            .groupBy(*keys, "period", (F.col("year") * 4 + F.col("quarter")).alias("_at"))
            .agg(F.sum("opening").cast(MONEY).alias("opening"), F.sum("closing").cast(MONEY).alias("_closing")))
    w = Window.partitionBy(*keys).orderBy("_at")
    seen = sums.withColumns({"previous_closing": F.lag("_closing").over(w), "_before": F.lag("_at").over(w)})
    return (seen.where((F.col("_before") == F.col("_at") - 1) & (F.col("opening") != F.col("previous_closing")))
            .select(*keys, "period", "previous_closing", "opening",
                    (F.col("opening") - F.col("previous_closing")).cast(MONEY).alias("gap")))


def unregistered_operators(moves: DataFrame, operators: DataFrame) -> DataFrame:
    """(entity_id, period, lines) of filers absent from the registry.

    Lines are counted first (a pre-aggregated table of operator-quarters), then
    anti-joined to the distinct registry ids.
    """
    counts = (moves.where(F.col("entity_id").isNotNull())
              .groupBy("entity_id", "period").agg(F.count(F.lit(1)).alias("lines")))
    registered = operators.select(F.col("registro_operadora").cast("bigint").alias("entity_id")).distinct()
    return counts.join(registered, on="entity_id", how="left_anti")


def registry_duplicate_ids(operators: DataFrame) -> DataFrame:
    """Registry ids on more than one row: copies, distinct stripped trade names
    (blank and NULL not counted) and whether all the copies are identical."""
    everything = F.struct(*[F.col(c) for c in operators.columns])
    return (operators.where(F.col("registro_operadora").isNotNull())
            .groupBy("registro_operadora")
            .agg(F.count(F.lit(1)).alias("copies"),
                 F.count_distinct(blank_to_null("nome_fantasia")).alias("distinct_names"),
                 (F.count_distinct(everything) == 1).alias("exact"))
            .where(F.col("copies") > 1))


def account_rollup_check(moves: DataFrame) -> DataFrame:
    """Each account that has accounts below it, per operator and quarter: its
    own movement, the sum of those directly below it, and the difference.

    An account lies below every shorter code that it starts with; its parent
    is the longest one filed in the same quarter. Lines are summed first, so
    the joins hold one row per operator, quarter and account.
    """
    key = ["entity_id", "period"]
    sums = (moves.where(F.col("account") != "").groupBy(*key, "account")
            .agg(F.coalesce(F.sum("movement"), F.lit(0)).cast(MONEY).alias("movement")))
    shorter = F.expr("transform(filter(sequence(0, length(account) - 1), n -> n > 0), n -> left(account, n))")
    above = sums.select(*key, F.col("account").alias("child"), F.col("movement").alias("_moved"),
                        F.explode(shorter).alias("account"))
    filed = above.join(sums.select(*key, "account"), on=[*key, "account"], how="left_semi")
    parents = filed.groupBy(*key, "child", "_moved").agg(F.max(F.length("account")).alias("_n"))
    below = (parents.groupBy(*key, F.expr("left(child, _n)").alias("account"))
             .agg(F.count(F.lit(1)).alias("children"), F.sum("_moved").cast(MONEY).alias("children_movement")))
    return sums.join(below, on=[*key, "account"]).select(
        *key, "account", "movement", "children", "children_movement",
        (F.col("movement") - F.col("children_movement")).cast(MONEY).alias("difference"))


def uncounted_accounts(lines: DataFrame) -> DataFrame:
    """Income and expense accounts that operators file but the statement never counts.

    Accounts below a statement account are part of it and accounts above one
    are its totals; every other account starting with 3, 4 or 6 is listed, with
    its most frequent description and what was filed under it.
    """
    # one pattern, so that a line's account is cleaned once and not for every code
    counted = statement_accounts()
    above = sorted({code[:n] for code in counted for n in range(1, len(code))})
    uncounted = F.col("account").rlike(f"^(?!{'|'.join(counted)}|(?:{'|'.join(above)})$)[346]")
    loose = movements(lines, also=("descricao",)).where(uncounted)
    sums = (loose.groupBy("account", "descricao", "period", "year", "quarter")
            .agg(F.count(F.lit(1)).alias("lines"), F.sum("movement").alias("movement")))
    described = sums.groupBy("account", "descricao").agg(
        F.min(F.struct(F.coalesce("year", F.lit(UNPARSED_YEAR)), "quarter", "period")).alias("first"),
        F.max(F.struct("year", "quarter", "period")).alias("last"), F.sum("lines").alias("lines"), F.sum("movement").alias("movement"))
    totals = described.groupBy("account").agg(
        F.min_by("descricao", F.struct(-F.col("lines"), "descricao")).alias("description"), F.min("first")["period"].alias("first_period"),
        F.max("last")["period"].alias("last_period"), F.sum("lines").alias("lines"), F.sum("movement").cast(MONEY).alias("movement"))
    filers = loose.select("account", "entity_id").distinct().groupBy("account").agg(F.count(F.lit(1)).alias("filers"))
    return totals.join(filers, "account").select(
        "account", "description", "first_period", "last_period", "lines", "filers", "movement")
