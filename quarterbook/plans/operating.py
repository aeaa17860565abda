"""Operating result per quarter and operator from enriched movements.

Earned premiums are the movements of accounts 311, 312 and 32, set against
account 41; the operating margin is their difference. Every operator with any
row in a quarter appears, with zeros when it has none of those accounts. The
attribute audit gates the job: a conflict stops it before anything is written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import MONEY, blank_to_null, money, numeric_code, parse_period, period_label, \
    whole_number_id
from ..operators.relational import require_columns
from ..session import ensure_checkpoint_dir
from ..sources.snapshots import load_latest_snapshot, write_by_period
from .audit import attribute_audit, enforce_gate
from .enrichment import ENRICHED_COLUMNS
from .families import EARNED_PREMIUM_ACCOUNTS, OPERATING_COST_ACCOUNT

SHEET_COLUMNS = ("registro_operadora", "nome_fantasia", "modalidade", "trimestre",
                 "cd_conta_contabil", "diferenca")
RESULT_COLUMNS = ("period", "entity_id", "trade_name", "modality", "earned_premiums", "acct_41",
                  "operating_margin")


def sheet_movements(sheet: DataFrame) -> DataFrame:
    """Typed sheet rows: entity_id (whole number), stripped attributes, period
    label (stripped, upper-cased), numeric account and movement in cents."""
    require_columns(sheet, SHEET_COLUMNS)
    return (sheet.select(
        whole_number_id("registro_operadora").alias("entity_id"),
        blank_to_null("nome_fantasia").alias("trade_name"),
        blank_to_null("modalidade").alias("modality"),
        period_label("trimestre").alias("period"),
        numeric_code("cd_conta_contabil").alias("account"),
        F.coalesce(money("diferenca"), F.lit(0).cast(MONEY)).alias("movement"))
        .where(F.col("entity_id").isNotNull() & F.col("period").isNotNull()))


def condensed(moves: DataFrame) -> DataFrame:
    """Movements summed per operator, quarter, account and attributes, and
    stored, so that the audit and the result read the source once."""
    ensure_checkpoint_dir(moves.sparkSession)
    return (moves.groupBy("entity_id", "trade_name", "modality", "period", "account")
            .agg(F.sum("movement").cast(MONEY).alias("movement")).checkpoint(eager=True))


def operating_result(moves: DataFrame) -> DataFrame:
    """One row per (period, entity_id) with any row: attributes, earned
    premiums, account 41 and operating margin.

    ``moves`` holds entity_id, trade_name, modality, period, account (a number)
    and movement. Attributes are the operator's non-blank value in that quarter,
    the smallest in code-point order if it has several there.
    """
    acct = F.col("account")
    earned = [int(a) for a in EARNED_PREMIUM_ACCOUNTS]
    zero = F.lit(0).cast(MONEY)
    # summed per distinct name first, so that only few rows are sorted for the smallest text
    sums = moves.groupBy("period", "entity_id", "trade_name", "modality").agg(
        F.sum(F.when(acct.isin(earned), F.col("movement"))).alias("earned_premiums"),
        F.sum(F.when(acct == int(OPERATING_COST_ACCOUNT), F.col("movement"))).alias("acct_41"))
    return (sums.groupBy("period", "entity_id").agg(
        F.min("trade_name").alias("trade_name"), F.min("modality").alias("modality"),
        *[F.coalesce(F.sum(c), zero).cast(MONEY).alias(c) for c in ("earned_premiums", "acct_41")])
            .withColumn("operating_margin", (F.col("earned_premiums") - F.col("acct_41")).cast(MONEY))
            .select(*RESULT_COLUMNS))


def with_sequence(result: DataFrame) -> DataFrame:
    """Adds seq: the 1-based position in (year, quarter, period text, entity_id)
    order, unreadable labels last.

    The rows are range-partitioned in that order and stored; a row's position is
    the number of rows in earlier partitions plus its place in its own, so a
    large quarter is spread over several tasks.
    """
    ensure_checkpoint_dir(result.sparkSession)
    year, quarter = parse_period("period")
    order = [F.col("_year").asc_nulls_last(), F.col("_quarter").asc_nulls_last(), F.col("period"), F.col("entity_id")]
    fixed = (result.withColumns({"_year": year, "_quarter": quarter})
             .repartitionByRange(*order).sortWithinPartitions(*order)
             .withColumns({"_part": F.spark_partition_id(), "_id": F.monotonically_increasing_id()})
             .checkpoint(eager=True))
    # one row per partition
    counts = fixed.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_id").alias("_first"))
    before = F.sum("_n").over(Window.orderBy("_part")) - F.col("_n")
    offsets = counts.select("_part", (before - F.col("_first") + 1).alias("_offset"))
    return (fixed.join(offsets, on="_part").withColumn("seq", (F.col("_id") + F.col("_offset")).cast("int"))
            .drop("_year", "_quarter", "_part", "_id", "_offset"))


def operating_result_by_quarter(sheet: DataFrame, gate: bool = True) -> DataFrame:
    """The operating result of the enriched-movement sheet, with seq.

    With ``gate`` the attribute audit runs first and a conflict raises
    ``AttributeConflict`` with the capped report.
    """
    moves = sheet_movements(sheet)
    if gate:
        moves = condensed(moves)
        enforce_gate(attribute_audit(moves.select("entity_id", "trade_name", "modality")))
    return with_sequence(operating_result(moves)).select(*RESULT_COLUMNS, "seq")


def enriched_movements(enriched: DataFrame) -> DataFrame:
    """Rows of the enrichment treated as sheet rows."""
    return enriched.select(
        F.col("entity_id").cast("bigint"),
        blank_to_null("trade_name").alias("trade_name"),
        blank_to_null("modality").alias("modality"),
        period_label("period").alias("period"),
        numeric_code("account").alias("account"),
        F.coalesce(money("movement"), F.lit(0).cast(MONEY)).alias("movement")
    ).where(F.col("entity_id").isNotNull() & F.col("period").isNotNull())


def operating_result_from_enriched(enriched: DataFrame, gate: bool = True) -> DataFrame:
    """Enriched ledger rows -> audit gate -> operating result per quarter."""
    moves = enriched_movements(enriched)
    if gate:
        moves = condensed(moves)
        enforce_gate(attribute_audit(moves.select("entity_id", "trade_name", "modality")))
    return operating_result(moves)


def operating_result_from_snapshot(spark: SparkSession, root: str, gate: bool = True) -> DataFrame:
    """The operating result of the newest finished enrichment stored under ``root``."""
    enriched = load_latest_snapshot(spark, root, "enriched_ledger")
    require_columns(enriched, ENRICHED_COLUMNS)
    return operating_result_from_enriched(enriched, gate)


def run_operating_result_from_snapshot(spark: SparkSession, root: str, out_root: str) -> dict:
    """The same as a gated job: one output per quarter in date order, and a summary."""
    result = operating_result_from_snapshot(spark, root).checkpoint(eager=True)
    return write_by_period(result, out_root, label_col="period", key="entity_id", summary=True, sanitize=True)


def run_operating_result(spark: SparkSession, sheet: DataFrame, out_root: str) -> dict:
    """The gated job: audit first (raising before any output), then one output
    per quarter label, sanitised, in date order, and a summary of all quarters."""
    result = operating_result_by_quarter(sheet, gate=True).checkpoint(eager=True)
    return write_by_period(result, out_root, label_col="period", key="entity_id",
                           summary=True, sanitize=True)
