"""Raw ledger lines and the cleaned movement table.

A raw ledger line is one balance line of a quarterly filing, every field as
text. Cleaning turns it into a typed movement (closing minus opening balance)
with a numeric operator id; the cleaned table is stored once, partitioned by
year and quarter, so later jobs prune quarters and never parse text again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions import (MONEY, account_code, entity_id, lenient_amount, period_quarter,
                         period_year)

RAW_LEDGER_COLUMNS = ("reg_ans", "cd_conta_contabil", "vl_saldo_inicial", "vl_saldo_final")

RAW_LEDGER_SCHEMA = T.StructType([
    T.StructField("source_file", T.StringType()),
    T.StructField("member", T.StringType()),
    T.StructField("landed_at", T.TimestampNTZType()),
    T.StructField("period", T.StringType()),
    T.StructField("data", T.StringType()),
    T.StructField("reg_ans", T.StringType()),
    T.StructField("cd_conta_contabil", T.StringType()),
    T.StructField("descricao", T.StringType()),
    T.StructField("vl_saldo_inicial", T.StringType()),
    T.StructField("vl_saldo_final", T.StringType()),
])

CLEAN_LEDGER_COLUMNS = ("entity_id", "account", "opening", "closing", "movement", "period",
                        "year", "quarter", "source_file", "member", "landed_at")


def movement_columns(lines: DataFrame) -> dict:
    """Typed columns of a raw line: id, account, balances, movement, quarter."""
    opening = lenient_amount("vl_saldo_inicial")
    closing = lenient_amount("vl_saldo_final")
    return {
        "entity_id": entity_id("reg_ans"),
        "account": account_code("cd_conta_contabil"),
        "opening": opening,
        "closing": closing,
        "movement": F.try_subtract(closing, opening).cast(MONEY),
        "year": period_year("period"),
        "quarter": period_quarter("period"),
    }


def movements(lines: DataFrame, keep_unidentified: bool = False, also: Sequence[str] = ()) -> DataFrame:
    """The narrow movement table used by aggregations: entity_id, account,
    movement, period, year, quarter, and the raw columns named in ``also``.

    Lines whose id cleans to nothing are dropped unless ``keep_unidentified``
    (the quarter windows count such lines, the statements do not).
    """
    c = movement_columns(lines)
    out = lines.select(c["entity_id"].alias("entity_id"), c["account"].alias("account"),
                       c["movement"].alias("movement"), F.col("period"),
                       c["year"].alias("year"), c["quarter"].alias("quarter"), *also)
    if not keep_unidentified:
        out = out.where(F.col("entity_id").isNotNull())
    return out


def clean_ledger(lines: DataFrame, keep_unidentified: bool = False) -> DataFrame:
    """Every raw line whose id survives cleaning (or every line, on request), as
    a typed movement; repeated lines are kept. Summing movement per (entity_id, period, account) gives the
    account values the statement jobs use."""
    c = movement_columns(lines)
    cleaned = lines.select(
        c["entity_id"].alias("entity_id"), c["account"].alias("account"),
        c["opening"].alias("opening"), c["closing"].alias("closing"),
        c["movement"].alias("movement"), F.col("period"),
        c["year"].alias("year"), c["quarter"].alias("quarter"),
        F.col("source_file"), F.col("member"), F.col("landed_at"))
    return cleaned if keep_unidentified else cleaned.where(F.col("entity_id").isNotNull())


def store_clean_ledger(clean: DataFrame, path: str) -> str:
    """Write the cleaned ledger partitioned by year and quarter, replacing any
    earlier table at the path (a rerun never appends twice).

    Rows are gathered by quarter, and large quarters split, so the number of
    files follows the data and not the number of tasks.
    """
    (clean.hint("rebalance", "year", "quarter")
     .write.mode("overwrite").partitionBy("year", "quarter").parquet(path))
    return path
