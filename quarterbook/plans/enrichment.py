"""Ledger movements enriched with registry attributes.

The enrichment keeps unaggregated movements of a few accounts for fixed years
and attaches each operator's trade name and modality from the active
registry. Its balance rule is strict (a thousands separator, a currency sign
or a blank drops the line), unlike the lenient rule of the statement jobs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import MONEY, period_labels, period_year, strict_amount, strip, whole_number_id
from ..operators.relational import canonicalize_columns, join_registry
from ..sources.snapshots import current_copy, write_snapshot
from .families import ENRICHMENT_ACCOUNTS, ENRICHMENT_YEARS

# Registry headers and the names the jobs use (first matching prefix wins).
REGISTRY_HEADER_RULES = (
    ("REGISTRO", "REGISTRO_OPERADORA"),
    ("NOME_FANTASIA", "Nome_Fantasia"),
    ("MODALIDADE", "Modalidade"),
)

ENRICHED_COLUMNS = ("entity_id", "trade_name", "modality", "period", "account", "movement")


def registry_attributes(operators: DataFrame) -> DataFrame:
    """The registry narrowed to the join key and the two attributes, as stored."""
    canon = canonicalize_columns(operators, REGISTRY_HEADER_RULES)
    is_text = dict(canon.dtypes)["REGISTRO_OPERADORA"] == "string"
    ident = whole_number_id("REGISTRO_OPERADORA") if is_text else F.col("REGISTRO_OPERADORA").cast("bigint")
    return canon.select(ident.alias("entity_id"),
                        F.col("Nome_Fantasia").alias("trade_name"),
                        F.col("Modalidade").alias("modality"))


def strict_movements(lines: DataFrame, years: Sequence[int] = ENRICHMENT_YEARS,
                     accounts: Sequence[str] = ENRICHMENT_ACCOUNTS) -> DataFrame:
    """Lines of the years and accounts, with strict balances and whole-number ids.

    The account must equal a code once stripped ('3.1.1' and '311.0' do not
    match); both balances must read strictly, otherwise the line is dropped.
    """
    account = strip("cd_conta_contabil")
    opening = strict_amount("vl_saldo_inicial")
    closing = strict_amount("vl_saldo_final")
    return (lines
            .where(F.col("period").isin(period_labels(years)) & period_year("period").isin(list(years))
                   & account.isin(list(accounts)))
            .select(whole_number_id("reg_ans").alias("entity_id"), F.col("period"),
                    account.alias("account"), opening.alias("opening"), closing.alias("closing"))
            .where(F.col("entity_id").isNotNull() & F.col("opening").isNotNull()
                   & F.col("closing").isNotNull())
            .select("entity_id", "period", "account",
                    (F.col("closing") - F.col("opening")).cast(MONEY).alias("movement")))


def enriched_ledger(lines: DataFrame, operators: DataFrame, years: Sequence[int] = ENRICHMENT_YEARS,
                    accounts: Sequence[str] = ENRICHMENT_ACCOUNTS) -> DataFrame:
    """Movements of the accounts in the years, inner-joined to the registry:
    unregistered operators vanish and an id listed k times yields k copies."""
    moves = strict_movements(lines, years, accounts)
    joined = join_registry(moves, registry_attributes(operators))
    return joined.select(*ENRICHED_COLUMNS)


def run_enrichment(spark: SparkSession, lines: DataFrame, operators: DataFrame, out_root: str,
                   as_of, years: Sequence[int] = ENRICHMENT_YEARS,
                   accounts: Sequence[str] = ENRICHMENT_ACCOUNTS) -> dict:
    """Write the enriched ledger as the dated snapshot ``enriched_ledger_<dd_mm_yyyy>``.

    Nothing is written when a source or the join is empty. Returns the
    snapshot path (or None) and the joined row count.
    """
    if lines.isEmpty() or operators.isEmpty():
        return {"path": None, "rows": 0, "reason": "empty source"}
    result = enriched_ledger(lines, operators, years, accounts)
    if result.isEmpty():
        return {"path": None, "rows": 0, "reason": "empty join"}
    path = write_snapshot(result, out_root, "enriched_ledger", as_of)
    rows = spark.read.parquet(current_copy(spark, path)).count()
    return {"path": path, "rows": rows, "reason": None}


def join_registry_movements(moves: DataFrame, operators: DataFrame) -> DataFrame:
    """Every cleaned movement of a registered operator with its registry trade
    name and modality, as stored; NULL ids never match."""
    joined = join_registry(moves, registry_attributes(operators))
    return joined.select("entity_id", "period", "account", "movement", "trade_name", "modality")


def export_registry(operators: DataFrame, path: str) -> dict:
    """Write the registry with canonical column names as comma-separated UTF-8
    text with a header and '"' quoting. Values keep their surrounding spaces
    and NULLs are written as empty fields. Returns the path and row count."""
    canon = canonicalize_columns(operators, REGISTRY_HEADER_RULES)
    text = canon.select(*[F.col(c).cast("string").alias(c) for c in canon.columns])
    (text.write.mode("overwrite")
     .options(header="true", sep=",", quote='"', escape='"', encoding="UTF-8",
              ignoreLeadingWhiteSpace="false", ignoreTrailingWhiteSpace="false")
     .csv(path))
    rows = read_registry_export(operators.sparkSession, path).count()
    return {"path": path, "rows": rows}


def read_registry_export(spark: SparkSession, path: str) -> DataFrame:
    """The exported registry read back as text (NULLs and empty fields as '')."""
    df = (spark.read.options(header="true", sep=",", quote='"', escape='"', encoding="UTF-8",
                             inferSchema="false", multiLine="true")
          .csv(path))
    return df.select(*[F.coalesce(F.col(f"`{c}`"), F.lit("")).alias(c) for c in df.columns])
