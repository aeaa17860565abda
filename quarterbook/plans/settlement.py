"""Settles the trade names and modalities of the enriched-movement sheet, so that its audit passes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import parse_period
from ..functions.periods import UNPARSED_YEAR
from .audit import AUDIT_FIELDS, sheet_attributes
from .operating import run_operating_result


def settle_attributes(sheet: DataFrame, history: DataFrame) -> DataFrame:
    """Every sheet row with a readable id, its trade name and modality replaced by the operator's settled ones.

    Each field is settled on its own: the newest registration that gives it
    decides, or else the operator's newest quarter in the sheet, where the
    smallest value wins and unreadable quarters count as oldest. ``corrected``
    marks rows whose own value was another one.
    """
    year, quarter = parse_period("trimestre")
    place = F.when(year < UNPARSED_YEAR, year * 4 + quarter).otherwise(0)
    rows = sheet_attributes(sheet, also=("trimestre", "cd_conta_contabil", "diferenca", place.alias("_place"))).where(
        "entity_id IS NOT NULL")
    registered = history.groupBy("entity_id").agg(*[
        F.max_by(name, F.when(F.col(name).isNotNull(), F.col("valid_from"))).alias(f"_registered_{name}") for name in AUDIT_FIELDS])
    # the smallest value of each quarter first, then the newest quarter's
    by_quarter = rows.groupBy("entity_id", "_place").agg(*[F.min(name).alias(name) for name in AUDIT_FIELDS])
    filed = by_quarter.groupBy("entity_id").agg(*[
        F.max_by(name, F.when(F.col(name).isNotNull(), F.col("_place"))).alias(f"_filed_{name}") for name in AUDIT_FIELDS])
    settled = filed.join(registered, "entity_id", "left").select("entity_id", *[
        F.coalesce(f"_registered_{name}", f"_filed_{name}").alias(f"_settled_{name}") for name in AUDIT_FIELDS])
    joined = rows.join(settled, "entity_id", "left")
    same = [F.col(name).eqNullSafe(F.col(f"_settled_{name}")) for name in AUDIT_FIELDS]
    return joined.select("entity_id", *[F.col(f"_settled_{name}").alias(name) for name in AUDIT_FIELDS], "trimestre",
                         "cd_conta_contabil", "diferenca", (~(same[0] & same[1])).alias("corrected"))


def publish_settled_result(spark: SparkSession, settled: DataFrame, out_root: str) -> dict:
    """Write the settled sheet, then its operating result: the audit gate, one
    output per quarter in date order, and a summary."""
    path = f"{out_root}/settled_sheet"
    settled.write.mode("overwrite").parquet(path)
    sheet = spark.read.parquet(path).withColumnsRenamed(
        {"entity_id": "registro_operadora", "trade_name": "nome_fantasia", "modality": "modalidade"})
    return {"sheet": path, **run_operating_result(spark, sheet, f"{out_root}/operating_result")}
