"""Summaries of any range of quarters from one small stored summary per quarter.

A quarter's summary holds its number of lines and summed movement, a
HyperLogLog sketch of its operators and a KLL sketch of its movements. Sketches
of several quarters merge into the sketch of all their lines, so a range is
answered without reading the ledger: operators within about 1% of their number,
quantiles within about half a percent of the lines' ranks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import MONEY
from ..session import list_dir
from ..sources.stored_ledger import read_index, read_stored_ledger

OPERATOR_BITS = 14    # 2^14 registers: a standard error of 0.8%
QUANTILE_SIZE = 800   # about 20 KB a quarter
SUMMARY = (f"period string, year int, quarter int, run string, lines bigint, movement {MONEY}, operators binary, "
           "movements binary")


def read_summaries(spark: SparkSession, root: str) -> DataFrame:
    """The newest finished summaries beside the stored ledger, one row per quarter."""
    numbers = sorted((int(n) for n in list_dir(spark, f"{root}/summaries") if n.isdigit()), reverse=True)
    for number in numbers:
        if "_SUCCESS" in list_dir(spark, f"{root}/summaries/{number}"):
            return spark.read.schema(SUMMARY).parquet(f"{root}/summaries/{number}")
    return spark.createDataFrame([], SUMMARY)


def refresh_summaries(spark: SparkSession, root: str) -> list[str]:
    """Summarise the quarters of the stored ledger that were rewritten since the last time; returns them.

    The summaries of the other quarters are taken over as they are.
    """
    index, stored = read_index(spark, root), read_summaries(spark, root)
    current = {row.period: row.run for row in index.where("lines > 0").collect()}   # one row per quarter
    known = {row.period: row.run for row in stored.select("period", "run").collect()}
    stale = [period for period, run in current.items() if known.get(period) != run]
    if not stale and len(known) == len(current):
        return []
    # movements in cents; the few beyond 64 bits count as the largest or smallest
    cents = F.expr("coalesce(try_cast(movement * 100 AS BIGINT), IF(movement < 0, -9223372036854775807, 9223372036854775807))")
    lines = read_stored_ledger(spark, root).where(F.col("period").isin(stale))
    fresh = lines.groupBy("period", "year", "quarter").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("movement").cast(MONEY).alias("movement"),
        F.hll_sketch_agg("entity_id", OPERATOR_BITS).alias("operators"),
        F.kll_sketch_agg_bigint(F.when(F.col("movement").isNotNull(), cents), QUANTILE_SIZE).alias("movements"))
    columns = [part.split()[0] for part in SUMMARY.split(", ")]
    fresh = fresh.join(index.select("period", "run"), "period").select(*columns)
    kept = stored.join(index.select("period", "run"), ["period", "run"], "left_semi").select(*columns)
    number = max((int(n) for n in list_dir(spark, f"{root}/summaries") if n.isdigit()), default=0) + 1
    fresh.unionByName(kept).coalesce(1).write.parquet(f"{root}/summaries/{number}")
    return stale


def range_summaries(summaries: DataFrame) -> DataFrame:
    """One row for every pair of quarters, first not later than last, over all lines between and in them."""
    # one row per quarter
    in_order = Window.orderBy(F.asc_nulls_last("year"), F.asc_nulls_last("quarter"), "period")
    placed = summaries.select("*", F.row_number().over(in_order).alias("place"), F.count(F.lit(1)).over(Window.partitionBy(F.lit(1))).alias("n"))
    spans = placed.withColumn("first", F.explode(F.sequence(F.lit(1), "place"))).withColumn("last", F.explode(F.sequence("place", "n")))
    merged = spans.groupBy("first", "last").agg(
        F.min_by("period", "place").alias("first_period"), F.max_by("period", "place").alias("last_period"),
        F.sum("lines").alias("lines"), F.hll_sketch_estimate(F.hll_union_agg("operators")).alias("filers"),
        F.sum("movement").cast(MONEY).alias("movement"), F.kll_merge_agg_bigint("movements").alias("movements"))
    quantiles = [(F.kll_sketch_get_quantile_bigint("movements", F.lit(q)).cast("decimal(38,2)") / 100).cast(MONEY).alias(name)
                 for q, name in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75"))]
    return merged.select("first_period", "last_period", "lines", "filers", "movement", *quantiles)
