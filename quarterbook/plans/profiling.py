"""Profile of a people sheet.

The sheet is deduplicated on the person document (first sheet row wins, all
NULL documents forming one group), rows missing the document or the age are
dropped, and the numeric columns are summarised: totals and means, the five
largest values, sums per plan or per age band, and summary statistics with
exact or approximate quartiles.

Exact quartiles are selected by rank without gathering a column into one task:
values are range-partitioned and sorted across the cluster, each row's global
rank is its partition's offset plus its position in the partition, and only
the rows at the needed ranks are kept.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import AGE_BANDS, age_band
from ..operators.relational import (column_totals, dedup_first, drop_incomplete, group_sum,
                                    numeric_columns, top_values)
from ..session import ensure_checkpoint_dir

QUARTILES = (0.25, 0.5, 0.75)


def profiled_people(people: DataFrame, key: str = "cpf", order: str = "linha",
                    required: Sequence[str] = ("cpf", "idade")) -> DataFrame:
    """Deduplicate on ``key`` keeping the first row in ``order``, then drop
    rows with a NULL in any required column (so a person whose first row lacks
    an age is lost)."""
    first = dedup_first(people, key, order)
    need = [c for c in required if c in first.columns]
    return drop_incomplete(first, need)


def numeric_schema(df: DataFrame) -> DataFrame:
    """position (1-based) and name of every numeric column, in schema order."""
    spark = df.sparkSession
    rows = [(i, name) for i, name in enumerate(numeric_columns(df), start=1)]
    return spark.createDataFrame(rows, "position int, name string")


def with_age_band(people: DataFrame, col: str = "idade") -> DataFrame:
    label, order = age_band(col)
    return people.withColumns({"band": label, "band_order": order})


def age_band_table(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(list(AGE_BANDS), "band string, band_order int")


def group_sum_by_plan(profiled: DataFrame, measure: str = "mensalidade", group: str = "plano") -> DataFrame:
    """Sum of the measure per non-NULL plan (0 when a plan has no values)."""
    return group_sum(profiled, group, measure).select(group, "total")


def group_sum_by_age_band(profiled: DataFrame, measure: str = "mensalidade", age: str = "idade") -> DataFrame:
    """Sum of the measure per age band; all three bands appear, empty ones with 0."""
    banded = with_age_band(profiled, age)
    bands = age_band_table(profiled.sparkSession)
    out = group_sum(banded.where(F.col("band").isNotNull()), "band", measure, groups=bands)
    return out.select("band", "band_order", "total")


def group_sum_auto(profiled: DataFrame, measure: str = "mensalidade") -> DataFrame:
    """By plan when the sheet has a plan column, else by age band."""
    if "plano" in profiled.columns:
        return group_sum_by_plan(profiled, measure).withColumnRenamed("plano", "group")
    return group_sum_by_age_band(profiled, measure).select(F.col("band").alias("group"), "total")


def _stack(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    return (df.select(*[F.col(c).cast("double").alias(c) for c in cols])
            .unpivot([], list(cols), "column", "value").where(F.col("value").isNotNull()))


def _moments(stacked: DataFrame) -> DataFrame:
    return stacked.groupBy("column").agg(
        F.count(F.lit(1)).alias("count"), F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"), F.min("value").alias("min"), F.max("value").alias("max"))


def exact_quantiles(stacked: DataFrame, probs: Sequence[float] = QUARTILES) -> DataFrame:
    """Exact quantiles with linear interpolation (position (n-1)p, 0-based)
    per ``column`` of a (column, value) table, as one row per column with a
    ``q<i>`` field per probability.

    The values are range-partitioned on (column, value, row id), sorted within
    partitions, tagged with their partition and a position id, and
    checkpointed so every read sees the same rows. The per-(column, partition)
    counts - one row per partition and column, not data - give each
    partition's rank offset; a needed rank then names one row exactly, and
    only those rows (two per quantile) are read back.
    """
    spark = stacked.sparkSession
    ensure_checkpoint_dir(spark)
    # a row id taken before the shuffle breaks ties, so the range bounds can
    # split a run of one value that holds a large share of the rows
    tagged = stacked.withColumn("_tie", F.monotonically_increasing_id())
    ordered = (tagged.repartitionByRange("column", "value", "_tie")
               .sortWithinPartitions("column", "value", "_tie")
               .withColumn("_pid", F.spark_partition_id())
               .withColumn("_mid", F.monotonically_increasing_id()))
    fixed = ordered.checkpoint(eager=True)
    parts = (fixed.groupBy("column", "_pid")
             .agg(F.count(F.lit(1)).alias("_c"), F.min("_mid").alias("_m0")).collect())
    runs: dict[str, list] = {}
    for row in sorted(parts, key=lambda r: (r["column"], r["_pid"])):
        runs.setdefault(row["column"], []).append((row["_c"], row["_m0"]))

    def row_id(column: str, rank: int) -> int:
        offset = 0
        for count, first in runs[column]:
            if rank < offset + count:
                return first + (rank - offset)
            offset += count
        raise IndexError(rank)

    plan = {}
    for column, chunks in runs.items():
        n = sum(c for c, _ in chunks)
        plan[column] = []
        for p in probs:
            pos = (n - 1) * p
            lo = int(pos // 1)
            hi = min(lo + 1, n - 1)
            plan[column].append((row_id(column, lo), row_id(column, hi), pos - lo))
    wanted = sorted({(c, i) for c, picks in plan.items() for lo, hi, _ in picks for i in (lo, hi)})
    schema = "column string, " + ", ".join(f"q{i} double" for i in range(len(probs)))
    if not wanted:
        return spark.createDataFrame([], schema)
    keys = spark.createDataFrame(wanted, "column string, _mid bigint")
    values = {(r["column"], r["_mid"]): r["value"]
              for r in fixed.join(F.broadcast(keys), on=["column", "_mid"]).select("column", "_mid", "value")
              .collect()}
    rows = []
    for column, picks in plan.items():
        qs = [values[(column, lo)] + (values[(column, hi)] - values[(column, lo)]) * frac for lo, hi, frac in picks]
        rows.append((column, *qs))
    return spark.createDataFrame(rows, schema)


def describe_numeric(df: DataFrame, cols: Sequence[str] | None = None, approx: bool = False,
                     accuracy: int = 10000) -> DataFrame:
    """count, mean, sample std, min, quartiles and max of each numeric column
    over its non-NULL values. Quartiles are exact (interpolated) or, with
    ``approx``, values of the column within about 1/accuracy of the rank."""
    cols = list(cols if cols is not None else numeric_columns(df))
    stacked = _stack(df, cols)
    moments = _moments(stacked)
    if approx:
        qs = stacked.groupBy("column").agg(F.percentile_approx("value", list(QUARTILES), accuracy).alias("_q"))
        quart = qs.select("column", *[F.col("_q")[i].alias(f"q{i}") for i in range(len(QUARTILES))])
    else:
        quart = exact_quantiles(stacked, QUARTILES)
    order = df.sparkSession.createDataFrame([(c, i) for i, c in enumerate(cols)], "column string, _o int")
    return (order.join(moments, on="column", how="left").join(quart, on="column", how="left")
            .orderBy("_o")
            .select("column", F.coalesce("count", F.lit(0)).cast("bigint").alias("count"), "mean", "std", "min", F.col("q0").alias("p25"),
                    F.col("q1").alias("p50"), F.col("q2").alias("p75"), "max"))


def profile_table(people: DataFrame, measure: str = "mensalidade") -> DataFrame:
    """The whole profile as one long table: section, column, stat, value.

    Sections: totals (sum, mean), top (1..5), group (sum per plan or band) and
    describe (the summary statistics).
    """
    ensure_checkpoint_dir(people.sparkSession)
    prof = profiled_people(people).checkpoint(eager=True)   # read by every section
    cols = numeric_columns(prof)
    totals = column_totals(prof, cols).select(
        F.lit("totals").alias("section"), "column",
        F.explode(F.array(F.struct(F.lit("sum").alias("stat"), F.col("total").alias("value")),
                          F.struct(F.lit("mean").alias("stat"), F.col("mean").alias("value")))).alias("s"))
    totals = totals.select("section", "column", "s.stat", "s.value")
    top = top_values(prof, cols).select(F.lit("top").alias("section"), "column",
                                        F.col("position").cast("string").alias("stat"), "value")
    groups = group_sum_auto(prof, measure).select(F.lit("group").alias("section"), F.lit(measure).alias("column"),
                                                  F.col("group").cast("string").alias("stat"),
                                                  F.col("total").alias("value"))
    desc = describe_numeric(prof, cols)
    stats = ["count", "mean", "std", "min", "p25", "p50", "p75", "max"]
    described = desc.select(F.lit("describe").alias("section"), "column",
                            F.explode(F.array(*[F.struct(F.lit(s).alias("stat"), F.col(s).cast("double").alias("value"))
                                                for s in stats])).alias("s")
                            ).select("section", "column", "s.stat", "s.value")
    return totals.unionByName(top).unionByName(groups).unionByName(described)


def run_profile(people: DataFrame, path: str, measure: str = "mensalidade") -> dict:
    """Write the whole profile (totals, top values, grouped sums, summary
    statistics) as one Parquet table at ``path``, replacing an earlier one,
    and report the profiled row count."""
    profile_table(people, measure).write.mode("overwrite").parquet(path)
    return {"path": path, "profiled_rows": profiled_people(people).count()}
