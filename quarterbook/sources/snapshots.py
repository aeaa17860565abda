"""Dated snapshots and per-quarter outputs.

A job's result is stored as ``<root>/<dataset>_<dd_mm_yyyy>``. Each run on a
day writes a new numbered copy inside that folder, and the newest finished copy
counts: a rerun replaces the day's snapshot once it is complete, and one that
dies leaves the copy before it in place. Consumers pick, per dataset, the snapshot whose name carries
the newest date: names without a real date rank lowest, ties go to the
greatest path, and modification times never matter.
"""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import date_stamp, parse_period, safe_partition_label, snapshot_date
from ..session import list_dir


COPY = "copy_"


def stamp(as_of: dt.date) -> str:
    return as_of.strftime("%d_%m_%Y")


def snapshot_path(root: str, dataset: str, as_of: dt.date) -> str:
    return f"{root.rstrip('/')}/{dataset}_{stamp(as_of)}"


def write_snapshot(df: DataFrame, root: str, dataset: str, as_of: dt.date) -> str:
    """Store a result as the newest copy of ``<dataset>_<dd_mm_yyyy>``; returns
    that folder, which ``current_copy`` and ``load_latest_snapshot`` read."""
    path = snapshot_path(root, dataset, as_of)
    number = max(_copies(df.sparkSession, path), default=0) + 1
    df.write.parquet(f"{path}/{COPY}{number}")
    return path


def _copies(spark: SparkSession, path: str) -> list[int]:
    numbers = (name.removeprefix(COPY) for name in list_dir(spark, path) if name.startswith(COPY))
    return sorted((int(n) for n in numbers if n.isdigit()), reverse=True)


def current_copy(spark: SparkSession, path: str) -> str | None:
    """The newest finished copy of a snapshot, or None. Spark's success mark ends a
    copy; a snapshot written as a plain Parquet folder is its own copy."""
    for folder in [f"{path}/{COPY}{number}" for number in _copies(spark, path)] + [path]:
        if "_SUCCESS" in list_dir(spark, folder):
            return folder
    return None


def snapshot_dates(catalog: DataFrame, col: str = "path") -> DataFrame:
    """Adds snapshot_date (first dd_mm_yyyy in the name when it is a real
    date, else NULL) and its stamp."""
    date = snapshot_date(col)
    return catalog.withColumn("snapshot_date", date).withColumn("stamp", date_stamp(F.col("snapshot_date")))


def snapshot_catalog(spark: SparkSession, root: str) -> DataFrame:
    """The entries directly under a folder as (path, name); a listing of file
    metadata, not data."""
    names = list_dir(spark, root)
    rows = [(f"{root.rstrip('/')}/{n}", n) for n in names if not n.startswith(("_", "."))]
    return spark.createDataFrame(rows, "path string, name string")


def latest_snapshots(catalog: DataFrame, datasets: Sequence[str], folder: str | None = None,
                     suffix: str = "", path_col: str = "path") -> DataFrame:
    """Per dataset, the entry with the greatest date in its name (undated
    entries rank lowest, ties broken by the greatest path).

    An entry belongs to a dataset when its name, the last path element,
    starts with '<dataset>_' and ends with ``suffix`` (case-sensitive); with
    ``folder`` only entries directly in that folder count.
    """
    path = F.col(path_col)
    name = F.element_at(F.split(path, "/"), -1)
    parent = F.regexp_extract(path, r"^(.*)/[^/]*$", 1)
    tagged = catalog.select(path.alias("path"), name.alias("_name"), parent.alias("_parent"))
    if folder is not None:
        tagged = tagged.where((F.col("_parent") == folder) | F.col("_parent").endswith("/" + folder))
    matches = None
    for ds in datasets:
        # both the prefix and the suffix are literal text
        part = tagged.where(F.col("_name").startswith(ds + "_") & F.col("_name").endswith(suffix)
                            ).withColumn("dataset", F.lit(ds))
        matches = part if matches is None else matches.unionByName(part)
    dated = matches.withColumn("snapshot_date", snapshot_date(F.col("_name")))
    best = dated.groupBy("dataset").agg(
        F.max_by(F.struct("path", "snapshot_date"),
                 F.struct(F.col("snapshot_date").isNotNull(), F.col("snapshot_date"), F.col("path"))
                 ).alias("best"))
    return best.select("dataset", F.col("best.path").alias("path"), F.col("best.snapshot_date").alias("snapshot_date"))


def load_latest_snapshot(spark: SparkSession, root: str, dataset: str) -> DataFrame:
    """Read the newest finished snapshot of a dataset under ``root``; fail
    naming the dataset when it has none. A folder without Spark's success mark
    is still being written, or its job died."""
    names = [n for n in list_dir(spark, root) if n.startswith(dataset + "_")]

    def rank(n: str):
        m = re.search(r"([0-9]{2})_([0-9]{2})_([0-9]{4})", n)
        if m:
            try:
                return (1, dt.date(int(m.group(3)), int(m.group(2)), int(m.group(1))), n)
            except ValueError:
                pass
        return (0, dt.date.min, n)

    for name in sorted(names, key=rank, reverse=True):
        copy = current_copy(spark, f"{root.rstrip('/')}/{name}")
        if copy is not None:
            return spark.read.parquet(copy)
    raise FileNotFoundError(f"no finished snapshot of dataset {dataset!r} under {root}")


def write_by_period(df: DataFrame, root: str, label_col: str = "period", key: str = "entity_id",
                    summary: bool = False, sanitize: bool = False) -> dict:
    """One output per quarter under ``<root>/by_period``, rows ordered by
    ``key`` (NULLs last), without the quarter column; the quarters are listed
    in date order, with their row counts, in the small ``<root>/_quarters``
    table. Unreadable labels sort after every quarter.

    Rows are range-partitioned on (year, quarter, label, key), so a large
    quarter spreads over several sorted files instead of one task. With
    ``summary`` an extra output, ``<root>/summary``, holds every quarter in
    date order. With ``sanitize`` the partition values are made safe names; of
    labels with one safe name the smallest gets it, and the others add a digest
    of the label, which makes them longer than any safe name.
    """
    year, quarter = parse_period(label_col)
    label = safe_partition_label(label_col) if sanitize else F.col(label_col)
    keyed = df.withColumns({"_year": year, "_quarter": quarter, "_label": label})
    if sanitize:
        owners = keyed.groupBy("_label").agg(F.min(label_col).alias("_owner"))
        own = F.when(F.col(label_col) == F.col("_owner"), F.col("_label")).otherwise(
            F.concat("_label", F.lit("__"), F.md5(label_col)))
        keyed = keyed.join(owners, on="_label", how="left").withColumn("_label", own).drop("_owner")
    order = [F.col("_year"), F.col("_quarter"), F.col(label_col), F.col(key).asc_nulls_last()]
    data_cols = [c for c in df.columns if c != label_col]
    # sorting on the output partition value first keeps the writer from
    # re-sorting, so each file stays ordered by key
    (keyed.repartitionByRange(*order)
     .select(*data_cols, F.col("_label").alias(label_col))
     .sortWithinPartitions(F.col(label_col), F.col(key).asc_nulls_last())
     .write.mode("overwrite").partitionBy(label_col).parquet(f"{root}/by_period"))
    quarters = keyed.groupBy(F.col(label_col).alias("period"), F.col("_label").alias("output"),
                             F.col("_year").alias("year"), F.col("_quarter").alias("quarter")
                             ).agg(F.count(F.lit(1)).alias("rows"))
    # one row per quarter: a bounded table, ranked in one partition
    w = Window.orderBy("year", "quarter", "period")
    (quarters.withColumn("seq", F.row_number().over(w))
     .write.mode("overwrite").parquet(f"{root}/_quarters"))
    out = {"by_period": f"{root}/by_period", "quarters": f"{root}/_quarters"}
    if summary:
        (keyed.repartitionByRange(*order).sortWithinPartitions(*order)
         .select(*df.columns).write.mode("overwrite").parquet(f"{root}/summary"))
        out["summary"] = f"{root}/summary"
    return out
