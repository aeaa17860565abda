"""Headed tables: Parquet folders and CSV files."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from ..session import run_dir


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A named table stored as ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(tables_dir, name))


def read_headed_csv(spark: SparkSession, path: str, rename: Callable[[DataFrame], DataFrame] = lambda df: df,
                    **options) -> DataFrame:
    """A CSV file or a folder of them, each file's columns matched by its own header.

    Spark applies one header to all files that it reads together, so files are
    read in groups that share their header; the groups are joined by column
    name, after ``rename``, with NULL where a file lacks a column. Headers are
    read one small job a file.
    """
    settings = {"header": "true", "quote": '"', "enforceSchema": "false"} | options
    groups: dict[tuple[str, ...], list[str]] = {}
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path).select("path")
    for row in files.orderBy("path").toLocalIterator():
        header = spark.read.options(**settings | {"inferSchema": "false"}).csv(row.path).columns
        groups.setdefault(tuple(header), []).append(row.path)
    parts = [rename(spark.read.options(**settings).csv(paths)) for paths in groups.values()]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)


def scan_table(spark: SparkSession, path: str, fmt: str = "parquet", **options) -> DataFrame:
    """A headed table with its own types (Parquet) or inferred types (CSV).

    Where CSV files of one folder give a column different types, it is text.
    """
    if fmt == "csv":
        return read_headed_csv(spark, path, **{"inferSchema": "true", "escape": '"'} | options)
    return spark.read.format(fmt).options(**options).load(path)


def stored_once(df: DataFrame, label: str) -> DataFrame:
    """The rows written to a new folder under the shared folder and read back.

    They are computed once however often they are used, survive lost executors,
    and later joins know their size.
    """
    path = run_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
