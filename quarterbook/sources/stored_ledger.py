"""The cleaned ledger, stored once and kept current quarter by quarter.

Statement jobs read typed movements from here instead of parsing raw text
again. A refresh compares each quarter's raw lines with those that it was
stored from, by a digest, and writes only the quarters that differ. What it
writes goes to a new folder; a small index then names the folder that holds each
quarter. Readers follow the newest finished index, so a refresh that dies
changes nothing for them, and the next one does its work again.

    <root>/data/run=<id>/period=<quarter>/   cleaned lines, unusable ids included
    <root>/index/<number>/                   one row per quarter

Folders of replaced quarters stay until someone removes them. One refresh runs
at a time.
"""

from __future__ import annotations

import uuid
from collections import defaultdict
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import MONEY
from ..session import list_dir
from .ledger import CLEAN_LEDGER_COLUMNS, RAW_LEDGER_SCHEMA, clean_ledger

INDEX = f"period string, digest string, lines bigint, movement {MONEY}, run string"
REPORT = f"period string, status string, lines_before bigint, lines_after bigint, movement {MONEY}"


def quarter_digests(lines: DataFrame) -> DataFrame:
    """(period, digest): equal digests mean the same raw lines, each as often, in any order.

    A line's hash covers every column; a quarter's digest holds the number of
    its lines and the sums of two hashes, so no line has to be sorted.
    """
    values = [part for name in sorted(lines.columns) for part in (F.col(f"`{name}`").isNull(), F.col(f"`{name}`"))]
    sums = [F.sum(F.xxhash64(F.lit(seed), *values).cast("decimal(20,0)")).cast("string") for seed in (1, 2)]
    return lines.groupBy("period").agg(F.concat_ws(" ", F.count(F.lit(1)).cast("string"), *sums).alias("digest"))


def _index_numbers(spark: SparkSession, root: str) -> list[int]:
    return sorted((int(name) for name in list_dir(spark, f"{root}/index") if name.isdigit()), reverse=True)


def read_index(spark: SparkSession, root: str) -> DataFrame:
    """One row per stored quarter; no rows if nothing was ever stored."""
    for number in _index_numbers(spark, root):
        if "_SUCCESS" in list_dir(spark, f"{root}/index/{number}"):
            return spark.read.schema(INDEX).parquet(f"{root}/index/{number}")
    return spark.createDataFrame([], INDEX)


def _one_of(col: Column, values: list) -> Column:
    known = col.isin([v for v in values if v is not None])
    return known | col.isNull() if None in values else known


def read_stored_ledger(spark: SparkSession, root: str, keep_unidentified: bool = False) -> DataFrame:
    """The stored ledger with the columns of ``clean_ledger``; filters on ``period`` prune its folders.

    ``keep_unidentified`` adds the lines without a usable id, which count when
    the statement looks for the newest quarters.
    """
    quarters = defaultdict(list)   # at most one entry per quarter
    for row in read_index(spark, root).where("run IS NOT NULL").collect():
        quarters[row.run].append(row.period)
    schema = clean_ledger(spark.createDataFrame([], RAW_LEDGER_SCHEMA)).schema.add("run", "string")
    if not quarters:
        return spark.createDataFrame([], schema).select(*CLEAN_LEDGER_COLUMNS)
    stored = (spark.read.schema(schema).option("basePath", f"{root}/data")
              .parquet(*[f"{root}/data/run={run}" for run in quarters]))
    current = reduce(Column.__or__, [(F.col("run") == run) & _one_of(F.col("period"), periods)
                                     for run, periods in quarters.items()])
    rows = stored.where(current)
    return (rows if keep_unidentified else rows.where("entity_id IS NOT NULL")).select(*CLEAN_LEDGER_COLUMNS)


def refresh_stored_ledger(lines: DataFrame, root: str) -> DataFrame:
    """Bring the stored ledger in line with the raw ``lines``; a row per quarter says what was done.

    ``status`` is ``new``, ``changed`` or ``unchanged``; ``lines_before`` and
    ``lines_after`` count the quarter's cleaned lines, ``movement`` sums them.
    Stored quarters that have no raw line any more leave the ledger.
    """
    spark = lines.sparkSession
    # both hold one row per quarter
    before = {row.period: row for row in read_index(spark, root).collect()}
    digests = {row.period: row.digest for row in quarter_digests(lines).collect()}
    stale = [period for period, digest in digests.items() if period not in before or before[period].digest != digest]
    after = {period: tuple(row) for period, row in before.items() if period in digests}
    if stale:
        run = uuid.uuid4().hex
        cleaned = clean_ledger(lines.where(_one_of(F.col("period"), stale)), keep_unidentified=True)
        cleaned.hint("rebalance", "period").write.partitionBy("period").parquet(f"{root}/data/run={run}")
        written = spark.read.schema(cleaned.schema).parquet(f"{root}/data/run={run}")
        identified = F.col("entity_id").isNotNull()
        sums = written.groupBy("period").agg(F.count_if(identified).alias("lines"), F.coalesce(
            F.sum(F.when(identified, F.col("movement"))), F.lit(0)).cast(MONEY).alias("movement"))
        after |= {row.period: (row.period, digests[row.period], row.lines, row.movement, run) for row in sums.collect()}
    if stale or len(after) < len(before):
        number = max(_index_numbers(spark, root), default=0) + 1
        spark.createDataFrame(list(after.values()), INDEX).coalesce(1).write.parquet(f"{root}/index/{number}")
    report = []
    for period, (_, _, lines_after, movement, _) in after.items():
        status = "new" if period not in before else "changed" if period in stale else "unchanged"
        report.append((period, status, before[period].lines if period in before else 0, lines_after, movement))
    return spark.createDataFrame(report, REPORT)
