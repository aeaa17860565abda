"""Publishes the income statement as releases and reports what each one changes."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.snapshots import current_copy, load_latest_snapshot, write_snapshot
from .families import STATEMENT_MEASURES

RELEASE = "released_statement"
CHANGES = "statement_changes"


def statement_changes(old: DataFrame, new: DataFrame, measures: Sequence[str] = STATEMENT_MEASURES) -> DataFrame:
    """Every (entity_id, period) that only one statement has or whose measures differ.

    ``change`` is ``added``, ``removed`` or ``restated``; ``measures`` names
    those that differ in a restated row. Equal rows do not appear.
    """
    keys = ["entity_id", "period"]
    sides = [side.select(*keys, F.struct(*measures).alias(name)) for side, name in ((old, "old"), (new, "new"))]
    both = sides[0].join(sides[1], keys, "full")
    differ = F.array_compact(F.array(*[
        F.when(~F.col(f"old.{m}").eqNullSafe(F.col(f"new.{m}")), F.lit(m)) for m in measures]))
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("restated")
    restated = F.when(F.col("old").isNull() | F.col("new").isNull(), F.array().cast("array<string>")).otherwise(differ)
    return (both.select(*keys, change.alias("change"), restated.alias("measures"), F.col("old.net_result").alias("old_net_result"),
                        F.col("new.net_result").alias("new_net_result"))
            .where("change <> 'restated' OR size(measures) > 0"))


def released_statement(spark: SparkSession, root: str) -> DataFrame:
    """The statement that readers see: the newest complete release."""
    return load_latest_snapshot(spark, root, RELEASE)


def publish_statement(statement: DataFrame, root: str, as_of: dt.date) -> DataFrame:
    """Publish a statement as the release of a day, and return what it changes.

    The release appears to readers once it is complete; until then, and if the
    job dies, they see the one before it. Earlier releases stay. The changes
    are stored beside it under the same date; the first release has none.
    """
    spark = statement.sparkSession
    try:
        before = released_statement(spark, root)
    except FileNotFoundError:
        before = statement.limit(0)
    release = spark.read.parquet(current_copy(spark, write_snapshot(statement, root, RELEASE, as_of)))
    changes = statement_changes(before, release)
    return spark.read.parquet(current_copy(spark, write_snapshot(changes, root, CHANGES, as_of)))
