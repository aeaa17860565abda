"""Family jobs that write dated snapshots, and the consolidation that reads them.

Each family job stores its indicator table as ``<dataset>_<dd_mm_yyyy>`` and
reports its rows, operators and quarters. The consolidation picks the newest
snapshot of each dataset by the date in its name and joins the five; it fails
naming a dataset that has no snapshot, and writes nothing when the
premiums-minus-claims snapshot is empty.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from ..operators.relational import run_summary
from ..sources.snapshots import current_copy, load_latest_snapshot, write_by_period, write_snapshot
from .families import FAMILIES, STATEMENT_MEASURES, Family
from .statements import (consolidate_indicators, family_from_windowed, family_result, income_statement,
                         windowed_families)


def run_family(spark: SparkSession, moves: DataFrame, family: Family, out_root: str, as_of: dt.date) -> dict:
    """Write one family's dated snapshot (a same-day rerun replaces it) and
    report rows, distinct operators and distinct quarters."""
    path = current_copy(spark, write_snapshot(family_result(moves, family, as_of), out_root, family.dataset, as_of))
    summary = run_summary(spark.read.parquet(path)).collect()[0].asDict()
    return {"path": path, **summary}


def run_all_families(spark: SparkSession, moves: DataFrame, out_root: str, as_of: dt.date) -> dict:
    """The five dated family snapshots from one pass: the windowed aggregate of
    all families is stored once under ``<out>/_windowed`` and each family's
    table is cut from it, so the ledger is read once, not once per family."""
    staged = f"{out_root}/_windowed_{as_of.strftime('%d_%m_%Y')}"
    windowed_families(moves, as_of).write.mode("overwrite").parquet(staged)
    rows = spark.read.parquet(staged)
    done = {}
    for f in FAMILIES:
        path = current_copy(spark, write_snapshot(family_from_windowed(rows, f), out_root, f.dataset, as_of))
        done[f.dataset] = {"path": path, **run_summary(spark.read.parquet(path)).collect()[0].asDict()}
    return done


def consolidate_snapshots(spark: SparkSession, snapshot_root: str,
                          measures: Sequence[str] = STATEMENT_MEASURES) -> DataFrame:
    """The statement from the newest snapshot of each family dataset."""
    frames = {f.dataset: load_latest_snapshot(spark, snapshot_root, f.dataset) for f in FAMILIES}
    return consolidate_indicators(frames, measures)


def consolidate_from_snapshots(spark: SparkSession, moves: DataFrame, out_root: str, as_of: dt.date,
                               measures: Sequence[str] = STATEMENT_MEASURES, write: bool = True) -> dict:
    """Family snapshots, then the consolidated statement from the newest of each,
    written per quarter in date order unless the plan-result snapshot is empty."""
    runs = run_all_families(spark, moves, out_root, as_of)
    statement = consolidate_snapshots(spark, out_root, measures)
    result = {"families": runs, "statement": statement, "outputs": None}
    first = load_latest_snapshot(spark, out_root, FAMILIES[0].dataset)
    if write and not first.isEmpty():
        result["outputs"] = write_by_period(statement, f"{out_root}/statement")
    return result


def run_income_statement(spark: SparkSession, moves: DataFrame, out_root: str, as_of: dt.date) -> dict:
    """The one-pass statement: dated consolidated snapshot, one output per
    quarter in date order, and the run summary."""
    statement = income_statement(moves, as_of)
    path = current_copy(spark, write_snapshot(statement, out_root, "income_statement", as_of))
    stored = spark.read.parquet(path)
    outputs = write_by_period(stored, f"{out_root}/income_statement_by_period")
    summary = run_summary(stored).collect()[0].asDict()
    return {"path": path, "outputs": outputs, **summary}
