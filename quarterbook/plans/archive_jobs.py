"""Jobs that start from landed archives and write their results.

Each archive is validated in full before any of its rows is emitted: a first
pass writes one status row per archive (read, unreadable, without CSV, or
discarded for a malformed line, with member and line counts), a second one the
raw lines of the sound archives. Later steps read the stored lines, which cuts
the lineage to the archives.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ..sources import archives as arch
from ..sources.ledger import movements
from ..sources.snapshots import current_copy, write_by_period, write_snapshot
from .enrichment import enriched_ledger, run_enrichment
from .operating import operating_result_from_enriched
from .snapshot_runs import run_all_families
from .statements import income_statement


def ingest_archives(spark: SparkSession, archives: DataFrame, out_root: str, members: str = "all",
                    validate: str = "read") -> dict:
    """Judge the archives into ``<out>/status`` (one row per archive, with a
    digest of its bytes), then write the sound ones' raw text lines to ``<out>/lines``."""
    parts = arch.archive_members(archives, members, validate)
    arch.archive_verdicts(parts).write.mode("overwrite").parquet(f"{out_root}/status")
    (arch.member_lines(parts, spark.read.parquet(f"{out_root}/status"))
     .write.mode("overwrite").parquet(f"{out_root}/lines"))
    return {"lines": f"{out_root}/lines", "status": f"{out_root}/status"}


def run_statement_from_archives(spark: SparkSession, archives: DataFrame, out_root: str,
                                as_of: dt.date) -> dict:
    """Archives to statement: ingest with status, the five dated family
    snapshots, the dated statement and one output per quarter in date order."""
    ingested = ingest_archives(spark, archives, f"{out_root}/ingest")
    lines = arch.as_ledger_lines(spark.read.parquet(ingested["lines"]))
    moves = movements(lines, keep_unidentified=True)
    families = run_all_families(spark, moves, f"{out_root}/snapshots", as_of)
    statement = income_statement(moves, as_of)
    path = current_copy(spark, write_snapshot(statement, f"{out_root}/snapshots", "income_statement", as_of))
    outputs = write_by_period(spark.read.parquet(path), f"{out_root}/statement")
    return {"status": ingested["status"], "families": families, "statement": path, "outputs": outputs}


def run_enrichment_from_archives(spark: SparkSession, archives: DataFrame, operators: DataFrame,
                                 out_root: str, as_of: dt.date) -> dict:
    """First CSV member of each valid archive, enriched and written as the dated
    snapshot (nothing when a source or the join is empty)."""
    ingested = ingest_archives(spark, archives, f"{out_root}/ingest", members="first")
    lines = arch.as_ledger_lines(spark.read.parquet(ingested["lines"]))
    return run_enrichment(spark, lines, operators, f"{out_root}/snapshots", as_of)


def run_operating_result_from_ledger(spark: SparkSession, lines: DataFrame, operators: DataFrame,
                                     out_root: str) -> dict:
    """Enrichment, the audit gate (raising before any output), then one output
    per quarter in date order and a summary of all quarters."""
    result = operating_result_from_enriched(enriched_ledger(lines, operators), gate=True)
    return write_by_period(result, out_root, label_col="period", key="entity_id", summary=True, sanitize=True)
