"""Audit of operator attributes while the enriched-movement sheet streams in."""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from ..plans.audit import AUDIT_FIELDS, sheet_attributes
from .ingest import MAX_FILE_AGE, run_stream

CONFLICT = "field string, entity_id bigint, samples array<string>"


def sheet_stream(spark: SparkSession, landing: str, schema, files_per_batch: int = 1000) -> DataFrame:
    """Sheet rows landing as Parquet files anywhere under ``landing``."""
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
            .option("maxFileAge", MAX_FILE_AGE).option("recursiveFileLookup", "true").parquet(landing))


def second_value(key: tuple, batches: Iterable[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Reports the first two distinct values of a field and operator, once.

    The state holds the first value, and from the report on whether there was
    one, so it never grows with the stream.
    """
    first, reported = state.get if state.exists else (None, False)
    if reported:
        return
    for batch in batches:
        for value in batch["value"].unique():
            if first is None:
                first = value
            elif value != first:
                state.update((first, True))
                yield pd.DataFrame({"field": [key[0]], "entity_id": [key[1]], "samples": [sorted([first, value])]})
                return
    state.update((first, False))


def attribute_conflicts(stream: DataFrame) -> DataFrame:
    """(field, entity_id, samples) of every operator with two trade names or two
    modalities, in the micro-batch that brings the second one, and only there.

    Ids and values are cleaned as in the audit of the whole sheet. Values are
    compared whatever their distance in the stream.
    """
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    values = F.inline(F.array(*[F.struct(F.lit(name).alias("field"), F.col(name).alias("value")) for name in AUDIT_FIELDS]))
    filled = sheet_attributes(stream).select("entity_id", values).where("entity_id IS NOT NULL AND value IS NOT NULL")
    return filled.groupBy("field", "entity_id").applyInPandasWithState(
        second_value, CONFLICT, "first string, reported boolean", "append", GroupStateTimeout.NoTimeout)


def audit_stream(stream: DataFrame, out_path: str, checkpoint: str, run_to_end: bool = True) -> StreamingQuery:
    """Append each conflict to ``out_path`` once, also over stops and restarts."""
    writer = (attribute_conflicts(stream).writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint).option("path", out_path))
    return run_stream(writer, run_to_end)
