"""Exact deduplication by a 128-bit content hash, checked byte for byte.

Texts are equal when they are identical after every run of ASCII white space
became one space. Equal texts meet under their MD5. The smallest and the
largest text under one hash are compared byte for byte: if they are the same,
so are all between them, which needs no group in one task and moves a text at
most once per map task. Hashes that hold different texts are grouped again by
hash and text.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarterbook.llm.corpus import WHITE_SPACE, keep_rows, row_key, stored, whole_text


def normalised(text: Column) -> Column:
    return F.regexp_replace(text, WHITE_SPACE, " ")


def _stats(*more: Column) -> list[Column]:
    return [F.min("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"), *more]


def equal_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                content_hash: Callable[[Column], Column] = F.md5) -> DataFrame:
    """One row per row of ``docs`` with the group of equal texts it belongs to.

    Columns: doc_id, keep_id (smallest id of the group), group_size, kept,
    text_sha256 (of the normalised text), row_key (digest of the raw text).
    Null texts count as empty, and empty texts equal each other. A null id
    never wins against another id; where all ids of a group are null, keep_id
    is null. Of rows that repeat the kept id, one is kept. An empty table
    gives an empty result. Other columns of ``docs`` are not read.
    """
    raw = whole_text(text_col)
    rows = docs.select(F.col(id_col).alias("doc_id"), normalised(raw).alias("body"), row_key(raw).alias("row_key"))
    rows = rows.withColumn("hash", content_hash(F.col("body")))
    groups = rows.groupBy("hash").agg(*_stats(F.min("body").alias("low"), F.max("body").alias("high")))
    groups = stored(groups.select("hash", "keep_id", "group_size", (F.col("low") != F.col("high")).alias("mixed")),
                    "equal_texts")
    narrow = rows.select("doc_id", "row_key", "hash", F.sha2("body", 256).alias("text_sha256"))
    found = narrow.join(groups.where(~F.col("mixed")).drop("mixed"), "hash")
    mixed = groups.where("mixed").select("hash")
    if not mixed.isEmpty():
        apart = rows.join(mixed, "hash")
        texts = apart.groupBy("hash", "body").agg(*_stats())
        apart = apart.join(texts, ["hash", "body"]).withColumn("text_sha256", F.sha2("body", 256))
        found = found.unionByName(apart.select(*found.columns))
    first = Window.partitionBy("text_sha256", "doc_id").orderBy("row_key")
    kept = F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.row_number().over(first) == 1)
    return found.select("doc_id", "keep_id", "group_size", kept.alias("kept"), "text_sha256", "row_key")


def drop_equal_texts(docs: DataFrame) -> DataFrame:
    """The documents without later copies: of equal texts, the smallest doc_id stays."""
    return keep_rows(docs, equal_texts(docs).where("kept"))
