"""The corpus operators applied to the tables of a folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterbook.llm import (byte_bpe, collocations, exact_dedup, line_rules, mixing, packing,
                             quality_model, resharding, search, simhash, toxicity)
from quarterbook.llm.corpus import documents, whole_text
from quarterbook.sources.tables import read_table


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its group of equal texts and whether it stays."""
    return exact_dedup.equal_texts(documents(spark, tables_dir)).drop("row_key")


def simhash_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its fingerprint and the smallest id among its near-duplicates."""
    return simhash.near_duplicates(documents(spark, tables_dir)).drop("row_key", "kept")


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its quality score, learnt from the table ``labels``."""
    labels = read_table(spark, tables_dir, "labels")
    return quality_model.score_quality(documents(spark, tables_dir), labels).drop("row_key")


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its toxicity score, learnt from the table ``labels``."""
    labels = read_table(spark, tables_dir, "labels")
    return toxicity.score_toxicity(documents(spark, tables_dir), labels).drop("row_key")


def tokenizer_file(name: str) -> str:
    """A file in the folder of public tokenizers that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's token pieces with their places in sequences of 1024 tokens."""
    return packing.pack(documents(spark, tables_dir), tokenizer_file("byte_bpe_50k.tiktoken"))


def quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's counts and whether enough of it is left after line cleaning."""
    return line_rules.judge(documents(spark, tables_dir)).drop("clean_text")


def bpe_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the bytes they decode to."""
    out = byte_bpe.encode_and_decode(documents(spark, tables_dir), tokenizer_file("byte_bpe_50k.tiktoken"))
    return out.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"),
                      F.sha2("decoded", 256).alias("decoded_sha256"))


def balanced_shards(spark: SparkSession, tables_dir: str, shards: int = 16) -> DataFrame:
    """Every document's place in 16 shards of near equal bytes, read from the shards as they were written.

    The table's data files are the old layout: a file belongs to the shard
    that its name's checksum gives.
    """
    file_shard = F.pmod(F.crc32(F.col("_metadata.file_name")), F.lit(shards)).cast("int")
    docs = documents(spark, tables_dir).select(
        "*", file_shard.alias("file_shard"), F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"))
    text = whole_text()
    return resharding.reshard(docs, "file_shard", shards).select(
        "doc_id", (F.octet_length(text).cast("long") + 1).alias("size"), F.crc32(text).alias("text_crc32"),
        F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "old_shard")


def mixed_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document a mix of 1.5 times the corpus takes, sources weighed 3, 1, 2 in turn."""
    return mixing.mix(documents(spark, tables_dir)).drop("source", "copies")


def benchmark_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents nearest to each text of the table ``benchmark``, by their words."""
    return search.search(documents(spark, tables_dir), read_table(spark, tables_dir, "benchmark"))


def frequent_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2000 phrases of every language whose words belong together most."""
    return collocations.collocations(documents(spark, tables_dir))
