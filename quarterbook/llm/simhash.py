"""SimHash near-duplicates by bit-sliced comparison of fingerprints.

A text's fingerprint has a bit set where over half of its shingle hashes have
it. Equal fingerprints are merged first. Two fingerprints within ``radius``
bits agree in full on at least two of ``radius + 2`` stretches of their bits,
so only fingerprints that share a pair of stretches are compared. A comparison
stores one bit of many fingerprints side by side, adds the differing bits into
carry-save counters for all of them at once, and gives up on those that have
all passed the radius.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarterbook.llm.components import components
from quarterbook.llm.corpus import keep_rows, row_key, stored, whole_text

SEED = 42
CHUNK = 2048       # fingerprints of one key that are compared in one go; larger groups are split
LANES = 1024       # small groups are compared together up to this many


def fingerprint(text: str, shingle: int = 3) -> int:
    """64-bit SimHash over word shingles, A-Z in lower case; 0 for a text without words."""
    words = text.encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    parts = zip(*(words[i:] for i in range(shingle))) if len(words) > shingle else [words]
    digest, join = xxhash.xxh64_intdigest, b" ".join
    hashes = np.array([digest(join(p), SEED) for p in parts], dtype="<u8")
    ones = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 65536):
        part = hashes[start:start + 65536].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, row_key, bits): the fingerprint of every row as a signed bigint."""
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = np.array([fingerprint(t, shingle) for t in batch.column(2).to_pylist()], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(bits.view(np.int64))],
                                             names=["doc_id", "row_key", "bits"])

    text = whole_text(text_col)
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), row_key(text).alias("row_key"), text.alias("text"))
    return rows.mapInArrow(hashed, "doc_id long, row_key string, bits long")


def bit_planes(values: np.ndarray) -> np.ndarray:
    """Row b holds bit b of every value, 64 values to a word."""
    bits = np.unpackbits(values.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    lanes = np.zeros((64, -(-len(values) // 64) * 64), np.uint8)
    lanes[:, :len(values)] = bits.T
    return np.packbits(lanes, axis=1, bitorder="little").view("<u8")


def close_pairs(values: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions (i, j), i < j, of all values at most ``radius`` bits apart."""
    n, planes, full = len(values), bit_planes(values), np.uint64(0xFFFFFFFFFFFFFFFF)
    width, left, right = radius.bit_length(), [], []
    start_count = 2 ** width - 1 - radius  # a counter overflows with the first bit beyond the radius
    for first in range(0, n, 256):
        rows = np.arange(first, min(first + 256, n))
        lanes = np.arange(planes.shape[1] * 64)
        done = (lanes[None, :] <= rows[:, None]) | (lanes[None, :] >= n)
        out = np.packbits(done, axis=1, bitorder="little").view("<u8")
        counters = [np.full_like(out, full if start_count >> k & 1 else 0) for k in range(width)]
        for b in range(64):
            own = np.where(values[rows] >> np.uint64(b) & np.uint64(1), full, np.uint64(0))
            carry = planes[b][None, :] ^ own[:, None]
            for k in range(width):
                counters[k], carry = counters[k] ^ carry, counters[k] & carry
            out |= carry
            if b % 8 == 7:
                live = (out != full).any(axis=1)
                if not live.all():
                    rows, out, counters = rows[live], out[live], [c[live] for c in counters]
                if not len(rows):
                    break
        if len(rows):
            near = np.unpackbits(~out.view(np.uint8), axis=1, bitorder="little")
            i, j = np.nonzero(near)
            left.append(rows[i])
            right.append(j)
    none = np.zeros(0, np.int64)
    return np.concatenate([none, *left]), np.concatenate([none, *right])


def forest(n: int, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """For positions 0..n-1 linked by pairs (i, j): the smallest position in each one's component."""
    label = np.arange(n)
    while True:
        low = np.minimum(label[i], label[j])
        before = label.copy()
        np.minimum.at(label, i, low)
        np.minimum.at(label, j, low)
        np.minimum.at(label, before[i], low)
        np.minimum.at(label, before[j], low)
        label = label[label]
        if (label == before).all():
            return label


def _slabs(groups: Iterator[np.ndarray]) -> Iterator[np.ndarray]:
    waiting, size = [], 0
    for group in groups:
        if size and size + len(group) > LANES:
            yield np.unique(np.concatenate(waiting))
            waiting, size = [], 0
        waiting.append(group)
        size += len(group)
    if waiting:
        yield np.unique(np.concatenate(waiting))


def _candidates(bits: DataFrame, radius: int) -> DataFrame:
    """Lists of fingerprints that share a pair of stretches, at most about 2 * CHUNK in each."""
    stretches = radius + 2
    cuts = [64 * k // stretches for k in range(stretches + 1)]
    masks = [((1 << (hi - lo)) - 1) << lo for lo, hi in zip(cuts, cuts[1:])]
    keys = []
    for k, (a, b) in enumerate(combinations(masks, 2)):
        mask = a | b
        signed = mask - (1 << 64) if mask >> 63 else mask
        keys.append(F.struct(F.lit(k).alias("pair"), F.col("bits").bitwiseAND(F.lit(signed)).alias("shared")))
    keyed = bits.select("bits", F.explode(F.array(*keys)).alias("key")).select("bits", "key.*")
    sizes = keyed.groupBy("pair", "shared").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    sizes = stored(sizes.withColumn("chunks", F.ceil(F.col("n") / CHUNK).cast("int")), "simhash_keys")
    rows = keyed.join(sizes, ["pair", "shared"])
    own = F.pmod(F.xxhash64("bits"), F.col("chunks")).cast("int")
    rows = rows.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)))
    cell = ["pair", "shared", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high")]
    return rows.groupBy(*cell).agg(F.collect_list("bits").alias("group")).select("group")


def close_fingerprints(bits: DataFrame, radius: int) -> DataFrame:
    """Links (a, b) that join all distinct fingerprints at most ``radius`` bits apart into components."""
    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups = (np.asarray(g.values, dtype=np.int64) for batch in batches for g in batch.column(0))
        for slab in _slabs(groups):
            label = forest(len(slab), *close_pairs(slab.view(np.uint64), radius))
            linked = np.flatnonzero(label != np.arange(len(slab)))
            yield pa.RecordBatch.from_arrays([pa.array(slab[linked]), pa.array(slab[label[linked]])], names=["a", "b"])

    return _candidates(bits, radius).mapInArrow(compared, "a long, b long")


def near_duplicates(docs: DataFrame, shingle: int = 3, radius: int = 2, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: doc_id, fingerprint (16 hex digits), component_id, row_key, kept.

    Documents are linked when their fingerprints differ in ``radius`` bits or
    fewer; component_id is the smallest id reachable over links. Null texts
    count as empty; texts without words have fingerprint zero and are linked
    like any other. Texts with fewer words than a shingle are hashed whole.
    Null ids are ignored when the smallest is taken. ``kept`` marks one row
    per component. An empty table gives an empty result.
    """
    marked = stored(fingerprints(docs, shingle, id_col, text_col), "fingerprints")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row_key")).alias("first")
    distinct = stored(marked.groupBy("bits").agg(first), "distinct_fingerprints")
    groups = components(close_fingerprints(distinct.select("bits"), radius)).withColumnRenamed("node", "bits")
    labelled = stored(distinct.join(groups, "bits", "left")
                      .select("bits", "first", F.coalesce("component", "bits").alias("component")), "labels")
    smallest = labelled.groupBy("component").agg(F.min("first").alias("first"))
    roots = stored(labelled.drop("first").join(smallest, "component").drop("component"), "roots")
    joined = marked.join(roots, "bits")
    once = Window.partitionBy("doc_id", "row_key").orderBy("bits")
    is_first = F.col("doc_id").eqNullSafe(F.col("first.doc_id")) & (F.col("row_key") == F.col("first.row_key"))
    return joined.select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"),
                         F.col("first.doc_id").alias("component_id"), "row_key",
                         (is_first & (F.row_number().over(once) == 1)).alias("kept"))


def drop_near_duplicates(docs: DataFrame, shingle: int = 3, radius: int = 2) -> DataFrame:
    """The documents with one left of each group of near-duplicates."""
    return keep_rows(docs, near_duplicates(docs, shingle, radius).where("kept"))
