"""Packing of tokenised documents into fixed-length sequences by minimum bin slack.

Only how many pieces there are of each length decides which lengths share a
sequence, so the plan is made from that small histogram: subset sums over the
lengths still available, kept as one bit set per length, give the fullest
combination for the next sequence, which is then taken as often as the
histogram allows. Pieces are numbered within their length by counts per block
and take their places from the plan; no length is gathered in one task.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarterbook.llm.corpus import row_key, stored, whole_text
from quarterbook.llm.ranks import encoding

CAPACITY = 1024
BLOCKS = 4096          # pieces of one length are numbered in so many blocks


def pieces(docs: DataFrame, ranks_path: str, end_id: int = 2, capacity: int = CAPACITY,
           id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, row_key, piece, start, length, ids_crc32) of every document's tokens, end mark included.

    A document longer than ``capacity`` is cut into full pieces; what does not
    fill one comes first.
    """
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoding(ranks_path)
        for batch in batches:
            rows, numbers = [], []
            for row, text in enumerate(batch.column(2).to_pylist()):
                data = np.array(encoder.encode_ordinary(text), "<u4").tobytes() + end
                total = len(data) // 4
                stops = range((total - 1) % capacity + 1, total + 1, capacity)
                start = 0
                for piece, stop in enumerate(stops):
                    rows.append(row)
                    numbers.append((piece, start, stop - start, zlib.crc32(data[4 * start:4 * stop])))
                    start = stop
            owners = pa.array(rows, pa.int32())
            columns = np.array(numbers, np.int64).reshape(-1, 4).T
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(owners), batch.column(1).take(owners), pa.array(columns[0].astype(np.int32)),
                 *(pa.array(c) for c in columns[1:])],
                names=["doc_id", "row_key", "piece", "start", "length", "ids_crc32"])

    text = whole_text(text_col)
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), row_key(text).alias("row_key"), text.alias("text"))
    return rows.mapInArrow(cut, "doc_id long, row_key string, piece int, start long, length long, ids_crc32 long")


def fullest(counts: dict[int, int], capacity: int) -> dict[int, int]:
    """The combination of available lengths with the largest sum within ``capacity``: length -> how many.

    The largest length always takes part, so that hard pieces go first.
    """
    first = max(counts)
    lengths = sorted(counts, reverse=True)
    reach, steps = 1 << first, []
    within = (1 << capacity + 1) - 1
    for length in lengths:
        left = min(counts[length] - (length == first), (capacity - first) // length)
        size = 1
        while left > 0:
            many = min(size, left)
            steps.append((length, many, reach))
            reach |= reach << length * many & within
            left, size = left - many, size * 2
        if reach >> capacity & 1:
            break
    total, chosen = reach.bit_length() - 1, {first: 1}
    for length, many, before in reversed(steps):
        if not before >> total & 1:
            total -= length * many
            chosen[length] = chosen.get(length, 0) + many
    return chosen


def plan(counts: dict[int, int], capacity: int = CAPACITY) -> list[tuple[int, int, int, int, int, int]]:
    """Rows (length, first, last, sequence, each, offset): pieces numbered ``first`` to ``last`` of a length
    fill sequences from ``sequence`` on, ``each`` to a sequence, side by side from ``offset``."""
    left, taken, rows, sequence = {k: n for k, n in counts.items() if n}, dict.fromkeys(counts, 0), [], 0
    while left:
        chosen = fullest(left, capacity)
        times = min(left[length] // many for length, many in chosen.items())
        offset = 0
        for length, many in chosen.items():
            rows.append((length, taken[length], taken[length] + many * times - 1, sequence, many, offset))
            taken[length] += many * times
            offset += length * many
            left[length] -= many * times
            if not left[length]:
                del left[length]
        sequence += times
    return rows


def _numbered(rows: DataFrame) -> DataFrame:
    """Each row's number within its length, counted from 0."""
    rows = rows.withColumn("block", F.pmod(F.xxhash64("doc_id", "row_key", "piece"), F.lit(BLOCKS)).cast("int"))
    before = Window.partitionBy("length").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    sizes = rows.groupBy("length", "block").agg(F.count(F.lit(1)).alias("n"))
    offsets = sizes.select("length", "block", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    inside = Window.partitionBy("length", "block").orderBy("doc_id", "row_key", "piece")
    return (rows.withColumn("within", F.row_number().over(inside) - 1).join(offsets, ["length", "block"])
            .withColumn("number", F.col("before") + F.col("within")).drop("block", "before", "within"))


def pack(docs: DataFrame, ranks_path: str, end_id: int = 2, capacity: int = CAPACITY, id_col: str = "doc_id",
         text_col: str = "text") -> DataFrame:
    """One row per piece: doc_id, piece, start, length, ids_crc32, sequence_id, offset.

    Null texts count as empty and give one piece that holds the end mark.
    Repeated rows and null ids are packed like any other row. An empty table
    gives an empty result. Other columns of ``docs`` are not read.
    """
    cut = stored(pieces(docs, ranks_path, end_id, capacity, id_col, text_col), "pieces")
    counts = {r["length"]: r["count"] for r in cut.groupBy("length").count().collect()}  # at most ``capacity`` rows
    runs = np.array(sorted(plan(counts, capacity)), np.int64).reshape(-1, 6)
    starts = runs[:, 0] << 44 | runs[:, 1]
    names = ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"]

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, number = batch.column(3).to_numpy(), batch.column(5).to_numpy()
            run = runs[np.searchsorted(starts, length << 44 | number, "right") - 1]
            since = number - run[:, 1]
            places = [run[:, 3] + since // run[:, 4], run[:, 5] + since % run[:, 4] * length]
            yield pa.RecordBatch.from_arrays([*batch.columns[:5], *map(pa.array, places)], names=names)

    return _numbered(cut).select(*names[:5], "number").mapInArrow(
        placed, "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long")
