"""What the trained classifiers share: labelled rows, sparse batches, scoring.

Every third document (CRC-32 of its id as text leaves 1 when divided by 3) is
held out: its label is never read.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarterbook.llm.corpus import row_key, whole_text

SAMPLE_PER_CLASS = 2000

Rows = tuple[np.ndarray, np.ndarray, np.ndarray]  # feature ids, their values, start of each row


def held_out(doc_id: Column) -> Column:
    return F.coalesce(F.crc32(doc_id.cast("string")) % 3 == 1, F.lit(False))


def known_labels(labels: DataFrame, name: str) -> DataFrame:
    """(doc_id, label) of the labelled ids that are not held out.

    Null labels and ids are skipped; of an id that is labelled more than once
    the smallest label counts.
    """
    known = labels.select("doc_id", F.col(name).cast("int").alias("label")).dropna()
    return known.where(~held_out(F.col("doc_id"))).groupBy("doc_id").agg(F.min("label").alias("label"))


def labelled_sample(docs: DataFrame, known: DataFrame, columns: list[str],
                    per_class: int = SAMPLE_PER_CLASS) -> DataFrame:
    """(label, *columns) of at most ``per_class`` documents of each class.

    The rows with the smallest hashed ids are taken, so a sample does not
    depend on the order of the tables.
    """
    order = [F.xxhash64("doc_id"), F.col("doc_id")]
    taken = [known.where(F.col("label") == c).orderBy(*order).limit(per_class) for c in (0, 1)]
    wanted = taken[0].union(taken[1]).withColumnRenamed("doc_id", "__id")
    return docs.join(F.broadcast(wanted), docs["doc_id"] == wanted["__id"]).select("label", *columns)


def log_odds(positive: float, total: float) -> float:
    """Log odds of the positive class, with one made-up row of each class added."""
    return math.log((positive + 1) / (total - positive + 1))


def prior_shift(known: DataFrame, sampled: np.ndarray) -> float:
    """What to add to a model's bias because the sample's class shares are not those of all labels."""
    ones, rows = known.agg(F.coalesce(F.sum("label"), F.lit(0)), F.count(F.lit(1))).first()
    return log_odds(ones, rows) - log_odds(float(sampled.sum()), len(sampled))


def gather(sample: DataFrame, features: Callable[..., tuple[np.ndarray, np.ndarray]]) -> tuple[Rows, np.ndarray]:
    """The sample's features, computed on the executors, in the order of their hashes."""
    def computed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [features(*row) for row in zip(*(c.to_pylist() for c in batch.columns[1:]))]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([i.astype("<i4").tobytes() for i, _ in rows], pa.binary()),
                 pa.array([None if (v == 1).all() else v.astype("<f4").tobytes() for _, v in rows], pa.binary())], names=["label", "ids", "vals"])

    got = sample.mapInArrow(computed, "label int, ids binary, vals binary").collect()
    got.sort(key=lambda r: (zlib.crc32(r.ids), r.ids, r.label))
    ids = [np.frombuffer(r.ids, "<i4") for r in got]
    vals = [np.ones(len(i), np.float32) if r.vals is None else np.frombuffer(r.vals, "<f4") for i, r in zip(ids, got)]
    rows = stack(list(zip(ids, vals)))
    return rows, np.array([r.label for r in got], np.float32)


def stack(rows: list[tuple[np.ndarray, np.ndarray]]) -> Rows:
    starts = np.concatenate([[0], np.cumsum([len(i) for i, _ in rows])]).astype(np.int64)
    ids = np.concatenate([np.zeros(0, np.int32), *(i for i, _ in rows)]).astype(np.int32)
    return ids, np.concatenate([np.zeros(0, np.float32), *(v for _, v in rows)]).astype(np.float32), starts


def take(rows: Rows, picked: np.ndarray) -> Rows:
    ids, vals, starts = rows
    return stack([(ids[starts[k]:starts[k + 1]], vals[starts[k]:starts[k + 1]]) for k in picked])


def row_sums(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Sum of each row's values; rows without any give zero."""
    total = np.zeros((len(starts) - 1, *values.shape[1:]), np.float64)
    full = starts[1:] > starts[:-1]
    if full.any():
        total[full] = np.add.reduceat(values, starts[:-1][full], axis=0)
    return total


def ranking_quality(scores: np.ndarray, labels: np.ndarray) -> float:
    """The chance that a document of class 1 scores higher than one of class 0, ties counting half."""
    ones, others = np.sort(scores[labels == 1]), scores[labels == 0]
    if not len(ones) or not len(others):
        return 0.5
    above = 2 * len(ones) - np.searchsorted(ones, others, "left") - np.searchsorted(ones, others, "right")
    return float(above.mean() / (2 * len(ones)))


def cross_validated(rows: Rows, labels: np.ndarray, train: Callable[[Rows, np.ndarray], Callable[[Rows], np.ndarray]],
                    folds: int = 5) -> float:
    """Ranking quality of ``train`` on gathered rows, each scored by a model that never saw it.

    Use it to compare a classifier's settings: ``gather`` gives labelled rows
    that are not held out, so the held-out ones stay untouched for a final measure.
    Near copies that fall into different folds flatter the result; drop them first.
    """
    fold, found = np.arange(len(labels)) % folds, []
    for k in range(folds):
        seen, unseen = np.flatnonzero(fold != k), np.flatnonzero(fold == k)
        found.append(ranking_quality(train(take(rows, seen), labels[seen])(take(rows, unseen)), labels[unseen]))
    return float(np.mean(found))


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def score(docs: DataFrame, columns: list[Column], features: Callable[..., tuple[np.ndarray, np.ndarray]],
          predict: Callable[[Rows], np.ndarray], threshold: float) -> DataFrame:
    """(doc_id, held_out, score, predicted, row_key) for every row of ``docs``."""
    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            got = [np.zeros(0)]
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                got.append(predict(stack([features(*row) for row in zip(*(c.to_pylist() for c in part.columns[2:]))])))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(np.concatenate(got))],
                                             names=["doc_id", "row_key", "score"])

    rows = docs.select(F.col("doc_id").cast("long"), row_key(whole_text()).alias("row_key"),
                       *(c.alias(f"c{k}") for k, c in enumerate(columns)))
    out = rows.mapInArrow(scored, "doc_id long, row_key string, score double")
    return out.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                      (F.col("score") >= threshold).cast("int").alias("predicted"), "row_key")
