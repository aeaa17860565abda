"""Document quality by a factorisation machine.

A document is described by its hashed words, by statistics of its structure
and by its stated length. The model adds a weight for every feature and, for
every pair of features, the product of their low-rank factors; the sum over
all pairs takes time linear in the number of features, because it equals half
of (square of the sum minus sum of the squares).
"""

from __future__ import annotations

import math
import zlib
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarterbook.llm import learning
from quarterbook.llm.corpus import keep_rows, whole_text

WORD_BUCKETS = 1 << 16
BINS = 16
UPPER, SYMBOLS = bytes(range(65, 91)), b"#*$%&|<>{}[]\\^~=_@"
PUNCTUATION, DIGITS = b".,;:!?", b"0123456789"
STATISTICS = 12


def _share(part: float, whole: float) -> int:
    """A share as one of 16 bins that are finest near zero."""
    return min(BINS - 1, int(BINS * math.sqrt(part / whole))) if whole else 0


def _size(n: float) -> int:
    return min(BINS - 1, int(math.log2(n + 1)))


def features(text: str, stated_length: int | None) -> tuple[np.ndarray, np.ndarray]:
    """Feature ids and values of one document."""
    data = text.encode("utf-8", "surrogatepass")
    words, size = data.split(), len(data)
    distinct = set(data.lower().split())
    lines = [line for line in data.split(b"\n") if line.strip()]
    without = lambda chars: size - len(data.translate(None, chars))
    bins = [
        _size(len(words)), _share(without(UPPER), size), _share(without(SYMBOLS), size),
        _share(without(PUNCTUATION), size), _share(without(DIGITS), size), _share(len(distinct), len(words)),
        _share(len(lines) - len(set(lines)), len(lines)), min(BINS - 1, size // max(1, len(words))),
        _size(len(lines)), _share(sum(a == b for a, b in zip(words, words[1:])), len(words)),
        _share(sum(line.rstrip()[-1:] in b".!?" for line in lines), len(lines)),
        0 if stated_length is None or stated_length < 0 else 1 + min(BINS - 2, _size(stated_length) // 2),
    ]
    hashed = np.unique(np.array([zlib.crc32(w) % WORD_BUCKETS for w in distinct], np.int32))
    ids = np.concatenate([hashed, WORD_BUCKETS + BINS * np.arange(STATISTICS, dtype=np.int32) + np.array(bins, np.int32)])
    values = np.ones(len(ids), np.float32)
    values[:len(hashed)] = 1 / math.sqrt(max(1, len(hashed)))
    return ids.astype(np.int32), values


class Machine(NamedTuple):
    bias: float
    weights: np.ndarray   # one per feature
    factors: np.ndarray   # one row per feature

    def margin(self, rows: learning.Rows) -> np.ndarray:
        ids, values, starts = rows
        scaled = self.factors[ids] * values[:, None]
        pairs = learning.row_sums(scaled, starts) ** 2 - learning.row_sums(scaled ** 2, starts)
        return self.bias + learning.row_sums(self.weights[ids] * values, starts) + pairs.sum(axis=1) / 2

    def predict(self, rows: learning.Rows) -> np.ndarray:
        return learning.sigmoid(self.margin(rows))


def fit(rows: learning.Rows, labels: np.ndarray, rank: int = 4, passes: int = 4, step: float = 0.1,
        decay: float = 1e-4, batch: int = 200, seed: int = 7) -> Machine:
    """Adaptive gradient descent on the logistic loss; without both classes, the share of the one there is."""
    size, rng = WORD_BUCKETS + BINS * STATISTICS, np.random.default_rng(seed)
    bias, weights = learning.log_odds(float(labels.sum()), len(labels)), np.zeros(size, np.float32)
    factors = rng.normal(0, 0.05, (size, rank)).astype(np.float32)
    if len(set(labels.tolist())) < 2:
        return Machine(bias, weights, np.zeros_like(factors))
    seen_w, seen_f, seen_b = np.full(size, 1e-6, np.float32), np.full((size, rank), 1e-6, np.float32), 1e-6
    for _ in range(passes):
        order = rng.permutation(len(labels))
        for at in range(0, len(order), batch):
            part = learning.take(rows, picked := order[at:at + batch])
            ids, values, starts = part
            model = Machine(bias, weights, factors)
            error = (model.predict(part) - labels[picked]) / len(picked)
            each = np.repeat(error, np.diff(starts)).astype(np.float32) * values
            scaled = factors[ids] * values[:, None]
            sums = np.repeat(learning.row_sums(scaled, starts).astype(np.float32), np.diff(starts), axis=0)
            used, place = np.unique(ids, return_inverse=True)
            step_w = np.bincount(place, each, len(used)) + decay * weights[used]
            step_f = np.stack([np.bincount(place, each * (sums - scaled)[:, k], len(used)) for k in range(rank)], axis=1)
            step_f += decay * factors[used]
            seen_w[used] += step_w ** 2
            seen_f[used] += step_f ** 2
            seen_b += error.sum() ** 2
            weights[used] -= step * step_w / np.sqrt(seen_w[used])
            factors[used] -= step * step_f / np.sqrt(seen_f[used])
            bias -= step * error.sum() / math.sqrt(seen_b)
    return Machine(bias, weights, factors)


def score_quality(docs: DataFrame, labels: DataFrame, per_class: int = learning.SAMPLE_PER_CLASS,
                  threshold: float = 0.5) -> DataFrame:
    """(doc_id, held_out, score, predicted, row_key): how likely each document is of good quality.

    ``docs`` has doc_id, text and, as metadata, n_chars (which may be null or
    absent); ``labels`` has doc_id and quality (1 good, 0 bad). The model is
    fitted on at most ``per_class`` labelled documents of each class. Null
    texts count as empty and are scored like any other text. Without labels
    of both classes every document gets the share of the class there is.
    """
    length = F.col("n_chars").cast("long") if "n_chars" in docs.columns else F.lit(None).cast("long")
    columns = [whole_text(), length]
    plain = docs.select("doc_id", *(c.alias(f"c{k}") for k, c in enumerate(columns)))
    known = learning.known_labels(labels, "quality")
    rows, sampled = learning.gather(learning.labelled_sample(plain, known, ["c0", "c1"], per_class), features)
    model = fit(rows, sampled)
    model = model._replace(bias=model.bias + learning.prior_shift(known, sampled))
    return learning.score(docs, columns, features, model.predict, threshold)


def drop_low_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that the model predicts to be good."""
    return keep_rows(docs, score_quality(docs, labels).where("predicted = 1"))
