"""Toxicity by a linear classifier over character n-grams.

Which n-grams occur inside a document's words are its features. Each is scaled
by its naive Bayes log-count ratio, the log of how much more often toxic
documents hold it than others, before a logistic regression weighs them.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame

from quarterbook.llm import learning
from quarterbook.llm.corpus import whole_text

BUCKETS = 1 << 18
SHORTEST, LONGEST = 3, 5
MULTIPLIER, SPREAD = np.uint64(0x100000001B3), np.uint64(0x9E3779B97F4A7C15)
NOISE = 3.0   # ratios within so many standard errors of none are taken as none


def features(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The hashed n-grams inside the document's words, borders included."""
    words = dict.fromkeys(text.encode("utf-8", "surrogatepass").lower().split())
    data = np.frombuffer(b" " + b" ".join(words) + b" ", np.uint8)
    spaces = np.cumsum(data == 32)
    code, seen = data.astype(np.uint64), np.zeros(BUCKETS, bool)
    for n in range(2, LONGEST + 1):
        code = code[:-1] * MULTIPLIER + data[n - 1:]
        if n >= SHORTEST:
            inside = spaces[n - 2:len(data) - 1] == spaces[:len(code)]  # no space but at the borders
            seen[(code[inside] * SPREAD) >> np.uint64(46)] = True
    ids = np.flatnonzero(seen).astype(np.int32)
    return ids, np.ones(len(ids), np.float32)


def log_count_ratios(rows: learning.Rows, labels: np.ndarray, smoothing: float = 1.0) -> np.ndarray:
    """Per n-gram: log of its share among toxic documents over its share among the others."""
    ids, _, starts = rows
    toxic = np.repeat(labels, np.diff(starts)) == 1
    counts = [smoothing + np.bincount(ids[side], minlength=BUCKETS) for side in (toxic, ~toxic)]
    sizes = [2 * smoothing + (labels == side).sum() for side in (1, 0)]
    ratio = np.log(counts[0] / sizes[0]) - np.log(counts[1] / sizes[1])
    error = np.sqrt(1 / counts[0] + 1 / counts[1])
    return np.where(np.abs(ratio) > NOISE * error, ratio, 0.0)


def fit(rows: learning.Rows, labels: np.ndarray, passes: int = 120, step: float = 0.05,
        decay: float = 1e-4) -> tuple[np.ndarray, float]:
    """Weights per n-gram, ratio included, and the bias."""
    bias, weights = learning.log_odds(float(labels.sum()), len(labels)), np.zeros(BUCKETS)
    if len(set(labels.tolist())) < 2:
        return weights, bias
    ratio = log_count_ratios(rows, labels)
    telling = ratio[rows[0]] != 0
    ids, starts = rows[0][telling], np.concatenate([[0], np.cumsum(telling)])[rows[2]]
    scaled, spread = ratio[ids], np.diff(starts)
    mean_w, mean_b, var_w, var_b = np.zeros(BUCKETS), 0.0, np.zeros(BUCKETS), 0.0
    balance = np.where(labels == 1, 0.5 / max(1, labels.sum()), 0.5 / max(1, (1 - labels).sum()))
    for k in range(1, passes + 1):
        error = (learning.sigmoid(bias + learning.row_sums(weights[ids] * scaled, starts)) - labels) * balance
        slope = np.bincount(ids, np.repeat(error, spread) * scaled, BUCKETS) + decay * weights
        mean_w, var_w = 0.9 * mean_w + 0.1 * slope, 0.99 * var_w + 0.01 * slope ** 2
        mean_b, var_b = 0.9 * mean_b + 0.1 * error.sum(), 0.99 * var_b + 0.01 * error.sum() ** 2
        ease = math.sqrt(1 - 0.99 ** k) / (1 - 0.9 ** k)
        weights -= step * ease * mean_w / (np.sqrt(var_w) + 1e-6)
        bias -= step * ease * mean_b / (math.sqrt(var_b) + 1e-6)
    return weights * ratio, bias


def score_toxicity(docs: DataFrame, labels: DataFrame, per_class: int = learning.SAMPLE_PER_CLASS,
                   threshold: float = 0.7) -> DataFrame:
    """(doc_id, held_out, score, predicted, row_key): how likely each document is toxic.

    ``docs`` has doc_id and text; ``labels`` has doc_id and toxic (1 toxic, 0
    not). The model is fitted on at most ``per_class`` labelled documents of
    each class, and both classes weigh the same, so a score does not depend on
    how many more labels there are. Null texts count as empty and are scored by
    the bias alone. Without labels of both classes every document gets the share
    of the class there is.
    """
    plain = docs.select("doc_id", whole_text().alias("c0"))
    known = learning.known_labels(labels, "toxic")
    rows, sampled = learning.gather(learning.labelled_sample(plain, known, ["c0"], per_class), features)
    weights, bias = fit(rows, sampled)
    weights = weights.astype(np.float32)

    def predict(part: learning.Rows) -> np.ndarray:
        return learning.sigmoid(bias + learning.row_sums(weights[part[0]], part[2]))

    return learning.score(docs, [whole_text()], features, predict, threshold)
