"""The trained classifiers on made-up texts: held-out accuracy, the pair identity, odd rows."""

from __future__ import annotations

import random
import zlib

import numpy as np
import pytest

from quarterbook.llm import learning, quality_model, toxicity

SYLLABLES = ["ka", "lo", "mi", "ter", "un", "sol", "ri", "ven"]
DOCS = "doc_id long, text string, n_chars long, score string"


def made_up(seed: int, n: int):
    """Plain sentences; bad documents are full of symbols, toxic ones hold a made-up slur."""
    rng = random.Random(seed)
    rows, labels = [], []
    for i in range(n):
        words = ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(rng.randint(20, 120))]
        bad, toxic = rng.random() < 0.4, rng.random() < 0.4
        if toxic:
            words[rng.randrange(len(words))] = rng.choice(["grobnik", "grobniks!"])
        if bad:
            words = [w + rng.choice(["###", "$$"]) for w in words]
        text = " ".join(words) + "."
        rows.append((i, text, len(text), "clash"))
        labels.append((i, int(not bad), int(toxic)))
    return rows, labels


@pytest.fixture(scope="module")
def tables(spark):
    rows, labels = made_up(1, 900)
    rows += [(None, "ka lo.", None, None), (900, None, None, None), (901, "", -5, None), (902, "ka " * 200_000, 0, None)]
    labels += [(None, 1, 1), (3, None, None), (5, labels[5][1], labels[5][2]), (99_999, 1, 1)]
    return (spark.createDataFrame(rows, DOCS).repartition(3),
            spark.createDataFrame(labels, "doc_id long, quality int, toxic int"), labels)


@pytest.mark.parametrize("name,score", [("quality", quality_model.score_quality), ("toxic", toxicity.score_toxicity)])
def test_held_out_accuracy_and_odd_rows(tables, name, score):
    docs, labels, known = tables
    truth = {r[0]: r[1 if name == "quality" else 2] for r in known if None not in r}
    got = score(docs, labels).collect()
    assert len(got) == docs.count()
    assert all(0 <= r.score <= 1 for r in got)
    for r in got:
        assert r.held_out == (r.doc_id is not None and zlib.crc32(str(r.doc_id).encode()) % 3 == 1)
    tested = [r.predicted == truth[r.doc_id] for r in got if r.held_out and r.doc_id in truth]
    assert len(tested) > 200 and np.mean(tested) > 0.97


@pytest.mark.parametrize("score", [quality_model.score_quality, toxicity.score_toxicity])
def test_without_rows_or_labels(tables, score):
    docs, labels, _ = tables
    assert score(docs.limit(0), labels).count() == 0
    assert len({r.score for r in score(docs.limit(20), labels.limit(0)).collect()}) == 1


def test_held_out_labels_are_never_read(spark, tables):
    docs, labels, known = tables
    flipped = [(i, 1 - q, 1 - t) if None not in (i, q) and zlib.crc32(str(i).encode()) % 3 == 1 else (i, q, t)
               for i, q, t in known]
    other = spark.createDataFrame(flipped, labels.schema)
    for score in (quality_model.score_quality, toxicity.score_toxicity):
        a, b = ({(r.doc_id, r.score) for r in score(docs, x).collect()} for x in (labels, other))
        assert a == b


def test_toxicity_does_not_depend_on_labels_beyond_the_sample(tables):
    docs, labels, _ = tables
    sample = learning.labelled_sample(docs, learning.known_labels(labels, "toxic"), ["doc_id"], 60)
    few = labels.where(labels["doc_id"].isin([r.doc_id for r in sample.collect()]))
    a, b = ({(r.doc_id, r.score) for r in toxicity.score_toxicity(docs, x, per_class=60).collect()} for x in (labels, few))
    assert a == b


def test_pairs_are_summed_as_if_one_by_one():
    rng = np.random.default_rng(0)
    size = quality_model.WORD_BUCKETS + quality_model.BINS * quality_model.STATISTICS
    model = quality_model.Machine(0.3, rng.normal(size=size), rng.normal(size=(size, 4)))
    ids, values = quality_model.features("One two three, four\nfive SIX 7", 30)
    want = 0.3 + sum(model.weights[i] * v for i, v in zip(ids, values))
    for a in range(len(ids)):
        for b in range(a + 1, len(ids)):
            want += model.factors[ids[a]] @ model.factors[ids[b]] * values[a] * values[b]
    assert model.margin(learning.stack([(ids, values)]))[0] == pytest.approx(want, rel=1e-4)


def test_low_quality_documents_go(tables):
    docs, labels, known = tables
    left = quality_model.drop_low_quality(docs, labels)
    truth = {r[0]: r[1] for r in known if None not in r}
    assert left.columns == docs.columns
    assert np.mean([truth[r.doc_id] for r in left.collect() if r.doc_id in truth]) > 0.97


def test_ranking_quality_equals_all_pairs():
    rng = np.random.default_rng(2)
    scores, labels = rng.integers(0, 9, 80) / 9, rng.integers(0, 2, 80)
    pairs = [(a > b) + (a == b) / 2 for a in scores[labels == 1] for b in scores[labels == 0]]
    assert learning.ranking_quality(scores, labels) == pytest.approx(np.mean(pairs))
    assert learning.ranking_quality(scores, np.ones(80)) == 0.5


def test_cross_validation_never_scores_rows_it_was_trained_on():
    """Each row has its own feature: a model that only remembers rows can't rank unseen ones."""
    labels = np.arange(60) // 3 % 2
    rows = learning.stack([(np.array([k], np.int32), np.ones(1, np.float32)) for k in range(60)])

    def remember(seen, known):
        ones = set(seen[0][known == 1].tolist())
        return lambda unseen: np.array([float(i in ones) for i in unseen[0]])

    assert learning.cross_validated(rows, labels, remember) == 0.5
    assert learning.cross_validated(rows, labels, lambda *_: lambda unseen: labels[unseen[0]]) == 1.0


def test_repeated_documents_score_alike(spark, tables):
    _, labels, _ = tables
    docs = spark.createDataFrame([(1, "ka lo mi.", 9, None)] * 3, DOCS)
    for score in (quality_model.score_quality, toxicity.score_toxicity):
        got = [r.score for r in score(docs, labels).collect()]
        assert len(got) == 3 and len(set(got)) == 1
