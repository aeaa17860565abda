"""Ranked lexical search against scores of all documents in plain Python."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from quarterbook.llm import search

DOCS = "doc_id long, text string, item_id string, score string, terms int"
ITEMS = "item_id long, text string, rank int"


def terms_of(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall("[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower)


def plain_search(docs, items, top=10):
    held = [(i, Counter(terms_of(text))) for i, text in docs]
    n_docs, all_terms = sum(1 for _, c in held if c), sum(sum(c.values()) for _, c in held)
    df = Counter(t for _, c in held for t in c)
    out = []
    for item, text in items:
        wanted, scores = Counter(terms_of(text)), []
        for i, c in held:
            m = 100 - 75 + 75 * sum(c.values()) * n_docs // max(all_terms, 1)
            score = sum(many * math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1)))
                        * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t, many in wanted.items() if c[t])
            if score > 0 and i is not None:
                scores.append((-score, i))
        out += [(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:top], 1)]
    return out


def run(spark, docs, items, **settings):
    table = spark.createDataFrame([(i, t, "x", "y", 1) for i, t in docs], DOCS).repartition(4)
    wanted = spark.createDataFrame([(i, t, 1) for i, t in items], ITEMS)
    return sorted(tuple(r) for r in search.search(table, wanted, **settings).collect())


def made_up(seed):
    rng = random.Random(seed)
    words = [f"w{int(rng.paretovariate(0.7))}" for _ in range(4000)] + ["Ünï", "ünï", "A1", "a1", "1"]
    docs = [(None, "w1 w2"), (0, None), (1, ""), (2, "?!"), (3, "w1"), (3, "w1"), (4, "w1 " * 30_000)]
    for i in range(5, 900):
        docs.append((i, rng.choice([" ", "-", "\n"]).join(rng.choice(words) for _ in range(rng.choice([3, 30, 300])))))
    copies = [(1000 + i, docs[50][1]) for i in range(40)]   # ties beyond the last place
    items = [(i, " ".join(rng.choice(words) for _ in range(rng.choice([1, 8, 60])))) for i in range(25)]
    return docs + copies, items + [(100, docs[50][1]), (101, None), (102, "..."), (103, "nowhere")]


@pytest.mark.parametrize("top", [1, 10])
def test_best_documents_equal_plain_scores(spark, monkeypatch, top):
    docs, items = made_up(top)
    monkeypatch.setattr(search, "ITEMS_AT_ONCE", 12)
    assert run(spark, docs, items, top=top) == sorted(plain_search(docs, items, top))


def test_accumulators_stop_being_created(spark):
    """Once two documents hold the rare term, no other one gets an accumulator for the common term."""
    import numpy as np
    frequency = np.array([2, 1000])
    ranking = search.Ranking([(np.array([0, 1]), np.array([1, 1]))], frequency, 1000, 10_000, 2)
    rows, terms = np.array([0, 1, *range(1000)]), np.array([0, 0, *[1] * 1000])
    seen = []
    scores = ranking.scores
    ranking.scores = lambda *a: seen.append(scores(*a)) or seen[-1]
    ranking.add(np.arange(1000), np.full(1000, 10), rows, terms, np.ones(len(rows), np.int64))
    assert np.flatnonzero(seen[0]).tolist() == [0, 1] and ranking.best[0][0].tolist() == [0, 1]


def test_items_that_share_an_id_are_one(spark):
    docs = [(1, "red"), (2, "blue"), (3, "red blue"), (4, "green"), (5, "green grey")]
    got = run(spark, docs, [(7, "red"), (7, "blue"), (7, "red")])
    assert got == sorted(plain_search(docs, [(7, "blue red")]))


def test_empty_tables(spark):
    assert run(spark, [], [(1, "a")]) == run(spark, [(1, "a")], []) == run(spark, [(1, None)], [(1, "a")]) == []
