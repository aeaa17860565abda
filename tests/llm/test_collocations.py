"""Collocation mining against counts and scores in plain Python."""

from __future__ import annotations

import random
import tracemalloc

import numpy as np
import pyarrow as pa

from quarterbook.llm import collocations
from tests.llm.plain_collocations import plain_collocations

SCHEMA = "lang string, text string, n long, word string, prefix string"


def table(spark, rows):
    return spark.createDataFrame([(lang, text, 1, "x", "y") for lang, text in rows], SCHEMA)


def made_up(seed, docs=400):
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(30)] + ["É", "é", "Ab", "aB", "-", "x\x1cy", " "]
    phrases = [[rng.choice(words) for _ in range(rng.randrange(2, 8))] for _ in range(12)]
    rows = [(None, None), ("en", ""), ("en", " \t\n"), ("und", "lone"), ("en", "a a a a a a a a"), ("en", ".,;:!?")]
    for _ in range(docs):
        parts = []
        for _ in range(rng.choice([0, 3, 30])):
            parts += rng.choice(phrases) if rng.random() < 0.6 else [rng.choice(words)]
            parts.append(rng.choice(["", "", "", ",", ".", "\n", "\t", "!"]))
        rows.append((rng.choice(["en", "en", "en", "de", None, "und"]), rng.choice([" ", "  "]).join(parts)))
    return rows + rows[-20:]


def check(spark, rows, **settings):
    got = [tuple(r) for r in collocations.collocations(table(spark, rows), **settings).collect()]
    assert sorted(got) == sorted(plain_collocations(rows, **settings)) and got


def test_phrases_equal_plain_counts(spark, monkeypatch):
    monkeypatch.setattr(collocations, "SEGMENT", 50)   # stripes in several segments
    check(spark, made_up(1), min_count=8)
    check(spark, made_up(2), min_count=3, longest=3, top=7)


def test_rare_parts_let_through_change_nothing(spark, monkeypatch):
    monkeypatch.setattr(collocations, "bit_table", lambda hashes: np.full(collocations.FILTER_BITS // 8, 255, np.uint8))
    check(spark, made_up(3, 100), min_count=5)


def test_long_text_with_one_hot_word(spark):
    check(spark, [("en", "the cat the dog " * 60_000), ("en", "the " * 50_000 + "end")], min_count=100)


def test_scores_beyond_64_bits(spark):
    a, n, l, r = 10**14 + 7, 9 * 10**15 + 1, 3 * 10**14 + 1, 2 * 10**14 + 9
    row = spark.createDataFrame([(a, n, l, r)], "a long, n long, l long, r long")
    assert row.selectExpr(f"{collocations.SCORE} AS score").first().score == 1000 * a * n // (l * r)


def test_a_task_holds_little_and_sends_few_rows():
    rng = np.random.default_rng(5)
    texts = [" ".join(map(str, rng.integers(0, 50_000, 5_000))) for _ in range(800)]
    batch = pa.RecordBatch.from_arrays([pa.array(["en"] * 800), pa.array(texts)], names=["lang", "text"])
    every = np.full(collocations.FILTER_BITS // 8, 255, np.uint8)   # all words and pairs may be frequent
    tracemalloc.start()
    try:
        rows = sum(part.num_rows for lang, found in collocations.words_by_language(iter([batch]))
                   for part in collocations.stripes(lang, found, range(2, 3), {}, every, None))
        assert tracemalloc.get_traced_memory()[1] < 200e6   # bytes
    finally:
        tracemalloc.stop()
    assert rows < 10_000


def test_empty_tables(spark):
    assert collocations.collocations(table(spark, [])).count() == 0
    assert collocations.collocations(table(spark, [("en", None)])).count() == 0
