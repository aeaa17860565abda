"""Source mixing against targets shared out step by step and a sorted selection."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from quarterbook.llm import mixing

SCHEMA = "doc_id long, text string, source string, size string, edge string, hash int"


def plain_targets(sizes, weights=(3, 1, 2), share=1.5, most=2):
    """Words are shared by weight again and again until no source is above its limit."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    left, budget, target = set(order), share * sum(sizes.values()), {}
    while True:
        part = {s: budget * weight[s] / sum(weight[x] for x in left) for s in left}
        over = {s for s in left if part[s] > most * sizes[s]}
        if not over:
            return target | part
        for s in over:
            target[s] = most * sizes[s]
            budget -= target[s]
        left -= over


def corpus(seed, sources, docs):
    rng = random.Random(seed)
    rows = [(i, " ".join(["w"] * int(rng.paretovariate(1.1) * 5)), rng.choice(sources), "x", "y", 1) for i in range(docs)]
    return rows + [(docs, None, sources[0], None, None, None), (docs + 1, "", sources[-1], "", "", 0),
                   (None, "no id here", sources[0], "", "", 0), (None, "nor here", sources[0], "", "", 0),
                   (3, "same id twice", sources[0], "", "", 0), (3, "same id twice", sources[0], "", "", 0)]


@pytest.mark.parametrize("sources", [["a", "b", "c", "d", "Z", "é", None, "a", "a", "a", "a"], ["only"], ["x", "y"]])
def test_sources_reach_their_targets(spark, sources):
    rows = corpus(len(sources), sources, 600)
    docs = spark.createDataFrame(rows, SCHEMA)
    out = mixing.mix(docs).collect()
    assert len(out) == len(rows)
    words = {(i, t): len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, t, *_ in rows}
    assert sorted(r["size"] for r in out) == sorted(words[i, t] for i, t, *_ in rows)
    sizes = {s: sum(words[i, t] for i, t, of, *_ in rows if of == s) for s in set(sources)}
    want = plain_targets(sizes)
    for source in sizes:
        mine = [r for r in out if r["source"] == source]
        assert all(r["source_size"] == sizes[source] and r["target"] == pytest.approx(want[source]) for r in mine)
        assert abs(sum(r["taken"] for r in mine) - want[source]) <= max(r["size"] for r in mine) / 2 + 1
        assert all(r["taken"] == r["size"] * r["copies"] and 0 <= r["copies"] <= 2 for r in mine)
        # documents are taken in the order of their hashes
        hashes = {tuple(h) for h in docs.where(F.col("source").eqNullSafe(F.lit(source))).select(
            "doc_id", mixing.document_hash(F.col("doc_id"), F.coalesce("text", F.lit("")))).collect() if h[0] is not None}
        copies = {r["doc_id"]: r["copies"] for r in mine if r["doc_id"] is not None and r["size"]}
        in_order = [copies[i] for i, h in sorted(hashes, key=lambda x: x[1]) if i in copies]
        assert in_order == sorted(in_order, reverse=True)


def test_drawn_documents_follow_the_mix(spark):
    docs = spark.createDataFrame(corpus(7, ["a", "b", "c", None], 200), SCHEMA)
    copies = {}
    for r in mixing.mix(docs).collect():
        if r["copies"]:
            copies[r["doc_id"], r["size"]] = copies.get((r["doc_id"], r["size"]), 0) + r["copies"]
    drawn = mixing.draw(docs)
    assert drawn.columns == docs.columns
    got = {}
    for r in drawn.collect():
        key = r["doc_id"], len((r["text"] or "").split())
        got[key] = got.get(key, 0) + 1
    assert got == copies


def test_larger_budgets_keep_the_documents_of_smaller_ones(spark):
    docs = spark.createDataFrame(corpus(5, ["a", "b"], 300), SCHEMA)
    small, large = ({r["doc_id"] for r in mixing.mix(docs, weights=(1,), share=s).collect() if r["taken"]} for s in (0.2, 0.6))
    assert small < large


def test_empty_and_wordless_tables(spark):
    assert mixing.mix(spark.createDataFrame([], SCHEMA)).count() == 0
    silent = spark.createDataFrame([(1, None, None, "", "", 0), (2, " ", "a", "", "", 0)], SCHEMA)
    assert [(r["size"], r["target"], r["taken"]) for r in mixing.mix(silent).collect()] == [(0, 0.0, 0)] * 2


def test_plan_runs_no_python(spark):
    docs = spark.createDataFrame([(1, "a b", "s", "", "", 0)], SCHEMA).repartition(2)
    plan = mixing.mix(docs)._jdf.queryExecution().toString()
    assert "Python" not in plan and "Arrow" not in plan
