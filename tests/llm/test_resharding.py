"""Resharding: the flow against all integer plans, balance, slots and rewritten shards."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from quarterbook.llm.resharding import cheapest_flow, reshard, rewrite_affected


def test_flow_moves_the_fewest_bytes():
    rng = random.Random(1)
    for _ in range(60):
        supply = {i: rng.randint(0, 5) for i in rng.sample(range(4), 3)}
        total = sum(supply.values())
        cut = sorted(rng.randint(0, total) for _ in range(2))
        demand = [cut[0], cut[1] - cut[0], total - cut[1]]
        flow = cheapest_flow(supply, demand)
        assert all(sum(n for (i, _), n in flow.items() if i == k) == v for k, v in supply.items())
        assert [sum(n for (_, j), n in flow.items() if j == k) for k in range(3)] == demand
        units = [i for i, n in supply.items() for _ in range(n)]
        places = [j for j, n in enumerate(demand) for _ in range(n)]
        stay = sum((Counter(units) & Counter(places)).values())
        assert sum(n for (i, j), n in flow.items() if i != j) == total - stay


def in_shards(docs, old_shard, folder):
    """The rows written to files by their shard, and read back with each row's file and number."""
    docs.write.partitionBy(old_shard).parquet(folder)
    return docs.sparkSession.read.schema(docs.schema).parquet(folder).select(
        "*", F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"))


def test_rows_are_placed_evenly(spark, scratch):
    rng = random.Random(2)
    rows = [(i, "é" * rng.randint(0, 60), rng.choice([0, 0, 0, 1, 2, 9, None]), "clash") for i in range(3000)]
    rows += [(None, None, 1, None), (5, "same", 1, None), (5, "same", 1, None)]
    docs = in_shards(spark.createDataFrame(rows, "doc_id long, text string, size int, slot string").repartition(3),
                     "size", f"{scratch}/docs")
    result = reshard(docs, "size", 4)
    got = result.collect()
    want = Counter((i, t, o or 0) for i, t, o, _ in rows)
    assert Counter((r.doc_id, r.text, r.old_shard) for r in got) == want
    sizes, slots = Counter(), defaultdict(list)
    for r in got:
        sizes[r.shard] += len((r.text or "").encode()) + 1
        slots[r.shard].append(r.slot)
    assert set(sizes) == {0, 1, 2, 3} and max(sizes.values()) - min(sizes.values()) < 4 * 121
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all("/reshard-" in name for name in result.inputFiles())
    assert reshard(docs.limit(0), "size").count() == 0


def test_shards_that_already_fit_are_left_alone(spark, scratch):
    rows = [(k, "abc", k % 2) for k in range(40)]
    docs = in_shards(spark.createDataFrame(rows, "doc_id long, text string, old int"), "old", f"{scratch}/docs")
    result = reshard(docs, "old", 2)
    assert {(r.doc_id, r.shard) for r in result.collect()} == {(k, k % 2) for k in range(40)}
    assert {(r.shard, r.slot) for r in result.collect()} == {(k, n) for k in range(2) for n in range(20)}
    assert not any("/reshard-" in name for name in result.inputFiles())


def test_only_affected_shards_are_written(spark):
    docs = spark.createDataFrame([(1, 0, 0), (2, 1, 0), (3, 2, 2), (4, 1, 1)], "doc_id int, shard int, old int")
    folder, affected = rewrite_affected(docs, "shard", "old")
    assert affected == [0, 1]
    assert {r.doc_id for r in spark.read.parquet(folder).select(F.col("doc_id")).collect()} == {1, 2, 4}
