"""Resharding that moves the fewest bytes, planned as a minimum-cost flow.

Old shards supply their bytes, new shards ask for their capacity, and a byte
costs nothing where it stays. The flow between a few shards is solved exactly;
its transfers are then cut out of every old shard along one order of its
blocks, large rows first, so that the cuts fall between small ones. A row's
block follows from the row itself, so the tasks that read the old files write
the new ones directly: no text is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarterbook.llm.corpus import whole_text
from quarterbook.session import run_dir

BLOCKS = 1024   # rows of one size class and old shard are dealt to so many blocks

FEW_FILES = 100_000   # the row counts of so many files are sent to every task; those of more are joined by a shuffle


def even_capacities(total: int, shards: int) -> list[int]:
    return [total // shards + (k < total % shards) for k in range(shards)]


def cheapest_flow(supply: dict[int, int], demand: list[int]) -> dict[tuple[int, int], int]:
    """Bytes from each old to each new shard, moving as few as possible; supply and demand have one sum.

    Successive shortest paths: flow is sent along the cheapest path of the
    residual network until every old shard is empty.
    """
    flow: dict[tuple[int, int], int] = {}
    left, room = dict(supply), dict(enumerate(demand))
    while any(left.values()):
        cost = {("old", i): 0 for i, n in left.items() if n}
        came: dict = {}
        changed = True
        while changed:
            changed = False
            steps = [(("old", i), ("new", j), int(i != j)) for i in supply for j in room]
            steps += [(("new", j), ("old", i), -int(i != j)) for (i, j), n in flow.items() if n]
            for a, b, price in steps:
                if a in cost and cost[a] + price < cost.get(b, float("inf")):
                    cost[b], came[b], changed = cost[a] + price, a, True
        end = min((("new", j) for j, n in room.items() if n), key=lambda node: (cost[node], node))
        path = [end]
        while path[-1] in came:
            path.append(came[path[-1]])
        hops = list(zip(path[1:], path))
        most = min([left[path[-1][1]], room[end[1]], *(flow[b[1], a[1]] for a, b in hops if a[0] == "new")])
        for a, b in hops:
            key, sign = ((a[1], b[1]), 1) if a[0] == "old" else ((b[1], a[1]), -1)
            flow[key] = flow.get(key, 0) + sign * most
        left[path[-1][1]] -= most
        room[end[1]] -= most
    return {k: n for k, n in flow.items() if n}


def transfers(rows: DataFrame, shards: int) -> list[tuple[int, int, int, int]]:
    """(old shard, new shard, first block, last block): where every block of an old shard goes.

    ``rows`` has old_shard, block and size. Every old shard has at most 64
    blocks for each of ``BLOCKS``, however many rows there are.
    """
    spark, before = rows.sparkSession, Window.partitionBy("old_shard").orderBy("block")
    blocks = rows.groupBy("old_shard", "block").agg(F.sum("size").alias("n")).cache()
    supply = {r["old_shard"]: r["n"] for r in blocks.groupBy("old_shard").agg(F.sum("n").alias("n")).collect()}
    flow, cuts, done = cheapest_flow(supply, even_capacities(sum(supply.values()), shards)), [], dict.fromkeys(supply, 0)
    for (i, j), n in sorted(flow.items(), key=lambda f: (f[0][0], f[0][0] != f[0][1], f[0][1])):
        cuts.append((i, j, done[i], done[i] + n))
        done[i] += n
    cuts = spark.createDataFrame(cuts, "old_shard int, shard int, low long, high long")
    middle = F.sum("n").over(before) - F.ceil(F.col("n") / 2)
    placed = blocks.withColumn("middle", middle).join(F.broadcast(cuts), "old_shard")
    placed = placed.where((F.col("middle") >= F.col("low")) & (F.col("middle") < F.col("high")))
    ranges = placed.groupBy("old_shard", "shard").agg(F.min("block").alias("first"), F.max("block").alias("last"))
    found = [tuple(r) for r in ranges.collect()]  # fewer than old and new shards together
    blocks.unpersist()
    return found


def rewrite_affected(docs: DataFrame, shard_col: str, old_shard_col: str,
                     places: DataFrame | None = None) -> tuple[str, list[int]]:
    """Writes the shards whose rows change, one folder ``<shard_col>=<n>`` each, under a new shared folder.

    Returns the folder and the numbers of the shards to replace. Shards that
    neither give nor get a row are not written. ``places`` may hold the same
    pairs of shards where they are cheaper to read.
    """
    moved = (docs if places is None else places).where(~F.col(shard_col).eqNullSafe(F.col(old_shard_col))).select(
        F.explode(F.array(shard_col, old_shard_col)).alias("n")).dropna().distinct()
    affected = sorted(r.n for r in moved.collect())  # at most as many as there are shards
    folder = run_dir(docs.sparkSession, "reshard")
    docs.where(F.col(shard_col).isin(affected)).write.partitionBy(shard_col).parquet(folder)
    return folder, affected


def reshard(docs: DataFrame, old_shard: str, shards: int = 16, file_col: str = "file", row_col: str = "row",
            text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` as they lie after the shards that change were written anew.

    ``file_col`` and ``row_col`` hold a row's file and its number there, from
    0; all rows of a file are of one old shard. New shards hold equal shares
    of all bytes, up to the block that lies on a cut; a row's size is its
    text's UTF-8 bytes plus one. Adds old_shard, shard and slot, which numbers
    the rows of a shard from 0 without gaps; these and the file's columns are
    replaced where ``docs`` has them. Rows of shards that change are read from
    their new files, the others from ``docs``. Null texts count as empty;
    repeated rows and null ids are placed like any other; a null old shard
    counts as shard 0. An empty table gives an empty result.
    """
    text, added = whole_text(text_col), ["old_shard", "shard", "slot"]
    size = F.octet_length(text).cast("long") + 1
    place = F.pmod(F.xxhash64(F.col(row_col), F.crc32(text)), F.lit(BLOCKS))
    block = (64 - F.floor(F.log2(size))) * BLOCKS + place
    old = F.coalesce(F.col(old_shard).cast("int"), F.lit(0))
    ranges = transfers(docs.select(old.alias("old_shard"), block.alias("block"), size.alias("size")), shards)
    ranges = docs.sparkSession.createDataFrame(ranges, "__old int, shard int, first long, last long")

    others = [name for name in docs.columns if name not in (*added, file_col, row_col)]
    rows = docs.select(*others, F.col(file_col).alias("__file"), F.col(row_col).alias("__row"), old.alias("old_shard"),
                       block.alias("__block"))
    at = ranges.select("__old", "shard", F.col("first").alias("__first"), F.col("last").alias("__last"))
    rows = rows.join(F.broadcast(at), (F.col("old_shard") == F.col("__old")) & F.col("__block").between(
        F.col("__first"), F.col("__last"))).select(*others, "old_shard", "shard", "__file", "__row")
    folder, affected = rewrite_affected(rows.drop("__file", "__row"), "shard", "old_shard",
                                        ranges.withColumnRenamed("__old", "old_shard"))
    written = docs.sparkSession.read.schema(rows.drop("__file", "__row").schema).parquet(folder)
    now = written.select(*others, "old_shard", "shard", F.col("_metadata.file_path").alias("__file"),
                         F.col("_metadata.row_index").alias("__row"))
    if not set(range(shards)) <= set(affected):
        now = now.union(rows.where(~F.col("shard").isin(affected)))
    files = now.groupBy("shard", "__file").agg(F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("shard").orderBy("__file").rowsBetween(Window.unboundedPreceding, -1)
    files = files.select("__file", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("__base"))
    if len(now.inputFiles()) <= FEW_FILES:
        files = F.broadcast(files)
    return now.join(files, "__file").select(*others, "old_shard", "shard", (F.col("__base") + F.col("__row")).alias("slot"))
