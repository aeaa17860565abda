"""Connected components of a link table, by alternating star contractions.

Each pass replaces a node's links by links to its smallest neighbour, until
every component is one star around its smallest node. Passes are joins and
aggregates over stored tables, so no component is gathered in one place and a
node with very many links is split by adaptive execution.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarterbook.llm.corpus import stored


def _star(links: DataFrame, upward: bool) -> DataFrame:
    """Link each node's larger (upward) or smaller neighbours to the smallest node around it."""
    down = links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
    around = down.union(down.select(F.col("v").alias("u"), F.col("u").alias("v"))) if upward else down
    around = stored(around, "links") if upward else around
    least = stored(around.groupBy("u").agg(F.least("u", F.min("v")).alias("m")), "least")
    moved = around.join(least, "u")
    if upward:
        out = moved.where("v > u").select(F.col("v").alias("a"), F.col("m").alias("b"))
    else:
        out = moved.select(F.col("v").alias("a"), F.col("m").alias("b")).union(
            least.select(F.col("u").alias("a"), F.col("m").alias("b")))
    return out.where("a != b").distinct()


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b: bigint); component is its smallest node.

    Repeated links, links in both directions and self-links are allowed; a
    node without a link to another node is absent from the result.
    """
    links = stored(links.select("a", "b").where("a != b").distinct(), "links")
    seen = None
    while True:
        links = stored(_star(stored(_star(links, True), "links"), False), "links")
        state = links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == seen:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        seen = state
