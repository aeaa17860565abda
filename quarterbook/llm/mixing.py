"""Mixes the sources of a corpus to target weights, in built-in expressions only.

Every document has a hash, and a source's budget of words becomes a threshold
on it: documents below the threshold are in the mix. The threshold is found
from histograms: words are summed by source and leading digit of the hash, the
digit in which the running sum passes the budget is the boundary, and only the
documents inside it are summed again by their next digit. Documents are never
sorted, and a larger budget keeps every document of a smaller one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarterbook.llm.corpus import stored, whole_text

WORD = r"[^\x20\x09-\x0D]+"
DIGIT_BITS, DIGITS = 15, 4   # a hash is read as four digits; a source's histogram has 32,768 buckets at most


def document_hash(doc_id: Column, text: Column) -> Column:
    """60 bits that stay the same from run to run; rows without an id are told apart by their text."""
    spare = 64 - DIGIT_BITS * DIGITS
    return F.shiftrightunsigned(F.when(doc_id.isNull(), F.xxhash64(text)).otherwise(F.xxhash64(doc_id)), spare)


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: int) -> DataFrame:
    """Adds ``target`` to the sources (source, source_size; one row each).

    Sources in code-point order, null last, take the weights in turn and share
    ``share`` times all words by them. A target stops at ``most`` times its
    source's words; what is left over goes to the others by weight. That is a
    common level of words per unit of weight: sources that reach their own
    limit below it stop there, and the level is read off where the next one
    no longer does.
    """
    in_turn = F.array(*[F.lit(float(w)) for w in weights])
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    by_limit = Window.orderBy("limit_per_weight", "place")
    everything = Window.partitionBy(F.lit(1))
    rows = (sizes.withColumn("place", place)
            .withColumn("weight", F.get(in_turn, F.col("place") % len(weights)))
            .withColumn("limit", F.col("source_size") * F.lit(float(most)))
            .withColumn("limit_per_weight", F.col("limit") / F.col("weight")))
    below = F.coalesce(F.sum("limit").over(by_limit.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    weight_left = F.sum("weight").over(by_limit.rowsBetween(0, Window.unboundedFollowing))
    budget = F.sum("source_size").over(everything) * F.lit(float(share))
    rows = rows.withColumn("level", (budget - below) / weight_left)
    stops = F.col("limit_per_weight") <= F.col("level")
    common = F.min_by(F.when(~stops, F.col("level")), F.when(~stops, F.struct("limit_per_weight", "place"))).over(everything)
    return rows.select("source", "source_size",
                       F.when(stops, F.col("limit")).otherwise(F.col("weight") * common).alias("target"))


def source_thresholds(rows: DataFrame, targets: DataFrame) -> DataFrame:
    """Adds to the sources how the documents (source, size, hash) reach their targets.

    Every document is taken ``whole`` times, and once more if its hash is below
    ``edge``, or equal to it where ``with_edge`` is set. Null where a source has
    no words.
    """
    whole = F.floor(F.try_divide("target", "source_size"))
    edges = targets.select("source", whole.alias("whole"), F.greatest(
        F.floor(F.col("target") - whole * F.col("source_size")), F.lit(0)).alias("budget"), F.lit(0).cast("long").alias("edge"))
    same_source = F.col("of.source").eqNullSafe(F.col("edges.source"))
    for digit in reversed(range(DIGITS)):
        bucket = F.shiftright("hash", digit * DIGIT_BITS)
        inside = rows.alias("of").join(
            edges.alias("edges"), same_source & (F.shiftright(bucket, DIGIT_BITS) == F.col("edges.edge")))
        sums = (inside.groupBy("edges.source", "whole", "budget", bucket.alias("bucket"))
                .agg(F.sum("size").alias("size")))
        through = F.sum("size").over(Window.partitionBy("source").orderBy("bucket"))
        edges = stored(
            sums.withColumn("through", through).where("through - size <= budget AND budget < through")
            .selectExpr("source", "whole", "budget - (through - size) AS budget", "bucket AS edge", "size AS edge_size"), "mix_edges")
    found = edges.selectExpr("source", "whole", "edge", "2 * budget >= edge_size AS with_edge").alias("edges")
    return targets.alias("of").join(found, same_source, "left").select(
        "of.source", "source_size", "target", "whole", "edge", "with_edge")


def _copies(hashed: Column, most: int) -> Column:
    more = (hashed < F.col("plan.edge")) | ((hashed == F.col("plan.edge")) & F.col("plan.with_edge"))
    # texts without words below the edge would pass the limit
    return F.coalesce(F.least(F.col("plan.whole") + more.cast("int"), F.lit(most)), F.lit(0)).cast("int")


def _plan(docs: DataFrame, weights: Sequence[float], share: float, most: int, id_col: str, text_col: str,
          source_col: str) -> tuple[DataFrame, DataFrame]:
    text = whole_text(text_col)
    rows = stored(docs.select(F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"),
                              F.regexp_count(text, F.lit(WORD)).cast("long").alias("size"),
                              document_hash(F.col(id_col), text).alias("hash")), "mix_sizes")
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = stored(source_targets(sizes, weights, share, most), "mix_targets")
    return rows, stored(source_thresholds(rows, targets), "mix_plan")


def mix(docs: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, most: int = 2,
        id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """One row per row of ``docs``: doc_id, source, size, source_size, target, taken, copies.

    ``size`` counts the text's words (null text: none), ``taken`` those that the
    mix takes, ``copies`` how often it takes the document, ``most`` times at
    most. A source's taken words miss its target by half a document at most.
    Rows that share an id go together; a null source is a source of its own.
    An empty table gives an empty result. Other columns are not read.
    """
    rows, plan = _plan(docs, weights, share, most, id_col, text_col, source_col)
    joined = rows.alias("of").join(plan.alias("plan"), F.col("of.source").eqNullSafe(F.col("plan.source")))
    copies = _copies(F.col("hash"), most)
    return joined.select("doc_id", "of.source", "size", "source_size", "target", (F.col("size") * copies).alias("taken"),
                         copies.alias("copies"))


def draw(docs: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, most: int = 2,
         id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """The mix itself: the rows of ``docs`` with all their columns, each as often as ``mix`` takes it.

    Documents are filtered where they are read; no text is shuffled.
    """
    _, plan = _plan(docs, weights, share, most, id_col, text_col, source_col)
    hashed = document_hash(docs[id_col], whole_text(text_col))
    drawn = docs.withColumn("__hash", hashed).alias("of").join(
        plan.alias("plan"), F.col(f"of.{source_col}").eqNullSafe(F.col("plan.source")))
    times = F.explode(F.array_repeat(F.lit(1), _copies(F.col("__hash"), most)))
    return drawn.select(*[F.col(f"of.`{name}`") for name in docs.columns], times.alias("__time")).drop("__time")
