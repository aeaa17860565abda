"""Ranks documents for a set of query texts, term at a time with a limited number of accumulators.

A first pass over the corpus keeps, per document, its length and how often it
holds each query term. With the corpus totals known, every block of documents
is ranked for every query: terms come rarest first, and each adds to the
partial scores, the accumulators, of the documents that hold it. Once the terms
still to come cannot lift a new document to the k-th best partial score, no
accumulators are created any more and only the existing ones are completed.
Each task hands on its k best documents per query.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarterbook.llm.corpus import stored, whole_text
from quarterbook.llm.word_arrays import chunks, cut

ITEMS_AT_ONCE = 5000   # queries answered by one pass over the corpus, which bounds what a task holds
# terms are runs of letters and digits; every character beyond ASCII counts as a letter
BETWEEN_TERMS = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


def query_terms(texts: list[str]) -> tuple[pa.Array, list[tuple[np.ndarray, np.ndarray]]]:
    """All distinct terms, and per text the places of its terms among them and how often it has each."""
    found = cut(pa.array(texts, pa.string()), BETWEEN_TERMS)
    coded = found.words.dictionary_encode()
    codes = coded.indices.to_numpy(zero_copy_only=False)
    return coded.dictionary, [np.unique(codes[found.row == k], return_counts=True) for k in range(len(texts))]


def term_counts(docs: DataFrame, terms: pa.Array) -> DataFrame:
    """(doc_id, n_terms, terms, counts): a row's number of terms, and the given ones among them by their places."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch, "text"):
                found = cut(part.column("text"), BETWEEN_TERMS)
                place = pc.fill_null(pc.index_in(found.words, value_set=terms), -1).to_numpy(zero_copy_only=False)
                known = place >= 0
                keys, counts = np.unique(found.row[known] * len(terms) + place[known], return_counts=True)
                edges = pa.array(np.searchsorted(keys, np.arange(part.num_rows + 1) * len(terms)), pa.int32())
                yield pa.RecordBatch.from_arrays([
                    part.column("doc_id"), pa.array(np.bincount(found.row, minlength=part.num_rows), pa.int64()),
                    pa.ListArray.from_arrays(edges, pa.array(keys % max(len(terms), 1), pa.int32())),
                    pa.ListArray.from_arrays(edges, pa.array(counts, pa.int32()))],
                    names=["doc_id", "n_terms", "terms", "counts"])

    return docs.mapInArrow(counted, "doc_id long, n_terms long, terms array<int>, counts array<int>")


class Ranking:
    """The best documents so far for every query."""

    def __init__(self, items: list[tuple[np.ndarray, np.ndarray]], frequency: np.ndarray, n_docs: int, all_terms: int,
                 top: int) -> None:
        self.n_docs, self.all_terms, self.top = n_docs, all_terms, top
        self.weight = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) for df in frequency.tolist()],
                               dtype=np.int64)
        # rarest terms first
        self.items = [(terms[order], times[order]) for terms, times in items
                      for order in [np.argsort(frequency[terms], kind="stable")]]
        self.best = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(items)

    def add(self, ids: np.ndarray, lengths: np.ndarray, rows: np.ndarray, terms: np.ndarray, counts: np.ndarray) -> None:
        """Ranks a block of documents: entry k says that document ``rows[k]`` holds ``terms[k]`` ``counts[k]`` times."""
        norm = 100 - 75 + 75 * lengths * self.n_docs // self.all_terms
        gains = self.weight[terms] * (1_000_000_000 * counts // (1000 * counts + 8 * norm[rows]))
        order = np.argsort(terms, kind="stable")
        rows, gains = rows[order], gains[order]
        edges = np.searchsorted(terms[order], np.arange(len(self.weight) + 1))
        highest = np.zeros(len(self.weight), np.int64)
        held = np.flatnonzero(np.diff(edges))
        if len(held):
            highest[held] = np.maximum.reduceat(gains, edges[held])
        for k, (mine, times) in enumerate(self.items):
            scores = self.scores(len(ids), mine, times, rows, gains, edges, highest, self.floor(k))
            self.keep(k, ids, scores)

    def floor(self, k: int) -> int:
        """The score of the query's last place so far; 0 while places are free."""
        scores = self.best[k][1]
        return int(scores[-1]) if len(scores) == self.top else 0

    def scores(self, n: int, terms: np.ndarray, times: np.ndarray, rows: np.ndarray, gains: np.ndarray, edges: np.ndarray,
               highest: np.ndarray, floor: int) -> np.ndarray:
        """Accumulators after all terms: exact for every document that can be among the best, else 0 or partial."""
        accumulators = np.zeros(n, np.int64)
        to_come = np.cumsum((highest[terms] * times)[::-1])[::-1]
        creating = True
        for term, many, bound in zip(terms, times, to_come):
            at, gain = rows[edges[term]:edges[term + 1]], gains[edges[term]:edges[term + 1]] * many
            if creating and n >= self.top and bound < accumulators.max():
                floor = max(floor, int(np.partition(accumulators, n - self.top)[n - self.top]))
            if creating and bound < floor:   # a tie could still win by its id
                creating = False
            if not creating:
                live = accumulators[at] > 0
                at, gain = at[live], gain[live]
            accumulators[at] += gain         # a document occurs once per term
        return accumulators

    def keep(self, k: int, ids: np.ndarray, scores: np.ndarray) -> None:
        least = max(self.floor(k), 1)
        if len(scores) > self.top:
            least = max(least, int(np.partition(scores, len(scores) - self.top)[len(scores) - self.top]))
        good = np.flatnonzero(scores >= least)
        if len(good):
            ids, scores = np.append(self.best[k][0], ids[good]), np.append(self.best[k][1], scores[good])
            order = np.lexsort((ids, -scores))[:self.top]
            self.best[k] = ids[order], scores[order]


def ranked(counts: DataFrame, n_items: int, ranking: Ranking) -> DataFrame:
    """(item, doc_id, score): every task's best documents for each query."""
    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            terms, times = batch.column("terms"), batch.column("counts")
            rows = np.repeat(np.arange(batch.num_rows), terms.value_lengths().to_numpy())
            ranking.add(batch.column("doc_id").to_numpy(), batch.column("n_terms").to_numpy(), rows,
                        terms.flatten().to_numpy(), times.flatten().to_numpy().astype(np.int64))
        ids, scores = zip(*ranking.best)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(np.arange(n_items), list(map(len, ids))), pa.int32()), pa.array(np.concatenate(ids)),
             pa.array(np.concatenate(scores))], names=["item", "doc_id", "score"])

    return counts.mapInArrow(best, "item int, doc_id long, score long")


def search(docs: DataFrame, items: DataFrame, top: int = 10, id_col: str = "doc_id", text_col: str = "text",
           item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """The ``top`` documents with the highest scores above 0 for each item: item_id, rank (from 1), doc_id, score.

    Equal scores rank by the smaller id. Null texts have no terms, and an item
    without terms, or whose terms no document holds, has no rows. Rows of
    ``items`` that share an id are one item with all their distinct texts.
    Rows of ``docs`` that share an id rank each on its own; those without an id
    count in the corpus's totals but are not ranked. An empty table on either
    side gives an empty result. Other columns are not read.

    The items pass through the driver a block at a time.
    """
    one_each = items.groupBy(F.col(item_col).alias("item_id")).agg(
        F.array_join(F.sort_array(F.collect_set(item_text_col)), " ").alias("text"))
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), whole_text(text_col).alias("text"))
    spark, results, id_type = docs.sparkSession, [], one_each.schema["item_id"].dataType.simpleString()
    for block in batched(one_each.orderBy("item_id").toLocalIterator(), ITEMS_AT_ONCE):
        terms, wanted = query_terms([r.text for r in block])
        counts = stored(term_counts(texts, terms), "term_counts")
        totals = counts.agg(F.count_if(F.col("n_terms") > 0), F.sum("n_terms")).first()
        if not totals[1] or not len(terms):
            continue
        frequency = np.zeros(len(terms), np.int64)   # one number per query term of the block
        for term, n in counts.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
            frequency[term] = n
        found = ranked(counts.where("doc_id IS NOT NULL AND size(terms) > 0"), len(block),
                       Ranking(wanted, frequency, totals[0], totals[1], top))
        names = spark.createDataFrame([(k, r.item_id) for k, r in enumerate(block)],
                                      f"item int, item_id {id_type}")
        results.append(found.join(names, "item"))
    if not results:
        return spark.createDataFrame([], f"item_id {id_type}, rank int, doc_id long, score long")
    together = results[0]
    for more in results[1:]:
        together = together.unionByName(more)
    best_first = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return (together.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= top)
            .select("item_id", "rank", "doc_id", "score"))
