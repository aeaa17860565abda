"""Finds phrases whose words occur together far more often than apart, by the stripes pattern.

A stripe belongs to a prefix of one to four words and counts the words that come
next. Every task makes stripes of its own texts and packs them into blocks by
their prefixes, so that few rows travel; stripes of the same prefix are then
merged word by word. The merged stripes hold all that scoring needs: the
count of every extension, which is also the total of the next longer prefix,
and the most frequent extension of a phrase, which tells whether the phrase
only ever occurs inside a longer one.

A phrase is at most as frequent as any part of it. So words are counted first,
then pairs of frequent words, then longer phrases made of frequent pairs. Tasks
know the frequent parts from a table of bits of a fixed size, which may let a
rare part through but never loses a frequent one.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarterbook.llm.corpus import stored, whole_text
from quarterbook.llm.word_arrays import byte_class, chunks, cut

BETWEEN_WORDS = byte_class(" \t")
BETWEEN_PIECES = byte_class(".,;:!?\n\v\f\r")
FILTER_BITS = 1 << 27          # 16 MB in the driver and in every task, whatever the corpus's size
BITMAP_BITS = 1 << 15          # bits of one row that Spark's bitmap functions build
WORDS_AT_ONCE = 2_000_000      # words that a task holds before it passes on its counts
SEGMENT = 1 << 26              # a stripe is cut into one more segment for so many occurrences of its prefix
BLOCKS = 2048                  # stripes are merged in so many parts, each with all stripes of its prefixes
BLOCKS_AT_ONCE = 1000          # rows that a task merges at once
SEED = 42
# products of counts may pass 64 bits
SCORE = """(1000 * CAST(a AS DECIMAL(18, 0)) * CAST(n AS DECIMAL(16, 0)))
           div (CAST(l AS DECIMAL(18, 0)) * CAST(r AS DECIMAL(18, 0)))"""
# A block has its prefixes one to a line, the next words of each on the same line of ``next``, and all their counts.
BLOCK = "block int, lang string, prefix string, next string, counts array<int>"


class Coded(NamedTuple):
    """Words as numbers, which take far less memory than their texts."""
    names: pa.Array       # every distinct word
    codes: np.ndarray     # the place of each word in ``names``
    follows: np.ndarray   # whether a word continues the piece of the word before it


def languages(docs: DataFrame, text_col: str, lang_col: str) -> DataFrame:
    return docs.select(F.coalesce(lang_col, F.lit("und")).alias("lang"), whole_text(text_col).alias("text"))


def words_by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, Coded]]:
    """The words of a task's texts, as many of one language together as memory allows."""
    waiting: dict[str, list[tuple[pa.DictionaryArray, np.ndarray]]] = {}

    def size(lang: str) -> int:
        return sum(len(follows) for _, follows in waiting[lang])

    def joined(lang: str) -> tuple[str, Coded]:
        words, follows = zip(*waiting.pop(lang))
        parts = pa.chunked_array(words).unify_dictionaries().chunks
        return lang, Coded(parts[0].dictionary, np.concatenate([part.indices.to_numpy() for part in parts]), np.concatenate(follows))

    for batch in batches:
        for part in chunks(batch, "text"):
            for lang in pc.unique(part.column("lang")):
                texts = part.filter(pc.equal(part.column("lang"), lang)).column("text")
                found = cut(texts, BETWEEN_WORDS, BETWEEN_PIECES)
                words = found.words.dictionary_encode()
                words = pa.DictionaryArray.from_arrays(words.indices, words.dictionary.cast(pa.string()))
                waiting.setdefault(lang.as_py(), []).append((words, found.follows))
            if sum(map(size, waiting)) > WORDS_AT_ONCE:
                yield joined(max(waiting, key=size))
    while waiting:
        yield joined(next(iter(waiting)))


def count_words(docs: DataFrame, min_count: int) -> DataFrame:
    """(lang, word, n) of every frequent word; the row without a word counts all words of the language."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, found in words_by_language(batches):
            words = pa.concat_arrays([found.names, pa.nulls(1, pa.string())])
            n = pa.array(np.append(np.bincount(found.codes, minlength=len(found.names)), len(found.codes)))
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(n)), words, n], names=["lang", "word", "n"])

    rows = docs.mapInArrow(counted, "lang string, word string, n long")
    return rows.groupBy("lang", "word").agg(F.sum("n").alias("n")).where(F.col("word").isNull() | (F.col("n") >= min_count))


def turned(value: Column) -> Column:
    return F.shiftleft(value, 1).bitwiseOR(F.shiftrightunsigned(value, 63))


def bit_table(hashes: DataFrame) -> np.ndarray:
    """A table of FILTER_BITS bits, set where the column ``hash`` points to."""
    place = F.col("hash").bitwiseAND(FILTER_BITS - 1) + 1   # Spark counts these places from 1
    rows = (hashes.select(place.alias("place")).groupBy(F.bitmap_bucket_number("place").alias("bucket"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("bits")))
    table = np.zeros((FILTER_BITS // BITMAP_BITS, BITMAP_BITS // 8), np.uint8)
    for row in rows.toLocalIterator():
        table[row.bucket - 1] = np.frombuffer(row.bits, np.uint8)
    return table.reshape(-1)


def marked(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    place = (hashes & np.uint64(FILTER_BITS - 1)).astype(np.int64)
    return (table[place >> 3] >> (place & 7).astype(np.uint8) & 1).astype(bool)


def joined_runs(values: pa.Array, starts: np.ndarray, between: str) -> pa.Array:
    """One text for each run of values, which begin at ``starts``."""
    return pc.binary_join(pa.ListArray.from_arrays(pa.array(np.append(starts, len(values)), pa.int32()), values), between)


def stripes(lang: str, found: Coded, lengths: range, hot: dict[str, int], words: np.ndarray,
            pairs: np.ndarray | None) -> Iterator[pa.RecordBatch]:
    """Blocks of the stripes of one batch for phrases of the given lengths whose parts may be frequent.

    ``hot`` gives the number of segments for the language's very frequent words.
    """
    names, codes, follows = found
    seed = xxhash.xxh64_intdigest(lang, SEED)
    hashes = np.array([xxhash.xxh64_intdigest(w, seed) for w in names.to_pylist()], np.uint64)
    segments = np.array([hot.get(w, 1) for w in names.to_pylist()]) if hot else None
    frequent = marked(words, hashes)[codes]
    at = np.flatnonzero(frequent[:-1] & frequent[1:] & follows[1:])
    if pairs is not None:
        one, two = hashes[codes[at]], hashes[codes[at + 1]]
        at = at[marked(pairs, (one << np.uint64(1) | one >> np.uint64(63)) ^ two)]
    prefix = codes.copy()   # a number for the phrase that starts at each word, one word shorter than counted
    for length in range(2, lengths.stop):
        if length > 2:      # both parts that are one word shorter start at ``at`` and right after it
            at = at[:-1][np.diff(at) == 1]
        if not len(at):
            return
        same = pa.array(prefix[at] * np.int64(len(names)) + codes[at + length - 1]).dictionary_encode().indices.to_numpy()
        counts = np.bincount(same)
        first = np.empty(len(counts), np.int64)
        first[same] = at    # any place of the phrase will do
        if length in lengths:
            last = codes[first + length - 1]
            part = np.zeros(len(first), np.uint64)
            for k in range(length - 1):
                part = part * np.uint64(31) + hashes[codes[first + k]]
            if hot:
                cuts = np.min([segments[codes[first + k]] for k in range(length - 1)], axis=0)
                part += (hashes[last] >> np.uint64(32)) % cuts.astype(np.uint64)
            stripe = (part % np.uint64(BLOCKS)).astype(np.int64) << 32 | prefix[first]
            order = np.argsort(stripe)
            stripe = stripe[order]
            starts = np.flatnonzero(np.diff(stripe, prepend=-1))
            block = stripe[starts] >> 32
            rows = np.flatnonzero(np.diff(block, prepend=-1))
            heads = first[order[starts]]
            text = [names.take(pa.array(codes[heads + k])) for k in range(length - 1)]
            edges = pa.array(np.append(starts[rows], len(order)), pa.int32())
            yield pa.RecordBatch.from_arrays([
                pa.array(block[rows], pa.int32()), pa.array([lang] * len(rows)),
                joined_runs(pc.binary_join_element_wise(*text, " "), rows, "\n"),
                joined_runs(joined_runs(names.take(pa.array(last[order])), starts, " "), rows, "\n"),
                pa.ListArray.from_arrays(edges, pa.array(counts[order], pa.int32()))],
                names=["block", "lang", "prefix", "next", "counts"])
        prefix[at] = same


def merge_stripes(parts: DataFrame, min_count: int) -> DataFrame:
    """(lang, prefix, next, n): the frequent extensions after stripes of the same prefix are added up."""
    names = ["block", "lang", "prefix", "next"]

    def added(table: pa.Table) -> pa.Table:
        return table.group_by(names).aggregate([("n", "sum")]).rename_columns([*names, "n"])

    def counted(batch: pa.RecordBatch) -> pa.Table:
        """One row for every extension in the blocks."""
        prefixes = pc.split_pattern(batch.column("prefix"), "\n")
        words = pc.split_pattern(pc.split_pattern(batch.column("next"), "\n").flatten(), " ")
        stripe = pc.list_parent_indices(words)
        row = pc.list_parent_indices(prefixes).take(stripe)
        return pa.table([batch.column("block").take(row), batch.column("lang").take(row), prefixes.flatten().take(stripe),
                         words.flatten(), batch.column("counts").flatten().cast(pa.int64())], names=[*names, "n"])

    def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting = None   # the last block, which may go on in the next batch
        for batch in batches:
            for first in range(0, batch.num_rows, BLOCKS_AT_ONCE):
                part = batch.slice(first, BLOCKS_AT_ONCE)
                table = added(counted(part) if waiting is None else pa.concat_tables([waiting, counted(part)]))
                open_ = pc.equal(table["block"], part.column("block")[part.num_rows - 1])
                waiting = table.filter(open_)
                yield from whole(table.filter(pc.invert(open_)))
        if waiting is not None:
            yield from whole(waiting)

    def whole(table: pa.Table) -> list[pa.RecordBatch]:
        return table.filter(pc.greater_equal(table["n"], min_count)).drop_columns("block").to_batches()

    return (parts.repartition("block").sortWithinPartitions("block")
            .mapInArrow(merged, "lang string, prefix string, next string, n long"))


def frequent_phrases(docs: DataFrame, min_count: int = 100, longest: int = 5, text_col: str = "text",
                     lang_col: str = "lang") -> DataFrame:
    """(lang, prefix, next, n): every word and phrase with at least ``min_count`` occurrences.

    ``next`` is the last word and ``prefix`` the words before it, empty for a
    single word. The row without ``next`` counts all words of the language.
    """
    texts, context = languages(docs, text_col, lang_col), docs.sparkSession.sparkContext
    words = stored(count_words(texts, min_count), "frequent_words")
    hot: dict[str, dict[str, int]] = {}   # one entry at most for every SEGMENT words of the corpus
    for row in words.where(F.col("word").isNotNull() & (F.col("n") >= SEGMENT)).toLocalIterator():
        hot.setdefault(row.lang, {})[row.word] = 1 + row.n // SEGMENT
    word_bits = context.broadcast(bit_table(words.where("word IS NOT NULL").select(F.xxhash64("lang", "word").alias("hash"))))

    def count(lengths: range, pair_bits) -> DataFrame:
        def made(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for lang, found in words_by_language(batches):
                if len(found.codes) > 1:
                    yield from stripes(lang, found, lengths, hot.get(lang, {}), word_bits.value, pair_bits and pair_bits.value)
        return stored(merge_stripes(texts.mapInArrow(made, BLOCK), min_count), "stripes")

    pairs = count(range(2, 3), None)
    pair_hash = turned(F.xxhash64("lang", "prefix")).bitwiseXOR(F.xxhash64("lang", "next"))
    pair_bits = context.broadcast(bit_table(pairs.select(pair_hash.alias("hash"))))
    single = words.select("lang", F.lit("").alias("prefix"), F.col("word").alias("next"), "n")
    return single.unionByName(pairs).unionByName(count(range(3, longest + 1), pair_bits)) if longest > 2 else single.unionByName(pairs)


def collocations(docs: DataFrame, min_count: int = 100, longest: int = 5, top: int = 2000, text_col: str = "text",
                 lang_col: str = "lang") -> DataFrame:
    """The highest-scoring phrases of each language: lang, rank (from 1), phrase, a, l, r, n, score.

    Texts are cut at punctuation marks and line ends, and phrases of two to
    ``longest`` words are counted in between, A-Z in lower case. A phrase with
    ``a`` occurrences among the language's ``n`` words, cut into parts with
    ``l`` and ``r`` occurrences, scores floor(1000 * a * n / (l * r)); its
    lowest cut counts, the first of equal ones. Phrases with fewer than
    ``min_count`` occurrences are left out, and so are those that never occur
    outside one longer phrase.

    A null language counts as ``und``, a null text as empty; repeated rows count
    each. An empty table gives an empty result. Other columns are not read.
    """
    found = stored(frequent_phrases(docs, min_count, longest, text_col, lang_col), "phrases")
    phrase = F.when(F.col("prefix") == "", F.col("next")).otherwise(F.concat_ws(" ", "prefix", "next"))
    counts = found.where("next IS NOT NULL").select("lang", "prefix", phrase.alias("phrase"), "n")
    # of all phrases around a phrase, those with just one more word are the most frequent
    behind = counts.select("lang", F.col("prefix").alias("phrase"), "n")
    before = counts.select("lang", F.expr("substring_index(phrase, ' ', -(size(split(phrase, ' ')) - 1))").alias("phrase"), "n")
    longer = behind.unionByName(before).where("phrase <> ''").groupBy("lang", "phrase").agg(F.max("n").alias("longer"))
    kept = (counts.where("prefix <> ''").withColumnRenamed("n", "a").join(longer, ["lang", "phrase"], "left")
            .where("longer IS NULL OR longer < a"))

    cuts = kept.select("lang", "phrase", "a", F.explode(F.expr("sequence(1, size(split(phrase, ' ')) - 1)")).alias("k"))
    cuts = cuts.selectExpr("*", "substring_index(phrase, ' ', k) AS left",
                           "substring_index(phrase, ' ', k - size(split(phrase, ' '))) AS right")
    parts = counts.drop("prefix")
    totals = found.where("next IS NULL").select("lang", F.col("n"))
    scored = (cuts.join(parts.selectExpr("lang", "phrase AS left", "n AS l"), ["lang", "left"])
              .join(parts.selectExpr("lang", "phrase AS right", "n AS r"), ["lang", "right"]).join(totals, "lang"))
    lowest = (scored.withColumn("score", F.expr(SCORE)).groupBy("lang", "phrase", "a", "n")
              .agg(F.min(F.struct("score", "k", "l", "r")).alias("cut")))
    best_first = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    return (lowest.withColumn("rank", F.row_number().over(best_first).cast("long")).where(F.col("rank") <= top)
            .select("lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score"))
