"""Byte-level BPE encoding and decoding by ranked merges.

A text is split into words by the vocabulary's pattern. A word starts as the
ranks of its single bytes; step by step, the adjacent pair that makes the token
of lowest rank is merged, the leftmost one first. A task merges each distinct
word once, all new words of its next texts together, and remembers the ids.
Decoding puts the tokens' bytes together again.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StringType, StructType

from quarterbook.llm.corpus import whole_text
from quarterbook.llm.ranks import SPLIT_PATTERN, load_ranks
from quarterbook.llm.word_arrays import chunks

KEPT_WORDS = 500_000   # words whose ids a task remembers
SHORT = 64             # bytes of a word that is merged together with others
NO_RANK = 1 << 16      # above every rank


class PairRanks(NamedTuple):
    """Ranks of joined pairs: ``joined[first[a] + b]`` holds a * 65536 + that of (a, b), or another pair's entry."""
    single: np.ndarray    # rank of every single byte
    first: np.ndarray
    joined: np.ndarray


@lru_cache(maxsize=2)
def pair_ranks(path: str) -> PairRanks:
    """All pairs of tokens that make a token, the rows of their left tokens laid over each other without clashes."""
    ranks = load_ranks(path)
    rows: dict[int, dict[int, int]] = defaultdict(dict)
    for token, rank in ranks.items():
        for cut in range(1, len(token)):
            left, right = ranks.get(token[:cut]), ranks.get(token[cut:])
            if left is not None and right is not None:
                rows[left][right] = rank
    width = max(ranks.values()) + 1
    size, tries = width + 4 * sum(map(len, rows.values())), 0
    first, joined = [0] * width, np.full(size, -1)
    rng = np.random.default_rng(0)
    for left in sorted(rows, key=lambda a: (-len(rows[a]), a)):
        at = np.fromiter(rows[left], np.int64)
        shift = 0
        while (joined[at + shift] >= 0).any():
            shift, tries = int(rng.integers(len(joined) - width)), tries + 1
            if tries % 100_000 == 0:   # too crowded
                joined = np.append(joined, np.full(width, -1))
        first[left], joined[at + shift] = shift, (left << 16) + np.fromiter(rows[left].values(), np.int64)
    return PairRanks(np.array([ranks[bytes([b])] for b in range(256)]), np.array(first), joined)


def merge_short(words: list[bytes], pairs: PairRanks) -> list[list[int]]:
    """The token ids of every word; each step merges one pair in every word that still has one."""
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    parts = pairs.single[np.frombuffer(b"".join(words), np.uint8)]   # -1 once merged into the part before
    owner = np.repeat(np.arange(len(words)), sizes)
    at = np.arange(len(parts))   # the parts of unfinished words
    while len(at) > 1:
        left, of = parts[at], owner[at]
        found = pairs.joined[pairs.first[left[:-1]] + left[1:]]
        ranks = np.full(len(at), NO_RANK)
        ranks[:-1] = np.where((found >> 16 == left[:-1]) & (of[:-1] == of[1:]), found & 65535, NO_RANK)
        starts = np.flatnonzero(np.diff(of, prepend=-1))
        lowest = np.minimum.reduceat(ranks << 32 | np.arange(len(at)), starts)
        more = lowest >> 32 < NO_RANK
        place = lowest[more] & 0xFFFFFFFF
        parts[at[place]], parts[at[place + 1]] = lowest[more] >> 32, -1
        kept = np.repeat(more, np.diff(starts, append=len(at)))
        kept[place + 1] = False
        at = at[kept]
    ends = np.cumsum(np.bincount(owner[parts >= 0], minlength=len(words))).tolist()
    ids = parts[parts >= 0].tolist()
    return [ids[start:end] for start, end in zip([0, *ends], ends)]


def merge_long(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """The same for one word of any length, in time n log n for n bytes."""
    size = len(word)
    stop = [*range(1, size + 1), 0]       # where the part that starts here stops; ``size`` too once it is merged away
    left = list(range(-1, size))          # where the part before starts
    pairs = [(ranks[word[i:i + 2]], i, i + 2) for i in range(size - 1) if word[i:i + 2] in ranks]
    heapify(pairs)
    gone = bytearray(size + 1)
    while pairs:
        _, start, end = heappop(pairs)
        middle = stop[start]
        if gone[start] or middle >= size or stop[middle] != end:   # one of the two parts has changed since
            continue
        stop[start], gone[middle] = end, 1
        if end < size:
            left[end] = start
            if (rank := ranks.get(word[start:stop[end]])) is not None:
                heappush(pairs, (rank, start, stop[end]))
        if start and (rank := ranks.get(word[left[start]:end])) is not None:
            heappush(pairs, (rank, left[start], end))
    ids, start = [], 0
    while start < size:
        ids.append(ranks[word[start:stop[start]]])
        start = stop[start]
    return ids


def encode_words(words: list[str], ranks: dict[bytes, int], pairs: PairRanks) -> dict[str, str]:
    """Every word's token ids, joined by a space."""
    ids, short = {}, []
    for word in words:
        data = word.encode()
        if data in ranks:
            ids[word] = str(ranks[data])
        elif len(data) > SHORT:
            ids[word] = " ".join(map(str, merge_long(data, ranks)))
        else:
            short.append((word, data))
    if short:
        merged = merge_short([data for _, data in short], pairs)
        ids.update((word, " ".join(map(str, each))) for (word, _), each in zip(short, merged))
    return ids


def encoded(batches: Iterator[pa.RecordBatch], ranks: dict[bytes, int], pairs: PairRanks,
            kept_words: int = KEPT_WORDS) -> Iterator[pa.RecordBatch]:
    """A task's rows (doc_id, text) as rows (doc_id, n_tokens, ids, decoded)."""
    split = regex.compile(SPLIT_PATTERN).findall
    token = {str(rank): token for token, rank in ranks.items()}
    known: dict[str, str] = {}
    for batch in batches:
        for part in chunks(batch, "text"):
            words = [split(text) for text in part.column("text").to_pylist()]
            if len(known) > kept_words:
                known = {}
            known |= encode_words(list(set().union(*words) - known.keys()), ranks, pairs)
            ids = [" ".join(map(known.__getitem__, each)) for each in words]
            tokens = [each.split() for each in ids]
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(map(len, tokens), pa.int64()), pa.array(ids, pa.string()),
                 pa.array([b"".join(map(token.__getitem__, each)) for each in tokens], pa.binary())],
                names=["doc_id", "n_tokens", "ids", "decoded"])


def encode_and_decode(docs: DataFrame, ranks_path: str, kept_words: int = KEPT_WORDS, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: doc_id, n_tokens, ids (joined by a space), decoded (binary).

    Null texts count as empty; an empty text has no token. An empty table
    gives an empty result. Other columns of ``docs`` are not read. A task that
    remembers more than ``kept_words`` words forgets them and starts anew.
    """
    tables = docs.sparkSession.sparkContext.broadcast((load_ranks(ranks_path), pair_ranks(ranks_path)))
    rows = docs.select(F.col(id_col).alias("doc_id"), whole_text(text_col).alias("text"))
    schema = StructType([rows.schema["doc_id"]]).add("n_tokens", LongType()).add("ids", StringType()).add("decoded", BinaryType())
    return rows.mapInArrow(lambda batches: encoded(batches, *tables.value, kept_words), schema)
