"""Cuts a batch of texts into words with array operations on their bytes.

Every character that can end a word is ASCII, so bytes can be judged one by one
and no word is cut inside a character.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 2 << 20   # text cut at once; a longer text is cut alone
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32


class Words(NamedTuple):
    words: pa.Array       # A-Z in lower case
    row: np.ndarray       # the row each word comes from
    follows: np.ndarray   # whether a word continues the piece of the word before it


def byte_class(characters: str) -> np.ndarray:
    """Which of the 256 bytes are among the ASCII characters."""
    found = np.zeros(256, bool)
    found[list(characters.encode("ascii"))] = True
    return found


def chunks(batch: pa.RecordBatch, text: str) -> Iterator[pa.RecordBatch]:
    """The batch in runs of rows whose texts have about CHUNK_BYTES together."""
    ends = np.cumsum(pc.binary_length(batch.column(text)).to_numpy(), dtype=np.int64)
    start = 0
    while start < batch.num_rows:
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + CHUNK_BYTES, "right")))
        yield batch.slice(start, stop - start)
        start = stop


def cut(texts: pa.Array, between: np.ndarray, breaks: np.ndarray | None = None) -> Words:
    """The words between bytes of the class ``between``; bytes of the class ``breaks`` also end a piece."""
    texts = texts.cast(pa.large_string())
    _, offsets, data = texts.buffers()
    edges = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    bytes_ = np.frombuffer(data, np.uint8)[edges[0]:edges[-1]] if data and edges[-1] > edges[0] else np.zeros(0, np.uint8)
    edges = edges - edges[0]
    inside = ~between[bytes_]
    if breaks is not None:
        inside &= ~breaks[bytes_]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    row_starts = edges[:-1][edges[:-1] < len(bytes_)]
    first[row_starts] = inside[row_starts]
    starts = np.flatnonzero(first)
    kept = np.cumsum(inside, dtype=np.int64)
    word_edges = np.append(kept[starts] - 1, kept[-1] if len(kept) else 0)
    words = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(word_edges), pa.py_buffer(LOWER[bytes_[inside]]))
    row = np.searchsorted(edges, starts, "right") - 1
    follows = np.zeros(len(starts), bool)
    follows[1:] = row[1:] == row[:-1]
    if breaks is not None:
        piece = np.cumsum(breaks[bytes_], dtype=np.int32)[starts]
        follows[1:] &= piece[1:] == piece[:-1]
    return Words(words, row, follows)
