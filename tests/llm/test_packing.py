"""Packing against the tokenizer itself, exhaustive subset sums and the limits of every sequence."""

from __future__ import annotations

import itertools
import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from quarterbook.llm import packing
from quarterbook.llm.ranks import encoding

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
TEXTS = [None, "", " ", "  a  b\n\n c ", "it's we'll  2024!! x y 　 z\x1c q", "é" * 3000, "word " * 5000, "\n" * 50,
         "naïve 東京タワー 🙂🙂", "a\r\n\tb"]


@pytest.mark.parametrize("text", [t or "" for t in TEXTS])
def test_tokens_equal_the_tokenizer(text):
    want = Tokenizer.from_file(PATH).encode(text, add_special_tokens=False).ids
    assert encoding(RANKS).encode_ordinary(text) == want


def test_fullest_equals_all_subsets():
    rng = random.Random(3)
    for _ in range(200):
        counts = {rng.randint(1, 30): rng.randint(1, 3) for _ in range(4)}
        got = packing.fullest(counts, 40)
        assert all(0 < n <= counts[k] for k, n in got.items())
        items = [k for k, n in counts.items() for _ in range(n)]
        items.remove(max(counts))
        best = max(sum(c) for r in range(len(items) + 1) for c in itertools.combinations(items, r)
                   if sum(c) + max(counts) <= 40)
        assert sum(k * n for k, n in got.items()) == best + max(counts)


def test_every_piece_has_its_own_place(spark):
    rng = random.Random(5)
    rows = [(i, t) for i, t in enumerate(TEXTS)] + [(None, "alone"), (3, TEXTS[3]), (3, TEXTS[3])]
    rows += [(100 + i, " ".join(rng.choices(["one", "two", "three"], k=rng.randint(1, 400)))) for i in range(300)]
    docs = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id long, text string, length int").repartition(4)
    got = packing.pack(docs, RANKS, capacity=128).collect()
    tokenizer = Tokenizer.from_file(PATH)
    want = []
    for i, t in rows:
        ids = [*tokenizer.encode(t or "", add_special_tokens=False).ids, 2]
        cuts = [0, *range((len(ids) - 1) % 128 + 1, len(ids) + 1, 128)]
        want += [(i, k, a, b - a, zlib.crc32(np.array(ids[a:b], "<u4").tobytes()))
                 for k, (a, b) in enumerate(zip(cuts, cuts[1:]))]
    assert sorted(map(str, want)) == sorted(str((r.doc_id, r.piece, r.start, r.length, r.ids_crc32)) for r in got)
    sequences = defaultdict(list)
    for r in got:
        sequences[r.sequence_id].append((r.offset, r.length))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 128
    total = sum(r.length for r in got)
    assert len(sequences) <= 1.01 * total / 128  # no packing can do with fewer than total / 128


def test_empty_table(spark):
    assert packing.pack(spark.createDataFrame([], "doc_id long, text string"), RANKS).count() == 0
