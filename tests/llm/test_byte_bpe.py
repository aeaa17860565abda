"""Byte-level BPE against the tiktoken library, and the round trip."""

from __future__ import annotations

import os
import random

import pyarrow as pa

from quarterbook.llm import byte_bpe
from quarterbook.llm.byte_bpe import encode_and_decode
from quarterbook.llm.ranks import encoding, load_ranks

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def test_ids_equal_tiktoken_and_decode_to_the_text(spark):
    rng = random.Random(9)
    texts = [None, "", " ", "  a  b\n\n c ", "it's we'll  2024!! x\xa0y 　 z\x1c q\x85", "é" * 300, "x" * 500,
             "naïve 東京タワー 🙂🙂", "a\r\n\tb", "the the the", '"quoted" \\ back', "<|endoftext|>", "word " * 3000]
    texts += ["".join(rng.choices("abcdeéß ,.\n'st", k=rng.randint(1, 200))) for _ in range(60)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for frequent in (20,):
        got = {r.doc_id: r for r in encode_and_decode(docs, RANKS, frequent).collect()}
        for i, text in enumerate(texts):
            want = encoding(RANKS).encode_ordinary(text or "")
            assert got[i].ids == " ".join(map(str, want)), repr(text)
            assert got[i].n_tokens == len(want) and bytes(got[i].decoded) == (text or "").encode()
    assert encode_and_decode(docs.limit(0), RANKS).count() == 0


def test_repeated_rows_and_other_columns(spark):
    rows = [(1, "one two", "x"), (1, "one two", "y"), (None, "three", "z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    got = sorted((r.doc_id or 0, bytes(r.decoded)) for r in encode_and_decode(docs, RANKS, 2).collect())
    assert got == [(0, b"three"), (1, b"one two"), (1, b"one two")]


def test_a_task_merges_each_distinct_word_once(monkeypatch):
    merged, encode_words = [], byte_bpe.encode_words
    monkeypatch.setattr(byte_bpe, "encode_words", lambda words, *tables: merged.extend(words) or encode_words(words, *tables))
    texts = ["qzxv jkwq qzxv", "jkwq qzxv" + " qzxv" * 50, "qzxv " + "qé" * 20_000]   # made-up words, one of them very long
    batch = pa.RecordBatch.from_arrays([pa.array([1, 2, 3]), pa.array(texts)], names=["doc_id", "text"])
    got = pa.Table.from_batches(byte_bpe.encoded(iter([batch, batch]), load_ranks(RANKS), byte_bpe.pair_ranks(RANKS)))
    assert sorted(merged) == sorted(["qzxv", " qzxv", "jkwq", " jkwq", " " + "qé" * 20_000])
    assert got["ids"].to_pylist() == 2 * [" ".join(map(str, encoding(RANKS).encode_ordinary(text))) for text in texts]
