"""SimHash near-duplicates against comparisons of all pairs."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
import xxhash

from quarterbook.llm import simhash


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    parts = [words[i:i + 3] for i in range(len(words) - 2)] or ([words] if words else [])
    hashes = [xxhash.xxh64_intdigest(" ".join(p).encode(), seed=42) for p in parts]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(ids, prints, radius):
    root = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for i in ids:
            for j in ids:
                if (prints[i] ^ prints[j]).bit_count() <= radius and root[j] < root[i]:
                    root[i], changed = root[j], True
    return root


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 5])
def test_close_pairs_equal_all_pairs(radius):
    rng = random.Random(radius)
    base = [rng.getrandbits(64) for _ in range(12)]
    values = [b ^ sum(1 << rng.randrange(64) for _ in range(rng.randrange(7))) & (2**64 - 1) for b in base for _ in range(30)]
    i, j = simhash.close_pairs(np.array(values, dtype=np.uint64), radius)
    want = {(a, b) for a in range(len(values)) for b in range(a + 1, len(values))
            if (values[a] ^ values[b]).bit_count() <= radius}
    assert set(zip(i.tolist(), j.tolist())) == want


def test_documents_equal_plain_python(spark, monkeypatch):
    rng = random.Random(1)
    words = [f"w{i}" for i in range(300)]
    rows = [(0, None), (1, ""), (2, " \n"), (3, "One"), (4, "one"), (5, "one two"), (6, "É é"), (7, "é é"), (8, "one\x1ctwo")]
    for group in range(25):
        text = [rng.choice(words) for _ in range(rng.choice([5, 40, 400]))]
        for _ in range(6):
            rows.append((len(rows), " ".join(text)))
            text[rng.randrange(len(text))] = rng.choice(words)
    monkeypatch.setattr(simhash, "CHUNK", 8)
    docs = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, bits int")
    got = {r.doc_id: r for r in simhash.near_duplicates(docs).collect()}
    prints = {i: plain_fingerprint(t) for i, t in rows}
    assert {i: int(r.fingerprint, 16) for i, r in got.items()} == prints
    root = plain_components(list(prints), prints, 2)
    assert {i: r.component_id for i, r in got.items()} == root
    assert sorted(i for i, r in got.items() if r.kept) == sorted(set(root.values()))
    left = simhash.drop_near_duplicates(docs)
    assert left.columns == docs.columns and left.count() == len(set(root.values()))


def test_repeated_rows_null_ids_and_no_rows(spark):
    text = "one two three four five"
    docs = spark.createDataFrame([(None, text), (7, text), (7, text), (9, "other words here")], "doc_id long, text string")
    got = simhash.near_duplicates(docs).collect()
    assert sorted((str(r.doc_id), r.component_id, r.kept) for r in got) == [
        ("7", 7, False), ("7", 7, True), ("9", 9, True), ("None", 7, False)]
    assert simhash.near_duplicates(docs.limit(0)).count() == 0
