"""Exact deduplication against plain Python, also when hashes collide."""

from __future__ import annotations

import hashlib
import re

import pytest
from pyspark.sql import functions as F

from quarterbook.llm.exact_dedup import drop_equal_texts, equal_texts

ROWS = [(5, "a  b"), (3, "a\tb"), (9, "a b "), (1, None), (2, ""), (7, "x"), (7, "x"), (None, "x"), (None, "alone"),
        (8, "a b"), (4, "long " * 50_000), (6, "long\n" * 50_000), (10, "a b")]
SCHEMA = "doc_id long, text string, hash string, keep_id string"


def expected(rows):
    groups = {}
    for i, t in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", t or ""), []).append(i)
    out = []
    for text, ids in groups.items():
        keep = min((i for i in ids if i is not None), default=None)
        out += [(i, keep, len(ids), hashlib.sha256(text.encode()).hexdigest()) for i in ids]
    return sorted(out, key=str)


@pytest.mark.parametrize("content_hash", [F.md5, lambda c: F.substring(F.md5(c), 1, 0), lambda c: F.substring(c, 1, 1)])
def test_groups_equal_plain_python(spark, content_hash):
    docs = spark.createDataFrame([(i, t, "clash", "clash") for i, t in ROWS], SCHEMA)
    got = equal_texts(docs, content_hash=content_hash).collect()
    assert sorted(((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in got), key=str) == expected(ROWS)
    kept = [r for r in got if r.kept]
    assert len(kept) == len({r.text_sha256 for r in got})


def test_kept_rows_carry_all_columns(spark):
    docs = spark.createDataFrame([(i, t, "clash", "clash") for i, t in ROWS], SCHEMA)
    left = drop_equal_texts(docs)
    assert left.columns == docs.columns
    assert sorted((r.doc_id for r in left.collect()), key=str) == [1, 10, 3, 4, 7, 9, None]


def test_empty_table(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert equal_texts(docs).count() == 0 and drop_equal_texts(docs).count() == 0
