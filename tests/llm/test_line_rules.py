"""Line rules: counts against plain Python, verdicts on made-up documents."""

from __future__ import annotations

import random
import re
from collections import Counter

from quarterbook.llm.line_rules import judge

PROSE = ["The ferry left the old harbour at dawn.", "Nobody on the island expected rain before noon.",
         "A baker had opened early, and warm bread scented both streets.", "Later the wind turned and gulls came in.",
         "Two children counted boats from the wall.", "By evening every lamp along the quay was lit."]


def counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    runs = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    seen = Counter(runs)
    inside = {k for i, r in enumerate(runs) if seen[r] > 1 for k in range(i, i + 8)}
    failed = len(words) < 20 or 100 * len(inside) > 30 * len(words)
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
            len(inside), failed)


def test_counts_equal_plain_python(spark):
    rng = random.Random(8)
    texts = [None, "", " \n\x0b", "one", "é\x1c\xa0x y 🙂 a|b\r\nc", "a " * 8, "a " * 9, "a b c d e f g h " * 2,
             "w " * 60_000]
    for _ in range(60):
        part = rng.choices("a b c d e f g".split(), k=rng.randint(5, 20))
        texts.append(rng.choice([" ", "\n", "\t "]).join(part * rng.randint(1, 2) + rng.choices(["x", "y#", "z|"], k=30)))
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, words string")
    got = {r.doc_id: tuple(r)[1:6] + (r.base_failed,) for r in judge(docs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed").collect()}
    assert got == {i: counts(t) for i, t in enumerate(texts)}


def test_verdicts(spark):
    prose = PROSE
    rows = [(1, "\n".join(prose)), (2, "\n".join([*prose, "Home | News | Shop | Contact"])),
            (3, "\n".join(p.replace(" ", "### ") for p in prose)), (4, "\n".join(prose).upper()),
            (5, "\n".join(p.replace(" ", " | ") for p in prose)), (6, "\n".join([*prose, "All rights reserved"])),
            (None, "\n".join(prose))]
    got = {r.doc_id: r for r in judge(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert {i for i, r in got.items() if r.kept} == {1, 2, 6, None}
    assert got[2].clean_text == got[6].clean_text == "\n".join(prose)
    assert judge(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_punctuation_menus_and_scripts(spark):
    prose, menu = "\n".join(PROSE), "\n".join(["Home", "News", "Our shop", "Opening hours", "Contact", "Imprint"])
    russian = "\u041f\u0430\u0440\u043e\u043c \u0432\u044b\u0448\u0435\u043b \u0438\u0437 \u0433\u0430\u0432\u0430\u043d\u0438 \u043d\u0430 \u0440\u0430\u0441\u0441\u0432\u0435\u0442\u0435. " * 4
    rows = [(1, menu + "\n" + prose), (2, menu * 5), (3, prose.replace(" ", " !!! ")), (4, russian + "NATO."),
            (5, "\u8239\u5728\u9ece\u660e\u65f6\u79bb\u5f00 NATO \u65e7\u6e2f\u3002 " * 9 + " ".join("\u5929\u5730\u4eba\u98ce\u96e8\u5c71\u6c34\u706b\u6728\u91d1\u571f\u65e5\u6708")),
            (6, "The ferry!!! " + prose.replace("\n", " ")), (7, "\n".join(["Four", "short", "lines", "here", prose])),
            (8, russian.upper()), (9, "\n".join(["entry"] * 50_000))]
    got = {r.doc_id: r for r in judge(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got[1].clean_text == prose and got[1].kept
    assert {i for i in got if got[i].lost_words > 0.3} == {2, 3, 8, 9}
    assert got[7].clean_text == rows[6][1]


def test_repeated_rows_each_get_their_verdict(spark):
    rows = [(1, "\n".join(PROSE))] * 3
    assert [r.kept for r in judge(spark.createDataFrame(rows, "doc_id long, text string")).collect()] == [True] * 3
