"""Line-first cleaning of documents, in built-in expressions only.

Every line is judged by rules of punctuation, navigation and boilerplate:
lines of symbols, piled-up end marks, menus, shouting and stock phrases fail,
and so do short lines without an end mark where several follow one another.
A document is rejected when the failed lines hold too many of its words, or
when it is too short or repeats itself.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarterbook.llm.corpus import WHITE_SPACE, whole_text

SYMBOLS = "#*$%&|<>"
SPACES = " \t\n\x0b\x0c\r"
WINDOW = 8
MENU_ENTRIES = 5   # so many short lines without an end mark in a row are a menu
ENTRY = r"^\s*[^\s.!?:;,\u2026\u3002\uFF01\uFF1F\u061F\u0964](?:.{0,38}[^\s.!?:;,\u2026\u3002\uFF01\uFF1F\u061F\u0964])?\s*$"
# Phrases of notices and controls around a text, in lower case.
BOILERPLATE = ("all rights reserved", "cookie policy", "privacy policy", "terms of use", "terms of service",
               "enable javascript", "click here", "sign up", "log in", "skip to content", "back to top")


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def split_words(text: Column) -> Column:
    return F.filter(F.split(F.regexp_replace(text, WHITE_SPACE, " "), " "), lambda w: w != "")


def count_of(text: Column, characters: str) -> Column:
    """How many of the ASCII characters, given as a regular expression's class, the text holds."""
    return F.octet_length(text) - F.octet_length(F.regexp_replace(text, f"[{characters}]+", ""))


def letters_of(words: Column) -> Column:
    """Code points in all words together."""
    return F.char_length(F.array_join(words, ""))


def repeated_words(words: Column) -> Column:
    """Words inside runs of eight words that occur twice or more, the first run included.

    Runs are compared by 64-bit hashes.
    """
    def covered(runs: Column) -> Column:
        pairs = F.sort_array(F.transform(runs, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        twice = let(pairs, lambda p: F.filter(p, lambda x, k: (
            (k > 0) & (F.get(p, k - 1)["h"] == x["h"])) | F.coalesce(F.get(p, k + 1)["h"] == x["h"], F.lit(False))))
        places = F.sort_array(F.transform(twice, lambda x: x["i"]))
        steps = let(places, lambda p: F.transform(
            p, lambda x, k: F.when(k == 0, WINDOW).otherwise(F.least(F.lit(WINDOW), x - F.get(p, k - 1)))))
        return F.aggregate(steps, F.lit(0), lambda total, x: total + x)

    def of(hashes: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(hashes) - WINDOW + 1)
        runs = F.transform(starts, lambda i: F.xxhash64(F.slice(hashes, i, WINDOW)))
        return F.when(F.size(hashes) <= WINDOW, 0).otherwise(let(runs, lambda r: F.when(
            F.size(F.array_distinct(r)) == F.size(r), 0).otherwise(covered(r))))

    return let(F.transform(words, lambda w: F.xxhash64(w)), of)


def failed_line(line: Column) -> Column:
    """Whether a line by itself is symbols, end marks, a menu, shouting or a stock phrase instead of prose.

    Counts are held against the line's bytes, at about six to a word: a symbol
    for every second word, a bar for every fourth or a piled-up end mark for
    every sixth is too many. Shouting has capitals and no other letters, so
    scripts without capitals never shout.
    """
    size = F.octet_length(line)
    symbols = let(count_of(line, SYMBOLS), lambda n: (n >= 3) & (12 * n > size))
    piled = line.rlike("[!?]{3}") & let(
        size - F.octet_length(F.regexp_replace(line, "[!?]{2,}", "")), lambda n: 36 * n > size)
    menu = let(count_of(line, "|"), lambda n: (n >= 2) & (24 * n > size))
    shouting = ~line.rlike(r"[\p{Ll}\p{Lo}]") & line.rlike(r"\p{Lu}{2}") & (size > 20)
    stock = (size < 120) & F.lower(line).rlike("|".join(BOILERPLATE))
    return symbols | piled | menu | shouting | stock


def menu_entries(lines: Column) -> Column:
    """Per line, "m" if it belongs to a menu with one entry to a line, else another character.

    Lines become one character each, so that a run of entries is a pattern
    around each of them.
    """
    marks = F.array_join(F.transform(lines, lambda x: F.when(x.rlike(ENTRY), "e").otherwise("-")), "")
    others = range(MENU_ENTRIES)
    inside = "|".join(f"(?<=e{{{k}}})e(?=e{{{MENU_ENTRIES - 1 - k}}})" for k in others)
    return F.split(F.regexp_replace(marks, inside, "m"), "")


def good_lines(lines: Column) -> Column:
    """The lines that pass every rule, in their order."""
    return let(menu_entries(lines), lambda marks: F.filter(
        lines, lambda line, k: ~failed_line(line) & (F.get(marks, k) != "m")))


def judge(docs: DataFrame, most_lost: float = 0.3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: counts, verdicts and the cleaned text.

    Columns: doc_id, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, base_failed (under 20 words, or over 30 % of the words
    repeated in runs of eight), lost_words (share of the characters of words
    on failed lines), kept, clean_text (the lines that passed). Null and empty
    texts have no words and fail. Repeated rows each get their verdict; an
    empty table gives an empty result.
    """
    text = whole_text(text_col)
    rows = docs.select(F.col(id_col).alias("doc_id"), text.alias("text"), split_words(text).alias("words"),
                       F.filter(F.split(text, "\n"), lambda x: F.btrim(x, F.lit(SPACES)) != "").alias("lines"))
    counted = rows.select(
        "doc_id", F.size("words").cast("long").alias("n_words"),
        letters_of(F.col("words")).cast("long").alias("word_chars"),
        count_of(F.col("text"), SYMBOLS).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        repeated_words(F.col("words")).cast("long").alias("n_repeat_words"), "text", "lines",
        good_lines(F.col("lines")).alias("good"))
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    left = letters_of(split_words(F.array_join("good", " ")))
    lost = F.when(F.size("good") == F.size("lines"), 0.0).otherwise(1 - left / F.col("word_chars"))
    out = counted.withColumn("base_failed", failed).withColumn("lost_words", lost)
    return out.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                      "lost_words", (~F.col("base_failed") & (F.col("lost_words") <= most_lost)).alias("kept"),
                      F.array_join("good", "\n").alias("clean_text"))
