"""The cleaning rules as Spark SQL expression text.

Given a column name, each rule in ``cleaning`` and ``periods`` is built from
one of these templates and parsed on the JVM in a single call; composing the
same expression from Column functions costs one Python-to-JVM round trip per
function, which dominates the time to build a job's plan. ``x`` is always SQL
text (a quoted column name or an inner rule).
"""

from __future__ import annotations


def quote(name: str) -> str:
    """A column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def literal(text: str) -> str:
    """A Python string as a SQL string literal.

    The templates never put a quote or a backslash in a literal, so the text
    reads the same whatever ``spark.sql.parser.escapedStringLiterals`` says.
    """
    if "'" in text or "\\" in text:
        raise ValueError(f"a rule literal may hold no quote or backslash: {text!r}")
    return "'" + text + "'"


def strip(x: str, whitespace: str) -> str:
    return f"btrim({x}, {literal(whitespace)})"


def entity_id_text(x: str, whitespace: str) -> str:
    no_decimal = f"regexp_replace({strip(x, whitespace)}, {literal('[.]0$')}, '')"
    return f"coalesce(regexp_replace({no_decimal}, '[^0-9]', ''), '')"


def entity_id(x: str, whitespace: str) -> str:
    return f"try_cast({entity_id_text(x, whitespace)} AS BIGINT)"


def account_code(x: str) -> str:
    return f"coalesce(regexp_replace({x}, '[^0-9]', ''), '')"


def lenient_value(x: str) -> str:
    text = f"regexp_replace(translate({x}, ',.', '.'), {literal('[^0-9.-]')}, '')"
    return f"try_cast({text} AS DECIMAL(38,2))"


def lenient_amount(x: str) -> str:
    return f"coalesce({lenient_value(x)}, CAST(0 AS DECIMAL(38,2)))"


def lenient_amount_valid(x: str) -> str:
    return f"({lenient_value(x)} IS NOT NULL)"


def strict_amount(x: str, whitespace: str, pattern: str) -> str:
    text = f"translate({strip(x, whitespace)}, ',', '.')"
    return f"(CASE WHEN {text} RLIKE {literal(pattern)} THEN try_cast({text} AS DECIMAL(38,2)) END)"


def whole_number(x: str, whitespace: str, pattern: str) -> str:
    text = strip(f"CAST({x} AS STRING)", whitespace)
    number = f"(CASE WHEN {text} RLIKE {literal(pattern)} THEN try_cast({text} AS DECIMAL(38,6)) END)"
    return f"try_cast((CASE WHEN {number} = floor({number}) THEN {number} END) AS BIGINT)"


def blank_to_null(x: str, whitespace: str) -> str:
    return f"nullif({strip(x, whitespace)}, '')"


def null_tokens_to_null(x: str, tokens) -> str:
    listed = ", ".join(literal(t) for t in tokens)
    return f"(CASE WHEN {x} = '' OR {x} IN ({listed}) THEN CAST(NULL AS STRING) ELSE {x} END)"


def money(x: str) -> str:
    return f"CAST(round(CAST({x} AS DECIMAL(38,6)), 2) AS DECIMAL(38,2))"


def safe_partition_label(x: str) -> str:
    # the seven characters : \ / ? * [ ] each become '_'; char(92) is the backslash
    return f"substring(translate({x}, concat(':', char(92), '/?*[]'), '_______'), 1, 31)"


def period_part(x: str, group: int) -> str:
    return f"try_cast(regexp_extract({x}, {literal(r'^([1-4])T([0-9]{4})$')}, {group}) AS INT)"


def period_label(x: str, whitespace: str) -> str:
    return f"upper({strip(x, whitespace)})"


def parse_period(x: str, whitespace: str, unparsed_year: int, unparsed_quarter: int) -> tuple[str, str]:
    label = period_label(x, whitespace)
    long_form = f"({label} RLIKE {literal(r'^[1-4]T[0-9]{4}$')})"
    short_form = f"({label} RLIKE {literal(r'^[1-4]T[0-9]{2}$')})"
    yy = f"try_cast(substring({label}, 3, 2) AS INT)"
    year = (f"CAST(coalesce(CASE WHEN {long_form} THEN try_cast(substring({label}, 3, 4) AS INT) "
            f"WHEN {short_form} THEN (CASE WHEN {yy} <= 79 THEN {yy} + 2000 ELSE {yy} + 1900 END) "
            f"ELSE {unparsed_year} END, {unparsed_year}) AS INT)")
    quarter = (f"CAST(coalesce(CASE WHEN {long_form} OR {short_form} THEN try_cast(substring({label}, 1, 1) AS INT) "
               f"ELSE {unparsed_quarter} END, {unparsed_quarter}) AS INT)")
    return year, quarter


def archive_period(x: str) -> str:
    return f"upper(regexp_extract({x}, {literal('([1-4][Tt][0-9]{4})[.][Zz][Ii][Pp]$')}, 1))"


def snapshot_date(x: str) -> str:
    stamp = f"regexp_extract({x}, {literal(r'([0-9]{2}_[0-9]{2}_[0-9]{4})')}, 1)"
    return (f"(CASE WHEN {stamp} <> '' AND try_cast(substring({stamp}, 7, 4) AS INT) >= 1 "
            f"THEN try_to_date({stamp}, 'dd_MM_yyyy') END)")
