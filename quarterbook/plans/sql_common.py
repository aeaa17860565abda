"""SQL fragments (DuckDB dialect) shared by the SQL statements of the jobs.

They restate the cleaning rules in SQL so that tests can compare each Spark
job with an independent statement of what it computes.
"""

from __future__ import annotations

# White space stripped from the ends of a value (the same set as the Spark
# expressions: ASCII controls, \x1c-\x1f, NEL and every Unicode separator).
WS = r"[\t\n\v\f\r\x{1c}-\x{1f}\x{85}\pZ]"

LENIENT_PATTERN = r"-?([0-9]+\.?[0-9]*|\.[0-9]+)"
STRICT_PATTERN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)"


def strip(expr: str) -> str:
    return f"regexp_replace({expr}, '^{WS}+|{WS}+$', '', 'g')"


def blank_null(expr: str) -> str:
    return f"nullif({strip(expr)}, '')"


def id_text(expr: str) -> str:
    return (f"coalesce(regexp_replace(regexp_replace({strip(expr)}, '\\.0$', ''), "
            f"'[^0-9]', '', 'g'), '')")


def entity_id(expr: str) -> str:
    t = id_text(expr)
    return f"(CASE WHEN {t} <> '' THEN TRY_CAST({t} AS BIGINT) END)"


def account(expr: str) -> str:
    return f"coalesce(regexp_replace({expr}, '[^0-9]', '', 'g'), '')"


def lenient_text(expr: str) -> str:
    return f"regexp_replace(translate({expr}, ',.', '.'), '[^0-9.\\-]', '', 'g')"


def lenient_valid(expr: str) -> str:
    return f"coalesce(regexp_full_match({lenient_text(expr)}, '{LENIENT_PATTERN}'), false)"


def lenient(expr: str) -> str:
    t = lenient_text(expr)
    return (f"CAST(coalesce(CASE WHEN regexp_full_match({t}, '{LENIENT_PATTERN}') "
            f"THEN round(TRY_CAST({t} AS DECIMAL(38,10)), 2) END, 0) AS DECIMAL(38,2))")


def strict(expr: str) -> str:
    t = f"replace({strip(expr)}, ',', '.')"
    return (f"CAST(CASE WHEN regexp_full_match({t}, '{STRICT_PATTERN}') "
            f"THEN round(TRY_CAST({t} AS DECIMAL(38,10)), 2) END AS DECIMAL(38,2))")


def whole_number(expr: str) -> str:
    t = strip(f"CAST({expr} AS VARCHAR)")
    d = f"TRY_CAST({t} AS DECIMAL(38,6))"
    return (f"(CASE WHEN regexp_full_match({t}, '{STRICT_PATTERN}') AND {d} = floor({d}) "
            f"THEN TRY_CAST({d} AS BIGINT) END)")


def label(expr: str) -> str:
    return f"upper({strip(expr)})"


def label_year(lbl: str) -> str:
    return (f"(CASE WHEN regexp_full_match({lbl}, '[1-4]T[0-9]{{4}}') THEN CAST(substr({lbl}, 3, 4) AS INTEGER) "
            f"WHEN regexp_full_match({lbl}, '[1-4]T[0-9]{{2}}') THEN "
            f"(CASE WHEN CAST(substr({lbl}, 3, 2) AS INTEGER) <= 79 THEN 2000 ELSE 1900 END) "
            f"+ CAST(substr({lbl}, 3, 2) AS INTEGER) ELSE 9999 END)")


def label_quarter(lbl: str) -> str:
    return (f"(CASE WHEN regexp_full_match({lbl}, '[1-4]T([0-9]{{4}}|[0-9]{{2}})') "
            f"THEN CAST(substr({lbl}, 1, 1) AS INTEGER) ELSE 9 END)")


# Cleaned ledger lines: entity_id, account, lenient balances, movement, quarter parts.
CLEAN_LINES_CTE = f"""
clean_all AS (
    SELECT *,
        {entity_id('reg_ans')} AS entity_id,
        {account('cd_conta_contabil')} AS account,
        {lenient('vl_saldo_inicial')} AS opening,
        {lenient('vl_saldo_final')} AS closing,
        TRY_CAST(regexp_extract(period, '^([1-4])T([0-9]{{4}})$', 2) AS INTEGER) AS year,
        TRY_CAST(regexp_extract(period, '^([1-4])T([0-9]{{4}})$', 1) AS INTEGER) AS quarter
    FROM ledger_lines
),
clean AS (
    SELECT *, CAST(closing - opening AS DECIMAL(38,2)) AS movement FROM clean_all
),
clean_ids AS (
    SELECT * FROM clean WHERE entity_id IS NOT NULL
)"""

# The profiled people: first row per document in sheet order, then rows with
# a document and an age.
PROFILED_CTE = """
firsts AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY cpf ORDER BY linha) AS rn FROM people
    ) WHERE rn = 1
),
profiled AS (
    SELECT * FROM firsts WHERE cpf IS NOT NULL AND idade IS NOT NULL
)"""

PEOPLE_NUMERIC = ("linha", "idade", "mensalidade", "dependentes")


def quoted(values) -> str:
    return ", ".join(f"'{v}'" for v in values)
