"""DuckDB SQL stating the results of the people profile."""

from __future__ import annotations

from .sql_common import PEOPLE_NUMERIC, PROFILED_CTE

_BAND_ORDER = ("CASE WHEN idade > 0 AND idade <= 30 THEN 1 WHEN idade > 30 AND idade <= 50 THEN 2 "
               "WHEN idade > 50 AND idade <= 100 THEN 3 END")
_BAND = "CASE b WHEN 1 THEN '<30' WHEN 2 THEN '30-50' WHEN 3 THEN '>50' END"

AGE_BANDS_SQL = f"""
SELECT linha, idade, {_BAND} AS band, CAST(b AS INTEGER) AS band_order
FROM (SELECT linha, idade, {_BAND_ORDER} AS b FROM people)"""

DROP_INCOMPLETE_SQL = """
SELECT linha, cpf, idade, plano, mensalidade FROM people WHERE cpf IS NOT NULL AND idade IS NOT NULL"""

DEDUP_FIRST_SQL = f"WITH {PROFILED_CTE}\nSELECT linha, cpf, idade, plano, mensalidade FROM firsts"

SELECT_NUMERIC_SQL = """
SELECT CAST(row_number() OVER (ORDER BY column_index) AS INTEGER) AS position, column_name AS name
FROM duckdb_columns()
WHERE table_name = 'people' AND (data_type IN ('TINYINT', 'SMALLINT', 'INTEGER', 'BIGINT', 'HUGEINT',
      'FLOAT', 'DOUBLE') OR data_type LIKE 'DECIMAL%')"""

COLUMN_TOTALS_SQL = f"WITH {PROFILED_CTE}\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column, CAST(coalesce(sum({c}), 0) AS DOUBLE) AS total, CAST(avg({c}) AS DOUBLE) AS mean "
    f"FROM profiled" for c in PEOPLE_NUMERIC)

TOP_VALUES_SQL = f"WITH {PROFILED_CTE}\n" + "\nUNION ALL\n".join(
    f"SELECT * FROM (SELECT '{c}' AS column, CAST(row_number() OVER (ORDER BY {c} DESC) AS INTEGER) AS position, "
    f"CAST({c} AS DOUBLE) AS value FROM profiled WHERE {c} IS NOT NULL) WHERE position <= 5"
    for c in PEOPLE_NUMERIC)

GROUP_SUM_BY_PLAN_SQL = f"""WITH {PROFILED_CTE}
SELECT plano, CAST(coalesce(sum(mensalidade), 0) AS DOUBLE) AS total FROM profiled
WHERE plano IS NOT NULL GROUP BY plano"""

GROUP_SUM_BY_AGE_BAND_SQL = f"""WITH {PROFILED_CTE},
bands AS (SELECT * FROM (VALUES ('<30', 1), ('30-50', 2), ('>50', 3)) AS t(band, band_order)),
banded AS (SELECT {_BAND_ORDER} AS b, mensalidade FROM profiled)
SELECT bands.band, CAST(bands.band_order AS INTEGER) AS band_order,
       CAST(coalesce(sum(banded.mensalidade), 0) AS DOUBLE) AS total
FROM bands LEFT JOIN banded ON banded.b = bands.band_order
GROUP BY bands.band, bands.band_order"""

DESCRIBE_NUMERIC_SQL = f"WITH {PROFILED_CTE}\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column, count({c}) AS count, CAST(avg({c}) AS DOUBLE) AS mean, "
    f"CAST(stddev_samp({c}) AS DOUBLE) AS std, CAST(min({c}) AS DOUBLE) AS min, "
    f"CAST(quantile_cont({c}, 0.25) AS DOUBLE) AS p25, CAST(quantile_cont({c}, 0.5) AS DOUBLE) AS p50, "
    f"CAST(quantile_cont({c}, 0.75) AS DOUBLE) AS p75, CAST(max({c}) AS DOUBLE) AS max FROM profiled"
    for c in PEOPLE_NUMERIC)
