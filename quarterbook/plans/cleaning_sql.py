"""DuckDB SQL stating the results of the cleaning rules applied to distinct values."""

from __future__ import annotations

from .sql_common import (account, blank_null, entity_id, id_text, label, label_quarter, label_year,
                         lenient, strict)

CLEAN_ENTITY_IDS_SQL = f"""
SELECT reg_ans, {id_text('reg_ans')} AS cleaned, {entity_id('reg_ans')} AS entity_id
FROM (SELECT DISTINCT reg_ans FROM ledger_lines)"""

CLEAN_ACCOUNT_CODES_SQL = f"""
SELECT cd_conta_contabil, {account('cd_conta_contabil')} AS cleaned
FROM (SELECT DISTINCT cd_conta_contabil FROM ledger_lines)"""

_BALANCE_TEXTS = """(SELECT vl_saldo_inicial AS raw FROM ledger_lines
      UNION SELECT vl_saldo_final AS raw FROM ledger_lines)"""

PARSE_AMOUNTS_LENIENT_SQL = f"SELECT raw, {lenient('raw')} AS amount FROM {_BALANCE_TEXTS}"

COERCE_NUMERIC_STRICT_SQL = f"SELECT raw, {strict('raw')} AS amount FROM {_BALANCE_TEXTS}"

NORMALIZE_TEXT_SQL = f"""
SELECT nome_fantasia, {blank_null('nome_fantasia')} AS normalized
FROM (SELECT DISTINCT nome_fantasia FROM operator_movements)"""

PARSE_PERIODS_SQL = f"""
SELECT trimestre, label, {label_year('label')} AS year, {label_quarter('label')} AS quarter
FROM (SELECT trimestre, {label('trimestre')} AS label FROM (SELECT DISTINCT trimestre FROM operator_movements))"""

SAFE_PARTITION_LABELS_SQL = f"""
SELECT label, left(regexp_replace(label, '[:\\\\/?*\\[\\]]', '_', 'g'), 31) AS safe
FROM (SELECT DISTINCT {label('trimestre')} AS label FROM operator_movements WHERE trimestre IS NOT NULL)"""

_STAMP = "regexp_extract(path, '([0-9]{2}_[0-9]{2}_[0-9]{4})', 1)"

# The first dd_mm_yyyy stamp of each listed path, when it is a real date.
SNAPSHOT_DATES_SQL = f"""
SELECT file_id, path, d AS snapshot_date, strftime(d, '%d_%m_%Y') AS stamp FROM (
    SELECT file_id, path, CAST(try_strptime({_STAMP}, '%d_%m_%Y') AS DATE) AS d FROM landed_files
)"""

_DATASETS = ("plan_result", "other_operating_result", "operating_adjustment", "financial_equity_result",
             "taxes_profit_sharing", "enriched_ledger")

# Per dataset, the file directly in 'saidas' with the newest stamped date.
LATEST_SNAPSHOT_SQL = f"""
WITH names AS (
    SELECT DISTINCT path, regexp_extract(path, '[^/]*$') AS name,
           regexp_extract(path, '^(.*)/[^/]*$', 1) AS parent,
           CAST(try_strptime(regexp_extract(regexp_extract(path, '[^/]*$'), '([0-9]{{2}}_[0-9]{{2}}_[0-9]{{4}})', 1),
                             '%d_%m_%Y') AS DATE) AS snapshot_date
    FROM landed_files
),
ds AS (SELECT unnest([{", ".join(f"'{d}'" for d in _DATASETS)}]) AS dataset),
matched AS (
    SELECT ds.dataset, n.path, n.snapshot_date FROM names n JOIN ds
      ON starts_with(n.name, ds.dataset || '_') AND ends_with(n.name, '.parquet') AND n.parent = 'saidas'
)
SELECT dataset, path, snapshot_date FROM (
    SELECT *, row_number() OVER (PARTITION BY dataset ORDER BY snapshot_date DESC NULLS LAST, path DESC) AS rn
    FROM matched
) WHERE rn = 1"""
