"""DuckDB SQL stating the results of the data-quality jobs."""

from __future__ import annotations

from .sql_common import CLEAN_LINES_CTE, account, blank_null, entity_id, lenient_valid

_REASON = f"""CASE
    WHEN {entity_id('reg_ans')} IS NULL THEN 'bad_id'
    WHEN {account('cd_conta_contabil')} = '' THEN 'bad_account'
    WHEN NOT {lenient_valid('vl_saldo_inicial')} THEN 'bad_opening'
    WHEN NOT {lenient_valid('vl_saldo_final')} THEN 'bad_closing'
END"""

LEDGER_QUARANTINE_SQL = f"""
SELECT * FROM (
    SELECT source_file, member, landed_at, period, reg_ans, cd_conta_contabil, vl_saldo_inicial,
           vl_saldo_final, {_REASON} AS reason
    FROM ledger_lines
) WHERE reason IS NOT NULL"""

DUPLICATE_LEDGER_LINES_SQL = """
SELECT source_file, member, period, reg_ans, cd_conta_contabil, vl_saldo_inicial, vl_saldo_final, copies
FROM (SELECT *, count(*) AS copies FROM ledger_lines GROUP BY ALL)
WHERE copies > 1"""

LEDGER_QUALITY_BY_MEMBER_SQL = f"""
WITH tests AS (
    SELECT source_file, member, count(*) AS lines,
        sum(CASE WHEN {entity_id('reg_ans')} IS NULL THEN 1 ELSE 0 END) AS bad_id,
        sum(CASE WHEN {account('cd_conta_contabil')} = '' THEN 1 ELSE 0 END) AS bad_account,
        sum(CASE WHEN NOT {lenient_valid('vl_saldo_inicial')} OR NOT {lenient_valid('vl_saldo_final')}
                 THEN 1 ELSE 0 END) AS bad_balance
    FROM ledger_lines GROUP BY source_file, member
),
groups AS (SELECT source_file, member, count(*) AS n FROM ledger_lines
           GROUP BY source_file, member, landed_at, period, data, reg_ans, cd_conta_contabil, descricao,
                    vl_saldo_inicial, vl_saldo_final),
repeats AS (SELECT source_file, member, sum(n - 1) AS repeated FROM groups GROUP BY source_file, member),
firsts AS (SELECT source_file, min(landed_at) AS first_landing FROM ledger_lines GROUP BY source_file),
late AS (
    SELECT l.source_file, l.member, sum(CASE WHEN l.landed_at > f.first_landing THEN 1 ELSE 0 END) AS late
    FROM ledger_lines l JOIN firsts f USING (source_file) GROUP BY l.source_file, l.member
)
SELECT t.source_file, t.member, t.lines, CAST(r.repeated AS BIGINT) AS repeated,
       CAST(t.bad_id AS BIGINT) AS bad_id, CAST(t.bad_account AS BIGINT) AS bad_account,
       CAST(t.bad_balance AS BIGINT) AS bad_balance, CAST(l.late AS BIGINT) AS late
FROM tests t JOIN repeats r USING (source_file, member) JOIN late l USING (source_file, member)"""

UNREGISTERED_OPERATORS_SQL = f"""
WITH {CLEAN_LINES_CTE}
SELECT entity_id, period, count(*) AS lines FROM clean_ids
WHERE entity_id NOT IN (SELECT registro_operadora FROM operators WHERE registro_operadora IS NOT NULL)
GROUP BY entity_id, period"""

REGISTRY_DUPLICATE_IDS_SQL = f"""
WITH counts AS (
    SELECT registro_operadora, count(*) AS copies,
           count(DISTINCT {blank_null('nome_fantasia')}) AS distinct_names
    FROM operators WHERE registro_operadora IS NOT NULL GROUP BY registro_operadora
),
rows_ AS (SELECT registro_operadora, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM operators)
          GROUP BY registro_operadora)
SELECT c.registro_operadora, c.copies, c.distinct_names, r.distinct_rows = 1 AS exact
FROM counts c JOIN rows_ r USING (registro_operadora) WHERE c.copies > 1"""
