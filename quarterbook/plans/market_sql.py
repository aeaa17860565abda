"""DuckDB SQL stating the results of the market views and the cleaned-ledger views."""

from __future__ import annotations

from .families import FAMILIES, OTHER_OPERATING, PLAN_RESULT, statement_accounts
from .sql_common import CLEAN_LINES_CTE, blank_null, quoted
from .statement_sql import INCOME_STATEMENT_SQL, PLAN_RESULT_SQL

CLEAN_LEDGER_SQL = f"""WITH {CLEAN_LINES_CTE}
SELECT entity_id, account, opening, closing, movement, period, year, quarter, source_file, member, landed_at
FROM clean_ids"""

# The cleaned ledger without the balances, as the incremental ingest appends it.
INCREMENTAL_LEDGER_SQL = f"""WITH {CLEAN_LINES_CTE}
SELECT entity_id, account, movement, period, year, quarter, source_file, member, landed_at FROM clean_ids"""

FILTER_ACCOUNTS_SQL = f"""WITH {CLEAN_LINES_CTE}
SELECT entity_id, period, account, movement FROM clean_ids WHERE account IN ({quoted(PLAN_RESULT.accounts)})"""

FILTER_YEARS_SQL = """
SELECT source_file, member, period, reg_ans, cd_conta_contabil, vl_saldo_inicial, vl_saldo_final
FROM ledger_lines
WHERE TRY_CAST(regexp_extract(period, '^([1-4])T([0-9]{4})$', 2) AS INTEGER) IN (2023, 2024, 2025)"""

PIVOT_ACCOUNTS_SQL = f"""WITH {CLEAN_LINES_CTE}
SELECT entity_id, period, {", ".join(
    f"CAST(coalesce(sum(CASE WHEN account = '{a}' THEN movement END), 0) AS DECIMAL(38,2)) AS acct_{a}"
    for a in OTHER_OPERATING.accounts)}
FROM clean_ids WHERE account IN ({quoted(OTHER_OPERATING.accounts)}) GROUP BY entity_id, period"""

SUM_ACCOUNT_GROUPS_SQL = f"""WITH {CLEAN_LINES_CTE}
SELECT entity_id, period, {", ".join(
    f"CAST(coalesce(sum(CASE WHEN account IN ({quoted(f.accounts)}) THEN movement END), 0) AS DECIMAL(38,2)) "
    f"AS {f.key}" for f in FAMILIES)}
FROM clean_ids WHERE account IN ({quoted(statement_accounts())}) GROUP BY entity_id, period"""

FAMILY_COVERAGE_SQL = f"""WITH {CLEAN_LINES_CTE}
SELECT *, CAST({" + ".join(f"CAST(has_{f.key} AS INTEGER)" for f in FAMILIES)} AS INTEGER) AS families FROM (
    SELECT entity_id, period, {", ".join(
        f"bool_or(account IN ({quoted(f.accounts)})) AS has_{f.key}" for f in FAMILIES)}
    FROM clean_ids WHERE account IN ({quoted(statement_accounts())}) GROUP BY entity_id, period
)"""

ACCOUNT_TOTALS_BY_QUARTER_SQL = f"""WITH {CLEAN_LINES_CTE}
SELECT period, account, count(*) AS lines, count(DISTINCT entity_id) AS filers,
       CAST(sum(movement) AS DECIMAL(38,2)) AS movement
FROM clean_ids GROUP BY period, account"""

# Running totals per (entity_id, period, account), as the streaming totals end.
ACCOUNT_LINE_TOTALS_SQL = f"""WITH {CLEAN_LINES_CTE}
SELECT entity_id, period, account, count(*) AS lines, CAST(sum(movement) AS DECIMAL(38,2)) AS movement
FROM clean_ids GROUP BY entity_id, period, account"""

OPERATOR_FILING_HISTORY_SQL = f"""WITH {CLEAN_LINES_CTE}
SELECT entity_id, arg_min(period, year * 10 + quarter) AS first_period,
       arg_max(period, year * 10 + quarter) AS last_period,
       CAST(count(DISTINCT period) AS INTEGER) AS quarters, count(*) AS lines
FROM clean_ids GROUP BY entity_id"""

DISTINCT_PERIODS_SQL = """
SELECT period, year, quarter, lines, CAST(row_number() OVER (ORDER BY year, quarter) AS INTEGER) AS seq FROM (
    SELECT period, TRY_CAST(regexp_extract(period, '^([1-4])T([0-9]{4})$', 2) AS INTEGER) AS year,
           TRY_CAST(regexp_extract(period, '^([1-4])T([0-9]{4})$', 1) AS INTEGER) AS quarter,
           count(*) AS lines
    FROM ledger_lines GROUP BY period
)"""

RUN_SUMMARY_SQL = f"""SELECT count(*) AS rows, count(DISTINCT entity_id) AS entities,
    count(DISTINCT period) AS periods FROM ({INCOME_STATEMENT_SQL})"""

PREMIUM_MARKET_SHARE_SQL = f"""
WITH p AS ({PLAN_RESULT_SQL}),
t AS (SELECT period, sum(premiums) AS total FROM p GROUP BY period)
SELECT p.entity_id, p.period, p.premiums,
       CASE WHEN t.total <> 0 THEN CAST(p.premiums AS DOUBLE) / CAST(t.total AS DOUBLE) END AS share
FROM p JOIN t USING (period)"""

STATEMENT_BY_MODALITY_SQL = f"""
WITH st AS ({INCOME_STATEMENT_SQL}),
mods AS (SELECT registro_operadora AS entity_id, min({blank_null('modalidade')}) AS modality
         FROM operators WHERE registro_operadora IS NOT NULL GROUP BY registro_operadora)
SELECT coalesce(m.modality, 'UNKNOWN') AS modality, st.period, count(*) AS operators,
    CAST(sum(premiums) AS DECIMAL(38,2)) AS premiums, CAST(sum(claims) AS DECIMAL(38,2)) AS claims,
    CAST(sum(plan_result) AS DECIMAL(38,2)) AS plan_result,
    CAST(sum(operating_result) AS DECIMAL(38,2)) AS operating_result,
    CAST(sum(net_result) AS DECIMAL(38,2)) AS net_result
FROM st LEFT JOIN mods m USING (entity_id)
GROUP BY coalesce(m.modality, 'UNKNOWN'), st.period"""

TOP_OPERATORS_BY_NET_RESULT_SQL = f"""
SELECT period, rank, entity_id, net_result FROM (
    SELECT period, entity_id, net_result,
           CAST(row_number() OVER (PARTITION BY period ORDER BY net_result DESC, entity_id) AS INTEGER) AS rank
    FROM ({INCOME_STATEMENT_SQL})
) WHERE rank <= 10"""

LOSS_RATIO_BY_QUARTER_SQL = f"""
SELECT entity_id, period, premiums, claims,
       CASE WHEN premiums <> 0 THEN CAST(claims AS DOUBLE) / CAST(premiums AS DOUBLE) END AS loss_ratio
FROM ({PLAN_RESULT_SQL})"""

NET_RESULT_CHANGE_SQL = f"""
WITH st AS (SELECT entity_id, period, net_result,
                   CAST(substr(period, 3, 4) AS INTEGER) AS y, CAST(substr(period, 1, 1) AS INTEGER) AS q
            FROM ({INCOME_STATEMENT_SQL}))
SELECT a.entity_id, a.period, a.net_result,
       CASE WHEN a.q = 1 THEN '4T' || (a.y - 1) ELSE (a.q - 1) || 'T' || a.y END AS previous_period,
       b.net_result AS previous_net_result, CAST(a.net_result - b.net_result AS DECIMAL(38,2)) AS change
FROM st a LEFT JOIN st b ON a.entity_id = b.entity_id
  AND b.period = CASE WHEN a.q = 1 THEN '4T' || (a.y - 1) ELSE (a.q - 1) || 'T' || a.y END"""

LOSS_RATIO_BY_MODALITY_SQL = f"""
WITH p AS ({PLAN_RESULT_SQL}),
mods AS (SELECT registro_operadora AS entity_id, min({blank_null('modalidade')}) AS modality
         FROM operators WHERE registro_operadora IS NOT NULL GROUP BY registro_operadora),
s AS (
    SELECT coalesce(m.modality, 'UNKNOWN') AS modality, p.period, count(*) AS operators,
           CAST(sum(premiums) AS DECIMAL(38,2)) AS premiums, CAST(sum(claims) AS DECIMAL(38,2)) AS claims
    FROM p LEFT JOIN mods m USING (entity_id)
    GROUP BY coalesce(m.modality, 'UNKNOWN'), p.period
)
SELECT *, CASE WHEN premiums <> 0 THEN CAST(claims AS DOUBLE) / CAST(premiums AS DOUBLE) END AS loss_ratio FROM s"""

STATEMENT_OUTLIERS_SQL = f"""
WITH st AS ({INCOME_STATEMENT_SQL}),
m AS (SELECT entity_id, median(CAST(net_result AS DOUBLE)) AS median_net FROM st GROUP BY entity_id),
d AS (SELECT st.entity_id, st.period, st.net_result, m.median_net,
             abs(CAST(st.net_result AS DOUBLE) - m.median_net) AS dev
      FROM st JOIN m USING (entity_id)),
s AS (SELECT entity_id, median(dev) AS mad FROM d GROUP BY entity_id)
SELECT d.entity_id, d.period, d.net_result, d.median_net, s.mad, d.dev / s.mad AS score
FROM d JOIN s USING (entity_id)
WHERE s.mad > 0 AND d.dev / s.mad > 3.0"""

STATEMENT_BY_STATE_SQL = f"""
WITH st AS ({INCOME_STATEMENT_SQL}),
states AS (SELECT registro_operadora AS entity_id, min({blank_null('uf')}) AS state
           FROM operators WHERE registro_operadora IS NOT NULL GROUP BY registro_operadora)
SELECT coalesce(s.state, 'UNKNOWN') AS state, st.period, count(*) AS operators,
    CAST(sum(premiums) AS DECIMAL(38,2)) AS premiums, CAST(sum(claims) AS DECIMAL(38,2)) AS claims,
    CAST(sum(plan_result) AS DECIMAL(38,2)) AS plan_result,
    CAST(sum(operating_result) AS DECIMAL(38,2)) AS operating_result,
    CAST(sum(net_result) AS DECIMAL(38,2)) AS net_result
FROM st LEFT JOIN states s USING (entity_id)
GROUP BY coalesce(s.state, 'UNKNOWN'), st.period"""
