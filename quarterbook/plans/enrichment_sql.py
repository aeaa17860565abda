"""DuckDB SQL stating the results of the enrichment, the attribute audit and the
operating result."""

from __future__ import annotations

from .sql_common import (CLEAN_LINES_CTE, blank_null, label, label_quarter, label_year, strict, strip,
                         whole_number)

ENRICHED_LEDGER_SQL = f"""
WITH l AS (
    SELECT {whole_number('reg_ans')} AS entity_id, period, {strip('cd_conta_contabil')} AS account,
           {strict('vl_saldo_inicial')} AS opening, {strict('vl_saldo_final')} AS closing
    FROM ledger_lines
    WHERE TRY_CAST(regexp_extract(period, '^([1-4])T([0-9]{{4}})$', 2) AS INTEGER) IN (2023, 2024, 2025)
      AND {strip('cd_conta_contabil')} IN ('311', '3117', '3119', '41')
)
SELECT l.entity_id, o.nome_fantasia AS trade_name, o.modalidade AS modality, l.period, l.account,
       CAST(l.closing - l.opening AS DECIMAL(38,2)) AS movement
FROM l JOIN operators o ON l.entity_id = o.registro_operadora
WHERE l.opening IS NOT NULL AND l.closing IS NOT NULL"""

JOIN_REGISTRY_SQL = f"""WITH {CLEAN_LINES_CTE}
SELECT c.entity_id, c.period, c.account, c.movement, o.nome_fantasia AS trade_name, o.modalidade AS modality
FROM clean_ids c JOIN operators o ON c.entity_id = o.registro_operadora"""

REGISTRY_EXPORT_SQL = """
SELECT coalesce(CAST(registro_operadora AS VARCHAR), '') AS REGISTRO_OPERADORA,
       coalesce(nome_fantasia, '') AS Nome_Fantasia, coalesce(modalidade, '') AS Modalidade
FROM operators"""

_SHEET_ATTRS = f"""
attrs AS (
    SELECT {whole_number('registro_operadora')} AS entity_id, {blank_null('nome_fantasia')} AS trade_name,
           {blank_null('modalidade')} AS modality
    FROM operator_movements
),
stacked AS (
    SELECT 'trade_name' AS field, entity_id, trade_name AS value FROM attrs
    UNION ALL SELECT 'modality' AS field, entity_id, modality AS value FROM attrs
),
distinct_values AS (
    SELECT DISTINCT field, entity_id, value FROM stacked WHERE entity_id IS NOT NULL AND value IS NOT NULL
),
audit AS (
    SELECT field, entity_id, CAST(count(*) AS INTEGER) AS n_values, list_sort(list(value))[1:5] AS samples
    FROM distinct_values GROUP BY field, entity_id HAVING count(*) > 1
)"""

ATTRIBUTE_AUDIT_SQL = f"WITH {_SHEET_ATTRS}\nSELECT field, entity_id, n_values, samples FROM audit"

ATTRIBUTE_AUDIT_GATE_SQL = f"""WITH {_SHEET_ATTRS}
SELECT field, entity_id, samples, CAST(greatest(total - 20, 0) AS BIGINT) AS remaining FROM (
    SELECT *, row_number() OVER (PARTITION BY field ORDER BY entity_id) AS rn,
           count(*) OVER (PARTITION BY field) AS total
    FROM audit
) WHERE rn <= 20"""

ROWS_FOR_KEYS_SQL = f"""WITH {_SHEET_ATTRS}
SELECT {whole_number('registro_operadora')} AS entity_id, registro_operadora, nome_fantasia, modalidade,
       trimestre, cd_conta_contabil, diferenca
FROM operator_movements
WHERE {whole_number('registro_operadora')} IN (SELECT entity_id FROM audit)"""


def _operating(moves_sql: str, with_seq: bool) -> str:
    seq = (f", CAST(row_number() OVER (ORDER BY {label_year('r.period')}, {label_quarter('r.period')}, "
           f"r.period, r.entity_id) AS INTEGER) AS seq") if with_seq else ""
    return f"""
WITH m AS ({moves_sql}),
sums AS (
    SELECT period, entity_id,
        CAST(coalesce(sum(CASE WHEN account IN (311, 312, 32) THEN movement END), 0) AS DECIMAL(38,2))
            AS earned_premiums,
        CAST(coalesce(sum(CASE WHEN account = 41 THEN movement END), 0) AS DECIMAL(38,2)) AS acct_41
    FROM m GROUP BY period, entity_id
),
names AS (SELECT period, entity_id, min(trade_name) AS trade_name, min(modality) AS modality
          FROM m GROUP BY period, entity_id),
r AS (
    SELECT s.period, s.entity_id, n.trade_name, n.modality, s.earned_premiums, s.acct_41,
           CAST(s.earned_premiums - s.acct_41 AS DECIMAL(38,2)) AS operating_margin
    FROM sums s JOIN names n USING (period, entity_id)
)
SELECT r.*{seq} FROM r"""


_SHEET_MOVES = f"""
SELECT * FROM (
    SELECT {whole_number('registro_operadora')} AS entity_id, {blank_null('nome_fantasia')} AS trade_name,
           {blank_null('modalidade')} AS modality, {label('trimestre')} AS period,
           {whole_number('cd_conta_contabil')} AS account,
           CAST(coalesce(round(CAST(diferenca AS DECIMAL(38,6)), 2), 0) AS DECIMAL(38,2)) AS movement
    FROM operator_movements
) WHERE entity_id IS NOT NULL AND period IS NOT NULL"""

# The sheet's operating result per quarter, with its date-ordered position.
OPERATING_RESULT_BY_QUARTER_SQL = _operating(_SHEET_MOVES, with_seq=True)

_ENRICHED_MOVES = f"""
SELECT entity_id, {blank_null('trade_name')} AS trade_name, {blank_null('modality')} AS modality,
       {label('period')} AS period, {whole_number('account')} AS account, movement
FROM ({ENRICHED_LEDGER_SQL})"""

OPERATING_RESULT_FROM_LEDGER_SQL = _operating(_ENRICHED_MOVES, with_seq=False)

# Conflicting names or modalities among the enriched rows: the gate of the
# operating result from the ledger fails when this has any row.
ENRICHED_ATTRIBUTE_CONFLICTS_SQL = f"""
WITH m AS ({_ENRICHED_MOVES}),
stacked AS (SELECT 'trade_name' AS field, entity_id, trade_name AS value FROM m
            UNION ALL SELECT 'modality' AS field, entity_id, modality AS value FROM m)
SELECT field, entity_id, count(DISTINCT value) AS n FROM stacked WHERE value IS NOT NULL
GROUP BY field, entity_id HAVING count(DISTINCT value) > 1"""
