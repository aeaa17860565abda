"""DuckDB SQL stating the results of the statement jobs, used by the tests.

The SQL runs over views named after the tables (``ledger_lines``, ...). It
computes each family as its own pivot over its own window and joins the five
with full outer joins, the opposite of the one-pass plan of ``statements``,
so the two check each other.
"""

from __future__ import annotations

from .families import (FAMILIES, FINANCIAL_EQUITY, OPERATING_ADJUSTMENT, OTHER_OPERATING, PLAN_RESULT,
                       TAXES_PROFIT_SHARING)
from .sql_common import CLEAN_LINES_CTE


def _quoted(accounts) -> str:
    return ", ".join(f"'{a}'" for a in accounts)


def _family_ctes(f, first_year: int = 2021, last_year: int = 2025, n: int = 12) -> str:
    sums = ",\n        ".join(
        f"CAST(coalesce(sum(CASE WHEN account = '{a}' THEN movement END), 0) AS DECIMAL(38,2)) AS acct_{a}"
        for a in f.accounts)
    return f"""
{f.key}_win AS (
    SELECT period FROM (
        SELECT period, row_number() OVER (ORDER BY year DESC, quarter DESC) AS rn
        FROM (SELECT DISTINCT period, year, quarter FROM clean
              WHERE account IN ({_quoted(f.accounts)}) AND year BETWEEN {first_year} AND {last_year})
    ) WHERE rn <= {n}
),
{f.key}_piv AS (
    SELECT entity_id, period,
        {sums}
    FROM clean
    WHERE account IN ({_quoted(f.accounts)}) AND entity_id IS NOT NULL
      AND period IN (SELECT period FROM {f.key}_win)
    GROUP BY entity_id, period
)"""


def _lines_sql(f) -> str:
    """SELECT list of one family's output over its pivot."""
    exprs = {}
    for line, terms in f.formulas:
        parts = []
        for term, sign in terms.items():
            ref = f"acct_{term}" if term.isdigit() else f"({exprs[term]})"
            parts.append(("+ " if sign > 0 else "- ") + ref)
        exprs[line] = " ".join(parts).lstrip("+ ")
    cols = []
    for c in f.output:
        cols.append(f"CAST({exprs[c]} AS DECIMAL(38,2)) AS {c}" if c in exprs else c)
    return ", ".join(cols)


def family_sql(f) -> str:
    return (f"WITH {CLEAN_LINES_CTE},{_family_ctes(f)}\n"
            f"SELECT entity_id, period, {_lines_sql(f)} FROM {f.key}_piv")


PLAN_RESULT_SQL = family_sql(PLAN_RESULT)
OTHER_OPERATING_RESULT_SQL = family_sql(OTHER_OPERATING)
OPERATING_ADJUSTMENT_SQL = family_sql(OPERATING_ADJUSTMENT)
FINANCIAL_EQUITY_RESULT_SQL = family_sql(FINANCIAL_EQUITY)
TAXES_PROFIT_SHARING_SQL = family_sql(TAXES_PROFIT_SHARING)

# Each family's 12 newest quarters of 2021-2025 holding one of its accounts.
LATEST_PERIODS_SQL = f"""WITH {CLEAN_LINES_CTE},
present AS (
    {" UNION ALL ".join(
        f"SELECT DISTINCT '{f.key}' AS family, period, year, quarter FROM clean "
        f"WHERE account IN ({_quoted(f.accounts)}) AND year BETWEEN 2021 AND 2025"
        for f in FAMILIES)}
)
SELECT family, period, year, quarter, recency FROM (
    SELECT *, CAST(row_number() OVER (PARTITION BY family ORDER BY year DESC, quarter DESC) AS INTEGER) AS recency
    FROM present
) WHERE recency <= 12"""

# The consolidated statement: five family tables, full outer joins, zeros, lines.
INCOME_STATEMENT_SQL = f"""WITH {CLEAN_LINES_CTE},
{",".join(_family_ctes(f) for f in FAMILIES)},
r1 AS (SELECT entity_id, period, {_lines_sql(PLAN_RESULT)} FROM r1_piv),
r2 AS (SELECT entity_id, period, {_lines_sql(OTHER_OPERATING)} FROM r2_piv),
r3 AS (SELECT entity_id, period, {_lines_sql(OPERATING_ADJUSTMENT)} FROM r3_piv),
r4 AS (SELECT entity_id, period, {_lines_sql(FINANCIAL_EQUITY)} FROM r4_piv),
r5 AS (SELECT entity_id, period, {_lines_sql(TAXES_PROFIT_SHARING)} FROM r5_piv),
joined AS (
    SELECT * FROM r1
    FULL OUTER JOIN r2 USING (entity_id, period)
    FULL OUTER JOIN r3 USING (entity_id, period)
    FULL OUTER JOIN r4 USING (entity_id, period)
    FULL OUTER JOIN r5 USING (entity_id, period)
),
z AS (
    SELECT entity_id, period,
        coalesce(premiums, 0) AS premiums, coalesce(claims, 0) AS claims,
        coalesce(plan_result, 0) AS plan_result,
        coalesce(acct_331, 0) AS acct_331, coalesce(acct_332, 0) AS acct_332,
        coalesce(acct_333, 0) AS acct_333, coalesce(acct_34, 0) AS acct_34,
        coalesce(acct_441, 0) AS acct_441, coalesce(acct_442, 0) AS acct_442,
        coalesce(other_operating, 0) AS other_operating,
        coalesce(operating_adjustment, 0) AS operating_adjustment,
        coalesce(net_financial, 0) AS net_financial, coalesce(equity_result, 0) AS equity_result,
        coalesce(financial_equity_total, 0) AS financial_equity_total,
        coalesce(acct_6111, 0) AS acct_6111, coalesce(acct_6112, 0) AS acct_6112,
        coalesce(acct_6119, 0) AS acct_6119, coalesce(acct_612, 0) AS acct_612,
        coalesce(tax_total, 0) AS tax_total
    FROM joined
)
SELECT entity_id, period, premiums, claims, plan_result,
    acct_331, acct_332, acct_333, acct_34, acct_441, acct_442,
    CAST(plan_result + other_operating AS DECIMAL(38,2)) AS gross_result,
    CAST(plan_result + other_operating + operating_adjustment AS DECIMAL(38,2)) AS operating_result,
    net_financial, equity_result,
    CAST(plan_result + other_operating + operating_adjustment + financial_equity_total AS DECIMAL(38,2))
        AS pretax_result,
    acct_6111, acct_6112, acct_6119, acct_612,
    CAST(plan_result + other_operating + operating_adjustment + financial_equity_total - tax_total
         AS DECIMAL(38,2)) AS net_result
FROM z"""


# The statement's headline lines only.
INCOME_STATEMENT_HEADLINE_SQL = f"""SELECT entity_id, period, premiums, claims, plan_result, gross_result,
    operating_result, pretax_result, net_result FROM ({INCOME_STATEMENT_SQL})"""
