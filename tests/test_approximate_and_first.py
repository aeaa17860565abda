"""Queries whose result is approximate or order-dependent, checked against
exact or brute-force computations of the same thing."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from quarterbook import jobs
from quarterbook.plans.families import statement_accounts
from quarterbook.plans.sql_common import CLEAN_LINES_CTE

from .conftest import duck


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_approx_distinct_filers_within_five_percent(spark, request, which):
    tables = request.getfixturevalue(which)
    exact = duck(tables, f"""WITH {CLEAN_LINES_CTE}
        SELECT period, count(*) AS lines, count(DISTINCT entity_id) AS filers FROM clean_ids GROUP BY period""")
    want = {r.period: (r.lines, r.filers) for r in exact.itertuples()}
    got = {r.period: (r.lines, r.filers) for r in jobs.approx_distinct_operators_by_quarter(spark, tables).collect()}
    assert set(got) == set(want)
    for period, (lines, filers) in got.items():
        assert lines == want[period][0]
        assert abs(filers - want[period][1]) <= 0.05 * want[period][1]


def test_approx_movement_quantiles_are_values_near_the_rank(spark, sf001):
    got = jobs.approx_movement_quantiles(spark, sf001).collect()
    exact = duck(sf001, f"""WITH {CLEAN_LINES_CTE}
        SELECT period, account, list_sort(list(movement)) AS values FROM clean_ids
        WHERE account IN ({", ".join(f"'{a}'" for a in statement_accounts())}) GROUP BY period, account""")
    sorted_values = {(r.period, r.account): [float(v) for v in r.values] for r in exact.itertuples()}
    assert len(got) == len(sorted_values)
    for row in got:
        values = sorted_values[(row.period, row.account)]
        assert row.lines == len(values)
        tolerance = max(1, 0.01 * len(values))
        for p, q in ((0.5, row.p50), (0.9, row.p90)):
            target = p * (len(values) - 1)
            ranks = [i for i, v in enumerate(values) if v == float(q)]
            assert ranks, (row.period, row.account, q)
            assert min(abs(i - target) for i in ranks) <= tolerance + 1


def test_first_attributes_follow_sheet_order(spark, sf001):
    from quarterbook.functions import blank_to_null, period_label, whole_number_id
    from quarterbook.sources.tables import read_table
    sheet = read_table(spark, sf001, "operator_movements")
    rows = sheet.select(whole_number_id("registro_operadora").alias("entity_id"),
                        period_label("trimestre").alias("period"),
                        blank_to_null("nome_fantasia").alias("trade_name"),
                        blank_to_null("modalidade").alias("modality")).collect()
    want = {}
    for r in rows:
        if r.entity_id is None or r.period is None:
            continue
        name, mod = want.get((r.entity_id, r.period), (None, None))
        want[(r.entity_id, r.period)] = (name if name is not None else r.trade_name,
                                         mod if mod is not None else r.modality)
    got = {(r.entity_id, r.period): (r.trade_name, r.modality)
           for r in jobs.first_attributes(spark, sf001).collect()}
    assert got == want
    assert jobs.first_attributes(spark, sf001).where(F.col("entity_id").isNull()).count() == 0
