"""The registry as delivered, its history, and summary accounts against the accounts below them."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from quarterbook.plans.quality import account_rollup_check
from quarterbook.plans.registrations import as_registered, registry_history
from quarterbook.sources.registry import newest_delivery, parse_deliveries

# Made-up operators and deliveries.
MARCH, SEPTEMBER, NEXT = dt.date(2024, 3, 15), dt.date(2024, 9, 15), dt.date(2025, 3, 15)
FILES = [
    (MARCH, "Registro_ANS;NOME_FANTASIA;Modalidade\r\n1;Saúde;M\r\n2;\"B; \"\"x\"\"\ny\";\r\n"),
    (SEPTEMBER, "modalidade;uf;registro;nome_fantasia\nM;SP;1; Saúde \n"),
    (NEXT, "REGISTRO;NOME_FANTASIA;MODALIDADE\n1;Nova;M\n"),
    (NEXT, "REGISTRO;NOME_FANTASIA;MODALIDADE\n2;\"B; \"\"x\"\"\ny\";\"\"\nnone;C;M\n"),
    (NEXT, None),
]


def _files(spark):
    rows = [(day, text and text.encode("latin-1")) for day, text in FILES]
    return spark.createDataFrame(rows, "delivered_on date, content binary")


def test_newest_delivery_is_read_whole(spark):
    rows = parse_deliveries(newest_delivery(_files(spark))).collect()
    assert sorted((r.registro_operadora, r.nome_fantasia, r.modalidade) for r in rows if r.registro_operadora in "12") == [
        ("1", "Nova", "M"), ("2", 'B; "x"\ny', None)]


def test_history_has_a_row_per_run(spark):
    history = registry_history(_files(spark))
    assert sorted(map(tuple, history.collect()), key=lambda r: (r[0], r[3])) == [
        (1, "Saúde", "M", MARCH, NEXT), (1, "Nova", "M", NEXT, None),
        (2, 'B; "x"\ny', None, MARCH, SEPTEMBER), (2, 'B; "x"\ny', None, NEXT, None)]
    amounts = ", ".join(f"CAST(0 AS DECIMAL(38,2)) AS {c}" for c in (
        "premiums", "claims", "plan_result", "gross_result", "operating_result", "pretax_result", "net_result"))
    statement = spark.sql(f"SELECT *, {amounts} FROM VALUES (1L, '4T2024'), (1L, '1T2025'), (2L, '3T2024'), (2L, '1T2024') "
                          "AS t(entity_id, period)")
    got = {(r.entity_id, r.period): (r.registered, r.trade_name) for r in as_registered(statement, history).collect()}
    assert got == {(1, "4T2024"): (True, "Saúde"), (1, "1T2025"): (True, "Nova"), (2, "3T2024"): (False, None),
                   (2, "1T2024"): (True, 'B; "x"\ny')}


def test_rollup_takes_the_nearest_filed_account(spark):
    rows = [(1, "1T2024", a, Decimal(m)) for a, m in
            [("31", 10), ("311", 4), ("311", 3), ("3117", 5), ("3119", 2), ("4", 1), ("", 9), (None, 9)]]
    rows += [(2, "1T2024", a, Decimal(m)) for a, m in [("31", 10), ("3117", 5), ("3119", 2)]]
    moves = spark.createDataFrame(rows, "entity_id long, period string, account string, movement decimal(38,2)")
    got = sorted((r.entity_id, r.account, r.movement, r.children, r.children_movement, r.difference)
                 for r in account_rollup_check(moves).collect())
    assert got == [(1, "31", 10, 1, 7, 3), (1, "311", 7, 2, 7, 0), (2, "31", 10, 2, 7, 3)]
