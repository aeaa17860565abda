"""Missing filings, uncounted accounts and settled attributes, by hand and against plain Python."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

from quarterbook import jobs
from quarterbook.plans.audit import attribute_audit, sheet_attributes
from quarterbook.plans.families import statement_accounts
from quarterbook.plans.registrations import missing_filings
from quarterbook.plans.settlement import settle_attributes
from quarterbook.sources.ledger import movements
from quarterbook.sources.tables import read_table

HISTORY = "entity_id long, trade_name string, modality string, valid_from date, valid_to date"


def day(text):
    return dt.date.fromisoformat(text) if text else None


def history(spark, rows):
    return spark.createDataFrame([(e, n, m, day(a), day(b)) for e, n, m, a, b in rows], HISTORY)


def test_missing_filings_by_hand(spark):
    def line(period, entity):
        return ("f", "m", None, period, None, entity, "311", "", "0", "1")
    lines = spark.createDataFrame(
        [line("1T2023", "1"), line("2T2023", "x"), line("3T2023", "2"), line("4T2023", "1"), line("2T2024", "2")],
        "source_file string, member string, landed_at timestamp_ntz, period string, data string, reg_ans string, "
        "cd_conta_contabil string, descricao string, vl_saldo_inicial string, vl_saldo_final string")
    registered = history(spark, [(1, "A", "m", "2023-03-31", "2023-09-30"), (1, "B", None, "2023-09-30", None),
                                 (2, "C", "m", "2023-07-01", "2024-06-30"), (3, "D", "m", "2023-04-02", "2023-05-01")])
    # 1T2024 is missing from the ledger altogether; operator 3 left before its first quarter ended
    assert {tuple(r) for r in missing_filings(lines, registered).collect()} == {
        (1, "2T2023", "A", "m", "1T2023", 1), (1, "3T2023", "B", None, "1T2023", 2), (1, "2T2024", "B", None, "4T2023", 1),
        (2, "4T2023", "C", "m", "3T2023", 1)}


def test_uncounted_accounts_against_plain_counts(spark, sf001, odd):
    for folder in (sf001, odd):
        lines = read_table(spark, folder, "ledger_lines")
        rows = defaultdict(list)
        texts = defaultdict(Counter)
        for r in movements(lines, also=("descricao",)).collect():
            near = any(r.account.startswith(a) or a.startswith(r.account) for a in statement_accounts())
            if r.account[:1] in tuple("346") and not near:
                rows[r.account].append(r)
                texts[r.account][r.descricao] += 1
        want = set()
        for account, found in rows.items():
            order = sorted(found, key=lambda r: (r.year, r.quarter))
            text = min(texts[account], key=lambda t: (-texts[account][t], t))
            want.add((account, text, order[0].period, order[-1].period, len(found), len({r.entity_id for r in found}),
                      sum(r.movement for r in found)))
        assert {tuple(r) for r in jobs.uncounted_accounts(spark, folder).collect()} == want


def test_attributes_are_settled_by_registration_then_newest_quarter(spark):
    sheet = spark.createDataFrame(
        [("1", "Old ", "m", "1T2023", "311", 1.0), ("1.0", "New", None, "2T24", "32", None), ("2", "b", " ", "5T2024", None, 1.0),
         ("2", "B", "x", "1T2022", "311", 2.0), ("2", "A", "y", "1T2022", "311", 2.0), ("x", "A", "y", "1T2022", "311", 2.0),
         ("3", None, None, None, None, None)],
        "registro_operadora string, nome_fantasia string, modalidade string, trimestre string, cd_conta_contabil string, diferenca double")
    registered = history(spark, [(1, "Reg", None, "2020-01-01", "2021-01-01"), (1, None, "M", "2021-01-01", None)])
    got = sorted((tuple(r) for r in settle_attributes(sheet, registered).collect()), key=str)
    assert got == sorted([
        (1, "Reg", "M", "1T2023", "311", 1.0, True), (1, "Reg", "M", "2T24", "32", None, True),
        (2, "A", "x", "5T2024", None, 1.0, True), (2, "A", "x", "1T2022", "311", 2.0, True),
        (2, "A", "x", "1T2022", "311", 2.0, True), (3, None, None, None, None, None, False)], key=str)


def test_settled_sheet_passes_the_gate_and_is_published(spark, sf001):
    settled = jobs.settle_operator_attributes(spark, sf001)   # raises if the gate finds a conflict
    assert attribute_audit(settled.select("entity_id", "trade_name", "modality")).count() == 0
    sheet = read_table(spark, sf001, "operator_movements")
    assert settled.count() == sheet_attributes(sheet).where("entity_id IS NOT NULL").count()
    assert settled.where("corrected").count() > 0
