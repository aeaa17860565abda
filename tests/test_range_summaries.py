"""Range summaries against the exact figures of each range."""

from __future__ import annotations

from bisect import bisect_left, bisect_right

import pytest

from quarterbook.plans.range_summaries import range_summaries, read_summaries, refresh_summaries
from quarterbook.sources.ledger import clean_ledger
from quarterbook.sources.stored_ledger import refresh_stored_ledger
from quarterbook.sources.tables import read_table


@pytest.mark.parametrize("folder", ["odd", "sf001"])
def test_every_range_is_within_its_error(spark, request, scratch, folder):
    lines = read_table(spark, request.getfixturevalue(folder), "ledger_lines")
    refresh_stored_ledger(lines, scratch)
    refresh_summaries(spark, scratch)
    quarters = {}
    for r in clean_ledger(lines).select("year", "quarter", "period", "entity_id", "movement").collect():
        quarters.setdefault((r.year, r.quarter, r.period), []).append((r.entity_id, r.movement))
    order = sorted(quarters)
    got = {(r.first_period, r.last_period): r for r in range_summaries(read_summaries(spark, scratch)).collect()}
    assert len(got) == len(order) * (len(order) + 1) // 2
    for i in range(0, len(order), 5):
        for j in range(i, len(order), 3):
            rows = [row for q in order[i:j + 1] for row in quarters[q]]
            r, moved = got[order[i][2], order[j][2]], sorted(m for _, m in rows)
            assert (r.lines, r.movement) == (len(rows), sum(moved))
            assert abs(r.filers - len({e for e, _ in rows})) <= 0.05 * len({e for e, _ in rows})
            for share, value in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75)):
                low, high, slack = bisect_left(moved, value), bisect_right(moved, value), max(1, len(rows) / 100)
                assert low < high and low - slack <= share * len(rows) <= high + slack


def test_only_rewritten_quarters_are_summarised_again(spark, odd, scratch):
    lines = read_table(spark, odd, "ledger_lines")
    refresh_stored_ledger(lines, scratch)
    assert len(refresh_summaries(spark, scratch)) == lines.select("period").distinct().count()
    assert refresh_summaries(spark, scratch) == []
    before = {r.period: r for r in read_summaries(spark, scratch).collect()}
    refresh_stored_ledger(lines.unionByName(lines.where("period = '2T2024'")), scratch)
    assert refresh_summaries(spark, scratch) == ["2T2024"]
    after = {r.period: r for r in read_summaries(spark, scratch).collect()}
    assert {p for p in after if after[p] != before[p]} == {"2T2024"} and after["2T2024"].lines == 2 * before["2T2024"].lines
    refresh_stored_ledger(lines.where("period <> '2T2024'"), scratch)
    assert refresh_summaries(spark, scratch) == [] and read_summaries(spark, scratch).count() == len(before) - 1


def test_nothing_stored(spark, scratch):
    assert range_summaries(read_summaries(spark, scratch)).count() == 0
