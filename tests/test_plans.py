"""Physical plans: native expressions only, pruned scans, pre-aggregation
before shuffles, group limits before exchanges, and a broadcast registry."""

from __future__ import annotations

import pytest

from quarterbook import jobs

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInArrow", "MapInPandas", "FlatMapGroupsInPandas",
                "PythonUDF")

LEDGER_JOBS = ["plan_result", "income_statement", "latest_periods", "clean_ledger", "enriched_ledger",
               "join_registry", "account_totals_by_quarter", "ledger_quarantine", "family_coverage",
               "operator_filing_history", "statement_by_modality", "top_operators_by_net_result",
               "attribute_audit", "operating_result_by_quarter", "dedup_first", "top_values"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", LEDGER_JOBS)
def test_no_python_outside_the_archive_parse(spark, sf001, name):
    plan = _plan(getattr(jobs, name)(spark, sf001))
    assert not any(node in plan for node in PYTHON_NODES), name


def test_archives_are_unzipped_once(spark, sf001):
    # the parse runs once, at the checkpoint; the statement plan reads the stored lines
    plan = _plan(jobs.income_statement_from_archives(spark, sf001))
    assert "MapInArrow" not in plan and "ExistingRDD" in plan


@pytest.mark.parametrize("name", ["plan_result", "income_statement", "account_totals_by_quarter",
                                  "statement_by_modality", "join_registry"])
def test_long_descriptions_are_never_read(spark, sf001, name):
    plan = _plan(getattr(jobs, name)(spark, sf001))
    assert "ReadSchema" in plan and "descricao" not in plan


def test_statement_pre_aggregates_before_its_shuffle(spark, sf001):
    plan = _plan(jobs.income_statement(spark, sf001))
    assert "partial_sum" in plan and "partial_max" in plan and "BroadcastHashJoin" in plan


def test_small_registry_is_broadcast(spark, sf001):
    assert "BroadcastHashJoin" in _plan(jobs.join_registry(spark, sf001))


def test_top_k_limits_each_task_before_the_exchange(spark, sf001):
    plan = _plan(jobs.top_operators_by_net_result(spark, sf001))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_window_pass_reads_two_columns(spark, sf001):
    plan = _plan(jobs.latest_periods(spark, sf001))
    assert "ReadSchema: struct<period:string,cd_conta_contabil:string>" in plan


@pytest.mark.parametrize("name", ["income_statement", "latest_periods", "enriched_ledger", "filter_years"])
def test_look_back_reaches_the_scan_as_a_label_filter(spark, sf001, name):
    plan = _plan(getattr(jobs, name)(spark, sf001))
    assert "PushedFilters: [IsNotNull(period), In(period," in plan or "In(period, [" in plan


@pytest.mark.parametrize("name", ["duplicate_ledger_lines", "ledger_quality_by_member"])
def test_only_likely_repeats_are_shuffled_whole(spark, sf001, name):
    plan = _plan(getattr(jobs, name)(spark, sf001))
    assert "bitmap_construct_agg" in plan and "BroadcastHashJoin" in plan


def test_uncounted_accounts_clean_a_line_without_repeating_it_for_each_code(spark, sf001):
    plan = _plan(jobs.uncounted_accounts(spark, sf001))
    assert plan.count("regexp_replace(cd_conta_contabil") < 10
