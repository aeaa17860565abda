"""Every job with a SQL statement of its result agrees with DuckDB on the
mid-size tables and on the odd tables (nulls, repeated rows and keys)."""

from __future__ import annotations

import pytest

from quarterbook import jobs
from quarterbook.plans import cleaning_sql, enrichment_sql, market_sql, profiling_sql, quality_sql

from .conftest import assert_same_rows

CASES = [
    ("clean_entity_ids", cleaning_sql.CLEAN_ENTITY_IDS_SQL),
    ("clean_account_codes", cleaning_sql.CLEAN_ACCOUNT_CODES_SQL),
    ("parse_amounts_lenient", cleaning_sql.PARSE_AMOUNTS_LENIENT_SQL),
    ("coerce_numeric_strict", cleaning_sql.COERCE_NUMERIC_STRICT_SQL),
    ("normalize_text", cleaning_sql.NORMALIZE_TEXT_SQL),
    ("parse_periods", cleaning_sql.PARSE_PERIODS_SQL),
    ("safe_partition_labels", cleaning_sql.SAFE_PARTITION_LABELS_SQL),
    ("snapshot_dates", cleaning_sql.SNAPSHOT_DATES_SQL),
    ("latest_snapshot", cleaning_sql.LATEST_SNAPSHOT_SQL),
    ("ledger_quarantine", quality_sql.LEDGER_QUARANTINE_SQL),
    ("duplicate_ledger_lines", quality_sql.DUPLICATE_LEDGER_LINES_SQL),
    ("ledger_quality_by_member", quality_sql.LEDGER_QUALITY_BY_MEMBER_SQL),
    ("unregistered_operators", quality_sql.UNREGISTERED_OPERATORS_SQL),
    ("registry_duplicate_ids", quality_sql.REGISTRY_DUPLICATE_IDS_SQL),
    ("clean_ledger", market_sql.CLEAN_LEDGER_SQL),
    ("filter_accounts", market_sql.FILTER_ACCOUNTS_SQL),
    ("filter_years", market_sql.FILTER_YEARS_SQL),
    ("pivot_accounts", market_sql.PIVOT_ACCOUNTS_SQL),
    ("sum_account_groups", market_sql.SUM_ACCOUNT_GROUPS_SQL),
    ("family_coverage", market_sql.FAMILY_COVERAGE_SQL),
    ("account_totals_by_quarter", market_sql.ACCOUNT_TOTALS_BY_QUARTER_SQL),
    ("operator_filing_history", market_sql.OPERATOR_FILING_HISTORY_SQL),
    ("distinct_periods", market_sql.DISTINCT_PERIODS_SQL),
    ("run_summary", market_sql.RUN_SUMMARY_SQL),
    ("premium_market_share", market_sql.PREMIUM_MARKET_SHARE_SQL),
    ("statement_by_modality", market_sql.STATEMENT_BY_MODALITY_SQL),
    ("top_operators_by_net_result", market_sql.TOP_OPERATORS_BY_NET_RESULT_SQL),
    ("loss_ratio_by_quarter", market_sql.LOSS_RATIO_BY_QUARTER_SQL),
    ("net_result_change", market_sql.NET_RESULT_CHANGE_SQL),
    ("loss_ratio_by_modality", market_sql.LOSS_RATIO_BY_MODALITY_SQL),
    ("statement_outliers", market_sql.STATEMENT_OUTLIERS_SQL),
    ("statement_by_state", market_sql.STATEMENT_BY_STATE_SQL),
    ("enriched_ledger", enrichment_sql.ENRICHED_LEDGER_SQL),
    ("join_registry", enrichment_sql.JOIN_REGISTRY_SQL),
    ("registry_export", enrichment_sql.REGISTRY_EXPORT_SQL),
    ("attribute_audit", enrichment_sql.ATTRIBUTE_AUDIT_SQL),
    ("attribute_audit_gate", enrichment_sql.ATTRIBUTE_AUDIT_GATE_SQL),
    ("rows_for_keys", enrichment_sql.ROWS_FOR_KEYS_SQL),
    ("operating_result_by_quarter", enrichment_sql.OPERATING_RESULT_BY_QUARTER_SQL),
    ("age_bands", profiling_sql.AGE_BANDS_SQL),
    ("drop_incomplete", profiling_sql.DROP_INCOMPLETE_SQL),
    ("dedup_first", profiling_sql.DEDUP_FIRST_SQL),
    ("select_numeric", profiling_sql.SELECT_NUMERIC_SQL),
    ("column_totals", profiling_sql.COLUMN_TOTALS_SQL),
    ("top_values", profiling_sql.TOP_VALUES_SQL),
    ("group_sum_by_plan", profiling_sql.GROUP_SUM_BY_PLAN_SQL),
    ("group_sum_by_age_band", profiling_sql.GROUP_SUM_BY_AGE_BAND_SQL),
    ("describe_numeric", profiling_sql.DESCRIBE_NUMERIC_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_job_matches_sql(spark, request, which, name, sql):
    tables = request.getfixturevalue(which)
    assert_same_rows(getattr(jobs, name)(spark, tables), tables, sql)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_operating_result_from_ledger_is_gated(spark, request, which):
    from quarterbook.plans.audit import AttributeConflict

    from .conftest import duck
    tables = request.getfixturevalue(which)
    conflicts = duck(tables, enrichment_sql.ENRICHED_ATTRIBUTE_CONFLICTS_SQL)
    if len(conflicts):
        with pytest.raises(AttributeConflict):
            jobs.operating_result_from_ledger(spark, tables)
    else:
        assert_same_rows(jobs.operating_result_from_ledger(spark, tables), tables,
                         enrichment_sql.OPERATING_RESULT_FROM_LEDGER_SQL)
