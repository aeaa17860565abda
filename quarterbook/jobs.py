"""Runnable jobs over a folder of the standard tables.

Each function takes a session and the folder that holds the tables
(``ledger_lines``, ``ledger_archives``, ``operators``, ``operator_movements``,
``people``, ``landed_files``, one Parquet each) and returns the job's result as
a DataFrame. Jobs whose purpose includes writing (snapshots, per-quarter
outputs) write into a fresh folder under the session's shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .functions import period_labels, period_year
from .operators import relational
from .plans import (audit, cleaning, enrichment, market, operating, profiling, quality, range_summaries,
                    registrations, revisions, settlement, snapshot_runs, statements)
from .plans.families import (ENRICHMENT_YEARS, FAMILIES, FINANCIAL_EQUITY, OPERATING_ADJUSTMENT,
                             OTHER_OPERATING, PLAN_RESULT, STATEMENT_HEADLINE, TAXES_PROFIT_SHARING)
from .session import ensure_checkpoint_dir, run_dir
from .sources import archives, ledger, registry, snapshots, stored_ledger
from .sources.ledger import movements
from .sources.tables import read_table


def _moves(spark: SparkSession, tables_dir: str, keep_unidentified: bool = True) -> DataFrame:
    return movements(read_table(spark, tables_dir, "ledger_lines"), keep_unidentified=keep_unidentified)


# ---------------------------------------------------------------- statements

def plan_result(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Premiums minus claims per operator and quarter over that family's window."""
    return statements.family_result(_moves(spark, tables_dir), PLAN_RESULT)


def other_operating_result(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Other operating revenues minus expenses per operator and quarter."""
    return statements.family_result(_moves(spark, tables_dir), OTHER_OPERATING)


def operating_adjustment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two operating revenue accounts minus five expense accounts."""
    return statements.family_result(_moves(spark, tables_dir), OPERATING_ADJUSTMENT)


def financial_equity_result(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Net financial and equity results per operator and quarter."""
    return statements.family_result(_moves(spark, tables_dir), FINANCIAL_EQUITY)


def taxes_profit_sharing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Income taxes and profit sharing per operator and quarter."""
    return statements.family_result(_moves(spark, tables_dir), TAXES_PROFIT_SHARING)


def income_statement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The consolidated statement, each family over its own window."""
    return statements.income_statement(_moves(spark, tables_dir))


def latest_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each family's 12 newest quarters within the five-year look-back."""
    return statements.latest_periods(_moves(spark, tables_dir))


# ---------------------------------------------------------------- archives

def _archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "ledger_archives").select("archive_path", "content")


def scan_ledger_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw lines of every complete CSV member of every valid archive."""
    return archives.scan_ledger_archives(_archives(spark, tables_dir))


def scan_ledger_archives_first_member(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw lines of the first lower-case .csv member of each valid archive."""
    return archives.scan_ledger_archives(_archives(spark, tables_dir), members="first")


def archive_ingest_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One status row per landed archive."""
    return archives.archive_ingest_status(_archives(spark, tables_dir))


def canonicalize_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each CSV member's headers with their canonical ledger names."""
    return archives.member_headers(_archives(spark, tables_dir))


def income_statement_from_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archives -> raw lines -> cleaned movements -> windowed statement.

    The statement reads its lines twice (the narrow window pass and the
    aggregate), so the parsed lines are checkpointed into the shared folder
    first: every archive is unzipped once.
    """
    ensure_checkpoint_dir(spark)
    lines = archives.scan_ledger_archives(_archives(spark, tables_dir)).checkpoint(eager=True)
    return statements.income_statement(movements(archives.as_ledger_lines(lines), keep_unidentified=True),
                                       measures=STATEMENT_HEADLINE)


def enriched_ledger_from_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First CSV member of each archive, the only one checked, enriched with the registry."""
    lines = archives.as_ledger_lines(
        archives.scan_ledger_archives(_archives(spark, tables_dir), members="first"))
    return enrichment.enriched_ledger(lines, read_table(spark, tables_dir, "operators"))


# ---------------------------------------------------------------- enrichment, audit

def enriched_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Strict movements of 311, 3117, 3119 and 41 in 2023-2025 with registry attributes."""
    return enrichment.enriched_ledger(read_table(spark, tables_dir, "ledger_lines"),
                                      read_table(spark, tables_dir, "operators"))


def enriched_ledger_from_registry_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The enrichment with the registry as the newest delivery's CSV files hold it."""
    newest = registry.newest_delivery(read_table(spark, tables_dir, "registry_files"))
    return enrichment.enriched_ledger(read_table(spark, tables_dir, "ledger_lines"), registry.parse_deliveries(newest))


def scan_registry_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every row of every registry file delivered so far, each file read by its own header."""
    return registry.scan_deliveries(read_table(spark, tables_dir, "registry_files"))


def registry_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Who was registered when, under which trade name and modality."""
    return registrations.registry_history(read_table(spark, tables_dir, "registry_files"))


def missing_filings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Registered operators that owe a quarter's filing."""
    history = registrations.registry_history(read_table(spark, tables_dir, "registry_files"))
    return registrations.missing_filings(read_table(spark, tables_dir, "ledger_lines"), history)


def settle_operator_attributes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The enriched-movement sheet with settled names and modalities, its operating result published from it."""
    history = registrations.registry_history(read_table(spark, tables_dir, "registry_files"))
    settled = settlement.settle_attributes(read_table(spark, tables_dir, "operator_movements"), history)
    ensure_checkpoint_dir(spark)
    done = settlement.publish_settled_result(spark, settled, run_dir(spark, "settled"))
    return spark.read.parquet(done["sheet"])


def income_statement_as_registered(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The income statement with the attributes registered at each quarter's end."""
    return registrations.as_registered(income_statement(spark, tables_dir), registry_history(spark, tables_dir))


def account_rollup_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summary accounts against the sum of the accounts directly below them."""
    return quality.account_rollup_check(_moves(spark, tables_dir, keep_unidentified=False))


def join_registry(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every cleaned movement of a registered operator with its registry attributes."""
    return enrichment.join_registry_movements(_moves(spark, tables_dir, keep_unidentified=False),
                                              read_table(spark, tables_dir, "operators"))


def _sheet(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "operator_movements")


def attribute_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Operators with more than one trade name or modality in the sheet."""
    return audit.attribute_audit(audit.sheet_attributes(_sheet(spark, tables_dir)))


def attribute_audit_gate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The capped report the gate raises with (empty when the audit passes)."""
    return audit.audit_gate_report(audit.attribute_audit(audit.sheet_attributes(_sheet(spark, tables_dir))))


def rows_for_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every sheet row of the operators the audit flags."""
    sheet = _sheet(spark, tables_dir)
    return audit.flagged_rows(sheet, audit.attribute_audit(audit.sheet_attributes(sheet)))


def operating_result_by_quarter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Earned premiums, account 41 and margin per quarter and operator of the
    sheet. The rows are returned whatever the audit says; the writing job
    ``operating.run_operating_result`` is the gated form."""
    return operating.operating_result_by_quarter(_sheet(spark, tables_dir), gate=False)


def operating_result_from_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ledger and registry -> enrichment -> audit gate -> operating result."""
    enriched = enrichment.enriched_ledger(read_table(spark, tables_dir, "ledger_lines"),
                                          read_table(spark, tables_dir, "operators"))
    return operating.operating_result_from_enriched(enriched, gate=True)


# ---------------------------------------------------------------- cleaning rules

def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "ledger_lines")


def clean_entity_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct raw operator id with its cleaned text and bigint id."""
    return cleaning.clean_entity_ids(_lines(spark, tables_dir))


def clean_account_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct raw account code with its digits-only form."""
    return cleaning.clean_account_codes(_lines(spark, tables_dir))


def parse_amounts_lenient(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct balance text with its lenient amount."""
    return cleaning.parse_amounts_lenient(_lines(spark, tables_dir))


def coerce_numeric_strict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct balance text with its strict amount."""
    return cleaning.coerce_numeric_strict(_lines(spark, tables_dir))


def normalize_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct trade name of the sheet, stripped, blank as NULL."""
    return cleaning.normalize_text(_sheet(spark, tables_dir))


def parse_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct quarter label of the sheet with its (year, quarter)."""
    return cleaning.parse_periods(_sheet(spark, tables_dir))


def safe_partition_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct quarter label of the sheet with its safe output name."""
    return cleaning.safe_partition_labels(_sheet(spark, tables_dir))


# ---------------------------------------------------------------- cleaned ledger views

def clean_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw line with a usable id as a typed movement."""
    return ledger.clean_ledger(_lines(spark, tables_dir))


def filter_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned movements of the premium and claim accounts, matched exactly."""
    moves = _moves(spark, tables_dir, keep_unidentified=False)
    return relational.filter_accounts(moves, PLAN_RESULT.accounts).select("entity_id", "period", "account",
                                                                          "movement")


def filter_years(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw lines of every quarter of 2023, 2024 and 2025."""
    lines = _lines(spark, tables_dir).where(F.col("period").isin(period_labels(ENRICHMENT_YEARS)))
    return (relational.filter_years(lines.withColumn("_year", period_year("period")), ENRICHMENT_YEARS, "_year")
            .select("source_file", "member", "period", "reg_ans", "cd_conta_contabil", "vl_saldo_inicial",
                    "vl_saldo_final"))


def pivot_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Other-operating accounts pivoted per operator and quarter, no window."""
    return relational.pivot_accounts(_moves(spark, tables_dir, keep_unidentified=False),
                                     ["entity_id", "period"], OTHER_OPERATING.accounts)


def sum_account_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plain sums of each family's accounts per operator and quarter, no window."""
    groups = {f.key: f.accounts for f in FAMILIES}
    return relational.sum_account_groups(_moves(spark, tables_dir, keep_unidentified=False),
                                         ["entity_id", "period"], groups)


def family_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which families each operator reported in each quarter."""
    return market.family_coverage(_moves(spark, tables_dir, keep_unidentified=False))


def account_totals_by_quarter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines, filers and movement per account and quarter."""
    return market.account_totals_by_quarter(_moves(spark, tables_dir, keep_unidentified=False))


def approx_distinct_operators_by_quarter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact lines and approximate distinct filers per quarter."""
    return market.approx_distinct_operators_by_quarter(_moves(spark, tables_dir, keep_unidentified=False))


def approx_movement_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of movements per statement account and quarter."""
    return market.approx_movement_quantiles(_moves(spark, tables_dir, keep_unidentified=False))


def operator_filing_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and last quarter, quarters and lines per operator."""
    return market.operator_filing_history(_moves(spark, tables_dir, keep_unidentified=False))


def distinct_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quarters of the raw ledger in date order with their line counts."""
    return market.distinct_periods(_lines(spark, tables_dir))


def first_attributes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First non-NULL stripped trade name and modality per operator and quarter,
    in sheet order."""
    moves = operating.sheet_movements(_sheet(spark, tables_dir)).withColumn("_row", F.monotonically_increasing_id())
    return relational.first_attributes(moves, ["entity_id", "period"], ["trade_name", "modality"], F.col("_row"))


# ---------------------------------------------------------------- quality

def duplicate_ledger_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw lines present more than once, with their multiplicity."""
    return quality.duplicate_ledger_lines(_lines(spark, tables_dir))


def ledger_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw lines failing validation, with the first failing reason."""
    return quality.ledger_quarantine(_lines(spark, tables_dir))


def ledger_quality_by_member(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality counts per archive member."""
    return quality.ledger_quality_by_member(_lines(spark, tables_dir))


def uncounted_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Filed income and expense accounts that the statement never counts."""
    return quality.uncounted_accounts(_lines(spark, tables_dir))


def balance_continuity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Opening balances that differ from the closing balance of the quarter before."""
    return quality.balance_continuity(ledger.clean_ledger(_lines(spark, tables_dir)))


def unregistered_operators(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Filers missing from the registry, with their lines per quarter."""
    return quality.unregistered_operators(_moves(spark, tables_dir, keep_unidentified=False),
                                          read_table(spark, tables_dir, "operators"))


def registry_duplicate_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Registry ids listed more than once."""
    return quality.registry_duplicate_ids(read_table(spark, tables_dir, "operators"))


# ---------------------------------------------------------------- statement views

def statement_restatements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How late corrections restated each operator's quarter."""
    return revisions.statement_restatements(read_table(spark, tables_dir, "ledger_lines"))


def net_result_bridge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Why each operator's net result changed since the quarter before, account by account."""
    return revisions.net_result_bridge(_moves(spark, tables_dir))


def quarter_range_summaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines, operators, movement and quartiles of every range of quarters, from stored summaries."""
    root = run_dir(spark, "range_summaries")
    stored_ledger.refresh_stored_ledger(read_table(spark, tables_dir, "ledger_lines"), root)
    range_summaries.refresh_summaries(spark, root)
    return range_summaries.range_summaries(range_summaries.read_summaries(spark, root))


def run_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, operators and quarters of the income statement."""
    return relational.run_summary(income_statement(spark, tables_dir))


def premium_market_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each operator's share of its quarter's premiums."""
    return market.premium_market_share(plan_result(spark, tables_dir))


def statement_by_modality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statement totals per registry modality and quarter."""
    return market.statement_by_modality(income_statement(spark, tables_dir),
                                        read_table(spark, tables_dir, "operators"))


def top_operators_by_net_result(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten largest net results of each quarter."""
    return market.top_operators_by_net_result(income_statement(spark, tables_dir))


# ---------------------------------------------------------------- people profile

def _people(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "people")


def _profiled(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.profiled_people(_people(spark, tables_dir))


def age_bands(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each person's age band and its order."""
    return profiling.with_age_band(_people(spark, tables_dir)).select("linha", "idade", "band", "band_order")


def drop_incomplete(spark: SparkSession, tables_dir: str) -> DataFrame:
    """People rows having both the document and the age."""
    return (relational.drop_incomplete(_people(spark, tables_dir), ["cpf", "idade"])
            .select("linha", "cpf", "idade", "plano", "mensalidade"))


def select_numeric(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The numeric columns of the people table in schema order."""
    return profiling.numeric_schema(_people(spark, tables_dir))


def dedup_first(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first sheet row of each person document."""
    return (relational.dedup_first(_people(spark, tables_dir), "cpf", "linha")
            .select("linha", "cpf", "idade", "plano", "mensalidade"))


def column_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sum and mean of each numeric column of the profiled people."""
    return relational.column_totals(_profiled(spark, tables_dir))


def top_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five largest values of each numeric column of the profiled people."""
    return relational.top_values(_profiled(spark, tables_dir))


def group_sum_by_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly fees per plan of the profiled people."""
    return profiling.group_sum_by_plan(_profiled(spark, tables_dir))


def group_sum_by_age_band(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly fees per age band of the profiled people."""
    return profiling.group_sum_by_age_band(_profiled(spark, tables_dir))


def describe_numeric(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summary statistics with exact quartiles of the profiled people."""
    return profiling.describe_numeric(_profiled(spark, tables_dir))


def describe_numeric_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summary statistics with approximate quartiles of the profiled people."""
    return profiling.describe_numeric(_profiled(spark, tables_dir), approx=True)


def profile_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole people profile as one long table."""
    return profiling.profile_table(_people(spark, tables_dir))


# ---------------------------------------------------------------- snapshots and exports

SNAPSHOT_DATASETS = tuple(f.dataset for f in FAMILIES) + ("enriched_ledger",)


def snapshot_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The date stamp read from every listed file name."""
    files = read_table(spark, tables_dir, "landed_files")
    return snapshots.snapshot_dates(files.select("file_id", "path")).select("file_id", "path", "snapshot_date",
                                                                              "stamp")


def latest_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per result dataset, the listed snapshot file with the newest stamped date."""
    files = read_table(spark, tables_dir, "landed_files")
    return snapshots.latest_snapshots(files, SNAPSHOT_DATASETS, folder="saidas", suffix=".parquet")


def registry_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export the registry as headed CSV into a fresh folder and read it back as text."""
    out = run_dir(spark, "registry_export")
    done = enrichment.export_registry(read_table(spark, tables_dir, "operators"), out)
    return enrichment.read_registry_export(spark, done["path"]).select("REGISTRO_OPERADORA", "Nome_Fantasia",
                                                                       "Modalidade")


def income_statement_from_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the five family jobs into dated snapshots in a fresh folder, then
    consolidate the newest snapshot of each."""
    out = run_dir(spark, "family_snapshots")
    moves = _moves(spark, tables_dir)
    return snapshot_runs.consolidate_from_snapshots(spark, moves, out, statements.DEFAULT_AS_OF,
                                                    measures=STATEMENT_HEADLINE)["statement"]


def loss_ratio_by_quarter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Claims over premiums per operator and quarter of the premiums-minus-claims result."""
    return market.loss_ratio_by_quarter(plan_result(spark, tables_dir))


def net_result_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each operator's net result against its previous calendar quarter."""
    return market.net_result_change(income_statement(spark, tables_dir))


def loss_ratio_by_modality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Market loss ratio per registry modality and quarter."""
    return market.loss_ratio_by_modality(plan_result(spark, tables_dir), read_table(spark, tables_dir, "operators"))


def statement_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Operator-quarters whose net result is far from the operator's own median."""
    return market.statement_outliers(income_statement(spark, tables_dir))


def archive_line_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines per quarter and member in the landed archives against the ledger table."""
    return market.archive_line_reconciliation(archives.scan_ledger_archives(_archives(spark, tables_dir)),
                                              _lines(spark, tables_dir))


def statement_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statement totals per registry state and quarter."""
    return market.statement_by_state(income_statement(spark, tables_dir), read_table(spark, tables_dir, "operators"))
