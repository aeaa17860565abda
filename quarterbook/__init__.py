"""quarterbook: income statements of health-plan operators from quarterly filings, on Spark.

The library turns the regulator's quarterly accounting filings (zipped, Latin-1,
Brazilian-formatted CSV ledgers) into per-operator, per-quarter financial
indicators and a consolidated income statement, joins them with the operator
registry, audits registry attributes, and profiles member spreadsheets.

Every job is a composition of DataFrame operations so that Catalyst plans it:

- ``quarterbook.functions`` - column expressions that clean ids, account codes,
  amounts, quarter labels and file-name dates;
- ``quarterbook.operators`` - reusable relational steps (account pivots,
  conditional sums, first values, conflict detection, top-k, dedup);
- ``quarterbook.sources`` - readers and writers: ledger tables, ZIP archives,
  registry, dated snapshots, per-quarter outputs;
- ``quarterbook.plans`` - the end-to-end jobs (family indicators, income
  statement, enrichment, audit, operating result, data quality, profiling);
- ``quarterbook.streaming`` - Structured Streaming versions of ingestion and
  running totals.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming", "session"]
