"""Family indicators and the consolidated income statement.

Each account family (premiums and claims, other operating items, operating
adjustment, financial and equity result, taxes and profit sharing) is computed
over its own window: the newest 12 quarters, within the current year and the
four before it, that hold at least one line of the family's accounts. A
quarter counts even when that line's id or amounts are unusable.

The plan:

1. a narrow pass over (period, account) finds, per period of the look-back,
   whether any line of each family exists; each task pre-aggregates to at
   most one row per period, and the result is at most 20 rows (five years of
   quarters), ranked newest first per family in one running count each - so
   the window table that is broadcast is bounded by construction;
2. a plain sum per (entity_id, period, account) of the look-back years, then
   its pivot into one conditional sum per statement account and a flag per
   family (a line of an account makes its account row exist);
3. each aggregate row joins its period's window flags; a family's accounts are
   zeroed outside its window, rows without a family line inside a window are
   dropped, and the report lines are derived.

The wide shuffles move pre-aggregated rows, so an operator holding a large
share of the lines never lands whole in one task.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import MONEY, period_labels
from ..operators.relational import account_column, derive_lines, join_indicators
from .families import (FAMILIES, LOOKBACK_YEARS, STATEMENT_FORMULAS, STATEMENT_MEASURES,
                       WINDOW_QUARTERS, Family)

DEFAULT_AS_OF = dt.date(2025, 12, 31)


def _as_date(as_of) -> dt.date:
    if as_of is None:
        return DEFAULT_AS_OF
    if isinstance(as_of, dt.datetime):
        return as_of.date()
    if isinstance(as_of, str):
        return dt.date.fromisoformat(as_of)
    return as_of


def _has(f: Family) -> str:
    return f"_has_{f.key}"


def _in(f: Family) -> str:
    return f"_in_{f.key}"


def look_back(as_of, years: int = LOOKBACK_YEARS) -> tuple[int, int]:
    """The first and the last year that the windows consider."""
    as_of = _as_date(as_of)
    return as_of.year - (years - 1), as_of.year


def family_aggregate(moves: DataFrame, families: Sequence[Family] = FAMILIES,
                     year_range: tuple[int, int] | None = None) -> DataFrame:
    """Per (entity_id, period): summed movement of each family account (NULL when
    absent) and a flag per family.

    Two levels: a plain sum per (entity_id, period, account) over every line -
    small generated code, partial on the map side - then the pivot into one
    column per account over that much smaller table.

    ``moves`` holds entity_id, account, movement, period, year, quarter.
    """
    accounts = [a for f in families for a in f.accounts]
    rows = moves.where(F.expr(f"account IN ({_listed(accounts)})"))
    if year_range is not None:
        labels = period_labels(range(year_range[0], year_range[1] + 1))
        rows = rows.where(F.expr(f"period IN ({_listed(labels)}) "
                                 f"AND year BETWEEN {year_range[0]} AND {year_range[1]}"))
    keys = ["entity_id", "period", "year", "quarter"]
    per_account = rows.groupBy(*keys, "account").agg(F.expr("sum(movement) AS movement"))
    sums = [F.expr(f"sum(CASE WHEN account = '{a}' THEN movement END) AS {account_column(a)}") for a in accounts]
    flags = [F.expr(f"max(account IN ({_listed(f.accounts)})) AS {_has(f)}") for f in families]
    return per_account.groupBy(*keys).agg(*sums, *flags)


def _listed(values) -> str:
    """Codes and labels (digits and letters only) as a SQL list of literals."""
    return ", ".join(f"'{v}'" for v in values)


def _rank(f: Family) -> str:
    return f"_rank_{f.key}"


def window_flags(moves: DataFrame, families: Sequence[Family] = FAMILIES, as_of=None,
                 n: int = WINDOW_QUARTERS, years: int = LOOKBACK_YEARS) -> DataFrame:
    """One row per quarter of the look-back that holds a line of any family
    account (whatever the line's id or amounts): per family, whether it holds
    one, its recency among the family's quarters, and whether that is within
    the newest n.

    The table has at most 4 x ``years`` rows, so after a map-side-combined
    aggregate it is ranked in a single partition with one running count per
    family, all over the same ordering.
    """
    first_year, last_year = look_back(as_of, years)
    accounts = [a for f in families for a in f.accounts]
    labels = period_labels(range(first_year, last_year + 1))
    per_period = (moves.where(F.expr(f"account IN ({_listed(accounts)}) AND period IN ({_listed(labels)}) "
                                     f"AND year BETWEEN {first_year} AND {last_year}"))
                  .groupBy("period", "year", "quarter")
                  .agg(*[F.expr(f"max(account IN ({_listed(f.accounts)})) AS {_has(f)}") for f in families]))
    newest_first = "ORDER BY year DESC, quarter DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
    ranked = per_period.select(
        "period", "year", "quarter", *[_has(f) for f in families],
        *[F.expr(f"sum(CASE WHEN {_has(f)} THEN 1 ELSE 0 END) OVER ({newest_first}) AS {_rank(f)}")
          for f in families])
    return ranked.select("*", *[F.expr(f"{_has(f)} AND {_rank(f)} <= {int(n)} AS {_in(f)}") for f in families])


def family_windows(moves: DataFrame, as_of=None, n: int = WINDOW_QUARTERS) -> DataFrame:
    """One row per quarter of the look-back: ``period``, then for each family whether its window holds the quarter."""
    return window_flags(moves, FAMILIES, as_of, n).select("period", *[_in(f) for f in FAMILIES])


def latest_periods(moves: DataFrame, families: Sequence[Family] = FAMILIES, as_of=None,
                   n: int = WINDOW_QUARTERS, years: int = LOOKBACK_YEARS) -> DataFrame:
    """For each family, the newest n quarters of the look-back (the as_of year
    and the years-1 before it) that hold any line of its accounts, whatever the
    line's id or amounts; fewer if fewer qualify.

    Returns family, period, year, quarter, recency (1 is the newest).
    """
    flags = window_flags(moves, families, as_of, n, years)
    per_family = F.explode(F.array(*[
        F.struct(F.lit(f.key).alias("family"), F.col(_in(f)).alias("chosen"), F.col(_rank(f)).alias("recency"))
        for f in families])).alias("w")
    return (flags.select("period", "year", "quarter", per_family)
            .where(F.col("w.chosen"))
            .select(F.col("w.family").alias("family"), "period", F.col("year").cast("int"),
                    F.col("quarter").cast("int"), F.col("w.recency").cast("int").alias("recency")))


def _windowed(moves: DataFrame, families: Sequence[Family], as_of, n: int) -> DataFrame:
    flags = window_flags(moves, families, as_of, n).select("period", *[_in(f) for f in families])
    agg = family_aggregate(moves.where(F.col("entity_id").isNotNull()), families, look_back(as_of))
    # at most 20 rows (five years of quarters): a broadcast bounded by construction
    joined = agg.join(F.broadcast(flags), on="period", how="inner")
    keep = " OR ".join(f"({_in(f)} AND {_has(f)})" for f in families)
    zero = "CAST(0 AS DECIMAL(38,2))"
    masked = [F.expr(f"CASE WHEN {_in(f)} THEN coalesce({account_column(a)}, {zero}) ELSE {zero} END "
                     f"AS {account_column(a)}")
              for f in families for a in f.accounts]
    flags_kept = [c for f in families for c in (_has(f), _in(f))]
    return joined.where(F.expr(keep)).select("entity_id", "period", "year", "quarter", *masked, *flags_kept)


def windowed_families(moves: DataFrame, as_of=None, n: int = WINDOW_QUARTERS,
                      families: Sequence[Family] = FAMILIES) -> DataFrame:
    """Every (entity_id, period) row of any family with all account sums (zero
    outside the family's window) and the family flags, so each family's table
    can be cut from one stored aggregate."""
    return _windowed(moves, families, as_of, n)


def family_from_windowed(rows: DataFrame, family: Family) -> DataFrame:
    """One family's indicator table from the rows of ``windowed_families``."""
    mine = rows.where(F.col(_in(family)) & F.col(_has(family)))
    return derive_lines(mine, family.formulas, family.columns)


def family_result(moves: DataFrame, family: Family, as_of=None, n: int = WINDOW_QUARTERS) -> DataFrame:
    """One family's indicator table: entity_id, period and the family's lines,
    over the family's own window."""
    rows = _windowed(moves, [family], as_of, n)
    return derive_lines(rows, family.formulas, family.columns)


def income_statement(moves: DataFrame, as_of=None, n: int = WINDOW_QUARTERS,
                     measures: Sequence[str] = STATEMENT_MEASURES) -> DataFrame:
    """The consolidated statement: one row per (entity_id, period) present in
    any family's indicator table, each family over its own window, absent
    families contributing 0."""
    rows = _windowed(moves, FAMILIES, as_of, n)
    formulas = tuple(line for f in FAMILIES for line in f.formulas) + STATEMENT_FORMULAS
    return derive_lines(rows, formulas, ("entity_id", "period") + tuple(measures))


def consolidate_indicators(frames: dict, measures: Sequence[str] = STATEMENT_MEASURES) -> DataFrame:
    """The statement from the five family indicator tables (keyed by dataset):
    full outer join on (entity_id, period), missing measures 0, then the
    statement lines. Equal to ``income_statement`` on the same ledger.

    Every line the statement chains on (plan_result, other_operating,
    operating_adjustment, net_financial, equity_result, tax_total) is part of
    its family's output, so distinct names never clash in the join.
    """
    keys = ["entity_id", "period"]
    parts = [frames[f.dataset].select(*keys, *f.output) for f in FAMILIES]
    result = join_indicators(parts, keys, [f"_{f.key}" for f in FAMILIES])
    zero = F.lit(0).cast(MONEY)
    filled = result.withColumns({c: F.coalesce(F.col(c), zero).cast(MONEY)
                                 for f in FAMILIES for c in f.output})
    return derive_lines(filled, STATEMENT_FORMULAS, ("entity_id", "period") + tuple(measures))
