"""Market views over the cleaned ledger and the income statement.

Totals per quarter, account or modality, rankings, filing histories and the
approximate counterparts meant for very large ledgers. Every view is an
aggregate (partial on the map side) or a window group limit; shares divide by
a per-quarter total computed as its own small aggregate and joined back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import MONEY, blank_to_null, period_quarter, period_year
from .families import FAMILIES, statement_accounts


def premium_market_share(plan: DataFrame) -> DataFrame:
    """Each operator's share of its quarter's total premiums (NULL when the total is 0).

    The total is a window sum per quarter: a quarter of the indicator table
    holds at most one row per operator, and the indicator table is computed
    once.
    """
    total = F.sum("premiums").over(Window.partitionBy("period"))
    return (plan.select("entity_id", "period", "premiums", total.alias("_total"))
            .select("entity_id", "period", "premiums",
                    F.when(F.col("_total") != 0, F.col("premiums").cast("double") / F.col("_total").cast("double"))
                    .alias("share")))


def registry_attribute(operators: DataFrame, column: str, name: str) -> DataFrame:
    """One value of a registry column per id: its smallest stripped non-blank value."""
    return (operators.where(F.col("registro_operadora").isNotNull())
            .groupBy(F.col("registro_operadora").cast("bigint").alias("entity_id"))
            .agg(F.min(blank_to_null(column)).alias(name)))


def registry_modality(operators: DataFrame) -> DataFrame:
    """One modality per registry id: its smallest stripped non-blank value."""
    return registry_attribute(operators, "modalidade", "modality")


STATEMENT_TOTALS = ("premiums", "claims", "plan_result", "operating_result", "net_result")


def statement_by_attribute(statement: DataFrame, operators: DataFrame, column: str, name: str) -> DataFrame:
    """Market totals of the statement per (registry attribute, period);
    operators without a registered value fall under 'UNKNOWN'."""
    values = registry_attribute(operators, column, name)
    joined = statement.join(values, on="entity_id", how="left").withColumn(
        name, F.coalesce(F.col(name), F.lit("UNKNOWN")))
    return joined.groupBy(name, "period").agg(
        F.count(F.lit(1)).alias("operators"),
        *[F.sum(c).cast(MONEY).alias(c) for c in STATEMENT_TOTALS])


def statement_by_modality(statement: DataFrame, operators: DataFrame) -> DataFrame:
    """Market totals of the statement per (modality, period)."""
    return statement_by_attribute(statement, operators, "modalidade", "modality")


def statement_by_state(statement: DataFrame, operators: DataFrame) -> DataFrame:
    """Market totals of the statement per (registry state, period)."""
    return statement_by_attribute(statement, operators, "uf", "state")


def top_operators_by_net_result(statement: DataFrame, k: int = 10) -> DataFrame:
    """Per period, the k rows with the largest net result (ties: smaller id first)."""
    w = Window.partitionBy("period").orderBy(F.col("net_result").desc(), F.col("entity_id").asc())
    return (statement.select("entity_id", "period", "net_result")
            .withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("period", F.col("rank").cast("int"), "entity_id", "net_result"))


def account_totals_by_quarter(moves: DataFrame) -> DataFrame:
    """Per (period, account): lines, distinct filers and summed movement."""
    return moves.groupBy("period", "account").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("entity_id").alias("filers"),
        F.sum("movement").cast(MONEY).alias("movement"))


def approx_distinct_operators_by_quarter(moves: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per period: exact line count and a HyperLogLog++ estimate of distinct filers."""
    return moves.groupBy("period").agg(
        F.count(F.lit(1)).alias("lines"),
        F.approx_count_distinct("entity_id", rsd).alias("filers"))


def approx_movement_quantiles(moves: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per (period, account) of the statement accounts: exact lines and
    approximate median and 90th percentile of the line movements (values of
    the group, rank error about 1/accuracy of the group size)."""
    fam = moves.where(F.col("account").isin(list(statement_accounts())))
    q = F.percentile_approx("movement", [0.5, 0.9], accuracy)
    return (fam.groupBy("period", "account")
            .agg(F.count(F.lit(1)).alias("lines"), q.alias("_q"))
            .select("period", "account", "lines", F.col("_q")[0].cast(MONEY).alias("p50"),
                    F.col("_q")[1].cast(MONEY).alias("p90")))


def operator_filing_history(moves: DataFrame) -> DataFrame:
    """Per operator: first and last quarter by date, distinct quarters and lines."""
    order = F.col("year") * 10 + F.col("quarter")
    quarters = moves.groupBy("entity_id", "period", order.alias("_at")).agg(F.count(F.lit(1)).alias("_n"))
    return quarters.groupBy("entity_id").agg(
        F.min_by("period", "_at").alias("first_period"),
        F.max_by("period", "_at").alias("last_period"),
        F.count("period").cast("int").alias("quarters"),
        F.sum("_n").alias("lines"))


def distinct_periods(lines: DataFrame) -> DataFrame:
    """The quarters present, with their line counts and date rank."""
    per = lines.groupBy("period").agg(F.count(F.lit(1)).alias("lines"))
    # one row per quarter label: a bounded table, ranked in one partition
    w = Window.orderBy("year", "quarter", "period")
    return (per.withColumns({"year": period_year("period"), "quarter": period_quarter("period")})
            .withColumn("seq", F.row_number().over(w).cast("int"))
            .select("period", "year", "quarter", "lines", "seq"))


def family_coverage(moves: DataFrame) -> DataFrame:
    """Per (entity_id, period) with a family line: which families it reported."""
    def listed(codes):
        return ", ".join(f"'{c}'" for c in codes)

    flags = [F.expr(f"max(account IN ({listed(f.accounts)})) AS has_{f.key}") for f in FAMILIES]
    counted = " + ".join(f"CAST(has_{f.key} AS INT)" for f in FAMILIES)
    return (moves.where(F.expr(f"account IN ({listed(statement_accounts())})"))
            .groupBy("entity_id", "period").agg(*flags)
            .select("*", F.expr(f"CAST({counted} AS INT) AS families")))


def loss_ratio_by_quarter(plan: DataFrame) -> DataFrame:
    """Claims over premiums per operator and quarter (NULL when premiums are 0)."""
    ratio = F.col("claims").cast("double") / F.col("premiums").cast("double")
    return plan.select("entity_id", "period", "premiums", "claims",
                       F.when(F.col("premiums") != 0, ratio).alias("loss_ratio"))


def net_result_change(statement: DataFrame) -> DataFrame:
    """Each statement row with the operator's net result of the calendar
    quarter before (when the statement has it) and the change between them.

    A lag over each operator's rows in date order: an operator has at most one
    row per quarter of the look-back, so each window holds at most 20 rows,
    and the statement is computed once.
    """
    year, quarter = period_year("period"), period_quarter("period")
    keyed = statement.select("entity_id", "period", "net_result", year.alias("_y"), quarter.alias("_q"))
    w = Window.partitionBy("entity_id").orderBy("_y", "_q")
    prev_label = F.when(F.col("_q") == 1, F.format_string("4T%d", F.col("_y") - 1)).otherwise(
        F.format_string("%dT%d", F.col("_q") - 1, F.col("_y")))
    lagged = keyed.withColumns({"_lag_period": F.lag("period").over(w), "_lag_net": F.lag("net_result").over(w),
                                "previous_period": prev_label})
    previous = F.when(F.col("_lag_period") == F.col("previous_period"), F.col("_lag_net"))
    return lagged.select("entity_id", "period", "net_result", "previous_period",
                         previous.alias("previous_net_result"),
                         (F.col("net_result") - previous).cast(MONEY).alias("change"))


def loss_ratio_by_modality(plan: DataFrame, operators: DataFrame) -> DataFrame:
    """Market loss ratio per registry modality and quarter: summed claims over
    summed premiums of the operators of that modality ('UNKNOWN' for operators
    without a registered modality), NULL when the premiums sum to 0."""
    mods = registry_modality(operators)
    joined = plan.join(mods, on="entity_id", how="left").withColumn(
        "modality", F.coalesce(F.col("modality"), F.lit("UNKNOWN")))
    sums = joined.groupBy("modality", "period").agg(
        F.count(F.lit(1)).alias("operators"),
        F.sum("premiums").cast(MONEY).alias("premiums"),
        F.sum("claims").cast(MONEY).alias("claims"))
    ratio = F.col("claims").cast("double") / F.col("premiums").cast("double")
    return sums.withColumn("loss_ratio", F.when(F.col("premiums") != 0, ratio))


def statement_outliers(statement: DataFrame, k: float = 3.0) -> DataFrame:
    """Operator-quarters whose net result lies more than k median absolute
    deviations from the operator's own median net result.

    Both medians are exact per operator; an operator has at most one row per
    quarter of the look-back (20), so each group is bounded. Operators whose
    deviation is 0 are never flagged.
    """
    net, own = F.col("net_result").cast("double"), Window.partitionBy("entity_id")
    with_median = (statement.select("entity_id", "period", "net_result")
                   .withColumn("median_net", F.median(net).over(own))
                   .withColumn("_dev", F.abs(net - F.col("median_net"))))
    scored = with_median.withColumn("mad", F.median("_dev").over(own)).withColumn(
        "score", F.when(F.col("mad") > 0, F.col("_dev") / F.col("mad")))
    return (scored.where(F.col("score") > k)
            .select("entity_id", "period", "net_result", "median_net", "mad", "score"))


def archive_line_reconciliation(archive_lines: DataFrame, ledger_lines: DataFrame) -> DataFrame:
    """Lines per (period, member) in the landed archives against the ledger
    table: both counts (0 when a side has none) and their difference."""
    a = archive_lines.groupBy("period", "member").agg(F.count(F.lit(1)).alias("archive_lines"))
    b = ledger_lines.groupBy("period", "member").agg(F.count(F.lit(1)).alias("ledger_lines"))
    joined = a.join(b, on=["period", "member"], how="full")
    return joined.select("period", "member",
                         F.coalesce("archive_lines", F.lit(0)).cast("bigint").alias("archive_lines"),
                         F.coalesce("ledger_lines", F.lit(0)).cast("bigint").alias("ledger_lines"),
                         (F.coalesce("archive_lines", F.lit(0)) - F.coalesce("ledger_lines", F.lit(0)))
                         .cast("bigint").alias("difference"))
