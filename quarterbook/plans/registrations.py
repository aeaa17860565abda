"""Registrations over time, from the full registries delivered on given days."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import blank_to_null, make_period, period_quarter, period_year, whole_number_id
from ..sources.ledger import movements
from ..sources.registry import parse_deliveries

STATEMENT_COLUMNS = ("premiums", "claims", "plan_result", "gross_result", "operating_result", "pretax_result",
                     "net_result")


def registry_history(files: DataFrame) -> DataFrame:
    """One row per operator and run of consecutive deliveries that list it with
    the same trade name and modality: valid from the run's first delivery to
    the first one after it (NULL if the run reaches the newest).

    An operator's window holds one row per delivery.
    """
    # one row per delivery day
    days = files.where("delivered_on IS NOT NULL").select("delivered_on").distinct()
    in_order = Window.orderBy("delivered_on")
    days = days.select("delivered_on", F.row_number().over(in_order).alias("_n"),
                       F.lead("delivered_on").over(in_order).alias("_next"))
    listed = (parse_deliveries(files)
              .select("delivered_on", whole_number_id("registro_operadora").alias("entity_id"),
                      blank_to_null("nome_fantasia").alias("trade_name"), blank_to_null("modalidade").alias("modality"))
              .where("entity_id IS NOT NULL").groupBy("entity_id", "delivered_on")
              .agg(F.min("trade_name").alias("trade_name"), F.min("modality").alias("modality"))
              .join(days, on="delivered_on"))
    own = Window.partitionBy("entity_id").orderBy("_n")
    same = ((F.lag("_n").over(own) == F.col("_n") - 1) & F.lag("trade_name").over(own).eqNullSafe(F.col("trade_name"))
            & F.lag("modality").over(own).eqNullSafe(F.col("modality")))
    runs = (listed.withColumn("_starts", F.when(same, 0).otherwise(1))
            .withColumn("_run", F.sum("_starts").over(own)))
    return (runs.groupBy("entity_id", "_run", "trade_name", "modality")
            .agg(F.min("delivered_on").alias("valid_from"), F.max_by("_next", "_n").alias("valid_to"))
            .select("entity_id", "trade_name", "modality", "valid_from", "valid_to"))


def as_registered(statement: DataFrame, history: DataFrame) -> DataFrame:
    """Every statement row with the trade name and modality registered on its quarter's last day."""
    day = F.last_day(F.make_date(period_year("period"), period_quarter("period") * 3, F.lit(1)))
    rows = statement.select("entity_id", "period", *STATEMENT_COLUMNS, day.alias("_day"))
    valid = ((rows["entity_id"] == history["entity_id"]) & (history["valid_from"] <= rows["_day"])
             & (history["valid_to"].isNull() | (history["valid_to"] > rows["_day"])))
    return rows.join(history, on=valid, how="left").select(
        rows["entity_id"], "period", F.col("valid_from").isNotNull().alias("registered"), "trade_name", "modality",
        *STATEMENT_COLUMNS)


def missing_filings(lines: DataFrame, history: DataFrame) -> DataFrame:
    """Registered operators without a single ledger line for a quarter that others filed.

    An operator is registered in a quarter if a registration is valid on its
    last day. ``last_filed`` is its newest earlier quarter with a line,
    ``missed_in_a_row`` the number of calendar quarters missed up to this one.
    """
    place = F.col("year") * 4 + F.col("quarter") - 1
    filed = movements(lines, keep_unidentified=True).where("year IS NOT NULL").select("entity_id", place.alias("place")).distinct()
    quarters = filed.select("place").distinct()   # one row per quarter
    newest = quarters.agg(F.max("place").alias("newest"))

    def quarter_of(day: str) -> Column:
        return F.year(day) * 4 + F.quarter(day) - 1

    # valid on the last day from the quarter of the first day to the one before the quarter of the day it ends
    valid = (history.withColumn("first", quarter_of("valid_from"))
             .withColumn("last", F.coalesce(quarter_of("valid_to") - 1, newest.scalar())).where("first <= last"))
    owed = valid.select("entity_id", "trade_name", "modality", F.explode(F.sequence("first", "last")).alias("place")).join(
        quarters, "place", "left_semi")
    both = owed.withColumn("owes", F.lit(True)).join(
        filed.where("entity_id IS NOT NULL").withColumn("filed", F.lit(True)), ["entity_id", "place"], "full")
    # windows of one operator hold a row per quarter
    own = Window.partitionBy("entity_id").orderBy("place")
    earlier = F.max(F.when(F.col("filed"), F.col("place"))).over(own.rowsBetween(Window.unboundedPreceding, -1))
    missed = both.withColumn("last_filed", earlier).where("owes AND filed IS NULL")
    runs = missed.withColumn("run", F.col("place") - F.row_number().over(own))
    in_run = Window.partitionBy("entity_id", "run").orderBy("place")

    def label(name: str) -> Column:
        return F.when(F.col(name).isNotNull(), make_period(F.floor(F.col(name) / 4), F.col(name) % 4 + 1))

    return runs.select("entity_id", label("place").alias("period"), "trade_name", "modality",
                       label("last_filed").alias("last_filed"), F.row_number().over(in_run).alias("missed_in_a_row"))
