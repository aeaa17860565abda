"""Why a statement line is what it is: late corrections and changes between quarters.

Both jobs use that a statement line is a signed sum of accounts. They look only
at counted lines, those whose account's family window holds their quarter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import MONEY, make_period, period_labels
from ..sources.ledger import movements
from ..sources.tables import stored_once
from .families import FAMILIES, account_weights, statement_accounts
from .statements import family_windows, look_back


def counted_lines(moves: DataFrame, as_of=None) -> DataFrame:
    """The movements that the statement counts: known ids, family accounts, quarters of the family's window."""
    in_window = family_windows(moves, as_of)
    accounts = F.explode(F.array(*[
        F.when(F.col(in_window.columns[1 + k]), F.lit(a)) for k, f in enumerate(FAMILIES) for a in f.accounts]))
    # at most 20 quarters times 27 accounts: a broadcast bounded by construction
    counted = in_window.select("period", accounts.alias("account")).where("account IS NOT NULL")
    first, last = look_back(as_of)
    wanted = F.col("period").isin(period_labels(range(first, last + 1))) & F.col("account").isin(list(statement_accounts()))
    return moves.where("entity_id IS NOT NULL").where(wanted).join(F.broadcast(counted), ["period", "account"])


def signed(line: str, amount: Column) -> Column:
    """The amount as the statement line counts it, by the column ``account``."""
    weights = account_weights(line)
    plus, minus = ([a for a, w in weights.items() if w == sign] for sign in (1, -1))
    return F.when(F.col("account").isin(plus), amount).when(F.col("account").isin(minus), -amount).otherwise(F.lit(0)).cast(MONEY)


def statement_restatements(lines: DataFrame, as_of=None) -> DataFrame:
    """Every statement row with late lines: its results as first filed, as they stand now, and the revision.

    A line is late if it landed after the first line of its source file. Both
    versions of each result come from one aggregate over the lines.
    """
    moves = movements(lines, keep_unidentified=True, also=("source_file", "landed_at"))
    # one row per archive; stored so that the join can be planned by its size
    first = stored_once(lines.groupBy("source_file").agg(F.min("landed_at").alias("first_landed")), "first_landings")
    rows = counted_lines(moves, as_of).join(first, "source_file", "left")
    late = F.coalesce(F.col("landed_at") > F.col("first_landed"), F.lit(False))

    def total(line: str, of_first: bool = False) -> Column:
        amount = signed(line, F.col("movement"))
        return F.coalesce(F.sum(F.when(~late, amount) if of_first else amount), F.lit(0)).cast(MONEY)

    sums = rows.groupBy("entity_id", "period").agg(
        F.count_if(late).alias("late_lines"), total("plan_result", True).alias("first_plan_result"),
        total("plan_result").alias("plan_result"), total("net_result", True).alias("first_net_result"),
        total("net_result").alias("net_result"))
    return sums.where("late_lines > 0").withColumn("revision", (F.col("net_result") - F.col("first_net_result")).cast(MONEY))


def net_result_bridge(moves: DataFrame, as_of=None) -> DataFrame:
    """The change of each operator's net result since the calendar quarter before, account by account.

    One row per account with an effect, the largest first; the effects of a
    quarter add up to the change. Quarters whose predecessor has no statement
    row of the operator are left out.
    """
    values = counted_lines(moves, as_of).groupBy("entity_id", "period", "year", "quarter", "account").agg(
        F.sum("movement").alias("amount"))
    place = F.col("year") * 4 + F.col("quarter") - 1
    none = F.lit(None).cast(MONEY)
    # each amount is the later side of its own quarter and the earlier side of the next
    sides = values.select("entity_id", "account", F.inline(F.array(
        F.struct(place.alias("place"), none.alias("earlier"), F.col("amount").alias("later")),
        F.struct((place + 1).alias("place"), F.col("amount").alias("earlier"), none.alias("later")))))
    amounts = sides.groupBy("entity_id", "place", "account").agg(F.max("earlier").alias("earlier"), F.max("later").alias("later"))
    own = Window.partitionBy("entity_id", "place")   # 27 accounts at most
    both = amounts.select("*", (F.count("earlier").over(own) > 0).alias("had"), (F.count("later").over(own) > 0).alias("has"))
    zero = F.lit(0).cast(MONEY)
    before, after = F.coalesce("earlier", zero).cast(MONEY), F.coalesce("later", zero).cast(MONEY)
    effects = both.where("had AND has").select(
        "entity_id", make_period(F.floor(F.col("place") / 4), F.col("place") % 4 + 1).alias("period"), "account",
        before.alias("before"), after.alias("after"), signed("net_result", after - before).alias("effect")).where("effect <> 0")
    largest = Window.partitionBy("entity_id", "period").orderBy(F.desc(F.abs("effect")), "account")
    return effects.withColumn("position", F.row_number().over(largest))
