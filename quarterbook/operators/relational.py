"""Relational steps shared by the jobs.

All of them are DataFrame-to-DataFrame functions built from Spark operators.
Aggregations pre-aggregate on the map side before they shuffle, and no step
gathers an unbounded group into one task: top-k uses a window group limit
(partial limit before the exchange), first values use ``min_by`` aggregates,
and sample lists are cut to k before they are collected.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.cleaning import MONEY

# --------------------------------------------------------------------------
# projections and predicates
# --------------------------------------------------------------------------


def canonical_name(raw: str, rules: Sequence[tuple[str, str]]) -> str | None:
    """Canonical name of one header: the first rule whose prefix starts the
    upper-cased name wins; None when no rule matches."""
    upper = raw.upper()
    for prefix, name in rules:
        if upper.startswith(prefix):
            return name
    return None


def canonicalize_columns(df: DataFrame, rules: Sequence[tuple[str, str]]) -> DataFrame:
    """Rename every column whose upper-cased name starts with a rule's prefix
    (first rule wins); other columns keep their names and order. Two columns
    mapping to one name are a schema error."""
    names = []
    seen: dict[str, str] = {}
    for raw in df.columns:
        canonical = canonical_name(raw, rules)
        if canonical is None:
            names.append(raw)
            continue
        if canonical in seen:
            raise ValueError(f"columns {seen[canonical]!r} and {raw!r} both map to {canonical!r}")
        seen[canonical] = raw
        names.append(canonical)
    return df.toDF(*names)


def require_columns(df: DataFrame, cols: Iterable[str], on_missing: str = "raise") -> DataFrame | None:
    """Schema contract: with ``on_missing='raise'`` fail with the sorted missing
    column names; with ``'skip'`` return None so the caller leaves the input out."""
    missing = sorted(set(cols) - set(df.columns))
    if missing:
        if on_missing == "skip":
            return None
        raise ValueError(f"missing required columns: {missing}")
    return df


def has_columns(df: DataFrame, cols: Iterable[str]) -> bool:
    return set(cols).issubset(df.columns)


def filter_accounts(df: DataFrame, accounts: Sequence[str], col: str = "account") -> DataFrame:
    """Keep rows whose account equals one of the codes exactly (no roll-up of
    child accounts: 3117 is not 311)."""
    return df.where(F.col(col).isin(list(accounts)))


def drop_incomplete(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Drop rows with a NULL in any of the columns."""
    return df.na.drop(how="any", subset=list(cols))


def fill_zero(df: DataFrame, measures: Sequence[str], dtype: str = MONEY) -> DataFrame:
    """Missing measures become 0 and absent measure columns are added as 0."""
    present = set(df.columns)
    return df.withColumns({
        m: (F.coalesce(F.col(m), F.lit(0)) if m in present else F.lit(0)).cast(dtype)
        for m in measures
    })


def numeric_columns(df: DataFrame) -> list[str]:
    """Names of the numeric columns (integer, floating, decimal) in schema order."""
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.NumericType)]


def select_numeric(df: DataFrame) -> DataFrame:
    return df.select(*numeric_columns(df))


def account_column(code: str) -> str:
    """Column name of a raw account measure (a bare number is not a valid name)."""
    return f"acct_{code}"


def derive_lines(df: DataFrame, formulas: Sequence[tuple[str, Mapping[str, int]]],
                 output: Sequence[str] | None = None, dtype: str = MONEY) -> DataFrame:
    """Add report lines that are signed sums of accounts and of earlier lines.

    ``formulas`` is ordered data: ``[(line, {term: sign, ...}), ...]``. A term
    made of digits is an account (column ``acct_<code>``); any other term is a
    column, usually an earlier line.
    """
    lines: dict[str, str] = {}
    for line, terms in formulas:
        parts = []
        for term, sign in terms.items():
            name = account_column(term) if term.isdigit() else term
            source = f"({lines[name]})" if name in lines else _quote(name)
            parts.append(("+ " if sign > 0 else "- ") + source)
        lines[line] = " ".join(parts).removeprefix("+ ")
    # one projection for every line, written as SQL text: earlier lines are
    # inlined, and whole-stage code generation evaluates their shared
    # subexpressions once
    if output is None:
        output = [c for c in df.columns if c not in lines] + list(lines)
    return df.select(*[F.expr(f"CAST({lines[c]} AS {dtype}) AS {_quote(c)}") if c in lines else F.col(c)
                       for c in output])


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def cast_entity_id(df: DataFrame, col: str = "entity_id", drop: bool = True) -> DataFrame:
    """Cast an id column to a nullable bigint (through a decimal, so '311.0'
    reads as 311 and '7.5' as NULL); with ``drop`` rows whose id fails are removed."""
    text = F.col(col).cast("string")
    number = text.try_cast("decimal(38,6)")
    out = df.withColumn(col, F.when(number == F.floor(number), number).try_cast("bigint"))
    return out.where(F.col(col).isNotNull()) if drop else out


def bucketize(df: DataFrame, col: str, edges: Sequence[float], labels: Sequence[str],
              out: str = "band") -> DataFrame:
    """Right-closed bands (edges[i], edges[i+1]] named by ``labels``, with the
    band's 1-based order in ``<out>_order``; values outside every band get NULL."""
    value = F.col(col)
    order = None
    for i, (lo, hi) in enumerate(zip(edges[:-1], edges[1:]), start=1):
        cond = (value > lo) & (value <= hi)
        order = F.when(cond, F.lit(i)) if order is None else order.when(cond, F.lit(i))
    label = None
    for i, name in enumerate(labels, start=1):
        label = F.when(order == i, F.lit(name)) if label is None else label.when(order == i, F.lit(name))
    return df.withColumns({out: label, f"{out}_order": order.cast("int")})


def filter_years(df: DataFrame, years: Sequence[int], col: str = "year") -> DataFrame:
    """Keep all four quarters of the listed years (prunes year partitions)."""
    return df.where(F.col(col).isin(list(years)))


# --------------------------------------------------------------------------
# joins
# --------------------------------------------------------------------------


def join_registry(movements: DataFrame, registry: DataFrame, key: str = "entity_id") -> DataFrame:
    """Inner join of movements to registry attributes on the operator id.

    Unregistered operators vanish, a registry id listed k times yields k copies
    and NULL ids never match. No broadcast is forced: the registry grows with
    the operators, so AQE picks a broadcast join at run time when the projected
    registry is small and keeps a sort-merge join (with skew splitting for a
    hot operator) otherwise.
    """
    return movements.where(F.col(key).isNotNull()).join(registry, on=key, how="inner")


def join_indicators(frames: Sequence[DataFrame], keys: Sequence[str],
                    suffixes: Sequence[str] | None = None) -> DataFrame:
    """Full outer join of several indicator tables on the keys.

    A right-hand measure whose name is already taken gets that table's suffix.
    """
    suffixes = list(suffixes or [f"_{i}" for i in range(len(frames))])
    result = frames[0]
    for frame, suffix in zip(frames[1:], suffixes[1:]):
        taken = set(result.columns)
        renamed = frame.select(*[F.col(c).alias(c if c in keys or c not in taken else c + suffix)
                                 for c in frame.columns])
        result = result.join(renamed, on=list(keys), how="full")
    return result


def attach_measures(entities: DataFrame, measures: DataFrame, keys: Sequence[str],
                    measure_cols: Sequence[str]) -> DataFrame:
    """Left join aggregates onto an entity list; entities without them get 0."""
    return fill_zero(entities.join(measures, on=list(keys), how="left"), measure_cols)


def rows_for_keys(df: DataFrame, keys: DataFrame, key: str = "entity_id") -> DataFrame:
    """Semi join: the rows of ``df`` whose key appears in ``keys``."""
    return df.join(keys.select(key).distinct(), on=key, how="left_semi")


# --------------------------------------------------------------------------
# aggregations
# --------------------------------------------------------------------------


def pivot_accounts(df: DataFrame, keys: Sequence[str], accounts: Sequence[str],
                   account_col: str = "account", value_col: str = "movement") -> DataFrame:
    """Sum movements per key into one column per account; absent cells are 0.

    Only key groups with at least one row of the accounts appear. This is one
    hash aggregate of conditional sums (one shuffle), not a pivot.
    """
    a, v = _quote(account_col), _quote(value_col)
    rows = df.where(F.expr(f"{a} IN ({_codes(accounts)})"))
    return rows.groupBy(*keys).agg(*[
        F.expr(f"CAST(coalesce(sum(CASE WHEN {a} = '{code}' THEN {v} END), 0) AS {MONEY}) "
               f"AS {_quote(account_column(code))}")
        for code in accounts
    ])


def _codes(values) -> str:
    """Account codes (digits) as a SQL list of literals."""
    return ", ".join(f"'{v}'" for v in values)


def sum_account_groups(df: DataFrame, keys: Sequence[str], groups: Mapping[str, Sequence[str]],
                       account_col: str = "account", value_col: str = "movement") -> DataFrame:
    """Plain sum of movements over each named group of accounts, per key; 0 if none."""
    a, v = _quote(account_col), _quote(value_col)
    every = sorted({code for accts in groups.values() for code in accts})
    rows = df.where(F.expr(f"{a} IN ({_codes(every)})"))
    return rows.groupBy(*keys).agg(*[
        F.expr(f"CAST(coalesce(sum(CASE WHEN {a} IN ({_codes(accts)}) THEN {v} END), 0) AS {MONEY}) "
               f"AS {_quote(name)}")
        for name, accts in groups.items()
    ])


def first_non_null(col: str, order: Column) -> Column:
    """First non-NULL value of a column in the given order, as an aggregate."""
    return F.min_by(F.col(col), F.when(F.col(col).isNotNull(), order))


def first_attributes(df: DataFrame, keys: Sequence[str], cols: Sequence[str], order: Column) -> DataFrame:
    """First non-NULL value of each attribute, independently, per key group."""
    return df.groupBy(*keys).agg(*[first_non_null(c, order).alias(c) for c in cols])


def conflicting_keys(df: DataFrame, key: str, cols: Sequence[str], k: int = 5) -> DataFrame:
    """(field, key) pairs whose key has more than one distinct non-NULL value.

    Returns ``field, <key>, n_values, samples`` where samples are the first k
    distinct values in code-point order. Distinct values are formed by an
    aggregate first, and only k of them per key are ever collected.
    """
    stacked = (df.select(key, *[F.col(c).cast("string").alias(c) for c in cols])
               .unpivot([key], list(cols), "field", "value")
               .where(F.col(key).isNotNull() & F.col("value").isNotNull()))
    distinct_values = stacked.groupBy("field", key, "value").agg(F.count(F.lit(1)).alias("_n"))
    counts = (distinct_values.groupBy("field", key)
              .agg(F.count(F.lit(1)).cast("int").alias("n_values"))
              .where(F.col("n_values") > 1))
    samples = sample_values(distinct_values.select("field", key, "value"), ["field", key], "value", k)
    return counts.join(samples, on=["field", key], how="inner")


def sample_values(df: DataFrame, keys: Sequence[str], col: str, k: int = 5) -> DataFrame:
    """The first k sorted distinct non-NULL values of a column per key group."""
    distinct = df.select(*keys, col).where(F.col(col).isNotNull()).distinct()
    w = Window.partitionBy(*keys).orderBy(F.col(col))
    ranked = distinct.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") <= k)
    return ranked.groupBy(*keys).agg(
        F.transform(F.array_sort(F.collect_list(F.struct(F.col("_rank"), F.col(col)))),
                    lambda s: s[col]).alias("samples"))


def dedup_first(df: DataFrame, key: str, order: str) -> DataFrame:
    """Keep the first row per key in ``order``; NULL keys form one group.

    A table without the key column is returned unchanged. This is a hash
    aggregate of ``min_by`` (partial on the map side), so a key that holds a
    large share of the rows never lands whole in one task.
    """
    if key not in df.columns:
        return df
    cols = df.columns
    packed = F.struct(*[F.col(c) for c in cols])
    first = df.groupBy(F.col(key).alias("_key")).agg(F.min_by(packed, F.col(order)).alias("_row"))
    return first.select(*[F.col("_row")[c].alias(c) for c in cols])


def column_totals(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Sum (0 when there are no values) and mean (NULL then) of numeric columns,
    one row per column, in one aggregate."""
    cols = list(cols if cols is not None else numeric_columns(df))
    aggs = []
    for c in cols:
        aggs.append(F.coalesce(F.sum(F.col(c).cast("double")), F.lit(0.0)).alias(f"t_{c}"))
        aggs.append(F.avg(F.col(c).cast("double")).alias(f"m_{c}"))
    wide = df.agg(*aggs)
    return wide.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(f"t_{c}").alias("total"), F.col(f"m_{c}").alias("mean"))
        for c in cols])).alias("r")).select("r.*")


def group_sum(df: DataFrame, group: str, measure: str, groups: DataFrame | None = None) -> DataFrame:
    """Sum of a measure by group (0 if a group has no values); NULL groups dropped.

    With ``groups`` (a table holding the full list of groups), every listed group
    appears, empty ones with 0.
    """
    sums = (df.where(F.col(group).isNotNull()).groupBy(group)
            .agg(F.coalesce(F.sum(F.col(measure).cast("double")), F.lit(0.0)).alias("total")))
    if groups is None:
        return sums
    return (groups.join(sums, on=group, how="left")
            .withColumn("total", F.coalesce(F.col("total"), F.lit(0.0))))


def top_values(df: DataFrame, cols: Sequence[str] | None = None, k: int = 5) -> DataFrame:
    """The k largest non-NULL values of each numeric column, duplicates kept.

    ``row_number() <= k`` plans as a window group limit: each task keeps only k
    rows per column before the exchange.
    """
    cols = list(cols if cols is not None else numeric_columns(df))
    stacked = (df.select(*[F.col(c).cast("double").alias(c) for c in cols])
               .unpivot([], cols, "column", "value").where(F.col("value").isNotNull()))
    w = Window.partitionBy("column").orderBy(F.col("value").desc())
    return (stacked.withColumn("position", F.row_number().over(w))
            .where(F.col("position") <= k)
            .select("column", F.col("position").cast("int"), "value"))


def run_summary(df: DataFrame, key: str = "entity_id", period: str = "period") -> DataFrame:
    """Rows, distinct entities and distinct quarters of a result, as one row."""
    return df.agg(F.count(F.lit(1)).alias("rows"),
                  F.count_distinct(F.col(key)).alias("entities"),
                  F.count_distinct(F.col(period)).alias("periods"))


def sort_chronological(df: DataFrame, period: str = "period", key: str = "entity_id",
                       descending: bool = False) -> DataFrame:
    """Order by the quarter's date (unreadable labels last), then the label
    text and the key - a global sort, range-partitioned by Spark."""
    from ..functions import parse_period
    year, quarter = parse_period(period)
    if descending:
        order = [year.desc(), quarter.desc(), F.col(period).desc(), F.col(key).asc_nulls_last()]
    else:
        order = [year.asc(), quarter.asc(), F.col(period).asc(), F.col(key).asc_nulls_last()]
    return df.orderBy(*order)


def sort_within_period(df: DataFrame, period: str = "period", key: str = "entity_id") -> DataFrame:
    """Order each partition by quarter and then key (NULL keys last), without a
    shuffle - the order a per-quarter writer keeps in every file."""
    return df.sortWithinPartitions(F.col(period), F.col(key).asc_nulls_last())


def union_all(frames: Sequence[DataFrame], schema: T.StructType | None = None) -> DataFrame:
    """Bag union by column name; missing columns become NULL. An empty list needs
    a schema and gives an empty table."""
    if not frames:
        if schema is None:
            raise ValueError("an empty union needs a schema")
        from pyspark.sql import SparkSession
        spark = SparkSession.getActiveSession()
        return spark.createDataFrame([], schema)
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


def limit_with_remainder(df: DataFrame, n: int, order: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """The first n rows (per ``by`` group) in ``order``, plus ``remaining`` = the
    number of that group's rows beyond them. Counting is an aggregate and the
    cut is a window group limit, so no group is gathered whole."""
    order_cols = [F.col(c) for c in order]
    if by:
        w = Window.partitionBy(*by).orderBy(*order_cols)
        counts = df.groupBy(*by).agg(F.count(F.lit(1)).alias("_total"))
        top = df.withColumn("_pos", F.row_number().over(w)).where(F.col("_pos") <= n)
        return (top.join(counts, on=list(by), how="inner")
                .withColumn("remaining", F.greatest(F.col("_total") - n, F.lit(0)).cast("bigint"))
                .drop("_total", "_pos"))
    total = df.agg(F.count(F.lit(1))).scalar()
    top = df.orderBy(*order_cols).limit(n)
    return top.withColumn("remaining", F.greatest(total - n, F.lit(0)).cast("bigint"))
