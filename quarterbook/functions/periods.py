"""Quarter labels and file-name date stamps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from . import sql_rules as sql
from .cleaning import WHITESPACE, strip

# Sort key given to a label that is not a quarter, so it sorts after every quarter.
UNPARSED_YEAR = 9999
UNPARSED_QUARTER = 9


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def period_year(c) -> Column:
    """Year of a well-formed '<q>T<yyyy>' label (as stored in the ledger)."""
    if isinstance(c, str):
        return F.expr(sql.period_part(sql.quote(c), 2))
    return F.regexp_extract(_col(c), r"^([1-4])T([0-9]{4})$", 2).try_cast("int")


def period_quarter(c) -> Column:
    """Quarter of a well-formed '<q>T<yyyy>' label."""
    if isinstance(c, str):
        return F.expr(sql.period_part(sql.quote(c), 1))
    return F.regexp_extract(_col(c), r"^([1-4])T([0-9]{4})$", 1).try_cast("int")


def period_label(c) -> Column:
    """Label as typed in a sheet: stripped and upper-cased (NULL stays NULL)."""
    if isinstance(c, str):
        return F.expr(sql.period_label(sql.quote(c), WHITESPACE))
    return F.upper(strip(c))


def parse_period(c) -> tuple[Column, Column]:
    """(year, quarter) of a label such as '1T2023' or '1T23'.

    Two-digit years up to 79 are 20yy, the others 19yy. Anything else, NULL
    included, is (9999, 9) so that it sorts last.
    """
    if isinstance(c, str):
        year, quarter = sql.parse_period(sql.quote(c), WHITESPACE, UNPARSED_YEAR, UNPARSED_QUARTER)
        return F.expr(year), F.expr(quarter)
    label = period_label(c)
    long_form = label.rlike(r"^[1-4]T[0-9]{4}$")
    short_form = label.rlike(r"^[1-4]T[0-9]{2}$")
    quarter = F.substring(label, 1, 1).try_cast("int")
    year4 = F.substring(label, 3, 4).try_cast("int")
    yy = F.substring(label, 3, 2).try_cast("int")
    year2 = F.when(yy <= 79, yy + 2000).otherwise(yy + 1900)
    year = (F.when(long_form, year4).when(short_form, year2)
            .otherwise(F.lit(UNPARSED_YEAR)))
    qtr = F.when(long_form | short_form, quarter).otherwise(F.lit(UNPARSED_QUARTER))
    return F.coalesce(year, F.lit(UNPARSED_YEAR)).cast("int"), F.coalesce(qtr, F.lit(UNPARSED_QUARTER)).cast("int")


def make_period(year, quarter) -> Column:
    """The '<q>T<yyyy>' label of a year and quarter."""
    return F.format_string("%dT%d", _col(quarter), _col(year))


def archive_period(path) -> Column:
    """Quarter of an archive from its file name '<q>T<yyyy>.zip' (any case)."""
    if isinstance(path, str):
        return F.expr(sql.archive_period(sql.quote(path)))
    return F.upper(F.regexp_extract(_col(path), r"([1-4][Tt][0-9]{4})\.[Zz][Ii][Pp]$", 1))


def snapshot_date(path) -> Column:
    """The first dd_mm_yyyy stamp in a name as a date; NULL when there is none
    or the first one is not a real calendar date ('31_02_2025')."""
    if isinstance(path, str):
        return F.expr(sql.snapshot_date(sql.quote(path)))
    stamp = F.regexp_extract(_col(path), r"([0-9]{2}_[0-9]{2}_[0-9]{4})", 1)
    year = F.substring(stamp, 7, 4).try_cast("int")
    parsed = F.try_to_date(stamp, "dd_MM_yyyy")
    return F.when((stamp != "") & (year >= 1), parsed)


def date_stamp(date) -> Column:
    """A date as the dd_mm_yyyy stamp used in snapshot names."""
    return F.date_format(_col(date), "dd_MM_yyyy")


def period_labels(years) -> list[str]:
    """Every '<q>T<yyyy>' label of the given years. A filter on these labels is
    the same as a filter on the year read from a well-formed label, but it
    applies to the stored column, so it reaches the Parquet scan."""
    return [f"{q}T{y}" for y in years for q in (1, 2, 3, 4)]
