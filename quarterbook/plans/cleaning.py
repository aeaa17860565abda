"""Cleaning rules applied to the distinct values of a column.

Each job lists every distinct raw value of a column (NULL included) with what
the rule makes of it, so a data team can review a rule against all the text
it meets. The distinct step is a hash aggregate, so a value repeated across a
large share of the rows costs one row per task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import (account_code, blank_to_null, entity_id, entity_id_text, lenient_amount,
                         parse_period, period_label, safe_partition_label, strict_amount)


def clean_entity_ids(lines: DataFrame, col: str = "reg_ans") -> DataFrame:
    """Distinct raw ids: cleaned text ('' for NULL) and the bigint id."""
    values = lines.select(col).distinct()
    return values.select(col, entity_id_text(col).alias("cleaned"), entity_id(col).alias("entity_id"))


def clean_account_codes(lines: DataFrame, col: str = "cd_conta_contabil") -> DataFrame:
    """Distinct raw account codes and their digits-only form ('' for NULL)."""
    values = lines.select(col).distinct()
    return values.select(col, account_code(col).alias("cleaned"))


def _balance_texts(lines: DataFrame, cols=("vl_saldo_inicial", "vl_saldo_final")) -> DataFrame:
    return (lines.select(F.explode(F.array(*[F.col(c) for c in cols])).alias("raw"))
            .distinct())


def parse_amounts_lenient(lines: DataFrame) -> DataFrame:
    """Distinct balance texts of both columns and their lenient amount."""
    return _balance_texts(lines).select("raw", lenient_amount("raw").alias("amount"))


def coerce_numeric_strict(lines: DataFrame) -> DataFrame:
    """Distinct balance texts of both columns and their strict amount (NULL on failure)."""
    return _balance_texts(lines).select("raw", strict_amount("raw").alias("amount"))


def normalize_text(sheet: DataFrame, col: str = "nome_fantasia") -> DataFrame:
    """Distinct values and their stripped form, blank as NULL."""
    values = sheet.select(col).distinct()
    return values.select(col, blank_to_null(col).alias("normalized"))


def parse_periods(sheet: DataFrame, col: str = "trimestre") -> DataFrame:
    """Distinct quarter labels: the stripped, upper-cased label and its
    (year, quarter); unreadable labels get (9999, 9)."""
    values = sheet.select(col).distinct()
    year, quarter = parse_period(col)
    return values.select(col, period_label(col).alias("label"), year.alias("year"),
                         quarter.alias("quarter"))


def safe_partition_labels(sheet: DataFrame, col: str = "trimestre") -> DataFrame:
    """Distinct non-NULL labels (stripped, upper-cased) and their safe output name."""
    labels = (sheet.select(period_label(col).alias("label")).where(F.col("label").isNotNull())
              .distinct())
    return labels.select("label", safe_partition_label("label").alias("safe"))
