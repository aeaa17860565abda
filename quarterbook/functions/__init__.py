"""Column expressions: cleaning of ids, codes, amounts, labels and dates."""

from .cleaning import (AGE_BANDS, MONEY, NULL_TOKENS, account_code, age_band,
                       blank_to_null, entity_id, entity_id_text, lenient_amount,
                       lenient_amount_valid, money, null_tokens_to_null,
                       numeric_code, safe_partition_label, strict_amount, strip,
                       whole_number_id)
from .periods import (archive_period, date_stamp, make_period, parse_period,
                      period_label, period_labels, period_quarter, period_year, snapshot_date)

__all__ = [
    "AGE_BANDS", "MONEY", "NULL_TOKENS", "account_code", "age_band", "blank_to_null",
    "entity_id", "entity_id_text", "lenient_amount", "lenient_amount_valid", "money",
    "null_tokens_to_null", "numeric_code", "safe_partition_label", "strict_amount",
    "strip", "whole_number_id", "archive_period", "date_stamp", "make_period",
    "parse_period", "period_label", "period_labels", "period_quarter", "period_year", "snapshot_date",
]
