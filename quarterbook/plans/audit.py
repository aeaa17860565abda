"""Consistency audit of operator attributes.

Each operator must carry one trade name and one modality across the whole
enriched-movement sheet. Values are compared after stripping surrounding white
space (blank is missing); case and accents matter. The gate form collects a
capped report - at most 20 ids per field, five sample values each, and a count
of the rest - and fails the run before any output is written.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import blank_to_null, whole_number_id
from ..operators.relational import conflicting_keys, limit_with_remainder, rows_for_keys

AUDIT_FIELDS = ("trade_name", "modality")
GATE_IDS_PER_FIELD = 20
SAMPLES_PER_ID = 5


class AttributeConflict(ValueError):
    """Raised by the gate; carries the capped report rows."""

    def __init__(self, report: list):
        self.report = report
        lines = ["operators with more than one value per attribute:"]
        for row in report:
            lines.append(f"  {row['field']} {row['entity_id']}: {list(row['samples'])}")
        tails = {}
        for row in report:
            tails[row["field"]] = row["remaining"]
        for field, remaining in sorted(tails.items()):
            if remaining:
                lines.append(f"  ... and {remaining} more operators for {field}")
        super().__init__("\n".join(lines))


def sheet_attributes(sheet: DataFrame, also: Sequence = ()) -> DataFrame:
    """entity_id (whole-number id, NULL when unreadable) and the two attributes,
    stripped with blank as NULL, from the enriched-movement sheet, and the
    columns in ``also``."""
    return sheet.select(whole_number_id("registro_operadora").alias("entity_id"),
                        blank_to_null("nome_fantasia").alias("trade_name"),
                        blank_to_null("modalidade").alias("modality"), *also)


def attribute_audit(attrs: DataFrame, key: str = "entity_id", fields=AUDIT_FIELDS) -> DataFrame:
    """One row per (field, id) with more than one distinct value: field,
    entity_id, n_values and the first five values in code-point order."""
    return (conflicting_keys(attrs.where(F.col(key).isNotNull()), key, list(fields), SAMPLES_PER_ID)
            .select("field", key, "n_values", "samples"))


def audit_gate_report(audit: DataFrame, key: str = "entity_id", cap: int = GATE_IDS_PER_FIELD) -> DataFrame:
    """The capped report: the ``cap`` smallest conflicting ids of each field
    with their samples, and how many of that field's ids are left out."""
    return (limit_with_remainder(audit, cap, order=[key], by=["field"])
            .select("field", key, "samples", "remaining"))


def enforce_gate(audit: DataFrame, key: str = "entity_id") -> None:
    """Fail with the capped report when the audit has any row. Only the capped
    report (at most 20 ids per field) reaches the driver."""
    if audit.isEmpty():
        return
    report = [r.asDict() for r in audit_gate_report(audit, key).orderBy("field", key).collect()]
    raise AttributeConflict(report)


def flagged_rows(sheet: DataFrame, audit: DataFrame) -> DataFrame:
    """Every sheet row of the operators the audit flags, unchanged, with entity_id."""
    keyed = sheet.withColumn("entity_id", whole_number_id("registro_operadora"))
    out = rows_for_keys(keyed, audit.select("entity_id"), "entity_id")
    return out.select("entity_id", *sheet.columns)
