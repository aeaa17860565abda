"""Column expressions that clean the raw text of a filing.

Every function takes a column (or its name) and returns a native Spark
expression, so cleaning runs inside whole-stage code generation and never
crosses into Python. Given a name, a rule is built from its SQL template in
``sql_rules`` with one call to the JVM; given a Column, the same rule is
composed from Column functions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from . import sql_rules as sql

# White space stripped from the ends of a value: every character Python counts
# as white space - the ASCII controls \t \n \v \f \r, the separators
# \x1c-\x1f, NEL, and the Unicode separators (space, no-break space, the en/em
# spaces, line and paragraph separators, ideographic space).
WHITESPACE = "".join(ch for ch in map(chr, range(0x3001)) if ch.isspace())

# Text tokens that a CSV reader treats as a missing value, besides the empty field.
NULL_TOKENS = ("NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "#N/A")

# A strict amount: optional sign, digits, at most one decimal point.
_STRICT_NUMBER = "^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)$"

MONEY = "decimal(38,2)"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c) -> Column:
    """Remove surrounding white space, tabs and Unicode spaces included (a
    character-set trim, no regular expression)."""
    if isinstance(c, str):
        return F.expr(sql.strip(sql.quote(c), WHITESPACE))
    return F.btrim(_col(c), F.lit(WHITESPACE))


def blank_to_null(c) -> Column:
    """Strip, and turn a value that is then empty into NULL."""
    if isinstance(c, str):
        return F.expr(sql.blank_to_null(sql.quote(c), WHITESPACE))
    return F.nullif(strip(c), F.lit(""))


def entity_id_text(c) -> Column:
    """Operator id text: strip, drop one trailing '.0', keep digits; NULL becomes ''."""
    if isinstance(c, str):
        return F.expr(sql.entity_id_text(sql.quote(c), WHITESPACE))
    stripped = strip(c)
    no_decimal = F.regexp_replace(stripped, r"\.0$", "")
    digits = F.regexp_replace(no_decimal, r"[^0-9]", "")
    return F.coalesce(digits, F.lit(""))


def entity_id(c) -> Column:
    """Operator id as bigint; NULL when nothing is left or the number is too large."""
    if isinstance(c, str):
        return F.expr(sql.entity_id(sql.quote(c), WHITESPACE))
    return entity_id_text(c).try_cast("bigint")


def account_code(c) -> Column:
    """Account code as digits only; NULL becomes ''. There is no '.0' rule, so
    '311.0' becomes '3110' and '3.1.1' becomes '311'."""
    if isinstance(c, str):
        return F.expr(sql.account_code(sql.quote(c)))
    return F.coalesce(F.regexp_replace(_col(c), r"[^0-9]", ""), F.lit(""))


def _lenient_text(c) -> Column:
    # delete every '.', read ',' as the decimal point, keep digits, '.' and '-'
    swapped = F.translate(_col(c), ",.", ".")
    return F.regexp_replace(swapped, r"[^0-9.\-]", "")


def _lenient_value(c) -> Column:
    # Over the cleaned alphabet (digits, '.', '-') a decimal cast accepts
    # exactly the text an optional leading minus, digits and at most one point
    # make, with at least one digit; anything else casts to NULL.
    return _lenient_text(c).try_cast(MONEY)


def lenient_amount_valid(c) -> Column:
    """True when a Brazilian-formatted balance reads as a number under the lenient
    rule; NULL, blank and unreadable text are False."""
    if isinstance(c, str):
        return F.expr(sql.lenient_amount_valid(sql.quote(c)))
    return _lenient_value(c).isNotNull()


def lenient_amount(c) -> Column:
    """Brazilian-formatted balance as decimal(38,2); unreadable, blank or NULL is 0.

    '1.234,56' is 1234.56, 'R$ 1.000,00' is 1000, '(5,00)' is 5, '1234.56' is
    123456 (dots are thousands separators), '5,00-' is 0.
    """
    if isinstance(c, str):
        return F.expr(sql.lenient_amount(sql.quote(c)))
    return F.coalesce(_lenient_value(c), F.lit(0).cast(MONEY))


def strict_amount(c) -> Column:
    """Balance with ',' or '.' as the decimal mark and no thousands separator,
    as decimal(38,2); anything else is NULL ('1.234,56', 'R$ 10,00', '(5,00)')."""
    if isinstance(c, str):
        return F.expr(sql.strict_amount(sql.quote(c), WHITESPACE, _STRICT_NUMBER))
    text = F.translate(strip(c), ",", ".")
    return F.when(text.rlike(_STRICT_NUMBER), text.try_cast(MONEY))


def whole_number_id(c) -> Column:
    """Id typed in a spreadsheet: stripped, read as a whole number
    ('1000012.0' is 1000012); fractions, text and NULL give NULL."""
    if isinstance(c, str):
        return F.expr(sql.whole_number(sql.quote(c), WHITESPACE, _STRICT_NUMBER))
    text = strip(_col(c).cast("string"))
    number = F.when(text.rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$"),
                    text.try_cast("decimal(38,6)"))
    whole = F.when(number == F.floor(number), number)
    return whole.try_cast("bigint")


def numeric_code(c) -> Column:
    """Account code read as a number ('311.0' is 311); non-whole or text is NULL."""
    return whole_number_id(c)


def null_tokens_to_null(c) -> Column:
    """Empty fields and the usual missing-value tokens become NULL."""
    if isinstance(c, str):
        return F.expr(sql.null_tokens_to_null(sql.quote(c), NULL_TOKENS))
    col = _col(c)
    return F.when((col == "") | col.isin(*NULL_TOKENS), F.lit(None).cast("string")).otherwise(col)


def money(c) -> Column:
    """Round any numeric value half-up to cents."""
    if isinstance(c, str):
        return F.expr(sql.money(sql.quote(c)))
    return F.round(_col(c).cast("decimal(38,6)"), 2).cast(MONEY)


def safe_partition_label(c) -> Column:
    """Replace each of  : \\ / ? * [ ]  with '_' and keep the first 31 characters."""
    if isinstance(c, str):
        return F.expr(sql.safe_partition_label(sql.quote(c)))
    replaced = F.regexp_replace(_col(c), r"[:\\/?*\[\]]", "_")
    return F.substring(replaced, 1, 31)


def age_band(c) -> tuple[Column, Column]:
    """Right-closed age bands (0,30] '<30', (30,50] '30-50', (50,100] '>50'.

    Returns (label, order); both are NULL for NULL, non-positive or > 100 ages.
    """
    age = _col(c)
    order = (F.when((age > 0) & (age <= 30), F.lit(1))
             .when((age > 30) & (age <= 50), F.lit(2))
             .when((age > 50) & (age <= 100), F.lit(3)))
    label = (F.when(order == 1, F.lit("<30"))
             .when(order == 2, F.lit("30-50"))
             .when(order == 3, F.lit(">50")))
    return label, order.cast("int")


# The three age bands, in order.
AGE_BANDS = (("<30", 1), ("30-50", 2), (">50", 3))
