"""Reading money amounts written in many ways."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyspark.functions.text import trim_whitespace

AMOUNT_TYPE = "decimal(18,2)"

# A plain number: optional sign, digits with an optional decimal part,
# optional exponent.
_PLAIN = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$"


def _read(col: Column) -> Column:
    text = trim_whitespace(col)
    # Of other texts keep only digits, '.' and '-': "$1,234.50" -> "1234.50", "(100.00)" -> "100.00".
    stripped = F.regexp_replace(text, r"[^0-9.\-]", "")
    return (F.when(text.rlike(_PLAIN), text.try_cast(AMOUNT_TYPE))
            .when(stripped.rlike(_PLAIN), stripped.try_cast(AMOUNT_TYPE)))


def parse_amount(col: Column) -> Column:
    """Two-decimal amount (half up) of a raw text; unreadable or NULL gives 0."""
    return F.coalesce(_read(col), F.lit(0).cast(AMOUNT_TYPE))


def amount_failed(col: Column) -> Column:
    """True when a non-NULL text cannot be read as an amount and counts as 0."""
    return col.isNotNull() & _read(col).isNull()
