"""Status and shipment-type vocabularies."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyspark.functions.text import trim_whitespace

# Lower-cased status spellings read as ACTIVE or INACTIVE; besides these,
# any value starting with "active" is ACTIVE and any starting with "inact"
# is INACTIVE. Everything else is UNKNOWN.
ACTIVE_WORDS = ("active", "act", "y", "yes", "true", "1")
INACTIVE_WORDS = ("inactive", "inact", "n", "no", "false", "0")

# The four billed shipment types and the upper-cased spellings of each.
SHIPMENT_TYPES = ("GROUND", "2DAY", "EXPRESS", "FREIGHT")
SHIPMENT_SYNONYMS = {
    "GROUND": ("GROUND", "GND", "STANDARD", "REGULAR"),
    "2DAY": ("2DAY", "2 DAY", "TWO DAY", "2-DAY"),
    "EXPRESS": ("EXPRESS", "EXP", "NEXT DAY", "OVERNIGHT"),
    "FREIGHT": ("FREIGHT", "FRT", "CARGO", "HEAVY"),
}

# Survivorship rank of a cleaned status: ACTIVE beats INACTIVE beats UNKNOWN.
STATUS_RANK = {"ACTIVE": 2, "INACTIVE": 1, "UNKNOWN": 0}


def _sql_text(value: str) -> str:
    return "'" + value.replace("'", "\\'") + "'"


def normalize_status(col: Column) -> Column:
    """Map a raw status or active flag to ACTIVE, INACTIVE or UNKNOWN."""
    s = F.lower(trim_whitespace(col))
    active = F.expr(f"array({', '.join(map(_sql_text, ACTIVE_WORDS))})")
    inactive = F.expr(f"array({', '.join(map(_sql_text, INACTIVE_WORDS))})")
    return (F.when(F.array_contains(active, s) | s.startswith("active"), F.lit("ACTIVE"))
            .when(F.array_contains(inactive, s) | s.startswith("inact"), F.lit("INACTIVE"))
            .otherwise(F.lit("UNKNOWN")))


def status_rank(col: Column) -> Column:
    """Numeric rank of a cleaned status."""
    expr = F.lit(0)
    for name, rank in STATUS_RANK.items():
        expr = F.when(col == name, F.lit(rank)).otherwise(expr)
    return expr


def _shipment_map() -> Column:
    pairs = ", ".join(f"{_sql_text(s)}, {_sql_text(std)}"
                      for std, spellings in SHIPMENT_SYNONYMS.items() for s in spellings)
    return F.expr(f"map({pairs})")


def normalize_shipment_type(col: Column) -> Column:
    """Map a raw shipment spelling to a billed type, else UNKNOWN.

    The value is trimmed and upper-cased and then matched exactly; inner
    spaces are not collapsed.
    """
    key = F.upper(trim_whitespace(col))
    return F.coalesce(F.try_element_at(_shipment_map(), key), F.lit("UNKNOWN"))
