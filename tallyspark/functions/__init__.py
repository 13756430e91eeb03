"""Column expressions that clean raw feed values.

Every helper returns a native Spark ``Column`` so that cleaning stays inside
whole-stage code generation; no Python runs per row.
"""

from tallyspark.functions.amounts import amount_failed, parse_amount
from tallyspark.functions.dates import parse_feed_date, parse_feed_epoch_seconds
from tallyspark.functions.hashing import row_hash
from tallyspark.functions.mappings import (
    SHIPMENT_TYPES,
    normalize_shipment_type,
    normalize_status,
    status_rank,
)
from tallyspark.functions.text import (
    MISSING_TOKENS,
    collapse_whitespace,
    display_name,
    match_name,
    null_if_missing,
    trim_whitespace,
)

__all__ = [
    "MISSING_TOKENS", "SHIPMENT_TYPES", "amount_failed", "collapse_whitespace",
    "display_name", "match_name", "normalize_shipment_type", "normalize_status",
    "null_if_missing", "parse_amount", "parse_feed_date", "parse_feed_epoch_seconds",
    "row_hash", "status_rank", "trim_whitespace",
]
