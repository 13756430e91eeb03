"""Content fingerprints of canonical rows."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def row_hash(columns: dict[str, Column]) -> Column:
    """Lower-case hex SHA-256 of ``name=value`` pairs sorted by name and joined
    with '|'. Values are rendered as text (dates yyyy-MM-dd, decimals with
    their scale) and NULL is written ``None``."""
    parts = [F.concat(F.lit(f"{name}="), F.coalesce(columns[name].cast("string"), F.lit("None")))
             for name in sorted(columns)]
    return F.sha2(F.concat_ws("|", *parts), 256)
