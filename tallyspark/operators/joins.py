"""Join helpers that keep NULL keys from piling into one shuffle partition."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# NULL join keys never match, but they all hash to the same shuffle
# partition. Rows with a NULL key get a salt bucket so they spread evenly;
# the lookup side only carries salt 0.
NULL_KEY_BUCKETS = 1024


def null_salt(key: Column, spread_by: Column) -> Column:
    """0 for a present key, a hash bucket of ``spread_by`` for a NULL key."""
    return F.when(key.isNull(), F.pmod(F.xxhash64(spread_by), F.lit(NULL_KEY_BUCKETS))) \
        .otherwise(F.lit(0)).cast("int")
