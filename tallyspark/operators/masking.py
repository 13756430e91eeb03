"""Replacing client ids and names by tokens that only a secret can reproduce."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_BLOCK = 64  # bytes that SHA-256 takes in at once
TOKENS = {"client_id": "client_token", "client_name": "name_token"}


def keyed_token(value: Column, secret: str, purpose: str) -> Column:
    """HMAC-SHA256 of ``value`` under ``secret`` as hex text; NULL stays NULL.

    Values of different ``purpose`` have unrelated tokens. Query plans hold keys
    made from the secret, so keep them as private as the secret itself.
    """
    key = hashlib.sha256(f"{purpose}:{secret}".encode()).digest().ljust(_BLOCK, b"\0")
    inner, outer = (F.lit(bytes(b ^ pad for b in key)) for pad in (0x36, 0x5C))
    digest = F.unhex(F.sha2(F.concat(inner, F.encode(value, "UTF-8")), 256))
    return F.sha2(F.concat(outer, digest), 256)


def mask_clients(df: DataFrame, secret: str) -> DataFrame:
    """Put tokens in the place of client_id and client_name, and drop row_hash
    and fact_id, which are made from them."""
    return df.drop("row_hash", "fact_id").select(*[
        keyed_token(F.col(c), secret, c).alias(TOKENS[c]) if c in TOKENS else F.col(c)
        for c in df.columns if c not in ("row_hash", "fact_id")])
