"""Order-insensitive comparison of result rows from Spark and DuckDB."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from decimal import Decimal

FLOAT_DIGITS = 9


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.{FLOAT_DIGITS}g}")
    if isinstance(v, Decimal):
        return v.normalize() if v == v.to_integral_value() else v.normalize()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def normalize_rows(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def diff_rows(actual, expected, limit: int = 5) -> str:
    """Empty string when the row multisets agree, else a short description."""
    a, e = normalize_rows(actual), normalize_rows(expected)
    if a == e:
        return ""
    missing = list((e - a).elements())[:limit]
    extra = list((a - e).elements())[:limit]
    return (f"{sum(a.values())} rows vs {sum(e.values())} expected; "
            f"missing {missing}; unexpected {extra}")
