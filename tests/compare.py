"""Order-insensitive comparison of Spark and DuckDB results."""

from __future__ import annotations

import datetime as dt
import json
import math
from collections import Counter


def norm(value):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, 6)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, (list, tuple)):
        return tuple(norm(v) for v in value)
    return value


def canonical_json(text):
    """JSON text compared by value: key order, spacing and number spelling do not matter."""
    if text is None:
        return None
    return json.dumps(json.loads(text, parse_float=float, parse_int=float), sort_keys=True, ensure_ascii=False)


def rows_of(records, json_cols=()) -> Counter:
    out = Counter()
    for r in records:
        vals = [canonical_json(v) if i in json_cols else v for i, v in enumerate(r)]
        out[tuple(norm(v) for v in vals)] += 1
    return out


def diff(left: Counter, right: Counter, limit: int = 5) -> str:
    only_left = list((left - right).elements())[:limit]
    only_right = list((right - left).elements())[:limit]
    return f"only in spark: {only_left}\nonly in reference: {only_right}"
