"""Row comparison helpers for tests."""

from __future__ import annotations

import datetime as dt
import math


def norm(value):
    """Comparable form of a cell: floats rounded to 9 places, aware times made naive UTC."""
    if isinstance(value, float):
        return "nan" if math.isnan(value) else round(value, 9)
    if isinstance(value, dt.datetime) and value.tzinfo is not None:
        return value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(value, (bytes, bytearray)):
        return bytes(value)
    return value


def rows(items) -> list[tuple]:
    """Rows as tuples of normalised cells, in their given order."""
    return [tuple(norm(v) for v in r) for r in items]


def bag(items) -> list[tuple]:
    """Rows as a sorted multiset, for order-insensitive comparison."""
    return sorted(rows(items), key=repr)
