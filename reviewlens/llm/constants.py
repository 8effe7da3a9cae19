"""Long lists in a query plan."""

from __future__ import annotations

from pyspark.sql import functions as F


def long_array(values: list[int]):
    """A constant array column; given as one text, since a plan is slow with an expression per value."""
    text = F.lit(",".join(map(str, values)))
    return F.split(text, ",").cast("array<bigint>") if values else F.array().cast("array<bigint>")
