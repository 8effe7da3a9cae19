"""Column expressions shared by the reports."""

from reviewlens.functions.expressions import (
    count_rows,
    rounded_mean,
    rounded_ratio,
    rounded_rating,
    decode_text_columns,
)

__all__ = [
    "count_rows",
    "rounded_mean",
    "rounded_ratio",
    "rounded_rating",
    "decode_text_columns",
]
