"""Building blocks for the DuckDB statements that state what each report returns.

The statements run over the raw tables registered under their own names, so
text columns are decoded with ``decode``.  DuckDB's ``round`` differs from
half-up rounding on some binary fractions, so rounded means and ratios are
written in exact integer arithmetic instead.
"""

from __future__ import annotations


def half_up(numerator: str, denominator: str, scale: int) -> str:
    """Exact half-up rounding of ``numerator / denominator`` (both non-negative integers)."""
    return (
        f"(((2 * {scale} * ({numerator}) + ({denominator})) "
        f"// (2 * nullif({denominator}, 0))) / {float(scale)})"
    )


def rounded_mean(col: str, scale: int = 100) -> str:
    """Half-up rounded mean of the non-null values of ``col``."""
    return half_up(f"sum({col})", f"count({col})", scale)


# The mean star rating rounded half up to 2 decimals.
AVG_RATING = rounded_mean("star_rating")
