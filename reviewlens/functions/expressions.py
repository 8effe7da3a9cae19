"""Column expressions used across the reports.

All are built-in Spark functions, so they stay inside whole-stage code
generation.  Rounding is half up from the exact value: ``F.round`` on a
double rounds the shortest decimal form of that double, and a mean of
integers (sum and count both exact) or a quotient of two integer sums is
never close enough to a rounding boundary for that form to differ from the
exact quotient.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def count_rows(name: str = "n_reviews") -> Column:
    """Count every row of a group, nulls and repeats included."""
    return F.count(F.lit(1)).alias(name)


def rounded_mean(col: str, digits: int, name: str) -> Column:
    """Mean of the non-null values of ``col`` rounded half up; null when none."""
    return F.round(F.avg(col), digits).alias(name)


def rounded_rating(name: str = "avg_rating") -> Column:
    """Mean star rating rounded half up to 2 decimals."""
    return rounded_mean("star_rating", 2, name)


def rounded_ratio(numerator, denominator, digits: int = 4) -> Column:
    """``numerator / denominator`` rounded half up; null on a zero or null denominator."""
    return F.round(F.try_divide(numerator, denominator), digits)


def decode_text_columns(df: DataFrame) -> DataFrame:
    """Cast every binary column to string, keeping the stored bytes as UTF-8 text.

    The cast copies bytes as they are: nothing is trimmed, re-cased or
    validated, so valid UTF-8 round-trips exactly.
    """
    return df.select(
        *[
            F.col(f.name).cast("string").alias(f.name)
            if isinstance(f.dataType, T.BinaryType)
            else F.col(f.name)
            for f in df.schema.fields
        ]
    )
