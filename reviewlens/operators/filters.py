"""Row filters shared by the reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def filter_not_null(df: DataFrame, col: str) -> DataFrame:
    """Rows whose ``col`` is not null; the predicate is pushed down to the Parquet scan."""
    return df.where(F.col(col).isNotNull())
