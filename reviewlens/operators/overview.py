"""Data-set overviews: size, column profile and previews."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.functions import count_rows


def row_count(df: DataFrame, name: str = "n_rows") -> DataFrame:
    """Number of rows as a one-row table."""
    return df.agg(count_rows(name))


def preview_rows(df: DataFrame, n: int = 5, order_by: list[str] | None = None) -> DataFrame:
    """Up to ``n`` rows with every column; ordered by ``order_by`` when given."""
    if order_by:
        df = df.orderBy(*order_by)
    return df.limit(n)


def profile_columns(df: DataFrame) -> DataFrame:
    """One row per column: 1-based position, name, Spark SQL type name and non-null count.

    All counts come from a single aggregate over the table.
    """
    fields = df.schema.fields
    counts = df.agg(
        *[F.count(F.col(f"`{f.name}`")).alias(f"n{i}") for i, f in enumerate(fields)]
    )
    return counts.select(
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(i + 1).alias("position"),
                        F.lit(f.name).alias("column_name"),
                        F.lit(f.dataType.simpleString()).alias("data_type"),
                        F.col(f"n{i}").alias("n_non_null"),
                    )
                    for i, f in enumerate(fields)
                ]
            )
        )
    )


def review_overview(reviews: DataFrame) -> DataFrame:
    """Reviews, exact distinct non-null products and exact distinct non-null categories."""
    return reviews.agg(
        count_rows(),
        F.count_distinct("product_id").alias("n_products"),
        F.count_distinct("product_category").alias("n_categories"),
    )


REVIEW_OVERVIEW_DUCKDB = """
SELECT count(*) AS n_reviews, count(DISTINCT product_id) AS n_products,
       count(DISTINCT product_category) AS n_categories
FROM product_reviews
"""


def approx_review_overview(reviews: DataFrame, lg_config_k: int = 16) -> DataFrame:
    """Exact row count with HyperLogLog estimates of distinct products and categories.

    Uses Spark's DataSketches HLL aggregate: each task builds a compact
    sketch (an object buffer, so the aggregate stays hash-based) and the
    sketches are merged after a tiny shuffle.  With ``lg_config_k`` 16 the
    relative standard error is about 0.4%, so a 5% miss is far outside the
    estimate's spread; small cardinalities are counted exactly.
    """
    return reviews.agg(
        count_rows(),
        F.hll_sketch_estimate(F.hll_sketch_agg("product_id", lg_config_k)).alias("n_products"),
        F.hll_sketch_estimate(F.hll_sketch_agg("product_category", lg_config_k)).alias(
            "n_categories"
        ),
    )
