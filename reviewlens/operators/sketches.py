"""Mergeable distinct-count sketches per review day and category.

A day's sketches are built once (one pass, one small row per day and
category) and can be stored; the distinct products or customers of a
category over any span of days then come from unioning the stored sketches,
without reading a single review again.  The sketches are DataSketches HLL
with ``lg_config_k`` 14 (about 0.8% relative standard error).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.functions import count_rows
from reviewlens.operators.filters import filter_not_null

LG_CONFIG_K = 14


def daily_category_sketches(reviews: DataFrame, lg_config_k: int = LG_CONFIG_K) -> DataFrame:
    """Per review day and non-null category: reviews and HLL sketches of products and customers."""
    return (
        filter_not_null(reviews, "product_category")
        .groupBy("review_date", "product_category")
        .agg(
            count_rows(),
            F.hll_sketch_agg("product_id", lg_config_k).alias("products_sketch"),
            F.hll_sketch_agg("customer_id", lg_config_k).alias("customers_sketch"),
        )
    )


def category_reach(
    sketches: DataFrame, start: dt.date | None = None, end: dt.date | None = None
) -> DataFrame:
    """Estimated distinct products and customers per category over ``[start, end]`` (all days by default).

    Unions the daily sketches of the span; the exact review count is summed.
    """
    if start is not None:
        sketches = sketches.where(F.col("review_date") >= F.lit(start))
    if end is not None:
        sketches = sketches.where(F.col("review_date") <= F.lit(end))
    return (
        sketches.groupBy("product_category")
        .agg(
            F.sum("n_reviews").alias("n_reviews"),
            F.hll_sketch_estimate(F.hll_union_agg("products_sketch", True)).alias("n_products"),
            F.hll_sketch_estimate(F.hll_union_agg("customers_sketch", True)).alias("n_customers"),
        )
    )
