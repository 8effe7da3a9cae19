"""Orders in which many customers move through categories.

A customer counts once per sequence and enters a category once, on their
first day in it.  So a customer's history has at most one entry per category,
however many reviews they wrote.
"""

from __future__ import annotations

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.session import stored


def category_sequences(reviews: DataFrame, min_customers: int = 10, one_in: int = 100) -> DataFrame:
    """Sequences of two or more categories that enough customers enter on ever later days.

    Enough means at least ``min_customers`` and one in ``one_in`` of all
    customers.  Other categories may lie between those of a sequence.
    Returns ``categories, n_customers, share``.
    """
    entered = (
        reviews.where("customer_id is not null and product_category is not null")
        .groupBy("customer_id", "product_category")
        .agg(F.min("review_date").alias("day"))
    )
    histories = (
        entered.groupBy("customer_id", "day")
        .agg(F.collect_list("product_category").alias("categories"))
        .groupBy("customer_id")
        .agg(F.sort_array(F.collect_list(F.struct("day", "categories"))).alias("days"))
    )
    histories = stored(histories.select(F.col("days.categories").alias("sequence")), "category-histories")
    n_all, longest = histories.select(F.count("*"), F.max(F.size("sequence"))).first()
    least = max(min_customers, -(-n_all // one_in))
    if n_all < least:
        return histories.where("false").selectExpr("sequence[0] as categories", "0L as n_customers", "0D as share")
    # Half a customer less than the bound, so that a rounding error in the share cannot raise it.
    miner = PrefixSpan(minSupport=(least - 0.5) / n_all, maxPatternLength=2 * longest)
    return (
        miner.findFrequentSequentialPatterns(histories)
        # Categories entered on the same day have no order.
        .where((F.size("sequence") > 1) & F.forall("sequence", lambda day: F.size(day) == 1))
        .select(
            F.flatten("sequence").alias("categories"),
            F.col("freq").alias("n_customers"),
            (F.col("freq") / F.lit(n_all)).alias("share"),
        )
    )
