"""Rating reports: distributions, means and rankings of categories.

Every report is one grouped aggregate.  Spark plans each as a partial
aggregate before the shuffle and a final one after it, so a category or
rating that holds a large share of the rows is collapsed on the map side and
never lands whole on one task.  Rankings use ``orderBy(...).limit(k)``, which
Spark runs as a top-k per partition (``TakeOrderedAndProject``) instead of a
global sort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewlens.functions import count_rows, rounded_ratio, rounded_rating
from reviewlens.operators.duckdb_sql import AVG_RATING, half_up
from reviewlens.operators.filters import filter_not_null
from reviewlens.operators.quality import dedupe_reviews


def rating_distribution(reviews: DataFrame) -> DataFrame:
    """Reviews per star rating, null ratings as their own group, ascending with null first."""
    return (
        reviews.groupBy("star_rating")
        .agg(count_rows())
        .orderBy(F.asc_nulls_first("star_rating"))
    )


RATING_DISTRIBUTION_DUCKDB = """
SELECT star_rating, count(*) AS n_reviews
FROM product_reviews
GROUP BY star_rating
ORDER BY star_rating NULLS FIRST
"""


def global_avg_rating(reviews: DataFrame) -> DataFrame:
    """Mean star rating over every rated review, whatever its category."""
    return reviews.agg(rounded_rating())


GLOBAL_AVG_RATING_DUCKDB = f"""
SELECT {AVG_RATING} AS avg_rating FROM product_reviews
"""


def category_rating_aggregate(reviews: DataFrame) -> DataFrame:
    """Mean rating and review count per non-null category, unordered (batch or streaming)."""
    return (
        filter_not_null(reviews, "product_category")
        .groupBy("product_category")
        .agg(rounded_rating(), count_rows())
    )


def category_ratings(reviews: DataFrame) -> DataFrame:
    """Mean rating and review count per non-null category, ordered by name.

    The count includes unrated reviews; the mean skips them.
    """
    return category_rating_aggregate(reviews).orderBy("product_category")


_CATEGORY_RATINGS_DUCKDB_BODY = f"""
SELECT decode(product_category) AS product_category,
       {AVG_RATING} AS avg_rating,
       count(*) AS n_reviews
FROM product_reviews
WHERE product_category IS NOT NULL
GROUP BY product_category
"""

CATEGORY_RATINGS_DUCKDB = _CATEGORY_RATINGS_DUCKDB_BODY + "ORDER BY 1\n"


def best_rated_categories(reviews: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` categories with the highest rounded mean, more reviews first among equals.

    Category name breaks any remaining tie so the cut is deterministic.
    """
    return category_rating_aggregate(reviews).orderBy(
        F.desc_nulls_last("avg_rating"), F.desc("n_reviews"), "product_category"
    ).limit(k)


BEST_RATED_CATEGORIES_DUCKDB = f"""
{_CATEGORY_RATINGS_DUCKDB_BODY}
ORDER BY avg_rating DESC NULLS LAST, n_reviews DESC, product_category
LIMIT 10
"""


def worst_rated_categories(reviews: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` categories with the lowest rounded mean (unrated first), more reviews first among equals.

    This is not the best list reversed: the review count sorts descending in both.
    """
    return category_rating_aggregate(reviews).orderBy(
        F.asc_nulls_first("avg_rating"), F.desc("n_reviews"), "product_category"
    ).limit(k)


WORST_RATED_CATEGORIES_DUCKDB = f"""
{_CATEGORY_RATINGS_DUCKDB_BODY}
ORDER BY avg_rating ASC NULLS FIRST, n_reviews DESC, product_category
LIMIT 10
"""


def top_categories(reviews: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` categories with the most reviews; uncategorised reviews form a group."""
    return (
        reviews.groupBy("product_category")
        .agg(count_rows())
        .orderBy(F.desc("n_reviews"), F.asc_nulls_first("product_category"))
        .limit(k)
    )


TOP_CATEGORIES_DUCKDB = """
SELECT decode(product_category) AS product_category, count(*) AS n_reviews
FROM product_reviews
GROUP BY product_category
ORDER BY n_reviews DESC, product_category NULLS FIRST
LIMIT 10
"""


def rating_distribution_by_category(reviews: DataFrame) -> DataFrame:
    """Reviews per (category, star rating); null category and null rating are groups."""
    return (
        reviews.groupBy("product_category", "star_rating")
        .agg(count_rows())
    )


RATING_DISTRIBUTION_BY_CATEGORY_DUCKDB = """
SELECT decode(product_category) AS product_category, star_rating, count(*) AS n_reviews
FROM product_reviews
GROUP BY product_category, star_rating
"""


def verified_ratings_by_category(reviews: DataFrame) -> DataFrame:
    """Review count and mean rating per category, split by the verified-purchase flag."""
    return (
        reviews.where(
            F.col("product_category").isNotNull()
            & F.col("verified_purchase").isNotNull()
        )
        .groupBy("product_category", "verified_purchase")
        .agg(count_rows(), rounded_rating())
    )


VERIFIED_RATINGS_BY_CATEGORY_DUCKDB = f"""
SELECT decode(product_category) AS product_category, verified_purchase,
       count(*) AS n_reviews, {AVG_RATING} AS avg_rating
FROM product_reviews
WHERE product_category IS NOT NULL AND verified_purchase IS NOT NULL
GROUP BY product_category, verified_purchase
"""


def monthly_category_ratings(reviews: DataFrame) -> DataFrame:
    """Review count and mean rating per category and calendar month of writing.

    Months before the collection period stay as their own months.
    """
    return (
        filter_not_null(reviews, "product_category")
        .groupBy(F.trunc("review_date", "month").alias("month"), "product_category")
        .agg(count_rows(), rounded_rating())
    )


MONTHLY_CATEGORY_RATINGS_DUCKDB = f"""
SELECT CAST(date_trunc('month', review_date) AS DATE) AS month,
       decode(product_category) AS product_category,
       count(*) AS n_reviews, {AVG_RATING} AS avg_rating
FROM product_reviews
WHERE product_category IS NOT NULL
GROUP BY 1, 2
"""


def daily_review_counts(reviews: DataFrame) -> DataFrame:
    """Reviews written per day, with the rated count and the rounded mean rating."""
    return (
        reviews.groupBy("review_date")
        .agg(
            count_rows(),
            F.count("star_rating").alias("n_rated"),
            rounded_rating(),
        )
    )


DAILY_REVIEW_COUNTS_DUCKDB = f"""
SELECT review_date, count(*) AS n_reviews, count(star_rating) AS n_rated,
       {AVG_RATING} AS avg_rating
FROM product_reviews
GROUP BY review_date
"""


def marketplace_overview(reviews: DataFrame) -> DataFrame:
    """Reviews, distinct products and mean rating per marketplace."""
    return (
        reviews.groupBy("marketplace")
        .agg(
            count_rows(),
            F.count_distinct("product_id").alias("n_products"),
            rounded_rating(),
        )
    )


MARKETPLACE_OVERVIEW_DUCKDB = f"""
SELECT decode(marketplace) AS marketplace, count(*) AS n_reviews,
       count(DISTINCT product_id) AS n_products, {AVG_RATING} AS avg_rating
FROM product_reviews
GROUP BY marketplace
"""


def category_rating_trend(reviews: DataFrame) -> DataFrame:
    """Monthly mean rating per category with the previous month's mean and the change.

    The previous month is the category's latest earlier month with reviews.
    The window is partitioned by category over monthly aggregates, so a
    partition holds one row per month, not the category's reviews.
    """
    monthly = (
        filter_not_null(reviews, "product_category")
        .groupBy("product_category", F.trunc("review_date", "month").alias("month"))
        .agg(count_rows(), rounded_rating())
    )
    previous = F.lag("avg_rating").over(Window.partitionBy("product_category").orderBy("month"))
    return (
        monthly.withColumn("previous_avg_rating", previous)
        .withColumn("change", F.round(F.col("avg_rating") - F.col("previous_avg_rating"), 2))
        .select("product_category", "month", "n_reviews", "avg_rating", "previous_avg_rating", "change")
    )


CATEGORY_RATING_TREND_DUCKDB = f"""
WITH m AS (
  SELECT decode(product_category) AS product_category,
         CAST(date_trunc('month', review_date) AS DATE) AS month,
         count(*) AS n_reviews, {AVG_RATING} AS avg_rating
  FROM product_reviews WHERE product_category IS NOT NULL GROUP BY 1, 2
)
SELECT product_category, month, n_reviews, avg_rating,
       lag(avg_rating) OVER (PARTITION BY product_category ORDER BY month) AS previous_avg_rating,
       round(avg_rating - lag(avg_rating) OVER (PARTITION BY product_category ORDER BY month), 2)
         AS change
FROM m
"""


def vine_ratings(reviews: DataFrame) -> DataFrame:
    """Reviews, mean rating and vote helpfulness of Vine and non-Vine reviews."""
    return (
        reviews.groupBy("vine")
        .agg(
            count_rows(),
            rounded_rating(),
            rounded_ratio(F.sum("helpful_votes"), F.sum("total_votes")).alias("helpful_ratio"),
        )
    )


VINE_RATINGS_DUCKDB = f"""
SELECT decode(vine) AS vine, count(*) AS n_reviews, {AVG_RATING} AS avg_rating,
       {half_up("sum(helpful_votes)", "sum(total_votes)", 10000)} AS helpful_ratio
FROM product_reviews GROUP BY vine
"""


def ratings_cube(reviews: DataFrame) -> DataFrame:
    """Reviews and mean rating by marketplace, category and month, with every subtotal.

    ``all_marketplaces``, ``all_categories`` and ``all_months`` tell a subtotal
    from a null category.  Rows are first summed up per finest group, so that
    only these groups, and not the reviews, are repeated for the eight splits.
    """
    axes = {"all_marketplaces": "marketplace", "all_categories": "product_category", "all_months": "month"}
    finest = (
        reviews.withColumn("month", F.trunc("review_date", "month"))
        .groupBy(*axes.values())
        .agg(count_rows("n"), F.sum("star_rating").alias("stars"), F.count("star_rating").alias("rated"))
    )
    return finest.cube(*axes.values()).agg(
        *((F.grouping(axis) == 1).alias(name) for name, axis in axes.items()),
        F.sum("n").alias("n_reviews"),
        rounded_ratio(F.sum("stars"), F.sum("rated"), 2).alias("avg_rating"),
    ).select(*axes, *axes.values(), "n_reviews", "avg_rating")


RATINGS_CUBE_DUCKDB = f"""
WITH reviews AS (
    SELECT marketplace: decode(marketplace), product_category: decode(product_category),
        month: date_trunc('month', review_date)::DATE, star_rating
    FROM product_reviews
)
SELECT grouping(marketplace) = 1 AS all_marketplaces, grouping(product_category) = 1 AS all_categories,
    grouping(month) = 1 AS all_months, marketplace, product_category, month,
    count(*) AS n_reviews, {AVG_RATING} AS avg_rating
FROM reviews
GROUP BY CUBE (marketplace, product_category, month)
"""


def rating_before_review(reviews: DataFrame) -> DataFrame:
    """Each review beside the number and mean of its product's ratings before that day.

    Ratings are summed up per product and day first.  Running totals then go
    over days, so a product with very many reviews has few rows to order.
    """
    once = dedupe_reviews(reviews).select("review_id", "product_id", "review_date", "star_rating")
    earlier = Window.partitionBy("product_id").orderBy("review_date").rowsBetween(Window.unboundedPreceding, -1)
    days = (
        once.where("product_id is not null")
        .groupBy("product_id", "review_date")
        .agg(F.sum("star_rating").alias("stars"), F.count("star_rating").alias("rated"))
        .select(
            "product_id",
            "review_date",
            F.sum("stars").over(earlier).alias("stars"),
            F.sum("rated").over(earlier).alias("rated"),
        )
    )
    return once.join(days, ["product_id", "review_date"], "left").select(
        "review_id",
        "product_id",
        "review_date",
        "star_rating",
        F.coalesce("rated", F.lit(0)).alias("n_rated_before"),
        rounded_ratio(F.col("stars"), F.col("rated"), 2).alias("avg_rating_before"),
    )


RATING_BEFORE_REVIEW_DUCKDB = f"""
WITH once AS (
    SELECT DISTINCT decode(review_id) AS review_id, decode(product_id) AS product_id, review_date, star_rating
    FROM product_reviews
),
days AS (
    SELECT product_id, review_date, sum(star_rating) AS stars, count(star_rating) AS rated FROM once GROUP BY ALL
)
SELECT review_id, once.product_id, once.review_date, any_value(star_rating) AS star_rating,
    coalesce(sum(rated), 0)::BIGINT AS n_rated_before,
    {half_up("sum(stars)::BIGINT", "sum(rated)::BIGINT", 100)} AS avg_rating_before
FROM once LEFT JOIN days ON once.product_id = days.product_id AND days.review_date < once.review_date
GROUP BY ALL
"""
