"""The rating and product reports written as Spark SQL.

Each statement binds its input as a DataFrame argument of ``spark.sql``
rather than through a session view, so concurrent reports never compete for
a view name.  Catalyst plans them exactly like their DataFrame twins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

GLOBAL_AVG_RATING_SPARK_SQL = """
SELECT round(avg(star_rating), 2) AS avg_rating
FROM {reviews}
"""

CATEGORY_RATINGS_SPARK_SQL = """
SELECT product_category,
       round(avg(star_rating), 2) AS avg_rating,
       count(*) AS n_reviews
FROM {reviews}
WHERE product_category IS NOT NULL
GROUP BY product_category
"""

RATING_DISTRIBUTION_SPARK_SQL = """
SELECT star_rating, count(*) AS n_reviews
FROM {reviews}
GROUP BY star_rating
ORDER BY star_rating ASC NULLS FIRST
"""

BEST_RATED_CATEGORIES_SPARK_SQL = """
SELECT * FROM {ratings}
ORDER BY avg_rating DESC NULLS LAST, n_reviews DESC, product_category
LIMIT {k}
"""

WORST_RATED_CATEGORIES_SPARK_SQL = """
SELECT * FROM {ratings}
ORDER BY avg_rating ASC NULLS FIRST, n_reviews DESC, product_category
LIMIT {k}
"""

# Counting per (product, title) first keeps the string maximum off the full table.
TOP_PRODUCTS_SPARK_SQL = """
WITH per_title AS (
  SELECT product_id, product_title, count(*) AS n
  FROM {reviews}
  WHERE product_id IS NOT NULL
  GROUP BY product_id, product_title
)
SELECT product_id, max(product_title) AS product_title, sum(n) AS n_reviews
FROM per_title
GROUP BY product_id
ORDER BY n_reviews DESC, product_id
LIMIT {k}
"""


def query_view(df: DataFrame, name: str, statement: str) -> DataFrame:
    """Register ``df`` as the session view ``name`` and run an analyst's SQL statement on it."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.sql(statement)


def sql_global_avg_rating(reviews: DataFrame) -> DataFrame:
    """Mean star rating over all reviews, in SQL."""
    return reviews.sparkSession.sql(GLOBAL_AVG_RATING_SPARK_SQL, reviews=reviews)


def _sql_category_ratings(reviews: DataFrame) -> DataFrame:
    return reviews.sparkSession.sql(CATEGORY_RATINGS_SPARK_SQL, reviews=reviews)


def sql_category_ratings(reviews: DataFrame) -> DataFrame:
    """Mean rating and review count per non-null category, by name, in SQL."""
    return reviews.sparkSession.sql(
        "SELECT * FROM {ratings} ORDER BY product_category",
        ratings=_sql_category_ratings(reviews),
    )


def sql_rating_distribution(reviews: DataFrame) -> DataFrame:
    """Reviews per star rating, null group first, in SQL."""
    return reviews.sparkSession.sql(RATING_DISTRIBUTION_SPARK_SQL, reviews=reviews)


def sql_best_rated_categories(reviews: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` categories by rounded mean rating, more reviews first among equals, in SQL."""
    return reviews.sparkSession.sql(
        BEST_RATED_CATEGORIES_SPARK_SQL, ratings=_sql_category_ratings(reviews), k=int(k)
    )


def sql_worst_rated_categories(reviews: DataFrame, k: int = 10) -> DataFrame:
    """Bottom ``k`` categories by rounded mean rating, unrated first, in SQL."""
    return reviews.sparkSession.sql(
        WORST_RATED_CATEGORIES_SPARK_SQL, ratings=_sql_category_ratings(reviews), k=int(k)
    )


def sql_top_products(reviews: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most-reviewed products with their greatest title, in SQL."""
    return reviews.sparkSession.sql(TOP_PRODUCTS_SPARK_SQL, reviews=reviews, k=int(k))
