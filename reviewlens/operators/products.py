"""Product reports.

A product's display title is its greatest title in code-point order.  A string
maximum cannot live in Spark's fixed-width hash-aggregate buffer, so taking it
directly over all reviews would run a sort-based aggregate on every row.
Instead, rows are first hash-aggregated by (product, title), which collapses
repeats on the map side; a product has only a handful of titles, so the
string maximum then runs over a table the size of the product catalogue.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewlens.functions import rounded_rating, rounded_ratio
from reviewlens.operators.duckdb_sql import AVG_RATING, half_up
from reviewlens.operators.filters import filter_not_null


def _per_product_title(reviews: DataFrame) -> DataFrame:
    """Hash-aggregated partial sums per (product_id, product_title)."""
    return (
        filter_not_null(reviews, "product_id")
        .groupBy("product_id", "product_title")
        .agg(
            F.count(F.lit(1)).alias("n_reviews"),
            F.count("star_rating").alias("n_rated"),
            F.sum("star_rating").alias("rating_sum"),
            F.sum("helpful_votes").alias("helpful_sum"),
            F.sum("total_votes").alias("total_sum"),
        )
    )


def top_products(reviews: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most-reviewed products with their greatest title; product ID breaks ties."""
    counts = (
        filter_not_null(reviews, "product_id")
        .groupBy("product_id", "product_title")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return (
        counts.groupBy("product_id")
        .agg(
            F.max("product_title").alias("product_title"),
            F.sum("n").alias("n_reviews"),
        )
        .orderBy(F.desc("n_reviews"), "product_id")
        .limit(k)
    )


TOP_PRODUCTS_DUCKDB = """
SELECT decode(product_id) AS product_id, max(decode(product_title)) AS product_title,
       count(*) AS n_reviews
FROM product_reviews
WHERE product_id IS NOT NULL
GROUP BY product_id
ORDER BY n_reviews DESC, product_id
LIMIT 10
"""


def product_rating_summary(reviews: DataFrame) -> DataFrame:
    """One row per product: review and rated counts, mean rating, title and vote helpfulness."""
    return (
        _per_product_title(reviews)
        .groupBy("product_id")
        .agg(
            F.max("product_title").alias("product_title"),
            F.sum("n_reviews").alias("n_reviews"),
            F.sum("n_rated").alias("n_rated"),
            F.sum("rating_sum").alias("rating_sum"),
            F.sum("helpful_sum").alias("helpful_sum"),
            F.sum("total_sum").alias("total_sum"),
        )
        .select(
            "product_id",
            "product_title",
            "n_reviews",
            "n_rated",
            F.round(F.try_divide("rating_sum", "n_rated"), 2).alias("avg_rating"),
            rounded_ratio("helpful_sum", "total_sum").alias("helpful_ratio"),
        )
    )


PRODUCT_RATING_SUMMARY_DUCKDB = f"""
SELECT decode(product_id) AS product_id, max(decode(product_title)) AS product_title,
       count(*) AS n_reviews, count(star_rating) AS n_rated,
       {AVG_RATING} AS avg_rating,
       {half_up("sum(helpful_votes)", "sum(total_votes)", 10000)} AS helpful_ratio
FROM product_reviews
WHERE product_id IS NOT NULL
GROUP BY product_id
"""


def approx_top_products(reviews: DataFrame, share: float = 0.01, tracked: int = 20_000) -> DataFrame:
    """Products holding about ``share`` of all rows or more, with their estimated row counts.

    One pass with a frequent-items sketch of ``tracked`` entries per task, so
    no row per product is shuffled.  The sketch is exact while there are fewer
    products than entries, and off by a few rows in ``tracked`` beyond that.
    Products from three quarters of the share on are returned, so that none at
    the share is missed.
    """
    top = F.call_function("approx_top_k", F.col("product_id"), F.lit(math.ceil(2 / share)), F.lit(tracked))
    return (
        reviews.agg(F.count(F.lit(1)).alias("n"), top.alias("top"))
        .select("n", F.explode("top").alias("p"))
        .where(F.col("p.item").isNotNull() & (F.col("p.count") >= 0.75 * share * F.col("n")))
        .select(F.col("p.item").alias("product_id"), F.col("p.count").alias("est_reviews"))
    )


APPROX_TOP_PRODUCTS_DUCKDB = """
SELECT decode(product_id) AS product_id, count(*) AS est_reviews
FROM product_reviews
WHERE product_id IS NOT NULL
GROUP BY product_id
HAVING count(*) >= 0.0075 * (SELECT count(*) FROM product_reviews)
"""


def product_title_variants(reviews: DataFrame) -> DataFrame:
    """Products listed under more than one title, with the titles and their review count.

    Counting per (product, title) first bounds each product's title list by
    its distinct titles, however many reviews the product has.
    """
    per_title = (
        reviews.where(F.col("product_id").isNotNull() & F.col("product_title").isNotNull())
        .groupBy("product_id", "product_title")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return (
        per_title.groupBy("product_id")
        .agg(
            F.count(F.lit(1)).alias("n_titles"),
            F.sort_array(F.collect_list("product_title")).alias("titles"),
            F.sum("n").alias("n_reviews"),
        )
        .where(F.col("n_titles") > 1)
    )


PRODUCT_TITLE_VARIANTS_DUCKDB = """
WITH t AS (
  SELECT decode(product_id) AS product_id, decode(product_title) AS title, count(*) AS n
  FROM product_reviews WHERE product_id IS NOT NULL AND product_title IS NOT NULL GROUP BY 1, 2
)
SELECT product_id, count(*) AS n_titles, list_sort(list(title)) AS titles, sum(n)::BIGINT AS n_reviews
FROM t GROUP BY 1 HAVING count(*) > 1
"""


def product_rating_drift(reviews: DataFrame, min_move: float = 0.5, min_rated: int = 10) -> DataFrame:
    """Products whose monthly mean rating moved by more than ``min_move`` stars since the month before.

    Both months need at least ``min_rated`` rated reviews.  Months are compared
    by their rounded means, and never across a gap.
    """
    monthly = (
        filter_not_null(reviews, "product_id")
        .groupBy("product_id", F.trunc("review_date", "month").alias("month"))
        .agg(F.count("star_rating").alias("n_rated"), rounded_rating())
        .where(F.col("n_rated") >= min_rated)
    )
    before = F.lag(F.struct("month", "n_rated", "avg_rating")).over(Window.partitionBy("product_id").orderBy("month"))
    change = F.round(F.col("avg_rating") - F.col("before.avg_rating"), 2)
    return (
        monthly.withColumn("before", before)
        .where((F.add_months("before.month", 1) == F.col("month")) & (F.abs(change) > min_move))
        .select(
            "product_id",
            "month",
            F.col("before.n_rated").alias("previous_n_rated"),
            "n_rated",
            F.col("before.avg_rating").alias("previous_avg_rating"),
            "avg_rating",
            change.alias("change"),
        )
    )


PRODUCT_RATING_DRIFT_DUCKDB = f"""
WITH m AS (
  SELECT decode(product_id) AS product_id, date_trunc('month', review_date)::DATE AS month,
         count(star_rating) AS n_rated, {AVG_RATING} AS avg_rating
  FROM product_reviews WHERE product_id IS NOT NULL GROUP BY 1, 2
)
SELECT b.product_id, b.month, a.n_rated AS previous_n_rated, b.n_rated,
       a.avg_rating AS previous_avg_rating, b.avg_rating, round(b.avg_rating - a.avg_rating, 2) AS change
FROM m a JOIN m b ON a.product_id = b.product_id AND b.month = a.month + INTERVAL 1 MONTH
WHERE a.n_rated >= 10 AND b.n_rated >= 10 AND abs(round(b.avg_rating - a.avg_rating, 2)) > 0.5
"""


def best_products_by_category(reviews: DataFrame, k: int = 10, imaginary: int = 20) -> DataFrame:
    """The ``k`` best-rated products of each category, few ratings counting for little.

    Every product starts with ``imaginary`` ratings at its category's mean, so
    that a handful of five-star reviews cannot beat a long good record.
    """
    per_product = (
        reviews.where("product_category is not null and product_id is not null and star_rating is not null")
        .groupBy("product_category", "product_id", "product_title")
        .agg(F.count("*").alias("n_rated"), F.sum("star_rating").alias("stars"))
        .groupBy("product_category", "product_id")
        .agg(F.max("product_title").alias("product_title"), F.sum("n_rated").alias("n_rated"), F.sum("stars").alias("stars"))
    )
    per_category = per_product.groupBy("product_category").agg(
        F.sum("n_rated").cast("decimal(18,0)").alias("n_all"), F.sum("stars").cast("decimal(18,0)").alias("all_stars")
    )
    # Both sides of the quotient are whole numbers, so the score is rounded from its exact value.
    above = F.col("stars") * F.col("n_all") + imaginary * F.col("all_stars")
    below = F.col("n_all") * (F.col("n_rated") + imaginary)
    scored = (
        per_product.join(per_category, "product_category")
        .withColumns({"above": above.cast("decimal(32,0)"), "below": below.cast("decimal(32,0)")})
        .withColumn("score", F.expr("(20000 * above + below) div (2 * below)") / 10000)
    )
    best = Window.partitionBy("product_category").orderBy(F.desc("score"), F.desc("n_rated"), "product_id")
    return (
        scored.withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= k)
        .select(
            "product_category",
            "rank",
            "product_id",
            "product_title",
            "n_rated",
            rounded_ratio(F.col("stars"), F.col("n_rated"), 2).alias("avg_rating"),
            "score",
        )
    )


BEST_PRODUCTS_BY_CATEGORY_DUCKDB = f"""
WITH rated AS (
    SELECT decode(product_category) AS product_category, decode(product_id) AS product_id,
        max(decode(product_title)) AS product_title, count(*) AS n_rated, sum(star_rating) AS stars
    FROM product_reviews
    WHERE product_category IS NOT NULL AND product_id IS NOT NULL AND star_rating IS NOT NULL
    GROUP BY ALL
),
categories AS (SELECT product_category, sum(n_rated) AS n_all, sum(stars) AS all_stars FROM rated GROUP BY ALL),
scored AS (
    SELECT *, {half_up("stars * n_all + 20 * all_stars", "n_all * (n_rated + 20)", 10000)} AS score
    FROM rated JOIN categories USING (product_category)
)
SELECT product_category,
    row_number() OVER (PARTITION BY product_category ORDER BY score DESC, n_rated DESC, product_id) AS rank,
    product_id, product_title, n_rated, {half_up("stars", "n_rated", 100)} AS avg_rating, score
FROM scored QUALIFY rank <= 10
"""
