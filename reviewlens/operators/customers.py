"""Customer and verified-purchase reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewlens.functions import count_rows, rounded_rating, rounded_ratio
from reviewlens.operators.duckdb_sql import AVG_RATING, half_up
from reviewlens.operators.filters import filter_not_null
from reviewlens.session import stored


def all_customer_review_counts(reviews: DataFrame) -> DataFrame:
    """Review count for every non-null customer."""
    return (
        filter_not_null(reviews, "customer_id")
        .groupBy("customer_id")
        .agg(count_rows())
    )


ALL_CUSTOMER_REVIEW_COUNTS_DUCKDB = """
SELECT customer_id, count(*) AS n_reviews
FROM product_reviews
WHERE customer_id IS NOT NULL
GROUP BY customer_id
"""


def reviews_per_customer(reviews: DataFrame, n: int | None = 20) -> DataFrame:
    """Review counts of the ``n`` customers with the lowest IDs (all when ``n`` is None)."""
    ordered = all_customer_review_counts(reviews).orderBy("customer_id")
    return ordered if n is None else ordered.limit(n)


REVIEWS_PER_CUSTOMER_DUCKDB = ALL_CUSTOMER_REVIEW_COUNTS_DUCKDB + (
    "ORDER BY customer_id\nLIMIT 20\n"
)


def top_customers(reviews: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most active customers, lowest ID first among equals."""
    return (
        all_customer_review_counts(reviews)
        .orderBy(F.desc("n_reviews"), "customer_id")
        .limit(k)
    )


TOP_CUSTOMERS_DUCKDB = ALL_CUSTOMER_REVIEW_COUNTS_DUCKDB + (
    "ORDER BY n_reviews DESC, customer_id\nLIMIT 10\n"
)


def customer_activity_summary(reviews: DataFrame) -> DataFrame:
    """Per customer: reviews, distinct products, verified reviews, mean rating and active period."""
    return (
        filter_not_null(reviews, "customer_id")
        .groupBy("customer_id")
        .agg(
            count_rows(),
            F.count_distinct("product_id").alias("n_products"),
            F.count(F.when(F.col("verified_purchase"), F.lit(1))).alias("n_verified"),
            rounded_rating(),
            F.min("review_date").alias("first_review_date"),
            F.max("review_date").alias("last_review_date"),
        )
    )


CUSTOMER_ACTIVITY_SUMMARY_DUCKDB = f"""
SELECT customer_id, count(*) AS n_reviews, count(DISTINCT product_id) AS n_products,
       count(*) FILTER (WHERE verified_purchase) AS n_verified,
       {AVG_RATING} AS avg_rating,
       min(review_date) AS first_review_date, max(review_date) AS last_review_date
FROM product_reviews
WHERE customer_id IS NOT NULL
GROUP BY customer_id
"""


def _verified_ratings(reviews: DataFrame) -> DataFrame:
    return (
        filter_not_null(reviews, "verified_purchase")
        .groupBy("verified_purchase")
        .agg(count_rows(), rounded_rating())
    )


def verified_ratings(reviews: DataFrame) -> DataFrame:
    """Review count and mean rating of unverified and verified purchases, false first."""
    return _verified_ratings(reviews).orderBy("verified_purchase")


VERIFIED_RATINGS_DUCKDB = f"""
SELECT verified_purchase, count(*) AS n_reviews, {AVG_RATING} AS avg_rating
FROM product_reviews
WHERE verified_purchase IS NOT NULL
GROUP BY verified_purchase
ORDER BY verified_purchase
"""


def verified_verdict(reviews: DataFrame) -> DataFrame:
    """Whether verified purchases rate higher, lower or equal, from the rounded means.

    Always one row; ``insufficient_data`` when either mean is missing.
    """
    means = _verified_ratings(reviews).agg(
        F.max(F.when(F.col("verified_purchase"), F.col("avg_rating"))).alias(
            "verified_avg"
        ),
        F.max(F.when(~F.col("verified_purchase"), F.col("avg_rating"))).alias(
            "unverified_avg"
        ),
    )
    diff = F.col("verified_avg") - F.col("unverified_avg")
    return means.select(
        "verified_avg",
        "unverified_avg",
        F.when(diff > 0, "higher")
        .when(diff < 0, "lower")
        .when(diff == 0, "equal")
        .otherwise("insufficient_data")
        .alias("verdict"),
    )


VERIFIED_VERDICT_DUCKDB = f"""
WITH v AS (
  SELECT verified_purchase, {AVG_RATING} AS avg_rating
  FROM product_reviews WHERE verified_purchase IS NOT NULL
  GROUP BY verified_purchase
), m AS (
  SELECT max(avg_rating) FILTER (WHERE verified_purchase) AS verified_avg,
         max(avg_rating) FILTER (WHERE NOT verified_purchase) AS unverified_avg
  FROM v
)
SELECT verified_avg, unverified_avg,
       CASE WHEN verified_avg > unverified_avg THEN 'higher'
            WHEN verified_avg < unverified_avg THEN 'lower'
            WHEN verified_avg = unverified_avg THEN 'equal'
            ELSE 'insufficient_data' END AS verdict
FROM m
"""


def customer_rating_bias(reviews: DataFrame) -> DataFrame:
    """How each customer's ratings compare with the mean rating of the products they rated.

    One row per customer with at least one rated review of a known product:
    ``n_rated``, the customer's mean rating, the mean over those reviews of
    each product's overall mean rating, and ``bias`` (their difference), all
    rounded to 2 decimals.  A negative bias marks a habitually harsh rater.

    Reviews are first reduced to one partial row per (customer, product), so
    a product reviewed by many customers contributes one row per customer,
    not per review.  The per-product means are stored first, so Spark picks
    the join by their real size; where it shuffles, adaptive execution splits
    a hot product's partition.
    """
    rated = reviews.where(
        F.col("star_rating").isNotNull()
        & F.col("product_id").isNotNull()
        & F.col("customer_id").isNotNull()
    )
    product_means = (
        filter_not_null(reviews.where(F.col("star_rating").isNotNull()), "product_id")
        .groupBy("product_id")
        .agg(F.avg("star_rating").alias("product_mean"))
    )
    pairs = rated.groupBy("customer_id", "product_id").agg(
        F.sum("star_rating").alias("rating_sum"), F.count(F.lit(1)).alias("n")
    )
    per_customer = (
        pairs.join(stored(product_means, "product-means"), "product_id")
        .groupBy("customer_id")
        .agg(
            F.sum("n").alias("n_rated"),
            F.sum("rating_sum").alias("rating_sum"),
            F.sum(F.col("n") * F.col("product_mean")).alias("product_mean_sum"),
        )
    )
    mean = F.col("rating_sum") / F.col("n_rated")
    product_mean = F.col("product_mean_sum") / F.col("n_rated")
    return per_customer.select(
        "customer_id",
        "n_rated",
        F.round(mean, 2).alias("avg_rating"),
        F.round(product_mean, 2).alias("avg_product_rating"),
        F.round(mean - product_mean, 2).alias("bias"),
    )


def customer_retention(reviews: DataFrame) -> DataFrame:
    """Per month of first review and months since: customers still writing, and their share of the cohort.

    A customer's months are gathered in one set, which holds few values
    however much they wrote, so reviews are shuffled once.
    """
    months = (
        filter_not_null(reviews, "customer_id")
        .groupBy("customer_id")
        .agg(F.collect_set(F.trunc("review_date", "month")).alias("months"))
        .select(F.array_min("months").alias("cohort_month"), F.explode("months").alias("month"))
    )
    since = 12 * (F.year("month") - F.year("cohort_month")) + F.month("month") - F.month("cohort_month")
    counts = months.groupBy("cohort_month", since.alias("months_since")).agg(F.count(F.lit(1)).alias("n_customers"))
    # Every customer writes in their first month, so that month counts the whole cohort.
    size = F.max(F.when(F.col("months_since") == 0, F.col("n_customers"))).over(Window.partitionBy("cohort_month"))
    return counts.withColumn("cohort_size", size).withColumn("retention", rounded_ratio("n_customers", "cohort_size"))


CUSTOMER_RETENTION_DUCKDB = f"""
WITH m AS (
  SELECT DISTINCT customer_id, date_trunc('month', review_date)::DATE AS month
  FROM product_reviews WHERE customer_id IS NOT NULL
), c AS (SELECT customer_id, min(month) AS cohort_month FROM m GROUP BY 1),
s AS (SELECT cohort_month, count(*) AS cohort_size FROM c GROUP BY 1)
SELECT cohort_month, date_diff('month', cohort_month, month)::INT AS months_since, count(*) AS n_customers,
       any_value(cohort_size) AS cohort_size,
       {half_up("count(*)", "any_value(cohort_size)", 10000)} AS retention
FROM m JOIN c USING (customer_id) JOIN s USING (cohort_month)
GROUP BY 1, 2
"""


def suspicious_reviewers(reviews: DataFrame, min_products: int = 3) -> DataFrame:
    """Days on which a customer reviewed many products all alike: with the same stars, or with copied bodies.

    One row per customer and day with at least ``min_products`` products.
    ``star_rating`` is set where every review of the day carries that rating;
    ``n_copied`` counts reviews whose body repeats another one of the day.
    Blank bodies are not copies, and a re-delivered review counts once.
    """
    body = F.when(F.trim("review_body") != "", F.xxhash64("review_body"))
    once = (
        reviews.where(F.col("customer_id").isNotNull() & F.col("product_id").isNotNull())
        # Hashes stand for the bodies, so that no text is shuffled.
        .select("customer_id", "review_date", "review_id", "product_id", "star_rating", body.alias("body"))
        .distinct()
    )
    same_stars = (F.min("star_rating") == F.max("star_rating")) & (F.count("star_rating") == F.count(F.lit(1)))
    return (
        once.groupBy("customer_id", "review_date")
        .agg(
            F.count_distinct("product_id").alias("n_products"),
            count_rows(),
            F.when(same_stars, F.min("star_rating")).alias("star_rating"),
            (F.count("body") - F.count_distinct("body")).alias("n_copied"),
        )
        .where((F.col("n_products") >= min_products) & (F.col("star_rating").isNotNull() | (F.col("n_copied") > 0)))
    )


SUSPICIOUS_REVIEWERS_DUCKDB = """
WITH r AS (
  SELECT DISTINCT customer_id, review_date, review_id, product_id, star_rating,
         CASE WHEN trim(review_body::VARCHAR) <> '' THEN review_body END AS body
  FROM product_reviews WHERE customer_id IS NOT NULL AND product_id IS NOT NULL
), d AS (
  SELECT customer_id, review_date, count(DISTINCT product_id) AS n_products, count(*) AS n_reviews,
         CASE WHEN min(star_rating) = max(star_rating) AND count(star_rating) = count(*)
              THEN min(star_rating) END AS star_rating,
         count(body) - count(DISTINCT body) AS n_copied
  FROM r GROUP BY customer_id, review_date
)
SELECT * FROM d WHERE n_products >= 3 AND (star_rating IS NOT NULL OR n_copied > 0)
"""
