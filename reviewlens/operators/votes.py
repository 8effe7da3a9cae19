"""Helpful-vote reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.functions import rounded_ratio
from reviewlens.operators.duckdb_sql import half_up
from reviewlens.operators.filters import filter_not_null

VOTE_COLUMNS = ("helpful_votes", "total_votes")


def vote_summary(reviews: DataFrame) -> DataFrame:
    """Four rows (count, min, mean, max) for both vote columns, as doubles.

    One pass computes all eight figures; ``inline`` turns the single result
    row into the four report rows.
    """
    stats = reviews.agg(
        *[
            agg(c).alias(f"{name}_{c}")
            for c in VOTE_COLUMNS
            for name, agg in (
                ("count", F.count),
                ("min", F.min),
                ("mean", F.avg),
                ("max", F.max),
            )
        ]
    )
    return stats.select(
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(name).alias("summary"),
                        *[F.col(f"{name}_{c}").cast("double").alias(c) for c in VOTE_COLUMNS],
                    )
                    for name in ("count", "min", "mean", "max")
                ]
            )
        )
    )


VOTE_SUMMARY_DUCKDB = """
SELECT 'count' AS summary, CAST(count(helpful_votes) AS DOUBLE) AS helpful_votes,
       CAST(count(total_votes) AS DOUBLE) AS total_votes FROM product_reviews
UNION ALL
SELECT 'min', CAST(min(helpful_votes) AS DOUBLE), CAST(min(total_votes) AS DOUBLE) FROM product_reviews
UNION ALL
SELECT 'mean', CAST(sum(helpful_votes) AS DOUBLE) / count(helpful_votes),
       CAST(sum(total_votes) AS DOUBLE) / count(total_votes) FROM product_reviews
UNION ALL
SELECT 'max', CAST(max(helpful_votes) AS DOUBLE), CAST(max(total_votes) AS DOUBLE) FROM product_reviews
"""


def global_helpful_ratio(reviews: DataFrame) -> DataFrame:
    """Share of all votes that are helpful: a ratio of sums, not a mean of ratios."""
    return reviews.agg(
        rounded_ratio(F.sum("helpful_votes"), F.sum("total_votes")).alias(
            "helpful_ratio"
        )
    )


GLOBAL_HELPFUL_RATIO_DUCKDB = f"""
SELECT {half_up("sum(helpful_votes)", "sum(total_votes)", 10000)} AS helpful_ratio
FROM product_reviews
"""


def review_helpfulness(reviews: DataFrame) -> DataFrame:
    """Every review with votes, with helpful/total rounded to 4 decimals (not capped at 1)."""
    return reviews.where(F.col("total_votes") > 0).select(
        "review_id",
        "product_title",
        "review_headline",
        "helpful_votes",
        "total_votes",
        rounded_ratio(F.col("helpful_votes"), F.col("total_votes")).alias(
            "helpful_ratio"
        ),
    )


REVIEW_HELPFULNESS_DUCKDB = f"""
SELECT decode(review_id) AS review_id, decode(product_title) AS product_title,
       decode(review_headline) AS review_headline, helpful_votes, total_votes,
       {half_up("helpful_votes", "total_votes", 10000)} AS helpful_ratio
FROM product_reviews
WHERE total_votes > 0
"""


def top_reviews_by_ratio(reviews: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` voted reviews with the highest rounded ratio, more total votes first among equals."""
    return (
        review_helpfulness(reviews)
        .orderBy(
            F.desc_nulls_last("helpful_ratio"), F.desc("total_votes"), "review_id"
        )
        .limit(k)
    )


TOP_REVIEWS_BY_RATIO_DUCKDB = REVIEW_HELPFULNESS_DUCKDB + (
    "ORDER BY helpful_ratio DESC NULLS LAST, total_votes DESC, review_id\nLIMIT 10\n"
)


def top_reviews_by_votes(reviews: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` voted reviews with the most helpful votes, more total votes first among equals."""
    return (
        review_helpfulness(reviews)
        .orderBy(
            F.desc_nulls_last("helpful_votes"), F.desc("total_votes"), "review_id"
        )
        .limit(k)
    )


TOP_REVIEWS_BY_VOTES_DUCKDB = REVIEW_HELPFULNESS_DUCKDB + (
    "ORDER BY helpful_votes DESC NULLS LAST, total_votes DESC, review_id\nLIMIT 10\n"
)


def vote_anomalies(reviews: DataFrame) -> DataFrame:
    """Reviews whose votes contradict: more helpful than total votes, or a negative count."""
    h, t = F.col("helpful_votes"), F.col("total_votes")
    return reviews.where(
        h.isNotNull() & t.isNotNull() & ((h > t) | (h < 0) | (t < 0))
    ).select("review_id", "helpful_votes", "total_votes")


VOTE_ANOMALIES_DUCKDB = """
SELECT decode(review_id) AS review_id, helpful_votes, total_votes
FROM product_reviews
WHERE helpful_votes IS NOT NULL AND total_votes IS NOT NULL
  AND (helpful_votes > total_votes OR helpful_votes < 0 OR total_votes < 0)
"""


def category_helpfulness(reviews: DataFrame) -> DataFrame:
    """Vote sums and the helpful ratio per non-null category."""
    sums = (
        filter_not_null(reviews, "product_category")
        .groupBy("product_category")
        .agg(
            F.coalesce(F.sum("helpful_votes"), F.lit(0)).alias("helpful_sum"),
            F.coalesce(F.sum("total_votes"), F.lit(0)).alias("total_sum"),
        )
    )
    return sums.withColumn(
        "helpful_ratio", rounded_ratio(F.col("helpful_sum"), F.col("total_sum"))
    )


CATEGORY_HELPFULNESS_DUCKDB = f"""
SELECT decode(product_category) AS product_category,
       CAST(coalesce(sum(helpful_votes), 0) AS BIGINT) AS helpful_sum,
       CAST(coalesce(sum(total_votes), 0) AS BIGINT) AS total_sum,
       {half_up("coalesce(sum(helpful_votes), 0)", "coalesce(sum(total_votes), 0)", 10000)}
         AS helpful_ratio
FROM product_reviews
WHERE product_category IS NOT NULL
GROUP BY product_category
"""


def approx_vote_quantiles(reviews: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile and exact maximum of each vote column.

    ``percentile_approx`` keeps a mergeable sketch per partition, so the
    heavy tail costs one pass and a tiny shuffle; with ``accuracy`` 10000 the
    rank error is at most n/10000.
    """
    parts = []
    for c in VOTE_COLUMNS:
        q = F.percentile_approx(c, [0.5, 0.9, 0.99], accuracy)
        parts.append(
            F.struct(
                F.lit(c).alias("column"),
                F.count(c).alias("n_values"),
                q[0].alias("p50"),
                q[1].alias("p90"),
                q[2].alias("p99"),
                F.max(c).alias("max"),
            )
        )
    return reviews.agg(F.array(*parts).alias("rows")).select(F.inline("rows"))
