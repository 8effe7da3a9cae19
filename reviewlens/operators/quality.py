"""Cleaning steps: re-delivered copies and rows from before the collection period."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.functions import count_rows
from reviewlens.operators.filters import filter_not_null
from reviewlens.sources.parquet import REVIEW_COLUMNS

# First day of the review collection period.
COLLECTION_START = dt.date(2015, 1, 1)


def dedupe_reviews(reviews: DataFrame) -> DataFrame:
    """One row per review_id; copies of a re-delivered review are identical, so any one serves.

    ``dropDuplicates`` plans as an aggregate with a partial step before the
    shuffle, so a review delivered many times is collapsed on the map side.
    """
    return reviews.dropDuplicates(["review_id"]).select(*REVIEW_COLUMNS)


def late_reviews(reviews: DataFrame, start: dt.date = COLLECTION_START) -> DataFrame:
    """Review rows dated before the collection period; repeats stay repeated."""
    return reviews.where(F.col("review_date") < F.lit(start))



# Review columns stored as text.
TEXT_COLUMNS = (
    "review_id",
    "marketplace",
    "product_id",
    "product_title",
    "product_category",
    "vine",
    "review_headline",
    "review_body",
)


def category_spelling_variants(reviews: DataFrame) -> DataFrame:
    """Categories spelled more than one way (case or surrounding spaces), with each spelling.

    Rows are first counted per exact spelling, so the grouping by the
    normalised name only sees one row per spelling; the spelling list of a
    category is bounded by its distinct spellings, not by its rows.
    """
    per_spelling = (
        filter_not_null(reviews, "product_category")
        .groupBy("product_category")
        .agg(count_rows())
    )
    return (
        per_spelling.groupBy(F.lower(F.trim("product_category")).alias("category_key"))
        .agg(
            F.count(F.lit(1)).alias("n_spellings"),
            F.sort_array(F.collect_list("product_category")).alias("spellings"),
            F.sum("n_reviews").alias("n_reviews"),
        )
        .where(F.col("n_spellings") > 1)
    )


CATEGORY_SPELLING_VARIANTS_DUCKDB = """
WITH s AS (
  SELECT decode(product_category) AS spelling, count(*) AS n
  FROM product_reviews WHERE product_category IS NOT NULL GROUP BY 1
)
SELECT lower(trim(spelling)) AS category_key, count(*) AS n_spellings,
       list_sort(list(spelling)) AS spellings, sum(n)::BIGINT AS n_reviews
FROM s GROUP BY 1 HAVING count(*) > 1
"""


def invalid_text_rows(reviews: DataFrame) -> DataFrame:
    """Review rows holding text that is not valid UTF-8, with the offending column names.

    Such values come from exports in a legacy single-byte encoding; they pass
    through every report unchanged, and this lists them for repair.
    """
    flagged = F.filter(
        F.array(*[F.when(~F.is_valid_utf8(c), F.lit(c)) for c in TEXT_COLUMNS]),
        lambda name: name.isNotNull(),
    )
    return reviews.select("review_id", flagged.alias("invalid_columns")).where(
        F.size("invalid_columns") > 0
    )


def reject_reasons(start: dt.date = COLLECTION_START):
    """Every reason to reject a review, as an array column; nulls never reject."""
    rules = {
        "invalid_text": ~reduce(lambda a, b: a & b, (F.coalesce(F.is_valid_utf8(c), F.lit(True)) for c in TEXT_COLUMNS)),
        "rating_out_of_range": ~F.col("star_rating").between(1, 5),
        "negative_votes": F.least("helpful_votes", "total_votes") < 0,
        "more_helpful_than_total": F.col("helpful_votes") > F.col("total_votes"),
        "before_period": F.col("review_date") < F.lit(start),
    }
    return F.array_compact(F.array(*(F.when(rule, F.lit(name)) for name, rule in rules.items())))


def category_spellings(reviews: DataFrame) -> DataFrame:
    """Per category, ignoring case and surrounding spaces, the spelling that most reviews have.

    Returns ``category_key, spelling``; of equally common spellings, the first
    in code point order.
    """
    trimmed = F.trim("product_category")
    return (
        filter_not_null(reviews, "product_category")
        .groupBy(trimmed.alias("spelling"))
        .agg(count_rows("n"))
        .groupBy(F.lower("spelling").alias("category_key"))
        .agg(F.min(F.struct(-F.col("n"), F.col("spelling").alias("spelling"))).alias("best"))
        .select("category_key", "best.spelling")
    )


def unify_categories(reviews: DataFrame, spellings: DataFrame) -> DataFrame:
    """``reviews`` with every category in the spelling that :func:`category_spellings` chose."""
    return (
        reviews.withColumn("category_key", F.lower(F.trim("product_category")))
        .join(spellings, "category_key", "left")
        .withColumn("product_category", F.col("spelling"))
        .select(*REVIEW_COLUMNS)
    )
