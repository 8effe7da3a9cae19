"""Reports over the review text itself, read whole.

Bodies carry ``<br />`` line breaks from the original export; they are
turned back into a space before words are counted.  A word is a run of
characters other than ASCII whitespace.  Everything runs as built-in string
functions inside the JVM, one pass of each regular expression per body.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlens.functions import count_rows, rounded_rating

# Line-break markup as it appears in exported bodies (<br />, <br/>, <BR>).
LINE_BREAK = r"(?i)<br\s*/?>"


def word_count(col: str = "review_body") -> Column:
    """Words in the text once line-break markup is removed; 0 for blank text, null for null."""
    return F.regexp_count(F.regexp_replace(F.col(col), LINE_BREAK, " "), F.lit(r"\S+"))


def review_length_by_rating(reviews: DataFrame) -> DataFrame:
    """Per star rating (null kept): reviews, reviews with a body, mean and longest body in words."""
    return (
        reviews.select("star_rating", word_count().alias("words"))
        .groupBy("star_rating")
        .agg(
            count_rows(),
            F.count("words").alias("n_with_body"),
            F.round(F.avg("words"), 2).alias("avg_words"),
            F.max("words").alias("max_words"),
        )
        .orderBy(F.asc_nulls_first("star_rating"))
    )


def copied_review_bodies(reviews: DataFrame) -> DataFrame:
    """Review bodies that appear word for word under more than one review_id.

    One row per such body: its SHA-256 (``body_hash``), its length in
    characters, the number of distinct reviews and customers carrying it,
    and the lowest review_id as an example.  Blank bodies are left out;
    re-delivered copies of one review count once.

    Reviews are grouped by the hash of the whole text, so no text is shuffled,
    and first reduced to one row per hash and review, whose copies are equal.
    """
    body = F.col("review_body")
    keyed = reviews.where(body.isNotNull() & (F.length(F.trim(body)) > 0)).select(
        "review_id",
        "customer_id",
        F.sha2(body, 256).alias("body_hash"),
        F.length(body).alias("body_chars"),
    )
    per_review = keyed.groupBy("body_hash", "review_id").agg(
        F.max("body_chars").alias("body_chars"), F.max("customer_id").alias("customer_id")
    )
    return (
        per_review.groupBy("body_hash")
        .agg(
            F.max("body_chars").alias("body_chars"),
            F.count(F.lit(1)).alias("n_reviews"),
            F.count_distinct("customer_id").alias("n_customers"),
            F.min("review_id").alias("example_review_id"),
        )
        .where(F.col("n_reviews") > 1)
    )


def word_ratings(reviews: DataFrame) -> DataFrame:
    """Every word of the review bodies with the reviews that use it and their mean rating.

    A word is a run of letters, combining marks and digits in lower case.  In
    exported bodies ``<br />`` stands for a space and ``&#34;`` for a quote.
    Bodies that are not valid UTF-8 are left out.
    """
    body = F.replace(F.replace("review_body", F.lit("<br />"), F.lit(" ")), F.lit("&#34;"), F.lit('"'))
    words = F.array_distinct(F.regexp_extract_all(F.lower(body), F.lit(r"[\p{L}\p{M}\p{Nd}]+"), F.lit(0)))
    return (
        reviews.where(F.is_valid_utf8("review_body"))
        .select(F.explode(words).alias("word"), "star_rating")
        .groupBy("word")
        .agg(count_rows(), rounded_rating())
    )
