"""Full-text search over reviews: a stored inverted index, ranked by BM25.

The index has one row per word and review, filed in buckets by a hash of the
word.  A search reads only the buckets of its own words, so its cost depends
on how many reviews hold these words and not on the size of the corpus.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.operators.quality import dedupe_reviews
from reviewlens.session import hadoop_fs

BUCKETS = 32
# A bucket is written in slices of about so many words, and in this many at least, so that
# neither a large corpus nor a word that most reviews hold makes a task large.
SLICE_WORDS, LEAST_SLICES = 1 << 19, 4
WORD = r"[\p{L}\p{M}\p{Nd}]+"
# How soon repeats of a word stop counting, and how much long reviews are marked down.
SATURATION, LENGTH_WEIGHT = 1.2, 0.75


def words(text: Column) -> Column:
    """Runs of letters, combining marks and digits in lower case, repeats included."""
    return F.regexp_extract_all(F.lower(text), F.lit(WORD), F.lit(0))


def review_text() -> Column:
    """Headline and body with exported markup undone; a part that is null or not valid UTF-8 is empty."""
    parts = [F.when(F.is_valid_utf8(name), F.col(name)).otherwise("") for name in ("review_headline", "review_body")]
    text = F.replace(F.concat_ws(" ", *parts), F.lit("<br />"), F.lit(" "))
    return F.replace(text, F.lit("&#34;"), F.lit('"'))


def _bucket(word: Column) -> Column:
    return F.pmod(F.xxhash64(word), F.lit(BUCKETS)).cast("int")


def write_review_index(reviews: DataFrame, path: str) -> None:
    """Store the index of all reviews under the new folder ``path``; copies of a review count once."""
    texts = dedupe_reviews(reviews).select("review_id", "product_id", "star_rating", words(review_text()).alias("words"))
    spark = reviews.sparkSession
    sizes = texts.select(F.size("words").alias("n_words"))
    sizes.agg(F.count("*").alias("n_reviews"), F.avg("n_words").alias("avg_words")).write.parquet(f"{path}/totals")
    totals = spark.read.parquet(f"{path}/totals").first()
    n_words = totals["n_reviews"] * (totals["avg_words"] or 0)
    slices = max(LEAST_SLICES, math.ceil(n_words / BUCKETS / SLICE_WORDS))
    about = ["review_id", "product_id", "star_rating", "n_words"]
    (
        texts.withColumn("n_words", F.size("words"))
        .select(*about, F.explode("words").alias("word"))
        .withColumn("bucket", _bucket(F.col("word")))
        .withColumn("slice", (F.col("bucket") * slices + F.pmod(F.xxhash64("review_id"), F.lit(slices))).cast("int"))
        # The rows of a slice stay together, so counting them needs no further shuffle.
        .repartitionById(BUCKETS * slices, "slice")
        .groupBy("slice", "bucket", "word", *about)
        .agg(F.count("*").alias("n_here"))
        .drop("slice")
        .sortWithinPartitions("bucket", "word")  # lets a search skip row groups without its words
        .write.partitionBy("bucket")
        .parquet(f"{path}/words")
    )
    # Written last: an index without this mark is incomplete.
    fs, mark = hadoop_fs(spark, f"{path}/_COMPLETE")
    fs.create(mark).close()


def search_index(spark: SparkSession, path: str, query: str) -> DataFrame:
    """Reviews that hold at least one word of ``query``, best match first.

    Rare words weigh more than common ones, repeats add ever less, and long
    reviews are marked down.  A query without words finds nothing.
    """
    fs, mark = hadoop_fs(spark, f"{path}/_COMPLETE")
    if not fs.exists(mark):
        raise FileNotFoundError(f"no complete index at {path}")
    asked = spark.range(1).select(F.explode(F.array_distinct(words(F.lit(query)))).alias("word"))
    asked = [(r["word"], r["bucket"]) for r in asked.select("word", _bucket(F.col("word")).alias("bucket")).collect()]
    found = spark.read.parquet(f"{path}/words").where(
        F.col("bucket").isin([bucket for _, bucket in asked]) & F.col("word").isin([word for word, _ in asked])
    )
    totals = spark.read.parquet(f"{path}/totals").first()
    holders = found.groupBy("word").agg(F.count("*").alias("n_holding"))  # one row per word of the query
    rarity = F.log(1 + (totals["n_reviews"] - F.col("n_holding") + 0.5) / (F.col("n_holding") + 0.5))
    length = 1 - LENGTH_WEIGHT + LENGTH_WEIGHT * F.col("n_words") / (totals["avg_words"] or 1.0)
    weight = rarity * (SATURATION + 1) * F.col("n_here") / (F.col("n_here") + SATURATION * length)
    return (
        found.join(F.broadcast(holders), "word")
        .groupBy("review_id")
        .agg(F.first("product_id").alias("product_id"), F.first("star_rating").alias("star_rating"), F.sum(weight).alias("score"))
        .orderBy(F.desc("score"), "review_id")
    )
