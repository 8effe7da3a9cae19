"""Alerts for products that suddenly get many reviews, kept right while files arrive.

Copies of a review are dropped by Spark's own streaming state, so every review
is counted by one micro-batch.  A batch appends its counts per product and day
to a log and judges the products that it touched anew, over all their days.
The latest judgement of a product replaces its earlier ones: late reviews can
thus raise, correct or withdraw an alert.  A batch that runs again after a
failure is a further attempt under the same number, and only the last attempt
of a batch counts.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reviewlens.session import path_exists

USUAL_DAYS = 28
MIN_REVIEWS = 5
TIMES_USUAL = 3
ALERTS = "product_id string, review_date date, n_reviews bigint, n_previous bigint"


def burst_days(daily: DataFrame) -> DataFrame:
    """Days of ``daily(product_id, review_date, n_reviews)`` with far more reviews than the 28 days before."""
    day = F.datediff("review_date", F.lit("1970-01-01").cast("date"))
    before = Window.partitionBy("product_id").orderBy(day).rangeBetween(-USUAL_DAYS, -1)
    return daily.withColumn("n_previous", F.coalesce(F.sum("n_reviews").over(before), F.lit(0))).where(
        (F.col("n_reviews") >= MIN_REVIEWS) & (USUAL_DAYS * F.col("n_reviews") > TIMES_USUAL * F.col("n_previous"))
    )


def _counted(spark: SparkSession, output_path: str) -> DataFrame:
    """The counts of every batch, each from its last attempt."""
    log = spark.read.parquet(f"{output_path}/counts")
    last = log.groupBy("batch_id").agg(F.max("attempt").alias("attempt"))
    return log.join(F.broadcast(last), ["batch_id", "attempt"], "left_semi")


def current_alerts(spark: SparkSession, output_path: str) -> DataFrame:
    """The alerts that stand after all batches so far."""
    if not path_exists(spark, f"{output_path}/judged"):
        return spark.createDataFrame([], ALERTS)
    judged = spark.read.parquet(f"{output_path}/judged")
    latest = judged.groupBy("product_id").agg(F.max_by("alerts", F.struct("batch_id", "attempt")).alias("alerts"))
    return latest.select("product_id", F.inline("alerts"))


def review_burst_alerts(reviews: DataFrame, output_path: str, checkpoint_path: str) -> DataFrame:
    """Take in every review file present and return the alerts that stand.

    ``reviews`` is a stream.  An alert is a product and day with at least five
    reviews and more than three times the daily mean of the 28 days before.
    Call again with the same paths to take in files that arrived since; a
    stopped run goes on where it was.  Reviews without a product are left out.
    """
    spark = reviews.sparkSession

    def judge(batch: DataFrame, batch_id: int) -> None:
        attempt = f"{datetime.now(timezone.utc).isoformat()} {uuid.uuid4().hex}"
        marks = {"batch_id": F.lit(batch_id).cast("bigint"), "attempt": F.lit(attempt)}
        daily = batch.groupBy("product_id", "review_date").agg(F.count("*").alias("n_reviews"))
        daily.withColumns(marks).write.mode("append").parquet(f"{output_path}/counts")
        counts = _counted(spark, output_path)
        touched = counts.where(F.col("batch_id") == batch_id).select("product_id").distinct()
        days = (
            counts.join(touched, "product_id", "left_semi")
            .groupBy("product_id", "review_date")
            .agg(F.sum("n_reviews").alias("n_reviews"))
        )
        # A product without a burst gets an empty list, which withdraws its earlier alerts.
        alerts = burst_days(days).groupBy("product_id").agg(
            F.collect_list(F.struct("review_date", "n_reviews", "n_previous")).alias("alerts")
        )
        empty = F.array().cast("array<struct<review_date:date,n_reviews:bigint,n_previous:bigint>>")
        (
            touched.join(alerts, "product_id", "left")
            .select("product_id", F.coalesce("alerts", empty).alias("alerts"))
            .withColumns(marks)
            .write.mode("append")
            .parquet(f"{output_path}/judged")
        )

    (
        reviews.where("product_id is not null")
        .select("review_id", "product_id", "review_date")
        .dropDuplicates(["review_id"])
        .writeStream.foreachBatch(judge)
        .option("checkpointLocation", checkpoint_path)
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )
    return current_alerts(spark, output_path)


REVIEW_BURST_ALERTS_DUCKDB = """
WITH reviews AS (
    SELECT DISTINCT review_id, decode(product_id) AS product_id, review_date
    FROM product_reviews
    WHERE product_id IS NOT NULL
),
daily AS (
    SELECT product_id, review_date, count(*) AS n_reviews FROM reviews GROUP BY ALL
),
judged AS (
    SELECT *, coalesce(sum(n_reviews) OVER (
        PARTITION BY product_id ORDER BY review_date
        RANGE BETWEEN INTERVAL 28 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING), 0)::BIGINT AS n_previous
    FROM daily
)
SELECT product_id, review_date, n_reviews, n_previous
FROM judged
WHERE n_reviews >= 5 AND 28 * n_reviews > 3 * n_previous
"""
