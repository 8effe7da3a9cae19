"""Reviews per review day over a stream, with a bound on lateness.

Lateness is judged by delivery.  A call takes all files that arrived since the
call before it; a review is late when an earlier, finished call already
delivered a review dated more than ``lateness_days`` after it.  Reviews that
arrive together are never late to each other, so how the files fall into
micro-batches does not matter.

Every micro-batch appends its counts per day and its late rows to tables under
the output folder, marked with the batch and the attempt.  Only a batch's last
attempt counts, so a batch that runs again after a failure changes nothing.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.session import path_exists

DEFAULT_LATENESS_DAYS = 30


def _last_attempts(spark: SparkSession, path: str) -> DataFrame | None:
    """The rows of a batch log, without those of attempts that were run again."""
    if not path_exists(spark, path):
        return None
    log = spark.read.parquet(path)
    last = log.groupBy("batch_id").agg(F.max("attempt").alias("attempt"))
    return log.join(last, ["batch_id", "attempt"], "left_semi").drop("batch_id", "attempt")


def _oldest_accepted(spark: SparkSession, output_path: str, lateness_days: int):
    """The earliest review date that is not late; null before the first finished call."""
    if not path_exists(spark, f"{output_path}/deliveries"):
        return None
    return (
        spark.read.parquet(f"{output_path}/deliveries")
        .agg(F.date_sub(F.max("newest"), lateness_days))
        .first()[0]
    )


def late_rows(spark: SparkSession, output_path: str) -> DataFrame | None:
    """The reviews set aside as late so far; ``None`` before the first call."""
    return _last_attempts(spark, f"{output_path}/late")


def windowed_daily_reviews(
    reviews: DataFrame, output_path: str, checkpoint_path: str, lateness_days: int = DEFAULT_LATENESS_DAYS
) -> DataFrame:
    """Bring the per-day counts up to date with every file present and return them.

    Late reviews are not counted but kept, see :func:`late_rows`.  Call again
    with the same paths to take in the files that arrived since.
    """
    spark = reviews.sparkSession
    oldest = _oldest_accepted(spark, output_path, lateness_days)
    # A review without a date is never late.
    is_late = F.lit(False) if oldest is None else F.coalesce(F.col("review_date") < F.lit(oldest), F.lit(False))

    def append(batch: DataFrame, batch_id: int) -> None:
        stamp = f"{datetime.now(timezone.utc).isoformat()} {uuid.uuid4().hex}"
        marks = {"batch_id": F.lit(batch_id).cast("bigint"), "attempt": F.lit(stamp)}
        batch.where(is_late).withColumns(marks).write.mode("append").parquet(f"{output_path}/late")
        (
            batch.where(~is_late)
            .groupBy("review_date")
            .agg(F.count(F.lit(1)).alias("n_reviews"))
            .withColumns(marks)
            .write.mode("append")
            .parquet(f"{output_path}/counts")
        )

    (
        reviews.writeStream.foreachBatch(append)
        .option("checkpointLocation", checkpoint_path)
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )
    counts = _last_attempts(spark, f"{output_path}/counts")
    if counts is None:
        return spark.createDataFrame([], "review_date date, n_reviews bigint")
    counts.agg(F.max("review_date").alias("newest")).write.mode("append").parquet(f"{output_path}/deliveries")
    return counts.groupBy("review_date").agg(F.sum("n_reviews").alias("n_reviews")).orderBy("review_date")
