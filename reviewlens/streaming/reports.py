"""Running reports kept current while files arrive.

The aggregation state holds one small row per key (category, rating or
passenger count), so it stays bounded however much data flows through.
Each micro-batch emits the complete result, and the sink swaps it in with a
safe replace, so the output table always holds a whole, consistent report
and re-running a batch after a failure rewrites the same rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reviewlens.functions import count_rows
from reviewlens.operators.ratings import category_rating_aggregate
from reviewlens.session import path_exists
from reviewlens.sinks import replace_parquet


def _complete_result_sink(output_path: str) -> Callable[[DataFrame, int], None]:
    """foreachBatch body that stores each complete result at ``output_path``."""
    state = {"written": False}

    def write(batch: DataFrame, batch_id: int) -> None:
        replace_parquet(batch, output_path, drop_replaced=state["written"])
        state["written"] = True

    return write


def run_complete_report(
    aggregated: DataFrame,
    output_path: str,
    checkpoint_path: str,
    query_name: str | None = None,
) -> StreamingQuery:
    """Start a streaming aggregate that rewrites ``output_path`` after every micro-batch.

    Processes all files present, then stops; call again with the same
    ``checkpoint_path`` to pick up files that arrived since.
    """
    writer = (
        aggregated.writeStream.outputMode("complete")
        .foreachBatch(_complete_result_sink(output_path))
        .option("checkpointLocation", checkpoint_path)
        .trigger(availableNow=True)
    )
    if query_name:
        writer = writer.queryName(query_name)
    return writer.start()


def _finish(spark: SparkSession, query: StreamingQuery, output_path: str, empty: DataFrame):
    query.awaitTermination()
    if not path_exists(spark, output_path):
        return empty
    return spark.read.parquet(output_path)


def category_ratings_state(reviews: DataFrame) -> DataFrame:
    """Streaming aggregate of mean rating and review count per non-null category.

    The same aggregate as the batch report, so both give the same rows.
    """
    return category_rating_aggregate(reviews)


def rating_distribution_state(reviews: DataFrame) -> DataFrame:
    """Streaming aggregate of reviews per star rating, null included."""
    return reviews.groupBy("star_rating").agg(count_rows())


def trips_by_passengers_state(trips: DataFrame) -> DataFrame:
    """Streaming aggregate of trips per passenger count, null included."""
    return trips.groupBy("passenger_count").agg(F.count(F.lit(1)).alias("n_trips"))


def stream_report(
    stream: DataFrame,
    build: Callable[[DataFrame], DataFrame],
    output_path: str,
    checkpoint_path: str,
) -> DataFrame:
    """Bring a running report up to date with every file present and return the stored result."""
    spark = stream.sparkSession
    aggregated = build(stream)
    query = run_complete_report(aggregated, output_path, checkpoint_path)
    empty = spark.createDataFrame([], aggregated.schema)
    return _finish(spark, query, output_path, empty)


def streaming_category_ratings(stream: DataFrame, output_path: str, checkpoint_path: str) -> DataFrame:
    """Category ratings kept current over a review stream; returns the stored report by category."""
    return stream_report(stream, category_ratings_state, output_path, checkpoint_path).orderBy(
        "product_category"
    )


def streaming_rating_distribution(stream: DataFrame, output_path: str, checkpoint_path: str) -> DataFrame:
    """Reviews per star rating kept current over a review stream."""
    return stream_report(stream, rating_distribution_state, output_path, checkpoint_path).orderBy(
        F.asc_nulls_first("star_rating")
    )


def streaming_trips_by_passengers(stream: DataFrame, output_path: str, checkpoint_path: str) -> DataFrame:
    """Trips per passenger count kept current over a trip stream."""
    return stream_report(stream, trips_by_passengers_state, output_path, checkpoint_path).orderBy(
        F.desc("n_trips"), F.asc_nulls_first("passenger_count")
    )
