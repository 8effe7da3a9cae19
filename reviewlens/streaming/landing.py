"""Landing downloads processed as they are logged.

``streaming_fetch_audit`` appends one audit row per fetch through Spark's
file sink, whose commit log makes each micro-batch land exactly once even
when a batch is re-run after a failure.

``streaming_review_ingest`` loads the review rows of each path's first
readable download.  Each micro-batch:

1. audits its fetches and picks, per path, the readable fetch with the
   lowest (attempt, fetch_id);
2. keeps only picks that beat what the registry already holds for the path;
3. appends those files' review rows to the row log, tagged with a token
   unique to this write;
4. appends the picks, with the same token, to the registry.

The review table is the row log joined to the registry's current pick per
path and to one token per fetch, so a lower attempt that arrives late
replaces the rows of a higher one, and a batch written twice counts once.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.session import path_exists, stored
from reviewlens.sources.landing import audit_fetches, decode_fetch_rows, pick_fetches
from reviewlens.sources.parquet import REVIEW_COLUMNS


def streaming_fetch_audit(landing: DataFrame, output_path: str, checkpoint_path: str) -> DataFrame:
    """Append signature check and readable row count of every arriving fetch; return the audit table."""
    spark = landing.sparkSession
    audited = audit_fetches(landing).select(
        "fetch_id", "path", "signature_ok", "n_readable_rows"
    )
    query = (
        audited.writeStream.outputMode("append")
        .format("parquet")
        .option("path", output_path)
        .option("checkpointLocation", checkpoint_path)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if not path_exists(spark, output_path):
        return spark.createDataFrame([], audited.schema)
    return spark.read.parquet(output_path)


def _current_picks(registry: DataFrame) -> DataFrame:
    """Per path, the registered fetch with the lowest (attempt, fetch_id)."""
    return registry.groupBy("path").agg(
        F.min(F.struct("attempt", "fetch_id")).alias("pick")
    ).select("path", F.col("pick.attempt").alias("attempt"), F.col("pick.fetch_id").alias("fetch_id"))


def _ingest_batch(rows_path: str, registry_path: str):
    def ingest(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        audit = audit_fetches(batch).where("readable")
        picks = (
            audit.groupBy("path")
            .agg(F.min(F.struct("attempt", "fetch_id")).alias("pick"))
            .select(
                "path",
                F.col("pick.attempt").alias("attempt"),
                F.col("pick.fetch_id").alias("fetch_id"),
            )
        )
        if path_exists(spark, registry_path):
            held = _current_picks(spark.read.parquet(registry_path)).select(
                "path",
                F.col("attempt").alias("held_attempt"),
                F.col("fetch_id").alias("held_fetch_id"),
            )
            picks = picks.join(held, "path", "left").where(
                F.col("held_attempt").isNull()
                | (F.struct("attempt", "fetch_id") < F.struct("held_attempt", "held_fetch_id"))
            ).select("path", "attempt", "fetch_id")
        picks = picks.cache()
        try:
            if picks.isEmpty():
                return
            token = f"{batch_id}-{uuid.uuid4().hex}"
            chosen = pick_fetches(batch, picks)
            decode_fetch_rows(chosen).withColumn("write_token", F.lit(token)).write.mode(
                "append"
            ).parquet(rows_path)
            picks.withColumns(
                {"batch_id": F.lit(batch_id).cast("bigint"), "write_token": F.lit(token)}
            ).write.mode("append").parquet(registry_path)
        finally:
            picks.unpersist()

    return ingest


def current_reviews(rows: DataFrame, registry: DataFrame) -> DataFrame:
    """Rows of each path's current pick, from exactly one committed write of that fetch."""
    picks = _current_picks(registry).select("path", "fetch_id")
    one_write = registry.groupBy("fetch_id").agg(F.min("write_token").alias("write_token"))
    writes = stored(picks.join(one_write, "fetch_id").select("path", "fetch_id", "write_token"), "current-writes")
    current = rows.join(writes, ["path", "fetch_id", "write_token"], "left_semi")
    return current.select("path", "fetch_id", *REVIEW_COLUMNS)


def streaming_review_ingest(
    landing: DataFrame, rows_path: str, registry_path: str, checkpoint_path: str
) -> DataFrame:
    """Load reviews from every arriving landing download; return the current review table."""
    spark = landing.sparkSession
    query = (
        landing.writeStream.foreachBatch(_ingest_batch(rows_path, registry_path))
        .option("checkpointLocation", checkpoint_path)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if not (path_exists(spark, rows_path) and path_exists(spark, registry_path)):
        schema = decode_fetch_rows(landing.sparkSession.createDataFrame([], landing.schema)).schema
        return spark.createDataFrame([], schema)
    return current_reviews(spark.read.parquet(rows_path), spark.read.parquet(registry_path))
