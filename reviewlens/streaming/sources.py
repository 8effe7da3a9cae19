"""File-stream readers for review, trip and landing folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reviewlens.sources.parquet import REVIEW_SCHEMA


def _stream(
    spark: SparkSession,
    schema,
    source_dir: str,
    pattern: str,
    max_files_per_trigger: int | None,
) -> DataFrame:
    reader = spark.readStream.schema(schema).option("pathGlobFilter", pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir)


def review_stream(
    spark: SparkSession,
    source_dir: str,
    pattern: str = "*.parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Review files arriving in ``source_dir`` (names matching ``pattern``), text decoded."""
    return _stream(spark, REVIEW_SCHEMA, source_dir, pattern, max_files_per_trigger)


def table_stream(
    spark: SparkSession,
    source_dir: str,
    pattern: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Files of any table arriving in ``source_dir``; the schema is taken from the files present.

    Binary columns are decoded as text only for review files; other tables
    keep their stored types (landing ``content`` must stay binary).
    """
    schema = spark.read.option("pathGlobFilter", pattern).parquet(source_dir).schema
    return _stream(spark, schema, source_dir, pattern, max_files_per_trigger)



