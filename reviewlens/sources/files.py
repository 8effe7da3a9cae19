"""Audits of Parquet files before a job relies on them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from reviewlens.sources import file_checks

cloudpickle.register_pickle_by_value(file_checks)


def _as_uri(path: str) -> str:
    return f"file://{path}" if path.startswith("/") else path


def _listed(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """The files as rows, spread over the cluster."""
    names = spark.createDataFrame([(_as_uri(p),) for p in paths], "file_name string")
    return names.repartition(max(1, min(len(paths), spark.sparkContext.defaultParallelism)))


def audit_parquet_signatures(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Per file: ``(file_name, size, signature_ok)``, reading 8 bytes of each on the executors.

    ``signature_ok`` holds when the file exists, has at least 8 bytes and
    starts and ends with ``PAR1``.  Whole files are never loaded, so the
    check costs the same for a 10 KB and a 10 GB file.
    """
    return _listed(spark, paths).mapInArrow(
        file_checks.signature_batches,
        T.StructType(
            [
                T.StructField("file_name", T.StringType()),
                T.StructField("size", T.LongType()),
                T.StructField("signature_ok", T.BooleanType()),
            ]
        ),
    )


def audit_parquet_readable(
    spark: SparkSession, paths: Sequence[str], schema: T.StructType
) -> DataFrame:
    """Per file: rows that decode in all columns of ``schema``; 0 when it is missing or damaged.

    Whole files are read, a row group at a time, on the executors: a count from
    the footers alone would miss damaged pages.
    """
    return _listed(spark, paths).mapInArrow(
        file_checks.readable_batches(schema.names), "file_name string, n_readable_rows long"
    )
