"""Parquet scans.

Review exports store text as Parquet ``binary`` without a UTF-8 annotation.
Rather than flipping the session-wide ``spark.sql.parquet.binaryAsString``
switch (which other readers in the same session would feel, and which has no
effect on files that Spark wrote), the text columns are decoded per read: the
footer schema is read once and handed back to the reader with ``binary``
replaced by ``string``.  An explicit read schema keeps column pruning and
filter pushdown intact.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from reviewlens.session import hadoop_fs

# The fifteen columns of a review record, in file order.
REVIEW_COLUMNS = (
    "review_id",
    "marketplace",
    "customer_id",
    "product_id",
    "product_parent",
    "product_title",
    "product_category",
    "star_rating",
    "helpful_votes",
    "total_votes",
    "vine",
    "verified_purchase",
    "review_headline",
    "review_body",
    "review_date",
)

# Decoded types of the review columns; text is stored as bytes.
REVIEW_SCHEMA = T.StructType(
    [
        T.StructField("review_id", T.StringType()),
        T.StructField("marketplace", T.StringType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("product_parent", T.LongType()),
        T.StructField("product_title", T.StringType()),
        T.StructField("product_category", T.StringType()),
        T.StructField("star_rating", T.IntegerType()),
        T.StructField("helpful_votes", T.LongType()),
        T.StructField("total_votes", T.LongType()),
        T.StructField("vine", T.StringType()),
        T.StructField("verified_purchase", T.BooleanType()),
        T.StructField("review_headline", T.StringType()),
        T.StructField("review_body", T.StringType()),
        T.StructField("review_date", T.DateType()),
    ]
)


def scan_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet table with the schema stored in its footer."""
    return spark.read.schema(footer_schema(spark, path)).parquet(path)


def text_schema(schema: T.StructType) -> T.StructType:
    """The same schema with every ``binary`` column read as ``string``."""
    return T.StructType(
        [
            T.StructField(f.name, T.StringType(), f.nullable, f.metadata)
            if isinstance(f.dataType, T.BinaryType)
            else f
            for f in schema.fields
        ]
    )


# Footer schemas of single files already inferred, by (application, path, size, modification time).
_FOOTER_SCHEMAS: dict[tuple, T.StructType] = {}


def footer_schema(spark: SparkSession, path: str) -> T.StructType:
    """The schema stored in the footer of a Parquet file, folder or path pattern.

    Inference runs a small Spark job, so the result is kept for single files
    and reused while size and modification time stay the same.  Folders and
    patterns are inferred each time, since a change deep inside leaves no mark
    on the folder itself.
    """
    fs, hpath = hadoop_fs(spark, path)
    if not fs.exists(hpath) or not fs.getFileStatus(hpath).isFile():
        return spark.read.parquet(path).schema
    status = fs.getFileStatus(hpath)
    key = (spark.sparkContext.applicationId, path, status.getLen(), status.getModificationTime())
    if key not in _FOOTER_SCHEMAS:
        _FOOTER_SCHEMAS[key] = spark.read.parquet(path).schema
    return _FOOTER_SCHEMAS[key]


def scan_binary_as_string(
    spark: SparkSession, path: str, columns: Sequence[str] | None = None
) -> DataFrame:
    """Read a Parquet table with unannotated binary columns decoded as UTF-8 text.

    ``columns`` limits the read schema, so only those columns leave storage.
    Bytes that are not valid UTF-8 are carried through unchanged.
    """
    schema = text_schema(footer_schema(spark, path))
    if columns is not None:
        wanted = set(columns)
        schema = T.StructType([f for f in schema.fields if f.name in wanted])
    return spark.read.schema(schema).parquet(path)


def read_reviews(
    spark: SparkSession, path: str, columns: Sequence[str] | None = None
) -> DataFrame:
    """Read a review table with its text decoded."""
    return scan_binary_as_string(spark, path, columns)


def read_trips(spark: SparkSession, path: str) -> DataFrame:
    """Read a trip table as stored (its text is already annotated)."""
    return scan_parquet(spark, path)
