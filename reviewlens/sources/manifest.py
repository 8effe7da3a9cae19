"""Landing downloads held against the list of files that their source publishes.

The list has one row per path with the size and SHA-256 of the file at the
source.  Both are computed from the received bytes while the landing log is
scanned, so only small rows are joined, never file contents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# What a path can be called, in the order in which the checks apply.
FETCH_AGAIN = ("not_landed", "damaged")


def _received(landing: DataFrame) -> DataFrame:
    """Per fetch: size and SHA-256 of its content, null when no file arrived."""
    return landing.select(
        "fetch_id",
        "path",
        "attempt",
        F.octet_length("content").alias("size"),
        F.sha2("content", 256).alias("digest"),
    )


def _published(source_files: DataFrame) -> DataFrame:
    return source_files.select("path", "n_bytes", F.lower("sha256").alias("sha256"), F.lit(True).alias("listed"))


def _differs():
    """True when size or checksum contradict the source; null or false when nothing published does."""
    return (F.col("size") != F.col("n_bytes")) | (F.col("digest") != F.col("sha256"))


def audit_file_checksums(landing: DataFrame, source_files: DataFrame) -> DataFrame:
    """Per fetch: whether the source's size and checksum prove it whole.

    ``result`` is ``missing`` (no content), ``unlisted`` (the source does not
    list the path), ``damaged`` (size or checksum differ), ``unproven`` (the
    source gives no checksum) or ``whole``.
    """
    result = (
        F.when(F.col("size").isNull(), "missing")
        .when(F.col("listed").isNull(), "unlisted")
        .when(_differs(), "damaged")
        .when(F.col("sha256").isNull(), "unproven")
        .otherwise("whole")
    )
    return (
        _received(landing)
        .join(_published(source_files), "path", "left")
        .select("fetch_id", "path", result.alias("result"))
    )


AUDIT_FILE_CHECKSUMS_DUCKDB = """
SELECT l.fetch_id, l.path,
       CASE WHEN l.content IS NULL THEN 'missing'
            WHEN s.path IS NULL THEN 'unlisted'
            WHEN octet_length(l.content) <> s.n_bytes THEN 'damaged'
            WHEN sha256(l.content) <> lower(s.sha256) THEN 'damaged'
            WHEN s.sha256 IS NULL THEN 'unproven'
            ELSE 'whole' END AS result
FROM landing_files l LEFT JOIN source_files s ON l.path = s.path
"""


def reconcile_landing_area(landing: DataFrame, source_files: DataFrame) -> DataFrame:
    """Per path that landed or is published: its state, its attempts and the fetch to use.

    ``status`` is ``unlisted``, ``not_landed`` (no fetch has content),
    ``damaged`` (no fetch agrees with the source), ``unproven`` (one agrees,
    but the source gives no checksum) or ``whole``.  ``fetch_id`` is the first
    agreeing fetch.
    """
    agrees = F.col("listed") & F.col("size").isNotNull() & ~F.coalesce(_differs(), F.lit(False))
    per_path = (
        _received(landing)
        .join(_published(source_files), "path", "full")
        .groupBy("path")
        .agg(
            F.count("fetch_id").alias("n_attempts"),
            F.count("size").alias("n_landed"),
            F.max("listed").alias("listed"),
            F.max("sha256").alias("sha256"),
            F.min(F.when(agrees, F.struct("attempt", "fetch_id"))).alias("best"),
        )
    )
    status = (
        F.when(F.col("listed").isNull(), "unlisted")
        .when(F.col("n_landed") == 0, "not_landed")
        .when(F.col("best").isNull(), "damaged")
        .when(F.col("sha256").isNull(), "unproven")
        .otherwise("whole")
    )
    return per_path.select("path", status.alias("status"), "n_attempts", F.col("best.fetch_id").alias("fetch_id"))


RECONCILE_LANDING_AREA_DUCKDB = """
WITH f AS (
  SELECT coalesce(l.path, s.path) AS path, l.fetch_id, l.attempt, l.content IS NOT NULL AS landed,
         s.path IS NOT NULL AS listed, s.sha256 IS NOT NULL AS summed,
         s.path IS NOT NULL AND l.content IS NOT NULL
           AND coalesce(octet_length(l.content) = s.n_bytes, true)
           AND coalesce(sha256(l.content) = lower(s.sha256), true) AS agrees
  FROM landing_files l FULL JOIN source_files s ON l.path = s.path
)
SELECT path,
       CASE WHEN NOT bool_or(listed) THEN 'unlisted'
            WHEN NOT bool_or(landed) THEN 'not_landed'
            WHEN NOT bool_or(agrees) THEN 'damaged'
            WHEN NOT bool_or(summed) THEN 'unproven'
            ELSE 'whole' END AS status,
       count(fetch_id) AS n_attempts,
       first(fetch_id ORDER BY attempt, fetch_id) FILTER (WHERE agrees) AS fetch_id
FROM f GROUP BY path
"""
