"""Seeded sampling of the review table and slices of the sample.

``sample_rows`` is Spark's Bernoulli sample: each row is kept independently
with the given probability, from a generator seeded per partition.  The same
data in the same layout therefore gives the same rows on every run and after
a lost executor recomputes a partition.  The optional keyed mode keeps a row
when a hash of the seed and a key column falls under the fraction, which
does not depend on layout but keeps or drops all rows sharing a key together.
"""

from __future__ import annotations

import contextlib
from collections.abc import Iterator, Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.functions import count_rows, rounded_rating
from reviewlens.operators.filters import filter_not_null

SAMPLE_FRACTION = 0.1
SAMPLE_SEED = 42
SLICE_ROWS = 10000


def sample_rows(
    df: DataFrame,
    fraction: float = SAMPLE_FRACTION,
    seed: int = SAMPLE_SEED,
    key: str | None = None,
) -> DataFrame:
    """Rows kept independently with probability ``fraction``, without replacement."""
    if key is None:
        return df.sample(withReplacement=False, fraction=fraction, seed=seed)
    if fraction >= 1:
        return df
    # xxhash64 is uniform over 64 bits; compare its non-negative remainder.
    bucket = F.pmod(F.xxhash64(F.lit(seed), F.col(key)), F.lit(1 << 32))
    return df.where(bucket < F.lit(int(fraction * (1 << 32))))


def materialize_sample(
    df: DataFrame,
    fraction: float = SAMPLE_FRACTION,
    seed: int = SAMPLE_SEED,
    key: str | None = None,
    storage: StorageLevel = StorageLevel.DISK_ONLY,
) -> DataFrame:
    """The sample, persisted so that a batch of reports computes it once; the caller unpersists.

    A lost cached block is recomputed from the same seeded, partition-stable
    sample, so the reports still see one consistent sample.
    """
    return sample_rows(df, fraction, seed, key).persist(storage)


@contextlib.contextmanager
def materialized_sample(
    df: DataFrame,
    fraction: float = SAMPLE_FRACTION,
    seed: int = SAMPLE_SEED,
    key: str | None = None,
    storage: StorageLevel = StorageLevel.DISK_ONLY,
) -> Iterator[DataFrame]:
    """:func:`materialize_sample` for the length of a ``with`` block, released when it ends."""
    sample = materialize_sample(df, fraction, seed, key, storage)
    try:
        yield sample
    finally:
        sample.unpersist()


def sample_slice(
    df: DataFrame,
    columns: Sequence[str] | None = None,
    n: int = SLICE_ROWS,
    fraction: float = SAMPLE_FRACTION,
    seed: int = SAMPLE_SEED,
) -> DataFrame:
    """Up to ``n`` rows of the seeded sample, restricted to ``columns`` when given.

    The projection is applied before sampling, so a narrow slice reads only
    its columns from storage.
    """
    if columns is not None:
        df = df.select(*columns)
    return sample_rows(df, fraction, seed).limit(n)


def sample_accuracy(reviews: DataFrame, fraction: float = SAMPLE_FRACTION, seed: int = SAMPLE_SEED) -> DataFrame:
    """Per category: reviews and mean rating of the whole table and of the sample, and how far the means lie apart."""
    rated = filter_not_null(reviews, "product_category").select("product_category", "star_rating")
    sampled = sample_rows(reviews.select("product_category", "star_rating"), fraction, seed)
    whole = rated.groupBy("product_category").agg(count_rows(), rounded_rating())
    part = (
        filter_not_null(sampled, "product_category")
        .groupBy("product_category")
        .agg(count_rows("sample_reviews"), rounded_rating("sample_avg_rating"))
    )
    return whole.join(part, "product_category", "left").select(
        "product_category",
        "n_reviews",
        "avg_rating",
        F.coalesce("sample_reviews", F.lit(0)).alias("sample_reviews"),
        "sample_avg_rating",
        F.round(F.col("sample_avg_rating") - F.col("avg_rating"), 2).alias("rating_gap"),
    )
