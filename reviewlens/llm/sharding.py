"""A global shuffle of a corpus into shards of equal row counts, in two passes.

Pass one scatters rows over buckets by a seeded hash; there are as many buckets
as it takes for one to fit in memory.  Pass two shuffles each bucket in memory
(Fisher-Yates) and writes it.  Buckets follow each other, so a row's place in
the whole order is its bucket's start plus its place in the bucket, and the
whole order is cut into shards whose row counts differ by one at most.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

PLACE = ("shard", "slot")
HELPERS = ("_bucket", "_tie", "_start", "_rows")


def write_shuffled_shards(
    docs: DataFrame, path: str, shards: int = 8, seed: int = 17, bucket_bytes: int = 32 << 20
) -> DataFrame:
    """Write ``docs`` in a seeded random order as ``shards`` folders under ``path`` and read them back.

    Adds ``shard`` (from 0) and ``slot``, the gapless position in the shard;
    columns of ``docs`` with these names are replaced.  Order and shard depend
    on the rows and the seed only, not on how the input was partitioned.
    Nulls and empty texts are rows like any other, repeated rows are all kept,
    and an empty table writes empty output.  A bucket outgrows
    ``bucket_bytes`` only when rows equal in both ``doc_id`` and ``text`` do.
    """
    docs = docs.drop(*PLACE)
    weight = F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + 64)
    buckets = int((docs.agg(weight).first()[0] or 0) // bucket_bytes) + 1
    bucket = F.pmod(F.xxhash64(F.lit(seed), "doc_id", "text"), F.lit(buckets))
    scattered = docs.withColumns({"_bucket": bucket, "_tie": F.xxhash64(F.lit(seed + 1), "doc_id", "text")})
    in_order = Window.orderBy("_bucket")  # one row per bucket
    starts = (
        docs.select(bucket.alias("_bucket"))
        .groupBy("_bucket")
        .agg(F.count("*").alias("n"))
        .select(
            "_bucket",
            (F.sum("n").over(in_order) - F.col("n")).alias("_start"),
            F.sum("n").over(Window.partitionBy(F.lit(0))).alias("_rows"),
        )
    )
    kept = T.StructType([*docs.schema.fields, T.StructField("shard", T.IntegerType()), T.StructField("slot", T.LongType())])

    def shuffle(table: pa.Table) -> pa.Table:
        start, total, which = (table[name][0].as_py() for name in ("_start", "_rows", "_bucket"))
        # A fixed order first, so that a repeated task gives the same shuffle.
        table = table.take(pa.compute.sort_indices(table, [("_tie", "ascending"), ("doc_id", "ascending")]))
        table = table.take(np.random.default_rng([seed, which]).permutation(len(table)))
        place = start + np.arange(len(table))
        shard = place * shards // total
        first = -(-shard * total // shards)
        return (
            table.drop_columns(list(HELPERS))
            .append_column("shard", pa.array(shard, pa.int32()))
            .append_column("slot", pa.array(place - first, pa.int64()))
        )

    (
        scattered.join(starts, "_bucket")
        .select(*docs.columns, *HELPERS)
        .groupBy("_bucket")
        .applyInArrow(shuffle, kept)
        .sortWithinPartitions(*PLACE)
        .write.partitionBy("shard")
        .parquet(path)
    )
    return docs.sparkSession.read.schema(kept).parquet(path)
