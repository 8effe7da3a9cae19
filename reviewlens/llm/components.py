"""Connected components of a graph held as a DataFrame of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.session import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of ``edges(a, b)`` with the smallest node it can reach.

    Returns ``node, component``, one row per node that has an edge to another
    node.  Alternates two steps until nothing changes: every node links its
    larger neighbours to its smallest neighbour, then its smaller neighbours
    to that same one.  Each step keeps at most one edge per edge it had, so
    the graph never grows, and the number of rounds grows with the logarithm
    of the longest chain.  Every round is written to the shared folder, which
    cuts the lineage.
    """
    current = stored(
        edges.where("a != b")
        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .distinct(),
        "components",
    )
    before = None
    while True:
        both = current.union(current.select("b", "a"))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        outward = (
            both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        )
        lowest = outward.groupBy("a").agg(F.min("b").alias("low"))
        inward = outward.join(lowest, "a")
        current = stored(
            inward.where("b != low")
            .select(F.col("b").alias("a"), F.col("low").alias("b"))
            .union(lowest.select("a", "low"))
            .distinct(),
            "components",
        )
        after = current.agg(
            F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))
        ).first()
        if after == before:
            return current.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = after
