"""Documents whose sets of word shingles nearly coincide, found exactly.

Two documents are linked when the Jaccard similarity of their shingle sets
reaches a threshold, and linked documents form groups.  Equal sets are one set
from the start.  The others are searched through an index of their rarest
shingles, using how sets relate to each other twice:

1. Shingles are put in one order for all sets, rare ones first.  Similar sets
   then share one of their first few.  An index list holds the sets that have
   a shingle there, in blocks by size.  The smaller of two similar sets has a
   shared shingle at an early position, so a block without such an entry is
   skipped whole.
2. The sets of a block meet in the group of the block's smallest id.  There,
   one set's overlaps with all others are counted once.  The answers of the
   set most similar to it follow from these by counting only the shingles in
   which the two differ, and so on from set to set.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewlens.llm.components import connected_components
from reviewlens.llm.words import LOWER, hashes, utf8
from reviewlens.session import stored

# Shingles are counted in so many counters.  Sharing a counter only affects the order, never the result.
COUNTERS, COUNTER_ROWS = 1 << 20, 256
# Larger groups are compared in pairs of blocks, each of about so many shingles.
BLOCK_SHINGLES = 1 << 22
FACTORS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64)


def shingle_set(text: bytes, size: int = 3) -> np.ndarray:
    """64-bit hashes of the distinct runs of ``size`` words, A-Z lower-cased, in ascending order.

    A text with fewer words has one shingle, its whole word sequence; a text
    without words has none.
    """
    words = hashes(text.translate(LOWER).split())
    if not len(words):
        return words
    length = min(size, len(words))
    mixed = np.full(len(words) - length + 1, length, np.uint64)
    for i in range(length):
        mixed = (mixed ^ words[i : len(words) - length + 1 + i]) * FACTORS[i % len(FACTORS)]
        mixed ^= mixed >> np.uint64(29)
    return np.unique(mixed)


def _slot(shingles: np.ndarray) -> np.ndarray:
    return (shingles % np.uint64(COUNTERS)).astype(np.int64)


def _shingle_counts(docs: DataFrame, size: int) -> np.ndarray:
    """How many documents hold shingles of each counter; the same few megabytes for any corpus."""

    def count(batches):
        total = np.zeros(COUNTERS, np.int64)
        for batch in batches:
            for text in utf8(batch["text"]):
                np.add.at(total, _slot(shingle_set(text, size)), 1)
        rows = total.reshape(COUNTER_ROWS, -1)
        yield pa.RecordBatch.from_pydict({"row": np.arange(COUNTER_ROWS), "counts": [r.tobytes() for r in rows]})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row, total = None, np.zeros(COUNTERS // COUNTER_ROWS, np.int64)
        for batch in batches:
            row = batch["row"][0]
            for counts in batch["counts"]:
                total += np.frombuffer(counts.as_buffer(), np.int64)
        yield pa.RecordBatch.from_pydict({"row": pa.array([row.as_py()], pa.int64()), "counts": [total.tobytes()]})

    schema = "row long, counts binary"
    rows = docs.select("text").mapInArrow(count, schema).groupBy("row").applyInArrow(add, schema).collect()
    counts = np.zeros((COUNTER_ROWS, COUNTERS // COUNTER_ROWS))
    for row in rows:
        counts[row["row"]] = np.frombuffer(row["counts"], np.int64)
    return counts.ravel().astype(np.float32)


def _indexed_sets(text, counts: np.ndarray, size: int, percent: int):
    """Size, digest and first shingles, rare ones first, of the shingle set of a text column."""

    @F.arrow_udf("struct<n: long, digest: binary, first: array<long>>")
    def column(texts: pa.Array) -> pa.Array:
        sizes, digests, firsts = [], [], []
        for t in utf8(texts):
            found = shingle_set(t, size)
            n = len(found)
            # Sets with this similarity share at least percent % of the larger one.
            first = n - -(-percent * n // 100) + 1 if n else 0
            sizes.append(n)
            digests.append(hashlib.blake2b(found.tobytes(), digest_size=16).digest())
            firsts.append(found[np.lexsort((found, counts[_slot(found)]))[:first]].astype(np.int64))
        offsets = np.cumsum([0, *map(len, firsts)])
        arrays = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.concatenate([np.empty(0, np.int64), *firsts])))
        return pa.StructArray.from_arrays([pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), arrays], ["n", "digest", "first"])

    return column(text)


def link_sets(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Label each set with the smallest index of a set that it reaches by links."""
    sizes = np.array([len(s) for s in sets])
    holder = np.repeat(np.arange(len(sets)), sizes)
    _, shingle, held = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = held[shingle] > 1  # the others overlap with nothing
    shingle, holder = shingle[shared], holder[shared]
    bounds = np.searchsorted(holder, np.arange(len(sets) + 1))
    order = np.argsort(shingle, kind="stable")
    lists, starts = holder[order], np.searchsorted(shingle[order], np.arange(len(held) + 1))

    def overlap(shingles: np.ndarray) -> np.ndarray:
        """How many of the shingles each set holds."""
        since, n = starts[shingles], starts[shingles + 1] - starts[shingles]
        places = np.arange(n.sum()) + np.repeat(since - np.cumsum(n) + n, n)
        return np.bincount(lists[places], minlength=len(sets))

    labels = np.arange(len(sets))
    waiting = np.ones(len(sets), bool)
    now, common, known = 0, None, None
    while True:
        mine = shingle[bounds[now] : bounds[now + 1]]
        if common is None:
            common = overlap(mine)
        else:
            common = common - overlap(np.setdiff1d(known, mine, True)) + overlap(np.setdiff1d(mine, known, True))
        waiting[now] = False
        linked = (100 + percent) * common >= percent * (sizes[now] + sizes)
        linked[now] = True
        joined = np.unique(labels[linked])
        if len(joined) > 1:
            labels[np.isin(labels, joined)] = joined[0]
        if not waiting.any() or not labels.any():
            return labels
        known = mine
        now = int(np.argmax(np.where(waiting, common, -1)))
        if 2 * common[now] < len(known):
            common = None  # too different for its answers to follow from the last ones


def similar_groups(docs: DataFrame, shingle_words: int = 3, percent: int = 90) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of at least ``percent`` %.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Returns
    one row per input row: ``doc_id``, ``n_shingles`` (size of the set) and
    ``component_id``, the smallest ``doc_id`` that it reaches by links, itself
    included.  Null texts and texts without words have an empty set, which is
    linked with nothing.  A very long text is compared whole.  Repeated rows
    give repeated results; a null ``doc_id`` takes part, and a group holding no
    other has a null ``component_id``.  An empty table gives no rows.
    """
    docs = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("id"))
    counts = _shingle_counts(docs, shingle_words)
    found = _indexed_sets(F.col("text"), counts, shingle_words, percent)
    sets = stored(docs.select("doc_id", "id", found.alias("found")).select("doc_id", "id", "found.*"), "shingle-sets")
    filled = sets.where("n > 0")
    distinct = stored(
        filled.groupBy("digest").agg(
            F.min("id").alias("id"), F.min("doc_id").alias("lowest"), F.any_value("n").alias("n"),
            F.any_value("first").alias("first"),
        ),
        "distinct-sets",
    )

    # A set is filed by its size, and as the smaller one of a pair also among the next larger sizes.
    # Bands are a little wider than needed, so that rounding never parts a pair by two of them.
    band = F.floor(F.log("n") / (-1.001 * np.log(percent / 100)))
    early = F.col("place") * (100 + percent) <= F.col("n") * (100 - percent)
    entries = distinct.select("id", "n", F.posexplode("first").alias("place", "shingle")).select(
        "id", "n", early.alias("early"), "shingle", F.explode(F.when(early, F.array(band, band + 1)).otherwise(F.array(band))).alias("band")
    )
    # Even a family of very many similar sets is spread over as many lists as a set has first shingles.
    block = Window.partitionBy(F.xxhash64("shingle", "band"))
    members = (
        entries.select(
            "id", "n", "early",
            F.min("id").over(block).alias("pivot"), F.max("id").over(block).alias("last"),
            F.min(F.when(F.col("early"), F.col("n"))).over(block).alias("smallest"),
        )
        # An entry at a late position needs a smaller partner.
        .where("pivot < last and (early or n > smallest) and smallest is not null")
        .select("pivot", "id", "n")
        .distinct()
    )
    members = stored(members, "set-groups")
    large = members.groupBy("pivot").agg(F.ceil(F.sum("n") / BLOCK_SHINGLES).alias("parts")).where("parts > 1")
    large = stored(large, "large-groups")
    part = F.pmod(F.xxhash64("id"), F.col("parts")).cast("long")
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))
    placed = (
        members.join(large, "pivot", "left")
        .withColumn("parts", F.coalesce("parts", F.lit(1)).cast("long"))
        .select("pivot", "id", part.alias("part"), other.alias("other"))
        .select("pivot", "id", F.least("part", "other").alias("part"), F.greatest("part", "other").alias("other"))
    )

    def compare(table: pa.Table) -> pa.Table:
        ids = table["id"].to_numpy()
        ids, rows = np.unique(ids, return_index=True)
        texts = utf8(table["text"].combine_chunks().take(pa.array(rows)))
        labels = link_sets([shingle_set(t, shingle_words) for t in texts], percent)
        moved = labels != np.arange(len(ids))
        return pa.table({"a": ids[moved], "b": ids[labels[moved]]})

    edges = (
        # One plan at every size: these rows grow with the corpus, so they are never sent to all executors.
        placed.hint("merge")
        .join(docs.select("id", "text"), "id")
        .groupBy("pivot", "part", "other")
        .applyInArrow(compare, "a long, b long")
    )
    groups = connected_components(edges).withColumnRenamed("node", "id")
    joined = distinct.select("id", "digest", "lowest").join(groups, "id", "left")
    joined = joined.withColumn("component", F.coalesce("component", "id"))
    named = joined.join(joined.groupBy("component").agg(F.min("lowest").alias("component_id")), "component")
    alone = sets.where("n = 0").select("doc_id", F.col("n").alias("n_shingles"), F.col("doc_id").alias("component_id"))
    return (
        filled.join(named.select("digest", "component_id"), "digest")
        .select("doc_id", F.col("n").alias("n_shingles"), "component_id")
        .union(alone)
    )
