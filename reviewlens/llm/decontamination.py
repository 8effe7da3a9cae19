"""Benchmark decontamination: find short test items inside long documents.

The question is containment: which share of an item's word shingles occurs in
a document.  Plain MinHash signatures of one length fail here, because a short
item is a tiny part of a long document.  So documents are partitioned by size,
and the signature grows with the size class: the hash space is cut into about
eight times as many bins as the document has shingles, and the signature holds
the smallest hash of each bin.  A shared shingle is then nearly always its
bin's smallest hash, whatever the document's length.  Items with few shingles
cannot spare any, so a signature also keeps every hash that such an item has.

1. A bit field of fixed size tells which hashes occur in any item.  It lets
   each task drop nearly all of a document's signature on the spot.
2. What is left is joined to the items' hashes.  Documents whose signature
   meets at least half the required share of an item become candidates.
3. Candidates are read again and verified on the shingles themselves.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.llm.words import LOWER, hashes, shingles, utf8
from reviewlens.session import stored

# Lower-cases A-Z and turns other ASCII characters, digits apart, into spaces.
PLAIN = bytes(c if c >= 128 or chr(c).isalnum() else 32 for c in LOWER)
BINS_PER_SHINGLE = 8
FILTER_BITS = 1 << 23
# Items with at most this many shingles are short.  With more, a signature practically never lacks half of them.
SHORT_ITEM = 16


def plain_words(text: bytes) -> list[bytes]:
    """Lower-cased words without ASCII punctuation."""
    return text.translate(PLAIN).split()


def size_class(found: np.ndarray) -> int:
    """The power of two that holds this many distinct shingles."""
    return max(len(found) - 1, 0).bit_length()


def signature(found: np.ndarray, size: int) -> np.ndarray:
    """The smallest hash in each bin of size class ``size``; ``found`` is sorted."""
    bins = found >> np.uint64(64 - size - (BINS_PER_SHINGLE - 1).bit_length())
    return found[np.flatnonzero(np.diff(bins, prepend=bins[:1] + np.uint64(1)))]


def is_set(bits: np.ndarray, found: np.ndarray) -> np.ndarray:
    """Which hashes fall on a set bit of a field made by :func:`_bit_field`."""
    at = (found & np.uint64(FILTER_BITS - 1)).astype(np.int64)
    return (bits[at >> 5] >> (at & 31).astype(np.uint32)) & 1 == 1


def _item_shingles(items: DataFrame, shingle_words: int) -> DataFrame:
    """``item_id, words, shingle, hash``: the distinct shingles of every item and their length in words."""

    @F.arrow_udf("struct<words: bigint, shingles: array<binary>>")
    def column(texts: pa.Array) -> pa.Array:
        words = [plain_words(t) for t in utf8(texts)]
        return pa.StructArray.from_arrays(
            [
                pa.array([min(len(w), shingle_words) for w in words], pa.int64()),
                pa.array([sorted(set(shingles(w, shingle_words))) for w in words], pa.list_(pa.binary())),
            ],
            ["words", "shingles"],
        )

    return (
        items.select("item_id", column("text").alias("s"))
        .select("item_id", "s.words", F.explode("s.shingles").alias("shingle"))
        .distinct()
        .withColumn("hash", F.xxhash64("shingle"))
    )


def _bit_field(parts: DataFrame) -> np.ndarray:
    """A field of ``FILTER_BITS`` bits, set where some item hash falls."""
    slot = F.col("hash").bitwiseAND(FILTER_BITS - 1)
    rows = (
        parts.select(F.shiftright(slot, 5).alias("at"), F.expr("1L << int(hash & 31)").alias("bit"))
        .groupBy("at")
        .agg(F.bit_or("bit").alias("bits"))
        .toPandas()  # FILTER_BITS / 32 rows at most
    )
    field = np.zeros(FILTER_BITS // 32, np.uint32)
    field[rows["at"].to_numpy(np.int64)] = rows["bits"].to_numpy(np.int64).astype(np.uint32)
    return field


def find_benchmark_items(
    docs: DataFrame, items: DataFrame, containment: float = 0.8, shingle_words: int = 5
) -> DataFrame:
    """Documents that hold benchmark items: ``doc_id, item_id, shared, containment``.

    ``docs`` needs ``doc_id`` and ``text``, ``items`` needs ``item_id`` and
    ``text``; other columns are ignored.  A pair is returned when at least
    ``containment`` of the item's distinct shingles occur anywhere in the
    document.  Words are compared in lower case without punctuation.  An item
    with fewer words than a shingle counts as one shingle of its own length.
    Null and wordless texts hold nothing and are held by nothing.  Repeated
    rows and ids count once, with the best of their texts; rows without an id
    are left out.
    """
    spark = docs.sparkSession
    docs = docs.where("doc_id is not null").select("doc_id", "text")
    parts = stored(_item_shingles(items.where("item_id is not null"), shingle_words), "item-shingles")
    # Shingle lengths: the full one, and those of items too short for it (fewer than shingle_words).
    lengths = sorted(r["words"] for r in parts.select("words").distinct().collect())
    sizes = parts.groupBy("item_id", "words").agg(F.count("*").alias("n_shingles"))
    short = parts.join(sizes.where(F.col("n_shingles") <= SHORT_ITEM), ["item_id", "words"], "left_semi")
    # Four bytes for every 32 bits, the same for every benchmark and corpus.
    field = spark.sparkContext.broadcast(_bit_field(parts))
    short_field = spark.sparkContext.broadcast(_bit_field(short))

    @F.arrow_udf("array<struct<words: bigint, hash: bigint>>")
    def matching(texts: pa.Array) -> pa.Array:
        rows = []
        for text in utf8(texts):
            words = plain_words(text)
            found = []
            for n in lengths:
                if len(words) < n:
                    continue
                own = np.unique(hashes(shingles(words, n)))
                signs = signature(own, size_class(own))
                signs = np.union1d(signs[is_set(field.value, signs)], own[is_set(short_field.value, own)])
                found += [{"words": n, "hash": h} for h in signs.view(np.int64).tolist()]
            rows.append(found)
        kind = pa.struct([("words", pa.int64()), ("hash", pa.int64())])
        return pa.array(rows, pa.list_(kind))

    candidates = stored(
        docs.select("doc_id", F.explode(matching("text")).alias("s"))
        .select("doc_id", "s.*")
        .distinct()
        .join(parts.drop("shingle"), ["words", "hash"])
        .groupBy("doc_id", "item_id", "words")
        .agg(F.count("*").alias("met"))
        .join(sizes, ["item_id", "words"])
        .where(F.col("met") >= F.col("n_shingles") * (containment / 2))
        .select("doc_id", "item_id")
        .distinct(),
        "benchmark-candidates",
    )

    @F.arrow_udf("array<binary>")
    def all_shingles(texts: pa.Array) -> pa.Array:
        rows = []
        for text in utf8(texts):
            words = plain_words(text)
            found = list({s for n in lengths if len(words) >= n for s in shingles(words, n)})
            rows.append([found[i] for i in np.flatnonzero(is_set(field.value, hashes(found)))])
        return pa.array(rows, pa.list_(pa.binary()))

    held = (
        docs.join(candidates.select("doc_id").distinct(), "doc_id", "left_semi")
        .select("doc_id", F.xxhash64("text").alias("copy"), F.explode(all_shingles("text")).alias("shingle"))
    )
    return (
        held.join(parts, "shingle")
        .join(candidates, ["doc_id", "item_id"], "left_semi")
        .groupBy("doc_id", "item_id", "words", "copy")
        .agg(F.count_distinct("shingle").alias("shared"))
        .join(sizes, ["item_id", "words"])
        .where(F.col("shared") >= F.col("n_shingles") * containment)
        .groupBy("doc_id", "item_id")
        .agg(F.max("shared").alias("shared"), F.max(F.col("shared") / F.col("n_shingles")).alias("containment"))
    )


def remove_contaminated(docs: DataFrame, items: DataFrame, **settings) -> DataFrame:
    """The rows of ``docs`` whose document holds no benchmark item, with the columns of ``docs``.

    Takes the settings of :func:`find_benchmark_items`.  Rows without a
    ``doc_id`` cannot be matched to a finding and stay.
    """
    held = stored(find_benchmark_items(docs, items, **settings).select("doc_id").distinct(), "contaminated")
    return docs.join(held, "doc_id", "left_anti")
