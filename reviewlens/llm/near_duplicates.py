"""Near-duplicate documents by SimHash fingerprints and a generalised pigeonhole search.

Each text becomes a 64-bit fingerprint.  Two texts are linked when their
fingerprints differ in at most ``max_bits`` bits, and linked texts form
groups.  The search never compares all fingerprints with each other:

1. The 64 bits are split into a few parts, correlated bits together, so that
   the other parts tell fingerprints apart better.
2. Part ``i`` gets a threshold ``t_i`` with ``sum(t_i) = max_bits - parts + 1``.
   Two fingerprints within ``max_bits`` then differ by at most ``t_i`` bits in
   some part.  A small dynamic programme picks the thresholds, which may be
   unequal (-1 leaves a part out), for the fewest expected probes and candidates.
3. Every fingerprint is filed under its own part values and probes the values
   within ``t_i`` bits.  Candidates are verified on all 64 bits.

Values shared by more than ``dense_bucket`` fingerprints would give a number
of pairs that grows with the square of their count.  Fingerprints that meet
such a value are linked in another exact way: two of them are within
``max_bits`` bits when some 64-bit value lies within half that distance of
both, so each is filed under all values around it and linked to the smallest
fingerprint filed there.  That costs a fixed number of rows per fingerprint.
"""

from __future__ import annotations

from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.llm.components import connected_components
from reviewlens.llm.constants import long_array
from reviewlens.llm.words import LOWER, hashes, shingles, utf8
from reviewlens.session import stored

BITS = 64
# A probe is a row to shuffle, a candidate pair a row to verify after the join.
PROBE_COST, CANDIDATE_COST = 1.0, 0.5


def fingerprint(text: bytes, shingle_words: int) -> int:
    """64-bit SimHash: a bit is set when over half of the shingle hashes have it set."""
    found = hashes(shingles(text.translate(LOWER).split(), shingle_words))
    ones = np.zeros(BITS, np.int64)
    for i in range(0, len(found), 1 << 16):
        octets = found[i : i + (1 << 16)].astype(">u8").view(np.uint8)
        ones += np.unpackbits(octets).reshape(-1, BITS).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(found)).tobytes(), "big", signed=True)


def fingerprints(text, shingle_words: int = 4):
    """The SimHash fingerprint of a text column as a signed 64-bit integer column.

    A-Z count as lower case.  A text with fewer words than a shingle is hashed
    whole; null and texts without words have fingerprint zero.
    """

    @F.arrow_udf("long")
    def column(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint(t, shingle_words) for t in utf8(texts)], pa.int64())

    return column(text)


def _bit_correlation(prints: DataFrame) -> tuple[int, np.ndarray, np.ndarray]:
    """Number of fingerprints, share of ones per bit and correlation between bits, over all rows."""

    def partial(batches):
        total = np.zeros((BITS, BITS))
        n = 0
        for batch in batches:
            octets = batch["fp"].to_numpy().astype(">i8").view(np.uint8)
            # Column b holds the bit of weight 2**b.
            ones = np.unpackbits(octets).reshape(-1, BITS)[:, ::-1].astype(np.float32)
            total += ones.T @ ones
            n += len(ones)
        yield pa.RecordBatch.from_pydict(
            {"bit": list(range(BITS)), "n": [n] * BITS, "shared": total.astype(np.int64).tolist()}
        )

    rows = (
        prints.mapInArrow(partial, "bit long, n long, shared array<long>")
        .select("bit", "n", F.posexplode("shared").alias("other", "shared"))
        .groupBy("bit", "other")
        .agg(F.sum("n").alias("n"), F.sum("shared").alias("shared"))
        .collect()  # always 64 x 64 rows
    )
    both = np.zeros((BITS, BITS))
    for r in rows:
        both[r["bit"], r["other"]] = r["shared"]
    n = rows[0]["n"] if rows else 0
    both /= max(n, 1)
    ones = both.diagonal().copy()
    spread = np.sqrt(np.maximum(ones * (1 - ones), 1e-12))
    return n, ones, (both - np.outer(ones, ones)) / np.outer(spread, spread)


def group_bits(correlation: np.ndarray, parts: int) -> list[list[int]]:
    """Split the bits into near-equal parts, each grown by the bit most correlated with it."""
    strength = np.abs(correlation)
    free = set(range(len(strength)))
    groups = []
    for size in (len(g) for g in np.array_split(np.arange(len(strength)), parts)):
        first = max(free, key=lambda b: (sum(strength[b, o] for o in free if o != b), -b))
        group = [first]
        free.remove(first)
        while len(group) < size:
            best = max(free, key=lambda b: (strength[b, group].sum(), -b))
            group.append(best)
            free.remove(best)
        groups.append(sorted(group))
    return groups


def _within(ones: np.ndarray, most: int) -> np.ndarray:
    """Chance that two fingerprints differ in at most 0, 1, ... ``most`` of the given bits."""
    chance = np.zeros(most + 2)
    chance[0] = 1
    for p in ones:
        differ = 2 * p * (1 - p)
        chance[1:] = chance[1:] * (1 - differ) + chance[:-1] * differ
        chance[0] *= 1 - differ
    return np.cumsum(chance)[: most + 1]


def allocate_thresholds(cost: list[list[float]], total: int) -> list[int]:
    """Thresholds from -1 up that sum to ``total`` at the least cost.

    ``cost[i][t + 1]`` is the expected cost of threshold ``t`` in part ``i``.
    """
    best: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
    for part in cost:
        grown: dict[int, tuple[float, list[int]]] = {}
        for used, (spent, chosen) in best.items():
            for t, c in enumerate(part, start=-1):
                option = (spent + c, [*chosen, t])
                if used + t not in grown or option < grown[used + t]:
                    grown[used + t] = option
        best = grown
    return best[total][1]


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def _flips(bits: list[int], most: int) -> list[int]:
    """Every mask of at most ``most`` of the given bits."""
    return [_signed(sum(1 << b for b in some)) for k in range(most + 1) for some in combinations(bits, k)]


def _around(column, masks: list[int]):
    """Explode ``column`` into itself combined with each mask."""
    return F.explode(F.transform(long_array(masks), lambda m: column.bitwiseXOR(m)))


def link_fingerprints(
    prints: DataFrame, max_bits: int = 4, parts: int = 3, dense_bucket: int = 256
) -> DataFrame:
    """Edges ``a, b`` whose components are those of all pairs within ``max_bits`` bits.

    ``prints(fp)`` holds distinct fingerprints.  Every returned pair is itself
    within ``max_bits`` bits.
    """
    n, ones, correlation = _bit_correlation(prints)
    groups = group_bits(correlation, parts)
    total = max_bits - parts + 1
    cost = []
    for bits in groups:
        near = _within(ones[bits], max(total + parts, 0))
        options, probes = [0.0], 0
        for t, chance in enumerate(near):
            probes += comb(len(bits), t)
            options.append(PROBE_COST * n * probes + CANDIDATE_COST * n * n / 2 * chance)
        cost.append(options)
    thresholds = allocate_thresholds(cost, total)
    used = [(bits, t) for bits, t in zip(groups, thresholds) if t >= 0]

    def filed(bits: list[int], t: int) -> DataFrame:
        # The bits stay in their places, so values of different parts only meet at zero; that
        # costs a few candidates more and keeps the join on one number.
        part = F.col("fp").bitwiseAND(_signed(sum(1 << b for b in bits)))
        return prints.select(_around(part, _flips(bits, t)).alias("value"), "fp")

    def union(frames: list[DataFrame]) -> DataFrame:
        out = frames[0]
        for frame in frames[1:]:
            out = out.union(frame)
        return out

    index = union([filed(bits, 0) for bits, _ in used]).withColumnRenamed("fp", "other")
    dense = index.groupBy("value").count().where(F.col("count") > dense_bucket).drop("count")
    dense = stored(dense, "dense-values")
    # A dense value keeps one row without a partner, which marks whoever probes it.
    index = index.join(dense, "value", "left_anti").union(
        dense.select("value", F.lit(None).cast("long"))
    )
    met = (
        # Spark sizes a side by the file it comes from, without the rows that explode adds, so a
        # broadcast of it would not be bounded.
        union([filed(bits, t) for bits, t in used])
        .hint("merge")
        .join(index, "value")
        .where(
            "other is null or (fp < other and bit_count(fp ^ other) <= %d)" % max_bits
        )
        .select("fp", "other")
        .distinct()
    )
    met = stored(met, "fingerprint-pairs")
    pairs = met.where("other is not null")
    crowded = met.where("other is null").select("fp")
    if crowded.isEmpty():
        return pairs.toDF("a", "b")
    masks = _flips(list(range(BITS)), (max_bits + 1) // 2)
    around = crowded.select("fp", _around(F.col("fp"), masks).alias("value"))
    # Of an odd distance, one side looks the larger half far.  The smallest is taken from those within
    # the smaller half, so that it is within max_bits of every fingerprint that it has to link.
    close = F.bit_count(F.col("fp").bitwiseXOR(F.col("value"))) <= max_bits // 2
    lowest = (
        around.groupBy("value")
        .agg(F.min(F.when(close, F.col("fp"))).alias("other"), F.min("fp").alias("least"), F.max("fp").alias("most"))
        .where("other is not null and least < most")
    )
    star = (
        around.hint("merge")  # for the same reason
        .join(lowest, "value")
        .where(f"fp != other and bit_count(fp ^ other) <= {max_bits}")
        .select("fp", "other")
        .distinct()
    )
    return pairs.union(star).toDF("a", "b")


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 4,
    max_bits: int = 4,
    parts: int = 3,
    dense_bucket: int = 256,
) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or through others.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Returns
    one row per input row: ``doc_id``, ``fingerprint`` (16 hexadecimal digits)
    and ``component_id``, the smallest ``doc_id`` of the group.  Null and empty
    texts share fingerprint zero and are linked like any other.  Repeated rows
    give repeated results; a null ``doc_id`` takes part, and a group holding
    no other has a null ``component_id``.  An empty table gives no rows.
    """
    prints = stored(
        docs.select("doc_id", fingerprints(F.col("text"), shingle_words).alias("fp")), "fingerprints"
    )
    distinct = stored(prints.groupBy("fp").agg(F.min("doc_id").alias("first")), "distinct-fingerprints")
    edges = link_fingerprints(distinct.select("fp"), max_bits, parts, dense_bucket)
    joined = distinct.join(
        connected_components(edges).withColumnRenamed("node", "fp"), "fp", "left"
    ).withColumn("component", F.coalesce("component", "fp"))
    lowest = joined.groupBy("component").agg(F.min("first").alias("component_id"))
    groups = joined.join(lowest, "component").select("fp", "component_id")
    return prints.join(groups, "fp").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"
    )


def keep_one_per_group(docs: DataFrame, **settings) -> DataFrame:
    """Keep, of every near-duplicate group, the document with the smallest ``doc_id``.

    Takes the settings of :func:`near_duplicate_groups` and returns the columns
    of ``docs``.  Repeated rows of the kept ``doc_id`` are reduced to one.
    Rows without a ``doc_id`` cannot be told apart by it and all stay.
    """
    kept = (
        near_duplicate_groups(docs, **settings)
        .where("doc_id = component_id")
        .select("doc_id")
        .distinct()
    )
    chosen = docs.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return chosen.unionByName(docs.where("doc_id is null"))
