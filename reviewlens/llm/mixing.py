"""Mix sources to target weights by Sainte-Lague apportionment of equal-word blocks.

The documents of a source stand in a seeded random order and are counted off
into blocks of equally many words.  The mix has a fixed number of such blocks.
They go to the sources one by one, each to the source with the highest
quotient ``target / (2 * blocks so far + 1)``, so every prefix of the mix, and
with it every shard, has integer quotas as close to the targets as can be.  A
source then gives a run of consecutive blocks from a seeded start, going round
again if its quota exceeds what it has.
"""

from __future__ import annotations

import heapq
import math
import random
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewlens.llm.words import word_count
from reviewlens.session import stored

WORD = r"[^\x20\x09-\x0D]+"
RUN = "key string, source_size long, target double, turns array<struct<shard: int, low: long, high: long>>"


def target_sizes(sizes: list[int], weights: list[int], share: float, most: int = 2) -> list[Fraction]:
    """Words per source: ``share`` of all words by weight, at most ``most`` times what a source has.

    What a capped source cannot take is shared among the others by weight,
    until none is above its cap.
    """
    targets = [Fraction(0)] * len(sizes)
    open_, left = set(range(len(sizes))), Fraction(share) * sum(sizes)
    while open_:
        unit = left / sum(weights[i] for i in open_)
        full = {i for i in open_ if weights[i] * unit > most * sizes[i]}
        for i in full or open_:
            targets[i] = Fraction(most * sizes[i]) if full else weights[i] * unit
        left -= sum(targets[i] for i in full)
        open_ = open_ - full if full else set()
    return targets


def apportion(votes: list[Fraction], seats: int) -> list[int]:
    """Sainte-Lague: give ``seats`` one by one to the highest ``votes / (2 * seats so far + 1)``."""
    held = [0] * len(votes)
    total = sum(votes)
    if not total:
        return held
    # With this divisor, rounding hands out at most ``seats``; the method would have given them first.
    spare = seats - Fraction(len(votes), 2)
    if spare > 0:
        held = [math.ceil(v * spare / total - Fraction(1, 2)) for v in votes]
    queue = [(-v / (2 * h + 1), i) for i, (v, h) in enumerate(zip(votes, held)) if v]
    heapq.heapify(queue)
    for _ in range(seats - sum(held)):
        _, i = heapq.heappop(queue)
        held[i] += 1
        heapq.heappush(queue, (-votes[i] / (2 * held[i] + 1), i))
    return held


def _runs(keys, sizes, weights, share, block_words, shards, seed, most=2) -> list[tuple]:
    """Per source: key, size, target and the run of words it gives to each shard.

    Places above the size mean going round the source again.
    """
    targets = target_sizes(sizes, weights, share, most)
    blocks = round(sum(targets) / block_words)
    upto = [apportion(targets, blocks * k // shards) for k in range(shards + 1)]
    out = []
    for i, (key, size) in enumerate(zip(keys, sizes)):
        first = random.Random(f"{seed}{key}").randrange(size // block_words + 1) * block_words
        ends = [first % max(size, 1) + min(quota[i] * block_words, most * size) for quota in upto]
        out.append((key, size, float(targets[i]), list(zip(range(shards), ends, ends[1:]))))
    return out


def mix_sources(
    docs: DataFrame,
    weights: tuple[int, ...] = (5, 2, 1),
    share: float = 1.5,
    block_words: int = 64,
    shards: int = 8,
    seed: int = 23,
    bins: int = 1024,
    bin_rows: int = 16_384,
    max_sources: int = 100_000,
) -> DataFrame:
    """Add to every row of ``docs`` which of its words the mix takes.

    Sources, by code point with null last, get ``weights`` in turn; the mix has
    ``share`` times all words.  Adds ``size`` (words of the row), ``source_size``,
    ``target`` (words wanted from its source), ``spans`` (the word ranges taken,
    end excluded, each with its shard; a word may be in two) and ``taken``
    (their length together).  Columns of ``docs`` with these names are
    replaced.  No word is taken more than twice.  Only the ends of a source's
    run in a shard cut a document.

    Null and wordless texts have size 0 and are never taken.  Repeated rows
    count as separate documents.  Reruns agree whatever the partitioning.
    Rows are put in order within bins, of which there are at least ``bins`` and
    so many that one holds about ``bin_rows`` rows, however large a source is.
    One row per source goes through the driver; more than ``max_sources``
    raise a ``ValueError``.
    """
    added = ("size", "source_size", "target", "spans", "taken")
    docs = docs.drop(*added)
    key = F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit(""))
    turn = F.xxhash64(F.lit(seed), "doc_id", "text")
    bins = max(bins, docs.count() // bin_rows)
    sized = docs.withColumns(
        {"size": word_count("text"), "_key": key, "_turn": turn, "_bin": F.pmod(F.shiftright(turn, 32), F.lit(bins))}
    )
    # Running totals in two steps, so that no task has to hold a whole source.
    totals = stored(sized.groupBy("_key", "_bin").agg(F.sum("size").alias("words")), "source-bins")
    found = totals.groupBy("_key").agg(F.sum("words").alias("words")).limit(max_sources + 1).collect()
    if len(found) > max_sources:
        raise ValueError(f"more than {max_sources} sources")
    found.sort(key=lambda r: (not r["_key"], r["_key"]))
    runs = _runs(
        [r["_key"] for r in found], [r["words"] for r in found],
        [weights[i % len(weights)] for i in range(len(found))], share, block_words, shards, seed,
    )
    plan = docs.sparkSession.createDataFrame(runs, RUN)
    starts = totals.select(
        F.col("_key").alias("key"),
        "_bin",
        (F.sum("words").over(Window.partitionBy("_key").orderBy("_bin")) - F.col("words")).alias("bin_start"),
    ).join(plan, "key")
    starts = starts.select(F.col("key").alias("_key"), "_bin", F.struct("*").alias("_run"))

    earlier = Window.partitionBy("_key", "_bin").orderBy("_turn", "doc_id", "size")
    upto = F.sum("size").over(earlier.rowsBetween(Window.unboundedPreceding, Window.currentRow))

    def taken_on(lap: int):
        """The document's words in each shard's run, when the runs pass it for the ``lap``-th time."""
        start = F.col("_start") + lap * F.col("_run.source_size")
        return F.transform(
            "_run.turns",
            lambda turn: F.struct(
                turn["shard"].alias("shard"),
                F.greatest(turn["low"] - start, F.lit(0)).alias("start"),
                F.least(turn["high"] - start, F.col("size")).alias("end"),
            ),
        )

    return (
        sized.join(starts, ["_key", "_bin"])
        .withColumn("_start", F.col("_run.bin_start") + upto - F.col("size"))
        .withColumns(
            {
                "source_size": F.col("_run.source_size"),
                "target": F.col("_run.target"),
                "spans": F.filter(F.concat(*map(taken_on, range(3))), lambda s: s["start"] < s["end"]),
            }
        )
        .withColumn("taken", F.aggregate("spans", F.lit(0).cast("long"), lambda a, s: a + s["end"] - s["start"]))
        .select(*docs.columns, *added)
    )


def mixed_documents(docs: DataFrame, **settings) -> DataFrame:
    """The mix itself: one row per taken range, with the columns of ``docs``.

    Takes the settings of :func:`mix_sources`.  A document taken twice comes
    twice; one cut by the end of its source's run keeps the taken words, joined
    by single spaces.
    """
    whole = docs.select(F.struct("*").alias("row"), "doc_id", "source", "text")
    pieces = mix_sources(whole, **settings).select("row", "size", F.explode("spans").alias("span"))
    length = F.col("span.end") - F.col("span.start")
    cut = F.array_join(
        F.slice(
            F.regexp_extract_all("row.text", F.lit(WORD), F.lit(0)),
            (F.col("span.start") + 1).cast("int"),
            length.cast("int"),
        ),
        " ",
    )
    text = F.when(length == F.col("size"), F.col("row.text")).otherwise(cut)
    return pieces.select(F.col("row").withField("text", text).alias("row")).select("row.*")
