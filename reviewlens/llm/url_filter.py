"""URL rules held in Bloom filter cascades: exact answers without a join.

A rule such as ``example.com/en/`` fits its host and all subdomains when the
URL's path starts with the rule's path.  So a URL has a small set of keys (its
host and every parent domain, each with the path beginnings that rules use),
and judging it means asking which of its keys are listed.

A Bloom filter answers that fast but wrongly lists a few keys.  Because all
keys of the corpus are known, the wrong ones can be found and encoded in a
second filter, the listed keys that the second one wrongly holds in a third,
and so on until nothing is wrong.  The first level at which a key is missing
then tells exactly whether it is listed.  The first filter is sized so that
no more wrong keys remain than there are listed ones; the cascade thus grows
with the list, and hardly with the corpus.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.llm.constants import long_array
from reviewlens.session import stored

# Share of keys that a level wrongly holds.  A half would give the smallest filters, but a level for each
# doubling of the list, and building a level takes a few Spark jobs.
LEVEL_SHARE = 1 / 256
RULE_SCHEMA = "host string, path string, verdict string"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url):
    """From after the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def url_path(url):
    """What follows the host, up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def url_keys(host, path, path_lengths: list[int]):
    """All keys under which a rule could fit, each with its length first, so that the longest is the greatest."""
    labels = F.split(host, r"\.")
    parents = F.transform(
        F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), ".")
    )
    starts = F.transform(
        F.filter(long_array(path_lengths), lambda n: n <= F.length(path)),
        lambda n: F.substring(path, F.lit(1), n.cast("int")),
    )
    keys = F.flatten(F.transform(parents, lambda parent: F.transform(starts, lambda start: F.concat(parent, start))))
    return F.transform(keys, lambda key: F.struct(F.length(key).alias("n"), key.alias("key")))


def hashed(key):
    """A key as two independent 64-bit hashes, which stand for it in every filter."""
    return F.struct(F.xxhash64(key).alias("a"), F.xxhash64(F.lit(1), key).alias("b"))


def _bound(value, use):
    """``use(value)``, with ``value`` computed once however often ``use`` refers to it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


class BloomLevel:
    """One Bloom filter, held as 64-bit words in the query plan."""

    def __init__(self, keys: DataFrame, n_keys: int, false_share: float, seed: int):
        probes = max(1, round(-math.log2(false_share)))
        self.seeds = [64 * seed + i for i in range(probes)]
        self.bits = 64 * math.ceil(n_keys * probes / math.log(2) / 64)
        at = keys.select(F.explode(F.transform(long_array(self.seeds), lambda s: self._place(F.col("hash"), s))))
        rows = (
            at.groupBy(F.shiftright("col", 6).alias("word"))
            .agg(F.bit_or(F.expr("shiftleft(1L, int(col & 63))")).alias("bits"))
            .collect()  # at most one row for each word of the filter
        )
        words = [0] * (self.bits // 64)
        for word, bits in rows:
            words[word] = bits
        self.words = long_array(words)

    def _place(self, key, seed):
        return F.pmod(F.xxhash64(key["a"], key["b"], seed), F.lit(self.bits))

    def holds(self, key):
        """Whether the filter holds the hashed ``key``; true for all encoded keys and a few others."""

        def is_set(seed):
            place = self._place(key, seed)
            word = F.get(self.words, F.shiftright(place, 6).cast("int"))
            return F.call_function("getbit", word, place.bitwiseAND(63).cast("int")) == 1

        return F.forall(long_array(self.seeds), is_set)


class BloomCascade:
    """Exact membership of ``listed(key)`` for every key of ``universe(key)``."""

    def __init__(self, listed: DataFrame, universe: DataFrame, seed: int = 1):
        self.levels: list[BloomLevel] = []
        known = universe.distinct().join(listed.distinct().withColumn("listed", F.lit(True)), "key", "left")
        known = stored(known.select(hashed(F.col("key")).alias("hash"), "listed"), "cascade-keys")
        inside, outside = known.where("listed").select("hash"), known.where("listed is null").select("hash")
        n_in, n_out = known.select(F.count("listed"), F.count_if(F.col("listed").isNull())).first()
        false_share = min(LEVEL_SHARE, max(n_in, 1) / (math.sqrt(2) * max(n_out, 1)))
        while n_in:
            level = BloomLevel(inside, n_in, false_share, seed + len(self.levels))
            self.levels.append(level)
            wrong = stored(outside.where(level.holds(F.col("hash"))), "cascade-level")
            inside, outside = wrong, inside
            n_in, false_share = wrong.count(), LEVEL_SHARE

    def holds(self, key):
        """Whether ``key``, which must be in the universe, is listed."""

        def answer(key_hash):
            found = F.lit(len(self.levels) % 2 == 1)
            for i, level in reversed(list(enumerate(self.levels))):
                found = F.when(level.holds(key_hash), found).otherwise(F.lit(i % 2 == 1))
            return found

        return _bound(hashed(key), answer)


def judge_urls(
    pages: DataFrame, rules: DataFrame, default: str = "allow", cascade_keys: int = 1 << 20
) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to every row of ``pages``.

    ``rules(host, path, verdict)`` has verdicts ``allow`` and ``block``.  The
    longest fitting rule decides; a rule listed with both verdicts blocks.  A
    URL that no rule fits has a null ``rule`` and the ``default`` verdict.
    Null URLs and those without ``://`` have an empty host and path, which no
    rule fits.  URLs may be of any length.  Columns of ``pages`` with the added
    names are replaced; repeated rows are all judged.

    The filters sit in the query plan.  Of a list with more than about
    ``cascade_keys`` rules that fit some page, each share of that size gets
    cascades and a pass over the pages of its own; the longest rule of all
    passes decides.
    """
    # Where a host ends and a path begins must be plain from the key alone.
    sound = (F.col("host") != "") & ~F.col("host").rlike("[/?#]") & ((F.col("path") == "") | F.col("path").startswith("/"))
    rules = stored(
        rules.where(sound)
        .groupBy(F.concat("host", "path").alias("key"), F.length("path").alias("n_path"))
        .agg(F.bool_or(F.col("verdict") == "block").alias("block")),
        "url-rules",
    )
    lengths = sorted(r[0] for r in rules.select("n_path").distinct().collect())
    keys = url_keys(F.col("host"), F.col("path"), lengths)
    judged = pages.withColumns({"host": url_host(F.col("url")), "path": url_path(F.col("url"))})
    judged = judged.withColumn("rule", F.lit(None).cast("struct<n: int, key: string, block: boolean>"))
    universe = stored(
        judged.select("host", "path").distinct().select(F.explode(keys)).select("col.key").distinct(), "url-keys"
    )
    fitting = stored(rules.join(universe, "key", "left_semi").select("key", "block"), "fitting-rules")
    n_passes = -(-fitting.count() // cascade_keys)

    def share(key):
        return F.pmod(F.xxhash64(F.lit(2), key), F.lit(max(n_passes, 1)))

    for i in range(n_passes):
        of_pass = share(F.col("key")) == i
        some = fitting.where(of_pass)
        listed = BloomCascade(some.select("key"), universe.where(of_pass))
        blocked = BloomCascade(some.where("block").select("key"), some.select("key"))
        longest = F.array_max(F.filter(keys, lambda k: (share(k["key"]) == i) & listed.holds(k["key"])))
        found = _bound(
            longest,
            lambda k: F.when(k.isNotNull(), F.struct(k["n"], k["key"], blocked.holds(k["key"]).alias("block"))),
        )
        judged = judged.withColumn("rule", F.greatest("rule", found))
        if i + 1 < n_passes:
            judged = stored(judged, "urls-in-part")
    verdict = F.when(F.col("rule.block"), "block").when(~F.col("rule.block"), "allow").otherwise(default)
    return judged.withColumns({"rule": F.col("rule.key"), "verdict": verdict})


def rule_table(spark: SparkSession, rules: list[tuple[str, str, str]]) -> DataFrame:
    """Rules given as (host, path, verdict) as a DataFrame."""
    return spark.createDataFrame(rules, RULE_SCHEMA)
