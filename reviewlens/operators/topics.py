"""Themes that reviews speak about, learned from the words that occur together.

The model is latent Dirichlet allocation, learned step by step: each step
looks at one part of the reviews and moves the themes towards what their words
suggest.  Spark's tasks work out the themes of their reviews for many at once,
so only the table of words and themes, whose size is fixed, travels between steps.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.functions import count_rows, rounded_rating
from reviewlens.operators.quality import dedupe_reviews
from reviewlens.operators.search import WORD, review_text
from reviewlens.session import run_dir, stored

TOPICS_SCHEMA = "topic int, words array<string>, n_reviews long, avg_rating double"
BETWEEN_WORDS = WORD.replace("[", "[^")
# Every review is looked at once per round, a tenth of them in each step.
ROUNDS, PARTS = 4, 10
# The themes of a review are settled when they move by less than this share of a word, or after so many tries.
SETTLED, TRIES = 1e-2, 50
# So many reviews are worked out at once, which keeps their numbers in the processor's cache.
AT_ONCE = 1024


def _words(texts: pa.Array) -> pa.ListArray:
    """The words of each lower-case text, repeats included; empty strings may stand among them."""
    return pc.split_pattern(pc.replace_substring_regex(texts, BETWEEN_WORDS, " "), " ")


def _vocabulary(texts: DataFrame, size: int) -> list[str]:
    """The words that most reviews use, without stop words and words of over half of the reviews."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            listed = _words(batch["text"])
            found = listed.flatten().dictionary_encode()
            review = pc.list_parent_indices(listed).to_numpy().astype(np.int64)
            once = np.sort(review * len(found.dictionary) + found.indices.to_numpy())
            once = once[np.diff(once, prepend=-1) > 0]
            n = np.bincount(once % max(len(found.dictionary), 1), minlength=len(found.dictionary))
            yield pa.record_batch({"word": found.dictionary, "n": pa.array(n, pa.int64())})

    most = texts.where(F.col("text").rlike(WORD)).count() / 2
    counts = texts.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    left_out = ["", *StopWordsRemover.loadDefaultStopWords("english")]
    known = counts.where((F.col("n") <= most) & ~F.col("word").isin(left_out))
    return [r["word"] for r in known.orderBy(F.desc("n"), "word").limit(size).collect()]


def _known_terms(texts: DataFrame, vocabulary: list[str]) -> DataFrame:
    """The reviews that hold known words, with the numbers of these words, dealt into parts."""

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = pa.array(vocabulary, pa.string())
        for batch in batches:
            listed = _words(batch["text"])
            terms = pc.index_in(listed.flatten(), value_set=known)
            kept = terms.is_valid().to_numpy(zero_copy_only=False)
            sizes = np.bincount(pc.list_parent_indices(listed).to_numpy()[kept], minlength=len(batch))
            lists = pa.ListArray.from_arrays(pa.array(np.append(0, sizes.cumsum()), pa.int32()), terms.drop_null())
            numbered = pa.record_batch({"part": batch["part"], "star_rating": batch["star_rating"], "terms": lists})
            yield numbered.filter(pa.array(sizes > 0))

    part = F.pmod(F.xxhash64("review_id"), F.lit(PARTS)).cast("int").alias("part")
    path = run_dir(texts.sparkSession, "review-terms")
    numbered = texts.select(part, "star_rating", "text").mapInArrow(number, "part int, star_rating int, terms array<int>")
    numbered.write.partitionBy("part").parquet(path)
    return texts.sparkSession.read.schema("star_rating int, terms array<int>, part int").parquet(path)


def _shares(batch: pa.RecordBatch, chances: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For some reviews at a time: their terms, each term's share in every theme, and the reviews' themes.

    ``chances`` holds one row per theme: how likely it brings up each term.
    """
    prior = np.float32(1 / len(chances))
    for start in range(0, len(batch), AT_ONCE):
        listed = batch["terms"].slice(start, AT_ONCE)
        terms = listed.flatten().to_numpy()
        sizes = pc.list_value_length(listed).to_numpy()
        first = sizes.cumsum() - sizes
        likely = chances[:, terms]
        themes = np.ones((len(chances), len(sizes)), np.float32)
        for _ in range(TRIES):
            share = np.repeat(themes, sizes, axis=1)
            share *= likely
            share /= share.sum(axis=0)
            before, themes = themes, np.add.reduceat(share, first, axis=1) + prior
            if np.abs(themes - before).mean() < SETTLED:
                break
        yield terms, share, themes


def _learn(counted: DataFrame, topics: int, n_terms: int, seed: int) -> np.ndarray:
    """How likely each theme, one per row, brings up each term."""
    weights = np.random.default_rng(seed).gamma(1.0, 1.0, (topics, n_terms))
    names = [f"theme_{k}" for k in range(topics)]

    def chances() -> np.ndarray:
        smooth = weights + 1 / topics
        return (smooth / smooth.sum(axis=1, keepdims=True)).astype(np.float32)

    for step in range(ROUNDS * PARTS):
        now = chances()

        def add_up(batches: Iterator[pa.RecordBatch], now: np.ndarray = now) -> Iterator[pa.RecordBatch]:
            total = np.zeros((topics, n_terms))
            for batch in batches:
                for terms, share, _ in _shares(batch, now):
                    for k in range(topics):
                        total[k] += np.bincount(terms, share[k], n_terms)
            used = np.flatnonzero(total.any(axis=0))
            yield pa.record_batch([pa.array(used), *map(pa.array, total[:, used])], ["term", *names])

        sums = (
            counted.where(F.col("part") == step % PARTS)
            .select("terms")
            .mapInArrow(add_up, ", ".join(["term long", *(f"{name} double" for name in names)]))
            .groupBy("term")
            .agg(*(F.sum(name).alias(name) for name in names))
            .toArrow()
        )
        if len(sums):
            seen = np.zeros_like(weights)
            seen[:, sums["term"].to_numpy()] = [sums[name].to_numpy() for name in names]
            # Later steps move the themes less, so that these come to rest.
            pace = (step + 1) ** -0.6
            weights = (1 - pace) * weights + pace * PARTS * seen
    return chances()


def review_topics(
    reviews: DataFrame, topics: int = 10, top_words: int = 10, vocabulary: int = 1 << 14, seed: int = 42
) -> DataFrame:
    """The ``topics`` themes of all reviews: their leading words, reviews and mean rating.

    A review belongs to its strongest theme; copies count once, and reviews
    without a known word belong to none.  The ``vocabulary`` most frequent
    words are known, without English stop words and words that over half of
    the reviews use, which tell no themes apart.
    """
    spark = reviews.sparkSession
    texts = dedupe_reviews(reviews).select("review_id", "star_rating", F.lower(review_text()).alias("text"))
    texts = stored(texts, "review-texts")
    known = _vocabulary(texts, vocabulary)
    if not known:
        return spark.createDataFrame([], TOPICS_SCHEMA)
    counted = _known_terms(texts, known)
    chances = _learn(counted, topics, len(known), seed)

    def strongest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [themes.argmax(axis=0) for _, _, themes in _shares(batch, chances)]
            if found:
                topic = pa.array(np.concatenate(found), pa.int32())
                yield pa.record_batch({"topic": topic, "star_rating": batch["star_rating"]})

    themed = counted.select("star_rating", "terms").mapInArrow(strongest, "topic int, star_rating int")
    rated = themed.groupBy("topic").agg(count_rows(), rounded_rating())
    leading = [(k, [known[i] for i in np.argsort(-row, kind="stable")[:top_words]]) for k, row in enumerate(chances)]
    return (
        spark.createDataFrame(leading, "topic int, words array<string>")
        .join(rated, "topic", "left")
        .select("topic", "words", F.coalesce("n_reviews", F.lit(0)).alias("n_reviews"), "avg_rating")
    )
