"""Quality rules: two fixed rules, then boosted trees over document statistics."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.llm import boosted_trees
from reviewlens.llm.words import utf8

SYMBOLS = b"#*$%&|<>"
UPPER = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
LOWER = UPPER.lower()
DIGITS = b"0123456789"

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

COUNTS = (
    "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
    "n_distinct_words", "n_lines", "n_upper", "n_lower", "n_digits",
)

# Model inputs with the direction the quality score may take as each grows.
FEATURES = {
    "symbols per word": -1,
    "share of duplicated lines": -1,
    "share of repeated words": -1,
    "share of capitals among ASCII letters": -1,
    "share of digits": 0,
    "mean word length": 0,
    "share of distinct words": 0,
    "words per line": 0,
    "log of words": 0,
}


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a three-word window found at least twice, first findings included."""
    if len(words) < 4:
        return 0
    numbers: dict[bytes, int] = {}
    ids = np.array([numbers.setdefault(w, len(numbers)) for w in words], np.int64)
    _, pairs = np.unique(ids[:-2] * len(numbers) + ids[1:-1], return_inverse=True)
    _, windows, found = np.unique(pairs * len(numbers) + ids[2:], return_inverse=True, return_counts=True)
    again = found[windows] > 1
    covered = np.zeros(len(words), bool)
    for shift in range(3):
        covered[shift : shift + len(again)] |= again
    return int(covered.sum())


def count_statistics(text: bytes) -> tuple[int, ...]:
    """The figures named in ``COUNTS`` for one text."""
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    letters = np.frombuffer(b"".join(words), np.int8)

    def among(characters: bytes) -> int:
        return len(text) - len(text.translate(None, characters))

    return (
        len(words),
        int((letters > -65).sum()),  # every byte but UTF-8 continuation bytes
        among(SYMBOLS),
        len(lines) - len(set(lines)),
        repeated_words(words),
        len(set(words)),
        len(lines),
        among(UPPER),
        among(LOWER),
        among(DIGITS),
    )


def features(counts: np.ndarray) -> np.ndarray:
    """Model inputs, in the order of ``FEATURES``, from rows of ``COUNTS``."""
    words, chars, symbols, dup_lines, repeats, distinct, lines, upper, lower, digits = np.maximum(
        counts.reshape(-1, len(COUNTS)), 0
    ).T.astype(float)
    some = np.maximum(words, 1)
    return np.stack(
        [
            symbols / some,
            dup_lines / np.maximum(lines, 1),
            repeats / some,
            upper / np.maximum(upper + lower, 1),
            digits / np.maximum(chars, 1),
            chars / some,
            distinct / some,
            words / np.maximum(lines, 1),
            np.log1p(words),
        ],
        axis=1,
    )


def statistics(text, model: boosted_trees.Trees | None = None):
    """A struct column with ``COUNTS`` of a text column and, given a model, its ``quality`` score."""
    kind = ", ".join(f"{name}: bigint" for name in COUNTS)

    @F.arrow_udf(f"struct<{kind}, quality: double>")
    def column(texts: pa.Array) -> pa.Array:
        counts = np.array([count_statistics(t) for t in utf8(texts)], np.int64).reshape(-1, len(COUNTS))
        score = model.score(features(counts)) if model else np.full(len(counts), np.nan)
        return pa.StructArray.from_arrays([*map(pa.array, counts.T), pa.array(score)], [*COUNTS, "quality"])

    # Marked so that Spark does not run it again for every field that a filter uses.
    return column.asNondeterministic()(text)


def fit_quality_model(docs: DataFrame, labels: DataFrame, max_labelled: int = 20_000) -> boosted_trees.Trees:
    """Fit the trees to ``labels(doc_id, quality)`` of ``docs(doc_id, text)``.

    At most ``max_labelled`` labelled documents are used, chosen by a hash of
    ``doc_id``.  Only their statistics, a few numbers each, reach the driver.
    """
    sample = (
        labels.where("doc_id is not null and quality is not null")
        .groupBy("doc_id")
        .agg(F.max("quality").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_labelled)
    )
    rows = (
        docs.select("doc_id", "text")
        .join(F.broadcast(sample), "doc_id")  # max_labelled rows of two numbers
        .select("doc_id", "label", statistics(F.col("text")).alias("s"))
        .select("doc_id", "label", *(f"s.{name}" for name in COUNTS))
        .orderBy("doc_id", *COUNTS)
        .limit(max_labelled)
        .toPandas()
    )
    counts = rows[list(COUNTS)].to_numpy(np.int64)
    return boosted_trees.fit(features(counts), rows["label"].to_numpy(float), list(FEATURES.values()))


def judge_quality(docs: DataFrame, labels: DataFrame, max_labelled: int = 20_000) -> DataFrame:
    """Add to every row of ``docs`` a struct ``verdict`` with its statistics and what the rules say.

    ``base_failed``: fewer than 50 words, or over half of the words in repeated
    three-word windows.  ``kept``: not failed, and the model gives quality at
    least one half.  Null and empty texts have no words and fail.  Without
    usable labels the model has no opinion and only the fixed rules decide.
    A column of ``docs`` that is itself called ``verdict`` is replaced.
    """
    model = fit_quality_model(docs, labels, max_labelled)
    judged = docs.withColumn("verdict", statistics(F.col("text"), model))
    words, repeats = F.col("verdict.n_words"), F.col("verdict.n_repeat_words")
    failed = (words < MIN_WORDS) | (100 * repeats > MAX_REPEAT_PERCENT * words)
    return judged.withColumn(
        "verdict",
        F.col("verdict")
        .withField("base_failed", failed)
        .withField("kept", ~failed & (F.col("verdict.quality") >= 0.5)),
    )


def keep_good_documents(docs: DataFrame, labels: DataFrame, max_labelled: int = 20_000) -> DataFrame:
    """The rows of ``docs`` that the quality rules keep, with the columns of ``docs``."""
    judged = judge_quality(docs.select(F.struct("*").alias("row"), "doc_id", "text"), labels, max_labelled)
    return judged.where("verdict.kept").select("row.*")
