"""Toxicity scores from a factorization machine over hashed terms.

A text is the set of its terms: words, and the first letters of words, so that
endings not seen in training still count.  Every term of the labelled texts has
a weight and a short vector; the product of two vectors is the extra weight of
their terms appearing together, which a plain linear model cannot express.

No term is left out beforehand.  Instead, a weight stays zero until the texts
that hold its term have pulled it clearly in one direction, and vectors grow
only where two terms keep going together with a label.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.llm.words import LOWER, hashes, utf8

# Lower-cases A-Z and turns every other ASCII character but digits into a space.
PLAIN = bytes(c if c >= 128 or chr(c).isalnum() else 32 for c in LOWER)
BUCKETS = 1 << 22
PREFIX_BYTES = (4, 5)
# A weight is zero until its slopes add up to SPARSITY.  Its steps then have a length of RATE / (CALM + the
# root of its squared slopes).
RATE, CALM, SPARSITY = 5.0, 100.0, 25.0
FACTOR_RATE, FACTOR_START = 0.001, 0.01
# Vectors no longer than this have not left their random start.
IDLE_FACTOR = 0.05


def term_buckets(text: bytes) -> np.ndarray:
    """The distinct hash buckets of a text's words and word beginnings, in order."""
    words = set(text.translate(PLAIN).split())
    terms = set(words)
    for n in PREFIX_BYTES:
        terms.update([word[:n] + b"*" for word in words if len(word) >= n])
    return np.unique(hashes(list(terms), seed=0) % BUCKETS).astype(np.int64)


@dataclass(frozen=True)
class FactorizationMachine:
    """``buckets`` is sorted; row i of ``weights`` and ``factors`` belongs to its i-th entry."""

    buckets: np.ndarray
    weights: np.ndarray
    factors: np.ndarray
    base: float

    def score(self, texts: list[np.ndarray]) -> np.ndarray:
        """Probability of label 1 for texts given as term buckets."""
        row = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
        terms = np.concatenate(texts) if texts else np.zeros(0, np.int64)
        at = np.searchsorted(self.buckets, terms)
        known = np.append(self.buckets, -1)[at] == terms
        row, at = row[known], at[known]

        def total(values: np.ndarray) -> np.ndarray:
            return np.bincount(row, values, len(texts))

        out = self.base + total(self.weights[at])
        for factor in self.factors[at].T:
            out += (total(factor) ** 2 - total(factor**2)) / 2
        return 1 / (1 + np.exp(-np.clip(out, -30, 30)))


def fit_machine(
    texts: list[np.ndarray], labels: np.ndarray, n_factors: int = 4, epochs: int = 12, batch: int = 256, seed: int = 7
) -> FactorizationMachine:
    """Fit to texts given as term buckets, by gradient steps on the log loss of small batches.

    Weights follow the regularised leader (FTRL-proximal), which keeps most of
    them at zero.  Slopes of vectors are divided by the length of the text.
    """
    terms = np.unique(np.concatenate([np.zeros(0, np.int64), *texts]))
    share = (labels.sum() + 0.5) / (len(labels) + 1)
    base = float(np.log(share / (1 - share)))
    rng = np.random.default_rng(seed)
    factors = rng.normal(0, FACTOR_START, (len(terms), n_factors)).astype(np.float32)
    pull, squares = np.zeros((2, len(terms)))

    def weights(at) -> np.ndarray:
        free = np.sign(pull[at]) * np.maximum(np.abs(pull[at]) - SPARSITY, 0)
        return -free * RATE / (CALM + np.sqrt(squares[at]))

    order = rng.permutation(len(texts))
    batches = []
    for some in (order[i : i + batch] for i in range(0, len(order), batch)):
        found, place = np.unique(np.concatenate([texts[i] for i in some]), return_inverse=True)
        length = np.array([len(texts[i]) for i in some])
        batches.append((labels[some], np.searchsorted(terms, found), place, np.repeat(np.arange(len(some)), length), length))
    for label, at, place, row, length in batches * epochs:

        def per_text(values: np.ndarray) -> np.ndarray:
            return np.bincount(row, values[place], len(label))

        def per_term(values: np.ndarray) -> np.ndarray:
            return np.bincount(place, values, len(at))

        weight, factor = weights(at), factors[at]
        sums = np.stack([per_text(f) for f in factor.T], axis=1)
        out = base + per_text(weight) + ((sums**2).sum(1) - per_text((factor**2).sum(1))) / 2
        error = 1 / (1 + np.exp(-np.clip(out, -30, 30))) - label
        slope = per_term(error[row])
        step = (np.sqrt(squares[at] + slope**2) - np.sqrt(squares[at])) / RATE
        pull[at] += slope - step * weight
        squares[at] += slope**2
        scaled = error / np.maximum(length / 40, 1)
        slopes = np.stack([per_term((scaled * s)[row]) for s in sums.T], axis=1) - per_term(scaled[row])[:, None] * factor
        factors[at] -= np.clip(FACTOR_RATE * slopes, -0.1, 0.1)
    weight = weights(slice(None))
    moved = (weight != 0) | (np.linalg.norm(factors, axis=1) > IDLE_FACTOR)
    return FactorizationMachine(terms[moved], weight[moved], factors[moved].astype(float), base)


def fit_toxicity_model(docs: DataFrame, labels: DataFrame, max_labelled: int = 10_000) -> FactorizationMachine:
    """Fit to ``labels(doc_id, toxic)`` of ``docs(doc_id, text)``.

    At most ``max_labelled`` labelled documents are used, chosen by a hash of
    ``doc_id``, with all of their terms.  Without usable labels every text
    scores one half.
    """
    sample = (
        labels.where("doc_id is not null and toxic is not null")
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_labelled)
    )

    @F.arrow_udf("array<int>")
    def buckets(texts: pa.Array) -> pa.Array:
        return pa.array([term_buckets(t) for t in utf8(texts)], pa.list_(pa.int32()))

    known = (
        docs.select("doc_id", "text")
        .join(F.broadcast(sample), "doc_id")  # max_labelled rows of two numbers
        .select("doc_id", "label", buckets("text").alias("terms"))
        .orderBy("doc_id", "label", F.size("terms"))
        .limit(max_labelled)
        .toArrow()
    )
    texts = [np.asarray(terms.values, np.int64) for terms in known["terms"]]
    return fit_machine(texts, known["label"].to_numpy().astype(float))


def toxicity(text, model: FactorizationMachine):
    """The probability that a text column is toxic; null and empty texts get the base rate."""

    @F.arrow_udf("double")
    def column(texts: pa.Array) -> pa.Array:
        return pa.array(model.score([term_buckets(t) for t in utf8(texts)]))

    return column.asNondeterministic()(text)


def score_toxicity(docs: DataFrame, labels: DataFrame, **settings) -> DataFrame:
    """Add ``score`` (0 to 1, higher is more likely toxic) to every row of ``docs``.

    Takes the settings of :func:`fit_toxicity_model`.  An existing column
    called ``score`` is replaced; an empty table stays empty.  Very long texts
    are scored whole; null and empty ones get the base rate.
    """
    return docs.withColumn("score", toxicity(F.col("text"), fit_toxicity_model(docs, labels, **settings)))
