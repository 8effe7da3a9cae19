"""Words and word shingles of UTF-8 text, shared by the text operators.

A word is a run of bytes other than the six ASCII whitespace characters
(space, tab, newline, vertical tab, form feed, carriage return).  That is
what ``bytes.split()`` yields, so no pattern is needed, and letters outside
ASCII stay whole.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import functions as F

LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")


def utf8(texts: pa.Array) -> list[bytes]:
    """The texts of an Arrow string column as UTF-8 bytes; a null counts as empty."""
    return [text or b"" for text in texts.cast(pa.binary()).to_pylist()]


def shingles(words: list[bytes], size: int) -> list[bytes]:
    """Every run of ``size`` words joined by single spaces, repeats included.

    A text with fewer words has one shingle, its whole word sequence; a text
    without words has none.
    """
    if len(words) <= size:
        return [b" ".join(words)] if words else []
    return list(map(b" ".join, zip(*(words[i:] for i in range(size)))))


def hashes(items: list[bytes], seed: int = 42) -> np.ndarray:
    """64-bit xxHash of each item, as unsigned integers."""
    digest = xxhash.xxh64_intdigest
    return np.fromiter((digest(item, seed) for item in items), np.uint64, len(items))


def word_count(text):
    """Number of words of a text column; null texts have none."""

    @F.arrow_udf("bigint")
    def column(texts: pa.Array) -> pa.Array:
        return pa.array([len(t.split()) for t in utf8(texts)], pa.int64())

    return column(text)
