"""Small documents for the text operators' tests; every text here is made up."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed: int, n: int) -> str:
    """``n`` random words in lines of ten."""
    rng = random.Random(seed)
    words = ["".join(rng.choices("abcdefghilmnorstu", k=rng.randint(2, 8))) for _ in range(n)]
    return "\n".join(" ".join(words[i : i + 10]) for i in range(0, n, 10))


def documents(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    """One document per text, numbered from 0, in two sources."""
    rows = [(i, t, "en", f"s{i % 2}", len(t or "")) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


def odd_documents(spark: SparkSession) -> DataFrame:
    """Nulls in every column, empty and very long texts, ties and repeated rows."""
    rows = [
        (1, None, None, None, None),
        (2, "", "en", "a", 0),
        (3, " \t\n", "en", "a", 3),
        (4, prose(4, 200_000), "en", None, None),
        (5, prose(5, 60), "de", "b", 1),
        (5, prose(5, 60), "de", "b", 1),
        (6, prose(5, 60), "fr", "b", 1),
        (None, prose(7, 80), "en", "a", 1),
        (None, None, None, None, None),
    ]
    return spark.createDataFrame(rows, DOCS)


def with_clashing_columns(docs: DataFrame) -> DataFrame:
    """Extra columns under names that the operators add themselves."""
    names = ("verdict", "score", "size", "taken", "target", "spans", "shard", "slot", "row", "fp", "block")
    return docs.selectExpr("*", *(f"'x' as {name}" for name in names))
