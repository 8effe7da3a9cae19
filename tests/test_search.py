"""Full-text search over reviews, against a plain computation of the ranking."""

from __future__ import annotations

import math
import unicodedata
from collections import Counter

import pytest
from pyspark.sql import functions as F

from reviewlens.operators import search
from reviewlens.operators.search import search_index, write_review_index
from reviewlens.sources.parquet import REVIEW_SCHEMA
from tests.edge_reviews import EDGE, full_row

# Made-up reviews: id, headline, body.
TEXTS = [
    ("A1", "Small screen", "The SCREEN broke.<br />Screen again &#34;broke&#34;"),
    ("A2", None, "A small, small box"),
    ("A3", "Écran cassé", None),
    ("A4", "", ""),
    ("A5", "long", "word " * 3000 + "screen"),
    ("A6", "smallest screens", "nothing broken"),
]


def reviews(spark):
    rows = []
    for name, headline, body in [*TEXTS, TEXTS[0]]:  # one review comes twice
        row = list(full_row(EDGE[0]))
        row[0], row[12], row[13] = name, headline, body
        rows.append(tuple(row))
    return spark.createDataFrame(rows, REVIEW_SCHEMA)


def plain_words(text: str) -> list[str]:
    kept = (c if unicodedata.category(c)[0] in "LM" or unicodedata.category(c) == "Nd" else " " for c in text.lower())
    return "".join(kept).split()


def plain_search(query: str) -> dict[str, float]:
    texts = {
        name: plain_words(f"{head or ''} {body or ''}".replace("<br />", " ").replace("&#34;", '"'))
        for name, head, body in TEXTS
    }
    mean = sum(map(len, texts.values())) / len(texts)
    scores: Counter = Counter()
    for word in set(plain_words(query)):
        holding = [name for name, words in texts.items() if word in words]
        for name in holding:
            here, length = texts[name].count(word), len(texts[name])
            rarity = math.log(1 + (len(texts) - len(holding) + 0.5) / (len(holding) + 0.5))
            scores[name] += rarity * 2.2 * here / (here + 1.2 * (0.25 + 0.75 * length / mean))
    return dict(scores)


@pytest.fixture(scope="module")
def index(spark, tmp_path_factory):
    path = f"{tmp_path_factory.mktemp('search')}/index"
    write_review_index(reviews(spark), path)
    return path


@pytest.mark.parametrize("query", ["small screen broke", "ÉCRAN", "Screen screen", "absent", "?!"])
def test_ranking_equals_the_plain_computation(spark, index, query):
    found = search_index(spark, index, query).collect()
    assert {r["review_id"]: r["score"] for r in found} == pytest.approx(plain_search(query))
    assert [r["score"] for r in found] == sorted((r["score"] for r in found), reverse=True)


def test_a_search_reads_only_the_buckets_of_its_words(spark, index):
    files = search_index(spark, index, "screen")._jdf.queryExecution().toString()
    assert "PartitionFilters: [isnotnull(bucket" in files and "PushedFilters: [IsNotNull(word), EqualTo(word,screen)]" in files


def test_more_words_are_written_in_more_slices(spark, scratch, monkeypatch):
    """Made-up reviews that all hold one word, whose bucket no task writes whole."""
    monkeypatch.setattr(search, "SLICE_WORDS", 10)
    rows = [list(full_row(EDGE[0])) for _ in range(200)]
    for i, row in enumerate(rows):
        row[0], row[12], row[13] = f"R{i}", "same", " ".join(f"w{i}x{j}" for j in range(19))
    write_review_index(spark.createDataFrame([tuple(row) for row in rows], REVIEW_SCHEMA), f"{scratch}/index")
    stored = spark.read.parquet(f"{scratch}/index/words")
    assert stored.count() == 200 * 20
    assert max(r["count"] for r in stored.groupBy(F.input_file_name()).count().collect()) < 50
    assert search_index(spark, f"{scratch}/index", "same").count() == 200


def test_an_unfinished_index_is_refused(spark, scratch):
    with pytest.raises(FileNotFoundError):
        search_index(spark, scratch, "screen")
