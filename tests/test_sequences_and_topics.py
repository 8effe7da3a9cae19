"""Category sequences against counting every order, and themes of made-up reviews."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter
from itertools import combinations

from reviewlens.operators.sequences import category_sequences
from reviewlens.operators.topics import review_topics
from reviewlens.sources.parquet import REVIEW_SCHEMA
from tests.edge_reviews import EDGE, full_row


def review(key, customer, category, day=0, stars=5):
    row = (key, customer, "P", "T", category, stars, 0, 0, True, "")
    return full_row(row, date=dt.date(2015, 3, 1) + dt.timedelta(day))


def test_category_sequences_against_every_order(spark):
    """Made-up customers enter up to six categories within a few days, some on the same day."""
    pick = random.Random(3)
    rows, followers = [], Counter()
    for customer in range(150):
        first: dict[str, int] = {}
        for i in range(pick.randint(1, 9)):
            category, day = pick.choice("ABCDEF"), pick.randint(0, 8)
            first[category] = min(day, first.get(category, day))
            rows += [review(f"{customer}-{i}", customer, category, day)] * pick.choice([1, 1, 2])
        route = sorted(first, key=first.get)
        for size in range(2, len(route) + 1):
            for some in combinations(route, size):
                followers[some] += all(first[a] < first[b] for a, b in zip(some, some[1:]))
    rows += [review("none", None, "A"), review("bare", 1, None)]
    reviews = spark.createDataFrame(rows, REVIEW_SCHEMA)
    for min_customers, one_in in ((10, 100), (3, 10)):
        least = max(min_customers, -(-150 // one_in))
        got = category_sequences(reviews, min_customers, one_in).collect()
        assert {tuple(r.categories): r.n_customers for r in got} == {s: n for s, n in followers.items() if n >= least}
        assert len(got) > 5 and all(r.share == r.n_customers / 150 for r in got)
    few = category_sequences(spark.createDataFrame([full_row(r) for r in EDGE], REVIEW_SCHEMA))
    assert few.collect() == [] and few.columns == ["categories", "n_customers", "share"]
    assert category_sequences(reviews.limit(0)).collect() == []


def test_topics_tell_themes_apart(spark):
    """Made-up reviews speak either of a book, with five stars, or of a kettle, with one."""
    pick = random.Random(4)
    themes = {5: "plot author chapter novel ending".split(), 1: "kettle boils lid steel leaks".split()}
    rows = []
    for i in range(400):
        stars = pick.choice([1, 5])
        row = list(review(f"r{i}", i, "A", stars=stars))
        row[REVIEW_SCHEMA.fieldNames().index("review_body")] = " ".join(pick.choices(themes[stars], k=12)) + " the"
        rows += [tuple(row)] * pick.choice([1, 2])
    reviews = spark.createDataFrame(rows, REVIEW_SCHEMA)
    got = review_topics(reviews, topics=2, top_words=5).collect()
    assert {r.avg_rating: set(r.words) for r in got} == {float(s): set(words) for s, words in themes.items()}
    assert sum(r.n_reviews for r in got) == 400
    assert review_topics(reviews.limit(0)).collect() == []


def test_topics_look_at_every_review_with_a_known_word(spark):
    """Made-up reviews that all use the same word tell no themes apart; other words are dealt whole."""
    at = REVIEW_SCHEMA.fieldNames().index("review_body")
    rows = [list(review(f"r{i}", i, "A")) for i in range(60)]
    for i, row in enumerate(rows):
        row[at - 1], row[at] = None, "Same"
    reviews = spark.createDataFrame([tuple(row) for row in rows], REVIEW_SCHEMA)
    assert review_topics(reviews).collect() == []
    for i, row in enumerate(rows):
        row[at] = f"Same, THE caf\u00e9{i % 20} x{i % 20} x{i % 20}" if i % 6 else None
    reviews = spark.createDataFrame([tuple(row) for row in rows], REVIEW_SCHEMA)
    got = review_topics(reviews, topics=3, top_words=40).collect()
    assert len(got) == 3 and sum(r.n_reviews for r in got) == 50
    assert {w for r in got for w in r.words} == {f"{word}{i}" for word in ("caf\u00e9", "x") for i in range(20) if any(j % 6 for j in range(i, 60, 20))}
