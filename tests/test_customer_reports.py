"""Reports on customers, products over time and words, on rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import random
import re
import unicodedata
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from reviewlens import jobs
from reviewlens.operators import customers, products, sampling, text
from reviewlens.sources.parquet import REVIEW_SCHEMA, read_reviews
from tests.edge_reviews import full_row


def review(i, customer, product, rating=5, date=dt.date(2015, 3, 1)):
    return full_row((f"R{i}", customer, product, "T", "Books", rating, 0, 0, True, "h"), date=date)


def test_rating_drift_skips_gaps_small_months_and_exact_moves(spark):
    def month(product, year, number, ratings):
        return [review(0, 1, product, r, dt.date(year, number, 5)) for r in ratings]

    rows = (
        month("A", 2014, 12, [5, 5]) + month("A", 2015, 1, [3, 3, None])
        + month("B", 2015, 1, [5, 5]) + month("B", 2015, 3, [1, 1])  # a gap
        + month("C", 2015, 1, [5, 5]) + month("C", 2015, 2, [1, None])  # too few rated
        + month("D", 2015, 1, [5, 5]) + month("D", 2015, 2, [4, 5])  # moves by exactly 0.5
        + month(None, 2015, 1, [5, 5]) + month(None, 2015, 2, [1, 1])
    )
    got = products.product_rating_drift(spark.createDataFrame(rows, REVIEW_SCHEMA), min_rated=2).collect()
    assert [tuple(r) for r in got] == [("A", dt.date(2015, 1, 1), 2, 2, 5.0, 3.0, -2.0)]


def test_retention_counts_months_from_the_first_review(spark):
    days = [(1, (2014, 11, 30)), (1, (2015, 1, 2)), (1, (2015, 1, 9)), (2, (2014, 11, 1)), (None, (2014, 1, 1))]
    rows = [review(i, c, "P", date=dt.date(*day)) for i, (c, day) in enumerate(days)]
    got = customers.customer_retention(spark.createDataFrame(rows, REVIEW_SCHEMA)).collect()
    assert {tuple(r) for r in got} == {(dt.date(2014, 11, 1), 0, 2, 2, 1.0), (dt.date(2014, 11, 1), 2, 1, 2, 0.5)}


def test_sample_accuracy_laws(spark, sf001):
    reviews = read_reviews(spark, f"{sf001}/product_reviews.parquet")
    got = sampling.sample_accuracy(reviews).collect()
    assert len(got) == reviews.select("product_category").where("product_category is not null").distinct().count()
    for r in got:
        assert abs(r.sample_reviews - 0.1 * r.n_reviews) <= 4 * (0.09 * r.n_reviews) ** 0.5 + 2
        assert (r.rating_gap is None) == (r.sample_avg_rating is None or r.avg_rating is None)
    whole = sampling.sample_accuracy(reviews, fraction=1.0).collect()
    assert all(r.sample_reviews == r.n_reviews and r.rating_gap in (0, None) for r in whole)


def words_of(body: str) -> set[str]:
    body = body.replace("<br />", " ").replace("&#34;", '"').lower()
    letters = "".join(c if unicodedata.category(c)[0] in "LM" or unicodedata.category(c) == "Nd" else " " for c in body)
    return set(re.split(" +", letters)) - {""}


def test_word_ratings_against_python(spark, sf001, odd_dir):
    for folder in (sf001, odd_dir):
        rows = spark.read.parquet(f"{folder}/product_reviews.parquet").select("review_body", "star_rating").collect()
        seen = defaultdict(list)
        for body, rating in rows:
            try:
                found = words_of(bytes(body).decode()) if body is not None else ()
            except UnicodeDecodeError:
                continue
            for word in found:
                seen[word].append(rating)
        got = {r.word: (r.n_reviews, r.avg_rating) for r in jobs.word_ratings(spark, folder).collect()}
        assert {w: n for w, (n, _) in got.items()} == {w: len(r) for w, r in seen.items()}
        for word, (_, mean) in got.items():
            rated = [r for r in seen[word] if r is not None]
            assert (mean is None and not rated) or abs(mean - sum(rated) / len(rated)) <= 0.005 + 1e-9


def test_words_keep_accents_and_join_marks(spark):
    body = "Café CAFÉ don't 5-star<br />&#34;Ok&#34; <b>"
    df = spark.createDataFrame([(body, 4), (body, None)], "review_body string, star_rating int")
    got = {tuple(r) for r in text.word_ratings(df).collect()}
    assert got == {(w, 2, 4.0) for w in ("café", "café", "don", "t", "5", "star", "ok", "b")}
    assert text.word_ratings(df.where(F.lit(False))).count() == 0
