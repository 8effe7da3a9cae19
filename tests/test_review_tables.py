"""Cleaning, refreshing and reconciling review tables, on rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import hashlib

from reviewlens.operators.quality import reject_reasons
from reviewlens.plans import runs
from reviewlens.sources.parquet import REVIEW_COLUMNS, REVIEW_SCHEMA
from tests.edge_reviews import edge_reviews, full_row
from tests.helpers import bag


def review(rid, category="Books", rating=5, helpful=1, total=2, date=dt.date(2015, 3, 1)):
    return full_row((rid, 1, "P1", "Alpha", category, rating, helpful, total, True, "h"), date=date)


def test_clean_review_table(spark, scratch):
    rows = [
        review("R1", "Books"), review("R1", "Books"), review("R2", " books "), review("R3", "Books "),
        review("R4", "toys"), review("R5", "Toys"), review("R6", None, None, None, None), review("R7", "  "),
        review("X1", "BOOKS", rating=6), review("X2", "BOOKS", helpful=3), review("X3", "BOOKS", total=-1),
        review("X4", "BOOKS", date=dt.date(2014, 12, 31), rating=0),
    ]
    out = runs.clean_review_table(spark.createDataFrame(rows, REVIEW_SCHEMA), f"{scratch}/reviews")
    assert out.columns == list(REVIEW_COLUMNS)
    assert {r.review_id: r.product_category for r in out.collect()} == {
        "R1": "Books", "R2": "Books", "R3": "Books", "R4": "Toys", "R5": "Toys", "R6": None, "R7": "",
    }
    rejected = spark.read.parquet(f"{scratch}/reviews-rejected").collect()
    assert {r.review_id: r.reasons for r in rejected} == {
        "X1": ["rating_out_of_range"],
        "X2": ["more_helpful_than_total"],
        "X3": ["negative_votes", "more_helpful_than_total"],
        "X4": ["rating_out_of_range", "before_period"],
    }
    again = runs.clean_review_table(out, f"{scratch}/again")
    assert bag(again.collect()) == bag(out.collect())


def test_broken_text_is_rejected(spark):
    # Deliberately invalid UTF-8, made up for the test.
    broken = edge_reviews(spark).selectExpr(
        *(c if c != "review_body" else "cast(X'C328' as string) as review_body" for c in REVIEW_COLUMNS)
    )
    assert all("invalid_text" in r.r for r in broken.select(reject_reasons().alias("r")).collect())
