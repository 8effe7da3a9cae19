"""A seven-row review table covering null keys, unrated and unvoted reviews, and ties.

The rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from reviewlens.sources.parquet import REVIEW_SCHEMA

D = dt.date(2015, 3, 1)

# review_id, customer_id, product_id, product_title, product_category, star_rating,
# helpful_votes, total_votes, verified_purchase, review_headline
EDGE = [
    ("R1", 1, "P1", "Alpha", "Books", 5, 3, 4, True, "h1"),
    ("R2", 1, "P1", "Alpha v2", "Books", 4, 1, 1, True, "h2"),
    ("R3", 2, "P2", "Beta", "Books", None, 10, 10, False, "h3"),
    ("R4", 2, "P2", None, "Toys", 5, 0, 0, False, "h4"),
    ("R5", 3, "P3", "Gamma", "Toys", 4, 57, 800, False, "h5"),
    ("R6", None, None, "Delta", None, 1, None, 5, None, "h6"),
    ("R7", 4, "P4", "Épsilon", "Music", None, 99, None, True, None),
]


def full_row(r, marketplace="US", date=D):
    rid, cust, prod, title, cat, rating, helpful, total, verified, headline = r
    return (
        rid, marketplace, cust, prod, 100, title, cat, rating, helpful, total,
        "N", verified, headline, "body " + rid, date,
    )


def edge_reviews(spark, rows=EDGE):
    return spark.createDataFrame([full_row(r) for r in rows], REVIEW_SCHEMA)
