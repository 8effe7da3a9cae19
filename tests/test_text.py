"""Text reports checked against plain Python over the whole stored bytes."""

from __future__ import annotations

import re

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from reviewlens import jobs
from reviewlens.operators import text
from reviewlens.operators.quality import TEXT_COLUMNS, invalid_text_rows


def _valid(b: bytes) -> bool:
    try:
        b.decode("utf-8")
        return True
    except UnicodeDecodeError:
        return False


def test_invalid_text_rows_match_python(spark, sf001):
    table = pq.read_table(f"{sf001}/product_reviews.parquet").to_pylist()
    want = sorted(
        (r["review_id"].decode(), tuple(c for c in TEXT_COLUMNS if r[c] is not None and not _valid(r[c])))
        for r in table
        if any(r[c] is not None and not _valid(r[c]) for c in TEXT_COLUMNS)
    )
    got = sorted((r.review_id, tuple(r.invalid_columns)) for r in jobs.invalid_text_rows(spark, sf001).collect())
    assert got == want and len(got) > 0


def test_invalid_text_rows_on_made_up_bytes(spark):
    # A made-up row whose headline is Latin-1 bytes, not UTF-8.
    raw = spark.createDataFrame(
        [("R1", b"caf\xe9"), ("R2", "café".encode())], "review_id string, review_headline binary"
    )
    df = raw.select(
        "review_id",
        *[
            F.col(c).cast("string").alias(c) if c == "review_headline" else F.lit(None).cast("string").alias(c)
            for c in TEXT_COLUMNS
            if c != "review_id"
        ],
    )
    assert [tuple(r) for r in invalid_text_rows(df).collect()] == [("R1", ["review_headline"])]


def _words(body: bytes | None) -> int | None:
    if body is None:
        return None
    s = body.decode("utf-8", errors="replace")
    s = re.sub(r"(?i)<br\s*/?>", " ", s)
    return len(re.findall(r"[^ \t\n\x0b\f\r]+", s))


def test_review_length_matches_python(spark, sf001):
    table = pq.read_table(f"{sf001}/product_reviews.parquet", columns=["star_rating", "review_body"]).to_pylist()
    groups: dict = {}
    for r in table:
        groups.setdefault(r["star_rating"], []).append(_words(r["review_body"]))
    got = {r.star_rating: r for r in jobs.review_length_by_rating(spark, sf001).collect()}
    assert set(got) == set(groups)
    for rating, words in groups.items():
        present = [w for w in words if w is not None]
        row = got[rating]
        assert row.n_reviews == len(words) and row.n_with_body == len(present)
        assert row.max_words == max(present)
        assert abs(row.avg_words - sum(present) / len(present)) <= 0.005 + 1e-9


def test_word_count_edge_cases(spark):
    df = spark.createDataFrame(
        [("",), ("   ",), ("one<br />two",), ("a &#34;b&#34;  c",), ("x<BR>y<br/>z\n",), (None,)],
        "review_body string",
    )
    got = [r[0] for r in df.select(text.word_count()).collect()]
    assert got == [0, 0, 2, 3, 3, None]


def test_copied_review_bodies_match_python(spark, sf001):
    import hashlib

    table = pq.read_table(
        f"{sf001}/product_reviews.parquet", columns=["review_id", "customer_id", "review_body"]
    ).to_pylist()
    groups: dict = {}
    for r in table:
        body = r["review_body"]
        if body is None or body.strip(b" ") == b"":
            continue
        ids, customers = groups.setdefault(hashlib.sha256(body).hexdigest(), (set(), set()))
        ids.add(r["review_id"].decode())
        if r["customer_id"] is not None:
            customers.add(r["customer_id"])
    want = {h: (len(i), len(c), min(i)) for h, (i, c) in groups.items() if len(i) > 1}
    got = {
        r.body_hash: (r.n_reviews, r.n_customers, r.example_review_id)
        for r in jobs.copied_review_bodies(spark, sf001).collect()
    }
    assert got == want and len(want) > 0
