"""Row-returning reports checked against brute force over the stored rows."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pyarrow.parquet as pq

from reviewlens import jobs
from reviewlens.operators import quality
from reviewlens.sources.parquet import REVIEW_SCHEMA
from tests.edge_reviews import EDGE, full_row
from tests.helpers import rows


def _input_bag(spark, path):
    return Counter(rows(spark.read.schema(spark.read.parquet(path).schema).parquet(path).collect()))


def _decoded_bag(spark, data_dir):
    return Counter(rows(jobs.decode_review_text(spark, data_dir).collect()))


def test_dedupe_keeps_one_row_per_review(spark):
    # Made-up rows: R1 delivered three times, R6 (all keys null) twice.
    made_up = [full_row(r) for r in EDGE] + [full_row(EDGE[0]), full_row(EDGE[0]), full_row(EDGE[5])]
    df = spark.createDataFrame(made_up, REVIEW_SCHEMA)
    got = rows(quality.dedupe_reviews(df).collect())
    assert sorted(got, key=repr) == sorted(set(rows(full_row(r) for r in EDGE)), key=repr)
    assert rows(quality.dedupe_reviews(quality.dedupe_reviews(df)).orderBy("review_id").collect()) == rows(
        quality.dedupe_reviews(df).orderBy("review_id").collect()
    )


def test_late_reviews_match_python(spark, sf001):
    table = pq.read_table(f"{sf001}/product_reviews.parquet", columns=["review_id", "review_date"]).to_pylist()
    want = Counter(r["review_id"].decode() for r in table if r["review_date"] < dt.date(2015, 1, 1))
    got = Counter(r.review_id for r in jobs.late_reviews(spark, sf001).collect())
    assert got == want and sum(want.values()) > 0


def test_previews_and_slices_are_input_rows(spark, sf001):
    decoded = _decoded_bag(spark, sf001)
    for job, n in ((jobs.preview_reviews, 5), (jobs.sample_slice_all_columns, None)):
        got = Counter(rows(job(spark, sf001).collect()))
        if n is not None:
            assert sum(got.values()) == n
        assert all(decoded[r] >= c for r, c in got.items()), job.__name__
    trips_in = _input_bag(spark, f"{sf001}/taxi_trips.parquet")
    preview = Counter(rows(jobs.preview_trips(spark, sf001).collect()))
    assert sum(preview.values()) == 5 and all(trips_in[r] >= c for r, c in preview.items())
    ones = jobs.trips_with_one_passenger(spark, sf001).collect()
    assert len(ones) == 10 and all(r.passenger_count == 1 for r in ones)
    assert all(trips_in[r] >= c for r, c in Counter(rows(ones)).items())


def test_outside_period_reasons(spark, sf001):
    got = jobs.trips_outside_period(spark, sf001).collect()
    start, end = dt.datetime(2023, 1, 1), dt.datetime(2023, 2, 1)
    for r in got:
        if r.pickup_datetime < start:
            assert r.reason == "before_period"
        elif r.pickup_datetime >= end:
            assert r.reason == "after_period"
        else:
            assert r.reason == "dropoff_before_pickup" and r.dropoff_datetime < r.pickup_datetime
