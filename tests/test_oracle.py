"""Each report over the sf0.01 tables equals its DuckDB statement (rows as a multiset)."""

from __future__ import annotations

import pytest

from reviewlens import jobs
from reviewlens.operators import customers, quality, ratings, trips
from tests.helpers import bag


def test_ordered_reports_keep_their_order(spark, sf001, duck_sf001):
    """The hash of a multiset cannot see order, so check it for the ordered reports."""
    for job, statement in [
        (jobs.category_ratings, ratings.CATEGORY_RATINGS_DUCKDB),
        (jobs.rating_distribution, ratings.RATING_DISTRIBUTION_DUCKDB),
        (jobs.best_rated_categories, ratings.BEST_RATED_CATEGORIES_DUCKDB),
        (jobs.worst_rated_categories, ratings.WORST_RATED_CATEGORIES_DUCKDB),
        (jobs.top_customers, customers.TOP_CUSTOMERS_DUCKDB),
        (jobs.reviews_per_customer, customers.REVIEWS_PER_CUSTOMER_DUCKDB),
        (jobs.verified_ratings, customers.VERIFIED_RATINGS_DUCKDB),
    ]:
        got = [tuple(r) for r in job(spark, sf001).collect()]
        want = duck_sf001.execute(statement).fetchall()
        assert bag(got) == bag(want) and [r[0] for r in got] == [r[0] for r in want], job.__name__


def test_fare_quantiles_ranks(spark, sf001):
    import math

    from reviewlens.sources.parquet import read_trips

    trips_df = read_trips(spark, f"{sf001}/taxi_trips.parquet")
    got = {r.passenger_count: r for r in trips.approx_fare_quantiles(trips_df).collect()}
    groups: dict = {}
    for r in trips_df.select("passenger_count", "fare_amount").collect():
        groups.setdefault(r.passenger_count, []).append(r.fare_amount)
    assert set(got) == set(groups)
    for key, values in groups.items():
        values.sort()
        n = len(values)
        assert got[key].n_trips == n
        for q, v in ((0.5, got[key].p50), (0.9, got[key].p90), (0.99, got[key].p99)):
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(r - math.ceil(q * n)) for r in ranks) <= 0.01 * n


def test_fare_outliers_against_exact_medians(spark, sf001):
    import statistics

    from reviewlens.sources.parquet import read_trips

    trips_df = read_trips(spark, f"{sf001}/taxi_trips.parquet")
    rows_ = trips_df.select("ratecode_id", "fare_amount").collect()
    positive: dict = {}
    for r in rows_:
        if r.fare_amount > 0:
            positive.setdefault(r.ratecode_id, []).append(r.fare_amount)
    got = trips.fare_outliers(trips_df).collect()
    assert {r.reason for r in got} <= {"negative_fare", "extreme_fare"}
    assert sum(r.reason == "negative_fare" for r in got) == sum(r.fare_amount < 0 for r in rows_)
    for r in got:
        values = sorted(positive.get(r.ratecode_id, []))
        if r.reason == "extreme_fare":
            # The approximate median is a value of the group within 1% of the middle rank.
            assert r.median_fare in values
            assert r.fare_amount > 20 * r.median_fare
    exact = {k: statistics.median_low(sorted(v)) for k, v in positive.items()}
    clear = [r for r in rows_ if r.fare_amount > 0 and r.fare_amount > 40 * exact[r.ratecode_id]]
    assert len([r for r in got if r.reason == "extreme_fare"]) >= len(clear)
