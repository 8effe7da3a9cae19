"""Trip reports on a hand-built table with known answers."""

from __future__ import annotations

import datetime as dt

import pytest

from reviewlens.operators import overview, trips
from tests.edge_trips import TRIPS, at, edge_trips
from tests.helpers import bag, rows


@pytest.fixture(scope="module")
def edge(spark):
    return edge_trips(spark).cache()


def test_row_count(edge):
    assert rows(overview.row_count(edge).collect()) == [(10,)]


def test_trips_and_fares_by_passengers(edge):
    assert rows(trips.trips_by_passengers(edge).collect()) == [(1.0, 4), (None, 2), (3.0, 2), (0.0, 1), (2.0, 1)]
    assert bag(trips.fare_by_passengers(edge).collect()) == bag(
        [(1.0, 7.75, 4), (None, 1.0, 2), (3.0, 2.5, 2), (0.0, None, 1), (2.0, 20.0, 1)]
    )


def test_daily_trip_counts(edge):
    assert bag(trips.daily_trip_counts(edge).collect()) == bag(
        [
            (dt.date(2022, 12, 31), 1, 4.0, 4.0),
            (dt.date(2023, 1, 2), 5, 52.0, 10.4),
            (dt.date(2023, 1, 3), 2, 5.0, 2.5),
            (dt.date(2023, 1, 31), 1, -3.0, -3.0),
            (dt.date(2023, 2, 1), 1, None, None),
        ]
    )


def test_trips_by_zone_and_hour(edge):
    assert bag(trips.trips_by_pickup_zone(edge).collect()) == bag(
        [(10, 5, 5.0, 10.4), (30, 2, 1.0, 4.0), (40, 1, 0.0, -3.0), (50, 2, 6.0, 2.5)]
    )
    assert bag(trips.trips_by_pickup_hour(edge).collect()) == bag(
        [(1, 8, 5, 10.4), (6, 23, 1, 4.0), (3, 0, 1, None), (2, 23, 1, -3.0), (2, 9, 2, 2.5)]
    )


def test_every_trip_outside_the_period_is_found(edge):
    reasons = {5: "before_period", 6: "after_period", 7: "dropoff_before_pickup"}
    assert bag(trips.trips_outside_period(edge).collect()) == bag((*TRIPS[i], why) for i, why in reasons.items())


def test_rides_billed_more_than_once(edge):
    assert bag(trips.trip_duplicates(edge).collect()) == bag(
        [
            # Three trips in a chain; the fourth starts as the third ends, the fifth has another vendor.
            (1, 10, 20, 12.0, at("01-02", "08:00:00"), at("01-02", "08:20:00"), 3, 24.0),
            (1, 50, 50, 3.0, at("01-03", "09:00:00"), at("01-03", "09:00:00"), 2, 3.0),
        ]
    )


def test_trips_under_way_change_by_the_minute(spark):
    # Made-up trips of zone 7: two overlap, one spans no start of a minute, one ends before it begins.
    spans = [("08:00:00", "08:02:00"), ("08:00:30", "08:03:10"), ("08:05:10", "08:05:50"), ("08:09:00", "08:08:00")]
    rows = [(7, at("01-02", a), at("01-02", b)) for a, b in spans]
    table = spark.createDataFrame(rows, "pu_location_id long, pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz")
    want = [("08:00:00", 1, False), ("08:01:00", 2, True), ("08:02:00", 1, False), ("08:04:00", 0, False)]
    assert bag(trips.trips_under_way(table).collect()) == [(7, at("01-02", m), n, peak) for m, n, peak in want]


def test_every_trip_is_settled_or_set_aside(spark, edge):
    known = edge.selectExpr("*", "1L AS payment_type", "0.125D AS tip_amount", "CAST(NULL AS DOUBLE) AS tolls_amount")
    settled, set_aside = trips.settle_trip_month(known)
    rows = settled.select("vendor_id", "pickup_date", "n_trips", "n_refunds", "tips", "charged", "refunded").collect()
    cents = [(*r[:4], *(float(v) for v in r[4:])) for r in rows]
    # Equal rows are one trip, and each tip of 12.5 cents counts as 13.
    assert bag(cents) == bag(
        [
            (1, dt.date(2023, 1, 2), 4, 0, 0.52, 48.0, 0.0),
            (1, dt.date(2023, 1, 3), 1, 0, 0.13, 3.0, 0.0),
            (2, dt.date(2023, 1, 2), 1, 0, 0.13, 12.0, 0.0),
        ]
    )
    assert bag(set_aside.select("reason").collect()) == [("after_period",), ("before_period",), ("dropoff_before_pickup",)]
