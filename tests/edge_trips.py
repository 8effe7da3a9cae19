"""Ten trips covering unknown passengers, refunds, times outside the month and overlapping rides.

The rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

TRIP_SCHEMA = (
    "vendor_id long, pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz, passenger_count double, "
    "pu_location_id long, do_location_id long, fare_amount double, total_amount double"
)


def at(month_day: str, time: str, year: int = 2023) -> dt.datetime:
    return dt.datetime.fromisoformat(f"{year}-{month_day} {time}")


TRIPS = [
    (1, at("01-02", "08:00:00"), at("01-02", "08:10:00"), 1.0, 10, 20, 10.0, 12.0),
    (1, at("01-02", "08:05:00"), at("01-02", "08:15:00"), 1.0, 10, 20, 10.0, 12.0),
    (1, at("01-02", "08:12:00"), at("01-02", "08:20:00"), 2.0, 10, 20, 20.0, 12.0),
    (1, at("01-02", "08:20:00"), at("01-02", "08:30:00"), None, 10, 20, 5.0, 12.0),
    (2, at("01-02", "08:05:00"), at("01-02", "08:15:00"), 1.0, 10, 20, 7.0, 12.0),
    (2, at("12-31", "23:59:59", 2022), at("01-01", "00:10:00"), 1.0, 30, 30, 4.0, 5.0),
    (2, at("02-01", "00:00:00"), at("02-01", "00:05:00"), 0.0, 30, 40, None, 6.0),
    (2, at("01-31", "23:59:59"), at("01-31", "23:50:00"), None, 40, 30, -3.0, -3.0),
    (1, at("01-03", "09:00:00"), at("01-03", "09:00:00"), 3.0, 50, 50, 2.5, 3.0),
    (1, at("01-03", "09:00:00"), at("01-03", "09:00:00"), 3.0, 50, 50, 2.5, 3.0),
]


def edge_trips(spark):
    return spark.createDataFrame(TRIPS, TRIP_SCHEMA)
