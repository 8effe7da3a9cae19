"""Burst alerts while files arrive: corrections, withdrawals, copies and restarts.  All reviews are made up."""

from __future__ import annotations

import datetime as dt

from reviewlens.sources.parquet import REVIEW_SCHEMA
from reviewlens.streaming.bursts import review_burst_alerts
from reviewlens.streaming.sources import review_stream
from tests.edge_reviews import EDGE, full_row
from tests.helpers import bag

DAY = dt.date(2015, 3, 10)


def deliver(spark, folder: str, ids: range, product: str | None, date: dt.date) -> None:
    rows = [full_row((f"R{i}", 1, product, *EDGE[0][3:]), date=date) for i in ids]
    spark.createDataFrame(rows, REVIEW_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def test_alerts_follow_late_reviews_and_ignore_copies(spark, scratch):
    source, out, checkpoint = (f"{scratch}/{name}" for name in ("reviews", "alerts", "checkpoint"))

    def alerts():
        found = review_burst_alerts(review_stream(spark, source), out, checkpoint).collect()
        return bag(found)

    deliver(spark, source, range(5), "P1", DAY)
    deliver(spark, source, range(10, 14), "P2", DAY)
    deliver(spark, source, range(20, 40), None, DAY)
    assert alerts() == [("P1", DAY, 5, 0)]
    # A further call without new files, and one with copies only, change nothing.
    assert alerts() == [("P1", DAY, 5, 0)]
    deliver(spark, source, range(5), "P1", DAY)
    assert alerts() == [("P1", DAY, 5, 0)]
    # Late reviews raise the usual number, but not yet enough, and complete a burst of another product.
    deliver(spark, source, range(100, 146), "P1", DAY - dt.timedelta(28))
    deliver(spark, source, range(14, 15), "P2", DAY)
    deliver(spark, source, range(200, 300), "P2", DAY - dt.timedelta(29))
    before = [("P1", DAY - dt.timedelta(28), 46, 0), ("P2", DAY - dt.timedelta(29), 100, 0)]
    assert alerts() == bag([("P1", DAY, 5, 46), ("P2", DAY, 5, 0), *before])
    # One more review in the four weeks before: 28 * 5 is no longer above 3 * 47, so the alert is withdrawn.
    deliver(spark, source, range(146, 147), "P1", DAY - dt.timedelta(1))
    assert alerts() == bag([("P2", DAY, 5, 0), *before])
