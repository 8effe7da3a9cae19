"""Streaming jobs resume from their checkpoint and end equal to the batch reports."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq

from reviewlens.operators import ratings, trips
from reviewlens.sources.parquet import read_reviews, read_trips
from reviewlens.streaming import reports, windows
from reviewlens.streaming.sources import review_stream, table_stream
from tests.helpers import bag, rows

LANDING_ARROW = pa.schema(
    [
        ("fetch_id", pa.int64()),
        ("path", pa.string()),
        ("attempt", pa.int32()),
        ("fetched_at", pa.timestamp("us", tz="UTC")),
        ("length", pa.int64()),
        ("content", pa.binary()),
    ]
)


def _split(source: str, folder: str, name: str, parts: int) -> list[str]:
    """Write ``source`` as ``parts`` files in ``folder``; return their paths in order."""
    table = pq.read_table(source)
    step = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        path = f"{folder}/{name}-{i:04d}.parquet"
        pq.write_table(table.slice(i * step, step), path)
        paths.append(path)
    return paths


def test_category_ratings_resume(spark, sf001, scratch):
    staged = f"{scratch}/staged"
    incoming = f"{scratch}/incoming"
    os.makedirs(staged)
    os.makedirs(incoming)
    parts = _split(f"{sf001}/product_reviews.parquet", staged, "product_reviews", 3)
    out, ckpt = f"{scratch}/out", f"{scratch}/ckpt"
    for p in parts[:2]:
        os.link(p, f"{incoming}/{os.path.basename(p)}")
    stream = review_stream(spark, incoming, "product_reviews*.parquet", max_files_per_trigger=1)
    partial = reports.streaming_category_ratings(stream, out, ckpt)
    two_files = read_reviews(spark, incoming)
    assert rows(partial.collect()) == rows(ratings.category_ratings(two_files).collect())
    os.link(parts[2], f"{incoming}/{os.path.basename(parts[2])}")
    stream = review_stream(spark, incoming, "product_reviews*.parquet", max_files_per_trigger=1)
    final = reports.streaming_category_ratings(stream, out, ckpt)
    batch = ratings.category_ratings(read_reviews(spark, f"{sf001}/product_reviews.parquet"))
    assert rows(final.collect()) == rows(batch.collect())
    again = reports.streaming_category_ratings(
        review_stream(spark, incoming, "product_reviews*.parquet"), out, ckpt
    )
    assert rows(again.collect()) == rows(batch.collect())


def test_rating_distribution_and_trips(spark, sf001, scratch):
    _split(f"{sf001}/product_reviews.parquet", scratch, "product_reviews", 2)
    _split(f"{sf001}/taxi_trips.parquet", scratch, "taxi_trips", 2)
    got = reports.streaming_rating_distribution(
        review_stream(spark, scratch, "product_reviews*.parquet", 1), f"{scratch}/o1", f"{scratch}/c1"
    )
    want = ratings.rating_distribution(read_reviews(spark, f"{sf001}/product_reviews.parquet"))
    assert rows(got.collect()) == rows(want.collect())
    got = reports.streaming_trips_by_passengers(
        table_stream(spark, scratch, "taxi_trips*.parquet", 1), f"{scratch}/o2", f"{scratch}/c2"
    )
    want = trips.trips_by_passengers(read_trips(spark, f"{sf001}/taxi_trips.parquet"))
    assert bag(got.collect()) == bag(want.collect())


def _dated(source: pa.Table, path: str, dates: list[dt.date]) -> None:
    """A review file with one row per date."""
    at = source.schema.get_field_index("review_date")
    pq.write_table(source.slice(0, len(dates)).set_column(at, "review_date", pa.array(dates, pa.date32())), path)


def test_lateness_does_not_depend_on_micro_batches(spark, sf001, scratch):
    """Reviews delivered together are never late; the next delivery's old ones are set aside."""
    source = pq.read_table(f"{sf001}/product_reviews.parquet")
    new, old, older = dt.date(2015, 8, 20), dt.date(2015, 7, 22), dt.date(2001, 1, 5)
    for i in range(4):
        _dated(source, f"{scratch}/product_reviews-{i}.parquet", [new, older])
    paths = {n: (f"{scratch}/log{n}", f"{scratch}/checkpoint{n}") for n in (1, 100)}
    for files, to in paths.items():
        stream = review_stream(spark, scratch, "product_reviews*.parquet", files)
        got = windows.windowed_daily_reviews(stream, *to, lateness_days=30).collect()
        assert [tuple(r) for r in got] == [(older, 4), (new, 4)]
    _dated(source, f"{scratch}/product_reviews-9.parquet", [new, old, older])
    for files, to in paths.items():
        stream = review_stream(spark, scratch, "product_reviews*.parquet", files)
        got = windows.windowed_daily_reviews(stream, *to, lateness_days=30).collect()
        assert [tuple(r) for r in got] == [(older, 4), (old, 1), (new, 5)]
        assert [r["review_date"] for r in windows.late_rows(spark, to[0]).collect()] == [older]


def test_undated_reviews_count_on_every_call(spark, sf001, scratch):
    source = pq.read_table(f"{sf001}/product_reviews.parquet")
    day, to = dt.date(2015, 3, 1), (f"{scratch}/out", f"{scratch}/state")
    for call in (1, 2):
        _dated(source, f"{scratch}/product_reviews-{call}.parquet", [day, None])
        stream = review_stream(spark, scratch, "product_reviews*.parquet", 1)
        got = windows.windowed_daily_reviews(stream, *to).collect()
        assert {tuple(r) for r in got} == {(None, call), (day, call)}


def test_jobs_take_their_own_table_and_resume(spark, sf001, scratch):
    """A backup beside the table is not read; with a state folder a later call adds the new files only."""
    from reviewlens import jobs

    source = pq.read_table(f"{sf001}/product_reviews.parquet")
    pq.write_table(source.slice(0, 900), f"{scratch}/product_reviews.parquet")
    pq.write_table(source, f"{scratch}/product_reviews_backup.parquet")

    def counted(job):
        return sum(r["n_reviews"] for r in job(spark, scratch, state_dir=f"{scratch}/{job.__name__}").collect())

    for job in (jobs.streaming_rating_distribution, jobs.windowed_daily_reviews):
        assert counted(job) == 900
    pq.write_table(source.slice(900, 100), f"{scratch}/product_reviews-0002.parquet")
    assert counted(jobs.streaming_rating_distribution) == 1000


def test_jobs_stream_tables_stored_as_folders(spark, sf001, scratch):
    """A table written by Spark is a folder of part files; the jobs stream that folder."""
    from reviewlens import jobs

    reviews = spark.read.parquet(f"{sf001}/product_reviews.parquet")
    reviews.repartition(3).write.parquet(f"{scratch}/product_reviews.parquet")
    spark.read.parquet(f"{sf001}/taxi_trips.parquet").repartition(2).write.parquet(
        f"{scratch}/taxi_trips.parquet"
    )
    got = jobs.streaming_category_ratings(spark, scratch)
    want = ratings.category_ratings(read_reviews(spark, f"{sf001}/product_reviews.parquet"))
    assert rows(got.collect()) == rows(want.collect())
    got = jobs.streaming_trips_by_passengers(spark, scratch)
    want = trips.trips_by_passengers(read_trips(spark, f"{sf001}/taxi_trips.parquet"))
    assert bag(got.collect()) == bag(want.collect())
    days = jobs.windowed_daily_reviews(spark, scratch)
    assert days.count() > 0


class _FailOnce:
    """Wraps a function so that its ``nth`` call raises, once."""

    def __init__(self, fn, nth: int):
        self.fn, self.nth, self.calls = fn, nth, 0

    def __call__(self, *args, **kwargs):
        self.calls += 1
        if self.calls == self.nth:
            raise RuntimeError("injected failure")
        return self.fn(*args, **kwargs)


def test_report_recovers_from_a_failed_batch(spark, sf001, scratch, monkeypatch):
    import pytest
    from pyspark.errors import StreamingQueryException

    parts = _split(f"{sf001}/product_reviews.parquet", scratch, "product_reviews", 3)
    for i, p in enumerate(parts):
        os.utime(p, (1_700_000_000 + i, 1_700_000_000 + i))
    out, ckpt = f"{scratch}/out", f"{scratch}/ckpt"
    monkeypatch.setattr(reports, "replace_parquet", _FailOnce(reports.replace_parquet, 2))
    with pytest.raises(StreamingQueryException):
        reports.streaming_category_ratings(
            review_stream(spark, scratch, "product_reviews*.parquet", 1), out, ckpt
        )
    monkeypatch.undo()
    final = reports.streaming_category_ratings(
        review_stream(spark, scratch, "product_reviews*.parquet", 1), out, ckpt
    )
    batch = ratings.category_ratings(read_reviews(spark, f"{sf001}/product_reviews.parquet"))
    assert rows(final.collect()) == rows(batch.collect())
