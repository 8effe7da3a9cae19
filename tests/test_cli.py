"""The command-line entry runs a job and stores or prints its result."""

from __future__ import annotations

from reviewlens import jobs
from reviewlens.__main__ import job_names, main


def test_job_names_cover_the_jobs():
    names = job_names()
    assert "top_products" in names and "streaming_category_ratings" in names
    assert all(callable(getattr(jobs, n)) for n in names)


def test_store_and_show(spark, sf001, scratch, capsys):
    assert main(["category_ratings", sf001, "--output", f"{scratch}/out"]) == 0
    stored = spark.read.parquet(f"{scratch}/out")
    assert stored.count() == jobs.category_ratings(spark, sf001).count()
    assert main(["trip_count", sf001, "--show", "1"]) == 0
    assert "n_rows" in capsys.readouterr().out
