"""The course run, input validation and the taxi starter run."""

from __future__ import annotations

import math
import os
import shutil

import pytest

from reviewlens.operators import ratings
from reviewlens.plans import runs
from reviewlens.sources.parquet import read_reviews


def test_review_analysis_run(spark, sf001, scratch):
    result = runs.review_analysis_run(spark, f"{sf001}/product_reviews.parquet", f"{scratch}/run")
    export = {r.product_category: r for r in result.export.collect()}
    full = {r.product_category: r for r in ratings.category_ratings(
        read_reviews(spark, f"{sf001}/product_reviews.parquet")).collect()}
    assert set(export) <= set(full)
    for cat, row in full.items():
        n = row.n_reviews
        if n >= 150:
            assert cat in export
        got = export[cat].n_reviews if cat in export else 0
        assert abs(got - 0.1 * n) <= 4 * math.sqrt(0.09 * n) + 2
    assert set(result.reports) == set(runs.SAMPLE_REPORTS)
    for name, path in result.reports.items():
        assert os.path.isdir(path), name
    overview = spark.read.parquet(result.reports["review_overview"]).first()
    assert overview.n_reviews == sum(r.n_reviews for r in spark.read.parquet(
        result.reports["rating_distribution"]).collect())


def test_validation_rejects_damaged_input(spark, sf001, scratch):
    bad = f"{scratch}/reviews"
    os.makedirs(bad)
    shutil.copy(f"{sf001}/product_reviews.parquet", f"{bad}/part-0.parquet")
    with open(f"{sf001}/product_reviews.parquet", "rb") as src, open(f"{bad}/part-1.parquet", "wb") as dst:
        dst.write(src.read()[:-10])
    with pytest.raises(runs.InvalidInputError, match="part-1"):
        runs.validate_parquet_input(spark, bad)
    assert len(runs.validate_parquet_input(spark, f"{sf001}/product_reviews.parquet")) == 1


def test_taxi_starter_run(spark, scratch):
    """All six steps run, and each stored result can be read back."""
    fares = [(1.0, 10.0), (1.0, 20.0), (2.0, 5.0), (None, 7.0)]
    spark.createDataFrame(fares, "passenger_count double, fare_amount double").write.parquet(f"{scratch}/trips")
    steps = runs.taxi_starter_run(spark, f"{scratch}/trips", f"{scratch}/out").orderBy("step_number").collect()
    assert [(r.step, r.n_rows) for r in steps] == [
        ("preview", 4), ("columns", 2), ("row_count", 1),
        ("trips_by_passengers", 3), ("trips_with_one_passenger", 2), ("fare_by_passengers", 3),
    ]
    stored = {r.step: [tuple(x) for x in spark.read.parquet(r.path).collect()] for r in steps}
    assert stored["row_count"] == [(4,)]
    assert set(stored["trips_by_passengers"]) == {(1.0, 2), (None, 1), (2.0, 1)}
    assert set(stored["fare_by_passengers"]) == {(1.0, 15.0, 2), (2.0, 5.0, 1), (None, 7.0, 1)}
