"""Sampling invariants and the narrow read."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from reviewlens import jobs
from reviewlens.operators import sampling
from reviewlens.sources.parquet import read_reviews


def _bound(n: int) -> float:
    return 4 * math.sqrt(0.09 * n) + 2


def test_sample_size_and_subset(spark, sf001):
    reviews = read_reviews(spark, f"{sf001}/product_reviews.parquet")
    n = reviews.count()
    sample = sampling.sample_rows(reviews)
    m = sample.count()
    assert abs(m - 0.1 * n) <= _bound(n)
    assert sample.exceptAll(reviews).count() == 0


def test_sample_repeats_on_same_layout(spark, sf001):
    kept = jobs.sample_reviews(spark, sf001)
    assert kept.is_cached
    a = kept.select("review_id").collect()
    kept.unpersist()
    b = sampling.sample_rows(jobs.decode_review_text(spark, sf001)).select("review_id").collect()
    assert a == b


def test_keyed_sample_ignores_layout(spark, sf001):
    reviews = read_reviews(spark, f"{sf001}/product_reviews.parquet")
    one = sampling.sample_rows(reviews, key="review_id")
    many = sampling.sample_rows(reviews.repartition(7), key="review_id")
    assert sorted(r.review_id for r in one.collect()) == sorted(r.review_id for r in many.collect())


def test_per_group_counts_stay_in_bounds(spark, sf001):
    reviews = read_reviews(spark, f"{sf001}/product_reviews.parquet")
    full = {r.product_category: r["count"] for r in reviews.groupBy("product_category").count().collect()}
    got = {
        r.product_category: r["count"]
        for r in sampling.sample_rows(reviews).groupBy("product_category").count().collect()
    }
    for cat, n in full.items():
        if n >= 1000:
            assert abs(got.get(cat, 0) - 0.1 * n) <= _bound(n)


def test_slices(spark, sf001):
    wide = jobs.sample_slice_all_columns(spark, sf001)
    narrow = jobs.sample_slice_rating_columns(spark, sf001)
    assert len(wide.columns) == 15
    assert narrow.columns == ["product_category", "star_rating"]
    assert wide.count() == narrow.count() == jobs.sample_reviews(spark, sf001).count()
    assert sampling.sample_slice(jobs.sample_reviews(spark, sf001), n=7).count() == 7


def test_narrow_slice_reads_two_columns(spark, sf001):
    plan = jobs.sample_slice_rating_columns(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    read_schema = [line for line in plan.splitlines() if "ReadSchema" in line]
    assert read_schema and all(
        "ReadSchema: struct<product_category:string,star_rating:int>" in line for line in read_schema
    )


def test_materialized_sample_is_released(spark, sf001):
    reviews = read_reviews(spark, f"{sf001}/product_reviews.parquet")
    with sampling.materialized_sample(reviews) as sample:
        assert sample.is_cached
        first = sample.agg(F.count(F.lit(1))).first()[0]
        assert sample.agg(F.count(F.lit(1))).first()[0] == first
    assert not sample.is_cached


def test_top_k_lists_survive_repartition(spark, sf001):
    from reviewlens.operators import customers, products, ratings, votes

    reviews = read_reviews(spark, f"{sf001}/product_reviews.parquet")
    shuffled = reviews.repartition(11)
    for report in (
        products.top_products,
        customers.top_customers,
        ratings.best_rated_categories,
        ratings.worst_rated_categories,
        ratings.top_categories,
        votes.top_reviews_by_ratio,
        votes.top_reviews_by_votes,
    ):
        assert report(reviews).collect() == report(shuffled).collect(), report.__name__
