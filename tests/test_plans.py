"""Plan shape: filters reach the scan, projections prune columns, reports stay in the JVM."""

from __future__ import annotations

from reviewlens import jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_filters_and_pruning_reach_parquet(spark, sf001):
    plan = _plan(jobs.category_ratings(spark, sf001))
    assert "IsNotNull(product_category)" in plan
    assert "ReadSchema: struct<product_category:string,star_rating:int>" in plan


def test_trip_filter_pushed_down(spark, sf001):
    plan = _plan(jobs.trips_with_one_passenger(spark, sf001))
    assert "EqualTo(passenger_count,1.0)" in plan


def test_reports_use_no_python(spark, sf001):
    python_free = [
        "category_ratings", "top_products", "product_rating_summary", "customer_activity_summary",
        "vote_summary", "review_overview", "marketplace_overview", "trips_by_pickup_zone",
        "audit_file_signatures", "approx_vote_quantiles", "approx_fare_quantiles",
    ]
    for name in python_free:
        plan = _plan(getattr(jobs, name)(spark, sf001))
        assert "Python" not in plan and "ArrowEval" not in plan and "MapInArrow" not in plan, name




def test_grouped_reports_combine_before_the_shuffle(spark, sf001):
    """Each shuffle of a grouped report carries partial aggregates, never raw rows."""
    from reviewlens.operators.quality import dedupe_reviews

    reports = {
        name: getattr(jobs, name)(spark, sf001)
        for name in (
            "category_ratings", "rating_distribution", "top_categories", "top_products",
            "product_rating_summary", "customer_activity_summary", "all_customer_review_counts",
            "marketplace_overview", "category_helpfulness", "trips_by_pickup_zone",
            "customer_rating_bias",
        )
    }
    reports["dedupe_reviews"] = dedupe_reviews(jobs.decode_review_text(spark, sf001))
    for name, df in reports.items():
        lines = _plan(df).splitlines()
        exchanges = [i for i, line in enumerate(lines) if "Exchange hashpartitioning" in line]
        assert exchanges, name
        for i in exchanges:
            below = lines[i + 1] if i + 1 < len(lines) else ""
            assert "Aggregate" in below and ("partial_" in below or "merge_" in below or "keys=" in below), (
                name,
                below,
            )


def test_heavy_products_beyond_the_sketch_size(spark):
    from reviewlens.operators import products

    # Product 0 has a tenth of 100,000 rows, product 1 a fiftieth; 88,000 others have one each.
    rows = spark.range(100_000).selectExpr(
        "case when id % 10 = 0 then '0' when id % 50 = 1 then '1' when id % 1000 = 2 then null"
        " else string(id) end as product_id"
    )
    got = {r.product_id: r.est_reviews for r in products.approx_top_products(rows, tracked=4096).collect()}
    assert set(got) == {"0", "1"}
    assert abs(got["0"] - 10_000) <= 500 and abs(got["1"] - 2_000) <= 500


def test_course_run_reads_no_review_texts():
    from reviewlens.plans.runs import REPORT_COLUMNS

    assert "review_body" not in REPORT_COLUMNS
