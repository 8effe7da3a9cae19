"""Review reports on a hand-built table with known answers, including order and empty input."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from reviewlens.operators import customers, overview, products, ratings, votes
from reviewlens.plans import sql
from reviewlens.sources.parquet import REVIEW_SCHEMA
from tests.edge_reviews import EDGE, edge_reviews
from tests.helpers import rows


@pytest.fixture(scope="module")
def edge(spark):
    return edge_reviews(spark).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], REVIEW_SCHEMA)


def test_overview_counts_skip_null_keys(edge):
    assert rows(overview.review_overview(edge).collect()) == [(7, 4, 3)]


def test_rating_distribution_keeps_null_first(edge):
    assert rows(ratings.rating_distribution(edge).collect()) == [
        (None, 2), (1, 1), (4, 2), (5, 2),
    ]


def test_global_avg_includes_uncategorised(edge):
    assert rows(ratings.global_avg_rating(edge).collect()) == [(3.8,)]


def test_category_ratings_count_unrated(edge):
    assert rows(ratings.category_ratings(edge).collect()) == [
        ("Books", 4.5, 3), ("Music", None, 1), ("Toys", 4.5, 2),
    ]


def test_verified_ratings_drop_null_flag(edge):
    assert rows(customers.verified_ratings(edge).collect()) == [
        (False, 3, 4.5), (True, 3, 4.5),
    ]


@pytest.mark.parametrize(
    "drop, verdict",
    [((), "equal"), (("R2",), "higher"), (("R1",), "lower"), (("R1", "R2"), "insufficient_data")],
)
def test_verified_verdict(spark, drop, verdict):
    df = edge_reviews(spark, [r for r in EDGE if r[0] not in drop])
    (row,) = customers.verified_verdict(df).collect()
    assert row.verdict == verdict


def test_global_helpful_ratio_is_ratio_of_sums(spark, edge):
    assert rows(votes.global_helpful_ratio(edge).collect()) == [(0.2073,)]
    only_r4 = edge_reviews(spark, [r for r in EDGE if r[0] == "R4"])
    assert rows(votes.global_helpful_ratio(only_r4).collect()) == [(None,)]


def test_top_categories_keep_null_group(edge):
    assert rows(ratings.top_categories(edge).collect()) == [
        ("Books", 3), ("Toys", 2), (None, 1), ("Music", 1),
    ]


def test_best_and_worst_are_not_mirrors(edge):
    best = [r.product_category for r in ratings.best_rated_categories(edge).collect()]
    worst = [r.product_category for r in ratings.worst_rated_categories(edge).collect()]
    assert best == ["Books", "Toys", "Music"]
    assert worst == ["Music", "Books", "Toys"]


def test_top_products_take_greatest_title(edge):
    assert rows(products.top_products(edge).collect()) == [
        ("P1", "Alpha v2", 2), ("P2", "Beta", 2), ("P3", "Gamma", 1), ("P4", "Épsilon", 1),
    ]


def test_top_customers_lowest_id_breaks_ties(edge):
    assert rows(customers.top_customers(edge).collect()) == [(1, 2), (2, 2), (3, 1), (4, 1)]


def test_reviews_per_customer_orders_by_id(edge):
    assert rows(customers.reviews_per_customer(edge, n=3).collect()) == [(1, 2), (2, 2), (3, 1)]


def test_top_reviews_by_ratio(edge):
    got = [(r.review_id, r.helpful_ratio) for r in votes.top_reviews_by_ratio(edge).collect()]
    assert got == [("R3", 1.0), ("R2", 1.0), ("R1", 0.75), ("R5", 0.0713), ("R6", None)]


def test_top_reviews_by_votes_filters_unvoted(edge):
    got = [r.review_id for r in votes.top_reviews_by_votes(edge).collect()]
    assert got == ["R5", "R3", "R1", "R2", "R6"]


def test_vote_summary_rows(edge):
    got = {r.summary: (r.helpful_votes, r.total_votes) for r in votes.vote_summary(edge).collect()}
    assert got["count"] == (6.0, 6.0)
    assert got["min"] == (0.0, 0.0)
    assert got["max"] == (99.0, 800.0)
    assert got["mean"] == pytest.approx((170 / 6, 820 / 6))


def test_product_rating_summary(edge):
    got = {r.product_id: r for r in products.product_rating_summary(edge).collect()}
    assert set(got) == {"P1", "P2", "P3", "P4"}
    p2 = got["P2"]
    assert (p2.product_title, p2.n_reviews, p2.n_rated, p2.avg_rating, p2.helpful_ratio) == (
        "Beta", 2, 1, 5.0, 1.0,
    )
    assert got["P4"].helpful_ratio is None and got["P4"].avg_rating is None


def test_customer_activity_summary(edge):
    got = {r.customer_id: r for r in customers.customer_activity_summary(edge).collect()}
    assert set(got) == {1, 2, 3, 4}
    assert (got[1].n_reviews, got[1].n_products, got[1].n_verified, got[1].avg_rating) == (2, 1, 2, 4.5)
    assert got[4].avg_rating is None


def test_category_helpfulness(edge):
    got = {r.product_category: tuple(r)[1:] for r in votes.category_helpfulness(edge).collect()}
    assert got == {"Books": (14, 15, 0.9333), "Toys": (57, 800, 0.0713), "Music": (99, 0, None)}


def test_vote_anomalies(spark):
    made_up = EDGE + [
        ("R8", 5, "P5", "Eta", "Toys", 3, 9, 2, True, "h8"),
        ("R9", 5, "P5", "Eta", "Toys", 3, -1, 2, True, "h9"),
        ("R10", 5, "P5", "Eta", "Toys", 3, 9, None, True, "h10"),
    ]
    got = sorted(r.review_id for r in votes.vote_anomalies(edge_reviews(spark, made_up)).collect())
    assert got == ["R8", "R9"]


def test_sql_twins_equal_dataframe_reports(edge):
    pairs = [
        (sql.sql_global_avg_rating, ratings.global_avg_rating),
        (sql.sql_category_ratings, ratings.category_ratings),
        (sql.sql_rating_distribution, ratings.rating_distribution),
        (sql.sql_best_rated_categories, ratings.best_rated_categories),
        (sql.sql_worst_rated_categories, ratings.worst_rated_categories),
        (sql.sql_top_products, products.top_products),
    ]
    for twin, report in pairs:
        a, b = twin(edge), report(edge)
        assert a.columns == b.columns, twin.__name__
        assert rows(a.collect()) == rows(b.collect()), twin.__name__


def test_empty_input(empty):
    assert rows(overview.review_overview(empty).collect()) == [(0, 0, 0)]
    assert rows(ratings.global_avg_rating(empty).collect()) == [(None,)]
    assert rows(votes.global_helpful_ratio(empty).collect()) == [(None,)]
    assert rows(customers.verified_verdict(empty).collect()) == [(None, None, "insufficient_data")]
    summary = {r.summary: (r.helpful_votes, r.total_votes) for r in votes.vote_summary(empty).collect()}
    assert summary == {"count": (0.0, 0.0), "min": (None, None), "mean": (None, None), "max": (None, None)}
    for report in (ratings.category_ratings, ratings.rating_distribution, products.top_products):
        assert report(empty).collect() == []


def test_profile_columns(edge):
    got = rows(overview.profile_columns(edge).collect())
    assert got[0] == (1, "review_id", "string", 7)
    assert got[7] == (8, "star_rating", "int", 5)
    assert [r[1] for r in got] == edge.columns


def test_approx_overview_within_bounds(spark, sf001, empty):
    from reviewlens.sources.parquet import read_reviews

    reviews = read_reviews(spark, f"{sf001}/product_reviews.parquet")
    exact = overview.review_overview(reviews).first()
    approx = overview.approx_review_overview(reviews).first()
    assert approx.n_reviews == exact.n_reviews
    for col in ("n_products", "n_categories"):
        true, est = exact[col], approx[col]
        assert abs(est - true) <= (1 if true < 20 else 0.05 * true), col
    assert rows(overview.approx_review_overview(empty).collect()) == [(0, 0, 0)]


def test_approx_vote_quantiles_ranks(spark, sf001):
    import math

    from reviewlens.sources.parquet import read_reviews

    reviews = read_reviews(spark, f"{sf001}/product_reviews.parquet")
    got = {r.column: r for r in votes.approx_vote_quantiles(reviews).collect()}
    for col in ("helpful_votes", "total_votes"):
        values = sorted(r[0] for r in reviews.select(col).where(f"{col} IS NOT NULL").collect())
        n = len(values)
        row = got[col]
        assert row.n_values == n and row.max == values[-1]
        for q, v in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n, (col, q)


def test_approx_top_products_thresholds(spark, sf001):
    from reviewlens.operators.products import approx_top_products
    from reviewlens.sources.parquet import read_reviews

    reviews = read_reviews(spark, f"{sf001}/product_reviews.parquet")
    n = reviews.count()
    counts = {r.product_id: r["count"] for r in reviews.where("product_id IS NOT NULL").groupBy("product_id").count().collect()}
    got = {r.product_id: r.est_reviews for r in approx_top_products(reviews).collect()}
    for pid, c in counts.items():
        if c >= 0.01 * n:
            assert pid in got
    for pid, est in got.items():
        assert counts[pid] >= 0.005 * n and abs(est - counts[pid]) <= 0.005 * n


def test_customer_rating_bias_against_duckdb(spark, sf001, duck_sf001):
    from reviewlens.sources.parquet import read_reviews

    got = {r.customer_id: r for r in customers.customer_rating_bias(
        read_reviews(spark, f"{sf001}/product_reviews.parquet")).collect()}
    want = duck_sf001.execute("""
        WITH rated AS (
          SELECT customer_id, product_id, star_rating FROM product_reviews
          WHERE star_rating IS NOT NULL AND product_id IS NOT NULL
        ), pm AS (SELECT product_id, avg(star_rating) AS m FROM rated GROUP BY 1)
        SELECT customer_id, count(*) AS n, avg(star_rating) AS a, avg(m) AS b
        FROM rated JOIN pm USING (product_id)
        WHERE customer_id IS NOT NULL GROUP BY 1
    """).fetchall()
    assert len(got) == len(want)
    for cid, n, a, b in want:
        row = got[cid]
        assert row.n_rated == n
        assert abs(row.avg_rating - a) <= 0.005 + 1e-9
        assert abs(row.avg_product_rating - b) <= 0.005 + 1e-9
        assert abs(row.bias - (a - b)) <= 0.01 + 1e-9


def test_customer_rating_bias_edge(edge):
    got = {r.customer_id: tuple(r)[1:] for r in customers.customer_rating_bias(edge).collect()}
    # Customer 1 rated P1 (5 and 4, P1 mean 4.5); customer 2 rated P2 once (5, P2 mean 5);
    # customer 3 rated P3 (4, mean 4); customer 4 has no rated review.
    assert got == {1: (2, 4.5, 4.5, 0.0), 2: (1, 5.0, 5.0, 0.0), 3: (1, 4.0, 4.0, 0.0)}


def test_category_reach_from_daily_sketches(spark, sf001, duck_sf001):
    import datetime as dt

    from reviewlens.operators import sketches
    from reviewlens.sources.parquet import read_reviews

    daily = sketches.daily_category_sketches(read_reviews(spark, f"{sf001}/product_reviews.parquet")).cache()
    got = {r.product_category: r for r in sketches.category_reach(daily).collect()}
    exact = duck_sf001.execute("""
        SELECT decode(product_category), count(*), count(DISTINCT product_id), count(DISTINCT customer_id)
        FROM product_reviews WHERE product_category IS NOT NULL GROUP BY 1
    """).fetchall()
    assert len(got) == len(exact)
    for cat, n, products, customers_ in exact:
        row = got[cat]
        assert row.n_reviews == n
        for est, true in ((row.n_products, products), (row.n_customers, customers_)):
            assert abs(est - true) <= max(1, 0.05 * true)
    span = sketches.category_reach(daily, dt.date(2015, 3, 1), dt.date(2015, 3, 31))
    in_span = duck_sf001.execute("""
        SELECT count(*) FROM product_reviews WHERE product_category IS NOT NULL
        AND review_date BETWEEN DATE '2015-03-01' AND DATE '2015-03-31'
    """).fetchone()[0]
    assert span.agg(F.sum("n_reviews")).first()[0] == in_span
    daily.unpersist()
