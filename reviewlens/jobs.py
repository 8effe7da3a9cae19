"""Jobs over a data folder: each reads whole tables and returns the report as a DataFrame.

A data folder holds one Parquet table per name: ``product_reviews.parquet``,
``taxi_trips.parquet``, ``landing_files.parquet`` and ``source_files.parquet``.  Every job takes
``(spark, data_dir)``.  Jobs that store output (exports, deduplicated
tables, streaming results and checkpoints) write under a fresh run folder in
the session's shared working folder (``spark.checkpoint.dir``) and return
what they stored.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from reviewlens.operators import (
    baskets,
    classifier,
    customers,
    levels,
    overview,
    products,
    quality,
    ratings,
    sampling,
    search,
    sequences,
    sketches,
    text,
    topics,
    trips,
    votes,
)
from reviewlens.plans import runs, sql
from reviewlens.session import is_folder, run_dir
from reviewlens.sinks import replace_parquet
from reviewlens.sources import landing, manifest
from reviewlens.sources.parquet import read_reviews, read_trips, scan_parquet
from reviewlens.streaming import bursts
from reviewlens.streaming import landing as landing_stream
from reviewlens.streaming import reports as stream_reports
from reviewlens.streaming import windows
from reviewlens.streaming.sources import review_stream, table_stream

log = logging.getLogger(__name__)

# Files taken per streaming micro-batch: bounds the batch size without
# turning a folder of many part files into as many batches.
STREAM_FILES_PER_BATCH = 256

REVIEWS = "product_reviews"
TRIPS = "taxi_trips"
LANDING = "landing_files"
SOURCE_FILES = "source_files"


def _path(data_dir: str, table: str) -> str:
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def _reviews(spark: SparkSession, data_dir: str, columns=None) -> DataFrame:
    return read_reviews(spark, _path(data_dir, REVIEWS), columns)


def _trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_trips(spark, _path(data_dir, TRIPS))


def _landing(spark: SparkSession, data_dir: str) -> DataFrame:
    return scan_parquet(spark, _path(data_dir, LANDING))


def _source_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return scan_parquet(spark, _path(data_dir, SOURCE_FILES))


# Review cleaning and decoding.


def decode_review_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The review table with every text column decoded from bytes."""
    return _reviews(spark, data_dir)


def dedupe_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the review table with re-delivered copies removed; return the stored table."""
    target = f"{run_dir(spark, 'dedupe_reviews')}/reviews"
    return replace_parquet(quality.dedupe_reviews(_reviews(spark, data_dir)), target)


def clean_review_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the sound reviews once each, with one spelling per category; return the stored table."""
    return runs.clean_review_table(_reviews(spark, data_dir), f"{run_dir(spark, 'clean_review_table')}/reviews")


def refresh_review_table(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Store the review table brought up to date with the landing area; return the stored table.

    ``target`` names the table to replace, which stays as it was when the job fails; without it, each run
    stores a new one.
    """
    target = target or f"{run_dir(spark, 'refresh_review_table')}/reviews"
    return runs.refresh_review_table(_reviews(spark, data_dir), _landing(spark, data_dir), target)


def late_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review rows dated before the collection period."""
    return quality.late_reviews(_reviews(spark, data_dir))


def category_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Categories spelled more than one way, with each spelling."""
    return quality.category_spelling_variants(_reviews(spark, data_dir))


def invalid_text_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review rows whose text is not valid UTF-8, with the offending columns."""
    return quality.invalid_text_rows(_reviews(spark, data_dir))


# Overviews.


def preview_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five review rows, all columns decoded."""
    return overview.preview_rows(_reviews(spark, data_dir))


def profile_review_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Position, name, decoded type and non-null count of each review column."""
    return overview.profile_columns(_reviews(spark, data_dir))


def review_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews, distinct products and distinct categories."""
    return overview.review_overview(_reviews(spark, data_dir))


def approx_review_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact reviews with estimated distinct products and categories."""
    return overview.approx_review_overview(_reviews(spark, data_dir))


def marketplace_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews, distinct products and mean rating per marketplace."""
    return ratings.marketplace_overview(_reviews(spark, data_dir))


def daily_category_sketches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per review day and category, mergeable sketches of distinct products and customers."""
    return sketches.daily_category_sketches(_reviews(spark, data_dir))


def category_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct products and customers per category, from unioned daily sketches."""
    return sketches.category_reach(sketches.daily_category_sketches(_reviews(spark, data_dir)))


# Ratings.


def rating_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews per star rating, unrated included."""
    return ratings.rating_distribution(_reviews(spark, data_dir))


def global_avg_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean star rating over all reviews."""
    return ratings.global_avg_rating(_reviews(spark, data_dir))


def category_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean rating and review count per category."""
    return ratings.category_ratings(_reviews(spark, data_dir))


def best_rated_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten best-rated categories."""
    return ratings.best_rated_categories(_reviews(spark, data_dir))


def worst_rated_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten worst-rated categories."""
    return ratings.worst_rated_categories(_reviews(spark, data_dir))


def top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten most-reviewed categories, uncategorised included."""
    return ratings.top_categories(_reviews(spark, data_dir))


def rating_distribution_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews per category and star rating."""
    return ratings.rating_distribution_by_category(_reviews(spark, data_dir))


def verified_ratings_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verified versus unverified counts and means per category."""
    return ratings.verified_ratings_by_category(_reviews(spark, data_dir))


def monthly_category_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review count and mean rating per category and month."""
    return ratings.monthly_category_ratings(_reviews(spark, data_dir))


def daily_review_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews, rated reviews and mean rating per review day."""
    return ratings.daily_review_counts(_reviews(spark, data_dir))


def category_rating_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly mean rating per category with the change from the previous month."""
    return ratings.category_rating_trend(_reviews(spark, data_dir))


def vine_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews, mean rating and helpfulness of Vine and non-Vine reviews."""
    return ratings.vine_ratings(_reviews(spark, data_dir))


# Text.


def review_length_by_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Body length in words per star rating, over whole review texts."""
    return text.review_length_by_rating(_reviews(spark, data_dir))


def word_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews and mean rating per word of the review bodies."""
    return text.word_ratings(_reviews(spark, data_dir))


def copied_review_bodies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review bodies that appear word for word under more than one review."""
    return text.copied_review_bodies(_reviews(spark, data_dir))


# Products.


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten most-reviewed products with their greatest title."""
    return products.top_products(_reviews(spark, data_dir))


def product_rating_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, mean rating, title and helpfulness per product."""
    return products.product_rating_summary(_reviews(spark, data_dir))


def product_title_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products listed under more than one title."""
    return products.product_title_variants(_reviews(spark, data_dir))


def approx_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products holding at least 1% of all reviews."""
    return products.approx_top_products(_reviews(spark, data_dir))


def product_rating_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products whose mean rating moved clearly from one month to the next."""
    return products.product_rating_drift(_reviews(spark, data_dir))


def products_reviewed_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of products that the same customers review."""
    return baskets.products_reviewed_together(_reviews(spark, data_dir))


def recommend_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products suggested to every customer that they have not reviewed yet."""
    return baskets.recommend_products(_reviews(spark, data_dir))


# Customers and verified purchases.


def reviews_per_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review counts of the twenty lowest customer IDs."""
    return customers.reviews_per_customer(_reviews(spark, data_dir))


def all_customer_review_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review count of every customer."""
    return customers.all_customer_review_counts(_reviews(spark, data_dir))


def top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten most active customers."""
    return customers.top_customers(_reviews(spark, data_dir))


def customer_activity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Activity figures per customer."""
    return customers.customer_activity_summary(_reviews(spark, data_dir))


def customer_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each month's new reviewers who still write in later months."""
    return customers.customer_retention(_reviews(spark, data_dir))


def customer_rating_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's mean rating against the mean rating of the products they rated."""
    return customers.customer_rating_bias(_reviews(spark, data_dir))


def suspicious_reviewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days on which a customer reviewed many products with the same stars or copied bodies."""
    return customers.suspicious_reviewers(_reviews(spark, data_dir))


def verified_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and mean ratings of verified and unverified purchases."""
    return customers.verified_ratings(_reviews(spark, data_dir))


def verified_verdict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether verified purchases rate higher, lower or equal."""
    return customers.verified_verdict(_reviews(spark, data_dir))


# Votes.


def vote_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, min, mean and max of both vote columns."""
    return votes.vote_summary(_reviews(spark, data_dir))


def global_helpful_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Helpful votes over all votes."""
    return votes.global_helpful_ratio(_reviews(spark, data_dir))


def review_helpfulness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Helpfulness ratio of every voted review."""
    return votes.review_helpfulness(_reviews(spark, data_dir))


def top_reviews_by_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten voted reviews with the highest helpfulness ratio."""
    return votes.top_reviews_by_ratio(_reviews(spark, data_dir))


def top_reviews_by_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten voted reviews with the most helpful votes."""
    return votes.top_reviews_by_votes(_reviews(spark, data_dir))


def vote_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews whose vote counts contradict each other."""
    return votes.vote_anomalies(_reviews(spark, data_dir))


def category_helpfulness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vote sums and helpfulness ratio per category."""
    return votes.category_helpfulness(_reviews(spark, data_dir))


def approx_vote_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate vote percentiles and exact maximum."""
    return votes.approx_vote_quantiles(_reviews(spark, data_dir))


# Sampling.


def sample_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded 10% sample of the review rows, kept for later reports until the caller unpersists it."""
    return sampling.materialize_sample(_reviews(spark, data_dir))


def sample_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each category's rating in the sample lies from its rating over all reviews."""
    return sampling.sample_accuracy(_reviews(spark, data_dir))


def sample_slice_all_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up to 10,000 sampled rows with every column."""
    return sampling.sample_slice(_reviews(spark, data_dir))


def sample_slice_rating_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up to 10,000 sampled rows, category and rating only, reading just those columns."""
    cols = ["product_category", "star_rating"]
    return sampling.sample_slice(_reviews(spark, data_dir, cols), cols)


# SQL surface.


def sql_on_review_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews exposed as the session view ``reviews`` and queried in SQL."""
    return sql.query_view(
        _reviews(spark, data_dir),
        "reviews",
        "SELECT marketplace, count(*) AS n_reviews FROM reviews GROUP BY marketplace",
    )


def sql_global_avg_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean star rating, in SQL."""
    return sql.sql_global_avg_rating(_reviews(spark, data_dir))


def sql_category_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category ratings, in SQL."""
    return sql.sql_category_ratings(_reviews(spark, data_dir))


def sql_rating_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating distribution, in SQL."""
    return sql.sql_rating_distribution(_reviews(spark, data_dir))


def sql_best_rated_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten best-rated categories, in SQL."""
    return sql.sql_best_rated_categories(_reviews(spark, data_dir))


def sql_worst_rated_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten worst-rated categories, in SQL."""
    return sql.sql_worst_rated_categories(_reviews(spark, data_dir))


def sql_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten most-reviewed products, in SQL."""
    return sql.sql_top_products(_reviews(spark, data_dir))


# Exports and runs.


def export_category_ratings(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Category ratings over all reviews, stored with a safe replace and read back.

    ``target`` names the table to replace; without it, each run stores a new one.
    """
    target = target or f"{run_dir(spark, 'export_category_ratings')}/category_ratings"
    return runs.export_category_ratings(_reviews(spark, data_dir), target)


def safe_replace_output(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """The decoded review table stored with a safe replace; returns the stored table.

    ``target`` names the table to replace; without it, each run stores a new one.
    """
    target = target or f"{run_dir(spark, 'safe_replace_output')}/reviews"
    return replace_parquet(_reviews(spark, data_dir), target)


def review_analysis_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The course run on a 10% sample; returns the exported category ratings."""
    out = run_dir(spark, "review_analysis_run")
    return runs.review_analysis_run(spark, _path(data_dir, REVIEWS), out).export


def taxi_starter_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The taxi starter run; lists its six stored results."""
    return runs.taxi_starter_run(spark, _path(data_dir, TRIPS), run_dir(spark, "taxi_starter_run"))


# Landing area.


def audit_file_signatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size and Parquet marks of every landing fetch."""
    return landing.audit_file_signatures(_landing(spark, data_dir))


def audit_file_readable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readable review rows of every landing fetch."""
    return landing.audit_file_readable(_landing(spark, data_dir))


def audit_file_checksums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landing fetch held against the size and checksum at its source."""
    return manifest.audit_file_checksums(_landing(spark, data_dir), _source_files(spark, data_dir))


def reconcile_landing_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """State of every published or landed path; also stores the paths to fetch again."""
    target = f"{run_dir(spark, 'reconcile_landing_area')}/paths"
    return runs.reconcile_landing_area(_landing(spark, data_dir), _source_files(spark, data_dir), target)


def usable_fetch_per_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """The download to use for each landing path."""
    return landing.usable_fetch_per_path(_landing(spark, data_dir))


def fetch_outcome_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetches and bytes per download outcome."""
    return landing.fetch_outcome_summary(_landing(spark, data_dir))


def paths_without_usable_copy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landing paths with no usable download."""
    return landing.paths_without_usable_copy(_landing(spark, data_dir))


def column_storage_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes that each column takes in the landed review files."""
    return landing.column_storage_sizes(_landing(spark, data_dir))


def load_review_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """The review data set assembled from the landing area, stored and read back."""
    target = f"{run_dir(spark, 'load_review_dataset')}/reviews"
    return runs.assemble_review_dataset(_landing(spark, data_dir), target)


# Trips.


def trip_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of trip records."""
    return overview.row_count(_trips(spark, data_dir))


def preview_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five trip rows."""
    return overview.preview_rows(_trips(spark, data_dir))


def profile_trip_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Position, name, type and non-null count of each trip column."""
    return overview.profile_columns(_trips(spark, data_dir))


def trips_by_passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per passenger count."""
    return trips.trips_by_passengers(_trips(spark, data_dir))


def trips_with_one_passenger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten trips with exactly one passenger."""
    return trips.trips_with_passengers(_trips(spark, data_dir))


def fare_by_passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean fare and trips per passenger count."""
    return trips.fare_by_passengers(_trips(spark, data_dir))


def daily_trip_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips and fares per pickup day."""
    return trips.daily_trip_counts(_trips(spark, data_dir))


def trip_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rides that look billed more than once, with the amount charged too much."""
    return trips.trip_duplicates(_trips(spark, data_dir))


def trips_by_pickup_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips and mean fare per weekday and hour of pickup."""
    return trips.trips_by_pickup_hour(_trips(spark, data_dir))


def trips_outside_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trip rows outside January 2023 or ending before they start."""
    return trips.trips_outside_period(_trips(spark, data_dir))


def trip_charge_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips whose total is not the sum of their charges."""
    return trips.trip_charge_audit(_trips(spark, data_dir))


def trips_by_pickup_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips, passengers and mean fare per pickup zone."""
    return trips.trips_by_pickup_zone(_trips(spark, data_dir))


def fare_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips with negative fares or fares far above their rate code's median."""
    return trips.fare_outliers(_trips(spark, data_dir))


def approx_fare_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate fare percentiles per passenger count."""
    return trips.approx_fare_quantiles(_trips(spark, data_dir))


# Streaming.


def _stream_dirs(spark: SparkSession, job: str, state_dir: str | None) -> tuple[str, str]:
    """Output and checkpoint of a streaming job.

    With the same ``state_dir`` a later call reads only the files that arrived
    since; without one, every call starts anew.
    """
    base = state_dir or run_dir(spark, job)
    return f"{base}/output", f"{base}/checkpoint"


def _stream_source(spark: SparkSession, data_dir: str, table: str) -> tuple[str, str]:
    """Folder and file-name pattern under which a table's files arrive.

    A table stored as a folder of part files streams that folder; a table
    stored as a single file streams its data folder, taking the files named
    after the table and its later deliveries, such as
    ``product_reviews-0002.parquet``.
    """
    path = _path(data_dir, table)
    if is_folder(spark, path):
        return path, "*.parquet"
    return data_dir.rstrip("/"), f"{{{table}.parquet,{table}-*.parquet}}"


def streaming_category_ratings(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Category ratings brought up to date over the review files as a stream."""
    out, ckpt = _stream_dirs(spark, "streaming_category_ratings", state_dir)
    stream = review_stream(spark, *_stream_source(spark, data_dir, REVIEWS), max_files_per_trigger=STREAM_FILES_PER_BATCH)
    return stream_reports.streaming_category_ratings(stream, out, ckpt)


def streaming_rating_distribution(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Reviews per star rating brought up to date over the review files as a stream."""
    out, ckpt = _stream_dirs(spark, "streaming_rating_distribution", state_dir)
    stream = review_stream(spark, *_stream_source(spark, data_dir, REVIEWS), max_files_per_trigger=STREAM_FILES_PER_BATCH)
    return stream_reports.streaming_rating_distribution(stream, out, ckpt)


def streaming_trips_by_passengers(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Trips per passenger count brought up to date over the trip files as a stream."""
    out, ckpt = _stream_dirs(spark, "streaming_trips_by_passengers", state_dir)
    stream = table_stream(spark, *_stream_source(spark, data_dir, TRIPS), max_files_per_trigger=STREAM_FILES_PER_BATCH)
    return stream_reports.streaming_trips_by_passengers(stream, out, ckpt)


def windowed_daily_reviews(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Reviews per review day over the review files as a stream, late rows bounded."""
    out, ckpt = _stream_dirs(spark, "windowed_daily_reviews", state_dir)
    stream = review_stream(spark, *_stream_source(spark, data_dir, REVIEWS), max_files_per_trigger=STREAM_FILES_PER_BATCH)
    return windows.windowed_daily_reviews(stream, out, ckpt)


def streaming_fetch_audit(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Audit rows appended for every landing fetch read as a stream."""
    out, ckpt = _stream_dirs(spark, "streaming_fetch_audit", state_dir)
    stream = table_stream(spark, *_stream_source(spark, data_dir, LANDING), max_files_per_trigger=STREAM_FILES_PER_BATCH)
    return landing_stream.streaming_fetch_audit(stream, out, ckpt)


def streaming_review_ingest(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Reviews loaded from landing downloads read as a stream."""
    base = state_dir or run_dir(spark, "streaming_review_ingest")
    stream = table_stream(spark, *_stream_source(spark, data_dir, LANDING), max_files_per_trigger=STREAM_FILES_PER_BATCH)
    return landing_stream.streaming_review_ingest(
        stream, f"{base}/rows", f"{base}/registry", f"{base}/checkpoint"
    )


# Model.


def headline_rating_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted star rating of every review with a headline, stored; logs held-out accuracy."""
    result = classifier.headline_rating_classifier(_reviews(spark, data_dir))
    try:
        m = result.metrics.first()
        log.info(
            "held-out accuracy %.4f on %d reviews; majority label %s scores %.4f",
            m.accuracy or 0.0,
            m.n_test,
            m.majority_label,
            m.baseline_accuracy or 0.0,
        )
        target = f"{run_dir(spark, 'headline_rating_classifier')}/predictions"
        return replace_parquet(result.predictions, target)
    finally:
        result.release()


# Search, history and levels.


def search_reviews(spark: SparkSession, data_dir: str, query: str = "small screen broke") -> DataFrame:
    """Index all reviews and return those that hold a word of ``query``, best match first."""
    path = f"{run_dir(spark, 'search_reviews')}/index"
    search.write_review_index(_reviews(spark, data_dir), path)
    return search.search_index(spark, path, query)


def trips_under_way(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips on the road per pickup zone and minute, with each zone's peak."""
    return trips.trips_under_way(_trips(spark, data_dir))


def review_burst_alerts(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Alerts for products with sudden bursts of reviews, brought up to date over the review files as a stream."""
    out, ckpt = _stream_dirs(spark, "review_burst_alerts", state_dir)
    stream = review_stream(spark, *_stream_source(spark, data_dir, REVIEWS), max_files_per_trigger=STREAM_FILES_PER_BATCH)
    return bursts.review_burst_alerts(stream, out, ckpt)


def rating_before_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each review beside the rating its product had on the day before."""
    return ratings.rating_before_review(_reviews(spark, data_dir))


def ratings_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews and mean ratings by marketplace, category and month with every subtotal."""
    return ratings.ratings_cube(_reviews(spark, data_dir))


def category_break_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days on which a category's daily number of reviews changes for good."""
    return levels.category_break_points(_reviews(spark, data_dir))


def best_products_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each category's ten best-rated products, few ratings counting for little."""
    return products.best_products_by_category(_reviews(spark, data_dir))


def category_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders in which many customers move through categories."""
    return sequences.category_sequences(_reviews(spark, data_dir))


def review_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Themes that reviews speak about, with their leading words and mean rating."""
    return topics.review_topics(_reviews(spark, data_dir))


def settle_trip_month(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Store the month's settlement and, beside it, the trips set aside; return the stored settlement.

    ``target`` names the settlement to replace; without it, each run stores a new one.
    """
    target = target or f"{run_dir(spark, 'settle_trip_month')}/settlement"
    settled, set_aside = trips.settle_trip_month(_trips(spark, data_dir))
    replace_parquet(set_aside, f"{target}-set-aside")
    return replace_parquet(settled, target)
