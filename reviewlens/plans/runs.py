"""End-to-end runs: the review analysis course run, the category export and the taxi starter run."""

from __future__ import annotations

import logging
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.operators import customers, overview, products, quality, ratings, votes
from reviewlens.operators.sampling import SAMPLE_FRACTION, SAMPLE_SEED, materialized_sample
from reviewlens.plans.sql import query_view
from reviewlens.session import stored
from reviewlens.sinks import ExportCheckError, replace_parquet
from reviewlens.sources import manifest
from reviewlens.sources.files import audit_parquet_signatures
from reviewlens.sources.landing import (
    NoUsableFileError,
    audit_fetches,
    chosen_fetches,
    decode_fetch_rows,
    paths_without_usable_copy,
    pick_fetches,
)
from reviewlens.sources.parquet import read_reviews, read_trips

log = logging.getLogger(__name__)


class InvalidInputError(RuntimeError):
    """An input file is missing or is not a Parquet file."""


def export_category_ratings(reviews: DataFrame, path: str) -> DataFrame:
    """Store the category ratings at ``path``, replacing the previous export only on success.

    Returns the stored table read back from ``path``, ordered by category,
    after checking its schema and row count.  An empty input stores an empty
    table that keeps the three columns.
    """
    stored = replace_parquet(ratings.category_ratings(reviews), path)
    expected = ["product_category", "avg_rating", "n_reviews"]
    if stored.columns != expected:
        raise ExportCheckError(f"export has columns {stored.columns}, expected {expected}")
    return stored.orderBy("product_category")


def validate_parquet_input(spark: SparkSession, path: str) -> list[str]:
    """Check every file of a Parquet input for size and start/end marks; return the file list.

    Raises :class:`InvalidInputError` naming the bad files.  Listing uses the
    footer-free file index; the 8-byte checks run on the executors.
    """
    try:
        files = spark.read.parquet(path).inputFiles()
    except Exception as err:
        raise InvalidInputError(f"cannot list Parquet input {path}: {err}") from err
    if not files:
        raise InvalidInputError(f"no Parquet files under {path}")
    bad = audit_parquet_signatures(spark, files).where(~F.col("signature_ok"))
    bad_names = sorted(r.file_name for r in bad.collect())  # some of the files just listed
    if bad_names:
        raise InvalidInputError(f"not valid Parquet: {', '.join(bad_names)}")
    return files


# The columns that the reports below use; review texts are not among them.
REPORT_COLUMNS = [
    "review_id",
    "customer_id",
    "product_id",
    "product_title",
    "product_category",
    "star_rating",
    "helpful_votes",
    "total_votes",
    "verified_purchase",
    "review_headline",
]

# The reports the course run produces on its sample, by name.
SAMPLE_REPORTS = {
    "review_overview": overview.review_overview,
    "rating_distribution": ratings.rating_distribution,
    "top_categories": ratings.top_categories,
    "global_avg_rating": ratings.global_avg_rating,
    "category_ratings": ratings.category_ratings,
    "best_rated_categories": ratings.best_rated_categories,
    "worst_rated_categories": ratings.worst_rated_categories,
    "top_products": products.top_products,
    "reviews_per_customer": customers.reviews_per_customer,
    "top_customers": customers.top_customers,
    "verified_ratings": customers.verified_ratings,
    "verified_verdict": customers.verified_verdict,
    "vote_summary": votes.vote_summary,
    "global_helpful_ratio": votes.global_helpful_ratio,
    "top_reviews_by_ratio": votes.top_reviews_by_ratio,
    "top_reviews_by_votes": votes.top_reviews_by_votes,
}


@dataclass
class RunResult:
    """What a run produced: the stored export and where each report was written."""

    export: DataFrame
    reports: dict[str, str] = field(default_factory=dict)


def review_analysis_run(
    spark: SparkSession,
    reviews_path: str,
    output_dir: str,
    fraction: float = SAMPLE_FRACTION,
    seed: int = SAMPLE_SEED,
    report_threads: int = 4,
) -> RunResult:
    """The full course run over a review table.

    Validates the input files, draws one seeded sample that every report
    shares (persisted, released at the end), writes each report under
    ``output_dir/reports/<name>`` and exports the sample's category ratings to
    ``output_dir/category_ratings`` with a safe replace, checked on read-back.
    Reports are small aggregates; each is stored rather than collected to the
    driver.  Report folders must not exist yet (the writer refuses to
    overwrite), so give each run a fresh ``output_dir``.
    """
    validate_parquet_input(spark, reviews_path)
    reviews = read_reviews(spark, reviews_path, REPORT_COLUMNS)
    written: dict[str, str] = {}
    with materialized_sample(reviews, fraction, seed) as sample:
        sample.count()  # fill the cache once before the reports read it concurrently

        def write_report(name: str) -> None:
            target = f"{output_dir}/reports/{name}"
            SAMPLE_REPORTS[name](sample).write.parquet(target)
            written[name] = target

        # The reports are small, independent jobs; submitting them together
        # lets the scheduler overlap their stages.
        with ThreadPoolExecutor(max_workers=report_threads) as pool:
            for done in [pool.submit(write_report, name) for name in SAMPLE_REPORTS]:
                done.result()
        export = export_category_ratings(sample, f"{output_dir}/category_ratings")
        n_exported = export.count()
    log.info("exported %d category rows", n_exported)
    return RunResult(export=export, reports=written)


# The three reports of the taxi starter run, asked in SQL on the view ``taxi``.
TAXI_TRIPS_BY_PASSENGERS_SQL = """
SELECT passenger_count, count(*) AS n_trips
FROM taxi
GROUP BY passenger_count
ORDER BY n_trips DESC, passenger_count ASC NULLS FIRST
"""

TAXI_ONE_PASSENGER_SQL = """
SELECT * FROM taxi WHERE passenger_count = 1 LIMIT 10
"""

TAXI_FARE_BY_PASSENGERS_SQL = """
SELECT passenger_count, avg(fare_amount) AS avg_fare, count(*) AS n_trips
FROM taxi
GROUP BY passenger_count
"""


def taxi_starter_run(spark: SparkSession, trips_path: str, output_dir: str) -> DataFrame:
    """Load a trip file, preview it, profile its columns, count it and run three SQL reports.

    Runs all six steps and stores each result under ``output_dir/<step>``.
    Returns one row per step: its name, where its result is and how many rows
    that has.
    """
    trips = read_trips(spark, trips_path)
    steps = {
        "preview": overview.preview_rows(trips),
        "columns": overview.profile_columns(trips),
        "row_count": overview.row_count(trips),
        "trips_by_passengers": query_view(trips, "taxi", TAXI_TRIPS_BY_PASSENGERS_SQL),
        "trips_with_one_passenger": query_view(trips, "taxi", TAXI_ONE_PASSENGER_SQL),
        "fare_by_passengers": query_view(trips, "taxi", TAXI_FARE_BY_PASSENGERS_SQL),
    }
    done = []
    for number, (step, result) in enumerate(steps.items(), start=1):
        path = f"{output_dir}/{step}"
        result.write.parquet(path)
        done.append((number, step, path, spark.read.parquet(path).count()))
    return spark.createDataFrame(done, "step_number int, step string, path string, n_rows bigint")



def assemble_review_dataset(landing: DataFrame, output_path: str) -> DataFrame:
    """Store the review rows of each landing path's first readable download at ``output_path``.

    Paths with no usable download are stored at ``<output_path>-missing`` for
    another fetch, replacing the list of the run before.  When no
    path is usable at all, raises :class:`NoUsableFileError` before anything
    is written.  Returns the stored table.
    """
    # The audit decodes every candidate file once; it holds metadata only.
    audit = audit_fetches(landing).persist()
    try:
        chosen = chosen_fetches(landing, audit)
        if chosen.isEmpty():
            raise NoUsableFileError("no landing path has a readable download")
        missing = replace_parquet(paths_without_usable_copy(landing, audit), f"{output_path}-missing")
        n_missing = missing.count()
        if n_missing:
            log.warning("%d landing paths have no usable download, to fetch again: see %s-missing", n_missing, output_path)
        return replace_parquet(decode_fetch_rows(pick_fetches(landing, chosen)), output_path)
    finally:
        audit.unpersist()


def refresh_review_table(held: DataFrame, landing: DataFrame, output_path: str) -> DataFrame:
    """Store at ``output_path`` the reviews held and those newly landed, each review once.

    A held review keeps its values.  The table of the run before is replaced
    only once the new one is complete.  Beside it are stored
    ``<output_path>-missing``, the paths with no readable download, and
    ``<output_path>-without-id``, landed rows that name no review.
    """
    audit = audit_fetches(landing).persist()
    try:
        replace_parquet(paths_without_usable_copy(landing, audit), f"{output_path}-missing")
        landed = stored(decode_fetch_rows(pick_fetches(landing, chosen_fetches(landing, audit))), "landed-reviews")
    finally:
        audit.unpersist()
    replace_parquet(landed.where("review_id is null"), f"{output_path}-without-id")
    new = landed.where("review_id is not null").join(held.select("review_id"), "review_id", "left_anti")
    return replace_parquet(quality.dedupe_reviews(held).unionByName(quality.dedupe_reviews(new)), output_path)


def clean_review_table(reviews: DataFrame, output_path: str) -> DataFrame:
    """Store at ``output_path`` one row per sound review, with one spelling per category.

    Reviews with broken text, impossible ratings or votes, or a date before
    the collection period are stored at ``<output_path>-rejected`` with every
    reason that applies.
    """
    judged = stored(quality.dedupe_reviews(reviews).withColumn("reasons", quality.reject_reasons()), "judged-reviews")
    replace_parquet(judged.where(F.size("reasons") > 0), f"{output_path}-rejected")
    accepted = judged.where(F.size("reasons") == 0).drop("reasons")
    # Stored, so that Spark sees how few categories there are and need not shuffle reviews by category.
    spellings = stored(quality.category_spellings(accepted), "category-spellings")
    return replace_parquet(quality.unify_categories(accepted, spellings), output_path)


def reconcile_landing_area(landing: DataFrame, source_files: DataFrame, output_path: str) -> DataFrame:
    """Store the state of every published or landed path at ``output_path``.

    The paths to fetch again, with their state, go to ``<output_path>-fetch-again``.
    """
    report = replace_parquet(manifest.reconcile_landing_area(landing, source_files), output_path)
    again = report.where(F.col("status").isin(*manifest.FETCH_AGAIN)).select("path", "status")
    replace_parquet(again, f"{output_path}-fetch-again")
    return report
