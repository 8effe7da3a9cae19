"""Safe replacement of Parquet output and the category export."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from reviewlens import jobs
from reviewlens.operators import ratings
from reviewlens.plans.runs import export_category_ratings
from reviewlens.sinks import replace_parquet
from reviewlens.sources.parquet import REVIEW_SCHEMA
from tests.edge_reviews import edge_reviews
from tests.helpers import rows


def _staging_left(folder: str) -> list[str]:
    return [n for n in os.listdir(folder) if ".staging-" in n]


def test_first_write_and_replacement(spark, scratch):
    target = f"{scratch}/out"
    first = replace_parquet(spark.range(3).withColumnRenamed("id", "n"), target)
    assert sorted(r.n for r in first.collect()) == [0, 1, 2]
    second = replace_parquet(spark.range(5, 7).withColumnRenamed("id", "n"), target)
    assert sorted(r.n for r in second.collect()) == [5, 6]
    assert _staging_left(scratch) == []
    kept = [n for n in os.listdir(scratch) if ".replaced-" in n]
    assert len(kept) == 1
    assert sorted(r.n for r in spark.read.parquet(f"{scratch}/{kept[0]}").collect()) == [0, 1, 2]


def test_failed_job_keeps_previous_output(spark, scratch):
    target = f"{scratch}/out"
    replace_parquet(spark.range(3).withColumnRenamed("id", "n"), target)
    failing = spark.range(10).select(
        F.when(F.col("id") == 7, F.raise_error(F.lit("boom"))).otherwise(F.col("id")).alias("n")
    )
    with pytest.raises(Exception):
        replace_parquet(failing, target)
    assert sorted(r.n for r in spark.read.parquet(target).collect()) == [0, 1, 2]
    assert _staging_left(scratch) == []


def test_dropping_replaced_copy(spark, scratch):
    target = f"{scratch}/out"
    replace_parquet(spark.range(1), target)
    replace_parquet(spark.range(2), target, drop_replaced=True)
    assert [n for n in os.listdir(scratch) if n != "out"] == []


def test_empty_export_keeps_schema(spark, scratch):
    empty = spark.createDataFrame([], REVIEW_SCHEMA)
    stored = export_category_ratings(empty, f"{scratch}/export")
    assert stored.columns == ["product_category", "avg_rating", "n_reviews"]
    assert [f.dataType.simpleString() for f in stored.schema.fields] == ["string", "double", "bigint"]
    assert stored.count() == 0


def test_export_reads_back_category_ratings(spark, scratch):
    edge = edge_reviews(spark)
    target = f"{scratch}/export"
    export_category_ratings(edge, target)
    stored = export_category_ratings(edge, target)
    assert rows(stored.collect()) == rows(ratings.category_ratings(edge).collect())


def test_jobs_replace_a_lasting_table(spark, sf001, scratch):
    for job, name in ((jobs.export_category_ratings, "ratings"), (jobs.safe_replace_output, "reviews")):
        first = rows(job(spark, sf001, target=f"{scratch}/{name}").collect())
        again = rows(job(spark, sf001, target=f"{scratch}/{name}").collect())
        assert sorted(again, key=repr) == sorted(first, key=repr) and first
        # The replaced table is kept aside, and nothing half-written is left.
        kept = [f for f in os.listdir(scratch) if name in f and f != name]
        assert len(kept) == 1 and "replaced" in kept[0]


def test_nested_columns_pass_the_schema_check(spark, scratch):
    df = spark.range(4).select(
        (F.col("id") % 2).alias("k"), F.col("id").cast("string").alias("v")
    ).groupBy("k").agg(F.sort_array(F.collect_list("v")).alias("vs"), F.struct(F.max("v").alias("m")).alias("s"))
    stored = replace_parquet(df, f"{scratch}/nested")
    assert sorted((r.k, list(r.vs), r.s.m) for r in stored.collect()) == [(0, ["0", "2"], "2"), (1, ["1", "3"], "3")]
