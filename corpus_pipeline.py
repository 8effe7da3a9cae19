"""Prepare a corpus of documents for training a language model.

Five stages, each working on what the one before it kept: drop poor documents,
keep one of every group of near duplicates, drop documents that hold benchmark
items, mix the sources to their target weights, and shuffle the result into
shards.  Every stage is written as Parquet and read again, so a stage that
fails can start from files.

Run it with ``run(spark, folder)``, where the folder holds ``documents``,
``labels`` and ``benchmark`` as Parquet tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.llm.decontamination import remove_contaminated
from reviewlens.llm.mixing import mixed_documents
from reviewlens.llm.near_duplicates import keep_one_per_group
from reviewlens.llm.quality import keep_good_documents
from reviewlens.llm.sharding import write_shuffled_shards
from reviewlens.session import run_dir


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality rules keep."""
    return keep_good_documents(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of every group linked by SimHash fingerprints."""
    return keep_one_per_group(docs, shingle_words=4, max_bits=4)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return remove_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def source_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The sources mixed to their weights; a document may come twice, or cut at the end of a source's share."""
    return mixed_documents(docs, shards=1).withColumn("n_chars", F.length("text").cast("long"))


def shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The mix in random order, with the shard and position of every row."""
    return write_shuffled_shards(docs, run_dir(spark, "training-shards"))


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("source mix", source_mix),
    ("shards", shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder and return the last one's rows."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        path = run_dir(spark, f"corpus-{name.replace(' ', '-')}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
