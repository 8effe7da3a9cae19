"""The text operators applied to the tables of a data folder, with production settings."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.llm.decontamination import find_benchmark_items
from reviewlens.llm.html_text import visible_text
from reviewlens.llm.language_model import score_documents
from reviewlens.llm.mixing import mix_sources
from reviewlens.llm.near_duplicates import near_duplicate_groups
from reviewlens.llm.quality import judge_quality
from reviewlens.llm.sharding import write_shuffled_shards
from reviewlens.llm.similar_sets import similar_groups
from reviewlens.llm.token_alignment import align_tokenizers
from reviewlens.llm.toxicity import score_toxicity
from reviewlens.llm.url_filter import judge_urls, rule_table
from reviewlens.session import run_dir

# (host, path, verdict): a rule fits its host and all subdomains where the path starts so.
URL_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def held_out():
    """A fifth of the documents, by a checksum of their id; labels of these are never learned from."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def page_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The visible text of every page."""
    return table(spark, sf_dir, "pages").select("page_id", "url", visible_text(F.col("html")).alias("text"))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Word statistics of every document and whether the quality rules keep it."""
    labels = table(spark, sf_dir, "labels")
    return judge_quality(table(spark, sf_dir, "documents"), labels).select(
        "doc_id",
        *(f"verdict.{name}" for name in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")),
        "verdict.base_failed",
        "verdict.kept",
        "verdict.quality",
    )


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Host, path, deciding rule and verdict for the address of every page."""
    pages = table(spark, sf_dir, "pages").select("page_id", "url")
    return judge_urls(pages, rule_table(spark, URL_RULES)).select("page_id", "host", "path", "rule", "verdict")


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents that hold benchmark items, with the share of the item they hold."""
    return find_benchmark_items(table(spark, sf_dir, "documents"), table(spark, sf_dir, "benchmark"))


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A toxicity score for every document, learned without the labels of the held-out fifth."""
    labels = table(spark, sf_dir, "labels").where(~held_out())
    scored = score_toxicity(table(spark, sf_dir, "documents").select("doc_id", "text"), labels)
    return scored.select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def shuffled_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where every document lands when the corpus is shuffled into eight shards of equal row counts."""
    shards = write_shuffled_shards(table(spark, sf_dir, "documents"), run_dir(spark, "shards"))
    text = F.coalesce("text", F.lit(""))
    return shards.select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of every document a mix of the sources at set weights takes."""
    return mix_sources(table(spark, sf_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken", "source", "spans"
    )


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The fingerprint of every document and the near-duplicate group it belongs to."""
    return near_duplicate_groups(table(spark, sf_dir, "documents"))


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How predictable every document is from the n-grams of all the others."""
    return score_documents(table(spark, sf_dir, "documents"))


def token_alignment(spark: SparkSession, sf_dir: str, tokenizers: str | None = None) -> DataFrame:
    """How the tokens of a byte-level and of a SentencePiece tokenizer line up in every document.

    ``tokenizers`` is the folder of both files, by default the one that TOKENIZER_DIR names.
    """
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    files = (f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model")
    return align_tokenizers(table(spark, sf_dir, "documents"), *files)


def similar_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The group of every document among those that share at least 90 % of their word triples."""
    return similar_groups(table(spark, sf_dir, "documents"))
