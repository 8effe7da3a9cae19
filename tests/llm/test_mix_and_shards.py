"""Source mixing, sharding and the whole corpus pipeline."""

from __future__ import annotations

import random
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from reviewlens.llm.mixing import apportion, mix_sources, mixed_documents, target_sizes
from reviewlens.llm.sharding import write_shuffled_shards
from tests.llm.helpers import documents, odd_documents, prose, with_clashing_columns


def test_apportionment_gives_seats_one_by_one():
    rng = random.Random(4)
    for _ in range(300):
        votes = [Fraction(rng.randint(0, 50)) for _ in range(rng.randint(1, 7))]
        seats, held = rng.randint(0, 60), [0] * len(votes)
        for _ in range(seats if any(votes) else 0):
            best = max(range(len(votes)), key=lambda i: (votes[i] / (2 * held[i] + 1), -i))
            held[best] += 1
        assert apportion(votes, seats) == held


def test_targets_stop_at_twice_the_source():
    assert target_sizes([100, 100, 100], [5, 2, 1], 1.5) == [200, Fraction(500, 3), Fraction(250, 3)]
    assert target_sizes([10, 10, 300], [5, 2, 1], 1.5) == [20, 20, 440]
    assert target_sizes([0, 0], [1, 1], 1.5) == [0, 0]


def test_mix_meets_its_targets(spark):
    docs = documents(spark, [prose(i, 20 + i % 300) for i in range(400)])
    rows = mix_sources(docs, block_words=16, bins=4).collect()
    assert len(rows) == 400
    for source in ("s0", "s1"):
        own = [r for r in rows if r["source"] == source]
        assert sum(r["size"] for r in own) == own[0]["source_size"]
        assert abs(sum(r["taken"] for r in own) - own[0]["target"]) <= 16
    assert all(r["taken"] == sum(s["end"] - s["start"] for s in r["spans"]) <= 2 * r["size"] for r in rows)
    per_shard = [sum(s["end"] - s["start"] for r in rows for s in r["spans"] if s["shard"] == k) for k in range(8)]
    assert max(per_shard) - min(per_shard) <= 32
    again = mix_sources(docs.repartition(7), block_words=16, bins=4).collect()
    assert sorted(again) == sorted(rows)
    # The number of bins grows with the corpus.
    many = mix_sources(docs, block_words=16, bins=1, bin_rows=9).collect()
    assert all(abs(sum(r["taken"] for r in many if r["source"] == s) - t) <= 16 for s, t in {(r["source"], r["target"]) for r in rows})


def test_mixed_texts_are_the_taken_words(spark):
    docs = documents(spark, [prose(i, 100) for i in range(40)])
    plan = {r["doc_id"]: r for r in mix_sources(docs, shards=1).collect()}
    mixed = mixed_documents(docs, shards=1)
    assert mixed.columns == docs.columns
    found: dict[int, list] = {}
    for r in mixed.collect():
        found.setdefault(r["doc_id"], []).append(r["text"].split())
    for i, r in plan.items():
        words = r["text"].split()
        assert sorted(found.get(i, [])) == sorted(words[s["start"] : s["end"]] for s in r["spans"])


def test_mix_of_odd_tables(spark):
    docs = with_clashing_columns(odd_documents(spark))
    rows = mix_sources(docs).collect()
    assert len(rows) == 9
    assert all(r["taken"] == 0 for r in rows if not (r["text"] or "").split())
    assert mixed_documents(docs).columns == docs.columns
    assert mix_sources(docs.limit(0)).count() == 0
    with pytest.raises(ValueError):
        mix_sources(docs, max_sources=1)


def test_shards_hold_every_row_once(spark, scratch):
    docs = documents(spark, [prose(i % 90, 40) for i in range(500)])
    first = write_shuffled_shards(docs, f"{scratch}/a", bucket_bytes=8_000)
    second = write_shuffled_shards(docs.repartition(5), f"{scratch}/b", bucket_bytes=8_000)
    rows = first.collect()
    assert sorted(rows) == sorted(second.collect())
    assert sorted(r["doc_id"] for r in rows) == list(range(500))
    slots: dict[int, list[int]] = {}
    for r in rows:
        slots.setdefault(r["shard"], []).append(r["slot"])
    assert sorted(map(len, slots.values())) == [62] * 4 + [63] * 4
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    order = [r["doc_id"] for r in sorted(rows, key=lambda r: (r["shard"], r["slot"]))]
    # A random order has about as many rises as falls.
    assert 200 < sum(a < b for a, b in zip(order, order[1:])) < 300


def test_shards_of_odd_tables(spark, scratch):
    docs = with_clashing_columns(odd_documents(spark))
    out = write_shuffled_shards(docs, f"{scratch}/odd")
    assert sorted(map(str, out.select("doc_id", F.md5("text")).collect())) == sorted(
        map(str, docs.select("doc_id", F.md5("text")).collect())
    )
    assert write_shuffled_shards(docs.limit(0), f"{scratch}/none").count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_pipeline_runs_over_a_data_folder(spark, data_root, folder):
    out = corpus_pipeline.run(spark, f"{data_root}/{folder}")
    source = spark.read.parquet(f"{data_root}/{folder}/documents.parquet")
    assert set(source.columns) | {"shard", "slot"} == set(out.columns)
    assert 0 < out.select("doc_id").distinct().count() < source.count()
    assert out.where("size(split(trim(text), ' ')) < 1").count() == 0
