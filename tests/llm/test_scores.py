"""Quality rules, toxicity and language-model scores."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from reviewlens.llm import boosted_trees, language_model, queries
from reviewlens.llm.language_model import score_documents
from reviewlens.llm.quality import COUNTS, count_statistics, judge_quality, keep_good_documents
from reviewlens.llm.toxicity import FactorizationMachine, fit_machine, score_toxicity, term_buckets
from tests.llm.helpers import documents, odd_documents, prose, with_clashing_columns


def test_statistics_of_one_text():
    text = "a b c\na b c\n \nÄb #x|\na b c"
    got = dict(zip(COUNTS, count_statistics(text.encode())))
    assert (got["n_words"], got["word_chars"], got["n_symbols"]) == (11, 14, 2)
    assert (got["n_dup_lines"], got["n_repeat_words"]) == (2, 9)
    assert count_statistics(b"") == (0,) * len(COUNTS)


def test_repeated_words_match_a_plain_count():
    rng = random.Random(3)
    for _ in range(200):
        words = rng.choices("abc", k=rng.randint(0, 14))
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
        assert dict(zip(COUNTS, count_statistics(" ".join(words).encode())))["n_repeat_words"] == len(covered)


def test_trees_learn_and_keep_their_direction():
    rng = np.random.default_rng(1)
    rows = rng.random((3000, 3))
    labels = ((rows[:, 0] > 0.5) ^ (rng.random(3000) < 0.1) | (rows[:, 1] > 0.9)).astype(float)
    model = boosted_trees.fit(rows, labels, [1, 0, -1])
    fresh = rng.random((2000, 3))
    right = (model.score(fresh) >= 0.5) == ((fresh[:, 0] > 0.5) | (fresh[:, 1] > 0.9))
    assert right.mean() > 0.95
    line = np.linspace(0, 1, 50)
    for row in fresh[:50]:
        for feature, direction in ((0, 1), (2, -1)):
            moved = np.tile(row, (50, 1))
            moved[:, feature] = line
            assert (direction * np.diff(model.score(moved)) >= -1e-12).all()
    assert boosted_trees.fit(rows[:0], labels[:0], [0, 0, 0]).score(fresh[:1]) == pytest.approx(0.5)


def labelled(spark, n=240):
    """Documents of which every third is full of symbols, and their labels."""
    texts = [prose(i, 80).replace(" ", "## " if i % 3 == 0 else " ") for i in range(n)]
    labels = [(i, int(i % 3 != 0), int(i % 4 == 0)) for i in range(n)]
    return texts, spark.createDataFrame(labels, "doc_id long, quality int, toxic int")


def test_quality_rules_on_held_out_documents(spark):
    texts, labels = labelled(spark)
    texts[4], texts[5] = prose(1, 49), "a b c d e " * 30  # too short, and repeating itself
    judged = judge_quality(documents(spark, texts), labels.where("doc_id >= 60"))
    rows = {r["doc_id"]: r["verdict"] for r in judged.collect()}
    assert [i for i, v in rows.items() if v["base_failed"]] == [4, 5]
    assert all(v["kept"] == (i % 3 != 0 and i not in (4, 5)) for i, v in rows.items())


def test_quality_rules_on_odd_tables(spark):
    _, labels = labelled(spark)
    docs = with_clashing_columns(odd_documents(spark))
    kept = keep_good_documents(docs, labels.limit(0))
    assert kept.columns == docs.columns
    assert sorted((r["doc_id"] for r in kept.collect()), key=str) == [4, 5, 5, 6, None]
    assert keep_good_documents(docs.limit(0), labels).count() == 0


def test_toxicity_on_held_out_documents(spark):
    texts, labels = labelled(spark)
    # Made-up marker words stand for insults; their endings differ between documents.
    texts = [t + f"\nYou, grobble{chr(97 + i % 20)}!" if i % 4 == 0 else t for i, t in enumerate(texts)]
    scored = score_toxicity(documents(spark, texts), labels.where("doc_id >= 60")).collect()
    assert all((r["score"] >= 0.5) == (r["doc_id"] % 4 == 0) for r in scored)


def test_toxicity_of_odd_tables(spark):
    _, labels = labelled(spark)
    docs = with_clashing_columns(odd_documents(spark))
    scored = score_toxicity(docs, labels.limit(0))
    assert scored.columns == docs.columns
    assert {r["score"] for r in scored.collect()} == {0.5}
    assert score_toxicity(docs.limit(0), labels).count() == 0


@pytest.mark.parametrize("order", [1, 2, 3, 4])
def test_language_model_against_plain_counts(spark, monkeypatch, order):
    monkeypatch.setattr(language_model, "BLOCK_BYTES", 300)
    monkeypatch.setattr(language_model, "PART_NGRAMS", 50)
    rng = random.Random(order)
    texts = [" ".join(rng.choices("a b c d e f g hh ii jj".split(), k=rng.randint(0, 25))) for _ in range(60)]
    texts += [None, "", "unseen words"]
    got = {r["doc_id"]: r for r in score_documents(documents(spark, texts), order).collect()}
    docs = [(t or "").split() for t in texts]

    def grams(words):
        return Counter(tuple(words[i : i + n]) for n in range(1, order + 1) for i in range(len(words) - n + 1))

    counts = sum(map(grams, docs), Counter())
    total = sum(map(len, docs))
    for i, words in enumerate(docs):
        own, want = grams(words), 0.0
        for k in range(len(words)):
            weight = 1.0
            for n in range(min(order, k + 1), 0, -1):
                gram = tuple(words[k - n + 1 : k + 1])
                seen = counts[gram] - own[gram]
                if n == 1:
                    want += math.log(weight * max(seen, 0.5) / (total - len(words)))
                elif seen:
                    want += math.log(weight * seen / (counts[gram[:-1]] - own[gram[:-1]]))
                    break
                weight *= language_model.BACKOFF
        assert got[i]["n_words"] == len(words)
        assert got[i]["log_score"] == pytest.approx(want)
    assert got[60]["mean_log_score"] is None


def test_word_order_beyond_pairs_counts(spark, scratch):
    """The last text is made of common pairs, but nobody else has its three words in a row."""
    texts = ["old red barn"] * 6 + ["new red car"] * 5 + ["old red car"]
    documents(spark, texts).write.parquet(f"{scratch}/documents.parquet")
    score = {r["doc_id"]: r["mean_log_score"] for r in queries.language_model_scores(spark, scratch).collect()}
    assert score[11] < score[0] - 0.1


def test_longer_ngrams_are_asked_for_only_if_their_pairs_occur_elsewhere():
    block = language_model.Block(pa.array(["a b c d", "c d a"]), 4)
    words, pairs = [5] * 7, [2, 2, 0, 0, 1]  # a b, b c, c d; c d, d a
    triples, quadruples = [True, False, False], [False]
    assert block.possible(np.array(words + pairs)).tolist() == triples + quadruples


def test_language_model_on_odd_tables(spark):
    docs = with_clashing_columns(odd_documents(spark))
    rows = score_documents(docs).select("doc_id", "n_words", F.isnan("log_score").alias("nan")).collect()
    assert len(rows) == 9 and not any(r["nan"] for r in rows)
    assert score_documents(docs.limit(0)).count() == 0


def test_words_that_are_toxic_only_together():
    """Made-up words: ``kirps`` and ``dolm`` each stand in half of the texts, and both in the toxic ones."""
    rng = random.Random(3)

    def sample(n: int):
        both = [(rng.random() < 0.5, rng.random() < 0.5) for _ in range(n)]
        texts = [" ".join([*rng.choices(vocabulary, k=40), "kirps" * a, "dolm" * b]) for a, b in both]
        return [term_buckets(t.encode()) for t in texts], np.array([a and b for a, b in both], float)

    vocabulary = ["".join(rng.choices("abcdefg", k=6)) for _ in range(3000)]
    model = fit_machine(*sample(2000))
    texts, toxic = sample(400)
    assert np.mean((model.score(texts) >= 0.5) == toxic) > 0.95


def test_scores_are_sums_over_pairs_of_terms():
    rng = np.random.default_rng(4)
    model = FactorizationMachine(np.arange(0, 40, 2), rng.normal(size=20), rng.normal(size=(20, 3)), -0.5)
    texts = [np.unique(rng.integers(0, 45, n)) for n in (0, 1, 6, 30)]
    for text, score in zip(texts, model.score(texts)):
        known = [t // 2 for t in text if t in model.buckets]
        out = -0.5 + sum(model.weights[i] for i in known)
        out += sum(model.factors[i] @ model.factors[j] for i in known for j in known if i < j)
        assert score == pytest.approx(1 / (1 + math.exp(-out)))
