"""Groups of documents with nearly equal shingle sets, against a comparison of all pairs."""

from __future__ import annotations

import random

import numpy as np
import pytest

from reviewlens.llm import similar_sets
from reviewlens.llm.similar_sets import link_sets, similar_groups
from tests.llm.helpers import documents, odd_documents, prose, with_clashing_columns
from tests.llm.test_pairs_and_groups import smallest_reachable


def plain_set(text: str | None) -> frozenset:
    words = (text or "").encode().lower().split()
    return frozenset(tuple(words[i : i + 3]) for i in range(max(len(words) - 2, 1))) if words else frozenset()


def plain_groups(texts: dict[int, str | None]) -> dict[int, tuple[int, int]]:
    sets = {i: plain_set(t) for i, t in texts.items()}
    linked = [
        (a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 90 * len(sets[a] | sets[b])
    ]
    label = smallest_reachable(sets, linked)
    return {i: (len(sets[i]), label[i]) for i in sets}


def edited(rng: random.Random, text: str, n: int) -> str:
    words = text.split()
    for _ in range(n):
        words[rng.randrange(len(words))] = rng.choice("one two three four".split())
    return " ".join(words)


@pytest.mark.parametrize("block_shingles", [1 << 22, 400])
def test_groups_are_those_of_all_pairs(spark, monkeypatch, block_shingles):
    monkeypatch.setattr(similar_sets, "BLOCK_SHINGLES", block_shingles)
    rng = random.Random(block_shingles)
    texts: list[str | None] = [None, "", "a b", "A  b", "a b c", "b a"]
    for seed, length in enumerate([11, 12, 30, 90, 200]):
        text = prose(seed, length)
        texts += [text, text.upper(), *(edited(rng, text, rng.randint(0, length // 25 + 1)) for _ in range(25))]
        texts += [" ".join(text.split()[: -k or None]) for k in range(1, length // 8 + 1)]
    got = similar_groups(documents(spark, texts)).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in got} == plain_groups(dict(enumerate(texts)))


@pytest.mark.parametrize("percent", [50, 90])
def test_derived_answers_equal_direct_ones(percent):
    rng = np.random.default_rng(percent)
    base = rng.choice(10**6, 60, False)
    sets = []
    for _ in range(60):
        kept = base[rng.random(60) > rng.choice([0.02, 0.2])]
        sets.append(np.unique(np.append(kept, rng.integers(0, 10**6, rng.integers(0, 4)))).astype(np.uint64))
    near = [
        (a, b) for a in range(60) for b in range(a)
        if 100 * len(np.intersect1d(sets[a], sets[b])) >= percent * len(np.union1d(sets[a], sets[b]))
    ]
    assert dict(enumerate(link_sets(sets, percent))) == smallest_reachable(range(60), near)


def test_odd_tables(spark):
    docs = with_clashing_columns(odd_documents(spark))
    got = sorted(map(tuple, similar_groups(docs).collect()), key=repr)
    assert got == sorted(
        [(1, 0, 1), (2, 0, 2), (3, 0, 3), (4, 199_998, 4), *[(5, 58, 5)] * 2, (6, 58, 5), (None, 78, None), (None, 0, None)], key=repr
    )
    assert similar_groups(docs.limit(0)).count() == 0
