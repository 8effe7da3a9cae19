"""The trie of conversations, against a plain computation over all beginnings.  All turns are made up."""

from __future__ import annotations

import hashlib
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from reviewlens.llm import conversation_trie
from reviewlens.llm.conversation_trie import prefix_trie, subtree_totals

TURNS = "conv_id long, turn long, role string, text string"


def plain_trie(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    members = defaultdict(list)
    for conv, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    children = Counter(node[:-1] for node in members if node)
    leaves, saved = Counter(), Counter()
    for node, convs in members.items():
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += node not in children
            saved[node[:depth]] += (len(convs) - 1) * len(node[-1][1].split()) if node else 0
    rows = []
    for node, convs in members.items():
        ends = ",".join(str(c) for c in convs if len(conversations[c]) == len(node))
        parent = members[node[:-1]][0] if node else None
        digest = hashlib.sha256(ends.encode()).hexdigest()
        rows.append((convs[0], len(node), parent, len(convs), children[node], leaves[node], saved[node], digest))
    return sorted(rows, key=repr)


@pytest.mark.parametrize("piece_turns", [250_000, 10])
def test_nodes_equal_the_plain_computation(spark, monkeypatch, piece_turns):
    monkeypatch.setattr(conversation_trie, "PIECE_TURNS", piece_turns)
    monkeypatch.setattr(conversation_trie, "IDS_IN_CHUNK", 4)
    rng = random.Random(piece_turns)
    made = {c: [(rng.choice("ua"), "w " * rng.randint(0, 2)) for _ in range(rng.choice([0, 1, 2, 3, 9]))] for c in range(-5, 90)}
    rows = [(c, i, role, text) for c, turns in made.items() for i, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    named = spark.createDataFrame([(c,) for c in made], "conv_id long")
    got = prefix_trie(spark.createDataFrame(rows, TURNS), named).collect()
    assert sorted(map(tuple, got), key=repr) == plain_trie(made)


def test_odd_turns(spark):
    rows = [
        (1, 2, "user", "b c"), (1, None, None, "a"), (2, 1, "", "a"), (2, 1, "", "a"),
        (None, 1, "user", "x"), (3, 1, "user", "long " * 100_000), (4, None, None, None),
    ]
    want = {1: [("", "a"), ("user", "b c")], 2: [("", "a")] * 2, 3: [("user", "long " * 100_000)], 4: [("", "")]}
    turns = spark.createDataFrame(rows, TURNS).selectExpr("*", "'x' AS words", "'x' AS a", "'x' AS spoken")
    assert sorted(map(tuple, prefix_trie(turns).collect()), key=repr) == plain_trie(want)
    assert prefix_trie(turns.limit(0)).count() == 0


@pytest.mark.parametrize("shape", ["random", "chain", "star"])
def test_subtree_totals(shape):
    rng = random.Random(1)
    n = 300
    parent = [-1] + [{"random": rng.randrange(i), "chain": i - 1, "star": 0}[shape] for i in range(1, n)]
    below = defaultdict(list)
    for child, above in enumerate(parent):
        below[above].append(child)
    preorder, stack = [], [0]
    while stack:
        preorder.append(stack.pop())
        stack += reversed(below[preorder[-1]])
    place = {node: i for i, node in enumerate(preorder)}
    parents = np.array([place.get(parent[node], -1) for node in preorder])
    stop, values = np.arange(1, n + 1), np.array([[rng.randrange(9), 1] for _ in range(n)])
    want = values.copy()
    for i in range(n - 1, 0, -1):
        want[parents[i]] += want[i]
        stop[parents[i]] = max(stop[parents[i]], stop[i])
    assert (subtree_totals(parents, stop, values) == want).all()
