"""The trie of conversations: which beginnings they share, and what sharing them saves.

A node of the trie is a distinct sequence of first turns.  Conversations with
the same beginning share its nodes, so text that many conversations repeat is
needed only once.

1. Conversations are dealt into pieces that fit in memory, and each piece
   builds the trie of its own conversations.
2. The nodes of all pieces are counted together by a hash of their turns.
3. Every piece adds up the totals of its subtrees by centroid decomposition:
   the node that splits a component most evenly passes its part's total to all
   nodes above it in the component, then the parts are split in turn.  A long
   chain of turns thus takes as few steps as a bushy tree.
4. A node's totals are the sums of its totals in all pieces, since every
   node's own value is counted in one piece only.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.llm.words import word_count
from reviewlens.session import stored

PIECE_TURNS = 250_000
# Ids of conversations that end at a node are joined into texts of at most so many ids before they are hashed.
IDS_IN_CHUNK = 4096
TRIE = (
    "piece long, pos int, stop int, parent int, depth long, a long, b long, parent_a long, parent_b long, "
    "words long, n long, lowest long, ends array<long>"
)
TOTALS = (
    "a long, b long, conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, "
    "n_leaves long, saved_tokens long"
)


def _scramble(values: np.ndarray, position: np.ndarray) -> np.ndarray:
    """Mix the hash of a turn with its position, so that sums of them tell sequences apart."""
    mixed = values.astype(np.uint64) + position.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed = (mixed ^ (mixed >> np.uint64(shift))) * np.uint64(factor)
    return mixed ^ (mixed >> np.uint64(31))


def local_trie(conv: np.ndarray, spoken: np.ndarray, hashes: list[np.ndarray], words: np.ndarray) -> dict:
    """Nodes of the trie of some conversations in preorder, with the end of each subtree.

    Rows are ordered by conversation and turn.  A row that is not ``spoken``
    only names a conversation.
    """
    ids = np.unique(conv)
    conv, words = conv[spoken], words[spoken]
    since = np.searchsorted(conv, ids)
    length = np.searchsorted(conv, ids, "right") - since
    turn = np.arange(len(conv)) - np.repeat(since, length) + 1

    # One row more per conversation stands for the root, before any turn.
    row_conv = np.repeat(np.arange(len(ids)), length + 1)
    first = np.cumsum(length + 1) - length - 1
    depth = np.arange(len(row_conv)) - first[row_conv]
    row_words = np.zeros(len(row_conv), np.int64)
    row_words[depth > 0] = words
    prefix = []
    for h in hashes:
        mixed = np.zeros(len(row_conv), np.uint64)
        mixed[depth > 0] = _scramble(h[spoken], turn)
        total = np.cumsum(mixed, dtype=np.uint64)
        prefix.append(total - total[first][row_conv])

    # With conversations in the order of their paths, nodes first occur in preorder.
    octets = prefix[0].astype(">u8").tobytes()
    paths = [octets[8 * s : 8 * (s + n + 1)] for s, n in zip(first.tolist(), length.tolist())]
    rank = np.empty(len(ids), np.int64)
    rank[sorted(range(len(ids)), key=paths.__getitem__)] = np.arange(len(ids))
    order = np.lexsort((depth, rank[row_conv]))
    row_conv, depth, row_words = row_conv[order], depth[order], row_words[order]
    prefix = [p[order] for p in prefix]

    alike = np.lexsort((np.arange(len(order)), prefix[1], prefix[0], depth))
    opens = np.ones(len(alike), bool)
    opens[1:] = np.any([p[alike][1:] != p[alike][:-1] for p in (depth, *prefix)], axis=0)
    starts = np.sort(alike[opens])  # the row where each node first occurs
    node = np.empty(len(order), np.int64)
    node[alike] = np.searchsorted(starts, alike[opens])[np.cumsum(opens) - 1]

    seen = np.searchsorted(starts, np.arange(len(order)), "right")
    ends_conv = np.append(row_conv[1:] != row_conv[:-1], True)
    last = np.zeros(len(starts), np.int64)
    last[node] = np.arange(len(order))  # the last row of a node is in its last conversation
    stop = seen[np.flatnonzero(ends_conv)[np.searchsorted(np.flatnonzero(ends_conv), last)]]
    lowest = np.full(len(starts), np.iinfo(np.int64).max)
    np.minimum.at(lowest, node, ids[row_conv])
    parent = np.where(depth[starts] > 0, node[starts - 1], -1)

    end_node, end_conv = node[ends_conv], ids[row_conv[ends_conv]]
    by_node = np.lexsort((end_conv, end_node))
    bounds = np.searchsorted(end_node[by_node], np.arange(len(starts) + 1))
    a, b = (p[starts].astype(np.int64) for p in prefix)
    return {
        "pos": np.arange(len(starts)), "stop": stop, "parent": parent, "depth": depth[starts], "a": a, "b": b,
        "parent_a": np.where(parent < 0, 0, a[parent]), "parent_b": np.where(parent < 0, 0, b[parent]),
        "words": row_words[starts], "n": np.bincount(node), "lowest": lowest,
        "ends": pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(end_conv[by_node])),
    }


def _pieces(batches):
    """Cut ordered rows into tables of whole conversations with about ``PIECE_TURNS`` turns."""
    held = []
    for batch in batches:
        held.append(pa.Table.from_batches([batch]))
        if sum(t.num_rows for t in held) < PIECE_TURNS:
            continue
        table = pa.concat_tables(held)
        conv = table["conv_id"].to_numpy()
        whole = int(np.searchsorted(conv, conv[-1]))  # the last conversation may go on
        if whole:
            yield table.slice(0, whole)
        held = [table.slice(whole)]
    if sum(t.num_rows for t in held):
        yield pa.concat_tables(held)


def _local_tries(batches):
    schema = None
    for i, table in enumerate(_pieces(batches)):
        column = {name: table[name].to_numpy() for name in table.column_names}
        trie = local_trie(column["conv_id"], column["spoken"], [column["a"], column["b"]], column["words"])
        piece = np.full(len(trie["pos"]), (TaskContext.get().partitionId() << 32) + i)
        schema = schema or pa.schema(
            [(n, pa.int32() if n in ("pos", "stop", "parent") else pa.int64()) for n in ("piece", *trie) if n != "ends"]
            + [("ends", pa.list_(pa.int64()))]
        )
        rows = pa.table({"piece": piece, **trie}).cast(schema)
        yield from rows.to_batches(max_chunksize=1 << 16)


def subtree_totals(parent: np.ndarray, stop: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Sum ``values`` over the subtree of every node, top included, by centroid decomposition.

    Nodes are in preorder, so the subtree of node ``i`` is ``i`` to ``stop[i] - 1``.
    All components of a level are split at once.
    """
    totals = np.zeros_like(values)
    nodes = np.arange(len(parent))
    component = np.zeros(len(parent), np.int64)  # named by its top node
    while len(nodes):
        opens = np.append(True, component[1:] != component[:-1])
        part = np.cumsum(opens) - 1
        place = np.arange(len(nodes))
        end = np.searchsorted(part * len(parent) + nodes, part * len(parent) + stop[nodes])
        end = np.minimum(end, np.append(np.flatnonzero(opens)[1:], len(nodes))[part])
        # The centroid is the deepest node with at least half of its component below it.
        half = np.flatnonzero(2 * (end - place) >= np.bincount(part)[part])
        centroid = np.zeros(part[-1] + 1, np.int64)
        centroid[part[half]] = half
        running = np.concatenate([np.zeros((1, values.shape[1]), values.dtype), np.cumsum(values[nodes], axis=0)])
        below = running[end[centroid]] - running[centroid]
        middle = centroid[part]
        path = (place <= middle) & (end > middle)
        totals[nodes[path]] += below[part[path]]

        inside = (place > middle) & (place < end[middle])
        tops = inside & (parent[nodes] == nodes[middle])
        component = np.where(inside, np.maximum.accumulate(np.where(tops, nodes, 0) + part * len(parent)) - part * len(parent), component)
        rest = place != middle
        nodes, component = nodes[rest], component[rest]
        order = np.lexsort((nodes, component))
        nodes, component = nodes[order], component[order]
    return totals


def _roll_up(table: pa.Table) -> pa.Table:
    table = table.sort_by("pos")
    column = {name: table[name].to_numpy() for name in table.column_names}
    own = column["lowest"] == column["conv_id"]
    leaf = own & (column["n_children"] == 0)
    saved = np.where(own, (column["n_convs"] - 1) * column["words"], 0)
    totals = subtree_totals(column["parent"], column["stop"], np.column_stack([leaf, saved]).astype(np.int64))
    above = column["parent"]
    out = {name: column[name] for name in ("a", "b", "conv_id", "depth")}
    out["parent_conv_id"] = pa.array(column["conv_id"][above], mask=above < 0)
    return pa.table(
        out | {"n_convs": column["n_convs"], "n_children": column["n_children"], "n_leaves": totals[:, 0], "saved_tokens": totals[:, 1]}
    )


def _digests(batches):
    """SHA-256 of the texts of each node, joined by commas; the rows of a node follow each other."""
    node, digest = None, None
    for batch in batches:
        done = []
        for a, b, ids in zip(*(batch[name].to_pylist() for name in ("a", "b", "ids"))):
            if (a, b) == node:
                digest.update(b"," + ids.encode())
                continue
            if node:
                done.append((*node, digest.hexdigest()))
            node, digest = (a, b), hashlib.sha256(ids.encode())
        yield _digest_rows(done)
    if node:
        yield _digest_rows([(*node, digest.hexdigest())])


def _digest_rows(rows: list[tuple]) -> pa.RecordBatch:
    kinds = {"a": pa.int64(), "b": pa.int64(), "ends_sha256": pa.string()}
    return pa.RecordBatch.from_pydict({n: pa.array([r[i] for r in rows], k) for i, (n, k) in enumerate(kinds.items())})


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Build the trie of all conversations and sum up its subtrees.

    ``turns`` needs ``conv_id``, ``turn``, ``role`` and ``text``; other columns
    are ignored.  Turns are taken in the order of ``turn``, null first; equal
    ones in an order that depends only on their content.  A null role or text
    counts as empty, a repeated row as one turn more.  ``conversations``
    may name further ``conv_id`` that take part without any turn.  Rows
    without ``conv_id`` belong to no conversation and are left out.

    Returns one row per node: ``conv_id``, the smallest that begins with these
    turns; ``depth``, their number, 0 for the root; ``parent_conv_id`` of the
    node with one turn less; ``n_convs`` that begin so; ``n_children``;
    ``n_leaves`` in the subtree; ``saved_tokens``, the words that sharing
    the nodes of the subtree saves; and ``ends_sha256``, a digest of the
    ``conv_id`` that end here.  ``conv_id`` and ``depth`` identify a node.  An
    empty table gives no rows.

    Turns travel as hashes, never as text.  A conversation is held in memory as
    a few numbers per turn, however long its texts are.
    """
    role, text = (F.coalesce(F.col(name).cast("string"), F.lit("")) for name in ("role", "text"))
    hashed = turns.select(
        "conv_id", "turn", F.lit(True).alias("spoken"), F.xxhash64(role, text).alias("a"),
        F.xxhash64(text, role, F.lit(1)).alias("b"), word_count(text).alias("words"),
    )
    if conversations is not None:
        named = conversations.select("conv_id").distinct()
        none = F.lit(0).cast("long")
        hashed = hashed.union(named.select("conv_id", F.lit(None), F.lit(False), none, none, none))
    tries = stored(
        hashed.where("conv_id is not null")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", F.asc_nulls_first("turn"), "a", "b")
        .select(F.col("conv_id").cast("long"), "spoken", "a", "b", "words")
        .mapInArrow(_local_tries, TRIE),
        "local-tries",
    )
    nodes = tries.groupBy("a", "b", "depth", "parent_a", "parent_b").agg(
        F.sum("n").alias("n_convs"), F.min("lowest").alias("conv_id")
    )
    nodes = stored(nodes, "trie-nodes")
    children = (
        nodes.where("depth > 0")
        .groupBy(F.col("parent_a").alias("a"), F.col("parent_b").alias("b"), (F.col("depth") - 1).alias("depth"))
        .agg(F.count("*").alias("n_children"))
    )
    known = nodes.join(children, ["a", "b", "depth"], "left").select(
        "a", "b", "depth", "conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).alias("n_children")
    )
    totals = (
        tries.drop("ends", "n", "parent_a", "parent_b")
        .join(known, ["a", "b", "depth"])
        .groupBy("piece")
        .applyInArrow(_roll_up, TOTALS)
        .groupBy("a", "b", "conv_id", "depth", "n_convs", "n_children")
        .agg(F.max("parent_conv_id").alias("parent_conv_id"), F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens"))
    )
    chunk = F.floor(F.col("conv_id") / IDS_IN_CHUNK)
    digests = (
        tries.select("a", "b", F.explode("ends").alias("conv_id"))
        .groupBy("a", "b", chunk.alias("chunk"))
        .agg(F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))
        .repartition("a", "b")
        .sortWithinPartitions("a", "b", "chunk")
        .mapInArrow(_digests, "a long, b long, ends_sha256 string")
    )
    nothing = hashlib.sha256().hexdigest()
    return totals.join(digests, ["a", "b"], "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.lit(nothing)).alias("ends_sha256"),
    )
