"""Near duplicates, connected components and benchmark items, each against brute force."""

from __future__ import annotations

import random

import pytest
import xxhash

from reviewlens.llm.components import connected_components
from reviewlens.llm.decontamination import find_benchmark_items, remove_contaminated
from reviewlens.llm.near_duplicates import (
    allocate_thresholds,
    keep_one_per_group,
    link_fingerprints,
    near_duplicate_groups,
)
from tests.llm.helpers import documents, odd_documents, prose, with_clashing_columns


def smallest_reachable(nodes, linked):
    """Union by repeated relabelling, for small inputs."""
    label = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(label[a], label[b])
            if (label[a], label[b]) != (low, low):
                label[a] = label[b] = low
                changed = True
    return label


def plain_fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    grams = [b" ".join(words[i : i + 4]) for i in range(max(len(words) - 3, 1))] if words else []
    found = [xxhash.xxh64_intdigest(g, 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in found) > len(found))


def test_components_of_chains_cycles_and_stars(spark):
    chain = [(i, i + 1) for i in range(100, 160)]
    edges = [*chain, (5, 9), (9, 5), (9, 7), (7, 5), (3, 3), *((1000, i) for i in range(1001, 1100))]
    random.Random(1).shuffle(edges)
    got = dict(map(tuple, connected_components(spark.createDataFrame(edges, "a long, b long")).collect()))
    want = smallest_reachable({n for e in edges for n in e}, edges)
    assert {n: got.get(n, n) for n in want} == want


def test_no_edges_no_components(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_thresholds_sum_up_at_the_least_cost():
    # Leaving the dear first part out pays, although the others must then allow more bits.
    assert allocate_thresholds([[0, 90, 99, 999], [0, 1, 2, 30], [0, 1, 9, 90]], 2) in ([-1, 2, 1], [-1, 1, 2])
    assert allocate_thresholds([[0, 1, 5], [0, 1, 5]], 0) == [0, 0]


@pytest.mark.parametrize("dense_bucket", [256, 2])
@pytest.mark.parametrize("max_bits, parts", [(4, 3), (3, 2), (2, 1)])
def test_links_are_those_of_all_pairs(spark, dense_bucket, max_bits, parts):
    rng = random.Random(max_bits)
    centres = [rng.getrandbits(64) for _ in range(40)] + [0, (1 << 64) - 1]
    prints = set(centres)
    for centre in centres:
        for _ in range(12):
            value = centre
            for bit in rng.sample(range(64), rng.randint(1, 7)):
                value ^= 1 << bit
            prints.add(value)
    signed = sorted(p - (1 << 64) if p >> 63 else p for p in prints)
    links = link_fingerprints(
        spark.createDataFrame([(p,) for p in signed], "fp long"), max_bits, parts, dense_bucket
    ).collect()
    near = [(a, b) for a in signed for b in signed if a < b and ((a ^ b) & (1 << 64) - 1).bit_count() <= max_bits]
    assert {tuple(sorted(e)) for e in links} <= set(near)
    assert smallest_reachable(signed, links) == smallest_reachable(signed, near)


def test_odd_distances_link_in_crowded_places(spark):
    """``u`` and ``v`` are 3 bits apart; each has a smaller neighbour that is 4 bits from the other."""
    u = 0b11 << 40
    v = u ^ 0b111
    prints = [u, v, u ^ 1 << 40, v ^ 1 << 41]
    links = link_fingerprints(spark.createDataFrame([(p,) for p in prints], "fp long"), 3, 2, dense_bucket=1).collect()
    assert set(smallest_reachable(prints, links).values()) == {min(prints)}


def test_documents_are_grouped_by_fingerprint(spark):
    long = prose(1, 400)
    changed = long.replace(long.split()[200], "changed", 1)
    texts = [long, prose(2, 90), changed, long.upper(), None, "", "one two", "ONE\ttwo", prose(3, 90), long]
    rows = near_duplicate_groups(documents(spark, texts)).orderBy("doc_id").collect()
    prints = [plain_fingerprint(t) for t in texts]
    assert [r["fingerprint"] for r in rows] == [f"{p:016x}" for p in prints]
    near = [(i, j) for i in range(10) for j in range(i) if (prints[i] ^ prints[j]).bit_count() <= 4]
    want = smallest_reachable(range(10), near)
    assert [r["component_id"] for r in rows] == [want[i] for i in range(10)]
    assert want[9] == want[3] == 0 and want[5] == 4 and want[7] == 6


def test_one_document_of_each_group_stays(spark):
    docs = with_clashing_columns(odd_documents(spark))
    kept = keep_one_per_group(docs)
    assert kept.columns == docs.columns
    assert sorted((r["doc_id"] for r in kept.collect()), key=str) == [1, 4, 5, None, None]
    assert keep_one_per_group(docs.limit(0)).count() == 0


ITEM = prose(50, 36)


def test_items_are_found_in_long_documents(spark):
    words = ITEM.split()
    partly = " ".join([*words[:34], "other", "end"])  # 30 of 32 shingles
    mostly_not = " ".join([*words[:20], *prose(9, 16).split()])
    texts = [
        prose(60, 30_000) + " " + ITEM + " " + prose(61, 30_000),
        ITEM.upper().replace("\n", " , "),
        prose(62, 500) + " " + partly,
        prose(63, 500) + " " + mostly_not,
        prose(64, 500),
        None,
        "",
        "x tiny item here",
    ]
    items = spark.createDataFrame(
        [(1, ITEM), (1, ITEM), (2, None), (3, ""), (4, "Tiny item!"), (5, prose(70, 40)), (None, ITEM)],
        "item_id long, text string",
    )
    docs = documents(spark, texts)
    found = {(r["doc_id"], r["item_id"]): r["containment"] for r in find_benchmark_items(docs, items).collect()}
    assert found == {(0, 1): 1.0, (1, 1): 1.0, (2, 1): pytest.approx(30 / 32), (7, 4): 1.0}
    assert sorted(r["doc_id"] for r in remove_contaminated(docs, items).collect()) == [3, 4, 5, 6]


def test_every_short_item_is_found_in_a_long_document(spark):
    words = prose(9, 6000).split()
    docs = documents(spark, [" ".join(words), prose(10, 3000)])
    # One to four shingles each, so that none can be spared.
    pieces = [(i, " ".join(words[20 * i : 20 * i + 5 + i % 4])) for i in range(300)]
    items = spark.createDataFrame(pieces, "item_id long, text string")
    found = find_benchmark_items(docs, items).collect()
    assert sorted((r["doc_id"], r["item_id"]) for r in found) == [(0, i) for i in range(300)]


def test_decontamination_of_odd_and_empty_tables(spark):
    docs = with_clashing_columns(odd_documents(spark))
    items = spark.createDataFrame([(1, prose(5, 60))], "item_id long, text string")
    assert sorted((r["doc_id"] for r in remove_contaminated(docs, items).collect()), key=str) == [1, 2, 3, 4, None, None]
    assert remove_contaminated(docs, items.limit(0)).count() == docs.count()
    assert remove_contaminated(docs.limit(0), items).columns == docs.columns
