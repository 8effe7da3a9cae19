"""Aligned tokens, against the tokenizers' own output on whole texts and a comparison of all pairs."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import pytest
import sentencepiece
from tokenizers import Tokenizer

from reviewlens.llm import token_alignment
from reviewlens.llm.token_alignment import align_tokenizers, load_words
from tests.llm.helpers import documents, odd_documents, prose, with_clashing_columns

FILES = tuple(os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
PARTS = [
    *" \n\t\r\x0b\x0c\x1c\x1f\x00\x85\xa0  　﻿​▁aZé1ß漢😀'!.,-_<>/", "  ", "   ", "<s>", "<unk>",
    "<0x41>", "<|endoftext|>", "'re", "the", "hello", "ing", "\r\n", "é",
]


@pytest.fixture(scope="module")
def tokenizers():
    byte_level = Tokenizer.from_file(FILES[0])
    byte_level.encode_special_tokens = True
    pieces = sentencepiece.SentencePieceProcessor(model_file=FILES[1])
    return (
        lambda text: byte_level.encode(" " + text, add_special_tokens=False).ids,
        lambda text: pieces.encode(text),
    )


def plain_rows(texts: list[str | None], tokenizers) -> list[tuple]:
    spelled = [encoder.pieces for encoder in load_words(*FILES).encoders]
    found = []
    for text in texts:
        sides = [encode(text) for encode in tokenizers] if text else [[], []]
        if any(b"".join(p[i] for i in ids) != b" " + (text or "").encode() for p, ids in zip(spelled, sides)):
            found.append(None)
            continue
        spans = []
        for pieces, ids in zip(spelled, sides):
            ends = [sum(len(pieces[j]) for j in ids[: i + 1]) for i in range(len(ids))]
            spans.append(list(zip([0, *ends], ends, ids)))
        cuts = sorted({e for _, e, _ in spans[0]} & {e for _, e, _ in spans[1]})
        groups = ["|".join(",".join(str(i) for s, _, i in side if a <= s < b) for side in spans) for a, b in zip([0, *cuts], cuts)]
        links = [(i, j) for s, e, i in spans[0] for t, f, j in spans[1] if s < f and t < e]
        found.append((len(sides[0]), len(sides[1]), groups, links))
    counts = Counter(pair for one in found if one for pair in set(one[3]))
    best = Counter()
    for (a, _), n in counts.items():
        best[a] = max(best[a], n)
    rows = []
    for i, one in enumerate(found):
        if one is None:
            rows.append((i, 0, 0, 0, 0, 0, 0, ""))
            continue
        n_a, n_b, groups, links = one
        digest = hashlib.sha256(";".join(groups).encode()).hexdigest()
        n_best = sum(counts[pair] == best[pair[0]] for pair in links)
        rows.append((i, n_a, n_b, len(groups), len(links), n_best, sum(counts[pair] for pair in links), digest))
    return rows


def test_rows_equal_the_plain_computation(spark, tokenizers, monkeypatch):
    monkeypatch.setattr(token_alignment, "CHUNK_ROWS", 50)
    rng = random.Random(5)
    texts = ["".join(rng.choices(PARTS, k=rng.randint(1, 12))) for _ in range(600)]
    texts += [None, "", " ", "\n", "a ", *(prose(i, 40) for i in range(5)), prose(1, 40)]
    got = align_tokenizers(documents(spark, texts), *FILES).collect()
    assert sorted(map(tuple, got)) == plain_rows(texts, tokenizers)


def test_long_runs_of_white_space(tokenizers):
    words = load_words(*FILES)
    for text in (" " * 30_000 + "a", "\n" * 30_000, "a" * 30_000):
        row = token_alignment.align_texts([text.encode()], words)[0]
        assert (row["n_a"], row["n_b"]) == tuple(len(encode(text)) for encode in tokenizers)


def test_odd_tables(spark):
    docs = with_clashing_columns(odd_documents(spark))
    rows = {r["doc_id"]: r for r in align_tokenizers(docs, *FILES).collect()}
    assert len(rows) == 7 and rows[1]["groups_sha256"] == rows[2]["groups_sha256"] == ""
    assert rows[5]["groups_sha256"] == rows[6]["groups_sha256"] and rows[4]["n_links"] > 200_000
    assert align_tokenizers(docs.limit(0), *FILES).count() == 0
