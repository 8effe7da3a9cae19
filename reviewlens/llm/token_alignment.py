"""How the tokens of two tokenizers line up in the same texts.

Both tokenizers cut a text into tokens that cover its bytes without gaps.
All tokens of both are sorted by their start, and a running maximum of their
ends shows where the text can be cut: a token that starts at or after that
maximum opens a new group.  Within a group, every pair of tokens whose byte
ranges overlap is a link.

Links are then compared across the corpus.  A pair of tokens counts the
documents that hold it linked, and for every document it is summed up how
common its links are, and how many of them are the commonest choice for their
first token.
"""

from __future__ import annotations

import hashlib
import json
import re
from array import array
from collections.abc import Callable
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from reviewlens.llm.words import utf8
from reviewlens.session import stored

# How byte-level tokenizers cut a text before merging bytes: contractions, letters, digits, other signs, white space.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# The characters that Unicode calls white space; those other than space and newline can end a token that began before.
GAP = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
INNER_GAP = GAP.replace("\t-\r ", "\t\v-\r")
# From a space or newline to the next one that follows another character than white space.
WORD = re.compile(f"[{GAP}]+[^{GAP}]*(?:[{INNER_GAP}][{GAP}]*[^{GAP}]*)*")
# The fast encoder overflows its stack on long runs of white space.
LONG_GAP = 10_000
CACHED_WORDS, CACHED_LENGTH = 500_000, 100
SLICE_BYTES = 1 << 20
CHUNK_ROWS = 2048
ID, ID_BITS = "i", 20
NUMBERS = ("n_a", "n_b", "n_groups", "n_links")
NOTHING = np.empty(0, np.int64)


ALIGNED = (
    "struct<n_a: long, n_b: long, n_groups: long, n_links: long, groups_sha256: string, "
    "links: array<struct<pair: long, times: long>>>"
)
RATED = (
    "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"
)


class Encoder(NamedTuple):
    """A tokenizer: ``encode`` turns a word and the white space before it into ids, ``pieces`` holds each id's bytes."""

    encode: Callable[[str], list[int]]
    pieces: list[bytes]


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in byte-level vocabularies.

    Visible Latin-1 characters stand for themselves; the other bytes take the letters from U+0100 on.
    """
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(0x100 + i): b for i, b in enumerate(hidden)}


def byte_level_encoder(path: str) -> Encoder:
    """A byte-level BPE tokenizer from a ``tokenizer.json`` file."""
    slow = Tokenizer.from_file(path)
    slow.encode_special_tokens = True
    with open(path, encoding="utf-8") as file:
        model = json.load(file)["model"]
    letters = byte_letters()
    added = set(slow.get_added_tokens_decoder())
    ranks = {bytes(map(letters.get, piece)): i for piece, i in model["vocab"].items() if i not in added}
    merged = ["".join(pair) if isinstance(pair, list) else pair.replace(" ", "") for pair in model["merges"]]
    order = [model["vocab"][piece] for piece in merged]
    if order != sorted(order):
        raise ValueError(f"{path}: merges are not in the order of their ids")
    fast = tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    pieces = [b""] * slow.get_vocab_size()
    for piece, i in ranks.items():
        pieces[i] = piece

    def encode(word: str) -> list[int]:
        if len(word) < LONG_GAP:
            return fast.encode_ordinary(word)
        return slow.encode(word, add_special_tokens=False).ids

    return Encoder(encode, pieces)


def sentence_piece_encoder(path: str) -> Encoder:
    """A SentencePiece BPE tokenizer, which itself puts a space before what it encodes."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    names = [model.id_to_piece(i) for i in range(model.get_piece_size())]
    if any(len(name) > 1 and re.search("[▁ \n]", name.lstrip("▁")) for name in names):
        raise ValueError(f"{path}: tokens reach over spaces, so words cannot be encoded one by one")
    pieces = [
        bytes([int(name[3:5], 16)]) if model.is_byte(i) else name.replace("▁", " ").encode()
        for i, name in enumerate(names)
    ]
    space = model.piece_to_id("▁")

    def encode(word: str) -> list[int]:
        if word == " ":
            return [space]
        # Before a newline, the added space is a token of its own.
        return model.encode(word[1:]) if word[0] == " " else model.encode(word)[1:]

    return Encoder(encode, pieces)


class Words(dict):
    """Packed token ids of words by both tokenizers; None where one does not give the word's bytes back.

    No token of either reaches from a word into the space or newline after it,
    so words can be encoded one by one, and frequent ones only once.
    """

    def __init__(self, path_a: str, path_b: str):
        super().__init__()
        self.encoders = [
            sentence_piece_encoder(path) if path.endswith(".model") else byte_level_encoder(path)
            for path in (path_a, path_b)
        ]
        self.lengths = [np.array([len(piece) for piece in e.pieces]) for e in self.encoders]
        if max(map(len, self.lengths)) > 1 << ID_BITS:
            raise ValueError(f"a tokenizer has more than {1 << ID_BITS} tokens")

    def __missing__(self, word: str):
        ids = [e.encode(word) for e in self.encoders]
        whole = word.encode()
        if any(b"".join(map(e.pieces.__getitem__, i)) != whole for e, i in zip(self.encoders, ids)):
            packed = None
        else:
            packed = tuple(array(ID, i).tobytes() for i in ids)
        if len(word) <= CACHED_LENGTH:
            if len(self) >= CACHED_WORDS:
                self.clear()
            self[word] = packed
        return packed


@lru_cache(maxsize=1)
def load_words(path_a: str, path_b: str) -> Words:
    """The words of a pair of tokenizers; a Python worker keeps them from batch to batch."""
    return Words(path_a, path_b)


def coalesce(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort intervals by start and number the groups that they form by overlapping.

    Returns the order and, in that order, the group of each interval.
    """
    order = np.lexsort((ends, starts))
    reached = np.maximum.accumulate(ends[order])
    opens = np.ones(len(order), bool)
    opens[1:] = starts[order][1:] >= reached[:-1]
    return order, np.cumsum(opens) - 1


def overlaps(a_starts, a_ends, b_starts, b_ends) -> tuple[np.ndarray, np.ndarray]:
    """Every pair of an interval of A and one of B that overlap; the intervals of each side are in order."""
    first = np.searchsorted(b_ends, a_starts, "right")
    count = np.maximum(np.searchsorted(b_starts, a_ends, "left") - first, 0)
    a = np.repeat(np.arange(len(first)), count)
    return a, np.arange(len(a)) - np.repeat(np.cumsum(count) - count, count) + first[a]


@lru_cache(maxsize=4)
def _decimals(bits: int) -> np.ndarray:
    """All numbers below ``2**bits`` as text."""
    return np.array([b"%d" % i for i in range(1 << bits)], object)


def _written(ids: np.ndarray, sides: np.ndarray, groups: np.ndarray) -> list[bytes]:
    """Ids as text, each followed by its mark: ``;`` ends a group, ``|`` the A side, ``,`` any other token."""
    ends_group = np.append(groups[1:] != groups[:-1], True)
    ends_side = np.append(sides[1:] != sides[:-1], True) | ends_group
    out = np.empty(2 * len(ids), object)
    out[::2] = _decimals(int(ids.max()).bit_length())[ids]
    out[1::2] = np.array([b",", b"|", b";"], object)[ends_side.astype(int) + ends_group]
    return out.tolist()


def align_texts(texts: list[bytes], words: Words) -> list[dict]:
    """Groups and links of each text; all texts are laid end to end and aligned at once."""
    found, encoded = [], ([], [])
    for text in texts:
        letters = text.decode("utf-8", "replace")
        parts = list(map(words.__getitem__, WORD.findall(" " + letters))) if text else [None]
        found.append(None not in parts and letters.encode() == text)
        if found[-1]:
            for side, ids in zip(encoded, zip(*parts)):
                side.append(b"".join(ids))
    empty = dict.fromkeys(NUMBERS, 0) | {"groups_sha256": "", "links": (NOTHING, NOTHING)}
    if not encoded[0]:
        return [empty] * len(texts)

    n_texts = len(encoded[0])
    n_a, n_b = (np.array([len(ids) // array(ID).itemsize for ids in side]) for side in encoded)
    owners = [np.repeat(np.arange(n_texts), n) for n in (n_a, n_b)]  # the text that a token is of
    ids = [np.frombuffer(b"".join(side), ID).astype(np.int64) for side in encoded]
    lengths = [n[i] for n, i in zip(words.lengths, ids)]
    ends = [np.cumsum(n) for n in lengths]
    starts = [end - n for end, n in zip(ends, lengths)]

    order, group = coalesce(np.concatenate(starts), np.concatenate(ends))
    side = (order >= len(ids[0])).astype(np.int64)
    by_side = np.lexsort((side, group))  # stable, so tokens keep their order
    order, group, side = order[by_side], group[by_side], side[by_side]
    owner = np.concatenate(owners)[order]
    written = _written(np.concatenate(ids)[order], side, group)
    until = 2 * np.searchsorted(owner, np.arange(n_texts + 1))
    n_groups = np.bincount(owner[np.append(True, group[1:] != group[:-1])], minlength=n_texts)

    left, right = overlaps(starts[0], ends[0], starts[1], ends[1])
    n_links = np.bincount(owners[0][left], minlength=n_texts)
    key = (owners[0][left] << 2 * ID_BITS) | (ids[0][left] << ID_BITS) | ids[1][right]
    key, times = np.unique(key, return_counts=True)
    bounds = np.searchsorted(key >> 2 * ID_BITS, np.arange(n_texts + 1))
    pair = key & ((1 << 2 * ID_BITS) - 1)

    aligned_texts = iter(
        {
            "n_a": n_a[i], "n_b": n_b[i], "n_groups": n_groups[i], "n_links": n_links[i],
            "groups_sha256": hashlib.sha256(b"".join(written[until[i] : until[i + 1] - 1])).hexdigest(),
            "links": (pair[bounds[i] : bounds[i + 1]], times[bounds[i] : bounds[i + 1]]),
        }
        for i in range(n_texts)
    )
    return [next(aligned_texts) if one else empty for one in found]


def _slices(texts: list[bytes]):
    """Runs of texts of about ``SLICE_BYTES``; a longer text is a run of its own."""
    run, size = [], 0
    for text in texts:
        if run and size + len(text) > SLICE_BYTES:
            yield run
            run, size = [], 0
        run.append(text)
        size += len(text)
    if run:
        yield run


def aligned(text, tokenizer_a: str, tokenizer_b: str):
    """Groups, links and distinct linked pairs of a text column, as one struct column."""

    @F.arrow_udf(ALIGNED)
    def column(texts: pa.Array) -> pa.Array:
        words = load_words(tokenizer_a, tokenizer_b)
        rows = [row for run in _slices(utf8(texts)) for row in align_texts(run, words)]
        pair, times = (np.concatenate([NOTHING, *(row["links"][k] for row in rows)]) for k in (0, 1))
        links = pa.ListArray.from_arrays(
            pa.array(np.cumsum([0, *(len(row["links"][0]) for row in rows)]), pa.int32()),
            pa.StructArray.from_arrays([pa.array(pair), pa.array(times)], ["pair", "times"]),
        )
        numbers = {name: pa.array([row[name] for row in rows], pa.int64()) for name in NUMBERS}
        digest = pa.array([row["groups_sha256"] for row in rows], pa.string())
        return pa.StructArray.from_arrays([*numbers.values(), digest, links], [*numbers, "groups_sha256", "links"])

    return column(text)


def _add_up(texts: pa.Table, answers: pa.Table) -> pa.Table:
    """Sum up how common the links of each text are; ``answers`` holds every pair of the chunk."""
    answers = answers.sort_by("pair")
    links = texts["links"].combine_chunks()
    bounds = np.append(0, np.cumsum(links.value_lengths().to_numpy()))
    pair, times = (links.flatten().field(name).to_numpy() for name in ("pair", "times"))
    place = np.searchsorted(answers["pair"].to_numpy(), pair)
    sums = {}
    for name, weight in (("n_best", "best"), ("count_sum", "n_docs")):
        weights = answers[weight].to_numpy().astype(np.int64)
        running = np.append(0, np.cumsum(times * weights[place]))
        sums[name] = running[bounds[1:]] - running[bounds[:-1]]
    kept = {name: texts[name] for name in ("doc_id", *NUMBERS)}
    return pa.table(kept | sums | {"groups_sha256": texts["groups_sha256"]})


def align_tokenizers(docs: DataFrame, tokenizer_a: str, tokenizer_b: str) -> DataFrame:
    """Align the tokens of two tokenizers in every text and rate the links by how common they are.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  The two
    tokenizer files must lie where every executor can read them.  Returns one
    row per input row: ``doc_id``, the number of tokens ``n_a`` and ``n_b``,
    ``n_groups``, ``n_links``, ``n_best`` (links whose pair is in as many
    documents as any pair of the same A token), ``count_sum`` (documents that
    hold the pair, summed over the links) and ``groups_sha256``, a digest of
    the groups.

    Null and empty texts have no tokens, nor has a text whose bytes a tokenizer
    does not give back unchanged; their numbers are 0 and their digest is empty.
    A very long text is aligned whole, in memory that grows with that text.
    Repeated rows and rows without ``doc_id`` count like any other.

    Documents lie in chunks of ``CHUNK_ROWS`` neighbours.  A chunk sends each of
    its distinct pairs once and gets its count back, so the pairs of common
    words, which nearly every document holds, cost one row per chunk.
    """
    row = F.monotonically_increasing_id()  # counts up within a partition
    found = aligned(F.col("text"), tokenizer_a, tokenizer_b)
    texts = stored(
        docs.select(F.floor(row / CHUNK_ROWS).alias("chunk"), F.col("doc_id").cast("long"), found.alias("found")).select(
            "chunk", "doc_id", "found.*"
        ),
        "aligned-texts",
    )
    asked = stored(
        texts.select("chunk", F.inline("links")).groupBy("chunk", "pair").agg(F.count("*").alias("n_docs")), "chunk-pairs"
    )
    counts = asked.groupBy("pair").agg(F.sum("n_docs").alias("n_docs"))
    highest = F.max("n_docs").over(Window.partitionBy(F.shiftright("pair", ID_BITS)))
    counts = counts.withColumn("best", (F.col("n_docs") == highest).cast("long"))
    answers = asked.select("chunk", "pair").join(counts, "pair")
    return texts.groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInArrow(_add_up, RATED)
