"""Language-model scores of documents by stupid backoff over the corpus's own n-gram counts.

A word scores its n-gram's count over the count of the words before it.  If
the n-gram occurs nowhere else, the score backs off to the shorter n-gram and
is multiplied by ``BACKOFF``.  A document's own occurrences are never counted,
so copying nothing scores like unseen text.

N-grams travel as sorted 64-bit hashes in packed arrays rather than one row each:

1. Documents are dealt into blocks that fit in memory.  A block lists its
   distinct words and word pairs with their counts, cut into parts by ranges of
   the hash.
2. Every part adds up the counts of all blocks, and answers each block with how
   often the other blocks hold the n-grams it asked for.
3. A longer n-gram can occur in another block only if all its word pairs do.
   A block asks for these alone, in the same way.
4. A block's documents meet both answers and sum up their scores.

Frequent n-grams are counted within a block first, so none is hot.
"""

from __future__ import annotations

from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.llm.words import hashes, utf8, word_count

BACKOFF = 0.4
BLOCK_BYTES = 8 << 20
PART_NGRAMS = 1 << 21
# Counts in other blocks are exact to 2**24 and rounded to seven digits above; they may exceed any 32-bit integer.
ELSEWHERE = np.float32
MIX = np.uint64(0x9E3779B97F4A7C15)


def pack(values: np.ndarray) -> bytes:
    """Compress numbers without loss, all their first bytes together, then all second ones, and so on."""
    planes = values.view(np.uint8).reshape(len(values), values.itemsize).T
    return pa.compress(planes.tobytes(), codec="zstd", asbytes=True)


def unpack(data: bytes, kind: type, n: int) -> np.ndarray:
    """The ``n`` numbers that :func:`pack` was given."""
    size = np.dtype(kind).itemsize
    planes = np.frombuffer(pa.decompress(data, n * size, codec="zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(size, n).T).view(kind).ravel()


def run_lengths(starts: np.ndarray) -> np.ndarray:
    """How long each run is, given for every item whether a run starts there."""
    return np.diff(np.flatnonzero(starts), append=len(starts))


class Block:
    """The n-grams of some documents as hashes, each known by the place of its last word."""

    def __init__(self, texts: pa.Array, order: int):
        words = [text.split() for text in utf8(texts)]
        self.lengths = np.array([len(w) for w in words], np.int64)
        self.doc = np.repeat(np.arange(len(words)), self.lengths)
        numbered = pa.array(list(chain.from_iterable(words)), pa.large_binary()).dictionary_encode()
        grams = [hashes(numbered.dictionary.to_pylist())[numbered.indices.to_numpy()]]
        for n in range(1, order):
            longer = (grams[-1][:-1] ^ (grams[-1][:-1] >> np.uint64(29))) * MIX + grams[0][n:]
            grams.append(longer)
        # How many words of its document stand before each word.
        self.before = np.arange(len(self.doc)) - np.repeat(self.lengths.cumsum() - self.lengths, self.lengths)
        # N-grams that would start in another document are left out.
        ends = [np.flatnonzero(self.before >= n) for n in range(order)]
        kept = [gram[end - n] for n, (gram, end) in enumerate(zip(grams, ends))]
        none = [np.zeros(0, np.int64)]
        self.short, self.short_ends = np.concatenate(kept[:2]), np.concatenate(ends[:2])
        self.long, self.long_ends = np.concatenate([*kept[2:], self.short[:0]]), np.concatenate(ends[2:] + none)
        self.sizes = [len(end) for end in ends]

    def others(
        self, grams: np.ndarray, ends: np.ndarray, asked: np.ndarray, elsewhere: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """How often other blocks, and other documents of this one, hold each of ``grams``.

        ``elsewhere`` has the counts in other blocks, for the distinct n-grams that are ``asked``, sorted.
        """
        at = np.argsort(grams, kind="stable")
        first = np.diff(grams[at], prepend=~grams[at[:1]]) != 0
        first_of_doc = first | (np.diff(self.doc[ends[at]], prepend=-1) != 0)
        all_here, own = run_lengths(first), run_lengths(first_of_doc)
        outside = np.zeros(len(all_here))
        outside[asked[at][first]] = elsewhere
        in_blocks, in_documents = np.empty(len(at)), np.empty(len(at))
        in_blocks[at] = np.repeat(outside, all_here)
        in_documents[at] = np.repeat(all_here, all_here) - np.repeat(own, own)
        return in_blocks, in_documents

    def others_short(self, elsewhere: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """:meth:`others` for words and word pairs, which are all asked for."""
        return self.others(self.short, self.short_ends, np.ones(len(self.short), bool), elsewhere)

    def possible(self, in_blocks: np.ndarray) -> np.ndarray:
        """Which longer n-grams may occur in other blocks, given how often these hold the words and pairs."""
        known = np.zeros(len(self.doc), bool)
        pairs = slice(self.sizes[0], None)
        known[self.short_ends[pairs]] = in_blocks[pairs] > 0
        found = [known[:0]]
        for ends in np.split(self.long_ends, np.cumsum(self.sizes[2:])[:-1]):
            known = known & np.append(False, known[:-1])
            found.append(known[ends])
        return np.concatenate(found)

    def scores(self, short: np.ndarray, long: np.ndarray, corpus_words: int) -> np.ndarray:
        """The summed log score of each document, given how often the n-grams occur in other documents."""
        others = []  # by the n-gram's last word
        ends = np.concatenate([self.short_ends, self.long_ends])
        cuts = np.cumsum(self.sizes)[:-1]
        for end, found in zip(np.split(ends, cuts), np.split(np.concatenate([short, long]), cuts)):
            count = np.zeros(len(self.doc))
            count[end] = found
            others.append(count)
        rest = np.maximum(corpus_words - self.lengths[self.doc], 1)
        # A word found nowhere else counts as half an occurrence.
        score = np.maximum(others[0], 0.5) / rest
        for n, (shorter, longer) in enumerate(zip(others, others[1:]), start=1):
            context = np.append(0.0, shorter[:-1])
            known = longer > 0
            backed_off = np.where(self.before >= n, BACKOFF, 1.0) * score
            score = np.where(known, longer / np.maximum(context, 1), backed_off)
        return np.bincount(self.doc, np.log(score), len(self.lengths))


def requests(block: int, grams: np.ndarray, n_parts: int) -> pa.Table:
    """The distinct n-grams of a block with their counts, a row for each part that has any."""
    keys, counts = np.unique(grams, return_counts=True)
    part = ((keys >> np.uint64(32)) * np.uint64(n_parts) >> np.uint64(32)).astype(np.int64)
    starts = np.flatnonzero(np.diff(part, prepend=-1))
    rows = [
        {"part": part[start], "block": block, "n": end - start,
         # Steps between sorted hashes are smaller numbers than the hashes.
         "steps": pack(np.diff(keys[start:end], prepend=np.uint64(0))),
         "counts": pack(counts[start:end].astype(np.uint32))}
        for start, end in zip(starts, [*starts[1:], len(part)])
    ]
    numbers, packed = ("part", "block", "n"), ("steps", "counts")
    kinds = [(name, pa.int64()) for name in numbers] + [(name, pa.binary()) for name in packed]
    return pa.Table.from_pylist(rows, pa.schema(kinds))


def answer(table: pa.Table) -> pa.Table:
    """How often the other blocks hold the n-grams that each block asks one part for."""
    sizes = table["n"].to_pylist()
    asked = [unpack(k, np.uint64, n).cumsum(dtype=np.uint64) for k, n in zip(table["steps"].to_pylist(), sizes)]
    counts = np.concatenate([unpack(c, np.uint32, n) for c, n in zip(table["counts"].to_pylist(), sizes)])
    _, places = np.unique(np.concatenate(asked), return_inverse=True)
    elsewhere = (np.bincount(places, counts)[places] - counts).astype(ELSEWHERE)
    packed = pa.array([pack(e) for e in np.split(elsewhere, np.cumsum(sizes)[:-1])], pa.binary())
    return table.select(["block", "part", "n"]).append_column("elsewhere", packed)


def answered(answers: pa.Table, name: str) -> np.ndarray:
    """The answers of all parts to one block, in the order of the hashes."""
    parts = answers[name][0].as_py() if len(answers) else None
    found = [unpack(p["elsewhere"], ELSEWHERE, p["n"]) for p in sorted(parts or [], key=lambda p: p["part"])]
    return np.concatenate([*found, np.zeros(0, ELSEWHERE)])


def score_documents(docs: DataFrame, order: int = 3) -> DataFrame:
    """Score every row of ``docs(doc_id, text)``: ``doc_id, n_words, log_score, mean_log_score``.

    ``log_score`` sums the natural logarithm of the word scores; the mean is per
    word, higher for more predictable text.  Null and wordless texts have no
    words, a sum of 0 and a null mean.  Repeated rows are scored as documents of
    their own and know each other's words.  Other columns are ignored, and an
    empty table gives no rows.
    """
    size = docs.agg(F.sum(F.octet_length("text")).alias("bytes"), F.sum(word_count("text")).alias("words")).first()
    corpus_words = size["words"] or 0
    n_blocks = (size["bytes"] or 0) // BLOCK_BYTES + 1
    short_parts = corpus_words * min(order, 2) // PART_NGRAMS + 1
    long_parts = corpus_words * max(order - 2, 0) // PART_NGRAMS + 1
    block = F.pmod(F.xxhash64("doc_id", "text"), F.lit(n_blocks)).alias("block")
    by_block = docs.select(block, "doc_id", "text").groupBy("block")

    def ask_short(documents: pa.Table) -> pa.Table:
        own = Block(documents["text"].combine_chunks(), min(order, 2))
        return requests(documents["block"][0].as_py(), own.short, short_parts)

    def ask_long(documents: pa.Table, answers: pa.Table) -> pa.Table:
        own = Block(documents["text"].combine_chunks(), order)
        in_blocks, _ = own.others_short(answered(answers, "short"))
        return requests(documents["block"][0].as_py(), own.long[own.possible(in_blocks)], long_parts)

    def score(documents: pa.Table, answers: pa.Table) -> pa.Table:
        own = Block(documents["text"].combine_chunks(), order)
        in_blocks, in_documents = own.others_short(answered(answers, "short"))
        long = own.others(own.long, own.long_ends, own.possible(in_blocks), answered(answers, "long"))
        return pa.table(
            {
                "doc_id": documents["doc_id"],
                "n_words": pa.array(own.lengths),
                "log_score": pa.array(own.scores(in_blocks + in_documents, sum(long), corpus_words)),
            }
        )

    def answers(asked: DataFrame, name: str) -> DataFrame:
        """One row per block, with the answers of all parts."""
        found = asked.groupBy("part").applyInArrow(answer, "block long, part long, n long, elsewhere binary")
        return found.groupBy("block").agg(F.collect_list(F.struct("part", "n", "elsewhere")).alias(name))

    request = "part long, block long, n long, steps binary, counts binary"
    short = answers(by_block.applyInArrow(ask_short, request), "short")
    long = answers(by_block.cogroup(short.groupBy("block")).applyInArrow(ask_long, request), "long")
    scored = by_block.cogroup(short.join(long, "block", "left").groupBy("block")).applyInArrow(
        score, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_words long, log_score double"
    )
    return scored.withColumn("mean_log_score", F.col("log_score") / F.nullif(F.col("n_words"), F.lit(0)))
