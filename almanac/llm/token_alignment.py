"""Alignment of two tokenizers' tokens of the same text, at the places where both end a token."""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import filterfalse, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from almanac.llm.frames import documents, slices, written
from almanac.llm.tokenizer_files import byte_letters, json_encoder, vocabulary

# Cuts a text before blanks and line breaks after a visible character, and before commas and full stops after a plain word.
# One vocabulary holds "²." as a token.
CHUNKS = re.compile(r"\s*+[^\W\d_²]++(?=[ \n.,])|\s*+(?:\S++(?:[^\S \n]\s*+)?+)++|\s+")
ACROSS = re.compile(r"[^▁\n][▁\n]|[^\W\d_²][.,]")
ALIGNED = "doc_id long, n_a long, n_b long, groups string, links array<long>"
MEMORY = 400_000
# A model file followed by this adds no space before a text.
NO_PREFIX = b"\x1a\x02\x18\x00"


def shared_cuts(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The places in ``a`` and in ``b`` of the values that both hold, in order; each ascends.

    Looks for a shared value from the middle of a stretch of ``a`` outwards,
    each by bisection of ``b``, and goes on with both halves. A stretch that
    shares none is not divided further. All open stretches take their next
    step together.
    """
    if not len(a) or not len(b):
        return np.empty(0, np.int64), np.empty(0, np.int64)
    cut_a, cut_b = np.zeros(len(a), bool), np.zeros(len(b), bool)
    start, end, step = np.array([0]), np.array([len(a)]), np.array([0])
    while len(start):
        at = (start + end) // 2 + (step + 1) // 2 * np.where(step % 2, 1, -1)
        at = np.where(at == end, start, at)
        place = np.minimum(np.searchsorted(b, a[at]), len(b) - 1)
        shared = b[place] == a[at]
        found = at[shared]
        cut_a[found] = cut_b[place[shared]] = True
        start, end, step = (
            np.concatenate([start[~shared], start[shared], found + 1]),
            np.concatenate([end[~shared], found, end[shared]]),
            np.concatenate([step[~shared] + 1, np.zeros(2 * len(found), np.int64)]),
        )
        open_ = step < end - start
        start, end, step = start[open_], end[open_], step[open_]
    return np.flatnonzero(cut_a), np.flatnonzero(cut_b)


class TokenPair:
    """Encodes texts by a byte-level ``tokenizers`` file (A) and a sentencepiece model (B).

    No token of either runs on from a visible character into a blank or line
    break, nor from a letter into a comma or full stop, so texts are encoded
    in chunks cut there. Most chunks are repeats,
    which are encoded once while the memory lasts.
    """

    def __init__(self, a_path: str, b_path: str):
        import sentencepiece
        from tokenizers import Tokenizer

        self.a_encode = json_encoder(a_path).encode
        letters = {chr(letter): byte for byte, letter in byte_letters().items()}
        a_tokens = Tokenizer.from_file(a_path).get_vocab(False)
        self.a_bytes = {i: bytes(map(letters.get, token)) for token, i in a_tokens.items()}
        with open(b_path, "rb") as model:
            self.b = sentencepiece.SentencePieceProcessor(model_proto=model.read() + NO_PREFIX)
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.b_bytes = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]
        self.divides = not any(map(ACROSS.search, pieces))
        size = max(max(self.a_bytes) + 1, len(pieces))
        self.a_sizes, self.b_sizes = np.zeros(size, np.int64), np.array([len(x) for x in self.b_bytes])
        self.a_sizes[list(self.a_bytes)] = [len(x) for x in self.a_bytes.values()]
        # Ids as text, followed by each of the marks.
        self.size, self.names = size, [f"{i}{mark}" for mark in ",|;" for i in range(size)]
        self.known: dict[str, tuple[bytes, bytes] | None] = {}

    def learn(self, chunks: list[str]) -> None:
        for chunk, a, b in zip(chunks, self.a_encode(chunks), self.b.encode(chunks, num_threads=1), strict=True):
            a_text = b"".join([self.a_bytes[i] for i in array("I", a)])
            same = a_text == b"".join([self.b_bytes[i] for i in b]) == chunk.encode()
            self.known[chunk] = (a, array("I", b).tobytes()) if same else None

    def encode(self, text: str | None) -> tuple[bytes, bytes]:
        """The ids of a space and ``text`` by both; none where they don't stand for its bytes."""
        if not text:
            return b"", b""
        chunks = CHUNKS.findall(" " + text) if self.divides else [" " + text]
        new = set(filterfalse(self.known.__contains__, chunks))
        if len(self.known) + len(new) > MEMORY:
            self.known.clear()
            new = set(chunks)
        if new:
            self.learn(list(new))
        found = [self.known[chunk] for chunk in chunks]
        for chunk in new:
            if len(chunk) > 64:
                del self.known[chunk]
        if None in found:
            return b"", b""
        a, b = zip(*found, strict=True)
        return b"".join(a), b"".join(b)

    def align(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, list[str], np.ndarray, np.ndarray]:
        """Each text's number of tokens by A and by B and its groups; where each text's links begin and end, and all links."""
        encoded = [self.encode(text) for text in texts]
        a, b = (np.frombuffer(b"".join(ids), np.uint32).astype(np.int64) for ids in zip(*encoded, strict=True))
        a_ends, b_ends = (np.cumsum([0, *(len(ids) // 4 for ids in side)]) for side in zip(*encoded, strict=True))
        # Texts end in shared cuts, so all are divided as one.
        cut_a, cut_b = shared_cuts(np.cumsum(self.a_sizes[a]), np.cumsum(self.b_sizes[b]))
        links = a[cut_a] << 32 | b[cut_b]
        ends = np.searchsorted(cut_a, a_ends)
        # Each group's tokens of A, then those of B; a mark follows every token.
        group_a, group_b = (np.searchsorted(cut, np.arange(len(ids))) for cut, ids in ((cut_a, a), (cut_b, b)))
        order = np.empty(len(a) + len(b), np.int64)
        marked_a, marked_b = a.copy(), b.copy()
        marked_a[cut_a] += self.size
        marked_b[cut_b] += 2 * self.size
        order[np.arange(len(a)) + np.concatenate([[0], cut_b + 1])[group_a]] = marked_a
        order[np.arange(len(b)) + (cut_a + 1)[group_b]] = marked_b
        names = [self.names[i] for i in order.tolist()]
        groups = ["".join(names[x:y])[:-1] for x, y in pairwise((a_ends + b_ends).tolist())]
        return np.diff(a_ends), np.diff(b_ends), groups, ends, links


@lru_cache(maxsize=2)
def token_pair(a_path: str, b_path: str) -> TokenPair:
    return TokenPair(a_path, b_path)


def align(docs: DataFrame, a_path: str, b_path: str) -> DataFrame:
    """Each document's tokens by both tokenizers in groups that cover the same bytes.

    A encodes a space and the text, B the text, before which it puts a space.
    Groups end wherever both end a token: ``a1,a2|b1;a3|b2`` in ``groups``.
    ``links`` holds a number (``a << 32 | b``) for each pair of tokens that
    end together. ``n_a`` and ``n_b`` count tokens. A missing or empty text
    has none, nor has one whose bytes a tokenizer changes. Repeated rows
    stay, and other columns are not read.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = token_pair(a_path, b_path)
        for batch in slices(batches):
            n_a, n_b, groups, ends, links = both.align(batch.column(1).to_pylist())
            columns = [batch.column(0), pa.array(n_a), pa.array(n_b), pa.array(groups, pa.string()), pa.ListArray.from_arrays(ends.astype(np.int32), links)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_a", "n_b", "groups", "links"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, ALIGNED)


def pair_counts(aligned: DataFrame) -> DataFrame:
    """How often each pair is linked in all documents, and whether no other pair of its B token is linked more often."""
    counts = aligned.select(F.explode("links").alias("link")).groupBy("link").agg(F.count(F.lit(1)).alias("n"))
    counts = written(counts, "pair-counts")
    counts = counts.withColumn("b", F.col("link").bitwiseAND(F.lit(0xFFFFFFFF)))
    most = counts.groupBy("b").agg(F.max("n").alias("most"))
    return counts.join(most, "b").select("link", "n", (F.col("n") == F.col("most")).alias("best"))


def link_strength(links: Column, counts: DataFrame) -> Column:
    """How many of a document's links are the best of their B token (``best``), and the sum of all links' counts (``total``).

    The counts go to every task. Of two tokens that end together, one ends
    with the other, so a vocabulary has at most one pair for each ending of
    each token: several hundred thousand, however many documents there are.
    """
    table = counts.orderBy("link").toArrow()
    pairs, times, best = (table[name].to_numpy() for name in ("link", "n", "best"))

    def sums(lists: pa.Array) -> pa.Array:
        at = np.searchsorted(pairs, lists.flatten().to_numpy())
        ends = np.cumsum([0, *lists.value_lengths().to_pylist()])
        each = [np.diff(np.concatenate([[0], np.cumsum(of[at], dtype=np.int64)])[ends]) for of in (best, times)]
        return pa.StructArray.from_arrays([pa.array(s) for s in each], ["best", "total"])

    @F.arrow_udf("struct<best: bigint, total: bigint>")
    def strength(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for lists in batches:
            yield pa.concat_arrays([sums(lists.slice(at, 256)) for at in range(0, max(1, len(lists)), 256)])

    return strength(links)


def aligned_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's groups and links between two tokenizers' tokens, and how common its links are in all documents."""
    a_path, b_path = vocabulary("byte_bpe_50k.json"), vocabulary("piece_bpe_32k.model")
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2(F.col("groups").cast("binary"), 256)).alias("groups_sha256")
    found = written(align(documents(spark, folder), a_path, b_path).select("doc_id", "n_a", "n_b", digest, "links"), "alignments")
    strength = link_strength(F.col("links"), pair_counts(found))
    n = F.size("links").cast("long")
    return found.select("doc_id", "n_a", "n_b", n.alias("n_groups"), n.alias("n_links"), strength.alias("s"), "groups_sha256").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", F.col("s.best").alias("n_best"), F.col("s.total").alias("count_sum"), "groups_sha256"
    )
