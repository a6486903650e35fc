"""Byte-level BPE through sentencepiece: a model serialised straight from a vocabulary of ranks."""

from __future__ import annotations

import base64
import struct
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from almanac.llm.chunks import ChunkMemory
from almanac.llm.frames import documents
from almanac.llm.tokenizer_files import vocabulary

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Each byte as one character that sentencepiece treats as an ordinary letter.
FIRST_LETTER = 0x4E00


def read_ranks(path: str) -> dict[bytes, int]:
    """Byte strings and their ranks, from lines of base64 text and a number."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def _varint(value: int) -> bytes:
    out = bytearray()
    while value > 127:
        out.append(value & 127 | 128)
        value >>= 7
    return bytes([*out, value])


def _field(number: int, value: bytes | int | float) -> bytes:
    """One protocol buffer field: a length-delimited, a float or an integer one."""
    if isinstance(value, bytes):
        return _varint(number << 3 | 2) + _varint(len(value)) + value
    if isinstance(value, float):
        return _varint(number << 3 | 5) + struct.pack("<f", value)
    return _varint(number << 3) + _varint(value)


def letters(token: bytes) -> str:
    return token.decode("latin-1").translate(LETTERS)


LETTERS = {byte: FIRST_LETTER + byte for byte in range(256)}


def model_bytes(ranks: dict[bytes, int]) -> bytes:
    """A sentencepiece BPE model that merges in the order of ``ranks``.

    Pieces are the tokens with each byte mapped to one letter, scored by
    negative rank; ids are positions in rank order. The text is not
    normalised. The unknown piece, which sentencepiece demands, comes last.
    """
    pieces = [
        _field(1, _field(1, letters(token).encode()) + _field(2, -float(rank)) + _field(3, 1))
        for token, rank in sorted(ranks.items(), key=lambda x: x[1])
    ]
    pieces.append(_field(1, _field(1, b"<unk>") + _field(2, 0.0) + _field(3, 2)))
    trainer = _field(3, 2) + _field(40, len(ranks)) + _field(41, -1 & (1 << 64) - 1) + _field(42, -1 & (1 << 64) - 1)
    normalizer = _field(1, b"identity") + _field(3, 0) + _field(4, 0) + _field(5, 0)
    return b"".join(pieces) + _field(2, trainer) + _field(3, normalizer)


@lru_cache(maxsize=2)
def encoder(path: str) -> ChunkMemory:
    """Encodes the pre-tokens of a text one by one; the ids are the vocabulary's ranks."""
    import sentencepiece

    ranks = read_ranks(path)
    order = np.array(sorted(ranks.values()), "<u4")
    processor = sentencepiece.SentencePieceProcessor(model_proto=model_bytes(ranks))
    split = regex.compile(PATTERN)

    def encode(texts: list[str]) -> Iterator[bytes]:
        parts = [split.findall(text) for text in texts]
        pieces = [letters(part.encode()) for words in parts for part in words]
        found = iter(processor.encode(pieces, num_threads=1))
        for words in parts:
            ids = [i for _ in words for i in next(found)]
            yield order[ids].tobytes() if ids else b""

    return ChunkMemory(encode)


@lru_cache(maxsize=2)
def tokens_by_rank(path: str) -> dict[int, bytes]:
    return {rank: token for token, rank in read_ranks(path).items()}


def encode(text: Column, ranks: str) -> Column:
    """The token ids of ``text`` (none for a missing or empty one) as an array of integers."""

    @F.arrow_udf("array<int>")
    def ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        memory = encoder(ranks)
        for texts in batches:
            found = [memory.texts(texts.slice(at, 256).to_pylist()) for at in range(0, len(texts), 256)]
            found = [x for part in found for x in part]
            ends = np.cumsum([0, *(len(x) // 4 for x in found)]).astype(np.int32)
            yield pa.ListArray.from_arrays(ends, np.frombuffer(b"".join(found), "<i4"))

    return ids(text)


def decode(ids: Column, ranks: str) -> Column:
    """The bytes that the token ids stand for."""

    @F.arrow_udf("binary")
    def text(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        token = tokens_by_rank(ranks).__getitem__
        for batch in batches:
            yield pa.array([b"".join(map(token, row.values.to_pylist())) if row.is_valid else None for row in batch], pa.binary())

    return text(ids)


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's token count, with digests of its ids and of the bytes they decode to."""
    ranks = vocabulary("byte_bpe_multi_50k.tiktoken")
    ids = documents(spark, folder).select("doc_id", encode(F.coalesce(F.col("text").cast("string"), F.lit("")), ranks).alias("ids"))
    return ids.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(decode(F.col("ids"), ranks), 256).alias("decoded_sha256"),
    )
