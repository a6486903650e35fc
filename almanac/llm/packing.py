"""Cost-balanced packing of documents into training sequences of a fixed length."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from almanac.llm.frames import documents, slices
from almanac.llm.tokenizer_files import json_encoder, vocabulary

PIECES = (
    "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"
)
WINDOW_TOKENS = 1 << 22
WINDOW_DOCS = 1 << 16


def rooms(tokens: int, length: int) -> list[int]:
    """Sequence sizes that hold exactly ``tokens``: full ones, then one power of two per binary digit of the rest."""
    full, rest = divmod(tokens, length)
    return [length] * full + [1 << b for b in reversed(range(rest.bit_length())) if rest >> b & 1]


def balance(sizes: np.ndarray, length: int, linear: float, quadratic: float) -> list[tuple[int, int, int, int, int]]:
    """Pieces ``(document, start, size, sequence, offset)`` that fill the sequences of one window.

    A document longer than a sequence first gives full-length pieces. What is
    left goes in descending size to the sequence of the lowest attention cost
    (``linear * n + quadratic * n**2`` per piece of n tokens) that has room.
    When none has, the piece is cut to the largest room, and the rest follows.
    """
    placed, rest = [], []
    sequence = 0
    for doc, size in enumerate(sizes.tolist()):
        whole = size // length * length
        for start in range(0, whole, length):
            placed.append((doc, start, length, sequence, 0))
            sequence += 1
        if size > whole:
            rest.append((size - whole, doc, whole))
    room = np.array(rooms(sum(size for size, _, _ in rest), length), np.int64)
    free, cost = room.copy(), np.zeros(len(room))
    for size, doc, start in sorted(rest, key=lambda piece: (-piece[0], piece[1])):
        while size:
            at = int(np.where(free >= size, cost, np.inf).argmin())
            if free[at] < size:
                at = int(free.argmax())
            take = min(size, int(free[at]))
            placed.append((doc, start, take, sequence + at, int(room[at] - free[at])))
            free[at] -= take
            cost[at] += linear * take + quadratic * take * take
            start, size = start + take, size - take
    return placed


def pack(
    docs: DataFrame,
    tokenizer: str,
    end_id: int = 1,
    length: int = 2048,
    linear: float = 1.0,
    quadratic: float = 1 / 1024,
    memory: int = 1_000_000,
) -> DataFrame:
    """Packs every document's token ids into sequences of at most ``length`` tokens.

    Each task packs its own rows, window by window (about four million tokens,
    a bounded amount of memory), so nothing is shuffled and no window waits
    for another. The sequences of a window hold its tokens exactly: all are
    full but a few at its end, whose sizes are powers of two.

    Returns one row per piece: ``doc_id``, ``start`` in its document,
    ``length``, ``doc_tokens``, ``sequence_id``, ``offset`` there and ``ids``
    (little-endian unsigned 32-bit). A missing or empty text is one piece
    holding ``end_id`` alone. Repeated rows are packed as often as they occur,
    a missing ``doc_id`` stays missing, and other columns are not read.
    Pieces of equal size are placed in the order of their documents. Each
    worker remembers the ids of ``memory`` pieces of text.
    """
    if length & (length - 1):
        raise ValueError("length must be a power of two")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = json_encoder(tokenizer, memory)
        end = np.array([end_id], "<u4").tobytes()
        first = TaskContext.get().partitionId() << 36
        window: list[tuple[int | None, bytes]] = []
        held = 0

        def packed() -> Iterator[pa.RecordBatch]:
            nonlocal first, held
            sizes = np.array([len(ids) // 4 for _, ids in window], np.int64)
            pieces = balance(sizes, length, linear, quadratic)
            for at in range(0, len(pieces), 4096):
                doc, start, size, sequence, offset = zip(*pieces[at : at + 4096], strict=True)
                columns = [
                    pa.array([window[d][0] for d in doc], pa.int64()),
                    pa.array(start, pa.int64()),
                    pa.array(size, pa.int64()),
                    pa.array(sizes[list(doc)], pa.int64()),
                    pa.array(np.array(sequence, np.int64) + first),
                    pa.array(offset, pa.int64()),
                    pa.array([window[d][1][4 * s : 4 * (s + n)] for d, s, n in zip(doc, start, size, strict=True)], pa.binary()),
                ]
                yield pa.RecordBatch.from_arrays(columns, [c.split()[0] for c in PIECES.split(", ")])
            first += max(piece[3] for piece in pieces) + 1
            window.clear()
            held = 0

        for batch in slices(batches):
            keys, texts = (column.to_pylist() for column in batch.columns)
            for key, ids in zip(keys, encoder.texts(texts), strict=True):
                window.append((key, ids + end))
                held += len(ids) // 4 + 1
                if held >= WINDOW_TOKENS or len(window) >= WINDOW_DOCS:
                    yield from packed()
        if window:
            yield from packed()

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, PIECES)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of every document lies in sequences of 2048 tokens, with a checksum of its ids."""
    pieces = pack(documents(spark, folder), vocabulary("word_bpe_49k.json"))
    return pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
