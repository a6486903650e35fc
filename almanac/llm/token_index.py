"""Token ids of a document collection as wavelet matrices, one per shard of neighbouring documents."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from almanac.llm.frames import documents, slices, written
from almanac.llm.tokenizer_files import json_encoder, vocabulary
from almanac.llm.wavelet import WaveletMatrix

SHARD_TOKENS = 1 << 20
SHARDS = "task long, start long, n_tokens long, doc_ids array<long>, doc_tokens array<long>, matrix binary"


def index(docs: DataFrame, tokenizer: str, end_id: int = 2, width: int = 16) -> DataFrame:
    """Shards of about a million token ids, in ascending ``doc_id`` order, written once to the shared folder.

    Documents are range-partitioned by ``doc_id`` (rows that share one are
    ordered by a hash of their text, missing ids come first); each task
    encodes its range and closes a shard when it is full. A shard's row holds
    the documents' ids and token counts, and the ids as one wavelet matrix in
    ``matrix``. ``task`` numbers the ranges in order, ``start`` counts the
    tokens before the shard in its range. Missing and empty texts hold
    ``end_id`` alone. An empty table gives no shards.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = json_encoder(tokenizer)
        end = np.array([end_id], "<u4").tobytes()
        task, start = TaskContext.get().partitionId(), 0
        keys: list[int | None] = []
        texts: list[bytes] = []
        held = 0

        def shard() -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(texts), "<u4")
            matrix = WaveletMatrix.build(ids, width).to_bytes()
            row = {
                "task": task,
                "start": start,
                "n_tokens": len(ids),
                "doc_ids": keys,
                "doc_tokens": [len(text) // 4 for text in texts],
                "matrix": matrix,
            }
            types = [pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary()]
            return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row.values(), types, strict=True)], list(row))

        for batch in slices(batches):
            for key, ids in zip(batch.column(0).to_pylist(), encoder.texts(batch.column(1).to_pylist()), strict=True):
                keys.append(key)
                texts.append(ids + end)
                held += len(ids) // 4 + 1
                if held >= SHARD_TOKENS:
                    yield shard()
                    start += held
                    keys, texts, held = [], [], 0
        if keys:
            yield shard()

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    order = (F.col("doc_id").asc_nulls_first(), F.xxhash64("text"))
    ordered = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    return written(ordered.mapInArrow(run, SHARDS), "token-index")


def token_digests(shards: DataFrame) -> DataFrame:
    """Reads the shards back: ``doc_id``, ``start`` in the whole index, ``n_tokens`` and a checksum of its ids."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 1):
            row = batch.to_pylist()[0]
            ids = WaveletMatrix.from_bytes(row["matrix"]).ids().astype("<u4")
            sizes = np.array(row["doc_tokens"], np.int64)
            ends = np.cumsum(sizes)
            starts = ends - sizes
            sums = [zlib.crc32(ids[a:b]) for a, b in zip(starts.tolist(), ends.tolist(), strict=True)]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(row["doc_ids"], pa.int64()),
                    pa.array(np.full(len(sizes), row["task"], np.int64)),
                    pa.array(starts + row["start"]),
                    pa.array(sizes),
                    pa.array(sums, pa.int64()),
                ],
                ["doc_id", "task", "start", "n_tokens", "ids_crc32"],
            )

    # One row for each task that wrote shards.
    sizes = shards.groupBy("task").agg(F.sum("n_tokens").alias("size"))
    before = F.coalesce(F.sum("size").over(Window.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    offsets = sizes.select("task", before.alias("before"))
    read = shards.select("task", "start", "doc_ids", "doc_tokens", "matrix").mapInArrow(
        run, "doc_id long, task long, start long, n_tokens long, ids_crc32 long"
    )
    return read.join(offsets, "task").select("doc_id", (F.col("start") + F.col("before")).alias("start"), "n_tokens", "ids_crc32")


def indexed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place, token count and checksum, read back from the written token index."""
    return token_digests(index(documents(spark, folder), vocabulary("byte_bpe_50k.json")))
