"""Stable shards by weighted rendezvous hashing of record keys.

Everything here is a DataFrame expression, so no record leaves the JVM.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from almanac.llm.frames import documents, written

# Rows numbered together: a power of two.
BLOCK_BITS = 16


def shard_of(key: Column, weights: Sequence[float]) -> Column:
    """The shard of each record: one of ``range(len(weights))``, in proportion to the weights.

    Every shard draws a waiting time from a hash of the key and its own
    number, exponential with its weight as the rate, and the shortest wins
    (the smaller number on a tie). A draw depends on no other shard. So a new
    shard takes records only into itself, a removed one gives up only its
    own, and a changed weight moves records only to or from that shard.
    A shard of weight 0 gets nothing. Equal keys share a shard, and so do
    missing ones.
    """
    if not any(w > 0 for w in weights) or any(w < 0 for w in weights):
        raise ValueError("weights must not be negative, and one must be positive")
    shards = F.array(*[F.struct(F.lit(i).alias("shard"), F.lit(float(w)).alias("weight")) for i, w in enumerate(weights) if w > 0])
    text = key.cast("string")

    def wait(shard: Column) -> Column:
        chance = (F.shiftrightunsigned(F.xxhash64(text, shard["shard"]), 11) + 0.5) / float(1 << 53)
        return F.struct((-F.log(chance) / shard["weight"]).alias("wait"), shard["shard"].alias("shard"))

    return F.array_min(F.transform(shards, wait))["shard"]


def place(rows: DataFrame, key: str, weights: Sequence[float]) -> DataFrame:
    """``row`` (all columns), its ``shard`` by ``key``, and its ``slot`` there, gapless from 0.

    The rows are written with a number each. Slots are counted within blocks
    of neighbouring numbers, at most 65,536 rows, and each block starts where
    the shard's earlier ones end, so a large shard or a frequent key never
    meets in one task. An empty table gives no rows.
    """
    placed = rows.select(F.struct("*").alias("row"), shard_of(F.col(f"`{key}`"), weights).alias("shard"), F.monotonically_increasing_id().alias("number"))
    placed = written(placed.withColumn("block", F.shiftright("number", BLOCK_BITS)), "shards")
    sizes = placed.groupBy("shard", "block").agg(F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("shard", "block", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("start"))
    within = F.row_number().over(Window.partitionBy("shard", "block").orderBy("number"))
    return placed.withColumn("within", within).join(starts, ["shard", "block"]).select("row", "shard", (F.col("start") + F.col("within") - 1).alias("slot"))


def write_shards(docs: DataFrame, key: str, weights: Sequence[float], path: str, files: int = 8) -> None:
    """Writes ``docs`` as Parquet under a new ``path``, one folder ``shard=N`` of at most ``files`` files per shard."""
    file = F.pmod(F.monotonically_increasing_id(), F.lit(files))
    sharded = docs.withColumns({"shard": shard_of(F.col(f"`{key}`"), weights), "file": file})
    sharded.repartition("shard", "file").drop("file").write.partitionBy("shard").parquet(path)


def sharded_documents(spark: SparkSession, folder: str, shards: int = 40) -> DataFrame:
    """Every document's size, checksum, shard and slot, and the shard it would have with one more."""
    text = F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary")
    docs = documents(spark, folder).select("doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    found = place(docs, "doc_id", [1.0] * shards)
    grown = shard_of(F.col("row.doc_id"), [1.0] * (shards + 1)).alias("grown_shard")
    return found.select("row.*", F.lit("key").alias("law"), "shard", "slot", grown)
