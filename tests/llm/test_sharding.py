"""Shards by key: proportions, few moves, gapless slots and written folders."""

import zlib

import pytest
from pyspark.sql import functions as F

from almanac.llm import sharding


def counts(spark, weights, n=20_000):
    shard = sharding.shard_of(F.col("id"), weights)
    return {r["shard"]: r["count"] for r in spark.range(n).groupBy(shard.alias("shard")).count().collect()}


def test_shards_follow_their_weights(spark):
    found = counts(spark, [1, 2, 0, 5])
    assert set(found) == {0, 1, 3}
    assert all(abs(found[i] / 20_000 - share) < 0.02 for i, share in ((0, 1 / 8), (1, 2 / 8), (3, 5 / 8)))
    with pytest.raises(ValueError):
        sharding.shard_of(F.col("id"), [0.0])


def test_only_a_changed_shard_moves_records(spark):
    before, grown, heavier = (sharding.shard_of(F.col("id"), w) for w in ([1.0] * 7, [1.0] * 8, [1.0] * 6 + [2.0]))
    moved = spark.range(5_000).select(before.alias("a"), grown.alias("b"), heavier.alias("c"))
    assert {r["b"] for r in moved.where("a <> b").collect()} == {7}
    assert {r["c"] for r in moved.where("a <> c").collect()} == {6}
    assert 0.08 < moved.where("a <> b").count() / 5_000 < 0.17


def test_slots_of_odd_rows(spark, tmp_path):
    # Repeated and missing ids and texts, and columns whose names clash.
    rows = [(i % 50, "é" * (i % 3) if i % 7 else None, "x", i) for i in range(3_000)] + [(None, "no id", None, None)] * 500
    docs = spark.createDataFrame(rows, "doc_id long, text string, shard string, slot long")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    found = sharding.sharded_documents(spark, str(tmp_path)).collect()
    text = lambda r: (r[1] or "").encode()
    key = lambda r: (r[0] is None, *r)
    assert sorted([tuple(r[:3]) for r in found], key=key) == sorted([(r[0], len(text(r)) + 16, zlib.crc32(text(r))) for r in rows], key=key)
    slots, of = {}, {}
    for r in found:
        slots.setdefault(r["shard"], []).append(r["slot"])
        assert of.setdefault(r["doc_id"], r["shard"]) == r["shard"] and r["grown_shard"] in (r["shard"], 40)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sharding.place(docs.limit(0), "doc_id", [1.0]).count() == 0


def test_blocks_continue_each_other(spark, monkeypatch):
    monkeypatch.setattr(sharding, "BLOCK_BITS", 4)
    found = sharding.place(spark.range(1_000), "id", [1.0, 1.0]).collect()
    for shard in (0, 1):
        slots = [r["slot"] for r in found if r["shard"] == shard]
        assert sorted(slots) == list(range(len(slots)))


def test_written_folders_hold_their_shard(spark, tmp_path):
    docs = spark.range(200).selectExpr("id", "concat('text ', id) text")
    sharding.write_shards(docs, "id", [1.0] * 4, f"{tmp_path}/out", files=2)
    read = spark.read.parquet(f"{tmp_path}/out")
    assert read.count() == 200
    assert read.where(F.col("shard") != sharding.shard_of(F.col("id"), [1.0] * 4)).count() == 0
