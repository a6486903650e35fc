"""The whole pipeline on made-up documents, and near copies at the edge of similarity."""

import random

import pytest

from almanac.llm import near_duplicates

corpus_pipeline = pytest.importorskip("corpus_pipeline")


def test_pair_at_the_limit_with_many_different_symbols(spark):
    # Made-up words: of 140 shingles 20 are replaced on each side, a similarity of exactly 120 / 160.
    rng = random.Random(8)
    shingles = near_duplicates.Shingles()
    pairs = []
    while len(pairs) < 3:
        words = [f"w{rng.randrange(10**9)}" for _ in range(144)]
        other = words[:124] + [f"v{rng.randrange(10**9)}" for _ in range(20)]
        sets = [shingles(" ".join(text)) for text in (words, other)]
        one, two = (near_duplicates.signature(s) for s in sets)
        symbols = lambda s: [s[1 + i // 16] >> 4 * (i % 16) & 15 for i in range(32)]
        away = sum(a != b for a, b in zip(symbols(one), symbols(two), strict=True))
        keys = lambda s: {(c, o, chunk & ~(32767 << 15 * o)) for c, chunk in enumerate(s[0]) for o in range(4)}
        if 16 <= away <= 20 and keys(one) & keys(two):
            pairs.append((" ".join(words), " ".join(other)))
    docs = spark.createDataFrame([(i, text) for i, text in enumerate(t for pair in pairs for t in pair)], "doc_id long, text string")
    found = near_duplicates.group(docs, ["doc_id"]).select("row.doc_id", "component_id").collect()
    assert sorted(map(tuple, found)) == [(0, 0), (1, 0), (2, 2), (3, 2), (4, 4), (5, 4)]


def test_pipeline_from_documents_to_sequences(spark, data_dir, tmp_path):
    folder = f"{data_dir}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    # Some odd rows: repeated, missing and empty ones, and a column whose name clashes.
    rows = docs.unionByName(docs.limit(5)).unionByName(docs.limit(3).selectExpr("doc_id + 100000 doc_id", "if(doc_id = 0, '', null) text", "lang", "source", "n_chars"))
    rows.withColumnRenamed("n_chars", "row").write.parquet(f"{tmp_path}/documents.parquet")
    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    kept = {p["doc_id"] for p in pieces}
    assert len(kept) > 0.5 * docs.count() and max(kept) < 100_000
    tokens = {}
    for p in pieces:
        tokens[p["doc_id"]] = tokens.get(p["doc_id"], 0) + p["length"]
        assert p["length"] <= 2048
    assert all(tokens[p["doc_id"]] == p["doc_tokens"] for p in pieces)
