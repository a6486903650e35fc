"""Counting repeated rows through fingerprints agrees with a direct count, odd values included."""

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from almanac.operators import profile

SCHEMA = T.StructType(
    [
        T.StructField("k", T.StringType()),
        T.StructField("n", T.IntegerType()),
        T.StructField("x", T.DoubleType()),
    ]
)

# Made-up rows: NULLs, NaN, signed zeros, blanks and case that must stay distinct.
ROWS = [
    ("a", 1, 1.0), ("a", 1, 1.0), ("a", 1, 1.0),
    (None, None, None), (None, None, None),
    ("b", 2, float("nan")), ("b", 2, float("nan")),
    ("c", 3, 0.0), ("c", 3, -0.0),
    ("d", None, 2.0), (None, 4, 2.0),
    ("e", 5, 3.0), ("e ", 5, 3.0), ("E", 5, 3.0),
    ("f", 6, 4.0),
]


def _key(r):
    x = r[2]
    if x is not None and math.isnan(x):
        x = "nan"
    elif x == 0:
        x = 0.0
    return (r[0], r[1], x)


@pytest.mark.parametrize("broadcast_rows", [0, 1000])
def test_repeated_combinations_match_direct_count(spark, broadcast_rows):
    df = spark.createDataFrame(ROWS, SCHEMA).repartition(3)
    got = profile.repeated_combinations(df, ["k", "n", "x"], broadcast_rows=broadcast_rows)
    got_counts = sorted(r["c"] for r in got.collect())
    want = Counter(_key(r) for r in ROWS)
    assert got_counts == sorted(c for c in want.values() if c > 1)
    dup = profile.exact_duplicates(df).first()
    assert dup["duplicate_rows"] == sum(c - 1 for c in want.values())
    assert dup["groups"] == sum(1 for c in want.values() if c > 1)


def test_bit_map_lets_listed_hashes_through_and_few_others(spark):
    # Made-up rows: one in ten is wanted.
    rows = spark.range(20_000).select("id", F.xxhash64("id").alias("h"))
    block, word, bit = profile._map_place("h")
    mapped = rows.join(profile._bit_map(rows.where("id % 10 = 0"), "h"), block == F.col("block"))
    passed = [r["id"] for r in mapped.where(F.getbit(F.get("words", word), bit) == 1).select("id").collect()]
    assert {i for i in passed if i % 10 == 0} == set(range(0, 20_000, 10)) and len(passed) < 2_100
