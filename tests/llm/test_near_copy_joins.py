"""Tables of near-copy groups grow with the documents, so none is sent whole to the driver."""

from almanac.llm import near_duplicates


def test_roots_are_joined_by_key_however_small(spark):
    rows, roots = spark.range(5).toDF("id"), spark.createDataFrame([(1, 0), (3, 2)], "node long, root long")
    rooted = near_duplicates._rooted(rows, roots)
    assert "Broadcast" not in rooted._jdf.queryExecution().executedPlan().toString()
    assert sorted(map(tuple, rooted.collect())) == [(0, 0), (1, 0), (2, 2), (3, 2), (4, 4)]
