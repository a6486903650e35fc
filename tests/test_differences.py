from almanac.plans.diagnostics import differenced


def test_every_saved_order_is_applied(spark):
    rows = [("cubic", t, None, 3, 0, float(t**3)) for t in range(10)] + [("yearly", t, None, 0, 2, float((t // 12) ** 2)) for t in range(48)]
    df = spark.createDataFrame(rows, "series_id string, t int, ts date, d int, seasonal_d int, z double")
    found = differenced(df).groupBy("series_id").agg({"w": "min", "*": "count"}).collect()
    assert sorted((r[0], r["min(w)"], r["count(1)"]) for r in found) == [("cubic", 6.0, 7), ("yearly", 2.0, 24)]
