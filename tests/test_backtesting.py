"""Refitted models: nothing after a cut-off may change its forecasts, and errors follow from them."""

import datetime
import json

import numpy as np
from pyspark.sql import functions as F

from almanac.plans import backtesting
from almanac.sources.tables import MODEL_RUNS_SCHEMA


def small_folder(spark, path, later):
    """Made-up facts of 150 months for two border posts; values from month 132 on are multiplied by ``later``."""
    months = spark.range(150).withColumn("post", F.explode(F.array(F.lit("01 A"), F.lit("02 B"))))
    season = 100 + 30 * F.sin(F.col("id") * 0.5236) + F.col("id") + 5 * F.sin(F.col("id") * F.length("post") * 1.7)
    rows = months.select(
        (2009 + F.floor(F.col("id") / 12)).cast("int").alias("year"), (F.col("id") % 12 + 1).cast("int").alias("month_no"), F.lit("Aérea").alias("entry_mode"),
        F.col("post").alias("border_post"), F.lit("X").alias("country"), (season * F.when(F.col("id") >= 132, later).otherwise(1.0)).alias("travellers"),
    )
    rows.coalesce(1).write.parquet(f"{path}/arrivals.parquet")
    marks = spark.createDataFrame([], "mark_id int, kind string, label string, start_date date, end_date date")
    marks.write.parquet(f"{path}/period_marks.parquet")
    return str(path)


def test_later_values_change_no_forecast(spark, tmp_path):
    plain, changed = (small_folder(spark, tmp_path / name, later) for name, later in (("a", 1.0), ("b", 3.0)))
    a, b = ({(r["series_id"], str(r["cutoff"]), r["model"]): r for r in backtesting.rolling_backtest(spark, f).collect()} for f in (plain, changed))
    # The total, one entry mode, one country and two posts at the cut-offs after 120 and 132 months.
    assert set(a) == set(b) and len(a) == 5 * 2 * 5
    for key, row in a.items():
        assert row["status"] == "ok" and row["rmse"] >= row["mae"] >= 0
        if key[1] == "2018-12-01":
            assert (row["mae"], row["rmse"]) == (b[key]["mae"], b[key]["rmse"])
        else:
            assert key[1] == "2019-12-01" and row["rmse"] < b[key]["rmse"]
    for series in {key[0] for key in a}:
        errors = [a[series, "2018-12-01", m] for m in backtesting.MODELS]
        assert [r["best"] for r in errors].index(True) == int(np.argmin([r["rmse"] for r in errors])) and sum(r["best"] for r in errors) == 1
    y = lambda i: 100 + 30 * np.sin(i * 0.5236) + i + 5 * np.sin(i * 4 * 1.7)
    naive = np.mean([abs(y(i) - y(i - 12)) for i in range(120, 132)])
    assert np.isclose(a["border_post=01 A", "2018-12-01", "seasonal_naive"]["mae"], naive)
