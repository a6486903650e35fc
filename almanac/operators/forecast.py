"""Closed-form forecasts expressed with built-in Spark expressions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def seasonal_naive(train: DataFrame, horizon: int, period: int = 12, value: str = "y"):
    """Repeat each series' last ``period`` values over ``horizon`` months.

    ``train`` is ``series_id, ts, t, y`` with consecutive ``t`` per series.
    Each of the last ``period`` points generates its own forecast steps
    (``phase + 1``, ``phase + 1 + period``, ...) with ``sequence``, so the
    forecast needs no join. Series shorter than ``period`` give no rows.

    Returns ``(forecast, residuals)``: ``series_id, step, ts, yhat`` and
    ``series_id, t, ts, e`` with ``e = y[t] - y[t - period]``.
    """
    if horizon < 1:
        raise ValueError("horizon must be at least 1")
    per_series = Window.partitionBy("series_id")
    ordered = per_series.orderBy("t")
    sized = train.select(
        "series_id",
        "ts",
        "t",
        F.col(value).alias("y"),
        F.count(F.lit(1)).over(per_series).alias("n"),
        F.max("ts").over(per_series).alias("last_ts"),
        F.row_number().over(ordered).alias("pos"),
    )
    season = sized.filter((F.col("n") >= period) & (F.col("pos") > F.col("n") - period))
    phase = F.col("pos") - (F.col("n") - period) - 1
    first_step = phase + 1
    steps = F.when(
        first_step <= horizon, F.sequence(first_step, F.lit(horizon), F.lit(period))
    ).otherwise(F.array().cast("array<int>"))
    forecast = season.select(
        "series_id", "last_ts", "y", F.explode(steps).alias("step")
    ).select(
        "series_id",
        F.col("step").cast("int").alias("step"),
        F.add_months(F.col("last_ts"), F.col("step")).alias("ts"),
        F.col("y").alias("yhat"),
    )
    lagged = F.lag(F.col(value), period).over(ordered)
    residuals = (
        train.select("series_id", "t", "ts", (F.col(value) - lagged).alias("e"))
        .filter(F.col("e").isNotNull())
    )
    return forecast, residuals


def future_steps(last: DataFrame, horizon: int) -> DataFrame:
    """``series_id, step, ts`` for the ``horizon`` months after ``last_ts``."""
    return last.select(
        "series_id", "last_ts", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("step")
    ).select("series_id", "step", F.add_months("last_ts", F.col("step")).alias("ts"))
