"""Classical decomposition, seasonal strength, trend slope and the variance check.

All of it is window arithmetic over ``Window.partitionBy("series_id")``:
each series is handled inside one partition, and the phase means use a
``(series_id, phase)`` window that the series partitioning already satisfies,
so the whole chain costs one shuffle of the (small) panel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from almanac.functions.columns import safe_corr

STRONG_SEASON = 0.64


def _positions(series: DataFrame, value: str = "y") -> DataFrame:
    per = Window.partitionBy("series_id")
    return series.select(
        "series_id",
        "t",
        "ts",
        F.col(value).alias("y"),
        (F.row_number().over(per.orderBy("t")) - 1).alias("pos"),
        F.count(F.lit(1)).over(per).alias("n"),
    )


def centred_trend(y: str, order: str, period: int):
    """The centred moving average of a period (``[1/2, 1, ..., 1, 1/2] / m`` for even m)."""
    w = Window.partitionBy("series_id").orderBy(order)
    half = period // 2
    frame = w.rowsBetween(-half, half)
    total = F.sum(y).over(frame)
    full = F.count(y).over(frame) == 2 * half + 1
    if period % 2 == 0:
        ends = F.lag(y, half).over(w) + F.lead(y, half).over(w)
        return F.when(full, (total - 0.5 * ends) / period)
    return F.when(full, total / period)


def decompose(series: DataFrame, period: int = 12, multiplicative: bool = False, value: str = "y") -> DataFrame:
    """Classical decomposition per series: ``series_id, t, ts, y, trend, seasonal, resid``.

    Series shorter than two periods give no rows; the multiplicative form
    also needs every value to be positive.
    """
    base = _positions(series, value)
    per = Window.partitionBy("series_id")
    base = base.withColumn("_min", F.min("y").over(per))
    keep = F.col("n") >= 2 * period
    if multiplicative:
        keep = keep & (F.col("_min") > 0)
    base = base.filter(keep)
    with_trend = base.withColumn("trend", centred_trend("y", "pos", period)).withColumn(
        "phase", F.col("pos") % period
    )
    detr = (F.col("y") / F.col("trend")) if multiplicative else (F.col("y") - F.col("trend"))
    phase_w = Window.partitionBy("series_id", "phase")
    with_pm = with_trend.withColumn("_pm", F.avg(detr).over(phase_w))
    centre = F.avg(F.when(F.col("pos") < period, F.col("_pm"))).over(per)
    if multiplicative:
        seasonal = F.col("_pm") / centre
    else:
        seasonal = F.col("_pm") - centre
    out = with_pm.withColumn("seasonal", seasonal)
    resid = (
        F.col("y") / (F.col("trend") * F.col("seasonal"))
        if multiplicative
        else F.col("y") - F.col("trend") - F.col("seasonal")
    )
    return out.select("series_id", "t", "ts", "y", "trend", "seasonal", resid.alias("resid"))


def seasonal_strength(parts: DataFrame, ids: DataFrame) -> DataFrame:
    """``max(0, 1 - Var(R) / Var(S + R))`` over months with a residual; NULL when undefined."""
    d = parts.filter(F.col("resid").isNotNull())
    agg = d.groupBy("series_id").agg(
        F.var_samp("resid").alias("vr"), F.var_samp(F.col("seasonal") + F.col("resid")).alias("vsr")
    )
    strength = F.when(
        F.col("vsr").isNotNull() & (F.col("vsr") != 0) & F.col("vr").isNotNull(),
        F.greatest(F.lit(0.0), 1 - F.col("vr") / F.col("vsr")),
    )
    return ids.join(agg.select("series_id", strength.alias("strength")), "series_id", "left")


def trend_slope(parts: DataFrame, ids: DataFrame, periods_per_year: int = 12) -> DataFrame:
    """Least-squares slope of the trend on t, annualised, and as percent of the mean trend."""
    d = parts.filter(F.col("trend").isNotNull())
    agg = d.groupBy("series_id").agg(
        F.regr_slope("trend", "t").alias("b"),
        F.avg("trend").alias("mean_trend"),
        F.count("trend").alias("k"),
    )
    slope = F.when(F.col("k") >= 2, F.col("b") * periods_per_year)
    out = agg.select(
        "series_id",
        slope.alias("slope"),
        "mean_trend",
        F.try_divide(100.0 * slope, F.col("mean_trend")).alias("pct_slope"),
    )
    return ids.join(out, "series_id", "left")


def shape_metrics(series: DataFrame, period: int = 12) -> DataFrame:
    """Decomposition worked, strength, strong flag, annual slope, percent slope and trend sign."""
    ids = series.select("series_id").distinct()
    parts = decompose(series, period)
    ok = parts.select("series_id").distinct().withColumn("ok", F.lit(True))
    s = seasonal_strength(parts, ids)
    t = trend_slope(parts, ids)
    return (
        ids.join(ok, "series_id", "left")
        .join(s, "series_id", "left")
        .join(t, "series_id", "left")
        .select(
            "series_id",
            F.coalesce(F.col("ok"), F.lit(False)).alias("ok"),
            "strength",
            (F.col("strength") >= STRONG_SEASON).alias("strong"),
            "slope",
            "pct_slope",
            F.when(F.col("slope") > 0, F.lit("positive"))
            .when(F.col("slope").isNotNull(), F.lit("negative"))
            .alias("trend_sign"),
        )
    )


def block_correlation(series: DataFrame, block: int = 12, value: str = "y", min_blocks: int = 4) -> DataFrame:
    """Correlation of block means and block sample sds over complete blocks with mean > 0.

    Blocks are consecutive runs of ``block`` points from each series' first
    point; an incomplete tail is dropped. NULL with fewer than ``min_blocks``
    blocks or when undefined. Output ``series_id, corr``.
    """
    pos = F.row_number().over(Window.partitionBy("series_id").orderBy("t")) - 1
    b = series.select("series_id", F.col(value).alias("v"), F.floor(pos / block).alias("blk"))
    blocks = b.groupBy("series_id", "blk").agg(
        F.count(F.lit(1)).alias("c"), F.avg("v").alias("m"), F.stddev_samp("v").alias("s")
    ).filter((F.col("c") == block) & (F.col("m") > 0))
    corr = blocks.groupBy("series_id").agg(F.count(F.lit(1)).alias("nb"), safe_corr("m", "s").alias("r"))
    out = corr.select(
        "series_id", F.when((F.col("nb") >= min_blocks) & ~F.isnan("r"), F.col("r")).alias("corr")
    )
    return series.select("series_id").distinct().join(out, "series_id", "left")
