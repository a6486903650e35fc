"""Scoring forecasts and comparing series.

Everything here is a join or an aggregate over per-series tables; forecasts
are aligned to actuals by month, never by position.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from almanac.functions.columns import chi2_sf_even


def score_forecasts(
    forecast: DataFrame,
    actuals: DataFrame,
    keys,
    on=("series_id", "ts"),
    yhat: str = "yhat",
    y: str = "y",
) -> DataFrame:
    """MAE, RMSE and matched count per ``keys`` over month-aligned pairs.

    Pairs are forecast rows with a non-NULL prediction that meet an actual
    with the same series and month (inner join). Groups with no pair are
    absent here; callers left-join to keep them with NULL errors.
    """
    pairs = forecast.filter(F.col(yhat).isNotNull()).join(actuals.select(*on, y), list(on), "inner")
    err = F.col(y) - F.col(yhat)
    return pairs.groupBy(*keys).agg(
        F.count(F.lit(1)).cast("int").alias("n"),
        F.avg(F.abs(err)).alias("mae"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
    )


def coefficient_of_variation(series: DataFrame, value: str = "y") -> DataFrame:
    """Sample sd over mean per series; NULL for a zero mean or a single point."""
    return series.groupBy("series_id").agg(
        F.try_divide(F.stddev_samp(value), F.avg(value)).alias("cv")
    ).select("series_id", F.when(~F.isnan("cv"), F.col("cv")).alias("cv"))


def autocorrelations(series: DataFrame, max_lag: int, value: str = "y", order: str = "pos") -> DataFrame:
    """Sample autocorrelations ``r_k = sum e_t e_(t-k) / sum e_t^2`` per series, k = 0..max_lag.

    ``series`` has ``series_id``, an ordering column and the value. Each
    point is paired with its own lags through ``lag`` windows over the
    series, so the work stays inside one partition per series. Output:
    ``series_id, lag, r, n`` with ``r`` NULL for a constant series and lags
    limited to ``n - 1``.
    """
    per = Window.partitionBy("series_id")
    ordered = per.orderBy(order)
    centred = series.select(
        "series_id",
        F.col(order),
        (F.col(value) - F.avg(value).over(per)).alias("e"),
        F.count(F.lit(1)).over(per).alias("n"),
        (F.max(value).over(per) == F.min(value).over(per)).alias("flat"),
    )
    products = [
        (F.col("e") * F.lag("e", k).over(ordered)).alias(f"p{k}") for k in range(1, max_lag + 1)
    ]
    lagged = centred.select(
        "series_id", "n", "flat", (F.col("e") * F.col("e")).alias("p0"), *products
    )
    sums = lagged.groupBy("series_id").agg(
        F.first("n").alias("n"),
        F.first("flat").alias("flat"),
        *[F.sum(f"p{k}").alias(f"s{k}") for k in range(max_lag + 1)],
    )
    pairs = F.array(
        *[F.struct(F.lit(k).alias("lag"), F.col(f"s{k}").alias("s")) for k in range(max_lag + 1)]
    )
    long = sums.select("series_id", "n", "flat", "s0", F.inline(pairs))
    return long.filter(F.col("lag") <= F.col("n") - 1).select(
        "series_id",
        F.col("lag").cast("int").alias("lag"),
        F.when(~F.col("flat") & (F.col("s0") > 0), F.coalesce(F.col("s"), F.lit(0.0)) / F.col("s0")).alias("r"),
        F.col("n").cast("int").alias("n"),
    )


def acf_with_band(acf: DataFrame, z: float = 1.96) -> DataFrame:
    """Adds the Bartlett band ``z * sqrt((1 + 2 sum_(0<j<k) r_j^2) / n)`` (NULL at lag 0)."""
    w = Window.partitionBy("series_id").orderBy("lag").rowsBetween(Window.unboundedPreceding, -1)
    below = F.sum(F.when(F.col("lag") > 0, F.col("r") * F.col("r")).otherwise(0.0)).over(w)
    band = F.when(
        F.col("lag") >= 1, F.lit(z) * F.sqrt((1 + 2 * F.coalesce(below, F.lit(0.0))) / F.col("n"))
    )
    return acf.select("series_id", "lag", "r", F.when(F.col("r").isNotNull(), band).alias("band"))


def ljung_box(residuals: DataFrame, lags: int = 12, alpha: float = 0.05, key: str = "fit_id") -> DataFrame:
    """Ljung-Box Q on ``lags`` autocorrelations of each residual list, chi-square p-value.

    ``residuals``: ``key, residuals array<double>``. Lists are exploded with
    their positions and autocorrelated per key. q, p and independent are NULL
    when the list has at most ``lags`` values or is constant; NULL lists give
    a row of NULLs.
    """
    exploded = residuals.select(key, F.posexplode("residuals").alias("pos", "e"))
    acf = autocorrelations(exploded.withColumnRenamed(key, "series_id"), lags, value="e", order="pos")
    terms = acf.filter((F.col("lag") >= 1) & (F.col("lag") <= lags)).groupBy("series_id").agg(
        F.first("n").alias("n"),
        F.sum(F.col("r") * F.col("r") / (F.col("n") - F.col("lag"))).alias("s"),
        F.count_if(F.col("r").isNull()).alias("undefined"),
    )
    q = F.col("n") * (F.col("n") + 2) * F.col("s")
    ok = (F.col("n") > lags) & (F.col("undefined") == 0)
    scored = terms.select(
        F.col("series_id").alias(key),
        F.when(ok, q).alias("q"),
    ).withColumn("p", chi2_sf_even(F.col("q"), lags))
    sizes = residuals.select(key, F.size("residuals").alias("n_all"), F.col("residuals").isNull().alias("none"))
    return sizes.join(scored, key, "left").select(
        key,
        F.when(~F.col("none"), F.col("n_all")).cast("int").alias("n"),
        "q",
        "p",
        (F.col("p") > alpha).alias("independent"),
    )


def first_by_order(df: DataFrame, keys, order: list[Column], cols) -> DataFrame:
    """Per ``keys``, the row that sorts first under ``order`` (used for arg-min picks)."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rk", F.row_number().over(w)).filter(F.col("_rk") == 1).select(*cols)
