"""Named jobs that diagnose each training series.

Decomposition, seasonal strength, trend slope, autocorrelation, the variance
check and the transform it implies, stationarity tests and differencing
orders. Expressions run as windows over the written panel; the unit-root
tests and partial autocorrelations run as per-series NumPy kernels.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from almanac.functions.columns import clean_measure, strip_blank
from almanac.operators import decompose as D
from almanac.operators import kernels as K
from almanac.operators import shape_columns as SC
from almanac.operators import shape_features as SF
from almanac.operators import stationarity as ST
from almanac.operators.evaluate import acf_with_band, autocorrelations
from almanac.operators.evaluate import coefficient_of_variation as cv_of
from almanac.operators.panel import longest_zero_run
from almanac.plans.common import arrivals, latest_rows, panel, period_marks_of
from almanac.sources import tables

PERIOD = 12
ALPHA = 0.05
VARIANCE_THRESHOLD = 0.5


def _train(spark, folder) -> DataFrame:
    return panel(spark, folder).train


def _ids(spark, folder) -> DataFrame:
    return panel(spark, folder).df.select("series_id").distinct()


# ------------------------------------------------------------ decomposition


def decompose_additive(spark: SparkSession, folder: str) -> DataFrame:
    """Trend, seasonal and residual parts of each training series, additive, period 12."""
    return D.decompose(_train(spark, folder), PERIOD)


def decompose_multiplicative(spark: SparkSession, folder: str) -> DataFrame:
    """The ratio form of the classical decomposition, for positive training series."""
    return D.decompose(_train(spark, folder), PERIOD, multiplicative=True)


def seasonal_strength(spark: SparkSession, folder: str) -> DataFrame:
    """Strength of the yearly cycle of each training series."""
    parts = D.decompose(_train(spark, folder), PERIOD)
    return D.seasonal_strength(parts, _ids(spark, folder))


def trend_slope(spark: SparkSession, folder: str) -> DataFrame:
    """Yearly slope of each training series' trend, absolute and as percent of its mean."""
    parts = D.decompose(_train(spark, folder), PERIOD)
    return D.trend_slope(parts, _ids(spark, folder))


def shape_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Seasonal strength, yearly slope, strong-season flag and trend sign of each training series."""
    return D.shape_metrics(_train(spark, folder), PERIOD)


def acf(spark: SparkSession, folder: str, lags: int = 36) -> DataFrame:
    """Autocorrelation of each training series to lag 36 with its 95% band."""
    r = autocorrelations(_train(spark, folder), lags, value="y", order="t")
    return acf_with_band(r)


# ------------------------------------------------------------ variance and transform


def _cutoff(spark: SparkSession, folder: str):
    rows = (
        period_marks_of(spark, folder)
        .filter(F.col("kind") == "variance_cutoff")
        .agg(F.min("start_date").alias("d"))
        .first()
    )
    return rows["d"] if rows else None


def variance_check_of(train: DataFrame, cutoff, value: str = "y") -> DataFrame:
    """corr_pre (months before ``cutoff``), corr_all, needs_transform and months_pre."""
    pre = train.filter(F.col("ts") < F.lit(cutoff)) if cutoff is not None else train
    c_pre = D.block_correlation(pre, PERIOD, value).withColumnRenamed("corr", "corr_pre")
    c_all = D.block_correlation(train, PERIOD, value).withColumnRenamed("corr", "corr_all")
    months = pre.groupBy("series_id").agg(F.count(F.lit(1)).cast("int").alias("months_pre"))
    ids = train.select("series_id").distinct()
    return (
        ids.join(c_pre, "series_id", "left")
        .join(c_all, "series_id", "left")
        .join(months, "series_id", "left")
        .select(
            "series_id",
            "corr_pre",
            "corr_all",
            F.coalesce(F.col("corr_pre") > VARIANCE_THRESHOLD, F.lit(False)).alias("needs_transform"),
            F.coalesce(F.col("months_pre"), F.lit(0)).alias("months_pre"),
        )
    )


def variance_check(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each series' spread grows with its level, before the cut-off and overall."""
    return variance_check_of(_train(spark, folder), _cutoff(spark, folder))


def transform_value(transform, y) -> F.Column:
    """log1p or identity; NULL for y <= -1 under log1p; any other name fails the job."""
    t = F.col(transform) if isinstance(transform, str) else transform
    y = F.col(y) if isinstance(y, str) else y
    return (
        F.when(t.isNull() | (t == "identity"), y)
        .when(t == "log1p", F.when(y > -1, F.log1p(y)))
        .otherwise(F.raise_error(F.concat(F.lit("unknown transform: "), t)).cast("double"))
    )


def auto_transform_of(train: DataFrame, cutoff) -> DataFrame:
    checks = variance_check_of(train, cutoff)
    decided = checks.select(
        "series_id",
        F.when(F.col("needs_transform"), F.lit("log1p")).otherwise(F.lit("identity")).alias("transform"),
        "corr_pre",
    )
    z = train.join(decided.select("series_id", "transform"), "series_id").select(
        "series_id", "t", "ts", transform_value("transform", "y").alias("z")
    )
    pre = z.filter(F.col("ts") < F.lit(cutoff)) if cutoff is not None else z
    after = D.block_correlation(pre, PERIOD, "z").withColumnRenamed("corr", "corr_after")
    return decided.join(after, "series_id", "left").select(
        "series_id",
        "transform",
        F.when(F.col("transform") == "log1p", F.lit("expm1")).otherwise(F.lit("identity")).alias("inverse"),
        F.col("corr_pre").alias("corr_before"),
        "corr_after",
        F.when(F.col("corr_pre").isNull(), F.lit("corr_pre undefined"))
        .when(F.col("corr_pre") > VARIANCE_THRESHOLD, F.lit("corr_pre above 0.5"))
        .otherwise(F.lit("corr_pre at most 0.5"))
        .alias("reason"),
    )


def auto_transform(spark: SparkSession, folder: str) -> DataFrame:
    """log1p or identity per series from the variance check, re-measured afterwards."""
    return auto_transform_of(_train(spark, folder), _cutoff(spark, folder))


def transformed_train(spark: SparkSession, folder: str) -> DataFrame:
    """Training series after the automatically chosen transform: ``series_id, t, ts, y, z``."""
    return transformed_of(_train(spark, folder), _cutoff(spark, folder))


def transformed_of(train: DataFrame, cutoff) -> DataFrame:
    decided = auto_transform_of(train, cutoff).select("series_id", "transform")
    return train.join(decided, "series_id").select(
        "series_id", "t", "ts", "y", "transform", transform_value("transform", "y").alias("z")
    )


def seasonal_order(spark: SparkSession, folder: str) -> DataFrame:
    """D = 1 when the transformed training series is strongly seasonal, else 0."""
    return seasonal_order_of(transformed_train(spark, folder), _ids(spark, folder))


def seasonal_order_of(transformed: DataFrame, ids: DataFrame) -> DataFrame:
    parts = D.decompose(transformed.select("series_id", "t", "ts", F.col("z").alias("y")), PERIOD)
    s = D.seasonal_strength(parts, ids)
    return s.select(
        "series_id",
        "strength",
        F.when(F.col("strength") >= D.STRONG_SEASON, F.lit(1)).otherwise(F.lit(0)).alias("seasonal_d"),
    )


def scale_series(spark: SparkSession, folder: str) -> DataFrame:
    """Each transformed training series z-scored with its mean and population sd (0 becomes 1)."""
    z = transformed_train(spark, folder)
    per = Window.partitionBy("series_id")
    sd = F.stddev_pop("z").over(per)
    out = z.select(
        "series_id",
        "t",
        "z",
        F.avg("z").over(per).alias("mean"),
        F.when(sd == 0, F.lit(1.0)).otherwise(sd).alias("sd"),
    )
    return out.select("*", ((F.col("z") - F.col("mean")) / F.col("sd")).alias("scaled"))


def windows_of(scaled: DataFrame, window: int) -> DataFrame:
    """Sliding windows of the last ``window`` scaled values and the next value."""
    w = Window.partitionBy("series_id").orderBy("t")
    # Values travel inside structs so that an undefined (NULL) value keeps its place in the window.
    past = F.collect_list(F.struct(F.col("scaled").alias("v"))).over(w.rowsBetween(-window, -1))
    out = scaled.select("series_id", "t", past.alias("past"), F.col("scaled").alias("target"))
    return out.filter(F.size("past") == window).select(
        "series_id", "t", F.transform("past", lambda p: p["v"]).alias("x"), "target"
    )


def training_windows(spark: SparkSession, folder: str, window: int = 12) -> DataFrame:
    """Windows of 12 scaled training values and the next one, per series."""
    return windows_of(scale_series(spark, folder), window)


# ------------------------------------------------------------ saved orders


def latest_orders(spark: SparkSession, folder: str) -> DataFrame:
    orders = tables.series_orders(spark, folder)
    return latest_rows(orders, ["series_key"], [F.col("decided_at"), F.col("run_id")])


def apply_transform(spark: SparkSession, folder: str) -> DataFrame:
    """The saved variance-stabilising transform applied to every panel row."""
    orders = latest_orders(spark, folder).select(
        F.col("series_key").alias("series_id"), "transform"
    )
    rows = panel(spark, folder).df.join(orders, "series_id", "left")
    z = transform_value("transform", "y")
    return rows.select(
        "series_id",
        "t",
        "ts",
        "y",
        "transform",
        z.alias("z"),
        F.coalesce(~((F.col("transform") == "log1p") & (F.col("y") <= -1)), F.lit(True)).alias("valid"),
    )


def invert_transform(spark: SparkSession, folder: str) -> DataFrame:
    """Stored forecasts brought back to original units by inverting the saved transform."""
    from almanac.operators.fits import forecast_rows

    orders = latest_orders(spark, folder).select("series_key", "transform")
    rows = forecast_rows(tables.model_runs(spark, folder)).join(orders, "series_key", "left")
    inv = (
        F.when(F.col("transform") == "log1p", F.expm1("yhat"))
        .when(F.col("transform").isNull() | (F.col("transform") == "identity"), F.col("yhat"))
        .otherwise(F.raise_error(F.concat(F.lit("unknown transform: "), F.col("transform"))).cast("double"))
    )
    return rows.select("fit_id", "ts", "transform", "yhat", inv.alias("y_original"))


def differenced(z: DataFrame, value: str = "z") -> DataFrame:
    """Seasonal (lag 12) then regular differences at each series' ``seasonal_d`` and ``d``.

    Rows whose value is undefined for lack of earlier months are dropped.
    """
    w = Window.partitionBy("series_id").orderBy("t")
    most = z.agg(F.max("seasonal_d").alias("seasonal"), F.max("d").alias("regular")).first()
    steps = [("seasonal_d", PERIOD, i) for i in range(1, (most["seasonal"] or 0) + 1)]
    steps += [("d", 1, i) for i in range(1, (most["regular"] or 0) + 1)]
    step = z.select("series_id", "t", "ts", "d", "seasonal_d", F.col(value).alias("w"))
    for order, lag, i in steps:
        changed = F.col("w") - F.lag("w", lag).over(w)
        step = step.withColumn("w", F.when(F.col(order) >= i, changed).otherwise(F.col("w")))
    return step.filter(F.col("w").isNotNull())


def saved_differences(spark: SparkSession, folder: str) -> DataFrame:
    orders = latest_orders(spark, folder).filter(F.col("d").isNotNull()).select(
        F.col("series_key").alias("series_id"), "d", "seasonal_d", "transform"
    )
    train = _train(spark, folder).join(orders, "series_id", "inner")
    z = train.select("series_id", "t", "ts", "d", "seasonal_d", transform_value("transform", "y").alias("z"))
    return differenced(z)


def difference(spark: SparkSession, folder: str) -> DataFrame:
    """Each transformed training series differenced at its saved seasonal and regular orders."""
    return saved_differences(spark, folder)


def pacf(spark: SparkSession, folder: str) -> DataFrame:
    """Yule-Walker partial autocorrelations of each transformed, differenced training series.

    The Durbin-Levinson recursion runs as array expressions over each series' values.
    """
    return ST.pacf_yule_walker(saved_differences(spark, folder), value="w")


# ------------------------------------------------------------ stationarity kernels


def kpss_test(spark: SparkSession, folder: str) -> DataFrame:
    """KPSS level-stationarity test per training series with automatic lag choice.

    Computed with array expressions over each series' ordered values (no Python worker); the
    NumPy kernel of the same test serves the joint tests, which need the ADF kernel anyway.
    """
    return ST.kpss_level(_train(spark, folder), alpha=ALPHA)


def _adf_kernel(key, a):
    stat, p, lags, nobs = K.adf(a["y"].astype(float))
    return [{
        "series_id": key, "stat": stat, "p": p, "lags": lags, "nobs": nobs,
        "stationary": None if p is None else bool(p < ALPHA),
        "status": "ok" if p is not None else "undefined",
    }]


ADF_SCHEMA = "series_id string, stat double, p double, lags int, nobs int, stationary boolean, status string"


def adf_test(spark: SparkSession, folder: str) -> DataFrame:
    """Augmented Dickey-Fuller test per training series; stationary if p < 0.05."""
    return K.per_series(_train(spark, folder), _adf_kernel, ADF_SCHEMA)


def _joint_kernel(key, a):
    rows = []
    for scale, col in (("level", "y"), ("transformed", "z"), ("final", "w")):
        x = a[col].astype(float)
        x = x[~pd_isnull(x)]
        p_adf, p_kpss, sat, both = K.joint_test(x, ALPHA) if len(x) else (None, None, None, None)
        rows.append({"series_id": key, "scale": scale, "n": int(len(x)), "adf_p": p_adf,
                     "kpss_p": p_kpss, "stationary": both})
    return rows


def pd_isnull(x):
    import numpy as np

    return np.isnan(x)


def joint_stationarity(spark: SparkSession, folder: str) -> DataFrame:
    """ADF and KPSS agreement on level, transformed and finally differenced training series.

    A series without saved orders is neither transformed nor differenced.
    """
    orders = latest_orders(spark, folder).filter(F.col("d").isNotNull()).select(
        F.col("series_key").alias("series_id"), "d", "seasonal_d", "transform"
    )
    train = _train(spark, folder).join(orders, "series_id", "left").fillna({"d": 0, "seasonal_d": 0, "transform": "identity"})
    z = train.select("series_id", "t", "ts", "y", "d", "seasonal_d", transform_value("transform", "y").alias("z"))
    w = differenced(z).select("series_id", "t", "w")
    full = z.join(w, ["series_id", "t"], "left").select(
        "series_id", "t", "y", F.coalesce("z", F.lit(float("nan"))).alias("z"),
        F.coalesce("w", F.lit(float("nan"))).alias("w"),
    )
    return K.per_series(
        full,
        _joint_kernel,
        "series_id string, scale string, n int, adf_p double, kpss_p double, stationary boolean",
        cols=("t", "y", "z", "w"),
    )


def _order_kernel(key, a, max_d=2):
    import numpy as np

    z = a["z"].astype(float)
    D_ = int(a["seasonal_d"][0])
    trace = []
    chosen, final = max_d, False
    for d in range(max_d + 1):
        x = K.difference(z, d, D_, PERIOD)
        x = x[~np.isnan(x)]
        p_adf, p_kpss, sat, both = K.joint_test(x, ALPHA) if len(x) > 5 else (None, None, None, None)
        trace.append({"d": d, "adf_p": p_adf, "kpss_p": p_kpss, "stationary": both})
        if both:
            chosen, final = d, True
            break
    return [{"series_id": key, "seasonal_d": D_, "d": chosen, "stationary": final, "trace": trace}]


ORDER_SCHEMA = (
    "series_id string, seasonal_d int, d int, stationary boolean, "
    "trace array<struct<d:int,adf_p:double,kpss_p:double,stationary:boolean>>"
)


def decided_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Seasonal order, then the regular order search with its trace, per transformed series."""
    return decided_orders_of(transformed_train(spark, folder), _ids(spark, folder))


def decided_orders_of(z: DataFrame, ids: DataFrame) -> DataFrame:
    seas = seasonal_order_of(z, ids).select("series_id", "seasonal_d")
    inp = z.join(seas, "series_id").select("series_id", "t", F.coalesce("z", F.lit(float("nan"))).alias("z"), "seasonal_d")
    return K.per_series(inp, _order_kernel, ORDER_SCHEMA, cols=("t", "z", "seasonal_d"))


def regular_order(spark: SparkSession, folder: str) -> DataFrame:
    """Smallest d in 0..2 after which the transformed series passes both tests, with the trace."""
    return decided_orders(spark, folder).select("series_id", "d", "stationary", "trace")


def integration_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Seasonal then regular differencing orders with a lag-operator description."""
    return integration_orders_of(decided_orders(spark, folder))


def integration_orders_of(o: DataFrame) -> DataFrame:
    """The lag-operator description of ``decided_orders`` rows."""
    return o.select(
        "series_id",
        "seasonal_d",
        "d",
        "stationary",
        F.format_string("(1-B)^%d (1-B^12)^%d", F.col("d"), F.col("seasonal_d")).alias("operator"),
    )


# ------------------------------------------------------------ shape features by expression


def zscored(train: DataFrame) -> DataFrame:
    """x = (y - mean) / sample sd per series, with ``ok`` false when sd is 0 or NULL."""
    per = Window.partitionBy("series_id")
    sd = F.stddev_samp("y").over(per)
    return train.select(
        "series_id",
        "t",
        F.try_divide(F.col("y") - F.avg("y").over(per), sd).alias("x"),
        (sd.isNotNull() & (sd != 0)).alias("ok"),
        F.count(F.lit(1)).over(per).alias("n"),
    )


def _diffs(spark, folder):
    x = zscored(_train(spark, folder))
    w = Window.partitionBy("series_id").orderBy("t")
    return x.select("*", (F.col("x") - F.lag("x", 1).over(w)).alias("dx"))


def feature_trev(spark: SparkSession, folder: str) -> DataFrame:
    """Mean cubed first difference of each z-scored training series."""
    d = _diffs(spark, folder)
    agg = d.groupBy("series_id").agg(F.avg(F.pow("dx", 3)).alias("v"), F.min("ok").alias("ok"))
    return agg.select("series_id", F.when(F.col("ok"), F.col("v")).alias("value"))


def feature_pnn40(spark: SparkSession, folder: str) -> DataFrame:
    """Share of absolute successive differences above 0.04 in each z-scored training series."""
    d = _diffs(spark, folder)
    agg = d.groupBy("series_id").agg(
        F.count_if(F.abs("dx") > 0.04).alias("c"), F.first("n").alias("n"), F.min("ok").alias("ok")
    )
    return agg.select(
        "series_id", F.when(F.col("ok") & (F.col("n") >= 2), F.col("c") / (F.col("n") - 1)).alias("value")
    )


def feature_mean3_stderr(spark: SparkSession, folder: str) -> DataFrame:
    """Sample sd of errors when each z-scored point is predicted by the mean of the previous three."""
    x = zscored(_train(spark, folder))
    w = Window.partitionBy("series_id").orderBy("t")
    prev = F.avg("x").over(w.rowsBetween(-3, -1))
    full = F.count("x").over(w.rowsBetween(-3, -1)) == 3
    e = x.select("series_id", "ok", F.when(full, F.col("x") - prev).alias("e"))
    agg = e.groupBy("series_id").agg(
        F.stddev_samp("e").alias("s"), F.count("e").alias("k"), F.min("ok").alias("ok")
    )
    return agg.select("series_id", F.when(F.col("ok") & (F.col("k") >= 2), F.col("s")).alias("value"))


def _histogram_mode(x: DataFrame, bins: int) -> DataFrame:
    per = Window.partitionBy("series_id")
    lo, hi = F.min("x").over(per), F.max("x").over(per)
    width = (hi - lo) / bins
    b = x.select(
        "series_id",
        "ok",
        lo.alias("lo"),
        width.alias("w"),
        F.least(F.floor(F.try_divide(F.col("x") - lo, width)), F.lit(bins - 1)).cast("int").alias("b"),
    )
    counts = b.groupBy("series_id", "b").agg(
        F.count(F.lit(1)).alias("c"), F.first("lo").alias("lo"), F.first("w").alias("w"), F.min("ok").alias("ok")
    )
    top = counts.select("*", F.max("c").over(Window.partitionBy("series_id")).alias("cmax"))
    return (
        top.filter(F.col("c") == F.col("cmax"))
        .groupBy("series_id")
        .agg(F.avg(F.col("lo") + (F.col("b") + 0.5) * F.col("w")).alias("m"), F.min("ok").alias("ok"))
        .select("series_id", F.when(F.col("ok"), F.col("m")).alias(f"mode_{bins}"))
    )


def feature_histogram_mode(spark: SparkSession, folder: str) -> DataFrame:
    """Centre of the fullest of 5 and of 10 equal-width bins of each z-scored training series."""
    x = zscored(_train(spark, folder))
    return _histogram_mode(x, 5).join(_histogram_mode(x, 10), "series_id")


def _features_kernel(key, a):
    values = SF.all_features(a["y"])
    return [
        {"series_id": key, "position": i + 1, "feature": name,
         "value": values[name] if math.isfinite(values[name]) else None}
        for i, name in enumerate(SF.FEATURE_NAMES)
    ]


FEATURES_SCHEMA = "series_id string, position int, feature string, value double"


def series_features(spark: SparkSession, folder: str) -> DataFrame:
    """The 22 canonical shape features of each untransformed training series, one row per feature.

    ``position`` is the feature's place in the canonical order; undefined
    values (a constant series, for one) are NULL.
    """
    return K.per_series(_train(spark, folder), _features_kernel, FEATURES_SCHEMA)


def series_features_native(spark: SparkSession, folder: str) -> DataFrame:
    """Eight of the shape features computed with Spark windows and array functions alone.

    Stretches between breaks, quantile motif entropy, the histogram and
    Gaussian auto-mutual-information features and the autocorrelation
    crossings (searched to lag 40), one row per series and feature; a check
    on the per-series kernel of series_features.
    """
    return SC.by_expression(zscored(_train(spark, folder)))


# ------------------------------------------------------------ scorecard and comparisons


def series_impact(facts: DataFrame, base_year: int = 2019, years=(2020, 2021)) -> DataFrame:
    """Per panel series, later-year totals as percent of a base year over the series' own rows."""
    from almanac.operators.panel import PANEL_DIMENSIONS, series_id

    wanted = [base_year, *years]
    f = facts.filter(F.col("year").isin(wanted)).select(
        "year",
        "entry_mode",
        "country",
        strip_blank("border_post").alias("border_post"),
        clean_measure("travellers").alias("v"),
    )
    sets = [["year"]] + [["year", d] for d in PANEL_DIMENSIONS]
    agg = f.groupingSets(sets, "year", *PANEL_DIMENSIONS).agg(F.sum("v").alias("s"), F.grouping_id().alias("gid"))
    width = len(PANEL_DIMENSIONS)
    dim = F.lit(None).cast("string")
    mem = F.lit(None).cast("string")
    for i, d in enumerate(PANEL_DIMENSIONS):
        g = (1 << width) - 1 - (1 << (width - 1 - i))
        dim = F.when(F.col("gid") == g, F.lit(d)).otherwise(dim)
        mem = F.when(F.col("gid") == g, F.col(d)).otherwise(mem)
    rows = agg.select(dim.alias("dimension"), mem.alias("member"), "year", "s", "gid").filter(
        (F.col("gid") == (1 << width) - 1) | F.col("member").isNotNull()
    )
    per = rows.groupBy(series_id("dimension", "member").alias("series_id")).agg(
        *[F.coalesce(F.sum(F.when(F.col("year") == yr, F.col("s"))), F.lit(0.0)).alias(f"y{yr}") for yr in wanted]
    )
    return per.select(
        "series_id",
        *[F.try_divide(100.0 * F.col(f"y{yr}"), F.col(f"y{base_year}")).alias(f"pct_{yr}") for yr in years],
    )


def series_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Strength, slope, CV and zero run of each untransformed training series, plus its shock impact."""
    train = _train(spark, folder)
    ids = _ids(spark, folder)
    shape = D.shape_metrics(train, PERIOD).select("series_id", "strength", "slope", "pct_slope")
    cv = cv_of(train)
    zr = longest_zero_run(train).select("series_id", F.col("run").alias("zero_run"))
    impact = series_impact(arrivals(spark, folder))
    return (
        ids.join(shape, "series_id", "left")
        .join(cv, "series_id", "left")
        .join(zr, "series_id", "left")
        .join(impact, "series_id", "left")
        .select("series_id", "strength", "slope", "pct_slope", "cv", "zero_run", "pct_2020", "pct_2021")
    )


def dimension_leaders(spark: SparkSession, folder: str) -> DataFrame:
    """Per dimension: the most seasonal, fastest growing, most volatile and hardest hit series."""
    card = series_scorecard(spark, folder).filter(F.col("series_id").contains("="))
    card = card.withColumn("dimension", F.substring_index("series_id", "=", 1))
    metrics = F.array(
        F.struct(F.lit("most_seasonal").alias("metric"), F.col("strength").alias("value"), F.lit(None).cast("int").alias("zr")),
        F.struct(F.lit("fastest_growing").alias("metric"), F.abs("slope").alias("value"), F.lit(None).cast("int").alias("zr")),
        F.struct(F.lit("most_volatile").alias("metric"), F.col("cv").alias("value"), F.lit(None).cast("int").alias("zr")),
        F.struct(F.lit("hardest_hit").alias("metric"), (100.0 - F.col("pct_2020")).alias("value"), F.col("zero_run").alias("zr")),
    )
    long = card.select("dimension", "series_id", F.inline(metrics)).filter(F.col("value").isNotNull())
    best = long.groupBy("dimension", "metric").agg(
        F.min_by(F.struct("series_id", "value", "zr"), F.struct(-F.col("value"), F.col("series_id"))).alias("b")
    )
    return best.select(
        "dimension", "metric", F.col("b.series_id").alias("series_id"), F.col("b.value").alias("value"),
        F.col("b.zr").alias("zero_run"),
    )


def findings(spark: SparkSession, folder: str) -> DataFrame:
    """Rule-based findings as (rule, series_id, value) rows."""
    from almanac.operators.profile import category_shares
    from almanac.plans.evaluation import baseline_check

    card = series_scorecard(spark, folder)

    def top(rule, value):
        v = card.select("series_id", value.alias("value")).filter(F.col("value").isNotNull())
        b = v.agg(F.min_by(F.struct("series_id", "value"), F.struct(-F.col("value"), F.col("series_id"))).alias("b"))
        return b.filter(F.col("b").isNotNull()).select(F.lit(rule).alias("rule"), "b.series_id", "b.value")

    volatile = top("most_volatile", F.col("cv"))
    hardest = top("hardest_hit", 100.0 - F.col("pct_2020"))
    long_runs = (
        card.filter(F.col("zero_run") >= 6)
        .join(hardest.select("series_id"), "series_id", "left_anti")
        .select(F.lit("long_zero_run").alias("rule"), "series_id", F.col("zero_run").cast("double").alias("value"))
    )
    growth = top("top_growth", F.col("pct_slope"))
    shares = category_shares(arrivals(spark, folder), "entry_mode").filter(F.col("rank") == 1).select(
        F.lit("dominant_member").alias("rule"), F.concat(F.lit("entry_mode="), F.col("member")).alias("series_id"),
        F.col("pct").alias("value"),
    )
    naive = baseline_check(spark, folder).filter(F.col("naive_holds")).select(
        F.lit("naive_matches_sarima").alias("rule"), F.col("series_key").alias("series_id"), F.col("naive_rmse").alias("value")
    )
    return volatile.unionByName(hardest).unionByName(long_runs).unionByName(growth).unionByName(shares).unionByName(naive)


# ------------------------------------------------------------ SQL statements of the results

def _panel_ctes() -> str:
    from almanac.plans.series import PANEL_CTES

    return PANEL_CTES


def _decompose_ctes(source: str) -> str:
    return DECOMPOSE_TEMPLATE.replace("FROM train\n", f"FROM {source}\n")


DECOMPOSE_TEMPLATE = """,
dec_base AS (
  SELECT series_id, t, ts, y, count(*) OVER (PARTITION BY series_id) AS n,
         min(y) OVER (PARTITION BY series_id) AS ymin,
         CASE WHEN count(y) OVER w13 = 13
              THEN (sum(y) OVER w13 - 0.5 * (lag(y, 6) OVER w + lead(y, 6) OVER w)) / 12 END AS trend
  FROM train
  WINDOW w AS (PARTITION BY series_id ORDER BY t),
         w13 AS (PARTITION BY series_id ORDER BY t ROWS BETWEEN 6 PRECEDING AND 6 FOLLOWING)
),
dec_pm AS (SELECT series_id, t % 12 AS phase, avg(y - trend) AS pm FROM dec_base WHERE n >= 24 GROUP BY 1, 2),
dec_c AS (SELECT series_id, avg(pm) AS c FROM dec_pm GROUP BY 1),
dec AS (
  SELECT b.series_id, b.t, b.ts, b.y, b.trend, p.pm - c.c AS seasonal, b.y - b.trend - (p.pm - c.c) AS resid
  FROM dec_base b JOIN dec_pm p ON p.series_id = b.series_id AND p.phase = b.t % 12
  JOIN dec_c c ON c.series_id = b.series_id
  WHERE b.n >= 24
),
strength AS (
  SELECT m.series_id,
         CASE WHEN var_samp(d.seasonal + d.resid) <> 0
              THEN greatest(0, 1 - var_samp(d.resid) / var_samp(d.seasonal + d.resid)) END AS strength
  FROM (SELECT DISTINCT series_id FROM panel) m LEFT JOIN dec d ON d.series_id = m.series_id AND d.resid IS NOT NULL
  GROUP BY m.series_id
),
slope AS (
  SELECT m.series_id,
         CASE WHEN count(d.trend) >= 2 THEN regr_slope(d.trend, d.t) * 12 END AS slope,
         avg(d.trend) AS mean_trend
  FROM (SELECT DISTINCT series_id FROM panel) m LEFT JOIN dec d ON d.series_id = m.series_id AND d.trend IS NOT NULL
  GROUP BY m.series_id
)
"""

DECOMPOSE_CTES = _decompose_ctes("train")

DECOMPOSE_ADDITIVE_SQL = "WITH " + _panel_ctes() + DECOMPOSE_CTES + "SELECT * FROM dec"

DECOMPOSE_MULTIPLICATIVE_SQL = (
    "WITH "
    + _panel_ctes()
    + DECOMPOSE_CTES
    + """,
mpm AS (SELECT series_id, t % 12 AS phase, avg(y / trend) AS pm FROM dec_base WHERE n >= 24 AND ymin > 0 GROUP BY 1, 2),
mc AS (SELECT series_id, avg(pm) AS c FROM mpm GROUP BY 1)
SELECT b.series_id, b.t, b.ts, b.y, b.trend, p.pm / c.c AS seasonal, b.y / (b.trend * (p.pm / c.c)) AS resid
FROM dec_base b JOIN mpm p ON p.series_id = b.series_id AND p.phase = b.t % 12
JOIN mc c ON c.series_id = b.series_id
WHERE b.n >= 24 AND b.ymin > 0
"""
)

SEASONAL_STRENGTH_SQL = "WITH " + _panel_ctes() + DECOMPOSE_CTES + "SELECT * FROM strength"

TREND_SLOPE_SQL = (
    "WITH "
    + _panel_ctes()
    + DECOMPOSE_CTES
    + """
SELECT series_id, slope, mean_trend, CASE WHEN mean_trend <> 0 THEN 100 * slope / mean_trend END AS pct_slope
FROM slope
"""
)

SHAPE_METRICS_SQL = (
    "WITH "
    + _panel_ctes()
    + DECOMPOSE_CTES
    + """
SELECT s.series_id, s.series_id IN (SELECT series_id FROM dec) AS ok, s.strength, s.strength >= 0.64 AS strong,
       l.slope, CASE WHEN l.mean_trend <> 0 THEN 100 * l.slope / l.mean_trend END AS pct_slope,
       CASE WHEN l.slope > 0 THEN 'positive' WHEN l.slope IS NOT NULL THEN 'negative' END AS trend_sign
FROM strength s JOIN slope l ON l.series_id = s.series_id
"""
)

ACF_SQL = (
    "WITH "
    + _panel_ctes()
    + """,
c AS (
  SELECT series_id, t, y - avg(y) OVER (PARTITION BY series_id) AS e,
         count(*) OVER (PARTITION BY series_id) AS n,
         max(y) OVER (PARTITION BY series_id) = min(y) OVER (PARTITION BY series_id) AS flat
  FROM train
),
lags AS (SELECT range::INT AS lag FROM range(0, 37)),
r AS (
  SELECT a.series_id, l.lag, any_value(a.n) AS n, any_value(a.flat) AS flat,
         sum(a.e * b.e) AS s
  FROM c a JOIN lags l ON l.lag <= a.n - 1
  JOIN c b ON b.series_id = a.series_id AND b.t = a.t - l.lag
  GROUP BY a.series_id, l.lag
),
s0 AS (SELECT series_id, sum(e * e) AS s0 FROM c GROUP BY series_id),
rr AS (
  SELECT r.series_id, r.lag, r.n, CASE WHEN NOT r.flat AND s0.s0 > 0 THEN r.s / s0.s0 END AS r
  FROM r JOIN s0 ON s0.series_id = r.series_id
)
SELECT series_id, lag, r,
       CASE WHEN lag >= 1 AND r IS NOT NULL THEN 1.96 * sqrt((1 + 2 * coalesce(sum(CASE WHEN lag > 0 THEN r * r ELSE 0 END)
            OVER (PARTITION BY series_id ORDER BY lag ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)) / n) END AS band
FROM rr
"""
)

VARIANCE_CTES = """,
cutoff AS (SELECT min(start_date) AS d FROM period_marks WHERE kind = 'variance_cutoff'),
vb_pre AS (
  SELECT series_id, t // 12 AS blk, count(*) AS c, avg(y) AS m, stddev_samp(y) AS s
  FROM train WHERE ts < (SELECT d FROM cutoff) GROUP BY 1, 2
),
vb_all AS (SELECT series_id, t // 12 AS blk, count(*) AS c, avg(y) AS m, stddev_samp(y) AS s FROM train GROUP BY 1, 2),
vc_pre AS (
  SELECT series_id, CASE WHEN count(*) >= 4 AND stddev_samp(m) * stddev_samp(s) > 0
                         THEN covar_samp(m, s) / (stddev_samp(m) * stddev_samp(s)) END AS r
  FROM vb_pre WHERE c = 12 AND m > 0 GROUP BY 1
),
vc_all AS (
  SELECT series_id, CASE WHEN count(*) >= 4 AND stddev_samp(m) * stddev_samp(s) > 0
                         THEN covar_samp(m, s) / (stddev_samp(m) * stddev_samp(s)) END AS r
  FROM vb_all WHERE c = 12 AND m > 0 GROUP BY 1
),
vcheck AS (
  SELECT i.series_id, p.r AS corr_pre, a.r AS corr_all, coalesce(p.r > 0.5, false) AS needs_transform,
         (SELECT count(*) FROM train x WHERE x.series_id = i.series_id AND x.ts < (SELECT d FROM cutoff))::INT AS months_pre
  FROM (SELECT DISTINCT series_id FROM train) i
  LEFT JOIN vc_pre p ON p.series_id = i.series_id LEFT JOIN vc_all a ON a.series_id = i.series_id
)
"""

VARIANCE_CHECK_SQL = "WITH " + _panel_ctes() + VARIANCE_CTES + "SELECT * FROM vcheck"

AUTO_TRANSFORM_SQL = (
    "WITH "
    + _panel_ctes()
    + VARIANCE_CTES
    + """,
zt AS (
  SELECT tr.series_id, tr.t, tr.ts, CASE WHEN v.needs_transform THEN CASE WHEN tr.y > -1 THEN ln(1 + tr.y) END ELSE tr.y END AS z
  FROM train tr JOIN vcheck v ON v.series_id = tr.series_id
),
zb AS (
  SELECT series_id, t // 12 AS blk, count(z) AS c, avg(z) AS m, stddev_samp(z) AS s
  FROM zt WHERE ts < (SELECT d FROM cutoff) GROUP BY 1, 2
),
zc AS (
  SELECT series_id, CASE WHEN count(*) >= 4 AND stddev_samp(m) * stddev_samp(s) > 0
                         THEN covar_samp(m, s) / (stddev_samp(m) * stddev_samp(s)) END AS r
  FROM zb WHERE c = 12 AND m > 0 GROUP BY 1
)
SELECT v.series_id, CASE WHEN v.needs_transform THEN 'log1p' ELSE 'identity' END AS transform,
       CASE WHEN v.needs_transform THEN 'expm1' ELSE 'identity' END AS inverse,
       v.corr_pre AS corr_before, zc.r AS corr_after,
       CASE WHEN v.corr_pre IS NULL THEN 'corr_pre undefined' WHEN v.corr_pre > 0.5 THEN 'corr_pre above 0.5'
            ELSE 'corr_pre at most 0.5' END AS reason
FROM vcheck v LEFT JOIN zc ON zc.series_id = v.series_id
"""
)

ZSCORE_CTES = """,
zs AS (
  SELECT series_id, t,
         CASE WHEN stddev_samp(y) OVER p > 0 THEN (y - avg(y) OVER p) / stddev_samp(y) OVER p END AS x,
         count(*) OVER p AS n
  FROM train WINDOW p AS (PARTITION BY series_id)
),
zd AS (SELECT series_id, t, x, n, x - lag(x) OVER (PARTITION BY series_id ORDER BY t) AS dx FROM zs)
"""

FEATURE_TREV_SQL = (
    "WITH " + _panel_ctes() + ZSCORE_CTES + "SELECT series_id, avg(dx * dx * dx) AS value FROM zd GROUP BY series_id"
)

FEATURE_PNN40_SQL = (
    "WITH "
    + _panel_ctes()
    + ZSCORE_CTES
    + """
SELECT series_id, CASE WHEN count(x) > 0 AND any_value(n) >= 2
                       THEN count(*) FILTER (WHERE abs(dx) > 0.04) / (any_value(n) - 1) END AS value
FROM zd GROUP BY series_id
"""
)

FEATURE_MEAN3_STDERR_SQL = (
    "WITH "
    + _panel_ctes()
    + ZSCORE_CTES
    + """,
e AS (
  SELECT series_id,
         CASE WHEN count(x) OVER w3 = 3 THEN x - avg(x) OVER w3 END AS e
  FROM zs WINDOW w3 AS (PARTITION BY series_id ORDER BY t ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING)
)
SELECT series_id, CASE WHEN count(e) >= 2 THEN stddev_samp(e) END AS value FROM e GROUP BY series_id
"""
)

FEATURE_HISTOGRAM_MODE_SQL = (
    "WITH "
    + _panel_ctes()
    + ZSCORE_CTES
    + """,
rng AS (SELECT series_id, min(x) AS lo, max(x) AS hi FROM zs GROUP BY series_id),
nb AS (SELECT unnest([5, 10]) AS b),
bins AS (
  SELECT z.series_id, nb.b, least(floor((z.x - r.lo) / ((r.hi - r.lo) / nb.b)), nb.b - 1) AS k,
         r.lo, (r.hi - r.lo) / nb.b AS w
  FROM zs z JOIN rng r ON r.series_id = z.series_id CROSS JOIN nb WHERE z.x IS NOT NULL
),
cnt AS (SELECT series_id, b, k, count(*) AS c, any_value(lo) AS lo, any_value(w) AS w FROM bins GROUP BY 1, 2, 3),
best AS (
  SELECT series_id, b, avg(lo + (k + 0.5) * w) AS m FROM (
    SELECT *, max(c) OVER (PARTITION BY series_id, b) AS cm FROM cnt
  ) WHERE c = cm GROUP BY 1, 2
)
SELECT i.series_id, b5.m AS mode_5, b10.m AS mode_10
FROM (SELECT DISTINCT series_id FROM train) i
LEFT JOIN best b5 ON b5.series_id = i.series_id AND b5.b = 5
LEFT JOIN best b10 ON b10.series_id = i.series_id AND b10.b = 10
"""
)

ORDERS_CTE = """,
ord AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY series_key ORDER BY decided_at DESC, run_id DESC) AS rk
    FROM series_orders
  ) WHERE rk = 1
)
"""

APPLY_TRANSFORM_SQL = (
    "WITH "
    + _panel_ctes()
    + ORDERS_CTE
    + """
SELECT p.series_id, p.t, p.ts, p.y, o.transform,
       CASE WHEN o.transform = 'log1p' THEN CASE WHEN p.y > -1 THEN ln(1 + p.y) END ELSE p.y END AS z,
       NOT coalesce(o.transform = 'log1p' AND p.y <= -1, false) AS valid
FROM panel p LEFT JOIN ord o ON o.series_key = p.series_id
"""
)

DIFFERENCE_SQL = (
    "WITH "
    + _panel_ctes()
    + ORDERS_CTE
    + """,
z AS (
  SELECT tr.series_id, tr.t, tr.ts, o.d, o.seasonal_d,
         CASE WHEN o.transform = 'log1p' THEN CASE WHEN tr.y > -1 THEN ln(1 + tr.y) END ELSE tr.y END AS z
  FROM train tr JOIN ord o ON o.series_key = tr.series_id WHERE o.d IS NOT NULL
),
w0 AS (
  SELECT *, CASE WHEN seasonal_d >= 1 THEN z - lag(z, 12) OVER w ELSE z END AS w0
  FROM z WINDOW w AS (PARTITION BY series_id ORDER BY t)
),
w1 AS (SELECT *, CASE WHEN d >= 1 THEN w0 - lag(w0) OVER w ELSE w0 END AS w1 FROM w0 WINDOW w AS (PARTITION BY series_id ORDER BY t)),
w2 AS (SELECT *, CASE WHEN d >= 2 THEN w1 - lag(w1) OVER w ELSE w1 END AS w2 FROM w1 WINDOW w AS (PARTITION BY series_id ORDER BY t))
SELECT series_id, t, ts, d, seasonal_d, w2 AS w FROM w2 WHERE w2 IS NOT NULL
"""
)

INVERT_TRANSFORM_SQL = (
    "WITH "
    + ORDERS_CTE.lstrip(",")
    + """,
fc_keys AS (
  SELECT fit_id, series_key, replace(forecast, 'NaN', 'null') AS j,
         unnest(json_keys(replace(forecast, 'NaN', 'null'))) AS k
  FROM model_runs WHERE forecast IS NOT NULL
),
fc AS (
  SELECT fit_id, series_key, try_strptime(k, '%Y-%m')::DATE AS ts, json_extract(j, '$."' || k || '"')::DOUBLE AS yhat
  FROM fc_keys WHERE regexp_full_match(k, '[0-9]{4}-[0-9]{2}')
)
SELECT fc.fit_id, fc.ts, o.transform, fc.yhat,
       CASE WHEN o.transform = 'log1p' THEN exp(fc.yhat) - 1 ELSE fc.yhat END AS y_original
FROM fc LEFT JOIN ord o ON o.series_key = fc.series_key
"""
)


TRANSFORMED_CTES = """,
zt AS (
  SELECT tr.series_id, tr.t, tr.ts, CASE WHEN v.needs_transform THEN CASE WHEN tr.y > -1 THEN ln(1 + tr.y) END
                                         ELSE tr.y END AS z
  FROM train tr JOIN vcheck v ON v.series_id = tr.series_id
),
scaled_rows AS (
  SELECT series_id, t, z, mean, sd, (z - mean) / sd AS scaled FROM (
    SELECT series_id, t, z, avg(z) OVER w AS mean,
           CASE WHEN stddev_pop(z) OVER w = 0 THEN 1.0 ELSE stddev_pop(z) OVER w END AS sd
    FROM zt WINDOW w AS (PARTITION BY series_id)
  )
),
windows AS (
  SELECT series_id, t, x, target FROM (
    SELECT series_id, t, scaled AS target,
           list(scaled) OVER (PARTITION BY series_id ORDER BY t ROWS BETWEEN 12 PRECEDING AND 1 PRECEDING) AS x
    FROM scaled_rows
  ) WHERE len(x) = 12
)
"""

# The scaled training series: transformed as the variance check decides, z-scored per series.
SCALE_SERIES_SQL = "WITH " + _panel_ctes() + VARIANCE_CTES + TRANSFORMED_CTES + "SELECT * FROM scaled_rows"

# Windows of the 12 previous scaled values and the next one.
TRAINING_WINDOWS_SQL = "WITH " + _panel_ctes() + VARIANCE_CTES + TRANSFORMED_CTES + "SELECT * FROM windows"

# Seasonal differencing order from the strength of the transformed training series.
SEASONAL_ORDER_SQL = (
    "WITH "
    + _panel_ctes()
    + VARIANCE_CTES
    + TRANSFORMED_CTES
    + """,
ztrain AS (SELECT series_id, t, ts, z AS y FROM zt)"""
    + _decompose_ctes("ztrain")
    + """
SELECT series_id, strength, CASE WHEN strength >= 0.64 THEN 1 ELSE 0 END AS seasonal_d FROM strength
"""
)


def _scorecard_ctes() -> str:
    from almanac.plans.series import COEFFICIENT_OF_VARIATION_SQL, LONGEST_ZERO_RUN_SQL, PANEL_CTES

    blank = "'^[ \\t\\n\\r\\f]+|[ \\t\\n\\r\\f]+$'"
    sums = (
        "coalesce(sum(v) FILTER (WHERE year = 2019), 0.0) AS y2019, "
        "coalesce(sum(v) FILTER (WHERE year = 2020), 0.0) AS y2020, "
        "coalesce(sum(v) FILTER (WHERE year = 2021), 0.0) AS y2021"
    )
    return f"""
ids AS (WITH {PANEL_CTES} SELECT DISTINCT series_id FROM panel),
sm AS ({SHAPE_METRICS_SQL}),
cvt AS ({COEFFICIENT_OF_VARIATION_SQL}),
zrt AS ({LONGEST_ZERO_RUN_SQL}),
imp_rows AS (
  SELECT year, entry_mode, country, regexp_replace(border_post, {blank}, '', 'g') AS border_post,
         CASE WHEN NOT isnan(travellers) THEN travellers END AS v
  FROM arrivals WHERE year IN (2019, 2020, 2021)
),
imp_sums AS (
  SELECT 'total' AS series_id, {sums} FROM imp_rows
  UNION ALL SELECT 'entry_mode=' || entry_mode, {sums} FROM imp_rows WHERE entry_mode IS NOT NULL GROUP BY entry_mode
  UNION ALL SELECT 'country=' || country, {sums} FROM imp_rows WHERE country IS NOT NULL GROUP BY country
  UNION ALL SELECT 'border_post=' || border_post, {sums} FROM imp_rows WHERE border_post IS NOT NULL
            GROUP BY border_post
),
sc AS (
  SELECT i.series_id, sm.strength, sm.slope, sm.pct_slope, cvt.cv, zrt.run AS zero_run,
         CASE WHEN p.y2019 <> 0 THEN 100.0 * p.y2020 / p.y2019 END AS pct_2020,
         CASE WHEN p.y2019 <> 0 THEN 100.0 * p.y2021 / p.y2019 END AS pct_2021
  FROM ids i LEFT JOIN sm ON sm.series_id = i.series_id LEFT JOIN cvt ON cvt.series_id = i.series_id
  LEFT JOIN zrt ON zrt.series_id = i.series_id LEFT JOIN imp_sums p ON p.series_id = i.series_id
)"""


# Strength, slope, CV and zero run per training series with its shock impact.
SERIES_SCORECARD_SQL = "WITH " + _scorecard_ctes() + "\nSELECT * FROM sc"

# The leading series of each dimension on four scorecard metrics.
DIMENSION_LEADERS_SQL = (
    "WITH "
    + _scorecard_ctes()
    + """,
m AS (
  SELECT split_part(series_id, '=', 1) AS dimension, 'most_seasonal' AS metric, series_id, strength AS value,
         NULL::INT AS zero_run FROM sc WHERE strength IS NOT NULL
  UNION ALL SELECT split_part(series_id, '=', 1), 'fastest_growing', series_id, abs(slope), NULL FROM sc
            WHERE slope IS NOT NULL
  UNION ALL SELECT split_part(series_id, '=', 1), 'most_volatile', series_id, cv, NULL FROM sc WHERE cv IS NOT NULL
  UNION ALL SELECT split_part(series_id, '=', 1), 'hardest_hit', series_id, 100 - pct_2020, zero_run FROM sc
            WHERE pct_2020 IS NOT NULL
),
r AS (
  SELECT *, row_number() OVER (PARTITION BY dimension, metric ORDER BY value DESC, series_id) AS rk
  FROM m WHERE dimension IN ('entry_mode', 'country', 'border_post')
)
SELECT dimension, metric, series_id, value, zero_run FROM r WHERE rk = 1
"""
)


def _findings_sql() -> str:
    from almanac.plans.evaluation import BASELINE_CHECK_SQL
    from almanac.plans.profiling import CATEGORY_SHARES_SQL

    return (
        "WITH "
        + _scorecard_ctes()
        + f""",
shares AS ({CATEGORY_SHARES_SQL}),
base AS ({BASELINE_CHECK_SQL}),
tops AS (
  SELECT 'most_volatile' AS rule, series_id, cv AS value FROM sc WHERE cv IS NOT NULL
  UNION ALL SELECT 'hardest_hit', series_id, 100 - pct_2020 FROM sc WHERE pct_2020 IS NOT NULL
  UNION ALL SELECT 'top_growth', series_id, pct_slope FROM sc WHERE pct_slope IS NOT NULL
),
best AS (
  SELECT rule, series_id, value FROM (
    SELECT *, row_number() OVER (PARTITION BY rule ORDER BY value DESC, series_id) AS rk FROM tops
  ) WHERE rk = 1
)
SELECT rule, series_id, value FROM best
UNION ALL
SELECT 'long_zero_run', series_id, zero_run::DOUBLE FROM sc
WHERE zero_run >= 6 AND series_id NOT IN (SELECT series_id FROM best WHERE rule = 'hardest_hit')
UNION ALL
SELECT 'dominant_member', 'entry_mode=' || member, pct FROM shares WHERE rank = 1
UNION ALL
SELECT 'naive_matches_sarima', series_key, naive_rmse FROM base WHERE naive_holds
"""
    )


# Rule-based findings over the scorecard, the entry-mode shares and the naive-versus-ARIMA check.
FINDINGS_SQL = _findings_sql()
