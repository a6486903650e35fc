"""Operators on stored model fits.

A stored fit keeps its forecast as a JSON object ``{"YYYY-MM": value}`` and
its residuals as an array. Per-fit arithmetic (sorting forecast months,
autocorrelations of residuals, tail statistics) runs inside each row with
Spark's higher-order array functions, so it needs no shuffle however many
fits there are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from almanac.functions.columns import chi2_sf_even

# Classical models in the order that breaks ties between equal errors;
# any other model name follows them in ascending name order.
MODEL_ORDER = ["seasonal_naive", "simple_exp", "holt_winters", "sarima", "trend_season"]


def model_position(model: str | Column = "model") -> Column:
    m = F.col(model) if isinstance(model, str) else model
    pos = F.lit(len(MODEL_ORDER))
    for i, name in reversed(list(enumerate(MODEL_ORDER))):
        pos = F.when(m == name, F.lit(i)).otherwise(pos)
    return pos


def forecast_points(forecast_json: str = "forecast") -> Column:
    """The forecast map as an array of ``struct(ts date, yhat double)`` in month order.

    Keys that are not ``YYYY-MM`` months are dropped; NaN values become NULL.
    """
    return F.expr(
        f"""array_sort(filter(
              transform(map_entries(from_json(`{forecast_json}`, 'map<string,double>')),
                        e -> named_struct(
                               'ts', CASE WHEN e.key RLIKE '^[0-9]{{4}}-[0-9]{{2}}$'
                                          THEN try_to_date(e.key, 'yyyy-MM') END,
                               'yhat', CASE WHEN NOT isnan(e.value) THEN e.value END)),
              p -> p.ts IS NOT NULL))"""
    )


def forecast_rows(runs: DataFrame) -> DataFrame:
    """One row per forecast month of each fit: ``fit_id, series_key, model, ts, step, yhat``."""
    return runs.select(
        "fit_id", "series_key", "model", F.posexplode(forecast_points("forecast")).alias("pos", "p")
    ).select(
        "fit_id",
        "series_key",
        "model",
        F.col("p.ts").alias("ts"),
        (F.col("pos") + 1).cast("int").alias("step"),
        F.col("p.yhat").alias("yhat"),
    )


def forecast_json(points: DataFrame) -> DataFrame:
    """Long ``fit_id, ts, yhat`` rows back to one ordered JSON object per fit.

    NULL values are written as ``null``; keys ascend by month.
    """
    grouped = points.groupBy("fit_id").agg(
        F.array_sort(F.collect_list(F.struct("ts", "yhat"))).alias("pts")
    )
    body = F.array_join(
        F.transform(
            "pts",
            lambda p: F.concat(
                F.lit('"'),
                F.date_format(p["ts"], "yyyy-MM"),
                F.lit('": '),
                F.coalesce(F.to_json(F.array(p["yhat"])).substr(F.lit(2), F.length(F.to_json(F.array(p["yhat"]))) - 2), F.lit("null")),
            ),
        ),
        ", ",
    )
    return grouped.select(
        "fit_id",
        F.concat(F.lit("{"), body, F.lit("}")).alias("forecast_json"),
        F.size("pts").cast("int").alias("n_points"),
    )


def latest_fits(runs: DataFrame, keep=None) -> DataFrame:
    """Per ``(series_key, model)``, the fit with the latest ``run_at``; ties to the larger fit_id.

    A partial aggregate (``max_by``) picks the row, so a model fitted many
    times collapses before the shuffle.
    """
    cols = keep or runs.columns
    best = F.max_by(F.struct(*cols), F.struct("run_at", "fit_id"))
    return runs.groupBy("series_key", "model").agg(best.alias("r")).select("r.*")


def _sum(arr: Column) -> Column:
    return F.aggregate(arr, F.lit(0.0), lambda acc, x: acc + x)


def ljung_box(runs: DataFrame, key: str = "fit_id", residuals: str = "residuals",
              lags: int = 12, alpha: float = 0.05, keep=()) -> DataFrame:
    """Ljung-Box q, p and verdict of each residual array, computed inside the row.

    r_k uses the demeaned values with divisor sum(e^2); q, p and independent
    are NULL when n <= lags or the residuals are constant. The mean, the
    centred array and the lag sums are separate projections so each is
    computed once per row.
    """
    res = F.col(residuals)
    staged = runs.select(
        key, *keep, res.alias("_res"), F.size(res).alias("_n"),
        (res.isNotNull() & (F.size(res) > lags) & (F.array_max(res) != F.array_min(res))).alias("_ok"),
    )
    staged = staged.select("*", (_sum(F.col("_res")) / F.col("_n")).alias("_mean"))
    staged = staged.select(
        "*", F.transform("_res", lambda x: x - F.col("_mean")).alias("_e")
    )
    e, n = F.col("_e"), F.col("_n")
    sums = [_sum(F.transform(e, lambda x: x * x)).alias("_s0")]
    for k in range(1, lags + 1):
        length = F.greatest(n - k, F.lit(0))
        sums.append(
            F.when(F.col("_ok"), _sum(F.zip_with(F.slice(e, k + 1, length), F.slice(e, 1, length), lambda a, b: a * b)))
            .alias(f"_s{k}")
        )
    staged = staged.select(key, *keep, "_n", "_ok", *sums)
    total = None
    for k in range(1, lags + 1):
        r = F.col(f"_s{k}") / F.col("_s0")
        term = r * r / (F.col("_n") - k)
        total = term if total is None else total + term
    q = F.when(F.col("_ok"), F.col("_n") * (F.col("_n") + 2) * total)
    out = staged.select(
        key, *keep, F.when(F.col("_ok").isNotNull(), F.col("_n")).cast("int").alias("n"), q.alias("q")
    )
    out = out.select("*", chi2_sf_even(F.col("q"), lags).alias("p"))
    return out.select("*", (F.col("p") > alpha).alias("independent"))


def tail_flatness(points: str | Column = "pts", tail: int = 20, threshold: float = 0.01):
    """Mean, sd, range and |cv| of the last ``tail`` values of a month-ordered array."""
    arr = F.col(points) if isinstance(points, str) else points
    last = F.slice(arr, F.greatest(F.size(arr) - tail + 1, F.lit(1)), tail)
    n = F.size(last)
    mean = _sum(last) / n
    ss = _sum(F.transform(last, lambda x: (x - mean) * (x - mean)))
    sd = F.when(n > 1, F.sqrt(ss / (n - 1))).otherwise(F.lit(0.0))
    rng = F.array_max(last) - F.array_min(last)
    cv = (
        F.when((mean == 0) & (sd > 0), F.lit(float("inf")))
        .when((mean == 0) & (sd == 0), F.lit(None).cast("double"))
        .otherwise(F.abs(sd / mean))
    )
    return {"n": n.cast("int"), "mean": mean, "sd": sd, "range": rng, "cv": cv, "flat": cv < threshold}


def rank_fits(scored: DataFrame) -> Column:
    """Rank within a series by rmse ascending, NULL rmse last, ties by model name."""
    w = Window.partitionBy("series_key").orderBy(F.asc_nulls_last("rmse"), F.asc("model"))
    return F.row_number().over(w)


def best_valid(board: DataFrame, extra_filter: Column | None = None) -> DataFrame:
    """Per series the valid (rmse not NULL) row with the smallest rmse, ties by model order."""
    valid = board.filter(F.col("rmse").isNotNull())
    if extra_filter is not None:
        valid = valid.filter(extra_filter)
    pick = F.min_by(
        F.struct("model", "rmse", "mae", "fit_id"),
        F.struct(F.col("rmse"), model_position("model"), F.col("model")),
    )
    return valid.groupBy("series_key").agg(pick.alias("b")).select(
        "series_key",
        F.col("b.model").alias("model"),
        F.col("b.rmse").alias("rmse"),
        F.col("b.mae").alias("mae"),
        F.col("b.fit_id").alias("fit_id"),
    )
