"""Named jobs that refit models to histories of different lengths and forecast the months after them."""

from __future__ import annotations

from datetime import date

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from almanac.operators import models as M
from almanac.operators import recurrent as R
from almanac.operators.panel import add_months
from almanac.plans import diagnostics
from almanac.plans.common import panel, write_table
from almanac.plans.evaluation import pick_winner
from almanac.plans.forecasting import GRID_REACH, PERIOD
from almanac.plans.neural import configs_of

MODELS = ("seasonal_naive", "simple_exp", "holt_winters", "sarima", "trend_season")
FIRST_CUTOFF = 120
# Orders (p, q, P, Q) of the seasonal ARIMA; the lowest AIC wins.
ARIMA_ORDERS = ((0, 1, 0, 1), (1, 0, 0, 1), (1, 1, 0, 1), (1, 0, 1, 0))


def _days(first: date, start: int, n: int) -> np.ndarray:
    return np.array([float((add_months(first, start + i) - date(1970, 1, 1)).days) for i in range(n)])


def model_forecast(
    model: str, z: np.ndarray, first: date, d: int, seasonal_d: int, horizon: int, networks: dict[str, R.NetConfig]
) -> np.ndarray:
    """The ``horizon`` values after ``z``, whose first month is ``first``; an error if the model can't be fitted."""
    if model in networks:
        found = R.fit_forecast(z, horizon, networks[model], networks[model].epochs)["forecast"]
    elif model == "simple_exp":
        found = M.simple_exponential(z, horizon)["forecast"]
    elif model == "holt_winters":
        found = M.holt_winters(z, horizon, PERIOD)["forecast"]
    elif model == "trend_season":
        found = M.trend_season(z, _days(first, 0, len(z)), _days(first, len(z), horizon))["forecast"]
    elif model == "sarima":
        fits = []
        for p, q, sp, sq in ARIMA_ORDERS:
            try:
                fits.append(M.sarima_fit(z, horizon, (p, d, q), (sp, seasonal_d, sq), PERIOD, skipped=GRID_REACH))
            except (ValueError, ArithmeticError, np.linalg.LinAlgError):
                continue
        if not fits:
            raise ValueError("no order can be fitted")
        found = min(fits, key=lambda fit: fit["aic"])["forecast"]
    else:
        raise ValueError(f"unknown model {model}")
    return np.asarray(found, float)


def forecast_histories(
    histories: DataFrame, variance_cutoff: date | None, horizon: int = PERIOD, networks: dict[str, R.NetConfig] | None = None
) -> DataFrame:
    """Forecasts of the months after each history: ``series_id``, ``model``, ``status`` and ``yhat``.

    ``histories`` holds the rows ``series_id``, ``ts``, ``t``, ``y`` of any
    number of histories and in ``models`` the names of those to fit, classical
    ones or ``networks``. The transform and the differencing orders are decided on each history alone.
    A model that can't be fitted or gives no finite forecast has the status
    failed and no ``yhat``. Each fit is a row of its own, so fits spread over
    all tasks.
    """
    ids = histories.select("series_id").distinct()
    rows = histories.select("series_id", "t", "ts", "y")
    z = write_table(ids.sparkSession, diagnostics.transformed_of(rows, variance_cutoff), "transformed-histories")
    orders = diagnostics.decided_orders_of(z, ids).select("series_id", "d", "seasonal_d")
    points = F.array_sort(F.collect_list(F.struct("t", "y", "z")))
    packed = z.groupBy("series_id", "transform").agg(F.min("ts").alias("first"), points.alias("points")).join(orders, "series_id", "left")
    wanted = histories.groupBy("series_id").agg(F.first("models").alias("models")).select("series_id", F.explode("models").alias("model"))
    fits = packed.join(wanted, "series_id").select(
        "series_id", "model", "transform", "first", "d", "seasonal_d", F.col("points.y").alias("ys"), F.col("points.z").alias("zs")
    )

    def fit(batches):
        for batch in batches:
            found = []
            for r in batch.itertuples(index=False):
                try:
                    if r.model == "seasonal_naive":
                        yhat = np.resize(np.asarray(r.ys, float)[-PERIOD:], horizon)
                    else:
                        z = np.array([np.nan if v is None else v for v in r.zs], float)
                        if not np.isfinite(z).all():
                            raise ValueError("undefined values after the transform")
                        with np.errstate(all="ignore"):
                            yhat = model_forecast(r.model, z, r.first, int(r.d), int(r.seasonal_d), horizon, networks or {})
                            yhat = np.expm1(yhat) if r.transform == "log1p" else yhat
                    if not np.isfinite(yhat).all():
                        raise ValueError("the forecast is not finite")
                    found.append((r.series_id, r.model, "ok", yhat.tolist()))
                except (ValueError, ArithmeticError, np.linalg.LinAlgError):
                    found.append((r.series_id, r.model, "failed", None))
            yield pd.DataFrame(found, columns=["series_id", "model", "status", "yhat"])

    tasks = 4 * ids.sparkSession.sparkContext.defaultParallelism
    return fits.repartition(tasks).mapInPandas(fit, "series_id string, model string, status string, yhat array<double>")


def rolling_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Errors of five classical models refitted at yearly cut-offs, over the twelve months after each.

    Cut-offs lie after 120, 132, 144 ... months. The history before one is a
    series of its own to every step, so no later value affects its forecasts.
    ``best`` marks the smallest rmse of a series and cut-off.
    """
    built = panel(spark, folder)
    first, months = built.calendar.start, built.calendar.n_months
    lengths = list(range(FIRST_CUTOFF, months - PERIOD + 1, PERIOD))
    cuts = F.array(*map(F.lit, lengths)).cast("array<int>")
    name = F.concat_ws("|", "length", "series_id")
    each = built.df.select("series_id", "ts", "t", "y", F.explode(cuts).alias("length"))
    models = F.array(*map(F.lit, MODELS)).alias("models")
    histories = each.where("t < length").select(name.alias("series_id"), "ts", "t", "y", models)
    found = write_table(spark, forecast_histories(histories, diagnostics._cutoff(spark, folder)), "backtest-forecasts")

    after = each.where(f"t >= length and t < length + {PERIOD}").groupBy("series_id", "length", name.alias("history"))
    actual = after.agg(F.array_sort(F.collect_list(F.struct("t", "y")))["y"].alias("actual"))
    missed = F.zip_with("actual", "yhat", lambda y, f: y - f)
    mean = lambda values: F.aggregate(values, F.lit(0.0), lambda a, x: a + x) / PERIOD
    scored = actual.join(found.withColumnRenamed("series_id", "history"), "history").select(
        "series_id", F.add_months(F.lit(first), F.col("length") - 1).alias("cutoff"), "model", "status",
        mean(F.transform(missed, F.abs)).alias("mae"), F.sqrt(mean(F.transform(missed, lambda e: e * e))).alias("rmse"),
    )
    place = F.array_position(F.array(*map(F.lit, MODELS)), F.col("model"))
    best = scored.where("rmse is not null").groupBy("series_id", "cutoff").agg(F.min_by("model", F.struct("rmse", place)).alias("winner"))
    return scored.join(best, ["series_id", "cutoff"], "left").select(
        "series_id", "cutoff", "model", "status", "mae", "rmse", F.coalesce(F.col("model") == F.col("winner"), F.lit(False)).alias("best")
    )


def next_year_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """The twelve months after the table's last one, by each series' best stored model fitted anew.

    The winner of the stored fits is fitted to the whole history, with a
    transform and differencing orders decided on it. ``model`` names the one
    that made ``yhat``: the winner, or the seasonal naive forecast where the
    winner can't be fitted or there is none.
    """
    built = panel(spark, folder)
    naive = F.lit(MODELS[0])
    won = pick_winner(spark, folder).select(F.col("series_key").alias("series_id"), "winner", "winner_rmse")
    series = built.df.select("series_id").distinct().join(won, "series_id", "left").withColumn("winner", F.coalesce("winner", naive))
    series = write_table(spark, series, "winners")
    # A shorter calendar has no year to repeat.
    history = built.df.where(F.lit(built.calendar.n_months >= PERIOD)).join(series, "series_id")
    models = F.array_distinct(F.array("winner", naive)).alias("models")
    networks = {config.name: config for config in configs_of(spark, folder)}
    found = forecast_histories(history.select("series_id", "ts", "t", "y", models), diagnostics._cutoff(spark, folder), PERIOD, networks)
    fitted = found.where("status = 'ok'").join(series, "series_id")
    best = F.min_by(F.struct("model", "yhat"), F.col("model") != F.col("winner")).alias("best")
    chosen = fitted.groupBy("series_id", "winner", "winner_rmse").agg(best)
    steps = chosen.select("series_id", "winner", "winner_rmse", F.col("best.model").alias("model"), F.posexplode("best.yhat").alias("at", "yhat"))
    step = (F.col("at") + 1).cast("int")
    return steps.select("series_id", step.alias("step"), F.add_months(F.lit(built.calendar.end), step).alias("ts"), "winner", "winner_rmse", "model", "yhat")
