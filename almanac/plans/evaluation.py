"""Named jobs over stored model fits: forecasts, diagnostics, scores and rankings.

Stored fits (``model_runs``) are scored against the test months of the
arrivals panel. A later run replaces an earlier fit of the same series and
model before anything is ranked.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from almanac.operators import fits as FT
from almanac.operators.evaluate import score_forecasts
from almanac.plans.common import panel, series_ids
from almanac.sources import tables


def _runs(spark: SparkSession, folder: str) -> DataFrame:
    return tables.model_runs(spark, folder)


def forecast_from_map(spark: SparkSession, folder: str) -> DataFrame:
    """Each stored month-keyed forecast as one dated row per month."""
    return FT.forecast_rows(_runs(spark, folder))


# DuckDB's JSON reader rejects the NaN token, so the statements read it as null.
FORECAST_ROWS_CTE = """
fc_keys AS (
  SELECT fit_id, series_key, model, replace(forecast, 'NaN', 'null') AS j,
         unnest(json_keys(replace(forecast, 'NaN', 'null'))) AS k
  FROM model_runs WHERE forecast IS NOT NULL
),
fc AS (
  SELECT fit_id, series_key, model, try_strptime(k, '%Y-%m')::DATE AS ts,
         json_extract(j, '$."' || k || '"')::DOUBLE AS yhat
  FROM fc_keys WHERE regexp_full_match(k, '[0-9]{4}-[0-9]{2}') AND try_strptime(k, '%Y-%m') IS NOT NULL
),
fc_rows AS (
  SELECT fit_id, series_key, model, ts,
         row_number() OVER (PARTITION BY fit_id ORDER BY ts)::INT AS step, yhat
  FROM fc
)
"""

FORECAST_FROM_MAP_SQL = "WITH " + FORECAST_ROWS_CTE + "SELECT * FROM fc_rows"


def forecast_to_map(spark: SparkSession, folder: str) -> DataFrame:
    """Long forecast rows back into one month-keyed JSON object per fit."""
    return FT.forecast_json(FT.forecast_rows(_runs(spark, folder)).select("fit_id", "ts", "yhat"))


MERGED_COLUMNS = ("fit_id", "run_id", "series_key", "model", "family", "status", "run_at")


def merge_model_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Only the most recent fit per series and model; a later run replaces an earlier one."""
    merged = FT.latest_fits(_runs(spark, folder), list(MERGED_COLUMNS))
    return merged.select("series_key", "model", "fit_id", "run_id", "family", "status", "run_at")


LATEST_FITS_CTE = """
latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY series_key, model ORDER BY run_at DESC, fit_id DESC) AS rk
    FROM model_runs
  ) WHERE rk = 1
)
"""

MERGE_MODEL_RUNS_SQL = (
    "WITH " + LATEST_FITS_CTE + "SELECT series_key, model, fit_id, run_id, family, status, run_at FROM latest"
)


def forecast_errors_of(spark: SparkSession, folder: str) -> DataFrame:
    """MAE, RMSE and matched month count of every stored fit against the test actuals."""
    runs = _runs(spark, folder)
    rows = FT.forecast_rows(runs).withColumnRenamed("series_key", "series_id")
    test = panel(spark, folder).test
    scores = score_forecasts(rows, test, ["fit_id"])
    return runs.select("fit_id", "series_key", "model").join(scores, "fit_id", "left").select(
        "fit_id",
        "series_key",
        "model",
        F.coalesce(F.col("n"), F.lit(0)).cast("int").alias("n"),
        "mae",
        "rmse",
    )


def forecast_errors(spark: SparkSession, folder: str) -> DataFrame:
    """MAE, RMSE and matched count of each stored forecast against the test months."""
    return forecast_errors_of(spark, folder)


def _panel_sql():
    from almanac.plans.series import PANEL_CTES

    return PANEL_CTES


ERRORS_CTE = """,
test AS (SELECT p.* FROM panel p, months WHERE p.t >= months.n_train),
pairs AS (
  SELECT fc.fit_id, test.y - fc.yhat AS err FROM fc
  JOIN test ON test.series_id = fc.series_key AND test.ts = fc.ts
  WHERE fc.yhat IS NOT NULL
),
errs AS (
  SELECT m.fit_id, m.series_key, m.model, count(p.err)::INT AS n, avg(abs(p.err)) AS mae,
         sqrt(avg(p.err * p.err)) AS rmse
  FROM model_runs m LEFT JOIN pairs p ON p.fit_id = m.fit_id
  GROUP BY m.fit_id, m.series_key, m.model
)
"""

FORECAST_ERRORS_SQL = (
    "WITH " + _panel_sql() + "," + FORECAST_ROWS_CTE + ERRORS_CTE + "SELECT * FROM errs"
)


def ljung_box(spark: SparkSession, folder: str, lags: int = 12) -> DataFrame:
    """Ljung-Box test at lag 12 on each stored fit's residuals."""
    return FT.ljung_box(_runs(spark, folder), lags=lags).select("fit_id", "n", "q", "p", "independent")


LJUNG_BOX_CTE = """
res AS (
  SELECT fit_id, residuals, len(residuals) AS n,
         list_avg(residuals) AS mu, list_min(residuals) = list_max(residuals) AS flat
  FROM model_runs
),
pts AS (SELECT fit_id, n, mu, unnest(residuals) - mu AS e, generate_subscripts(residuals, 1) AS i FROM res
        WHERE residuals IS NOT NULL),
den AS (SELECT fit_id, sum(e * e) AS s0 FROM pts GROUP BY fit_id),
lagged AS (
  SELECT a.fit_id, a.n, b.i - a.i AS k, sum(a.e * b.e) AS sk
  FROM pts a JOIN pts b ON a.fit_id = b.fit_id AND b.i - a.i BETWEEN 1 AND 12
  GROUP BY a.fit_id, a.n, b.i - a.i
),
qs AS (
  SELECT l.fit_id, any_value(l.n) AS n,
         any_value(l.n) * (any_value(l.n) + 2) * sum((l.sk / d.s0) * (l.sk / d.s0) / (l.n - l.k)) AS q
  FROM lagged l JOIN den d ON d.fit_id = l.fit_id GROUP BY l.fit_id
),
lb AS (
  SELECT r.fit_id, r.n::INT AS n,
         CASE WHEN r.n > 12 AND NOT r.flat THEN qs.q END AS q
  FROM res r LEFT JOIN qs ON qs.fit_id = r.fit_id
),
lbp AS (
  SELECT fit_id, n, q,
         exp(-q / 2) * (1 + (q / 2) + pow(q / 2, 2) / 2 + pow(q / 2, 3) / 6 + pow(q / 2, 4) / 24
                        + pow(q / 2, 5) / 120) AS p
  FROM lb
)
"""

LJUNG_BOX_SQL = "WITH " + LJUNG_BOX_CTE + "SELECT fit_id, n, q, p, p > 0.05 AS independent FROM lbp"


def model_diagnostics(spark: SparkSession, folder: str) -> DataFrame:
    """Information criteria and residual independence of every stored fit."""
    runs = _runs(spark, folder)
    lb = FT.ljung_box(runs, keep=["series_key", "model", "aic", "bic"])
    return lb.select(
        "fit_id",
        "series_key",
        "model",
        "aic",
        "bic",
        F.coalesce(F.col("n"), F.lit(0)).cast("int").alias("n_residuals"),
        "q",
        "p",
        "independent",
    )


MODEL_DIAGNOSTICS_SQL = (
    "WITH "
    + LJUNG_BOX_CTE
    + """
SELECT m.fit_id, m.series_key, m.model, m.aic, m.bic, coalesce(len(m.residuals), 0)::INT AS n_residuals,
       lbp.q, lbp.p, lbp.p > 0.05 AS independent
FROM model_runs m JOIN lbp ON lbp.fit_id = m.fit_id
"""
)


def forecast_flatness(spark: SparkSession, folder: str, tail: int = 20) -> DataFrame:
    """Spread of the last 20 forecast points of each stored fit and a flatness test."""
    runs = _runs(spark, folder)
    pts = F.transform(
        F.filter(FT.forecast_points("forecast"), lambda p: p["yhat"].isNotNull()), lambda p: p["yhat"]
    )
    with_pts = runs.select("fit_id", pts.alias("pts")).filter(F.size("pts") > 0)
    cols = FT.tail_flatness("pts", tail)
    return with_pts.select("fit_id", *[cols[c].alias(c) for c in ("n", "mean", "sd", "range", "cv", "flat")])


FORECAST_FLATNESS_SQL = (
    "WITH "
    + FORECAST_ROWS_CTE
    + """,
tail AS (
  SELECT fit_id, yhat FROM (
    SELECT fit_id, yhat, row_number() OVER (PARTITION BY fit_id ORDER BY ts DESC) AS rk
    FROM fc WHERE yhat IS NOT NULL
  ) WHERE rk <= 20
),
st AS (
  SELECT fit_id, count(*)::INT AS n, avg(yhat) AS mean,
         CASE WHEN count(*) = 1 THEN 0.0 ELSE stddev_samp(yhat) END AS sd,
         max(yhat) - min(yhat) AS range
  FROM tail GROUP BY fit_id
)
SELECT fit_id, n, mean, sd, range,
       CASE WHEN mean = 0 AND sd > 0 THEN 'Infinity'::DOUBLE
            WHEN mean = 0 AND sd = 0 THEN NULL ELSE abs(sd / mean) END AS cv,
       CASE WHEN mean = 0 AND sd > 0 THEN false
            WHEN mean = 0 AND sd = 0 THEN NULL ELSE abs(sd / mean) < 0.01 END AS flat
FROM st
"""
)


def leaderboard_of(spark: SparkSession, folder: str) -> DataFrame:
    """The latest fit per series and model with params, criteria, Ljung-Box p and test errors."""
    runs = _runs(spark, folder)
    latest = FT.latest_fits(runs, ["fit_id", "series_key", "model", "family", "params", "aic", "bic", "residuals", "run_at"])
    lb = FT.ljung_box(latest, keep=["series_key", "model", "family", "params", "aic", "bic"])
    errors = forecast_errors_of(spark, folder).select("fit_id", "n", "mae", "rmse")
    board = lb.select(
        "series_key", "model", "fit_id", "family", "params", "aic", "bic", F.col("p").alias("lb_p")
    ).join(errors, "fit_id", "left")
    return board.withColumn("rank", FT.rank_fits(board))


def leaderboard(spark: SparkSession, folder: str) -> DataFrame:
    """Every latest stored model per series with parameters, diagnostics and errors, ranked by RMSE."""
    return leaderboard_of(spark, folder).select(
        "series_key", "model", "fit_id", "params", "aic", "bic", "lb_p", "n", "mae", "rmse", "rank"
    )


LEADERBOARD_CTE = (
    _panel_sql()
    + ","
    + FORECAST_ROWS_CTE
    + ERRORS_CTE
    + ","
    + LJUNG_BOX_CTE
    + ","
    + LATEST_FITS_CTE
    + """,
board AS (
  SELECT l.series_key, l.model, l.fit_id, l.family, l.params, l.aic, l.bic, lbp.p AS lb_p,
         e.n, e.mae, e.rmse,
         row_number() OVER (PARTITION BY l.series_key ORDER BY e.rmse ASC NULLS LAST, l.model)::INT AS rank,
         CASE l.model WHEN 'seasonal_naive' THEN 0 WHEN 'simple_exp' THEN 1 WHEN 'holt_winters' THEN 2
                      WHEN 'sarima' THEN 3 WHEN 'trend_season' THEN 4 ELSE 5 END AS model_pos
  FROM latest l JOIN errs e ON e.fit_id = l.fit_id JOIN lbp ON lbp.fit_id = l.fit_id
),
winners AS (
  SELECT series_key, model, rmse, mae, family FROM (
    SELECT *, row_number() OVER (PARTITION BY series_key ORDER BY rmse, model_pos, model) AS wk
    FROM board WHERE rmse IS NOT NULL
  ) WHERE wk = 1
)
"""
)

LEADERBOARD_SQL = (
    "WITH "
    + LEADERBOARD_CTE
    + "SELECT series_key, model, fit_id, params, aic, bic, lb_p, n, mae, rmse, rank FROM board"
)


def pick_winner(spark: SparkSession, folder: str) -> DataFrame:
    """Per series the valid model with the lowest test RMSE and the sorted excluded models."""
    board = leaderboard_of(spark, folder)
    best = FT.best_valid(board)
    excluded = board.groupBy("series_key").agg(
        F.array_sort(F.collect_list(F.when(F.col("rmse").isNull(), F.col("model")))).alias("excluded")
    )
    return excluded.join(best, "series_key", "left").select(
        "series_key",
        F.col("model").alias("winner"),
        F.col("rmse").alias("winner_rmse"),
        F.col("mae").alias("winner_mae"),
        "excluded",
    )


PICK_WINNER_SQL = (
    "WITH "
    + LEADERBOARD_CTE
    + """
SELECT s.series_key, w.model AS winner, w.rmse AS winner_rmse, w.mae AS winner_mae,
       coalesce(list_sort(list(b.model) FILTER (WHERE b.rmse IS NULL)), []::VARCHAR[]) AS excluded
FROM (SELECT DISTINCT series_key FROM board) s
LEFT JOIN winners w ON w.series_key = s.series_key
LEFT JOIN board b ON b.series_key = s.series_key
GROUP BY s.series_key, w.model, w.rmse, w.mae
"""
)


def baseline_check(
    spark: SparkSession, folder: str, baseline: str = "seasonal_naive", reference: str = "sarima"
) -> DataFrame:
    """Whether the seasonal naive forecast ties or beats seasonal ARIMA on test RMSE."""
    board = leaderboard_of(spark, folder)
    agg = board.groupBy("series_key").agg(
        F.max(F.when(F.col("model") == baseline, F.col("rmse"))).alias("naive_rmse"),
        F.max(F.when(F.col("model") == reference, F.col("rmse"))).alias("sarima_rmse"),
    )
    return agg.select(
        "series_key", "naive_rmse", "sarima_rmse", (F.col("naive_rmse") <= F.col("sarima_rmse")).alias("naive_holds")
    )


BASELINE_CHECK_SQL = (
    "WITH "
    + LEADERBOARD_CTE
    + """
SELECT series_key, max(rmse) FILTER (WHERE model = 'seasonal_naive') AS naive_rmse,
       max(rmse) FILTER (WHERE model = 'sarima') AS sarima_rmse,
       max(rmse) FILTER (WHERE model = 'seasonal_naive') <= max(rmse) FILTER (WHERE model = 'sarima') AS naive_holds
FROM board GROUP BY series_key
"""
)


def challenger_check(spark: SparkSession, folder: str, challenger: str = "lstm_c2") -> DataFrame:
    """Whether one network strictly beats the best other model of each series, and by how much."""
    board = leaderboard_of(spark, folder)
    chal = board.filter((F.col("model") == challenger) & F.col("rmse").isNotNull()).select(
        "series_key", F.col("rmse").alias("challenger_rmse")
    )
    inc = FT.best_valid(board, F.col("model") != challenger).select(
        "series_key", F.col("model").alias("incumbent"), F.col("rmse").alias("incumbent_rmse")
    )
    return chal.join(inc, "series_key", "left").select(
        "series_key",
        "challenger_rmse",
        "incumbent",
        "incumbent_rmse",
        (F.col("challenger_rmse") < F.col("incumbent_rmse")).alias("beats"),
        F.try_divide(
            100.0 * (F.col("challenger_rmse") - F.col("incumbent_rmse")), F.col("incumbent_rmse")
        ).alias("pct_change"),
    )


CHALLENGER_CHECK_SQL = (
    "WITH "
    + LEADERBOARD_CTE
    + """,
chal AS (SELECT series_key, rmse AS challenger_rmse FROM board WHERE model = 'lstm_c2' AND rmse IS NOT NULL),
inc AS (
  SELECT series_key, model AS incumbent, rmse AS incumbent_rmse FROM (
    SELECT *, row_number() OVER (PARTITION BY series_key ORDER BY rmse, model_pos, model) AS wk
    FROM board WHERE rmse IS NOT NULL AND model <> 'lstm_c2'
  ) WHERE wk = 1
)
SELECT c.series_key, c.challenger_rmse, i.incumbent, i.incumbent_rmse,
       c.challenger_rmse < i.incumbent_rmse AS beats,
       CASE WHEN i.incumbent_rmse <> 0 THEN 100.0 * (c.challenger_rmse - i.incumbent_rmse) / i.incumbent_rmse END AS pct_change
FROM chal c LEFT JOIN inc i ON i.series_key = c.series_key
"""
)


def family_improvement(spark: SparkSession, folder: str, family: str = "classical") -> DataFrame:
    """Percent RMSE and MAE reduction of each series' winner against its best classical model."""
    board = leaderboard_of(spark, folder)
    win = FT.best_valid(board).select(
        "series_key", F.col("model").alias("winner"), F.col("rmse").alias("w_rmse"), F.col("mae").alias("w_mae")
    )
    cls = FT.best_valid(board, F.col("family") == family).select(
        "series_key", F.col("model").alias("best_classical"), F.col("rmse").alias("c_rmse"), F.col("mae").alias("c_mae")
    )
    return win.join(cls, "series_key", "inner").select(
        "series_key",
        "winner",
        "best_classical",
        F.try_divide(100.0 * (F.col("c_rmse") - F.col("w_rmse")), F.col("c_rmse")).alias("pct_rmse"),
        F.try_divide(100.0 * (F.col("c_mae") - F.col("w_mae")), F.col("c_mae")).alias("pct_mae"),
    )


FAMILY_IMPROVEMENT_SQL = (
    "WITH "
    + LEADERBOARD_CTE
    + """,
cls AS (
  SELECT series_key, model, rmse, mae FROM (
    SELECT *, row_number() OVER (PARTITION BY series_key ORDER BY rmse, model_pos, model) AS wk
    FROM board WHERE rmse IS NOT NULL AND family = 'classical'
  ) WHERE wk = 1
)
SELECT w.series_key, w.model AS winner, c.model AS best_classical,
       CASE WHEN c.rmse <> 0 THEN 100.0 * (c.rmse - w.rmse) / c.rmse END AS pct_rmse,
       CASE WHEN c.mae <> 0 THEN 100.0 * (c.mae - w.mae) / c.mae END AS pct_mae
FROM winners w JOIN cls c ON c.series_key = w.series_key
"""
)


def forecast_overlay(spark: SparkSession, folder: str, tail: int = 24) -> DataFrame:
    """Chart data: last 24 training months, test actuals and every non-empty latest forecast."""
    built = panel(spark, folder)
    n_train = built.calendar.n_train
    df = built.df
    train = df.filter((F.col("t") < n_train) & (F.col("t") >= n_train - tail)).select(
        "series_id", F.lit("train").alias("kind"), F.lit(None).cast("string").alias("model"), "ts", F.col("y").alias("value")
    )
    actual = df.filter(F.col("t") >= n_train).select(
        "series_id", F.lit("actual").alias("kind"), F.lit(None).cast("string").alias("model"), "ts", F.col("y").alias("value")
    )
    latest = FT.latest_fits(_runs(spark, folder), ["fit_id", "series_key", "model", "forecast", "run_at"])
    rows = FT.forecast_rows(latest)
    ids = df.select(F.col("series_id").alias("series_key")).distinct()
    fc = rows.join(ids, "series_key", "left_semi").select(
        F.col("series_key").alias("series_id"), F.lit("forecast").alias("kind"), "model", "ts", F.col("yhat").alias("value")
    )
    return train.unionByName(actual).unionByName(fc)


FORECAST_OVERLAY_SQL = (
    "WITH "
    + _panel_sql()
    + ","
    + LATEST_FITS_CTE
    + """,
fc_keys AS (
  SELECT fit_id, series_key, model, replace(forecast, 'NaN', 'null') AS j,
         unnest(json_keys(replace(forecast, 'NaN', 'null'))) AS k
  FROM latest WHERE forecast IS NOT NULL
),
fc AS (
  SELECT series_key, model, try_strptime(k, '%Y-%m')::DATE AS ts,
         json_extract(j, '$."' || k || '"')::DOUBLE AS yhat
  FROM fc_keys WHERE regexp_full_match(k, '[0-9]{4}-[0-9]{2}')
)
SELECT p.series_id, 'train' AS kind, NULL::VARCHAR AS model, p.ts, p.y AS value
FROM panel p, months WHERE p.t < months.n_train AND p.t >= months.n_train - 24
UNION ALL
SELECT p.series_id, 'actual', NULL, p.ts, p.y FROM panel p, months WHERE p.t >= months.n_train
UNION ALL
SELECT fc.series_key, 'forecast', fc.model, fc.ts, fc.yhat FROM fc
WHERE fc.series_key IN (SELECT series_id FROM panel)
"""
)


def label_series(spark: SparkSession, folder: str) -> DataFrame:
    """Display label and category (total, mode, country, post) of each stored series key."""
    keys = _runs(spark, folder).select("series_key").distinct()
    has_eq = F.instr("series_key", "=") > 0
    dim = F.when(has_eq, F.substring_index("series_key", "=", 1))
    member = F.when(has_eq, F.expr("substr(series_key, instr(series_key, '=') + 1)"))
    category = (
        F.when(F.col("series_key") == "total", F.lit("total"))
        .when(dim == "entry_mode", F.lit("mode"))
        .when(dim == "country", F.lit("country"))
        .when(dim == "border_post", F.lit("post"))
    )
    return keys.select(
        "series_key",
        F.when(F.col("series_key") != "total", dim).alias("dimension"),
        F.when(F.col("series_key") != "total", member).alias("member"),
        category.alias("category"),
        F.when(F.col("series_key") == "total", F.lit("Total")).otherwise(member).alias("label"),
    )


LABEL_SERIES_SQL = """
WITH k AS (SELECT DISTINCT series_key FROM model_runs)
SELECT series_key,
       CASE WHEN series_key <> 'total' AND instr(series_key, '=') > 0 THEN split_part(series_key, '=', 1) END AS dimension,
       CASE WHEN series_key <> 'total' AND instr(series_key, '=') > 0 THEN substr(series_key, instr(series_key, '=') + 1) END AS member,
       CASE WHEN series_key = 'total' THEN 'total'
            WHEN split_part(series_key, '=', 1) = 'entry_mode' THEN 'mode'
            WHEN split_part(series_key, '=', 1) = 'country' THEN 'country'
            WHEN split_part(series_key, '=', 1) = 'border_post' THEN 'post' END AS category,
       CASE WHEN series_key = 'total' THEN 'Total'
            WHEN instr(series_key, '=') > 0 THEN substr(series_key, instr(series_key, '=') + 1) END AS label
FROM k
"""


def reconcile_forecasts(spark: SparkSession, folder: str) -> DataFrame:
    """The winning forecasts of the total and of the entry modes, adjusted so that the modes add up to the total.

    ``gap`` is what the modes' forecasts lack of the total's. The smallest
    squared changes that close it are equal ones: each mode takes an equal
    part of the gap, and the total gives one. Months in which a series has no
    forecast are left out, and so is everything if a series has no winner.
    """
    wanted = series_ids(spark, folder).where("series_id = 'total' or series_id like 'entry_mode=%'")
    winners = pick_winner(spark, folder).select(F.col("series_key").alias("series_id"), F.col("winner").alias("model"))
    fits = merge_model_runs(spark, folder).select("fit_id", F.col("series_key").alias("series_id"), "model")
    rows = forecast_from_map(spark, folder).where("yhat is not null").select("fit_id", "ts", "yhat")
    # One row per entry mode and the total.
    found = wanted.join(winners, "series_id").join(fits, ["series_id", "model"]).join(rows, "fit_id").select("series_id", "ts", "model", "yhat")
    month = Window.partitionBy("ts")
    sign = F.when(F.col("series_id") == "total", 1.0).otherwise(-1.0)
    shared = found.withColumns({"n": F.count(F.lit(1)).over(month), "gap": F.sum(sign * F.col("yhat")).over(month)})
    return shared.where(F.col("n") == F.lit(wanted.count())).select(
        "series_id", "ts", "model", "yhat", "gap", (F.col("yhat") - sign * F.col("gap") / F.col("n")).alias("adjusted")
    )


RECONCILE_FORECASTS_SQL = (
    "WITH "
    + LEADERBOARD_CTE
    + """,
wanted AS (SELECT DISTINCT series_id FROM panel WHERE series_id = 'total' OR series_id LIKE 'entry_mode=%'),
won AS (
  SELECT w.series_key AS series_id, r.ts, w.model, r.yhat
  FROM wanted x JOIN winners w ON w.series_key = x.series_id
  JOIN latest l ON l.series_key = w.series_key AND l.model = w.model
  JOIN fc_rows r ON r.fit_id = l.fit_id WHERE r.yhat IS NOT NULL
),
gaps AS (
  SELECT ts, sum(yhat) FILTER (WHERE series_id = 'total') - sum(yhat) FILTER (WHERE series_id <> 'total') AS gap
  FROM won GROUP BY ts HAVING count(*) = (SELECT count(*) FROM wanted)
)
SELECT series_id, ts, model, yhat, gap,
       yhat + CASE WHEN series_id = 'total' THEN -gap ELSE gap END / (SELECT count(*) FROM wanted) AS adjusted
FROM won JOIN gaps USING (ts)
"""
)
