"""Named jobs that build and describe the monthly series panel.

The panel holds the total, every entry mode, the three largest countries
and every border post (blanks trimmed) on one shared gap-free calendar.
Series-level work runs on the written panel, partitioned by series.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from almanac.functions.columns import clean_measure, month_start
from almanac.operators import panel as P
from almanac.plans.common import arrivals, panel, period_marks_of, write_table


def build_panel(spark: SparkSession, folder: str) -> DataFrame:
    """Gap-free monthly series: total, entry modes, top three countries, border posts."""
    return panel(spark, folder).df


# Shared SQL fragments: the month spine and the panel as DuckDB sees them.
PANEL_CTES = """
facts AS (
  SELECT make_date(year, month_no, 1) AS ts, entry_mode, country,
         regexp_replace(border_post, '^[ \\t\\n\\r\\f]+|[ \\t\\n\\r\\f]+$', '', 'g') AS border_post,
         CASE WHEN NOT isnan(travellers) THEN travellers END AS y
  FROM arrivals
),
bounds AS (SELECT min(ts) AS lo, max(ts) AS hi FROM facts),
spine AS (
  SELECT (generate_series)::DATE AS ts,
         (date_diff('month', lo, generate_series))::INT AS t
  FROM bounds, generate_series(lo, hi, INTERVAL 1 MONTH)
),
months AS (SELECT count(*) AS n, floor(count(*) * 0.7)::INT AS n_train FROM spine),
country_totals AS (
  SELECT country, coalesce(sum(y), 0.0) AS total FROM facts WHERE country IS NOT NULL GROUP BY country
),
top_countries AS (SELECT country FROM country_totals ORDER BY total DESC, country LIMIT 3),
members AS (
  SELECT 'total' AS series_id, NULL AS dimension, NULL AS member
  UNION ALL SELECT DISTINCT 'entry_mode=' || entry_mode, 'entry_mode', entry_mode FROM facts WHERE entry_mode IS NOT NULL
  UNION ALL SELECT 'country=' || country, 'country', country FROM top_countries
  UNION ALL SELECT DISTINCT 'border_post=' || border_post, 'border_post', border_post FROM facts WHERE border_post IS NOT NULL
),
sums AS (
  SELECT 'total' AS series_id, ts, sum(y) AS y FROM facts GROUP BY ts
  UNION ALL SELECT 'entry_mode=' || entry_mode, ts, sum(y) FROM facts WHERE entry_mode IS NOT NULL GROUP BY 1, 2
  UNION ALL SELECT 'country=' || country, ts, sum(y) FROM facts WHERE country IN (SELECT country FROM top_countries) GROUP BY 1, 2
  UNION ALL SELECT 'border_post=' || border_post, ts, sum(y) FROM facts WHERE border_post IS NOT NULL GROUP BY 1, 2
),
panel AS (
  SELECT m.series_id, s.ts, s.t, coalesce(x.y, 0.0) AS y
  FROM members m CROSS JOIN spine s
  LEFT JOIN sums x ON x.series_id = m.series_id AND x.ts = s.ts
),
train AS (SELECT p.* FROM panel p, months WHERE p.t < months.n_train)
"""

BUILD_PANEL_SQL = "WITH " + PANEL_CTES + "SELECT series_id, ts, t, y FROM panel"


def calendar_spine(spark: SparkSession, folder: str) -> DataFrame:
    """Every month between the first and last month of the arrivals table."""
    return panel(spark, folder).calendar.spine(spark)


CALENDAR_SPINE_SQL = "WITH " + PANEL_CTES + "SELECT ts, t FROM spine"


def chronological_split(spark: SparkSession, folder: str) -> DataFrame:
    """Each calendar month as train (first 70% of months) or test."""
    return panel(spark, folder).calendar.split(spark)


CHRONOLOGICAL_SPLIT_SQL = (
    "WITH "
    + PANEL_CTES
    + "SELECT ts, t, CASE WHEN t < n_train THEN 'train' ELSE 'test' END AS split FROM spine, months"
)


def split_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Start, end, months and rows of the training and test sides, with percentages."""
    built = panel(spark, folder)
    cal = built.calendar
    facts = arrivals(spark, folder)
    month = month_start("year", "month_no")
    side = F.when(month <= F.lit(cal.train_end), F.lit(P.TRAIN)).otherwise(F.lit(P.TEST))
    counts = facts.groupBy(side.alias("split")).agg(F.count(F.lit(1)).alias("rows"))
    periods = (
        cal.split(spark)
        .groupBy("split")
        .agg(F.min("ts").alias("start"), F.max("ts").alias("end"), F.count(F.lit(1)).alias("periods"))
    )
    everything = Window.partitionBy()
    return periods.join(counts, "split", "left").select(
        "split",
        "start",
        "end",
        F.col("periods").cast("int").alias("periods"),
        F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows"),
        (100.0 * F.col("periods") / F.lit(cal.n_months)).alias("pct_periods"),
        F.try_divide(
            100.0 * F.coalesce(F.col("rows"), F.lit(0)), F.sum(F.coalesce(F.col("rows"), F.lit(0))).over(everything)
        ).alias("pct_rows"),
    )


SPLIT_SUMMARY_SQL = (
    "WITH "
    + PANEL_CTES
    + """,
sides AS (SELECT ts, t, CASE WHEN t < n_train THEN 'train' ELSE 'test' END AS split FROM spine, months),
per AS (SELECT split, min(ts) AS start, max(ts) AS "end", count(*)::INT AS periods FROM sides GROUP BY split),
fr AS (
  SELECT s.split, count(*) AS rows FROM arrivals a
  JOIN sides s ON s.ts = make_date(a.year, a.month_no, 1) GROUP BY s.split
)
SELECT per.split, per.start, per."end", per.periods, coalesce(fr.rows, 0)::BIGINT AS rows,
       100.0 * per.periods / (SELECT n FROM months) AS pct_periods,
       100.0 * coalesce(fr.rows, 0) / (SELECT count(*) FROM arrivals) AS pct_rows
FROM per LEFT JOIN fr ON fr.split = per.split
"""
)


def dense_series(spark: SparkSession, folder: str) -> DataFrame:
    """Gap-free monthly sums per entry mode over the shared calendar."""
    return panel(spark, folder).df.filter(F.col("series_id").startswith("entry_mode="))


DENSE_SERIES_SQL = (
    "WITH " + PANEL_CTES + "SELECT series_id, ts, t, y FROM panel WHERE series_id LIKE 'entry_mode=%'"
)


def top_member_panel(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly series of only the three largest countries by whole-period total."""
    return panel(spark, folder).df.filter(F.col("series_id").startswith("country="))


TOP_MEMBER_PANEL_SQL = (
    "WITH " + PANEL_CTES + "SELECT series_id, ts, t, y FROM panel WHERE series_id LIKE 'country=%'"
)


def holdout_panel(spark: SparkSession, folder: str) -> DataFrame:
    """The panel restricted to the test months."""
    return panel(spark, folder).test


HOLDOUT_PANEL_SQL = (
    "WITH " + PANEL_CTES + "SELECT p.series_id, p.ts, p.t, p.y FROM panel p, months WHERE p.t >= months.n_train"
)


def describe_series(spark: SparkSession, folder: str) -> DataFrame:
    """Range, length, moments, extremes, zeros and longest zero run of each training series."""
    train = panel(spark, folder).train
    stats = train.groupBy("series_id").agg(
        F.min("ts").alias("start"),
        F.max("ts").alias("end"),
        F.count(F.lit(1)).cast("int").alias("n"),
        F.avg("y").alias("mean"),
        F.stddev_samp("y").alias("sd"),
        F.min("y").alias("min"),
        F.max("y").alias("max"),
        F.count_if(F.col("y") == 0).cast("int").alias("zeros"),
    )
    runs = P.longest_zero_run(train)
    return stats.join(runs, "series_id").select(
        "series_id",
        "start",
        "end",
        F.lit("MS").alias("freq"),
        "n",
        "mean",
        "sd",
        "min",
        "max",
        "zeros",
        F.col("run").alias("longest_zero_run"),
    )


ZERO_RUN_CTES = """,
isl AS (
  SELECT series_id, ts, t, y,
         sum(CASE WHEN y <> 0 THEN 1 ELSE 0 END) OVER (PARTITION BY series_id ORDER BY t) AS island
  FROM train
),
runs AS (
  SELECT series_id, island, count(*) AS run, min(ts) AS run_start FROM isl WHERE y = 0
  GROUP BY series_id, island
),
best AS (
  SELECT series_id, run, run_start,
         row_number() OVER (PARTITION BY series_id ORDER BY run DESC, run_start) AS rk
  FROM runs
),
zr AS (
  SELECT m.series_id, coalesce(b.run, 0)::INT AS run, b.run_start
  FROM (SELECT DISTINCT series_id FROM train) m LEFT JOIN best b ON b.series_id = m.series_id AND b.rk = 1
)
"""

DESCRIBE_SERIES_SQL = (
    "WITH "
    + PANEL_CTES
    + ZERO_RUN_CTES
    + """
SELECT t.series_id, min(ts) AS start, max(ts) AS "end", 'MS' AS freq, count(*)::INT AS n,
       avg(y) AS mean, stddev_samp(y) AS sd, min(y) AS min, max(y) AS max,
       count(*) FILTER (WHERE y = 0)::INT AS zeros, any_value(zr.run) AS longest_zero_run
FROM train t JOIN zr ON zr.series_id = t.series_id
GROUP BY t.series_id
"""
)


def longest_zero_run(spark: SparkSession, folder: str) -> DataFrame:
    """Longest run of zero months in each training series, with its first month."""
    return P.longest_zero_run(panel(spark, folder).train)


LONGEST_ZERO_RUN_SQL = "WITH " + PANEL_CTES + ZERO_RUN_CTES + "SELECT series_id, run, run_start FROM zr"


def future_periods(spark: SparkSession, folder: str, horizon: int = 63) -> DataFrame:
    """The month starts of a ``horizon``-month forecast after each series' last training month."""
    train = panel(spark, folder).train
    last = train.groupBy("series_id").agg(F.max("ts").alias("last_ts"))
    return P.future_periods(last, horizon)


FUTURE_PERIODS_SQL = (
    "WITH "
    + PANEL_CTES
    + """,
last AS (SELECT series_id, max(ts) AS last_ts FROM train GROUP BY series_id)
SELECT series_id, step::INT AS step, (last_ts + to_months(step::INT))::DATE AS ts
FROM last, range(1, 64) r(step)
"""
)


def annotate_periods(spark: SparkSession, folder: str, max_marks: int = 10_000) -> DataFrame:
    """Each calendar month marked as train or test, inside the shock range, after the break.

    The marks table is a short list of dated annotations; its shock ranges and
    break dates become literal conditions (its size is checked first).
    """
    cal = panel(spark, folder).calendar
    marks = (
        period_marks_of(spark, folder)
        .filter(F.col("kind").isin("shock", "break"))
        .select("kind", "start_date", "end_date")
        .limit(max_marks + 1)
        .collect()
    )
    if len(marks) > max_marks:
        raise ValueError(f"more than {max_marks} shock and break marks")
    ts = F.col("ts")
    in_shock = F.lit(False)
    after_break = F.lit(False)
    for m in marks:
        if m["kind"] == "shock":
            end = m["end_date"] or m["start_date"]
            in_shock = in_shock | ts.between(F.lit(m["start_date"]), F.lit(end))
        else:
            after_break = after_break | (ts >= F.lit(m["start_date"]))
    return cal.split(spark).select(
        "ts", "t", "split", in_shock.alias("in_shock"), after_break.alias("after_break")
    )


ANNOTATE_PERIODS_SQL = (
    "WITH "
    + PANEL_CTES
    + """
SELECT s.ts, s.t, CASE WHEN s.t < months.n_train THEN 'train' ELSE 'test' END AS split,
       EXISTS (SELECT 1 FROM period_marks m WHERE m.kind = 'shock'
               AND s.ts BETWEEN m.start_date AND coalesce(m.end_date, m.start_date)) AS in_shock,
       EXISTS (SELECT 1 FROM period_marks m WHERE m.kind = 'break' AND s.ts >= m.start_date) AS after_break
FROM spine s, months
"""
)


def seasonal_naive_fit(spark: SparkSession, folder: str, period: int = 12):
    """``(forecast, residuals)`` of the seasonal naive model; the residual rows are written.

    The residuals ``y[t] - y[t - period]`` (t >= period) are the model's in-sample errors that
    diagnostics such as the Ljung-Box test read; they are written once to the work area.
    """
    from almanac.operators.forecast import seasonal_naive as naive

    built = panel(spark, folder)
    forecast, residuals = naive(built.train, built.calendar.n_test, period)
    return forecast, write_table(spark, residuals, "seasonal-naive-residuals")


def seasonal_naive(spark: SparkSession, folder: str, period: int = 12) -> DataFrame:
    """Each series' last ``period`` training months repeated over the test horizon.

    The in-sample residual rows are written beside it (see ``seasonal_naive_fit``).
    """
    forecast, _ = seasonal_naive_fit(spark, folder, period)
    return forecast


def seasonal_naive_residuals(spark: SparkSession, folder: str, period: int = 12) -> DataFrame:
    """The seasonal naive model's in-sample residuals ``y[t] - y[t - 12]`` for t >= 12, per series."""
    _, residuals = seasonal_naive_fit(spark, folder, period)
    return residuals


SEASONAL_NAIVE_SQL = (
    "WITH "
    + PANEL_CTES
    + """,
n AS (SELECT series_id, count(*) AS n, max(ts) AS last_ts FROM train GROUP BY series_id HAVING count(*) >= 12),
steps AS (SELECT range::INT AS step FROM range(1, (SELECT count(*) - max(n_train) + 1 FROM spine, months)))
SELECT n.series_id, steps.step, (n.last_ts + to_months(steps.step))::DATE AS ts, tr.y AS yhat
FROM n CROSS JOIN steps
JOIN train tr ON tr.series_id = n.series_id AND tr.t = n.n - 12 + (steps.step - 1) % 12
"""
)


SEASONAL_NAIVE_RESIDUALS_SQL = (
    "WITH "
    + PANEL_CTES
    + """
SELECT a.series_id, a.t, a.ts, a.y - b.y AS e
FROM train a JOIN train b ON b.series_id = a.series_id AND b.t = a.t - 12
"""
)


def naive_backtest(spark: SparkSession, folder: str, period: int = 12) -> DataFrame:
    """How well last year's pattern predicts each series: seasonal naive scored on the test months."""
    from almanac.operators.forecast import seasonal_naive as naive
    from almanac.operators.evaluate import score_forecasts

    built = panel(spark, folder)
    forecast, _ = naive(built.train, built.calendar.n_test, period)
    return score_forecasts(forecast, built.test, ["series_id"])


NAIVE_BACKTEST_SQL = (
    "WITH "
    + PANEL_CTES
    + """,
n AS (SELECT series_id, count(*) AS n, max(ts) AS last_ts FROM train GROUP BY series_id HAVING count(*) >= 12),
steps AS (SELECT range::INT AS step FROM range(1, (SELECT count(*) - max(n_train) + 1 FROM spine, months))),
fc AS (
  SELECT n.series_id, (n.last_ts + to_months(steps.step))::DATE AS ts, tr.y AS yhat
  FROM n CROSS JOIN steps
  JOIN train tr ON tr.series_id = n.series_id AND tr.t = n.n - 12 + (steps.step - 1) % 12
),
test AS (SELECT p.* FROM panel p, months WHERE p.t >= months.n_train)
SELECT fc.series_id, count(*)::INT AS n, avg(abs(test.y - fc.yhat)) AS mae,
       sqrt(avg((test.y - fc.yhat) * (test.y - fc.yhat))) AS rmse
FROM fc JOIN test ON test.series_id = fc.series_id AND test.ts = fc.ts
GROUP BY fc.series_id
"""
)


def coefficient_of_variation(spark: SparkSession, folder: str) -> DataFrame:
    """Sample sd over mean of each untransformed training series."""
    from almanac.operators.evaluate import coefficient_of_variation as cv

    return cv(panel(spark, folder).train)


COEFFICIENT_OF_VARIATION_SQL = (
    "WITH "
    + PANEL_CTES
    + """
SELECT series_id, CASE WHEN avg(y) <> 0 AND count(*) > 1 THEN stddev_samp(y) / avg(y) END AS cv
FROM train GROUP BY series_id
"""
)


def slugify(spark: SparkSession, folder: str) -> DataFrame:
    """A file-safe slug of each distinct country name."""
    from almanac.functions.text import slug

    facts = arrivals(spark, folder)
    names = facts.select("country").filter(F.col("country").isNotNull()).distinct()
    return names.select("country", slug("country").alias("slug"))


def measure_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Facts as ``ts, y`` with the measure cleaned (NaN as NULL)."""
    facts = arrivals(spark, folder)
    return facts.select(month_start("year", "month_no").alias("ts"), clean_measure("travellers").alias("y"))


# Slugs of the distinct countries: accents stripped (decomposed, combining marks dropped), white space as "_".
SLUGIFY_SQL = """
SELECT DISTINCT country, regexp_replace(strip_accents(country), '\\p{Zs}', '_', 'g') AS slug
FROM arrivals WHERE country IS NOT NULL
"""
