"""Composite jobs: the table profile, the per-series diagnosis, the forecast panel and the backtest.

Each composes the single-purpose jobs into one result table, so a team can
run one job per stage and store its output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from almanac.operators import fits as FT
from almanac.operators import profile as A
from almanac.operators.quantiles import exact_quantiles
from almanac.plans import diagnostics, evaluation, forecasting, neural
from almanac.plans.common import arrivals, write_table


def _long(df: DataFrame, section: str, item: str | F.Column, value: str, detail=None) -> DataFrame:
    item_col = F.lit(item) if isinstance(item, str) else item
    detail_col = F.lit(None).cast("string") if detail is None else detail
    return df.select(
        F.lit(section).alias("section"),
        item_col.cast("string").alias("item"),
        F.col(value).cast("double").alias("value"),
        detail_col.cast("string").alias("detail"),
    )


def _wide(df: DataFrame, section: str, columns) -> DataFrame:
    pairs = F.array(*[F.struct(F.lit(c).alias("item"), F.col(c).cast("double").alias("value")) for c in columns])
    return df.select(F.lit(section).alias("section"), F.inline(pairs)).select(
        "section", "item", "value", F.lit(None).cast("string").alias("detail")
    )


def profile_report(spark: SparkSession, folder: str) -> DataFrame:
    """The whole data-quality and descriptive profile of the arrivals table as long rows.

    Columns: section, item, value, detail. Sections: shape, nulls,
    duplicates, zeros, outliers, describe, rows_per_year, mode_shares,
    top_countries, break, repeated_keys, sentinel, shock_impact, log_histogram,
    monthly_totals.
    """
    facts = arrivals(spark, folder)
    # The one-row sections share a single aggregate, i.e. one scan of the facts; the
    # quartiles are narrowed once for both the description and the Tukey fence. The break
    # evidence's category sums join that aggregate; its distinct member counts come from the
    # grouping-sets pass below (a distinct count here would make Spark expand every row for
    # all the other aggregates too).
    cut_year = 2023
    shape, nulls, zeros = A.table_shape_part(facts), A.null_counts_part(facts), A.zero_negative_part()
    sentinel, impact = A.sentinel_part(), A.base_year_impact_part()
    moments, bounds = A.moments_part(), A.log_bounds_part()
    fused = [shape, nulls, zeros, sentinel, impact, moments, bounds]
    wide_df = facts.agg(*[a for part in fused for a in part.aggs], *A.break_category_sums(cut_year))
    row = wide_df.first()
    wide = spark.createDataFrame([row], wide_df.schema)
    stats = A.moments_of(row)
    # Rows per year and monthly totals share one grouping by (year, month number); the mode
    # shares and the top countries share one grouping-sets pass. Both results are small and
    # written once, since each section would otherwise prune them differently and rescan.
    counts = write_table(spark, A.year_month_counts(facts), "profile-months")
    dims = ["entry_mode", "country", "after_cut"]
    sided = facts.withColumn("after_cut", F.col("year") >= cut_year)
    sets = write_table(spark, A.dimension_member_sums(sided, dims, extra_sets=[["country", "after_cut"]]), "profile-members")
    totals = A.member_totals_by_dimension(sets, dims)
    # The (country, side) set has only entry_mode absent: grouping id 0b100.
    sides = sets.filter((F.col("gid") == 4) & F.col("country").isNotNull() & F.col("after_cut").isNotNull())
    brk_row = sides.agg(
        F.count_if(~F.col("after_cut")).cast("long").alias("countries_before"),
        F.count_if(F.col("after_cut")).cast("long").alias("countries_after"),
    ).select(
        "countries_before",
        "countries_after",
        F.lit(row["br_prior"]).cast("double").alias("viajero_prior"),
        F.lit(row["br_cut"]).cast("double").alias("viajero_cut"),
    )
    q25, median, q75 = exact_quantiles(A.measure_values(facts), "x", [0.25, 0.5, 0.75], stats=stats)
    parts = [
        _wide(shape.finish(wide), "shape", ["rows", "columns", "source_columns"]),
        _long(nulls.finish(wide), "nulls", F.col("column_name"), "missing"),
        _wide(A.exact_duplicates(facts), "duplicates", ["duplicate_rows", "groups"]),
        _wide(zeros.finish(wide), "zeros", ["zeros", "pct_zeros", "negatives"]),
        _wide(A.tukey_outliers(facts, quartiles=(q25, q75)), "outliers", ["q1", "q3", "fence", "outliers", "pct_outliers"]),
        _wide(A.describe_measure(facts, stats=stats, quartiles=(q25, median, q75)), "describe",
              ["n", "mean", "sd", "min", "q25", "median", "q75", "max"]),
        _long(A.rows_per_year_of(counts), "rows_per_year", F.col("year"), "rows"),
        _long(A.shares_of(totals["entry_mode"]), "mode_shares", F.col("member"), "total",
              F.format_string("pct=%.6f rank=%d", F.col("pct"), F.col("rank"))),
        _long(A.shares_of(totals["country"]).filter(F.col("rank") <= 3), "top_countries", F.col("member"), "total",
              F.format_string("pct=%.6f rank=%d", F.col("pct"), F.col("rank"))),
        _wide(brk_row, "break",
              ["countries_before", "countries_after", "viajero_prior", "viajero_cut"]),
        _wide(A.repeated_keys(facts), "repeated_keys", ["repeated_combinations", "rows_in_repeated"]),
        _long(sentinel.finish(wide), "sentinel", "rows", "rows", F.array_join(F.col("years").cast("array<string>"), ",")),
        _long(impact.finish(wide), "shock_impact", F.col("year"), "pct"),
        _long(A.log_histogram(spark, facts, 50, bounds=(row["lh_lo"], row["lh_hi"])), "log_histogram", F.col("bin"), "count",
              F.format_string("[%.6f, %.6f)", F.col("lower"), F.col("upper"))),
        _long(A.period_totals_of(counts), "monthly_totals", F.date_format("month", "yyyy-MM"), "total",
              F.format_string("comparable=%.6f", F.col("comparable"))),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def diagnose_panel(spark: SparkSession, folder: str) -> DataFrame:
    """Per series: variance check and transform, shape metrics, integration orders and unit-root tests."""
    ids = diagnostics._ids(spark, folder)
    var = diagnostics.variance_check(spark, folder).select("series_id", "corr_pre", "corr_all", "needs_transform")
    tr = diagnostics.auto_transform(spark, folder).select("series_id", "transform", "corr_after", "reason")
    shape = diagnostics.shape_metrics(spark, folder).select(
        "series_id", F.col("ok").alias("decomposed"), F.col("strength").alias("strength_level"),
        "slope", "pct_slope", "trend_sign",
    )
    seas = diagnostics.seasonal_order(spark, folder).select(
        "series_id", F.col("strength").alias("strength_transformed"), "seasonal_d"
    )
    # The order search (a per-series kernel) runs once; orders and trace both read its rows.
    decided = write_table(spark, diagnostics.decided_orders(spark, folder), "decided-orders")
    orders = diagnostics.integration_orders_of(decided).select(
        "series_id", "d", F.col("stationary").alias("stationary_final"), "operator"
    )
    trace = decided.select(
        "series_id", F.element_at("trace", -1).alias("last")
    ).select("series_id", F.col("last.adf_p").alias("adf_p_final"), F.col("last.kpss_p").alias("kpss_p_final"))
    kpss = diagnostics.kpss_test(spark, folder).select("series_id", F.col("p").alias("kpss_p_level"))
    adf = diagnostics.adf_test(spark, folder).select("series_id", F.col("p").alias("adf_p_level"))
    out = ids
    for part in (var, tr, shape, seas, orders, trace, kpss, adf):
        out = out.join(part, "series_id", "left")
    return out


def forecast_panel(spark: SparkSession, folder: str) -> DataFrame:
    """Per series and model: fitted on training months, forecast over the test months, diagnosed.

    Classical fits come from the all-model job; network fits from the
    configuration sweep. Each gets its Ljung-Box test on the model-scale
    residuals.
    """
    fits = forecasting.fit_all_models(spark, folder).unionByName(neural.network_fits(spark, folder))
    lb = FT.ljung_box(fits.withColumn("fit", F.concat_ws("|", "series_id", "model")), key="fit", keep=[])
    return fits.withColumn("fit", F.concat_ws("|", "series_id", "model")).join(
        lb.select("fit", F.col("q").alias("lb_q"), F.col("p").alias("lb_p"), F.col("independent").alias("lb_independent")),
        "fit",
        "left",
    ).drop("fit")


def backtest_report(spark: SparkSession, folder: str) -> DataFrame:
    """Leaderboard of the latest stored fits with the winner, baseline and exclusion per series."""
    board = evaluation.leaderboard(spark, folder)
    win = evaluation.pick_winner(spark, folder).select("series_key", "winner", "excluded")
    base = evaluation.baseline_check(spark, folder).select("series_key", "naive_holds")
    out = board.join(win, "series_key", "left").join(base, "series_key", "left")
    return out.select(*board.columns, (F.col("model") == F.col("winner")).alias("is_winner"), "winner", "excluded",
                      "naive_holds")
