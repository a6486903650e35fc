"""Stationarity statistics as Spark expressions over each series' ordered values.

A series is bounded by the calendar (one value per month), so its values
are gathered into one ordered array per series and every statistic is a
higher-order array expression inside that row: no Python worker, and the
whole computation stays in generated code.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from almanac.operators.kernels import KPSS_CRIT, KPSS_P


def ordered_values(series: DataFrame, key: str = "series_id", t: str = "t", y: str = "y") -> DataFrame:
    """``key, ys``: each series' values as an array ordered by ``t``."""
    return series.groupBy(key).agg(
        F.transform(F.array_sort(F.collect_list(F.struct(F.col(t).alias("t"), F.col(y).alias("y")))), lambda s: s["y"]).alias("ys")
    )


def _autocovariances(e: str, n: str, upto: str) -> str:
    """SQL for [γ_0 .. γ_upto] with γ_i = Σ_{t>=i} e_t·e_(t−i) / n."""
    return (
        f"transform(sequence(0, {upto}), i -> "
        f"aggregate(sequence(i, {n} - 1), 0D, (acc, j) -> acc + {e}[j] * {e}[j - i]) / {n})"
    )


def _interpolate(x: str, xs, ps) -> str:
    """SQL for linear interpolation of ``x`` through (xs, ps), clamped at both ends."""
    parts = [f"WHEN {x} <= {xs[0]} THEN {ps[0]}D"]
    for (x0, p0), (x1, p1) in zip(zip(xs, ps), zip(xs[1:], ps[1:])):
        parts.append(f"WHEN {x} <= {x1} THEN {p0}D + ({x} - {x0}) * ({p1}D - {p0}D) / ({x1} - {x0})")
    parts.append(f"ELSE {ps[-1]}D")
    return "CASE " + " ".join(parts) + " END"


def kpss_level(series: DataFrame, key: str = "series_id", alpha: float = 0.05) -> DataFrame:
    """KPSS level-stationarity test per series with the Hobijn et al. automatic bandwidth.

    e = y − mean; the bandwidth L = min(n − 1, floor(1.1447·((s1/s0)²·n)^(1/3))) from the
    autocovariances up to floor(n^(2/9)); s² is the Bartlett-weighted long-run variance and the
    statistic Σ cumsum(e)² / (n²·s²). The p-value interpolates the level-case table, clamped
    (``saturated``). Constant or one-point series give NULLs; a non-positive s² keeps only lags.
    """
    crit = KPSS_CRIT["c"]
    staged = (
        ordered_values(series, key)
        .selectExpr(key, "ys", "size(ys) AS n")
        .selectExpr(
            key,
            "n",
            "n < 2 OR array_max(ys) = array_min(ys) AS flat",
            "transform(ys, v -> v - aggregate(ys, 0D, (a, x) -> a + x) / n) AS e",
        )
        .selectExpr(key, "n", "flat", "e", "least(CAST(floor(pow(n, 2.0D / 9.0D)) AS INT), n - 1) AS m")
        .selectExpr(key, "n", "flat", "e", "m", f"{_autocovariances('e', 'n', 'greatest(m, 0)')} AS g")
        .selectExpr(
            key,
            "n",
            "flat",
            "e",
            "g[0] + 2 * aggregate(filter(sequence(0, greatest(m, 0)), i -> i >= 1), 0D, (a, i) -> a + g[i]) AS s0",
            "2 * aggregate(filter(sequence(0, greatest(m, 0)), i -> i >= 1), 0D, (a, i) -> a + i * g[i]) AS s1",
        )
        .selectExpr(
            key,
            "n",
            "flat",
            "e",
            "CASE WHEN s0 = 0 THEN 0 "
            "ELSE least(n - 1, CAST(floor(1.1447D * pow(pow(s1 / s0, 2) * n, 1.0D / 3.0D)) AS INT)) END AS lags",
        )
        .selectExpr(key, "n", "flat", "e", "lags", f"{_autocovariances('e', 'n', 'greatest(lags, 0)')} AS gl")
        .selectExpr(
            key,
            "n",
            "flat",
            "lags",
            "gl[0] + 2 * aggregate(filter(sequence(0, greatest(lags, 0)), i -> i >= 1), 0D, "
            "(a, i) -> a + (1 - i / (lags + 1)) * gl[i]) AS s2",
            "aggregate(e, named_struct('c', 0D, 's', 0D), "
            "(acc, v) -> named_struct('c', acc.c + v, 's', acc.s + (acc.c + v) * (acc.c + v)), acc -> acc.s) AS cum2",
        )
        .selectExpr(
            key,
            "flat",
            "lags",
            "CASE WHEN NOT flat AND s2 > 0 THEN cum2 / (CAST(n AS DOUBLE) * n * s2) END AS stat",
        )
    )
    p = _interpolate("stat", crit, KPSS_P)
    return staged.selectExpr(
        key,
        "stat",
        "CASE WHEN NOT flat THEN lags END AS lags",
        f"CASE WHEN stat IS NOT NULL THEN {p} END AS p",
        f"CASE WHEN stat IS NOT NULL THEN stat < {crit[0]} OR stat > {crit[-1]} END AS saturated",
    ).selectExpr(
        key,
        "stat",
        "CAST(lags AS INT) AS lags",
        "p",
        "saturated",
        f"p > {alpha} AS stationary",
        "CASE WHEN p IS NULL THEN NULL "
        f"WHEN saturated AND p >= {KPSS_P[0]} THEN '>0.1' "
        f"WHEN saturated AND p <= {KPSS_P[-1]} THEN '<0.01' "
        "ELSE format_string('%.4f', p) END AS p_text",
    )


def _bind(value: str, name: str, body: str) -> str:
    """SQL evaluating ``value`` once and using it as ``name`` inside ``body``.

    Keeps the optimiser from inlining an array-valued column into a lambda,
    where it would be recomputed on every access.
    """
    return f"transform(array({value}), {name} -> {body})[0]"


def pacf_yule_walker(series: DataFrame, key: str = "series_id", value: str = "w", max_lags: int = 36) -> DataFrame:
    """Partial autocorrelations by the Durbin-Levinson recursion, per series: ``key, lag, pacf, band``.

    r_k = Σ e_t·e_(t−k) / Σ e² with e centred on the series mean; lags 1 to
    min(max_lags, max(1, n div 2 − 1)); band = 1.96 / sqrt(n). The recursion runs as
    one ``aggregate`` over the lags carrying (coefficients, innovation variance, outputs).
    A constant or one-point series gives NULLs.
    """
    ordered = series.groupBy(key).agg(
        F.transform(
            F.array_sort(F.collect_list(F.struct(F.col("t").alias("t"), F.col(value).alias("y")))),
            lambda s: F.coalesce(s["y"], F.lit(float("nan"))),
        ).alias("x")
    )
    # The coefficient a_k is bound once per lag, like the arrays below.
    step = (
        "CASE WHEN s.v != 0 THEN (r[k] - aggregate(filter(sequence(0, k - 1), j -> j >= 1), 0D, "
        "(acc, j) -> acc + s.phi[j] * r[k - j])) / s.v ELSE CAST('NaN' AS DOUBLE) END"
    )
    rec = (
        "aggregate(sequence(1, lags), "
        "named_struct('phi', array_repeat(0D, lags + 1), 'v', 1D, 'out', CAST(array() AS ARRAY<DOUBLE>)), "
        "(s, k) -> "
        + _bind(
            step,
            "a",
            "named_struct("
            "'phi', transform(sequence(0, lags), j -> CASE WHEN j = k THEN a "
            "WHEN j >= 1 AND j < k THEN s.phi[j] - a * s.phi[k - j] ELSE s.phi[j] END), "
            "'v', s.v * (1 - a * a), "
            "'out', concat(s.out, array(a)))",
        )
        + ", s -> s.out)"
    )
    acf = "transform(sequence(0, lags), k -> aggregate(sequence(k, n - 1), 0D, (a, t) -> a + e[t] * e[t - k]) / ss)"
    pacf = _bind(
        "aggregate(x, 0D, (a, y) -> a + y) / n",
        "mu",
        _bind("transform(x, v -> v - mu)", "e", _bind("aggregate(e, 0D, (a, v) -> a + v * v)", "ss", _bind(acf, "r", rec))),
    )
    return (
        ordered.selectExpr(
            key,
            "x",
            "size(x) AS n",
            "CAST(least(%d, greatest(1, size(x) div 2 - 1)) AS INT) AS lags" % max_lags,
            "size(x) < 2 OR (array_max(x) = array_min(x) AND NOT exists(x, v -> isnan(v))) AS flat",
        )
        .selectExpr(
            key,
            "1.96D / sqrt(n) AS band",
            f"CASE WHEN flat THEN array_repeat(CAST(NULL AS DOUBLE), lags) ELSE {pacf} END AS p",
        )
        .selectExpr(key, "posexplode(p) AS (pos, pacf)", "band")
        .selectExpr(key, "CAST(pos + 1 AS INT) AS lag", "pacf", "band")
    )
