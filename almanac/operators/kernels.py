"""Per-series numeric kernels run on the executors.

Recursive or iterative statistics (unit-root tests, partial
autocorrelations, fitted smoothing models) do not map onto column
expressions. They run here as NumPy functions applied per series with
``groupBy("series_id").applyInPandas``: Spark shuffles the panel by series
and each task sees whole series, one at a time. A series is bounded by the
calendar length, never by the fact table. A kernel that fails on one
series returns a row with ``status`` set and leaves the others untouched.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame


def per_series(df: DataFrame, kernel, schema: str, cols=("t", "y"), key: str = "series_id", **params) -> DataFrame:
    """Run ``kernel(key_value, values_by_column) -> list[dict]`` once per series.

    Rows reach the kernel sorted by the first of ``cols``.
    """
    names = field_names(schema)

    def apply(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(cols[0])
        k = pdf[key].iloc[0]
        arrays = {c: pdf[c].to_numpy() for c in cols}
        try:
            rows = kernel(k, arrays, **params)
        except (ValueError, FloatingPointError, np.linalg.LinAlgError, ZeroDivisionError) as exc:
            rows = [{key: k, "status": f"failed: {type(exc).__name__}"}]
        out = pd.DataFrame(rows, columns=names)
        return out

    return df.select(key, *cols).groupBy(key).applyInPandas(apply, schema)


def field_names(schema: str) -> list[str]:
    """Top-level field names of a DDL schema string (commas inside ``<...>`` ignored)."""
    names, depth, start = [], 0, 0
    for i, ch in enumerate(schema + ","):
        if ch == "<":
            depth += 1
        elif ch == ">":
            depth -= 1
        elif ch == "," and depth == 0:
            names.append(schema[start:i].strip().split(" ")[0])
            start = i + 1
    return names


# ---------------------------------------------------------------- statistics


def norm_cdf(x: float) -> float:
    return 0.5 * (1.0 + math.erf(x / math.sqrt(2.0)))


def autocovariances(e: np.ndarray, max_lag: int) -> np.ndarray:
    n = len(e)
    return np.array([np.dot(e[i:], e[: n - i]) / n for i in range(max_lag + 1)])


# KPSS critical points for the level (c) and trend (ct) forms: p-values and statistics.
KPSS_P = [0.10, 0.05, 0.025, 0.01]
KPSS_CRIT = {"c": [0.347, 0.463, 0.574, 0.739], "ct": [0.119, 0.146, 0.176, 0.216]}


def kpss(y: np.ndarray, regression: str = "c"):
    """KPSS statistic with the Hobijn et al. automatic bandwidth.

    Returns ``(stat, lags, p, saturated)``; NULLs (None) for a constant series.
    """
    n = len(y)
    if n < 2 or np.all(y == y[0]):
        return None, None, None, None
    t = np.arange(n, dtype=float)
    if regression == "ct":
        beta = np.polyfit(t, y, 1)
        e = y - np.polyval(beta, t)
    else:
        e = y - y.mean()
    m = int(math.floor(n ** (2.0 / 9.0)))
    g = autocovariances(e, min(m, n - 1))
    s0 = g[0] + 2 * g[1:].sum()
    s1 = 2 * sum(i * g[i] for i in range(1, len(g)))
    if s0 == 0:
        lags = 0
    else:
        lags = min(n - 1, int(math.floor(1.1447 * ((s1 / s0) ** 2 * n) ** (1.0 / 3.0))))
    gl = autocovariances(e, lags)
    s2 = gl[0] + 2 * sum((1 - i / (lags + 1)) * gl[i] for i in range(1, lags + 1))
    if s2 <= 0:
        return None, lags, None, None
    stat = float(np.sum(np.cumsum(e) ** 2) / (n * n * s2))
    crit = KPSS_CRIT[regression]
    saturated = stat < crit[0] or stat > crit[-1]
    p = float(np.interp(stat, crit, KPSS_P))
    return stat, lags, p, saturated


def kpss_text(p, saturated, crit_low=0.10, crit_high=0.01):
    if p is None:
        return None
    if saturated and p >= crit_low:
        return ">0.1"
    if saturated and p <= crit_high:
        return "<0.01"
    return f"{p:.4f}"


def _ols(X: np.ndarray, y: np.ndarray):
    beta, *_ = np.linalg.lstsq(X, y, rcond=None)
    resid = y - X @ beta
    ssr = float(resid @ resid)
    nobs, k = X.shape
    llf = -nobs / 2.0 * (math.log(2 * math.pi) + math.log(ssr / nobs) + 1) if ssr > 0 else float("inf")
    return beta, resid, ssr, llf, k


def _adf_design(y: np.ndarray, lags: int, start: int):
    dy = np.diff(y)
    rows = range(start, len(dy))
    cols = [np.ones(len(rows)), y[start : len(dy)]]
    for j in range(1, lags + 1):
        cols.append(dy[start - j : len(dy) - j])
    return np.column_stack(cols), dy[start:]


# MacKinnon (1994) approximate p-value coefficients for a unit root with a constant.
ADF_SMALLP = [2.1659, 1.4412, 0.038269]
ADF_LARGEP = [1.7339, 0.93202, -0.12745, -0.010368]
ADF_TAU_STAR, ADF_TAU_MIN, ADF_TAU_MAX = -1.61, -18.83, 2.74


def adf_pvalue(tau: float) -> float:
    if tau > ADF_TAU_MAX:
        return 1.0
    if tau < ADF_TAU_MIN:
        return 0.0
    coef = ADF_SMALLP if tau <= ADF_TAU_STAR else ADF_LARGEP
    return norm_cdf(sum(c * tau**i for i, c in enumerate(coef)))


def adf(y: np.ndarray):
    """Augmented Dickey-Fuller with a constant, lag order by AIC on a common sample.

    Returns ``(stat, p, lags, nobs)``; None values when the series is too
    short or constant.
    """
    n = len(y)
    if n < 6 or np.all(y == y[0]):
        return None, None, None, None
    maxlag = int(math.ceil(12.0 * (n / 100.0) ** 0.25))
    maxlag = max(0, min(n // 2 - 2, maxlag))
    best = None
    for lags in range(maxlag + 1):
        X, target = _adf_design(y, lags, maxlag)
        if len(target) <= X.shape[1]:
            continue
        _, _, ssr, llf, k = _ols(X, target)
        aic = -2 * llf + 2 * k
        if best is None or aic < best[0]:
            best = (aic, lags)
    if best is None:
        return None, None, None, None
    lags = best[1]
    X, target = _adf_design(y, lags, lags)
    beta, resid, ssr, _, k = _ols(X, target)
    dof = len(target) - k
    if dof <= 0 or ssr <= 0:
        return None, None, lags, len(target)
    sigma2 = ssr / dof
    cov = sigma2 * np.linalg.pinv(X.T @ X)
    tau = float(beta[1] / math.sqrt(cov[1, 1]))
    return tau, adf_pvalue(tau), lags, len(target)


def acf_values(x: np.ndarray, max_lag: int) -> np.ndarray:
    e = x - x.mean()
    s0 = float(e @ e)
    n = len(x)
    return np.array([float(e[k:] @ e[: n - k]) / s0 for k in range(max_lag + 1)])


def pacf_durbin_levinson(r: np.ndarray, max_lag: int) -> np.ndarray:
    """Partial autocorrelations 1..max_lag from autocorrelations r[0..max_lag]."""
    out = np.zeros(max_lag)
    phi = np.zeros(max_lag + 1)
    v = 1.0
    for k in range(1, max_lag + 1):
        acc = r[k] - sum(phi[j] * r[k - j] for j in range(1, k))
        a = acc / v if v != 0 else float("nan")
        new = phi.copy()
        new[k] = a
        for j in range(1, k):
            new[j] = phi[j] - a * phi[k - j]
        phi = new
        v = v * (1 - a * a)
        out[k - 1] = a
    return out


def difference(x: np.ndarray, d: int, seasonal_d: int, period: int = 12) -> np.ndarray:
    for _ in range(seasonal_d):
        x = x[period:] - x[:-period]
    for _ in range(d):
        x = np.diff(x)
    return x


def joint_test(x: np.ndarray, alpha: float = 0.05):
    stat, p_adf, _, _ = adf(x)
    kstat, _, p_kpss, saturated = kpss(x)
    both = None
    if p_adf is not None and p_kpss is not None:
        both = bool(p_adf < alpha and p_kpss > alpha)
    return p_adf, p_kpss, saturated, both
