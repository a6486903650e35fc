"""The KPSS test as array expressions agrees with the NumPy kernel, edge series included."""

import math

import numpy as np
import pytest

from almanac.operators import kernels as K
from almanac.operators import stationarity as ST
from almanac.plans import diagnostics


def _series():
    rng = np.random.default_rng(7)
    return {
        "one": [5.0],
        "two": [1.0, 2.0],
        "constant": [3.0] * 30,
        "trend": list(np.arange(60, dtype=float)),
        "walk": list(np.cumsum(rng.normal(size=150))),
        "noise": list(rng.normal(size=147)),
        "alternating": [(-1.0) ** i for i in range(40)],
        "spike": [0.0] * 20 + [100.0] + [0.0] * 20,
    }


def _kernel_row(ys):
    stat, lags, p, sat = K.kpss(np.asarray(ys, dtype=float))
    return {"stat": stat, "lags": lags, "p": p, "saturated": sat,
            "stationary": None if p is None else bool(p > 0.05), "p_text": K.kpss_text(p, sat)}


def _same(a, b):
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
    return a == b


def test_made_up_series_match_the_kernel(spark):
    rows = [(k, t, float(v)) for k, ys in _series().items() for t, v in enumerate(ys)]
    df = spark.createDataFrame(rows, "series_id string, t int, y double")
    got = {r["series_id"]: r.asDict() for r in ST.kpss_level(df).collect()}
    for key, ys in _series().items():
        want = _kernel_row(ys)
        for c, v in want.items():
            assert _same(got[key][c], v), (key, c, got[key][c], v)


@pytest.mark.parametrize("which", ["small", "odd"])
def test_panel_series_match_the_kernel(spark, which, request):
    folder = request.getfixturevalue(which)
    train = diagnostics._train(spark, folder).toPandas()
    got = {r["series_id"]: r.asDict() for r in diagnostics.kpss_test(spark, folder).collect()}
    for key, g in train.groupby("series_id"):
        want = _kernel_row(g.sort_values("t")["y"].to_numpy())
        for c, v in want.items():
            assert _same(got[key][c], v), (key, c)


def _kernel_pacf(xs):
    x = np.asarray(xs, dtype=float)
    n = len(x)
    lags = min(36, max(1, n // 2 - 1))
    if n < 2 or x.max() == x.min():
        return [None] * lags
    return list(K.pacf_durbin_levinson(K.acf_values(x, lags), lags))


def test_pacf_matches_the_recursion_in_numpy(spark):
    rows = [(k, t, float(v)) for k, ys in _series().items() for t, v in enumerate(ys)]
    df = spark.createDataFrame(rows, "series_id string, t int, w double")
    got = {}
    for r in ST.pacf_yule_walker(df).collect():
        got.setdefault(r["series_id"], {})[r["lag"]] = (r["pacf"], r["band"])
    for key, ys in _series().items():
        want = _kernel_pacf(ys)
        assert sorted(got[key]) == list(range(1, len(want) + 1)), key
        for lag, w in enumerate(want, start=1):
            p, band = got[key][lag]
            assert _same(p, None if w is None else float(w)), (key, lag, p, w)
            assert math.isclose(band, 1.96 / math.sqrt(len(ys))), key
