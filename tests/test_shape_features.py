"""The 22 shape features: independent recomputations, known answers and the Spark-expression versions."""

import math
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from almanac.operators import shape_features as SF
from almanac.plans import diagnostics


def _series(n=147, seed=5):
    rng = np.random.default_rng(seed)
    t = np.arange(n)
    return 100 + 0.3 * t + 20 * np.sin(2 * math.pi * t / 12) + rng.normal(0, 4, n)


def test_autocorrelations_match_the_direct_sums():
    y = _series()
    e = y - y.mean()
    direct = np.array([np.sum(e[k:] * e[: len(e) - k]) for k in range(len(e))]) / np.sum(e * e)
    assert np.allclose(SF.autocorrelations(y), direct, atol=1e-12)


def test_histogram_mode_matches_numpy_histogram():
    x = SF.zscore(_series())
    for bins in (5, 10):
        counts, edges = np.histogram(x, bins=bins)
        centres = (edges[:-1] + edges[1:]) / 2
        assert SF.histogram_mode(x, bins) == pytest.approx(centres[counts == counts.max()].mean())


def test_motif_entropy_matches_counted_pairs():
    x = SF.zscore(_series())
    s = np.sort(x)
    n = len(x)
    cut = [np.interp(n * q - 0.5, np.arange(n), s) for q in (1 / 3, 2 / 3)]
    labels = np.digitize(x, cut, right=True)
    pairs = Counter(zip(labels[:-1], labels[1:]))
    p = np.array(list(pairs.values())) / (n - 1)
    assert SF.motif_three_quantile_hh(x) == pytest.approx(-np.sum(p * np.log(p)))


def test_periodogram_features_match_a_direct_transform():
    x = SF.zscore(_series())
    n = len(x)
    nfft = 256
    e = np.concatenate([x - x.mean(), np.zeros(nfft - n)])
    k = np.arange(nfft // 2 + 1)
    power = np.abs(np.exp(-2j * math.pi * np.outer(k, np.arange(nfft)) / nfft) @ e) ** 2 / n
    power[1:-1] *= 2
    sw = power / (2 * SF.SPECTRAL_PI)
    w = 2 * SF.SPECTRAL_PI * k / nfft
    assert SF.welch_rect_area_5_1(x) == pytest.approx(sw[: len(sw) // 5].sum() * w[1])
    cs = np.cumsum(sw)
    assert SF.welch_rect_centroid(x) == pytest.approx(w[np.argmax(cs > cs[-1] / 2)])


def test_yearly_cycle_known_answers():
    t = np.arange(144)
    x = SF.zscore(np.sin(2 * math.pi * t / 12))
    assert SF.first_min_ac(x) == 6
    assert SF.periodicity_wang(x) == 11
    assert SF.pnn40(x) == 1.0
    # 145 points give 144 differences, twelve whole cycles, whose cubes cancel
    whole = SF.zscore(np.sin(2 * math.pi * np.arange(145) / 12))
    assert SF.trev_1_num(whole) == pytest.approx(0.0, abs=1e-9)
    assert SF.welch_rect_centroid(x) == pytest.approx(2 * SF.SPECTRAL_PI * 21 / 256)


def test_binary_stretches_count_gaps_between_breaks():
    # above the mean for 4 points, then below: the stretch spans the gap between two breaks
    y = np.array([0, 5, 5, 5, 5, 0, 0, 5, 0, 0], dtype=float)
    assert SF.binary_mean_longstretch1(y) == 5
    # four falls from the start break at the first rise: a gap of 4 positions
    falling = np.array([5, 4, 3, 2, 1, 2, 3, 2, 1, 0], dtype=float)
    assert SF.binary_diff_longstretch0(falling) == 4


def test_outlier_include_is_zero_for_a_constant_series():
    assert SF.outlier_include_mdrmd(np.ones(20), 1) == 0.0


def test_constant_series_gives_undefined_features():
    out = SF.all_features(np.full(30, 7.0))
    assert len(out) == 22 and all(math.isnan(v) for v in out.values())


def test_spline_trend_is_exact_on_a_cubic():
    x = np.arange(40, dtype=float)
    y = 0.001 * x**3 - 0.05 * x**2 + x + 3
    assert np.allclose(SF._spline_trend(y), y, atol=1e-8)


def test_kernel_agrees_with_spark_expressions(spark, small):
    got = diagnostics.series_features(spark, small).toPandas()
    assert got.groupby("series_id").size().eq(22).all()
    wide = got.pivot(index="series_id", columns="feature", values="value")
    checks = [
        (diagnostics.feature_trev, "value", "CO_trev_1_num"),
        (diagnostics.feature_pnn40, "value", "MD_hrv_classic_pnn40"),
        (diagnostics.feature_mean3_stderr, "value", "FC_LocalSimple_mean3_stderr"),
        (diagnostics.feature_histogram_mode, "mode_5", "DN_HistogramMode_5"),
        (diagnostics.feature_histogram_mode, "mode_10", "DN_HistogramMode_10"),
    ]
    for job, col, name in checks:
        native = job(spark, small).toPandas().set_index("series_id")[col]
        both = pd.concat([native.rename("native"), wide[name].rename("kernel")], axis=1, join="inner")
        assert len(both) == len(wide)
        for a, b in zip(both["native"], both["kernel"]):
            if a is None or pd.isna(a):
                assert pd.isna(b)
            else:
                assert a == pytest.approx(b, rel=1e-9, abs=1e-12), name


@pytest.mark.parametrize("folder_name", ["sf0.001", "odd"])
def test_expression_features_agree_with_the_kernel(spark, data_dir, folder_name):
    import os

    folder = os.path.join(data_dir, folder_name)
    kernel = diagnostics.series_features(spark, folder).toPandas()
    native = diagnostics.series_features_native(spark, folder).toPandas()
    assert native["feature"].nunique() == 8
    both = native.merge(kernel, on=["series_id", "feature"], suffixes=("_n", "_k"))
    assert len(both) == len(native)
    for r in both.itertuples(index=False):
        if pd.isna(r.value_n):
            # NULL natively only where the kernel is undefined or the crossing lies beyond lag 40
            assert pd.isna(r.value_k) or r.feature in ("CO_f1ecac", "CO_FirstMin_ac", "FC_LocalSimple_mean1_tauresrat")
        else:
            assert r.value_n == pytest.approx(r.value_k, rel=1e-9, abs=1e-12), (r.series_id, r.feature)
