"""The 22 canonical time-series shape features (Lubba et al., 2019) of one series.

Every feature is computed on the series z-scored with its sample standard
deviation; a constant or undefined series gives NaN for all of them. The
functions follow the published definitions, including their conventions:
autocorrelations are the biased estimates normalised by lag 0, positions
such as the first autocorrelation minimum are zero-based where the
definition says so, and the spectrum is a single rectangular-window
periodogram zero-padded to the next power of two.

These run per series inside ``applyInPandas``; a series is bounded by the
calendar length, so each call is small.
"""

from __future__ import annotations

import math

import numpy as np

# The 22 feature names in their canonical order.
FEATURE_NAMES = [
    "DN_HistogramMode_5",
    "DN_HistogramMode_10",
    "CO_f1ecac",
    "CO_FirstMin_ac",
    "CO_HistogramAMI_even_2_5",
    "CO_trev_1_num",
    "MD_hrv_classic_pnn40",
    "SB_BinaryStats_mean_longstretch1",
    "SB_TransitionMatrix_3ac_sumdiagcov",
    "PD_PeriodicityWang_th0_01",
    "CO_Embed2_Dist_tau_d_expfit_meandiff",
    "IN_AutoMutualInfoStats_40_gaussian_fmmi",
    "FC_LocalSimple_mean1_tauresrat",
    "DN_OutlierInclude_p_001_mdrmd",
    "DN_OutlierInclude_n_001_mdrmd",
    "SP_Summaries_welch_rect_area_5_1",
    "SB_BinaryStats_diff_longstretch0",
    "SB_MotifThree_quantile_hh",
    "SC_FluctAnal_2_rsrangefit_50_1_logi_prop_r1",
    "SC_FluctAnal_2_dfa_50_1_2_logi_prop_r1",
    "SP_Summaries_welch_rect_centroid",
    "FC_LocalSimple_mean3_stderr",
]

# The value of pi the spectral features use (a 12-digit constant), kept so results agree.
SPECTRAL_PI = 3.14159265359


# ------------------------------------------------------------------ helpers


def zscore(y: np.ndarray) -> np.ndarray:
    sd = np.std(y, ddof=1) if len(y) > 1 else 0.0
    if not np.isfinite(sd) or sd == 0:
        return np.full(len(y), np.nan)
    return (y - np.mean(y)) / sd


def autocorrelations(y: np.ndarray) -> np.ndarray:
    """r_k = Σ e_t·e_(t+k) / Σ e_t² for k = 0 .. n-1, e centred on the mean."""
    e = y - np.mean(y)
    n = len(e)
    size = 1 << int(math.ceil(math.log2(2 * n)))
    f = np.fft.rfft(e, size)
    ac = np.fft.irfft(f * np.conj(f), size)[:n]
    return ac / ac[0]


def first_zero(y: np.ndarray, max_tau: int | None = None) -> int:
    """First lag whose autocorrelation is not positive (capped at ``max_tau``)."""
    ac = autocorrelations(y)
    cap = len(y) if max_tau is None else max_tau
    k = 0
    while k < cap and k < len(ac) and ac[k] > 0:
        k += 1
    return k


def histogram(y: np.ndarray, bins: int):
    """Equal-width counts over [min, max]; the maximum falls in the last bin."""
    lo, hi = float(np.min(y)), float(np.max(y))
    step = (hi - lo) / bins
    idx = np.floor((y - lo) / step).astype(int) if step > 0 else np.zeros(len(y), dtype=int)
    idx = np.clip(idx, 0, bins - 1)
    counts = np.bincount(idx, minlength=bins)
    edges = lo + step * np.arange(bins + 1)
    return counts, edges


def quantile(y: np.ndarray, q: float) -> float:
    """Quantile with the (i + 0.5)/n plotting positions, clamped to the extremes."""
    s = np.sort(y)
    n = len(s)
    if q < 0.5 / n:
        return float(s[0])
    if q > 1 - 0.5 / n:
        return float(s[-1])
    pos = n * q - 0.5
    left, right = int(math.floor(pos)), int(math.ceil(pos))
    if left == right:
        return float(s[left])
    return float(s[left] + (pos - left) * (s[right] - s[left]))


def coarse_grain(y: np.ndarray, groups: int) -> np.ndarray:
    """Labels 1..groups by quantile thresholds (lowest threshold lowered by 1)."""
    th = [quantile(y, q) for q in np.linspace(0, 1, groups + 1)]
    th[0] -= 1
    labels = np.zeros(len(y), dtype=int)
    for i in range(groups):
        labels[(y > th[i]) & (y <= th[i + 1])] = i + 1
    return labels


def lag_corr(y: np.ndarray, lag: int) -> float:
    a, b = y[: len(y) - lag], y[lag:]
    da, db = a - a.mean(), b - b.mean()
    return float(np.sum(da * db) / math.sqrt(np.sum(da * da) * np.sum(db * db)))


def lag_cov(y: np.ndarray, lag: int) -> float:
    a, b = y[: len(y) - lag], y[lag:]
    return float(np.sum((a - a.mean()) * (b - b.mean())) / (len(a) - 1))


def linreg(x: np.ndarray, y: np.ndarray):
    n = len(x)
    sx, sxx, sxy, sy = x.sum(), (x * x).sum(), (x * y).sum(), y.sum()
    denom = n * sxx - sx * sx
    if denom == 0:
        return 0.0, 0.0
    return (n * sxy - sx * sy) / denom, (sy * sxx - sx * sxy) / denom


def median(a) -> float:
    s = np.sort(np.asarray(a, dtype=float))
    n = len(s)
    if n == 0:
        return float("nan")
    return float(s[n // 2]) if n % 2 else float((s[n // 2 - 1] + s[n // 2]) / 2)


# ------------------------------------------------------------------ features


def histogram_mode(y: np.ndarray, bins: int) -> float:
    counts, edges = histogram(y, bins)
    centres = (edges[:-1] + edges[1:]) / 2
    return float(np.mean(centres[counts == counts.max()]))


def f1ecac(y: np.ndarray) -> float:
    ac = autocorrelations(y)
    th = 1 / math.e
    for i in range(len(y) - 2):
        if ac[i + 1] < th:
            return float(i + (th - ac[i]) / (ac[i + 1] - ac[i]))
    return float(len(y))


def first_min_ac(y: np.ndarray) -> float:
    ac = autocorrelations(y)
    for i in range(1, len(y) - 1):
        if ac[i] < ac[i - 1] and ac[i] < ac[i + 1]:
            return float(i)
    return float(len(y))


def histogram_ami_even_2_5(y: np.ndarray, tau: int = 2, bins: int = 5) -> float:
    lo, hi = float(np.min(y)), float(np.max(y))
    step = (hi - lo + 0.2) / bins
    edges = lo + step * np.arange(bins + 1) - 0.1
    a = np.searchsorted(edges, y[:-tau], side="right") - 1
    b = np.searchsorted(edges, y[tau:], side="right") - 1
    ok = (a >= 0) & (a < bins) & (b >= 0) & (b < bins)
    joint = np.zeros((bins, bins))
    np.add.at(joint, (a[ok], b[ok]), 1)
    joint /= joint.sum()
    pa, pb = joint.sum(axis=1), joint.sum(axis=0)
    nz = joint > 0
    return float(np.sum(joint[nz] * np.log(joint[nz] / np.outer(pa, pb)[nz])))


def trev_1_num(y: np.ndarray) -> float:
    return float(np.mean(np.diff(y) ** 3))


def pnn40(y: np.ndarray) -> float:
    d = np.diff(y)
    return float(np.sum(np.abs(d) * 1000 > 40) / len(d))


def _longest_gap(marks: np.ndarray) -> float:
    """Largest distance between consecutive marked positions, the last position always marked."""
    best, last = 0, 0
    m = len(marks)
    for i in range(m):
        if marks[i] or i == m - 1:
            best = max(best, i - last)
            last = i
    return float(best)


def binary_mean_longstretch1(y: np.ndarray) -> float:
    above = (y[:-1] - np.mean(y)) > 0
    return _longest_gap(~above)


def binary_diff_longstretch0(y: np.ndarray) -> float:
    rising = np.diff(y) >= 0
    return _longest_gap(rising)


def transition_matrix_3ac_sumdiagcov(y: np.ndarray) -> float:
    tau = first_zero(y)
    if tau == 0:
        return float("nan")
    down = y[::tau]
    labels = coarse_grain(down, 3)
    t = np.zeros((3, 3))
    for a, b in zip(labels[:-1], labels[1:]):
        t[a - 1, b - 1] += 1
    t /= len(down) - 1
    return float(np.sum(np.var(t, axis=0, ddof=1)))


def _spline_trend(y: np.ndarray) -> np.ndarray:
    """Least-squares cubic spline with breaks at 0, floor(n/2) - 1 and n - 1 (C2 at the middle)."""
    n = len(y)
    x = np.arange(n, dtype=float)
    mid = math.floor(n / 2) - 1
    scale = max(n - 1, 1)
    u, um = x / scale, mid / scale
    basis = np.column_stack([np.ones(n), u, u**2, u**3, np.clip(u - um, 0, None) ** 3])
    coef, *_ = np.linalg.lstsq(basis, y, rcond=None)
    return basis @ coef


def periodicity_wang(y: np.ndarray, th: float = 0.01) -> float:
    n = len(y)
    sub = y - _spline_trend(y)
    acmax = int(math.ceil(n / 3))
    acf = np.array([lag_cov(sub, tau) for tau in range(1, acmax + 1)])
    troughs, peaks = [], []
    for i in range(1, acmax - 1):
        s_in, s_out = acf[i] - acf[i - 1], acf[i + 1] - acf[i]
        if s_in < 0 and s_out > 0:
            troughs.append(i)
        elif s_in > 0 and s_out < 0:
            peaks.append(i)
    for p in peaks:
        before = [t for t in troughs if t < p]
        if not before:
            continue
        trough = before[-1]
        if acf[p] - acf[trough] < th or acf[p] < 0:
            continue
        return float(p)
    return 0.0


def embed2_dist_tau_d_expfit_meandiff(y: np.ndarray) -> float:
    n = len(y)
    tau = first_zero(y)
    if tau > n / 10:
        tau = int(math.floor(n / 10))
    m = n - tau - 1
    i = np.arange(m)
    d = np.sqrt((y[i + 1] - y[i]) ** 2 + (y[i + tau] - y[i + tau + 1]) ** 2)
    if np.any(np.isnan(d)) or m < 2:
        return float("nan")
    scale = float(np.mean(d))
    sd = float(np.std(d, ddof=1))
    if sd < 0.001:
        return 0.0
    bins = int(math.ceil((d.max() - d.min()) / (3.5 * sd / m ** (1 / 3))))
    if bins == 0:
        return 0.0
    counts, edges = histogram(d, bins)
    prob = counts / m
    centres = (edges[:-1] + edges[1:]) * 0.5
    expf = np.maximum(np.exp(-centres / scale) / scale, 0)
    return float(np.mean(np.abs(prob - expf)))


def auto_mutual_info_40_gaussian_fmmi(y: np.ndarray) -> float:
    n = len(y)
    tau = min(40, int(math.ceil(n / 2)))
    ami = np.empty(tau)
    for i in range(tau):
        ac = lag_corr(y, i + 1)
        ami[i] = -0.5 * math.log(1 - ac * ac) if abs(ac) < 1 else float("inf")
    for i in range(1, tau - 1):
        if ami[i] < ami[i - 1] and ami[i] < ami[i + 1]:
            return float(i)
    return float(tau)


def local_simple_mean_residuals(y: np.ndarray, train: int) -> np.ndarray:
    n = len(y)
    idx = np.arange(n - train)[:, None] + np.arange(train)[None, :]
    return y[train:] - y[idx].mean(axis=1)


def local_simple_mean1_tauresrat(y: np.ndarray) -> float:
    res = local_simple_mean_residuals(y, 1)
    return float(first_zero(res)) / float(first_zero(y))


def local_simple_mean3_stderr(y: np.ndarray) -> float:
    return float(np.std(local_simple_mean_residuals(y, 3), ddof=1))


def outlier_include_mdrmd(y: np.ndarray, sign: int, inc: float = 0.01) -> float:
    n = len(y)
    if np.all(y == y[0]):
        return 0.0
    w = sign * y
    total = int(np.sum(w >= 0))
    top = float(np.max(w))
    if top < inc:
        return 0.0
    n_thresh = int(top / inc + 1)
    gaps_mean = np.empty(n_thresh)
    share = np.empty(n_thresh)
    rel_median = np.empty(n_thresh)
    for j in range(n_thresh):
        r = np.nonzero(w >= j * inc)[0] + 1.0
        gaps = np.diff(r)
        gaps_mean[j] = gaps.mean() if len(gaps) else float("nan")
        share[j] = (len(r) - 1) * 100.0 / total
        rel_median[j] = median(r) / (n / 2) - 1
    mj = 0
    for i in range(n_thresh):
        if share[i] > 2:
            mj = i
    undefined = np.nonzero(np.isnan(gaps_mean))[0]
    fbi = int(undefined[0]) if len(undefined) else n_thresh - 1
    return median(rel_median[: min(mj, fbi) + 1])


def _welch_rect(y: np.ndarray):
    n = len(y)
    nfft = 1 << int(math.ceil(math.log2(n)))
    f = np.fft.fft(y - np.mean(y), nfft)
    p = np.abs(f) ** 2
    n_out = nfft // 2 + 1
    pxx = p[:n_out] / n
    pxx[1 : n_out - 1] *= 2
    freqs = np.arange(n_out) / nfft
    w = 2 * SPECTRAL_PI * freqs
    sw = pxx / (2 * SPECTRAL_PI)
    return w, sw


def welch_rect_area_5_1(y: np.ndarray) -> float:
    w, sw = _welch_rect(y)
    return float(np.sum(sw[: len(sw) // 5]) * (w[1] - w[0]))


def welch_rect_centroid(y: np.ndarray) -> float:
    w, sw = _welch_rect(y)
    cs = np.cumsum(sw)
    hit = np.nonzero(cs > cs[-1] * 0.5)[0]
    return float(w[hit[0]]) if len(hit) else 0.0


def motif_three_quantile_hh(y: np.ndarray) -> float:
    labels = coarse_grain(y, 3)
    pairs = np.zeros((3, 3))
    for a, b in zip(labels[:-1], labels[1:]):
        pairs[a - 1, b - 1] += 1
    p = pairs / (len(y) - 1)
    nz = p > 0
    return float(-np.sum(p[nz] * np.log(p[nz])))


def _fluct_scales(n: int) -> list[int]:
    lo, hi = math.log(5), math.log(n // 2)
    step = (hi - lo) / 49
    taus = [int(math.floor(math.exp(lo + i * step) + 0.5)) for i in range(50)]
    return sorted(set(taus))


def fluct_anal_prop_r1(y: np.ndarray, lag: int, how: str) -> float:
    n = len(y)
    taus = _fluct_scales(n)
    if len(taus) < 12:
        return 0.0
    cs = np.cumsum(y[::lag][: n // lag])
    fl = np.empty(len(taus))
    for i, tau in enumerate(taus):
        blocks = len(cs) // tau
        x = np.arange(1, tau + 1, dtype=float)
        total = 0.0
        for j in range(blocks):
            seg = cs[j * tau : (j + 1) * tau]
            m, b = linreg(x, seg)
            rest = seg - (m * x + b)
            if how == "rsrangefit":
                total += (rest.max() - rest.min()) ** 2
            else:
                total += float(np.sum(rest * rest))
        fl[i] = math.sqrt(total / blocks) if how == "rsrangefit" else math.sqrt(total / (blocks * tau))
    lt, lf = np.log(np.array(taus, dtype=float)), np.log(fl)
    k = len(taus)
    min_points = 6
    errs = []
    for i in range(min_points, k - min_points + 1):
        m1, b1 = linreg(lt[:i], lf[:i])
        m2, b2 = linreg(lt[i - 1 :], lf[i - 1 :])
        errs.append(
            math.sqrt(np.sum((lt[:i] * m1 + b1 - lf[:i]) ** 2))
            + math.sqrt(np.sum((lt[i - 1 :] * m2 + b2 - lf[i - 1 :]) ** 2))
        )
    first = int(np.argmin(errs)) + min_points - 1
    return (first + 1) / k


def all_features(y: np.ndarray) -> dict:
    """The 22 features of one series by name; NaN throughout for a constant or undefined series."""
    x = zscore(np.asarray(y, dtype=float))
    if len(x) < 3 or not np.all(np.isfinite(x)):
        return dict.fromkeys(FEATURE_NAMES, float("nan"))
    fns = {
        "DN_HistogramMode_5": lambda v: histogram_mode(v, 5),
        "DN_HistogramMode_10": lambda v: histogram_mode(v, 10),
        "CO_f1ecac": f1ecac,
        "CO_FirstMin_ac": first_min_ac,
        "CO_HistogramAMI_even_2_5": histogram_ami_even_2_5,
        "CO_trev_1_num": trev_1_num,
        "MD_hrv_classic_pnn40": pnn40,
        "SB_BinaryStats_mean_longstretch1": binary_mean_longstretch1,
        "SB_TransitionMatrix_3ac_sumdiagcov": transition_matrix_3ac_sumdiagcov,
        "PD_PeriodicityWang_th0_01": periodicity_wang,
        "CO_Embed2_Dist_tau_d_expfit_meandiff": embed2_dist_tau_d_expfit_meandiff,
        "IN_AutoMutualInfoStats_40_gaussian_fmmi": auto_mutual_info_40_gaussian_fmmi,
        "FC_LocalSimple_mean1_tauresrat": local_simple_mean1_tauresrat,
        "DN_OutlierInclude_p_001_mdrmd": lambda v: outlier_include_mdrmd(v, 1),
        "DN_OutlierInclude_n_001_mdrmd": lambda v: outlier_include_mdrmd(v, -1),
        "SP_Summaries_welch_rect_area_5_1": welch_rect_area_5_1,
        "SB_BinaryStats_diff_longstretch0": binary_diff_longstretch0,
        "SB_MotifThree_quantile_hh": motif_three_quantile_hh,
        "SC_FluctAnal_2_rsrangefit_50_1_logi_prop_r1": lambda v: fluct_anal_prop_r1(v, 1, "rsrangefit"),
        "SC_FluctAnal_2_dfa_50_1_2_logi_prop_r1": lambda v: fluct_anal_prop_r1(v, 2, "dfa"),
        "SP_Summaries_welch_rect_centroid": welch_rect_centroid,
        "FC_LocalSimple_mean3_stderr": local_simple_mean3_stderr,
    }
    out = {}
    for name in FEATURE_NAMES:
        with np.errstate(all="ignore"):
            try:
                out[name] = float(fns[name](x))
            except (ValueError, ZeroDivisionError, IndexError, np.linalg.LinAlgError):
                out[name] = float("nan")
    return out
