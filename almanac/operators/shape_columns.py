"""Shape features written as Spark windows, aggregates and array functions.

These are the features of the canonical set that reduce to relational
work: runs between breaking points, quantile coarse-graining with pair
counts, joint histograms and lagged correlations. They run without Python
and serve as an independent check on the per-series kernel. Inputs are
z-scored training series ``series_id, t, x, ok, n`` (``ok`` false for a
constant series); every feature is NULL where ``ok`` is false or the series
has fewer than 3 points.

Features that scan the autocorrelation function look at lags up to
``max_lag`` and are NULL when the searched crossing or minimum lies beyond.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from almanac.functions.columns import safe_corr
from almanac.operators.evaluate import autocorrelations

MAX_LAG = 40


def _ordered() -> Window:
    return Window.partitionBy("series_id").orderBy("t")


def _at(array: str, i) -> Column:
    """Zero-based element ``i`` of an array column."""
    return F.try_element_at(F.col(array), i + 1)


def _guard(values: DataFrame, x: DataFrame, name: str) -> DataFrame:
    """One row per series of ``x`` with ``value`` kept only for defined series of 3 or more points."""
    state = x.groupBy("series_id").agg(F.min("ok").alias("ok"), F.first("n").alias("n"))
    out = state.join(values, "series_id", "left")
    keep = F.col("ok") & (F.col("n") >= 3)
    return out.select("series_id", F.lit(name).alias("feature"), F.when(keep, F.col("value")).alias("value"))


def _longest_gap(marked: DataFrame, pos: str) -> DataFrame:
    """Largest distance between consecutive marked positions, counted from position 0."""
    w = Window.partitionBy("series_id").orderBy(pos)
    gap = F.col(pos) - F.coalesce(F.lag(pos).over(w), F.lit(0))
    return marked.select("series_id", gap.alias("gap")).groupBy("series_id").agg(
        F.max("gap").cast("double").alias("value")
    )


def mean_longstretch1(x: DataFrame) -> DataFrame:
    """Longest stretch above the mean among the first n - 1 points, as a gap between breaks."""
    per = Window.partitionBy("series_id")
    above = (F.col("x") - F.avg("x").over(per)) > 0
    b = x.select("series_id", "t", "n", above.alias("above"))
    marked = b.filter((F.col("t") < F.col("n") - 1) & (~F.col("above") | (F.col("t") == F.col("n") - 2)))
    return _guard(_longest_gap(marked, "t"), x, "SB_BinaryStats_mean_longstretch1")


def diff_longstretch0(x: DataFrame) -> DataFrame:
    """Longest stretch of decreases, as a gap between rises."""
    dx = F.col("x") - F.lag("x").over(_ordered())
    d = x.select("series_id", (F.col("t") - 1).alias("i"), "n", dx.alias("dx")).filter(F.col("i") >= 0)
    marked = d.filter((F.col("dx") >= 0) | (F.col("i") == F.col("n") - 2))
    return _guard(_longest_gap(marked, "i"), x, "SB_BinaryStats_diff_longstretch0")


def _quantile(q: float) -> tuple[Column, Column]:
    """``(value at the lower position, value at the upper position)`` aggregates for quantile ``q``."""
    pos = F.col("n") * F.lit(q) - F.lit(0.5)
    lo = F.max(F.when(F.col("r") == F.floor(pos), F.col("x")))
    hi = F.max(F.when(F.col("r") == F.ceil(pos), F.col("x")))
    return lo, hi


def motif_three_hh(x: DataFrame) -> DataFrame:
    """Entropy of consecutive label pairs after coarse-graining into three quantile groups."""
    per = Window.partitionBy("series_id")
    ranked = x.select("series_id", "t", "x", "n", (F.row_number().over(per.orderBy("x")) - 1).alias("r"))
    cuts = []
    for i, q in enumerate((1 / 3, 2 / 3)):
        lo, hi = _quantile(q)
        cuts += [lo.alias(f"lo{i}"), hi.alias(f"hi{i}")]
    th = ranked.groupBy("series_id").agg(F.first("n").alias("n"), *cuts)
    ths = []
    for i, q in enumerate((1 / 3, 2 / 3)):
        pos = F.col("n") * F.lit(q) - F.lit(0.5)
        frac = pos - F.floor(pos)
        ths.append((F.col(f"lo{i}") + frac * (F.col(f"hi{i}") - F.col(f"lo{i}"))).alias(f"th{i}"))
    th = th.select("series_id", *ths)
    labelled = x.join(th, "series_id").select(
        "series_id", "t", "n",
        F.when(F.col("x") <= F.col("th0"), 1).when(F.col("x") <= F.col("th1"), 2).otherwise(3).alias("a"),
    )
    pairs = labelled.select("series_id", "n", "a", F.lead("a").over(_ordered()).alias("b")).filter(
        F.col("b").isNotNull()
    )
    counts = pairs.groupBy("series_id", "a", "b").agg(F.count(F.lit(1)).alias("c"), F.first("n").alias("n"))
    p = F.col("c") / (F.col("n") - 1)
    ent = counts.groupBy("series_id").agg((-F.sum(p * F.log(p))).alias("value"))
    return _guard(ent, x, "SB_MotifThree_quantile_hh")


def histogram_ami_2_5(x: DataFrame, tau: int = 2, bins: int = 5) -> DataFrame:
    """Mutual information of (x_t, x_t+2) over a 5 x 5 histogram of the range padded by 0.1."""
    per = Window.partitionBy("series_id")
    lo, hi = F.min("x").over(per), F.max("x").over(per)
    step = (hi - lo + F.lit(0.2)) / bins
    edges = F.transform(F.sequence(F.lit(0), F.lit(bins)), lambda i: lo + step * i - F.lit(0.1))
    with_edges = x.select("series_id", "t", "x", edges.alias("edges"))

    def bin_of(v: Column) -> Column:
        return F.size(F.filter("edges", lambda e: e <= v)) - 1

    paired = with_edges.select(
        "series_id", bin_of(F.col("x")).alias("a"), F.lead("x", tau).over(_ordered()).alias("y"), "edges"
    ).filter(F.col("y").isNotNull())
    binned = paired.select("series_id", "a", bin_of(F.col("y")).alias("b"))
    ok = binned.filter(F.col("a").between(0, bins - 1) & F.col("b").between(0, bins - 1))
    joint = ok.groupBy("series_id", "a", "b").agg(F.count(F.lit(1)).alias("c"))
    total = F.sum("c").over(Window.partitionBy("series_id"))
    pa = F.sum("c").over(Window.partitionBy("series_id", "a"))
    pb = F.sum("c").over(Window.partitionBy("series_id", "b"))
    probs = joint.select("series_id", (F.col("c") / total).alias("p"), (pa / total).alias("pa"), (pb / total).alias("pb"))
    mi = probs.groupBy("series_id").agg(F.sum(F.col("p") * F.log(F.col("p") / (F.col("pa") * F.col("pb")))).alias("value"))
    return _guard(mi, x, "CO_HistogramAMI_even_2_5")


def gaussian_ami_first_min(x: DataFrame, max_tau: int = MAX_LAG) -> DataFrame:
    """First minimum of -ln(1 - r_k^2)/2 over lags up to min(40, ceil(n/2)), zero-based; else that cap."""
    w = _ordered()
    lagged = x.select("series_id", "n", "x", *[F.lag("x", k).over(w).alias(f"l{k}") for k in range(1, max_tau + 1)])
    corr = lagged.groupBy("series_id").agg(
        F.first("n").alias("n"), *[safe_corr(f"l{k}", "x").alias(f"r{k}") for k in range(1, max_tau + 1)]
    )
    ami = F.array(*[-0.5 * F.log(F.lit(1.0) - F.col(f"r{k}") * F.col(f"r{k}")) for k in range(1, max_tau + 1)])
    tau = F.least(F.lit(max_tau), F.ceil(F.col("n") / 2)).cast("int")
    found = F.filter(
        F.sequence(F.lit(1), F.col("tau") - 2),
        lambda i: (_at("ami", i) < _at("ami", i - 1)) & (_at("ami", i) < _at("ami", i + 1)),
    )
    value = F.when(F.col("tau") - 2 >= 1, F.try_element_at(found, F.lit(1)))
    out = corr.select("series_id", ami.alias("ami"), tau.alias("tau")).select(
        "series_id", F.coalesce(value, F.col("tau")).cast("double").alias("value")
    )
    return _guard(out, x, "IN_AutoMutualInfoStats_40_gaussian_fmmi")


def _acf_arrays(series: DataFrame, value: str, max_lag: int) -> DataFrame:
    """``series_id, n, ac``: autocorrelations at lags 0..max_lag (fewer for short series) in lag order."""
    r = autocorrelations(series, max_lag, value=value, order="t")
    return r.groupBy("series_id").agg(
        F.first("n").alias("n"), F.transform(F.array_sort(F.collect_list(F.struct("lag", "r"))), lambda p: p["r"]).alias("ac")
    )


def _first(cond, upto: Column) -> Column:
    """The smallest index 0..upto meeting ``cond``, NULL when none does."""
    return F.when(upto >= 0, F.try_element_at(F.filter(F.sequence(F.lit(0), upto), cond), F.lit(1)))


def f1ecac(x: DataFrame, max_lag: int = MAX_LAG) -> DataFrame:
    """First crossing of 1/e by the autocorrelation, linearly interpolated."""
    a = _acf_arrays(x, "x", max_lag)
    th = F.lit(1 / math.e)
    i = _first(lambda k: _at("ac", k + 1) < th, F.least(F.size("ac") - 2, F.col("n") - 3))
    out = a.select("series_id", i.alias("i"), "ac").select(
        "series_id",
        (F.col("i") + (th - _at("ac", F.col("i"))) / (_at("ac", F.col("i") + 1) - _at("ac", F.col("i")))).alias("value"),
    )
    return _guard(out, x, "CO_f1ecac")


def first_min_ac(x: DataFrame, max_lag: int = MAX_LAG) -> DataFrame:
    """Lag of the first local minimum of the autocorrelation."""
    a = _acf_arrays(x, "x", max_lag)
    i = F.when(F.size("ac") - 2 >= 1, F.try_element_at(
        F.filter(
            F.sequence(F.lit(1), F.size("ac") - 2),
            lambda k: (_at("ac", k) < _at("ac", k - 1)) & (_at("ac", k) < _at("ac", k + 1)),
        ),
        F.lit(1),
    ))
    return _guard(a.select("series_id", i.cast("double").alias("value")), x, "CO_FirstMin_ac")


def _first_zero(a: DataFrame) -> DataFrame:
    return a.select("series_id", _first(lambda k: _at("ac", k) <= 0, F.size("ac") - 1).alias("z"))


def mean1_tauresrat(x: DataFrame, max_lag: int = MAX_LAG) -> DataFrame:
    """First autocorrelation zero of the first differences over that of the series."""
    dx = x.select("series_id", "t", (F.col("x") - F.lag("x").over(_ordered())).alias("d")).filter(F.col("d").isNotNull())
    zr = _first_zero(_acf_arrays(dx, "d", max_lag)).withColumnRenamed("z", "zr")
    zy = _first_zero(_acf_arrays(x, "x", max_lag)).withColumnRenamed("z", "zy")
    out = zy.join(zr, "series_id").select("series_id", (F.col("zr") / F.col("zy")).alias("value"))
    return _guard(out, x, "FC_LocalSimple_mean1_tauresrat")


def by_expression(x: DataFrame) -> DataFrame:
    """The features above as long rows ``series_id, feature, value``."""
    parts = [
        mean_longstretch1(x), diff_longstretch0(x), motif_three_hh(x), histogram_ami_2_5(x),
        gaussian_ami_first_min(x), f1ecac(x), first_min_ac(x), mean1_tauresrat(x),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
