"""Comparing series through their shape-feature vectors.

Inputs are long feature tables ``(series_key, feature, value)``. Per-feature
moments are aggregates, feature correlations are computed from feature pairs
generated inside each series row, and all-pairs series distances use a
blocked equi-join: series are hashed into blocks and only block pairs are
joined, so every join key holds at most ``block_size`` squared candidates.
Principal components come from MLlib; Ward clustering runs exactly on at
most ``centroid_cap`` points, which above the cap are weighted k-means
centroids computed by MLlib.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from almanac.functions.columns import safe_corr

# The 22 canonical shape features, in the order the feature extractor lists them.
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

# Matrix columns follow ascending binary order of the names.
SORTED_FEATURES = sorted(FEATURE_NAMES, key=lambda s: s.encode("utf-8"))


def latest_feature_rows(features: DataFrame) -> DataFrame:
    """Rows of each series' latest feature run (largest computed_at, then run_id), copies once."""
    latest = features.groupBy("series_key").agg(
        F.max_by("run_id", F.struct("computed_at", "run_id")).alias("run_id")
    )
    rows = features.join(latest, ["series_key", "run_id"], "inner")
    return rows.groupBy("series_key", "run_id", "feature").agg(F.first("value", ignorenulls=True).alias("value"))


def feature_vectors(features: DataFrame, names=SORTED_FEATURES) -> DataFrame:
    """One row per series: ``series_key, run_id, values`` with NULL for a missing or NaN value."""
    rows = latest_feature_rows(features).select(
        "series_key", "run_id", "feature", F.when(~F.isnan("value"), F.col("value")).alias("value")
    )
    grouped = rows.groupBy("series_key", "run_id").agg(
        F.map_from_entries(F.collect_list(F.struct("feature", "value"))).alias("m")
    )
    values = F.array(*[F.col("m")[F.lit(n)] for n in names])
    return grouped.select("series_key", "run_id", values.alias("values"))


def complete_matrix(features: DataFrame, names=SORTED_FEATURES) -> DataFrame:
    """Series whose latest run has every feature: ``series_key, run_id, values``."""
    v = feature_vectors(features, names)
    return v.filter(F.forall("values", lambda x: x.isNotNull()))


def standardize(matrix: DataFrame, names=SORTED_FEATURES) -> DataFrame:
    """Long z-scores per feature with population sd; constant features use sd 1."""
    long = matrix.select(
        "series_key",
        F.posexplode("values").alias("i", "value"),
    ).select("series_key", F.element_at(F.array(*[F.lit(n) for n in names]), F.col("i") + 1).alias("feature"), "value")
    per = Window.partitionBy("feature")
    sd = F.stddev_pop("value").over(per)
    out = long.select(
        "series_key",
        "feature",
        "value",
        F.avg("value").over(per).alias("mean"),
        (sd == 0).alias("constant"),
        F.when(sd == 0, F.lit(1.0)).otherwise(sd).alias("sd"),
    )
    return out.select(
        "series_key", "feature", "value", "mean", "sd", "constant",
        ((F.col("value") - F.col("mean")) / F.col("sd")).alias("z"),
    )


def z_vectors(z: DataFrame) -> DataFrame:
    """Long z-scores back to one ``array<double>`` per series in feature order."""
    return z.groupBy("series_key").agg(
        F.array_sort(F.collect_list(F.struct("feature", "z"))).alias("fz")
    ).select("series_key", F.transform("fz", lambda p: p["z"]).alias("z"))


def feature_correlations(matrix: DataFrame, names=SORTED_FEATURES) -> DataFrame:
    """Pearson correlation of every pair of features across series (a < b).

    Each series row generates its feature pairs with array functions (no
    join, compact generated code); one aggregation per pair follows.
    """
    k = len(names)
    label = F.array(*[F.lit(n) for n in names])
    pairs = F.flatten(F.transform(
        F.sequence(F.lit(0), F.lit(k - 2)),
        lambda i: F.transform(
            F.sequence(i + 1, F.lit(k - 1)),
            lambda j: F.struct(i.alias("i"), j.alias("j"), F.col("values")[i].alias("x"), F.col("values")[j].alias("y")),
        ),
    ))
    long = matrix.select(F.inline(pairs))
    agg = long.groupBy("i", "j").agg(safe_corr("x", "y").alias("r"), F.count(F.lit(1)).alias("n"))
    return agg.select(
        F.element_at(label, F.col("i") + 1).alias("a"),
        F.element_at(label, F.col("j") + 1).alias("b"),
        F.when((F.col("n") >= 2) & ~F.isnan("r"), F.col("r")).alias("r"),
    )


def _block_count(n: int, block_size: int) -> int:
    return max(1, math.ceil(n / block_size))


def all_pairs(vectors: DataFrame, key: str, vec: str, n_rows: int, block_size: int = 512) -> DataFrame:
    """Euclidean distance of every unordered pair ``a < b`` via a blocked equi-join.

    Each row goes to a hash block; a row of block i is offered to every block
    pair (i, j) with j >= i and a row of block j to every (i, j) with i <= j,
    so the equi-join on (i, j) meets each pair exactly once and no join key
    holds more than ``block_size`` rows per side.
    """
    nb = _block_count(n_rows, block_size)
    blk = F.pmod(F.xxhash64(F.col(key)), F.lit(nb)).cast("int")
    base = vectors.select(F.col(key).alias("k"), F.col(vec).alias("v"), blk.alias("blk"))
    left = base.select(
        F.col("k").alias("a"), F.col("v").alias("va"), F.col("blk").alias("bi"),
        F.explode(F.sequence(F.col("blk"), F.lit(nb - 1))).alias("bj"),
    )
    right = base.select(
        F.col("k").alias("b"), F.col("v").alias("vb"), F.col("blk").alias("bj"),
        F.explode(F.sequence(F.lit(0), F.col("blk"))).alias("bi"),
    )
    # Within a block each pair meets twice, so keep a < b; across blocks it meets once.
    joined = left.join(right, ["bi", "bj"]).filter((F.col("bi") != F.col("bj")) | (F.col("a") < F.col("b")))
    sq = F.aggregate(
        F.zip_with("va", "vb", lambda x, y: (x - y) * (x - y)), F.lit(0.0), lambda acc, x: acc + x
    )
    return joined.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"), F.sqrt(sq).alias("distance")
    )


def silhouette_scores(distances: DataFrame, labels: DataFrame) -> DataFrame:
    """Per-series silhouette from pair distances and ``series_key, cluster`` labels.

    s = (b - a) / max(a, b); a series alone in its cluster scores 0.
    """
    both = distances.select("a", "b", "distance").unionByName(
        distances.select(F.col("b").alias("a"), F.col("a").alias("b"), "distance")
    )
    la = labels.select(F.col("series_key").alias("a"), F.col("cluster").alias("ca"))
    lb = labels.select(F.col("series_key").alias("b"), F.col("cluster").alias("cb"))
    d = both.join(la, "a").join(lb, "b")
    per = d.groupBy("a", "ca", "cb").agg(F.avg("distance").alias("m"))
    agg = per.groupBy("a", "ca").agg(
        F.max(F.when(F.col("ca") == F.col("cb"), F.col("m"))).alias("own"),
        F.min(F.when(F.col("ca") != F.col("cb"), F.col("m"))).alias("other"),
    )
    s = F.when(
        F.col("own").isNull(), F.lit(0.0)
    ).otherwise(F.try_divide(F.col("other") - F.col("own"), F.greatest("own", "other")))
    scored = agg.select(F.col("a").alias("series_key"), F.coalesce(s, F.lit(0.0)).alias("s"))
    return labels.select("series_key").join(scored, "series_key", "left").select(
        "series_key", F.coalesce("s", F.lit(0.0)).alias("s")
    )


def silhouette_by_cut(distances: DataFrame, labels: DataFrame) -> DataFrame:
    """Mean silhouette ``k, score`` of every labelling ``series_key, k, cluster`` over shared pair distances."""
    both = distances.select("a", "b", "distance").unionByName(
        distances.select(F.col("b").alias("a"), F.col("a").alias("b"), "distance")
    )
    la = labels.select("k", F.col("series_key").alias("a"), F.col("cluster").alias("ca"))
    lb = labels.select("k", F.col("series_key").alias("b"), F.col("cluster").alias("cb"))
    d = both.join(la, "a").join(lb, ["k", "b"])
    per = d.groupBy("k", "a", "ca", "cb").agg(F.avg("distance").alias("m"))
    agg = per.groupBy("k", "a", "ca").agg(
        F.max(F.when(F.col("ca") == F.col("cb"), F.col("m"))).alias("own"),
        F.min(F.when(F.col("ca") != F.col("cb"), F.col("m"))).alias("other"),
    )
    s = F.when(
        F.col("own").isNull(), F.lit(0.0)
    ).otherwise(F.try_divide(F.col("other") - F.col("own"), F.greatest("own", "other")))
    scored = agg.select("k", F.col("a").alias("series_key"), F.coalesce(s, F.lit(0.0)).alias("s"))
    every = labels.select("k", "series_key").join(scored, ["k", "series_key"], "left")
    return every.groupBy("k").agg(F.avg(F.coalesce("s", F.lit(0.0))).alias("score"))
