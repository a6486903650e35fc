"""Named jobs comparing series through their stored shape features.

The complete series of the latest feature run form the matrix every job
starts from. Series are compared by the Euclidean distance of their
standardised feature vectors; clusters come from Ward agglomeration.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import PCA
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from almanac.operators import similarity as S
from almanac.operators import ward
from almanac.plans.common import write_table
from almanac.sources import tables

CENTROID_CAP = 2000


def matrix_of(spark: SparkSession, folder: str) -> DataFrame:
    m = S.complete_matrix(tables.feature_values(spark, folder))
    if m.limit(1).count() == 0:
        raise ValueError("no series has a complete feature vector")
    return m


def feature_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """One row per complete series with its 22 latest feature values in name order."""
    return matrix_of(spark, folder)


def standardize_features(spark: SparkSession, folder: str) -> DataFrame:
    """Each feature z-scored across the complete series (constant features get sd 1)."""
    return S.standardize(matrix_of(spark, folder))


def feature_correlations(spark: SparkSession, folder: str) -> DataFrame:
    """Pearson correlation between every pair of features across the complete series."""
    return S.feature_correlations(matrix_of(spark, folder))


def z_matrix(spark: SparkSession, folder: str):
    """``(series_key, z array<double>)`` and the number of series."""
    m = matrix_of(spark, folder)
    z = S.z_vectors(S.standardize(m))
    return z, z.count()


def series_distances(spark: SparkSession, folder: str) -> DataFrame:
    """Euclidean distance between every pair of series' standardised feature vectors."""
    z, n = z_matrix(spark, folder)
    return S.all_pairs(z, "series_key", "z", n)


def closest_pairs(spark: SparkSession, folder: str, k: int = 4) -> DataFrame:
    """The k most similar pairs of series; ties by a, then b."""
    d = series_distances(spark, folder)
    top = d.orderBy("distance", "a", "b").limit(k)
    w = Window.orderBy("distance", "a", "b")
    return top.select(F.row_number().over(w).alias("rank"), "a", "b", "distance")


def atypical_series(spark: SparkSession, folder: str) -> DataFrame:
    """Mean distance of each series to all the others, most atypical first."""
    d = series_distances(spark, folder)
    both = d.select(F.col("a").alias("series_key"), "distance").unionByName(
        d.select(F.col("b").alias("series_key"), "distance")
    )
    m = both.groupBy("series_key").agg(F.avg("distance").alias("mean_distance"))
    w = Window.orderBy(F.desc("mean_distance"), F.asc("series_key"))
    return m.select("series_key", "mean_distance", F.row_number().over(w).alias("rank"))


def distinctive_features(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    """Per series, the k features where it lies furthest from the mean of the others."""
    z = S.standardize(matrix_of(spark, folder))
    per = Window.partitionBy("feature")
    d = z.select(
        "series_key",
        "feature",
        "z",
        (F.col("z") - (F.sum("z").over(per) - F.col("z")) / (F.count(F.lit(1)).over(per) - 1)).alias("diff"),
        F.count(F.lit(1)).over(per).alias("n"),
    ).filter(F.col("n") >= 2)
    w = Window.partitionBy("series_key").orderBy(F.desc(F.abs("diff")), F.asc("feature"))
    return d.select("series_key", F.row_number().over(w).alias("rank"), "feature", "z", "diff").filter(
        F.col("rank") <= k
    )


def principal_components(spark: SparkSession, folder: str):
    """MLlib PCA of the z vectors: (z frame, 22 x 2 loadings with fixed signs, variance ratios)."""
    z, n = z_matrix(spark, folder)
    if n < 2:
        raise ValueError("principal components need at least 2 series")
    vec = z.select("series_key", array_to_vector("z").alias("v"))
    model = PCA(k=2, inputCol="v", outputCol="p").fit(vec)
    load = model.pc.toArray().copy()
    for j in range(load.shape[1]):
        i = int(np.argmax(np.abs(load[:, j])))
        if load[i, j] < 0:
            load[:, j] = -load[:, j]
    ratios = [float(x) for x in model.explainedVariance.toArray()]
    return z, load, ratios


def _dot(col: str, weights) -> F.Column:
    terms = [F.col(col)[i] * F.lit(float(w)) for i, w in enumerate(weights)]
    total = terms[0]
    for t in terms[1:]:
        total = total + t
    return total


def pca(spark: SparkSession, folder: str) -> DataFrame:
    """Two principal components: each series' projection and the explained-variance ratios."""
    z, load, ratios = principal_components(spark, folder)
    return z.select(
        "series_key",
        _dot("z", load[:, 0]).alias("pc1"),
        _dot("z", load[:, 1]).alias("pc2"),
        F.lit(ratios[0]).alias("var_ratio_1"),
        F.lit(ratios[1]).alias("var_ratio_2"),
    )


def top_loadings(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    """The k features with the largest absolute loading on each of the two components."""
    z, load, _ = principal_components(spark, folder)
    names = S.SORTED_FEATURES
    # The loadings are 22 x 2 numbers; they are laid next to the feature list as a small table.
    rows = F.array(
        *[
            F.struct(F.lit(c + 1).alias("component"), F.lit(names[i]).alias("feature"), F.lit(float(load[i, c])).alias("loading"))
            for c in range(2)
            for i in range(len(names))
        ]
    )
    long = z.limit(1).select(F.inline(rows))
    w = Window.partitionBy("component").orderBy(F.desc(F.abs("loading")), F.asc("feature"))
    return long.select("component", F.row_number().over(w).alias("rank"), "feature", "loading").filter(
        F.col("rank") <= k
    )


def ward_labels(z: DataFrame, ks) -> DataFrame:
    """Exact Ward labels ``series_key, k, cluster`` for every number of clusters in ``ks``."""
    points = z.select(F.col("series_key").alias("id"), F.lit(1.0).alias("size"), F.col("z").alias("centre"))
    return ward.cuts(points, list(ks)).withColumnRenamed("id", "series_key")


def ward_clusters(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    """Ward agglomerative clustering of the standardised feature vectors cut at k clusters."""
    z, n = z_matrix(spark, folder)
    if k >= n:
        return z.select("series_key", F.lit(k).alias("k"), F.lit(None).cast("int").alias("cluster")).limit(0)
    return ward_labels(z, [k])


def approx_ward_clusters(spark: SparkSession, folder: str, k: int = 3, cap: int = CENTROID_CAP, seed: int = 42) -> DataFrame:
    """Ward clustering through weighted k-means centroids above ``cap`` series, with an approximation flag.

    The centroids stand for the series nearest to them, so the search for
    the cheapest merges no longer grows with the square of the series.
    """
    z, n = z_matrix(spark, folder)
    if n <= cap:
        return ward_labels(z, [k]).withColumn("approximate", F.lit(False))
    vec = z.select("series_key", array_to_vector("z").alias("v"))
    model = KMeans(k=cap, seed=seed, featuresCol="v", predictionCol="c").fit(vec)
    assigned = write_table(spark, model.transform(vec).select("series_key", "c"), "centroid-series")
    centres = spark.createDataFrame([(i, [float(x) for x in c]) for i, c in enumerate(model.clusterCenters())], "c int, centre array<double>")
    sizes = assigned.groupBy("c").agg(F.count(F.lit(1)).cast("double").alias("size"), F.min("series_key").alias("id"))
    points = write_table(spark, sizes.join(centres, "c"), "centroids")
    labels = ward.cuts(points.select("id", "size", "centre"), [k]).join(points.select("id", "c"), "id").select("c", "k", "cluster")
    return assigned.join(labels, "c").select("series_key", "k", "cluster", F.lit(True).alias("approximate"))


def _silhouette(z, n, labels):
    d = S.all_pairs(z, "series_key", "z", n)
    return S.silhouette_scores(d, labels)


def silhouette(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    """Mean silhouette of the k-cluster Ward labelling with plain Euclidean distance."""
    z, n = z_matrix(spark, folder)
    labels = ward_labels(z, [k]).drop("k")
    s = _silhouette(z, n, labels)
    return s.agg(F.avg("s").alias("score")).select(F.lit(k).alias("k"), "score")


def select_clusters(spark: SparkSession, folder: str, ks=(2, 3, 4)) -> DataFrame:
    """The k in 2, 3, 4 with the highest silhouette (smallest on ties) and its assignment.

    One Ward tree gives every cut, the pair distances are computed once and
    the silhouettes of all cuts come from one aggregation.
    """
    z, n = z_matrix(spark, folder)
    valid = [k for k in ks if k < n]
    if not valid:
        return z.select("series_key", F.lit(None).cast("int").alias("k"), F.lit(None).cast("double").alias("score"),
                        F.lit(None).cast("int").alias("cluster")).limit(0)
    labels = write_table(spark, ward_labels(z, valid), "ward-cuts")
    scores = S.silhouette_by_cut(S.all_pairs(z, "series_key", "z", n), labels)
    w = Window.orderBy(F.desc("score"), F.asc("k"))
    best = scores.filter(F.col("score").isNotNull()).select("k", "score", F.row_number().over(w).alias("r"))
    chosen = best.filter(F.col("r") == 1).drop("r")
    return labels.join(chosen, "k").select("series_key", "k", F.col("score").cast("double").alias("score"), "cluster")


def cluster_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Each series' scorecard beside its chosen cluster."""
    from almanac.plans.diagnostics import series_scorecard

    card = series_scorecard(spark, folder)
    chosen = select_clusters(spark, folder).select(F.col("series_key").alias("series_id"), "k", "cluster")
    return card.join(chosen, "series_id", "left")


def sampled_silhouette(spark: SparkSession, folder: str, k: int = 3, sample: int = 200, seed: int = 42) -> DataFrame:
    """Silhouette estimated against a seeded sample of comparison series.

    Every series is scored, but its mean distances per cluster are taken over
    comparison series chosen by a seeded hash, so the work grows as series x
    sample instead of series squared. Each cluster gives an equal part of
    ``sample`` and at least two, so that every series has another one of its
    own cluster to compare with; one alone in its cluster scores 0.
    """
    z, n = z_matrix(spark, folder)
    labels = ward_labels(z, [k]).drop("k")
    labelled = write_table(spark, z.join(labels, "series_key").select("series_key", "z", "cluster"), "labelled-series")
    # Each task passes on only its first rows per cluster, so a large cluster doesn't meet in one.
    order = Window.partitionBy("cluster").orderBy(F.xxhash64(F.col("series_key"), F.lit(seed)), "series_key")
    chosen = labelled.withColumn("place", F.row_number().over(order)).filter(F.col("place") <= max(2, sample // k))
    comp = write_table(
        spark, chosen.select(F.col("series_key").alias("b"), F.col("z").alias("vb"), F.col("cluster").alias("cb")), "silhouette-sample"
    )
    pts = labelled.select(F.col("series_key").alias("a"), F.col("z").alias("va"), F.col("cluster").alias("ca"))
    # The comparison sample has a fixed maximum size, so it is broadcast to every task.
    pairs = pts.join(F.broadcast(comp), F.col("a") != F.col("b"))
    sq = F.aggregate(F.zip_with("va", "vb", lambda x, y: (x - y) * (x - y)), F.lit(0.0), lambda acc, x: acc + x)
    d = pairs.select("a", "ca", "cb", F.sqrt(sq).alias("distance"))
    per = d.groupBy("a", "ca", "cb").agg(F.avg("distance").alias("m"))
    agg = per.groupBy("a", "ca").agg(
        F.max(F.when(F.col("ca") == F.col("cb"), F.col("m"))).alias("own"),
        F.min(F.when(F.col("ca") != F.col("cb"), F.col("m"))).alias("other"),
    )
    s = F.when(F.col("own").isNull() | F.col("other").isNull(), F.lit(0.0)).otherwise(
        F.try_divide(F.col("other") - F.col("own"), F.greatest("own", "other"))
    )
    scored = agg.select(s.alias("s"))
    return scored.agg(F.avg("s").alias("score"), F.count(F.lit(1)).alias("series")).select(
        F.lit(k).alias("k"), "score", F.col("series").cast("int"), F.lit(comp.count()).cast("int").alias("sample_size")
    )


def approx_closest_pairs(
    spark: SparkSession, folder: str, k: int = 4, radius: float = 3.0, seed: int = 42, widenings: int = 3
) -> DataFrame:
    """Nearest pairs by locality-sensitive hashing (random projections), for very large panels.

    Candidate pairs share a hash bucket in at least one of the tables; their
    exact distances are computed and the k smallest kept. When fewer than k
    candidate pairs lie within ``radius``, the radius is doubled (at most
    ``widenings`` times) and then the exact blocked all-pairs search answers,
    so the result never holds fewer pairs than exist. ``exact`` tells which
    path answered.
    """
    from pyspark.ml.feature import BucketedRandomProjectionLSH

    z, n = z_matrix(spark, folder)
    wanted = min(k, n * (n - 1) // 2)
    w = Window.orderBy("distance", "a", "b")
    vec = z.select("series_key", array_to_vector("z").alias("v")).persist()
    try:
        r = radius
        for _ in range(widenings + 1):
            lsh = BucketedRandomProjectionLSH(inputCol="v", outputCol="h", bucketLength=r, numHashTables=4, seed=seed)
            joined = lsh.fit(vec).approxSimilarityJoin(vec, vec, r, distCol="distance")
            pairs = joined.select(
                F.col("datasetA.series_key").alias("a"), F.col("datasetB.series_key").alias("b"), "distance"
            ).filter(F.col("a") < F.col("b")).distinct()
            top = write_table(spark, pairs.orderBy("distance", "a", "b").limit(k), "lsh-pairs")
            if top.count() >= wanted:
                return top.select(F.row_number().over(w).alias("rank"), "a", "b", "distance", F.lit(False).alias("exact"))
            r *= 2
    finally:
        vec.unpersist()
    exact = closest_pairs(spark, folder, k)
    return exact.select("rank", "a", "b", "distance", F.lit(True).alias("exact"))


def similarity_report(spark: SparkSession, folder: str) -> DataFrame:
    """Projection, chosen cluster and typicality of every series in one table."""
    p = pca(spark, folder)
    c = select_clusters(spark, folder).select("series_key", "k", "score", "cluster")
    a = atypical_series(spark, folder).select("series_key", "mean_distance", F.col("rank").alias("atypical_rank"))
    return p.join(c, "series_key", "left").join(a, "series_key", "left")


# ------------------------------------------------------------ SQL statements of the results

FEATURE_MATRIX_CTES = """
fv_latest AS (
  SELECT series_key, arg_max(run_id, (computed_at, run_id)) AS run_id FROM feature_values GROUP BY series_key
),
fv AS (
  SELECT f.series_key, f.run_id, f.feature,
         any_value(CASE WHEN NOT isnan(f.value) THEN f.value END) FILTER (WHERE f.value IS NOT NULL) AS value
  FROM feature_values f JOIN fv_latest l ON l.series_key = f.series_key AND l.run_id = f.run_id
  GROUP BY 1, 2, 3
),
names AS (SELECT unnest([
  'CO_Embed2_Dist_tau_d_expfit_meandiff', 'CO_FirstMin_ac', 'CO_HistogramAMI_even_2_5', 'CO_f1ecac',
  'CO_trev_1_num', 'DN_HistogramMode_10', 'DN_HistogramMode_5', 'DN_OutlierInclude_n_001_mdrmd',
  'DN_OutlierInclude_p_001_mdrmd', 'FC_LocalSimple_mean1_tauresrat', 'FC_LocalSimple_mean3_stderr',
  'IN_AutoMutualInfoStats_40_gaussian_fmmi', 'MD_hrv_classic_pnn40', 'PD_PeriodicityWang_th0_01',
  'SB_BinaryStats_diff_longstretch0', 'SB_BinaryStats_mean_longstretch1', 'SB_MotifThree_quantile_hh',
  'SB_TransitionMatrix_3ac_sumdiagcov', 'SC_FluctAnal_2_dfa_50_1_2_logi_prop_r1',
  'SC_FluctAnal_2_rsrangefit_50_1_logi_prop_r1', 'SP_Summaries_welch_rect_area_5_1',
  'SP_Summaries_welch_rect_centroid']) AS feature),
complete AS (
  SELECT l.series_key FROM fv_latest l
  WHERE (SELECT count(*) FROM fv WHERE fv.series_key = l.series_key AND fv.value IS NOT NULL
           AND fv.feature IN (SELECT feature FROM names)) = 22
),
mat AS (
  SELECT fv.series_key, fv.run_id, fv.feature, fv.value FROM fv
  WHERE fv.series_key IN (SELECT series_key FROM complete) AND fv.feature IN (SELECT feature FROM names)
),
zst AS (
  SELECT series_key, feature, value, avg(value) OVER (PARTITION BY feature) AS mean,
         CASE WHEN stddev_pop(value) OVER (PARTITION BY feature) = 0 THEN 1.0
              ELSE stddev_pop(value) OVER (PARTITION BY feature) END AS sd,
         stddev_pop(value) OVER (PARTITION BY feature) = 0 AS constant
  FROM mat
),
zz AS (SELECT series_key, feature, value, mean, sd, constant, (value - mean) / sd AS z FROM zst),
dist AS (
  SELECT a.series_key AS a, b.series_key AS b, sqrt(sum((a.z - b.z) * (a.z - b.z))) AS distance
  FROM zz a JOIN zz b ON a.feature = b.feature AND a.series_key < b.series_key
  GROUP BY 1, 2
)
"""

FEATURE_MATRIX_SQL = (
    "WITH "
    + FEATURE_MATRIX_CTES
    + "SELECT series_key, any_value(run_id) AS run_id, list(value ORDER BY feature) AS values FROM mat GROUP BY series_key"
)

STANDARDIZE_FEATURES_SQL = "WITH " + FEATURE_MATRIX_CTES + "SELECT * FROM zz"

FEATURE_CORRELATIONS_SQL = (
    "WITH "
    + FEATURE_MATRIX_CTES
    + """
SELECT x.feature AS a, y.feature AS b,
       CASE WHEN count(*) >= 2 AND stddev_samp(x.value) * stddev_samp(y.value) > 0
            THEN covar_samp(x.value, y.value) / (stddev_samp(x.value) * stddev_samp(y.value)) END AS r
FROM mat x JOIN mat y ON x.series_key = y.series_key AND x.feature < y.feature
GROUP BY 1, 2
"""
)

SERIES_DISTANCES_SQL = "WITH " + FEATURE_MATRIX_CTES + "SELECT * FROM dist"

CLOSEST_PAIRS_SQL = (
    "WITH "
    + FEATURE_MATRIX_CTES
    + """
SELECT row_number() OVER (ORDER BY distance, a, b)::INT AS rank, a, b, distance
FROM dist ORDER BY distance, a, b LIMIT 4
"""
)

ATYPICAL_SERIES_SQL = (
    "WITH "
    + FEATURE_MATRIX_CTES
    + """,
both_ AS (SELECT a AS series_key, distance FROM dist UNION ALL SELECT b, distance FROM dist),
m AS (SELECT series_key, avg(distance) AS mean_distance FROM both_ GROUP BY 1)
SELECT series_key, mean_distance, row_number() OVER (ORDER BY mean_distance DESC, series_key)::INT AS rank FROM m
"""
)

DISTINCTIVE_FEATURES_SQL = (
    "WITH "
    + FEATURE_MATRIX_CTES
    + """,
d AS (
  SELECT series_key, feature, z,
         z - (sum(z) OVER (PARTITION BY feature) - z) / (count(*) OVER (PARTITION BY feature) - 1) AS diff
  FROM zz
),
r AS (SELECT *, row_number() OVER (PARTITION BY series_key ORDER BY abs(diff) DESC, feature)::INT AS rank FROM d)
SELECT series_key, rank, feature, z, diff FROM r WHERE rank <= 3
"""
)
