"""Known answers, brute-force comparisons and exact round trips on small rows built here."""

import math
from datetime import date, datetime

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from almanac.functions.columns import chi2_sf_even
from almanac.operators import decompose as D
from almanac.operators import kernels as K
from almanac.operators import similarity as S
from almanac.operators import ward
from almanac.operators.evaluate import score_forecasts
from almanac.operators.forecast import seasonal_naive
from almanac.operators.panel import Calendar
from almanac.operators.quantiles import exact_quantiles
from almanac.session import work_path
from almanac.sources import ingest as ING
from almanac.sources import roundtrip as RT
from almanac.sources import tables


def test_exact_quantiles_match_numpy_through_narrowing(spark):
    rng = np.random.default_rng(7)
    # Heavy tail, many ties and a few negatives, so narrowing needs several passes.
    x = np.concatenate([rng.lognormal(2, 2, 5000), np.zeros(700), np.full(300, 3.5), -rng.random(50)])
    df = spark.createDataFrame(pd.DataFrame({"x": x}))
    probs = [0.0, 0.25, 0.5, 0.75, 0.9, 1.0]
    got = exact_quantiles(df, "x", probs, buckets=16, collect_cap=200)
    want = np.quantile(x, probs)
    assert np.allclose(got, want, rtol=0, atol=1e-9)


def test_chi_square_tail_known_values(spark):
    df = spark.createDataFrame([(21.515192,), (46.710930,)], "q double")
    p = [r[0] for r in df.select(chi2_sf_even(F.col("q"), 12)).collect()]
    assert p[0] == pytest.approx(0.0433265, rel=1e-5)
    assert p[1] == pytest.approx(5.23069e-06, rel=1e-4)


def test_split_counts_calendar_months_in_binary_floating_point():
    assert Calendar(date(2009, 1, 1), 210).n_train == 147
    assert Calendar(date(2009, 1, 1), 210).train_end == date(2021, 3, 1)
    assert Calendar(date(2000, 1, 1), 90).n_train == 62


def _series(spark, key, values):
    rows = [(key, date(2010 + i // 12, i % 12 + 1, 1), i, float(v)) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "series_id string, ts date, t int, y double")


def test_line_plus_zero_sum_cycle_decomposes_exactly(spark):
    cycle = np.array([3, -1, 4, -1, -5, 9, -2, 6, -5, 3, -5, -6], dtype=float)
    cycle -= cycle.mean()
    t = np.arange(60)
    y = 100 + 2.5 * t + np.tile(cycle, 5)
    s = _series(spark, "line", y)
    parts = D.decompose(s, 12).toPandas()
    defined = parts.dropna(subset=["resid"])
    assert np.allclose(defined["resid"], 0, atol=1e-9)
    metrics = D.shape_metrics(s, 12).first()
    assert metrics["strength"] == pytest.approx(1.0)
    assert metrics["slope"] == pytest.approx(2.5 * 12)
    assert metrics["trend_sign"] == "positive"


def test_short_and_constant_series_give_nulls_not_errors(spark):
    s = _series(spark, "flat", [5.0] * 30).unionByName(_series(spark, "short", range(10)))
    m = {r["series_id"]: r for r in D.shape_metrics(s, 12).collect()}
    assert m["short"]["ok"] is False and m["short"]["strength"] is None
    assert m["flat"]["strength"] is None


def test_seasonal_naive_repeats_an_exact_cycle(spark):
    y = np.tile(np.arange(12, dtype=float), 6)
    s = _series(spark, "cycle", y)
    train = s.filter("t < 48")
    test = s.filter("t >= 48")
    fc, res = seasonal_naive(train, 24, 12)
    score = score_forecasts(fc, test, ["series_id"]).first()
    assert score["n"] == 24 and score["mae"] == 0 and score["rmse"] == 0
    assert res.count() == 36


def _ward_brute(points, k):
    clusters = [[i] for i in range(len(points))]
    while len(clusters) > k:
        best = None
        for i in range(len(clusters)):
            for j in range(i + 1, len(clusters)):
                a, b = points[clusters[i]], points[clusters[j]]
                cost = len(a) * len(b) / (len(a) + len(b)) * np.sum((a.mean(0) - b.mean(0)) ** 2)
                if best is None or cost < best[0]:
                    best = (cost, i, j)
        _, i, j = best
        clusters[i] = clusters[i] + clusters[j]
        del clusters[j]
    return sorted(sorted(c) for c in clusters)


def _ward_cut(points, k, merges=None):
    """Members of the clusters that the first merges leave."""
    clusters = {i: [i] for i in range(len(points))}
    for into, gone, _ in (merges or ward.merges(points, np.ones(len(points))))[: len(points) - k]:
        clusters[into] += clusters.pop(gone)
    return sorted(sorted(c) for c in clusters.values())


def test_ward_merges_match_brute_force():
    rng = np.random.default_rng(3)
    pts = np.vstack([rng.normal(c, 0.3, (6, 4)) for c in (0, 3, 7)] + [rng.normal(1, 2, (5, 4))])
    assert _ward_cut(pts, 3) == _ward_brute(pts, 3)


@pytest.mark.parametrize("seed", [0, 1, 2])
def test_every_ward_cut_matches_brute_force_ties_included(seed):
    rng = np.random.default_rng(seed)
    # integer grid points repeat distances, so equal merge costs are common
    pts = rng.integers(0, 4, size=(18, 2)).astype(float)
    for k in (2, 3, 4, 7):
        assert _ward_cut(pts, k) == _ward_brute(pts, k), k


@pytest.mark.parametrize("n, block, left", [(60, 16, 5), (60, 100, 1), (2_200, 1_024, 300)])
def test_ward_rounds_match_the_merges_one_by_one(spark, n, block, left):
    rng = np.random.default_rng(n)
    # A few far outliers, so that some of the costliest merges happen in the first rounds.
    pts = np.vstack([rng.normal(size=(n - 4, 3)) * [1, 2, 3], [[50, 0, 0], [50, 9, 0], [-90, 0, 0], [-90, 5, 3]]])
    table = spark.createDataFrame([(f"p{i:05d}", 1.0, p.tolist()) for i, p in enumerate(pts)], "id string, size double, centre array<double>")
    ks = [2, 3, 4, 5, 6]
    found = ward.cuts(table, ks, block, left).collect()
    merges = ward.merges(pts, np.ones(n))
    for k in ks:
        groups = {}
        for row in found:
            if row["k"] == k:
                groups.setdefault(row["cluster"], []).append(int(row["id"][1:]))
        assert [sorted(groups[c]) for c in range(k)] == _ward_cut(pts, k, merges)


def test_blocked_pairs_match_numpy(spark):
    rng = np.random.default_rng(5)
    keys = [f"s{i:03d}" for i in range(40)]
    vecs = rng.normal(size=(40, 5))
    df = spark.createDataFrame([(k, v.tolist()) for k, v in zip(keys, vecs)], "k string, z array<double>")
    got = {(r["a"], r["b"]): r["distance"] for r in S.all_pairs(df, "k", "z", 40, block_size=7).collect()}
    assert len(got) == 40 * 39 // 2
    for i in range(40):
        for j in range(i + 1, 40):
            assert got[(keys[i], keys[j])] == pytest.approx(np.linalg.norm(vecs[i] - vecs[j]))


def test_csv_round_trip_is_exact(spark):
    # Made-up rows with awkward text and numbers, to exercise the encoding.
    rows = [
        (2020, 1, "Enero", "Aérea", "01 Post  ", "País", None, "\t0", "", "m", None, "Turista", 0.1, "f.xlsx", datetime(2024, 2, 12, 9, 0, 0, 123456)),
        (2021, 2, "", "Terrestre", " lead", "x,y\"z", "r", " 0 ", "t", "m", "g", "Viajero", float("nan"), "f.xlsx", None),
        (2021, 3, None, "Marítima", "p\nq", None, "r", "0", None, "m", "g", "Turista", -0.0, "g.xlsx", datetime(2024, 1, 1)),
        (None, None, "x", "Aérea", "p", "c", "r", "00", "t", "m", "g", "Turista", 5e-324, "g.xlsx", datetime(2024, 1, 1)),
        (2022, 4, "x", "Aérea", "p", "c", "r", "0", "t", "m", "g", "Turista", None, "g.xlsx", datetime(2024, 1, 1)),
        (2022, 5, "50%", "Aérea", "a%0Ab", "%25", "x\r\ny", "%", "t", "m", "g", "Turista", 1.0, "g.xlsx", None),
    ]
    df = spark.createDataFrame(rows, tables.ARRIVALS_SCHEMA)
    path = work_path(spark, "csv-test")
    RT.write_exact_csv(df, path)
    back = RT.read_exact_csv(spark, path, tables.ARRIVALS_SCHEMA).collect()
    want = df.collect()

    def key(r):
        return (r["source_file"], repr(r["border_post"]))

    for a, b in zip(sorted(back, key=key), sorted(want, key=key)):
        for f in tables.ARRIVALS_SCHEMA.fieldNames():
            u, v = a[f], b[f]
            if isinstance(v, float):
                assert (math.isnan(u) and math.isnan(v)) or (u == v and math.copysign(1, u) == math.copysign(1, v))
            else:
                assert u == v and type(u) is type(v), (f, u, v)


def test_ingest_loads_each_source_file_once(spark):
    schema = tables.ARRIVALS_SCHEMA

    def batch(file, n, bad=0):
        out = []
        for i in range(n):
            y = -1.0 if i < bad else float(i)
            out.append((2024, 1 + i % 12, "m", "Aérea", "p", "c", "r", "0", "t", "m", "g", "Turista", y, file, datetime(2024, 5, 1)))
        return spark.createDataFrame(out, schema)

    root = work_path(spark, "ingest-test")
    args = (f"{root}/s", f"{root}/q", f"{root}/l")
    first = ING.ingest(spark, batch("a.xlsx", 10, bad=2), *args)
    assert first.count() == 8
    again = ING.ingest(spark, batch("a.xlsx", 10, bad=2), *args)
    assert again.count() == 8
    more = ING.ingest(spark, batch("a.xlsx", 10).unionByName(batch("b.xlsx", 5)), *args)
    assert more.count() == 13
    assert spark.read.parquet(args[1]).count() == 2


def test_unit_root_tests_separate_noise_from_a_walk():
    rng = np.random.default_rng(11)
    noise = rng.normal(size=200)
    walk = np.cumsum(rng.normal(size=200))
    assert K.adf(noise)[1] < 0.05
    assert K.adf(walk)[1] > 0.05
    assert K.kpss(noise)[2] > 0.05
    assert K.kpss(walk)[2] < 0.05


def test_pacf_recovers_an_ar1_coefficient():
    rng = np.random.default_rng(2)
    e = rng.normal(size=3000)
    x = np.zeros(3000)
    for i in range(1, 3000):
        x[i] = 0.7 * x[i - 1] + e[i]
    p = K.pacf_durbin_levinson(K.acf_values(x, 5), 5)
    assert p[0] == pytest.approx(0.7, abs=0.05)
    assert np.all(np.abs(p[1:]) < 0.08)


def test_snapshot_is_reused_until_the_source_changes(spark):
    from almanac.sources import snapshot as SN

    def read(s, path):
        return s.read.option("recursiveFileLookup", "true").parquet(path)

    source = work_path(spark, "snapshot-source")
    root = work_path(spark, "snapshot-root")
    rows = spark.createDataFrame([(2020, 1, 5.0), (2020, 2, None)], "year int, month_no int, travellers double")
    rows.write.parquet(f"{source}/a")
    first, reused = SN.load_facts(spark, source, root, read)
    assert not reused and first.count() == 2
    again, reused = SN.load_facts(spark, source, root, read)
    assert reused and sorted(again.columns) == sorted(first.columns)
    assert again.filter(F.col("month") == date(2020, 2, 1)).count() == 1
    rows.limit(1).write.parquet(f"{source}/b")
    grown, reused = SN.load_facts(spark, source, root, read)
    assert not reused and grown.count() == 3
    direct, reused = SN.load_facts(spark, source, root, read, use_snapshot=False)
    assert not reused and direct.count() == 3


def _silhouette_brute(x, labels):
    n = len(x)
    d = np.sqrt(((x[:, None, :] - x[None, :, :]) ** 2).sum(-1))
    s = []
    for i in range(n):
        own = [d[i, j] for j in range(n) if j != i and labels[j] == labels[i]]
        if not own:
            s.append(0.0)
            continue
        a = np.mean(own)
        b = min(np.mean([d[i, j] for j in range(n) if labels[j] == c]) for c in set(labels) if c != labels[i])
        s.append((b - a) / max(a, b))
    return float(np.mean(s))


def test_chosen_cluster_count_matches_brute_force(spark, small):
    from almanac.plans import similarity as SIM

    z, n = SIM.z_matrix(spark, small)
    pdf = z.toPandas().sort_values("series_key").reset_index(drop=True)
    x = np.vstack(pdf["z"].to_numpy())
    best = None
    for k in (2, 3, 4):
        groups = _ward_brute(x, k)
        labels = np.zeros(len(x), dtype=int)
        for c, members in enumerate(groups):
            labels[members] = c
        score = _silhouette_brute(x, labels)
        if best is None or score > best[0] + 1e-12:
            best = (score, k, groups)
    got = SIM.select_clusters(spark, small).toPandas()
    assert got["k"].nunique() == 1 and int(got["k"].iloc[0]) == best[1]
    assert float(got["score"].iloc[0]) == pytest.approx(best[0], abs=1e-9)
    keys = list(pdf["series_key"])
    mine = sorted(sorted(keys.index(s) for s in g["series_key"]) for _, g in got.groupby("cluster"))
    assert mine == best[2]
