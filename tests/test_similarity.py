"""Similarity jobs against NumPy and their exact counterparts: components, sampled silhouette, centroid Ward."""

import numpy as np
import pytest

from almanac.plans import similarity


@pytest.mark.parametrize("which", ["small", "odd"])
def test_components_match_numpy(spark, which, request):
    folder = request.getfixturevalue(which)
    z, n = similarity.z_matrix(spark, folder)
    rows = sorted((r["series_key"], r["z"]) for r in z.collect())
    keys = [k for k, _ in rows]
    Z = np.array([v for _, v in rows], dtype=float)
    cov = np.cov(Z, rowvar=False)
    vals, vecs = np.linalg.eigh(cov)
    order = np.argsort(vals)[::-1]
    vals, vecs = vals[order], vecs[:, order]
    comps = vecs[:, :2].copy()
    for c in range(2):
        if comps[np.argmax(np.abs(comps[:, c])), c] < 0:
            comps[:, c] = -comps[:, c]
    ratios = vals[:2] / vals.sum()
    proj = Z @ comps
    got = {r["series_key"]: r for r in similarity.pca(spark, folder).collect()}
    assert sorted(got) == keys
    for i, k in enumerate(keys):
        r = got[k]
        assert np.isclose(r["var_ratio_1"], ratios[0], atol=1e-9)
        assert np.isclose(r["var_ratio_2"], ratios[1], atol=1e-9)
        assert np.isclose(r["pc1"], proj[i, 0], atol=1e-7), k
        assert np.isclose(r["pc2"], proj[i, 1], atol=1e-7), k


def test_sampling_every_series_gives_the_exact_silhouette(spark, small):
    exact = similarity.silhouette(spark, small, 3).first()["score"]
    sampled = similarity.sampled_silhouette(spark, small, k=3, sample=1_000_000).first()
    assert np.isclose(sampled["score"], exact, atol=1e-12)
    assert sampled["series"] == sampled["sample_size"]


@pytest.mark.parametrize("sample", [3, 5])
def test_a_small_sample_still_compares_each_series_with_its_own_cluster(spark, small, sample):
    exact = similarity.silhouette(spark, small, 3).first()["score"]
    found = similarity.sampled_silhouette(spark, small, k=3, sample=sample).first()
    assert abs(found["score"] - exact) < 0.15


def test_centroid_ward_is_exact_below_its_cap_and_flagged_above(spark, small):
    exact = {r["series_key"]: r["cluster"] for r in similarity.ward_clusters(spark, small, 3).collect()}
    below = similarity.approx_ward_clusters(spark, small, 3).collect()
    assert {r["series_key"]: r["cluster"] for r in below} == exact
    assert not any(r["approximate"] for r in below)
    above = similarity.approx_ward_clusters(spark, small, 3, cap=4).collect()
    assert sorted(r["series_key"] for r in above) == sorted(exact)
    assert all(r["approximate"] for r in above)
    assert len({r["cluster"] for r in above}) == 3
