"""Approximate closest pairs: the exact search answers whenever hashing finds too few candidates."""

from almanac.plans import similarity


def _rows(df):
    return [(r["rank"], r["a"], r["b"], round(r["distance"], 9)) for r in df.orderBy("rank").collect()]


def test_too_small_a_radius_falls_back_to_the_exact_pairs(spark, small):
    got = similarity.approx_closest_pairs(spark, small, k=4, radius=1e-9, widenings=1)
    assert all(r["exact"] for r in got.collect())
    assert _rows(got) == _rows(similarity.closest_pairs(spark, small, 4))


def test_hashed_pairs_are_true_distances_in_order(spark, small):
    got = similarity.approx_closest_pairs(spark, small, k=4)
    exact = {(r["a"], r["b"]): r["distance"] for r in similarity.series_distances(spark, small).collect()}
    rows = _rows(got)
    assert len(rows) == min(4, len(exact))
    assert [r[0] for r in rows] == list(range(1, len(rows) + 1))
    for _, a, b, d in rows:
        assert abs(exact[(a, b)] - d) < 1e-6
    assert [r[3] for r in rows] == sorted(r[3] for r in rows)
