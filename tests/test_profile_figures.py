"""Profile figures on made-up facts: impact figures keep every member; the sketch fence counts exactly."""

from almanac.operators import profile as A

SCHEMA = "year int, entry_mode string, traveller_type string, travellers double"


def _by_member(df):
    return {r["member"]: r.asDict() for r in df.collect()}


def test_members_without_rows_in_the_years_keep_a_row(spark):
    # Made-up facts: mode X appears only in 2015, NULL modes count only toward ALL.
    rows = [
        (2019, "Aérea", "Turista", 100.0),
        (2020, "Aérea", "Turista", 25.0),
        (2021, "Aérea", "Turista", float("nan")),
        (2015, "X", "Turista", 7.0),
        (2019, None, "Turista", 10.0),
        (2020, None, "Turista", None),
    ]
    got = _by_member(A.member_impact(spark.createDataFrame(rows, SCHEMA)))
    assert set(got) == {"Aérea", "X", "ALL"}
    assert got["Aérea"]["base"] == 100.0 and got["Aérea"]["pct_2020"] == 25.0
    assert got["Aérea"]["y2021"] == 0.0 and got["Aérea"]["pct_2021"] == 0.0
    assert got["X"]["base"] == 0.0 and got["X"]["pct_2020"] is None
    assert got["ALL"]["base"] == 110.0 and got["ALL"]["y2020"] == 25.0


def test_no_rows_in_the_years_still_gives_the_overall_row(spark):
    rows = [(2010, "Aérea", "Turista", 5.0), (2011, "Terrestre", "Turista", 1.0)]
    got = _by_member(A.member_impact(spark.createDataFrame(rows, SCHEMA)))
    assert set(got) == {"Aérea", "Terrestre", "ALL"}
    assert all(r["base"] == 0.0 and r["pct_2020"] is None for r in got.values())
    assert A.base_year_impact(spark.createDataFrame(rows, SCHEMA)).count() == 0


def test_approximate_fence_counts_exactly_against_its_own_quartiles(spark):
    import numpy as np

    rng = np.random.default_rng(9)
    # Made-up skewed measures with NaN and NULL rows, which must be left out.
    xs = list(rng.lognormal(3, 1, size=5000)) + [float("nan"), None, 0.0, -4.0]
    rows = [(2020, "Aérea", "Turista", None if v is None else float(v)) for v in xs]
    df = spark.createDataFrame(rows, SCHEMA)
    r = A.approx_tukey_outliers(df, accuracy=10_000).first()
    valid = np.array([v for v in xs if v is not None and not np.isnan(v)])
    n = len(valid)
    ranks = np.sort(valid)
    for q, p in ((r["q1"], 0.25), (r["q3"], 0.75)):
        lo, hi = np.searchsorted(ranks, q, "left"), np.searchsorted(ranks, q, "right")
        assert lo - n / 10_000 - 1 <= p * n <= hi + n / 10_000 + 1
    assert r["fence"] == r["q3"] + 1.5 * (r["q3"] - r["q1"])
    assert r["outliers"] == int((valid > r["fence"]).sum())
    assert abs(r["pct_outliers"] - 100.0 * r["outliers"] / n) < 1e-9
