"""The fused table profile equals its sections computed one job at a time."""

import math

import pytest
from pyspark.sql import functions as F

from almanac.operators import profile as A
from almanac.plans import reports
from almanac.plans.common import arrivals


def _one_by_one(spark, folder):
    facts = arrivals(spark, folder)
    W, L = reports._wide, reports._long
    pct_rank = F.format_string("pct=%.6f rank=%d", F.col("pct"), F.col("rank"))
    parts = [
        W(A.table_shape(facts), "shape", ["rows", "columns", "source_columns"]),
        L(A.null_counts(facts), "nulls", F.col("column_name"), "missing"),
        W(A.exact_duplicates(facts), "duplicates", ["duplicate_rows", "groups"]),
        W(A.zero_negative_counts(facts), "zeros", ["zeros", "pct_zeros", "negatives"]),
        W(A.tukey_outliers(facts), "outliers", ["q1", "q3", "fence", "outliers", "pct_outliers"]),
        W(A.describe_measure(facts), "describe", ["n", "mean", "sd", "min", "q25", "median", "q75", "max"]),
        L(A.rows_per_year(facts), "rows_per_year", F.col("year"), "rows"),
        L(A.category_shares(facts, "entry_mode"), "mode_shares", F.col("member"), "total", pct_rank),
        L(A.top_categories(facts, "country", 3), "top_countries", F.col("member"), "total", pct_rank),
        W(A.break_evidence(facts, 2023), "break", ["countries_before", "countries_after", "viajero_prior", "viajero_cut"]),
        W(A.repeated_keys(facts), "repeated_keys", ["repeated_combinations", "rows_in_repeated"]),
        L(A.sentinel_audit(facts), "sentinel", "rows", "rows", F.array_join(F.col("years").cast("array<string>"), ",")),
        L(A.base_year_impact(facts), "shock_impact", F.col("year"), "pct"),
        L(A.log_histogram(spark, facts, 50), "log_histogram", F.col("bin"), "count",
          F.format_string("[%.6f, %.6f)", F.col("lower"), F.col("upper"))),
        L(A.period_totals(facts), "monthly_totals", F.date_format("month", "yyyy-MM"), "total",
          F.format_string("comparable=%.6f", F.col("comparable"))),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _rows(df):
    return sorted(
        ((r["section"], r["item"], r["detail"]), r["value"]) for r in df.collect()
    )


@pytest.mark.parametrize("which", ["small", "odd"])
def test_fused_profile_matches_sections(spark, which, request):
    folder = request.getfixturevalue(which)
    got, want = _rows(reports.profile_report(spark, folder)), _rows(_one_by_one(spark, folder))
    assert [k for k, _ in got] == [k for k, _ in want]
    for (k, a), (_, b) in zip(got, want):
        if a is None or b is None:
            assert a is None and b is None, k
        elif math.isnan(a) or math.isnan(b):
            assert math.isnan(a) and math.isnan(b), k
        else:
            assert math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9), (k, a, b)
