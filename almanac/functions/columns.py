"""Column expressions shared by the operators.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Traveller types that are reported the same way over the whole history.
COMPARABLE_TYPES = ["Turista", "Excursionista"]

# Entry modes a valid arrivals row may carry.
ENTRY_MODES = ["Aérea", "Terrestre", "Marítima"]


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_measure(c: str | Column) -> Column:
    """The measure with NaN turned into NULL, so aggregates skip both."""
    x = col(c)
    return F.when(~F.isnan(x), x)


def month_start(year: str | Column = "year", month: str | Column = "month_no") -> Column:
    """First day of the month as a date."""
    return F.make_date(col(year), col(month), F.lit(1))


def month_label(date: str | Column) -> Column:
    """A month as ``YYYY-MM``."""
    return F.date_format(col(date), "yyyy-MM")


def strip_blank(c: str | Column) -> Column:
    """Remove leading and trailing white space, tabs included (``trim`` keeps tabs)."""
    return F.regexp_replace(col(c), r"^\s+|\s+$", "")


def safe_ratio(num: Column, den: Column) -> Column:
    """num / den, NULL when den is 0 or NULL."""
    return F.try_divide(num, den)


def nan_to_null(c: str | Column) -> Column:
    x = col(c)
    return F.when(~F.isnan(x), x)


def safe_corr(x: str | Column, y: str | Column) -> Column:
    """Pearson correlation, NULL for a constant column instead of an error."""
    x, y = col(x), col(y)
    return F.try_divide(F.covar_samp(x, y), F.stddev_samp(x) * F.stddev_samp(y))


def chi2_sf_even(q: Column, dof: int) -> Column:
    """Upper tail of a chi-square with an even number of degrees of freedom.

    P(X > q) = exp(-q/2) * sum_{j < dof/2} (q/2)^j / j!
    """
    if dof % 2:
        raise ValueError("dof must be even")
    half = q / 2.0
    terms = [F.pow(half, F.lit(float(j))) / F.lit(float(_factorial(j))) for j in range(dof // 2)]
    total = terms[0]
    for term in terms[1:]:
        total = total + term
    return F.exp(-half) * total


def _factorial(n: int) -> int:
    out = 1
    for i in range(2, n + 1):
        out *= i
    return out
