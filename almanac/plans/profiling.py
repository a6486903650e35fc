"""Named profiling jobs over the arrivals table.

Each job reads the folder's arrivals table and returns one result
DataFrame. The ``*_SQL`` constants state the same results in plain SQL over
a view named ``arrivals``; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from almanac.functions.columns import month_label, month_start
from almanac.operators import profile as A
from almanac.plans.common import arrivals


def table_shape(spark: SparkSession, folder: str) -> DataFrame:
    """Row and column counts of the arrivals table."""
    return A.table_shape(arrivals(spark, folder))


TABLE_SHAPE_SQL = """
SELECT count(*)::BIGINT AS rows,
       (SELECT count(*) FROM information_schema.columns WHERE table_name = 'arrivals')::INT AS columns,
       (SELECT count(*) FROM information_schema.columns
         WHERE table_name = 'arrivals' AND column_name <> 'month')::INT AS source_columns
FROM arrivals
"""


def null_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Missing values per column of arrivals (NaN counts in the measure) and in total."""
    return A.null_counts(arrivals(spark, folder))


NULL_COUNTS_SQL = """
WITH c AS (
  SELECT count(*) FILTER (WHERE year IS NULL) AS year,
         count(*) FILTER (WHERE month_no IS NULL) AS month_no,
         count(*) FILTER (WHERE month_name IS NULL) AS month_name,
         count(*) FILTER (WHERE entry_mode IS NULL) AS entry_mode,
         count(*) FILTER (WHERE border_post IS NULL) AS border_post,
         count(*) FILTER (WHERE country IS NULL) AS country,
         count(*) FILTER (WHERE region IS NULL) AS region,
         count(*) FILTER (WHERE region_two IS NULL) AS region_two,
         count(*) FILTER (WHERE tourism_region IS NULL) AS tourism_region,
         count(*) FILTER (WHERE market_group IS NULL) AS market_group,
         count(*) FILTER (WHERE residence_group IS NULL) AS residence_group,
         count(*) FILTER (WHERE traveller_type IS NULL) AS traveller_type,
         count(*) FILTER (WHERE travellers IS NULL OR isnan(travellers)) AS travellers,
         count(*) FILTER (WHERE source_file IS NULL) AS source_file,
         count(*) FILTER (WHERE loaded_at IS NULL) AS loaded_at
  FROM arrivals
), u AS (
  UNPIVOT c ON COLUMNS(*) INTO NAME column_name VALUE missing
)
SELECT column_name, missing::BIGINT AS missing FROM u
UNION ALL
SELECT 'ALL', sum(missing)::BIGINT FROM u
"""


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Rows repeating an earlier identical row, over all columns."""
    return A.exact_duplicates(arrivals(spark, folder))


EXACT_DUPLICATES_SQL = """
WITH g AS (
  SELECT count(*) AS c FROM arrivals
  GROUP BY year, month_no, month_name, entry_mode, border_post, country, region, region_two,
           tourism_region, market_group, residence_group, traveller_type, travellers,
           source_file, loaded_at
)
SELECT coalesce(sum(c - 1), 0)::BIGINT AS duplicate_rows,
       count(*) FILTER (WHERE c > 1)::BIGINT AS groups
FROM g
"""


def zero_negative_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Zeros and negatives of the traveller measure."""
    return A.zero_negative_counts(arrivals(spark, folder))


ZERO_NEGATIVE_COUNTS_SQL = """
SELECT count(*) FILTER (WHERE travellers = 0 AND NOT isnan(travellers))::BIGINT AS zeros,
       100.0 * count(*) FILTER (WHERE travellers = 0 AND NOT isnan(travellers)) / count(*) AS pct_zeros,
       count(*) FILTER (WHERE travellers < 0 AND NOT isnan(travellers))::BIGINT AS negatives
FROM arrivals
"""


def tukey_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Upper Tukey fence of the measure from exact quartiles, and the values above it."""
    return A.tukey_outliers(arrivals(spark, folder))


TUKEY_OUTLIERS_SQL = """
WITH v AS (SELECT travellers AS x FROM arrivals WHERE travellers IS NOT NULL AND NOT isnan(travellers)),
q AS (SELECT quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.75) AS q3, count(*) AS n FROM v)
SELECT q1, q3, q3 + 1.5 * (q3 - q1) AS fence,
       (SELECT count(*) FROM v WHERE x > q3 + 1.5 * (q3 - q1))::BIGINT AS outliers,
       100.0 * (SELECT count(*) FROM v WHERE x > q3 + 1.5 * (q3 - q1)) / n AS pct_outliers
FROM q
"""


def approx_tukey_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Upper Tukey fence from sketch quartiles, for tables too large for exact quantiles."""
    return A.approx_tukey_outliers(arrivals(spark, folder))


def rows_per_year(spark: SparkSession, folder: str) -> DataFrame:
    """Number of arrivals rows in each year."""
    return A.rows_per_year(arrivals(spark, folder))


ROWS_PER_YEAR_SQL = "SELECT year, count(*)::BIGINT AS rows FROM arrivals GROUP BY year"


def describe_measure(spark: SparkSession, folder: str) -> DataFrame:
    """Count, mean, sd, min, exact quartiles and max of the measure."""
    return A.describe_measure(arrivals(spark, folder))


DESCRIBE_MEASURE_SQL = """
WITH v AS (SELECT travellers AS x FROM arrivals WHERE travellers IS NOT NULL AND NOT isnan(travellers))
SELECT count(*)::BIGINT AS n, avg(x) AS mean, stddev_samp(x) AS sd, min(x) AS min,
       quantile_cont(x, 0.25) AS q25, quantile_cont(x, 0.5) AS median,
       quantile_cont(x, 0.75) AS q75, max(x) AS max
FROM v
"""


def max_row_context(spark: SparkSession, folder: str) -> DataFrame:
    """Members and month of the row with the largest measure."""
    return A.max_row_context(arrivals(spark, folder))


MAX_ROW_CONTEXT_SQL = """
SELECT travellers, entry_mode, border_post, country, traveller_type,
       strftime(make_date(year, month_no, 1), '%Y-%m') AS period
FROM arrivals
WHERE travellers IS NOT NULL AND NOT isnan(travellers)
ORDER BY travellers DESC, make_date(year, month_no, 1),
         border_post NULLS FIRST, country NULLS FIRST, traveller_type NULLS FIRST,
         residence_group NULLS FIRST
LIMIT 1
"""


def category_shares(spark: SparkSession, folder: str) -> DataFrame:
    """Traveller total per entry mode with its share, largest first."""
    return A.category_shares(arrivals(spark, folder), "entry_mode")


CATEGORY_SHARES_SQL = """
WITH t AS (
  SELECT entry_mode AS member,
         coalesce(sum(CASE WHEN NOT isnan(travellers) THEN travellers END), 0.0) AS total
  FROM arrivals WHERE entry_mode IS NOT NULL GROUP BY entry_mode
)
SELECT member, total, 100.0 * total / sum(total) OVER () AS pct,
       row_number() OVER (ORDER BY total DESC, member)::INT AS rank
FROM t
"""


def top_categories(spark: SparkSession, folder: str) -> DataFrame:
    """The three countries with the largest totals and their shares of all countries."""
    return A.top_categories(arrivals(spark, folder), "country", 3)


TOP_CATEGORIES_SQL = """
WITH t AS (
  SELECT country AS member,
         coalesce(sum(CASE WHEN NOT isnan(travellers) THEN travellers END), 0.0) AS total
  FROM arrivals WHERE country IS NOT NULL GROUP BY country
), r AS (
  SELECT member, total, 100.0 * total / sum(total) OVER () AS pct,
         row_number() OVER (ORDER BY total DESC, member)::INT AS rank
  FROM t
)
SELECT * FROM r WHERE rank <= 3
"""


def break_evidence(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct countries either side of 2023 and the Viajero type's totals either side."""
    return A.break_evidence(arrivals(spark, folder), 2023)


BREAK_EVIDENCE_SQL = """
SELECT 2023 AS cut_year,
       count(DISTINCT country) FILTER (WHERE year < 2023)::BIGINT AS countries_before,
       count(DISTINCT country) FILTER (WHERE year >= 2023)::BIGINT AS countries_after,
       coalesce(sum(travellers) FILTER (WHERE traveller_type = 'Viajero' AND year = 2022
                                         AND NOT isnan(travellers)), 0.0) AS viajero_prior,
       coalesce(sum(travellers) FILTER (WHERE traveller_type = 'Viajero' AND year = 2023
                                         AND NOT isnan(travellers)), 0.0) AS viajero_cut
FROM arrivals
"""


def repeated_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Dimension combinations (residence group ignored) that occur more than once."""
    return A.repeated_keys(arrivals(spark, folder))


REPEATED_KEYS_SQL = """
WITH g AS (
  SELECT count(*) AS c FROM arrivals
  WHERE year IS NOT NULL AND month_no IS NOT NULL AND entry_mode IS NOT NULL
    AND border_post IS NOT NULL AND country IS NOT NULL AND traveller_type IS NOT NULL
  GROUP BY year, month_no, entry_mode, border_post, country, traveller_type
)
SELECT count(*) FILTER (WHERE c > 1)::BIGINT AS repeated_combinations,
       coalesce(sum(c) FILTER (WHERE c > 1), 0)::BIGINT AS rows_in_repeated
FROM g
"""


def sentinel_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Rows whose coarse region is the unassigned code 0, with share and years."""
    return A.sentinel_audit(arrivals(spark, folder))


SENTINEL_AUDIT_SQL = """
WITH m AS (SELECT year, regexp_replace(region_two, '^[ \\t\\n\\r\\f]+|[ \\t\\n\\r\\f]+$', '', 'g') = '0' AS marked
           FROM arrivals)
SELECT count(*) FILTER (WHERE marked)::BIGINT AS rows,
       100.0 * count(*) FILTER (WHERE marked) / count(*) AS pct,
       coalesce(list_sort(list_distinct(list(year) FILTER (WHERE marked))), []::INT[]) AS years
FROM m
"""


def base_year_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Comparable totals of 2020 and 2021 as a percent of 2019."""
    return A.base_year_impact(arrivals(spark, folder), 2019, (2020, 2021))


BASE_YEAR_IMPACT_SQL = """
WITH c AS (
  SELECT year, CASE WHEN NOT isnan(travellers) THEN travellers END AS y
  FROM arrivals WHERE traveller_type IN ('Turista', 'Excursionista')
), b AS (SELECT coalesce(sum(y) FILTER (WHERE year = 2019), 0.0) AS base FROM c),
yrs AS (SELECT unnest([2020, 2021]) AS year)
SELECT yrs.year::INT AS year, 2019 AS base_year, b.base,
       coalesce((SELECT sum(y) FROM c WHERE c.year = yrs.year), 0.0) AS total,
       100.0 * coalesce((SELECT sum(y) FROM c WHERE c.year = yrs.year), 0.0) / b.base AS pct
FROM yrs, b
WHERE b.base <> 0
"""


def log_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Fifty equal-width bins of ln(1 + travellers)."""
    return A.log_histogram(spark, arrivals(spark, folder), 50)


LOG_HISTOGRAM_SQL = """
WITH v AS (
  SELECT ln(1 + travellers) AS x FROM arrivals
  WHERE travellers IS NOT NULL AND NOT isnan(travellers) AND travellers > -1
), b AS (SELECT min(x) AS lo, max(x) AS hi, (max(x) - min(x)) / 50 AS w FROM v),
c AS (
  SELECT CASE WHEN b.w > 0 THEN least(floor((x - b.lo) / b.w), 49) ELSE 0 END::INT AS bin, count(*) AS n
  FROM v, b GROUP BY 1
), bins AS (SELECT range::INT AS bin FROM range(50))
SELECT bins.bin, b.lo + bins.bin * b.w AS lower, b.lo + (bins.bin + 1) * b.w AS upper,
       coalesce(c.n, 0)::BIGINT AS count
FROM bins CROSS JOIN b LEFT JOIN c ON c.bin = bins.bin
"""


def period_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly totals, overall and for comparable traveller types, gaps not filled."""
    return A.period_totals(arrivals(spark, folder))


PERIOD_TOTALS_SQL = """
SELECT make_date(year, month_no, 1) AS month,
       coalesce(sum(CASE WHEN NOT isnan(travellers) THEN travellers END), 0.0) AS total,
       coalesce(sum(CASE WHEN NOT isnan(travellers) THEN travellers END)
                FILTER (WHERE traveller_type IN ('Turista', 'Excursionista')), 0.0) AS comparable
FROM arrivals GROUP BY 1
"""


def member_impact(spark: SparkSession, folder: str) -> DataFrame:
    """2020 and 2021 totals as percent of 2019 per entry mode and overall, all types."""
    return A.member_impact(arrivals(spark, folder), "entry_mode", 2019, (2020, 2021))


MEMBER_IMPACT_SQL = """
WITH v AS (SELECT entry_mode, year, CASE WHEN NOT isnan(travellers) THEN travellers END AS y FROM arrivals),
g AS (
  SELECT entry_mode AS member,
         coalesce(sum(y) FILTER (WHERE year = 2019), 0.0) AS base,
         coalesce(sum(y) FILTER (WHERE year = 2020), 0.0) AS y2020,
         coalesce(sum(y) FILTER (WHERE year = 2021), 0.0) AS y2021
  FROM v WHERE entry_mode IS NOT NULL GROUP BY entry_mode
  UNION ALL
  SELECT 'ALL',
         coalesce(sum(y) FILTER (WHERE year = 2019), 0.0),
         coalesce(sum(y) FILTER (WHERE year = 2020), 0.0),
         coalesce(sum(y) FILTER (WHERE year = 2021), 0.0)
  FROM v
)
SELECT member, base, y2020, y2021,
       CASE WHEN base <> 0 THEN 100.0 * y2020 / base END AS pct_2020,
       CASE WHEN base <> 0 THEN 100.0 * y2021 / base END AS pct_2021
FROM g
"""


def derive_period(spark: SparkSession, folder: str) -> DataFrame:
    """Month-start date and YYYY-MM label of every (year, month) present, with row counts."""
    facts = arrivals(spark, folder)
    return (
        facts.groupBy("year", "month_no")
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(
            "year",
            "month_no",
            month_start("year", "month_no").alias("month"),
            month_label(month_start("year", "month_no")).alias("label"),
            "rows",
        )
    )


DERIVE_PERIOD_SQL = """
SELECT year, month_no, make_date(year, month_no, 1) AS month,
       strftime(make_date(year, month_no, 1), '%Y-%m') AS label, count(*)::BIGINT AS rows
FROM arrivals GROUP BY year, month_no
"""


SLICE_COLUMNS = (
    "year",
    "month_no",
    "entry_mode",
    "border_post",
    "country",
    "traveller_type",
    "residence_group",
    "travellers",
    "source_file",
)


def slice_facts(
    spark: SparkSession,
    folder: str,
    entry_mode: str = "Aérea",
    traveller_types=("Turista", "Excursionista"),
    first_month: str = "2015-01-01",
    last_month: str = "2019-12-01",
) -> DataFrame:
    """Arrivals rows of one entry mode and some traveller types within a month range.

    The range is also stated on ``year`` so the parquet scan can skip row
    groups; the month test then applies the exact bounds.
    """
    facts = arrivals(spark, folder)
    lo, hi = F.lit(first_month).cast("date"), F.lit(last_month).cast("date")
    month = month_start("year", "month_no")
    return facts.filter(
        (F.col("entry_mode") == entry_mode)
        & F.col("traveller_type").isin(list(traveller_types))
        & F.col("year").between(int(first_month[:4]), int(last_month[:4]))
        & month.between(lo, hi)
    ).select(*SLICE_COLUMNS)


SLICE_FACTS_SQL = """
SELECT year, month_no, entry_mode, border_post, country, traveller_type, residence_group,
       travellers, source_file
FROM arrivals
WHERE entry_mode = 'Aérea' AND traveller_type IN ('Turista', 'Excursionista')
  AND make_date(year, month_no, 1) BETWEEN DATE '2015-01-01' AND DATE '2019-12-01'
"""
