"""Named jobs behind published traveller statistics: yearly tables, revisions and comparable countries."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from almanac.functions.columns import clean_measure, month_start, safe_ratio, strip_blank
from almanac.functions.text import nfc
from almanac.plans.common import arrivals, period_marks_of, write_table

YEARBOOK_DIMENSIONS = ("entry_mode", "region_two", "traveller_type")
OTHER_COUNTRIES = "Resto del mundo"


def revision_history(spark: SparkSession, folder: str) -> DataFrame:
    """How each month's total grew with every load that delivered rows for it.

    One row per month and load time, numbered from 0: what the load added,
    the total so far, and that total as a percentage of the latest one.
    """
    loads = (
        arrivals(spark, folder)
        .groupBy(month_start().alias("month"), "loaded_at")
        .agg(F.count(F.lit(1)).alias("rows"), F.coalesce(F.sum(clean_measure("travellers")), F.lit(0.0)).alias("added"))
    )
    # A month has as many rows here as loads that touched it.
    month = Window.partitionBy("month")
    so_far = month.orderBy("loaded_at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counted = loads.withColumns(
        {"revision": F.row_number().over(month.orderBy("loaded_at")) - 1, "total": F.sum("added").over(so_far)}
    )
    final = F.max_by("total", "revision").over(month)
    return counted.select("month", "loaded_at", "revision", "rows", "added", "total", safe_ratio(100.0 * F.col("total"), final).alias("pct_final"))


REVISION_HISTORY_SQL = """
WITH loads AS (
  SELECT make_date(year, month_no, 1) AS month, loaded_at, count(*) AS rows,
         coalesce(sum(travellers) FILTER (WHERE NOT isnan(travellers)), 0.0) AS added
  FROM arrivals GROUP BY 1, 2
), totals AS (
  SELECT *, (row_number() OVER w - 1)::INT AS revision, sum(added) OVER w AS total
  FROM loads WINDOW w AS (PARTITION BY month ORDER BY loaded_at ROWS UNBOUNDED PRECEDING)
), final AS (SELECT month, arg_max(total, revision) AS final FROM totals GROUP BY month)
SELECT month, loaded_at, revision, rows, added, total, 100.0 * total / nullif(final, 0) AS pct_final
FROM totals JOIN final USING (month)
"""


def yearbook_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Yearly totals by entry mode, coarse region and traveller type, with every subtotal.

    A dimension that is summed over is NULL. ``pct`` is the share of the
    year's grand total. ``previous`` is the same cell a year earlier, over the
    calendar months that the current year has, so an unfinished year is
    compared fairly.

    The facts are summed by month once. Each monthly sum then counts for its
    own year and as the earlier one of the next, so a single grouping gives
    both totals of a cell.
    """
    dims = list(YEARBOOK_DIMENSIONS)
    facts = arrivals(spark, folder).withColumn("region_two", strip_blank("region_two"))
    monthly = write_table(spark, facts.groupBy("year", "month_no", *dims).agg(F.sum(clean_measure("travellers")).alias("y")), "monthly-cells")
    # At most twelve rows a year.
    months = monthly.select("year", "month_no").distinct()
    role = lambda year, now: monthly.select(year.alias("year"), "month_no", *dims, "y", F.lit(now).alias("now"))
    earlier = role(F.col("year") + 1, False).join(F.broadcast(months), ["year", "month_no"], "left_semi")
    both = role(F.col("year"), True).unionByName(earlier)
    sets = [["year", *kept] for n in range(len(dims) + 1) for kept in combinations(dims, n)]
    total = lambda of: F.coalesce(F.sum(F.when(of, F.col("y"))), F.lit(0.0))
    cells = both.groupingSets([[F.col(c) for c in s] for s in sets], "year", *dims).agg(
        F.count_if("now").alias("rows"), total(F.col("now")).alias("total"), F.when(F.count_if(~F.col("now")) > 0, total(~F.col("now"))).alias("previous")
    )
    whole = F.max(F.when(F.coalesce(*dims).isNull(), F.col("total"))).over(Window.partitionBy("year"))
    return cells.where("rows > 0").select(
        "year", *dims, "total", safe_ratio(100.0 * F.col("total"), whole).alias("pct"), "previous",
        safe_ratio(100.0 * (F.col("total") - F.col("previous")), F.col("previous")).alias("change_pct"),
    )


YEARBOOK_TABLES_SQL = """
WITH v AS (
  SELECT year, month_no, entry_mode, regexp_replace(region_two, '^\\s+|\\s+$', '', 'g') AS region_two, traveller_type,
         CASE WHEN NOT isnan(travellers) THEN travellers END AS y
  FROM arrivals
), now AS (
  SELECT year, entry_mode, region_two, traveller_type, coalesce(sum(y), 0.0) AS total
  FROM v GROUP BY year, CUBE (entry_mode, region_two, traveller_type)
), before AS (
  SELECT year + 1 AS year, entry_mode, region_two, traveller_type, coalesce(sum(y), 0.0) AS previous
  FROM v WHERE (year + 1, month_no) IN (SELECT (year, month_no) FROM arrivals)
  GROUP BY year, CUBE (entry_mode, region_two, traveller_type)
), whole AS (
  SELECT year, total AS whole FROM now WHERE entry_mode IS NULL AND region_two IS NULL AND traveller_type IS NULL
)
SELECT n.year, n.entry_mode, n.region_two, n.traveller_type, n.total, 100.0 * n.total / nullif(w.whole, 0) AS pct,
       b.previous, 100.0 * (n.total - b.previous) / nullif(b.previous, 0) AS change_pct
FROM now n JOIN whole w ON w.year = n.year
LEFT JOIN before b ON b.year = n.year AND b.entry_mode IS NOT DISTINCT FROM n.entry_mode
  AND b.region_two IS NOT DISTINCT FROM n.region_two AND b.traveller_type IS NOT DISTINCT FROM n.traveller_type
"""


def comparable_countries(spark: SparkSession, folder: str) -> DataFrame:
    """Gap-free monthly series of the countries still reported after the break, and of all others together.

    The break is the earliest one marked. Names are compared and shown
    without outer white space and in composed Unicode form. Without a mark
    every country keeps its name.
    """
    facts = arrivals(spark, folder).groupBy("country", month_start().alias("ts")).agg(F.sum(clean_measure("travellers")).alias("y"))
    monthly = write_table(spark, facts.withColumn("country", nfc(strip_blank("country"))), "country-months")
    cut = period_marks_of(spark, folder).where("kind = 'break'").agg(F.min("start_date").alias("cut")).first()["cut"]
    first, last = monthly.agg(F.min("ts"), F.max("ts")).first()
    named = monthly.where("country is not null")
    reported = F.max(F.col("ts") >= F.lit(cut)) if cut else F.lit(True)
    kept = named.groupBy("country").agg(reported.alias("kept"))
    name = F.when(F.col("kept"), F.col("country")).otherwise(OTHER_COUNTRIES)
    sums = write_table(spark, named.join(kept, "country").groupBy(name.alias("country"), "ts").agg(F.sum("y").alias("y")), "comparable-sums")
    months = F.explode(F.sequence(F.lit(first), F.lit(last), F.expr("interval 1 month"))).alias("ts")
    return sums.select("country").distinct().select("country", months).join(sums, ["country", "ts"], "left").select(
        "country", "ts", F.coalesce("y", F.lit(0.0)).alias("y")
    )


COMPARABLE_COUNTRIES_SQL = """
WITH v AS (
  SELECT nfc_normalize(regexp_replace(country, '^\\s+|\\s+$', '', 'g')) AS country, make_date(year, month_no, 1) AS ts,
         CASE WHEN NOT isnan(travellers) THEN travellers END AS y
  FROM arrivals WHERE country IS NOT NULL
), cut AS (SELECT min(start_date) AS cut FROM period_marks WHERE kind = 'break'),
kept AS (SELECT DISTINCT country FROM v, cut WHERE cut IS NULL OR ts >= cut),
sums AS (
  SELECT CASE WHEN country IN (FROM kept) THEN country ELSE 'Resto del mundo' END AS country, ts, sum(y) AS y
  FROM v GROUP BY 1, 2
), spine AS (
  SELECT unnest(generate_series(min(make_date(year, month_no, 1)), max(make_date(year, month_no, 1)), INTERVAL 1 MONTH))::DATE AS ts
  FROM arrivals
)
SELECT c.country, s.ts, coalesce(x.y, 0.0) AS y
FROM (SELECT DISTINCT country FROM sums) c CROSS JOIN spine s LEFT JOIN sums x ON x.country = c.country AND x.ts = s.ts
"""
