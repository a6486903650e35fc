"""Building gap-free monthly series from a fact table.

The panel is the long table ``(series_id, ts, t, y)``: one row per series and
calendar month, zero where the series had no facts. It is built from a single
scan of the facts with one grouping-set aggregate (total, and one level per
dimension), which Spark computes with a partial (map-side) aggregate, so a
hot member never concentrates raw rows in one task. The dense calendar is
generated per series with ``sequence``; no cross join is involved.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from almanac.functions.columns import clean_measure, month_start, strip_blank

TRAIN = "train"
TEST = "test"

# Dimensions rolled up into series, in the order their series are listed.
PANEL_DIMENSIONS = ("entry_mode", "country", "border_post")


def add_months(d: date, k: int) -> date:
    m = d.month - 1 + k
    return date(d.year + m // 12, m % 12 + 1, 1)


@dataclass(frozen=True)
class Calendar:
    """The shared monthly axis of a fact table and its chronological split."""

    start: date
    n_months: int
    train_fraction: float = 0.7

    @property
    def end(self) -> date:
        return add_months(self.start, self.n_months - 1)

    @property
    def n_train(self) -> int:
        # Binary floating point on purpose: 210 * 0.7 gives 147, 90 * 0.7 gives 62.
        return int(math.floor(self.n_months * self.train_fraction))

    @property
    def train_end(self) -> date:
        return add_months(self.start, self.n_train - 1)

    @property
    def n_test(self) -> int:
        return self.n_months - self.n_train

    def validate(self) -> "Calendar":
        if self.n_train < 1 or self.n_test < 1:
            raise ValueError(
                f"chronological split of {self.n_months} months at {self.train_fraction} "
                "leaves one side empty"
            )
        return self

    def spine(self, spark: SparkSession) -> DataFrame:
        """One row per month: ``ts date, t int`` (zero-based)."""
        return spark.range(self.n_months).select(
            F.add_months(F.lit(self.start), F.col("id").cast("int")).alias("ts"),
            F.col("id").cast("int").alias("t"),
        )

    def split(self, spark: SparkSession) -> DataFrame:
        """The spine with ``split`` set to train for the first ``n_train`` months."""
        return self.spine(spark).withColumn(
            "split", F.when(F.col("t") < self.n_train, F.lit(TRAIN)).otherwise(F.lit(TEST))
        )

    def month_index(self, ts: str | Column) -> Column:
        """Zero-based position of a month-start date on this calendar."""
        ts = F.col(ts) if isinstance(ts, str) else ts
        return F.months_between(ts, F.lit(self.start)).cast("int")


def calendar_of(facts: DataFrame, ts: str = "ts", train_fraction: float = 0.7) -> Calendar:
    """The calendar spanning the earliest to the latest month of ``facts``.

    Only the two bounds reach the driver.
    """
    row = facts.agg(F.min(ts).alias("lo"), F.max(ts).alias("hi")).first()
    if row is None or row["lo"] is None:
        raise ValueError("no months to build a calendar from")
    lo, hi = row["lo"], row["hi"]
    n = (hi.year - lo.year) * 12 + (hi.month - lo.month) + 1
    return Calendar(date(lo.year, lo.month, 1), n, train_fraction)


def monthly_facts(arrivals: DataFrame) -> DataFrame:
    """Facts reduced to what the series need: month, members and a clean measure."""
    return arrivals.select(
        month_start("year", "month_no").alias("ts"),
        F.col("entry_mode"),
        F.col("country"),
        strip_blank("border_post").alias("border_post"),
        clean_measure("travellers").alias("y"),
    )


def dimension_sums(facts: DataFrame, dimensions=PANEL_DIMENSIONS) -> DataFrame:
    """Monthly sums for the total and for every member of each dimension.

    Output: ``dimension string, member string, ts date, y double`` with
    dimension NULL for the total. NULL members are dropped; a month whose
    values are all NULL sums to NULL here and is zero-filled by the caller.
    """
    sets = [["ts"]] + [["ts", d] for d in dimensions]
    agg = facts.groupingSets(sets, "ts", *dimensions).agg(
        F.sum("y").alias("y"), F.grouping_id().alias("gid")
    )
    # grouping_id sets one bit per grouping column absent from the set (first column = highest bit).
    width = len(dimensions)
    level = F.lit(None).cast("string")
    member = F.lit(None).cast("string")
    for i, d in enumerate(dimensions):
        gid = (1 << width) - 1 - (1 << (width - 1 - i))
        level = F.when(F.col("gid") == gid, F.lit(d)).otherwise(level)
        member = F.when(F.col("gid") == gid, F.col(d)).otherwise(member)
    total_gid = (1 << width) - 1
    out = agg.select(
        level.alias("dimension"), member.alias("member"), F.col("ts"), F.col("y"), F.col("gid")
    )
    return out.filter((F.col("gid") == total_gid) | F.col("member").isNotNull()).drop("gid")


def series_id(dimension: str | Column = "dimension", member: str | Column = "member") -> Column:
    d = F.col(dimension) if isinstance(dimension, str) else dimension
    m = F.col(member) if isinstance(member, str) else member
    return F.when(d.isNull(), F.lit("total")).otherwise(F.concat(d, F.lit("="), m))


def densify(sums: DataFrame, calendar: Calendar) -> DataFrame:
    """Zero-fill ``(series_id, ts, y)`` sums onto every month of the calendar.

    Each series key generates its own month sequence, so the grid grows with
    series x months and never needs a cross join.
    """
    keys = sums.select("series_id").distinct()
    grid = keys.select(
        "series_id",
        F.posexplode(
            F.sequence(F.lit(calendar.start), F.lit(calendar.end), F.expr("INTERVAL 1 MONTH"))
        ).alias("t", "ts"),
    )
    joined = grid.join(sums.select("series_id", "ts", "y"), ["series_id", "ts"], "left")
    return joined.select(
        "series_id",
        "ts",
        F.col("t").cast("int").alias("t"),
        F.coalesce(F.col("y"), F.lit(0.0)).alias("y"),
    )


def top_members(sums: DataFrame, dimension: str, k: int) -> list[str]:
    """The ``k`` members of a dimension with the largest whole-period totals.

    Ties go to the smaller member. Only ``k`` names reach the driver.
    """
    rows = (
        sums.filter(F.col("dimension") == dimension)
        .groupBy("member")
        .agg(F.sum("y").alias("total"))
        .filter(F.col("total").isNotNull())
        .orderBy(F.desc("total"), F.asc("member"))
        .limit(k)
        .collect()
    )
    return [r["member"] for r in rows]


@dataclass
class Panel:
    """A written panel table with its calendar."""

    df: DataFrame
    calendar: Calendar
    top: dict

    @property
    def train(self) -> DataFrame:
        return self.df.filter(F.col("t") < self.calendar.n_train)

    @property
    def test(self) -> DataFrame:
        return self.df.filter(F.col("t") >= self.calendar.n_train)


def panel_sums(sums: DataFrame, top: dict) -> DataFrame:
    """Keep the total, every member, but only the top members where asked."""
    keep = F.col("dimension").isNull()
    for d in PANEL_DIMENSIONS:
        if d in top:
            keep = keep | ((F.col("dimension") == d) & F.col("member").isin(top[d]))
        else:
            keep = keep | (F.col("dimension") == d)
    return sums.filter(keep).select(
        series_id().alias("series_id"), "dimension", "member", "ts", "y"
    )


def longest_zero_run(series: DataFrame, value: str = "y") -> DataFrame:
    """Longest run of exact zeros per series, with the first month of the earliest longest run.

    Islands: a running count of non-zero points over the series order gives
    every zero run its own id. Output ``series_id, run int, run_start date``.
    """
    from pyspark.sql import Window

    w = Window.partitionBy("series_id").orderBy("t")
    marked = series.withColumn(
        "island", F.sum(F.when(F.col(value) != 0, 1).otherwise(0)).over(w)
    )
    runs = (
        marked.filter(F.col(value) == 0)
        .groupBy("series_id", "island")
        .agg(F.count(F.lit(1)).alias("run"), F.min("ts").alias("run_start"))
    )
    best = runs.groupBy("series_id").agg(
        F.max_by(F.struct("run", "run_start"), F.struct(F.col("run"), -F.unix_date("run_start")))
        .alias("b")
    )
    ids = series.select("series_id").distinct()
    return ids.join(best, "series_id", "left").select(
        "series_id",
        F.coalesce(F.col("b.run"), F.lit(0)).cast("int").alias("run"),
        F.col("b.run_start").alias("run_start"),
    )


def future_periods(last: DataFrame, horizon: int, last_col: str = "last_ts") -> DataFrame:
    """The ``horizon`` month starts after each series' last month: ``series_id, step, ts``."""
    if horizon < 1:
        raise ValueError("horizon must be at least 1")
    return last.select(
        "series_id",
        F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("step"),
        F.col(last_col),
    ).select(
        "series_id",
        F.col("step").cast("int").alias("step"),
        F.add_months(F.col(last_col), F.col("step")).alias("ts"),
    )
