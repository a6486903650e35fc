"""Shared inputs of the named jobs: the fact table and its series panel.

The panel is the most reused intermediate. It is built once per input (one
scan of the facts, one grouping-set aggregate), written to the session's
shared work folder, and read back, so later jobs start from a small table
with no lineage back to the facts. Within a session a panel is reused while
the input files are unchanged (same paths, sizes and modification times).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from almanac.operators import panel as P
from almanac.session import work_path
from almanac.sources import tables

_PANELS: dict = {}


def input_stamp(spark: SparkSession, path: str) -> tuple:
    """A fingerprint of the files under ``path``: count, bytes, newest time and a hash of the listing.

    Computed as one aggregate, so a table of many files never lists them on the driver.
    """
    row = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(path)
        .agg(
            F.count(F.lit(1)).alias("files"),
            F.sum("length").alias("bytes"),
            F.max("modificationTime").alias("newest"),
            F.sum(F.xxhash64("path", "modificationTime", "length").cast("decimal(38,0)")).alias("h"),
        )
        .first()
    )
    return (row["files"], row["bytes"], str(row["newest"]), str(row["h"]))


def write_table(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh folder in the shared work area and read it back."""
    path = work_path(spark, name)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def arrivals(spark: SparkSession, folder: str) -> DataFrame:
    return tables.arrivals(spark, folder)


def panel(
    spark: SparkSession, folder: str, top_countries: int = 3, train_fraction: float = 0.7
) -> P.Panel:
    """The written series panel of ``folder``'s arrivals table.

    Series: the total, every entry mode, the ``top_countries`` largest
    countries and every border post (blanks trimmed).
    """
    path = tables.table_path(folder, "arrivals")
    key = (spark.sparkContext.applicationId, path, top_countries, train_fraction, input_stamp(spark, path))
    hit = _PANELS.get(key)
    if hit is not None:
        return hit
    facts = P.monthly_facts(spark.read.parquet(path))
    sums = write_table(spark, P.dimension_sums(facts), "dimension-sums")
    calendar = P.calendar_of(sums, "ts", train_fraction).validate()
    top = {"country": P.top_members(sums, "country", top_countries)}
    dense = P.densify(P.panel_sums(sums, top), calendar)
    built = P.Panel(write_table(spark, dense, "panel"), calendar, top)
    _PANELS[key] = built
    return built


def period_marks_of(spark: SparkSession, folder: str) -> DataFrame:
    return tables.period_marks(spark, folder)


def training(spark: SparkSession, folder: str) -> DataFrame:
    """Training months of every panel series: ``series_id, ts, t, y``."""
    return panel(spark, folder).train


def series_ids(spark: SparkSession, folder: str) -> DataFrame:
    return panel(spark, folder).df.select("series_id").distinct()


def latest_rows(df: DataFrame, keys, order) -> DataFrame:
    """The last row per key under ``order`` (a list of columns, latest last)."""
    best = F.max_by(F.struct(*df.columns), F.struct(*order))
    return df.groupBy(*keys).agg(best.alias("r")).select("r.*")
