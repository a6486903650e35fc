"""Reading the input tables of a folder.

Every table lives in ``<folder>/<name>.parquet``. Readers return lazy
DataFrames, so Catalyst prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The landed arrivals table, in source order.
ARRIVALS_SCHEMA = T.StructType(
    [
        T.StructField("year", T.IntegerType()),
        T.StructField("month_no", T.IntegerType()),
        T.StructField("month_name", T.StringType()),
        T.StructField("entry_mode", T.StringType()),
        T.StructField("border_post", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField("region_two", T.StringType()),
        T.StructField("tourism_region", T.StringType()),
        T.StructField("market_group", T.StringType()),
        T.StructField("residence_group", T.StringType()),
        T.StructField("traveller_type", T.StringType()),
        T.StructField("travellers", T.DoubleType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)

# Stored model fits, one row per fit.
MODEL_RUNS_SCHEMA = T.StructType(
    [
        T.StructField("fit_id", T.LongType()),
        T.StructField("run_id", T.LongType()),
        T.StructField("series_key", T.StringType()),
        T.StructField("model", T.StringType()),
        T.StructField("family", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("run_at", T.TimestampType()),
        T.StructField("params", T.StringType()),
        T.StructField("aic", T.DoubleType()),
        T.StructField("bic", T.DoubleType()),
        T.StructField("horizon", T.IntegerType()),
        T.StructField("forecast", T.StringType()),
        T.StructField("residuals", T.ArrayType(T.DoubleType())),
        T.StructField("residual_t0", T.IntegerType()),
    ]
)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def arrivals(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "arrivals")


def model_runs(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "model_runs")


def feature_values(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "feature_values")


def series_orders(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "series_orders")


def net_configs(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "net_configs")


def period_marks(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "period_marks")


def spread_if_narrow(df: DataFrame) -> DataFrame:
    """Spread rows over every core before heavy per-row work when the scan yields too few partitions.

    A source of a few large files (or files of one row group) scans into
    fewer partitions than the cluster has cores, which leaves a costly
    per-row stage, such as a text export, on a handful of tasks. Such input
    is spread round-robin first; a source already split into at least as
    many partitions as cores is left untouched, so large inputs pay no
    extra shuffle. Rows are placed by a hash of all their columns (repeated
    identical rows stay together, everything else spreads), which unlike a
    round-robin exchange needs no sort to stay deterministic on retries.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores, *[F.col(f"`{c}`") for c in df.columns])
