"""Loading landed arrival rows into a validated snapshot, each source file once.

Every run is one batch with its own id. Valid rows are appended to the
snapshot (partitioned by year), invalid rows to the quarantine with the
reasons they failed, and only then is the batch recorded in the ledger of
loaded source files. Readers keep the snapshot rows of recorded batches, so
a run that dies half-way leaves nothing visible and its files count as not
loaded: running it again loads them once.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from almanac.functions.columns import ENTRY_MODES, month_start

LEDGER_COLUMNS = ("source_file", "batch_id")
OPEN_FILES = 64


def _read_or_none(spark: SparkSession, path: str):
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def validation_reasons(df: DataFrame) -> DataFrame:
    """Adds ``reason``: the failed checks joined by ``; `` (NULL for a valid row)."""
    y = F.col("travellers")
    checks = [
        F.when(y.isNull(), F.lit("travellers missing")),
        F.when(F.isnan(y), F.lit("travellers not a number")),
        F.when(~F.isnan(y) & (y < 0), F.lit("travellers negative")),
        F.when(~F.col("month_no").between(1, 12) | F.col("month_no").isNull(), F.lit("month_no out of range")),
        F.when(~F.col("entry_mode").isin(ENTRY_MODES) | F.col("entry_mode").isNull(), F.lit("unknown entry_mode")),
    ]
    reason = F.concat_ws("; ", *checks)
    return df.withColumn("reason", F.when(reason != "", reason))


def _append_by_year(df: DataFrame, path: str) -> None:
    """Append to a table partitioned by year, one open file per year and task.

    By default Spark sorts each task's rows by year first, which spills whole
    rows to disk on large input. With more years than ``OPEN_FILES`` it still does.
    """
    conf, name = df.sparkSession.conf, "spark.sql.maxConcurrentOutputFileWriters"
    before = conf.get(name, None)
    conf.set(name, str(OPEN_FILES))
    try:
        df.write.mode("append").partitionBy("year").parquet(path)
    finally:
        conf.unset(name) if before is None else conf.set(name, before)


def committed_snapshot(spark: SparkSession, snapshot: str, ledger: str) -> DataFrame | None:
    snap = _read_or_none(spark, snapshot)
    led = _read_or_none(spark, ledger)
    if snap is None or led is None:
        return None
    # The ledger holds one row per loaded source file, far smaller than the snapshot; adaptive
    # execution broadcasts it when its measured size is under the broadcast threshold.
    batches = led.select("batch_id").distinct()
    return snap.join(batches, "batch_id", "left_semi").drop("batch_id")


def ingest(
    spark: SparkSession,
    landed: DataFrame,
    snapshot: str,
    quarantine: str,
    ledger: str,
) -> DataFrame:
    """Load the rows of source files not yet in the ledger; return the committed snapshot."""
    columns = landed.columns
    led = _read_or_none(spark, ledger)
    fresh = landed if led is None else landed.join(
        led.select("source_file").distinct(), "source_file", "left_anti"
    )
    batch = uuid.uuid4().hex
    checked = validation_reasons(fresh.select(*columns)).withColumn("batch_id", F.lit(batch))
    valid = checked.filter(F.col("reason").isNull()).drop("reason").withColumn(
        "month", month_start("year", "month_no")
    )
    invalid = checked.filter(F.col("reason").isNotNull())
    invalid.write.mode("append").parquet(quarantine)
    _append_by_year(valid, snapshot)
    files = fresh.select("source_file").distinct().withColumn("batch_id", F.lit(batch))
    files.write.mode("append").parquet(ledger)
    out = committed_snapshot(spark, snapshot, ledger)
    if out is None:
        return valid.drop("batch_id").limit(0).select(*columns, "month")
    return out.select(*columns, "month")
