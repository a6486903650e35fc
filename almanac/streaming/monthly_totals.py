"""Monthly traveller totals per entry mode, maintained while arrival files land.

A Structured Streaming query reads the landing folder file by file in
arrival order and keeps one running aggregate per (month, entry mode) in
its checkpointed state. Late rows simply update their own month: there is
no watermark, so nothing is dropped for lateness, and the state is bounded
by months x entry modes. Each micro-batch appends only the groups it changed,
tagged with its batch id, to the result table; readers take the row of the
highest batch per group. Nothing is ever deleted or overwritten, so a crash
mid-write leaves the previous totals readable, a replayed batch writes the
same rows again (harmless), and a restarted query resumes from its
checkpoint without counting a file twice. A result table belongs with its
checkpoint: start a fresh pair to recount from nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from almanac.functions.columns import clean_measure, month_start


def monthly_totals(stream: DataFrame) -> DataFrame:
    return stream.groupBy(month_start("year", "month_no").alias("month"), "entry_mode").agg(
        F.coalesce(F.sum(clean_measure("travellers")), F.lit(0.0)).alias("travellers_total"),
        F.count(F.lit(1)).alias("rows"),
    )


def run(
    spark: SparkSession,
    landing: str,
    schema: T.StructType,
    checkpoint: str,
    table: str,
    files_per_trigger: int = 1,
) -> DataFrame:
    """Process every file now in ``landing`` and return the result table."""
    stream = (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_trigger)
        .parquet(landing)
    )

    def publish(batch: DataFrame, epoch: int) -> None:
        batch.withColumn("batch_id", F.lit(epoch).cast("long")).write.mode("append").parquet(table)

    query = (
        monthly_totals(stream)
        .writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(publish)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return current_totals(spark, table)


def current_totals(spark: SparkSession, table: str) -> DataFrame:
    """The latest totals of every (month, entry mode) in a result table written by ``run``."""
    latest = F.max_by(F.struct("travellers_total", "rows"), "batch_id")
    return (
        spark.read.parquet(table)
        .groupBy("month", "entry_mode")
        .agg(latest.alias("r"))
        .select("month", "entry_mode", "r.travellers_total", "r.rows")
    )
