"""A fact snapshot that is reused while it is at least as new as its source.

Reading the landed source (many files, a costly format) every time is slow,
so the facts are kept as a Parquet snapshot. Each snapshot version is a new
folder; a version becomes visible only when its stamp row is written after
it, so a load that dies half-way leaves the previous version in use. The
stamp records the newest modification time and the number and total size
of the source files; a later load reuses the snapshot when the source has
no newer, added or removed file, and otherwise writes a fresh version.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from almanac.functions.columns import month_start


def source_stamp(spark: SparkSession, path: str) -> tuple:
    """``(newest modification time, file count, total bytes)`` of the files under ``path``."""
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(path)
        .agg(F.max("modificationTime").alias("newest"), F.count(F.lit(1)).alias("files"),
             F.sum("length").alias("bytes"))
        .first()
    )
    return files["newest"], int(files["files"]), int(files["bytes"] or 0)


def _latest_stamp(spark: SparkSession, root: str):
    try:
        stamps = spark.read.parquet(f"{root}/stamps")
    except AnalysisException:
        return None
    return stamps.orderBy(F.desc("written_at"), F.desc("version")).first()


def load_facts(
    spark: SparkSession, source: str, root: str, read_source, use_snapshot: bool = True
) -> tuple[DataFrame, bool]:
    """The facts with their month column, and whether the snapshot was reused.

    ``read_source(spark, source)`` reads the landed facts. With
    ``use_snapshot`` false the source is read directly and no snapshot is
    touched.
    """
    if not use_snapshot:
        facts = read_source(spark, source)
        return facts.withColumn("month", month_start("year", "month_no")), False
    newest, files, size = source_stamp(spark, source)
    last = _latest_stamp(spark, root)
    if (
        last is not None
        and last["source_files"] == files
        and last["source_bytes"] == size
        and last["source_newest"] >= newest
    ):
        return spark.read.parquet(f"{root}/versions/{last['version']}"), True
    version = uuid.uuid4().hex
    facts = read_source(spark, source).withColumn("month", month_start("year", "month_no"))
    facts.write.mode("errorifexists").parquet(f"{root}/versions/{version}")
    stamp = spark.createDataFrame(
        [(version, newest, files, size)],
        "version string, source_newest timestamp, source_files long, source_bytes long",
    ).withColumn("written_at", F.current_timestamp())
    stamp.coalesce(1).write.mode("append").parquet(f"{root}/stamps")
    return spark.read.parquet(f"{root}/versions/{version}"), False
