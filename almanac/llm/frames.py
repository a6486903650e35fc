"""Shared pieces of the text jobs: inputs, written intermediate tables and bounded Arrow slices."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from almanac.session import work_path
from almanac.sources.tables import read_table


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "documents")


def labels(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "labels")


TEMPORARY: ContextVar[tuple[list[str], ...]] = ContextVar("tables to delete", default=())


def written(df: DataFrame, name: str, keep: bool = False) -> DataFrame:
    """``df`` written once to the session's shared folder and read back, which cuts its lineage.

    Inside ``temporary_tables`` the table goes with the others; one to ``keep`` outlives the innermost such block.
    """
    spark = df.sparkSession
    path = work_path(spark, name)
    df.write.parquet(path)
    blocks = TEMPORARY.get()[: -1 if keep else None]
    if blocks:
        blocks[-1].append(path)
    return spark.read.parquet(path)


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """Deletes at its end the tables that ``written`` has made inside."""
    tables: list[str] = []
    before = TEMPORARY.set((*TEMPORARY.get(), tables))
    try:
        yield
    finally:
        TEMPORARY.reset(before)
        for table in tables:
            path = spark._jvm.org.apache.hadoop.fs.Path(table)
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def fold(key: str, folds: int) -> Column:
    """The fold of a row: crc32 of its key as text, modulo ``folds`` (0 for a missing key)."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % folds, F.lit(0))


def share(*columns: str) -> Column:
    """A fixed pseudo-random number from 0 to 1 for a row, from a hash of ``columns``."""
    return F.pmod(F.xxhash64(*columns), F.lit(1 << 30)) / float(1 << 30)


def slices(batches: Iterator[pa.RecordBatch], rows: int = 256) -> Iterator[pa.RecordBatch]:
    """Smaller views of the batches, so that few texts are Python objects at a time."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)
