"""Named input and output jobs: exact round trips and the validated ingest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

import hashlib

from almanac.session import checkpoint_root, work_path
from almanac.sources import ingest as ING
from almanac.sources import roundtrip as RT
from almanac.sources import snapshot as SN
from almanac.sources import tables


def csv_exact_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Arrivals written to UTF-8 CSV with an exact measure encoding and read back unchanged."""
    src = spark.read.schema(tables.ARRIVALS_SCHEMA).parquet(tables.table_path(folder, "arrivals"))
    path = work_path(spark, "arrivals-csv")
    RT.write_exact_csv(tables.spread_if_narrow(src), path)
    return RT.read_exact_csv(spark, path, tables.ARRIVALS_SCHEMA)


def results_json_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Stored fits written as UTF-8 JSON lines and read back with the table's schema."""
    src = spark.read.schema(tables.MODEL_RUNS_SCHEMA).parquet(tables.table_path(folder, "model_runs"))
    path = work_path(spark, "model-runs-json")
    RT.write_json(src, path)
    return RT.read_json(spark, path, tables.MODEL_RUNS_SCHEMA)


def ingest_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Landed arrival rows validated into a snapshot with a month column, bad rows quarantined."""
    landed = spark.read.schema(tables.ARRIVALS_SCHEMA).parquet(tables.table_path(folder, "arrivals"))
    root = work_path(spark, "ingest")
    return ING.ingest(spark, landed, f"{root}/snapshot", f"{root}/quarantine", f"{root}/ledger")


def _read_arrivals(spark: SparkSession, path: str) -> DataFrame:
    return tables.spread_if_narrow(spark.read.schema(tables.ARRIVALS_SCHEMA).parquet(path))


def load_facts(spark: SparkSession, folder: str, use_snapshot: bool = True) -> DataFrame:
    """Arrivals with their month column, from a snapshot reused while the source is unchanged.

    The snapshot lives in the session's shared work folder under a name
    derived from the source path, so every job of a cluster shares it.
    """
    source = tables.table_path(folder, "arrivals")
    key = hashlib.sha1(source.encode("utf-8")).hexdigest()[:16]
    root = f"{checkpoint_root(spark)}/almanac/snapshots/arrivals-{key}"
    facts, _ = SN.load_facts(spark, source, root, _read_arrivals, use_snapshot)
    return facts


LOAD_FACTS_SQL = "SELECT *, make_date(year, month_no, 1) AS month FROM arrivals"

CSV_EXACT_ROUNDTRIP_SQL = "SELECT * FROM arrivals"

RESULTS_JSON_ROUNDTRIP_SQL = "SELECT * FROM model_runs"

INGEST_ARRIVALS_SQL = """
SELECT *, make_date(year, month_no, 1) AS month FROM arrivals
WHERE travellers IS NOT NULL AND NOT isnan(travellers) AND travellers >= 0
  AND month_no BETWEEN 1 AND 12 AND entry_mode IN ('Aérea', 'Terrestre', 'Marítima')
"""
