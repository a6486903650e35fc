"""Session helpers: shared work folders for written intermediate tables.

Intermediate tables (the series panel, fitted models) are written to the
folder the cluster names in ``spark.checkpoint.dir`` so that lineage is cut
and a lost executor never forces a re-scan of the fact table. The setting is
read from the session; only a local session without it gets a private
temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for intermediate tables, set on the session if unset.

    On a cluster the folder must be configured (``spark.checkpoint.dir``);
    only a local-mode session falls back to a fresh temporary folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
            )
        root = tempfile.mkdtemp(prefix="almanac-")
        spark.conf.set("spark.checkpoint.dir", root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def work_path(spark: SparkSession, name: str) -> str:
    """A fresh, never reused path for one written intermediate table."""
    return f"{checkpoint_root(spark)}/almanac/{name}-{uuid.uuid4().hex}"


def local_session(app: str = "almanac", cores: str = "*", partitions: int = 8) -> SparkSession:
    """A local session configured the way the tests and examples run."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )
