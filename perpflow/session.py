"""Session helpers: a local session for development and the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def local_session(app_name: str = "perpflow", cores: str = "*", shuffle_partitions: int = 8) -> SparkSession:
    """A local session with the settings the jobs assume (UTC, AQE, no UI)."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        # On one machine, listing the ~730 day folders of a table directly is
        # faster than a listing job with a task per folder; clusters keep the default.
        .config("spark.sql.sources.parallelPartitionDiscovery.threshold", "100000")
        .getOrCreate()
    )


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared folder for written tables and stream checkpoints.

    It is the session's ``spark.checkpoint.dir`` (or the context's checkpoint
    directory). Only when neither is set and the master is local does this
    create a private folder and register it as the checkpoint directory.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder for written tables")
        root = tempfile.mkdtemp(prefix="perpflow-")
    if not sc.getCheckpointDir():
        # DataFrame.checkpoint() writes under the context's checkpoint directory.
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared root for one run of one job."""
    return f"{shared_root(spark)}/perpflow/{name}/run-{uuid.uuid4().hex}"


def table_path(source_dir: str, name: str) -> str:
    """Path of a landed table in a source folder."""
    return os.path.join(source_dir, f"{name}.parquet") if "://" not in source_dir else f"{source_dir.rstrip('/')}/{name}.parquet"
