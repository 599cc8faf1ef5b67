"""Session settings and table access shared by the jobs."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def use_utc(spark: SparkSession) -> SparkSession:
    """Report times are UTC; parsing, dates and hours follow the session time zone."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One Parquet table of a data folder, e.g. `<data_dir>/pings.parquet`."""
    return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))


def shared_dir(spark: SparkSession) -> str:
    """Folder shared by the cluster for checkpoints and stored tables.

    Taken from `spark.checkpoint.dir`. Only a local-mode session without that
    setting gets a fresh private folder; a cluster without it is an error,
    because a machine-local folder is not visible to other executors.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if configured:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return configured
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder that every executor can reach")
    folder = tempfile.mkdtemp(prefix="nearpass-")
    sc.setCheckpointDir(folder)
    return folder


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A new, unique folder under the shared folder for one run of a stateful job."""
    base = shared_dir(spark)
    return os.path.join(base, "nearpass", f"{label}-{uuid.uuid4().hex[:12]}")


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` to the shared checkpoint folder and continue from the stored copy.

    Cuts the lineage (a lost executor re-reads the stored rows instead of
    recomputing from raw input). The stored copy has no known partitioning; branches that
    need the same rows (both sides of a self-join, a window and its chunk
    summary) read them once instead of recomputing the scan and filters.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)
