"""Exactly-once incremental ingest of delivered files into the typed table and its quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nearpass.sources import positions
from nearpass.streaming.deliveries import run_deliveries


def ingest_deliveries(spark: SparkSession, landing: str, table_dir: str, checkpoint: str, files_per_batch: int = 1):
    """Ingest every delivered file once: accepted rows by report day, rejected rows by reason.

    Late files land in their rows' own `event_day` partitions. Output
    partitions also carry the batch id, and dynamic overwrite makes a
    replayed batch rewrite only its own partitions.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        staged = positions.with_ingest_reason(positions.typed(batch)).withColumn("batch_id", F.lit(batch_id))
        positions.write_ingest(staged, f"{table_dir}/accepted", f"{table_dir}/quarantine", ["batch_id"])

    return run_deliveries(spark, landing, checkpoint, handle, files_per_batch, name=None)


def read_ingested(spark: SparkSession, table_dir: str) -> DataFrame:
    """The accepted table as written by `ingest_deliveries`."""
    return spark.read.parquet(f"{table_dir}/accepted").select(*positions.INGEST_COLUMNS)


def read_quarantine(spark: SparkSession, table_dir: str) -> DataFrame:
    return spark.read.parquet(f"{table_dir}/quarantine").select(*positions.QUARANTINE_COLUMNS)
