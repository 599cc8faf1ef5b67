"""Stored intermediate tables and text-to-array helpers shared by the corpus operators."""

from __future__ import annotations

import gc
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nearpass.session import new_run_dir, read_table

__all__ = ["Scratch", "batches_by_size", "free_shuffles", "join_null_safe", "numbered", "read_table", "stored", "text_bytes", "thousands"]

#: Bytes of text turned into arrays at once; a longer document forms a batch of its own.
BATCH_BYTES = 1 << 18


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write `df` as Parquet under the cluster's shared folder and continue from the stored rows.

    A lost executor then costs a re-read, not a recomputation, and later steps
    read only the columns they use.
    """
    return Scratch(df.sparkSession, label).put(df)


def numbered(docs: DataFrame, label: str, *order: str | Column) -> DataFrame:
    """The stored rows with a unique number `row`, which rises in the given order if there is one.

    A doc_id may be missing or shared; the number tells such rows apart, and as it
    is stored, every later read sees the same one.
    """
    rows = docs.withColumn("row", F.monotonically_increasing_id())
    if order:
        # the first number splits rows that are equal in the order over several tasks
        rows = rows.orderBy(*order, "row").withColumn("row", F.monotonically_increasing_id())
    return stored(rows, label)


class Scratch:
    """Stored versions of one table that an iterative job keeps replacing."""

    def __init__(self, spark: SparkSession, label: str):
        self.spark, self.base, self.version = spark, new_run_dir(spark, label), 0

    def put(self, df: DataFrame) -> DataFrame:
        """Store the next version and return it."""
        self.version += 1
        df.write.parquet(self._path(self.version))
        return self.spark.read.schema(df.schema).parquet(self._path(self.version))

    def drop_before_last(self) -> None:
        """Delete the version before the last one, which this object wrote itself."""
        if self.version > 1:
            self.drop(self.version - 1)

    def drop(self, version: int) -> None:
        """Delete a version that nothing reads any more."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self._path(version))
        path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)

    def _path(self, version: int) -> str:
        return f"{self.base}/{version}"


def free_shuffles(spark: SparkSession) -> None:
    """Have Spark delete the shuffle files of finished steps.

    It does so once the driver's garbage is collected, which by itself may take
    half an hour; until then they fill the executors' disks.
    """
    gc.collect()
    spark._jvm.System.gc()


def join_null_safe(left: DataFrame, right: DataFrame, keys: list[str], how: str) -> DataFrame:
    """Join on equal keys, where null equals null; the right side's keys are left out."""
    right = right.withColumnsRenamed({k: f"__{k}" for k in keys})
    on = [left[k].eqNullSafe(right[f"__{k}"]) for k in keys]
    return left.join(right, on, how).drop(*[f"__{k}" for k in keys])


def text_bytes(column: pa.Array) -> list[bytes]:
    """The texts of an Arrow string column as UTF-8 bytes; null is empty."""
    if not len(column):
        return []
    column = column.cast(pa.large_binary())
    return [x or b"" for x in column.to_pylist()]


def thousands(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most a thousand, so that few texts are copied at once."""
    for batch in batches:
        for first in range(0, batch.num_rows, 1000):
            yield batch.slice(first, 1000)


def batches_by_size(texts: list[bytes]) -> Iterator[tuple[int, int]]:
    """Consecutive [first, last) ranges of texts of about BATCH_BYTES each."""
    first, size = 0, 0
    for i, text in enumerate(texts):
        if size and size + len(text) > BATCH_BYTES:
            yield first, i
            first, size = i, 0
        size += len(text)
    if first < len(texts):
        yield first, len(texts)


def unsigned_hex(column: str) -> F.Column:
    """A signed 64-bit column as 16 lower-case hex digits of its unsigned value."""
    return F.lower(F.lpad(F.hex(F.col(column)), 16, "0"))
