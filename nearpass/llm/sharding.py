"""Assign rows to shards through a lookup table that changes little when shards come or go."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Slots of the lookup table: a prime, so that every preference order visits every slot.
TABLE_SIZE = 65_537


def _hash(names: list[str], seed: int, spark: SparkSession) -> np.ndarray:
    """64-bit hashes of the shard names, as Spark computes them for the rows."""
    rows = spark.createDataFrame([(i, n) for i, n in enumerate(names)], "i int, name string")
    found = rows.select("i", F.xxhash64(F.lit(seed), "name").alias("h")).orderBy("i").collect()
    return np.array([r.h for r in found], dtype=np.int64).view(np.uint64)


def lookup_table(spark: SparkSession, shards: list[str], size: int = TABLE_SIZE) -> np.ndarray:
    """The shard number of every slot.

    Each shard prefers the slots offset, offset + skip, offset + 2 skip, ...
    (modulo the prime size). The shards take turns, each claiming its most
    preferred free slot, until the table is full. Shares therefore differ by at
    most one slot, and adding or removing a shard moves few other slots.
    """
    if len(set(shards)) != len(shards) or not 0 < len(shards) <= size:
        raise ValueError("shard names must be unique, and between one and the table's size in number")
    if size < 2 or any(size % k == 0 for k in range(2, int(size**0.5) + 1)):
        raise ValueError(f"the table size must be a prime number, not {size}")
    offset = (_hash(shards, 1, spark) % np.uint64(size)).astype(np.int64)
    skip = (_hash(shards, 2, spark) % np.uint64(size - 1)).astype(np.int64) + 1
    table, wish, filled = [-1] * size, offset.tolist(), 0
    skips = skip.tolist()
    while True:
        for shard, step in enumerate(skips):
            slot = wish[shard]
            while table[slot] >= 0:
                slot = (slot + step) % size
            table[slot], wish[shard] = shard, (slot + step) % size
            filled += 1
            if filled == size:
                return np.array(table)


def assign_shards(rows: DataFrame, shards: list[str], keys: list[str], size: int = TABLE_SIZE) -> DataFrame:
    """Add `slot` and `shard` to every row, by a hash of the key columns.

    Equal keys share a shard. A null in a key counts as a value of its own; rows
    whose keys are all null have nothing to keep them together and are spread
    by their whole content, so they cannot overload a shard. Existing columns named slot or
    shard are replaced. The table has `size` rows, whatever the data's size, so
    it is broadcast and no row is shuffled.
    """
    spark = rows.sparkSession
    table = spark.createDataFrame([(i, shards[s]) for i, s in enumerate(lookup_table(spark, shards, size).tolist())], "slot int, shard string")
    no_key = F.forall(F.array(*[F.col(k).isNull() for k in keys]), lambda x: x)
    # each key is hashed with a mark of whether it is null, so that (null, 1) and (1, null) differ
    parts = [x for k in keys for x in (F.col(k).isNull(), F.col(k))]
    key = F.when(no_key, F.xxhash64(F.to_json(F.struct("*")))).otherwise(F.xxhash64(*parts))
    # hashed first, as a column that is replaced may be a key
    placed = rows.withColumn("__slot", F.pmod(key, F.lit(size)).cast("int")).drop("slot", "shard").withColumnRenamed("__slot", "slot")
    return placed.join(F.broadcast(table), "slot").select(*[c for c in placed.columns if c != "slot"], "slot", "shard")


def write_shards(rows: DataFrame, path: str, shards: list[str], keys: list[str], files_per_shard: int = 8) -> None:
    """Write each shard to its own folder `shard=<name>`, spread over several files of even size."""
    placed = assign_shards(rows, shards, keys)
    part = F.pmod(F.xxhash64("slot", *keys), F.lit(files_per_shard))
    placed.repartition(len(shards) * files_per_shard, "shard", part).drop("slot").write.partitionBy("shard").parquet(path)
