"""Skew-safe sequence primitives: neighbours along a track, run numbering, global ranks.

A plain `Window.partitionBy("mmsi")` sends a whole track to one task. One busy
vessel (or one pair travelling together for weeks) can hold a large share of
all rows, so every per-track window here is partitioned by the key *and* a time
chunk. The one value that crosses a chunk edge (the last row of the previous
chunk, or the first row of the next) comes from a small per-chunk summary: one
row per (key, chunk), built with partial aggregation and joined back on the
same (key, chunk) partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nearpass.session import materialize


def with_neighbours(
    df: DataFrame,
    keys: Sequence[str],
    chunk: str,
    order: Sequence[str],
    fields: Sequence[str],
    prev: bool = True,
    nxt: bool = False,
    prefix_prev: str = "prev_",
    prefix_next: str = "next_",
) -> DataFrame:
    """Add the previous and/or next row's `fields` within each key, ordered by `order`.

    `chunk` must be non-decreasing along `order` (a time chunk of the first
    order column). Columns named `<prefix><field>` are NULL on the first (last)
    row of a key. Rows equal in every order column are interchangeable.
    """
    order = list(order)
    carried = order + [f for f in fields if f not in order]
    nb = F.struct(*[F.col(c).alias(c) for c in carried])
    w = Window.partitionBy(*keys, chunk).orderBy(*order)
    cols = [F.col(c) for c in df.columns]
    if prev:
        cols.append(F.lag(nb).over(w).alias("_prev_in"))
    if nxt:
        cols.append(F.lead(nb).over(w).alias("_next_in"))
    inner = df.select(*cols)

    aggs = []
    if prev:
        aggs.append(F.max(nb).alias("_chunk_last"))
    if nxt:
        aggs.append(F.min(nb).alias("_chunk_first"))
    wc = Window.partitionBy(*keys).orderBy(chunk)
    # Built from the windowed rows, whose partitioning by (key, chunk) spares this
    # aggregation an exchange; its input is read once more.
    edges = inner.groupBy(*keys, chunk).agg(*aggs)
    edge_cols = [F.col(k) for k in keys] + [F.col(chunk)]
    if prev:
        edge_cols.append(F.lag("_chunk_last").over(wc).alias("_prev_edge"))
    if nxt:
        edge_cols.append(F.lead("_chunk_first").over(wc).alias("_next_edge"))
    edges = edges.select(*edge_cols)

    joined = inner.join(edges, on=[*keys, chunk], how="inner")
    out = [F.col(c) for c in df.columns]
    if prev:
        p = F.coalesce(F.col("_prev_in"), F.col("_prev_edge"))
        out += [p[f].alias(prefix_prev + f) for f in fields]
    if nxt:
        n = F.coalesce(F.col("_next_in"), F.col("_next_edge"))
        out += [n[f].alias(prefix_next + f) for f in fields]
    return joined.select(*out)


def run_numbers(
    df: DataFrame,
    keys: Sequence[str],
    chunk: str,
    order: Sequence[str],
    starts: str,
    out: str,
) -> DataFrame:
    """Number runs within each key: `out` = count of rows with `starts` true up to this row.

    A running sum inside each (key, chunk) plus the number of run starts in
    earlier chunks, taken from a per-chunk summary, so no task holds a whole key.
    The rows are stored first, so finding the starts is not done twice.
    """
    df = materialize(df)
    w = Window.partitionBy(*keys, chunk).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    flag = F.col(starts).cast("bigint")
    inner = df.withColumn("_run_in", F.sum(flag).over(w))
    per_chunk = df.groupBy(*keys, chunk).agg(F.sum(flag).alias("_n_starts"))
    wc = Window.partitionBy(*keys).orderBy(chunk).rowsBetween(Window.unboundedPreceding, -1)
    per_chunk = per_chunk.select(
        *keys, chunk, F.coalesce(F.sum("_n_starts").over(wc), F.lit(0)).alias("_run_before")
    )
    joined = inner.join(per_chunk, on=[*keys, chunk], how="inner")
    return joined.withColumn(out, (F.col("_run_before") + F.col("_run_in")).cast("int")).drop(
        "_run_in", "_run_before"
    )


def global_rank(df: DataFrame, order: Sequence[Column], out: str = "rank") -> DataFrame:
    """Number all rows 1..n in `order` without sending them to one task.

    Range-partition by the order, number rows inside each partition, then add
    the row counts of the earlier partitions. The offsets table has one row per
    partition, a bound set by configuration, so broadcasting it is safe.
    """
    order = list(order)
    # Stored first: range partitioning samples its input, which would otherwise run the
    # whole upstream plan twice.
    df = materialize(df)
    parted = df.repartitionByRange(*order).withColumn("_part", F.spark_partition_id())
    w = Window.partitionBy("_part").orderBy(*order)
    # Materialise the partition numbers once: both the rows and the per-partition
    # counts must see the same partitioning, which recomputation need not give.
    numbered = materialize(parted.withColumn("_pos", F.row_number().over(w)))
    counts = numbered.groupBy("_part").agg(F.max("_pos").alias("_n"))
    wo = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(wo), F.lit(0)).alias("_offset"))
    ranked = numbered.join(F.broadcast(offsets), on="_part", how="inner")
    return ranked.withColumn(out, (F.col("_offset") + F.col("_pos")).cast("int")).drop(
        "_part", "_pos", "_offset"
    )
