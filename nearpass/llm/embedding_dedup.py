"""Near-duplicate embeddings: hashing to cells of the E8 lattice, then exact cosines."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nearpass.llm.common import stored
from nearpass.llm.components import connected_components

#: Hash tables, lattice points joined into one key, neighbouring cells probed per lattice point,
#: and width of a cell. At cosine 0.98 a pair meets in at least one table with a chance above 0.99.
TABLES = 6
BLOCKS = 2
PROBES = 2
CELL = 1.6


def _shortest_vectors() -> np.ndarray:
    """The 240 steps from an E8 point to its neighbours."""
    pairs = [(i, j, a, b) for i, j in combinations(range(8), 2) for a, b in product((1, -1), repeat=2)]
    steps = np.zeros((len(pairs), 8))
    for row, (i, j, a, b) in zip(steps, pairs, strict=True):
        row[i], row[j] = a, b
    halves = np.array([s for s in product((0.5, -0.5), repeat=8) if s.count(-0.5) % 2 == 0])
    return np.vstack([steps, halves])


NEIGHBOURS = _shortest_vectors()


def _nearest_even(x: np.ndarray) -> np.ndarray:
    """Nearest integer point with an even coordinate sum."""
    near = np.rint(x)
    off = x - near
    worst = np.abs(off).argmax(axis=1)
    rows = np.arange(len(x))
    odd = near.sum(axis=1) % 2 != 0
    near[rows[odd], worst[odd]] += np.where(off[rows[odd], worst[odd]] >= 0, 1, -1)
    return near


def nearest_point(x: np.ndarray) -> np.ndarray:
    """Nearest E8 lattice point of each row: whole or half coordinates, with an even sum."""
    whole, half = _nearest_even(x), _nearest_even(x - 0.5) + 0.5
    nearer = ((x - whole) ** 2).sum(axis=1) <= ((x - half) ** 2).sum(axis=1)
    return np.where(nearer[:, None], whole, half)


def _key(points: np.ndarray) -> np.ndarray:
    """64-bit key of lattice points given as rows."""
    odd = np.random.default_rng(3).integers(1, 1 << 62, points.shape[1], dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    h = ((2 * points).astype(np.int64).view(np.uint64) * odd).sum(axis=1, dtype=np.uint64)
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return (h ^ (h >> np.uint64(29))).view(np.int64)


def cells(vectors: np.ndarray, tables: int = TABLES, seed: int = 11) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Per table: its number, each vector's own cell, and the neighbouring cells to probe, as keys."""
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    rng = np.random.default_rng(seed)
    for table in range(tables):
        x = (unit @ rng.normal(size=(vectors.shape[1], 8 * BLOCKS)) / CELL).reshape(-1, 8)
        own = nearest_point(x)
        # neighbours by nearness to the vector, not to its cell's centre
        order = np.argsort(-((x - own) @ NEIGHBOURS.T), axis=1)[:, :PROBES]
        choices = np.concatenate([own[:, None], own[:, None] + NEIGHBOURS[order]], axis=1).reshape(-1, BLOCKS, PROBES + 1, 8)
        probes = [_key(np.hstack([choices[:, b, c] for b, c in enumerate(pick)])) for pick in product(range(PROBES + 1), repeat=BLOCKS)]
        yield table, probes[0], np.column_stack(probes[1:])


def comparable(vector: Column, label: Column) -> Column:
    """Whether a row can be linked at all: labelled, with a finite vector that is not zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(label.isNotNull() & finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _matrices(batch: pa.RecordBatch, column: str) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row numbers and vectors of each vector length in a batch."""
    values = batch.column(column)
    lengths = np.diff(values.offsets.to_numpy())
    flat, starts = values.values.to_numpy(zero_copy_only=False), values.offsets.to_numpy()[:-1]
    for n in np.unique(lengths):
        rows = np.flatnonzero(lengths == n)
        yield rows, flat[starts[rows][:, None] + np.arange(n)].astype(np.float64)


def lattice_cells(vectors: DataFrame) -> DataFrame:
    """(label, node, slot, cell, own) of every vector: its own cells and those it probes."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, matrix in _matrices(batch, "embedding"):
                node, label = (batch.column(c).take(pa.array(rows)) for c in ("node", "label"))
                for table, own, probes in cells(matrix):
                    for i, keys in enumerate([own, *probes.T]):
                        slot = pa.array(np.full(len(rows), table + TABLES * matrix.shape[1]), pa.int64())
                        yield pa.RecordBatch.from_arrays([label, node, slot, pa.array(keys), pa.array([i == 0] * len(rows))], names=["label", "node", "slot", "cell", "own"])

    label = vectors.schema["label"].dataType.simpleString()
    return vectors.select("label", "node", "embedding").mapInArrow(scan, f"label {label}, node long, slot long, cell long, own boolean")


def cosine_links(pairs: DataFrame, least: float) -> DataFrame:
    """(a, b) of the pairs whose vectors x and y have a cosine of at least `least`, in double precision."""

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for (rows, x), (_, y) in zip(_matrices(batch, "x"), _matrices(batch, "y"), strict=True):
                cosine = (x * y).sum(axis=1) / np.sqrt((x * x).sum(axis=1) * (y * y).sum(axis=1))
                yield batch.select(["a", "b"]).take(pa.array(rows[cosine >= least]))

    return pairs.select("a", "b", "x", "y").mapInArrow(check, "a long, b long")


def near_duplicate_vectors(embeddings: DataFrame, least: float = 0.98) -> DataFrame:
    """Per row of (vec_id, embedding, label): vec_id, n_links, component_id and kept.

    Rows of one label are linked if their cosine is at least `least`. n_links
    counts a row's direct links, component_id is the smallest vec_id reachable
    and kept marks that row. Rows without label, and vectors that are null, zero,
    not finite, or of different lengths, link with nothing. Equal vectors are looked up once and then
    counted as often as they occur. Rows that repeat a vec_id or lack one are linked by their own vectors; a
    component of nothing but rows without a vec_id has a null component_id.
    """
    rows = embeddings.select(F.col("vec_id").cast("long"), "embedding", "label", comparable(F.col("embedding"), F.col("label")).alias("usable"))
    vectors = rows.where("usable").groupBy("label", "embedding").agg(F.min("vec_id").alias("least"), F.count("*").alias("copies"))
    # nodes of the graph are the vectors, not their ids
    vectors = stored(vectors.withColumn("node", F.monotonically_increasing_id()), "distinct-vectors")
    placed = stored(lattice_cells(vectors), "lattice-cells")
    homes = placed.where("own").select("label", "slot", "cell", F.col("node").alias("home"))
    pairs = placed.join(homes, ["label", "slot", "cell"]).where("node <> home")
    pairs = pairs.select(F.least("node", "home").alias("a"), F.greatest("node", "home").alias("b")).distinct()
    left, right = vectors.select(F.col("node").alias("a"), F.col("embedding").alias("x")), vectors.select(F.col("node").alias("b"), F.col("embedding").alias("y"))
    same_length = F.size("x") == F.size("y")
    links = stored(cosine_links(pairs.join(left, "a").join(right, "b").where(same_length), least), "vector-links")
    both = links.union(links.select("b", "a")).toDF("node", "other")
    others = both.join(vectors.select(F.col("node").alias("other"), "copies"), "other").groupBy("node").agg(F.sum("copies").alias("linked"))
    found = vectors.join(others, "node", "left").join(connected_components(links), "node", "left").withColumn("component", F.coalesce("component", "node"))
    smallest = found.groupBy("component").agg(F.min("least").alias("component_id"))
    found = found.join(smallest, "component").select("label", "embedding", (F.col("copies") - 1 + F.coalesce("linked", F.lit(0))).alias("n_links"), "component_id")
    usable = rows.where("usable").join(found, ["label", "embedding"]).select("vec_id", "n_links", "component_id")
    alone = rows.where("not usable").select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return usable.union(alone).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
