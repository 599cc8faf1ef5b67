"""Mine hard negatives for contrastive training by vertical scans of embeddings (BOND)."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.broadcast import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nearpass.llm.common import stored

#: Components of the anchors that one scan takes at most, eight bytes each.
ANCHOR_COMPONENTS = 4_000_000
#: Rows turned into columns at once, and dimensions read before candidates are first sifted; each further step reads twice as many.
BLOCK_ROWS = 4_096
FIRST_DIMENSIONS = 8
#: Whole numbers up to this size are exact as doubles.
EXACT = float(1 << 53)


@dataclass
class Anchor:
    """An anchor's vector, and the score windows in which candidates are sought: lowest and highest score of each."""

    vec_id: int
    group: int
    vector: np.ndarray
    low: np.ndarray
    high: np.ndarray
    order: np.ndarray = field(init=False)

    def __post_init__(self) -> None:
        self.order = np.argsort(-np.abs(self.vector), kind="stable")


@dataclass
class Block:
    """Rows as columns, one per dimension, with each column's least and greatest value."""

    vec_id: np.ndarray
    group: np.ndarray
    columns: np.ndarray

    def __post_init__(self) -> None:
        self.least, self.greatest = self.columns.min(axis=1), self.columns.max(axis=1)

    def scores(self, anchor: Anchor, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Those of `rows` that score within a window of the anchor, and their scores.

        Dimensions are read in descending size of the anchor's components. What the unread
        ones can add at least and at most, by the columns' extremes, rules candidates out.
        """
        at_least = np.minimum(anchor.vector * self.least, anchor.vector * self.greatest)[anchor.order]
        at_most = np.maximum(anchor.vector * self.least, anchor.vector * self.greatest)[anchor.order]
        score, read, step = np.zeros(len(rows)), 0, FIRST_DIMENSIONS
        while len(rows) and read < len(anchor.order):
            some = anchor.order[read : read + step]
            values = self.columns[some] if len(rows) == self.columns.shape[1] else self.columns[np.ix_(some, rows)]
            score = score + anchor.vector[some] @ values
            read, step = read + step, step * 2
            lowest, highest = score + at_least[read:].sum(), score + at_most[read:].sum()
            alive = np.zeros(len(rows), bool)
            for low, high in spans(anchor.low, anchor.high):
                alive |= (highest >= low) & (lowest <= high)
            rows, score = rows[alive], score[alive]
        return rows, score


def spans(low: np.ndarray, high: np.ndarray) -> list[tuple[float, float]]:
    """The windows with overlapping ones joined."""
    out: list[tuple[float, float]] = []
    for a, b in sorted(zip(low.tolist(), high.tolist(), strict=True)):
        if out and a <= out[-1][1]:
            out[-1] = out[-1][0], max(b, out[-1][1])
        elif a <= b:
            out.append((a, b))
    return out


def blocks(batch: pa.RecordBatch, scale: int) -> Iterator[Block]:
    """The rows of a batch by vector length, in whole numbers: components times `scale`, rounded down."""
    for first in range(0, batch.num_rows, BLOCK_ROWS):
        part = batch.slice(first, BLOCK_ROWS)
        vectors = part.column("embedding")
        lengths = np.diff(vectors.offsets.to_numpy())
        flat, starts = vectors.values.to_numpy(zero_copy_only=False), vectors.offsets.to_numpy()[:-1]
        for n in np.unique(lengths):
            rows = np.flatnonzero(lengths == n)
            whole = np.floor(scale * flat[starts[rows][:, None] + np.arange(n)].astype(np.float64))
            if n and np.abs(whole).max() ** 2 * n >= EXACT:
                raise ValueError("vector components are too large for exact scores")
            yield Block(part.column("vec_id").to_numpy()[rows], part.column("group").to_numpy()[rows], np.ascontiguousarray(whole.T))


def anchor_groups(rows: DataFrame, scale: int) -> Iterator[list[Anchor]]:
    """The anchors in groups small enough to broadcast, read one after the other."""
    group, size = [], 0
    for vec_id, label, vector in rows.select("vec_id", "group", "embedding").toLocalIterator():
        everything = np.array([-np.inf]), np.array([np.inf])
        group.append(Anchor(vec_id, label, np.floor(scale * np.array(vector, np.float64)), *everything))
        size += len(vector) + 1
        if size >= ANCHOR_COMPONENTS:
            yield group
            group, size = [], 0
    if group:
        yield group


def best_in_windows(rows: DataFrame, anchors: Broadcast, same_label: bool, k: int, scale: int) -> DataFrame:
    """(anchor, top, vec_id, score): the k highest scores in each of the anchors' windows, `top` being the window's upper end.

    Each task raises a window's lower end to the k-th best score it has met there, so it reads fewer
    and fewer dimensions of further rows.
    """
    kind = "anchor int, top double, vec_id long, score long"

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        low = [anchor.low.copy() for anchor in anchors.value]
        best = [[np.zeros(0)] * len(x) for x in low]
        for batch in batches:
            for block in blocks(batch, scale):
                found: list[tuple[np.ndarray, ...]] = []
                for i, anchor in enumerate(anchors.value):
                    if len(anchor.vector) != len(block.columns):
                        continue
                    anchor.low = low[i]
                    wanted = (block.group == anchor.group) if same_label else (block.group != anchor.group)
                    at, score = block.scores(anchor, np.flatnonzero(wanted & (block.vec_id != anchor.vec_id)))
                    for w, high in enumerate(anchor.high):
                        inside = (score >= low[i][w]) & (score <= high)
                        if not inside.any():
                            continue
                        best[i][w] = np.sort(np.concatenate((best[i][w], score[inside])))[-k:]
                        if len(best[i][w]) == k:
                            low[i][w] = best[i][w][0]
                        inside &= score >= low[i][w]
                        n = int(inside.sum())
                        found.append((np.full(n, i, np.int32), np.full(n, high), block.vec_id[at[inside]], score[inside].astype(np.int64)))
                if found:
                    yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found, strict=True)], names=["anchor", "top", "vec_id", "score"])

    order = Window.partitionBy("anchor", "top").orderBy(F.col("score").desc(), "vec_id")
    found = rows.mapInArrow(scan, kind).withColumn("rank", F.row_number().over(order))
    return found.where(F.col("rank") <= k)


def hard_negatives(vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 5, least_percent: int = 80, scale: int = 256) -> DataFrame:
    """For each anchor and positive, the negatives that score nearly as high as the positive, but not higher.

    `vectors` has columns vec_id, embedding and label; `anchors` selects the rows to mine for. Scores are inner
    products of the components times `scale`, rounded down. An anchor's positives are its
    `positives` highest-scoring rows of the same label. Its negatives for a positive are the first `negatives` rows
    of other labels that score at least `least_percent` percent of the positive's score and no more
    than it. Equal scores are ordered by vec_id.

    Returns anchor_id, positive_id, rank (from 1), negative_id, positive_score and negative_score; a positive
    without such a negative has no row. Rows without a vec_id or label, and vectors that are null or hold null or
    non-finite components, take no part. Vectors of different lengths never meet, and neither do
    rows of one vec_id. An anchor that is repeated exactly counts once; other rows count as often as they occur.

    The anchors are taken in groups of bounded size; each group meets all rows in two scans, first for positives,
    then for negatives. No label's rows are ever gathered in one place.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull() & finite
    rows = vectors.where(usable).select(F.col("vec_id").cast("long"), F.xxhash64("label").alias("group"), "embedding", F.coalesce(anchors, F.lit(False)).alias("anchor"))
    rows = stored(rows, "vectors-to-mine")
    spark, candidates, parts = vectors.sparkSession, rows.drop("anchor"), []
    for group in anchor_groups(candidates.where(rows["anchor"]).distinct(), scale):
        nearest = best_in_windows(candidates, spark.sparkContext.broadcast(group), True, positives, scale)
        nearest = stored(nearest.select("anchor", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")), "positives")
        scores: dict[int, set[int]] = {}
        for anchor, score in nearest.select("anchor", "positive_score").distinct().toLocalIterator():
            scores.setdefault(anchor, set()).add(score)
        for i, anchor in enumerate(group):
            high = np.array(sorted(scores.get(i, ())), np.int64)
            anchor.low, anchor.high = -(-least_percent * high // 100).astype(np.float64), high.astype(np.float64)
        found = best_in_windows(candidates, spark.sparkContext.broadcast(group), False, negatives, scale)
        found = found.select("anchor", F.col("top").cast("long").alias("positive_score"), "rank", F.col("vec_id").alias("negative_id"), F.col("score").alias("negative_score"))
        ids = spark.createDataFrame([(i, a.vec_id) for i, a in enumerate(group)], "anchor int, anchor_id long")
        mined = found.join(nearest, ["anchor", "positive_score"]).join(ids, "anchor")
        parts.append(stored(mined.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"), "hard-negatives"))
    if not parts:
        return spark.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
    return reduce(DataFrame.union, parts)
