"""Near-duplicate documents by SimHash fingerprints that differ in few bits."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nearpass.llm.common import numbered, stored, text_bytes, unsigned_hex
from nearpass.llm.components import connected_components

#: Blocks that a fingerprint is cut into beyond the allowed distance. Fingerprints within the
#: distance agree on at least this many blocks, about 27 bits at a distance of 4.
SHARED_BLOCKS = 3
#: Fingerprints under one block key that are compared pair by pair; larger sets go through
#: common neighbours, which costs the same for each fingerprint however many there are.
PAIRWISE_LIMIT = 64


def fingerprint(text: bytes, shingle_words: int) -> int:
    """The 64-bit SimHash of a text, as a signed integer.

    Words are runs of non-blank bytes with A-Z in lower case. A bit is set if it is set in more than half the
    XXH64 hashes (seed 42) of all shingles, repeats included. A text of fewer
    words than a shingle is one shingle; a text without words gives zero.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    first = np.concatenate(([0], ends[:-1] + 1))
    n = max(1, len(words) - shingle_words + 1)
    spans = zip(first[:n].tolist(), ends[-n:].tolist(), strict=True)
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], 42) for a, b in spans), dtype="<u8", count=n)
    counts = np.zeros(64, dtype=np.int64)
    for part in np.array_split(hashes, n // 100_000 + 1):
        counts += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > n, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """(doc_id, bits) of every document; a null text has no words."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = [fingerprint(t, shingle_words) for t in text_bytes(batch.column(1))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(bits, pa.int64())], names=["doc_id", "bits"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(scan, "doc_id long, bits long")


def block_masks(max_distance: int) -> list[int]:
    """Bit masks, as signed integers, of every choice of SHARED_BLOCKS of the blocks."""
    n = max_distance + SHARED_BLOCKS
    edges = [round(64 * i / n) for i in range(n + 1)]
    blocks = [(1 << b) - (1 << a) for a, b in pairwise(edges)]
    masks = [sum(chosen) for chosen in combinations(blocks, SHARED_BLOCKS)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def shared_blocks(prints: DataFrame, max_distance: int) -> DataFrame:
    """(choice, block, bits, node, n): every block key that n > 1 fingerprints carry, with each of them.

    A fingerprint has dozens of keys, which Spark's estimate of the table's size leaves out and which
    compress well once stored. So the joins on keys are merge joins; else all keys could be sent through the driver.
    """
    masks = F.array(*[F.struct(F.lit(i).alias("choice"), F.lit(m).alias("mask")) for i, m in enumerate(block_masks(max_distance))])
    keyed = prints.select("bits", "node", F.explode(masks).alias("m")).select(
        "bits", "node", F.col("m.choice").alias("choice"), F.col("bits").bitwiseAND(F.col("m.mask")).alias("block")
    )
    sizes = keyed.groupBy("choice", "block").agg(F.count("*").alias("n")).where("n > 1")
    return keyed.hint("merge").join(sizes, ["choice", "block"])


def close_pairs(prints: DataFrame, max_distance: int) -> DataFrame:
    """Links (a, b) that connect all fingerprints within `max_distance` bits of each other.

    `prints` has one row per distinct `bits`, with the `node` that stands for it.
    Pigeonhole: with max_distance + SHARED_BLOCKS blocks, a close pair agrees on
    some SHARED_BLOCKS of them, so both carry the same key for that choice.
    """
    shared = stored(shared_blocks(prints, max_distance), "simhash-blocks")
    few = shared.where(F.col("n") <= PAIRWISE_LIMIT)
    left, right = few.drop("n").alias("l"), few.drop("n").alias("r")
    near = F.bit_count(F.col("l.bits").bitwiseXOR(F.col("r.bits"))) <= max_distance
    same_key = (F.col("l.choice") == F.col("r.choice")) & (F.col("l.block") == F.col("r.block"))
    pairs = left.hint("merge").join(right, same_key & (F.col("l.bits") < F.col("r.bits")) & near).select(F.col("l.node").alias("a"), F.col("r.node").alias("b"))
    crowded = shared.where(F.col("n") > PAIRWISE_LIMIT).select("bits", "node").distinct()
    return pairs.union(neighbour_chains(crowded, max_distance)).distinct()


def neighbour_chains(prints: DataFrame, max_distance: int) -> DataFrame:
    """Links between the fingerprints of a crowded set, without comparing pairs.

    Two fingerprints are within d bits exactly if some value is within d/2 bits
    (rounded up and down) of them. So each fingerprint is listed under all values
    that near, and those under one value are chained. An odd distance would link
    d + 1 bits too, so the links of a chain are only used for even distances.
    """
    if max_distance % 2:
        raise ValueError("the distance must be even")
    flips = F.expr("transform(sequence(0, 64), i -> struct(i, if(i = 64, 0L, shiftleft(1L, i)) as bit))")
    near = prints.select("bits", "node", F.col("bits").alias("value"), F.lit(-1).alias("last"))
    for _ in range(max_distance // 2):
        # flipped bits rise, so each value comes once; 64 stands for no further flip
        near = near.withColumn("flip", F.explode(flips)).where("flip.i > last or (flip.i = 64 and last = 64)")
        near = near.select("bits", "node", F.col("value").bitwiseXOR(F.col("flip.bit")).alias("value"), F.col("flip.i").alias("last"))
    before = F.lag("node").over(Window.partitionBy("value").orderBy("bits"))
    return near.select(before.alias("a"), F.col("node").alias("b")).where("a is not null")


def near_duplicates(docs: DataFrame, shingle_words: int = 4, max_distance: int = 4) -> DataFrame:
    """(doc_id, fingerprint, component_id) of every document.

    Documents whose fingerprints differ in at most `max_distance` bits are linked;
    component_id is the smallest doc_id reachable over links. Texts without words
    have fingerprint zero and are linked like any other. Rows that share a doc_id
    count as one document that has each of their texts. Rows without doc_id link
    others too; a component of nothing but such rows has a null component_id.
    """
    prints = stored(fingerprints(docs, shingle_words), "simhash-prints")
    # the graph's nodes are the fingerprints themselves, which are never null
    distinct = stored(prints.groupBy("bits").agg(F.min("doc_id").alias("least")), "simhash-distinct")
    shared_ids = prints.groupBy("doc_id").agg(F.min("bits").alias("lo"), F.max("bits").alias("hi")).where("lo <> hi and doc_id is not null")
    several = prints.join(shared_ids, "doc_id").select(F.col("lo").alias("a"), F.col("bits").alias("b"))
    links = close_pairs(distinct.select("bits", F.col("bits").alias("node")), max_distance).union(several)
    components = connected_components(links).withColumnRenamed("node", "bits")
    members = stored(distinct.join(components, "bits", "left").select("bits", "least", F.coalesce("component", "bits").alias("component")), "simhash-members")
    smallest = members.groupBy("component").agg(F.min("least").alias("component_id"))
    labels = members.join(smallest, "component").select("bits", "component_id")
    return prints.join(labels, "bits").select("doc_id", unsigned_hex("bits").alias("fingerprint"), "component_id")


def without_near_duplicates(docs: DataFrame, shingle_words: int = 4, max_distance: int = 4) -> DataFrame:
    """The documents that are the first of their component, one row each.

    Every row counts as a document of its own, whatever its doc_id; those without one come last.
    """
    # the columns stay together in one, so that no name of theirs is taken
    rows = numbered(docs.select(F.struct("*").alias("doc")), "documents-to-compare", F.col("doc.doc_id").asc_nulls_last())
    found = near_duplicates(rows.select(F.col("row").alias("doc_id"), "doc.text"), shingle_words, max_distance)
    later = found.where("doc_id <> component_id").select(F.col("doc_id").alias("row"))
    return rows.join(later, "row", "left_anti").select("doc.*")
