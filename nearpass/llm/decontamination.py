"""Find documents that contain passages of benchmark items, by winnowed fingerprints."""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.broadcast import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nearpass.llm.common import batches_by_size, numbered, stored, text_bytes

#: Words of a hashed gram; a passage's fingerprint is the smallest of its grams' hashes.
GRAM_WORDS = 5
#: Slots of the filter of benchmark fingerprints: 8 MB of bits, however large the benchmark is.
FILTER_BITS = 26

WINDOW = "struct<print: long, span: binary, at: int, words: int>"
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def _byte_tables() -> tuple[np.ndarray, np.ndarray]:
    """Lower case of A-Z, and which lower-cased bytes belong to words: 0-9, a-z and all beyond ASCII."""
    lower = np.arange(256, dtype=np.uint8)
    lower[ord("A") : ord("Z") + 1] += 32
    word = np.zeros(256, dtype=bool)
    word[ord("0") : ord("9") + 1] = word[ord("a") : ord("z") + 1] = word[128:] = True
    return lower, word


LOWER, IN_WORD = _byte_tables()


def _mix(h: np.ndarray) -> np.ndarray:
    return (h ^ (h >> np.uint64(29))) * _MULTIPLIER


def _powers(n: int) -> np.ndarray:
    """The multiplier's powers 0 to n - 1, modulo 2^64."""
    return np.concatenate(([np.uint64(1)], np.full(max(0, n - 1), _MULTIPLIER))).cumprod(dtype=np.uint64)


class Words:
    """The words of several texts as arrays: place in the joined bytes, owning text and hash."""

    def __init__(self, texts: list[bytes]):
        self.data = LOWER[np.frombuffer(b"\n".join(texts) + b"\n", dtype=np.uint8)]
        inside = IN_WORD[self.data]
        edges = np.flatnonzero(np.diff(inside, prepend=False))
        self.starts, self.ends = edges[::2], edges[1::2]
        lengths = self.ends - self.starts
        offsets = np.cumsum([0] + [len(t) + 1 for t in texts])
        self.owner = np.searchsorted(offsets, self.starts, side="right") - 1
        self.counts = np.bincount(self.owner, minlength=len(texts))
        self.first = np.cumsum(self.counts) - self.counts
        if len(lengths):
            begins = np.cumsum(lengths) - lengths
            place = np.arange(lengths.sum()) - np.repeat(begins, lengths)
            letters = self.data[inside].astype(np.uint64) * _powers(int(lengths.max()))[place]
            self.hash = _mix(np.add.reduceat(letters, begins) + lengths.astype(np.uint64))
        else:
            self.hash = np.zeros(0, dtype=np.uint64)

    def grams(self, n: int) -> np.ndarray:
        """Hashes of all runs of n words, those across two texts included."""
        total = np.zeros(max(0, len(self.hash) - n + 1), dtype=np.uint64)
        for i in range(n):
            total = total * _MULTIPLIER + self.hash[i : i + len(total)]
        return _mix(total)

    def window_prints(self, span: int) -> tuple[np.ndarray, np.ndarray]:
        """First word and fingerprint of every window of `span` words within one text."""
        size = min(GRAM_WORDS, span)
        grams = self.grams(size)
        n = max(0, len(self.hash) - span + 1)
        least = grams[:n].copy()
        for i in range(1, span - size + 1):
            np.minimum(least, grams[i : i + n], out=least)
        at = np.flatnonzero(self.owner[:n] == self.owner[span - 1 :][:n])
        return at, _mix(least[at] + np.uint64(span))

    def digest(self, at: int, span: int) -> bytes:
        """128-bit digest of the window's words."""
        return blake2b(b" ".join(self.data[a:b].tobytes() for a, b in zip(self.starts[at : at + span], self.ends[at : at + span], strict=True)), digest_size=16).digest()


def _slot(prints: np.ndarray) -> np.ndarray:
    return ((prints * _MULTIPLIER) >> np.uint64(64 - FILTER_BITS)).astype(np.int64)


def _windows(texts: list[bytes], spans: list[int], known: np.ndarray | None) -> Iterator[tuple[int, list[dict]]]:
    """Word count and windows of each text. With `known`, only windows whose fingerprint may be known."""
    for first, last in batches_by_size(texts):
        words = Words(texts[first:last])
        found: list[list[dict]] = [[] for _ in range(last - first)]
        for span in spans:
            at, prints = words.window_prints(span)
            if known is not None:
                slot = _slot(prints)
                keep = (known[slot >> 3] >> (slot & 7).astype(np.uint8)) & 1 == 1
                at, prints = at[keep], prints[keep]
            for i, value in zip(at.tolist(), prints.view(np.int64).tolist(), strict=True):
                text = words.owner[i]
                found[text].append({"print": value, "span": words.digest(i, span), "at": i - int(words.first[text]), "words": span})
        yield from zip(words.counts.tolist(), found, strict=True)


def _scan(rows: DataFrame, key: str, kind: str, spans: list[int], known: Broadcast | None) -> DataFrame:
    """(key, n_words, windows) of every row."""
    schema = f"{key} {kind}, n_words long, windows array<{WINDOW}>"
    windows = pa.list_(pa.struct([("print", pa.int64()), ("span", pa.binary()), ("at", pa.int32()), ("words", pa.int32())]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = None if known is None else np.frombuffer(known.value, dtype=np.uint8)
        for batch in batches:
            found = list(_windows(text_bytes(batch.column(1)), spans, bits))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([n for n, _ in found], pa.int64()), pa.array([w for _, w in found], windows)],
                names=[key, "n_words", "windows"],
            )

    return rows.select(F.col(key).cast(kind), "text").mapInArrow(scan, schema)


def _known_prints(prints: DataFrame) -> bytes:
    """One bit per slot that a benchmark fingerprint falls into."""
    def slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = _slot(batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64))
            yield pa.RecordBatch.from_arrays([pa.array(values, pa.int64())], names=["slot"])

    maps = (
        prints.select("print").mapInArrow(slots, "slot long")
        .groupBy(F.shiftright("slot", 15).alias("part"))
        .agg(F.bitmap_construct_agg(F.col("slot").bitwiseAND(F.lit((1 << 15) - 1))).alias("bits"))
    )
    out = np.zeros((1 << FILTER_BITS) // 8, dtype=np.uint8)
    for part, bits in maps.toLocalIterator():
        out[part << 12 : (part + 1) << 12] = np.frombuffer(bits, dtype=np.uint8)
    return out.tobytes()


def find_contamination(docs: DataFrame, benchmark: DataFrame, span: int = 10) -> DataFrame:
    """Per document: doc_id, n_words, n_hit, n_items, items_sha256 and contaminated.

    A document word is hit if it lies in a run of `span` words that also occurs
    in a benchmark item; an item of fewer words counts as one run. n_items is the
    number of items with such runs, and items_sha256 the digest of their ids,
    sorted as text and joined by commas.

    Each run is represented by the smallest hash of the grams in it, so equal
    runs always share a fingerprint. Documents are scanned once against a bit map
    of the benchmark's fingerprints; what passes is joined on the fingerprint,
    and a match counts once it extends over the whole run. Null and empty texts
    have no words. Items without an id contaminate, but are not counted in
    n_items. Rows with the same doc_id are separate documents.
    """
    items = benchmark.select(F.col("item_id").cast("string"), "text")
    short = _scan(items, "item_id", "string", [], None).where(f"n_words between 1 and {span - 1}")
    short_spans = [r.n_words for r in short.select("n_words").distinct().collect()]
    item_windows = _scan(items, "item_id", "string", [*short_spans, span], None).select("item_id", "n_words", F.explode("windows").alias("w"))
    wanted = item_windows.where(f"w.words = {span} or w.words = n_words").select("item_id", "w.print", "w.span")
    # a passage many items share, and a set of items many documents meet, are each handled once
    passages = wanted.groupBy("print", "span").agg(F.sort_array(F.collect_set("item_id")).alias("items"))
    passages = stored(passages.withColumn("items_key", F.xxhash64("items")), "benchmark-passages")
    known = docs.sparkSession.sparkContext.broadcast(_known_prints(passages))

    scanned = _scan(docs, "doc_id", "long", [*short_spans, span], known)
    scanned = stored(scanned.withColumn("row", F.monotonically_increasing_id()), "benchmark-hits")
    runs = scanned.select("row", F.explode("windows").alias("w")).select("row", "w.*")
    hits = runs.join(passages.select("print", "span", "items_key"), ["print", "span"])
    covered = F.array_distinct(F.flatten(F.collect_list(F.sequence("at", F.col("at") + F.col("words") - 1))))
    per_row = hits.groupBy("row").agg(F.size(covered).cast("long").alias("n_hit"), F.sort_array(F.collect_set("items_key")).alias("keys"))
    per_row = stored(per_row.withColumn("met", F.xxhash64("keys")), "benchmark-rows")
    item_sets = passages.groupBy("items_key").agg(F.first("items").alias("items"))
    met = per_row.groupBy("met").agg(F.first("keys").alias("keys")).select("met", F.explode("keys").alias("items_key"))
    met = met.join(item_sets, "items_key").groupBy("met").agg(F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"))
    found = per_row.join(met, "met").select("row", "n_hit", "items")
    items_met = F.coalesce("items", F.array().cast("array<string>"))
    return scanned.select("row", "doc_id", "n_words").join(found, "row", "left").select(
        "doc_id",
        "n_words",
        F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.size(items_met).cast("long").alias("n_items"),
        F.sha2(F.array_join(items_met, ","), 256).alias("items_sha256"),
        (F.coalesce("n_hit", F.lit(0)) > 0).alias("contaminated"),
    )


def decontaminated(docs: DataFrame, benchmark: DataFrame, span: int = 10) -> DataFrame:
    """The documents that share no passage with the benchmark; each row is judged by its own text, whatever its doc_id."""
    # the columns stay together in one, so that no name of theirs is taken
    rows = numbered(docs.select(F.struct("*").alias("doc")), "documents-to-scan")
    scanned = find_contamination(rows.select(F.col("row").alias("doc_id"), "doc.text"), benchmark, span)
    found = scanned.where("contaminated").select(F.col("doc_id").alias("row"))
    return rows.join(found, "row", "left_anti").select("doc.*")
