"""Remove passages that occurred before, byte by byte, with a distributed merge sort of suffixes."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.broadcast import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nearpass.llm.common import BATCH_BYTES, Scratch, batches_by_size, free_shuffles, numbered, text_bytes, thousands

#: Bytes of a gram; the smallest gram of a passage is its anchor.
GRAM = 40
#: Slots of the filters of repeated stretches: 16 MB of bits each, whatever the corpus size.
FILTER_BITS = 27
#: Stretches whose suffixes form one sorted run, and stretches per range of the merge.
STRETCHES_PER_RUN = 2_000
STRETCHES_PER_RANGE = 10_000
#: Rounds of the merge at least, and ranges of one round at most. Each round exchanges its share of the
#: suffixes, so only that share is on disk at once, and its bounds fit the driver.
ROUNDS = 3
RANGES_PER_ROUND = 20_000

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def _mix(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(29))


class Powers:
    """Powers of the hash's base and of its inverse, as far as needed so far."""

    up = down = np.ones(1, dtype=np.uint64)

    @classmethod
    def upto(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < n:
            cls.up, cls.down = (np.concatenate(([np.uint64(1)], np.full(n - 1, b))).cumprod(dtype=np.uint64) for b in (_BASE, _INVERSE))
        return cls.up[:n], cls.down[:n]


def stretches(data: np.ndarray, owner: np.ndarray, span: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Start, number of windows, anchor and body hash of every stretch of joined texts.

    A window is `span` bytes of one text. Its anchor is its gram with the
    smallest hash, the leftmost of equals, and a stretch is a run of windows that share one
    anchor. Equal windows have equal anchors at the same place, and a stretch
    never holds a window twice.
    """
    n = len(data) - span + 1
    if n <= 0:
        return (np.zeros(0, dtype=np.int64),) * 4
    up, down = Powers.upto(len(data) + 1)
    sums = np.concatenate(([np.uint64(0)], np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[:-1], dtype=np.uint64)))
    grams = _mix((sums[GRAM:] - sums[:-GRAM]) * down[: len(data) - GRAM + 1])
    high = np.uint64(0xFFFFFFFF00000000)
    least = (grams & high) | np.arange(len(grams), dtype=np.uint64)
    width, grams_per_window = 1, span - GRAM + 1
    while 2 * width <= grams_per_window:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    least = np.minimum(least[:n], least[grams_per_window - width :][:n])
    anchor = (least & ~high).astype(np.int64)
    whole = owner[:n] == owner[span - 1 :]
    new = whole.copy()
    new[1:] &= (anchor[1:] != anchor[:-1]) | ~whole[:-1]
    starts = np.flatnonzero(new)
    if not len(starts):
        return (starts,) * 4
    # a stretch ends where the next begins or where windows stop being whole
    counts = np.add.reduceat(whole.astype(np.int64), starts)
    body = _mix((sums[starts + counts + span - 1] - sums[starts]) * down[starts] + counts.astype(np.uint64))
    return starts, counts, grams[anchor[starts]].view(np.int64), body.view(np.int64)


def _pieces(texts: list[bytes], span: int) -> Iterator[tuple[int, int, bytes]]:
    """Texts cut so that every window start lies in one piece: text, offset and bytes."""
    for i, text in enumerate(texts):
        for at in range(0, max(1, len(text) - span + 1), BATCH_BYTES):
            yield i, at, text[at : at + BATCH_BYTES + span - 1]


def _scan(texts: list[bytes], span: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Per group of texts: joined bytes, then text, start in the text, start in the bytes, count, anchor and body of its stretches."""
    pieces = list(_pieces(texts, span))
    for first, last in batches_by_size([p[2] for p in pieces]):
        part = pieces[first:last]
        lengths = np.array([len(p[2]) for p in part])
        data = np.frombuffer(b"".join(p[2] for p in part), dtype=np.uint8)
        owner = np.repeat(np.arange(len(part), dtype=np.int32), lengths)
        starts, counts, anchor, body = stretches(data, owner, span)
        piece = owner[starts] if len(starts) else starts
        text, offset = np.array([p[0] for p in part])[piece], np.array([p[1] for p in part])[piece]
        yield data, text, starts - (np.cumsum(lengths) - lengths)[piece] + offset, starts, counts, anchor, body


def _slots(*keys: np.ndarray) -> np.ndarray:
    """Filter slot of every row of the key columns."""
    total = np.zeros(len(keys[0]), dtype=np.uint64)
    for key in keys:
        total = _mix(total * _BASE + key.astype(np.int64, copy=False).view(np.uint64))
    return (total >> np.uint64(64 - FILTER_BITS)).astype(np.int64)


def _passes(bits: np.ndarray, *keys: np.ndarray) -> np.ndarray:
    slot = _slots(*keys)
    return (bits[slot >> 3] >> (slot & 7).astype(np.uint8)) & 1 == 1


def _filter_of(keys: DataFrame) -> Broadcast:
    """Broadcast bit map of the slots that the rows of `keys` fall into."""

    def slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array(_slots(*[c.to_numpy(zero_copy_only=False) for c in batch.columns]))], names=["slot"])

    bit = F.bitmap_construct_agg(F.col("slot").bitwiseAND(F.lit((1 << 15) - 1)))
    maps = keys.mapInArrow(slots, "slot long").groupBy(F.shiftright("slot", 15).alias("part")).agg(bit.alias("bits"))
    out = np.zeros((1 << FILTER_BITS) // 8, dtype=np.uint8)
    for part, bits in maps.toLocalIterator():
        out[part << 12 : (part + 1) << 12] = np.frombuffer(bits, dtype=np.uint8)
    return keys.sparkSession.sparkContext.broadcast(out)


def all_anchors(docs: DataFrame, span: int) -> DataFrame:
    """The anchor of every stretch."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in thousands(batches):
            for *_, anchor, _ in _scan(text_bytes(batch.column(0)), span):
                yield pa.RecordBatch.from_arrays([pa.array(anchor)], names=["anchor"])

    return docs.select("text").mapInArrow(scan, "anchor long")


def suspect_stretches(docs: DataFrame, span: int, anchors: Broadcast) -> DataFrame:
    """(anchor, body, row, start, windows) of the stretches whose anchor may be in the filter."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in thousands(batches):
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for _, text, start, _, count, anchor, body in _scan(text_bytes(batch.column(1)), span):
                keep = _passes(anchors.value, anchor)
                columns = [pa.array(x[keep]) for x in (anchor, body, ids[text], start, count)]
                yield pa.RecordBatch.from_arrays(columns, names=["anchor", "body", "row", "start", "windows"])

    return docs.select("row", "text").mapInArrow(scan, "anchor long, body long, row long, start long, windows long")


def stretch_bytes(docs: DataFrame, span: int, places: Broadcast) -> DataFrame:
    """(anchor, body, row, start, bytes) of the stretches for which body, row and start may be in the filter."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in thousands(batches):
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for data, text, start, at, count, anchor, body in _scan(text_bytes(batch.column(1)), span):
                keep = np.flatnonzero(_passes(places.value, body, ids[text], start))
                content = [data[a : a + n + span - 1].tobytes() for a, n in zip(at[keep], count[keep], strict=True)]
                columns = [pa.array(x[keep]) for x in (anchor, body, ids[text], start)]
                yield pa.RecordBatch.from_arrays([*columns, pa.array(content, pa.binary())], names=["anchor", "body", "row", "start", "bytes"])

    return docs.select("row", "text").mapInArrow(scan, "anchor long, body long, row long, start long, bytes binary")


def window_hashes(content: list[bytes], span: int) -> np.ndarray:
    """Hashes of all windows of the given stretches, in order."""
    data = np.frombuffer(b"".join(content), np.uint8)
    up, down = Powers.upto(len(data) + 1)
    sums = np.concatenate(([np.uint64(0)], np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[:-1], dtype=np.uint64)))
    lengths = np.array([len(c) for c in content])
    counts = lengths - span + 1
    first = np.cumsum(lengths) - lengths
    at = np.repeat(first - (np.cumsum(counts) - counts), counts) + np.arange(counts.sum())
    return _mix((sums[at + span] - sums[at]) * down[at]).view(np.int64)


def common_prefix(a: bytes, b: bytes, known: int) -> int:
    """Length of the common prefix of two strings of equal length that agree on `known` bytes."""
    x, y = a[known:], b[known:]
    if x == y:
        return len(a)
    return len(a) - ((int.from_bytes(x) ^ int.from_bytes(y)).bit_length() + 7) // 8


@dataclass
class Run:
    """Sorted suffixes, each reduced to what its predecessor does not share."""

    shared: np.ndarray
    rest: bytes
    row: list[int]
    start: list[int]


def sorted_windows(content: list[bytes], row: np.ndarray, start: np.ndarray, span: int, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The windows of the given stretches that pass the filter, as rows of bytes with row and start, in order."""
    keep = _passes(wanted, window_hashes(content, span))
    windows = np.concatenate([sliding_window_view(np.frombuffer(c, np.uint8), span) for c in content])[keep]
    counts = np.array([len(c) - span + 1 for c in content])
    starts = np.repeat(start - (np.cumsum(counts) - counts), counts) + np.arange(counts.sum())
    starts, rows = starts[keep], np.repeat(row, counts)[keep]
    order = np.lexsort((starts, rows, windows.view(f"S{span}").ravel()))
    return windows[order], rows[order], starts[order]


def shared_prefixes(windows: np.ndarray) -> np.ndarray:
    """Length of the prefix that each row shares with the row before; the first shares none."""
    differ = windows[1:] != windows[:-1]
    lengths = np.where(differ.any(axis=1), differ.argmax(axis=1), windows.shape[1])
    return np.concatenate(([0], lengths)).astype(np.int32)[: len(windows)]


def front_code(windows: np.ndarray, row: np.ndarray, start: np.ndarray) -> Run:
    shared = shared_prefixes(windows)
    rest = windows[np.arange(windows.shape[1]) >= shared[:, None]].tobytes()
    return Run(shared, rest, row.tolist(), start.tolist())


def merge_suffixes(runs: list[Run], span: int) -> Iterator[tuple[int, int, int]]:
    """Merge front-coded runs; yields (prefix shared with the predecessor, row, start) in sorted order.

    A loser tree whose players know how much they share with the last winner: the
    one that shares more is smaller, and only on a tie are bytes compared, from
    the shared length on. Equal suffixes follow each other by row and start.
    """
    k = len(runs)
    texts, places, offsets = [b""] * k, [0] * k, [0] * k
    lengths = [run.shared.tolist() for run in runs]
    shared = [0] * k
    losers = [-1] * k

    def advance(run: int) -> None:
        """Decode a run's next suffix; its predecessor was the last winner."""
        if places[run] == len(lengths[run]):
            shared[run] = -1
            return
        shared[run] = known = lengths[run][places[run]]
        end = offsets[run] + span - known
        texts[run] = texts[run][:known] + runs[run].rest[offsets[run] : end]
        offsets[run] = end

    def play(a: int, b: int) -> tuple[int, int]:
        """Winner and loser; the loser then knows what it shares with the winner."""
        if shared[a] != shared[b]:
            return (a, b) if shared[a] > shared[b] else (b, a)
        if shared[a] < 0:
            return a, b
        common = common_prefix(texts[a], texts[b], shared[a])
        if common == span:
            x, y = ((runs[r].row[places[r]], runs[r].start[places[r]]) for r in (a, b))
            a, b = (a, b) if x <= y else (b, a)
        elif texts[a][common] > texts[b][common]:
            a, b = b, a
        shared[b] = common
        return a, b

    def replay(run: int) -> int:
        node = (run + k) // 2
        while node > 0:
            if losers[node] < 0:
                losers[node] = run
                return -1
            run, losers[node] = play(run, losers[node])
            node //= 2
        return run

    winner = -1
    for run in range(k):
        advance(run)
        winner = max(winner, replay(run))
    while k and shared[winner] >= 0:
        yield shared[winner], runs[winner].row[places[winner]], runs[winner].start[places[winner]]
        places[winner] += 1
        advance(winner)
        winner = replay(winner)


def joined(row: np.ndarray, start: np.ndarray, span: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, first and last byte of what the given windows cover; windows that touch are joined."""
    order = np.lexsort((start, row))
    row, start = row[order], start[order]
    new = np.ones(len(row), bool)
    new[1:] = (row[1:] != row[:-1]) | (start[1:] > start[:-1] + span)
    at = np.flatnonzero(new)
    return row[at], start[at], start[np.append(at[1:], len(row)) - 1 if len(at) else at] + span


def repeated_windows(contested: DataFrame, span: int) -> DataFrame:
    """(row, first, last) of what is covered by windows of the given stretches that have an equal before them.

    Windows whose hash is unique cannot have one and are left out first. Each task sorts the suffixes of its stretches, settles equals among
    themselves, and sends the first of each, front-coded, to the task that
    merges its key range. So however often a passage occurs, a merge
    gets it once per run.
    """
    # bounds of the ranges: prefixes of some stretches
    ranges = contested.count() // STRETCHES_PER_RANGE + 1
    prefixes = contested.orderBy(F.xxhash64("body")).select(F.substring("bytes", 1, span).alias("prefix"))
    sample = prefixes.limit(20 * ranges if ranges > 1 else 0).collect()
    bounds = np.array(sorted(bytes(r.prefix) for r in sample)[20::20], dtype=f"S{span}")

    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield pa.RecordBatch.from_arrays([pa.array(window_hashes(batch.column(0).to_pylist(), span))], names=["hash"])

    counted = contested.select("bytes").mapInArrow(hashes, "hash long").groupBy("hash").agg(F.count("*").alias("n"))
    repeated = _filter_of(counted.where("n > 1").select("hash"))

    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, STRETCHES_PER_RUN):
                part = batch.slice(first, STRETCHES_PER_RUN)
                ids, starts = (part.column(c).to_numpy() for c in ("row", "start"))
                windows, ids, starts = sorted_windows(part.column("bytes").to_pylist(), ids, starts, span, repeated.value)
                again = shared_prefixes(windows) == span
                settled = joined(ids[again], starts[again], span)
                windows, ids, starts = windows[~again], ids[~again], starts[~again]
                cuts = [0, *np.searchsorted(windows.view(f"S{span}").ravel(), bounds).tolist(), len(windows)]
                runs = [(r, front_code(windows[a:b], ids[a:b], starts[a:b])) for r, (a, b) in enumerate(pairwise(cuts)) if a < b]
                # what is settled passes by the merges: below zero, spread like the ranges
                aside = -1 - int(part.column("body")[0].as_py() % ranges)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([aside, *(r for r, _ in runs)], pa.int32()),
                        pa.array([settled[2].astype("<i8").tobytes(), *(run.shared.astype("<i4").tobytes() for _, run in runs)], pa.binary()),
                        pa.array([b"", *(run.rest for _, run in runs)], pa.binary()),
                        pa.array([settled[0].tolist(), *(run.row for _, run in runs)], pa.list_(pa.int64())),
                        pa.array([settled[1].tolist(), *(run.start for _, run in runs)], pa.list_(pa.int64())),
                    ],
                    names=["range", "shared", "rest", "rows", "starts"],
                )

    def merge(table: pa.Table) -> pa.Table:
        columns = [table.column(c).to_pylist() for c in ("shared", "rest", "rows", "starts")]
        if table.column("range")[0].as_py() < 0:
            lasts = np.concatenate([np.frombuffer(x, "<i8") for x in columns[0]])
            return pa.table({"row": pa.array([x for r in columns[2] for x in r], pa.int64()), "first": pa.array([x for r in columns[3] for x in r], pa.int64()), "last": lasts})
        runs = [Run(np.frombuffer(shared, "<i4"), rest, ids, starts) for shared, rest, ids, starts in zip(*columns, strict=True)]
        found = np.array([(row, start) for shared, row, start in merge_suffixes(runs, span) if shared == span], np.int64).reshape(-1, 2)
        return pa.table(dict(zip(("row", "first", "last"), joined(found[:, 0], found[:, 1], span), strict=True)))

    runs = contested.select("body", "row", "start", "bytes").mapInArrow(sort, "range int, shared binary, rest binary, rows array<long>, starts array<long>")
    return runs.groupBy("range").applyInArrow(merge, "row long, first long, last long")


def repeated_spans(docs: DataFrame, span: int) -> DataFrame:
    """(row, first, last) of byte ranges that repeat earlier text; together they cover all of it.

    Only stretches whose anchor occurs twice can repeat anything. Equal stretches
    are settled by the minimum of their places. What is left are stretches that
    share an anchor but differ around it, where a repeated passage begins or
    ends: only their suffixes need sorting.
    """
    scratch = Scratch(docs.sparkSession, "repeated-text")
    anchors = all_anchors(docs, span).groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1").select("anchor")
    suspects = scratch.put(suspect_stretches(docs, span, _filter_of(anchors)))
    place = F.min(F.struct("row", "start")).alias("place")
    free_shuffles(docs.sparkSession)
    bodies = scratch.put(suspects.groupBy("anchor", "body").agg(place, F.count("*").alias("n")))
    copies = suspects.join(bodies.where("n > 1"), ["anchor", "body"]).where("row <> place.row or start <> place.start")
    copied = scratch.put(copies.select("row", F.col("start").alias("first"), (F.col("start") + F.col("windows") + span - 1).alias("last")))
    scratch.drop(1)
    free_shuffles(docs.sparkSession)

    several = bodies.groupBy("anchor").agg(F.count("*").alias("bodies")).where("bodies > 1").select("anchor")
    firsts = scratch.put(bodies.join(several, "anchor").select("body", "place.row", "place.start"))
    scratch.drop(2)
    free_shuffles(docs.sparkSession)
    contested = scratch.put(stretch_bytes(docs, span, _filter_of(firsts)).join(firsts, ["body", "row", "start"], "left_semi"))
    scratch.drop_before_last()
    free_shuffles(docs.sparkSession)
    held = scratch.version
    # equal windows have equal anchors, so they meet in one round
    rounds = max(ROUNDS, contested.count() // (STRETCHES_PER_RANGE * RANGES_PER_ROUND) + 1)
    repeats = copied
    for number in range(rounds):
        share = contested.where(F.pmod(F.xxhash64("anchor"), F.lit(rounds)) == number)
        repeats = repeats.union(scratch.put(repeated_windows(share, span)))
        free_shuffles(docs.sparkSession)
    scratch.drop(held)
    return repeats


def _removed(spans: list[dict] | None) -> list[tuple[int, int]]:
    """The spans as maximal runs."""
    out: list[tuple[int, int]] = []
    for first, last in sorted((s["first"], s["last"]) for s in spans or ()):
        if out and first <= out[-1][1]:
            out[-1] = out[-1][0], max(last, out[-1][1])
        else:
            out.append((first, last))
    return out


def remove_repeated_text(docs: DataFrame, span: int = 100) -> DataFrame:
    """Per document: doc_id, kept (the remaining bytes), n_bytes, n_removed and n_spans (maximal removed runs).

    A byte goes if it lies in a string of `span` bytes that also starts earlier:
    in a document with a smaller doc_id or earlier in its own. Texts are compared as UTF-8
    and never across documents, so a cut may fall inside a character. Null is
    empty, and a missing doc_id comes before all others. Rows that share a doc_id or
    lack one are separate documents, in any order among themselves.
    """
    if span < GRAM:
        raise ValueError(f"a repeated string has at least {GRAM} bytes")
    docs = numbered(docs.select(F.col("doc_id").cast("long"), "text"), "documents-in-order", "doc_id")
    free_shuffles(docs.sparkSession)
    spans = repeated_spans(docs, span).groupBy("row").agg(F.collect_list(F.struct("first", "last")).alias("spans"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, rows = text_bytes(batch.column(1)), []
            for text, found in zip(texts, batch.column(2), strict=True):
                runs = _removed(found.as_py())
                edges = [0, *(x for run in runs for x in run), len(text)]
                kept = b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True))
                rows.append((kept, len(text), len(text) - len(kept), len(runs)))
            kinds = (pa.binary(), pa.int64(), pa.int64(), pa.int64())
            columns = [pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names=["doc_id", "kept", "n_bytes", "n_removed", "n_spans"])

    found = docs.join(spans, "row", "left").select("doc_id", "text", "spans")
    return found.mapInArrow(cut, "doc_id long, kept binary, n_bytes long, n_removed long, n_spans long")
