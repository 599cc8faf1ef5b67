"""Drop lines that many documents share, such as menus, notices and licence text."""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nearpass.llm.common import numbered, stored, text_bytes, thousands

#: What is stripped from both ends of a line before lines are compared.
BLANKS = b" \t\n\x0b\x0c\r"


def line_keys(text: bytes, min_length: int) -> dict[bytes, list[int]]:
    """Digests of a text's normalised lines of at least `min_length` characters, with the places of each."""
    found: dict[bytes, list[int]] = {}
    for at, line in enumerate(text.split(b"\n")):
        key = line.strip(BLANKS).lower()
        if len(key) >= min_length and len(key.decode(errors="replace")) >= min_length:
            found.setdefault(blake2b(key, digest_size=16).digest(), []).append(at)
    return found


def shared_line_places(rows: DataFrame, min_length: int) -> DataFrame:
    """(doc_id, row, key, places): one row per document and distinct line that is long enough."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in thousands(batches):
            found = [line_keys(text, min_length) for text in text_bytes(batch.column("text"))]
            owner = pa.array([i for i, keys in enumerate(found) for _ in keys], pa.int64())
            columns = [
                batch.column("doc_id").take(owner),
                batch.column("row").take(owner),
                pa.array([key for keys in found for key in keys], pa.binary()),
                pa.array([at for keys in found for at in keys.values()], pa.list_(pa.int32())),
            ]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "row", "key", "places"])

    return rows.select("doc_id", "row", "text").mapInArrow(scan, "doc_id long, row long, key binary, places array<int>")


def without_common_lines(docs: DataFrame, min_documents: int = 5, min_length: int = 40) -> DataFrame:
    """Per document: doc_id, kept (the remaining text), n_lines and n_dropped.

    Lines are compared without blanks at their ends and with A-Z in lower case. One of at least
    `min_length` characters that stands in at least `min_documents` documents is dropped
    everywhere but in the document with the largest doc_id, which keeps all its
    copies. The other lines stay as they are, in order, joined by line feeds.

    A null text is empty, and an empty text is one empty line. Rows that share a doc_id or
    lack one are separate documents; a missing doc_id is smaller than any other.

    A line counts once per document before anything is shuffled, and documents are
    counted per line with partial sums, so a line in a third of all documents costs one row per task.
    """
    rows = numbered(docs.select(F.col("doc_id").cast("long"), "text"), "documents-by-line")
    lines = stored(shared_line_places(rows, min_length), "long-lines")
    last = F.max(F.struct("doc_id", "row")).alias("last")
    common = lines.groupBy("key").agg(F.count("*").alias("documents"), last).where(F.col("documents") >= min_documents)
    # stored, so that the join gets its rows by a shuffle of its own, whose hot keys Spark can split
    common = stored(common.select("key", F.col("last.row").alias("keeper")), "common-lines")
    dropped = lines.join(common, "key").where("row <> keeper")
    dropped = dropped.groupBy("row").agg(F.flatten(F.collect_list("places")).alias("dropped"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in thousands(batches):
            kept, n_lines, n_dropped = [], [], []
            for text, places in zip(text_bytes(batch.column("text")), batch.column("dropped").to_pylist(), strict=True):
                lines, gone = text.split(b"\n"), set(places or ())
                kept.append(b"\n".join(line for at, line in enumerate(lines) if at not in gone) if gone else text)
                n_lines.append(len(lines))
                n_dropped.append(len(gone))
            columns = [batch.column("doc_id"), pa.array(kept, pa.binary()).cast(pa.string()), pa.array(n_lines, pa.int64()), pa.array(n_dropped, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "kept", "n_lines", "n_dropped"])

    found = rows.join(dropped, "row", "left").select("doc_id", "text", "dropped")
    return found.mapInArrow(cut, "doc_id long, kept string, n_lines long, n_dropped long")
