"""Token ids of a corpus in bit-packed binary files with random access."""

from __future__ import annotations

import re
import struct
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from nearpass.llm.common import stored, text_bytes

MAGIC = b"TIDS"
#: Magic, bits per id, ids per block, documents, ids.
HEADER = struct.Struct("<4sIIIQ")
#: Ids per block; a block is unpacked at once and starts at its own byte offset.
BLOCK_IDS = 4096
#: Ids after which a segment is closed, and segments per file: files of about 128 MB at 16 bits.
SEGMENT_IDS = 1 << 20
SEGMENTS_PER_FILE = 64
#: Doc_id that stands for null in a segment.
NO_ID = -(1 << 63)
#: Remembered words per Python worker.
REMEMBERED = 400_000

#: Lower-case Latin letters, then nothing or an ASCII mark or digit and whatever follows.
PLAIN = re.compile(r"([a-z\xdf-\xf6\xf8-\xff]+)([!-@\[-`{-~].*)?", re.DOTALL)


def pack_ids(ids: np.ndarray, bits: int) -> bytes:
    """Ids in `bits` bits each, least significant bit first; the last byte is filled up with zeros."""
    wide = ids.astype("<u4").view(np.uint8).reshape(-1, 4)
    return np.packbits(np.unpackbits(wide, axis=1, bitorder="little")[:, :bits], bitorder="little").tobytes()


def unpack_ids(packed: np.ndarray, count: int, bits: int) -> np.ndarray:
    """The first `count` ids of a packed block."""
    wide = np.zeros((count, 32), dtype=np.uint8)
    wide[:, :bits] = np.unpackbits(packed, count=count * bits, bitorder="little").reshape(count, bits)
    return np.packbits(wide, axis=1, bitorder="little").view("<u4").ravel()


def write_segment(doc_ids: list[int | None], lengths: list[int], ids: np.ndarray, bits: int) -> bytes:
    """One segment: header, doc_ids, end of each document in ids, byte offset of each block, blocks."""
    blocks = [pack_ids(ids[i : i + BLOCK_IDS], bits) for i in range(0, len(ids), BLOCK_IDS)]
    return b"".join([
        HEADER.pack(MAGIC, bits, BLOCK_IDS, len(doc_ids), len(ids)),
        np.array([NO_ID if d is None else d for d in doc_ids], dtype="<i8").tobytes(),
        np.cumsum(lengths, dtype="<u8").tobytes(),
        np.cumsum([0, *map(len, blocks)], dtype="<u8").tobytes(),
        *blocks,
    ])


class Segment:
    """A segment inside a file's bytes; ids are unpacked only where they are asked for."""

    def __init__(self, data: bytes, at: int = 0):
        magic, self.bits, self.block, n_docs, self.n_ids = HEADER.unpack_from(data, at)
        if magic != MAGIC:
            raise ValueError(f"no segment of token ids at byte {at}")
        at += HEADER.size
        self.doc_ids = np.frombuffer(data, "<i8", n_docs, at)
        self.doc_ends = np.frombuffer(data, "<u8", n_docs, at + 8 * n_docs).astype(np.int64)
        at += 16 * n_docs
        n_blocks = -(-self.n_ids // self.block)
        self.offsets = np.frombuffer(data, "<u8", n_blocks + 1, at).astype(np.int64)
        at += 8 * (n_blocks + 1)
        self.end = at + int(self.offsets[-1])
        self.packed = np.frombuffer(data, np.uint8, int(self.offsets[-1]), at)

    def ids(self, first: int, last: int) -> np.ndarray:
        """Ids [first, last), from the blocks that hold them."""
        if first >= last:
            return np.zeros(0, dtype="<u4")
        blocks = range(first // self.block, (last - 1) // self.block + 1)
        parts = [unpack_ids(self.packed[self.offsets[b] : self.offsets[b + 1]], min(self.block, self.n_ids - b * self.block), self.bits) for b in blocks]
        start = first - blocks[0] * self.block
        return np.concatenate(parts)[start : start + last - first]

    def document(self, i: int) -> np.ndarray:
        return self.ids(int(self.doc_ends[i - 1]) if i else 0, int(self.doc_ends[i]))


class WordEncoder(dict):
    """Ids of blank-separated words as packed 32-bit integers, encoded once and remembered.

    For byte-level tokenizers that lower-case, drop blanks and never join letters
    with what surrounds them: a text's ids are then those of its words in turn,
    and a word's those of its leading letters and its rest. Once full, the memory keeps
    its words, since frequent ones come early.
    """

    def __init__(self, tokenizer: Tokenizer):
        super().__init__()
        self.tokenizer = tokenizer
        self.parts: dict[str, bytes] = {}
        to_bytes = ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        self.as_bytes = {ord(c): to_bytes(c)[0][0] for c in map(chr, range(0xDF, 0x100))}

    def __missing__(self, word: str) -> bytes:
        plain = PLAIN.fullmatch(word.lower())
        if plain:
            letters, rest = plain.groups()
            ids = self.parts.get(letters) or self._letters(letters)
            if rest:
                ids += self[word[len(letters) :]]
        else:
            ids = self._pack(self.tokenizer.encode(word, add_special_tokens=False).ids)
        if len(self) < REMEMBERED:
            self[word] = ids
        return ids

    def _letters(self, letters: str) -> bytes:
        """Lower-case letters, which normalisation and splitting leave as they are."""
        ids = self._pack([t.id for t in self.tokenizer.model.tokenize(letters.translate(self.as_bytes))])
        if len(self.parts) < REMEMBERED:
            self.parts[letters] = ids
        return ids

    @staticmethod
    def _pack(ids: list[int]) -> bytes:
        return struct.pack(f"<{len(ids)}I", *ids)

    def encode(self, text: str) -> bytes:
        return b"".join(map(self.__getitem__, text.split(" ")))


@lru_cache(maxsize=1)
def _encoder(tokenizer_json: str) -> WordEncoder:
    """One encoder per Python worker, kept over its tasks."""
    return WordEncoder(Tokenizer.from_str(tokenizer_json))


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, end_id: int) -> None:
    """Encode every text and write the ids, each document closed by `end_id`, in ascending doc_id order.

    A null text has only the end id. Documents without doc_id come first; rows
    with equal doc_ids are ordered by their text. `tokenizer_file` is read once
    by the caller's process, so executors need no copy. Spark commits the files, each a
    series of segments followed by a line feed; the names' order is the ids' order.
    """
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    vocabulary = Tokenizer.from_str(tokenizer_json).get_vocab_size()
    bits = max(vocabulary - 1, end_id, 1).bit_length()
    end = struct.pack("<I", end_id)
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(shared.value)
        doc_ids, parts, size = [], [], 0

        def close() -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(parts), "<u4")
            segment = write_segment(doc_ids, [len(p) // 4 for p in parts], ids, bits)
            return pa.RecordBatch.from_arrays([pa.array([segment], pa.binary())], names=["segment"])

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                doc_ids.append(doc_id)
                parts.append(encoder.encode(text.as_py() or "") + end)
                size += len(parts[-1]) // 4
                if size >= SEGMENT_IDS:
                    yield close()
                    doc_ids, parts, size = [], [], 0
        if doc_ids:
            yield close()

    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    segments = ordered.mapInArrow(encode, "segment binary")
    # the text writer stores a string's bytes as they are
    segments.select(F.col("segment").cast("string")).write.option("maxRecordsPerFile", SEGMENTS_PER_FILE).text(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """(part, file, place, doc_id, ids) of every document; ids is binary, 32-bit little-endian integers.

    `place` is the number of ids before the document in its file; part and file order the files.
    """

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, file, content in zip(*(batch.column(i) for i in range(3)), strict=True):
                data, at, before = content.as_py(), 0, 0
                while at < len(data):
                    segment = Segment(data, at)
                    yield _documents(segment, part.as_py(), file.as_py(), before)
                    at, before = segment.end + 1, before + segment.n_ids

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path)
    name = F.element_at(F.split("path", "/"), -1)
    number = {"part": r"^part-(\d+)", "file": r"-c(\d+)\."}
    numbered = files.select(*[F.regexp_extract(name, p, 1).cast("int").alias(k) for k, p in number.items()], "content")
    return numbered.mapInArrow(decode, "part int, file int, place long, doc_id long, ids binary")


def _documents(segment: Segment, part: int, file: int, before: int) -> pa.RecordBatch:
    n = len(segment.doc_ids)
    ids = [segment.document(i).tobytes() for i in range(n)]
    starts = before + np.concatenate(([0], segment.doc_ends[:-1]))
    doc_ids = pa.array(segment.doc_ids, mask=segment.doc_ids == NO_ID)
    columns = [pa.array([part] * n, pa.int32()), pa.array([file] * n, pa.int32()), pa.array(starts, pa.int64()), doc_ids, pa.array(ids, pa.binary())]
    return pa.RecordBatch.from_arrays(columns, names=["part", "file", "place", "doc_id", "ids"])


def token_index(spark: SparkSession, path: str) -> DataFrame:
    """Per document in the files: doc_id, start (ids of all documents before it), n_tokens and ids_crc32."""
    docs = stored(
        read_token_files(spark, path).select("part", "file", "place", "doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")),
        "token-index",
    )
    before = Window.orderBy("part", "file").rowsBetween(Window.unboundedPreceding, -1)
    files = docs.groupBy("part", "file").agg(F.sum("n_tokens").alias("ids"))
    files = files.select("part", "file", F.coalesce(F.sum("ids").over(before), F.lit(0)).alias("before"))
    return docs.join(files, ["part", "file"]).select("doc_id", (F.col("before") + F.col("place")).alias("start"), "n_tokens", "ids_crc32")
