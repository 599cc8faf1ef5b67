"""WARC archives of web pages, and one globally ordered capture index over all of them."""

from __future__ import annotations

import hashlib
import zlib
from base64 import b32encode
from collections.abc import Iterator
from urllib.parse import parse_qsl, urlencode, urlsplit
from uuid import UUID

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nearpass.llm.common import stored

#: Payloads shorter than this are stored every time they occur.
SMALLEST_SHARED = 1000
RECORDS_PER_FILE = 20_000
#: Index entries that one task merges.
ENTRIES_PER_RANGE = 250_000
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: An empty gzip member. Written between the records, each a member of its own, it keeps the file valid.
NO_DATA = b"\x1f\x8b\x08\x00\x00\x00\x00\x00\x00\x03\x03\x00\x00\x00\x00\x00\x00\x00\x00\x00"
#: Marks the record id of a page without page_id.
NO_ID = 1 << 64

ENTRY = "url_key string, captured_at string, page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long, file string, offset long"


def record_id(page_id: int | None) -> str:
    """A URN that holds the page_id."""
    return f"<{UUID(int=NO_ID if page_id is None else page_id % (1 << 64)).urn}>"


def page_of(urn: str | None) -> int | None:
    """The page_id in a record id."""
    value = NO_ID if urn is None else UUID(urn.strip("<>")).int
    return None if value == NO_ID else value - (1 << 64) * (value >> 63)


def url_key(url: str | None) -> str:
    """Sort key of a URL: host parts from the top domain down, then path and sorted query.

    Scheme, fragment, default port, `www.` and case of the host are ignored. What
    cannot be parsed is its own key, and null is the empty key.
    """
    try:
        parts = urlsplit((url or "").strip())
        host, port = parts.hostname or "", parts.port
    except ValueError:
        return url or ""
    if not host:
        return url or ""
    reverse = ",".join(reversed(host.removeprefix("www.").split(".")))
    query = urlencode(sorted(parse_qsl(parts.query, keep_blank_values=True)))
    return f"{reverse}{'' if port in (None, 80, 443) else f':{port}'}){parts.path or '/'}{'?' if query else ''}{query}"


def warc_record(page_id: int | None, url: str | None, captured_at: str, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    """One record as a gzip member: a response with its payload, or a revisit that names the response."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    fields = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: {record_id(page_id)}",
        f"WARC-Date: {captured_at}",
        *([] if url is None else [f"WARC-Target-URI: {' '.join(url.split())}"]),
        f"WARC-Payload-Digest: sha1:{b32encode(bytes.fromhex(digest)).decode()}",
        *([] if refers_to is None else [f"WARC-Refers-To: {record_id(refers_to)}", f"WARC-Profile: {PROFILE}"]),
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    gzip = zlib.compressobj(3, zlib.DEFLATED, 31)
    return gzip.compress("\r\n".join([*fields, "", ""]).encode() + block + b"\r\n\r\n") + gzip.flush()


def write_archives(pages: DataFrame, path: str, captured_at: str) -> None:
    """Write one record per row of (page_id, url, html), dated `captured_at` unless the pages have that column as ISO text.

    Of equal payloads of at least SMALLEST_SHARED bytes, only the one with the
    largest page_id is stored; the others become revisits of it. Rows that repeat that page_id
    are all stored. A null html is an empty payload.
    """
    date = F.coalesce(F.col("captured_at").cast("string"), F.lit(captured_at)) if "captured_at" in pages.columns else F.lit(captured_at)
    html = F.coalesce("html", F.lit(""))
    rows = pages.select(F.col("page_id").cast("long"), "url", html.alias("html"), F.sha1(html).alias("digest"), date.alias("captured_at"))
    # stored, so that its size is known before the pages are joined: only a large one makes them move
    shared = rows.where(F.octet_length("html") >= SMALLEST_SHARED).groupBy("digest").agg(F.max("page_id").alias("keeper"), F.count("*").alias("n"))
    keepers = stored(shared.where("n > 1").drop("n"), "shared-payloads")
    refers_to = F.when(~F.col("page_id").eqNullSafe(F.col("keeper")), F.col("keeper"))
    marked = rows.join(keepers, "digest", "left").select("page_id", "url", "captured_at", F.encode("html", "UTF-8").alias("payload"), "digest", refers_to.alias("refers_to"))

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, 256):
                part = [warc_record(*row.values()) for row in batch.slice(first, 256).to_pylist()]
                yield pa.RecordBatch.from_arrays([pa.array(part, pa.binary())], names=["record"])

    records_of = marked.mapInArrow(records, "record binary").select(F.col("record").cast("string"))
    writer = records_of.write.option("maxRecordsPerFile", RECORDS_PER_FILE)
    # the text writer stores a string's bytes as they are, and the separator in this encoding
    writer.option("encoding", "ISO-8859-1").option("lineSep", NO_DATA.decode("latin-1")).text(path)


def gzip_members(data: bytes) -> Iterator[tuple[int, bytes]]:
    """Offset and content of every member that is not empty."""
    at = 0
    while at < len(data):
        start, out, member = at, [], zlib.decompressobj(31)
        while not member.eof:
            if at >= len(data):
                raise ValueError("the archive ends inside a record")
            piece = data[at : at + (1 << 14)]
            out.append(member.decompress(piece))
            at += len(piece) - len(member.unused_data)
        if content := b"".join(out):
            yield start, content


def _headers(block: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in block.decode().split("\r\n")[1:])


def index_entry(record: bytes, file: str, offset: int) -> tuple:
    """What the index holds of a record; a stored payload's digest is taken from the payload itself."""
    head, rest = record.split(b"\r\n\r\n", 1)
    warc = _headers(head)
    http, payload = rest[: int(warc["Content-Length"])].split(b"\r\n\r\n", 1)
    revisit = warc["WARC-Type"] == "revisit"
    digest = _hex_digest(warc["WARC-Payload-Digest"]) if revisit else hashlib.sha1(payload).hexdigest()
    n_bytes = int(_headers(http)["Content-Length"]) if revisit else len(payload)
    url = warc.get("WARC-Target-URI")
    return url_key(url), warc["WARC-Date"], page_of(warc["WARC-Record-ID"]), url, n_bytes, digest, warc["WARC-Type"], page_of(warc.get("WARC-Refers-To")), file, offset


def _hex_digest(value: str) -> str:
    from base64 import b32decode

    return b32decode(value.removeprefix("sha1:")).hex()


def _order(entry: tuple) -> tuple:
    """Captures are ordered by URL key, time and page_id, null first."""
    return entry[0], entry[1], entry[2] is not None, entry[2] or 0


def _to_batches(entries: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    rows: list[tuple] = []
    for entry in entries:
        rows.append(entry)
        if len(rows) == 10_000:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), schema, strict=True)], schema=schema)
            rows = []
    if rows:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), schema, strict=True)], schema=schema)


def _arrow_schema() -> pa.Schema:
    kinds = {"string": pa.string(), "long": pa.int64()}
    return pa.schema([(n, kinds[k]) for n, k in (c.split() for c in ENTRY.split(", "))])


def archive_runs(spark: SparkSession, path: str) -> DataFrame:
    """The index entries of every archive file, as one sorted run per file."""
    schema = _arrow_schema()

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, content in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                run = [index_entry(record, file, offset) for offset, record in gzip_members(content.as_py())]
                yield from _to_batches(iter(sorted(run, key=_order)), schema)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path)
    return files.select("path", "content").mapInArrow(read, ENTRY)


def merge_runs(runs: list[list[tuple]]) -> Iterator[tuple]:
    """Merge sorted runs with a loser tree.

    The inner nodes keep the loser of the match played there, so each next entry
    costs one match per level on the path from its run to the root.
    """
    k = len(runs)
    ended = (1,)
    places = [0] * k
    heads = [(0, _order(run[0])) if run else ended for run in runs]
    losers = [-1] * k

    def replay(run: int) -> int:
        """Play from a run's leaf to the root; the overall winner returns."""
        winner, node = run, (run + k) // 2
        while node > 0:
            if losers[node] < 0:  # the first to arrive waits for its opponent
                losers[node] = winner
                return -1
            if (heads[losers[node]], losers[node]) < (heads[winner], winner):
                losers[node], winner = winner, losers[node]
            node //= 2
        return winner

    winner = -1
    for run in range(k):
        winner = max(winner, replay(run))
    while k and heads[winner] != ended:
        run, place = runs[winner], places[winner]
        yield run[place]
        places[winner] = place = place + 1
        heads[winner] = (0, _order(run[place])) if place < len(run) else ended
        winner = replay(winner)


def capture_index(spark: SparkSession, path: str) -> DataFrame:
    """All captures in the archives, globally ordered by URL key, time and page_id.

    The sorted run of every archive is cut at common key bounds; each range then
    merges its pieces of the runs. The bounds use the whole order, so a URL with
    very many captures is spread over several ranges. Partition i holds the i-th range.
    """
    runs, schema = stored(archive_runs(spark, path), "archive-runs"), _arrow_schema()

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces: list[list[tuple]] = []
        last = None
        for batch in batches:
            for entry in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                order = _order(entry)
                if last is None or order < last:  # the next archive's piece begins
                    pieces.append([])
                pieces[-1].append(entry)
                last = order
        yield from _to_batches(merge_runs(pieces), schema)

    ranges = runs.count() // ENTRIES_PER_RANGE + spark.sparkContext.defaultParallelism
    return runs.repartitionByRange(ranges, "url_key", "captured_at", "page_id").mapInArrow(merge, ENTRY)
