"""Web archives with a two-level capture index.

Pages are written as WARC records, each its own gzip member, so that a
record can be read alone.  Of pages with the same payload, one is written
in full and the others as short revisit records that refer to it.

The index lists all captures by URL with the host reversed
(``com,example,www)/path``), so that a site's pages lie together.  Sorted
index lines are packed into compressed blocks; a sparse directory keeps
each block's first key and place.  A look-up searches the directory, reads
one block, and then only the bytes of the records it wants.

All files are written and read by Spark's text source, which reaches any
storage that Spark does.  The line separator is an empty gzip member with
a comment, so a file remains a valid ``.warc.gz``; compressed UTF-8 can't
contain it.  Every member states its own offset.

Defined results: null html is an empty payload; payloads below
``min_revisit`` bytes are never revisits; a page without URL is filed under
its record id; a page without id is archived as a response without one;
pages that repeat an id have one record each; extra columns
are ignored; no pages give an empty index.
"""

from __future__ import annotations

import hashlib
import json
import re
import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterable, Iterator
from urllib.parse import quote, urlsplit

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.llm.text import stored

# An empty gzip member whose header comment marks the end of a record.
SEPARATOR = (b"\x1f\x8b\x08\x10\x00\x00\x00\x00\x00\xff" + b"end of record\x00"
             + b"\x03\x00" + bytes(8))
_SOURCE = {"lineSep": SEPARATOR.decode("latin-1"), "encoding": "ISO-8859-1"}
RECORD_ID = "urn:page:"
CAPTURE = ("key string, page_id long, url string, record_type string, refers_to long, "
           "payload_bytes long, payload_digest string, file string, offset long, length long")
CAPTURE_FIELDS = [field.split()[0] for field in CAPTURE.split(", ")]


def _gzip(data: bytes) -> bytes:
    packer = zlib.compressobj(3, zlib.DEFLATED, 31)
    return packer.compress(data) + packer.flush()


def _write_members(df: DataFrame, build: Callable[[Iterator[pa.RecordBatch]], Iterable[Callable[[int], bytes]]],
                   path: str) -> None:
    """Write gzip members; ``build`` yields functions from a member's offset to its data."""
    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        offset, out, size = 0, [], 0
        for make in build(batches):
            out.append(_gzip(make(offset)))
            offset += len(out[-1]) + len(SEPARATOR)
            size += len(out[-1])
            if size > 8_000_000:
                yield pa.RecordBatch.from_arrays([pa.array(out, pa.binary())], ["value"])
                out, size = [], 0
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(out, pa.binary())], ["value"])

    (df.mapInArrow(packed, "value binary").select(F.col("value").cast("string"))
     .write.options(**_SOURCE, maxRecordsPerFile=0).text(path))


def _read_members(spark: SparkSession, path: str) -> DataFrame:
    """Rows (file, member) of everything under ``path``."""
    return (spark.read.options(**_SOURCE).text(path)
            .select(F.col("_metadata.file_path").alias("file"), F.col("value").cast("binary").alias("member")))


def url_key(url: str) -> str:
    """The URL with its host reversed, for sorting: com,example)/path?query."""
    try:
        parts = urlsplit(url)
        host, port = parts.hostname or "", parts.port
    except ValueError:
        return url
    if not host:
        return url
    place = ",".join(reversed(host.split("."))) + (f":{port}" if port not in (None, 80, 443) else "")
    return f"{place}){parts.path or '/'}" + (f"?{parts.query}" if parts.query else "")


def record(page_id: int, url: str, payload: bytes, digest: str, refers_to: int | None,
           date: str, offset: int) -> bytes:
    """One WARC record: the full reply, or its headers alone for a revisit."""
    reply = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
             f"Content-Length: {len(payload)}\r\n\r\n").encode()
    head = [f"WARC/1.1\r\nWARC-Type: {'response' if refers_to is None else 'revisit'}",
            f"WARC-Record-ID: <{RECORD_ID}{page_id}>", f"WARC-Date: {date}", f"WARC-Target-URI: {url}",
            f"WARC-Payload-Digest: sha256:{digest}", f"Archive-Offset: {offset}",
            "Content-Type: application/http;msgtype=response"]
    if refers_to is None:
        reply += payload
    else:
        head += [f"WARC-Refers-To: <{RECORD_ID}{refers_to}>",
                 "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    head.append(f"Content-Length: {len(reply)}\r\n\r\n")
    return "\r\n".join(head).encode() + reply + b"\r\n\r\n"


def parse_record(data: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    """WARC headers, HTTP headers and body of one record; checks a full payload's digest."""
    def fields(block: bytes) -> dict[str, str]:
        return dict(line.split(": ", 1) for line in block.decode().split("\r\n")[1:])
    head, _, rest = data.partition(b"\r\n\r\n")
    warc = fields(head)
    reply, _, body = rest[:int(warc["Content-Length"])].partition(b"\r\n\r\n")
    if warc["WARC-Type"] == "response":
        if hashlib.sha256(body).hexdigest() != warc["WARC-Payload-Digest"].removeprefix("sha256:"):
            raise ValueError(f"damaged record {warc['WARC-Record-ID']}")
    return warc, fields(reply), body


def write_archives(pages: DataFrame, folder: str, *, min_revisit: int = 100,
                   date: str = "1970-01-01T00:00:00Z", page_id: str = "page_id", url: str = "url",
                   html: str = "html") -> str:
    """Write a record per page; return the path of the archives."""
    payload = F.coalesce(F.col(html), F.lit("")).cast("binary")
    rows = pages.select(F.col(page_id).cast("long").alias("page_id"), F.col(url).alias("url"),
                        payload.alias("payload"), F.sha2(payload, 256).alias("digest"))
    # Only payloads met more than once: the least page id of each.
    first = (rows.where(F.octet_length("payload") >= min_revisit).groupBy(F.col("digest").alias("f_digest"))
             .agg(F.min("page_id").alias("first_id"), F.count(F.lit(1)).alias("n"))
             .where(F.col("n") > 1).drop("n"))
    joined = rows.join(stored(first, folder, "repeated"), F.col("digest") == F.col("f_digest"), "left")
    refers = F.when(F.col("first_id") < F.col("page_id"), F.col("first_id"))

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[Callable[[int], bytes]]:
        for batch in batches:
            for page, target, data, digest, other in zip(*(c.to_pylist() for c in batch.columns)):
                address = quote(target, safe="!#$%&'()*+,/:;=?@[]~") if target else f"{RECORD_ID}{page}"
                yield lambda offset: record(page, address, data, digest, other, date, offset)

    path = f"{folder}/archives"
    _write_members(joined.select("page_id", "url", "payload", "digest", refers), records, path)
    return path


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read every record back, check it, and return its capture line."""
    def captures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def number(name: str | None) -> int | None:
            found = re.search(r"-?\d+(?=>$)", name or "")
            return int(found[0]) if found else None
        for batch in batches:
            found = []
            for file, member in zip(batch.column(0).to_pylist(), batch.column(1)):
                packed = member.as_buffer()
                warc, reply, _ = parse_record(zlib.decompress(packed, 31))
                address = warc["WARC-Target-URI"]
                found.append((url_key(address), number(warc["WARC-Record-ID"]), address,
                              warc["WARC-Type"], number(warc.get("WARC-Refers-To")),
                              int(reply["Content-Length"]),
                              warc["WARC-Payload-Digest"].removeprefix("sha256:"), file,
                              int(warc["Archive-Offset"]), packed.size))
            yield pa.RecordBatch.from_pylist([dict(zip(CAPTURE_FIELDS, x)) for x in found], _ARROW_CAPTURE)
    return _read_members(spark, path).mapInArrow(captures, CAPTURE)


_ARROW_CAPTURE = pa.schema([(name, pa.string() if kind == "string" else pa.int64())
                            for name, kind in (field.split() for field in CAPTURE.split(", "))])


class CaptureIndex:
    """Compressed blocks of sorted capture lines, and their sparse directory."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark, self.folder = spark, folder

    @classmethod
    def build(cls, captures: DataFrame, folder: str, lines_per_block: int = 3000) -> CaptureIndex:
        """Sort the captures and write blocks and directory."""
        in_order = (captures.repartitionByRange("key", "page_id", "offset")
                    .sortWithinPartitions("key", "page_id", "offset"))

        def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Callable[[int], bytes]]:
            lines: list[str] = []
            for batch in batches:
                for row in batch.to_pylist():
                    lines.append(json.dumps(list(row.values()), ensure_ascii=False))
                    if len(lines) == lines_per_block:
                        yield lambda offset: "\n".join([str(offset), *lines]).encode()
                        lines = []
            if lines:
                yield lambda offset: "\n".join([str(offset), *lines]).encode()

        index = cls(captures.sparkSession, folder)
        _write_members(in_order, blocks, f"{folder}/blocks")

        def entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows = []
                for file, member in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                    offset, first = zlib.decompress(member, 31).decode().split("\n", 2)[:2]
                    rows.append({"first_key": json.loads(first)[0], "file": file,
                                 "offset": int(offset), "length": len(member)})
                yield pa.RecordBatch.from_pylist(rows, pa.schema(
                    [("first_key", pa.string()), ("file", pa.string()), ("offset", pa.int64()),
                     ("length", pa.int64())]))
        (_read_members(index.spark, f"{folder}/blocks")
         .mapInArrow(entries, "first_key string, file string, offset long, length long")
         .write.parquet(f"{folder}/directory"))
        return index

    def captures(self) -> DataFrame:
        """All capture lines, unpacked from the blocks."""
        def lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for member in batch.column(1).to_pylist():
                    rows = map(json.loads, zlib.decompress(member, 31).decode().split("\n")[1:])
                    yield pa.RecordBatch.from_pylist([dict(zip(CAPTURE_FIELDS, r)) for r in rows],
                                                     _ARROW_CAPTURE)
        return _read_members(self.spark, f"{self.folder}/blocks").mapInArrow(lines, CAPTURE)

    def _range(self, file: str, offset: int, length: int) -> bytes:
        """Read a byte range from the storage that Spark uses."""
        jvm = self.spark._jvm
        path = jvm.org.apache.hadoop.fs.Path(file)
        stream = path.getFileSystem(self.spark._jsc.hadoopConfiguration()).open(path)
        try:
            stream.seek(offset)
            return zlib.decompress(bytes(jvm.org.apache.commons.io.IOUtils.toByteArray(stream, length)), 31)
        finally:
            stream.close()

    def lookup(self, url: str) -> list[dict]:
        """The capture lines of one URL, found by two binary searches and block reads."""
        key = url_key(quote(url, safe="!#$%&'()*+,/:;=?@[]~"))
        directory = self.spark.read.parquet(f"{self.folder}/directory")
        # First over files (one row each), then over the blocks of the files that may hold the key.
        files = sorted(map(tuple, directory.groupBy("file").agg(F.min("first_key"))
                           .select("min(first_key)", "file").collect()))
        first = max(0, bisect_left(files, (key,)) - 1)
        chosen = [f for k, f in files[first:bisect_right(files, (key, chr(0x10FFFF)))]]
        blocks = sorted(map(tuple, directory.where(F.col("file").isin(chosen))
                            .select("first_key", "file", "offset", "length").collect()))
        first = max(0, bisect_left(blocks, (key,)) - 1)
        found = []
        for _, file, offset, length in blocks[first:bisect_right(blocks, (key, chr(0x10FFFF)))]:
            lines = self._range(file, offset, length).decode().split("\n")[1:]
            found += [row for row in map(json.loads, lines) if row[0] == key]
        return [dict(zip(CAPTURE_FIELDS, row)) for row in found]

    def read(self, capture: dict) -> bytes:
        """The body of one capture, from its byte range alone (empty for a revisit)."""
        return parse_record(self._range(capture["file"], capture["offset"], capture["length"]))[2]
