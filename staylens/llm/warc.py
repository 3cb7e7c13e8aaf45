"""Write web pages to WARC archives and read archives back in parallel.

Archives are plain sequences of gzip members, one per record.  Spark's own text
writer puts them on any storage it can reach, with its commit protocol.  Reading
splits files into byte ranges: a task looks for the first gzip member that starts
in its range and decodes to a WARC header, reads on from member to member, and
owns the records that start inside its range, finishing the last one beyond it.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import quote, unquote, urlparse

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Bytes of an archive that one task scans at a time.
RANGE_BYTES = 8 << 20

_MAGIC = b"\x1f\x8b\x08"
_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_ID = "<urn:x-page:%d>"

#: A gzip member without content.
_EMPTY = zlib.compressobj(wbits=31).flush()


def _member(data: bytes) -> bytes:
    packer = zlib.compressobj(level=4, wbits=31)
    return packer.compress(data) + packer.flush()


def _record_id(page_id: int | None, url: str | None, payload: bytes) -> str:
    """The page's number or, for a page without one, an id made from its content."""
    return _ID % page_id if page_id is not None else f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{url} {hashlib.sha1(payload).hexdigest()}').urn}>"


def record(page_id: int | None, url: str | None, payload: bytes, original: int | None) -> bytes:
    """One gzipped record; with ``original``, a revisit without the payload."""
    head = _HEAD % len(payload)
    body = head if original is not None else head + payload
    fields = {
        "WARC-Type": "response" if original is None else "revisit",
        "WARC-Record-ID": _record_id(page_id, url, payload),
        "WARC-Date": "1970-01-01T00:00:00Z",
        "WARC-Target-URI": quote(url, safe=":/?#[]@!$&'()*+,;=%~") if url else None,
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode(),
        "WARC-Refers-To": _ID % original if original is not None else None,
        "WARC-Profile": _SAME_PAYLOAD if original is not None else None,
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(body),
    }
    lines = "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value is not None)
    return _member(f"WARC/1.1\r\n{lines}\r\n".encode() + body + b"\r\n\r\n")


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 0) -> None:
    """Write one record per page into a new folder of archives.

    ``pages`` needs ``page_id``, ``url`` and ``html`` (null: empty payload).
    Among pages whose equal payload has at least ``least_bytes`` bytes, the one
    with the largest id becomes a response, the others revisits that refer to it.
    Rows without an id get a record, too: a revisit if a page with an id has the
    same payload, else a response.

    The writer ends every row with a separator.  The last byte of a gzip member
    is the highest of its length and so zero below 16 MB: the separator is that
    byte.  A longer record gets an empty member behind it, which ends in zero.
    """
    pages = (pages
             .select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"),
                     F.coalesce(F.encode(F.col("html").cast("string"), "UTF-8"), F.lit(b"")).alias("payload"))
             .withColumn("digest", F.sha1("payload")))
    digests = pages.where(F.length("payload") >= least_bytes).select("page_id", "digest")
    newest = digests.groupBy("digest").agg(F.max("page_id").alias("original"), F.min("page_id").alias("oldest"),
                                             F.max(F.isnull("page_id")).alias("nameless"))
    repeats = (digests.join(newest.where("original > oldest or nameless").select("digest", "original"), "digest")
               .where("page_id < original or page_id is null and original is not null").distinct()
               .select(F.col("page_id").alias("_page"), F.col("digest").alias("_digest"), "original"))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = []
            for row in batch.to_pylist():
                data = record(row["page_id"], row["url"], row["payload"], row["original"])
                packed.append((data if data[-1] == 0 else data + _EMPTY)[:-1])
            yield pa.RecordBatch.from_arrays([pa.array(packed, pa.binary())], ["value"])

    same = F.col("page_id").eqNullSafe(F.col("_page")) & (F.col("digest") == F.col("_digest"))
    (pages.join(repeats, same, "left").select("page_id", "url", "payload", "original")
     .mapInArrow(pack, "value binary").select(F.col("value").cast("string"))
     .write.option("lineSep", "\0").text(folder))


def _open(path: str) -> pa.NativeFile:
    if urlparse(path).scheme in ("", "file"):
        return fs.LocalFileSystem().open_input_file(unquote(urlparse(path).path))
    found, inner = fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", path))
    return found.open_input_file(inner)


def _decode(file: pa.NativeFile, start: int, held: memoryview) -> tuple[bytes, int] | None:
    """The content of the member at ``start`` and its end; None if there is none.

    ``held`` has the bytes already read from there on.  The header is decoded
    first, so chance magic bytes inside compressed data cost little.
    """
    unpack = zlib.decompressobj(wbits=31)
    parts, at, head = [], start, b""
    try:
        while not unpack.eof:
            data = held[at - start:at - start + (64 << 10 if parts else 512)]
            if not data:
                file.seek(at)
                data = file.read(1 << 20)
                if not data:
                    return None
            at += len(data)
            parts.append(unpack.decompress(data))
            if len(head) < 5:  # the range may end within the first few bytes
                head = (head + parts[-1])[:5]
                if not b"WARC/".startswith(head):
                    return None
    except zlib.error:
        return None
    return b"".join(parts), at - len(unpack.unused_data)


def read_range(path: str, low: int, high: int) -> Iterator[bytes]:
    """Whole contents of the records that start at ``low`` or later, before ``high``."""
    with _open(path) as file:
        file.seek(low)
        held = file.read(high - low + len(_MAGIC) - 1)
        at = held.find(_MAGIC)
        while 0 <= at < high - low:
            found = _decode(file, low + at, memoryview(held)[at:])
            if found is None:
                at = held.find(_MAGIC, at + 1)
                continue
            content, end = found
            if content:
                yield content
            at = held.find(_MAGIC, end - low) if end < high else -1


def _field(head: bytes, name: bytes) -> str | None:
    found = re.search(rb"\r\n" + name + rb": *([^\r]*)", head, re.IGNORECASE)
    return found[1].decode(errors="replace").strip() if found else None


def _page_number(record_id: str | None) -> int | None:
    found = re.fullmatch(_ID.replace("%d", r"(-?\d+)"), record_id or "")
    return int(found[1]) if found else None


def parse_record(content: bytes) -> dict:
    """Ids, type, reference, digest and payload of one record.

    The payload of an HTTP message is what follows its header; that of any other
    record, such as ``warcinfo`` or ``metadata``, is its whole block.
    """
    head, _, body = content.partition(b"\r\n\r\n")
    size = _field(head, b"Content-Length")
    body = body[:int(size)] if size else body
    http, payload = b"", body
    if (_field(head, b"Content-Type") or "").startswith("application/http"):
        http, _, payload = body.partition(b"\r\n\r\n")
    kind, own, refers = (_field(head, name) for name in (b"WARC-Type", b"WARC-Record-ID", b"WARC-Refers-To"))
    found = {"page_id": _page_number(own), "record_id": own, "url": _field(head, b"WARC-Target-URI"), "record_type": kind,
             "refers_to": _page_number(refers), "refers_to_record": refers}
    if kind == "revisit":
        size, digest = _field(http, b"Content-Length"), _field(head, b"WARC-Payload-Digest")
        return found | {"payload": None, "payload_bytes": int(size) if size else None,
                        "payload_digest": digest.rpartition(":")[2] if digest else None}
    return found | {"payload": payload, "payload_bytes": len(payload),
                    "payload_digest": base64.b32encode(hashlib.sha1(payload).digest()).decode()}


_RECORD = pa.schema([("page_id", pa.int64()), ("record_id", pa.string()), ("url", pa.string()), ("record_type", pa.string()),
                     ("refers_to", pa.int64()), ("refers_to_record", pa.string()),
                     ("payload", pa.binary()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string())])


def read_archives(spark: SparkSession, folder: str, with_payload: bool = True) -> DataFrame:
    """All records of a folder of archives, one row each.

    Columns: ``page_id, record_id, url, record_type, refers_to, refers_to_record,
    payload, payload_bytes, payload_digest``.  Archives of other programs can be read,
    too, if each record is a gzip member; their records have no ``page_id`` and
    ``refers_to``, only the ids as the archive states them.  A revisit has no payload; its size and digest are those of
    the full one, as the archive states them.  Responses are measured anew.
    ``with_payload=False`` leaves payloads null.  An empty folder gives no rows.
    """
    ranges = (spark.read.format("binaryFile").load(folder).select("path", "length").where("length > 0")
              .select("path", "length", F.explode(F.expr(f"sequence(0L, length - 1, {RANGE_BYTES}L)")).alias("low"))
              .repartition(spark.sparkContext.defaultParallelism * 4, "path", "low"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in batch.to_pylist():
                rows, held = [], 0
                for content in read_range(part["path"], part["low"], min(part["low"] + RANGE_BYTES, part["length"])):
                    row = parse_record(content)
                    if not with_payload:
                        row["payload"] = None
                    rows.append(row)
                    held += len(row["payload"] or b"") + 200
                    if held > 16 << 20:
                        yield pa.RecordBatch.from_pylist(rows, _RECORD)
                        rows, held = [], 0
                yield pa.RecordBatch.from_pylist(rows, _RECORD)

    return ranges.mapInArrow(read, "page_id long, record_id string, url string, record_type string, refers_to long, "
                                   "refers_to_record string, payload binary, payload_bytes long, payload_digest string")
