"""Web archives: writing pages as WARC records and reading archives back.

An archive is a sequence of gzip members with one record each, so that a
reader can take the records one after another, or start at any of them.
Repeated payloads become revisit records that name the record they repeat.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorspark.llm.binary_files import read_files, write_files
from sensorspark.sources.sinks import Workspace
from sensorspark.sources.tables import table_path

#: Below this size a repeated payload is stored again.
MIN_REVISIT_BYTES = 100
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_RECORD = "record_id string, record_type string, target_uri string, refers_to string, payload_bytes long, payload_digest string, payload binary, intact boolean"


def record_bytes(record_id: str, uri: str | None, payload: bytes, payload_digest: str, refers_to: str | None, date: str) -> bytes:
    """One record, not compressed. A revisit record holds the HTTP header of
    its page, whose Content-Length is that of the full payload, but no payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to else http + payload
    fields = {
        "WARC-Type": "revisit" if refers_to else "response",
        "WARC-Record-ID": f"<{record_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": None if uri is None else " ".join(uri.split()),
        "WARC-Refers-To": refers_to and f"<{refers_to}>",
        "WARC-Profile": refers_to and _PROFILE,
        "WARC-Payload-Digest": f"sha256:{payload_digest}",
        "WARC-Block-Digest": f"sha256:{hashlib.sha256(block).hexdigest()}",
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    }
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None)
    return b"".join([b"WARC/1.1\r\n", head.encode(), b"\r\n", block, b"\r\n\r\n"])


def _fields(head: bytes) -> dict[str, str]:
    lines = head.decode("utf-8", "replace").split("\r\n")[1:]
    return {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}


def members(archive: bytes, step: int = 1 << 14) -> Iterator[bytes]:
    """The gzip members of an archive in order, each decompressed in steps.
    What follows the last whole member (padding, a cut-off record) ends it."""
    view, at = memoryview(archive), 0
    while at < len(view) and view[at] != 0:
        unzip, out = zlib.decompressobj(31), []
        while not unzip.eof and at < len(view):
            part = view[at : at + step]
            out.append(unzip.decompress(part))
            at += len(part)
        at -= len(unzip.unused_data)
        yield b"".join(out)


def records(archive: bytes) -> Iterator[dict]:
    """The records of an archive. ``intact`` tells whether the length and the
    digests of a record agree with its content."""
    for member in members(archive):
        head, _, rest = member.partition(b"\r\n\r\n")
        field = _fields(head)
        size = int(field.get("content-length", 0))
        block = rest[:size]
        http, _, payload = block.partition(b"\r\n\r\n")
        revisit = field.get("warc-type") == "revisit"
        digest = field.get("warc-payload-digest", "").removeprefix("sha256:")
        intact = len(block) == size and rest[size:] == b"\r\n\r\n"
        intact &= field.get("warc-block-digest") == f"sha256:{hashlib.sha256(block).hexdigest()}"
        yield {
            "record_id": field.get("warc-record-id", "").strip("<>"),
            "record_type": field.get("warc-type"),
            "target_uri": field.get("warc-target-uri"),
            "refers_to": field["warc-refers-to"].strip("<>") if "warc-refers-to" in field else None,
            "payload_bytes": int(_fields(http).get("content-length", 0)) if revisit else len(payload),
            "payload_digest": digest,
            "payload": None if revisit else payload,
            "intact": intact and (revisit or hashlib.sha256(payload).hexdigest() == digest),
        }


def write_archives(pages: DataFrame, path: str, date: str = "2024-01-01T00:00:00Z", archive_bytes: int = 32 << 20) -> None:
    """Writes ``pages(record_id, target_uri, payload, payload_digest,
    refers_to)`` as archives of about ``archive_bytes`` below ``path``."""

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[bytes] = []
        size = 0
        for batch in batches:
            for row in zip(*(batch.column(i) for i in range(batch.num_columns))):
                record_id, uri, payload, digest, refers_to = (v.as_py() for v in row)
                zipper = zlib.compressobj(3, wbits=31)
                held.append(zipper.compress(record_bytes(record_id, uri, payload, digest, refers_to, date)) + zipper.flush())
                size += len(held[-1])
                if size >= archive_bytes:
                    yield pa.RecordBatch.from_pydict({"content": [b"".join(held)]})
                    held, size = [], 0
        if held:
            yield pa.RecordBatch.from_pydict({"content": [b"".join(held)]})

    columns = ("record_id", "target_uri", "payload", "payload_digest", "refers_to")
    write_files(pages.select(*columns).mapInArrow(pack, "content binary"), path)


def read_archives(spark: SparkSession, path: str, payload: bool = True) -> DataFrame:
    """All records of the archives below ``path``; without ``payload`` the
    contents are checked but not returned."""
    schema = _RECORD if payload else _RECORD.replace("payload binary, ", "")
    names = [field.split()[0] for field in schema.split(", ")]

    def unpack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = {"payload_bytes": pa.int64(), "payload": pa.binary(), "intact": pa.bool_()}
        out = pa.schema([(n, types.get(n, pa.string())) for n in names])
        for batch in batches:
            for archive in batch.column("content"):
                held: list[dict] = []
                for record in records(archive.as_buffer()):
                    held.append({n: record[n] for n in names})
                    if len(held) == 500:
                        yield pa.RecordBatch.from_pylist(held, out)
                        held = []
                if held:
                    yield pa.RecordBatch.from_pylist(held, out)

    return read_files(spark, path).select("content").mapInArrow(unpack, schema)


def _record_id(page_id: Column) -> Column:
    """A record's URI: a UUID whose last 16 digits are the page id."""
    digits = F.lower(F.lpad(F.hex(page_id), 16, "0"))
    return F.concat(F.lit("urn:uuid:00000000-0000-4000-"), F.substring(digits, 1, 4), F.lit("-"), F.substring(digits, 5, 12))


def _page_id(record_id: Column) -> Column:
    digits = F.regexp_replace(F.substring(record_id, -17, 17), "-", "")
    return F.conv(digits, 16, -10).cast("long")


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archives the ``pages`` table and reports what the archives hold.

    One row per page with its id, payload size and SHA-256, and whether it is
    a ``response`` or revisits the page ``refers_to``. A null html is an empty
    payload. Among equal payloads of 100 bytes or more the smallest page id is
    the response; rows that repeat this id are responses too.
    """
    ws = Workspace(spark)
    pages = spark.read.parquet(table_path(data_dir, "pages")).select(
        "page_id", "url", F.coalesce("html", F.lit("")).cast("binary").alias("payload")
    )
    pages = pages.withColumn("payload_digest", F.sha2("payload", 256))
    large = pages.filter(F.octet_length("payload") >= MIN_REVISIT_BYTES).select("page_id", "payload_digest")
    # only digests and ids are grouped; the first page of a payload is found before any payload moves
    firsts = ws.materialize("firsts", large.groupBy("payload_digest").agg(F.min("page_id").alias("first"), F.count("*").alias("n")).filter("n > 1"))
    revisits = large.join(firsts, "payload_digest").filter("page_id <> first").select("page_id", "payload_digest", "first").distinct()
    marked = pages.join(revisits, ["page_id", "payload_digest"], "left")
    write_archives(
        marked.select(
            F.coalesce(_record_id(F.col("page_id")), F.lit("urn:uuid:00000000-0000-0000-0000-000000000000")).alias("record_id"),
            F.col("url").alias("target_uri"),
            "payload",
            "payload_digest",
            _record_id(F.col("first")).alias("refers_to"),
        ),
        ws.path("archives"),
    )
    known = F.col("record_id").startswith("urn:uuid:00000000-0000-4000-")
    return read_archives(spark, ws.path("archives"), payload=False).select(
        F.when(known, _page_id(F.col("record_id"))).alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        _page_id(F.col("refers_to")).alias("refers_to"),
        "intact",
    )
