"""Web archives in WARC format: writes page captures and reads archives as nested rows.

A capture is a response with the requests and metadata that belong to it. Records name
each other in ``WARC-Concurrent-To``, and reading joins them on that, whichever side holds
the name. A page whose payload another one has as well is written as a revisit record
without the payload.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hintlab.llm.tables import saved
from hintlab.session import new_run_dir

#: Records in an archive file that is written.
FILE_RECORDS = 1500
#: Bytes of payloads that are passed on at a time when reading.
BATCH_BYTES = 8 << 20
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
KINDS = {
    "kind": pa.string(),
    "record_id": pa.string(),
    "concurrent_to": pa.list_(pa.string()),
    "refers_to": pa.string(),
    "uri": pa.string(),
    "payload_digest": pa.string(),
    "payload_bytes": pa.int64(),
    "page_id": pa.int64(),
    "payload": pa.binary(),
    "damaged": pa.bool_(),
}
RECORD = (
    "kind string, record_id string, concurrent_to array<string>, refers_to string, uri string, "
    "payload_digest string, payload_bytes long, page_id long, payload binary, damaged boolean"
)


def base32_sha1(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def one_line(value: str) -> str:
    return value.replace("\r", "%0D").replace("\n", "%0A")


def record(kind: str, record_id: str, block: bytes, content_type: str, date: str, **fields: str | None) -> bytes:
    """A WARC record as a gzip member of its own, but for the last byte.

    That byte is the highest of the record's size and so 0 below 16 MB; the text writer adds
    it as line end. A larger record is followed by an empty member, which ends with 0.
    """
    lines = ["WARC/1.1", f"WARC-Type: {kind}", f"WARC-Record-ID: {record_id}", f"WARC-Date: {date}"]
    lines += [f"WARC-{name.replace('_', '-')}: {one_line(value)}" for name, value in fields.items() if value is not None]
    lines += [f"Content-Type: {content_type}", f"Content-Length: {len(block)}", "", ""]
    member = gzip.compress("\r\n".join(lines).encode() + block + b"\r\n\r\n", mtime=0)
    return (member if member[-1] == 0 else member + gzip.compress(b"", mtime=0))[:-1]


def request_head(url: str | None) -> bytes:
    """The request that fetches ``url``."""
    host, _, path = one_line(url or "").partition("#")[0].partition("://")[2].partition("/")
    return f"GET /{path.replace(' ', '%20')} HTTP/1.1\r\nHost: {host}\r\n\r\n".encode()


def capture_records(page: dict, date: str, archive: uuid.UUID) -> Iterator[bytes]:
    def name(key: dict, kind: str = "response") -> str:
        return f"<urn:uuid:{uuid.uuid5(archive, f'{kind} {key['page_id']} {key['copy']}')}>"

    uri, payload, key = page["url"], (page["html"] or "").encode(), page["key"]
    revisit = key != page["first"]
    head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    more = {"Profile": SAME_PAYLOAD, "Refers_To": name(page["first"])} if revisit else {}
    yield record(
        "revisit" if revisit else "response", name(key), head if revisit else head + payload,
        "application/http; msgtype=response", date, Target_URI=uri, Payload_Digest="sha1:" + base32_sha1(payload), **more,
    )
    about = b"" if key["page_id"] is None else f"page-id: {key['page_id']}\r\n".encode()
    for kind, block, content_type in [
        ("request", request_head(uri), "application/http; msgtype=request"),
        ("metadata", about, "application/warc-fields"),
    ]:
        yield record(kind, name(key, kind), block, content_type, date, Concurrent_To=name(key), Target_URI=uri)


def write_archives(pages: DataFrame, path: str, date: str, min_bytes: int = 0) -> None:
    """Writes ``pages(page_id, url, html)`` as WARC files to ``path``, each record gzipped by itself.

    Of pages with equal payloads of ``min_bytes`` or more, the one with the largest id is
    stored; the others are revisits of it. NULL html is an empty payload, and rows that
    share an id are separate captures. Record ids differ between archives.
    """
    copies = Window.partitionBy("page_id").orderBy("url", "html")
    key = F.struct("page_id", F.row_number().over(copies).alias("copy"))
    digest = F.sha1(F.encode(F.coalesce("html", F.lit("")), "UTF-8"))
    pages = pages.select("url", "html", key.alias("key"), digest.alias("digest"))
    large = F.coalesce(F.octet_length("html"), F.lit(0)) >= min_bytes
    first = saved(
        pages.where(large).groupBy("digest").agg(F.max("key").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n"),
        "first-captures",
    )
    joined = pages.join(first, "digest", "left").select("url", "html", "key", F.coalesce("first", "key").alias("first"))
    archive = uuid.uuid4()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 500):
                rows = batch.slice(at, 500).to_pylist()
                members = [x for page in rows for x in capture_records(page, date, archive)]
                yield pa.record_batch({"value": pa.array(members, pa.binary())})

    records = joined.mapInArrow(run, "value binary").select(F.col("value").cast("string"))
    records.write.options(lineSep="\0", maxRecordsPerFile=FILE_RECORDS).text(path)


def read_fields(stream: io.BufferedIOBase) -> dict[str, list[str]]:
    """Header lines up to an empty one, by lower-case name."""
    fields: dict[str, list[str]] = {}
    while line := stream.readline().strip():
        name, _, value = line.decode(errors="replace").partition(":")
        fields.setdefault(name.strip().lower(), []).append(value.strip())
    return fields


def joined_chunks(body: bytes) -> bytes:
    """A body sent in chunks as one piece; one that isn't in chunks stays as it is."""
    stream, parts = io.BytesIO(body), []
    try:
        while size := int(stream.readline().partition(b";")[0], 16):
            parts.append(stream.read(size))
            stream.readline()
    except ValueError:
        return body
    return b"".join(parts)


def matches(digest: str, data: bytes) -> bool:
    """Whether ``data`` has this digest, written in base 32 or 16; true for unknown kinds of digest."""
    kind, _, value = digest.rpartition(":")
    try:
        own = hashlib.new(kind or "sha1", data).digest()
    except (ValueError, TypeError):
        return True
    return value.upper().rstrip("=") in (base64.b32encode(own).decode().rstrip("="), own.hex().upper())


def read_payload(head: dict[str, list[str]], block: bytes, revisit: bool) -> dict:
    """What a response or revisit says about its payload."""
    fields: dict[str, list[str]] = {}
    body = block
    if head.get("content-type", [""])[0].startswith("application/http"):
        stream = io.BytesIO(block)
        stream.readline()
        fields, body = read_fields(stream), stream.read()
    digest = head.get("warc-payload-digest", [None])[0]
    if revisit:
        size = fields.get("content-length", [""])[0]
        return {"payload_digest": digest and digest.removeprefix("sha1:"), "payload_bytes": int(size) if size.isdecimal() else None}
    payload = joined_chunks(body) if "chunked" in fields.get("transfer-encoding", [""])[0].lower() else body
    return {
        "payload_digest": digest.removeprefix("sha1:") if digest else base32_sha1(payload),
        "payload_bytes": len(payload),
        "payload": payload,
        "damaged": digest is not None and not matches(digest, payload) and not matches(digest, body),
    }


def parse_records(data: bytes) -> Iterator[dict]:
    """The records of one archive file, read by their lengths, up to where it breaks off."""
    file = io.BytesIO(data)
    stream = gzip.GzipFile(fileobj=file) if data[:2] == b"\x1f\x8b" else file
    try:
        while line := stream.readline():
            if not line.strip():
                continue
            head = read_fields(stream)
            size = int(head["content-length"][0])
            block = stream.read(size)
            kind = head["warc-type"][0].lower()
            names = {"record_id": "warc-record-id", "uri": "warc-target-uri", "refers_to": "warc-refers-to"}
            x = {"kind": kind, "concurrent_to": head.get("warc-concurrent-to", [])}
            x |= {name: head.get(field, [None])[0] for name, field in names.items()}
            if kind in ("response", "revisit"):
                x |= read_payload(head, block, kind == "revisit")
            else:
                x["payload"] = block
                page_id = read_fields(io.BytesIO(block)).get("page-id", [""])[0] if kind == "metadata" else ""
                if page_id.removeprefix("-").isdecimal():
                    x["page_id"] = int(page_id)
            yield x | {"damaged": len(block) < size or x.get("damaged", False)}
    except (EOFError, zlib.error):
        return


def read_archives(spark: SparkSession, path: str, payloads: bool = False) -> DataFrame:
    """One row per capture: ``page_id, uri, response, requests, metadata``.

    ``response`` is the response or revisit record; a revisit's ``refers_to`` is the record
    id of the stored response. ``requests`` and ``metadata`` are arrays of the records that
    name the response, or that it names, and are empty if there are none. Records' contents
    are read into ``payload`` only if asked for.

    Optional headers may be missing: a payload's size is that of the bytes stored, and its
    digest is computed if none is given. ``damaged`` marks payloads that are cut short or
    don't match their digest. A file that breaks off gives the records before that place.
    Files may be gzipped as a whole, by record or not at all. Each is held in memory while
    it is read.
    """

    def batch_of(found: list[dict]) -> pa.RecordBatch:
        return pa.record_batch({name: pa.array([x.get(name) for x in found], kind) for name, kind in KINDS.items()})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for data in batch.column(0):
                found, size = [], 0
                for x in parse_records(data.as_py()):
                    if payloads:
                        size += len(x.get("payload") or b"")
                    else:
                        x["payload"] = None
                    found.append(x)
                    if size > BATCH_BYTES:
                        yield batch_of(found)
                        found, size = [], 0
                yield batch_of(found)

    files = spark.read.format("binaryFile").load(path).select("content")
    records = saved(files.mapInArrow(run, RECORD), "records")
    every = F.struct(*KINDS)
    response = records.where("kind IN ('response', 'revisit')").select(F.col("record_id").alias("id"), every.alias("response"))
    part = records.where("kind IN ('request', 'metadata')").select("record_id", "concurrent_to", every.alias("part"))
    naming = part.select(F.explode("concurrent_to").alias("id"), "part")
    named = response.select("id", F.explode("response.concurrent_to").alias("record_id")).join(part, "record_id").select("id", "part")
    parts = naming.union(named).groupBy("id").agg(F.array_sort(F.collect_set("part")).alias("parts"))

    def of_kind(kind: str) -> Column:
        found = F.filter("parts", lambda x: x["kind"] == kind)
        return F.coalesce(found, F.expr(f"cast(array() as array<struct<{RECORD.replace(' ', ':').replace(',:', ',')}>>)"))

    captures = response.join(parts, "id", "left").select("response", of_kind("request").alias("requests"), of_kind("metadata").alias("metadata"))
    return captures.select(F.array_max("metadata.page_id").alias("page_id"), "response.uri", "response", "requests", "metadata")


def archive_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What an archive of all ``pages`` holds for each page, after it was written and read."""
    path = new_run_dir(spark, "archives")
    write_archives(spark.read.parquet(f"{sf_dir}/pages.parquet"), path, "2024-01-01T00:00:00Z")
    captures = read_archives(spark, path)
    slim = saved(captures.select("page_id", "response.record_id", "response.refers_to", *(f"response.{x}" for x in ("payload_bytes", "payload_digest", "kind"))), "captures")
    stored = slim.where("kind = 'response'").select(F.col("record_id").alias("refers_to"), F.col("page_id").alias("of"))
    return slim.join(stored, "refers_to", "left").select(
        "page_id", "payload_bytes", "payload_digest", F.col("kind").alias("record_type"), F.col("of").alias("refers_to")
    )
