"""Captures come back from the archive as they were written."""

from __future__ import annotations

import base64
import gzip
import hashlib
import zlib

from hintlab.llm import warc


def test_round_trip(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(warc, "FILE_RECORDS", 4)
    tricky = "a\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\n\r\né𝄞"  # made up to look like a record
    rows = [(1, "http://a/", "x"), (2, None, "x"), (7, "http://é/\r\nEvil: 1", tricky), (3, "http://b/", None), (4, "", "")]
    rows += [(5, "http://c/", "y" * 300_000), (6, "http://d/", "x"), (9, "u", "z"), (9, "u", "z"), (None, "n", "n")]
    pages = spark.createDataFrame([(*r, "k") for r in rows], "page_id long, url string, html string, key string")
    warc.write_archives(pages, f"{tmp_path}/w", "2024-01-01T00:00:00Z")
    got = warc.read_archives(spark, f"{tmp_path}/w", payloads=True).collect()
    assert len(got) == len(rows) and all(len(r.requests) == len(r.metadata) == 1 for r in got)
    html = {}
    for page, _, text in rows:
        html[page] = (text or "").encode()
    for r in got:
        x, payload = r.response, html[r.page_id]
        assert x.payload_bytes == len(payload)
        assert x.payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert x.kind == "revisit" or (bytes(x.payload) == payload and not x.damaged)
    revisits = {r.page_id: r.response.refers_to for r in got if r.response.kind == "revisit"}
    ids = {r.response.record_id: r.page_id for r in got}
    assert {k: ids[v] for k, v in revisits.items()} == {1: 6, 2: 6, 3: 4, 9: 9}


def test_empty_table(spark, tmp_path):
    warc.write_archives(spark.createDataFrame([], "page_id long, url string, html string"), f"{tmp_path}/w", "x")
    assert warc.read_archives(spark, f"{tmp_path}/w").count() == 0


def write_record(kind, name, block, *fields, http=True):
    """A record written by hand, as other tools leave it."""
    lines = ["WARC/1.0", f"WARC-Type: {kind}", f"WARC-Record-ID: <{name}>", *fields, f"Content-Length: {len(block)}"]
    lines += ["Content-Type: application/http;msgtype=" + kind] if http else []
    return "\r\n".join([*lines, "", ""]).encode() + block + b"\r\n\r\n"


def test_archives_of_other_tools(spark, tmp_path):
    """Made-up records that lack optional headers, name each other both ways or are damaged."""
    ok = b"HTTP/1.1 200 OK\r\n"
    sha256 = "sha256:" + hashlib.sha256(b"hi").hexdigest()
    first = [
        write_record("warcinfo", "i", b"software: x", http=False),
        write_record("response", "a", ok + b"Server:x\r\n\r\nhello", "WARC-Concurrent-To: <a1>", "WARC-Concurrent-To: <a2>"),
        write_record("request", "a1", b"GET / HTTP/1.1\r\n\r\n", "WARC-Concurrent-To: <a>"),
        write_record("request", "a2", b"GET /2 HTTP/1.1\r\n\r\n"),
        write_record("metadata", "a3", b"x: 1", "WARC-Concurrent-To: <a>", http=False),
        write_record("response", "b", ok + b"Content-Length: 999\r\n\r\nhi", f"WARC-Payload-Digest: {sha256}"),
        write_record("response", "c", ok + b"Transfer-Encoding: chunked\r\n\r\n2\r\nab\r\n1;x\r\nc\r\n0\r\n\r\n"),
    ]
    second = [
        write_record("response", "d", ok + b"\r\nother", "WARC-Payload-Digest: sha1:AAAA"),
        write_record("response", "e", b"1.2.3.4", "WARC-Target-URI: dns:e", http=False),
        write_record("revisit", "f", ok + b"\r\n", "WARC-Refers-To: <a>"),
        write_record("response", "g", ok + b"\r\nbroken off")[:-9],
    ]
    (tmp_path / "w").mkdir()
    (tmp_path / "w" / "1.warc.gz").write_bytes(b"".join(map(gzip.compress, first)))
    (tmp_path / "w" / "2.warc").write_bytes(b"".join(second))
    got = {r.response.record_id[1:-1]: r for r in warc.read_archives(spark, f"{tmp_path}/w", payloads=True).collect()}
    payloads = {k: r.response.payload and bytes(r.response.payload) for k, r in got.items()}
    assert payloads == {"a": b"hello", "b": b"hi", "c": b"abc", "d": b"other", "e": b"1.2.3.4", "f": None, "g": b"broke"}
    assert all(r.response.payload_bytes == (None if k == "f" else len(payloads[k])) for k, r in got.items())
    assert {k for k, r in got.items() if r.response.damaged} == {"d", "g"}
    assert [x.record_id for x in got["a"].requests] == ["<a1>", "<a2>"] and len(got["a"].metadata) == 1
    assert got["b"].requests == got["b"].metadata == [] and got["a"].response.payload_digest == warc.base32_sha1(b"hello")


def test_each_record_is_a_gzip_member(spark, tmp_path, monkeypatch):
    pages = spark.createDataFrame([(1, "http://a/b?c d#e", "x" * (17 << 20)), (2, "http://é/", "y")], "page_id long, url string, html string")
    warc.write_archives(pages.coalesce(1), f"{tmp_path}/w", "2024-01-01T00:00:00Z")
    members = []
    for file in (tmp_path / "w").glob("part-*"):
        data = file.read_bytes()
        while data:
            one = zlib.decompressobj(31)
            members.append(one.decompress(data) + one.flush())
            assert one.eof
            data = one.unused_data
    records = [x for x in members if x]
    assert len(records) == 6 and all(x.startswith(b"WARC/1.1\r\n") and x.endswith(b"\r\n\r\n") for x in records)
    assert any(b"GET /b?c%20d HTTP/1.1\r\nHost: a\r\n" in x for x in records)


def test_ids_differ_between_archives(spark, tmp_path):
    pages = spark.createDataFrame([(1, "http://a/", "x")], "page_id long, url string, html string")
    for name in "vw":
        warc.write_archives(pages, f"{tmp_path}/{name}", "2024-01-01T00:00:00Z")
    both = warc.read_archives(spark, f"{tmp_path}/[vw]").collect()
    assert len(both) == 2 and all(len(r.requests) == 1 for r in both)
