"""WARC archives: exact round trips, revisits, and damaged archives made for the test."""

import base64
import gzip
import hashlib
import io

import pytest
from pyspark.sql import functions as F

from ledgerline.llm.warc import page_number, read_archives, read_records, record_bytes, write_archives

SCHEMA = "page_id long, url string, html string, digest int"


def test_pages_come_back_and_equal_payloads_are_stored_once(spark, scratch):
    big, small = "<p>é</p>" * 400_000, "x" * 99
    html = [big, big, small, small, "", None, "\r\n\r\n" * 50, "y" * 100, "y" * 100, "y" * 100]
    rows = [(20 - i, f"http://a.example/{i}\r\nX: é", h, 1) for i, h in enumerate(html)] + [(None, None, "z", 1)]
    archives = write_archives(spark.createDataFrame(rows, SCHEMA).repartition(3), scratch)
    assert archives.agg(F.sum("records")).first()[0] == len(rows)
    got = {r["page"]: r for r in read_archives(archives).withColumns({"page": page_number("record_id"), "first": page_number("refers_to")}).collect()}
    assert len(got) == len(rows)
    first = {}
    for page, _, text, _ in sorted(rows, key=lambda r: r[0] or 99):
        payload, record = (text or "").encode(), got[page]
        refers_to = first.setdefault(payload, page) if len(payload) >= 100 else page
        assert record["payload_digest"] == hashlib.sha256(payload).hexdigest()
        assert record["payload_bytes"] == len(payload)
        if refers_to == page:
            assert (record["record_type"], record["first"], bytes(record["payload"])) == ("response", None, payload)
        else:
            assert (record["record_type"], record["first"], record["payload"]) == ("revisit", refers_to, None)
    assert read_archives(archives, with_payload=False).where("payload is not null").count() == 0


def test_empty_table(spark, scratch):
    pages = spark.createDataFrame([], SCHEMA)
    assert read_archives(write_archives(pages, scratch)).count() == 0


def record(payload=b"hello" * 50):
    return record_bytes(1, "http://a.example/", payload, hashlib.sha256(payload).hexdigest(), None)


def test_members_are_read_one_by_one():
    stream = io.BytesIO(record(b"one") + record(b"") + record(b"three"))
    assert [r["payload"] for r in read_records(stream, True)] == [b"one", b"", b"three"]


def test_damaged_archives_are_reported():
    plain = gzip.decompress(record())
    with pytest.raises(EOFError):
        list(read_records(io.BytesIO(record()[:-9]), False))
    with pytest.raises(ValueError, match="digest"):
        list(read_records(io.BytesIO(gzip.compress(plain.replace(b"hello", b"hullo", 1))), False))
    with pytest.raises(ValueError, match="Content-Length"):
        list(read_records(io.BytesIO(gzip.compress(plain[:-60])), False))


def foreign(kind, block, digest=None, content_type="application/http; msgtype=response", end="\r\n"):
    """A record as other archiving tools write it, made up for the test."""
    lines = ["WARC/1.0", f"WARC-Type: {kind}", "WARC-Record-ID: <urn:uuid:1>", f"Content-Type: {content_type}"]
    lines += [f"WARC-Payload-Digest: {digest}"] if digest else []
    head = end.join([*lines, f"content-length: {len(block)}", "", ""])
    return gzip.compress(head.encode() + block + b"\r\n\r\n")


def test_archives_of_other_tools_are_read():
    page, http = b"<p>page</p>\n\n" * 9, b"HTTP/1.1 200 OK\r\nContent-Length: 117\r\n\r\n"
    sha1 = "sha1:" + base64.b32encode(hashlib.sha1(page).digest()).decode()
    sha256 = hashlib.sha256(page).hexdigest()
    base32 = "sha-256:" + base64.b32encode(hashlib.sha256(page).digest()).decode()
    chunked = b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\n\r\n75\r\n" + page + b"\r\n0\r\n\r\n"
    cases = [
        (foreign("warcinfo", b"software: a tool\r\n", content_type="application/warc-fields"), None, 18),
        (foreign("response", http + page, sha1), sha1, 117),
        (foreign("response", http + page, base32), sha256, 117),
        (foreign("response", http + page, "blake3:00ff"), "blake3:00ff", 117),
        (foreign("response", http.replace(b"\r\n", b"\n") + page, sha1, end="\n"), sha1, 117),
        (foreign("response", chunked, sha1), sha1, len(chunked) - 47),
        (foreign("response", page), sha256, 117),
        (foreign("response", b"HTTP/1.1 204 No Content\r\nServer: a"), hashlib.sha256().hexdigest(), 0),
        (foreign("revisit", b"", sha1), sha1, None),
        (foreign("revisit", http, sha1), sha1, 117),
        (foreign("revisit", http[:-2]), None, 117),
        (foreign("request", b"GET / HTTP/1.1\r\nHost: a.example\r\n\r\n"), hashlib.sha256().hexdigest(), 0),
    ]
    got = list(read_records(io.BytesIO(b"".join(data for data, _, _ in cases)), True))
    assert len(got) == len(cases)
    for record_read, (_, digest, size) in zip(got[1:], cases[1:]):
        assert (record_read["payload_digest"], record_read["payload_bytes"]) == (digest, size)
    assert got[0]["payload"] == b"software: a tool\r\n"
    assert got[1]["payload"] == got[6]["payload"] == page
    with pytest.raises(ValueError, match="digest"):
        list(read_records(io.BytesIO(foreign("response", http + page[:-1] + b"!", sha1)), False))


def test_long_payload_without_an_http_header():
    page = b"x" * 3_000_000
    [got] = read_records(io.BytesIO(foreign("response", page)), True)
    assert got["payload"] == page
