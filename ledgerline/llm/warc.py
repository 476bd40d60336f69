"""WARC archives: one gzip member per record, written by tasks and read back as streams.

The writer stores a payload once: pages with an equal payload become ``revisit``
records that refer to the first one.  The reader goes through an archive once and
in order.  It decompresses a block at a time, frames each record by its
Content-Length and hashes the payload on the way, so its memory does not depend
on the archive's size, nor on a record's if payloads aren't asked for.  Archives of
other tools are read too: digests may be of any usual algorithm, in hexadecimal or
base-32 digits, and HTTP headers may lack their empty line.

Archives live in any folder that Arrow's file systems open by path or URI from
every executor.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.operators.relational import broadcast_if_bounded
from ledgerline.sources.workspace import materialize

# Payloads below this size are always stored in full.
REVISIT_BYTES = 100

BLOCK = 1 << 20
# A header ends at its first empty line.  One that has none within a block's size is no header.
EMPTY_LINE = re.compile(rb"\r?\n\r?\n")

# Digest algorithms that are verified, by their label without hyphens.
DIGESTS = ("md5", "sha1", "sha256", "sha512")

PAGE_ID = "urn:page:"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def find_revisits(pages: DataFrame, min_bytes: int = REVISIT_BYTES) -> DataFrame:
    """``page_id``, ``url``, ``payload``, ``digest`` and ``refers_to``: the smallest page with an equal payload, if another one."""
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    records = pages.select("page_id", "url", payload.alias("payload"), F.sha2(payload, 256).alias("digest"))
    repeated = (
        records.where(F.octet_length("payload") >= min_bytes)
        .groupBy("digest")
        .agg(F.min("page_id").alias("first_page"), F.count(F.lit(1)).alias("pages"))
        .where("pages > 1")
        .drop("pages")
    )
    repeated = materialize(repeated, "repeated-payloads")
    return records.join(broadcast_if_bounded(repeated), "digest", "left").select(
        "page_id", "url", "payload", "digest", F.when(F.col("first_page") != F.col("page_id"), F.col("first_page")).alias("refers_to")
    )


def record_bytes(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    """One record as a gzip member; a revisit has the response's HTTP header but no payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + (payload if refers_to is None else b"")
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<{PAGE_ID}{'' if page_id is None else page_id}>",
        "WARC-Date": datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ"),
        "WARC-Target-URI": quote(url or "about:blank", safe="%/:=&?~#+!$,;'@()*[]"),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Content-Type": "application/http;msgtype=response",
    }
    if refers_to is not None:
        fields |= {"WARC-Profile": REVISIT_PROFILE, "WARC-Refers-To": f"<{PAGE_ID}{refers_to}>"}
    fields["Content-Length"] = str(len(block))
    head = "WARC/1.1\r\n" + "".join(f"{name}: {value}\r\n" for name, value in fields.items()) + "\r\n"
    return gzip.compress(head.encode() + block + b"\r\n\r\n", compresslevel=4, mtime=0)


def write_archives(pages: DataFrame, folder: str, min_bytes: int = REVISIT_BYTES) -> DataFrame:
    """Archive ``page_id``, ``url`` and ``html`` of all pages; return the ``path`` and number of ``records`` of each archive.

    Every task writes archives with names of its own.  Only those of tasks that
    succeeded are in the returned table, so a repeated task leaves no record twice.
    Null html is an empty payload.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        name, records = f"pages-{uuid.uuid4().hex}.warc.gz", 0
        with store.open_output_stream(f"{root}/{name}", compression=None) as out:
            for batch in batches:
                for row in zip(*(column.to_pylist() for column in batch.columns)):
                    out.write(record_bytes(*row))
                    records += 1
        yield pa.RecordBatch.from_pydict({"path": [f"{folder}/{name}"], "records": [records]})

    return materialize(find_revisits(pages, min_bytes).mapInArrow(write, "path string, records long"), "archives")


class Members:
    """The decompressed bytes of a stream of gzip members, one member at a time."""

    def __init__(self, stream: BinaryIO):
        self.stream, self.waiting, self.member = stream, b"", None

    def next_member(self) -> bool:
        """Go to the next member; False at the end of the stream."""
        while self.member and self.read():
            pass
        self.waiting = self.waiting or self.stream.read(BLOCK)
        self.member = zlib.decompressobj(wbits=31) if self.waiting else None
        return bool(self.waiting)

    def read(self) -> bytes:
        """Some more bytes of this member, at most a block; empty at its end."""
        while not self.member.eof:
            self.waiting = self.waiting or self.stream.read(BLOCK)
            if not self.waiting:
                raise EOFError("the archive ends within a record")
            data = self.member.decompress(self.waiting, BLOCK)
            self.waiting = self.member.unused_data if self.member.eof else self.member.unconsumed_tail
            if data:
                return data
        return b""


def header_fields(header: bytes) -> dict[str, str]:
    """The fields after a header's first line, names in lower case."""
    fields = (line.partition(":") for line in header.decode("utf-8", "replace").splitlines()[1:])
    return {name.strip().lower(): value.strip() for name, _, value in fields}


def record_header(members: Members) -> tuple[dict[str, str], bytes]:
    """The fields of a record's own header, and what was read beyond it."""
    data = b""
    while not (end := EMPTY_LINE.search(data)):
        more = members.read()
        if not more or len(data) > BLOCK:
            raise ValueError("a record has no end of its header")
        data += more
    return header_fields(data[: end.start()]), data[end.end() :]


def http_header(members: Members, data: bytes, length: int) -> tuple[dict[str, str], int, bytes]:
    """The HTTP fields at the start of a block of ``length`` bytes, their size, and all that was read of the block.

    A block that does not start like HTTP is all payload; one without an empty line is all header.
    """
    while not (end := EMPTY_LINE.search(data[:length])) and len(data) < min(length, BLOCK):
        more = members.read()
        if not more:
            break
        data += more
    if not end and length > BLOCK or not re.match(rb"HTTP/|[A-Z]+ \S+ HTTP/", data[:length]):
        return {}, 0, data
    size = end.end() if end else min(length, len(data))
    return header_fields(data[:size]), size, data


def stated_digest(label: str) -> tuple[str, str] | None:
    """Algorithm and hexadecimal digits of a labelled digest; null where its algorithm or spelling is not known."""
    algorithm, _, digits = label.partition(":")
    algorithm = algorithm.strip().lower().replace("-", "")
    if algorithm not in DIGESTS:
        return None
    size = hashlib.new(algorithm).digest_size
    if re.fullmatch(f"[0-9a-fA-F]{{{2 * size}}}", digits):
        return algorithm, digits.lower()
    digits = digits.rstrip("=").upper()
    if re.fullmatch(f"[A-Z2-7]{{{-(-8 * size // 5)}}}", digits):
        return algorithm, base64.b32decode(digits + "=" * (-len(digits) % 8)).hex()
    return None


def read_records(stream: BinaryIO, with_payload: bool) -> Iterator[dict]:
    """All records of an archive in order; raises ValueError where a length or digest is wrong.

    A digest is passed on unverified if its algorithm is unknown, or if the payload was
    stored in a transfer coding, as tools differ in whether they hash it before or after.
    """
    members = Members(stream)
    while members.next_member():
        fields, rest = record_header(members)
        http, left = {}, int(fields["content-length"])
        if fields.get("content-type", "").startswith("application/http"):
            http, http_bytes, rest = http_header(members, rest, left)
            rest, left = rest[http_bytes:], left - http_bytes
        revisit = fields["warc-type"] == "revisit"
        label = fields.get("warc-payload-digest", "")
        stated = stated_digest(label)
        sha256 = hashlib.sha256()
        check = hashlib.new(stated[0]) if stated and stated[0] != "sha256" else sha256
        parts, size = [], 0
        while left:
            part = rest[:left]
            sha256.update(part)
            if check is not sha256:
                check.update(part)
            size, left = size + len(part), left - len(part)
            if with_payload:
                parts.append(part)
            if left and not (rest := members.read()):
                raise ValueError(f"{fields['warc-record-id']} is shorter than its Content-Length")
        if stated and not revisit and "transfer-encoding" not in http and stated[1] != check.hexdigest():
            raise ValueError(f"{fields['warc-record-id']} does not match its payload digest")
        yield {
            "record_type": fields["warc-type"],
            "record_id": fields["warc-record-id"].strip("<>"),
            "target_uri": fields.get("warc-target-uri"),
            "refers_to": fields.get("warc-refers-to", "").strip("<>") or None,
            "payload_digest": stated[1] if stated and stated[0] == "sha256" else label or (None if revisit else sha256.hexdigest()),
            "payload_bytes": stated_length(http) if revisit else size,
            "payload": b"".join(parts) if with_payload and not revisit else None,
        }


def stated_length(http: dict[str, str]) -> int | None:
    """The payload's size by its HTTP header; null where that gives none."""
    length = http.get("content-length", "")
    return int(length) if re.fullmatch("[0-9]+", length) else None


RECORD_SCHEMA = (
    "record_type string, record_id string, target_uri string, refers_to string, "
    "payload_digest string, payload_bytes long, payload binary"
)


def read_archives(archives: DataFrame, with_payload: bool = True) -> DataFrame:
    """The records of all archives named in column ``path``, one task per archive where there are enough tasks.

    ``payload_bytes`` and ``payload_digest`` are those of the full payload, also for
    revisits, which have a null ``payload``, as all records have without ``with_payload``.
    A SHA-256 digest comes as plain hexadecimal digits, any other as it was stated, with
    its label.  What a revisit does not state is null.
    """
    types = {"payload_bytes": pa.int64(), "payload": pa.binary()}
    names = [part.split()[0] for part in RECORD_SCHEMA.split(", ")]
    schema = pa.schema([(name, types.get(name, pa.string())) for name in names])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column(0).to_pylist():
                store, name = fs.FileSystem.from_uri(path)
                with store.open_input_stream(name, compression=None) as stream:
                    rows, size = [], 0
                    for record in read_records(stream, with_payload):
                        rows.append(record)
                        size += len(record["payload"] or b"") + 500
                        if size > 16 * BLOCK:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows, size = [], 0
                    yield pa.RecordBatch.from_pylist(rows, schema)

    return archives.select("path").repartition(max(1, archives.count())).mapInArrow(read, RECORD_SCHEMA)


def page_number(urn: str) -> Column:
    """The page identifier in a record's URN; null where there is none."""
    return F.expr(f"try_cast(substring({urn}, {len(PAGE_ID) + 1}) as bigint)")
