"""Web archives: write pages as WARC records, and read archives back even where they are damaged.

The writer puts each record into a gzip member of its own. Of pages with equal
payloads the one with the smallest id is a response, and the others are revisits
that name it; payloads shorter than ``MIN_SHARED_BYTES`` are always responses.

The reader salvages. A record counts only if its member decompresses, its
version line, headers and length agree, and its payload has the digest it
states: SHA-1 or SHA-256, in base32 or hexadecimal. Digests of other kinds are
not checked. After a failed check the reader searches for the next gzip member or
version line that begins a valid record, goes on from there, and reports the
bytes between as a gap.

A null payload is an empty one. Rows equal in id and payload are a response and
revisits that refer to the same id. A null id is written as an empty one and
read back as null.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.llm.files import create, each_alone, new_folder, open_file
from meterflow.session import ship_package, written

MIN_SHARED_BYTES = 100
VERSION = b"WARC/1.1\r\n"
GZIP = b"\x1f\x8b\x08"
VERSION_LINE = re.compile(rb"WARC/1\.\d\r\n")
START = re.compile(rb"\x1f\x8b\x08|WARC/1\.")
LENGTH = re.compile(rb"(?i)\r\nContent-Length[ \t]*:[ \t]*(\d{1,18})[ \t]*\r\n")
CHUNK = 1 << 16
ID = "urn:page:"


class Headers(dict):
    """Header fields, found by their name in any case."""

    def __init__(self, lines: list[str]):
        parts = (line.partition(":") for line in lines)
        super().__init__((name.strip().lower(), value.strip()) for name, _, value in parts)

    def __getitem__(self, name: str) -> str:
        return super().__getitem__(name.lower())

    def get(self, name: str, default: str | None = None) -> str | None:
        return super().get(name.lower(), default)


@dataclass
class Record:
    headers: Headers
    http: bytes
    payload: bytes


@dataclass
class Gap:
    start: int
    end: int


def build(page: str, url: str, payload: bytes, digest: str, refers_to: str | None) -> bytes:
    """One WARC record; a revisit keeps the HTTP headers, with the payload's length, and no payload."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http if refers_to is not None else http + payload
    headers = [("WARC-Type", "response" if refers_to is None else "revisit"), ("WARC-Record-ID", f"<{ID}{page}>"),
               ("WARC-Target-URI", re.sub(r"[\r\n]+", " ", url)), ("WARC-Payload-Digest", f"sha256:{digest}")]
    if refers_to is not None:
        headers += [("WARC-Refers-To", f"<{ID}{refers_to}>"),
                    ("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")]
    headers += [("Content-Type", "application/http;msgtype=response"), ("Content-Length", str(len(block)))]
    return VERSION + "".join(f"{k}: {v}\r\n" for k, v in headers).encode() + b"\r\n" + block + b"\r\n\r\n"


def agrees(stated: str, payload: bytes) -> bool:
    """Whether ``payload`` has the digest ``stated`` as algorithm:value; an unknown algorithm is not held against it."""
    algorithm, _, value = stated.strip().partition(":")
    algorithm = algorithm.lower().replace("-", "")
    if algorithm not in ("sha1", "sha256"):
        return True
    digest = hashlib.new(algorithm, payload).digest()
    return value.lower() == digest.hex() or value.upper().rstrip("=") == base64.b32encode(digest).decode().rstrip("=")


def parse(data: bytes) -> tuple[Record, int] | None:
    """The valid record at the start of ``data`` and its length, or None."""
    head = data.find(b"\r\n\r\n")
    if not VERSION_LINE.match(data) or head < 0:
        return None
    headers = Headers(data[:head].decode(errors="replace").split("\r\n")[1:])
    size = LENGTH.search(data, 0, head + 2)
    end = head + 4 + int(size[1]) if size else len(data) + 1
    if data[end:end + 4] != b"\r\n\r\n":
        return None
    http, payload = b"", data[head + 4:end]
    if headers.get("Content-Type", "").lower().startswith("application/http"):  # other records are all payload
        http, _, payload = payload.partition(b"\r\n\r\n")
    digest = headers.get("WARC-Payload-Digest")
    if headers.get("WARC-Type") != "revisit" and digest and not agrees(digest, payload):
        return None
    return Record(headers, http, payload), end + 4


class Source:
    """A file read mostly forward, with the last stretch kept for steps back."""

    def __init__(self, file):
        self.file, self.at, self.held = file, 0, b""
        file.seek(0, 2)
        self.size = file.tell()

    def read(self, at: int, size: int) -> bytes:
        if not (self.at <= at and at + size <= self.at + len(self.held)):
            self.file.seek(at)
            self.at, self.held = at, self.file.read(max(size, 16 * CHUNK))
        return self.held[at - self.at:at - self.at + size]


def record_at(source: Source, at: int) -> tuple[Record, int] | None:
    """The valid record that begins at byte ``at``, compressed or plain, and where it ends."""
    if source.read(at, 3) == GZIP:
        unzip, parts, end = zlib.decompressobj(31), [], at
        try:
            while not unzip.eof:
                if not (chunk := source.read(end, CHUNK)):
                    return None
                parts.append(unzip.decompress(chunk))
                end += len(chunk)
        except zlib.error:
            return None
        data = b"".join(parts)
        found = parse(data)
        return (found[0], end - len(unzip.unused_data)) if found and found[1] == len(data) else None
    head = source.read(at, CHUNK)
    size = LENGTH.search(head)
    if not VERSION_LINE.match(head) or not size:
        return None
    length = head.find(b"\r\n\r\n") + 8 + int(size[1])
    found = parse(source.read(at, length)) if at + length <= source.size else None
    return found and (found[0], at + found[1])


def salvage(file) -> Iterator[Record | Gap]:
    """All valid records of an archive in order, and the gaps between them."""
    source, at, bad = Source(file), 0, None
    while head := source.read(at, CHUNK):
        found = record_at(source, at)
        if found:
            if bad is not None:
                yield Gap(bad, at)
                bad = None
            yield found[0]
            at = found[1]
            continue
        bad = at if bad is None else bad
        after = START.search(head, 1)
        at += after.start() if after else max(1, len(head) - 6)  # a start may be cut by the end of the stretch
    if bad is not None:
        yield Gap(bad, at)


def write_archives(pages: DataFrame, id_col: str = "page_id", url_col: str = "url",
                   payload_col: str = "html") -> DataFrame:
    """Write every page to an archive and return the table of archives: path and records.

    Digests find equal payloads. Only copies are joined with the first of their
    kind, so pages without a copy pass by.
    """
    spark = pages.sparkSession
    ship_package(spark)
    folder = new_folder(spark, "archives")
    payload = F.encode(F.coalesce(F.col(payload_col), F.lit("")), "UTF-8")
    rows = pages.select(F.col(id_col).alias("id"), F.coalesce(F.col(url_col), F.lit("")).alias("url"),
                        payload.alias("payload"), F.sha2(payload, 256).alias("digest"))
    digests = written(rows.filter(F.octet_length("payload") >= MIN_SHARED_BYTES).select("id", "digest"), "payload_digests")
    firsts = written(digests.groupBy("digest").agg(F.min("id").alias("first"), F.count("*").alias("n"))
                     .filter("n > 1").select("digest", "first"), "shared_payloads")
    copies = digests.join(firsts, "digest").filter(~F.col("id").eqNullSafe(F.col("first")))
    targets = copies.groupBy("id", "digest").agg(F.min("first").alias("first")).select(
        F.col("id").alias("copy"), F.col("digest").alias("copy_digest"), "first")
    told = rows.join(targets, F.col("id").eqNullSafe(F.col("copy")) & (F.col("digest") == F.col("copy_digest")), "left")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, file, n = None, None, 0
        for batch in batches:
            for page, url, body, digest, first in zip(*batch.columns):
                if file is None:
                    name, file = create(folder, ".warc.gz")
                page, first = page.as_py(), first.as_py()
                zipped = zlib.compressobj(6, zlib.DEFLATED, 31)
                file.write(zipped.compress(build("" if page is None else str(page), url.as_py(), body.as_py(),
                                                 digest.as_py(), None if first is None else str(first))) + zipped.flush())
                n += 1
        if file is not None:
            file.close()
            yield pa.RecordBatch.from_pydict({"path": [name], "records": [n]})

    return written(told.select("id", "url", "payload", "digest", "first").mapInArrow(
        write, "path string, records long"), "archive_files")


def read_archives(archives: DataFrame) -> DataFrame:
    """One row for each record and gap found in the archives at ``path``.

    Gaps have the record type ``gap`` and the byte range; records have the rest.
    """
    ship_package(archives.sparkSession)
    fields = {"path": pa.string(), "record_type": pa.string(), "id": pa.string(), "payload_bytes": pa.int64(),
              "payload_digest": pa.string(), "refers_to": pa.string(), "gap_start": pa.int64(), "gap_end": pa.int64()}

    def rows(path: str) -> Iterator[tuple]:
        with open_file(path) as file:
            for x in salvage(file):
                if isinstance(x, Gap):
                    yield path, "gap", None, None, None, None, x.start, x.end
                    continue
                kind, size = x.headers.get("WARC-Type"), len(x.payload)
                digest = hashlib.sha256(x.payload).hexdigest()
                if kind == "revisit":
                    stated = re.search(rb"(?i)\r\nContent-Length: *(\d+)", x.http)
                    size = int(stated[1]) if stated else None
                    digest = x.headers.get("WARC-Payload-Digest", "").removeprefix("sha256:") or None
                bare = lambda name: x.headers.get(name, "").strip("<>").removeprefix(ID) or None
                yield path, kind, bare("WARC-Record-ID"), size, digest, bare("WARC-Refers-To"), None, None

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column(0).to_pylist():
                if found := list(rows(path)):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(v, k) for v, k in zip(zip(*found), fields.values())], names=list(fields))

    return each_alone(archives.select("path"), archives.count()).mapInArrow(
        read, "path string, record_type string, id string, payload_bytes long, payload_digest string, "
              "refers_to string, gap_start long, gap_end long")
