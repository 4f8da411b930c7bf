import base64
import gzip
import hashlib
import io

from meterflow.llm import warc


def member(i: int, zipped: bool = True) -> bytes:
    payload = f"<p>page {i}</p>".encode() * 20
    record = warc.build(str(i), "http://a.example/", payload, hashlib.sha256(payload).hexdigest(), None)
    return gzip.compress(record) if zipped else record


def read(data: bytes) -> tuple[list[str], list[tuple[int, int]]]:
    found = list(warc.salvage(io.BytesIO(data)))
    ids = [x.headers["WARC-Record-ID"].strip("<>").removeprefix(warc.ID) for x in found if isinstance(x, warc.Record)]
    return ids, [(x.start, x.end) for x in found if isinstance(x, warc.Gap)]


def test_damage_costs_only_the_records_it_touches():
    # The archives are corrupted on purpose.
    for zipped in (True, False):
        parts = [member(i, zipped) for i in range(5)]
        ends = [sum(map(len, parts[:i])) for i in range(6)]
        whole = b"".join(parts)
        assert read(whole) == (list("01234"), [])
        flipped = bytearray(whole)
        flipped[ends[2] + len(parts[2]) * 2 // 3] ^= 0xFF
        assert read(bytes(flipped)) == (list("0134"), [(ends[2], ends[3])])
        noise = b"junk \x1f\x8b\x08 WARC/1. more"
        assert read(parts[0] + noise + parts[1]) == (list("01"), [(ends[1], ends[1] + len(noise))])
        assert read(whole[:-9]) == (list("0123"), [(ends[4], ends[5] - 9)])
        assert read(whole[ends[1] + 5:]) == (list("234"), [(0, len(parts[1]) - 5)])
    assert read(b"") == ([], [])


def test_digests_of_other_writers_are_checked_as_stated():
    payload = b"<p>page</p>" * 20
    own = f"sha256:{hashlib.sha256(payload).hexdigest()}".encode()
    record = warc.build("1", "http://a.example/", payload, own.decode()[7:], None)
    sha1, sha256 = hashlib.sha1(payload), hashlib.sha256(payload)
    base32 = lambda digest: base64.b32encode(digest.digest()).decode()
    for stated in (f"sha1:{base32(sha1)}", f"sha1:{sha1.hexdigest()}", f"SHA-256:{sha256.hexdigest().upper()}",
                   f"sha256:{base32(sha256)}", f"sha256:{base32(sha256).rstrip('=')}"):
        other = record.replace(own, stated.encode())
        assert read(other) == (["1"], [])
        # The payload is corrupted on purpose.
        assert read(other.replace(b"page</p>", b"pagf</p>", 1)) == ([], [(0, len(other))])
    assert read(record.replace(own, b"blake3:abc")) == (["1"], [])


def test_records_of_other_writers_and_damaged_lengths():
    # The lengths are corrupted on purpose.
    first, second = member(1, False), member(2, False)
    for size in (b"9" * 15, b"9" * 30, b"9" * 5000):
        broken = first.replace(b"Content-Length: ", b"Content-Length: " + size, 1)
        for data in (broken, gzip.compress(broken)):
            assert read(data + second) == (["2"], [(0, len(data))])
    body = b"plain\r\n\r\nbytes" * 9
    resource = (b"WARC/1.0\r\nwarc-type:resource\r\nwarc-record-id:<urn:page:7>\r\ncontent-type:text/plain\r\n"
                b"warc-payload-digest:sha1:" + hashlib.sha1(body).hexdigest().encode() + b"\r\ncontent-length:%d\r\n\r\n" % len(body)
                + body + b"\r\n\r\n")
    for data in (resource, gzip.compress(resource)):
        assert read(data + second) == (["7", "2"], [])
        assert next(warc.salvage(io.BytesIO(data))).payload == body


def test_pages_round_trip_with_revisits(spark):
    body = "é" * 80
    rows = [(1, "u1", body), (2, None, body), (3, "u\n3", "small"), (4, "u4", "small"), (5, "u5", None), (6, "u6", ""),
            (7, "u7", body), (8, "u8", "\r\n\r\nWARC/1.1\r\n" * 30), (9, "u9", "long text " * 90_000)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    out = {int(r.id): r for r in warc.read_archives(warc.write_archives(pages)).collect()}
    assert len(out) == len(rows)
    for page, _, html in rows:
        data = (html or "").encode()
        assert (out[page].payload_bytes, out[page].payload_digest) == (len(data), hashlib.sha256(data).hexdigest())
        assert (out[page].record_type, out[page].refers_to) == (("revisit", "1") if page in (2, 7) else ("response", None))
    assert warc.read_archives(warc.write_archives(pages.limit(0))).count() == 0
