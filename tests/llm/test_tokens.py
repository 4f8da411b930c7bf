import random
import struct
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from meterflow.llm import packing, token_records, tokens
from meterflow.llm.files import open_file
from meterflow.llm.tokens import Encoder, default_tokenizer
from tests.llm.rows import frame, odd_documents


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(default_tokenizer())


def test_piecewise_ids_equal_whole_text_ids(tokenizer):
    own = Encoder(default_tokenizer())
    texts = [t or "" for _, t, *_ in odd_documents()] + ["a..b,. c,. İx Éa é ª µ ŉ ŀ\r\n\tz,", "ΑΣ ας. ﬁn 中文, x"]
    for text in texts:
        assert np.frombuffer(own.encode(text), "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_random_strings_have_the_ids_of_the_tokenizer(tokenizer, monkeypatch):
    monkeypatch.setattr(tokens, "KEPT_BYTES", 5000)
    own, rng = Encoder(default_tokenizer()), random.Random(8)
    texts = ["xİ. İ, İ.", *("".join(rng.choice("aZéßİıŉſΣς.,' 1-\n\u0307ﬁ中") for _ in range(12)) for _ in range(5000)), "y" * 9000]
    for text in texts:
        assert np.frombuffer(own.encode(text), "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids
        assert own.bytes <= 5000 + 40 * len(text)


def test_packing_loses_nothing_and_overlaps_nowhere(spark, tokenizer):
    rows = odd_documents()
    size = 64
    out = packing.pack_texts(frame(spark, rows), size=size).collect()
    expected = sorted((r[0], tokenizer.encode(r[1] or "", add_special_tokens=False).ids + [0]) for r in rows)
    assert sum(r.length for r in out) == sum(len(ids) for _, ids in expected)
    for doc, ids in expected:
        for r in (r for r in out if r.doc_id == doc):
            part = np.array(ids[r.start:r.start + size], "<u4").tobytes()
            assert (r.ids, r.ids_crc32, r.length) == (part, zlib.crc32(part), len(part) // 4)
    bins = {}
    for r in out:
        bins.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in bins.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= size
    assert packing.pack_texts(frame(spark, [])).count() == 0


def test_each_bin_is_as_full_as_any_combination_allows():
    rng = random.Random(2)
    for _ in range(200):
        size = rng.randrange(5, 40)
        counts = {rng.randrange(1, size + 1): rng.randrange(1, 4) for _ in range(rng.randrange(1, 6))}
        reach = {max(counts)}
        left = counts | {max(counts): counts[max(counts)] - 1}
        for length, n in left.items():
            reach |= {s + length * k for s in reach for k in range(n + 1) if s + length * k <= size}
        chosen = packing.fullest(counts, size)
        assert sum(k * n for k, n in chosen.items()) == max(reach)
        assert all(n <= counts[k] for k, n in chosen.items())


def test_records_round_trip_and_random_access(spark, tokenizer):
    rows = odd_documents()
    files = token_records.write_records(frame(spark, rows))
    out = sorted(tuple(r) for r in token_records.read_records(files).collect())
    start, expected = 0, []
    for doc, text in sorted((r[0], r[1] or "") for r in rows):
        ids = np.array(tokenizer.encode(text, add_special_tokens=False).ids + [2], "<u4").tobytes()
        expected.append((doc, start, len(ids) // 4, zlib.crc32(ids)))
        start += len(ids) // 4
    assert out == sorted(expected)
    one = files.orderBy("first_id").first()
    with open_file(one.index_path) as index, open_file(one.path) as data:
        places = list(struct.iter_unpack(token_records.INDEX_ENTRY, index.read()))
        for at, doc in reversed(places):
            ids = np.frombuffer(token_records.read_record(data, at), one.width).astype("<u4")
            assert zlib.crc32(ids.tobytes()) in {e[3] for e in expected if e[0] == doc}
    assert token_records.read_records(token_records.write_records(frame(spark, []))).count() == 0


def test_damaged_record_is_refused():
    import io
    good = token_records.frame(b"abcd" * 5)
    assert token_records.read_record(io.BytesIO(good)) == b"abcd" * 5
    for at in (0, 9, 14, len(good) - 1):
        bad = bytearray(good)
        bad[at] ^= 1  # corrupted on purpose
        with pytest.raises(ValueError):
            token_records.read_record(io.BytesIO(bytes(bad)))


def test_ranking_in_groups_fills_the_same_bins(spark, monkeypatch):
    pieces = spark.range(500).select("id", (F.col("id") % 7 + 10).alias("length"))
    whole = packing.pack(pieces, ["id"], size=40)
    monkeypatch.setattr(packing, "RANK_GROUP_ROWS", 9)
    parted = packing.pack(pieces, ["id"], size=40)
    shape = lambda df: sorted((r.sequence_id, r.offset, r.length) for r in df.collect())
    assert shape(whole) == shape(parted)
