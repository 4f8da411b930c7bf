"""Token ids as length-delimited binary records, with an offset index for shuffled reads.

A record is

    length of the data       unsigned 64-bit
    masked checksum of the length's eight bytes   unsigned 32-bit
    data                     token ids, unsigned, 16-bit each where the vocabulary allows, else 32-bit
    masked checksum of the data                   unsigned 32-bit

all little-endian. The checksum is CRC-32, rotated right by 15 bits plus a
constant, so that a checksum stored as data isn't mistaken for its own. Beside
each file lies an index with 16 bytes for each record: where it begins and the
document's id. A training job can read the records in any order through it.

Documents are written in ascending order of their ids, each followed by an end
id. A null text is an empty one. Equal ids stay neighbours; a null id comes
first and is read back as null.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.llm.files import create, each_alone, new_folder, open_file
from meterflow.llm.tokens import default_tokenizer, encoder
from meterflow.session import ship_package, written

MASK = 0xA282EAD8
NO_ID = -(1 << 63)
INDEX_ENTRY = "<Qq"


def masked(data: bytes) -> int:
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + MASK) & 0xFFFFFFFF


def frame(data: bytes) -> bytes:
    length = struct.pack("<Q", len(data))
    return b"".join((length, struct.pack("<I", masked(length)), data, struct.pack("<I", masked(data))))


def read_record(file, at: int | None = None) -> bytes | None:
    """The record at ``at``, or the next one; None at the end. Damage raises an error."""
    if at is not None:
        file.seek(at)
    head = file.read(12)
    if not head:
        return None
    if len(head) < 12 or masked(head[:8]) != struct.unpack("<I", head[8:])[0]:
        raise ValueError("damaged record length")
    length = struct.unpack("<Q", head[:8])[0]
    body = file.read(length + 4)
    if len(body) < length + 4 or masked(body[:-4]) != struct.unpack("<I", body[-4:])[0]:
        raise ValueError("damaged record data")
    return body[:-4]


def id_width(tokenizer: str, end_id: int) -> str:
    """The narrowest number format that holds all ids of a tokenizer file."""
    from tokenizers import Tokenizer

    return "<u2" if max(Tokenizer.from_file(tokenizer).get_vocab_size(), end_id + 1) <= 1 << 16 else "<u4"


def write_records(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", tokenizer: str | None = None,
                  end_id: int = 2) -> DataFrame:
    """Write all texts and return the table of files, with the tokens before each and the width of its ids.

    Texts are sorted in ranges of ids, one file for each range, and tokenized as
    they are written, so ids are never shuffled.
    """
    spark = docs.sparkSession
    ship_package(spark)
    path, end, folder = tokenizer or default_tokenizer(), end_id.to_bytes(4, "little"), new_folder(spark, "token_records")

    width = id_width(path, end_id)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, data, at, tokens, index, first = encoder(path).encode, None, 0, 0, [], None
        for batch in batches:
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                if data is None:
                    (name, data), first = create(folder, ".tokens"), doc
                ids = encode(text.as_py() or "") + end
                index.append(struct.pack(INDEX_ENTRY, at, NO_ID if doc is None else doc))
                at += data.write(frame(np.frombuffer(ids, "<u4").astype(width).tobytes()))
                tokens += len(ids) // 4
        if data is not None:
            data.close()
            index_name, file = create(folder, ".index")
            with file:
                file.write(b"".join(index))
            yield pa.RecordBatch.from_pydict({"path": [name], "index_path": [index_name], "first_id": pa.array(
                [first], pa.int64()), "records": [len(index)], "tokens": [tokens]})

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    files = written(rows.repartitionByRange("id").sortWithinPartitions("id").mapInArrow(
        write, "path string, index_path string, first_id long, records long, tokens long"), "token_record_files")
    start, listed = 0, []
    for row in sorted(files.collect(), key=lambda r: (r.first_id is not None, r.first_id)):
        listed.append((*row, start, width))
        start += row.tokens
    return spark.createDataFrame(listed, "path string, index_path string, first_id long, records long, tokens long, start long, width string")


def read_records(files: DataFrame) -> DataFrame:
    """Read files back: (id, start, n_tokens, ids_crc32) of every record, after checking both of its checksums."""
    ship_package(files.sparkSession)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                with open_file(row["index_path"]) as index:
                    ids = [None if i == NO_ID else i for _, i in struct.iter_unpack(INDEX_ENTRY, index.read())]
                start, starts, sizes, sums = row["start"], [], [], []
                with pa.BufferedInputStream(open_file(row["path"]), 1 << 20) as file:
                    while (data := read_record(file)) is not None:
                        own = np.frombuffer(data, row["width"])
                        starts.append(start)
                        sizes.append(len(own))
                        sums.append(zlib.crc32(own.astype("<u4").tobytes()))
                        start += len(own)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x, pa.int64()) for x in (ids, starts, sizes, sums)],
                    names=["id", "start", "n_tokens", "ids_crc32"])

    return each_alone(files, files.count()).mapInArrow(read, "id long, start long, n_tokens long, ids_crc32 long")
