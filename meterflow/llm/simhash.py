"""SimHash near-duplicates, found through anchor points of a covering code.

A text's fingerprint has 64 bits. A bit is set if it is set in over half of the
hashes of the text's word shingles. Texts whose fingerprints differ in at most
two bits are linked, and links form groups.

Anchors are the words of a code that covers all 64-bit values with radius 1: a
Hamming code on bits 1 to 63, with bit 0 free. Two fingerprints two bits apart
have a value halfway, one bit from each. That value has an anchor within one
bit. So each fingerprint goes to every anchor within the covering radius plus
its half of the threshold, two bits in all, which are 33 anchors at most. Every
linked pair meets at one of them. Fingerprints at one anchor differ from it in
two bits at most, so at most 2,017 different ones ever meet, however large the
corpus. They are compared there.

Copies share a fingerprint and are one node. Each anchor returns a link from
each fingerprint to the smallest one of its group there, not all pairs.

A null text and one without words have fingerprint zero and link like any other.
Rows equal in all columns are copies. A null id is never the smallest of its
group unless all are null.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.llm.components import components
from meterflow.llm.text import ROW_KEY, with_row_key
from meterflow.session import ship_package, written

BITS = 64
MAX_DISTANCE = 2
SHINGLE_WORDS = 3
BLOCK_HASHES = 100_000


def fingerprint(text: bytes, length: int = SHINGLE_WORDS) -> int:
    """SimHash of a UTF-8 text over runs of ``length`` lower-case words, repeats included."""
    import xxhash

    words = text.lower().split()  # of bytes: only A-Z change, and only ASCII white space separates
    if not words:
        return 0
    shingles = map(b" ".join, zip(*[words[k:] for k in range(length)])) if len(words) >= length else [b" ".join(words)]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(42)), np.uint64)
    ones = np.zeros(BITS, np.int64)
    for i in range(0, len(hashes), BLOCK_HASHES):  # bits take eight times the room of their hashes
        block = hashes[i:i + BLOCK_HASHES].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(block, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 length: int = SHINGLE_WORDS) -> DataFrame:
    """(id, fingerprint as a signed 64-bit integer) of every row."""
    ship_package(docs.sparkSession)

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marks = [fingerprint(x.as_py() or b"", length) for x in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(marks, pa.int64())], names=["id", "fingerprint"])

    id_type = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("id"), F.encode(text_col, "UTF-8").alias("text")).mapInArrow(
        hashed, f"id {id_type}, fingerprint long")


def anchors(mark: str):
    """All code words within two bits of the fingerprint in column ``mark``."""
    masks = [sum(1 << i for i in range(BITS) if i >> k & 1) for k in range(6)]
    signed = lambda x: x - (1 << 64) if x >> 63 else x
    odd = lambda k: F.shiftleft(F.bit_count(F.col(mark).bitwiseAND(F.lit(signed(masks[k])))).bitwiseAND(F.lit(1)), k)
    syndrome = odd(0)
    for k in range(1, 6):
        syndrome = syndrome.bitwiseOR(odd(k))
    # Flipping bits i and i xor s, for syndrome s, gives a code word; so does s alone. With s = 0 the mark is one itself.
    flips = F.array(*[F.lit(signed(1 << i)) for i in range(BITS)])
    pairs = F.filter(F.sequence(F.lit(0), F.lit(BITS - 1)), lambda i: i < i.bitwiseXOR(F.col("s")))
    near = F.transform(pairs, lambda i: F.col(mark).bitwiseXOR(F.get("flips", i)).bitwiseXOR(
        F.get("flips", i.bitwiseXOR(F.col("s")))))
    single = F.when(F.col("s") == 0, F.array(F.col(mark), F.col(mark).bitwiseXOR(F.lit(1)))).otherwise(
        F.array(F.col(mark).bitwiseXOR(F.get("flips", F.col("s")))))
    return syndrome, flips, F.concat(single, near)


def links(marks: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Links (a, b) that connect the distinct values of ``marks`` (fingerprint) as all pairs in reach would."""
    if max_distance > 2:
        raise ValueError("the anchors cover distances of up to two bits")
    syndrome, flips, near = anchors("fingerprint")
    at = marks.select("fingerprint", syndrome.alias("s"), flips.alias("flips")).select(
        "fingerprint", F.explode(near).alias("anchor"))
    met = at.groupBy("anchor").agg(F.collect_list("fingerprint").alias("met")).filter(F.size("met") > 1).select("met")
    ship_package(marks.sparkSession)

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = set()
            for met in batch.column(0):
                found.update(joined(met.values.to_numpy(), max_distance))
            a, b = zip(*found) if found else ((), ())
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])

    return met.mapInArrow(compared, "a long, b long").distinct()


def joined(marks: np.ndarray, max_distance: int) -> list[tuple[int, int]]:
    """Each mark with the smallest one of its group, for groups linked within ``max_distance`` bits."""
    marks = np.sort(marks)
    close = np.bitwise_count((marks[:, None] ^ marks[None, :]).view(np.uint64)) <= max_distance
    root = np.arange(len(marks))
    while True:
        lower = np.where(close, root[None, :], len(marks)).min(axis=1)
        if (lower == root).all():
            break
        root = lower
    return [(int(marks[i]), int(marks[r])) for i, r in enumerate(root) if i != r]


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = SHINGLE_WORDS,
                    max_distance: int = MAX_DISTANCE) -> DataFrame:
    """(id, fingerprint, component_id) of every row; ``component_id`` is the smallest id of its group."""
    marked = written(fingerprints(docs, id_col, text_col, length), "fingerprints")
    firsts = written(marked.groupBy("fingerprint").agg(F.min("id").alias("first")), "distinct_fingerprints")
    roots = components(links(firsts.select("fingerprint"), max_distance))
    rooted = firsts.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "first", F.coalesce("root", "fingerprint").alias("root"))
    smallest = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    groups = written(rooted.join(smallest, "root").select("fingerprint", "component_id"), "fingerprint_groups")
    return marked.join(groups, "fingerprint").select(
        F.col("id").alias(id_col), "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with exactly one row of each group: that of the smallest id.

    Rows that share an id are told apart by their texts; of rows equal in both, one stays.
    """
    keyed = with_row_key(docs, id_col, text_col)
    groups = near_duplicates(keyed, ROW_KEY, text_col)
    kept = groups.filter(F.col(ROW_KEY) == F.col("component_id")).select(ROW_KEY).distinct()
    return keyed.join(kept, ROW_KEY, "left_semi").dropDuplicates([ROW_KEY]).select(*[F.col(f"`{c}`") for c in docs.columns])
