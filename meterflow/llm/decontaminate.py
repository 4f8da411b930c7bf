"""Benchmark decontamination: find benchmark passages in documents by a prefix-filtered set join.

Every run of 13 words of a benchmark item is a window; a shorter item is one
window. A document that contains a window contains all of its words, so it is
enough to join on one of them. That is the prefix a containment of 100% needs.
The window's words are ordered by the number of documents that have them, and
the rarest one is its join key. An occurrence of the key fixes where the window
would begin. It must begin and end inside the document. What is left is compared
word by word over the whole window.

The benchmark is the query set. It is read in blocks of a fixed size, and each
block passes over all documents. Between passes only the hits are kept, never
the texts. Documents are never joined with each other.

Words are runs of ASCII letters and digits and of all characters beyond ASCII,
with A-Z lower-cased. A null text has no words and cannot be contaminated. A
document is contaminated if at least one word in twenty is part of a window.
Rows with equal ids are searched each by itself. Items with equal ids count
once, and an item without an id marks words but is not listed.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.llm.text import ROW_KEY, small_or_shuffled, with_row_key
from meterflow.session import ship_package, written

WINDOW_WORDS = 13
HIT_SHARE = 20  # one word in so many
BLOCK_WORDS = 500_000  # benchmark words searched in one pass; their windows take about 150 MB in a task

_BLANKED = bytes(c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256))


def split_words(text: bytes) -> list[bytes]:
    return text.lower().translate(_BLANKED).split()


def blocks(benchmark: DataFrame, item_col: str, text_col: str) -> Iterator[list[tuple[str | None, list[bytes]]]]:
    """The benchmark's items as lists of words, in blocks of bounded size."""
    block, size = [], 0
    for item, text in benchmark.select(F.col(item_col).cast("string"), text_col).toLocalIterator():
        words = split_words((text or "").encode())
        if words:
            block.append((item, words))
            size += len(words)
        if size >= BLOCK_WORDS:
            yield block
            block, size = [], 0
    if block:
        yield block


def document_counts(docs: DataFrame, vocabulary: set[bytes]) -> Counter:
    """In how many documents each word of ``vocabulary`` occurs."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter = Counter()
        for batch in batches:
            for text in batch.column(0):
                found.update(vocabulary.intersection(split_words(text.as_py() or b"")))
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(found), pa.binary()), pa.array(list(found.values()), pa.int64())], names=["word", "n"])

    counts = docs.select("text").mapInArrow(counted, "word binary, n long").groupBy("word").agg(F.sum("n"))
    return Counter({bytes(word): n for word, n in counts.collect()})


def index_windows(block: list[tuple[str | None, list[bytes]]], counts: Counter,
                  window: int) -> dict[bytes, list[tuple[int, list[bytes], list[str | None]]]]:
    """Windows by their rarest word: (place of that word, words, items with the window)."""
    owners: dict[tuple[bytes, ...], set] = {}
    for item, words in block:
        for i in range(max(1, len(words) - window + 1)):
            owners.setdefault(tuple(words[i:i + window]), set()).add(item)
    index: dict[bytes, list] = {}
    for words, items in owners.items():
        key = min(words, key=lambda w: (counts[w], w))
        if counts[key]:
            index.setdefault(key, []).append((words.index(key), list(words), list(items)))
    return index


def search(docs: DataFrame, index: dict) -> DataFrame:
    """(id, n_words, spans, items) of every row: the hits of one block added to ``spans`` and ``items``.

    Spans are given as start and end in turn. They may overlap in ``docs``, but not in the result.
    """
    keys = set(index)

    def hits(words: list[bytes], spans: list[int], items: set) -> list[int]:
        marks = bytearray(len(words))
        for a, b in zip(spans[::2], spans[1::2]):
            marks[a:b] = b"\1" * (b - a)
        for at, word in enumerate(words):
            for place, window, owners in index.get(word, ()):
                begin, end = at - place, at - place + len(window)
                if begin >= 0 and end <= len(words) and words[begin:end] == window:
                    marks[begin:end] = b"\1" * len(window)
                    items.update(owners)
        merged, end = [], 0
        while (begin := marks.find(1, end)) >= 0:
            end = marks.find(0, begin)
            end = len(marks) if end < 0 else end
            merged += [begin, end]
        return merged

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, all_spans, all_items = [], [], []
            for text, spans, items in zip(batch["text"], batch["spans"].to_pylist(), batch["items"].to_pylist()):
                words = split_words(text.as_py() or b"")
                if spans or not keys.isdisjoint(words):
                    owners = set(items)
                    spans = hits(words, spans, owners)
                    items = list(owners)
                sizes.append(len(words))
                all_spans.append(spans)
                all_items.append(items)
            yield pa.RecordBatch.from_arrays(
                [batch["id"], pa.array(sizes, pa.int64()), pa.array(all_spans, pa.list_(pa.int32())),
                 pa.array(all_items, pa.list_(pa.string()))], names=["id", "n_words", "spans", "items"])

    id_type = docs.schema["id"].dataType.simpleString()
    return docs.select("id", "text", "spans", "items").mapInArrow(
        searched, f"id {id_type}, n_words long, spans array<int>, items array<string>")


def benchmark_overlap(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      item_col: str = "item_id", item_text_col: str = "text",
                      window: int = WINDOW_WORDS) -> DataFrame:
    """For every row: its words, the hit ones, their spans, the items found, and whether it is contaminated."""
    ship_package(docs.sparkSession)
    rows = with_row_key(docs.select(F.col(id_col).alias("id"), F.encode(text_col, "UTF-8").alias("text")), "id")
    no_hits = {"spans": F.array().cast("array<int>"), "items": F.array().cast("array<string>")}
    index: dict = {}
    earlier = []
    for block in blocks(benchmark, item_col, item_text_col):
        if index:  # written between passes, so that no task holds the windows of two blocks
            hits = search(rows.select(F.col(ROW_KEY).alias("id"), "text").withColumns(no_hits), index)
            earlier.append(written(hits.filter(F.size("spans") > 0).dropDuplicates(["id"]), "benchmark_hits"))
        index = index_windows(block, document_counts(rows, {w for _, words in block for w in words}), window)
    found = search(_with_hits(rows, earlier) if earlier else rows.withColumns(no_hits), index)
    n_hit = F.aggregate("spans", F.lit(0), lambda total, x: x - total)  # the differences of starts and ends add up
    listed = F.array_sort(F.filter("items", lambda x: x.isNotNull()))
    return found.select(F.col("id").alias(id_col), "n_words", n_hit.cast("long").alias("n_hit"), "spans",
                        listed.alias("items")).withColumn(
        "contaminated", (F.col("n_hit") > 0) & (HIT_SHARE * F.col("n_hit") >= F.col("n_words")))


def _with_hits(rows: DataFrame, passes: list[DataFrame]) -> DataFrame:
    """``rows`` with all ``spans`` and ``items`` that earlier passes found for their keys."""
    hits = reduce(DataFrame.unionByName, passes).groupBy(F.col("id").alias(ROW_KEY)).agg(
        *[F.flatten(F.collect_list(c)).alias(c) for c in ("spans", "items")])
    return rows.join(small_or_shuffled(hits), ROW_KEY, "left").withColumns(
        {c: F.coalesce(c, F.array().cast(hits.schema[c].dataType)) for c in ("spans", "items")})


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """``docs`` without the rows that hold benchmark passages; each row is judged by its own text."""
    keyed = with_row_key(docs, id_col, text_col)
    bad = benchmark_overlap(keyed, benchmark, ROW_KEY, text_col).filter("contaminated").select(ROW_KEY).distinct()
    return keyed.join(bad, ROW_KEY, "left_anti").select(*[F.col(f"`{c}`") for c in docs.columns])
