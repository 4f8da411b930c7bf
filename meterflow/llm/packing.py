"""Best-fit packing: put token sequences of many lengths into as few full training sequences as possible.

The rule is minimum bin slack. For each bin, subset sums over the lengths still
available, held as the bits of one integer, give the fullest feasible
combination. It always holds the longest piece left. It is removed, and the next
bin follows.

What fits together depends only on lengths, of which there are at most as many
as a sequence has tokens. The driver therefore works on the number of pieces of
each length. One combination stands for as many bins as the pieces left can
fill. The plan does not grow with the corpus. Tasks then give every piece its
rank among those of its length, and find its bin in the plan.

A text longer than a sequence is cut into full sequences and a rest; nothing
else is cut. A null text is an empty one, which is the end id alone. Rows with
equal ids are packed each by itself. Columns beside the id and text are not
carried along.
"""

from __future__ import annotations

import bisect
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterflow.llm.tokens import default_tokenizer, encoder
from meterflow.session import ship_package, written

SEQUENCE_TOKENS = 2048
BATCH_BYTES = 8 << 20  # ids that a task holds before it hands them on
RANK_GROUP_ROWS = 1000  # pieces of one length are ranked in groups of about so many


def token_pieces(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", tokenizer: str | None = None,
                 end_id: int = 0, size: int = SEQUENCE_TOKENS, with_ids: bool = True) -> DataFrame:
    """The token ids of each text and an end id, cut where they exceed ``size``.

    ``start`` counts the ids before the piece in its document. ``ids`` holds
    little-endian unsigned 32-bit integers; without it, only their checksum is kept.
    """
    path, end = tokenizer or default_tokenizer(), end_id.to_bytes(4, "little")
    ship_package(docs.sparkSession)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(path).encode
        for batch in batches:
            kinds = [k or batch.schema.field(0).type for k in FIELDS.values()]
            rows, held = [], 0
            for doc, text in zip(batch.column(0), batch.column(1)):
                ids = encode(text.as_py() or "") + end
                for piece, at in enumerate(range(0, len(ids), 4 * size)):
                    part = ids[at:at + 4 * size]
                    rows.append((doc.as_py(), piece, at // 4, len(part) // 4, zlib.crc32(part), part if with_ids else None))
                held += len(ids)
                if held > BATCH_BYTES:
                    yield pa.RecordBatch.from_arrays([pa.array(v, k) for v, k in zip(zip(*rows), kinds)], list(FIELDS))
                    rows, held = [], 0
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(v, k) for v, k in zip(zip(*rows), kinds)], list(FIELDS))

    id_type = docs.schema[id_col].dataType.simpleString()
    out = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(
        cut, f"id {id_type}, piece int, start long, length long, ids_crc32 long, ids binary")
    out = out.withColumnRenamed("id", id_col)
    return out if with_ids else out.drop("ids")


FIELDS = {"id": None, "piece": pa.int32(), "start": pa.int64(), "length": pa.int64(), "ids_crc32": pa.int64(),
          "ids": pa.binary()}


def fullest(counts: dict[int, int], size: int) -> dict[int, int]:
    """Lengths, each with how often it is taken, whose sum comes closest to ``size`` without exceeding it.

    The longest available length is always in it. Bit s of ``sums`` says that
    some combination of the lengths seen so far adds up to s.
    """
    longest = max(counts)
    room, steps, sums = size - longest, [], 1
    limit, goal = (1 << (room + 1)) - 1, 1 << room
    for length in sorted((x for x in counts if x <= room), reverse=True):
        left, share = min(counts[length] - (length == longest), room // length), 1
        while left > 0 and not sums & goal:  # 1, 2, 4 ... of a length together make any number of it
            take = min(share, left)
            steps.append((length, take, sums))
            sums |= (sums << (length * take)) & limit
            left, share = left - take, share * 2
    chosen, at = {longest: 1}, sums.bit_length() - 1
    for length, take, before in reversed(steps):
        if not before >> at & 1:
            chosen[length] = chosen.get(length, 0) + take
            at -= length * take
    return chosen


def plan_bins(counts: dict[int, int], size: int) -> dict[int, list[tuple[int, int, int, int]]]:
    """For each length, rows (first rank, pieces in a bin, first bin, place of the first piece in its bin)."""
    left, used, bins = {k: n for k, n in counts.items() if n}, dict.fromkeys(counts, 0), 0
    plan: dict[int, list[tuple[int, int, int, int]]] = {k: [] for k in left}
    while left:
        chosen = fullest(left, size)
        times = min(left[k] // n for k, n in chosen.items())
        place = 0
        for length, n in chosen.items():
            plan[length].append((used[length], n, bins, place))
            place += length * n
            used[length] += n * times
            left[length] -= n * times
            if not left[length]:
                del left[length]
        bins += times
    return plan


def pack(pieces: DataFrame, key: list[str], length_col: str = "length", size: int = SEQUENCE_TOKENS) -> DataFrame:
    """``pieces`` with the sequence each goes to and its place there.

    ``key`` orders pieces of equal length, so that a repeated run gives the same
    result. ``pieces`` is read several times and should be a written table.
    """
    spark = pieces.sparkSession
    ship_package(spark)
    totals = {k: n for k, n in pieces.groupBy(length_col).count().collect()}
    groups = spark.createDataFrame([(k, n // RANK_GROUP_ROWS + 1) for k, n in totals.items()], f"{length_col} long, __groups long")
    grouped = pieces.join(F.broadcast(groups), length_col).withColumn(  # at most one row for each length
        "__group", F.pmod(F.xxhash64(*key), "__groups")).drop("__groups")
    counted = grouped.groupBy(length_col, "__group").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy(length_col).orderBy("__group").rowsBetween(Window.unboundedPreceding, -1)
    before = counted.select(length_col, "__group", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("__before"))
    plan = plan_bins(totals, size)
    firsts = {length: [row[0] for row in rows] for length, rows in plan.items()}

    @F.pandas_udf("sequence_id long, offset long")
    def placed(length, rank):
        import pandas as pd

        out = []
        for own, nth in zip(length.tolist(), rank.tolist()):
            first, n, bins, place = plan[own][bisect.bisect_right(firsts[own], nth) - 1]
            out.append((bins + (nth - first) // n, place + (nth - first) % n * own))
        return pd.DataFrame(out, columns=["sequence_id", "offset"])

    rank = F.row_number().over(Window.partitionBy(length_col, "__group").orderBy(*key))
    ranked = grouped.join(before, [length_col, "__group"]).withColumn("__rank", F.col("__before") + rank - 1)
    found = ranked.withColumn("__place", placed(length_col, "__rank"))
    return found.select(*pieces.columns, "__place.sequence_id", "__place.offset")


def pack_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", tokenizer: str | None = None,
               size: int = SEQUENCE_TOKENS, with_ids: bool = True) -> DataFrame:
    """Tokenize, cut and pack all texts: a row for each piece with its ids, sequence and place."""
    pieces = written(token_pieces(docs, id_col, text_col, tokenizer, size=size, with_ids=with_ids), "token_pieces")
    return pack(pieces, [id_col, "piece", "ids_crc32"], size=size)
