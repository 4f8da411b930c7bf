"""Sharding through fixed virtual slots.

A record's slot is the hash of its id and text, one of thousands. Slots never
change. A map gives each slot its shard, and only the map is edited when shards
are added or have drifted apart: records move with their slots. Every map is a
version of its own, written beside the earlier ones. A run takes the newest one
in its folder, and writes the next version only if it had to edit that.

The first map is balanced by bytes: slots go, largest first, to the shard with
the fewest bytes so far. Tasks sum the bytes of each slot, and the driver sees
one row for each slot.

A record counts the UTF-8 bytes of its text plus eight. A null text has none.
Rows that share an id are told apart by their texts. Rows without an id have
nothing to be found by and are dealt over all slots anew in each run. Tables
without rows give an empty result.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterflow.session import exists, list_dirs, written

SLOTS = 8192
ROW_BYTES = 8
DRIFT = 0.01  # shards may differ by this part of an equal share before slots move


def slotted(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", slots: int = SLOTS) -> DataFrame:
    """(id, size, text_crc32, virtual_slot) of every row; write it before use, since slots of rows without an id vary."""
    known = F.xxhash64(id_col, text_col)
    mark = F.when(F.col(id_col).isNull(), F.xxhash64(F.monotonically_increasing_id())).otherwise(known)
    return docs.select(
        F.col(id_col),
        (F.coalesce(F.octet_length(text_col), F.lit(0)) + ROW_BYTES).cast("long").alias("size"),
        F.crc32(F.encode(F.coalesce(F.col(text_col), F.lit("")), "UTF-8")).alias("text_crc32"),
        F.pmod(mark, F.lit(slots)).cast("int").alias("virtual_slot"))


def slot_totals(rows: DataFrame) -> dict[int, tuple[int, int]]:
    """Bytes and rows of each slot that has any."""
    return {slot: (size, n) for slot, size, n in
            rows.groupBy("virtual_slot").agg(F.sum("size"), F.count("*")).collect()}


def balanced_map(sizes: dict[int, int], shards: int) -> dict[int, int]:
    """A shard for each slot, with nearly equal bytes in each shard."""
    heap = [(0, shard) for shard in range(shards)]
    shard_of = {}
    for slot in sorted(sizes, key=lambda x: (-sizes[x], x)):
        load, shard = heapq.heappop(heap)
        shard_of[slot] = shard
        heapq.heappush(heap, (load + sizes[slot], shard))
    return shard_of


def rebalanced_map(shard_of: dict[int, int], sizes: dict[int, int], shards: int) -> dict[int, int]:
    """An edited map for ``shards`` shards that moves few slots.

    Slots leave only shards that hold more than an equal share, or that no
    longer exist, and go to the emptiest one. Slots without records stay listed.
    """
    share = sum(sizes.values()) / shards
    loads = [0] * shards
    edited, moving = {slot: shard for slot, shard in shard_of.items() if slot not in sizes and shard < shards}, []
    for slot in sorted(sizes, key=lambda x: (sizes[x], x), reverse=True):
        shard = shard_of.get(slot, shards)
        if shard < shards and loads[shard] + sizes[slot] <= share:
            edited[slot] = shard
            loads[shard] += sizes[slot]
        else:
            moving.append(slot)
    heap = [(load, shard) for shard, load in enumerate(loads)]
    heapq.heapify(heap)
    for slot in moving:
        load, shard = heapq.heappop(heap)
        edited[slot] = shard
        heapq.heappush(heap, (load + sizes[slot], shard))
    return edited


def spread(shard_of: dict[int, int], sizes: dict[int, int], shards: int) -> int:
    """Bytes by which the largest shard exceeds the smallest."""
    loads = [0] * shards
    for slot, size in sizes.items():
        loads[shard_of[slot]] += size
    return max(loads) - min(loads)


def current_map(spark: SparkSession, folder: str, sizes: dict[int, int], shards: int) -> dict[int, int]:
    """The newest map in ``folder``, edited and saved as the next version if it no longer fits.

    It fits if it names a shard for every slot and the shards are about equal, or can't be made more equal.
    """
    versions = [int(name.removeprefix("version=")) for name in list_dirs(spark, folder) if name.startswith("version=")]
    complete = [v for v in versions if exists(spark, f"{folder}/version={v}/_SUCCESS")]
    if complete:
        known = load_map(spark, folder, max(complete))
        usable = all(known.get(slot, shards) < shards for slot in sizes)
        if usable and spread(known, sizes, shards) <= DRIFT * sum(sizes.values()) / shards:
            return known
        shard_of = rebalanced_map(known, sizes, shards)
        if usable and spread(shard_of, sizes, shards) >= spread(known, sizes, shards):
            return known
    else:
        shard_of = balanced_map(sizes, shards)
    save_map(spark, folder, shard_of, max(versions, default=0) + 1)
    return shard_of


def save_map(spark: SparkSession, folder: str, shard_of: dict[int, int], version: int) -> None:
    """Write one version of the map; an existing version is never overwritten."""
    rows = spark.createDataFrame(sorted(shard_of.items()), "virtual_slot int, shard int")
    rows.coalesce(1).write.parquet(f"{folder}/version={version}")


def load_map(spark: SparkSession, folder: str, version: int) -> dict[int, int]:
    return dict(map(tuple, spark.read.parquet(f"{folder}/version={version}").collect()))


def shard_documents(docs: DataFrame, folder: str, shards: int = 24, id_col: str = "doc_id", text_col: str = "text",
                    slots: int = SLOTS) -> DataFrame:
    """Every row's slot, shard and place in its shard, under the newest map of ``folder``.

    Places are counted slot by slot, so no task ever orders a whole shard.
    """
    spark = docs.sparkSession
    rows = written(slotted(docs, id_col, text_col, slots), "slotted_documents")
    totals = slot_totals(rows)
    shard_of = current_map(spark, folder, {slot: size for slot, (size, _) in totals.items()}, shards)
    filled, placed = [0] * shards, []
    for slot, (_, n) in sorted(totals.items()):
        shard = shard_of[slot]
        placed.append((slot, shard, filled[shard]))
        filled[shard] += n
    where = spark.createDataFrame(placed, "virtual_slot int, shard int, before long")
    rank = F.row_number().over(Window.partitionBy("virtual_slot").orderBy(id_col, "text_crc32", "size"))
    return rows.withColumn("nth", rank).join(F.broadcast(where), "virtual_slot").select(
        id_col, "size", "text_crc32", "virtual_slot", "shard", (F.col("before") + F.col("nth") - 1).alias("place"))
