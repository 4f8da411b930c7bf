"""The tree of shared beginnings of conversations, built from sorted shards.

Conversations that begin with the same turns share a path from the root. A node
is one such beginning. Training on the tree computes it once instead of once for
each conversation, and ``saved`` counts the text that this spares.

Every turn becomes a mark of 20 bytes: a 128-bit hash of its role and text, and
the text's length. A conversation is the string of its marks. Sorted by these
strings, and cut into ranges, all conversations under a node are neighbours. A
node therefore lies within one shard unless it is also a beginning of a path at
which two shards meet. Those nodes form the skeleton. Its depths are worked out
from the first and last path of each shard and given to all tasks. Each task
walks through its shards once, with one path in memory, and finishes all other
nodes itself. For skeleton nodes it returns partial sums, which are then added
up. Equal conversations are cut by id, so even a very large group of copies is
spread over shards.

Turns are ordered by their number, null first. Turns that share a number follow
in an order that depends on their content alone. A null role or text counts as
an empty one. Repeated rows are turns of their own. Rows without a conversation
id are left out. An empty table has no nodes, not even a root.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.llm.text import small_or_shuffled
from meterflow.session import ship_package, written

MARK_BYTES = 20
SHARD_ROWS = 100_000  # conversations that one shard holds at most, about; its finished nodes wait in memory
BLOCK_IDS = 500


def turn_marks(turns: DataFrame, id_col: str = "conv_id", order_col: str = "turn", role_col: str = "role",
               text_col: str = "text") -> DataFrame:
    """(id, marks): the marks of each conversation's turns in order, 40 hexadecimal digits each.

    Texts are hashed where they lie; only marks are shuffled.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in (role_col, text_col))
    mark = F.concat(F.md5(F.concat_ws(":", F.length(role), role, text)), F.lpad(F.hex(F.length(text)), 8, "0"))
    marked = turns.filter(F.col(id_col).isNotNull()).select(
        F.col(id_col).alias("id"), F.struct(F.col(order_col).alias("at"), mark.alias("mark")).alias("turn"))
    return marked.groupBy("id").agg(F.sort_array(F.collect_list("turn"))["mark"].alias("marks"))


def shared_depth(a: bytes, b: bytes) -> int:
    """How many marks two paths have in common from the start."""
    if b.startswith(a):
        return len(a) // MARK_BYTES
    depth = 0
    while a[depth * MARK_BYTES:(depth + 1) * MARK_BYTES] == b[depth * MARK_BYTES:(depth + 1) * MARK_BYTES]:
        depth += 1
    return depth


def skeleton(ranges: list[tuple[int, bytes, bytes]]) -> dict[int, tuple[list[int], int]]:
    """What each shard shares with its neighbours, from (shard, first path, last path) in order.

    For each shard: at every depth of its first path that continues a node of the shard before, the shard where that
    node begins; and the depth down to which nodes of its last path go on in the next shard, -1 for none.
    """
    found, begins, before = {}, [], None
    for shard, first, last in ranges:
        if before:
            shared = shared_depth(before[2], first)
            whole = shared_depth(before[1], before[2])
            begins = [begins[d] if d < len(begins) and d <= whole else before[0] for d in range(shared + 1)]
            found[before[0]] = (found[before[0]][0], shared)
        found[shard] = (begins, -1)
        before = (shard, first, last)
    return found


class Node:
    """A node under construction; ``begins`` is the shard where it begins."""

    __slots__ = ("begins", "length", "first", "members", "children", "has_child", "leaves", "saved", "ends", "waiting")

    def __init__(self, begins: int, length: int):
        self.begins, self.length, self.first = begins, length, None
        self.members = self.children = self.leaves = self.saved = 0
        self.has_child, self.ends, self.waiting = False, [], []


def walk(shard: int, rows: Iterator[tuple[bytes, object]], begins: list[int], goes_on: int) -> Iterator[tuple]:
    """Rows for the nodes of one shard, from its paths and ids in order. They have the columns of ``PARTS``.

    A skeleton node is known by its depth and the shard where it begins. It gives a ``part``, and its ends in blocks of
    ``ids``. Any other node is ``done``; its parent's id is still missing if the parent is in the skeleton.
    """
    stack = [Node(begins[0] if begins else shard, 0)]
    previous = b""

    def close(last: bool) -> Iterator[tuple]:
        node, depth = stack.pop(), len(stack)
        above = stack[-1] if stack else None
        came, open_end = node.begins != shard, last and depth <= goes_on
        node.saved += node.members * node.length - (0 if came else node.length)
        node.leaves += not (node.has_child or open_end)
        sums = (node.members, node.children, node.leaves, node.saved)
        if came or open_end:
            for first, *rest in node.waiting:
                yield "done", None, node.begins, None, None, first, depth + 1, None, *rest
            yield "part", node.begins, above and above.begins, None, None, node.first, depth, None, *sums, None
            for at in range(0, len(node.ends), BLOCK_IDS):
                ids = ",".join(map(str, node.ends[at:at + BLOCK_IDS]))
                yield "ids", node.begins, None, shard, at, None, depth, None, None, None, None, None, ids
        else:
            for first, *rest in node.waiting:
                yield "done", None, None, None, None, first, depth + 1, node.first, *rest
            ends = hashlib.sha256(",".join(map(str, node.ends)).encode()).hexdigest()
            if above:
                above.waiting.append((node.first, *sums, ends))
            else:
                yield "done", None, None, None, None, node.first, depth, None, *sums, ends
        if above:
            above.first = node.first if above.first is None else min(above.first, node.first)
            above.members += node.members
            above.children += not came
            above.has_child = True
            above.leaves += node.leaves
            above.saved += node.saved

    for i, (path, row_id) in enumerate(rows):
        shared = shared_depth(previous, path)
        while len(stack) > shared + 1:
            yield from close(False)
        for depth in range(len(stack), len(path) // MARK_BYTES + 1):
            length = int.from_bytes(path[depth * MARK_BYTES - 4:depth * MARK_BYTES], "big")
            stack.append(Node(begins[depth] if i == 0 and depth < len(begins) else shard, length))
        node, previous = stack[-1], path
        node.first = row_id if node.first is None else min(node.first, row_id)
        node.members += 1
        node.ends.append(row_id)
    while stack:
        yield from close(True)


PARTS = ("kind string, begins int, above int, shard int, at int, first {id}, depth int, parent {id}, members long, "
         "children long, leaves long, saved long, ends string")


def prefix_tree(paths: DataFrame) -> DataFrame:
    """The nodes of the tree of ``paths`` (id, marks), each id once.

    ``first`` is a node's smallest member and ``parent`` that of its parent; ``members``, ``children`` and ``leaves``
    count what lies under it, ``saved`` the code points that sharing spares there, and ``ends`` is the SHA-256 of the
    ids that end at it.
    """
    spark = paths.sparkSession
    marked = written(paths.select("id", F.unhex(F.array_join("marks", "")).alias("path")), "conversation_paths")
    n = max(int(spark.conf.get("spark.sql.shuffle.partitions")), marked.count() // SHARD_ROWS + 1)
    cut = written(marked.repartitionByRange(n, "path", "id").withColumn("shard", F.spark_partition_id()), "path_shards")
    ranges = cut.groupBy("shard").agg(F.min("path").alias("low"), F.max("path").alias("high")).collect()
    bones = spark.sparkContext.broadcast(skeleton(sorted((r.shard, bytes(r.low), bytes(r.high)) for r in ranges)))
    ship_package(spark)

    def walked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        id_type = pa.int64()

        def rows() -> Iterator[tuple]:
            nonlocal id_type
            for batch in batches:
                id_type = batch.schema.field("id").type
                yield from zip(*(batch.column(c).to_pylist() for c in ("shard", "path", "id")))

        found = (row for shard, group in groupby(rows(), lambda r: r[0])
                 for row in walk(shard, ((path, i) for _, path, i in group), *bones.value[shard]))
        names = [c.split()[0] for c in PARTS.split(", ")]
        while some := list(islice(found, 5000)):
            types = {"string": pa.string(), "int": pa.int32(), "long": pa.int64(), "{id}": id_type}
            yield pa.RecordBatch.from_arrays(
                [pa.array(values, types[c.split()[1]]) for values, c in zip(zip(*some), PARTS.split(", "))], names=names)

    in_order = cut.repartition(n, "shard").sortWithinPartitions("shard", "path", "id")
    return _reduced(written(in_order.mapInArrow(
        walked, PARTS.replace("{id}", paths.schema["id"].dataType.simpleString())), "tree_parts"))


def _reduced(parts: DataFrame) -> DataFrame:
    """All nodes: the finished ones, and those of the skeleton from the sums of their parts."""
    sums = ["members", "children", "leaves", "saved"]
    bones = parts.filter("kind = 'part'").groupBy("begins", "depth").agg(
        F.max("above").alias("above"), F.min("first").alias("first"), *[F.sum(c).alias(c) for c in sums])
    bones = written(bones.join(_digests(parts.filter("kind = 'ids'")), ["begins", "depth"], "left").withColumn(
        "ends", F.coalesce("ends", F.sha2(F.lit(""), 256))), "skeleton_nodes")
    parents = bones.select(F.col("begins").alias("above"), (F.col("depth") + 1).alias("depth"),
                           F.col("first").alias("known"))
    rows = parts.filter("kind = 'done'").select("above", "first", "depth", "parent", *sums, "ends").unionByName(
        bones.drop("begins"), allowMissingColumns=True)
    return rows.join(small_or_shuffled(parents), ["above", "depth"], "left").select(
        "first", "depth", F.coalesce("parent", "known").alias("parent"), *sums, "ends")


def _digests(blocks: DataFrame) -> DataFrame:
    """(begins, depth, ends): SHA-256 of each skeleton node's ids, read block by block in order."""
    ship_package(blocks.sparkSession)

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (r for b in batches for r in zip(*(b.column(c).to_pylist() for c in ("begins", "depth", "ends"))))
        for (begins, depth), group in groupby(rows, lambda r: r[:2]):
            digest, comma = hashlib.sha256(), b""
            for _, _, ids in group:
                digest.update(comma + ids.encode())
                comma = b","
            yield pa.RecordBatch.from_pydict({"begins": pa.array([begins], pa.int32()), "depth": pa.array([depth], pa.int32()),
                                              "ends": [digest.hexdigest()]})

    in_order = blocks.select("begins", "depth", "shard", "at", "ends").repartition("begins", "depth").sortWithinPartitions(
        "begins", "depth", "shard", "at")
    return in_order.mapInArrow(hashed, "begins int, depth int, ends string")
