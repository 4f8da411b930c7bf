import hashlib
import random
import zlib

import pytest

from meterflow.llm import prefix_tree, queries

TURNS = "conv_id long, turn long, role string, text string"


def plain_tree(paths: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    """All nodes by their definition, one beginning after the other."""
    members, ends = {}, {}
    for conv, turns in paths.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(conv)
        ends.setdefault(tuple(turns), []).append(conv)
    nodes = set()
    for node, convs in members.items():
        under = [n for n in members if n[:len(node)] == node]
        leaves = sum(not any(len(m) == len(n) + 1 and m[:-1] == n for m in members) for n in under)
        saved = sum((len(members[n]) - 1) * len(n[-1][1]) for n in under if n)
        children = sum(len(n) == len(node) + 1 for n in under)
        digest = hashlib.sha256(",".join(map(str, sorted(ends.get(node, [])))).encode()).hexdigest()
        parent = min(members[node[:-1]]) if node else None
        nodes.add((min(convs), len(node), parent, len(convs), children, leaves, saved, digest))
    return nodes


def made_up_turns(seed: int, n: int) -> dict[int, list[tuple[str, str]]]:
    """Made-up conversations that often begin alike; every third is a copy of one."""
    rng = random.Random(seed)
    turn = lambda: (rng.choice(["user", "assistant"]), rng.choice(["", "a", "bé", "ccc"]))
    return {i: [("user", "copy"), ("assistant", "long copy")] if i % 3 == 0 else [turn() for _ in range(rng.randrange(6))]
            for i in range(n)}


@pytest.mark.parametrize("seed", range(3))
def test_tree_over_many_shards_matches_brute_force(spark, seed):
    paths = made_up_turns(seed, 120)
    rows = [(c, i, *t) for c, turns in paths.items() for i, t in enumerate(turns)]
    marks = prefix_tree.turn_marks(spark.createDataFrame(rows, TURNS))
    got = prefix_tree.prefix_tree(marks).collect()
    expected = plain_tree({c: t for c, t in paths.items() if t})
    assert len(got) == len(expected) and set(map(tuple, got)) == expected


@pytest.mark.parametrize("cuts", [(), (1,), (3, 4, 5), tuple(range(1, 12))])
def test_parts_of_shards_add_up_wherever_they_are_cut(cuts):
    marks = [b"%020d" % i for i in range(4)]
    paths = sorted([[], [0], [0, 1], [0, 1], [0, 1], [0, 1, 2], [0, 1, 3], [1], [1, 1, 1, 1], [1, 1, 1, 1], [1, 1, 1, 2], [2]])
    rows = [(b"".join(marks[m] for m in p), i) for i, p in enumerate(paths)]
    shards = [rows[a:b] for a, b in zip((0, *cuts), (*cuts, len(rows)))]
    bones = prefix_tree.skeleton([(k, s[0][0], s[-1][0]) for k, s in enumerate(shards)])
    found = [r for k, s in enumerate(shards) for r in prefix_tree.walk(k, iter(s), *bones[k])]
    parts = {(r[1], r[6]) for r in found if r[0] == "part"}
    nodes = {tuple(p[:d]) for p in paths for d in range(len(p) + 1)}
    assert len(parts) + sum(r[0] == "done" for r in found) == len(nodes)
    root = [r for r in found if r[6] == 0 and r[0] != "ids"]
    assert sum(r[8] for r in root) == len(rows) and min(r[5] for r in root) == 0
    assert sum(r[10] for r in root) == sum(not any(m[:-1] == n for m in nodes if m) for n in nodes)


def test_query_matches_brute_force_on_odd_conversations(spark, tmp_path):
    paths = {c: t for c, t in made_up_turns(7, 230).items() if t and c != 200}  # one leading conversation is missing
    rows = [(c, None if i == 0 else i, *t) for c, turns in paths.items() for i, t in enumerate(turns)]
    rows += [(101, 9, None, None), (101, 9, None, None), (None, 1, "user", "no conversation")]
    paths[101] = [*paths.get(101, []), ("", ""), ("", "")]
    spark.createDataFrame([(*r, 1, "x") for r in rows], TURNS + ", depth int, id string").write.parquet(
        str(tmp_path / "conversations.parquet"))
    heads = {c: zlib.crc32(str(c).encode()) % 6 for c in paths}
    rebuilt = {c: paths.get(c - c % 100, [])[:heads[c]] + t[heads[c]:] for c, t in paths.items()}
    got = queries.conversation_prefixes(spark, str(tmp_path)).collect()
    assert sorted(map(tuple, got), key=str) == sorted(plain_tree(rebuilt), key=str)


def test_empty_table_has_no_nodes(spark):
    assert prefix_tree.prefix_tree(prefix_tree.turn_marks(spark.createDataFrame([], TURNS))).count() == 0
