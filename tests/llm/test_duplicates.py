import random

import pytest
import xxhash

from meterflow.llm import components, decontaminate, line_dedup, simhash
from tests.llm.rows import SCHEMA, documents, frame, odd_documents, prose


def test_repeated_passage_goes_but_for_its_first_occurrence(spark):
    a, b, c, d = (prose(i, 8) for i in range(4))
    texts = [f"{a}\n{b}\n{c}\n{d}", f"new\n{a}\n{b}\n{c}\n{d}\nend", f"{a}\n{b}", f"{a}\n\n{b}\n{c}\nrest", "\n".join([a] * 5)]
    got = {r.doc_id: r.text for r in line_dedup.drop_repeated_lines(documents(spark, texts)).collect()}
    assert got == {0: texts[0], 1: "new\nend", 2: texts[2], 3: "rest", 4: "\n".join([a] * 3)}


def test_copies_of_texts_of_one_or_two_lines_go(spark):
    a, b, c = (prose(i, 60) for i in range(3))
    texts = [a, f"{a}\n{b}", a, f"{a}\n \n{b}", f"{a}\n{b}\n{c}", f"{b}\n{a}", "", " \n", " \n", None, None]
    got = {r.doc_id: r.text for r in line_dedup.drop_repeated_lines(documents(spark, texts)).collect()}
    assert got == dict(enumerate(texts)) | {2: "", 3: ""}


def test_line_dedup_matches_brute_force(spark):
    rng = random.Random(5)
    texts = ["\n".join(rng.choice("abcd") for _ in range(rng.randrange(9))) for _ in range(60)]
    seen, expected = {}, {}
    for doc, text in enumerate(texts):
        lines = text.split("\n")
        n = min(3, len(lines))
        for i in range(len(lines) - n + 1):
            if lines[i]:
                seen.setdefault(tuple(lines[i:i + n]), (doc, i))
    for doc, text in enumerate(texts):
        lines, gone = text.split("\n"), set()
        n = min(3, len(lines))
        for i in range(len(lines) - n + 1):
            if lines[i] and seen[tuple(lines[i:i + n])] != (doc, i):
                first, at = seen[tuple(lines[i:i + n])]
                gone |= set(range(max(i, at + n) if first == doc else i, i + n))
        expected[doc] = "\n".join(x for i, x in enumerate(lines) if i not in gone)
    got = {r.doc_id: r.text for r in line_dedup.drop_repeated_lines(documents(spark, texts)).collect()}
    assert got == expected


def test_line_dedup_keeps_rows_and_columns_of_odd_tables(spark):
    df = frame(spark, odd_documents())
    out = line_dedup.drop_repeated_lines(df)
    assert out.columns == df.columns and out.count() == df.count()
    assert out.filter("doc_id = 0 and text is null").count() == 2
    assert line_dedup.drop_repeated_lines(frame(spark, [])).count() == 0


def plain_fingerprint(text: str | None) -> int:
    words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "").encode().split()
    if not words:
        return 0
    runs = [b" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or [b" ".join(words)]
    hashes = [xxhash.xxh64_intdigest(r, seed=42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicate_groups_match_all_pairs(spark):
    rng = random.Random(3)
    texts = [prose(i, 300) for i in range(12)]
    for i in range(12):
        for _ in range(6):
            words = texts[i].split()
            words[rng.randrange(300)] = "changed"
            texts.append(" ".join(words))
    rows = odd_documents() + [(100 + i, t, None, None, None) for i, t in enumerate(texts)]
    marks = {r[0]: plain_fingerprint(r[1]) for r in rows}
    group = {i: i for i in marks}
    changed = True
    while changed:
        changed = False
        for a in marks:
            for b in marks:
                if (marks[a] ^ marks[b]).bit_count() <= 2 and group[b] < group[a]:
                    group[a], changed = group[b], True
    out = simhash.near_duplicates(frame(spark, rows)).collect()
    assert len(out) == len(rows)
    assert {r.doc_id: r.fingerprint % (1 << 64) for r in out} == marks
    assert {r.doc_id: r.component_id for r in out} == group
    assert len(set(group.values())) < len(marks) - 20


def test_anchor_links_find_every_pair_within_two_bits(spark):
    rng = random.Random(9)
    base = [rng.getrandbits(64) for _ in range(40)]
    near = [x ^ 1 << rng.randrange(64) ^ 1 << rng.randrange(64) for x in base for _ in range(5)]
    signed = sorted({x - (1 << 64) if x >> 63 else x for x in base + near})
    found = components.components(simhash.links(spark.createDataFrame([(x,) for x in signed], "fingerprint long")))
    roots = dict(map(tuple, found.collect()))
    for a in signed:
        for b in signed:
            if a != b and ((a ^ b) % (1 << 64)).bit_count() <= 2:
                assert roots[a] == roots[b]
    with pytest.raises(ValueError):
        simhash.links(spark.createDataFrame([(1,)], "fingerprint long"), 3)


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(0, 60)] + [(100, 101)], "a long, b long")
    roots = dict(map(tuple, components.components(links).collect()))
    assert roots == {i: 0 for i in range(61)} | {100: 100, 101: 100}


def test_one_row_of_each_group_stays(spark):
    kept = simhash.drop_near_duplicates(documents(spark, [prose(1, 80), prose(2, 80), prose(1, 80), None, ""]))
    assert sorted(r.doc_id for r in kept.collect()) == [0, 1, 3]
    assert simhash.near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0


def test_rows_that_share_an_id_or_lack_one_are_told_apart(spark):
    a, b, c, d = (prose(i, 80) for i in range(4))
    rows = [(1, a), (1, a), (1, b), (2, b), (None, c), (None, c), (None, a), (3, d), (None, d)]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    kept = [(r.doc_id, r.text) for r in simhash.drop_near_duplicates(df).collect()]
    assert sorted(kept, key=str) == sorted([(1, a), (1, b), (None, c), (3, d)], key=str)
    item = spark.createDataFrame([("i", " ".join(a.split()[:20]))], "item_id string, text string")
    left = decontaminate.drop_contaminated(df, item).collect()
    assert sorted(map(str, ((r.doc_id, r.text) for r in left))) == sorted(map(str, (x for x in rows if x[1] != a)))
