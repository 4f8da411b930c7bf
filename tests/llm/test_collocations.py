import random
import re
from collections import Counter

import pytest

from meterflow.llm import collocations as co


def plain_collocations(rows: list[tuple], min_count: int, top: int) -> list[tuple]:
    """The same phrases, counted one by one."""
    counts, totals = {}, Counter()
    for lang, text in rows:
        lang = lang or "und"
        text = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for k in range(1, 5):
                counts.setdefault(lang, Counter()).update(tuple(words[i:i + k]) for i in range(len(words) - k + 1))
    out = []
    for lang, f in counts.items():
        found = [p for p, a in f.items() if len(p) > 1 and a >= min_count]
        inside = lambda p, q: len(q) > len(p) and any(q[i:i + len(p)] == p for i in range(len(q)))
        ranked = []
        for p in found:
            if not any(inside(p, q) and 100 * f[q] >= 80 * f[p] for q in found):
                s, k = min((2_000_000 * f[p] // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
                ranked.append((-s, -f[p], " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (s, a, p, l, r) in enumerate(sorted(ranked)[:top], 1):
            out.append((lang, rank, p.decode(), -a, l, r, totals[lang], -s))
    return sorted(out)


def made_up_texts(seed: int) -> list[tuple]:
    """Random words, with a passage that many texts share, repeated words, odd signs and odd rows."""
    rng = random.Random(seed)
    passage = " ".join(f"P{i}" for i in range(30))
    word = lambda: rng.choice(["a", "b", "c", "d", "É", "x\x1cy", "Ab", "ba"])
    rows = [(rng.choice(["en", "de", None, "und"]), "".join(
        word() + rng.choice([" ", " ", " ", "  ", "\t", ". ", ",", "\r\n", "\x0b"]) for _ in range(rng.randrange(60)))
        + (passage if rng.random() < 0.5 else "")) for _ in range(150)]
    return rows + [("en", None), ("en", ""), ("en", " ,. "), ("en", "z " * 500), ("fr", "one")] + rows[:5]


@pytest.mark.parametrize("seed", range(2))
def test_collocations_match_brute_force(spark, monkeypatch, seed):
    monkeypatch.setattr(co, "BLOCK_BYTES", 50)
    rows = made_up_texts(seed)
    df = spark.createDataFrame([(*r, 1, "n") for r in rows], "lang string, text string, a int, words string").repartition(5)
    for top in (5, 2000):
        got = sorted(map(tuple, co.collocations(df, min_count=6, top=top).collect()))
        assert got == plain_collocations(rows, 6, top)


def test_edges_without_branches_become_one_path(spark):
    lines, ring = [(list(range(10, 60)), 7), (list(range(100, 105)), 9)], [1, 2, 3, 4, 5, 1, 2, 3]
    cut = lambda words, n: [(words[i:i + 4], n) for i in range(len(words) - 3)]
    rows = [e for words, n in lines for e in cut(words, n)] + cut(ring, 8) + [([57, 58, 59, 90], 3), ([57, 58, 59, 91], 4)]
    got = co.join_paths(spark.createDataFrame(rows, "words array<long>, n long")).collect()
    paths = {(tuple(r.words), r.n) for r in got}
    assert {(tuple(words), n) for words, n in lines} | {((57, 58, 59, 90), 3), ((57, 58, 59, 91), 4)} <= paths
    assert len(got) == 5 and sum(len(r.words) - 3 for r in got) == len(rows)


def test_no_documents_give_no_phrases(spark):
    assert co.collocations(spark.createDataFrame([], "lang string, text string")).count() == 0
