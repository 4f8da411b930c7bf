import random
import re
import time
import zlib
from collections import Counter

import regex
from pyspark.sql import functions as F

from meterflow.llm import decontaminate, quality_classifier, quality_rules, secrets, sharding
from meterflow.session import written
from tests.llm.rows import documents, frame, odd_documents, prose


def test_plain_counts_match_plain_python(spark):
    rows = odd_documents() + [(50, "x | y | x | y | x\n x | y\nx | y\nq\n x | y", None, None, None)]
    got = {r.doc_id: r for r in quality_rules.measure(frame(spark, rows)).collect()}
    for doc, text, *_ in rows:
        words = [w for w in re.split(r"[\x20\x09-\x0D]+", text or "") if w]
        runs = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        n_of = Counter(runs)
        again = {k for i, r in enumerate(runs) if n_of[r] > 1 for k in range(i, i + 3)}
        lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        r = got[doc]
        assert (r.n_words, r.word_chars) == (len(words), sum(map(len, words)))
        assert r.n_symbols == len(re.findall(r"[#*$%&|<>]", text or ""))
        assert r.n_dup_lines == len(lines) - len(set(lines))
        assert r.n_repeat_words == len(again)


def test_text_unlike_the_trusted_one_is_rejected(spark):
    clean = [prose(i, 200, 50) for i in range(60)]
    junk = [" ".join(f"{w}%%% |" for w in prose(i, 70, 50).split()) for i in range(60, 70)]
    docs = documents(spark, clean + junk + [None, "short"])
    measured = written(quality_rules.measure(docs), "measured")
    ratios = quality_rules.log_ratios(measured, spark.range(40))
    kept = {r.doc_id for r in quality_rules.judge(measured, ratios).filter("kept").collect()}
    assert kept == set(range(60))
    nobody = quality_rules.log_ratios(measured, spark.range(0))
    assert quality_rules.judge(measured, nobody).filter("kept = base_failed or log_ratio <> 0").count() == 0


def test_trusted_words_in_another_order_are_rejected(spark):
    words = [f"word{i}" for i in range(60)]
    docs = documents(spark, [" ".join(words if i < 40 else words[::-1]) for i in range(50)])
    measured = written(quality_rules.measure(docs), "measured")
    ratios = quality_rules.log_ratios(measured, spark.range(30))
    assert {r.doc_id for r in quality_rules.judge(measured, ratios).filter("kept").collect()} == set(range(40))


def test_clean_text_passes_however_few_texts_are_trusted(spark):
    docs = documents(spark, [prose(i, 120, 3000) for i in range(600)])
    measured = written(quality_rules.measure(docs), "measured")
    for trusted in (400, 40):
        ratios = quality_rules.log_ratios(measured, spark.range(trusted))
        assert quality_rules.judge(measured, ratios).filter("not kept and not base_failed").count() == 0


def test_weak_credentials_count_only_together(spark):
    # All names, keys and addresses are made up for this test.
    texts = ["user: alice\npwd: abcd9", "user: alice\n\npwd: abcd9", "user: alice " + "x " * 150 + "pwd: abcd9",
             "see https://db.example.org/x", "user=bob pin=1234 host=db1.example", 'é😀 token = "abc" secret=abcdef',
             "AKIA" + "A1B2" * 4 + " " + "ab12" * 6, None, ""]
    got = {r.doc_id: (r.base, r.spans) for r in secrets.scan(documents(spark, texts)).collect()}
    kinds = {k: [s.kind for s in v[1]] for k, v in got.items()}
    assert kinds == {0: ["identifier", "secret"], 1: [], 2: ["identifier", "secret"], 3: [], 4: ["identifier", "secret", "endpoint"],
                     5: ["assign"], 6: ["access", "hex"], 7: [], 8: []}
    assert [(s.start, s.end) for s in got[5][0]] == [(17, 30)]
    out = secrets.scan(frame(spark, odd_documents()))
    assert out.count() == len(odd_documents()) and secrets.scan(frame(spark, [])).count() == 0


def test_credentials_with_longer_names_and_special_characters(spark):
    # All names, keys and addresses are made up for this test.
    key = "AKIA" + "A1B2" * 4
    texts = [f"aws_access_key_id = {key}\naws_secret_access_key = wJal/rXUt+nFEMI", "DB_USER=alice\nDB_PASS=abcd9\nDB_HOST=db1.example",
             "login: alice\npassword: P@ss!word9", "dbUser: alice, secretKey: a!b@c", "user: alice\nsecret_token = abcdef",
             f"access_key_id = {key}", "password: P@ss!word9", "monkey: banana user: alice"]
    got = {r.doc_id: [(s.kind, texts[r.doc_id][s.start:s.end]) for s in r.spans] for r in
           secrets.scan(documents(spark, texts)).collect()}
    assert got == {
        0: [("access", key), ("secret", "secret_access_key = wJal/rXUt+nFEMI")],
        1: [("identifier", "USER=alice"), ("secret", "PASS=abcd9"), ("endpoint", "HOST=db1.example")],
        2: [("identifier", "login: alice"), ("secret", "password: P@ss!word9")],
        3: [("identifier", "User: alice"), ("secret", "secretKey: a!b@c")],
        4: [("identifier", "user: alice"), ("assign", "token = abcdef")],
        5: [("access", key)], 6: [], 7: []}


def plain_spans(text: str) -> tuple[list[tuple], list[tuple]]:
    """Telling spans by their definition, and those with the weak ones whose complement is in the same scope."""
    find = lambda kind, pattern, group, least: [(m.start(), secrets.ORDER.index(kind), m.end(), kind) for m in
                                                regex.finditer(pattern, text) if len(m[group]) >= least]
    base = sorted(x for kind, rule in secrets.KINDS.items() for x in find(kind, *rule))
    weak = [x for kind, rule in secrets.WEAK.items() for x in find(kind, *rule)]
    weak = [x for x in weak if x[3] != "secret" or not any(b[0] < x[2] <= b[2] for b in base)]
    breaks = [m.start() for m in regex.finditer(secrets.BLANK_LINE, text)]
    scope = lambda x: sum(b <= x[0] for b in breaks)
    roles = {(scope(x), secrets.ROLE[x[3]]) for x in base + weak}
    needs = {"identifier": {"secret"}, "secret": {"identifier"}, "endpoint": {"identifier", "secret"}}
    return base, sorted(base + [x for x in weak if all((scope(x), r) in roles for r in needs[x[3]])])


def test_secret_spans_match_brute_force(spark, monkeypatch):
    # All credentials are made up for this test.
    monkeypatch.setattr(secrets, "BLOCK", 3)
    rng = random.Random(12)
    parts = ["user=alice", "pass=abcd", "password: hunter2x", "token = ab", "host=db1.example", "AKIA" + "B2C3" * 4, "0af1" * 7,
             "é😀 word", "secret_key=a!b@c", "\n\n", "\n \t\n", "\n", "login: bob", "x" * 300]
    texts = ["".join(rng.choice(parts) + rng.choice([" ", " ", "\n"]) for _ in range(rng.randrange(25))) for _ in range(150)]
    got = {r.doc_id: ([tuple(s) for s in r.base], [tuple(s) for s in r.spans]) for r in
           secrets.scan(documents(spark, texts)).collect()}
    assert got == {i: plain_spans(t) for i, t in enumerate(texts)}


def test_secrets_of_a_very_long_text_take_time_in_proportion(spark):
    # All credentials are made up for this test.
    text = "user=alice\n" + "token = abcdefgh\n" * 60_000 + "pwd=x1y2"
    began = time.perf_counter()
    row = secrets.scan(documents(spark, [text])).select(F.size("base"), F.size("spans")).first()
    assert tuple(row) == (60_000, 60_002) and time.perf_counter() - began < 60


def test_slots_shards_and_places(spark, tmp_path):
    df = frame(spark, odd_documents() + [(1000 + i, prose(i, 30 + i % 50), None, None, None) for i in range(900)])
    out = sharding.shard_documents(df, str(tmp_path / "map"), shards=6).collect()
    places, sizes = {}, {}
    for r in out:
        places.setdefault(r.shard, []).append(r.place)
        sizes[r.shard] = sizes.get(r.shard, 0) + r.size
    assert all(sorted(p) == list(range(len(p))) for p in places.values())
    assert {(r.doc_id, r.size, r.text_crc32) for r in out} == {
        (d, len((t or "").encode()) + 8, zlib.crc32((t or "").encode())) for d, t, *_ in
        ((r.doc_id, r.text) for r in df.collect())}
    assert max(sizes.values()) - min(sizes.values()) <= max(r.size for r in out)


def test_edited_map_moves_few_records(spark, tmp_path):
    folder = str(tmp_path / "map")
    rows = [(i, prose(i, 30 + i % 50), None, None, None) for i in range(1500)]

    def place(n, shards):
        found = sharding.shard_documents(frame(spark, rows[:n]), folder, shards).collect()
        sizes = [sum(r.size for r in found if r.shard == s) for s in range(shards)]
        assert max(sizes) - min(sizes) < 0.02 * sum(sizes) / shards
        return {r.doc_id: r.shard for r in found}

    first = place(1200, 6)
    assert place(1200, 6) == first and sharding.list_dirs(spark, folder) == ["version=1"]
    grown = place(1500, 6)
    assert sum(grown[i] != first[i] for i in first) < 0.1 * len(first)
    wider = place(1500, 7)
    assert sum(wider[i] != grown[i] for i in grown) < 0.25 * len(grown)
    assert sharding.list_dirs(spark, folder) == ["version=1", "version=2", "version=3"]


def test_rows_without_an_id_or_sharing_one_spread_over_shards(spark, tmp_path):
    rows = [(None, "same", None, None, None)] * 600 + [(7, prose(i, 40), None, None, None) for i in range(600)]
    out = sharding.shard_documents(frame(spark, rows), str(tmp_path / "map"), shards=4).collect()
    for part in ([r for r in out if r.doc_id is None], [r for r in out if r.doc_id == 7]):
        assert len(part) == 600 and len({r.virtual_slot for r in part}) > 500


def test_decontamination_matches_brute_force(spark):
    rng = random.Random(4)
    items = [("a", prose(900, 20)), ("b", "Short ITEM"), ("c", None), ("d", ""), (None, prose(901, 15)), ("a", prose(902, 13))]
    texts = [t for _, t, *_ in odd_documents()] + ["short, item!", "ashort item", items[0][1][:70]]
    for _ in range(40):
        words = prose(rng.randrange(10**6), rng.randrange(120)).split()
        cut = (items[rng.choice([0, 4, 5])][1]).split()[rng.randrange(4):]
        at = rng.randrange(len(words) + 1)
        texts.append(" ".join(words[:at] + cut + words[at:]))
    split = lambda t: re.findall(r"[0-9a-z\x80-\U0010ffff]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    got = {r.doc_id: r for r in decontaminate.benchmark_overlap(documents(spark, texts), benchmark).collect()}
    for doc, text in enumerate(texts):
        words, hit, names = split(text), set(), set()
        for name, item in items:
            own = split(item)
            for i in range(max(1, len(own) - 12) if own else 0):
                window = own[i:i + 13]
                for at in range(len(words) - len(window) + 1):
                    if words[at:at + len(window)] == window:
                        hit |= set(range(at, at + len(window)))
                        names |= {name}
        r = got[doc]
        assert (r.n_words, r.n_hit, r.items) == (len(words), len(hit), sorted(names - {None}))
        assert r.contaminated == (len(hit) > 0 and 20 * len(hit) >= len(words))
    none = decontaminate.benchmark_overlap(documents(spark, texts), benchmark.limit(0))
    assert none.filter("n_hit > 0").count() == 0 and none.count() == len(texts)


def test_blocks_of_the_benchmark_add_up(spark, monkeypatch):
    items = spark.createDataFrame([(f"i{i}", prose(i, 20)) for i in range(6)], "item_id string, text string")
    shifted = " ".join(prose(0, 20).split()[4:] + prose(1, 20).split()[:9])  # its windows overlap those of two items
    items = items.unionByName(spark.createDataFrame([("shifted", shifted)], items.schema))
    texts = [prose(i, 20) + " and " + prose(i + 1, 20) for i in range(5)] + [prose(0, 20) + " " + prose(1, 20), None, "clean"]
    docs = documents(spark, texts)
    docs = docs.unionByName(docs).unionByName(docs.withColumn("doc_id", F.lit(None).cast(docs.schema["doc_id"].dataType)))
    whole = sorted(map(str, decontaminate.benchmark_overlap(docs, items).collect()))
    monkeypatch.setattr(decontaminate, "BLOCK_WORDS", 40)
    assert sorted(map(str, decontaminate.benchmark_overlap(docs, items).collect())) == whole


def test_classifier_tells_held_out_texts_apart(spark):
    good = [prose(i, 120) for i in range(150)]
    bad = [" ".join(f"{w.upper()}!!" for w in prose(i, 120).split()) for i in range(150, 300)]
    docs = documents(spark, good + bad + [None, ""])
    labels = docs.select("doc_id", (F.col("doc_id") < 150).cast("int").alias("quality")).filter("doc_id % 3 > 0")
    model = quality_classifier.fit(docs, labels)
    scores = {r.doc_id: r.score for r in quality_classifier.score(docs, model).collect()}
    held = [i for i in range(300) if i % 3 == 0]
    assert sum((scores[i] >= 0.5) == (i < 150) for i in held) >= 0.97 * len(held)
    assert all(0 <= x <= 1 for x in scores.values()) and len(scores) == 302
    assert quality_classifier.score(frame(spark, odd_documents()), model).count() == len(odd_documents())


def test_classifier_without_two_classes_gives_the_share_of_good_labels(spark):
    docs = documents(spark, [prose(i, 50) for i in range(8)] + [None])
    for labels, want in ((docs.select("doc_id", F.lit(1).alias("quality")), 0.999),
                         (docs.limit(0).select("doc_id", F.lit(1).alias("quality")), 0.5)):
        model = quality_classifier.fit(docs, labels)
        assert [round(r.score, 6) for r in quality_classifier.score(docs, model).collect()] == [want] * 9
    assert quality_classifier.score(docs.limit(0), model).count() == 0
