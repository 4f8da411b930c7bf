"""Fixed phrases of two to four words, found through a weighted graph of overlapping word runs.

The graph is a de Bruijn graph: its nodes are runs of three neighbouring words,
and each run of four is an edge from its first three words to its last three,
weighted by how often it occurs. Only these longest runs are counted in the
texts. All shorter counts follow from them: a run occurs as often as the runs
that continue it by one word, and once more wherever a piece of text ends with
it. Edges that follow each other without any branch are joined to one path, so
that a passage that many texts share is one row.

Two readings of the corpus keep the graph small. The first counts pairs of
words. A pair too rare to be part of any phrase ends the piece there in the
second reading, which changes no count that matters. The pairs that pass are
known to all tasks as a bitmap of fixed size. A rare pair that falls on the bit
of a frequent one costs some work and changes no result.

Phrases stay within pieces, the text between punctuation marks or line breaks,
and are counted apart for each language. A phrase scores by its weakest cut into
two parts: 2,000,000 times its count over the sum of their counts. Phrases that
mostly occur inside one longer phrase are dropped.

Words are known by 64-bit hashes of language and word. A null text is an empty
one, a null language is ``und``. Repeated rows count as often as they occur.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterflow.session import ship_package, written

LONGEST = 4
MIN_COUNT = 30
TOP = 2000
COVERED = (4, 5)  # a phrase goes if a longer one has at least four fifths of its count
RUN = ["a", "b", "c", "d"]  # the words of a run; zeros follow the last
BITS = 1 << 27
CHUNK_WORDS = 1_500_000
BLOCK_BYTES = 1 << 22
KEPT_WORDS, KEPT_BYTES = 400_000, 1 << 25
PIECE_ENDS = bytes.maketrans(b".,;:!?\x0b\x0c\r\t", b"\n" * 9 + b" ")


class Words(dict):
    """Maps the words of one language to hashes from 2 on, an empty string to 0 and the end of a piece to 1."""

    def __init__(self, lang: str):
        import xxhash

        super().__init__({b"": 0, b"\n": 1})
        self.digest, self.seed = xxhash.xxh64_intdigest, xxhash.xxh64_intdigest(lang.encode())
        self.bytes = 0

    def __missing__(self, word: bytes) -> int:
        self.bytes += len(word)
        self[word] = found = max(self.digest(word, self.seed), 2)
        return found

    def of_text(self, text: bytes) -> list[np.ndarray]:
        """The hashes of a text's words in order, with an end after each piece."""
        text, found, at = text.lower().translate(PIECE_ENDS), [], 0  # of bytes: only A-Z change
        while at < len(text):
            end = text.find(b" ", at + BLOCK_BYTES)
            end = len(text) if end < 0 else end
            tokens = text[at:end].replace(b"\n", b" \n ").split(b" ")
            found.append(np.fromiter(map(self.__getitem__, tokens), np.uint64, len(tokens)))
            at = end
        return [*found, np.ones(1, np.uint64)]


def mixed(*words: np.ndarray) -> np.ndarray:
    """One hash for each run of words."""
    total = np.zeros(len(words[0]), np.uint64)
    for w in words:
        total = (total ^ w) * np.uint64(0x9E3779B97F4A7C15)
        total ^= total >> np.uint64(32)
    return total


def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[dict[str, Words], dict[str, int], np.ndarray]]:
    """Word hashes of many texts (lang, text) at a time, with the words seen and the number of words by language."""
    languages, held, size, totals = {}, [], 0, {}
    for batch in batches:
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            words = languages.setdefault(lang, Words(lang))
            marks = [m[m > 0] for m in words.of_text(text.as_py())]
            totals[lang] = totals.get(lang, 0) + sum(int((m > 1).sum()) for m in marks)
            held += marks
            size += sum(map(len, marks))
            if size > CHUNK_WORDS:
                yield languages, totals, np.concatenate(held)
                held, size, totals = [], 0, {}
                held_words = languages.values()
                if sum(map(len, held_words)) > KEPT_WORDS or sum(w.bytes for w in held_words) > KEPT_BYTES:
                    languages = {}
    if held:
        yield languages, totals, np.concatenate(held)


def frequent_pairs(texts: DataFrame, min_count: int) -> np.ndarray:
    """Bitmap of the pairs of neighbouring words that occur ``min_count`` times or more."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, _, x in chunks(batches):
            pairs, n = np.unique(mixed(x[:-1], x[1:])[(x[:-1] > 1) & (x[1:] > 1)], return_counts=True)
            for i in range(0, len(pairs), 100_000):
                yield pa.RecordBatch.from_arrays([pa.array(pairs[i:i + 100_000].view(np.int64)), pa.array(n[i:i + 100_000])],
                                                 names=["pair", "n"])

    often = texts.mapInArrow(counted, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).filter(
        F.col("n") >= min_count)
    bit = F.col("pair").bitwiseAND(F.lit(BITS - 1)) + 1
    rows = often.groupBy(F.bitmap_bucket_number(bit).alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits")).collect()
    bitmap = np.zeros(BITS // 8, np.uint8)
    for row in rows:
        bitmap[(row.bucket - 1) * 4096:row.bucket * 4096] = np.frombuffer(bytes(row.bits), np.uint8)
    return bitmap


def word_runs(texts: DataFrame, pairs: np.ndarray) -> DataFrame:
    """The run of up to four words that begins at each word of ``texts`` (lang, text), with counts ``n`` by task.

    A run is shorter only where its piece ends. Further rows list the words of frequent pairs (``a``, lang, word) and
    the number of words of each language (lang, n).
    """
    bitmap = texts.sparkSession.sparkContext.broadcast(pairs)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows(run, n, lang=None, word=None) -> pa.RecordBatch:
            size, blank = len(n), pa.nulls(len(n), pa.string())
            return pa.RecordBatch.from_arrays(
                [*(pa.array(r.view(np.int64)) for r in run), pa.array(n, pa.int64()), pa.array(lang, pa.string()) if lang else blank,
                 pa.array(word, pa.string()) if word else blank], names=[*RUN, "n", "lang", "word"])

        listed = set()
        for languages, totals, x in chunks(batches):
            bit = mixed(x[:-1], x[1:]) & np.uint64(BITS - 1)
            goes_on = (bitmap.value[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8) & 1).astype(bool)
            goes_on = np.append(goes_on & (x[:-1] > 1) & (x[1:] > 1), [False] * LONGEST)
            run, open_end = [x], np.ones(len(x), bool)
            for k in range(1, LONGEST):
                open_end = open_end & goes_on[k - 1:k - 1 + len(x)]
                run.append(np.where(open_end, np.append(x[k:], np.zeros(k, np.uint64)), np.uint64(0)))
            run = [r[x > 1] for r in run]
            _, first, n = np.unique(mixed(*run), return_index=True, return_counts=True)
            for i in range(0, len(n), 100_000):
                yield rows([r[first[i:i + 100_000]] for r in run], n[i:i + 100_000])
            used = set(np.unique(np.concatenate([run[0][run[1] > 0], run[1]])).tolist()) - listed
            found = [(h, lang, w.decode()) for lang, words in languages.items() for w, h in words.items() if h > 1 and h in used]
            listed |= used
            if found:
                hashes, lang, word = zip(*found)
                hashes = np.array(hashes, np.uint64)
                yield rows([hashes] + [np.zeros_like(hashes)] * 3, np.zeros(len(hashes), np.int64), lang, word)
            none = np.zeros(len(totals), np.uint64)
            yield rows([none] * 4, list(totals.values()), list(totals))

    return texts.mapInArrow(counted, "a long, b long, c long, d long, n long, lang string, word string")


def join_paths(edges: DataFrame) -> DataFrame:
    """(words, n): edges (words, n) joined wherever a node has one way in and one way out, both of the same weight.

    In each round every path names one of the nodes at its ends, by a hash that changes with the round. Two paths that
    name the same node are joined there. Groups are pairs at most, and the longest path takes a number of rounds that
    grows with the logarithm of its length.
    """
    inner = LONGEST - 1
    head, tail = F.slice("words", 1, inner), F.slice("words", -inner, inner)
    lone = lambda node, name: edges.groupBy(node.alias("node")).agg(F.count("*").alias("ways"), F.max("n").alias(name)).filter(
        "ways = 1").drop("ways")
    through = lone(tail, "n_in").join(lone(head, "n_out"), "node").filter("n_in = n_out").select("node")
    begins, ends = through.withColumnRenamed("node", "begin"), through.withColumnRenamed("node", "end")
    ahead = edges.select("words", "n", head.alias("h"), tail.alias("t"))
    paths = written(ahead.join(begins, F.col("h") == F.col("begin"), "left").join(
        ends, F.col("t") == F.col("end"), "left").select("begin", "end", "words", "n"), "paths")
    finished, turn = [], 0
    while True:
        finished.append(paths.filter("begin is null and end is null").select("words", "n"))
        paths = paths.filter("begin is not null or end is not null")
        if paths.isEmpty():
            break
        turn += 1
        named = F.when(F.col("end").isNull() | (F.xxhash64("begin", F.lit(turn)) > F.xxhash64("end", F.lit(turn))),
                       F.coalesce("begin", "end")).otherwise(F.col("end"))
        met = paths.groupBy(named.alias("at")).agg(F.collect_list(F.struct("begin", "end", "words", "n")).alias("p"))
        first = F.when(F.col("p")[0]["end"].eqNullSafe(F.col("at")), F.col("p")[0]).otherwise(F.element_at("p", -1))
        second = F.when(F.col("p")[0]["end"].eqNullSafe(F.col("at")), F.element_at("p", -1)).otherwise(F.col("p")[0])
        met = met.select("at", F.size("p").alias("size"), first.alias("x"), second.alias("y"))
        ring = (F.col("size") == 1) & (F.col("x.begin") == F.col("x.end"))
        paths = written(met.select(
            F.when(~F.coalesce(ring, F.lit(False)), F.col("x.begin")).alias("begin"),
            F.when(~F.coalesce(ring, F.lit(False)), F.col("y.end")).alias("end"),
            F.when(F.col("size") == 1, F.col("x.words")).otherwise(F.concat("x.words", F.slice(
                "y.words", LONGEST, F.size("y.words")))).alias("words"), F.col("x.n").alias("n")), "paths")
    every = finished[0]
    for more in finished[1:]:
        every = every.unionByName(more)
    return every


def parts_of(words: str, shortest: int, longest: Column) -> Column:
    """All neighbouring words of the array column, ``shortest`` to ``longest`` at a time."""
    lengths = F.when(longest >= shortest, F.sequence(F.lit(shortest), longest)).otherwise(F.array().cast("array<int>"))
    return F.flatten(F.transform(lengths, lambda k: F.transform(
        F.sequence(F.lit(1), F.size(words) - k + 1), lambda i: F.slice(words, i, k))))


def frequent_phrases(runs: DataFrame, min_count: int) -> DataFrame:
    """(words, n) of all runs of one to four words that occur ``min_count`` times or more."""
    every = written(runs.groupBy(*RUN).agg(F.sum("n").alias("n")), "run_counts")
    edges = every.filter((F.col(RUN[-1]) != 0) & (F.col("n") >= min_count)).select(F.array(*RUN).alias("words"), "n")
    found = join_paths(edges).select(F.explode(parts_of("words", LONGEST, F.lit(LONGEST))).alias("words"), "n")
    flow = every
    for length in range(LONGEST - 1, 0, -1):
        flow = written(flow.groupBy(*RUN[:length]).agg(F.sum("n").alias("n")), "node_flow")
        found = found.unionByName(flow.filter((F.col(RUN[length - 1]) != 0) & (F.col("n") >= min_count)).select(
            F.array(*RUN[:length]).alias("words"), "n"))
    return written(found, "frequent_phrases")


def scored(found: DataFrame) -> DataFrame:
    """(words, a, l, r, score) of the phrases in ``found`` that are no mere part of a longer one."""
    size = F.size("words")
    longer = found.filter(size > 2).select(F.explode(parts_of("words", 2, size - 1)).alias("words"), "n").groupBy(
        "words").agg(F.max("n").alias("within"))
    kept = found.filter(size > 1).join(longer, "words", "left").filter(
        F.col("within").isNull() | (COVERED[1] * F.col("within") < COVERED[0] * F.col("n")))
    cuts = kept.select("words", F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), size - 1)).alias("k")).select(
        "*", F.slice("words", F.lit(1), F.col("k")).alias("left"),
        F.slice("words", F.col("k") + 1, size - F.col("k")).alias("right"))
    count = lambda side, name: found.select(F.col("words").alias(side), F.col("n").alias(name))
    score = F.expr("(cast(a as decimal(20, 0)) * 2000000) div (cast(l as decimal(20, 0)) + r)")
    return cuts.join(count("left", "l"), "left").join(count("right", "r"), "right").groupBy("words", "a").agg(
        F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")).select("words", "a", "cut.l", "cut.r", "cut.score")


def collocations(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", min_count: int = MIN_COUNT,
                 top: int = TOP) -> DataFrame:
    """Each language's ``top`` phrases: lang, rank, phrase, its count ``a``, those of its parts, all words ``n``, score."""
    texts = docs.select(F.coalesce(F.col(lang_col), F.lit("und")).alias("lang"), F.encode(
        F.coalesce(F.col(text_col), F.lit("")), "UTF-8").alias("text"))
    ship_package(docs.sparkSession)
    runs = written(word_runs(texts, frequent_pairs(texts, min_count)), "word_runs")
    phrases = scored(frequent_phrases(runs.filter("lang is null"), min_count))
    names = runs.filter("word is not null").groupBy(F.col("a").alias("w")).agg(
        F.min("lang").alias("lang"), F.min("word").alias("word"))
    spelled = phrases.select("*", F.posexplode("words").alias("at", "w")).join(names, "w").groupBy("words", "lang").agg(
        F.array_join(F.sort_array(F.collect_list(F.struct("at", "word")))["word"], " ").alias("phrase"),
        *[F.first(c).alias(c) for c in ("a", "l", "r", "score")])
    totals = runs.filter("lang is not null and word is null").groupBy("lang").agg(F.sum("n").alias("n"))
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return spelled.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= top).join(
        totals, "lang").select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score")
