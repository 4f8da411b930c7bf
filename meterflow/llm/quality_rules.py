"""Quality rules: plain counts per document, and how much its words resemble trusted text.

The resemblance is a log-likelihood ratio. Runs of one word, or of more if asked
for, are hashed into a fixed number of buckets. Two multinomial distributions
over the buckets are counted: one from the documents marked as trusted, one
from the whole corpus. A document's score is the mean, over its runs, of
log(trusted share / corpus share). Clean text scores near zero or
above, text made of tables, symbols or shouting far below. The mean takes the
length out, so one threshold serves all documents.

All of it is column expressions. A word is a run of characters other than ASCII
white space. A null text has no words. Documents of fewer words than
``Rules.min_words`` fail. Rows that share an id are judged each by its own text.
With no trusted document at all, every ratio is zero and only the plain rules
decide.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterflow.llm.text import small_or_shuffled, words


@dataclass(frozen=True)
class Rules:
    """Limits of the verdict, and how the hashed distributions are counted.

    ``longest_run`` says up to how many neighbouring words are counted together.
    Pairs tell trusted words in a strange order from trusted text.
    ``prior`` and ``min_log_ratio`` belong together. They were chosen on labelled
    texts that were not among the trusted ones, so that no clean text fails
    whether 80 texts are trusted or thousands.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    min_log_ratio: float = -0.2
    buckets: int = 65_536
    prior: float = 3.0
    longest_run: int = 2


def measure(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", rules: Rules = Rules()) -> DataFrame:
    """The plain counts of every row, and ``grams``: the bucket of each of its words and word runs.

    Lambdas refer to columns made by an earlier select; an expression written
    inside one would be worked out again for every element.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    split = docs.select(
        F.col(id_col),
        F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
        words(text).alias("words"))
    hashed = split.select(
        id_col, "n_symbols", "n_dup_lines",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.transform("words", lambda w: F.xxhash64(w)).alias("hashes"))
    counts = [id_col, "n_words", "word_chars", "n_symbols", "n_dup_lines"]
    grams = F.concat("hashes", *[_runs("hashes", n) for n in range(2, rules.longest_run + 1)])
    tripled = hashed.select(
        *counts, _runs("hashes", 3).alias("triples"),
        F.transform(grams, lambda h: F.pmod(h, F.lit(rules.buckets)).cast("int")).alias("grams"))
    placed = tripled.select(*counts, "grams", F.when(
        F.size(F.array_distinct("triples")) < F.size("triples"),
        F.sort_array(F.transform("triples", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))).alias("placed"))
    same = lambda x, y: F.coalesce(x["h"] == y["h"], F.lit(False))
    again = F.filter("placed", lambda x, k: same(x, F.get("placed", k - 1)) | same(x, F.get("placed", k + 1)))
    covered = F.array_distinct(F.flatten(F.transform(again, lambda x: F.array(x["i"], x["i"] + 1, x["i"] + 2))))
    repeated = F.when(F.col("placed").isNotNull(), F.size(covered)).otherwise(0).cast("long")
    return placed.select(*counts, repeated.alias("n_repeat_words"), "grams")


def _runs(hashes: str, length: int) -> Column:
    """Hashes of all runs of ``length`` neighbouring words."""
    starts = F.sequence(F.lit(0), F.size(hashes) - length)
    hashed = F.transform(starts, lambda i: F.xxhash64(*[F.get(hashes, i + k) for k in range(length)]))
    return F.when(F.size(hashes) >= length, hashed).otherwise(F.array().cast("array<bigint>"))


def log_ratios(measured: DataFrame, trusted_ids: DataFrame, id_col: str = "doc_id",
               rules: Rules = Rules()) -> list[float]:
    """For each bucket the log of its share in trusted documents over its share in all.

    Both distributions are counted over every row. The corpus counts are brought
    down to the total of the trusted ones, and ``Rules.prior`` is then added to
    each bucket on either side. So a word says little while too few trusted words
    were counted to expect it among them. ``trusted_ids`` has the ids of trusted documents
    in its first column. The driver gets one number for each bucket, however
    large the corpus.
    """
    trusted = trusted_ids.select(F.col(trusted_ids.columns[0]).alias(id_col)).dropna().distinct()
    marked = measured.select(id_col, "grams").join(
        small_or_shuffled(trusted.withColumn("trusted", F.lit(1))), id_col, "left")
    counts = marked.select("trusted", F.explode("grams").alias("bucket")).groupBy("bucket").agg(
        F.count("*").alias("n"), F.count("trusted").alias("t"))
    rows = counts.collect()
    corpus, target = sum(r.n for r in rows), sum(r.t for r in rows)
    ratios = [0.0] * rules.buckets
    if target:
        for r in rows:
            ratios[r.bucket] = math.log((r.t + rules.prior) / (r.n * target / corpus + rules.prior))
    return ratios


def judge(measured: DataFrame, ratios: list[float], rules: Rules = Rules()) -> DataFrame:
    """The counts, score and verdict of every row made by ``measure``, best read from a written table."""
    weights = F.split(F.lit(",".join(f"{x:.4f}" for x in ratios)), ",").cast("array<double>")
    total = F.aggregate("grams", F.lit(0.0), lambda acc, b: acc + F.get(weights, b))
    scored = measured.withColumn("log_ratio", total / F.greatest(F.lit(1), F.size("grams"))).drop("grams")
    failed = ((F.col("n_words") < rules.min_words)
              | (100 * F.col("n_repeat_words") > rules.max_repeat_percent * F.col("n_words")))
    return scored.withColumn("base_failed", failed).withColumn(
        "kept", ~F.col("base_failed") & (F.col("log_ratio") >= rules.min_log_ratio))
