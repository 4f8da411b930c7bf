"""The text operators applied to the tables of a data folder.

Each job takes a session and a folder with one Parquet table per name
(``documents``, ``pages``, ``labels``, ``benchmark``) and works on whole tables
and whole texts.
"""

from __future__ import annotations

import zlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.llm import (collocations as phrases, decontaminate, line_dedup, packing, prefix_tree, quality_classifier, quality_rules, secrets,
                           sharding, simhash, token_records, toxicity, warc)
from meterflow.llm.text import ROW_KEY, with_row_key
from meterflow.session import job_folder, written


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without the passages of three or more lines, and whole shorter texts, that occurred earlier in the corpus."""
    return line_dedup.drop_repeated_lines(_table(spark, data_dir, "documents"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place of every tokenized document, or piece of one, in training sequences of 2,048 tokens."""
    return packing.pack_texts(_table(spark, data_dir, "documents"), with_ids=False)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plain counts, resemblance to trusted text and verdict of every document."""
    return verdicts(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels")).drop(ROW_KEY)


def verdicts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Judge each row of ``docs``, known by its key, with those labelled as good quality for trusted text."""
    measured = written(quality_rules.measure(with_row_key(docs), ROW_KEY).select(f"{ROW_KEY}.id", "*").withColumnRenamed(
        "id", "doc_id"), "quality_counts")
    trusted = labels.filter("quality = 1").select("doc_id")
    return quality_rules.judge(measured, quality_rules.log_ratios(measured, trusted))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document holds secrets, with a digest of the telling spans."""
    found = secrets.scan(_table(spark, data_dir, "documents"))
    count = lambda kind: F.size(F.filter("base", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, secrets.KINDS), F.sha2(_listed("base"), 256).alias("base_sha256"),
                        _listed("spans").alias("spans"))


def _listed(spans: str) -> Column:
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard, and place in it, of every document, for 24 shards of equal bytes.

    Each data folder has a map of its own, so that most documents stay where they are when the folder's corpus grows.
    """
    folder = job_folder(spark, "shard_map", f"{zlib.crc32(data_dir.encode()):08x}")
    placed = sharding.shard_documents(_table(spark, data_dir, "documents"), folder)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
                         F.col("place").alias("slot"), F.lit(None).cast("int").alias("grown_shard"), "virtual_slot")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint of every document and the smallest id of its group of near-duplicates."""
    groups = simhash.near_duplicates(_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document from a classifier that never saw a quarter of the labels."""
    docs, labels = _table(spark, data_dir, "documents"), _table(spark, data_dir, "labels")
    held_out = F.crc32(F.encode(F.col("doc_id").cast("string"), "UTF-8")) % 4 == 2
    model = quality_classifier.fit(docs, labels.filter(~held_out))
    return quality_classifier.score(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document, learned from two thirds of the confirmed toxic ones and all text."""
    docs, labels = _table(spark, data_dir, "documents"), _table(spark, data_dir, "labels")
    held_out = F.crc32(F.encode(F.col("doc_id").cast("string"), "UTF-8")) % 3 == 1
    known = labels.filter(~held_out)
    prior = known.agg(F.avg("toxic")).first()[0] or 0.0
    model = toxicity.fit(docs, known.filter("toxic = 1").select("doc_id"), prior)
    return toxicity.score(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def conversation_prefixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tree of shared beginnings of all conversations, each starting like the first of its hundred.

    Conversation c takes its first turns, none to five by a hash of its id, from conversation c - c % 100.
    """
    own = written(prefix_tree.turn_marks(_table(spark, data_dir, "conversations")), "turn_marks")
    lead = own.filter("id % 100 = 0").select(F.col("id").alias("lead"), F.slice("marks", 1, 5).alias("head"))
    taken = (F.crc32(F.encode(F.col("id").cast("string"), "UTF-8")) % 6).cast("int")
    rebuilt = own.join(lead, F.col("id") - F.col("id") % 100 == F.col("lead"), "left").select("id", F.concat(
        F.slice(F.coalesce("head", F.array().cast("array<string>")), F.lit(1), taken),
        F.slice("marks", taken + 1, F.greatest(F.size("marks"), F.lit(1)))).alias("marks"))
    return prefix_tree.prefix_tree(rebuilt).select(
        F.col("first").alias("conv_id"), F.col("depth").cast("long"), F.col("parent").alias("parent_conv_id"),
        F.col("members").alias("n_convs"), F.col("children").alias("n_children"), F.col("leaves").alias("n_leaves"),
        F.col("saved").alias("saved_tokens"), F.col("ends").alias("ends_sha256"))


def collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 strongest fixed phrases of each language."""
    return phrases.collocations(_table(spark, data_dir, "documents"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages written to web archives, equal ones once, and read back."""
    records = warc.read_archives(warc.write_archives(_table(spark, data_dir, "pages"))).filter("record_type <> 'gap'")
    return records.select(F.col("id").cast("long").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
                          F.col("refers_to").cast("long").alias("refers_to"))


def token_record_checksums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token ids of all documents written as binary records, read back and summed up."""
    files = token_records.write_records(_table(spark, data_dir, "documents"))
    return token_records.read_records(files).withColumnRenamed("id", "doc_id")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document belong to benchmark passages, and of which items."""
    found = decontaminate.benchmark_overlap(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")
