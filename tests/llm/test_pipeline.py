"""The five stages together, on normal, odd and empty tables."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.rows import documents, frame, odd_documents, prose


def store(spark, folder, docs, benchmark):
    """Write the three tables that the pipeline reads; every tenth document is labelled as good."""
    docs = docs.withColumn("n_chars", F.length("text").cast("long"))
    docs.write.parquet(f"{folder}/documents.parquet")
    docs.filter("doc_id % 10 = 0").select("doc_id", F.lit(1).alias("quality")).write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame(benchmark, "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    return str(folder)


def test_copies_and_benchmark_passages_go_and_clean_documents_stay(spark, tmp_path):
    clean = [prose(i, 150) for i in range(60)]
    item = prose(900, 30)
    texts = [*clean, *clean[:5], f"{prose(901, 100)} {item}", "too short", None]
    folder = store(spark, tmp_path, documents(spark, texts), [("a", item)])
    packed = corpus_pipeline.run(spark, folder)
    # The copies lose all their lines. One text without any stays for all of them, as its end mark alone.
    assert {r.doc_id for r in packed.filter("length > 1").collect()} == set(range(60))
    assert packed.filter("length = 1").count() == 1
    ends = packed.groupBy("sequence_id").agg(F.sum("length").alias("n"), F.max(F.col("offset") + F.col("length")).alias("end"))
    assert ends.filter("n <> end or n > 2048").isEmpty()


@pytest.mark.parametrize("rows", [odd_documents(), []], ids=["odd", "empty"])
def test_odd_and_empty_tables_pass_through(spark, tmp_path, rows):
    folder = store(spark, tmp_path, frame(spark, rows), [("a", None)] if rows else [])
    assert "sequence_id" in corpus_pipeline.run(spark, folder).columns
