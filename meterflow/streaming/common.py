"""Shared pieces of the streaming jobs."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterflow.session import exists, list_dirs, make_dir


def run_available(queries) -> None:
    """Wait for queries started with ``availableNow`` to drain their input and stop."""
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()


def start_file_sink(df: DataFrame, path: str, checkpoint: str, fmt: str = "parquet", partition_by=None,
                    available_now: bool = True, name: str | None = None, **options):
    """Append ``df`` to a file sink; the sink's log makes each micro-batch land exactly once."""
    w = df.writeStream.format(fmt).option("checkpointLocation", checkpoint).outputMode("append")
    if partition_by:
        w = w.partitionBy(*partition_by)
    for k, v in options.items():
        w = w.option(k, v)
    if name:
        w = w.queryName(name)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")
    return w.start(path)


SNAPSHOT_EVERY = 20


def batch_writer(table: str, keys: list[str] | None = None):
    """A ``foreachBatch`` function writing each micro-batch to ``<table>/batch=<id>/attempt=<uuid>``.

    A batch replayed after a failure writes a new attempt beside the old one;
    readers keep one complete attempt per batch, so replays never double rows.
    With ``keys``, every twentieth batch is followed by ``<table>/upto=<id>``, the
    newest row per key until then, so that readers need few batches besides.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("errorifexists").parquet(f"{table}/batch={batch_id}/attempt={uuid.uuid4().hex[:8]}")
        if keys and (batch_id + 1) % SNAPSHOT_EVERY == 0:
            latest_per_key(batch.sparkSession, table, keys).write.parquet(
                f"{table}/upto={batch_id}/attempt={uuid.uuid4().hex[:8]}")
    return write


def latest_per_key(spark: SparkSession, table: str, keys: list[str]) -> DataFrame:
    """The newest row per key over all batches written by ``batch_writer``."""
    def complete(folder: str) -> list[str]:
        return [f"{table}/{folder}/{a}" for a in list_dirs(spark, f"{table}/{folder}")
                if exists(spark, f"{table}/{folder}/{a}/_SUCCESS")][-1:]

    number = lambda folder: int(folder.split("=")[1])
    folders = list_dirs(spark, table)
    start, parts = -1, []
    for folder in sorted((f for f in folders if f.startswith("upto=")), key=number, reverse=True):
        if snapshot := complete(folder):
            start = number(folder)
            parts.append(spark.read.parquet(*snapshot).withColumn("batch", F.lit(start)))
            break
    finished = [path for f in folders if f.startswith("batch=") and number(f) > start for path in complete(f)]
    if finished:
        parts.append(spark.read.option("basePath", table).parquet(*finished).drop("attempt"))
    if not parts:
        raise FileNotFoundError(f"no finished batch under {table}")
    newest = Window.partitionBy(*keys).orderBy(F.col("batch").desc())
    df = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    return df.withColumn("_r", F.row_number().over(newest)).filter("_r = 1").drop("_r", "batch")


class Commits:
    """Outputs of one stream that become valid together, batch by batch.

    A batch writes each output to a folder of its own name and then the folder
    ``commits/<name>``. Readers take only outputs so named. A batch that stopped
    halfway has no commit and is written again under a new name; one that has a
    commit is not written again.
    """

    def __init__(self, run_folder: str):
        self.root = run_folder

    def names(self, spark: SparkSession) -> list[str]:
        return list_dirs(spark, f"{self.root}/commits")

    def name_for(self, spark: SparkSession, batch_id: int) -> str | None:
        """A new name for the batch's outputs, or none if it was committed before."""
        done = any(name.startswith(f"batch={batch_id}-") for name in self.names(spark))
        return None if done else f"batch={batch_id}-{uuid.uuid4().hex[:8]}"

    def commit(self, spark: SparkSession, name: str) -> None:
        make_dir(spark, f"{self.root}/commits/{name}")

    def read(self, spark: SparkSession, output: str, schema: str, fmt: str = "parquet") -> DataFrame:
        """All valid rows of an output."""
        folder = f"{self.root}/{output}"
        valid = [f"{folder}/{name}" for name in self.names(spark) if exists(spark, f"{folder}/{name}")]
        if not valid:
            return spark.createDataFrame([], schema)
        return spark.read.schema(schema).option("basePath", folder).format(fmt).load(valid).drop("batch")
