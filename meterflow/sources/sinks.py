"""Writers.

Batch tables are written as snapshots: each run writes a new folder
``<table>/snapshot=<run id>`` and readers take the newest complete one. A rerun
therefore replaces the table as seen by readers without deleting anything.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession

from meterflow.session import exists, list_dirs

SNAPSHOT_PREFIX = "snapshot="


def snapshot_id() -> str:
    """Run ids sort by write time."""
    return time.strftime("%Y%m%dT%H%M%S", time.gmtime()) + f"{time.time() % 1:.6f}"[1:] + "-" + uuid.uuid4().hex[:6]


def write_snapshot(df: DataFrame, table: str, fmt: str = "parquet", partition_by: list[str] | None = None,
                   **options) -> str:
    """Write ``df`` as a new snapshot of ``table`` and return the snapshot folder."""
    path = f"{table.rstrip('/')}/{SNAPSHOT_PREFIX}{snapshot_id()}"
    writer = df.write.mode("errorifexists").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    for k, v in options.items():
        writer = writer.option(k, v)
    writer.save(path)
    return path


def latest_snapshot(spark: SparkSession, table: str) -> str | None:
    """Folder of the newest snapshot of ``table`` that finished writing."""
    for name in reversed(list_dirs(spark, table)):
        if name.startswith(SNAPSHOT_PREFIX) and exists(spark, f"{table.rstrip('/')}/{name}/_SUCCESS"):
            return f"{table.rstrip('/')}/{name}"
    return None


def read_latest(spark: SparkSession, table: str, fmt: str = "parquet", schema=None, **options) -> DataFrame:
    path = latest_snapshot(spark, table)
    if path is None:
        raise FileNotFoundError(f"no complete snapshot under {table}")
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.load(path)


def write_csv(df: DataFrame, table: str) -> str:
    """Write a headed CSV snapshot (ISO dates, no index column)."""
    return write_snapshot(df, table, fmt="csv", header="true", dateFormat="yyyy-MM-dd")
