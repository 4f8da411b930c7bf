"""Upsert export blocks into a stored daily energy table, recomputing only the days they touch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.operators import readings as rd
from meterflow.operators.joins import DAY_TABLE_MAX_ROWS, ID_SET_MAX_ROWS, broadcast_if_known_small, broadcast_if_small
from meterflow.session import job_folder, materialize
from meterflow.sources import sinks, tables

def merge_blocks(spark: SparkSession, raw: DataFrame, store: str, block_ids: list[int]) -> DataFrame:
    """Merge the rows of ``block_ids`` into the daily table under ``store``; returns the new table.

    Blocks merged before are skipped, so a rerun is a no-op. The raw rows of new
    blocks are read once and stored as sums per household and day. A day touched
    by a new block is recomputed from the stored sums of every merged block;
    other days keep their stored row. The register of merged blocks names the
    sums of each run and is written last, so a run that stops halfway leaves
    nothing that counts.
    """
    register_path, table_path = f"{store}/merged_blocks", f"{store}/daily"
    have_register = sinks.latest_snapshot(spark, register_path) is not None
    merged = materialize(sinks.read_latest(spark, register_path) if have_register
                         else spark.createDataFrame([], "block_id long, sums string, daily string"))
    incoming = spark.createDataFrame([(int(b),) for b in sorted(set(block_ids))], "block_id long")
    new = materialize(incoming.join(merged, "block_id", "left_anti"))
    new_count = new.count()
    stored_table = merged.agg(F.max("daily")).first()[0]
    if new_count == 0 and stored_table:
        return spark.read.parquet(stored_table)
    fresh = rd.clean_readings(raw).join(broadcast_if_known_small(new, new_count, ID_SET_MAX_ROWS), "block_id", "left_semi")
    sums = sinks.write_snapshot(rd.household_days(fresh), f"{store}/household_days")
    touched = broadcast_if_small(materialize(spark.read.parquet(sums).select("day").distinct()), DAY_TABLE_MAX_ROWS)
    runs = [r.sums for r in merged.select("sums").distinct().collect()]
    days = spark.read.parquet(*runs, sums).join(touched, "day", "left_semi").groupBy("household_id", "day").agg(
        F.sum("readings").alias("readings"), F.sum("energy_sum").alias("energy_sum"))
    table = rd.energy_per_day(days, per="household")
    if stored_table:
        table = spark.read.parquet(stored_table).join(touched, "day", "left_anti").unionByName(table)
    daily = sinks.write_snapshot(table, table_path)
    register = merged.select("block_id", "sums").unionByName(new.withColumn("sums", F.lit(sums)))
    sinks.write_snapshot(register.withColumn("daily", F.lit(daily)), register_path)
    return spark.read.parquet(daily)


def daily_energy_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge every export block in three runs (the last repeats earlier blocks); return the final table."""
    raw = tables.meter_readings(spark, data_dir)
    blocks = [r["block_id"] for r in raw.select("block_id").distinct().orderBy("block_id").collect()]
    half = len(blocks) // 2
    store = job_folder(spark, "daily_energy_merge")
    merge_blocks(spark, raw, store, blocks[:half])
    merge_blocks(spark, raw, store, blocks[half:])
    return merge_blocks(spark, raw, store, blocks[: max(1, half // 2)])
