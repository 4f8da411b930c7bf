"""Streaming daily energy per reporting household.

One streaming aggregation keeps each day's energy, readings and households. A
streaming aggregation can't count distinct values, so households are marked in
bitmaps by the number in their id, 32,768 to a bitmap of 4 KB. State therefore
grows with days and register size, not with readings or pairs. Ids of another
form are kept as a set, apart from the rest. No watermark is set: a row for an old
day still updates that day. The rows that a micro-batch changes are written, and
the daily table adds up the newest row of every day and bitmap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.operators import readings as rd
from meterflow.session import job_folder, new_run_id
from meterflow.sources import tables
from meterflow.streaming.common import batch_writer, latest_per_key, run_available, start_file_sink

NUMBERED_ID = r"^MAC\d{7}$"


def _update_query(df: DataFrame, table: str, checkpoint: str, available_now: bool):
    w = (df.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
         .foreachBatch(batch_writer(table, ["day", "group"])))
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")
    return w.start()


def start_daily_energy(spark: SparkSession, source: str, run_folder: str, available_now: bool = True,
                       max_files_per_trigger: int | None = None) -> list:
    def tagged():
        return rd.tag_readings(tables.read_stream(spark, source, "meter_readings", max_files_per_trigger))

    number = F.when(F.col("household_id").rlike(NUMBERED_ID), F.substring("household_id", 4, 7).cast("long"))
    daily = tagged().filter(F.col("day").isNotNull()).withColumn("number", number).groupBy(
        "day", F.coalesce(F.bitmap_bucket_number("number"), F.lit(-1)).alias("group")).agg(
        F.sum("energy_sum").alias("energy_sum"), F.count(F.lit(1)).alias("readings"),
        F.bitmap_construct_agg(F.bitmap_bit_position("number")).alias("marks"),
        F.collect_set(F.when(F.col("number").isNull(), F.col("household_id"))).alias("others"))
    daily = daily.withColumn("households", F.bitmap_count("marks") + F.size("others")).drop("marks", "others")
    rejects = tagged().filter(F.col("day").isNull()).select(
        "household_id", F.col("day_text").alias("day"), F.col("energy_text").alias("energy_sum"), "block_id",
        "reject_reason")
    return [
        _update_query(daily, f"{run_folder}/daily", f"{run_folder}/_checkpoints/daily", available_now),
        start_file_sink(rejects, f"{run_folder}/quarantine", f"{run_folder}/_checkpoints/quarantine",
                        available_now=available_now),
    ]


def daily_table(spark: SparkSession, run_folder: str) -> DataFrame:
    out = latest_per_key(spark, f"{run_folder}/daily", ["day", "group"]).groupBy("day").agg(
        F.sum("energy_sum").alias("energy_sum"), F.sum("households").alias("households"))
    energy = F.coalesce(F.col("energy_sum"), F.lit(0.0))
    return out.select("day", energy.alias("energy_sum"), "households",
                      F.try_divide(energy, F.col("households")).alias("avg_energy"))


def daily_energy_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily-energy stream over every meter row available now and return the resulting daily table."""
    folder = job_folder(spark, "daily_energy_stream", new_run_id())
    run_available(start_daily_energy(spark, tables.stream_path(data_dir, "meter_readings"), folder))
    return daily_table(spark, folder)
