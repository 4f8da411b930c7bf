"""Jobs on repaired household days: one trusted row per day, seasonal profiles, and one forecaster for all households."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterflow.operators import calendar as cal
from meterflow.operators import clustering as cl
from meterflow.operators import readings as rd
from meterflow.operators import regression as rg
from meterflow.operators import series as sr
from meterflow.session import job_folder, materialize, written
from meterflow.sources import sinks, tables

KEYS = ["household_id"]
TEST_ROWS, LAGS = 30, 7
CALIBRATION_ROWS, COVERED_ROWS = 60, 57  # a band covers 95% of the errors it is measured on
PROFILE_CLUSTERS = 3
MONTHS = [f"m{m}" for m in range(1, 13)]
POOLED_INPUTS = [*[f"lag_{k}" for k in range(LAGS, 0, -1)], "temperature_max", "humidity", "wind_speed", "holiday_ind"]

HOUSEHOLD_DAY_REPAIR_SQL = r"""
WITH r AS (
  SELECT LCLid AS household_id, CAST(try_strptime(day, '%Y-%m-%d') AS DATE) AS day,
         TRY_CAST(trim(energy_sum) AS DOUBLE) AS energy_sum, energy_count AS half_hours
  FROM meter_readings
  WHERE length(day) = 10 AND regexp_full_match(day, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
    AND try_strptime(day, '%Y-%m-%d') IS NOT NULL
    AND regexp_full_match(trim(energy_sum), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
    AND LCLid IN (SELECT LCLid FROM households)),
ranked AS (
  SELECT *, count(*) OVER (PARTITION BY household_id, day) - 1 AS extra_rows,
         row_number() OVER (PARTITION BY household_id, day ORDER BY half_hours DESC NULLS LAST, energy_sum DESC) AS nth
  FROM r)
SELECT household_id, day, energy_sum, half_hours, coalesce(half_hours = 48, false) AS complete, extra_rows
FROM ranked WHERE nth = 1
"""


def repaired_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return rd.repair_days(tables.meter_readings(spark, data_dir), tables.households(spark, data_dir))


def household_day_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one trusted row per registered household and day, and the list of days whose rows disagree in energy."""
    folder = job_folder(spark, "household_day_repair")
    sinks.write_snapshot(repaired_days(spark, data_dir), f"{folder}/days")
    days = sinks.read_latest(spark, f"{folder}/days")
    sinks.write_snapshot(days.filter("disagree").select("household_id", "day", "energy_sum", "extra_rows"),
                         f"{folder}/disagreements")
    return days.drop("disagree")


def household_profiles(days: DataFrame) -> DataFrame:
    """Mean energy per household, and each calendar month's mean divided by it; households lacking a month are left out."""
    e = F.col("energy_sum")
    means = days.filter("complete").groupBy(*KEYS).agg(
        F.avg(e).alias("mean_energy"), *[F.avg(F.when(F.month("day") == i, e)).alias(m) for i, m in enumerate(MONTHS, 1)])
    return means.dropna(subset=MONTHS).filter("mean_energy <> 0").select(
        *KEYS, "mean_energy", *[(F.col(m) / F.col("mean_energy")).alias(m) for m in MONTHS])


def household_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group households by the seasonal shape of their use, from flat (0) to the highest in winter (2).

    Also written: the groups' mean shapes, and each group's daily energy per
    reporting household as a dense series to forecast.
    """
    folder = job_folder(spark, "household_profile_clusters")
    days = materialize(repaired_days(spark, data_dir))
    profiles = materialize(household_profiles(days))
    if profiles.isEmpty():
        return profiles.select("household_id", F.lit(None).cast("int").alias("cluster"), "mean_energy", *MONTHS)
    grouped = materialize(cl.cluster_days(profiles, MONTHS, PROFILE_CLUSTERS, out="cluster"))
    sinks.write_snapshot(grouped.groupBy("cluster").agg(*[F.avg(m).alias(m) for m in MONTHS]), f"{folder}/means")
    series = days.filter("complete").join(grouped.select(*KEYS, "cluster"), KEYS).groupBy("cluster", "day").agg(
        F.count(F.lit(1)).alias("households"), F.avg("energy_sum").alias("avg_energy"))
    sinks.write_snapshot(series, f"{folder}/series")
    return grouped.select("household_id", "cluster", "mean_energy", *MONTHS)


def pooled_inputs(days: DataFrame, weather: DataFrame, holidays: DataFrame) -> DataFrame:
    """Complete household days with their seven previous values, weather and holiday.

    Days run from the newest to the oldest, so the previous values are those that follow. The rows are then already in
    the order that splits them from the end, and only three columns are ever sorted.
    """
    framed = sr.lag_features(days.filter("complete").select(*KEYS, "day", "energy_sum"), "energy_sum", n_in=0,
                             n_out=LAGS + 1, keys=KEYS, order=F.desc("day"), lead_prefix="lag_")
    known = cal.clean_weather(weather).select("day", "temperature_max", "humidity", "wind_speed")
    return cal.flag_holidays(cal.join_weather(framed, known, bound_by=weather), holidays)


def pooled_rows(days: DataFrame, weather: DataFrame, holidays: DataFrame) -> DataFrame:
    """``pooled_inputs`` split into train and test rows."""
    return sr.holdout_split(pooled_inputs(days, weather, holidays), TEST_ROWS, keys=KEYS)


def saved_inputs(rows: DataFrame) -> DataFrame:
    """The rows with a role, saved with only what the model takes, in files that several tasks can share."""
    return written(rows.select(*KEYS, "day", "energy_sum", *POOLED_INPUTS, "role"), "pooled_inputs")


def pooled_household_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """One linear model for all households, stored, and its predictions of each one's last thirty days."""
    rows = saved_inputs(pooled_rows(repaired_days(spark, data_dir), tables.weather_days(spark, data_dir),
                                    tables.bank_holidays(spark, data_dir)))
    train, test = rows.filter("role = 'train'"), rows.filter("role = 'test'")
    if train.isEmpty():
        return test.select(*KEYS, "day", F.col("energy_sum").alias("actual"), F.lit(None).cast("double").alias("predicted"))
    assembler, model, _ = rg.fit_pooled(train, POOLED_INPUTS, "energy_sum", cached=False)
    model.save(f"{job_folder(spark, 'pooled_household_forecast')}/linear")
    return rg.predict_pooled(assembler, model, test).select(*KEYS, "day", F.col("energy_sum").alias("actual"), "predicted")


def band_rows(days: DataFrame, weather: DataFrame, holidays: DataFrame) -> DataFrame:
    """``pooled_inputs`` of households with 90 rows or more: the last 30 are test, the 60 before calibration, others train."""
    newest_first = Window.partitionBy(*KEYS).orderBy(F.desc("day"))
    held = TEST_ROWS + CALIBRATION_ROWS
    counted = pooled_inputs(days, weather, holidays).withColumn("from_end", F.row_number().over(newest_first)).withColumn(
        "rows", F.count(F.lit(1)).over(Window.partitionBy(*KEYS)))
    role = F.when(F.col("from_end") <= TEST_ROWS, "test").when(F.col("from_end") <= held, "calibration").otherwise("train")
    return counted.filter(F.col("rows") >= held).withColumn("role", role).drop("from_end", "rows")


def household_forecast_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each household's last thirty days with a forecast, a 95% band as wide as its own past errors, and alerts above it.

    The model is one for all households. It is stored together with each household's half width.
    """
    rows = saved_inputs(band_rows(repaired_days(spark, data_dir), tables.weather_days(spark, data_dir),
                                  tables.bank_holidays(spark, data_dir)))
    train, held = rows.filter("role = 'train'"), rows.filter("role <> 'train'")
    folder = job_folder(spark, "household_forecast_bands")
    if train.isEmpty():
        predicted = held.withColumn("predicted", F.lit(None).cast("double"))
    else:
        assembler, model, _ = rg.fit_pooled(train, POOLED_INPUTS, "energy_sum", cached=False)
        model.save(f"{folder}/linear")
        predicted = rg.predict_pooled(assembler, model, held)
    error = F.when(F.col("role") == "calibration", F.abs(F.col("energy_sum") - F.col("predicted")))
    widths = predicted.groupBy(*KEYS).agg(F.get(F.array_sort(F.collect_list(error)), COVERED_ROWS - 1).alias("half_width"))
    sinks.write_snapshot(widths, f"{folder}/half_widths")
    upper = F.col("predicted") + F.col("half_width")
    return predicted.filter("role = 'test'").join(sinks.read_latest(spark, f"{folder}/half_widths"), KEYS).select(
        *KEYS, "day", F.col("energy_sum").alias("actual"), "predicted",
        (F.col("predicted") - F.col("half_width")).alias("lower"), upper.alias("upper"),
        F.when(F.col("energy_sum") > upper, "HIGH CONSUMPTION").otherwise("NORMAL").alias("alert"))
