"""Jobs on all households together, of which some report later, pause or stop."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterflow.operators import calendar as cal
from meterflow.operators import sarimax as sx
from meterflow.operators.factors import fit_factors
from meterflow.operators.joins import DAY_TABLE_MAX_ROWS, broadcast_if_known_small
from meterflow.plans.cohorts import EXOG, WEATHER, weather_groups, with_clusters
from meterflow.plans.households import KEYS, repaired_days
from meterflow.session import job_folder, materialize, written
from meterflow.sources import sinks, tables

MIN_TRAIN_ROWS, TEST_DAYS = 100, 30


def panel_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete household days with energy of zero or more."""
    return written(repaired_days(spark, data_dir).filter("complete AND energy_sum >= 0").select(*KEYS, "day", "energy_sum"),
                   "panel_days")


def day_table(spark: SparkSession, factors: dict[int, float]) -> DataFrame:
    """(day, day_factor), one row a calendar day, with a broadcast hint."""
    epoch = dt.date(1970, 1, 1)
    rows = [(epoch + dt.timedelta(days=at), factor) for at, factor in factors.items()]
    return broadcast_if_known_small(spark.createDataFrame(rows, "day date, day_factor double"), len(rows), DAY_TABLE_MAX_ROWS)


def adjusted_energy(days: DataFrame) -> DataFrame:
    """Mean energy per reporting household each day, and what it would be if all households had reported."""
    households, factors = fit_factors(days)
    mean = households.agg(F.avg("household_factor")).first()[0]
    reporting = households.select(F.explode("days").alias("at")).groupBy("at").agg(F.count(F.lit(1)).alias("households"))
    daily = days.groupBy("day").agg(F.sum("energy_sum").alias("energy")).join(
        reporting.select(F.date_from_unix_date("at").alias("day"), "households"), "day")
    return daily.join(day_table(days.sparkSession, factors), "day").select(
        "day", "households", (F.col("energy") / F.col("households")).alias("avg_energy"),
        (F.col("day_factor") * F.lit(mean)).alias("adjusted_energy"))


def panel_adjusted_energy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily energy per household without the drift that comes from meters being installed over time."""
    return adjusted_energy(panel_days(spark, data_dir))


def filled_days(days: DataFrame) -> DataFrame:
    """Every household's days from its first to its last, the missing ones estimated as household factor times day factor.

    A gap is filled from the row before it, so that no calendar is joined to the households.
    """
    households, factors = fit_factors(days)
    after = F.lead("day").over(Window.partitionBy(*KEYS).orderBy("day"))
    until = F.coalesce(F.date_sub(after, 1), F.col("day"))
    spans = days.join(households.drop("days"), KEYS).withColumn("until", until)
    each = spans.select(*KEYS, "household_factor", F.col("day").alias("known"), "energy_sum",
                        F.explode(F.sequence("day", "until")).alias("day"))
    measured = F.col("day") == F.col("known")
    return each.join(day_table(days.sparkSession, factors), "day", "left").select(
        *KEYS, "day", F.when(measured, F.col("energy_sum")).otherwise(
            F.col("household_factor") * F.col("day_factor")).alias("energy_sum"),
        F.when(measured, "measured").otherwise("estimated").alias("source"))


def household_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write an unbroken daily series for every household, so that lags and seasons counted in rows mean days."""
    table = f"{job_folder(spark, 'household_gap_fill')}/days"
    sinks.write_snapshot(filled_days(panel_days(spark, data_dir)), table)
    return sinks.read_latest(spark, table)


def forecast_days(train: DataFrame, days: list, keys: list[str]) -> DataFrame:
    """(keys, day, forecast, failed) of every series for all ``days``; the last known value where the model can't be fitted."""
    models = written(sx.fit_fleet(train, keys, "energy_sum", EXOG), "household_models")
    listed = F.array(*[F.struct(F.lit(r.day).alias("day"), *[F.lit(float(r[c])).alias(c) for c in EXOG]) for r in days])
    future = models.select(*keys, F.element_at("tail_y", -1).alias("last_value"), F.inline(listed))
    found = sx.forecast_rows(future, models, keys, EXOG).select(
        *keys, "day", F.when(~F.isnan("forecast"), F.col("forecast")).alias("found"))
    return future.join(found, [*keys, "day"], "left").select(
        *keys, "day", F.coalesce("found", "last_value").alias("forecast"), F.col("found").isNull().alias("failed"))


def bottom_up(days: DataFrame, weather: DataFrame, holidays: DataFrame) -> tuple[DataFrame, DataFrame] | None:
    """Forecasts of every household beside its energy, and that of their mean (day, top_down), for the last 30 days.

    Null if no household has enough earlier days.
    """
    known = cal.clean_weather(weather).select("day", *WEATHER)
    rows = written(cal.join_weather(days, known, bound_by=weather).select(*KEYS, "day", "energy_sum", *WEATHER), "weather_days")
    calendar = cal.flag_holidays(rows.select("day", *WEATHER).distinct(), holidays).withColumn("series", F.lit("all"))
    calendar = materialize(calendar.withColumn("from_end", F.row_number().over(Window.orderBy(F.desc("day")))))
    ranges, centres = weather_groups(calendar.filter(F.col("from_end") > TEST_DAYS), ["series"])
    inputs = materialize(with_clusters(calendar, ranges, centres, ["series"]).select("series", "day", "from_end", *EXOG))
    framed = rows.select(*KEYS, "day", "energy_sum").join(
        broadcast_if_known_small(inputs, inputs.count(), DAY_TABLE_MAX_ROWS), "day")
    columns = ["energy_sum", *EXOG]
    series = sx.as_arrays(framed.filter(F.col("from_end") > TEST_DAYS), KEYS, "day", columns)
    train = written(series.filter(F.size("days") >= MIN_TRAIN_ROWS), "household_series")
    if train.isEmpty():
        return None
    test_days = inputs.filter(F.col("from_end") <= TEST_DAYS).collect()
    each = forecast_days(train, test_days, KEYS)
    mean = sx.as_days(train, KEYS, "day", columns).groupBy("day", *EXOG).agg(F.avg("energy_sum").alias("energy_sum")).withColumn(
        "series", F.lit("all"))
    whole = forecast_days(mean, test_days, ["series"]).select("day", F.col("forecast").alias("top_down"))
    actual = framed.filter(F.col("from_end") <= TEST_DAYS).select(*KEYS, "day", F.col("energy_sum").alias("actual"))
    return each.join(actual, [*KEYS, "day"], "left"), whole


def bottom_up_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean consumption of the last 30 days, forecast household by household and from the mean series.

    What does it cost to forecast only the mean? Every household's forecast is written, and the list of those whose
    model could not be fitted.
    """
    days = repaired_days(spark, data_dir).filter("complete").select(*KEYS, "day", "energy_sum")
    found = bottom_up(days, tables.weather_days(spark, data_dir), tables.bank_holidays(spark, data_dir))
    if found is None:
        return spark.createDataFrame([], "day date, households long, actual double, bottom_up double, top_down double")
    each, whole = found
    folder = job_folder(spark, "bottom_up_forecast")
    sinks.write_snapshot(each, f"{folder}/forecasts")
    each = sinks.read_latest(spark, f"{folder}/forecasts")
    sinks.write_snapshot(each.filter("failed").select(*KEYS).distinct(), f"{folder}/failed_fits")
    return each.filter(F.col("actual").isNotNull()).groupBy("day").agg(
        F.count(F.lit(1)).alias("households"), F.avg("actual").alias("actual"), F.avg("forecast").alias("bottom_up")).join(
        F.broadcast(whole), "day")
