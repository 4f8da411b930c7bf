"""The daily modelling table from DataFrames, in its two profiles.

``per_household``: daily energy per distinct reporting household, weather by
London calendar day with incomplete rows dropped, k-means on min-max scaled
temperature, humidity and wind from one seeded start.

``per_reading``: daily energy per reading row, weather matched on exact UTC
midnight stamps with nulls kept, k-means on the unscaled, mean-filled inputs,
best of ten seeded starts.

Both add the holiday flag and calendar fields and number the clusters 0, 1, 2
by rising mean maximum temperature.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.operators import calendar as cal
from meterflow.operators import clustering as cl
from meterflow.operators import readings as rd
from meterflow.operators import scaling as sc
from meterflow.session import materialize

CLUSTER_INPUTS = ["temperatureMax", "humidity", "windSpeed"]
CLUSTERS = 3
SEED = 42
PER_READING_STARTS = 10
OUTPUT_COLUMNS = ["day", "avg_energy", "temperature_max", "humidity", "wind_speed", "weather_cluster",
                  "holiday_ind", "year", "month"]


def modelling_days(readings: DataFrame, weather: DataFrame) -> DataFrame:
    """Energy per household joined to that day's complete weather (London dates), before clustering."""
    return with_weather(rd.daily_energy(readings, per="household"), weather)


def with_weather(daily: DataFrame, weather: DataFrame) -> DataFrame:
    """Daily energy joined to that day's complete weather."""
    w = cal.weather_by_local_day(weather, complete=True).drop("time", "icon", "precipType", "summary")
    return cal.join_weather(daily.select("day", "avg_energy"), w, bound_by=weather)


def household_features(daily: DataFrame, weather: DataFrame, holidays: DataFrame) -> DataFrame:
    """The ``per_household`` table from daily energy.

    The joined days are saved first: ranges and clusters are fitted on the saved
    rows, so whatever ``daily`` is made from is read once.
    """
    days = materialize(cal.calendar_features(cal.flag_holidays(with_weather(daily, weather), holidays)))
    scaled = sc.minmax_scale(days, sc.fit_minmax(days, CLUSTER_INPUTS), CLUSTER_INPUTS)
    return _finish(cl.cluster_days(scaled, [f"{c}_scaled" for c in CLUSTER_INPUTS], CLUSTERS, [SEED]))


def _finish(df: DataFrame) -> DataFrame:
    return df.select(
        "day", "avg_energy", F.col("temperatureMax").alias("temperature_max"), "humidity",
        F.col("windSpeed").alias("wind_speed"), "weather_cluster", "holiday_ind",
        F.col("year").cast("int"), F.col("month").cast("int"))


def build_daily_features(readings: DataFrame, weather: DataFrame, holidays: DataFrame,
                         profile: str = "per_household") -> DataFrame:
    """The daily modelling table from clean readings, raw weather and the holiday calendar."""
    if profile == "per_household":
        return household_features(rd.daily_energy(readings, per="household"), weather, holidays)
    if profile == "per_reading":
        daily = rd.daily_energy(readings, per="reading").select("day", "avg_energy")
        w = cal.weather_by_utc_midnight(weather).select("day", *CLUSTER_INPUTS)
        days = materialize(
            cal.calendar_features(cal.flag_holidays(cal.join_weather(daily, w, bound_by=weather), holidays)))
        filled = cl.impute_mean(days, CLUSTER_INPUTS)
        clustered = cl.cluster_days(filled, [f"{c}_filled" for c in CLUSTER_INPUTS], CLUSTERS,
                                    [SEED + i for i in range(PER_READING_STARTS)])
        return _finish(clustered)
    raise ValueError(f"unknown profile {profile!r}")
