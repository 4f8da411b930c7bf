"""Weather and holiday calendar preparation, and the day-keyed joins.

Weather and holidays are keyed by calendar day once de-duplicated, so their
size is bounded by the number of days covered, not by the meter data. That
bound is what makes broadcasting them safe at any data size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.functions.parsing import LOCAL_TZ, is_utc_midnight, utc_day, zoned_day
from meterflow.operators.joins import DAY_TABLE_MAX_ROWS, broadcast_if_small
from meterflow.sources.tables import WEATHER_MEASURES

# Model names of the weather measures, by export name.
MODEL_NAMES = {
    "temperatureMax": "temperature_max",
    "humidity": "humidity",
    "windSpeed": "wind_speed",
    "dewPoint": "dew_point",
    "cloudCover": "cloud_cover",
    "pressure": "pressure",
    "visibility": "visibility",
    "uvIndex": "uv_index",
    "moonPhase": "moon_phase",
}


def distinct_weather(weather: DataFrame) -> DataFrame:
    """Weather rows with exact repeats counted once (rows equal in time are copies)."""
    return weather.dropDuplicates(["time"])


def weather_by_local_day(weather: DataFrame, tz: str = LOCAL_TZ, complete: bool = True) -> DataFrame:
    """Weather keyed by its calendar day in ``tz`` (the stamp is local midnight).

    ``complete`` drops rows with a null in any of the seventeen measures.
    """
    w = distinct_weather(weather)
    if complete:
        w = w.dropna(subset=WEATHER_MEASURES)
    return w.withColumn("day", zoned_day("time", tz))


def weather_by_utc_midnight(weather: DataFrame) -> DataFrame:
    """Weather rows stamped exactly 00:00:00 UTC, keyed by that date; nulls kept.

    Summer-time days are stamped 23:00 UTC the day before and so drop out.
    """
    w = distinct_weather(weather).filter(is_utc_midnight("time"))
    return w.withColumn("day", utc_day("time"))


def clean_weather(weather: DataFrame, tz: str = LOCAL_TZ) -> DataFrame:
    """Complete weather days in model names (text columns dropped)."""
    w = weather_by_local_day(weather, tz, complete=True)
    return w.select("day", *[F.col(k).alias(v) for k, v in MODEL_NAMES.items()])


def holiday_calendar(holidays: DataFrame) -> DataFrame:
    """Distinct (day, trimmed holiday name) pairs, dates taken as given."""
    return holidays.select(
        F.col("bank_holiday").alias("day"),
        F.regexp_replace(F.col("holiday_type"), r"^\s+|\s+$", "").alias("holiday_type"),
    ).distinct()


def holiday_days(holidays: DataFrame) -> DataFrame:
    return holidays.select(F.col("bank_holiday").alias("day")).filter(F.col("day").isNotNull()).distinct()


def flag_holidays(df: DataFrame, holidays: DataFrame, day_col: str = "day") -> DataFrame:
    """Add ``holiday_ind``: 1 when the day is any holiday, else 0.

    The distinct holiday dates are broadcast once their count is checked.
    """
    h = holiday_days(holidays).select(F.col("day").alias("_hday"), F.lit(1).alias("_hit"))
    out = df.join(broadcast_if_small(h, DAY_TABLE_MAX_ROWS, bound_by=holidays), F.col(day_col) == F.col("_hday"),
                  "left")
    return out.withColumn("holiday_ind", F.coalesce(F.col("_hit"), F.lit(0))).drop("_hday", "_hit")


def calendar_features(df: DataFrame, day_col: str = "day") -> DataFrame:
    return df.withColumn("year", F.year(day_col)).withColumn("month", F.month(day_col))


def join_weather(daily: DataFrame, weather_days: DataFrame, how: str = "inner",
                 bound_by: DataFrame | None = None) -> DataFrame:
    """Join a day-keyed table to day-keyed weather, broadcasting the weather once its size is checked.

    ``bound_by`` is the raw weather table the day-keyed one came from; its
    row count bounds the derived table's and is cheaper to check.
    """
    return daily.join(broadcast_if_small(weather_days, DAY_TABLE_MAX_ROWS, bound_by), "day", how)


def weather_join_audit(weather: DataFrame, tz: str = LOCAL_TZ) -> DataFrame:
    """Per distinct weather stamp: local and UTC day, UTC-midnight match and completeness."""
    w = distinct_weather(weather)
    complete = F.lit(True)
    for m in WEATHER_MEASURES:
        complete = complete & F.col(m).isNotNull()
    return w.select(
        "time",
        zoned_day("time", tz).alias("local_day"),
        utc_day("time").alias("utc_day"),
        is_utc_midnight("time").alias("midnight_utc"),
        complete.alias("complete"),
    )
