"""Preparation jobs: meter export to clean readings and daily tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.operators import calendar as cal
from meterflow.operators import readings as rd
from meterflow.operators import stats
from meterflow.session import job_folder
from meterflow.sources import sinks, tables

# Day validity and energy parsing, shared by the reference SQL below.
_VALID_READINGS_SQL = r"""
  SELECT LCLid AS household_id,
         CAST(try_strptime(day, '%Y-%m-%d') AS DATE) AS day,
         CASE WHEN regexp_full_match(trim(energy_sum), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
              THEN TRY_CAST(trim(energy_sum) AS DOUBLE) END AS energy_sum,
         block_id
  FROM meter_readings
  WHERE length(day) = 10 AND regexp_full_match(day, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
    AND try_strptime(day, '%Y-%m-%d') IS NOT NULL
"""

CLEAN_READINGS_SQL = _VALID_READINGS_SQL

DAILY_ENERGY_PER_HOUSEHOLD_SQL = f"""
WITH r AS ({_VALID_READINGS_SQL})
SELECT day, coalesce(sum(energy_sum), 0) AS energy_sum, count(DISTINCT household_id) AS households,
       coalesce(sum(energy_sum), 0) / count(DISTINCT household_id) AS avg_energy
FROM r GROUP BY day
"""

DAILY_ENERGY_PER_READING_SQL = f"""
WITH r AS ({_VALID_READINGS_SQL})
SELECT day, coalesce(sum(energy_sum), 0) AS energy_sum, count(*) AS readings,
       coalesce(sum(energy_sum), 0) / count(*) AS avg_energy
FROM r GROUP BY day
"""

HOUSEHOLDS_PER_DAY_SQL = f"""
WITH r AS ({_VALID_READINGS_SQL})
SELECT day, count(DISTINCT household_id) AS households FROM r GROUP BY day
"""

READING_COVERAGE_SQL = f"""
WITH r AS ({_VALID_READINGS_SQL})
SELECT (SELECT count(*) FROM meter_readings) AS rows,
       count(*) AS valid_rows, count(energy_sum) AS energy_rows,
       count(DISTINCT household_id) AS households, min(day) AS first_day, max(day) AS last_day
FROM r
"""

_WEATHER_LOCAL_SQL = """
  SELECT DISTINCT * EXCLUDE (icon, precipType, summary),
         CAST(timezone('Europe/London', time) AS DATE) AS day
  FROM weather_days
"""

_COMPLETE_WEATHER_WHERE = " AND ".join(f"{m} IS NOT NULL" for m in tables.WEATHER_MEASURES)

WEATHER_DAILY_CLEAN_SQL = f"""
SELECT day, temperatureMax AS temperature_max, humidity, windSpeed AS wind_speed, dewPoint AS dew_point,
       cloudCover AS cloud_cover, pressure, visibility, uvIndex AS uv_index, moonPhase AS moon_phase
FROM ({_WEATHER_LOCAL_SQL}) w WHERE {_COMPLETE_WEATHER_WHERE}
"""

HOLIDAY_CALENDAR_SQL = r"""
SELECT DISTINCT bank_holiday AS day, regexp_replace(holiday_type, '^\s+|\s+$', '', 'g') AS holiday_type
FROM bank_holidays
"""

HOUSEHOLD_DAILY_FEATURES_SQL = f"""
WITH r AS ({_VALID_READINGS_SQL}),
hd AS (SELECT household_id, day, count(*) AS readings, sum(energy_sum) AS energy_sum FROM r GROUP BY 1, 2),
w AS ({_WEATHER_LOCAL_SQL})
SELECT hd.household_id, hd.day, hd.readings, hd.energy_sum, w.temperatureMax AS temperature_max,
       w.humidity, w.windSpeed AS wind_speed,
       CASE WHEN hd.day IN (SELECT bank_holiday FROM bank_holidays) THEN 1 ELSE 0 END AS holiday_ind,
       year(hd.day) AS year, month(hd.day) AS month
FROM hd JOIN w ON hd.day = w.day
"""

_MODELLING_DAYS_SQL = f"""
  SELECT d.day, d.avg_energy, w.*
  FROM ({DAILY_ENERGY_PER_HOUSEHOLD_SQL}) d
  JOIN (SELECT * EXCLUDE (day), day AS wday FROM ({_WEATHER_LOCAL_SQL}) x WHERE {_COMPLETE_WEATHER_WHERE}) w
    ON d.day = w.wday
"""

# The nine weather measures the correlation matrix uses, beside the target.
CORRELATION_VARIABLES = ["avg_energy", "temperatureMax", "dewPoint", "cloudCover", "windSpeed", "pressure",
                         "visibility", "humidity", "uvIndex", "moonPhase"]
# The eight measures paired with energy in the long response table.
RESPONSE_MEASURES = ["temperatureMax", "temperatureMin", "dewPoint", "humidity", "cloudCover", "visibility",
                     "windSpeed", "uvIndex"]

WEATHER_RESPONSE_LONG_SQL = f"""
WITH j AS ({_MODELLING_DAYS_SQL})
UNPIVOT (SELECT day, avg_energy, {", ".join(RESPONSE_MEASURES)} FROM j)
ON {", ".join(RESPONSE_MEASURES)} INTO NAME measure VALUE value
"""

ENERGY_DESCRIBE_SQL = f"""
WITH d AS ({DAILY_ENERGY_PER_HOUSEHOLD_SQL}),
w AS (SELECT DISTINCT * FROM weather_days),
l AS (
  SELECT 'avg_energy' AS measure, avg_energy AS value FROM d
  UNION ALL SELECT 'temperatureMax', temperatureMax FROM w
  UNION ALL SELECT 'humidity', humidity FROM w
  UNION ALL SELECT 'windSpeed', windSpeed FROM w)
SELECT measure, count(value) AS count, avg(value) AS mean, stddev_samp(value) AS std, min(value) AS min,
       quantile_cont(value, 0.25) AS q25, quantile_cont(value, 0.5) AS q50, quantile_cont(value, 0.75) AS q75,
       max(value) AS max
FROM l WHERE value IS NOT NULL GROUP BY measure
"""

WEATHER_ENERGY_CORRELATION_SQL = f"""
WITH j AS ({_MODELLING_DAYS_SQL}),
v AS (SELECT * FROM (VALUES {", ".join(f"('{c}', {i})" for i, c in enumerate(CORRELATION_VARIABLES))}) t(name, i)),
l AS (UNPIVOT (SELECT day, {", ".join(f"CAST({c} AS DOUBLE) AS {c}" for c in CORRELATION_VARIABLES)} FROM j)
      ON {", ".join(CORRELATION_VARIABLES)} INTO NAME name VALUE val),
p AS (SELECT a.name AS x, b.name AS y, a.val AS xv, b.val AS yv FROM l a JOIN l b ON a.day = b.day)
SELECT x, y,
       CASE WHEN regr_sxx(yv, xv) > 0 AND regr_syy(yv, xv) > 0
            THEN CASE WHEN x = y THEN 1.0 ELSE regr_sxy(yv, xv) / sqrt(regr_sxx(yv, xv) * regr_syy(yv, xv)) END
       END AS r
FROM p GROUP BY x, y
"""

COHORT_DAILY_ENERGY_SQL = f"""
WITH r AS ({_VALID_READINGS_SQL})
SELECT lower(trim(h.Acorn_grouped)) AS acorn_group, h.stdorToU AS tariff, r.day,
       coalesce(sum(r.energy_sum), 0) AS energy_sum, count(DISTINCT r.household_id) AS households,
       coalesce(sum(r.energy_sum), 0) / count(DISTINCT r.household_id) AS avg_energy
FROM r JOIN households h ON r.household_id = h.LCLid
GROUP BY 1, 2, 3
"""

COHORT_TEMPERATURE_SENSITIVITY_SQL = f"""
WITH c AS ({COHORT_DAILY_ENERGY_SQL}),
w AS ({_WEATHER_LOCAL_SQL})
SELECT acorn_group, tariff, count(*) AS days,
       CASE WHEN regr_sxx(avg_energy, temperatureMax) > 0 AND regr_syy(avg_energy, temperatureMax) > 0
            THEN regr_sxy(avg_energy, temperatureMax)
                 / sqrt(regr_sxx(avg_energy, temperatureMax) * regr_syy(avg_energy, temperatureMax)) END AS r,
       CASE WHEN regr_sxx(avg_energy, temperatureMax) > 0
            THEN regr_sxy(avg_energy, temperatureMax) / regr_sxx(avg_energy, temperatureMax) END AS slope
FROM c JOIN w ON c.day = w.day
WHERE w.temperatureMax IS NOT NULL
GROUP BY 1, 2
"""

WEATHER_JOIN_AUDIT_SQL = f"""
SELECT DISTINCT time, CAST(timezone('Europe/London', time) AS DATE) AS local_day,
       CAST(timezone('UTC', time) AS DATE) AS utc_day,
       epoch_us(time) % 86400000000 = 0 AS midnight_utc,
       ({_COMPLETE_WEATHER_WHERE}) AS complete
FROM weather_days
"""

HOUSEHOLD_ENERGY_PROFILE_SQL = f"""
WITH r AS ({_VALID_READINGS_SQL}),
s AS (SELECT household_id, day, sum(energy_sum) AS value FROM r GROUP BY 1, 2 HAVING count(energy_sum) > 0)
SELECT household_id, count(*) AS days, avg(value) AS mean, stddev_samp(value) AS std, min(value) AS min,
       quantile_cont(value, 0.5) AS median, max(value) AS max, count(*) FILTER (WHERE value = 0) AS zero_days
FROM s GROUP BY household_id
"""


def meter_block_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the meter export in one pass, quarantining rejects, and return the clean readings table.

    Every row is written once, to a snapshot partitioned by ``outcome``
    (clean or quarantine); the clean table is the clean partition read back.
    """
    raw = tables.meter_readings(spark, data_dir)
    return ingest_readings(spark, raw, f"{job_folder(spark, 'meter_block_ingest')}/ingested")


def ingest_readings(spark: SparkSession, raw: DataFrame, table: str) -> DataFrame:
    tagged = rd.tag_readings(raw).withColumn(
        "outcome", F.when(F.col("day").isNull(), F.lit("quarantine")).otherwise(F.lit("clean")))
    sinks.write_snapshot(tagged.select(*rd.READING_COLUMNS, "day_text", "energy_text", "reject_reason", "outcome"),
                         table, partition_by=["outcome"])
    return sinks.read_latest(spark, table).filter(F.col("outcome") == "clean").select(*rd.READING_COLUMNS)


def quarantined_readings(spark: SparkSession, table: str) -> DataFrame:
    """Rejected rows of an ingest snapshot with their original text and the reason."""
    q = sinks.read_latest(spark, table).filter(F.col("outcome") == "quarantine")
    return q.select("household_id", F.col("day_text").alias("day"), F.col("energy_text").alias("energy_sum"),
                    "block_id", "reject_reason")


def clean_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return rd.clean_readings(tables.meter_readings(spark, data_dir))


def households_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct households with a valid reading on each day (ids compared exactly, the placeholder id counted once)."""
    return rd.households_per_day(clean_readings(spark, data_dir))


def daily_energy_per_household(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily energy total, distinct reporting households and energy per household: the modelling target."""
    return rd.daily_energy(clean_readings(spark, data_dir), per="household")


def daily_energy_per_reading(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily energy total, valid reading rows and energy per row, the alternative target that counts repeats."""
    return rd.daily_energy(clean_readings(spark, data_dir), per="reading")


def reading_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of the export is usable: all rows, rows with a valid day, parsed energies, households, first and last day."""
    return rd.coverage(tables.meter_readings(spark, data_dir))


def approx_households_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """HyperLogLog estimate of distinct reporting households per day, mergeable across the fleet."""
    return rd.approx_households_per_day(clean_readings(spark, data_dir))


def approx_energy_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles of parsed daily readings per month, from mergeable quantile sketches."""
    return rd.monthly_energy_quantiles(clean_readings(spark, data_dir))


def household_energy_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per household: days, mean, sample deviation, extremes, median and vacant (zero) days of its daily series."""
    return rd.household_profile(clean_readings(spark, data_dir))


def weather_daily_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete weather days keyed by their London calendar day, copies removed, measures in model names."""
    return cal.clean_weather(tables.weather_days(spark, data_dir))


def holiday_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct dated holidays with names trimmed of surrounding white space; dates are taken as given."""
    return cal.holiday_calendar(tables.bank_holidays(spark, data_dir))


def weather_join_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per weather stamp: London and UTC day, whether it sits on UTC midnight and whether it is complete."""
    return cal.weather_join_audit(tables.weather_days(spark, data_dir))


def household_daily_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per household and day: readings, energy and that day's weather, holiday and calendar."""
    hd = rd.household_days(clean_readings(spark, data_dir))
    raw_weather = tables.weather_days(spark, data_dir)
    weather = cal.weather_by_local_day(raw_weather, complete=False).select(
        "day", F.col("temperatureMax").alias("temperature_max"), "humidity", F.col("windSpeed").alias("wind_speed"))
    out = cal.join_weather(hd, weather, bound_by=raw_weather)
    out = cal.flag_holidays(out, tables.bank_holidays(spark, data_dir))
    out = cal.calendar_features(out)
    return out.select("household_id", "day", "readings", "energy_sum", "temperature_max", "humidity", "wind_speed",
                      "holiday_ind", "year", "month")


def modelling_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily energy per household joined to that day's complete weather (London dates)."""
    from meterflow.operators.daily import modelling_days as days_of
    return days_of(clean_readings(spark, data_dir), tables.weather_days(spark, data_dir))


def weather_response_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each modelling day's energy per household beside eight weather measures, one row per day and measure."""
    j = modelling_days(spark, data_dir)
    return (j.select("day", "avg_energy", *[F.col(m).cast("double") for m in RESPONSE_MEASURES])
            .unpivot(["day", "avg_energy"], RESPONSE_MEASURES, "measure", "value"))


def weather_energy_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlations between daily energy per household and nine weather measures, every ordered pair."""
    return stats.correlation_matrix(modelling_days(spark, data_dir), CORRELATION_VARIABLES)


def energy_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, sample deviation, extremes and interpolated quartiles of daily energy and three weather measures."""
    daily = rd.daily_energy(clean_readings(spark, data_dir), per="household")
    weather = cal.distinct_weather(tables.weather_days(spark, data_dir))
    long = stats.long_values(daily, ["avg_energy"]).unionByName(
        stats.long_values(weather, ["temperatureMax", "humidity", "windSpeed"]))
    return stats.describe(long)


def cohort_daily_energy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily energy per reporting household for each acorn group and tariff, from households in the register."""
    return rd.cohort_daily_energy(clean_readings(spark, data_dir), tables.households(spark, data_dir))


def cohort_temperature_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlation and least-squares slope of each cohort's daily energy on maximum temperature."""
    cohort = cohort_daily_energy(spark, data_dir)
    raw_weather = tables.weather_days(spark, data_dir)
    weather = cal.weather_by_local_day(raw_weather, complete=False).select("day", "temperatureMax")
    joined = cal.join_weather(cohort, weather, bound_by=raw_weather)
    return stats.linear_sensitivity(joined, "temperatureMax", "avg_energy", ("acorn_group", "tariff"))


HOUSEHOLD_TEMPERATURE_SENSITIVITY_SQL = f"""
WITH f AS ({HOUSEHOLD_DAILY_FEATURES_SQL})
SELECT household_id, count(*) AS days,
       CASE WHEN regr_sxx(energy_sum, temperature_max) > 0 AND regr_syy(energy_sum, temperature_max) > 0
            THEN regr_sxy(energy_sum, temperature_max)
                 / sqrt(regr_sxx(energy_sum, temperature_max) * regr_syy(energy_sum, temperature_max)) END AS r,
       CASE WHEN regr_sxx(energy_sum, temperature_max) > 0
            THEN regr_sxy(energy_sum, temperature_max) / regr_sxx(energy_sum, temperature_max) END AS slope
FROM f WHERE energy_sum IS NOT NULL AND temperature_max IS NOT NULL
GROUP BY household_id
"""


def household_temperature_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per household: days, correlation and least-squares slope (kWh per °C) of daily energy on maximum temperature.

    The fleet version of the cohort sensitivity: which households heat with
    electricity (strongly negative slope) and which barely react. One
    aggregation pass per household over the household daily features.
    """
    f = household_daily_features(spark, data_dir).filter(F.col("energy_sum").isNotNull())
    return stats.linear_sensitivity(f, "temperature_max", "energy_sum", ("household_id",))


HOUSEHOLD_HOLIDAY_EFFECT_SQL = f"""
WITH f AS ({HOUSEHOLD_DAILY_FEATURES_SQL})
SELECT household_id,
       count(*) FILTER (WHERE holiday_ind = 1) AS holiday_days,
       count(*) FILTER (WHERE holiday_ind = 0) AS ordinary_days,
       avg(energy_sum) FILTER (WHERE holiday_ind = 1) AS holiday_mean,
       avg(energy_sum) FILTER (WHERE holiday_ind = 0) AS ordinary_mean,
       CASE WHEN avg(energy_sum) FILTER (WHERE holiday_ind = 0) <> 0
            THEN avg(energy_sum) FILTER (WHERE holiday_ind = 1) / avg(energy_sum) FILTER (WHERE holiday_ind = 0)
       END AS ratio
FROM f WHERE energy_sum IS NOT NULL GROUP BY household_id
"""


def household_holiday_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per household: mean daily energy on holidays and on ordinary days, and their ratio.

    Sets the fallback rules' fixed 20% holiday cut against what each household
    actually does; a ratio below 1 means less use on holidays.
    """
    f = household_daily_features(spark, data_dir).filter(F.col("energy_sum").isNotNull())
    hol, ordinary = F.col("holiday_ind") == 1, F.col("holiday_ind") == 0
    out = f.groupBy("household_id").agg(
        F.count(F.when(hol, 1)).alias("holiday_days"), F.count(F.when(ordinary, 1)).alias("ordinary_days"),
        F.avg(F.when(hol, F.col("energy_sum"))).alias("holiday_mean"),
        F.avg(F.when(ordinary, F.col("energy_sum"))).alias("ordinary_mean"))
    return out.withColumn("ratio", F.try_divide(F.col("holiday_mean"), F.col("ordinary_mean")))
