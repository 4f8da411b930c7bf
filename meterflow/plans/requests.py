"""What-if scenario scoring and multi-day forecast requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterflow.functions import rules
from meterflow.functions.parsing import utc_text
from meterflow.session import job_folder
from meterflow.sources import sinks, tables

DEFAULT_HORIZON, MAX_HORIZON = 3, 7

_RULE = """least(25.0, greatest(5.0, (11.0 + CASE code WHEN 0 THEN -2.5 WHEN 1 THEN 0.0 WHEN 2 THEN 0.8
       WHEN 3 THEN 1.5 WHEN 4 THEN 3.0 ELSE 0.0 END) * CASE WHEN coalesce(is_holiday, false) THEN 0.8 ELSE 1.0 END))"""

_SCENARIOS_SQL = f"""
  SELECT *, {_RULE} AS prediction FROM (
    SELECT DISTINCT ON (scenario_id) *, coalesce(weather_cluster, 1) AS code FROM scenarios) s
"""

SCENARIO_SCORING_SQL = f"""
SELECT scenario_id, submitted_at, temperature, humidity, wind_speed, is_holiday, weather_cluster,
       CASE code WHEN 0 THEN 'Clear/Sunny' WHEN 1 THEN 'Partly Cloudy' WHEN 2 THEN 'Cloudy' WHEN 3 THEN 'Rainy'
                 WHEN 4 THEN 'Cold/Snowy' ELSE 'Unknown' END AS weather_label,
       prediction, prediction * (1 - 1.96 * 0.10) AS lower_bound, prediction * (1 + 1.96 * 0.10) AS upper_bound
FROM ({_SCENARIOS_SQL}) s
"""

WEATHER_LABELS_SQL = """
SELECT weather_cluster AS code,
       CASE weather_cluster WHEN 0 THEN 'Clear/Sunny' WHEN 1 THEN 'Partly Cloudy' WHEN 2 THEN 'Cloudy'
            WHEN 3 THEN 'Rainy' WHEN 4 THEN 'Cold/Snowy' ELSE 'Unknown' END AS label,
       CASE weather_cluster WHEN 0 THEN 'Clear' WHEN 1 THEN 'Partly Cloudy' WHEN 2 THEN 'Cloudy'
            WHEN 3 THEN 'Rainy' WHEN 4 THEN 'Cold' ELSE 'Unknown' END AS short_label,
       count(DISTINCT scenario_id) AS scenarios
FROM scenarios GROUP BY weather_cluster
"""

HORIZON_FORECAST_SQL = """
SELECT request_id, series_id, CAST(step AS INTEGER) AS step, CAST(origin + CAST(step AS INTEGER) AS DATE) AS date,
       11.0 AS predicted_energy, 11.0 * (1 - 1.96 * 0.15) AS lower_bound, 11.0 * (1 + 1.96 * 0.15) AS upper_bound
FROM (SELECT DISTINCT ON (request_id) request_id, series_id, origin, coalesce(days, 3) AS days
      FROM forecast_requests) r, LATERAL generate_series(1, r.days) g(step)
WHERE r.days BETWEEN 1 AND 7
"""

FORECAST_SUMMARY_SQL = f"""
SELECT request_id, CAST(count(*) AS INTEGER) AS days, sum(predicted_energy) AS total,
       sum(predicted_energy) / count(*) AS mean, max(predicted_energy) AS peak, min(predicted_energy) AS lowest
FROM ({HORIZON_FORECAST_SQL}) f GROUP BY request_id
"""

SCENARIO_REPORT_SQL = f"""
SELECT scenario_id, strftime(timezone('UTC', submitted_at), '%Y-%m-%d') AS date,
       strftime(timezone('UTC', submitted_at), '%H:%M:%S') AS time,
       CAST(round(CAST(temperature AS DECIMAL(38, 12)), 1) AS DECIMAL(38, 1)) || '°C' AS temperature,
       CAST(round(CAST(humidity AS DECIMAL(38, 12)), 0) AS DECIMAL(38, 0)) || '%' AS humidity,
       CAST(round(CAST(wind_speed AS DECIMAL(38, 12)), 1) AS DECIMAL(38, 1)) || 'km/h' AS wind,
       CASE WHEN is_holiday THEN 'Yes' ELSE 'No' END AS holiday,
       CASE code WHEN 0 THEN 'Clear' WHEN 1 THEN 'Partly Cloudy' WHEN 2 THEN 'Cloudy' WHEN 3 THEN 'Rainy'
                 WHEN 4 THEN 'Cold' ELSE 'Unknown' END AS weather,
       CAST(round(CAST(prediction AS DECIMAL(38, 12)), 2) AS DECIMAL(38, 2)) || ' kWh' AS prediction,
       CAST(round(CAST(prediction * (1 - 1.96 * 0.10) AS DECIMAL(38, 12)), 2) AS DECIMAL(38, 2)) || ' kWh' AS lower,
       CAST(round(CAST(prediction * (1 + 1.96 * 0.10) AS DECIMAL(38, 12)), 2) AS DECIMAL(38, 2)) || ' kWh' AS upper
FROM ({_SCENARIOS_SQL}) s
"""

FORECAST_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("series_id", T.StringType()),
    T.StructField("step", T.IntegerType()),
    T.StructField("date", T.DateType()),
    T.StructField("predicted_energy", T.DoubleType()),
    T.StructField("lower_bound", T.DoubleType()),
    T.StructField("upper_bound", T.DoubleType()),
])


def score_scenarios(scen: DataFrame) -> DataFrame:
    """Rule prediction with a 10% band for each distinct what-if request."""
    s = scen.dropDuplicates(["scenario_id"])
    code = F.coalesce(F.col("weather_cluster"), F.lit(rules.DEFAULT_WEATHER_CODE))
    s = s.withColumn("_code", code).withColumn("prediction", rules.rule_prediction("_code", F.col("is_holiday")))
    lo, hi = rules.prediction_band("prediction", rules.SCENARIO_REL_ERROR)
    return s.select("scenario_id", "submitted_at", "temperature", "humidity", "wind_speed", "is_holiday",
                    "weather_cluster", rules.weather_label("_code").alias("weather_label"), "prediction",
                    lo.alias("lower_bound"), hi.alias("upper_bound"), "_code")


def scenario_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule prediction with a ten percent band and the weather name for each distinct what-if request."""
    return score_scenarios(tables.scenarios(spark, data_dir)).drop("_code")


def scenario_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The scored what-if log formatted for display: UTC date and clock, units, Yes/No and short weather names."""
    s = score_scenarios(tables.scenarios(spark, data_dir))
    return s.select(
        "scenario_id",
        utc_text("submitted_at", "yyyy-MM-dd").alias("date"),
        utc_text("submitted_at", "HH:mm:ss").alias("time"),
        F.concat(rules.fixed("temperature", 1), F.lit("°C")).alias("temperature"),
        F.concat(rules.fixed("humidity", 0), F.lit("%")).alias("humidity"),
        F.concat(rules.fixed("wind_speed", 1), F.lit("km/h")).alias("wind"),
        F.when(F.coalesce(F.col("is_holiday"), F.lit(False)), F.lit("Yes")).otherwise(F.lit("No")).alias("holiday"),
        rules.weather_label("_code", style="short").alias("weather"),
        F.concat(rules.fixed("prediction", 2), F.lit(" kWh")).alias("prediction"),
        F.concat(rules.fixed("lower_bound", 2), F.lit(" kWh")).alias("lower"),
        F.concat(rules.fixed("upper_bound", 2), F.lit(" kWh")).alias("upper"),
    )


def weather_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long and short names of each weather code asked for in what-if requests, with request counts."""
    s = tables.scenarios(spark, data_dir).dropDuplicates(["scenario_id"])
    counts = s.groupBy(F.col("weather_cluster").alias("code")).agg(F.count(F.lit(1)).alias("scenarios"))
    return counts.select("code", rules.weather_label("code").alias("label"),
                         rules.weather_label("code", style="short").alias("short_label"), "scenarios")


def split_requests(req: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Accepted requests (horizon 1-7 after a null becomes 3) and rejected ones with the reason."""
    r = req.dropDuplicates(["request_id"]).withColumn(
        "horizon", F.coalesce(F.col("days"), F.lit(DEFAULT_HORIZON)))
    ok = F.col("horizon").between(1, MAX_HORIZON)
    rejected = r.filter(~ok).withColumn(
        "reason", F.format_string("horizon %d outside 1 to %d days", F.col("horizon"), F.lit(MAX_HORIZON)))
    return r.filter(ok), rejected


def forecast_rows(accepted: DataFrame) -> DataFrame:
    """One row per accepted request and future day, at code 1 and no holiday, with a 15% band."""
    steps = accepted.select("request_id", "series_id", "origin",
                            F.explode(F.sequence(F.lit(1), F.col("horizon"))).alias("step"))
    pred = rules.rule_prediction(F.lit(rules.DEFAULT_WEATHER_CODE), F.lit(False))
    lo, hi = rules.prediction_band("predicted_energy", rules.FORECAST_REL_ERROR)
    out = steps.select("request_id", "series_id", F.col("step").cast("int"),
                       F.date_add("origin", F.col("step")).alias("date"), pred.alias("predicted_energy"))
    return out.select("*", lo.alias("lower_bound"), hi.alias("upper_bound"))


def horizon_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the forecast as headed CSV and the rejected requests beside it; return the forecast."""
    accepted, rejected = split_requests(tables.forecast_requests(spark, data_dir))
    folder = job_folder(spark, "horizon_forecast")
    sinks.write_snapshot(rejected.select("request_id", "series_id", "origin", "days", "reason"),
                         f"{folder}/rejected")
    sinks.write_csv(forecast_rows(accepted), f"{folder}/forecast")
    return sinks.read_latest(spark, f"{folder}/forecast", fmt="csv", schema=FORECAST_SCHEMA, header="true")


def forecast_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total, mean, peak and lowest predicted energy over each accepted forecast request."""
    accepted, _ = split_requests(tables.forecast_requests(spark, data_dir))
    f = forecast_rows(accepted)
    return f.groupBy("request_id").agg(
        F.count(F.lit(1)).cast("int").alias("days"), F.sum("predicted_energy").alias("total"),
        F.max("predicted_energy").alias("peak"), F.min("predicted_energy").alias("lowest"),
    ).select("request_id", "days", "total", (F.col("total") / F.col("days")).alias("mean"), "peak", "lowest")


def horizon_forecast_sarimax(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast requests answered by each feeder series' own seasonal ARIMA model.

    The model path of the multi-day forecast: for each origin asked for, the
    series is fitted on its rows up to that day (cluster and holiday as
    regressors) and forecast at the default weather code and no holiday. A
    positive forecast is clamped to [5, 25]. Otherwise, or when the series has
    too little history or ends over a month before the origin, the rule value
    answers, and ``source`` says which was used. Bands are 15%.
    """
    from meterflow.operators import replay as rp
    from meterflow.operators import sarimax as sx
    from meterflow.session import materialize
    obs = rp.distinct_observations(tables.observations(spark, data_dir)).withColumn("day", F.to_date("date"))
    series = materialize(obs.select("series_id", "day", "actual_energy",
                                    F.col("weather_cluster").cast("double").alias("weather_cluster"),
                                    F.col("holiday").cast("double").alias("holiday"))
                         .dropna(subset=["actual_energy", "weather_cluster", "holiday"]))
    accepted, _ = split_requests(tables.forecast_requests(spark, data_dir))
    fc = sx.forecast_from_origins(series, accepted, ["series_id"], "actual_energy", ["weather_cluster", "holiday"],
                                  [float(rules.DEFAULT_WEATHER_CODE), 0.0], MAX_HORIZON)
    rows = forecast_rows(accepted).join(fc, ["series_id", "date", "step"], "left")
    use_model = F.col("forecast").isNotNull() & (F.col("forecast") > 0)
    pred = F.when(use_model, rules.clamp_prediction("forecast")).otherwise(F.col("predicted_energy"))
    out = rows.withColumn("source", F.when(use_model, F.lit("model")).otherwise(F.lit("rules")))
    out = out.withColumn("predicted_energy", pred)
    lo, hi = rules.prediction_band("predicted_energy", rules.FORECAST_REL_ERROR)
    return out.select("request_id", "series_id", "step", "date", "predicted_energy", lo.alias("lower_bound"),
                      hi.alias("upper_bound"), "source", F.col("forecast").alias("model_forecast"))
