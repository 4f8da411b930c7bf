"""Jobs over the replayed daily observation feed of feeder series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterflow.functions import rules
from meterflow.operators import replay as rp
from meterflow.operators import series as sr
from meterflow.sources import tables

KEYS = ("series_id",)

# Defaults of the replay views: the window scored by default, the slice a run
# covers and the history shown beside it.
LAST_N_DAYS = 25
SLICE_START, SLICE_MAX_POINTS = 100, 50
HISTORY_END_INDEX = 60
TEST_ROWS = 30
SUPERVISED_LAGS = 7

_DISTINCT_OBS_SQL = """
  SELECT DISTINCT ON (series_id, "index") *, CAST("date" AS DATE) AS day FROM observations
"""

_RULE_SQL = """
  least(25.0, greatest(5.0, (11.0 + CASE weather_cluster WHEN 0 THEN -2.5 WHEN 1 THEN 0.0 WHEN 2 THEN 0.8
       WHEN 3 THEN 1.5 WHEN 4 THEN 3.0 ELSE 0.0 END) * CASE WHEN holiday = 1 THEN 0.8 ELSE 1.0 END))
"""

SERIES_INDEX_SQL = f"""
SELECT series_id, day, row_number() OVER (PARTITION BY series_id ORDER BY day, "index") - 1 AS position, actual_energy
FROM ({_DISTINCT_OBS_SQL}) o
"""

LAST_N_DAYS_SQL = f"""
SELECT series_id, day AS date, actual_energy FROM ({_DISTINCT_OBS_SQL}) o
QUALIFY row_number() OVER (PARTITION BY series_id ORDER BY day DESC) <= {LAST_N_DAYS}
"""

REPLAY_SLICE_SQL = f"""
SELECT series_id, day AS date, position, actual_energy FROM (
  SELECT *, row_number() OVER (PARTITION BY series_id ORDER BY day) - 1 AS position FROM ({_DISTINCT_OBS_SQL}) o) t
WHERE position >= {SLICE_START} AND position < {SLICE_START + SLICE_MAX_POINTS}
"""

HISTORY_BEFORE_INDEX_SQL = f"""
SELECT series_id, day AS date, position, actual_energy, weather_cluster, holiday FROM (
  SELECT *, row_number() OVER (PARTITION BY series_id ORDER BY day) - 1 AS position FROM ({_DISTINCT_OBS_SQL}) o) t
WHERE position < {HISTORY_END_INDEX}
"""

OBSERVATION_OUTLIER_FILTER_SQL = f"""
SELECT series_id, day AS date, actual_energy FROM ({_DISTINCT_OBS_SQL}) o
WHERE actual_energy BETWEEN 1.0 AND 30.0
"""

RULE_PREDICTIONS_SQL = f"""
SELECT series_id, day AS date, weather_cluster AS code, holiday, {_RULE_SQL} AS prediction
FROM ({_DISTINCT_OBS_SQL}) o
"""

PREDICTION_ERRORS_SQL = f"""
SELECT series_id, date, actual, prediction, error, CAST(sign(error) AS INTEGER) AS sign, abs(error) AS abs_error,
       abs(error) / CASE WHEN actual = 0 THEN 1 ELSE actual END * 100 AS pct_error
FROM (SELECT series_id, day AS date, actual_energy AS actual, {_RULE_SQL} AS prediction,
             actual_energy - {_RULE_SQL} AS error
      FROM ({_DISTINCT_OBS_SQL}) o WHERE actual_energy IS NOT NULL) t
"""

CONSUMPTION_ALERTS_SQL = f"""
SELECT series_id, day AS date, actual_energy,
       CASE WHEN actual_energy > 12.0 THEN 'HIGH CONSUMPTION' ELSE 'NORMAL' END AS alert,
       CAST(round(CAST(CAST(actual_energy AS VARCHAR) AS DECIMAL(38, 12)), 2) AS DOUBLE) AS sent,
       CASE WHEN round(CAST(CAST(actual_energy AS VARCHAR) AS DECIMAL(38, 12)), 2) > 12.0
            THEN 'HIGH CONSUMPTION' ELSE 'NORMAL' END AS device_alert
FROM ({_DISTINCT_OBS_SQL}) o WHERE actual_energy IS NOT NULL
"""

SUPERVISED_FRAME_SQL = f"""
SELECT * FROM (
  SELECT series_id, day AS date, weather_cluster, holiday,
         {", ".join(f"lag(actual_energy, {k}) OVER w AS lag_{k}" for k in range(SUPERVISED_LAGS, 0, -1))},
         actual_energy AS target, row_number() OVER w AS pos
  FROM ({_DISTINCT_OBS_SQL}) o
  WINDOW w AS (PARTITION BY series_id ORDER BY day)) t
WHERE pos > {SUPERVISED_LAGS} AND weather_cluster IS NOT NULL AND holiday IS NOT NULL
  AND {" AND ".join(f"lag_{k} IS NOT NULL" for k in range(1, SUPERVISED_LAGS + 1))} AND target IS NOT NULL
"""

HOLDOUT_SPLIT_SQL = f"""
SELECT series_id, day AS date,
       CASE WHEN row_number() OVER (PARTITION BY series_id ORDER BY day DESC) <= {TEST_ROWS}
            THEN 'test' ELSE 'train' END AS role
FROM ({_DISTINCT_OBS_SQL}) o
"""

CLUSTER_PROFILE_SQL = f"""
SELECT weather_cluster, count(*) AS rows,
       min(temperature) AS temperature_min, avg(temperature) AS temperature_mean, max(temperature) AS temperature_max,
       min(humidity) AS humidity_min, avg(humidity) AS humidity_mean, max(humidity) AS humidity_max,
       min(wind_speed) AS wind_speed_min, avg(wind_speed) AS wind_speed_mean, max(wind_speed) AS wind_speed_max
FROM ({_DISTINCT_OBS_SQL}) o WHERE weather_cluster IS NOT NULL GROUP BY weather_cluster
"""

RULE_HOLDOUT_METRICS_SQL = f"""
WITH t AS (
  SELECT series_id, actual_energy AS a, {_RULE_SQL} AS p,
         row_number() OVER (PARTITION BY series_id ORDER BY day DESC) AS back
  FROM ({_DISTINCT_OBS_SQL}) o)
SELECT series_id, count(*) AS count, avg(abs(a - p)) AS mae, sqrt(avg((a - p) * (a - p))) AS rmse,
       avg(CASE WHEN a <> 0 THEN abs(a - p) / abs(a) END) * 100 AS mape,
       CASE WHEN var_pop(a) > 0 THEN 1 - sum((a - p) * (a - p)) / (var_pop(a) * count(*)) END AS r2
FROM t WHERE back <= {TEST_ROWS} AND a IS NOT NULL GROUP BY series_id
"""

# Replay scoring as a recursive query: each step carries the series' last five
# final predictions and its latest scored day.
REPLAY_SCORED_SQL = f"""
WITH RECURSIVE ev AS (
  SELECT series_id, "index", CAST("date" AS DATE) AS day, actual_energy AS actual,
         CAST("timestamp" AS TIMESTAMP) AS emitted_at,
         CASE WHEN weather_cluster IS NULL THEN 11.0 ELSE {_RULE_SQL} END AS rule,
         weather_cluster IS NOT NULL AS coded,
         row_number() OVER (PARTITION BY series_id ORDER BY CAST("timestamp" AS TIMESTAMP), "index") AS rn
  FROM observations),
walk AS (
  SELECT series_id, rn, CAST(NULL AS DATE) AS latest, CAST([] AS DOUBLE[]) AS recent,
         CAST(NULL AS VARCHAR) AS kind, CAST(NULL AS DATE) AS day, CAST(NULL AS DOUBLE) AS actual,
         CAST(NULL AS DOUBLE) AS predicted
  FROM ev WHERE rn = 1
  UNION ALL
  SELECT e.series_id, e.rn + 1,
         CASE WHEN s.kind = 'scored' THEN e.day ELSE w.latest END,
         CASE WHEN s.kind = 'scored' THEN list_append(w.recent, s.pred)[-5:] ELSE w.recent END,
         s.kind, e.day, e.actual, CASE WHEN s.kind = 'scored' THEN s.pred END
  FROM walk w JOIN ev e ON e.series_id = w.series_id AND e.rn = w.rn,
  LATERAL (SELECT
     CASE WHEN w.latest IS NOT NULL AND e.day <= w.latest THEN 'late'
          WHEN e.actual IS NULL OR e.actual < 1.0 OR e.actual > 30.0 THEN 'dropped'
          ELSE 'scored' END AS kind,
     CASE WHEN e.coded AND len(w.recent) > 0 AND (e.rule > 2.5 * e.actual OR e.rule < 0.4 * e.actual)
          THEN list_avg(w.recent) ELSE e.rule END AS pred) s)
SELECT series_id, day AS date, actual, predicted, actual - predicted AS error FROM walk WHERE kind = 'scored'
"""

HISTORY_METRICS_SQL = f"""
WITH s AS ({REPLAY_SCORED_SQL})
SELECT series_id, count(*) AS count,
       CASE WHEN count(*) < 2 THEN 0 ELSE avg(abs(actual - predicted)) END AS mae,
       CASE WHEN count(*) < 2 THEN 0 ELSE sqrt(avg((actual - predicted) ^ 2)) END AS rmse,
       CASE WHEN count(*) < 2 THEN 0 ELSE avg(abs(actual - predicted) / (actual + 1e-10)) * 100 END AS mape,
       CASE WHEN count(*) < 2 THEN 0 WHEN var_pop(actual) = 0 THEN 0
            ELSE 1 - sum((actual - predicted) ^ 2) / (var_pop(actual) * count(*)) END AS r2
FROM s GROUP BY series_id
"""

CUMULATIVE_ERROR_SQL = f"""
WITH s AS ({REPLAY_SCORED_SQL})
SELECT series_id, date, error, sum(error) OVER (PARTITION BY series_id ORDER BY date
       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative_error FROM s
"""

TRAILING_PREDICTION_MEAN_SQL = f"""
WITH s AS ({REPLAY_SCORED_SQL})
SELECT series_id, date, predicted, avg(predicted) OVER (PARTITION BY series_id ORDER BY date
       ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING) AS trailing_mean FROM s
"""

RECENT_ERROR_SUMMARY_SQL = f"""
WITH s AS ({REPLAY_SCORED_SQL}),
r AS (SELECT * FROM s QUALIFY row_number() OVER (PARTITION BY series_id ORDER BY date DESC) <= 10)
SELECT series_id, avg(abs(actual - predicted)) AS mean_abs_error, max(abs(actual - predicted)) AS max_abs_error,
       avg(abs(actual - predicted) / CASE WHEN actual = 0 THEN 1 ELSE actual END * 100) AS mean_pct_error,
       count(*) AS rows
FROM r GROUP BY series_id
"""

LATE_OBSERVATIONS_SQL = """
WITH ev AS (
  SELECT series_id, "index", CAST("date" AS DATE) AS day, CAST("timestamp" AS TIMESTAMP) AS emitted_at,
         actual_energy BETWEEN 1.0 AND 30.0 AS plausible FROM observations),
m AS (
  SELECT *, max(CASE WHEN plausible THEN day END) OVER (PARTITION BY series_id ORDER BY emitted_at, "index"
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest FROM ev)
SELECT series_id, "index", day AS date, emitted_at FROM m WHERE day <= latest
"""


def _observations(spark: SparkSession, data_dir: str) -> DataFrame:
    obs = rp.distinct_observations(tables.observations(spark, data_dir))
    return obs.withColumn("day", F.to_date("date"))


def series_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each feeder series ordered by day and numbered from zero, as a replay loads it."""
    o = _observations(spark, data_dir)
    w = Window.partitionBy(*KEYS).orderBy("day", "index")
    return o.select("series_id", "day", (F.row_number().over(w) - 1).cast("long").alias("position"), "actual_energy")


def last_n_days(spark: SparkSession, data_dir: str, n: int = LAST_N_DAYS) -> DataFrame:
    """The latest days of every feeder series, the window a replay scores by default."""
    o = _observations(spark, data_dir)
    return sr.last_n(o, n, KEYS).select("series_id", F.col("day").alias("date"), "actual_energy")


def replay_slice(spark: SparkSession, data_dir: str, start: int = SLICE_START,
                 max_points: int | None = SLICE_MAX_POINTS) -> DataFrame:
    """The rows a replay run covers: from a start position, at most a number of rows per series."""
    o = _observations(spark, data_dir)
    return sr.slice_series(o, start, max_points, KEYS).select(
        "series_id", F.col("day").alias("date"), "position", "actual_energy")


def history_before_index(spark: SparkSession, data_dir: str, end_index: int = HISTORY_END_INDEX) -> DataFrame:
    """All rows of each series before an exclusive position, the history shown beside a replay."""
    o = _observations(spark, data_dir)
    return sr.history_before(o, end_index, KEYS).select(
        "series_id", F.col("day").alias("date"), "position", "actual_energy", "weather_cluster", "holiday")


def observation_outlier_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observed daily energy kept only between 1 and 30 kWh, both ends included."""
    o = _observations(spark, data_dir)
    return o.filter(rules.is_plausible("actual_energy")).select(
        "series_id", F.col("day").alias("date"), "actual_energy")


def _with_rule(o: DataFrame) -> DataFrame:
    return o.withColumn("prediction", rules.rule_prediction("weather_cluster", F.col("holiday") == 1))


def rule_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fallback rule prediction for every observation from its weather code and holiday flag."""
    o = _with_rule(_observations(spark, data_dir))
    return o.select("series_id", F.col("day").alias("date"), F.col("weather_cluster").alias("code"), "holiday",
                    "prediction")


def prediction_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Signed, absolute and percent error of the rule prediction against each observed value."""
    o = _with_rule(_observations(spark, data_dir)).filter(F.col("actual_energy").isNotNull())
    err = F.col("actual") - F.col("prediction")
    out = o.select("series_id", F.col("day").alias("date"), F.col("actual_energy").alias("actual"), "prediction")
    out = out.withColumn("error", err).withColumn("sign", F.signum("error").cast("int"))
    out = out.withColumn("abs_error", F.abs("error"))
    denom = F.when(F.col("actual") == 0, F.lit(1.0)).otherwise(F.col("actual"))
    return out.withColumn("pct_error", F.col("abs_error") / denom * 100)


def consumption_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """High-consumption flags on the raw value and on the two-decimal value a device receives."""
    o = _observations(spark, data_dir).filter(F.col("actual_energy").isNotNull())
    sent = rules.round_half_away("actual_energy", 2)
    return o.select("series_id", F.col("day").alias("date"), "actual_energy",
                    rules.consumption_alert("actual_energy").alias("alert"), sent.alias("sent"),
                    rules.consumption_alert(sent).alias("device_alert"))


def supervised_frame(spark: SparkSession, data_dir: str, lags: int = SUPERVISED_LAGS) -> DataFrame:
    """Recurrent-model rows per series: same-day cluster and holiday, seven lagged energies and the target."""
    o = _observations(spark, data_dir)
    framed = sr.lag_features(o, "actual_energy", n_in=lags, keys=KEYS, dropna=True)
    lag_cols = [f"lag_{k}" for k in range(lags, 0, -1)]
    out = framed.select("series_id", F.col("day").alias("date"), "weather_cluster", "holiday", *lag_cols,
                        F.col("actual_energy").alias("target"))
    return out.dropna(subset=["weather_cluster", "holiday", *lag_cols, "target"])


def holdout_split(spark: SparkSession, data_dir: str, test_rows: int = TEST_ROWS) -> DataFrame:
    """Train and test roles per series: the last thirty rows are test."""
    o = _observations(spark, data_dir)
    return sr.holdout_split(o, test_rows, 0, KEYS).select("series_id", F.col("day").alias("date"), "role")


def cluster_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and the spread of temperature, humidity and wind within each weather cluster of the feed."""
    o = _observations(spark, data_dir).filter(F.col("weather_cluster").isNotNull())
    aggs = [F.count(F.lit(1)).alias("rows")]
    for c in ("temperature", "humidity", "wind_speed"):
        aggs += [F.min(c).alias(f"{c}_min"), F.avg(c).alias(f"{c}_mean"), F.max(c).alias(f"{c}_max")]
    return o.groupBy("weather_cluster").agg(*aggs)


def rule_holdout_metrics(spark: SparkSession, data_dir: str, test_rows: int = TEST_ROWS) -> DataFrame:
    """MAE, RMSE, MAPE and R2 of the rule predictor on each series' thirty-day holdout."""
    o = _with_rule(_observations(spark, data_dir))
    test = sr.holdout_split(o, test_rows, 0, KEYS).filter(
        (F.col("role") == "test") & F.col("actual_energy").isNotNull())
    return rp.holdout_metrics(test, KEYS, actual="actual_energy", predicted="prediction")


def replay_scored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scored replay rows in batch: series_id, date, actual, predicted, error."""
    return rp.scored_rows(tables.observations(spark, data_dir))


def history_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy of each series' scored replay history, with the predictor's guards for tiny or flat histories."""
    return rp.accuracy_metrics(replay_scored(spark, data_dir))


def cumulative_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running sum of signed error along each series' scored replay history."""
    s = replay_scored(spark, data_dir)
    w = Window.partitionBy(*KEYS).orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    return s.select("series_id", "date", "error", F.sum("error").over(w).alias("cumulative_error"))


def trailing_prediction_mean(spark: SparkSession, data_dir: str, n: int = rp.GUARD_MEMORY) -> DataFrame:
    """Mean of up to five earlier final predictions per scored row, the guard's fallback value."""
    s = replay_scored(spark, data_dir)
    w = Window.partitionBy(*KEYS).orderBy("date").rowsBetween(-n, -1)
    return s.select("series_id", "date", "predicted", F.avg("predicted").over(w).alias("trailing_mean"))


def recent_error_summary(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Mean and largest absolute error, mean percent error and count over each series' latest scored days."""
    s = sr.last_n(replay_scored(spark, data_dir), n, KEYS, order="date")
    abs_err = F.abs(F.col("actual") - F.col("predicted"))
    denom = F.when(F.col("actual") == 0, F.lit(1.0)).otherwise(F.col("actual"))
    return s.groupBy(*KEYS).agg(
        F.avg(abs_err).alias("mean_abs_error"), F.max(abs_err).alias("max_abs_error"),
        F.avg(abs_err / denom * 100).alias("mean_pct_error"), F.count(F.lit(1)).alias("rows"))


def late_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records that arrived after a later day of their series had already been scored."""
    return rp.late_rows(tables.observations(spark, data_dir))
