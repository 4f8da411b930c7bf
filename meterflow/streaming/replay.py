"""Streaming replay scoring, its history table and running metrics.

Per series, a state of at most five final predictions, the number of scored
rows and the latest scored day is kept by ``applyInPandasWithState``; within a
micro-batch a series' rows are sorted in emission order. Stored seasonal ARIMA
models can answer first, with the rules as fallback. Scored and late rows land in one exactly-once
history table, partitioned by ``kind``.
"""

from __future__ import annotations


import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupStateTimeout

from meterflow.functions import rules
from meterflow.operators import replay as rp
from meterflow.operators import sarimax as sx
from meterflow.operators import series as sr
from meterflow.session import job_folder, materialize, new_run_id, ship_package
from meterflow.sources import sinks, tables
from meterflow.streaming.common import batch_writer, latest_per_key, run_available, start_file_sink

HISTORY_SCHEMA = T.StructType([
    T.StructField("series_id", T.StringType()),
    T.StructField("index", T.LongType()),
    T.StructField("date", T.DateType()),
    T.StructField("emitted_at", T.TimestampType()),
    T.StructField("kind", T.StringType()),
    T.StructField("actual", T.DoubleType()),
    T.StructField("predicted", T.DoubleType()),
    T.StructField("error", T.DoubleType()),
    T.StructField("forecast", T.DoubleType()),
    T.StructField("source", T.StringType()),
])
STATE_SCHEMA = T.StructType([
    T.StructField("latest", T.DateType()),
    T.StructField("recent", T.ArrayType(T.DoubleType())),
    T.StructField("scored", T.LongType()),
])
TEST_ROWS = 30
EXOG = ["weather_cluster", "holiday"]


def _score_group(key, pdfs, state):
    """Score one series' new rows in emission order, carrying its state across micro-batches."""
    pdf = pd.concat(list(pdfs), ignore_index=True)
    if state.exists:
        latest, recent, history = state.get
        recent = list(recent or [])
    else:
        latest, recent, history = None, [], 0
    pdf = pdf.sort_values(["emitted_at", "index"], kind="stable")
    out_kind, out_pred, sources = [], [], []
    for row in pdf.itertuples(index=False):
        day = row.day
        if latest is not None and day <= latest:
            out_kind.append("late"); out_pred.append(np.nan); sources.append(None)
            continue
        a = row.actual_energy
        if a is None or pd.isna(a) or not (rules.OUTLIER_LO <= a <= rules.OUTLIER_HI):
            out_kind.append("dropped"); out_pred.append(np.nan); sources.append(None)
            continue
        p, source = rp.guard_step(row.rule, a, not pd.isna(row.weather_cluster), row.forecast, recent, history)
        recent = (recent + [p])[-rp.GUARD_MEMORY:]
        history += 1
        latest = day
        out_kind.append("scored"); out_pred.append(p); sources.append(source)
    state.update((latest, recent, history))
    out = pd.DataFrame({
        "series_id": pdf["series_id"], "index": pdf["index"], "date": pdf["day"], "emitted_at": pdf["emitted_at"],
        "kind": out_kind, "actual": pdf["actual_energy"].astype("float64"), "predicted": out_pred,
    })
    out["error"] = out["actual"] - out["predicted"]
    out["forecast"], out["source"] = pdf["forecast"].astype("float64"), sources
    out = out[out["kind"] != "dropped"]
    yield out[HISTORY_SCHEMA.fieldNames()]


def scored_stream(obs: DataFrame, models: DataFrame | None = None) -> DataFrame:
    """Score a stream of observations by the rules, or first by ``models`` (see ``store_models``) from ``test_from`` on."""
    events = rp.observation_events(obs).withColumn("rule", rp.rule_for_observation())
    if models is None:
        events = events.withColumn("forecast", F.lit(None).cast("double"))
    else:
        effect = F.col("b_cluster") * F.col("weather_cluster") + F.col("b_holiday") * F.coalesce("holiday", F.lit(0))
        events = events.join(models, "series_id").filter(F.col("day") >= F.col("test_from")).withColumn(
            "forecast", F.col("level") + effect)
    slim = events.select("series_id", "index", "day", "emitted_at", "actual_energy", "weather_cluster", "rule", "forecast")
    ship_package(slim.sparkSession)
    scored = slim.groupBy("series_id").applyInPandasWithState(
        _score_group, HISTORY_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout)
    return scored.withColumn("written_at", F.current_timestamp())


def start_replay_scoring(spark: SparkSession, source: str, run_folder: str, available_now: bool = True,
                         max_files_per_trigger: int | None = None, models: DataFrame | None = None):
    obs = tables.read_stream(spark, source, "observations", max_files_per_trigger)
    return start_file_sink(scored_stream(obs, models), f"{run_folder}/history", f"{run_folder}/_checkpoints/history",
                           partition_by=["kind"], available_now=available_now)


def store_models(obs: DataFrame, table: str) -> None:
    """Fit seasonal ARIMA per series on all but its last thirty rows and store one row per series.

    The row holds the first test day, the forecast one step after the last train
    row without regressors, and the regressors' coefficients.
    """
    rows = rp.observation_events(rp.distinct_observations(obs)).select(
        "series_id", "day", "actual_energy", *[F.col(x).cast("double").alias(x) for x in EXOG])
    split = materialize(sr.holdout_split(rows, TEST_ROWS, keys=("series_id",)))
    models = materialize(sx.fit_fleet(split.filter("role = 'train'"), ["series_id"], "actual_energy", EXOG))
    starts = split.filter("role = 'test'").groupBy("series_id").agg(F.min("day").alias("test_from"))
    sinks.write_snapshot(starts.join(sx.next_step(models, ["series_id"], EXOG), "series_id", "left"), table)


def running_metrics(history: DataFrame) -> DataFrame:
    """Streaming per-series count, cumulative error and the sums behind the accuracy scores."""
    scored = history.filter(F.col("kind") == "scored")
    a, e = F.col("actual"), F.col("error")
    return scored.groupBy("series_id").agg(
        F.count(F.lit(1)).alias("count"), F.sum(e).alias("cumulative_error"), F.sum(F.abs(e)).alias("sum_abs"),
        F.sum(e * e).alias("sum_sq"), F.sum(F.abs(e) / (a + 1e-10)).alias("sum_pct"),
        (F.var_pop(a) * F.count(F.lit(1))).alias("spread"), (F.min(a) == F.max(a)).alias("constant"))


def finish_metrics(sums: DataFrame) -> DataFrame:
    """Scores from the running sums, with the predictor's guards."""
    n = F.col("count")
    small = n < 2
    r2 = F.when(F.col("constant"), F.lit(0.0)).otherwise(1 - F.col("sum_sq") / F.col("spread"))
    return sums.select(
        "series_id", "count", "cumulative_error",
        F.when(small, 0.0).otherwise(F.col("sum_abs") / n).alias("mae"),
        F.when(small, 0.0).otherwise(F.sqrt(F.col("sum_sq") / n)).alias("rmse"),
        F.when(small, 0.0).otherwise(F.col("sum_pct") / n * 100).alias("mape"),
        F.when(small, 0.0).otherwise(r2).alias("r2"))


def start_running_metrics(spark: SparkSession, run_folder: str, available_now: bool = True):
    schema = T.StructType(HISTORY_SCHEMA.fields + [T.StructField("written_at", T.TimestampType())])
    history = spark.readStream.schema(schema).parquet(f"{run_folder}/history")
    w = (running_metrics(history).writeStream.outputMode("update")
         .option("checkpointLocation", f"{run_folder}/_checkpoints/metrics")
         .foreachBatch(batch_writer(f"{run_folder}/metrics", ["series_id"])))
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")
    return w.start()


def replay_run(spark: SparkSession, data_dir: str, run_id: str | None = None,
               max_files_per_trigger: int | None = None) -> str:
    """Run scoring, then running metrics, over all observations available now; return the run folder."""
    folder = job_folder(spark, "replay_scoring_stream", run_id or new_run_id())
    run_available([start_replay_scoring(spark, tables.stream_path(data_dir, "observations"), folder,
                                        max_files_per_trigger=max_files_per_trigger)])
    run_available([start_running_metrics(spark, folder)])
    return folder


def replay_scoring_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scored rows of the replay stream, read back from its history table."""
    folder = replay_run(spark, data_dir)
    h = spark.read.parquet(f"{folder}/history")
    return h.filter(F.col("kind") == "scored").select("series_id", "date", "actual", "predicted", "error")


def running_metrics_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final per-series running metrics after the replay stream has drained."""
    folder = replay_run(spark, data_dir)
    return finish_metrics(latest_per_key(spark, f"{folder}/metrics", ["series_id"]))


def replay_model_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each series' last thirty days scored by its own stored model first and the rules second."""
    folder = job_folder(spark, "replay_model_stream", new_run_id())
    store_models(tables.observations(spark, data_dir), f"{folder}/models")
    run_available([start_replay_scoring(spark, tables.stream_path(data_dir, "observations"), folder,
                                        models=sinks.read_latest(spark, f"{folder}/models"))])
    h = spark.read.parquet(f"{folder}/history")
    return h.filter(F.col("kind") == "scored").select("series_id", "date", "actual", "forecast", "source", "predicted",
                                                      "error")
