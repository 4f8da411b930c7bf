"""Streaming sensor alerts and the newest readings per device.

Lines are read once. Each micro-batch is parsed and gives a reading log, reply
commands (text, one folder per device) and a quarantine, which become valid
together.

A device may deliver hours or days late, and some lines arrive twice. Copies
carry the time of the first receipt, so the keys of all lines are logged by that
day, and a batch searches the log only for the days it holds. No line is too
late, nothing is kept in streaming state, and a restart finds the log as it was.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterflow.functions import rules
from meterflow.operators import sarimax as sx
from meterflow.operators import sensors as sn
from meterflow.plans.features import modelling_table
from meterflow.session import job_folder, list_dirs, materialize, new_run_id
from meterflow.sources import sinks, tables
from meterflow.streaming.common import Commits, batch_writer, latest_per_key, run_available

RECENT_KEPT = 50

LOG_COLUMNS = ["device_id", "seq", "ts", "temp", "humidity", "light", "water", "weather", "holiday",
               "prediction", "alert", "command"]


LOG_SCHEMA = ("device_id string, seq bigint, ts timestamp, temp double, humidity double, light int, water int, weather int, "
              "holiday int, cluster int, forecast double, source string, prediction double, alert string, command string, "
              "logged_at timestamp")
QUARANTINE_SCHEMA = "device_id string, seq bigint, ts timestamp, line string, kind string, reason string"
COMMAND_SCHEMA = "value string, device_id string"


def new_lines(lines: DataFrame, commits: Commits) -> DataFrame:
    """Rows of a batch (with their ``day``) whose (device_id, seq) is in no batch before, each once."""
    spark, seen = lines.sparkSession, f"{commits.root}/seen"
    valid = set(commits.names(spark))
    folders = [f"{seen}/day={r.day}/{name}" for r in lines.select("day").distinct().collect()
               for name in list_dirs(spark, f"{seen}/day={r.day}") if name in valid]
    once = lines.dropDuplicates(["device_id", "seq"])
    if not folders:
        return once
    return once.join(spark.read.schema("device_id string, seq bigint").parquet(*folders), ["device_id", "seq"], "left_anti")


def in_runs(lines: DataFrame, folder: str) -> DataFrame:
    """Lines dealt out in runs of the column that names their output folder.

    A folder then gets a file or two, not one from every task, and a busy device
    or day still spreads over several tasks.
    """
    return lines.repartitionByRange(*dict.fromkeys([folder, "device_id", "seq"]))


def sensor_batch_writer(run_folder: str, score: Callable[[DataFrame], DataFrame]):
    """A ``foreachBatch`` function that turns raw lines into all outputs of the stream."""
    commits = Commits(run_folder)

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        name = commits.name_for(spark, batch_id)
        if name is None:
            return
        received = batch.withColumn("day", F.coalesce(F.date_format("ts", "yyyy-MM-dd"), F.lit("none"))).persist()
        parsed = sn.parse_lines(new_lines(received, commits)).persist()
        in_runs(parsed, "day").select("device_id", "seq", "day", F.lit(name.split("=")[1]).alias("batch")).write.mode("append").partitionBy(
            "day", "batch").parquet(f"{run_folder}/seen")
        log = score(parsed.filter("kind = 'reading'").select("device_id", "seq", "ts", *sn.READING_FIELDS))
        log.withColumn("logged_at", F.current_timestamp()).write.parquet(f"{run_folder}/sensor_log/{name}")
        in_runs(log, "device_id").select("device_id", F.col("command").alias("value")).write.partitionBy("device_id").text(
            f"{run_folder}/commands/{name}")
        reason = F.when(F.col("kind") == "device_error", F.concat(F.lit("device error: "), F.coalesce("error", F.lit(""))))
        parsed.filter("kind <> 'reading'").select("device_id", "seq", "ts", "line", "kind", reason.otherwise(
            "invalid line").alias("reason")).write.parquet(f"{run_folder}/quarantine/{name}")
        commits.commit(spark, name)
        parsed.unpersist()
        received.unpersist()
    return write


def sensor_log(spark: SparkSession, run_folder: str) -> DataFrame:
    """All readings with their predictions."""
    return Commits(run_folder).read(spark, "sensor_log", LOG_SCHEMA)


def reply_commands(spark: SparkSession, run_folder: str) -> DataFrame:
    """One command line for every reading, with its device."""
    return Commits(run_folder).read(spark, "commands", COMMAND_SCHEMA, "text")


def quarantined(spark: SparkSession, run_folder: str) -> DataFrame:
    """Device errors and invalid lines with the reason."""
    return Commits(run_folder).read(spark, "quarantine", QUARANTINE_SCHEMA)


def _start(lines: DataFrame, write, checkpoint: str, available_now: bool):
    w = lines.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return (w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")).start()


def start_sensor_alerts(spark: SparkSession, source: str, run_folder: str, available_now: bool = True,
                        max_files_per_trigger: int | None = None, score=sn.score_readings) -> list:
    lines = tables.read_stream(spark, source, "sensor_packets", max_files_per_trigger)
    return [_start(lines, sensor_batch_writer(run_folder, score), f"{run_folder}/_checkpoints/sensors", available_now)]


def sensor_alert_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the sensor stream over all lines available now; return the reading log."""
    folder = job_folder(spark, "sensor_alert_stream", new_run_id())
    run_available(start_sensor_alerts(spark, tables.stream_path(data_dir, "sensor_packets"), folder))
    return sensor_log(spark, folder).select(*LOG_COLUMNS)


MODEL_COLUMNS = ["device_id", "seq", "ts", "cluster", "holiday", "forecast", "source", "prediction", "alert", "command"]
EXOG = ["weather_cluster", "holiday_ind"]


def store_daily_model(daily: DataFrame, table: str) -> None:
    """Fit seasonal ARIMA on the daily modelling table and store one row for each of its weather clusters.

    A row holds the cluster's mean weather with the spans of either measure, and
    the model's forecast one step ahead without regressors, with their coefficients.
    """
    days = materialize(daily.select("day", "avg_energy", "temperature_max", "humidity", F.lit(0).alias("series"),
                                    *[F.col(x).cast("double").alias(x) for x in EXOG]))
    ahead = sx.next_step(materialize(sx.fit_fleet(days, ["series"], "avg_energy", EXOG)), ["series"], EXOG)
    spans = days.groupBy("series").agg(*[(F.max(c) - F.min(c)).alias(f"{c}_span") for c in ("temperature_max", "humidity")])
    means = days.groupBy("series", F.col("weather_cluster").cast("int").alias("cluster")).agg(
        F.avg("temperature_max").alias("temperature_max"), F.avg("humidity").alias("humidity"))
    sinks.write_snapshot(means.join(spans, "series").join(ahead, "series", "left").drop("series"), table)


def model_scorer(models: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Scoring of readings by a stored daily model, one row for each weather cluster, with the rules as fallback.

    Devices send weather codes, which are no cluster ids: a reading belongs to
    the cluster with the nearest mean temperature and humidity.
    """
    clusters = sorted(models.collect(), key=lambda m: m.cluster)

    def gap(value: Column, mean: float, span: float) -> Column:
        return F.pow((value - mean) / span, F.lit(2.0)) if span else F.lit(0.0)

    def score(readings: DataFrame) -> DataFrame:
        far = [gap(F.col("temp"), m.temperature_max, m.temperature_max_span)
               + gap(F.col("humidity") / 100, m.humidity, m.humidity_span) for m in clusters]
        nearest = F.array_min(F.array(*[F.struct(f.alias("far"), F.lit(m.cluster).alias("cluster"))
                                        for f, m in zip(far, clusters)]))["cluster"] if clusters else F.lit(None).cast("int")
        level, cluster, holiday = (clusters[0][c] if clusters else None for c in ("level", "b_cluster", "b_holiday"))
        forecast = F.lit(level) + F.lit(cluster) * F.col("cluster") + F.lit(holiday) * F.col("holiday")
        scored = sn.score_readings(readings).withColumn("cluster", nearest).withColumn("forecast", forecast.cast("double"))
        modelled = F.coalesce(F.col("forecast") > 0, F.lit(False))
        return (scored.withColumn("source", F.when(modelled, "model").otherwise("rule"))
                .withColumn("prediction", F.when(modelled, rules.clamp_prediction("forecast")).otherwise(F.col("prediction")))
                .withColumn("alert", rules.consumption_alert("prediction"))
                .withColumn("command", rules.encode_command("prediction")))

    return score


def sensor_model_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the sensor stream with a stored seasonal ARIMA model of daily energy answering first; return the log."""
    folder = job_folder(spark, "sensor_model_stream", new_run_id())
    store_daily_model(modelling_table(spark, data_dir), f"{folder}/model")
    score = model_scorer(sinks.read_latest(spark, f"{folder}/model"))
    run_available(start_sensor_alerts(spark, tables.stream_path(data_dir, "sensor_packets"), folder, score=score))
    return sensor_log(spark, folder).select(*MODEL_COLUMNS)


def recent_batch_writer(table: str):
    """A ``foreachBatch`` function that keeps each device's newest fifty readings, one row per device, in ``table``.

    Every task first cuts its part of a device to fifty readings and their copies, so a busy device sends few rows from
    each. Readings rank before other lines and are told apart only then: a filter on parsed lines would parse each line
    again for every field it looks at. The lists of the devices in the batch are then merged with the stored ones. A copy
    of a reading that was pushed out ranks behind the fifty that did so, which is why no other key needs to be kept.
    """
    write = batch_writer(table, ["device_id"])

    def top(rows: DataFrame, *first: Column) -> DataFrame:
        """The fifty that rank first, with their copies, which share a rank."""
        newest = Window.partitionBy("device_id").orderBy(*first, F.desc("ts"), F.desc("seq"), F.desc("prediction"))
        return rows.withColumn("rank", F.dense_rank().over(newest)).filter(F.col("rank") <= RECENT_KEPT).drop("rank")

    def keep(batch: DataFrame, batch_id: int) -> None:
        lines = sn.parse_lines(batch).select("device_id", "seq", "ts", "kind", *sn.READING_FIELDS)
        scored = sn.score_readings(lines).select(
            "device_id", "seq", "ts", "prediction", (F.col("kind") == "reading").alias("valid"))
        rows = top(scored, F.desc("valid")).filter("valid").drop("valid")
        if list_dirs(batch.sparkSession, table):
            stored = latest_per_key(batch.sparkSession, table, ["device_id"]).join(
                rows.select("device_id").distinct(), "device_id", "left_semi")
            rows = top(rows.unionByName(stored.select("device_id", F.inline("newest"))))
        write(rows.groupBy("device_id").agg(F.collect_set(F.struct("seq", "ts", "prediction")).alias("newest")), batch_id)
    return keep


def start_recent_readings(spark: SparkSession, source: str, run_folder: str, available_now: bool = True,
                          max_files_per_trigger: int | None = None) -> list:
    lines = tables.read_stream(spark, source, "sensor_packets", max_files_per_trigger)
    return [_start(lines, recent_batch_writer(f"{run_folder}/recent"), f"{run_folder}/_checkpoints/recent", available_now)]


def recent_readings(spark: SparkSession, run_folder: str) -> DataFrame:
    """The newest fifty readings of every device, ranked from 1."""
    newest = Window.partitionBy("device_id").orderBy(F.desc("ts"), F.desc("seq"))
    rows = latest_per_key(spark, f"{run_folder}/recent", ["device_id"]).select("device_id", F.inline("newest"))
    return rows.withColumn("rank", F.row_number().over(newest))


def recent_readings_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The final newest-fifty list per device after the stream has drained."""
    folder = job_folder(spark, "recent_readings_stream", new_run_id())
    run_available(start_recent_readings(spark, tables.stream_path(data_dir, "sensor_packets"), folder))
    return recent_readings(spark, folder)
