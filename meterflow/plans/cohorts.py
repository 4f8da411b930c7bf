"""Five forecasters for every cohort: fitted and stored together, compared, combined, and validated month by month.

A cohort is an acorn group and a tariff. Its series has one row a day, so that
all models of one cohort fit a task; all cohorts are fitted side by side.
Everything is fitted on the rows before the split, the ranges and centres of
the weather clusters included.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterflow.operators import calendar as cal
from meterflow.operators import clustering as cl
from meterflow.operators import lstm, trees
from meterflow.operators import readings as rd
from meterflow.operators import regression as rg
from meterflow.operators import replay as rp
from meterflow.operators import sarimax as sx
from meterflow.operators import scaling as sc
from meterflow.operators import series as sr
from meterflow.operators.importance import importance_per_key
from meterflow.plans.prepare import clean_readings
from meterflow.session import checkpoint_root, job_folder, materialize, written
from meterflow.sources import sinks, tables

KEYS = ["cohort"]
NAMES = ["acorn_group", "tariff"]
WEATHER = ["temperature_max", "humidity", "wind_speed"]
SCALED = [f"{c}_scaled" for c in WEATHER]
EXOG = ["weather_cluster", "holiday_ind"]
LAGS = [f"lag_{k}" for k in range(7, 0, -1)]
COEFFICIENTS = ["intercept", *[f"b_{c}" for c in WEATHER]]
MIN_ROWS, TEST_ROWS = 100, 30
MODELS = ["sarimax", "lstm", "linear", "random_forest", "boosted_trees"]


def cohort_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every cohort's days with complete weather, in series of 100 rows or more; ``at`` numbers them, ``rows`` counts them.

    ``cohort`` names group and tariff in one text, so that a null group joins like any other.
    """
    weather = tables.weather_days(spark, data_dir)
    days = written(rd.household_days(clean_readings(spark, data_dir)), "household_days")
    energy = rd.cohort_energy(days, tables.households(spark, data_dir)).select(
        F.to_json(F.struct(*NAMES)).alias("cohort"), *NAMES, "day", "avg_energy")
    joined = cal.flag_holidays(cal.join_weather(energy, cal.clean_weather(weather).select("day", *WEATHER), bound_by=weather),
                               tables.bank_holidays(spark, data_dir))
    counted = joined.withColumn("at", F.row_number().over(sr.series_window(KEYS))).withColumn(
        "rows", F.count(F.lit(1)).over(Window.partitionBy(*KEYS)))
    return materialize(counted.filter(F.col("rows") >= MIN_ROWS))


def weather_groups(train: DataFrame, keys: list[str]) -> tuple[DataFrame, DataFrame]:
    """Ranges of the weather in each series of ``train``, and the centres of its three clusters within them."""
    ranges = materialize(sc.fit_minmax(train, WEATHER, keys))
    scaled = materialize(sc.minmax_scale(train, ranges, WEATHER, keys).select(*keys, *SCALED))
    return ranges, cl.fit_keyed_kmeans(scaled, keys, SCALED)


def with_clusters(rows: DataFrame, ranges: DataFrame, centres: DataFrame, keys: list[str]) -> DataFrame:
    """``rows`` with the weather cluster that each day is nearest to."""
    return cl.assign_nearest(sc.minmax_scale(rows, ranges, WEATHER, keys), centres, keys, SCALED, "weather_cluster").drop(
        *SCALED)


def model_folder(series: DataFrame) -> str:
    """Where the models of these training rows are stored, whichever job asks."""
    train = series.filter(F.col("at") <= F.col("rows") - TEST_ROWS)
    row = train.agg(F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64(
        "cohort", "day", F.round("avg_energy", 6), "holiday_ind", *WEATHER)).alias("mark")).first()
    return f"{checkpoint_root(series.sparkSession)}/meterflow/cohort_models/{row.n}-{(row.mark or 0) % (1 << 64):016x}"


def fit_and_store(series: DataFrame, folder: str) -> None:
    """Fit all models on the rows before the last 30 of each cohort, and store them as one run.

    The run's list of its tables is written last. Readers take the newest list, so models of different runs never mix.
    ``seconds`` is the time to fit and store a model for all cohorts.
    """
    spark = series.sparkSession
    split = F.col("at") <= F.col("rows") - TEST_ROWS
    ranges, centres = weather_groups(series.filter(split), KEYS)
    train = materialize(model_inputs(series, ranges, centres).filter(split))
    fits = {
        "scaling_ranges": lambda: ranges,
        "weather_centres": lambda: centres,
        "sarimax": lambda: sx.fit_fleet(train, KEYS, "avg_energy", EXOG),
        "lstm": lambda: lstm.fit_networks(train, KEYS, [*EXOG, *LAGS], "avg_energy"),
        "linear": lambda: rg.fit_linear_per_key(train, KEYS, WEATHER, "avg_energy", COEFFICIENTS),
        "random_forest": lambda: trees.fit_forests(train, KEYS, WEATHER, "avg_energy"),
        "boosted_trees": lambda: trees.fit_boosted(train, KEYS, WEATHER, "avg_energy"),
    }
    stored = []
    for name, fit in fits.items():
        began = time.perf_counter()
        path = sinks.write_snapshot(fit(), f"{folder}/{name}")
        stored.append((name, path, time.perf_counter() - began))
    sinks.write_snapshot(spark.createDataFrame(stored, "name string, path string, seconds double").coalesce(1),
                         f"{folder}/runs")


def model_inputs(series: DataFrame, ranges: DataFrame, centres: DataFrame) -> DataFrame:
    """All that the models read: weather, its cluster, the holiday flag and the seven true values before."""
    return sr.lag_features(with_clusters(series, ranges, centres, KEYS), "avg_energy", n_in=7, keys=KEYS, dropna=False)


def stored_run(spark: SparkSession, folder: str) -> DataFrame | None:
    """The tables (name, path, seconds) of the newest complete run, if there is one."""
    return sinks.read_latest(spark, f"{folder}/runs") if sinks.latest_snapshot(spark, f"{folder}/runs") else None


def stored_predictions(series: DataFrame, folder: str) -> DataFrame:
    """Each cohort's last 30 days with the prediction of every stored model; null where a model could not be fitted.

    Nothing is fitted here.
    """
    spark = series.sparkSession
    load = {r.name: spark.read.parquet(r.path) for r in stored_run(spark, folder).collect()}
    inputs = model_inputs(series, load["scaling_ranges"], load["weather_centres"])
    test = materialize(inputs.filter(F.col("at") > F.col("rows") - TEST_ROWS))
    found = {
        "sarimax": sx.forecast_rows(test, load["sarimax"], KEYS, EXOG).withColumnRenamed("forecast", "predicted"),
        "lstm": lstm.predict_networks(test, load["lstm"], KEYS, [*EXOG, *LAGS]),
        "linear": rg.predict_linear(test, load["linear"], KEYS, WEATHER, COEFFICIENTS),
        "random_forest": trees.predict_trees(test, load["random_forest"], KEYS, WEATHER),
        "boosted_trees": trees.predict_trees(test, load["boosted_trees"], KEYS, WEATHER),
    }
    out = test.select(*KEYS, *NAMES, "day", F.col("avg_energy").alias("actual"))
    for name, predicted in found.items():
        value = F.when(~F.isnan("predicted"), F.col("predicted"))
        out = out.join(predicted.select(*KEYS, "day", value.alias(name)), [*KEYS, "day"], "left")
    return out


def model_comparison_by_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the five forecasters for every cohort, score them on its last 30 days and rank them by RMSE.

    Does the ranking of the models hold across cohorts? The models stay stored for later forecasts, and all test
    predictions are written beside the actual values.
    """
    series = cohort_series(spark, data_dir)
    folder = model_folder(series)
    fit_and_store(series, folder)
    predictions = f"{job_folder(spark, 'model_comparison_by_cohort')}/predictions"
    sinks.write_snapshot(stored_predictions(series, folder), predictions)
    each = F.explode(F.array(*[F.struct(F.lit(m).alias("model"), F.col(m).alias("predicted")) for m in MODELS]))
    rows = sinks.read_latest(spark, predictions).select(*KEYS, *NAMES, "actual", each.alias("m")).select("*", "m.*")
    scores = rp.holdout_metrics(rows, [*KEYS, *NAMES, "model"])
    seconds = stored_run(spark, folder).select(F.col("name").alias("model"), F.col("seconds").alias("training_seconds"))
    place = F.row_number().over(Window.partitionBy(*KEYS).orderBy(F.asc_nulls_last("rmse"), "model"))
    return scores.join(seconds, "model").select(*NAMES, "model", F.col("count").alias("test_rows"), "mae", "rmse", "mape",
                                                "r2", "training_seconds", place.alias("rank"))


def cohort_ensemble_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each cohort's last 30 days as its five stored models predict them, and their plain mean.

    Models stored for the same training rows are loaded as they are. Only if there are none, they are fitted first.
    """
    series = cohort_series(spark, data_dir)
    folder = model_folder(series)
    if stored_run(spark, folder) is None:
        fit_and_store(series, folder)
    known = F.filter(F.array(*MODELS), lambda p: p.isNotNull())
    mean = F.when(F.size(known) > 0, F.aggregate(known, F.lit(0.0), lambda acc, p: acc + p) / F.size(known))
    return stored_predictions(series, folder).select(*NAMES, "day", "actual", *MODELS, mean.alias("ensemble"))


def month_end_forecasts(series: DataFrame) -> DataFrame:
    """For the last row of every month, the seasonal ARIMA forecasts of the 30 rows after it, beside the actual values.

    An origin needs 100 rows up to it and 30 after it. Each split is a series of its own with the rows up to 30 past its
    origin, so all splits of all cohorts are fitted at once. A series is repeated once for each of its months at most.
    """
    month_ends = F.trunc("day", "month") < F.trunc(F.lead("day").over(sr.series_window(KEYS)), "month")
    origins = series.withColumn("ends", month_ends).filter(
        F.col("ends") & (F.col("at") >= MIN_ROWS) & (F.col("rows") - F.col("at") >= TEST_ROWS)).select(
        *KEYS, F.col("day").alias("origin"), F.col("at").alias("train_rows"), F.col("avg_energy").alias("last_value"))
    keys = [*KEYS, "origin"]
    splits = materialize(series.join(origins, KEYS).filter(F.col("at") <= F.col("train_rows") + TEST_ROWS))
    known = F.col("at") <= F.col("train_rows")
    ranges, centres = weather_groups(splits.filter(known), keys)
    rows = materialize(with_clusters(splits, ranges, centres, keys))
    models = materialize(sx.fit_fleet(rows.filter(known), keys, "avg_energy", EXOG))
    test = rows.filter(~known)
    forecasts = sx.forecast_rows(test, models, keys, EXOG).select(*keys, "day", F.when(
        ~F.isnan("forecast"), F.col("forecast")).alias("predicted"))
    return test.select(*keys, *NAMES, "train_rows", "last_value", "day", F.col("avg_energy").alias("actual")).join(
        forecasts, [*keys, "day"], "left")


def cohort_rolling_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of the seasonal ARIMA forecaster from every month's end: in which seasons can it be trusted?

    ``last_value_mae`` is the error of repeating the last known value instead.
    """
    forecasts = month_end_forecasts(cohort_series(spark, data_dir))
    splits = ["cohort", *NAMES, "origin", "train_rows"]
    repeated = forecasts.groupBy("cohort", "origin").agg(
        F.avg(F.abs(F.col("actual") - F.col("last_value"))).alias("last_value_mae"))
    return rp.holdout_metrics(forecasts, splits).join(repeated, ["cohort", "origin"]).select(
        *NAMES, "origin", F.col("train_rows").cast("long"), "mae", "rmse", "mape", "r2", "last_value_mae")


def cohort_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each cohort's daily energy the weather measures, holidays and the previous value explain.

    The R² of all inputs together is shared among them, so that of two that move together neither takes all.
    """
    weather = tables.weather_days(spark, data_dir)
    known = cal.clean_weather(weather)
    energy = rd.cohort_daily_energy(clean_readings(spark, data_dir), tables.households(spark, data_dir)).select(
        *NAMES, "day", "avg_energy")
    rows = cal.flag_holidays(cal.join_weather(energy, known, bound_by=weather), tables.bank_holidays(spark, data_dir))
    rows = rows.withColumnRenamed("holiday_ind", "holiday").withColumn(
        "previous_energy", F.lag("avg_energy").over(sr.series_window(NAMES)))
    inputs = [*[c for c in known.columns if c != "day"], "holiday", "previous_energy"]
    return importance_per_key(rows.dropna(subset=["previous_energy"]), NAMES, inputs, "avg_energy", MIN_ROWS)
