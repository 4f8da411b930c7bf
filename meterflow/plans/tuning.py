"""Search the settings of the recurrent network and the seasonal ARIMA model for every cohort.

Every pair of cohort and setting is a group of its own, so all of them are
fitted side by side. A cohort's series has one row a day and is repeated once
for each setting.
"""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterflow.operators import lstm
from meterflow.operators import sarimax as sx
from meterflow.plans.cohorts import EXOG, KEYS, MIN_ROWS, NAMES, TEST_ROWS, cohort_series, weather_groups, with_clusters
from meterflow.session import materialize, ship_package

SETTINGS = {
    "lstm": {f"units={units},lags={lags}": (units, lags) for units in (25, 50, 100) for lags in (7, 14, 28)},
    "sarimax": {f"p={p},s={s}": (p, s) for p in (1, 7) for s in (7, 12)},
}


def network_forecast(y: np.ndarray, x: np.ndarray, known: int, units: int, lags: int, seed: int) -> np.ndarray:
    """The rows after the first ``known`` ones, each from the ``lags`` true values before it and its regressors ``x``."""
    before = np.lib.stride_tricks.sliding_window_view(y, lags)[:-1]
    values = np.column_stack([x[lags:], before, y[lags:]])
    train = values[:known - lags]
    low, high = train.min(axis=0), train.max(axis=0)
    scaled = lstm.scale(values, low, high)
    params, _ = lstm.train(scaled[:len(train), :-1], scaled[:len(train), -1], seed, units=units)
    return lstm.forward(params, scaled[len(train):, :-1])[0] * (high[-1] - low[-1]) + low[-1]


def arima_forecast(y: np.ndarray, x: np.ndarray, known: int, p: int, s: int) -> np.ndarray:
    """The rows after the first ``known`` ones, forecast in one go; not a number where the model can't be fitted."""
    try:
        fit = sx.fit_series(y[:known], x[:known], p, s)
    except (np.linalg.LinAlgError, ValueError):
        fit = {"status": "failed"}
    if fit["status"] != "ok":
        return np.full(len(y) - known, np.nan)
    return sx.forecast(y[:known], x[:known], fit["params"], x[known:], fit["last_e"], p, s)


def errors(series: DataFrame, settings: DataFrame) -> DataFrame:
    """``settings`` (cohort, model, setting) with the RMSE on the last 30 rows of each series, fitted on all rows before.

    Null where a model can't be fitted.
    """
    known = F.col("at") <= F.col("rows") - TEST_ROWS
    ranges, centres = weather_groups(series.filter(known), KEYS)
    rows = with_clusters(series, ranges, centres, KEYS).select(*KEYS, "day", "avg_energy", *EXOG)

    def run(key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        cohort, model, setting = key
        pdf = pdf.sort_values("day")
        y, x = pdf["avg_energy"].to_numpy(float), pdf[EXOG].to_numpy(float)
        split = len(y) - TEST_ROWS
        if model == "lstm":
            found = network_forecast(y, x, split, *SETTINGS[model][setting], zlib.crc32(cohort.encode()))
        else:
            found = arima_forecast(y, x, split, *SETTINGS[model][setting])
        rmse = float(np.sqrt(np.mean((y[split:] - found) ** 2)))
        return pd.DataFrame([(*key, rmse if np.isfinite(rmse) else None)], columns=[*KEYS, "model", "setting", "rmse"])

    ship_package(series.sparkSession)
    return materialize(rows.join(settings, KEYS).groupBy(*KEYS, "model", "setting").applyInPandas(
        run, "cohort string, model string, setting string, rmse double"))


def tuned(series: DataFrame) -> DataFrame:
    """Each cohort's settings with their error on the 30 rows before the test rows, and the test error of the best."""
    listed = F.array(*[F.struct(F.lit(m).alias("model"), F.lit(s).alias("setting")) for m in SETTINGS for s in SETTINGS[m]])
    earlier = series.filter(F.col("at") <= F.col("rows") - TEST_ROWS).withColumn("rows", F.col("rows") - TEST_ROWS)
    tried = errors(earlier, series.select(*KEYS).distinct().select(*KEYS, F.inline(listed)))
    place = F.row_number().over(Window.partitionBy(*KEYS, "model").orderBy(F.asc_nulls_last("rmse"), "setting"))
    ranked = materialize(tried.withColumn("chosen", (place == 1) & F.col("rmse").isNotNull()).withColumnRenamed(
        "rmse", "validation_rmse"))
    final = errors(series, ranked.filter("chosen").select(*KEYS, "model", "setting"))
    return ranked.join(final.withColumnRenamed("rmse", "test_rmse"), [*KEYS, "model", "setting"], "left")


def cohort_model_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nine settings of the network and four of the ARIMA model, tried on every cohort; the best is fitted anew and tested."""
    series = materialize(cohort_series(spark, data_dir).filter(F.col("rows") >= MIN_ROWS + TEST_ROWS))
    names = series.select(*KEYS, *NAMES).distinct()
    return tuned(series).join(names, KEYS).select(*NAMES, "model", "setting", "validation_rmse", "chosen", "test_rmse")
