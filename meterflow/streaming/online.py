"""A forecaster that learns from every record of the replay stream right after it has predicted it.

Each series has a linear model of its own. Its state is the count, the means, the
joint moments and the ranges of the rows learned from, about sixty numbers
however long the series gets. Order, late and dropped records are those of
``streaming.replay``.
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
from meterflow.session import job_folder, ship_package
from meterflow.sources import tables
from meterflow.streaming.common import run_available, start_file_sink

INPUTS = ["temperature", "humidity", "wind_speed", "holiday"]  # and the actual value of the record scored before
WIDTH = len(INPUTS) + 2
MIN_ROWS = 30
OUTPUT_SCHEMA = T.StructType([
    T.StructField("series_id", T.StringType()),
    T.StructField("index", T.LongType()),
    T.StructField("date", T.DateType()),
    T.StructField("kind", T.StringType()),
    T.StructField("actual", T.DoubleType()),
    T.StructField("trained_rows", T.LongType()),
    T.StructField("source", T.StringType()),
    T.StructField("predicted", T.DoubleType()),
    T.StructField("error", T.DoubleType()),
])
STATE_SCHEMA = T.StructType([
    T.StructField("latest", T.DateType()),
    T.StructField("previous", T.DoubleType()),
    T.StructField("rows", T.LongType()),
    *[T.StructField(name, T.ArrayType(T.DoubleType())) for name in ("means", "moments", "low", "high")],
])


class RunningFit:
    """Least squares over all rows seen so far, kept as centred moments of the inputs and the target (last)."""

    def __init__(self, rows: int = 0, means=None, moments=None, low=None, high=None):
        self.rows = rows
        self.means = np.zeros(WIDTH) if means is None else np.array(means)
        self.moments = np.zeros((WIDTH, WIDTH)) if moments is None else np.array(moments).reshape(WIDTH, WIDTH)
        self.low = np.full(WIDTH, np.inf) if low is None else np.array(low)
        self.high = np.full(WIDTH, -np.inf) if high is None else np.array(high)

    def add(self, inputs: np.ndarray, target: float) -> None:
        row = np.append(inputs, target)
        self.rows += 1
        before = row - self.means
        self.means = self.means + before / self.rows
        self.moments = self.moments + np.outer(before, row - self.means)
        self.low, self.high = np.minimum(self.low, row), np.maximum(self.high, row)

    def predict(self, inputs: np.ndarray) -> float:
        """The model's value; inputs that have been constant so far are left out."""
        used = np.flatnonzero(self.low[:-1] < self.high[:-1])
        scale = np.sqrt(np.diag(self.moments)[used])
        between = self.moments[np.ix_(used, used)] / np.outer(scale, scale)
        slopes = np.linalg.pinv(between, rcond=1e-12, hermitian=True) @ (self.moments[used, -1] / scale)
        return float(self.means[-1] + slopes @ ((inputs - self.means[:-1])[used] / scale))

    def state(self) -> tuple:
        return self.rows, self.means.tolist(), self.moments.ravel().tolist(), self.low.tolist(), self.high.tolist()


def _predict_then_learn(key, pdfs, state):
    """Predict one series' new records in emission order, learning from each before the next."""
    pdf = pd.concat(list(pdfs), ignore_index=True).sort_values(["emitted_at", "index"], kind="stable")
    latest, previous, *fitted = state.get if state.exists else (None, None)
    fit = RunningFit(*fitted)
    known = pdf[INPUTS].to_numpy(dtype="float64", na_value=np.nan)
    out = []
    for inputs, row in zip(known, pdf.itertuples(index=False)):
        actual = row.actual_energy
        if latest is not None and row.day <= latest:
            out.append((row.series_id, row.index, row.day, "late", actual, None, None, None, None))
        elif not pd.isna(actual) and rules.OUTLIER_LO <= actual <= rules.OUTLIER_HI:
            inputs = np.append(inputs, np.nan if previous is None else previous)
            complete, rows = not np.isnan(inputs).any(), fit.rows
            predicted, source = row.rule, "rule"
            if complete and rows >= MIN_ROWS and (value := fit.predict(inputs)) > 0:
                predicted, source = min(rules.CLAMP_HI, max(rules.CLAMP_LO, value)), "model"
            if complete:
                fit.add(inputs, actual)
            latest, previous = row.day, float(actual)
            out.append((row.series_id, row.index, row.day, "scored", actual, rows, source, predicted, actual - predicted))
    state.update((latest, previous, *fit.state()))
    yield pd.DataFrame(out, columns=OUTPUT_SCHEMA.fieldNames()).astype({"trained_rows": "Int64"})


def start_online_forecasts(spark: SparkSession, source: str, run_folder: str, available_now: bool = True,
                           max_files_per_trigger: int | None = None):
    """Append scored and late records to the history table of ``run_folder``, partitioned by ``kind``."""
    events = rp.observation_events(tables.read_stream(spark, source, "observations", max_files_per_trigger))
    slim = events.select("series_id", "index", "day", "emitted_at", "actual_energy", *INPUTS,
                         rules.rule_prediction("weather_cluster", F.col("holiday") == 1).alias("rule"))
    ship_package(spark)
    scored = slim.groupBy("series_id").applyInPandasWithState(
        _predict_then_learn, OUTPUT_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout)
    return start_file_sink(scored.withColumn("written_at", F.current_timestamp()), f"{run_folder}/history",
                           f"{run_folder}/_checkpoints/history", partition_by=["kind"], available_now=available_now)


def online_forecast_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every arriving daily record predicted by a model that has learned from all earlier ones, the rules until it can."""
    folder = job_folder(spark, "online_forecast_stream")
    run_available([start_online_forecasts(spark, tables.stream_path(data_dir, "observations"), folder)])
    return spark.read.schema(OUTPUT_SCHEMA).parquet(f"{folder}/history").filter("kind = 'scored'").select(
        "series_id", "date", "actual", "trained_rows", "source", "predicted", "error")
