"""Replay scoring of daily observation records.

Per series, records are taken in emission order. A record whose day is on or
before the latest day already scored is *late*: it is set aside and changes
nothing. Records with a missing or implausible actual are dropped. The rest are
scored by the fallback rules, and a prediction far from the actual is replaced
by the mean of the series' last five final predictions.

Lateness needs only a running maximum, so it is a window function. The guard
feeds final predictions back into later rows, so it is a recurrence: it runs as
``mapInPandas`` over rows hash-partitioned by series and sorted in emission
order, carrying at most five values per series. Memory stays bounded however
long a series is, and the one shuffle is shared with the lateness window.
"""

from __future__ import annotations

import math
from collections import deque
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterflow.functions import rules
from meterflow.functions.parsing import parse_utc_timestamp
from meterflow.session import ship_package

GUARD_HIGH, GUARD_LOW = 2.5, 0.4
GUARD_MEMORY = 5
NO_CODE_PREDICTION = 11.0
# Stagnation guard on model forecasts: with more than five predictions in the
# history, a forecast within 0.5 kWh of the last five's mean falls back to the rules.
STAGNATION_HISTORY, STAGNATION_GAP = 5, 0.5


def guard_step(rule: float, actual: float, coded: bool, model: float | None, recent, history: int) -> tuple[float, str]:
    """Final prediction of one scored record, and its source, given the series' recent final predictions.

    A model forecast is used (clamped) unless it is missing, not positive, or
    stagnant; otherwise the rule value. Then a prediction above 2.5x or below
    0.4x the actual is replaced by the mean of the recent predictions, if any.
    A record without a weather code gets 11.0 unguarded.
    """
    if not coded:
        return NO_CODE_PREDICTION, "default"
    p, source = rule, "rule"
    if model is not None and not math.isnan(model):
        stagnant = history > STAGNATION_HISTORY and abs(model - sum(recent) / len(recent)) < STAGNATION_GAP
        if not stagnant and model > 0:
            p, source = min(rules.CLAMP_HI, max(rules.CLAMP_LO, model)), "model"
    if recent and (p > GUARD_HIGH * actual or p < GUARD_LOW * actual):
        p, source = sum(recent) / len(recent), "mean"
    return p, source


SCORED_SCHEMA = T.StructType([
    T.StructField("series_id", T.StringType()),
    T.StructField("index", T.LongType()),
    T.StructField("date", T.DateType()),
    T.StructField("emitted_at", T.TimestampType()),
    T.StructField("kind", T.StringType()),
    T.StructField("actual", T.DoubleType()),
    T.StructField("predicted", T.DoubleType()),
    T.StructField("rule", T.DoubleType()),
    T.StructField("error", T.DoubleType()),
])


def observation_events(obs: DataFrame) -> DataFrame:
    """Observation records with the day as a date and the emission time as a timestamp."""
    return obs.withColumn("day", F.to_date("date")).withColumn("emitted_at", parse_utc_timestamp("timestamp"))


def distinct_observations(obs: DataFrame) -> DataFrame:
    """One row per (series, index); rows sharing both are identical copies."""
    return obs.dropDuplicates(["series_id", "index"])


def rule_for_observation() -> F.Column:
    """Rule prediction of a record; records without a weather code get 11.0."""
    return F.when(F.col("weather_cluster").isNull(), F.lit(NO_CODE_PREDICTION)).otherwise(
        rules.rule_prediction("weather_cluster", F.col("holiday") == 1))


def mark_late(events: DataFrame, partitions: int | None = None) -> DataFrame:
    """Add ``late``: the day is on or before the latest day already scored for the series.

    The latest scored day equals the running maximum day of earlier records
    with a plausible actual, because such a record is scored exactly when it
    raises that maximum.
    """
    by_series = events.repartition(partitions, "series_id") if partitions else events.repartition("series_id")
    ordered = by_series.sortWithinPartitions("series_id", "emitted_at", "index")
    w = (Window.partitionBy("series_id").orderBy("emitted_at", "index")
         .rowsBetween(Window.unboundedPreceding, -1))
    plausible = rules.is_plausible("actual_energy")
    latest = F.max(F.when(plausible, F.col("day"))).over(w)
    return ordered.withColumn("late", F.coalesce(F.col("day") <= latest, F.lit(False))).withColumn(
        "plausible", plausible)


def _guard_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Apply the guards along rows sorted by series and emission order."""
    current, recent, history = None, deque(maxlen=GUARD_MEMORY), 0
    for pdf in batches:
        if pdf.empty:
            continue
        series = pdf["series_id"].tolist()
        kind = np.where(pdf["late"].to_numpy(), "late", np.where(pdf["plausible"].to_numpy(), "scored", "dropped"))
        actual = pdf["actual_energy"].to_numpy(dtype="float64", na_value=np.nan)
        rule = pdf["rule"].to_numpy(dtype="float64", na_value=np.nan)
        model = pdf["model_forecast"].to_numpy(dtype="float64", na_value=np.nan)
        coded = pdf["weather_cluster"].notna().to_numpy()
        predicted = []
        steps = zip(series, (kind == "scored").tolist(), rule.tolist(), actual.tolist(), coded.tolist(), model.tolist())
        for name, scored, *known in steps:
            if name != current:
                current, recent, history = name, deque(maxlen=GUARD_MEMORY), 0
            if not scored:
                predicted.append(math.nan)
                continue
            p, _ = guard_step(*known, recent, history)
            predicted.append(p)
            recent.append(p)
            history += 1
        out = pd.DataFrame({
            "series_id": pdf["series_id"],
            "index": pdf["index"],
            "date": pdf["day"],
            "emitted_at": pdf["emitted_at"],
            "kind": kind,
            "actual": actual,
            "predicted": predicted,
            "rule": rule,
        })
        out["error"] = out["actual"] - out["predicted"]
        yield out


def score_replay(obs: DataFrame, forecasts: DataFrame | None = None, partitions: int | None = None) -> DataFrame:
    """Every record with its ``kind`` (scored, late or dropped) and, when scored, its prediction.

    ``forecasts`` (series_id, index, model_forecast) optionally supplies a model
    forecast per record; the rules answer where it has none.
    """
    events = observation_events(obs).withColumn("rule", rule_for_observation())
    if forecasts is not None:
        events = events.join(forecasts.select("series_id", "index", "model_forecast"), ["series_id", "index"], "left")
    else:
        events = events.withColumn("model_forecast", F.lit(None).cast("double"))
    marked = mark_late(events, partitions).select(
        "series_id", "index", "day", "emitted_at", "actual_energy", "weather_cluster", "rule", "model_forecast",
        "late", "plausible")
    ship_package(marked.sparkSession)
    return marked.mapInPandas(_guard_batches, SCORED_SCHEMA)


def scored_rows(obs: DataFrame) -> DataFrame:
    s = score_replay(obs).filter(F.col("kind") == "scored")
    return s.select("series_id", "date", "actual", "predicted", "error")


def late_rows(obs: DataFrame) -> DataFrame:
    events = observation_events(obs).withColumn("rule", F.lit(None).cast("double"))
    late = mark_late(events).filter("late")
    return late.select("series_id", "index", F.col("day").alias("date"), F.col("emitted_at"))


def accuracy_metrics(scored: DataFrame, keys=("series_id",), actual: str = "actual",
                     predicted: str = "predicted", also: dict[str, Column] | None = None) -> DataFrame:
    """The predictor's history metrics per key, with its guards, and the aggregates ``also`` by name.

    All scores are 0 below two rows; MAPE divides by actual + 1e-10; R² is 0
    when the actuals are constant.
    """
    a, p = F.col(actual), F.col(predicted)
    e = a - p
    agg = scored.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("count"),
        F.avg(F.abs(e)).alias("_mae"),
        F.sqrt(F.avg(e * e)).alias("_rmse"),
        (F.avg(F.abs(e) / (a + 1e-10)) * 100).alias("_mape"),
        F.sum(e * e).alias("_ssres"),
        (F.var_pop(a) * F.count(F.lit(1))).alias("_sstot"),
        (F.min(a) == F.max(a)).alias("_constant"),
        *[column.alias(name) for name, column in (also or {}).items()],
    )
    small = F.col("count") < 2
    r2 = F.when(F.col("_constant"), F.lit(0.0)).otherwise(1 - F.col("_ssres") / F.col("_sstot"))
    return agg.select(
        *keys, "count",
        F.when(small, 0.0).otherwise(F.col("_mae")).alias("mae"),
        F.when(small, 0.0).otherwise(F.col("_rmse")).alias("rmse"),
        F.when(small, 0.0).otherwise(F.col("_mape")).alias("mape"),
        F.when(small, 0.0).otherwise(r2).alias("r2"),
        *(also or {}),
    )


def holdout_metrics(df: DataFrame, keys=("series_id",), actual: str = "actual", predicted: str = "predicted",
                    with_mape: bool = True) -> DataFrame:
    """MAE, RMSE, MAPE (over non-zero actuals) and R² (null for constant actuals) per key."""
    a, p = F.col(actual), F.col(predicted)
    e = a - p
    aggs = [
        F.count(F.lit(1)).alias("count"),
        F.avg(F.abs(e)).alias("mae"),
        F.sqrt(F.avg(e * e)).alias("rmse"),
    ]
    if with_mape:
        aggs.append((F.avg(F.when(a != 0, F.abs(e) / F.abs(a))) * 100).alias("mape"))
    r2 = F.try_subtract(F.lit(1.0), F.try_divide(F.sum(e * e), F.var_pop(a) * F.count(F.lit(1))))
    aggs.append(F.when(F.min(a) < F.max(a), r2).alias("r2"))
    return df.groupBy(*keys).agg(*aggs)
