"""The forecaster that learns as records arrive, against a new least-squares fit for every record."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from meterflow.functions import rules
from meterflow.operators import replay as rp
from meterflow.sources import tables
from meterflow.streaming import online
from meterflow.streaming.common import run_available


def refitted(rows) -> dict:
    """(series, day) to (trained rows, source, prediction), each from a fit over all earlier rows."""
    out, series = {}, {}
    for r in rows:
        latest, previous, x, y = series.get(r.series_id, (None, None, [], []))
        if latest and r.day <= latest or r.actual_energy is None or not 1 <= r.actual_energy <= 30:
            continue
        inputs = [1.0, r.temperature, r.humidity, r.wind_speed, r.holiday, previous]
        complete, predicted, source = None not in inputs, r.rule, "rule"
        if complete and len(y) >= 30:
            value = np.array(inputs) @ np.linalg.lstsq(np.array(x, float), np.array(y), rcond=None)[0]
            if value > 0:
                predicted, source = min(25, max(5, value)), "model"
        out[r.series_id, r.day] = (len(y), source, predicted)
        if complete:
            x, y = [*x, inputs], [*y, r.actual_energy]
        series[r.series_id] = (r.day, r.actual_energy, x, y)
    return out


def test_predictions_equal_those_of_new_fits_whatever_the_batches(spark, sf0001, tmp_path):
    obs = tables.observations(spark, sf0001)
    rule = rules.rule_prediction("weather_cluster", F.col("holiday") == 1)
    events = rp.observation_events(obs).withColumn("rule", rule)
    expected = refitted(events.orderBy("emitted_at", "index").collect())
    assert {source for _, source, _ in expected.values()} == {"rule", "model"}
    middle = events.agg(F.percentile("index", 0.5)).first()[0]
    landing = str(tmp_path / "landing")
    for part in (F.col("index") < middle, F.col("index") >= middle):  # the second part arrives after a stop
        obs.filter(part).coalesce(1).write.mode("append").parquet(landing)
        run_available([online.start_online_forecasts(spark, landing, str(tmp_path / "run"))])
    in_parts = spark.read.parquet(str(tmp_path / "run" / "history")).filter("kind = 'scored'")
    for found in (online.online_forecast_stream(spark, sf0001), in_parts):
        got = {(r.series_id, r.date): r for r in found.collect()}
        assert got.keys() == expected.keys() and found.count() == len(got)
        for key, (rows, source, predicted) in expected.items():
            assert (got[key].trained_rows, got[key].source) == (rows, source)
            assert got[key].predicted == pytest.approx(predicted, abs=1e-6)
            assert got[key].error == pytest.approx(got[key].actual - predicted, abs=1e-6)
