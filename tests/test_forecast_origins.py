from datetime import date, timedelta

import numpy as np

from meterflow.operators import sarimax

FIRST = date(2013, 1, 1)


def forecasts(spark, values, origins):
    rows = [("s", FIRST + timedelta(days=i), float(v), 1.0, 0.0) for i, v in enumerate(values)]
    series = spark.createDataFrame(rows, "series_id string, day date, y double, a double, b double")
    asked = spark.createDataFrame([("s", o) for o in origins], "series_id string, origin date")
    out = sarimax.forecast_from_origins(series, asked, ["series_id"], "y", ["a", "b"], [1.0, 0.0], 3)
    return {r.date: r.forecast for r in out.collect()}


def test_forecasts_reach_across_a_gap_and_do_not_see_later_rows(spark):
    rng = np.random.default_rng(1)
    season = lambda i: 10 + 3 * np.sin(2 * np.pi * i / 12)
    days = np.arange(200)
    values = season(days) + rng.normal(0, 0.05, 200)
    last = FIRST + timedelta(days=199)
    early, late, far = FIRST + timedelta(days=149), last + timedelta(days=9), last + timedelta(days=90)
    got = forecasts(spark, values, [early, early, late, far, None])
    assert sorted(got) == [o + timedelta(days=s) for o in (early, late) for s in (1, 2, 3)]
    for day, value in got.items():
        assert abs(value - season((day - FIRST).days)) < 1
    changed = np.concatenate([values[:150], values[150:] + 50])
    again = forecasts(spark, changed, [early])
    assert all(again[d] == got[d] for d in again) and len(again) == 3
