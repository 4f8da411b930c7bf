import math
import time

import numpy as np
import pytest
from pyspark.sql import functions as F
from meterflow.operators import series


def test_small_series_helpers(spark):
    from meterflow.operators import series as sr
    # Made-up series for the hand-worked cases.
    df = spark.createDataFrame([("a", i, float(v)) for i, v in enumerate([1, 4, 9, 16])], "k string, day int, x double")
    assert [r["diff"] for r in sr.difference(df, "x", 1, ("k",)).orderBy("day").collect()] == [3.0, 5.0, 7.0]
    five = spark.createDataFrame([("a", i, float(i + 1)) for i in range(5)], "k string, day int, x double")
    framed = sr.lag_features(five, "x", n_in=2, n_out=2, keys=("k",)).orderBy("day").collect()
    assert [(r["lag_2"], r["lag_1"], r["x"], r["lead_1"]) for r in framed] == [(1.0, 2.0, 3.0, 4.0), (2.0, 3.0, 4.0, 5.0)]
    hundred = spark.createDataFrame([("a", i) for i in range(100)], "k string, day int")
    split = sr.holdout_split(hundred, 30, 0, ("k",)).groupBy("role").count().collect()
    assert {r["role"]: r["count"] for r in split} == {"train": 70, "test": 30}
    split = sr.holdout_split(hundred, 30, 1, ("k",)).groupBy("role").count().collect()
    assert {r["role"]: r["count"] for r in split} == {"train": 70, "test": 29}
    assert [r["day"] for r in sr.first_n(hundred, 3, ("k",)).orderBy("day").collect()] == [0, 1, 2]
    req = spark.createDataFrame([(1, "2012-12-30")], "id int, origin string").selectExpr("id", "to_date(origin) AS origin")
    dates = [str(r["date"]) for r in sr.future_days(req, days=3).orderBy("step").collect()]
    assert dates == ["2012-12-31", "2013-01-01", "2013-01-02"]


def test_daily_profiles_reject_unknown_names(spark, sf0001):
    from meterflow.operators.daily import build_daily_features
    from meterflow.sources import tables
    with pytest.raises(ValueError):
        build_daily_features(tables.meter_readings(spark, sf0001), tables.weather_days(spark, sf0001),
                             tables.bank_holidays(spark, sf0001), "weekly")


def test_autocorrelation_of_a_long_series_takes_no_square_of_its_length(spark):
    rows = spark.range(40_000).select(F.col("id").alias("day"), F.sin(F.col("id").cast("double")).alias("x"))
    began = time.time()
    found = {r.lag: r.acf for r in series.acf(rows, "x", 3).collect()}
    assert time.time() - began < 15
    assert all(abs(found[k] - math.cos(k)) < 1e-3 for k in found) and len(found) == 4
