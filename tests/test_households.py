import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from meterflow.operators import sarimax as sx
from meterflow.plans import households as H
from meterflow.sources import tables


def test_profile_clusters_are_a_fixed_point(spark, sf001):
    rows = H.household_profile_clusters(spark, sf001).toPandas()
    points, cluster = rows[H.MONTHS].to_numpy(), rows["cluster"].to_numpy()
    means = np.array([points[cluster == k].mean(axis=0) for k in range(3)])
    far = ((points[:, None] - means[None]) ** 2).sum(axis=2)
    assert (far[range(len(rows)), cluster] <= far.min(axis=1) + 1e-9).all()
    assert (np.diff(means[:, 0]) >= 0).all() and len(set(rows["household_id"])) == len(rows)


def test_pooled_forecast_is_least_squares(spark, sf0001):
    rows = H.pooled_rows(H.repaired_days(spark, sf0001), spark.read.parquet(f"{sf0001}/weather_days.parquet"),
                         spark.read.parquet(f"{sf0001}/bank_holidays.parquet")).toPandas()
    x, y = np.column_stack([np.ones(len(rows)), rows[H.POOLED_INPUTS].to_numpy(float)]), rows["energy_sum"].to_numpy()
    train = (rows["role"] == "train").to_numpy()
    want = x @ np.linalg.lstsq(x[train], y[train], rcond=None)[0]
    expected = dict(zip(zip(rows["household_id"][~train], rows["day"][~train]), want[~train]))
    got = {(r.household_id, r.day): r.predicted for r in H.pooled_household_forecast(spark, sf0001).collect()}
    assert got == pytest.approx(expected, abs=1e-6)


def test_arima_summary_finds_planted_effects(spark):
    rng = np.random.default_rng(4)
    rows = []
    for name, with_holidays in (("both", True), ("no holidays", False)):
        cluster, holiday = rng.integers(0, 3, 500), rng.random(500) < 0.05 * with_holidays
        y = 20 + np.cumsum(rng.normal(0, 0.3, 500)) + 1.5 * cluster - 2.0 * holiday
        rows += [(name, i, float(v), float(c), float(h)) for i, (v, c, h) in enumerate(zip(y, cluster, holiday))]
    rows += [("short", i, 1.0, 0.0, 0.0) for i in range(99)] + [("flat", i, 1.0, 0.0, 0.0) for i in range(200)]
    df = spark.createDataFrame(rows, "household_id string, n int, value double, weather_cluster double, holiday_ind double")
    out = sx.summarise_fleet(df.withColumn("day", F.date_add(F.lit("2012-01-01").cast("date"), F.col("n"))),
                             ["household_id"], "value", ["weather_cluster", "holiday_ind"]).collect()
    got = {(r.household_id, r.parameter): r for r in out}
    assert len(got) == 39 and not any(name == "short" for name, _ in got)
    for key, planted in ((("both", "weather_cluster"), 1.5), (("both", "holiday_ind"), -2.0)):
        assert abs(got[key].estimate - planted) < 4 * got[key].std_error < 0.5 and got[key].p_value < 1e-6
    assert got["no holidays", "holiday_ind"][2:] == (None,) * 6 and got["no holidays", "sigma2"].std_error > 0
    assert all(got["flat", p][2:] == (None,) * 6 for p in sx.SUMMARY_NAMES)


@pytest.mark.parametrize("job", [H.pooled_household_forecast, H.household_forecast_bands])
def test_one_model_for_all_households_holds_no_rows_in_memory(spark, sf0001, monkeypatch, job):
    def refused(self):
        raise AssertionError("all training rows were cached")

    monkeypatch.setattr(type(spark.range(1)), "cache", refused)
    assert job(spark, sf0001).count() > 0


START = dt.date(2013, 1, 10)


def household_days(spark):
    """Made-up days: ``a`` has 45, one of them incomplete, and ``b`` has too few for seven previous values."""
    rows = [("a", START + dt.timedelta(i), float(i), i != 10) for i in range(45)]
    rows += [("b", START + dt.timedelta(i), 1.0, True) for i in range(7)]
    return spark.createDataFrame(rows, "household_id string, day date, energy_sum double, complete boolean")


@pytest.mark.parametrize("split", [H.pooled_rows, H.band_rows])
def test_household_days_are_sorted_once_and_before_their_inputs_are_added(spark, sf0001, split):
    rows = split(household_days(spark), tables.weather_days(spark, sf0001), tables.bank_holidays(spark, sf0001))
    plan = rows._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Sort [household_id") == 1
    assert plan.index("BroadcastHashJoin") < plan.index("Sort [household_id")  # plans are printed from the last step


def test_previous_values_skip_incomplete_days_and_follow_odd_weather(spark, sf0001):
    stamps = [dt.datetime.combine(START, dt.time()) + dt.timedelta(i) for i in range(45) if i != 20]
    stamps = spark.createDataFrame([(t,) for t in [*stamps, stamps[-1] + dt.timedelta(hours=5)]], "time timestamp")
    weather = tables.weather_days(spark, sf0001).fillna(0.0).limit(1).drop("time").crossJoin(stamps)  # the last day twice
    rows = H.pooled_rows(household_days(spark), weather, tables.bank_holidays(spark, sf0001)).collect()
    values = [float(i) for i in range(45) if i != 10]
    want = [(v, *values[n - 7:n]) for n, v in enumerate(values) if n >= 7 and v != 20] + [(44.0, *values[-8:-1])]
    assert sorted((r.energy_sum, *[r[f"lag_{k}"] for k in range(7, 0, -1)]) for r in rows) == want
    assert sorted(r.energy_sum for r in rows if r.role == "test") == [v for v, *_ in want[-30:]]
