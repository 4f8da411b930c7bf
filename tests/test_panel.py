"""Household and day factors, filled gaps, forecast bands, summed forecasts, and the importance of inputs."""

import datetime as dt
import math
import random
from itertools import permutations

import numpy as np
import pytest

from meterflow.operators.factors import fit_factors
from meterflow.operators.importance import importance_per_key, shared_r2
from meterflow.plans import cohorts, households, panel
from meterflow.sources import tables

SCHEMA = "household_id string, day date, energy_sum double"
START = dt.date(2013, 1, 1)


def energy_rows(n_households: int, n_days: int, noise: float = 0.0, seed: int = 3) -> list[tuple]:
    """Households that begin on different days and miss one day in ten; their use is a product of two planted factors."""
    rng = random.Random(seed)
    rows = []
    for h in range(n_households):
        for d in range(h * n_days // (2 * n_households), n_days):
            if rng.random() > 0.1:
                rows.append((f"h{h}", START + dt.timedelta(days=d), (1 + h) * (5 + math.sin(d / 9)) * (1 + noise * rng.random())))
    return rows


def test_factors_keep_the_sums_of_households_and_days(spark):
    rows = [*energy_rows(12, 80, noise=2.0), *[("empty", START + dt.timedelta(days=i), 0.0) for i in range(200, 203)],
            ("h1", START + dt.timedelta(days=90), 0.0)]
    found, days = fit_factors(spark.createDataFrame(rows, SCHEMA))
    factor = {r.household_id: r.household_factor for r in found.collect()}
    number = lambda day: (day - dt.date(1970, 1, 1)).days
    assert set(factor) == {f"h{i}" for i in range(12)} and days[number(START) + 90] == 0
    for place in (0, 1):
        energy, fitted = {}, {}
        for row in rows:
            if row[0] != "empty":
                energy[row[place]] = energy.get(row[place], 0) + row[2]
                fitted[row[place]] = fitted.get(row[place], 0) + factor[row[0]] * days[number(row[1])]
        assert fitted == pytest.approx(energy, rel=1e-8)


def test_adjusted_energy_undoes_the_changing_mix(spark):
    rows = energy_rows(10, 60)
    mean = sum(range(1, 11)) / 10
    out = panel.adjusted_energy(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r.day: r.adjusted_energy for r in out} == pytest.approx(
        {START + dt.timedelta(days=d): mean * (5 + math.sin(d / 9)) for d in range(60)}, rel=1e-8)
    assert any(abs(r.avg_energy - r.adjusted_energy) > 1 for r in out)
    full = [(f"h{h}", START + dt.timedelta(days=d), float(1 + (h * d) % 7)) for h in range(6) for d in range(20)]
    for r in panel.adjusted_energy(spark.createDataFrame(full, SCHEMA)).collect():
        assert r.households == 6 and r.adjusted_energy == pytest.approx(r.avg_energy, rel=1e-8)
    assert panel.adjusted_energy(spark.createDataFrame([], SCHEMA)).count() == 0


def test_gaps_are_filled_with_the_planted_product(spark):
    rows = [r for r in energy_rows(8, 50) if r[1] != START + dt.timedelta(days=30)]
    out = {(r.household_id, r.day): (r.energy_sum, r.source) for r in
           panel.filled_days(spark.createDataFrame(rows, SCHEMA)).collect()}
    known = {(h, day): value for h, day, value in rows}
    expected = 0
    for h in range(8):
        days = [day for name, day in known if name == f"h{h}"]
        for i in range((max(days) - min(days)).days + 1):
            day, expected = min(days) + dt.timedelta(days=i), expected + 1
            value, source = out[f"h{h}", day]
            if (f"h{h}", day) in known:
                assert (value, source) == (known[f"h{h}", day], "measured")
            else:
                d = (day - START).days
                want = None if d == 30 else pytest.approx((1 + h) * (5 + math.sin(d / 9)), rel=1e-8)
                assert source == "estimated" and value == want
    assert len(out) == expected


def test_importance_is_the_mean_gain_over_all_orders(spark):
    rng = np.random.default_rng(5)
    x = rng.normal(size=(120, 5))
    x[:, 1] = x[:, 0] * 1000 + rng.normal(size=120)
    x[:, 3], x[:, 4] = 7.0, x[:, 2]
    y = x[:, 0] + 0.5 * x[:, 2] + rng.normal(size=120)

    def r2(columns):
        design = np.column_stack([np.ones(120), x[:, list(columns)]])
        return 1 - ((y - design @ np.linalg.lstsq(design, y, rcond=None)[0]) ** 2).sum() / ((y - y.mean()) ** 2).sum()

    want = np.zeros(5)
    for order in permutations(range(5)):
        for i, column in enumerate(order):
            want[column] += (r2(order[:i + 1]) - r2(order[:i])) / math.factorial(5)
    assert shared_r2(x, y) == pytest.approx(want, abs=1e-8)
    assert shared_r2(x, np.ones(120)) is None
    rows = [(None, *map(float, r), float(v)) for r, v in zip(x, y)] + [("short", *[1.0] * 6)] * 9
    df = spark.createDataFrame(rows, "series string, a double, b double, c double, d double, e double, y double")
    out = importance_per_key(df, ["series"], list("abcde"), "y", 100).collect()
    assert {r.series for r in out} == {None}
    assert {r.input: r.importance for r in out} == pytest.approx(dict(zip("abcde", want)), abs=1e-8)


def test_cohort_importance_adds_up_to_a_share(spark, sf0001):
    totals = {}
    for r in cohorts.cohort_feature_importance(spark, sf0001).collect():
        totals.setdefault((r.acorn_group, r.tariff), []).append(r.importance)
    assert totals and all(len(v) == 11 and 0 < sum(v) <= 1 for v in totals.values())


def test_bands_are_as_wide_as_past_errors(spark, sf0001):
    rows = households.band_rows(households.repaired_days(spark, sf0001), tables.weather_days(spark, sf0001),
                                tables.bank_holidays(spark, sf0001)).toPandas()
    x = np.column_stack([np.ones(len(rows)), rows[households.POOLED_INPUTS].to_numpy(float)])
    train = (rows["role"] == "train").to_numpy()
    rows["predicted"] = x @ np.linalg.lstsq(x[train], rows["energy_sum"][train], rcond=None)[0]
    expected = {}
    for name, group in rows.sort_values("day").groupby("household_id"):
        held = group.iloc[-90:]
        width = sorted((held["energy_sum"] - held["predicted"]).abs()[:60])[56]
        for r in held.iloc[60:].itertuples():
            expected[name, r.day] = (r.predicted - width, r.predicted + width, r.energy_sum > r.predicted + width)
    out = households.household_forecast_bands(spark, sf0001).collect()
    assert len(out) == len(expected)
    for r in out:
        lower, upper, high = expected[r.household_id, r.day]
        assert (r.lower, r.upper) == pytest.approx((lower, upper), abs=1e-6)
        assert r.alert == ("HIGH CONSUMPTION" if high else "NORMAL")


def test_one_household_forecasts_like_its_mean_and_test_energy_changes_nothing(spark, sf0001):
    weather, holidays = tables.weather_days(spark, sf0001), tables.bank_holidays(spark, sf0001)
    rows = [r for r in energy_rows(2, 260, noise=0.3) if r[0] == "h1"]
    last = sorted(r[1] for r in rows)[-30]

    def run(rows):
        each, whole = panel.bottom_up(spark.createDataFrame(rows, SCHEMA), weather, holidays)
        forecast = {r.day: r.forecast for r in each.filter("household_id = 'h1'").collect()}
        return forecast, {r.day: r.top_down for r in whole.collect()}, {r.household_id for r in each.filter("failed").collect()}

    forecast, mean, failed = run(rows)
    assert len(forecast) == 30 and forecast == pytest.approx(mean, rel=1e-9) and not failed
    assert run([(h, day, 99.0 if day >= last else v) for h, day, v in rows])[:2] == (forecast, mean)
    flat = [("flat", day, 4.0) for _, day, _ in rows]
    assert run([*rows, *flat, ("new", rows[-1][1], 1.0)])[0] == pytest.approx(forecast, rel=1e-9)
    assert panel.bottom_up(spark.createDataFrame(rows[:50], SCHEMA), weather, holidays) is None


def test_adjusted_energy_leaves_out_empty_households_without_joining_the_days_to_them(spark):
    rows = [("a", START, 2.0), ("b", START, 4.0), ("none", START, 0.0), ("none", START + dt.timedelta(days=1), 0.0)]
    out = panel.adjusted_energy(spark.createDataFrame(rows, SCHEMA))
    assert [(r.day, r.households, r.avg_energy) for r in out.collect()] == [(START, 2, 3.0)]
    plan = out._jdf.queryExecution().optimizedPlan().toString()
    assert not [line for line in plan.splitlines() if "Join" in line and "household_id" in line]
