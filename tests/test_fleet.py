import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from meterflow.functions import rules
from meterflow.operators import sarimax as sx


def _planted(seed=0, n=700):
    rng = np.random.default_rng(seed)
    x = np.column_stack([rng.integers(0, 3, n), (rng.random(n) < 0.05).astype(float)])
    e = rng.normal(scale=0.5, size=n + 50)
    v = np.zeros(n + 50)
    for t in range(20, n + 50):
        v[t] = 0.5 * v[t - 1] + e[t]
    u = np.zeros(n + 50)
    for t in range(14, n + 50):
        u[t] = v[t] + u[t - 1] + u[t - 12] - u[t - 13]
    return u[50:] + x @ np.array([1.5, -2.0]), x


def test_sarimax_recovers_planted_regressors_and_noise():
    y, x = _planted()
    r = sx.fit_series(y, x)
    assert r["status"] == "ok"
    assert np.allclose(r["params"][:2], [1.5, -2.0], atol=0.1)
    assert abs(r["sigma2"] - 0.25) < 0.05


def test_short_series_gets_a_status_not_an_error():
    y, x = _planted(n=40)
    assert sx.fit_series(y, x)["status"] == "too short"


def test_forecast_continues_a_planted_series():
    y, x = _planted(seed=3, n=760)
    r = sx.fit_series(y[:730], x[:730])
    fc = sx.forecast(y[:730], x[:730], r["params"], x[730:], r["last_e"])
    naive = np.abs(y[730:] - y[729]).mean()
    assert np.abs(y[730:] - fc).mean() < naive * 1.5


def test_model_backed_horizon_forecast(spark, sf001):
    from meterflow.plans import requests as R
    out = R.horizon_forecast_sarimax(spark, sf001)
    base = R.horizon_forecast(spark, sf001)
    assert out.count() == base.count()
    rows = out.collect()
    assert all(5.0 <= r["predicted_energy"] <= 25.0 for r in rows)
    assert any(r["source"] == "model" for r in rows)
    for r in rows:
        if r["source"] == "rules":
            assert r["predicted_energy"] == 11.0
        assert abs(r["lower_bound"] - r["predicted_energy"] * (1 - 1.96 * 0.15)) < 1e-9


def test_blocked_ma_filter_matches_the_recurrence():
    rng = np.random.default_rng(9)
    for n in (1, 31, 32, 33, 500):
        a = rng.normal(size=n)
        for c in (0.0, 0.5, -0.95, 0.99):
            e, prev = np.empty(n), 0.0
            for t in range(n):
                prev = a[t] + c * prev
                e[t] = prev
            assert np.allclose(sx.ma_filter(a, c), e, rtol=1e-10, atol=1e-12)


def test_analytic_jacobian_matches_finite_differences():
    y, x = _planted(seed=4, n=300)
    w = sx._diff(y, 12)
    z = np.column_stack([sx._diff(x[:, j], 12) for j in range(2)])
    rng = np.random.default_rng(0)
    params = np.concatenate([[1.2, -1.5, 0.05], rng.normal(scale=0.1, size=7), [0.3, 0.4]])
    e = sx._residuals(params, w, z, 7, 12)
    J = sx._jacobian(params, w, z, e, 7, 12)
    for j in range(len(params)):
        h = 1e-6
        up, dn = params.copy(), params.copy()
        up[j] += h
        dn[j] -= h
        num = (sx._residuals(up, w, z, 7, 12) - sx._residuals(dn, w, z, 7, 12)) / (2 * h)
        assert np.allclose(J[:, j], num, rtol=1e-5, atol=1e-6), j


def test_series_fitted_together_get_the_fits_they_get_alone():
    series = [_planted(seed=i, n=n) for i, n in enumerate((700, 300, 120, 40))]
    y, x = _planted(seed=9, n=200)
    gap = np.where(np.arange(200) == 50, np.nan, y)
    series += [(np.full(200, 3.0), np.zeros((200, 2))), (gap, x), (y, np.zeros((200, 2)))]
    found = sx.fit_many(series)
    assert [r["status"].split(":")[0] for r in found] == ["ok", "ok", "ok", "too short", "failed", "failed", "ok"]
    for r, (y, x) in zip(found, series):
        if r["status"] == "ok":
            alone = sx.fit_series(y, x)
            assert np.allclose(r["params"], alone["params"], rtol=1e-8, atol=1e-10) and np.isclose(r["last_e"], alone["last_e"])
            e = sx.one_step_in_sample(y, x, r["params"])[1]
            assert np.isclose(r["sse"], np.nansum(e ** 2))


def test_parts_of_series_are_cut_by_position(spark):
    rows = sx.as_arrays(spark.createDataFrame(
        [(name, dt.date(2013, 1, 1 + i), float(i)) for name, n in (("long", 5), ("short", 1)) for i in reversed(range(n))],
        "household_id string, day date, value double"), ["household_id"], "day", ["value"])
    before = F.greatest(F.size("days") - 2, F.lit(0))
    first, last = (sx.part_of(rows, ["value"], *part) for part in ((1, before), (before + 1, F.size("days") - before)))
    assert {r.household_id: r.value for r in first.collect()} == {"long": [0.0, 1.0, 2.0]}
    assert {r.household_id: r.value for r in last.collect()} == {"long": [3.0, 4.0], "short": [0.0]}


def test_standard_errors_of_many_series_are_those_of_each():
    series = [_planted(seed=i, n=n) for i, n in enumerate((400, 250, 40))]
    fits = sx.fit_many(series)
    found = sx.standard_errors(series, fits)
    assert np.isnan(found[2]).all()
    for (y, x), fit, errors in zip(series[:2], fits, found):
        w, z = sx._diff(y, 12), sx._diff(x, 12)
        slopes = sx._jacobian(fit["params"], w, z, sx._residuals(fit["params"], w, z, 7, 12), 7, 12)
        assert np.allclose(errors[:-1], np.sqrt(fit["sigma2"] * np.linalg.inv(slopes.T @ slopes).diagonal()), rtol=1e-5)
