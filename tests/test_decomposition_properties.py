import numpy as np
import pytest

from meterflow.operators import series as sr


def brute_force(x, period):
    n, half = len(x), period // 2
    trend = np.full(n, np.nan)
    for t in range(half, n - half):
        if period % 2 == 0:
            trend[t] = (0.5 * x[t - half] + x[t - half + 1:t + half].sum() + 0.5 * x[t + half]) / period
        else:
            trend[t] = x[t - half:t + half + 1].mean()
    detr = x - trend
    means = np.array([np.nanmean(detr[p::period]) for p in range(period)])
    seasonal = (means - means.mean())[np.arange(n) % period]
    return trend, seasonal, x - trend - seasonal


@pytest.mark.parametrize("period,n", [(12, 40), (7, 30), (12, 24)])
def test_decomposition_matches_brute_force(spark, period, n):
    rng = np.random.default_rng(period * 100 + n)
    # Made-up series: trend, a seasonal wave and noise.
    x = np.linspace(5, 9, n) + np.sin(np.arange(n) * 2 * np.pi / period) + rng.normal(scale=0.2, size=n)
    df = spark.createDataFrame([("h", i, float(v)) for i, v in enumerate(x)], "k string, day int, value double")
    got = sr.seasonal_decompose(df, "value", period, ("k",)).orderBy("day").collect()
    trend, seasonal, resid = brute_force(x, period)
    for r, t, s, e in zip(got, trend, seasonal, resid):
        assert (r["trend"] is None) == np.isnan(t)
        if r["trend"] is not None:
            assert abs(r["trend"] - t) < 1e-9 and abs(r["resid"] - e) < 1e-9
        assert abs(r["seasonal"] - s) < 1e-9


def test_short_series_give_no_rows(spark):
    df = spark.createDataFrame([("h", i, float(i)) for i in range(23)], "k string, day int, value double")
    assert sr.seasonal_decompose(df, "value", 12, ("k",)).count() == 0


def test_acf_short_and_constant_series(spark):
    # Made-up series: a short one, a constant one.
    rows = [("short", i, float(v)) for i, v in enumerate([1, 3, 2, 5, 4])] + [("flat", i, 2.0) for i in range(6)]
    df = spark.createDataFrame(rows, "k string, day int, value double")
    out = {(r["k"], r["lag"]): r for r in sr.acf(df, "value", 10, ("k",)).collect()}
    assert sorted(lag for k, lag in out if k == "short") == [0, 1, 2, 3, 4]
    x = np.array([1, 3, 2, 5, 4], dtype=float)
    xc = x - x.mean()
    for lag in range(5):
        want = np.sum(xc[lag:] * xc[:5 - lag]) / np.sum(xc * xc)
        assert abs(out[("short", lag)]["acf"] - want) < 1e-12
    assert out[("short", 0)]["band"] is None
    assert abs(out[("short", 2)]["band"] - 1.96 * np.sqrt((1 + 2 * out[("short", 1)]["acf"] ** 2) / 5)) < 1e-12
    assert all(out[("flat", lag)]["acf"] is None for lag in range(6))
