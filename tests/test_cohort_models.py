"""Forecasters for many series at once: trees, clusters and networks by key, and the jobs that store and compare them."""

import datetime as dt
import math
import random

import numpy as np
import pytest

from meterflow.operators import clustering as cl
from meterflow.operators import trees
from meterflow.plans import cohorts


def planted(spark, n: int = 300):
    """Two series whose target is a step of one input each; the third input is noise."""
    rng = random.Random(4)
    rows = []
    for i in range(n):
        x, y, z = rng.random(), rng.random(), rng.random()
        rows += [("a", i, x, y, z, 10.0 if x > 0.5 else 2.0), ("b", i, x, y, z, 7.0 if y > 0.25 else 1.0)]
    return spark.createDataFrame(rows, "series string, day int, x double, y double, z double, target double")


@pytest.mark.parametrize("fit", [trees.fit_forests, trees.fit_boosted])
def test_trees_of_all_series_find_their_planted_steps(spark, fit):
    rows = planted(spark)
    models = fit(rows, ["series"], ["x", "y", "z"], "target")
    again = fit(rows.repartition(7), ["series"], ["x", "y", "z"], "target")
    stored = {r.series: r for r in models.collect()}
    assert stored == {r.series: r for r in again.collect()} and len(stored["a"].trees) == 100
    test = spark.createDataFrame([("a", 0.9, 0.1, 0.5, 10.0), ("a", 0.1, 0.9, 0.5, 2.0), ("b", 0.9, 0.1, 0.5, 1.0),
                                  ("b", 0.1, 0.9, 0.5, 7.0), ("c", 0.1, 0.9, 0.5, 0.0)],
                                 "series string, x double, y double, z double, expected double")
    found = trees.predict_trees(test, models, ["series"], ["x", "y", "z"]).collect()
    assert len(found) == 4 and all(abs(r.predicted - r.expected) < 0.1 for r in found)


def test_a_tree_takes_the_best_cut_of_all():
    rng = np.random.default_rng(1)
    bins, y = rng.integers(0, 6, (80, 2)), rng.normal(size=80)
    n = rng.integers(1, 4, 80).astype(float)
    feature, cut, value, leaf = trees.grow(bins, n, n * y, 1, 1)
    error = lambda side: sum((n[s] * (y[s] - np.average(y[s], weights=n[s])) ** 2).sum() for s in (side, ~side) if s.any())
    best = min((error(bins[:, f] > c), f, c) for f in range(2) for c in range(5))
    assert (feature[0], cut[0]) == best[1:]
    side = bins[:, best[1]] > best[2]
    assert value[1:] == pytest.approx([np.average(y[s], weights=n[s]) for s in (~side, side)])
    assert (leaf == 1 + side).all()


def test_clusters_of_every_series_are_a_fixed_point(spark):
    rng = random.Random(9)
    rows = [(k, i, rng.gauss(3 * (i % 3), 1), rng.random()) for k in ("a", "b", "c") for i in range(60)] + [("d", 0, 1.0, 1.0)]
    points = spark.createDataFrame(rows, "series string, day int, x double, y double")
    centres = cl.fit_keyed_kmeans(points, ["series"], ["x", "y"])
    known = {r.series: np.array(r.centres) for r in centres.collect()}
    assigned = cl.assign_nearest(points, centres, ["series"], ["x", "y"], "cluster").toPandas()
    assert len(assigned) == len(rows) and len(known["d"]) == 1
    for (series, cluster), group in assigned.groupby(["series", "cluster"]):
        xy = group[["x", "y"]].to_numpy()
        away = ((xy[:, None] - known[series][None]) ** 2).sum(axis=2)
        assert (away.argmin(axis=1) == cluster).all()
        assert xy.mean(axis=0) == pytest.approx(known[series][cluster])
    assert all((np.diff(c[:, 0]) > 0).all() for c in known.values())


def made_up_series(spark, changed_day: int | None = None):
    """Two cohorts over 200 days, one without a group; constant weather in neither. One day's energy may be changed."""
    rng, rows = random.Random(6), []
    for group, start in (("affluent", 0), (None, 5)):
        for i in range(200):
            warm, damp, wind = 15 - 10 * math.cos(i / 58) + rng.gauss(0, 2), rng.random(), 3 + rng.random()
            energy = 12 - 0.3 * warm + rng.gauss(0, 0.5) + (50 if i == changed_day else 0)
            rows.append((f"{group}/Std", group, "Std", dt.date(2013, 1, 1) + dt.timedelta(start + i), energy, warm, damp,
                         wind, int(i % 31 == 0), i + 1, 200))
    return spark.createDataFrame(rows, "cohort string, acorn_group string, tariff string, day date, avg_energy double, "
                                       "temperature_max double, humidity double, wind_speed double, holiday_ind int, at int, rows long")


def test_stored_models_score_alike_and_know_nothing_of_later_days(spark, tmp_path, monkeypatch):
    series = made_up_series(spark)
    cohorts.fit_and_store(series, str(tmp_path / "one"))
    first = cohorts.stored_predictions(series, str(tmp_path / "one")).toPandas().sort_values(["cohort", "day"])
    again = cohorts.stored_predictions(series, str(tmp_path / "one")).toPandas().sort_values(["cohort", "day"])
    assert len(first) == 60 and first[cohorts.MODELS].notna().all().all()
    assert (first[cohorts.MODELS].to_numpy() == again[cohorts.MODELS].to_numpy()).all()

    train = series.filter("at <= 170 and acorn_group is null").toPandas()
    design = lambda df: np.column_stack([np.ones(len(df)), df[cohorts.WEATHER]])
    exact = np.linalg.lstsq(design(train), train["avg_energy"], rcond=None)[0]
    test = series.filter("at > 170 and acorn_group is null").toPandas().sort_values("day")
    assert first[first["acorn_group"].isna()]["linear"].to_numpy() == pytest.approx(design(test) @ exact)

    later = made_up_series(spark, changed_day=185)
    assert cohorts.model_folder(later) == cohorts.model_folder(series)
    cohorts.fit_and_store(later, str(tmp_path / "two"))
    changed = cohorts.stored_predictions(later, str(tmp_path / "two")).toPandas().sort_values(["cohort", "day"])
    until = [i for i in range(60) if i % 30 <= 15]
    np.testing.assert_allclose(changed[cohorts.MODELS].to_numpy()[until], first[cohorts.MODELS].to_numpy()[until], rtol=1e-9)

    monkeypatch.setattr(cohorts, "cohort_series", lambda *_: series)
    scores = cohorts.model_comparison_by_cohort(spark, "").toPandas()
    monkeypatch.setattr(cohorts, "fit_and_store", None)  # the forecasts below must come from storage alone
    ensemble = cohorts.cohort_ensemble_forecast(spark, "").toPandas()
    assert len(scores) == 10 and sorted(scores["rank"]) == [1, 1, 2, 2, 3, 3, 4, 4, 5, 5]
    for row in scores.itertuples():
        rows = ensemble[ensemble["acorn_group"].isna() if row.acorn_group is None else ensemble["acorn_group"] == row.acorn_group]
        assert (rows["actual"] - rows[row.model]).abs().mean() == pytest.approx(row.mae)
    assert ensemble["ensemble"].to_numpy() == pytest.approx(ensemble[cohorts.MODELS].mean(axis=1).to_numpy())


def test_month_end_forecasts_ignore_later_energy(spark):
    one, two = (cohorts.month_end_forecasts(made_up_series(spark, d)).toPandas().sort_values(["cohort", "origin", "day"])
                for d in (None, 160))
    assert {o.day for o in one["origin"]} <= {28, 30, 31} and (one.groupby(["cohort", "origin"]).size() == 30).all()
    assert one["train_rows"].min() >= 100 and one["train_rows"].max() <= 170
    before = (one["train_rows"] <= 160).to_numpy()
    assert before.any() and one["predicted"].notna().all()
    np.testing.assert_allclose(two["predicted"].to_numpy()[before], one["predicted"].to_numpy()[before], rtol=1e-9)
