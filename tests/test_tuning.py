"""The search for model settings: equal to the stored forecasters for their setting, and blind to the test rows."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from meterflow.plans import cohorts, tuning


@pytest.fixture(scope="module")
def series(spark, sf0001):
    found = cohorts.cohort_series(spark, sf0001)
    two = [r.cohort for r in found.select("cohort").distinct().orderBy("cohort").limit(2).collect()]
    return found.filter(F.col("cohort").isin(two))


def test_best_setting_is_chosen_and_test_energy_changes_only_its_error(spark, series):
    rows = {(r.cohort, r.model, r.setting): r for r in tuning.tuned(series).collect()}
    assert len(rows) == 13 * series.select("cohort").distinct().count()
    for cohort, model in {k[:2] for k in rows}:
        group = [r for k, r in rows.items() if k[:2] == (cohort, model)]
        best = min(group, key=lambda r: (r.validation_rmse, r.setting))
        assert [r for r in group if r.chosen] == [best] and best.test_rmse > 0
        assert all(r.test_rmse is None for r in group if r is not best)
    changed = series.withColumn("avg_energy", F.when(F.col("at") > F.col("rows") - 30, 99.0).otherwise(F.col("avg_energy")))
    for r in tuning.tuned(changed).collect():
        before = rows[r.cohort, r.model, r.setting]
        assert (r.chosen, r.validation_rmse) == (before.chosen, pytest.approx(before.validation_rmse, rel=1e-9))
        assert not r.chosen or r.test_rmse > before.test_rmse


def test_a_model_that_cannot_be_fitted_has_no_error():
    assert np.isnan(tuning.arima_forecast(np.arange(40.0), np.zeros((40, 2)), 10, 7, 12)).all()
