import os

import pytest

from meterflow.plans import observations as O
from tests.oracle import assert_same

CASES = [
    (O.series_index, O.SERIES_INDEX_SQL),
    (O.last_n_days, O.LAST_N_DAYS_SQL),
    (O.replay_slice, O.REPLAY_SLICE_SQL),
    (O.history_before_index, O.HISTORY_BEFORE_INDEX_SQL),
    (O.observation_outlier_filter, O.OBSERVATION_OUTLIER_FILTER_SQL),
    (O.rule_predictions, O.RULE_PREDICTIONS_SQL),
    (O.prediction_errors, O.PREDICTION_ERRORS_SQL),
    (O.consumption_alerts, O.CONSUMPTION_ALERTS_SQL),
    (O.supervised_frame, O.SUPERVISED_FRAME_SQL),
    (O.holdout_split, O.HOLDOUT_SPLIT_SQL),
    (O.cluster_profile, O.CLUSTER_PROFILE_SQL),
    (O.rule_holdout_metrics, O.RULE_HOLDOUT_METRICS_SQL),
    (O.replay_scored, O.REPLAY_SCORED_SQL),
    (O.history_metrics, O.HISTORY_METRICS_SQL),
    (O.cumulative_error, O.CUMULATIVE_ERROR_SQL),
    (O.trailing_prediction_mean, O.TRAILING_PREDICTION_MEAN_SQL),
    (O.recent_error_summary, O.RECENT_ERROR_SUMMARY_SQL),
    (O.late_observations, O.LATE_OBSERVATIONS_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf001, fn, sql):
    assert_same(fn(spark, sf001), sf001, sql)


@pytest.mark.parametrize("fn,sql", CASES[-6:], ids=[c[0].__name__ for c in CASES[-6:]])
def test_replay_on_odd_rows(spark, fn, sql):
    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    assert_same(fn(spark, odd), odd, sql)
