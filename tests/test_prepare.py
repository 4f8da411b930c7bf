import pytest

from meterflow.plans import prepare as P
from tests.oracle import assert_same

CASES = [
    (P.households_per_day, P.HOUSEHOLDS_PER_DAY_SQL),
    (P.daily_energy_per_household, P.DAILY_ENERGY_PER_HOUSEHOLD_SQL),
    (P.daily_energy_per_reading, P.DAILY_ENERGY_PER_READING_SQL),
    (P.reading_coverage, P.READING_COVERAGE_SQL),
    (P.weather_daily_clean, P.WEATHER_DAILY_CLEAN_SQL),
    (P.holiday_calendar, P.HOLIDAY_CALENDAR_SQL),
    (P.household_daily_features, P.HOUSEHOLD_DAILY_FEATURES_SQL),
    (P.weather_response_long, P.WEATHER_RESPONSE_LONG_SQL),
    (P.energy_describe, P.ENERGY_DESCRIBE_SQL),
    (P.weather_energy_correlation, P.WEATHER_ENERGY_CORRELATION_SQL),
    (P.cohort_daily_energy, P.COHORT_DAILY_ENERGY_SQL),
    (P.cohort_temperature_sensitivity, P.COHORT_TEMPERATURE_SENSITIVITY_SQL),
    (P.weather_join_audit, P.WEATHER_JOIN_AUDIT_SQL),
    (P.household_energy_profile, P.HOUSEHOLD_ENERGY_PROFILE_SQL),
    (P.household_temperature_sensitivity, P.HOUSEHOLD_TEMPERATURE_SENSITIVITY_SQL),
    (P.household_holiday_effect, P.HOUSEHOLD_HOLIDAY_EFFECT_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf001, fn, sql):
    assert_same(fn(spark, sf001), sf001, sql)


@pytest.mark.parametrize("fn,sql", CASES[:4], ids=[c[0].__name__ for c in CASES[:4]])
def test_matches_on_odd_rows(spark, fn, sql):
    import os
    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    assert_same(fn(spark, odd), odd, sql)


def test_ingest_writes_clean_and_quarantine(spark, sf001, tmp_path):
    out = P.meter_block_ingest(spark, sf001)
    assert out.columns == ["household_id", "day", "energy_sum", "block_id"]
    assert_same(out, sf001, P.CLEAN_READINGS_SQL)
    from meterflow.sources import tables
    table = str(tmp_path / "ingested")
    raw = tables.meter_readings(spark, sf001)
    first = P.ingest_readings(spark, raw, table).count()
    again = P.ingest_readings(spark, raw, table).count()
    assert first == again
    q = P.quarantined_readings(spark, table)
    assert q.count() + again == raw.count()
    reasons = {r["reject_reason"] for r in q.select("reject_reason").distinct().collect()}
    assert "header line" in reasons and None not in reasons
