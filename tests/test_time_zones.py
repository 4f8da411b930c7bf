import pytest

from meterflow.plans import prepare as P
from meterflow.plans import requests as R
from tests.oracle import assert_same


@pytest.fixture
def new_york(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    yield spark
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_local_weather_days_do_not_depend_on_session_zone(new_york, sf001):
    assert_same(P.weather_daily_clean(new_york, sf001), sf001, P.WEATHER_DAILY_CLEAN_SQL)


def test_report_clock_is_utc_whatever_the_session_zone(new_york, sf001):
    assert_same(R.scenario_report(new_york, sf001), sf001, R.SCENARIO_REPORT_SQL)


def test_midnight_join_does_not_depend_on_session_zone(new_york, sf001):
    out = P.weather_join_audit(new_york, sf001).drop("time")
    sql = f"SELECT local_day, utc_day, midnight_utc, complete FROM ({P.WEATHER_JOIN_AUDIT_SQL}) q"
    assert_same(out, sf001, sql)
