import datetime
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from meterflow.functions.parsing import parse_day, parse_energy

DECIMAL = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)")


def expected_energy(text):
    if text is None:
        return None
    t = text.strip(" ")
    return float(t) if DECIMAL.fullmatch(t) else None


def expected_day(text):
    if text is None or len(text) != 10 or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", text):
        return None
    try:
        return datetime.date(int(text[:4]), int(text[5:7]), int(text[8:]))
    except ValueError:
        return None


energy_text = st.one_of(
    st.none(),
    st.floats(allow_nan=False, allow_infinity=False, width=32).map(lambda v: f"{v:.3f}"),
    st.from_regex(r"\A ?[+-]?[0-9]{0,4}(\.[0-9]{0,3})? ?\Z"),
    st.sampled_from(["Null", "NaN", "-", "n/a", "", "1,234", "1e5", " 7 ", "+.5", "3."]),
    st.text(max_size=6),
)
day_text = st.one_of(
    st.none(),
    st.dates(min_value=datetime.date(1900, 1, 1), max_value=datetime.date(2100, 12, 31)).map(str),
    st.from_regex(r"\A[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\Z"),
    st.sampled_from(["2013-02-30", "2013-6-5", "03/02/2014", "2013-06-05 00:00:00", "day", ""]),
)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(energy_text, day_text), min_size=1, max_size=40))
def test_parsing_matches_a_plain_python_reading(spark, rows):
    df = spark.createDataFrame(rows, "e string, d string")
    got = df.select(parse_energy("e").alias("e"), parse_day("d").alias("d")).collect()
    for (e, d), r in zip(rows, got):
        want = expected_energy(e)
        assert (r["e"] is None and want is None) or abs(r["e"] - want) <= 1e-9 * max(1.0, abs(want)), (e, r["e"])
        assert r["d"] == expected_day(d), (d, r["d"])
