import datetime

import pandas as pd
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from meterflow.operators import replay as rp

EFFECT = {0: -2.5, 1: 0.0, 2: 0.8, 3: 1.5, 4: 3.0}


def brute_force(records):
    """Replay records one by one in emission order, as the scorer's definition reads."""
    out, state = [], {}
    for r in sorted(records, key=lambda r: (r["series_id"], r["timestamp"], r["index"])):
        latest, recent = state.get(r["series_id"], (None, []))
        day = datetime.date.fromisoformat(r["date"])
        a = r["actual_energy"]
        if latest is not None and day <= latest:
            continue
        if a is None or not (1.0 <= a <= 30.0):
            continue
        if r["weather_cluster"] is None:
            p = 11.0
        else:
            p = (11.0 + EFFECT.get(r["weather_cluster"], 0.0)) * (0.8 if r["holiday"] == 1 else 1.0)
            p = min(25.0, max(5.0, p))
            if recent and (p > 2.5 * a or p < 0.4 * a):
                p = sum(recent) / len(recent)
        state[r["series_id"]] = (day, (recent + [p])[-5:])
        out.append((r["series_id"], day, a, p))
    return sorted(out)


record = st.fixed_dictionaries({
    "series_id": st.sampled_from(["a", "b"]),
    "day": st.integers(0, 30),
    "actual_energy": st.one_of(st.none(), st.floats(0.0, 40.0, allow_nan=False).map(lambda v: round(v, 2))),
    "weather_cluster": st.one_of(st.none(), st.integers(0, 6)),
    "holiday": st.integers(0, 1),
})


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(record, min_size=1, max_size=60))
def test_scorer_matches_a_brute_force_replay(spark, made_up):
    # Made-up feed records; emission order is list order, days jump around.
    recs = []
    for i, r in enumerate(made_up):
        recs.append({"series_id": r["series_id"], "timestamp": f"2014-01-01T00:{i // 60:02d}:{i % 60:02d}.000000",
                     "date": (datetime.date(2013, 1, 1) + datetime.timedelta(days=r["day"])).isoformat(),
                     "actual_energy": r["actual_energy"], "temperature": None, "humidity": None, "wind_speed": None,
                     "weather_cluster": r["weather_cluster"], "holiday": r["holiday"], "index": i})
    schema = ("series_id string, timestamp string, date string, actual_energy double, temperature double, "
              "humidity double, wind_speed double, weather_cluster int, holiday int, index long")
    df = spark.createDataFrame(pd.DataFrame(recs).astype(object).where(pd.DataFrame(recs).notna(), None), schema)
    got = sorted((r["series_id"], r["date"], r["actual"], r["predicted"]) for r in rp.scored_rows(df).collect())
    want = brute_force(recs)
    assert len(got) == len(want)
    for g, w in zip(got, want):
        assert g[:3] == w[:3] and abs(g[3] - w[3]) < 1e-9, (g, w)
