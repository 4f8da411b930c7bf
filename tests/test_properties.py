import math

import pytest
from pyspark.sql import functions as F

from meterflow.functions import rules
from meterflow.plans import observations as O
from tests.oracle import assert_same


def test_clamp_guards_null_and_nan(spark):
    df = spark.createDataFrame([(None,), (float("nan"),), (3.0,), (30.0,), (12.5,)], "p double")
    got = [r["c"] for r in df.select(rules.clamp_prediction("p").alias("c")).collect()]
    assert got[0] is None and got[1] is None and got[2:] == [5.0, 25.0, 12.5]


def test_weather_labels_fall_back_to_unknown(spark):
    df = spark.createDataFrame([(0,), (4,), (7,), (None,), (-1,)], "c int")
    rows = df.select(rules.weather_label("c").alias("l"), rules.weather_label("c", "short").alias("s")).collect()
    assert [r["l"] for r in rows] == ["Clear/Sunny", "Cold/Snowy", "Unknown", "Unknown", "Unknown"]
    assert [r["s"] for r in rows] == ["Clear", "Cold", "Unknown", "Unknown", "Unknown"]


def test_rule_noise_is_bounded_and_repeatable(spark):
    df = spark.range(2000).withColumn("code", (F.col("id") % 5).cast("int"))
    noisy = rules.rule_prediction("code", F.lit(False), jitter=0.05, seed_cols=["id"])
    clean = rules.rule_prediction("code", F.lit(False))
    rows = df.select(noisy.alias("n"), clean.alias("c")).collect()
    again = df.select(noisy.alias("n")).collect()
    assert all(abs(r["n"] / r["c"] - 1) <= 0.05 + 1e-12 for r in rows)
    assert [r["n"] for r in rows] == [r["n"] for r in again]
    assert len({round(r["n"] / r["c"], 6) for r in rows}) > 100


@pytest.mark.parametrize("partitions", ["1", "3", "13"])
def test_replay_ignores_partitioning(spark, sf001, partitions):
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        assert_same(O.replay_scored(spark, sf001), sf001, O.REPLAY_SCORED_SQL)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")


def test_history_mape_offsets_the_actual(spark):
    from meterflow.operators import replay as rp
    # Made-up scored rows, one with a zero actual.
    df = spark.createDataFrame([("s", 0.0, 2.0), ("s", 4.0, 2.0)], "series_id string, actual double, predicted double")
    m = rp.accuracy_metrics(df).first()
    assert math.isclose(m["mape"], (2 / 1e-10 + 0.5) / 2 * 100, rel_tol=1e-9)
