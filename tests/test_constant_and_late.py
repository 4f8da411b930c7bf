import os

from pyspark.sql import functions as F

from meterflow.operators import replay, series, stats
from meterflow.streaming import common
from meterflow.streaming import replay as stream


def test_constant_series_has_no_autocorrelation(spark):
    df = spark.range(700).select(F.lit("a").alias("k"), F.col("id").alias("day"), F.lit(7.3).alias("x"))
    assert series.acf(df, "x", 3, ("k",)).filter("acf is not null").count() == 0


def test_unfinished_attempts_are_not_read(spark, tmp_path):
    table = str(tmp_path / "t")
    spark.createDataFrame([(1, "whole")], "k int, v string").write.parquet(f"{table}/batch=0/attempt=a")
    spark.createDataFrame([(1, "half")], "k int, v string").write.parquet(f"{table}/batch=0/attempt=b")
    os.remove(f"{table}/batch=0/attempt=b/_SUCCESS")
    assert [r.v for r in common.latest_per_key(spark, table, ["k"]).collect()] == ["whole"]


def test_constant_columns_have_no_correlation_slope_or_r2(spark):
    df = spark.range(0, 147, 1, 3).select(
        F.lit("a").alias("k"), F.lit(0.1).alias("x"), (F.col("id") * 0.7).alias("y"), F.lit(11.1).alias("actual"),
        (F.col("id") * 0.1).alias("predicted"))
    got = {(r.x, r.y): r.r for r in stats.correlation_matrix(df, ["x", "y"]).collect()}
    assert got == {("x", "x"): None, ("x", "y"): None, ("y", "x"): None, ("y", "y"): 1.0}
    line = stats.linear_sensitivity(df, "x", "y", ("k",)).first()
    assert (line.days, line.r, line.slope) == (147, None, None)
    assert replay.accuracy_metrics(df, ("k",)).first().r2 == 0.0
    assert replay.holdout_metrics(df, ("k",)).first().r2 is None


def test_running_r2_of_nearly_constant_actuals_equals_the_batch_value(spark):
    rows = [("s", "scored", 11.0, 11.0001, -0.0001), ("s", "scored", 11.0001, 11.0, 0.0001)]
    df = spark.createDataFrame(rows, "series_id string, kind string, actual double, predicted double, error double")
    running = stream.finish_metrics(stream.running_metrics(df)).first().r2
    assert abs(running - replay.accuracy_metrics(df).first().r2) < 1e-6 and abs(running + 3) < 1e-3
