"""Store fitted scalers, cluster centres and forecasters, reload them, and check scoring is unchanged."""

from __future__ import annotations

from pyspark.ml.clustering import KMeansModel
from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.operators import clustering as cl
from meterflow.operators import readings as rd
from meterflow.operators import regression as rg
from meterflow.operators import sarimax as sx
from meterflow.operators import scaling as sc
from meterflow.operators import series as sr
from meterflow.operators.daily import with_weather
from meterflow.plans import fleet
from meterflow.plans.features import CLUSTER_INPUTS, SEED
from meterflow.plans.models import DAILY_FEATURES, TEST_ROWS
from meterflow.session import job_folder, materialize, written
from meterflow.sources import sinks, tables


def _diff_row(name: str, a: DataFrame, b: DataFrame, keys: list[str], col: str) -> DataFrame:
    j = a.select(*keys, F.col(col).alias("_a")).join(b.select(*keys, F.col(col).alias("_b")), keys, "full")
    return j.agg(F.lit(name).alias("artifact"), F.count(F.lit(1)).alias("rows"),
                  F.max(F.abs(F.col("_a") - F.col("_b"))).alias("max_abs_diff"),
                  F.sum(F.when(F.col("_a").isNull() != F.col("_b").isNull(), 1).otherwise(0)).alias("_missing"))


def model_save_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per stored artefact: rows scored, largest difference after reload, identical or not."""
    folder = job_folder(spark, "model_save_reload")
    saved, features = fleet.days_and_features(spark, data_dir)
    days = materialize(with_weather(rd.energy_per_day(saved), tables.weather_days(spark, data_dir)))
    ranges = sc.fit_minmax(days, CLUSTER_INPUTS)
    sinks.write_snapshot(ranges, f"{folder}/scaler_ranges")
    ranges_back = sinks.read_latest(spark, f"{folder}/scaler_ranges")
    scaled = sc.minmax_scale(days, ranges, CLUSTER_INPUTS)
    scaled_back = sc.minmax_scale(days, ranges_back, CLUSTER_INPUTS)
    cols = [f"{c}_scaled" for c in CLUSTER_INPUTS]
    points = materialize(cl.assemble(scaled, cols))
    km = cl.fit_kmeans(points, 3, SEED)
    km.save(f"{folder}/kmeans")
    km_back = KMeansModel.load(f"{folder}/kmeans")
    assigned = km.transform(points).withColumn("_cluster", F.col("_cluster").cast("double"))
    assigned_back = km_back.transform(cl.assemble(scaled_back, cols)).withColumn(
        "_cluster", F.col("_cluster").cast("double"))

    split = materialize(sr.holdout_split(features, TEST_ROWS))
    va, lin, _ = rg.fit_pooled(split.filter(F.col("role") == "train"), DAILY_FEATURES, "avg_energy")
    lin.save(f"{folder}/linear")
    lin_back = LinearRegressionModel.load(f"{folder}/linear")
    test = split.filter(F.col("role") == "test")
    p1 = rg.predict_pooled(va, lin, test)
    p2 = rg.predict_pooled(va, lin_back, test)

    models = written(sx.fit_fleet(fleet.series_with_features(saved, features), fleet.KEYS, "value", fleet.EXOG), "household_models")
    sinks.write_snapshot(models, f"{folder}/sarimax")
    models_back = sinks.read_latest(spark, f"{folder}/sarimax")
    future = models.select(*fleet.KEYS, F.date_add("last_day", 1).alias("day"),
                           F.lit(1.0).alias("weather_cluster"), F.lit(0.0).alias("holiday_ind"))
    f1 = sx.forecast_rows(future, models, fleet.KEYS, fleet.EXOG)
    f2 = sx.forecast_rows(future, models_back, fleet.KEYS, fleet.EXOG)

    rows = [
        _diff_row("scaler_ranges", scaled, scaled_back, ["day"], cols[0]),
        _diff_row("kmeans_centres", assigned, assigned_back, ["day"], "_cluster"),
        _diff_row("linear_regression", p1, p2, ["day"], "predicted"),
        _diff_row("sarimax_parameters", f1, f2, fleet.KEYS, "forecast"),
    ]
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    same = (F.coalesce(F.col("max_abs_diff"), F.lit(0.0)) == 0) & (F.col("_missing") == 0)
    return out.select("artifact", "rows", "max_abs_diff", same.alias("identical"))
