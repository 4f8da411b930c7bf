"""Per-series least squares from sufficient statistics, and one linear model for all rows.

The per-series linear fit never moves a series' rows to one place: Spark sums
the cross products per series (combined map-side), and only the 4 x 4 normal
equations of each series are solved, row by row, in ``mapInPandas``.
"""

from __future__ import annotations

import time
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterflow.session import ship_package

DEPENDENCE_TOL = 1e-10


def normal_equation_sums(df: DataFrame, keys: list[str], features: list[str], target: str) -> DataFrame:
    """Per key: n and the sums of x, y, x x' and x y (with an intercept column of ones)."""
    cols = ["_one", *features]
    d = df.withColumn("_one", F.lit(1.0))
    aggs = [F.count(F.lit(1)).alias("n")]
    for i, a in enumerate(cols):
        for b in cols[i:]:
            aggs.append(F.sum(F.col(a) * F.col(b)).alias(f"xx_{a}_{b}"))
        aggs.append(F.sum(F.col(a) * F.col(target)).alias(f"xy_{a}"))
    return d.groupBy(*keys).agg(*aggs)


def solve_normal_equations(sums: DataFrame, keys: list[str], features: list[str], min_rows: int,
                           names: list[str]) -> DataFrame:
    """Coefficients per key; keys with too few rows or dependent features are left out."""
    cols = ["_one", *features]
    p = len(cols)
    key_fields = [T.StructField(k, sums.schema[k].dataType) for k in keys]
    schema = T.StructType(key_fields + [T.StructField(n, T.DoubleType()) for n in names])

    def solve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            rows = []
            for r in pdf.itertuples(index=False):
                r = r._asdict()
                n = r["n"]
                if n < min_rows:
                    continue
                A = np.empty((p, p))
                b = np.empty(p)
                for i, a in enumerate(cols):
                    b[i] = r[f"xy_{a}"]
                    for j, c in enumerate(cols):
                        A[i, j] = r[f"xx_{cols[min(i, j)]}_{cols[max(i, j)]}"]
                mean = A[0, 1:] / n
                cov = A[1:, 1:] / n - np.outer(mean, mean)
                sd = np.sqrt(np.clip(np.diag(cov), 0, None))
                if np.any(sd <= DEPENDENCE_TOL * np.maximum(1.0, np.abs(mean))):
                    continue
                corr = cov / np.outer(sd, sd)
                if np.linalg.eigvalsh(corr).min() <= DEPENDENCE_TOL:
                    continue
                beta = np.linalg.solve(A, b)
                rows.append([r[k] for k in keys] + list(beta))
            yield pd.DataFrame(rows, columns=schema.fieldNames())

    ship_package(sums.sparkSession)
    return sums.mapInPandas(solve, schema)


def fit_linear_per_key(train: DataFrame, keys: list[str], features: list[str], target: str,
                       names: list[str] | None = None) -> DataFrame:
    """Least squares with an intercept per key: keys, intercept, one coefficient per feature."""
    names = names or ["intercept", *[f"b_{f}" for f in features]]
    sums = normal_equation_sums(train, keys, features, target)
    return solve_normal_equations(sums, keys, features, len(features) + 1, names)


def predict_linear(df: DataFrame, coefs: DataFrame, keys: list[str], features: list[str], names: list[str],
                   out: str = "predicted") -> DataFrame:
    """Join coefficients (one row per key) and evaluate the linear predictor."""
    pred = F.col(names[0])
    for f, n in zip(features, names[1:]):
        pred = pred + F.col(n) * F.col(f)
    return df.join(coefs, keys, "inner").withColumn(out, pred)


def fit_pooled(train: DataFrame, features: list[str], target: str,
               cached: bool = True) -> tuple[VectorAssembler, LinearRegressionModel, float]:
    """One linear model on all rows, with its assembler of inputs and the seconds that the fit took.

    ``cached`` keeps the rows in memory first, so that reading them doesn't count. The fit reads saved rows as fast
    where there are many.
    """
    assembler = VectorAssembler(inputCols=features, outputCol="_features", handleInvalid="skip")
    data = assembler.transform(train).select("_features", F.col(target).alias("_label"))
    if cached:
        data.cache().count()
    started = time.time()
    model = LinearRegression(solver="normal", featuresCol="_features", labelCol="_label").fit(data)
    elapsed = time.time() - started
    if cached:
        data.unpersist()
    return assembler, model, elapsed


def predict_pooled(assembler: VectorAssembler, model: LinearRegressionModel, df: DataFrame, out: str = "predicted") -> DataFrame:
    return model.setPredictionCol(out).transform(assembler.transform(df)).drop("_features")
