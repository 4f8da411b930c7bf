"""How much of a series each input explains, shared fairly among inputs that say much the same."""

from __future__ import annotations

from itertools import combinations
from math import comb

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from meterflow.session import ship_package


def shared_r2(x: np.ndarray, y: np.ndarray) -> np.ndarray | None:
    """The gain in R² from each column of ``x``, averaged over all orders of adding the columns; null for constant ``y``.

    The best linear model of every set of columns is solved from their correlations. A constant column gains nothing.
    """
    if not len(y) or y.min() == y.max():
        return None
    n, varied = x.shape[1], np.flatnonzero(x.min(axis=0) < x.max(axis=0))
    z = np.column_stack([x[:, varied], y])
    z = (z - z.mean(axis=0)) / z.std(axis=0)
    between, with_y = z[:, :-1].T @ z[:, :-1] / len(y), z[:, :-1].T @ z[:, -1] / len(y)
    m, r2 = len(varied), {0: 0.0}
    for size in range(1, m + 1):
        sets = np.array(list(combinations(range(m), size)))
        inverse = np.linalg.pinv(between[sets[:, :, None], sets[:, None, :]], rcond=1e-10, hermitian=True)
        explained = np.einsum("si,sij,sj->s", with_y[sets], inverse, with_y[sets])
        r2.update(zip((1 << sets).sum(axis=1).tolist(), explained.tolist()))
    gains = np.zeros(n)
    for before, known in r2.items():
        weight = 1 / (m * comb(m - 1, before.bit_count())) if before.bit_count() < m else 0.0
        for i in range(m):
            if not before >> i & 1:
                gains[varied[i]] += weight * (r2[before | 1 << i] - known)
    return gains


def importance_per_key(rows: DataFrame, keys: list[str], inputs: list[str], target: str, min_rows: int) -> DataFrame:
    """(keys, input, importance) for each series of at least ``min_rows`` rows. All inputs and the target must be known."""
    schema = T.StructType([*[rows.schema[k] for k in keys], T.StructField("input", T.StringType()),
                           T.StructField("importance", T.DoubleType())])

    def run(key: tuple, series: pd.DataFrame) -> pd.DataFrame:
        if len(series) < min_rows:
            return pd.DataFrame(columns=schema.fieldNames())
        gains = shared_r2(series[inputs].to_numpy(float), series[target].to_numpy(float))
        return pd.DataFrame([(*key, name, None if gains is None else float(gains[i])) for i, name in enumerate(inputs)],
                            columns=schema.fieldNames())

    ship_package(rows.sparkSession)
    return rows.select(*keys, *inputs, target).groupBy(*keys).applyInPandas(run, schema)
