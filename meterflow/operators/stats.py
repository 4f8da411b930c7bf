"""Descriptive statistics, correlation matrices and long response tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def long_values(df: DataFrame, cols: list[str], names: list[str] | None = None,
                ids: tuple[str, ...] = ()) -> DataFrame:
    """Unpivot ``cols`` into (measure, value) rows, keeping ``ids``."""
    names = names or cols
    renamed = df.select(*ids, *[F.col(c).cast("double").alias(n) for c, n in zip(cols, names)])
    return renamed.unpivot(list(ids), names, "measure", "value")


def describe(long: DataFrame, keys: tuple[str, ...] = ("measure",)) -> DataFrame:
    """count, mean, sample std, min, interpolated quartiles and max of ``value`` per key.

    Nulls are skipped; std is null below two values.
    """
    return (long.filter(F.col("value").isNotNull()).groupBy(*keys).agg(
        F.count("value").alias("count"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"),
        F.percentile("value", [0.25, 0.5, 0.75]).alias("q"),
        F.max("value").alias("max"),
    ).select(*keys, "count", "mean", "std", "min", F.col("q")[0].alias("q25"), F.col("q")[1].alias("q50"),
             F.col("q")[2].alias("q75"), "max"))


def varies(x: str, y: str):
    """Whether ``x`` takes two values or more over rows where both are non-null.

    Merged partial variances of a constant are not exactly zero, so they cannot tell.
    """
    both = F.when(F.col(y).isNotNull(), F.col(x))
    return F.min(both) < F.max(both)


def pearson(x: str, y: str):
    """Pearson r over rows where both are non-null; null below two rows or when either is constant."""
    sxy, sxx, syy = F.regr_sxy(y, x), F.regr_sxx(y, x), F.regr_syy(y, x)
    return F.when(varies(x, y) & varies(y, x), F.try_divide(sxy, F.sqrt(sxx * syy)))


def correlation_matrix(df: DataFrame, cols: list[str], keys: tuple[str, ...] = ()) -> DataFrame:
    """Pearson r for every ordered pair of ``cols`` over pairwise complete rows.

    One aggregation pass computes the co-moments of each unordered pair; the
    matrix is then emitted as (x, y, r) rows, symmetric with a unit diagonal
    except where r is undefined.
    """
    aggs = []
    for i, a in enumerate(cols):
        for b in cols[i:]:
            if a == b:
                aggs.append(F.when(varies(a, a), F.lit(1.0)).alias(f"r_{i}_{i}"))
            else:
                aggs.append(pearson(a, b).alias(f"r_{i}_{cols.index(b)}"))
    wide = df.groupBy(*keys).agg(*aggs)
    entries = []
    for i, a in enumerate(cols):
        for j, b in enumerate(cols):
            name = f"r_{min(i, j)}_{max(i, j)}"
            entries.append(F.struct(F.lit(a).alias("x"), F.lit(b).alias("y"), F.col(name).cast("double").alias("r")))
    return wide.select(*keys, F.explode(F.array(*entries)).alias("e")).select(*keys, "e.x", "e.y", "e.r")


def linear_sensitivity(df: DataFrame, x: str, y: str, keys: tuple[str, ...]) -> DataFrame:
    """Per key: rows, Pearson r of y with x, and the least-squares slope of y on x."""
    return df.filter(F.col(x).isNotNull()).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("days"),
        pearson(x, y).alias("r"),
        F.when(varies(x, y), F.try_divide(F.regr_sxy(y, x), F.regr_sxx(y, x))).alias("slope"),
    )
