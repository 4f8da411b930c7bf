"""Min-max scaling with stored ranges, and its inverse.

Ranges are one row per (key, measure): tiny, so for a single series they are
read back as model parameters, and for keyed series joined on the key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fit_minmax(df: DataFrame, cols: list[str], keys=()) -> DataFrame:
    """Ranges table: keys, measure, min, max."""
    aggs = []
    for c in cols:
        aggs += [F.min(c).cast("double").alias(f"{c}__min"), F.max(c).cast("double").alias(f"{c}__max")]
    wide = df.groupBy(*keys).agg(*aggs)
    entries = F.array(*[F.struct(F.lit(c).alias("measure"), F.col(f"{c}__min").alias("min"),
                                 F.col(f"{c}__max").alias("max")) for c in cols])
    return wide.select(*keys, F.explode(entries).alias("e")).select(*keys, "e.measure", "e.min", "e.max")


def _scaled(x, lo, hi):
    return F.when(hi == lo, F.lit(0.0)).otherwise((x - lo) / (hi - lo))


def _restored(s, lo, hi):
    return s * (hi - lo) + lo


def _apply(df: DataFrame, ranges: DataFrame, cols: list[str], keys, fn, suffix: str, source_suffix: str = "") -> DataFrame:
    if keys:
        wide = ranges.groupBy(*keys).pivot("measure", cols).agg(F.first("min").alias("min"), F.first("max").alias("max"))
        out = df.join(wide, list(keys), "left")
        for c in cols:
            out = out.withColumn(f"{c}{suffix}", fn(F.col(f"{c}{source_suffix}"), F.col(f"{c}_min"), F.col(f"{c}_max")))
        return out.drop(*[f"{c}_{b}" for c in cols for b in ("min", "max")])
    params = {r["measure"]: (r["min"], r["max"]) for r in ranges.collect()}
    out = df
    for c in cols:
        lo, hi = params[c]
        out = out.withColumn(f"{c}{suffix}", fn(F.col(f"{c}{source_suffix}"), F.lit(lo), F.lit(hi)))
    return out


def minmax_scale(df: DataFrame, ranges: DataFrame, cols: list[str], keys=(), suffix: str = "_scaled") -> DataFrame:
    """(x − min) / (max − min), and 0 where max = min."""
    return _apply(df, ranges, cols, keys, _scaled, suffix)


def minmax_inverse(df: DataFrame, ranges: DataFrame, cols: list[str], keys=(), suffix: str = "_restored",
                   source_suffix: str = "_scaled") -> DataFrame:
    """scaled × (max − min) + min, read from the columns ``<col><source_suffix>``."""
    return _apply(df, ranges, cols, keys, _restored, suffix, source_suffix)
