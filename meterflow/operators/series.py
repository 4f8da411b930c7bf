"""Ordered series operators: shifts, splits, slices, autocorrelation, decomposition.

Every operator takes ``keys`` (the series id columns) and ``order`` (the column
that orders a series). Positions count rows, not calendar days. Windows are
partitioned by ``keys``; series here are daily, so one partition holds at most
one row per day of a single series. With no keys, use them only on a daily
aggregate, whose size the calendar bounds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def series_window(keys=(), order: str | Column = "day"):
    w = Window.partitionBy(*keys) if keys else Window.partitionBy()
    return w.orderBy(order)


def position(keys=(), order: str = "day") -> Column:
    """Row position from 0 in ``order`` within each series."""
    return (F.row_number().over(series_window(keys, order)) - 1).cast("long")


def difference(df: DataFrame, col: str, interval: int = 1, keys=(), order: str = "day",
               out: str = "diff") -> DataFrame:
    """Value minus the value ``interval`` rows earlier; the first ``interval`` rows are dropped."""
    w = series_window(keys, order)
    return (df.withColumn("_pos", F.row_number().over(w))
            .withColumn(out, F.col(col) - F.lag(col, interval).over(w))
            .filter(F.col("_pos") > interval).drop("_pos"))


def lag_features(df: DataFrame, col: str, n_in: int = 1, n_out: int = 1, keys=(), order: str | Column = "day",
                 dropna: bool = True, prefix: str = "lag_", lead_prefix: str = "lead_") -> DataFrame:
    """Supervised framing: lag_n_in … lag_1, the current value, and leads 1 … n_out-1.

    With ``dropna`` only rows that have all ``n_in`` earlier and ``n_out - 1``
    later positions are kept.
    """
    w = series_window(keys, order)
    out = df.withColumn("_pos", F.row_number().over(w))
    for k in range(n_in, 0, -1):
        out = out.withColumn(f"{prefix}{k}", F.lag(col, k).over(w))
    for k in range(1, n_out):
        out = out.withColumn(f"{lead_prefix}{k}", F.lead(col, k).over(w))
    if dropna:
        if n_out > 1:
            out = out.withColumn("_last", F.lead(F.lit(1), n_out - 1).over(w))
            out = out.filter(F.col("_last").isNotNull()).drop("_last")
        out = out.filter(F.col("_pos") > n_in)
    return out.drop("_pos")


def holdout_split(df: DataFrame, test_rows: int = 30, drop_last: int = 0, keys=(), order: str = "day") -> DataFrame:
    """Add ``role``: the last ``test_rows`` rows of each series are test, the rest train.

    ``drop_last`` then removes that many rows from the very end, so the test
    set shrinks (100 rows with ``drop_last=1`` give 70 train and 29 test rows).
    """
    back = Window.partitionBy(*keys).orderBy(F.col(order).desc()) if keys else Window.orderBy(F.col(order).desc())
    out = df.withColumn("_from_end", F.row_number().over(back))
    out = out.filter(F.col("_from_end") > drop_last)
    role = F.when(F.col("_from_end") <= test_rows, F.lit("test")).otherwise(F.lit("train"))
    return out.withColumn("role", role).drop("_from_end")


def last_n(df: DataFrame, n: int, keys=(), order: str = "day") -> DataFrame:
    """The last ``n`` rows of each series (all rows if fewer)."""
    back = Window.partitionBy(*keys).orderBy(F.col(order).desc()) if keys else Window.orderBy(F.col(order).desc())
    return df.withColumn("_r", F.row_number().over(back)).filter(F.col("_r") <= n).drop("_r")


def first_n(df: DataFrame, n: int, keys=(), order: str = "day") -> DataFrame:
    """The first ``n`` rows of each series (all rows if fewer)."""
    fwd = Window.partitionBy(*keys).orderBy(order) if keys else Window.orderBy(order)
    return df.withColumn("_r", F.row_number().over(fwd)).filter(F.col("_r") <= n).drop("_r")


def attach_predictions(actuals: DataFrame, predictions: DataFrame, keys=(), order: str = "day") -> DataFrame:
    """Line predictions (or features) up with the rows they belong to, by series key and day."""
    return actuals.join(predictions, [*keys, order], "inner")


def future_days(df: DataFrame, origin: str = "origin", days="days", out: str = "date") -> DataFrame:
    """One row per future day: ``step`` 1 … days and the date origin + step."""
    n = F.col(days) if isinstance(days, str) else F.lit(int(days))
    return (df.withColumn("step", F.explode(F.sequence(F.lit(1), n)))
            .withColumn(out, F.date_add(F.col(origin), F.col("step"))))


def slice_series(df: DataFrame, start: int = 0, max_points: int | None = None, keys=(), order: str = "day") -> DataFrame:
    """Rows at positions [start, start + max_points); ``None`` or 0 means to the end."""
    out = df.withColumn("position", position(keys, order))
    cond = F.col("position") >= start
    if max_points:
        cond = cond & (F.col("position") < start + max_points)
    return out.filter(cond)


def history_before(df: DataFrame, end_index: int, keys=(), order: str = "day") -> DataFrame:
    """All rows at positions before ``end_index`` (exclusive)."""
    out = df.withColumn("position", position(keys, order))
    return out.filter(F.col("position") < end_index)


def ordered_values(df: DataFrame, col: str, keys=(), order: str = "day") -> DataFrame:
    """Each series as one array of its non-null values in ``order``: keys, xs.

    A daily series holds at most one value per day, so the array is bounded by
    the calendar, not by the data volume.
    """
    pairs = F.array_sort(F.collect_list(F.struct(F.col(order).alias("o"), F.col(col).cast("double").alias("v"))))
    return (df.filter(F.col(col).isNotNull()).groupBy(*keys).agg(pairs.alias("_s"))
            .select(*keys, F.transform("_s", lambda e: e["v"]).alias("xs")))


def acf(df: DataFrame, col: str, nlags: int, keys=(), order: str = "day", first_lag: int = 0) -> DataFrame:
    """Autocorrelation about each series' mean, divided by its full sum of squares.

    Each series is turned into one ordered array and the lagged products are
    summed with higher-order functions, in one pass per series. Returns keys,
    lag, acf, band (95% Bartlett band for lag >= 1) and n, for lags
    ``first_lag`` ... ``nlags`` below the series length. A constant series gives
    null acf.
    """
    arr = ordered_values(df, col, keys, order)
    arr = arr.withColumn("n", F.size("xs"))
    mean = F.aggregate("xs", F.lit(0.0), lambda a, v: a + v) / F.col("n")
    # as the only element of an array the mean is worked out once, not again for every value
    arr = arr.withColumn("_xc", F.transform(F.array(mean), lambda m: F.transform("xs", lambda v: v - m))[0])
    arr = arr.withColumn("_den", F.aggregate("_xc", F.lit(0.0), lambda a, v: a + v * v))
    lagged = F.expr(
        f"transform(sequence(0, least({nlags}, n - 1)), "
        f"k -> aggregate(sequence(k, n - 1), 0D, (a, t) -> a + _xc[t] * _xc[t - k]))")
    long = arr.select(*keys, "n", "_den", (F.array_min("xs") < F.array_max("xs")).alias("_varies"), F.posexplode(lagged).alias("lag", "_num"))
    long = long.withColumn("acf", F.when(F.col("_varies"), F.try_divide(F.col("_num"), F.col("_den"))))
    bw = (Window.partitionBy(*keys) if keys else Window.partitionBy()).orderBy("lag").rowsBetween(
        Window.unboundedPreceding, -1)
    sq = F.when(F.col("lag") > 0, F.col("acf") * F.col("acf")).otherwise(F.lit(0.0))
    long = long.withColumn("_cum", F.coalesce(F.sum(sq).over(bw), F.lit(0.0)))
    band = F.when(F.col("lag") >= 1, 1.96 * F.sqrt((1 + 2 * F.col("_cum")) / F.col("n")))
    return long.select(*keys, F.col("lag").cast("int").alias("lag"), "acf", band.alias("band"),
                       F.col("n").cast("long").alias("n")).filter(F.col("lag") >= first_lag)


def seasonal_decompose(df: DataFrame, col: str, period: int = 12, keys=(), order: str = "day",
                       min_length: int | None = None) -> DataFrame:
    """Additive decomposition with a centred moving-average trend.

    For an even period the trend is a (period + 1)-row mean with half weights at
    both ends; for an odd one a plain centred mean. Seasonal values are the
    per-phase means of the detrended series, shifted to average zero. Series
    shorter than two periods give no rows.
    """
    min_length = min_length or 2 * period
    part = Window.partitionBy(*keys) if keys else Window.partitionBy()
    w = series_window(keys, order)
    half = period // 2
    x = F.col(col)
    if period % 2 == 0:
        inner = F.sum(x).over(w.rowsBetween(-(half - 1), half - 1))
        ends = 0.5 * (F.lag(x, half).over(w) + F.lead(x, half).over(w))
        trend_full = (inner + ends) / period
    else:
        trend_full = F.avg(x).over(w.rowsBetween(-half, half))
    out = (df.withColumn("_t", F.row_number().over(w) - 1)
           .withColumn("_n", F.count(F.lit(1)).over(part)))
    out = out.filter(F.col("_n") >= min_length)
    valid = (F.col("_t") >= half) & (F.col("_t") < F.col("_n") - half)
    out = out.withColumn("trend", F.when(valid, trend_full)).withColumn("_phase", (F.col("_t") % period).cast("int"))
    # Per-phase means over the same partitioning as the trend window: no extra shuffle.
    detrended = x - F.col("trend")
    means = F.array(*[F.avg(F.when(F.col("_phase") == p, detrended)).over(part) for p in range(period)])
    out = out.withColumn("_pm", means)
    centre = F.aggregate(F.col("_pm"), F.lit(0.0), lambda acc, v: acc + v) / period
    out = out.withColumn("seasonal", F.element_at(F.col("_pm"), F.col("_phase") + 1) - centre)
    out = out.withColumn("resid", x - F.col("trend") - F.col("seasonal"))
    return out.drop("_t", "_n", "_phase", "_pm")
