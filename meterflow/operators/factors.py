"""A factor for every household and one for every day, whose products add up to the energy of each household and day.

In a panel where meters come and go, a day's mean depends on who reports. The
factors part the two: how much a household uses, and how much a day asks for.

Day factors are as many as the calendar has days and live on the driver. The
household factors follow from them. Each round passes once over the households,
one row each with the days it reports, and sums the households' factors by day
in every task before anything is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.session import ship_package, written

TOLERANCE = 1e-10
MAX_ROUNDS = 500
MEMORY = 8  # earlier rounds from which the next one is extrapolated


def panel(rows: DataFrame, key: str = "household_id", day: str = "day", value: str = "energy_sum") -> DataFrame:
    """(key, total, days as day numbers) of every household with any energy."""
    return rows.groupBy(key).agg(F.sum(value).alias("total"), F.collect_list(F.unix_date(day)).alias("days")).filter("total > 0")


def factor_sums(households: DataFrame, first: int, days: np.ndarray) -> np.ndarray:
    """For every day, the sum of the factors that its households have under the day factors ``days``."""
    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(len(days))
        for batch in batches:
            if batch.num_rows:
                at = batch["days"].flatten().to_numpy() - first
                sizes = np.diff(batch["days"].offsets.to_numpy())
                factor = batch["total"].to_numpy() / np.add.reduceat(days[at], np.cumsum(sizes) - sizes)
                sums += np.bincount(at, np.repeat(factor, sizes), len(days))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(days))), pa.array(sums)], names=["at", "part"])

    out = np.zeros(len(days))
    parts = households.select("total", "days").mapInArrow(summed, "at long, part double")
    for at, total in parts.groupBy("at").agg(F.sum("part")).collect():
        out[at] = total
    return out


def extrapolated(points: list[np.ndarray], steps: list[np.ndarray]) -> np.ndarray:
    """The next point by Anderson's method, from the last points and the plain step at each."""
    plain = points[-1] + steps[-1]
    if len(points) < 2:
        return plain
    bent = np.column_stack([b - a for a, b in zip(steps, steps[1:])])
    moved = np.column_stack([b - a for a, b in zip(points, points[1:])]) + bent
    return plain - moved @ np.linalg.lstsq(bent, steps[-1], rcond=1e-10)[0]


def fit_factors(rows: DataFrame, key: str = "household_id", day: str = "day",
                value: str = "energy_sum") -> tuple[DataFrame, dict[int, float]]:
    """Factors of the households (key, days, household_factor), and those of the days by day number.

    ``rows`` has one value, zero or more, for a household and day. Households that add up to zero have no factor. A day
    that adds up to zero has the factor 0. Where zeros leave no finite factors, those of the last round stand.
    """
    spark = rows.sparkSession
    ship_package(spark)
    households = written(panel(rows, key, day, value), "household_panel")
    reported = households.select(F.explode("days").alias("at")).distinct()
    sums = rows.groupBy(F.unix_date(day).alias("at")).agg(F.sum(value))  # households without energy add nothing
    totals = dict(sums.join(reported, "at", "left_semi").collect())
    if not totals:
        return households.select(key, "days", F.lit(None).cast("double").alias("household_factor")), {}
    first = min(totals)
    energy = np.zeros(max(totals) - first + 1)
    for at, total in totals.items():
        energy[at - first] = total
    used = energy > 0
    spread = lambda logs: np.bincount(np.flatnonzero(used), np.exp(logs), len(energy))
    logs, points, steps = np.zeros(used.sum()), [], []
    for _ in range(MAX_ROUNDS):
        step = np.log(energy[used] / factor_sums(households, first, spread(logs))[used]) - logs
        if np.abs(step).max() < TOLERANCE:
            break
        if steps and np.abs(step).max() > 2 * np.abs(steps[-1]).max():  # extrapolated too far
            logs, points, steps = points[-1] + steps[-1], [], []
            continue
        points, steps = [*points[-MEMORY:], logs], [*steps[-MEMORY:], step]
        logs = extrapolated(points, steps)
    days = spread(logs)
    of_day = F.array(*[F.lit(float(x)) for x in days])
    reached = F.aggregate("days", F.lit(0.0), lambda total, at: total + F.get("of_day", at - first))
    factors = households.withColumn("of_day", of_day).select(key, "days", (F.col("total") / reached).alias("household_factor"))
    return factors, {at: float(days[at - first]) for at in totals}
