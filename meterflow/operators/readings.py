"""Meter export cleaning and the daily energy aggregates.

Skew: the placeholder id for unreadable meters can hold a large share of all
rows, many per day. Every aggregate here first reduces to one row per
(household, day), which Spark combines map-side before the shuffle, so a hot
household never sends more than one row per day and map task to one reducer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.functions.parsing import ISO_DAY_PATTERN, parse_day, parse_energy

READING_COLUMNS = ["household_id", "day", "energy_sum", "block_id"]


def tag_readings(raw: DataFrame) -> DataFrame:
    """Parse day and energy of raw export rows and give each rejected row a reason."""
    day_text, lclid = F.col("day"), F.col("LCLid")
    parsed_day = parse_day(day_text)
    reason = (
        F.when((lclid == "LCLid") & (day_text == "day"), F.lit("header line"))
        .when(day_text.isNull() | (day_text == ""), F.lit("missing day"))
        .when(~day_text.rlike(ISO_DAY_PATTERN) | (F.length(day_text) != 10), F.lit("day not yyyy-MM-dd"))
        .when(parsed_day.isNull(), F.lit("impossible date"))
    )
    return raw.select(
        lclid.alias("household_id"),
        day_text.alias("day_text"),
        parsed_day.alias("day"),
        parse_energy("energy_sum").alias("energy_sum"),
        F.col("energy_sum").alias("energy_text"),
        "block_id",
        reason.alias("reject_reason"),
    )


def clean_readings(raw: DataFrame) -> DataFrame:
    """Valid rows only: household_id, day, energy_sum (null when unparsable), block_id.

    Repeated rows stay repeated; ids are kept exactly as given.
    """
    return tag_readings(raw).filter(F.col("day").isNotNull()).select(*READING_COLUMNS)


def household_days(readings: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """One row per (household, day): rows, energy rows and summed energy (null if none parse)."""
    return readings.groupBy(*keys, "household_id", "day").agg(
        F.count(F.lit(1)).alias("readings"),
        F.count("energy_sum").alias("energy_rows"),
        F.sum("energy_sum").alias("energy_sum"),
    )


def daily_energy(readings: DataFrame, per: str = "household", keys: tuple[str, ...] = ()) -> DataFrame:
    """Daily total energy and energy per reporting household or per reading row.

    ``per="household"`` divides by distinct households that reported that day
    (a household whose energy is null still counts); ``per="reading"`` divides by
    valid rows. Both come from one pre-aggregation per (household, day).
    """
    return energy_per_day(household_days(readings, keys), per, keys)


def energy_per_day(days: DataFrame, per: str = "household", keys: tuple[str, ...] = ()) -> DataFrame:
    """``daily_energy`` from the rows of ``household_days``."""
    agg = days.groupBy(*keys, "day").agg(
        F.coalesce(F.sum("energy_sum"), F.lit(0.0)).alias("energy_sum"),
        F.count(F.lit(1)).alias("households"),
        F.sum("readings").alias("readings"),
    )
    divisor = "households" if per == "household" else "readings"
    return agg.select(*keys, "day", "energy_sum", divisor,
                      F.try_divide(F.col("energy_sum"), F.col(divisor)).alias("avg_energy"))


def repair_days(raw: DataFrame, households: DataFrame) -> DataFrame:
    """One trusted row per registered household and day, however often its blocks were appended.

    The row with most half hours counts, among equals that of the larger
    energy. ``disagree`` marks days whose rows differ in energy. Copies are
    combined where they lie, before the shuffle.
    """
    rows = raw.select(F.col("LCLid").alias("household_id"), parse_day("day").alias("day"),
                      parse_energy("energy_sum").alias("energy_sum"), "energy_count").dropna(subset=["day", "energy_sum"])
    best = F.max(F.struct(F.coalesce("energy_count", F.lit(-1)).alias("rank"), "energy_sum", "energy_count"))
    days = rows.groupBy("household_id", "day").agg(
        best.alias("best"), (F.count(F.lit(1)) - 1).alias("extra_rows"),
        (F.min("energy_sum") < F.max("energy_sum")).alias("disagree"))
    register = households.select(F.col("LCLid").alias("household_id")).distinct()
    return days.join(register, "household_id", "left_semi").select(
        "household_id", "day", "best.energy_sum", F.col("best.energy_count").alias("half_hours"),
        F.coalesce(F.col("best.energy_count") == 48, F.lit(False)).alias("complete"), "extra_rows", "disagree")


def households_per_day(readings: DataFrame) -> DataFrame:
    """Distinct households reporting each day (ids compared exactly)."""
    return readings.select("day", "household_id").distinct().groupBy("day").agg(
        F.count(F.lit(1)).alias("households"))


def approx_households_per_day(readings: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct households per day (sketches merge map-side)."""
    return readings.groupBy("day").agg(
        F.approx_count_distinct("household_id", rsd).cast("long").alias("households_est"))


def household_series(readings: DataFrame) -> DataFrame:
    """Each household's daily series: one value per valid day where some energy parses."""
    return series_of(household_days(readings))


def series_of(days: DataFrame) -> DataFrame:
    """``household_series`` from the rows of ``household_days``."""
    return days.filter(F.col("energy_rows") > 0).select("household_id", "day", F.col("energy_sum").alias("value"))


def coverage(raw: DataFrame) -> DataFrame:
    """Rows, valid rows, parsed energies, households and first/last valid day."""
    t = tag_readings(raw)
    valid = F.col("day").isNotNull()
    return t.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(valid, 1)).alias("valid_rows"),
        F.count(F.when(valid & F.col("energy_sum").isNotNull(), 1)).alias("energy_rows"),
        F.count_distinct(F.when(valid, F.col("household_id"))).alias("households"),
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
    )


def household_profile(readings: DataFrame) -> DataFrame:
    """Per household: days, mean, sample std, min, median, max and vacant (zero) days."""
    s = household_series(readings)
    return s.groupBy("household_id").agg(
        F.count("value").alias("days"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"),
        F.percentile("value", 0.5).alias("median"),
        F.max("value").alias("max"),
        F.count(F.when(F.col("value") == 0, 1)).alias("zero_days"),
    )


def monthly_energy_quantiles(readings: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles of parsed readings per month (mergeable sketches)."""
    return (readings.filter(F.col("energy_sum").isNotNull())
            .groupBy(F.trunc("day", "month").alias("month"))
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.percentile_approx("energy_sum", [0.25, 0.5, 0.75], accuracy).alias("q"))
            .select("month", "rows", F.col("q")[0].alias("q25"), F.col("q")[1].alias("q50"),
                    F.col("q")[2].alias("q75")))


def cohort_readings(readings: DataFrame, households: DataFrame) -> DataFrame:
    """Per (acorn group, tariff, household, day) rows of households in the register.

    Readings are reduced to one row per (household, day) before the join, so
    the join shuffles at most one row per household-day. Ids missing from the
    register (the unreadable-meter placeholder among them) drop out here.
    """
    return cohort_days(household_days(readings), households)


def cohort_days(days: DataFrame, households: DataFrame) -> DataFrame:
    """``cohort_readings`` from the rows of ``household_days``."""
    register = households.select(
        F.col("LCLid").alias("household_id"),
        F.lower(F.trim(F.col("Acorn_grouped"))).alias("acorn_group"),
        F.col("stdorToU").alias("tariff"),
    )
    return days.join(register, "household_id", "inner")


def cohort_daily_energy(readings: DataFrame, households: DataFrame) -> DataFrame:
    """Daily energy per reporting household for each acorn group and tariff."""
    return cohort_energy(household_days(readings), households)


def cohort_energy(days: DataFrame, households: DataFrame) -> DataFrame:
    """``cohort_daily_energy`` from the rows of ``household_days``."""
    return (cohort_days(days, households).groupBy("acorn_group", "tariff", "day")
            .agg(F.coalesce(F.sum("energy_sum"), F.lit(0.0)).alias("energy_sum"),
                 F.count(F.lit(1)).alias("households"))
            .withColumn("avg_energy", F.try_divide(F.col("energy_sum"), F.col("households"))))


def combine_blocks(*blocks: DataFrame) -> DataFrame:
    """Union export blocks by column name, keeping duplicates; a column missing from a block is null."""
    out = blocks[0]
    for b in blocks[1:]:
        out = out.unionByName(b, allowMissingColumns=True)
    return out
