"""Declared schemas and readers for the source tables.

Every reader selects columns by name with a declared schema, so column order and
extra columns in the files do not matter and nothing is inferred at read time.
A data folder holds one Parquet table per name: ``<folder>/<name>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

METER_READINGS = T.StructType([
    T.StructField("LCLid", T.StringType()),
    T.StructField("day", T.StringType()),
    T.StructField("energy_mean", T.DoubleType()),
    T.StructField("energy_max", T.DoubleType()),
    T.StructField("energy_count", T.IntegerType()),
    T.StructField("energy_sum", T.StringType()),
    T.StructField("energy_min", T.DoubleType()),
    T.StructField("block_id", T.LongType()),
])

HOUSEHOLDS = T.StructType([
    T.StructField("LCLid", T.StringType()),
    T.StructField("stdorToU", T.StringType()),
    T.StructField("Acorn", T.StringType()),
    T.StructField("Acorn_grouped", T.StringType()),
    T.StructField("block_id", T.LongType()),
])

# The seventeen numeric daily weather measures, in the export's order.
WEATHER_MEASURES = [
    "temperatureMax", "temperatureMin", "temperatureHigh", "temperatureLow",
    "apparentTemperatureMax", "apparentTemperatureMin", "apparentTemperatureHigh",
    "apparentTemperatureLow", "dewPoint", "humidity", "cloudCover", "visibility",
    "pressure", "windSpeed", "windBearing", "uvIndex", "moonPhase",
]

WEATHER_DAYS = T.StructType(
    [T.StructField("time", T.TimestampType())]
    + [T.StructField(m, T.DoubleType()) for m in WEATHER_MEASURES]
    + [T.StructField(c, T.StringType()) for c in ("icon", "precipType", "summary")]
)

BANK_HOLIDAYS = T.StructType([
    T.StructField("bank_holiday", T.DateType()),
    T.StructField("holiday_type", T.StringType()),
])

SENSOR_PACKETS = T.StructType([
    T.StructField("device_id", T.StringType()),
    T.StructField("seq", T.LongType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("line", T.StringType()),
])

OBSERVATIONS = T.StructType([
    T.StructField("series_id", T.StringType()),
    T.StructField("timestamp", T.StringType()),
    T.StructField("date", T.StringType()),
    T.StructField("actual_energy", T.DoubleType()),
    T.StructField("temperature", T.DoubleType()),
    T.StructField("humidity", T.DoubleType()),
    T.StructField("wind_speed", T.DoubleType()),
    T.StructField("weather_cluster", T.IntegerType()),
    T.StructField("holiday", T.IntegerType()),
    T.StructField("index", T.LongType()),
])

SCENARIOS = T.StructType([
    T.StructField("scenario_id", T.LongType()),
    T.StructField("submitted_at", T.TimestampType()),
    T.StructField("temperature", T.DoubleType()),
    T.StructField("humidity", T.IntegerType()),
    T.StructField("wind_speed", T.DoubleType()),
    T.StructField("is_holiday", T.BooleanType()),
    T.StructField("weather_cluster", T.IntegerType()),
])

FORECAST_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("series_id", T.StringType()),
    T.StructField("origin", T.DateType()),
    T.StructField("days", T.IntegerType()),
    T.StructField("requested_at", T.TimestampType()),
])

SCHEMAS: dict[str, T.StructType] = {
    "meter_readings": METER_READINGS,
    "households": HOUSEHOLDS,
    "weather_days": WEATHER_DAYS,
    "bank_holidays": BANK_HOLIDAYS,
    "sensor_packets": SENSOR_PACKETS,
    "observations": OBSERVATIONS,
    "scenarios": SCENARIOS,
    "forecast_requests": FORECAST_REQUESTS,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def stream_path(data_dir: str, name: str) -> str:
    """Landing pattern of one table for a file stream: its file, or the files of its folder."""
    return f"{table_path(data_dir, name)}*"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one source table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_stream(spark: SparkSession, path: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a landing folder (or file) of one source table as a stream."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def meter_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "meter_readings")


def households(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "households")


def weather_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "weather_days")


def bank_holidays(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "bank_holidays")


def sensor_packets(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sensor_packets")


def observations(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "observations")


def scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "scenarios")


def forecast_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "forecast_requests")


def read_csv_blocks(spark: SparkSession, glob: str, columns: list[str] | None = None) -> DataFrame:
    """Read headed CSV export blocks, taking each column by the header name of its own block.

    Blocks may order their columns differently, carry extra ones, or have an
    index column without a name. Lines are parsed as CSV (quoted fields kept
    whole) with as many fields as the widest header has. Each file's header is
    the line naming the first two wanted columns; copies of it inside a block
    are dropped. Absent columns come back null and every value stays text until
    parsed. Files without a header line raise an error. A first look keeps the
    header lines; the data is then read once.
    """
    from pyspark.sql import functions as F
    from meterflow.operators.joins import ID_SET_MAX_ROWS, broadcast_if_known_small
    columns = columns or [f.name for f in METER_READINGS.fields]
    lines = spark.read.text(glob).select(F.col("_metadata.file_path").alias("_file"), "value")
    from meterflow.session import written
    named = written(lines.filter(F.col("value").contains(columns[0]) & F.col("value").contains(columns[1])).distinct(),
                    "block_headers")
    width = named.agg(F.max(F.regexp_count("value", F.lit(","))).alias("commas")).first()["commas"]
    if width is None:
        raise ValueError(f"{glob}: no header line with {columns[0]} and {columns[1]}")
    fields = F.from_csv(F.col("value"), ", ".join(f"c{i} string" for i in range(width + 1)))
    split = lambda text: text.filter(F.trim("value") != "").select("_file", fields.alias("_f")).select(
        "_file", F.array(*[F.col(f"_f.c{i}") for i in range(width + 1)]).alias("_v"))
    is_header = F.coalesce(F.array_contains("_v", columns[0]) & F.array_contains("_v", columns[1]), F.lit(False))
    headers = split(named).filter(is_header).select("_file", F.col("_v").alias("_h")).dropDuplicates(["_file"])
    files = len(lines.inputFiles())
    data = split(lines).filter(~is_header).join(broadcast_if_known_small(headers, files, ID_SET_MAX_ROWS), "_file", "left")
    missing = F.raise_error(F.concat(F.lit("no header line in "), F.col("_file"))).cast("array<string>")
    data = data.select(F.coalesce("_h", missing).alias("_h"), "_v")
    typed = {f.name: f.dataType for f in METER_READINGS.fields}
    value = lambda c: F.get("_v", F.coalesce(F.array_position("_h", c), F.lit(0)).cast("int") - 1)
    return data.select(*[
        (value(c).try_cast(typed[c]) if c in typed and not isinstance(typed[c], T.StringType) else value(c)).alias(c)
        for c in columns])


def read_weather_csv(spark: SparkSession, path: str) -> DataFrame:
    """Daily weather exported as headed CSV: ``time`` parsed as a timestamp, measures as doubles.

    Columns are taken by name, in any order and among others; an absent one is null.
    """
    from pyspark.sql import functions as F
    raw = spark.read.option("header", True).csv(path)
    if "time" not in raw.columns:
        raise ValueError(f"{path}: no 'time' column")
    text = lambda c: F.col(f"`{c}`") if c in raw.columns else F.lit(None).cast("string")
    return raw.select(F.try_to_timestamp(text("time")).alias("time"),
                      *[text(m).try_cast("double").alias(m) for m in WEATHER_MEASURES],
                      *[text(c).alias(c) for c in ("icon", "precipType", "summary")])


def read_holidays_csv(spark: SparkSession, path: str, date_col: str = "Bank holidays",
                      name_col: str = "Type") -> DataFrame:
    """A headed holiday calendar CSV with ISO dates, as (bank_holiday, holiday_type)."""
    from pyspark.sql import functions as F
    raw = spark.read.option("header", True).csv(path)
    return raw.select(F.col(f"`{date_col}`").try_cast("date").alias("bank_holiday"),
                      F.col(f"`{name_col}`").alias("holiday_type"))


def read_daily_series(spark: SparkSession, path: str) -> DataFrame:
    """A headed daily table: the day comes from ``day``, else ``date``; neither raises ``ValueError``.

    The day column is parsed as an ISO date and the rows ordered by it.
    """
    from pyspark.sql import functions as F
    raw = spark.read.option("header", True).option("inferSchema", False).csv(path)
    names = set(raw.columns)
    source = "day" if "day" in names else "date" if "date" in names else None
    if source is None:
        raise ValueError(f"{path}: no 'day' or 'date' column")
    out = raw.withColumn("day", F.col(source).try_cast("date"))
    if source != "day":
        out = out.drop(source)
    return out.orderBy("day")
