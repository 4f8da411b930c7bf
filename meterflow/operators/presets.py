"""Named column selections: which columns a stage keeps, in which order and under which names."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.sources.tables import WEATHER_MEASURES

PRESETS: dict[str, list[tuple[str, str]]] = {
    # Meter export rows as the daily aggregation needs them.
    "meter": [("LCLid", "household_id"), ("day", "day"), ("energy_sum", "energy_sum")],
    # Daily weather: the stamp and the seventeen measures.
    "weather": [("time", "time")] + [(m, m) for m in WEATHER_MEASURES],
    # Inputs of the weather-only regressors.
    "model": [("temperature_max", "temperature_max"), ("humidity", "humidity"), ("wind_speed", "wind_speed")],
    # The daily modelling table as written.
    "output": [(c, c) for c in ("day", "avg_energy", "temperature_max", "humidity", "wind_speed",
                                "weather_cluster", "holiday_ind", "year", "month")],
}


def select_features(df: DataFrame, preset: str) -> DataFrame:
    """Keep, rename and order the columns of a preset; a missing column raises."""
    return df.select(*[F.col(src).alias(dst) for src, dst in PRESETS[preset]])
