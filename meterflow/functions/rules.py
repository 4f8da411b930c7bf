"""The predictor's fallback rules, labels, alerts, bands and display formats.

These are the fixed business rules of the serving path. Each is a column
expression, so batch jobs and streams apply them the same way.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from meterflow.functions.parsing import DECIMAL_PATTERN

# Base daily consumption in kWh of the fallback rule predictor.
RULE_BASE = 11.0
# Additive effect in kWh of each weather code 0-4 (any other code adds 0).
WEATHER_EFFECT = {0: -2.5, 1: 0.0, 2: 0.8, 3: 1.5, 4: 3.0}
# Multiplier applied on a holiday.
HOLIDAY_FACTOR = 0.8
# Bounds every prediction is clamped to, in kWh.
CLAMP_LO, CLAMP_HI = 5.0, 25.0
# Weather code names, long form, for codes 0-4; any other code is Unknown.
WEATHER_NAMES = {0: "Clear/Sunny", 1: "Partly Cloudy", 2: "Cloudy", 3: "Rainy", 4: "Cold/Snowy"}
# Short display names: the same except Clear for 0 and Cold for 4.
WEATHER_SHORT_NAMES = {0: "Clear", 1: "Partly Cloudy", 2: "Cloudy", 3: "Rainy", 4: "Cold"}
UNKNOWN_WEATHER = "Unknown"
# Default weather code when a request gives none.
DEFAULT_WEATHER_CODE = 1
# Daily kWh above which consumption is high.
ALERT_THRESHOLD = 12.0
HIGH, NORMAL = "HIGH CONSUMPTION", "NORMAL"
# Plausible range of observed daily kWh; both ends are kept.
OUTLIER_LO, OUTLIER_HI = 1.0, 30.0
# Relative error of the band around a what-if prediction and a forecast.
SCENARIO_REL_ERROR, FORECAST_REL_ERROR = 0.10, 0.15
BAND_Z = 1.96
COMMAND_PREFIX = "PREDICTION:"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clamp_prediction(c, lo: float = CLAMP_LO, hi: float = CLAMP_HI) -> Column:
    """Bound a prediction to [lo, hi]; null and NaN stay null."""
    c = _col(c)
    return F.when(c.isNotNull() & ~F.isnan(c), F.greatest(F.lit(lo), F.least(F.lit(hi), c)))


def weather_effect(code) -> Column:
    expr = F.lit(0.0)
    for k in sorted(WEATHER_EFFECT, reverse=True):
        expr = F.when(_col(code) == k, F.lit(WEATHER_EFFECT[k])).otherwise(expr)
    return expr


def rule_prediction(code, on_holiday, jitter: float = 0.0, seed_cols=(), seed: int = 0) -> Column:
    """Fallback daily kWh from a weather code and a boolean holiday condition.

    11 plus the code's effect (null or unknown codes add nothing), times 0.8 when
    ``on_holiday`` is true (null counts as false), then clamped to [5, 25].
    ``jitter`` (off by default) adds up to ±jitter relative noise drawn from a
    hash of ``seed_cols``, so a retried task gives the same value.
    """
    base = F.lit(RULE_BASE) + weather_effect(code)
    base = F.when(F.coalesce(_col(on_holiday), F.lit(False)), base * HOLIDAY_FACTOR).otherwise(base)
    if jitter:
        u = (F.abs(F.xxhash64(*[_col(c) for c in seed_cols], F.lit(seed))) % 1_000_000) / 1_000_000.0
        base = base * (1 + (u * 2 - 1) * jitter)
    return clamp_prediction(base)


def prediction_band(pred, rel_error: float, z: float = BAND_Z) -> tuple[Column, Column]:
    """Lower and upper bound: p × (1 ∓ z × rel_error)."""
    p = _col(pred)
    return p * (1 - z * rel_error), p * (1 + z * rel_error)


def weather_label(code, style: str = "long") -> Column:
    """Name of a weather code; ``style`` is ``long`` or ``short``."""
    names = WEATHER_NAMES if style == "long" else WEATHER_SHORT_NAMES
    m = F.create_map(*[x for k in sorted(names) for x in (F.lit(k), F.lit(names[k]))])
    return F.coalesce(F.try_element_at(m, _col(code)), F.lit(UNKNOWN_WEATHER))


def classify_weather(temp, humidity, light, water) -> Column:
    """Device weather code from raw readings; the first rule that holds wins."""
    t, h, li, w = map(_col, (temp, humidity, light, water))
    return (
        F.when(w > 500, 3)
        .when((t < 10) & (h > 70), 4)
        .when((t > 25) & (li > 700), 0)
        .when(li < 300, 2)
        .otherwise(1)
    )


def day_weather_code(icon, temp, humidity) -> Column:
    """Weather code of a whole day from its forecast icon, with the devices' limits for cold and damp (humidity 0-1)."""
    i, t, h = map(_col, (icon, temp, humidity))
    return (
        F.when(i.isin("rain", "sleet"), 3)
        .when((i == "snow") | ((t < 10) & (h > 0.7)), 4)
        .when(i.isin("cloudy", "fog"), 2)
        .when(i.startswith("clear"), 0)
        .otherwise(1)
    )


def consumption_alert(c, threshold: float = ALERT_THRESHOLD) -> Column:
    """HIGH CONSUMPTION strictly above the threshold, else NORMAL."""
    return F.when(_col(c) > threshold, F.lit(HIGH)).otherwise(F.lit(NORMAL))


def round_half_away(c, digits: int) -> Column:
    """Decimal rounding with halves away from zero (exact on the decimal text)."""
    return F.round(_col(c).cast("decimal(38,12)"), digits).cast("double")


def fixed(c, digits: int) -> Column:
    """Text with exactly ``digits`` decimals, halves away from zero, no grouping."""
    d = F.round(_col(c).cast("decimal(38,12)"), digits).cast(f"decimal(38,{digits})")
    return d.cast("string")


def encode_command(pred) -> Column:
    """Reply command for a device: ``PREDICTION:`` and the value with two decimals."""
    return F.concat(F.lit(COMMAND_PREFIX), fixed(pred, 2))


def parse_command(cmd) -> tuple[Column, Column]:
    """Value and LED state a device reads from a command (null when rejected)."""
    t = F.trim(_col(cmd))
    ok = t.startswith(COMMAND_PREFIX)
    rest = F.substring(t, len(COMMAND_PREFIX) + 1, 1 << 20)
    value = F.when(ok & rest.rlike(DECIMAL_PATTERN), rest.try_cast("double"))
    led = F.when(value.isNotNull(), F.when(value > ALERT_THRESHOLD, F.lit("ON")).otherwise(F.lit("OFF")))
    return value, led


def reading_band(c, full_scale: float) -> tuple[Column, Column]:
    """low / mid / high at 33% and 66% of full scale, and an alarm at 90% or more.

    Compared in decimal so a reading exactly on a boundary lands in the upper band.
    """
    v = _col(c).cast("decimal(38,12)")
    scale = F.lit(str(full_scale)).cast("decimal(20,6)")

    def share(pct: str) -> Column:
        return F.lit(pct).cast("decimal(6,3)") * scale

    band = (F.when(v < share("0.33"), F.lit("low"))
            .when(v < share("0.66"), F.lit("mid"))
            .otherwise(F.lit("high")))
    return F.when(v.isNotNull(), band), v >= share("0.9")


def is_plausible(c, lo: float = OUTLIER_LO, hi: float = OUTLIER_HI) -> Column:
    """Observed daily kWh within [lo, hi], both ends kept; null is not plausible."""
    v = _col(c)
    return F.coalesce(v.between(lo, hi), F.lit(False))
