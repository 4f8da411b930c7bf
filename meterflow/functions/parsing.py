"""Parsing and calendar expressions.

All of them are built-in Spark expressions, so they run inside whole-stage code
generation and do not depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits, optional fraction. No
# thousands separators, exponents, NaN or words.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
ISO_DAY_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"

LOCAL_TZ = "Europe/London"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_day(c) -> Column:
    """A real calendar date written exactly as ``yyyy-MM-dd`` (no trimming), else null.

    The shape check keeps out unpadded, timed and other formats; the cast then
    rejects impossible dates such as 2013-02-30.
    """
    c = _col(c)
    shaped = (F.length(c) == 10) & c.rlike(ISO_DAY_PATTERN)
    return F.when(shaped, c.try_cast("date"))


def parse_energy(c) -> Column:
    """Exported energy text, trimmed of spaces, as a double; null unless a plain decimal."""
    t = F.trim(_col(c))
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))


def utc_day(ts) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.to_date(F.to_utc_timestamp(_col(ts), F.current_timezone()))


def zoned_day(ts, tz: str = LOCAL_TZ) -> Column:
    """Calendar date of a timestamp in the time zone ``tz``."""
    return utc_day(F.from_utc_timestamp(_col(ts), tz))


def utc_text(ts, fmt: str) -> Column:
    """Format a timestamp in UTC, whatever the session time zone."""
    return F.date_format(F.to_utc_timestamp(_col(ts), F.current_timezone()), fmt)


def is_utc_midnight(ts) -> Column:
    """True when the timestamp is exactly 00:00:00 UTC."""
    return F.unix_micros(_col(ts)) % F.lit(86_400_000_000) == 0


def parse_utc_timestamp(c) -> Column:
    """ISO timestamp text written in UTC (``yyyy-MM-ddTHH:mm:ss.ffffff``) as a timestamp."""
    return F.from_utc_timestamp(F.try_to_timestamp(_col(c)), F.current_timezone())
