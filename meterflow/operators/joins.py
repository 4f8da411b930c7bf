"""Broadcasting behind a size check.

A side is broadcast only after a limited count proves it holds at most
``max_rows`` rows; otherwise the join is left to Spark, which shuffles both
sides (or broadcasts on its own size estimate). The count reads at most
``max_rows + 1`` rows of an already small table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Day-keyed tables hold one row per calendar day: 100,000 rows is over 270 years.
DAY_TABLE_MAX_ROWS = 100_000
# Sets of ids (export blocks) are broadcast up to a million entries.
ID_SET_MAX_ROWS = 1_000_000


def fits(df: DataFrame, max_rows: int) -> bool:
    return df.limit(max_rows + 1).count() <= max_rows


def broadcast_if_small(df: DataFrame, max_rows: int, bound_by: DataFrame | None = None) -> DataFrame:
    """``df`` with a broadcast hint when it provably has at most ``max_rows`` rows.

    ``bound_by`` is a table ``df`` was derived from by filters, projections or
    de-duplication (which never add rows); counting that source with a limited
    scan proves the same bound without running the derivation.
    """
    return F.broadcast(df) if fits(bound_by if bound_by is not None else df, max_rows) else df


def broadcast_if_known_small(df: DataFrame, rows: int, max_rows: int) -> DataFrame:
    """Same, when the row count is already known (for example a list built on the driver)."""
    return F.broadcast(df) if rows <= max_rows else df
