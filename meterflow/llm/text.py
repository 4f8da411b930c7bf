"""Column expressions shared by the operators on words and lines, and table helpers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITE_SPACE = r"[\x20\x09-\x0D]+"
# Sets of ids are sent to every task up to this many rows (16 MB of long values); larger ones are joined by shuffling.
SMALL_SET_ROWS = 1_000_000


def words(text: Column) -> Column:
    """The runs of characters other than ASCII white space; none for null."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), WHITE_SPACE), "")


ROW_KEY = "__row_key"


def with_row_key(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with a key of id and text, for tables that repeat ids or lack them. Null ids sort last."""
    return docs.withColumn(ROW_KEY, F.struct(
        F.col(id_col).isNull().alias("absent"), F.col(id_col).alias("id"), F.xxhash64(text_col).alias("version")))


def small_or_shuffled(df: DataFrame, max_rows: int = SMALL_SET_ROWS) -> DataFrame:
    """``df`` with a broadcast hint if a limited count shows that it has at most ``max_rows`` rows."""
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df
