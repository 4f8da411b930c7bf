"""Line deduplication: drop passages of three or more lines, and whole shorter texts, that occurred earlier in the corpus.

Every run of three neighbouring lines is a window. A text of one or two lines is
one window of its own, equal only to texts of the same lines. Windows overlap, and
equal windows are found over the whole corpus. The first occurrence, by document id
and then by place, stays. The lines of all later ones go; where these overlap,
the lines they cover are merged. A later occurrence that overlaps the first one
in the same document covers only what lies behind the first.

Lines without a visible character take no part in windows, and go with the
lines around them. A text without any other line, and a null text, are left as
they are. Rows equal in both id and text count as one document and are
treated alike. A text of which every line goes becomes empty; no row is dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.session import written

WINDOW_LINES = 3


def line_windows(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row for each window: its two hashes, its document, and its first and last line number."""
    text = F.col(text_col)
    numbered = F.transform(F.split(text, "\n"), lambda line, i: F.struct(line.alias("line"), i.alias("at")))
    filled = docs.select(F.col(id_col).alias("id"), F.xxhash64(text).alias("version"),
                         F.filter(numbered, lambda x: x["line"].rlike(r"\S")).alias("lines"))
    filled = filled.filter(F.size("lines") > 0).withColumn("length", F.least(F.size("lines"), F.lit(WINDOW_LINES)))
    lines = lambda i: [F.get("lines", i + k)["line"] for k in range(WINDOW_LINES)] + [F.col("length")]
    window = lambda i: F.struct(
        F.xxhash64(*lines(i)).alias("h1"), F.hash(*lines(i)).alias("h2"), F.get("lines", i)["at"].alias("first"),
        F.get("lines", i + F.col("length") - 1)["at"].alias("last"))
    starts = F.sequence(F.lit(0), F.size("lines") - F.col("length"))
    return filled.select("id", "version", F.inline(F.transform(starts, window)))


def repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """For each document with repeated passages, the numbers of the lines to drop.

    Copies of one window may be a third of all windows. They are first counted
    where they lie; only the windows found twice or more are then joined with
    their occurrences, in a join that Spark can split by size.
    """
    windows = written(line_windows(docs, id_col, text_col), "line_windows")
    place = F.struct("id", "version", "first", "last")
    repeated = written(windows.groupBy("h1", "h2").agg(F.count("*").alias("n"), F.min(place).alias("kept"))
                       .filter("n > 1").select("h1", "h2", "kept"), "repeated_windows")
    occurrences = windows.join(repeated, ["h1", "h2"])
    same_text = F.col("id").eqNullSafe(F.col("kept.id")) & (F.col("version") == F.col("kept.version"))
    start = F.when(same_text, F.greatest("first", F.col("kept.last") + 1)).otherwise(F.col("first"))
    later = occurrences.select("id", "version", start.alias("start"), "last").filter("start <= last")
    return later.groupBy("id", "version").agg(
        F.array_distinct(F.flatten(F.collect_set(F.sequence("start", "last")))).alias("lines"))


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with the repeated passages cut out of the text; all rows and other columns stay."""
    text = F.col(f"d.{text_col}")
    joined = docs.alias("d").join(
        repeated_lines(docs, id_col, text_col).alias("r"),
        F.col(f"d.{id_col}").eqNullSafe(F.col("r.id")) & (F.xxhash64(text) == F.col("r.version")), "left")
    every = F.sequence(F.lit(0), F.size(F.split(text, "\n")) - 1)
    held = joined.select("d.*", F.when(F.col("r.lines").isNotNull(), F.struct(
        F.split(text, "\n").alias("lines"), F.array_except(every, F.col("r.lines")).alias("kept"))).alias("__cut"))
    shorter = F.array_join(F.transform("__cut.kept", lambda i: F.get("__cut.lines", i)), "\n")
    return held.select(*[
        F.when(F.col("__cut").isNull(), F.col(f"`{c}`")).otherwise(shorter).alias(c) if c == text_col else F.col(f"`{c}`")
        for c in docs.columns])
