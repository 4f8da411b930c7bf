"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.session import written


def components(links: DataFrame) -> DataFrame:
    """For each node of ``links`` (a, b) the smallest node it can reach, as (node, root).

    Each round, every node takes the smallest root among its own and its
    neighbours' and then that root's own root, so distances halve. Rounds end
    when no root changes. All steps are joins and partial aggregates over
    written tables; a node with very many links is split like any skewed key.
    """
    both = written(links.select("a", "b").union(links.select("b", "a")).filter("a <> b").distinct(), "links")
    roots = written(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("b"))
                    .select("node", F.least("node", "b").alias("root")), "roots")
    while True:
        near = both.join(roots.withColumnRenamed("node", "b"), "b").groupBy(F.col("a").alias("node")).agg(
            F.min("root").alias("near"))
        lower = written(roots.join(near, "node").select(
            "node", F.col("root").alias("old"), F.least("root", "near").alias("root")), "lower_roots")
        jumps = lower.select(F.col("node").alias("root"), F.col("root").alias("next"))
        moved = written(lower.join(jumps, "root", "left").select(
            "node", "old", F.least("root", "next").alias("root")), "roots")
        roots = moved.select("node", "root")
        if moved.filter("root <> old").isEmpty():
            return roots
