"""Regression forests and boosted trees for many series at once.

Inputs are cut into at most ``BINS`` bins at each series' own quantiles. Rows of
one series in the same bins look alike to any tree, so Spark first adds them up
to one cell: how many there are and the sum of their targets. That is all a
squared-error tree needs. A group has no more cells than the bins allow, however
many rows a series has. Forests grow one tree per task group, boosted trees one
series per group.

A tree is three arrays in heap order: node i has the children 2i + 1 and 2i + 2,
``feature`` is -1 at a leaf, and rows with a bin above ``cut`` go to the second
child. Values hold the tree's share of the prediction, so a model's prediction
is its ``base`` plus the value of each tree. It is a plain column expression.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterflow.session import ship_package

BINS = 32
TREES, FOREST_DEPTH, FOREST_LEAF = 100, 8, 3
ROUNDS, BOOST_DEPTH, RATE, PENALTY = 100, 4, 0.1, 1.0
TREE = "struct<feature:array<int>,cut:array<int>,value:array<double>>"
# Chances of a bootstrap sample to hold a row no, at most one, ... at most six times.
DRAWS = [sum(math.exp(-1) / math.factorial(i) for i in range(k + 1)) for k in range(7)]


def grow(bins: np.ndarray, n: np.ndarray, total: np.ndarray, depth: int, least: float,
         penalty: float = 0.0) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """One tree on cells of ``n`` rows and target sums ``total``: feature, cut and value by node, and each cell's leaf.

    ``least`` is the smallest number of rows in a leaf. Equal gains go to the first feature and the lowest cut.
    """
    size = 2 ** (depth + 1) - 1
    feature, cut, value = np.full(size, -1, np.int32), np.zeros(size, np.int32), np.zeros(size)
    node = np.zeros(len(n), np.int64)
    for level in range(depth + 1):
        first, width = 2 ** level - 1, 2 ** level
        here = node >= first
        at = node[here] - first
        rows, sums = (np.bincount(at, v[here], width) for v in (n, total))
        value[first:first + width] = sums / np.maximum(rows + penalty, 1e-12)
        if level == depth:
            break
        gains = []
        for f in range(bins.shape[1]):
            place = at * BINS + bins[here, f]
            ln, ls = (np.bincount(place, v[here], width * BINS).reshape(width, BINS).cumsum(1) for v in (n, total))
            rn, rs = rows[:, None] - ln, sums[:, None] - ls
            won = ls ** 2 / np.maximum(ln + penalty, 1e-12) + rs ** 2 / np.maximum(rn + penalty, 1e-12)
            gains.append(np.where((ln >= least) & (rn >= least), won, -np.inf))
        gains = np.hstack(gains) - (sums ** 2 / np.maximum(rows + penalty, 1e-12))[:, None]
        scale = max(np.abs(total).max(), 1e-12) ** 2
        best = np.round(gains / scale, 9).argmax(1)  # rounded, so that the order of summing decides nothing
        split = gains[np.arange(width), best] > 1e-9 * scale
        feature[first:first + width] = np.where(split, best // BINS, -1)
        cut[first:first + width] = np.where(split, best % BINS, 0)
        moved = here & (feature[node] >= 0)
        right = bins[np.arange(len(n)), np.maximum(feature[node], 0)] > cut[node]
        node = np.where(moved, 2 * node + 1 + right, node)
    return feature, cut, value, node


def boost(bins: np.ndarray, n: np.ndarray, total: np.ndarray, rounds: int, depth: int = BOOST_DEPTH,
          rate: float = RATE) -> tuple[float, list[dict]]:
    """Base value and trees, each fitted to what the ones before leave over."""
    base = total.sum() / n.sum()
    rest, trees = total - n * base, []
    for _ in range(rounds):
        feature, cut, value, leaf = grow(bins, n, rest, depth, 1, PENALTY)
        rest = rest - n * rate * value[leaf]
        rest[np.abs(rest) < 1e-9 * np.abs(total).max()] = 0.0  # what rounding leaves of a perfect fit is no pattern
        trees.append({"feature": feature, "cut": cut, "value": rate * value})
    return float(base), trees


def bin_edges(train: DataFrame, keys: list[str], features: list[str]) -> DataFrame:
    """(keys, edges): for each feature of each series, the quantiles at which it is cut."""
    shares = [i / BINS for i in range(1, BINS)]
    return train.groupBy(*keys).agg(F.array(*[
        F.array_sort(F.array_distinct(F.percentile_approx(f, shares, 10_000))) for f in features]).alias("edges"))


def bins_of(features: list[str]) -> Column:
    """The bin of every feature, by the column ``edges``."""
    return F.array(*[F.size(F.filter(F.col("edges")[i], lambda e: e < F.col(f))) for i, f in enumerate(features)])


def _cells(train: DataFrame, keys: list[str], features: list[str], target: str, edges: DataFrame) -> DataFrame:
    return train.dropna(subset=[*features, target]).join(edges, keys).withColumn("bins", bins_of(features))


def _arrays(cells: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bins, row counts and target sums of one group's cells, in an order of their own."""
    bins = np.array(cells["bins"].tolist())
    order = np.lexsort(bins.T)
    return bins[order], cells["n"].to_numpy()[order], cells["total"].to_numpy()[order]


def fit_forests(train: DataFrame, keys: list[str], features: list[str], target: str, row: str = "day",
                trees: int = TREES, depth: int = FOREST_DEPTH) -> DataFrame:
    """(keys, edges, base, trees): a forest for every series.

    How often a tree draws a row follows from a hash of the column ``row`` and the tree's number, so a second run
    grows the same trees.
    """
    edges = bin_edges(train, keys, features)
    chance = (F.pmod(F.xxhash64(row, "tree"), F.lit(1 << 30)) + 0.5) / (1 << 30)
    drawn = _cells(train, keys, features, target, edges).withColumn("tree", F.explode(F.sequence(F.lit(1), F.lit(trees))))
    drawn = drawn.withColumn("n", F.size(F.filter(F.array(*map(F.lit, DRAWS)), lambda d: d < chance))).filter("n > 0")
    cells = drawn.groupBy(*keys, "tree", "bins").agg(
        F.sum("n").cast("double").alias("n"), F.sum(F.col("n") * F.col(target)).alias("total"))

    def run(cell: pd.DataFrame) -> pd.DataFrame:
        feature, cut, value, _ = grow(*_arrays(cell), depth, FOREST_LEAF)
        return cell[[*keys, "tree"]].head(1).assign(grown=[{"feature": feature, "cut": cut, "value": value / trees}])

    ship_package(train.sparkSession)
    kinds = [f"{k} {train.schema[k].dataType.simpleString()}" for k in keys]
    grown = cells.groupBy(*keys, "tree").applyInPandas(run, ", ".join([*kinds, "tree int", f"grown {TREE}"]))
    return grown.groupBy(*keys).agg(F.sort_array(F.collect_list(F.struct("tree", "grown")))["grown"].alias("trees")).join(
        edges, keys).select(*keys, "edges", F.lit(0.0).alias("base"), "trees")


def fit_boosted(train: DataFrame, keys: list[str], features: list[str], target: str, rounds: int = ROUNDS,
                depth: int = BOOST_DEPTH, rate: float = RATE) -> DataFrame:
    """(keys, edges, base, trees): boosted trees for every series."""
    edges = bin_edges(train, keys, features)
    cells = _cells(train, keys, features, target, edges).groupBy(*keys, "bins").agg(
        F.count("*").cast("double").alias("n"), F.sum(target).alias("total"))

    def run(cell: pd.DataFrame) -> pd.DataFrame:
        base, trees = boost(*_arrays(cell), rounds, depth, rate)
        return cell[keys].head(1).assign(base=base, trees=[trees])

    ship_package(train.sparkSession)
    kinds = [f"{k} {train.schema[k].dataType.simpleString()}" for k in keys]
    grown = cells.groupBy(*keys).applyInPandas(run, ", ".join([*kinds, "base double", f"trees array<{TREE}>"]))
    return grown.join(edges, keys).select(*keys, "edges", "base", "trees")


def predict_trees(rows: DataFrame, models: DataFrame, keys: list[str], features: list[str],
                  out: str = "predicted") -> DataFrame:
    """``rows`` of series that have a model, with its prediction in the column ``out``."""
    def value(tree: Column) -> Column:
        def step(node: Column, _: Column) -> Column:
            feature = F.get(tree["feature"], node)
            right = F.get(F.col("bins"), feature) > F.get(tree["cut"], node)
            return F.when(feature < 0, node).otherwise(2 * node + 1 + right.cast("int"))
        levels = F.sequence(F.lit(1), F.ceil(F.log2(F.size(tree["feature"]))).cast("int"))
        return F.get(tree["value"], F.aggregate(levels, F.lit(0), step))

    binned = rows.join(models, keys).withColumn("bins", bins_of(features))
    total = F.aggregate("trees", F.col("base"), lambda acc, tree: acc + value(tree))
    return binned.withColumn(out, total).drop("edges", "base", "trees", "bins")
