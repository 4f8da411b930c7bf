"""Weather clustering: MLlib k-means for one table, and k-means by joins for many series at once.

The points are days, so their number is bounded by the calendar; MLlib still
runs every Lloyd iteration as a distributed job, and the input is checkpointed
first so the iterations do not recompute the daily aggregate. Independent fits
(several starts, several k) are submitted from driver threads so Spark runs
them side by side.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import Imputer, VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterflow.session import materialize, written

FEATURES = "_features"


def assemble(df: DataFrame, cols: list[str]) -> DataFrame:
    return VectorAssembler(inputCols=cols, outputCol=FEATURES, handleInvalid="keep").transform(df)


def fit_kmeans(points: DataFrame, k: int, seed: int, max_iter: int = 600, tol: float = 0.0) -> KMeansModel:
    """Lloyd k-means; ``tol=0`` iterates until no centre moves (or ``max_iter``)."""
    km = KMeans(k=k, seed=seed, maxIter=max_iter, tol=tol, featuresCol=FEATURES, predictionCol="_cluster")
    return km.fit(points)


def best_of(points: DataFrame, k: int, seeds: list[int], max_iter: int = 600, tol: float = 0.0,
            threads: int = 4) -> KMeansModel:
    """The fit with the lowest within-cluster sum of squares among several starts."""
    with ThreadPoolExecutor(max_workers=min(threads, len(seeds))) as pool:
        models = list(pool.map(lambda s: fit_kmeans(points, k, s, max_iter, tol), seeds))
    return min(models, key=lambda m: m.summary.trainingCost)


def relabel_by(model: KMeansModel, df: DataFrame, feature_index: int, out: str) -> DataFrame:
    """Assign clusters and number them 0, 1, ... by rising centre coordinate ``feature_index``."""
    centres = model.clusterCenters()
    order = sorted(range(len(centres)), key=lambda c: float(centres[c][feature_index]))
    mapping = F.create_map(*[x for new, old in enumerate(order) for x in (F.lit(old), F.lit(new))])
    return model.transform(df).withColumn(out, F.element_at(mapping, F.col("_cluster")).cast("int")).drop(
        "_cluster")


def cluster_days(df: DataFrame, cols: list[str], k: int = 3, seeds: list[int] = (42,), out: str = "weather_cluster",
                 order_feature: int = 0, max_iter: int = 600) -> DataFrame:
    """k-means of the rows on ``cols``; clusters numbered by rising centre of ``cols[order_feature]``."""
    points = materialize(assemble(df, cols))
    model = best_of(points, k, list(seeds), max_iter)
    return relabel_by(model, points, order_feature, out).drop(FEATURES)


def impute_mean(df: DataFrame, cols: list[str], suffix: str = "_filled") -> DataFrame:
    """Fill nulls with each column's mean over the rows (MLlib ``Imputer``)."""
    outs = [f"{c}{suffix}" for c in cols]
    return Imputer(inputCols=cols, outputCols=outs, strategy="mean").fit(df).transform(df)


def total_squared_distance(df: DataFrame, cols: list[str]) -> DataFrame:
    """Cost of one cluster: the total squared distance to the overall mean."""
    return df.agg(sum(F.coalesce(F.var_pop(c) * F.count(c), F.lit(0.0)) for c in cols).alias("cost"))


def elbow_costs(points: DataFrame, ks: list[int], seed: int = 42, max_iter: int = 300, tol: float = 1e-9,
                threads: int = 4) -> list[tuple[int, float]]:
    """(k, cost) for each k >= 2, fitted concurrently."""
    def one(k: int) -> tuple[int, float]:
        return k, float(fit_kmeans(points, k, seed, max_iter, tol).summary.trainingCost)

    with ThreadPoolExecutor(max_workers=threads) as pool:
        return list(pool.map(one, ks))


def fit_keyed_kmeans(points: DataFrame, keys: list[str], cols: list[str], k: int = 3, max_iter: int = 300,
                     tol: float = 1e-12, steps: int = 4) -> DataFrame:
    """k-means for every series at once: (keys, centres), one array of centres per series.

    All centres are one table, joined to the points by key. Each step moves every centre to the mean of its
    points, until none moves: then every point is nearest to its own cluster's mean. The start splits each series
    into equal parts by its first column. Centres are numbered from 0 by rising first coordinate. A cluster that
    loses all points is given up.

    Points are dealt out by key once, and each job makes ``steps`` steps on them without moving them again.
    """
    series = Window.partitionBy(*keys).orderBy(*cols)
    means = lambda df: df.groupBy(*keys, "_cluster").agg(F.array(*[F.avg(c) for c in cols]).alias("_mean")).groupBy(
        *keys).agg(F.sort_array(F.collect_list("_mean")).alias("centres"))
    points = materialize(points.select(*keys, *cols).repartition(*keys))
    centres = written(means(points.withColumn("_cluster", F.ntile(k).over(series))), "cluster_centres")
    gap = lambda a, b: F.aggregate(F.arrays_zip(F.flatten(a), F.flatten(b)), F.lit(0.0), lambda acc, x: F.greatest(
        acc, F.coalesce(F.abs(x["0"] - x["1"]), F.lit(1.0))))
    for _ in range(0, max_iter, steps):
        before = centres
        for _ in range(steps):
            before, centres = centres, means(assign_nearest(points, centres, keys, cols, "_cluster"))
        both = written(centres.join(before.withColumnRenamed("centres", "_before"), keys), "cluster_centres")
        centres = both.drop("_before")
        if both.filter(gap(F.col("centres"), F.col("_before")) > tol).isEmpty():
            break
    return centres


def assign_nearest(points: DataFrame, centres: DataFrame, keys: list[str], cols: list[str], out: str) -> DataFrame:
    """``points`` with the number of the nearest of their series' centres."""
    away = lambda c: sum((c[i] - F.col(x)) ** 2 for i, x in enumerate(cols))
    nearest = F.array_min(F.transform("centres", lambda c, i: F.struct(away(c).alias("away"), i.alias("i"))))
    return points.join(centres, keys).withColumn(out, nearest["i"]).drop("centres")
