"""Streaming k-means with decay, as Spark aggregates plus a k-row model update.

Points are assigned to the nearest centre (squared Euclidean distance, lowest index
on ties) by a vectorized UDF: each Arrow batch of points is compared with the k
centres in one numpy computation, which is far cheaper than evaluating k*dim lambda
calls per point. One batch update
needs, per cluster, the count m and the vector sum S of its points; each partition
computes them for its own points (k rows), Spark adds the partials, and only k * dim
numbers reach the driver. With decay
a, a cluster of weight w and centre c becomes

    w' = a*w + m,   c' = (a*w*c + S) / w'

and a cluster with no points keeps c while w' = a*w. If the least weight is then
below 1e-8 of the largest, the largest cluster is split into the least's slot: both
get the mean of the two weights and centres c + p and c - p, p = 1e-14*max(|x|, 1).
"""

from __future__ import annotations

import json
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from murmur import config as C


@dataclass
class Model:
    centers: np.ndarray  # k x dim
    weights: np.ndarray  # k

    def copy(self) -> "Model":
        return Model(self.centers.copy(), self.weights.copy())


def initial_model(k: int = C.KMEANS_K, dim: int = C.VECTOR_DIM, seed: int = C.KMEANS_SEED,
                  weight: float = C.KMEANS_INIT_WEIGHT) -> Model:
    """Centres drawn from a standard normal with the legacy Mersenne Twister generator."""
    centers = np.random.RandomState(seed).randn(k, dim)
    return Model(centers, np.full(k, float(weight)))


def centers_literal(centers: np.ndarray) -> Column:
    """The centres as one constant array<array<double>> (a JSON literal, folded at planning)."""
    text = json.dumps([[float(x) for x in row] for row in centers])
    return F.from_json(F.lit(text), "array<array<double>>")


NEAREST_TYPE = "struct<cluster:int,distance:double>"


def nearest_udf(models: dict[int, np.ndarray], chunk_rows: int = 1024):
    """A vectorized UDF of (batch, vector) giving the nearest centre of that batch's model.

    The models (k x dim doubles per batch) travel with the function; each Arrow batch
    of rows is assigned with one numpy computation per model present in it, in chunks
    of ``chunk_rows`` rows. Squared distances are summed as (x - c)^2 over the
    dimensions; ties go to the lowest index. The function refers to nothing but numpy
    and pandas, so workers need no copy of this package to run it.
    """
    dim = next(iter(models.values())).shape[1]

    def nearest_rows(vecs, centers):
        n = len(vecs)
        cluster = np.empty(n, dtype=np.int32)
        distance = np.empty(n, dtype=np.float64)
        for s in range(0, n, chunk_rows):
            diff = vecs[s:s + chunk_rows, None, :] - centers[None, :, :]
            d2 = (diff * diff).sum(axis=2)
            j = d2.argmin(axis=1)
            cluster[s:s + chunk_rows] = j
            distance[s:s + chunk_rows] = d2[np.arange(len(j)), j]
        return cluster, distance

    @F.pandas_udf(NEAREST_TYPE)
    def nearest_centre(batch: pd.Series, vector: pd.Series) -> pd.DataFrame:
        vecs = np.stack(vector.to_numpy()).astype(np.float64) if len(vector) else np.zeros((0, dim))
        cluster = np.empty(len(vecs), dtype=np.int32)
        distance = np.empty(len(vecs), dtype=np.float64)
        keys = batch.to_numpy()
        for b in np.unique(keys):
            rows = np.nonzero(keys == b)[0]
            cluster[rows], distance[rows] = nearest_rows(vecs[rows], models[int(b)])
        return pd.DataFrame({"cluster": cluster, "distance": distance})

    return nearest_centre


def nearest(vector: Column, centers: Column) -> Column:
    """struct(distance, cluster) of the nearest centre, as a built-in expression; ties go to the lowest index."""
    dists = F.transform(centers, lambda c: F.aggregate(
        F.zip_with(c, vector, lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda acc, x: acc + x))
    return F.array_min(F.transform(dists, lambda d, i: F.struct(d.alias("distance"), i.alias("cluster"))))


def assign(points: DataFrame, centers: np.ndarray, vector: str = "vector") -> DataFrame:
    """Points with the cluster and squared distance of their nearest centre."""
    best = nearest_udf({0: np.asarray(centers, dtype=float)})(F.lit(0), F.col(vector))
    return _with_best(points, best)


def assign_by_batch(points: DataFrame, models: dict[int, np.ndarray], vector: str = "vector") -> DataFrame:
    """Points assigned with the centres of their own ``batch_id``."""
    best = nearest_udf({int(b): np.asarray(c, dtype=float) for b, c in models.items()})(
        F.col("batch_id"), F.col(vector))
    return _with_best(points, best)


def _with_best(points: DataFrame, best: Column) -> DataFrame:
    return points.withColumn("_best", best).select(
        "*", F.col("_best.cluster").alias("cluster"), F.col("_best.distance").alias("distance")).drop("_best")


PARTIAL_SCHEMA = "cluster int, points bigint, sum array<double>"


def partial_stats(centers: np.ndarray, chunk_rows: int = 1024):
    """A ``mapInPandas`` function: per partition, the points and vector sum of each cluster.

    Each partition assigns its points to the nearest of ``centers`` with numpy and
    emits k rows, so the data that leaves a task does not grow with its points.
    Like ``nearest_udf`` it refers only to numpy and pandas.
    """
    centers = np.asarray(centers, dtype=np.float64)
    k, dim = centers.shape

    def stats(batches):
        counts = np.zeros(k, dtype=np.int64)
        sums = np.zeros((k, dim))
        for pdf in batches:
            if not len(pdf):
                continue
            vecs = np.stack(pdf["vector"].to_numpy()).astype(np.float64)
            for s in range(0, len(vecs), chunk_rows):
                part = vecs[s:s + chunk_rows]
                diff = part[:, None, :] - centers[None, :, :]
                j = (diff * diff).sum(axis=2).argmin(axis=1)
                counts += np.bincount(j, minlength=k)
                np.add.at(sums, j, part)
        yield pd.DataFrame({"cluster": np.arange(k, dtype=np.int32), "points": counts,
                            "sum": [row for row in sums]})

    return stats


def cluster_stats(points: DataFrame, centers: np.ndarray) -> DataFrame:
    """Per (cluster, dim): the coordinate sum over the cluster's points, and the point count.

    Partitions pre-aggregate to k rows each; only those partial rows are exploded
    into coordinates and summed, so the result is k * dim rows whatever the data.
    """
    partial = points.select("vector").mapInPandas(partial_stats(centers), PARTIAL_SCHEMA)
    coords = partial.select("cluster", "points", F.posexplode("sum").alias("dim", "x"))
    return coords.groupBy("cluster", "dim").agg(F.sum("x").alias("sum"), F.sum("points").alias("points"))


def collect_stats(stats: DataFrame, k: int, dim: int) -> tuple[np.ndarray, np.ndarray]:
    counts = np.zeros(k, dtype=np.int64)
    sums = np.zeros((k, dim))
    for row in stats.collect():  # at most k * dim rows
        sums[row["cluster"], row["dim"]] = row["sum"]
        if row["dim"] == 0:
            counts[row["cluster"]] = row["points"]
    return counts, sums


def apply_update(model: Model, counts: np.ndarray, sums: np.ndarray,
                 decay: float = C.KMEANS_DECAY) -> Model:
    """The decayed update of one batch followed by the split rule."""
    out = model.copy()
    decayed = out.weights * decay
    new_w = decayed + counts
    for j in np.nonzero(counts)[0]:
        out.centers[j] = (decayed[j] * out.centers[j] + sums[j]) / new_w[j]
    out.weights = new_w
    largest = int(np.argmax(out.weights))
    smallest = int(np.argmin(out.weights))
    if largest != smallest and out.weights[smallest] < C.KMEANS_DYING_RATIO * out.weights[largest]:
        w = (out.weights[largest] + out.weights[smallest]) / 2.0
        out.weights[largest] = out.weights[smallest] = w
        x = out.centers[largest].copy()
        p = C.KMEANS_SPLIT_OFFSET * np.maximum(np.abs(x), 1.0)
        out.centers[largest] = x + p
        out.centers[smallest] = x - p
    return out


def update_batch(points: DataFrame, model: Model, decay: float = C.KMEANS_DECAY) -> tuple[Model, np.ndarray]:
    """(model after one batch of ``points``, points per cluster by the old centres)."""
    k, dim = model.centers.shape
    stats = cluster_stats(points, model.centers)
    counts, sums = collect_stats(stats, k, dim)
    return apply_update(model, counts, sums, decay), counts


MODEL_SCHEMA = T.StructType([
    T.StructField("batch_id", T.LongType()),
    T.StructField("cluster", T.IntegerType()),
    T.StructField("center", T.ArrayType(T.DoubleType())),
    T.StructField("weight", T.DoubleType()),
])


def model_rows(batch_id: int, model: Model) -> list[tuple]:
    return [(int(batch_id), j, [float(x) for x in model.centers[j]], float(model.weights[j]))
            for j in range(len(model.weights))]


def model_frame(spark: SparkSession, versions: list[tuple[int, Model]]) -> DataFrame:
    rows = [r for b, m in versions for r in model_rows(b, m)]
    return spark.createDataFrame(rows, MODEL_SCHEMA)


def model_from_rows(rows) -> Model:
    rows = sorted(rows, key=lambda r: r["cluster"])
    return Model(np.array([r["center"] for r in rows], dtype=float),
                 np.array([r["weight"] for r in rows], dtype=float))


def batch_of(timestamp: Column, seconds: int = C.SECONDS_PER_BATCH) -> Column:
    """Batch number of a message time: whole days (by default) since 1970-01-01 UTC."""
    return F.floor(F.unix_micros(timestamp) / F.lit(seconds * 1_000_000)).cast("bigint")
