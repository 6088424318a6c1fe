"""Centroid clustering with bounds from pivots.

Ptolemy's inequality bounds the distance of a vector v and a centroid c from
below by what both measure to two pivots p and q:

    d(v, c) * d(p, q) >= |d(v, p) * d(c, q) - d(v, q) * d(c, p)|

The pivots are the first centroids and never change, so each vector's
distances to them are stored once. In every round only the centroids whose
bound lies below the nearest distance so far are compared exactly, in whole
numbers. Rounds exchange one sum per centroid and task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch.llm.integer_vectors import integer_vectors, matrix, sums_by
from ledgerwatch.llm.tables import written
from ledgerwatch.sources.tables import read_table

CLUSTERS = 8
ROUNDS = 10
SEED = 3
COMPONENTS = 64
# Bounds are lowered by this share and amount, more than rounding can add to them.
SLACK, LEAST_SLACK = 1e-9, 1e-3
RESULT = "vec_id long, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string"


def distances(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Distances of all points to a few others."""
    return np.stack([np.sqrt(squares(points, other).astype(float)) for other in others], axis=1)


def squares(points: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Exact squared distances of whole-number points to one other point, or each to its own."""
    apart = points - other
    return np.einsum("ij,ij->i", apart, apart)


def lower_bounds(to_pivots: np.ndarray, centroids: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """For every vector and centroid, a number that their distance can't be below."""
    from_centroids, between = distances(centroids, pivots), distances(pivots, pivots)
    bounds = np.zeros((len(to_pivots), len(centroids)))
    for p, q in combinations(range(len(pivots)), 2):
        if between[p, q]:
            crossed = np.outer(to_pivots[:, p], from_centroids[:, q]) - np.outer(to_pivots[:, q], from_centroids[:, p])
            np.maximum(bounds, np.abs(crossed) / between[p, q], out=bounds)
    return np.maximum(bounds * (1 - SLACK) - LEAST_SLACK, 0)


def nearest(
    points: np.ndarray, to_pivots: np.ndarray, centroids: np.ndarray, pivots: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Each point's nearest centroid (the smaller number if tied) and its squared distance."""
    bounds = lower_bounds(to_pivots, centroids, pivots)
    best = bounds.argmin(1)
    least = squares(points, centroids[best])
    for number, centroid in enumerate(centroids):
        rows = np.flatnonzero((bounds[:, number] ** 2 <= least) & (best != number))
        apart = squares(points[rows], centroid)
        nearer = (apart < least[rows]) | ((apart == least[rows]) & (number < best[rows]))
        best[rows[nearer]], least[rows[nearer]] = number, apart[nearer]
    return best, least


def first_centroids(vectors: DataFrame, count: int, seed: int) -> np.ndarray:
    """``count`` vectors in an order that only their ids and ``seed`` decide."""
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    rows = vectors.orderBy(drawn.asc_nulls_last(), "embedding").limit(count).select("embedding").collect()
    return np.array([r["embedding"] for r in rows], np.int64)


def _with_pivot_distances(vectors: DataFrame, pivots: np.ndarray) -> DataFrame:
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = distances(matrix(batch["embedding"]).astype(np.int64), pivots)
            ends = pa.array(np.arange(len(found) + 1) * len(pivots), pa.int32())
            lists = pa.ListArray.from_arrays(ends, pa.array(found.ravel()))
            yield pa.RecordBatch.from_arrays([*batch.columns, lists], names=["vec_id", "embedding", "to_pivots"])

    return vectors.mapInArrow(measure, "vec_id long, embedding array<int>, to_pivots array<double>")


def _next_centroids(vectors: DataFrame, centroids: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Every centroid moved to the floor of its vectors' mean; those without vectors stay."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, n = np.zeros_like(centroids), np.zeros(len(centroids), np.int64)
        for batch in batches:
            points = matrix(batch["embedding"]).astype(np.int64)
            found, _ = nearest(points, matrix(batch["to_pivots"]), centroids, pivots)
            np.add.at(total, found, points)
            n += np.bincount(found, minlength=len(n))
        used = np.flatnonzero(n)
        yield pa.RecordBatch.from_pydict(
            {"cluster": pa.array(used, pa.int32()), "n": n[used], "total": pa.array(list(total[used]), pa.list_(pa.int64()))}
        )

    sums = vectors.select("embedding", "to_pivots").mapInArrow(add_up, "cluster int, n long, total array<long>")
    moved = centroids.copy()
    for row in sums_by(sums, ["cluster"], centroids.shape[1]).collect():
        moved[row["cluster"]] = [int(t) // row["n"] for t in row["total"]]
    return moved


def cluster(
    vectors: DataFrame,
    clusters: int = CLUSTERS,
    rounds: int = ROUNDS,
    seed: int = SEED,
    length: int = COMPONENTS,
) -> DataFrame:
    """Assign every vector of (vec_id, embedding) to the nearest of ``clusters`` centroids.

    Returns vec_id, cluster, distance (squared, in whole numbers of 1/1024),
    cluster_inertia, inertia and a digest of the final centroid. Vectors that
    ``integer_vectors`` leaves out don't appear. Fewer vectors than clusters
    give as many clusters as vectors. Repeated rows and ids stay; rows with a
    null id are drawn last as first centroids. No vectors give no rows.
    """
    spark = vectors.sparkSession
    whole = written(integer_vectors(vectors.select("vec_id", "embedding"), length=length), "whole_vectors")
    centroids = pivots = first_centroids(whole, clusters, seed)
    if not len(pivots):
        return spark.createDataFrame([], RESULT)
    measured = written(_with_pivot_distances(whole, pivots), "pivot_distances")
    for _ in range(rounds):
        centroids = _next_centroids(measured, centroids, pivots)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = matrix(batch["embedding"]).astype(np.int64)
            found, apart = nearest(points, matrix(batch["to_pivots"]), centroids, pivots)
            yield pa.RecordBatch.from_arrays(
                [batch["vec_id"], pa.array(found, pa.int32()), pa.array(apart)], names=["vec_id", "cluster", "distance"]
            )

    assigned = written(measured.mapInArrow(assign, "vec_id long, cluster int, distance long"), "clusters")
    inertia = {r["cluster"]: r["total"] for r in assigned.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    about = [(c, total, sum(inertia.values()), digests[c]) for c, total in inertia.items()]
    # One row per cluster.
    each = spark.createDataFrame(about, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return assigned.join(F.broadcast(each), "cluster").select(*[c.split()[0] for c in RESULT.split(", ")])


def cluster_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Clusters of all usable embeddings."""
    return cluster(read_table(spark, root, "embeddings"))
