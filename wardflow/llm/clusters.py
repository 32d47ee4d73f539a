"""Exact k-means clusters of vectors on an integer grid.

Each vector finds its nearest centroid by Orchard's search.  Every centroid keeps a
list of the others, nearest first.  A vector walks the list of the closest centroid
that it has met; when it meets a closer one, it goes on with that one's list, and it
skips centroids that it has met before.  By the triangle inequality it may stop at the
first centroid that lies more than twice as far from the current one as the vector does.

Vectors and centroids are integers, so distances, sums and ties are exact and the
result does not depend on how the rows are spread over tasks.
"""

from __future__ import annotations

from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardflow.llm.common import stored

#: Vectors that are compared with centroids at a time.
BLOCK = 8192


def largest_component(size: int) -> int:
    """Bound on the size of a component for which four times a squared distance fits 63 bits."""
    return isqrt(2**60 // size) // 2


def grid_points(vectors: DataFrame, size: int, scale: int, vector_id: str, vector: str) -> DataFrame:
    """``id`` and ``point`` of every vector with ``size`` finite components, each component
    x as the integer floor(scale * x)."""
    most = largest_component(size)
    value = F.col(vector).cast("array<double>")
    whole = (F.size(value) == size) & F.forall(value, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))

    def cell(x: Column) -> Column:
        inside = F.abs(x) < most / scale
        return F.when(inside, F.floor(x * scale)).otherwise(F.raise_error(F.lit("a component is too large for exact distances"))).cast("int")

    return vectors.where(whole).select(F.col(vector_id).alias("id"), F.transform(value, cell).alias("point"))


def neighbour_lists(centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each centroid, the other ones from near to far and their squared distances."""
    gaps = np.stack([((centroids - c) ** 2).sum(1) for c in centroids])
    np.fill_diagonal(gaps, -1)
    order = np.argsort(gaps, axis=1, kind="stable")[:, 1:]
    return order, np.take_along_axis(gaps, order, 1)


def nearest_centroids(points: np.ndarray, centroids: np.ndarray, lists: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Number and squared distance of each point's nearest centroid, the smaller number at equal distance."""
    order, gaps = lists
    nearest = np.zeros(len(points), np.int64)
    distance = ((points - centroids[0]) ** 2).sum(1)
    place = np.zeros(len(points), np.int64)
    met = np.zeros((len(points), len(centroids)), bool)
    met[:, 0] = True
    walking = np.arange(len(points))
    while True:
        walking = walking[place[walking] < order.shape[1]]
        at = nearest[walking], place[walking]
        near = gaps[at] <= 4 * distance[walking]
        walking, other = walking[near], order[at][near]
        if not len(walking):
            return nearest, distance
        place[walking] += 1
        new = ~met[walking, other]
        rows, other = walking[new], other[new]
        met[rows, other] = True
        found = ((points[rows] - centroids[other]) ** 2).sum(1)
        closer = (found < distance[rows]) | ((found == distance[rows]) & (other < nearest[rows]))
        rows = rows[closer]
        nearest[rows], distance[rows], place[rows] = other[closer], found[closer], 0


def assigned(batches, centroids: np.ndarray):
    """Blocks of Arrow rows with their points, nearest centroids and distances."""
    lists = neighbour_lists(centroids)
    for batch in batches:
        for start in range(0, batch.num_rows, BLOCK):
            part = batch.slice(start, BLOCK)
            points = part.column("point").flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(part.num_rows, -1)
            yield part, points, *nearest_centroids(points, centroids, lists)


def moved(points: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Centroids after one round: the floor of the mean of each one's points; those without points stay.

    A task sends one sum for each centroid and component, however many points it has."""

    def sums(batches):
        total, count = np.zeros_like(centroids), np.zeros(len(centroids), np.int64)
        for _, rows, nearest, _ in assigned(batches, centroids):
            np.add.at(total, nearest, rows)
            count += np.bincount(nearest, minlength=len(centroids))
        lists = pa.array(total.tolist(), pa.list_(pa.int64()))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(count))), pa.array(count), lists], ["cluster", "n", "total"])

    parts = points.select("point").mapInArrow(sums, "cluster long, n long, total array<long>")
    cells = parts.select("cluster", "n", F.posexplode("total").alias("component", "total"))
    exact = [F.sum(F.col(c).cast("decimal(38,0)")).alias(c) for c in ("total", "n")]
    out = centroids.copy()
    for r in cells.groupBy("cluster", "component").agg(*exact).where("n > 0").collect():
        out[r.cluster, r.component] = int(r.total) // int(r.n)
    return out


def vector_clusters(
    vectors: DataFrame, clusters: int = 8, rounds: int = 10, size: int = 64, scale: int = 1024, seed: int = 3,
    vector_id: str = "vec_id", vector: str = "embedding",
) -> DataFrame:
    """Cluster all vectors around ``clusters`` centroids in ``rounds`` rounds.

    Centroids start as the vectors whose ids have the smallest SHA-256 of
    ``<seed>:<id>``.  Returns ``vector_id``, ``cluster``, the squared ``distance`` to its
    ``centroid`` on the grid, ``cluster_inertia`` and ``inertia`` (distances summed over the
    cluster and over all rows).

    Vectors of another length and those with null or non-finite components are left out.
    Repeated rows count each time, also as starting centroids; a repeated id with another
    vector is a vector of its own, and a null id counts as an empty text.  With fewer vectors
    than clusters there are as many clusters as vectors; without any there are no rows.
    Components beyond :func:`largest_component` raise an error.  Other columns are ignored.
    """
    points = stored(grid_points(vectors, size, scale, vector_id, vector), "points")
    first = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256)
    start = points.orderBy(first, "point").limit(clusters).collect()
    centroids = np.array([r.point for r in start], np.int64).reshape(-1, size)
    for _ in range(rounds if len(start) else 0):
        centroids = moved(points, centroids)

    def last(batches):
        for part, _, nearest, distance in assigned(batches, centroids):
            yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(nearest.astype(np.int32)), pa.array(distance)], ["id", "cluster", "distance"])

    kind = points.schema["id"].dataType.simpleString()
    found = stored(points.mapInArrow(last, f"id {kind}, cluster int, distance long") if len(start) else points.selectExpr("id", "0 cluster", "0L distance"), "assigned")
    spark = points.sparkSession
    final = spark.createDataFrame([(i, c) for i, c in enumerate(centroids.tolist())], "cluster int, centroid array<long>")
    inertia = found.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    total = found.agg(F.sum("distance")).first()[0]
    about = final.join(inertia, "cluster", "left").withColumn("inertia", F.lit(total).cast("long"))
    return found.join(F.broadcast(about), "cluster").select(F.col("id").alias(vector_id), "cluster", "distance", "centroid", "cluster_inertia", "inertia")
