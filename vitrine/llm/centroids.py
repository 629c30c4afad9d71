"""Exact k-means over integer vectors with the bounds of Shallot search.

Every vector keeps an upper bound of the distance to its centroid, a lower bound of that to
all others, and the number of its second-nearest centroid. Where the bounds leave the
nearest centroid open, the search starts from the closer of the two remembered ones and looks at
that one's neighbours from near to far. It ends at the first that lies outside a ball, which
shrinks with every closer centroid found. Distances that decide are compared as whole numbers, so
the result is the same on any cluster and in any order of rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.functions import arrow_udf

from vitrine.llm.vectors import usable_rows
from vitrine.session import cut_lineage, ship_package

#: Components are cut off here, so that squared distances fit 64 bits for up to 64 components.
LARGEST = (1 << 27) - 1
#: Room for rounding in bounds, relative to a distance.
ROUNDING = 1e-9

STATE = "id bigint, point binary, cluster int, second int, upper double, lower double"


class Clustering(NamedTuple):
    """``members`` (vec_id, cluster, distance) and the final centroids by number."""

    members: DataFrame
    centroids: list[list[int]]


def _whole_numbers(dims: int, scale: int):
    def convert(vectors: pa.Array) -> pa.Array:
        points = [None] * len(vectors)
        for rows, matrix in usable_rows(vectors):
            if matrix.shape[1] == dims:
                whole = np.clip(np.floor(np.clip(matrix, -LARGEST, LARGEST) * scale), -LARGEST, LARGEST).astype(np.int32)
                for row, point in zip(rows.tolist(), whole):
                    points[row] = point.tobytes()
        return pa.array(points, pa.binary())

    return convert


def _points(column: pa.ChunkedArray | pa.Array, dims: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.int32).reshape(-1, dims).astype(np.int64)


def squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Exact squared distance of each point to the centroid in the same row."""
    apart = points - centroids
    return np.einsum("ij,ij->i", apart, apart)


class Search:
    """Finds the nearest and second-nearest of some centroids, from what was known before these moved."""

    def __init__(self, centroids: np.ndarray, before: np.ndarray | None = None):
        self.centroids, k = centroids, len(centroids)
        gaps = np.sqrt(np.array([squared_distances(np.broadcast_to(c, centroids.shape), centroids) for c in centroids], np.float64))
        self.near_to_far = np.argsort(gaps - np.eye(k), axis=1, kind="stable")  # itself first, before any equal centroid
        self.gaps = np.take_along_axis(gaps, self.near_to_far, axis=1)
        self.half_way = self.gaps[:, 1] / 2 if k > 1 else np.full(k, np.inf)
        moved = np.zeros(k) if before is None else np.sqrt(squared_distances(centroids, before).astype(np.float64))
        self.moved = moved
        self.others_moved = np.array([np.delete(moved, c).max(initial=0) for c in range(k)])

    def nearest(self, points: np.ndarray, cluster: np.ndarray, second: np.ndarray, upper: np.ndarray, lower: np.ndarray) -> tuple:
        """The new (cluster, second, upper, lower) of every point; of equally near centroids the one with the smaller number counts."""
        upper, lower = upper + self.moved[cluster], lower - self.others_moved[cluster]
        sure = np.maximum(lower, self.half_way[cluster]) * (1 - ROUNDING)
        rows = np.flatnonzero(upper * (1 + ROUNDING) >= sure)
        to_own = squared_distances(points[rows], self.centroids[cluster[rows]])
        upper[rows] = np.sqrt(to_own.astype(np.float64))
        open_rows = upper[rows] * (1 + ROUNDING) >= sure[rows]
        rows, to_own = rows[open_rows], to_own[open_rows]
        if not len(rows) or len(self.centroids) == 1:
            return cluster, second, upper, lower

        a, b = cluster[rows], second[rows]
        to_other = squared_distances(points[rows], self.centroids[b])
        swap = (to_other < to_own) | ((to_other == to_own) & (b < a))
        best, next_best = np.where(swap, b, a), np.where(swap, a, b)
        to_best, to_next = np.minimum(to_own, to_other), np.maximum(to_own, to_other)
        start, radius, remembered = best.copy(), np.sqrt(to_best.astype(np.float64)), next_best.copy()
        going = np.arange(len(rows))
        for place in range(1, len(self.centroids)):
            ball = (radius[going] + np.sqrt(to_next[going].astype(np.float64))) * (1 + ROUNDING)
            going = going[self.gaps[start[going], place] <= ball]
            if not len(going):
                break
            candidate = self.near_to_far[start[going], place]
            new = candidate != remembered[going]
            at, candidate = going[new], candidate[new]
            distance = squared_distances(points[rows[at]], self.centroids[candidate])
            first = (distance < to_best[at]) | ((distance == to_best[at]) & (candidate < best[at]))
            then = ~first & (distance < to_next[at])
            next_best[at[first]], to_next[at[first]] = best[at[first]], to_best[at[first]]
            best[at[first]], to_best[at[first]] = candidate[first], distance[first]
            next_best[at[then]], to_next[at[then]] = candidate[then], distance[then]
        cluster, second = cluster.copy(), second.copy()
        cluster[rows], second[rows] = best, next_best
        upper[rows], lower[rows] = np.sqrt(to_best.astype(np.float64)), np.sqrt(to_next.astype(np.float64))
        return cluster, second, upper, lower


def _assign(centroids: np.ndarray, before: np.ndarray | None):
    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = Search(centroids, before)
        for batch in batches:
            known = [batch.column(c).to_numpy() for c in ("cluster", "second", "upper", "lower")]
            found = search.nearest(_points(batch.column("point"), centroids.shape[1]), *known)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("point"), *map(pa.array, found)], ["id", "point", "cluster", "second", "upper", "lower"])

    return assign


def _sums(k: int, dims: int):
    """Per cluster of a task: number of points and the sum of every component."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((k, dims + 1), np.int64)
        for batch in batches:
            points, cluster = _points(batch.column("point"), dims), batch.column("cluster").to_numpy()
            for c in range(k):
                inside = points[cluster == c]
                total[c] += [len(inside), *inside.sum(axis=0)]
        cluster, place = np.indices(total.shape).reshape(2, -1)
        yield pa.RecordBatch.from_arrays([pa.array(cluster), pa.array(place), pa.array(total.ravel())], ["cluster", "place", "total"])

    return add


def _moved(state: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Every centroid at the mean of its points, rounded down; those without points stay."""
    k, dims = centroids.shape
    parts = state.mapInArrow(_sums(k, dims), "cluster bigint, place bigint, total bigint")
    rows = parts.groupBy("cluster", "place").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total")).collect()
    total = {(r.cluster, r.place): int(r.total) for r in rows}
    return np.array([
        [total[c, d + 1] // total[c, 0] for d in range(dims)] if total.get((c, 0)) else centroids[c].tolist()
        for c in range(k)], np.int64).reshape(k, dims)


def _distances(centroids: np.ndarray):
    def measure(points: pa.Array, cluster: pa.Array) -> pa.Array:
        return pa.array(squared_distances(_points(points, centroids.shape[1]), centroids[cluster.to_numpy()]))

    return measure


def cluster_vectors(
    embeddings: DataFrame, vector: str = "embedding", vec_id: str = "vec_id", *,
    k: int = 8, rounds: int = 10, dims: int = 64, scale: int = 1024, seed: int = 3,
) -> Clustering:
    """k-means of the vectors with exactly ``dims`` components, each taken as the whole number below ``scale`` times it.

    Vectors that are null, of another length, or hold a null or non-finite component are left out.
    The first centroids are the vectors whose ids have the smallest SHA-256 hashes with ``seed``;
    with fewer than ``k`` vectors there are as many clusters as vectors, and without any the result is
    empty. Repeated rows count each. Components beyond ±2^27 after scaling are cut off there.

    A round reads the state of the one before from the executors' memory or disks. What is lost with an
    executor is computed again from the table.
    """
    ship_package(embeddings.sparkSession)
    whole = arrow_udf(_whole_numbers(dims, scale), "binary").asNondeterministic()
    points = embeddings.select(F.col(vec_id).cast("bigint").alias("id"), whole(vector).alias("point")).where("point is not null")
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256)
    first = points.orderBy(drawn, "point").limit(k).collect()
    if not first:
        return Clustering(points.select(F.col("id").alias("vec_id"), F.lit(0).alias("cluster"), F.lit(0).cast("bigint").alias("distance")), [])

    centroids, before = np.array([np.frombuffer(r.point, np.int32) for r in first], np.int64), None
    unknown = F.lit(float("inf"))
    state = points.select("*", F.lit(0).alias("cluster"), F.lit(min(1, len(first) - 1)).alias("second"),
                          unknown.alias("upper"), (-unknown).alias("lower"))
    held = None
    for round_number in range(rounds + 1):
        state = state.mapInArrow(_assign(centroids, before), STATE)
        if round_number < rounds:
            state = state.persist(StorageLevel.MEMORY_AND_DISK)
            before, centroids = centroids, _moved(state, centroids)
            if held is not None:
                held.unpersist()
            held = state
    distance = arrow_udf(_distances(centroids), "bigint")
    members = cut_lineage(state.select(F.col("id").alias("vec_id"), "cluster", distance("point", "cluster").alias("distance")))
    if held is not None:
        held.unpersist()
    return Clustering(members, centroids.tolist())
