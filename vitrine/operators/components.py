"""Connected components of a graph of any size.

Tasks first reduce bounded parts of the edges to trees of one level, which ends most graphs at once. What
several parts have left is joined by repeated joins and aggregates.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from vitrine.session import cut_lineage, ship_package

#: Edges that one task reduces.
PART_EDGES = 1_000_000


def _reduced(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each node of a part but the smallest of its component: that smallest node."""
    parent: dict[int, int] = {}

    def top(node: int) -> int:
        while (above := parent.setdefault(node, node)) != node:
            parent[node] = node = parent[above]
        return node

    for batch in batches:
        for a, b in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            low, high = sorted((top(a), top(b)))
            parent[high] = low
    nodes = [node for node in parent if top(node) != node]
    yield pa.RecordBatch.from_arrays([pa.array(nodes, pa.int64()), pa.array([top(n) for n in nodes], pa.int64())], ["node", "up"])


def connected_components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """(node, component) for every node that has an edge to another; the component is its smallest node.

    Nodes are whole numbers. Edges with a null end or from a node to itself are ignored, repeated edges count once.
    Each round links every node's larger neighbours to its smallest neighbour, then all its smaller ones, until only
    stars are left; the number of rounds grows with the logarithm of a component's size.
    """
    ship_package(edges.sparkSession)
    given = cut_lineage(edges.where(F.col(a) != F.col(b)).select(F.col(a).alias("a"), F.col(b).alias("b")).distinct())
    parts = 1 + given.count() // PART_EDGES
    links, now = _stored(given.repartition(parts).mapInArrow(_reduced, "node bigint, up bigint").distinct())
    before = now if parts == 1 else None
    while now != before:
        before = now
        links, now = _stored(_small_star(_large_star(links)))
    return links.select("node", F.col("up").alias("component")).union(
        links.select("up", "up").distinct())


def _stored(links: DataFrame) -> tuple[DataFrame, dict]:
    """The links without their lineage, and a mark that tells whether two sets of links are equal, taken on the way."""
    mark = Observation()
    seen = links.observe(mark, F.count(F.lit(1)).alias("n"), F.sum(F.xxhash64("node", "up").cast("decimal(38,0)")).alias("sum"))
    return cut_lineage(seen), mark.get


def _highest(links: DataFrame) -> DataFrame:
    return cut_lineage(links.groupBy(F.col("node").alias("of")).agg(F.min("up").alias("top")))


def _large_star(links: DataFrame) -> DataFrame:
    """Move every link from its upper node to that node's smallest neighbour."""
    return links.join(_highest(links), F.col("up") == F.col("of"), "left").select(
        "node", F.coalesce("top", "up").alias("up")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Link every node and its smaller neighbours to the smallest of them.

    All nodes have a match. As a left join it can only be planned one way, while Spark may go on swapping the sides of an
    inner join whose sides are both small.
    """
    met = links.join(_highest(links), F.col("node") == F.col("of"), "left")
    pairs = F.array(F.struct(F.col("node").alias("node"), F.col("top").alias("up")),
                    F.struct(F.col("up").alias("node"), F.col("top").alias("up")))
    return met.select(F.inline(pairs)).where("node != up").distinct()
