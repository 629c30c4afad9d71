"""Connected components of a graph of any size, by joins and aggregates only."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from vitrine.session import cut_lineage


def connected_components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """(node, component) for every node that has an edge to another; the component is its smallest node.

    Each round links every node's larger neighbours to its smallest neighbour,
    then all its smaller ones, until only stars are left; the number of rounds grows
    with the logarithm of a component's size. Edges with a null end or from
    a node to itself are ignored, repeated edges count once.

    A node may have any number of neighbours: it is aggregated before shuffling, and the aggregate is
    stored before it is joined, since Spark splits a dominating key only between two plain shuffles.
    """
    links, now = _stored(
        edges.where(F.col(a) != F.col(b))
        .select(F.greatest(a, b).alias("node"), F.least(a, b).alias("up")).distinct())
    before = None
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
    """Link every node and its smaller neighbours to the smallest of them."""
    met = links.join(_highest(links), F.col("node") == F.col("of"))
    pairs = F.array(F.struct(F.col("node").alias("node"), F.col("top").alias("up")),
                    F.struct(F.col("up").alias("node"), F.col("top").alias("up")))
    return met.select(F.inline(pairs)).where("node != up").distinct()
