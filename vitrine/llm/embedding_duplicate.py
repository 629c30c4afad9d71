"""Group vectors that point the same way: a forest of random projection trees, exact comparison, union.

1. Equal vectors are one class from here on, however many there are. A class carries
   a compact code of one byte per component and the code's error.
2. Every tree splits the classes at random projections, near their median, until
   leaves are small. A class close to a split goes to both sides.
3. Within a leaf, codes are compared; no pair that is similar enough fails this,
   since the codes' errors are allowed for. What hangs together in any tree is a family.
4. Within a family all vectors are compared exactly, which gives every vector's number of
   links, also of those that no leaf held together. Members of a large family are sorted by
   their angle to its centre: the triangle inequality proves most links there,
   and only blocks without such a proof are compared.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.functions import arrow_udf

from vitrine.llm.vectors import unit_rows, usable_rows
from vitrine.llm.words import mix
from vitrine.operators.components import connected_components
from vitrine.session import cut_lineage, ship_package

TREES = 5
#: A node of more classes than this is split further, into leaves of about half as many.
LEAF = 1536
#: Splits below one another that are fitted at a time, and how many classes of a node they are fitted on.
LEVELS, SAMPLE = 6, 16_384
#: Half the width of the overlap, as a share of the usual projected distance of two vectors that are just similar enough.
SPILL = 0.25
#: Vectors in a block of a family, and rings around the centre of a large one.
BLOCK, RINGS = 4096, 64


def _compact(vectors: pa.Array) -> pa.Array:
    """Number of components, one byte for each of the unit vector, the bytes' scale and the code's error."""
    n = len(vectors)
    dims, code, scale, error = [None] * n, [None] * n, [None] * n, [None] * n
    for rows, matrix in usable_rows(vectors):
        unit = unit_rows(matrix)
        step = np.abs(unit).max(axis=1) / 127
        coded = np.rint(unit / np.where(step > 0, step, 1)[:, None]).astype(np.int8)
        off = np.sqrt(((unit - coded * step[:, None]) ** 2).sum(axis=1))
        for row, c, s, e in zip(rows[step > 0].tolist(), coded[step > 0], step[step > 0].tolist(), off[step > 0].tolist()):
            dims[row], code[row], scale[row], error[row] = len(c), c.tobytes(), s, e
    return pa.StructArray.from_arrays(
        [pa.array(dims, pa.int32()), pa.array(code, pa.binary()), pa.array(scale, pa.float64()), pa.array(error, pa.float32())],
        ["dims", "code", "scale", "error"])


def _decoded(code: pa.Array, scale: pa.Array, dims: int) -> np.ndarray:
    return np.frombuffer(b"".join(code.to_pylist()), np.int8).reshape(-1, dims) * scale.to_numpy(zero_copy_only=False)[:, None]


def _projected(coded: np.ndarray, ids: np.ndarray, tree: int, depth: int, levels: int) -> np.ndarray:
    """Each vector's place on the random directions of a tree's next levels. Equal vectors are set apart a little, by id."""
    places = []
    for level in range(depth, depth + levels):
        direction = np.random.default_rng([tree, level, coded.shape[1]]).standard_normal(coded.shape[1])
        apart = mix(ids.astype(np.uint64) + np.uint64(tree * 64 + level << 32)) / 2.0**64
        places.append(coded @ (direction / np.linalg.norm(direction)) + 1e-9 * apart)
    return np.stack(places, axis=1)


def _fit_splits(least: float):
    """Splits of one node: for each of the nodes below it, numbered as in a heap, where the left side ends and the right begins."""
    def fit(key: tuple, table: pa.Table) -> pa.Table:
        tree, dims, node = (k.as_py() for k in key)
        levels = min(LEVELS, math.ceil(math.log2(table.column("n")[0].as_py() / (LEAF / 2))))
        places = _projected(_decoded(table.column("code"), table.column("scale"), dims),
                            table.column("first").to_numpy(), tree, node.bit_length(), levels)
        margin = SPILL * math.sqrt(2 - 2 * least) / math.sqrt(dims)
        splits = np.zeros((1 << levels, 2))
        at = np.ones(len(places), np.int64)
        for level in range(levels):
            for heap in range(1 << level, 2 << level):
                inside = places[at == heap, level]
                if len(inside):
                    low, middle, high = np.quantile(inside, [0.45, 0.5, 0.55])
                    splits[heap] = min(high, middle + margin), max(low, middle - margin)
            at = at * 2 + (places[:, level] > splits[at].mean(axis=1))
        return pa.table({"tree": pa.array([tree], pa.int32()), "dims": pa.array([dims], pa.int32()),
                         "node": pa.array([node], pa.int64()), "splits": pa.array([splits.ravel().tolist()], pa.list_(pa.float64()))})

    return fit


def _descend(tree: pa.Array, dims: pa.Array, node: pa.Array, first: pa.Array, code: pa.Array, scale: pa.Array, splits: pa.Array) -> pa.Array:
    """The nodes below its own that each class goes to; its own where that isn't split."""
    nodes = node.to_numpy()
    size = splits.value_lengths().fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
    depth = np.frexp(nodes.astype(np.float64))[1]
    kinds, kind = np.unique(np.stack([tree.to_numpy(), dims.to_numpy(), depth, size]), axis=1, return_inverse=True)
    owner, reached = [], []
    for k, (a_tree, a_dims, a_depth, a_size) in enumerate(kinds.T.tolist()):
        rows = np.flatnonzero(kind.ravel() == k)
        own, heap = np.arange(len(rows)), np.ones(len(rows), np.int64)
        levels = a_size.bit_length() - 2 if a_size else 0
        if levels:
            pick = pa.array(rows)
            cuts = splits.take(pick).flatten().to_numpy().reshape(len(rows), -1, 2)
            places = _projected(_decoded(code.take(pick), scale.take(pick), a_dims), first.take(pick).to_numpy(), a_tree, a_depth, levels)
            for level in range(levels):
                place, cut = places[own, level], cuts[own, heap]
                left, right = place <= cut[:, 0], place > cut[:, 1]
                own, heap = np.concatenate([own[left], own[right]]), np.concatenate([heap[left] * 2, heap[right] * 2 + 1])
        owner.append(rows[own])
        reached.append((nodes[rows][own] - 1 << levels) + heap)
    owner, reached = np.concatenate([np.zeros(0, np.int64), *owner]), np.concatenate([np.zeros(0, np.int64), *reached])
    order = np.argsort(owner, kind="stable")
    ends = np.searchsorted(owner[order], np.arange(len(nodes) + 1))
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(reached[order], pa.int64()))


def forest_leaves(classes: DataFrame, least: float) -> DataFrame:
    """Every class once per leaf that it reaches in a tree, as (tree, dims, node) and its code."""
    descend = arrow_udf(_descend, "array<bigint>")
    place = ["tree", "dims", "node"]
    rows = classes.select("*", F.explode(F.sequence(F.lit(1), F.lit(TREES))).alias("tree"), F.lit(1).cast("bigint").alias("node"))
    while True:
        large = cut_lineage(rows.groupBy(*place).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > LEAF))
        if large.isEmpty():
            return rows
        sample = rows.join(large, place).where(F.pmod(F.xxhash64("first", "node"), F.col("n")) < SAMPLE)
        splits = cut_lineage(sample.groupBy(*place).applyInArrow(
            _fit_splits(least), "tree int, dims int, node bigint, splits array<double>"))
        rows = rows.join(splits, place, "left").withColumn(
            "node", F.explode(descend(*place, "first", "code", "scale", "splits"))).drop("splits")


def hanging_together(linked: np.ndarray) -> np.ndarray:
    """For a symmetric matrix of links, each row's smallest row that it is linked with over any number of links."""
    root = np.arange(len(linked))
    todo = linked.sum(axis=1) > linked.diagonal()
    for row in np.flatnonzero(todo):
        if todo[row]:
            group, new = np.zeros(len(linked), bool), np.arange(len(linked)) == row
            while new.any():
                group = group | new
                new = linked[new].any(axis=0) & ~group
            root[group], todo[group] = row, False
    return root


def _tie_leaf(least: float):
    def tie(table: pa.Table) -> pa.Table:
        table = table.sort_by("first")
        coded = _decoded(table.column("code"), table.column("scale"), table.column("dims")[0].as_py()).astype(np.float32)
        error, ids = table.column("error").to_numpy(), table.column("first").to_numpy()
        slack = error[:, None] + error + 3 * error[:, None] * error + np.float32(1e-5)
        root = hanging_together(coded @ coded.T + slack >= least)
        tied = np.flatnonzero(root != np.arange(len(root)))
        return pa.table({"a": pa.array(ids[tied], pa.int64()), "b": pa.array(ids[root[tied]], pa.int64())})

    return tie


def _centre(key: tuple, table: pa.Table) -> pa.Table:
    """The mean direction of some members of a family."""
    _, matrix = next(usable_rows(table.column("vector")))
    return pa.table({"family": pa.array([key[0].as_py()], pa.int64()),
                     "centre": pa.array([unit_rows(matrix).mean(axis=0).tolist()], pa.list_(pa.float64()))})


def _angle(vectors: pa.Array, centres: pa.Array) -> pa.Array:
    """Angle between each vector and its family's centre, null without a centre."""
    angles = np.full(len(vectors), np.nan)
    centred = np.flatnonzero(np.asarray(centres.is_valid()))
    for rows, matrix in usable_rows(vectors.take(pa.array(centred))):
        centre = centres.take(pa.array(centred[rows])).flatten().to_numpy().reshape(matrix.shape)
        angles[centred[rows]] = np.arccos(np.clip((unit_rows(matrix) * unit_rows(centre)).sum(axis=1), -1, 1))
    return pa.array(angles, pa.float64(), from_pandas=True)


def _count_links(least: float):
    """Links between the vectors of two blocks, or within one: per vector how many, and what it hangs together with."""
    def count(table: pa.Table) -> pa.Table:
        table = table.sort_by([("family", "ascending"), ("low", "ascending"), ("high", "ascending"), ("first", "ascending")])
        ids, weights = table.column("first").to_numpy(), table.column("n").to_numpy()
        meeting = np.stack([table.column(c).to_numpy() for c in ("family", "low", "high")])
        own, low, high = table.column("block").to_numpy(), meeting[1], meeting[2]
        unit = np.empty((len(ids), 0))
        for rows, matrix in usable_rows(table.column("vector")):
            if matrix.shape[1] > unit.shape[1]:
                unit = np.pad(unit, ((0, 0), (0, matrix.shape[1] - unit.shape[1])))
            unit[rows, :matrix.shape[1]] = unit_rows(matrix)
        n, root = np.zeros(len(ids), np.int64), np.arange(len(ids))
        ends = np.flatnonzero((meeting[:, 1:] != meeting[:, :-1]).any(axis=0)) + 1
        for a, b in zip([0, *ends], [*ends, len(ids)]):
            linked = unit[a:b] @ unit[a:b].T >= least
            if low[a] != high[a]:
                linked &= own[a:b, None] != own[a:b]
            np.fill_diagonal(linked, False)
            n[a:b] = linked @ weights[a:b]
            root[a:b] = a + hanging_together(linked)
        keys = table.column("key").cast(pa.struct([("a", pa.int64()), ("b", pa.int64())]))
        return pa.table({"key": keys, "first": ids, "n_links": n, "to": ids[root]})

    return count


def _rings(least: float) -> tuple[Column, Column]:
    """The ring of a member by its angle, and whether all of ring ``r`` is linked with all of the member's own.

    Rings end at equal steps up to the largest angle between linked vectors; what lies beyond, or has no centre, is in the last.
    """
    widest = math.acos(least)
    ring = F.coalesce(F.least(F.floor(F.col("angle") * RINGS / widest), F.lit(RINGS)), F.lit(RINGS)).cast("int")
    return ring, lambda r: F.col("ring") + r + 2 < RINGS  # a ring of room for rounding


def embedding_groups(embeddings: DataFrame, vector: str = "embedding", vec_id: str = "vec_id", least: float = 0.95) -> DataFrame:
    """(vec_id, n_links, component_id) for every row.

    Two rows are linked if their vectors have a cosine of at least ``least``; a component is named by its
    smallest id. Vectors that are null, empty or zero, or hold a null or non-finite component, and rows
    without an id are linked with nothing, nor are vectors of different lengths. Every row counts as a
    vector, repeated ones too. Links are exact within a family; a pair of vectors without
    other company is missed if all trees separate it.
    """
    ship_package(embeddings.sparkSession)
    key = F.struct(F.xxhash64("vector").alias("a"), F.xxhash64(F.lit(1), "vector").alias("b")).alias("key")
    rows = embeddings.select(F.col(vec_id).cast("bigint").alias("id"), F.col(vector).alias("vector")).select("*", key)
    compact = arrow_udf(_compact, "struct<dims:int,code:binary,scale:double,error:float>").asNondeterministic()
    coded = rows.where("id is not null").select("id", "key", compact("vector").alias("c")).where("c.code is not null")
    classes = cut_lineage(
        coded.groupBy("key").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("n"), F.first("c").alias("c"))
        .select("key", "first", "n", "c.*"))

    leaves = forest_leaves(classes.drop("key", "n"), least)
    ties = leaves.groupBy("tree", "dims", "node").applyInArrow(_tie_leaf(least), "a bigint, b bigint")
    families = connected_components(ties, "a", "b").select(F.col("node").alias("first"), F.col("component").alias("family"))

    members = cut_lineage(classes.select("key", "first", "n").join(families, "first"))
    vectors = rows.join(members.withColumnRenamed("first", "id"), ["id", "key"]).dropDuplicates(["key"])
    sizes = members.groupBy("family").agg(F.count(F.lit(1)).alias("size"))
    large = cut_lineage(sizes.where(F.col("size") > BLOCK))
    centres = cut_lineage(
        vectors.join(large, "family").where(F.pmod(F.xxhash64("id"), F.col("size")) < BLOCK).select("family", "vector")
        .groupBy("family").applyInArrow(_centre, "family bigint, centre array<double>"))
    ring, proven = _rings(least)
    placed = cut_lineage(
        vectors.join(centres, "family", "left").withColumn("angle", arrow_udf(_angle, "double")("vector", "centre"))
        .select("family", "key", F.col("id").alias("first"), "n", "vector", ring.alias("ring")))
    shape = placed.groupBy("family", "ring").agg(
        F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks"), F.sum("n").alias("n"), F.min("first").alias("first"))
    shape = cut_lineage(shape.groupBy("family").agg(F.array_sort(F.collect_list(F.struct("ring", "blocks", "n", "first"))).alias("rings")))

    number = lambda r, block: r.cast("bigint") * (1 << 40) + block
    own_blocks = F.filter("rings", lambda r: r["ring"] == F.col("ring"))[0]["blocks"]
    others = F.flatten(F.transform(F.filter("rings", lambda r: ~proven(r["ring"])), lambda r: F.transform(
        F.sequence(F.lit(0), r["blocks"] - 1), lambda b: number(r["ring"], b))))
    sure = F.filter("rings", lambda r: proven(r["ring"]))
    met = placed.join(shape, "family").withColumn("block", number(F.col("ring"), F.pmod(F.xxhash64("key"), own_blocks)))
    compared = (
        met.select("family", "key", "first", "n", "vector", "block", F.explode(others).alias("other"))
        .select("family", "key", "first", "n", "vector", "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")))
    tasks = 1 + members.count() // BLOCK
    together = F.pmod(F.xxhash64("family", "low", "high"), F.lit(tasks))
    found = compared.groupBy(together).applyInArrow(
        _count_links(least), "key struct<a:bigint,b:bigint>, first bigint, n_links bigint, to bigint")
    by_centre = met.where(F.size(sure) > 0).select(
        "key", "first",
        F.aggregate(sure, F.when(proven(F.col("ring")), -F.col("n")).otherwise(0), lambda s, r: s + r["n"]).alias("n_links"),
        sure[0]["first"].alias("to"))
    found = cut_lineage(found.union(by_centre))

    links = found.groupBy("key").agg(F.sum("n_links").alias("n_links"))
    groups = connected_components(found, "first", "to").select(F.col("node").alias("first"), "component")
    named = classes.select("key", "first", "n").join(links, "key", "left").join(groups, "first", "left").where(
        "n > 1 or n_links > 0").select(
        "key", (F.coalesce("n_links", F.lit(0)) + F.col("n") - 1).alias("n_links"), F.coalesce("component", "first").alias("component"))
    return rows.select("id", F.when(F.col("id").isNotNull(), F.col("key")).alias("key")).join(cut_lineage(named), "key", "left").select(
        F.col("id").alias("vec_id"), F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"),
        F.coalesce("component", "id").alias("component_id"))
