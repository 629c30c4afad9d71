"""Group near-duplicate documents: SuperMinHash signatures, banding, exact verification, union-find.

1. Every document gets a signature of its set of word shingles. Documents with
   the same set are one class from here on, however many there are.
2. Classes that agree in a whole band of the signature meet in a bucket. Each
   is compared with the bucket's first class and tied to it if their signatures
   are roughly alike. If some are unlike the first, those that are not very close to it are compared
   with each other too, so two similar classes are tied whatever else their
   buckets hold. Ties only join what isn't joined yet, so there are fewer than classes. The connected components of these ties are families.
3. Within a family, links are confirmed on the full sets. A large family is cut
   into blocks of bounded size, and every two blocks meet once, so no task
   grows with a family and no pair is left out.
4. The components of the confirmed links are the groups.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.functions import arrow_udf

from vitrine.llm.arrow import text_function
from vitrine.llm.words import mix, non_spaces, split_words, window_hashes
from vitrine.operators.components import connected_components
from vitrine.session import cut_lineage

SHINGLE = 5
BANDS, ROWS = 32, 8
SLOTS = BANDS * ROWS
#: Shingles in a block of a family.
BLOCK_SHINGLES = 1_000_000
#: Sketches in a block of a bucket.
BLOCK_SKETCHES = 1 << 14
#: How far the share of equal sketch bytes may fall below the similarity of two sets; over six standard deviations at 0.85.
SKETCH_ERROR = 0.15
#: A class this close to another has all its similar classes tied to that one, by the triangle inequality.
CLOSE = 1 - SKETCH_ERROR

_LEVEL_BITS = np.uint64(48)


def shingle_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the distinct shingles of all texts in order, and where each text's begin.

    A text of fewer words than a shingle has one, its whole sequence; without words it has none.
    """
    words = split_words(texts, non_spaces())
    hashes, of, n = words.hashes(), words.text_of(), len(texts)
    windows = window_hashes(hashes, SHINGLE)
    inside = np.flatnonzero(of[:len(windows)] == of[SHINGLE - 1:][:len(windows)]) if len(windows) else np.zeros(0, int)
    shingles, owner = windows[inside], of[inside]
    short = np.flatnonzero((words.counts > 0) & (words.counts < SHINGLE))
    whole = [window_hashes(hashes[words.first[k]:words.first[k + 1]], int(words.counts[k]))[0] + np.uint64(words.counts[k]) for k in short]
    shingles = np.concatenate([shingles, np.array(whole, np.uint64)])
    owner = np.concatenate([owner, short]).astype(np.int64)

    own = mix(shingles + owner.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))
    order = np.argsort(own)
    if len(order):
        order = order[np.concatenate([[True], own[order][1:] != own[order][:-1]])]
    order = order[np.argsort(owner[order], kind="stable")]
    return shingles[order], np.searchsorted(owner[order], np.arange(n + 1))


def super_min_hash(shingles: np.ndarray, first: np.ndarray, slots: int = SLOTS) -> np.ndarray:
    """SuperMinHash signatures, one row of ``slots`` values per set.

    Every element visits the slots in an order of its own, a random permutation,
    and leaves in the slot of its visit ``j`` the value ``j`` plus a random
    fraction; each slot keeps its smallest value. All elements go one visit
    at a time. A set is done as soon as no slot is left that a later visit could lower.
    """
    sets = len(first) - 1
    signature = np.full(sets * slots, np.iinfo(np.uint64).max, np.uint64)
    owner = np.repeat(np.arange(sets), np.diff(first))
    state, order = shingles, None
    for visit in range(slots):
        if visit:
            level = np.uint64(visit) << _LEVEL_BITS
            open_sets = signature.reshape(sets, slots).max(axis=1) >= level
            going = open_sets[owner]
            if not going.any():
                break
            if order is None:
                order = np.tile(np.arange(slots, dtype=np.uint16), (int(going.sum()), 1))
                order[:, 0], order[np.arange(len(order)), swap[going]] = swap[going], 0
            elif not going.all():
                order = order[going]
            owner, state = owner[going], state[going]
        state = mix(state + np.uint64(0x9E3779B97F4A7C15))
        swap = visit + (state % np.uint64(slots - visit)).astype(np.int64)
        if order is None:
            slot = swap
        else:
            rows = np.arange(len(order))
            slot = order[rows, swap].astype(np.int64)
            order[rows, swap] = order[:, visit]
        value = (np.uint64(visit) << _LEVEL_BITS) | (mix(state ^ np.uint64(0xA5A5A5A5A5A5A5A5)) >> np.uint64(16))
        np.minimum.at(signature, owner * slots + slot, value)
    return signature.reshape(sets, slots)


def _sign(texts: pa.Array) -> pa.Array:
    """Set size, set digest and signature; of each signature value one byte of its hash is kept."""
    shingles, first = shingle_sets(texts)
    sketch = (mix(super_min_hash(shingles, first)) >> np.uint64(56)).astype(np.uint8)
    digests = []
    for salt in (np.uint64(1), np.uint64(2)):
        sums = np.zeros(len(shingles) + 1, np.uint64)
        np.cumsum(mix(shingles * salt + salt), out=sums[1:])
        digests.append((sums[first[1:]] - sums[first[:-1]]).view(np.int64))
    sketches = pa.FixedSizeBinaryArray.from_buffers(pa.binary(SLOTS), len(texts), [None, pa.py_buffer(sketch.tobytes())])
    return pa.StructArray.from_arrays(
        [pa.array(np.diff(first), pa.int64()), *[pa.array(d, pa.int64()) for d in digests], sketches.cast(pa.binary())],
        ["n_shingles", "digest_1", "digest_2", "sketch"])


def _alike(a: pa.Array, b: pa.Array) -> pa.Array:
    """Share of equal bytes of two sketches: an estimate of the sets' similarity."""
    left, right = (np.frombuffer(b"".join(x.to_pylist()), np.uint8).reshape(len(x), SLOTS) for x in (a, b))
    return pa.array((left == right).mean(axis=1), pa.float64())


def sketch_ties(sketches: np.ndarray, least: float, tree: np.ndarray | None = None) -> Iterator[tuple[int, np.ndarray]]:
    """Positions of sketches, each with later ones that are alike by ``least`` or more and in other trees so far.

    Every sketch starts as a tree of its own, or in that of ``tree``. A tie joins two trees, so there are fewer ties
    than sketches. Any two alike by ``least + SKETCH_ERROR`` end in one tree, directly or through
    others. What is close to a sketch is done with it, so a group of near copies takes few comparisons.
    """
    left = np.arange(len(sketches))
    tree = left.copy() if tree is None else tree.copy()
    while len(left) > 1:
        head, left = left[0], left[1:]
        others = np.flatnonzero(tree[left] != tree[head])
        if not len(others):
            return
        alike = (sketches[left[others]] == sketches[head]).mean(axis=1)
        tied = left[others[alike >= least]]
        joined, first = np.unique(tree[tied], return_index=True)
        if len(joined):
            yield head, tied[first]
            tree[np.isin(tree, joined)] = tree[head]
        left = np.delete(left, others[alike >= CLOSE])


def _tie_buckets(least: float):
    def tie(table: pa.Table) -> pa.Table:
        table = table.sort_by("bucket")
        ids, buckets = table.column("first").to_numpy(), table.column("bucket").to_numpy()
        tied_to_first = table.column("tied").to_numpy()
        sketches = np.frombuffer(b"".join(table.column("sketch").to_pylist()), np.uint8).reshape(len(ids), SLOTS)
        ends = np.flatnonzero(np.diff(buckets)) + 1
        first, head = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for a, b in zip([0, *ends], [*ends, len(ids)]):
            tree = np.where(tied_to_first[a:b], b - a, np.arange(b - a))
            for x, tied in sketch_ties(sketches[a:b], least, tree):
                first.append(ids[a + tied])
                head.append(np.full(len(tied), ids[a + x]))
        return pa.table({"first": pa.array(np.concatenate(first), pa.int64()), "head": pa.array(np.concatenate(head), pa.int64())})

    return tie


def _meetings(node: str) -> Column:
    """The pairs of blocks that a member of a group cut into ``blocks`` takes part in: its own with every other."""
    own = F.pmod(F.xxhash64(node), F.col("blocks")).cast("int")
    others = F.filter(F.sequence(F.lit(0), F.col("blocks") - 1), lambda b: (b != own) | (F.col("blocks") == 1))
    return F.transform(others, lambda b: F.struct(F.least(own, b).alias("low"), F.greatest(own, b).alias("high")))


def _sets(texts: pa.Array) -> pa.Array:
    shingles, first = shingle_sets(texts)
    return pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(shingles.view(np.int64)))


def confirmed_links(ids: list, sets: list[np.ndarray], percent: int) -> Iterator[tuple]:
    """Links that join all sets whose similarity to another is at least ``percent``, as a forest.

    Shingles are ranked from rare to frequent. Two sets that are similar enough
    share one of their rarest shingles, so only those are looked up; pairs
    that earlier links join already are not compared.
    """
    sizes = [len(s) for s in sets]
    _, number, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    rank = np.empty(len(count), np.int64)
    rank[np.argsort(count, kind="stable")] = np.arange(len(count))
    ranked = np.split(rank[number], np.cumsum(sizes)[:-1])
    members = [frozenset(r.tolist()) for r in ranked]
    parent = list(range(len(sets)))

    def find(x: int) -> int:
        while parent[x] != x:
            parent[x] = x = parent[parent[x]]
        return x

    holders: dict[int, list[int]] = {}
    for x in sorted(range(len(sets)), key=sizes.__getitem__):
        rarest = np.sort(ranked[x])[:sizes[x] - -(-percent * sizes[x] // 100) + 1].tolist()
        for y in {y for shingle in rarest for y in holders.get(shingle, ())}:
            if 100 * sizes[y] >= percent * sizes[x] and find(x) != find(y):
                common = len(members[x] & members[y])
                if 100 * common >= percent * (sizes[x] + sizes[y] - common):
                    parent[find(x)] = find(y)
                    yield ids[x], ids[y]
        for shingle in rarest:
            holders.setdefault(shingle, []).append(x)


def _link_blocks(percent: int):
    def link(table: pa.Table) -> pa.Table:
        sets = table.column("set").combine_chunks()
        values, at = sets.flatten().to_numpy(), np.concatenate([[0], np.cumsum(sets.value_lengths().to_numpy())])
        links = list(confirmed_links(table.column("id").to_pylist(), [values[a:b] for a, b in zip(at, at[1:])], percent))
        return pa.table({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})

    return link


def near_duplicate_groups(documents: DataFrame, text: str = "text", doc_id: str = "doc_id", percent: int = 85) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every document.

    Documents are linked if their sets of five-word shingles (A-Z lower-cased,
    split at ASCII white space) have a Jaccard similarity of at least
    ``percent`` / 100, and a component is named by its smallest id. Null and
    empty texts are linked with nothing. Ids are whole numbers; rows with one
    id belong together, and a row without an id can only follow another document's group.
    """
    signed = cut_lineage(
        documents.select(F.col(doc_id).cast("bigint").alias("id"), text_function(lambda: _sign, (
            "struct<n_shingles:bigint,digest_1:bigint,digest_2:bigint,sketch:binary>"), 1 << 20)(F.col(text)).alias("s"))
        .select("id", "s.*"))
    same = ["n_shingles", "digest_1", "digest_2"]
    classes = cut_lineage(
        signed.where("n_shingles > 0").groupBy(*same).agg(F.min("id").alias("first"), F.min("sketch").alias("sketch")))

    named = classes.where("first is not null")
    band = F.posexplode(F.transform(F.sequence(F.lit(0), F.lit(BANDS - 1)), lambda b: F.substring("sketch", b * ROWS + 1, F.lit(ROWS))))
    banded = named.select("first", band.alias("band", "part")).select("first", F.xxhash64("band", "part").alias("bucket"))
    heads = banded.groupBy("bucket").agg(F.min("first").alias("head"), F.count(F.lit(1)).alias("n")).where("n > 1")
    heads = cut_lineage(heads.drop("n"))  # stored, so that Spark can split a bucket that dominates the join
    met = banded.join(heads, "bucket").where("first != head").groupBy("first", "head").agg(F.collect_set("bucket").alias("buckets"))
    sketches = named.select("first", "sketch")
    alike = arrow_udf(_alike, "double")
    compared = (
        met.join(sketches, "first")
        .join(sketches.select(F.col("first").alias("head"), F.col("sketch").alias("head_sketch")), "head")
        .withColumn("alike", alike("sketch", "head_sketch")))
    compared = cut_lineage(compared.select(
        "first", "head", "alike", *[F.when(F.col("alike") < CLOSE, F.col(c)).alias(c) for c in ("sketch", "buckets")]))
    least = percent / 100 - 2 * SKETCH_ERROR
    tied = (F.col("alike") >= least).alias("tied")
    apart = compared.where("sketch is not null").select("first", "sketch", tied, F.explode("buckets").alias("bucket"))
    # Where all members are tied to the first, nothing is left to find.
    shared = cut_lineage(
        apart.groupBy("bucket").agg(F.count(F.lit(1)).alias("n"), F.every("tied").alias("done")).where("n > 1 and not done")
        .select("bucket", "n", F.ceil(F.col("n") / BLOCK_SKETCHES).cast("int").alias("blocks")))
    # Small buckets are handled many at a time, large ones by pairs of blocks.
    tasks = 1 + (shared.agg(F.sum("n")).first()[0] or 0) // BLOCK_SKETCHES
    together = F.when(F.col("blocks") == 1, F.pmod("bucket", F.lit(tasks))).otherwise(F.col("bucket")).alias("together")
    others = (
        apart.join(shared, "bucket").select("first", "sketch", "tied", "bucket", together, F.inline(_meetings("first")))
        .groupBy("together", "low", "high").applyInArrow(_tie_buckets(least), "first bigint, head bigint"))
    ties = compared.where(F.col("alike") >= least).select("first", "head").union(others)
    families = connected_components(ties, "first", "head")

    weighed = families.join(named.select(F.col("first").alias("node"), "n_shingles"), "node")
    blocks = weighed.groupBy("component").agg(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).cast("int").alias("blocks"))
    members = weighed.join(blocks, "component").select("node", "component", _meetings("node").alias("meetings"))
    sets = (
        documents.select(F.col(doc_id).cast("bigint").alias("id"), F.col(text).alias("text"))
        .join(members, F.col("id") == F.col("node"))
        .withColumn("set", text_function(lambda: _sets, "array<bigint>")(F.col("text")))
        .select("id", "set", "component", F.inline("meetings")))
    links = sets.groupBy("component", "low", "high").applyInArrow(_link_blocks(percent), "a bigint, b bigint")
    groups = connected_components(links, "a", "b")

    grouped = classes.join(groups, F.col("first") == F.col("node"), "left").select(
        *same, F.coalesce("component", "first").alias("component_id"))
    return signed.drop("sketch").join(grouped, same, "left").select(
        F.col("id").alias("doc_id"), "n_shingles", F.coalesce("component_id", "id").alias("component_id"))


def drop_near_duplicates(documents: DataFrame, text: str = "text", doc_id: str = "doc_id", **options) -> DataFrame:
    """One document of every group, the one with the smallest id, with its own columns.

    A document without an id stays unless it has the shingles of one that has an id.
    """
    groups = near_duplicate_groups(documents, text, doc_id, **options)
    later = groups.where("doc_id != component_id").select(F.col("doc_id").alias("_later")).distinct()
    return documents.join(later, F.col(doc_id) == F.col("_later"), "left_anti")
