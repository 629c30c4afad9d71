"""Exact ranks and lookup joins that hold up under skew.

A window over the whole table (or over one huge group) runs in a single task.
``with_global_rank`` instead range-partitions the rows by the requested order,
numbers them within each partition and adds each partition's offset, the way
``zipWithIndex`` does, so every task holds only its slice of the order.
"""

from __future__ import annotations

from collections import defaultdict
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, StringType

from vitrine.session import cut_lineage

#: A lookup of up to so many bytes is sent to all tasks.
SENT_BYTES = 16 << 20
#: Bits of a value that one pass of ``values_at_ranks`` settles, and from how few rows on their values are fetched.
SLICE_BITS, FETCHED_ROWS = 10, 50_000
_ROW_BITS = 33  # monotonically_increasing_id keeps the partition id above bit 33


def with_global_rank(df: DataFrame, order: list[Column | str], rank_col: str = "rank") -> DataFrame:
    """Add a 1-based, gap-free rank following ``order``, which must be a total order.

    The sort is range-partitioned (balanced by sampling, so a hot key is split
    across tasks), ids are assigned in sorted order and the frame is
    checkpointed so both passes below see identical ids. Only one row per
    partition (its row count) is broadcast back.
    """
    tagged = cut_lineage(df.orderBy(*order).withColumn("_rank_mid", F.monotonically_increasing_id()))
    part = F.shiftright(F.col("_rank_mid"), _ROW_BITS)
    counts = tagged.groupBy(part.alias("_rank_part")).agg(F.count(F.lit(1)).alias("_rank_n"))
    offsets = counts.select(
        "_rank_part",
        F.coalesce(
            F.sum("_rank_n").over(
                Window.orderBy("_rank_part").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ).alias("_rank_offset"),
    )
    # one row per partition of the sorted frame: bounded by the partition count
    joined = tagged.join(F.broadcast(offsets), part == F.col("_rank_part"))
    local = F.col("_rank_mid") - F.shiftleft(F.col("_rank_part"), _ROW_BITS)
    return joined.withColumn(rank_col, F.col("_rank_offset") + local + 1).drop(
        "_rank_mid", "_rank_part", "_rank_offset"
    )


def is_small(stored: DataFrame) -> bool:
    """Whether a stored table of plain columns may be sent to all tasks."""
    width = [F.coalesce(F.octet_length(f.name), F.lit(0)) if isinstance(f.dataType, StringType) else F.lit(8)
             for f in stored.schema.fields if isinstance(f.dataType, AtomicType)]
    return len(width) == len(stored.columns) and (stored.agg(F.sum(reduce(add, width))).first()[0] or 0) <= SENT_BYTES


def lookup_join(big: DataFrame, small: DataFrame, on: str | list[str], how: str = "inner") -> DataFrame:
    """Join a large fact table to a lookup table keyed by ``on``; a key may hold any share of the facts.

    The lookup is stored and measured first. A small one is sent to all tasks, so the facts stay where they are. Otherwise
    both sides are shuffled plainly, which lets Spark split the tasks of dominating keys.
    """
    small = cut_lineage(small)
    if is_small(small):
        small = F.broadcast(small)
    return big.join(small, on, how)


def values_at_ranks(rows: DataFrame, group: str, value: str, ranks: dict[object, list[int]]) -> dict[tuple, int]:
    """Per (group, 1-based rank) the whole number at that place in the order of ``value``, without sorting the rows.

    Rows are counted by the first bits of their value, then only those that share the wanted ones' bits by
    the next bits, until few are left. What is fetched grows with the number of ranks, not with the rows.
    """
    kind = rows.schema[group].dataType.simpleString()
    inside, bits = rows.select(group, value), 64
    # Per wanted place: the first bits of its value, and its rank among the rows that begin with these.
    wanted = {(g, rank): (None, rank) for g, places in ranks.items() for rank in places}
    while inside.count() > FETCHED_ROWS and bits > 0:
        step = min(bits, SLICE_BITS)
        bits -= step
        part, slices = F.shiftright(value, bits), defaultdict(list)
        for row in inside.groupBy(group, part.alias("part")).agg(F.count(F.lit(1)).alias("n")).collect():
            for start in (None, row["part"] >> step):
                slices[row[0], start].append((row["part"], row["n"]))
        for (g, rank), (start, left) in wanted.items():
            for found, n in sorted(slices[g, start]):
                if left <= n:
                    break
                left -= n
            wanted[g, rank] = found, left
        parts = rows.sparkSession.createDataFrame(
            sorted({(g, found) for (g, _), (found, _) in wanted.items()}), f"_group {kind}, _part bigint")
        inside = rows.join(F.broadcast(parts), (F.col(group) == F.col("_group")) & (part == F.col("_part"))).select(group, value)
    if bits == 0:
        return {place: found for place, (found, _) in wanted.items()}
    values = defaultdict(list)
    for g, v in inside.collect():
        values[g, v >> bits if bits < 64 else None].append(v)
    return {(g, rank): sorted(values[g, start])[left - 1] for (g, rank), (start, left) in wanted.items()}


def page(rows: DataFrame, skip: int = 0, limit: int = 100, key: str = "id") -> DataFrame:
    """Rows ``skip + 1`` to ``skip + limit`` in the order of a unique whole-number key, with their ``position`` in the page.

    The page's first and last key are found by counting, so files and row groups outside them aren't read for a deep page.
    """
    n = rows.select(key).count()
    if skip >= n or limit <= 0:
        return rows.limit(0).select(F.lit(1).alias("position"), "*")
    ends = values_at_ranks(rows.select(F.lit(0).alias("_all"), key), "_all", key, {0: [skip + 1, min(n, skip + limit)]})
    inside = rows.where(F.col(key).between(min(ends.values()), max(ends.values())))
    # at most ``limit`` rows
    return inside.select(F.row_number().over(Window.orderBy(key)).alias("position"), "*")
