"""Stratified train/test split with exact per-class quotas.

Quotas come from the per-class row counts (one small row per class). Rows of
a class are ordered by a seeded hash of their key; the first ``train`` rows go
to train and the next ``test`` rows to test. The hashes at which these end are
found by counting, so rows are neither sorted nor shuffled.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.operators.ranking import values_at_ranks
from vitrine.session import cut_lineage


class SingleRowClassError(ValueError):
    """A class with exactly one eligible row cannot be stratified."""


def _as_fraction(size: float | int) -> Fraction:
    return Fraction(str(size)) if isinstance(size, float) else Fraction(size)


def split_sizes(n: int, train_size: float | int, test_size: float | int) -> tuple[int, int]:
    """``(n_train, n_test)``: fractions of ``n`` (train floored, test ceiled) or counts."""
    if isinstance(test_size, float):
        n_test = math.ceil(_as_fraction(test_size) * n)
    else:
        n_test = int(test_size)
    if isinstance(train_size, float):
        n_train = math.floor(_as_fraction(train_size) * n)
    else:
        n_train = int(train_size)
    if n_train + n_test > n:
        raise ValueError(f"train ({n_train}) and test ({n_test}) exceed the {n} eligible rows")
    return n_train, n_test


def _largest_remainder(total: int, counts: dict[int, int]) -> dict[int, int]:
    """Split ``total`` proportionally to ``counts``: floors, then +1 for the largest
    remainders (ties: smaller class id)."""
    n = sum(counts.values())
    if n == 0:
        return {k: 0 for k in counts}
    quotas = {k: (total * c) // n for k, c in counts.items()}
    left = total - sum(quotas.values())
    order = sorted(counts, key=lambda k: (-((total * counts[k]) % n), k))
    for k in order[:left]:
        quotas[k] += 1
    return quotas


def split_quotas(
    class_counts: dict[int, int], train_size: float | int = 0.8, test_size: float | int = 0.2
) -> dict[int, tuple[int, int]]:
    """Per-class ``(train, test)`` quotas for the given class row counts."""
    singles = sorted(k for k, c in class_counts.items() if c == 1)
    if singles:
        raise SingleRowClassError(f"classes with a single eligible row: {singles}")
    n = sum(class_counts.values())
    n_train, n_test = split_sizes(n, train_size, test_size)
    train = _largest_remainder(n_train, class_counts)
    left = {k: class_counts[k] - train[k] for k in class_counts}
    test = _largest_remainder(n_test, left)
    return {k: (train[k], test[k]) for k in class_counts}


def stratified_split(
    rows: DataFrame,
    label_col: str,
    key_col: str,
    train_size: float | int = 0.8,
    test_size: float | int = 0.2,
    seed: int = 42,
) -> DataFrame:
    """``rows`` restricted to the selected ones, with a ``split`` column ('train'/'test').

    The assignment is repeatable for a seed and independent of partitioning. Keys are unique whole
    numbers, for which the hash is unique too.
    """
    key_hash = F.xxhash64(F.lit(seed), F.col(key_col).cast("bigint"))
    hashed = cut_lineage(rows.select(label_col, key_hash.alias("_h")))
    counts = {r[label_col]: r["n"] for r in hashed.groupBy(label_col).agg(F.count(F.lit(1)).alias("n")).collect()}
    quotas = split_quotas(counts, train_size, test_size)
    ends = {label: [train, train + test] for label, (train, test) in quotas.items()}
    found = values_at_ranks(hashed, label_col, "_h", {label: [e for e in places if e] for label, places in ends.items()})
    cuts = [(label, *(found.get((label, end)) for end in places)) for label, places in ends.items()]
    # one row per class
    cuts = F.broadcast(rows.sparkSession.createDataFrame(
        cuts, f"{label_col} {rows.schema[label_col].dataType.simpleString()}, _train long, _test long"))
    return (
        rows.join(cuts, label_col)
        .withColumn("split", F.when(key_hash <= F.col("_train"), "train").when(key_hash <= F.col("_test"), "test"))
        .where(F.col("split").isNotNull())
        .drop("_train", "_test")
    )


def class_split_counts(split_rows: DataFrame, label_col: str) -> DataFrame:
    return split_rows.groupBy(label_col, "split").agg(F.count(F.lit(1)).alias("row_count"))


def hashed_sample(rows: DataFrame, key: str, most_rows: int) -> DataFrame:
    """At most ``most_rows`` rows, the first in the order of a hash of ``key``; all of a smaller table.

    The order is cut off shortly after the rows wanted, so tasks pass on only about as many, however large the table.
    """
    span = 1 << 31
    place = F.pmod(F.xxhash64(key), F.lit(span))
    share = min(1.0, 1.5 * most_rows / max(1, rows.count()))
    return rows.where(place < int(share * span)).orderBy(place, key).limit(most_rows)
