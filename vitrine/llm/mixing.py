"""Mix sources to target weights by systematic sampling.

Every source has a target, and so every document an expected number of copies.
With the documents of a source in a fixed order, the running sum of these
numbers plus one random offset crosses an integer boundary as often as the
document is taken: the count is its expected number rounded down or up, and
the sum over any stretch of documents is off by less than one copy.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrine.session import cut_lineage

_UNIT_BITS = 24  # expected copies are whole numbers of 2**-24, so sums are exact in any order
_SLICES = 512


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (5, 2, 1), most: float = 3.0) -> DataFrame:
    """Targets of all sources from rows of (source, size): source, source_size, target.

    Sources, ordered by code point with null last, take the weights in turn and
    share the sum of all sizes by them. No target exceeds ``most`` times its
    source's size; what is above goes to the others by weight.
    """
    order = F.col("source").asc_nulls_last()
    totals = sizes.groupBy("source").agg(F.coalesce(F.sum("size"), F.lit(0)).alias("source_size"))
    turn = (F.row_number().over(Window.orderBy(order)) - 1) % len(weights)
    # One row per source from here on.
    weighed = totals.select("source", "source_size", F.get(F.array(*[F.lit(float(w)) for w in weights]), turn).alias("weight"))
    # Sources fill up in the order of limit to weight. Until one does not fill, those after it share the rest.
    limit = most * F.col("source_size")
    filling = Window.orderBy(limit / F.col("weight"), order)
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    after = filling.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy(F.lit(0))
    shared = weighed.withColumn(
        "level",
        (F.sum("source_size").over(everything) - F.coalesce(F.sum(limit).over(before), F.lit(0.0)))
        / F.sum("weight").over(after),
    ).withColumn("full", limit <= F.col("level") * F.col("weight"))
    level = F.max(F.when(~F.col("full"), F.col("level"))).over(everything)
    return shared.select(
        "source", "source_size",
        F.when(F.col("full"), limit).otherwise(level * F.col("weight")).alias("target"))


def _expected_copies(offset: Column, most: float) -> Column:
    """For each size class of a source, from large to small: its documents' expected copies, and the running sum before it.

    A class's expectation is what is left of the target by what is left of the
    source, so the words of a few very large documents, taken once more or less
    than expected, are made up for by the smaller ones.
    """
    unit = 1 << _UNIT_BITS
    begin = F.struct(
        offset.alias("at"), F.col("target").alias("target"), F.col("source_size").alias("size"),
        F.array().cast("array<struct<class:int,expected:bigint,start:bigint>>").alias("done"))

    def step(seen: Column, group: Column) -> Column:
        share = F.when(seen["size"] > 0, seen["target"] / seen["size"]).otherwise(0.0)
        expected = F.round(F.greatest(F.lit(0.0), F.least(F.lit(float(most)), share)) * unit).cast("bigint")
        end = seen["at"] + group["n"] * expected
        copies = F.shiftright(end, _UNIT_BITS) - F.shiftright(seen["at"], _UNIT_BITS)
        return F.struct(
            end.alias("at"), (seen["target"] - copies * group["size"] / group["n"]).alias("target"),
            (seen["size"] - group["size"]).alias("size"),
            F.concat(seen["done"], F.array(F.struct(
                group["_class"].alias("class"), expected.alias("expected"), seen["at"].alias("start")))).alias("done"))

    return F.aggregate("_classes", begin, step, lambda seen: seen["done"])


def mix_sources(
    documents: DataFrame,
    size: Column | None = None,
    source: str = "source",
    doc_id: str = "doc_id",
    weights: tuple[float, ...] = (5, 2, 1),
    most: float = 3.0,
    seed: int = 17,
) -> DataFrame:
    """Add how often each document enters the mix: size, source_size, target and copies.

    ``size`` is the words of ``text`` unless given. Targets are those of
    ``source_targets``; a document is taken at most ``most`` (rounded up) times.
    Documents are ordered by about their size, so that large ones, of which few
    exist, are spread as evenly as small ones, and then by a hash of their id:
    the same rows and seed give the same mix. Rows with equal ids are separate
    documents; a null source is a source, a null id an id. Columns of the four new names are replaced.
    """
    size = word_count(F.col("text")) if size is None else size
    keys = ["_source", "_class", "_slice"]
    sized = documents.withColumn("size", size).withColumns({
        "_source": F.col(source),
        "_class": F.floor(4 * F.log2(F.col("size") + F.lit(1))).cast("int"),
        "_hash": F.xxhash64(F.lit(seed), F.col(doc_id)),
    }).withColumn("_slice", F.pmod("_hash", F.lit(_SLICES)).cast("int"))
    counted = cut_lineage(sized.groupBy(*keys).agg(F.sum("size").alias("size"), F.count(F.lit(1)).alias("n")))
    targets = source_targets(counted.select(F.col("_source").alias("source"), "size"), weights, most)
    classes = counted.groupBy("_source", "_class").agg(F.sum("n").alias("n"), F.sum("size").alias("size"))
    plan = (
        classes.groupBy("_source")
        .agg(F.sort_array(F.collect_list(F.struct("_class", "n", "size")), asc=False).alias("_classes"))
        .join(targets, F.col("_source").eqNullSafe(F.col("source")))
        .select("_source", "source_size", "target",
                F.explode(_expected_copies(F.pmod(F.xxhash64(F.lit(seed), "_source"), F.lit(1 << _UNIT_BITS)), most)).alias("_plan"))
        .select(F.col("_source").alias("_of"), F.col("_plan.class").alias("_in"), "source_size", "target",
                F.col("_plan.expected").alias("_expected"), F.col("_plan.start").alias("_class_start"))
    )
    earlier = Window.partitionBy("_source", "_class").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        counted.withColumn("_before", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
        .join(plan, F.col("_source").eqNullSafe(F.col("_of")) & (F.col("_class") == F.col("_in")))
        .select(F.col("_source").alias("_s"), F.col("_class").alias("_c"), F.col("_slice").alias("_l"), "source_size",
                "target", "_expected", (F.col("_class_start") + F.col("_before") * F.col("_expected")).alias("_start"))
    )
    placed = sized.drop("source_size", "target", "copies").join(
        starts, F.col("_source").eqNullSafe(F.col("_s")) & (F.col("_class") == F.col("_c")) & (F.col("_slice") == F.col("_l")))
    turn = F.row_number().over(Window.partitionBy(*keys).orderBy("_hash", doc_id, "size"))
    end = F.col("_start") + turn * F.col("_expected")
    crossed = F.shiftright(end, _UNIT_BITS) - F.shiftright(end - F.col("_expected"), _UNIT_BITS)
    return placed.withColumn("copies", crossed).drop(*keys, "_hash", "_s", "_c", "_l", "_expected", "_start")
