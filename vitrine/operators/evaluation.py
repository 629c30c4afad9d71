"""Classification quality from (real, predicted) pairs: per-class report with
accuracy, macro and weighted rows, and the row-normalised confusion matrix.

Everything derives from one ``groupBy(group, real, pred).count()`` (a small
table: at most classes squared rows per group), so results are exact integer
counts regardless of partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def round_half_even_2(x):
    """Scale by 100, round half to even, scale back (the two-decimal rounding of NumPy)."""
    return F.rint(x * 100) / 100


def pair_counts(df: DataFrame, groups: list[str], real: str, pred: str) -> DataFrame:
    return df.groupBy(*groups, F.col(real).alias("real"), F.col(pred).alias("pred")).agg(
        F.count(F.lit(1)).alias("n")
    )


def _classes(counts: DataFrame, groups: list[str]) -> DataFrame:
    return (
        counts.select(*groups, F.col("real").alias("cls"))
        .unionByName(counts.select(*groups, F.col("pred").alias("cls")))
        .where(F.col("cls").isNotNull())
        .distinct()
    )


def classification_report(df: DataFrame, groups: list[str], real: str, pred: str) -> DataFrame:
    """Rows per group and class, then 'accuracy', 'macro avg' and 'weighted avg'.

    Zero denominators give 0. Classes are the union of real and predicted ids.
    """
    counts = pair_counts(df, groups, real, pred)
    tp = counts.where(F.col("real") == F.col("pred")).select(*groups, F.col("real").alias("cls"), F.col("n").alias("tp"))
    support = counts.groupBy(*groups, F.col("real").alias("cls")).agg(F.sum("n").alias("support"))
    predicted = counts.groupBy(*groups, F.col("pred").alias("cls")).agg(F.sum("n").alias("predicted"))
    per = (
        _classes(counts, groups)
        .join(tp, groups + ["cls"], "left")
        .join(support, groups + ["cls"], "left")
        .join(predicted, groups + ["cls"], "left")
        .select(
            *groups, "cls",
            F.coalesce("tp", F.lit(0)).alias("tp"),
            F.coalesce("support", F.lit(0)).cast("long").alias("support"),
            F.coalesce("predicted", F.lit(0)).alias("predicted"),
        )
    )
    precision = F.coalesce(F.try_divide(F.col("tp").cast("double"), F.col("predicted")), F.lit(0.0))
    recall = F.coalesce(F.try_divide(F.col("tp").cast("double"), F.col("support")), F.lit(0.0))
    scored = per.select(*groups, "cls", "support", "tp", precision.alias("precision"), recall.alias("recall"))
    f1 = F.coalesce(
        F.try_divide(2 * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall")), F.lit(0.0)
    )
    scored = scored.withColumn("f1", f1)
    class_rows = scored.select(
        *groups, F.col("cls").cast("string").alias("label"), "precision", "recall", "f1", "support",
        F.col("cls").alias("_order"),
    )
    totals = scored.groupBy(*groups).agg(
        F.sum("support").alias("_n"),
        F.sum("tp").alias("_tp"),
        F.avg("precision").alias("_mp"), F.avg("recall").alias("_mr"), F.avg("f1").alias("_mf"),
        F.sum(F.col("precision") * F.col("support")).alias("_wp"),
        F.sum(F.col("recall") * F.col("support")).alias("_wr"),
        F.sum(F.col("f1") * F.col("support")).alias("_wf"),
    )
    acc = F.coalesce(F.try_divide(F.col("_tp").cast("double"), F.col("_n")), F.lit(0.0))
    big = F.lit(1 << 40)
    summary = totals.select(
        *groups,
        F.explode(F.array(
            F.struct(F.lit("accuracy").alias("label"), acc.alias("precision"), acc.alias("recall"),
                     acc.alias("f1"), F.col("_n").cast("long").alias("support"), big.alias("_order")),
            F.struct(F.lit("macro avg").alias("label"), F.col("_mp").alias("precision"), F.col("_mr").alias("recall"),
                     F.col("_mf").alias("f1"), F.col("_n").cast("long").alias("support"), (big + 1).alias("_order")),
            F.struct(F.lit("weighted avg").alias("label"),
                     F.coalesce(F.try_divide(F.col("_wp"), F.col("_n")), F.lit(0.0)).alias("precision"),
                     F.coalesce(F.try_divide(F.col("_wr"), F.col("_n")), F.lit(0.0)).alias("recall"),
                     F.coalesce(F.try_divide(F.col("_wf"), F.col("_n")), F.lit(0.0)).alias("f1"),
                     F.col("_n").cast("long").alias("support"), (big + 2).alias("_order")),
        )).alias("_s"),
    ).select(*groups, "_s.label", "_s.precision", "_s.recall", "_s.f1", "_s.support",
             F.col("_s._order").cast("long").alias("_order"))
    return class_rows.withColumn("_order", F.col("_order").cast("long")).unionByName(summary)


def confusion_matrix(df: DataFrame, groups: list[str], real: str, pred: str) -> DataFrame:
    """Every (real, pred) cell of each group's class grid with its row share,
    rounded half to even to two decimals; 0 when the real class has no rows.

    The grid has classes squared cells per group, a size set by the class
    count, not by the data.
    """
    counts = pair_counts(df, groups, real, pred)
    classes = _classes(counts, groups).groupBy(*groups).agg(F.sort_array(F.collect_list("cls")).alias("_cls"))
    grid = classes.select(*groups, F.explode("_cls").alias("real"), "_cls").select(
        *groups, "real", F.explode("_cls").alias("pred")
    )
    row_totals = counts.groupBy(*groups, "real").agg(F.sum("n").alias("_row"))
    cells = (
        grid.join(counts, groups + ["real", "pred"], "left")
        .join(row_totals, groups + ["real"], "left")
        .select(*groups, "real", "pred", F.coalesce("n", F.lit(0)).cast("long").alias("rows"), "_row")
    )
    share = F.coalesce(F.try_divide(F.col("rows").cast("double"), F.col("_row")), F.lit(0.0))
    return cells.select(
        *groups, F.col("real").alias("real_category_id"), F.col("pred").alias("pred_category_id"), "rows",
        round_half_even_2(share).alias("share"),
    )
