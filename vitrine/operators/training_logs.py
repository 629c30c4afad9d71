"""Training-log operators: learning curves and early-stopping summaries.

Logs are appended per epoch; a resumed run logs again from the epoch after
its best checkpoint, so entries are numbered by append order (``log_id``)
within a run, not by epoch. Windows are partitioned by run, whose size is
bounded by the epoch budget.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

METRICS = ["accuracy", "loss", "val_accuracy", "val_loss"]


def numbered(log: DataFrame) -> DataFrame:
    w = Window.partitionBy("run_id").orderBy("log_id")
    return log.withColumn("step", F.row_number().over(w).cast("int"))


def learning_curves(log: DataFrame) -> DataFrame:
    """One row per entry and metric, values as logged (NULL and NaN kept)."""
    return numbered(log).select(
        "run_id", "model", "step", "epoch",
        F.explode(F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).alias("value")) for m in METRICS])).alias("_m"),
    ).select("run_id", "model", "step", "epoch", "_m.metric", "_m.value")


def early_stopping(log: DataFrame, patience: int = 10) -> DataFrame:
    """Per run: entries, the best validation entry up to the stop, and the stop entry.

    An entry improves when its validation accuracy is a number strictly above
    every earlier one; the run stops at the first entry ``patience`` entries
    after the last improvement (or after the start, when nothing improved).
    """
    e = numbered(log)
    w = Window.partitionBy("run_id").orderBy("step")
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    valid = F.col("val_accuracy").isNotNull() & ~F.isnan("val_accuracy")
    clean = F.when(valid, F.col("val_accuracy"))
    e = e.withColumn("_v", clean).withColumn("_prev_best", F.max("_v").over(before))
    improves = F.col("_v").isNotNull() & (F.col("_prev_best").isNull() | (F.col("_v") > F.col("_prev_best")))
    e = e.withColumn("_imp", improves).withColumn(
        "_last_imp", F.coalesce(F.max(F.when(F.col("_imp"), F.col("step"))).over(upto), F.lit(0))
    )
    e = e.withColumn("_stops", (F.col("step") - F.col("_last_imp")) >= patience)
    stops = e.groupBy("run_id").agg(
        F.min(F.when(F.col("_stops"), F.col("step"))).alias("stop_entry"),
        F.count(F.lit(1)).cast("int").alias("entries"),
        F.first("model").alias("model"),
    )
    upto_stop = e.join(stops.select("run_id", "stop_entry"), "run_id").where(
        F.col("stop_entry").isNull() | (F.col("step") <= F.col("stop_entry"))
    )
    best = upto_stop.where(F.col("_imp")).groupBy("run_id").agg(
        F.max_by(F.struct("step", "epoch", "_v"), F.col("step")).alias("_b")
    )
    return stops.join(best, "run_id", "left").select(
        "run_id", "model", "entries",
        F.col("_b.step").alias("best_entry"), F.col("_b.epoch").alias("best_epoch"),
        F.col("_b._v").alias("best_val_accuracy"), F.col("stop_entry").cast("int").alias("stop_entry"),
    )
