"""Training-log jobs: learning curves and early-stopping summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vitrine.operators import training_logs as tl
from vitrine.sources.tables import Tables


def learning_curves(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every logged metric per run, numbered in log order."""
    return tl.learning_curves(Tables(spark, tables_dir).epoch_log)


LEARNING_CURVES_SQL = """
WITH e AS (SELECT *, CAST(row_number() OVER (PARTITION BY run_id ORDER BY log_id) AS INTEGER) AS step FROM epoch_log)
SELECT run_id, model, step, epoch, 'accuracy' AS metric, accuracy AS value FROM e
UNION ALL SELECT run_id, model, step, epoch, 'loss', loss FROM e
UNION ALL SELECT run_id, model, step, epoch, 'val_accuracy', val_accuracy FROM e
UNION ALL SELECT run_id, model, step, epoch, 'val_loss', val_loss FROM e
"""


def early_stopping_summary(spark: SparkSession, tables_dir: str, patience: int = 10) -> DataFrame:
    """Per run: best validation entry and where early stopping ends it."""
    return tl.early_stopping(Tables(spark, tables_dir).epoch_log, patience)


EARLY_STOPPING_SUMMARY_SQL = """
WITH e0 AS (SELECT *, CASE WHEN lower(CAST(val_accuracy AS VARCHAR)) LIKE '%nan%' THEN NULL ELSE val_accuracy END AS v FROM epoch_log),
e AS (SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY log_id) AS step FROM e0),
p AS (SELECT *, max(v) OVER (PARTITION BY run_id ORDER BY step ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS pb FROM e),
i AS (SELECT *, v IS NOT NULL AND (pb IS NULL OR v > pb) AS imp FROM p),
l AS (SELECT *, coalesce(max(CASE WHEN imp THEN step END) OVER (PARTITION BY run_id ORDER BY step
              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0) AS li FROM i),
s AS (SELECT run_id, any_value(model) AS model, CAST(count(*) AS INTEGER) AS entries,
             min(CASE WHEN step - li >= 10 THEN step END) AS stop_entry FROM l GROUP BY run_id),
b AS (SELECT l.run_id, max(l.step) AS best_entry FROM l JOIN s USING (run_id)
      WHERE imp AND (s.stop_entry IS NULL OR l.step <= s.stop_entry) GROUP BY 1)
SELECT s.run_id, s.model, s.entries, CAST(b.best_entry AS INTEGER) AS best_entry, l.epoch AS best_epoch,
       l.v AS best_val_accuracy, CAST(s.stop_entry AS INTEGER) AS stop_entry
FROM s LEFT JOIN b USING (run_id) LEFT JOIN l ON l.run_id = b.run_id AND l.step = b.best_entry
"""
