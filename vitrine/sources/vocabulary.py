"""Saving and restoring a fitted vocabulary.

Two forms are written: a Parquet table ``term, term_index, df, idf`` and the
exchange pair of JSON documents used by single-machine tools, an object from
term to index and an array of idf values in index order. The JSON documents
are written one entry per line by a single streaming task (no collect to the
driver), and parsed back line by line in parallel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.operators.ranking import with_global_rank

_KEY_LINE = r'^\s*("(?:[^"\\]|\\.)*")\s*:\s*(-?[0-9]+)\s*,?\s*$'
_VALUE_LINE = r"^\s*([-+0-9.eE]+|NaN|Infinity|-Infinity)\s*,?\s*$"


def write_vocabulary_table(vocabulary: DataFrame, path: str) -> None:
    vocabulary.select("term", "term_index", "df", "idf").write.mode("overwrite").parquet(path)


def read_vocabulary_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema("term string, term_index int, df long, idf double").parquet(path)


def _write_lines(lines: DataFrame, path: str) -> None:
    """Write ``(_ord, line)`` rows as one text file in ``_ord`` order."""
    lines.orderBy("_ord").coalesce(1).select("line").write.mode("overwrite").text(path)


def write_vocabulary_json(vocabulary: DataFrame, term_index_path: str, idf_path: str) -> None:
    """Write the term-to-index object and the idf array as two JSON documents."""
    spark = vocabulary.sparkSession
    size = vocabulary.count()
    last = F.col("term_index") == F.lit(size - 1)
    quoted = F.expr("substring(to_json(named_struct('k', term)), 6, length(to_json(named_struct('k', term))) - 6)")
    entries = vocabulary.select(
        (F.col("term_index") + 1).cast("long").alias("_ord"),
        F.concat(quoted, F.lit(":"), F.col("term_index").cast("string"),
                 F.when(last, F.lit("")).otherwise(F.lit(","))).alias("line"),
    )
    idfs = vocabulary.select(
        (F.col("term_index") + 1).cast("long").alias("_ord"),
        F.concat(F.col("idf").cast("string"), F.when(last, F.lit("")).otherwise(F.lit(","))).alias("line"),
    )
    frame = spark.createDataFrame([(0, "{"), (size + 1, "}")], "_ord long, line string")
    _write_lines(frame.unionByName(entries), term_index_path)
    brackets = spark.createDataFrame([(0, "["), (size + 1, "]")], "_ord long, line string")
    _write_lines(brackets.unionByName(idfs), idf_path)


def read_vocabulary_json(spark: SparkSession, term_index_path: str, idf_path: str) -> DataFrame:
    """``term, term_index, idf`` from the two JSON documents.

    Terms come from the object's entries; the idf of index i is the array's
    i-th value, taken in file order.
    """
    keys = spark.read.text(term_index_path).select(
        F.regexp_extract("value", _KEY_LINE, 1).alias("_key"),
        F.regexp_extract("value", _KEY_LINE, 2).alias("_index"),
    ).where(F.col("_key") != "")
    terms = keys.select(
        F.from_json(F.concat(F.lit('{"k":'), F.col("_key"), F.lit("}")), "k string")["k"].alias("term"),
        F.col("_index").cast("int").alias("term_index"),
    )
    values = (
        spark.read.text(idf_path)
        .withColumn("_pos", F.monotonically_increasing_id())
        .select("_pos", F.regexp_extract("value", _VALUE_LINE, 1).alias("_v"))
        .where(F.col("_v") != "")
    )
    ranked = with_global_rank(values, [F.col("_pos")], "_rank")
    idf = ranked.select((F.col("_rank") - 1).cast("int").alias("term_index"), F.col("_v").cast("double").alias("idf"))
    return terms.join(idf, "term_index").select("term", "term_index", "idf")
