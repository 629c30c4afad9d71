"""Turn raw documents into a training mix, stage by stage.

Each stage takes (spark, docs, tables_dir) and returns a DataFrame that the next one gets, written and read
again in between. All but the last return the columns they were given. Labels and benchmark items are read
from ``tables_dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm.decontamination import remove_contaminated
from vitrine.llm.lines import drop_repeated_lines
from vitrine.llm.mixing import mix_sources
from vitrine.llm.near_duplicate import drop_near_duplicates
from vitrine.llm.quality_rules import keep_good_documents
from vitrine.session import new_output_path
from vitrine.sources.tables import table_path


def quality_rules(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that no quality rule rejects."""
    return keep_good_documents(docs, spark.read.parquet(table_path(tables_dir, "labels")))


def line_dedup(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The same documents, without the lines that a document before them holds."""
    return drop_repeated_lines(docs).withColumn("n_chars", F.char_length("text").cast("bigint")).select(*docs.columns)


def near_dedup(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without passages of the benchmark."""
    return remove_contaminated(docs, spark.read.parquet(table_path(tables_dir, "benchmark")))


def source_mixing(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The mix: every document as many times as it is taken."""
    taken = mix_sources(docs).where("copies > 0")
    return taken.withColumn("copies", F.explode(F.sequence(F.lit(1).cast("bigint"), F.col("copies").cast("bigint")))).drop("copies")


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("source_mixing", source_mixing),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, each reading what the one before wrote."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    for name, stage in STAGES:
        path = new_output_path(spark, name)
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
