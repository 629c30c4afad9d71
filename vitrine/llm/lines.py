"""Drop lines that an earlier document already holds, against levelled sorted runs of line hashes.

Documents come in batches by ascending id. Each batch's line hashes are
anti-joined with the runs of the batches before; what is new becomes a run of
its own. When a level is full, its runs are merged into one run of the next
level, so a batch meets few runs however many came before. Only hashes and
ids move for this; texts are shuffled once, to take their dropped lines out.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.session import cut_lineage, new_output_path

_SPACES = " \t\n\x0b\f\r"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_KEY = ["h1", "h2"]


class LineRuns:
    """Hashes of all lines seen so far, each with the first document that holds it.

    Runs are tables bucketed and sorted by hash, in a database of their own
    under the session's work folder, so joining them shuffles only the batch.
    """

    def __init__(self, spark: SparkSession, fan_out: int = 2):
        self.spark, self.fan_out = spark, fan_out
        self.buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.database = f"line_runs_{uuid.uuid4().hex}"
        spark.sql(f"CREATE DATABASE {self.database} LOCATION '{new_output_path(spark, 'line-runs')}'")
        self.levels: list[list[str]] = [[]]

    def add(self, firsts: DataFrame) -> DataFrame:
        """Keep of ``firsts`` (h1, h2, first) what no run holds, store it as a new run and return it."""
        for name in [name for level in self.levels for name in level]:
            firsts = firsts.join(self.spark.table(name), _KEY, "left_anti")
        run = self._write(firsts)
        self.levels[0].append(run)
        added = self.spark.table(run)
        for level, runs in enumerate(self.levels):
            if len(runs) > self.fan_out:  # the newest run of level 0 stays readable until the next one comes
                merged, self.levels[level] = runs[:self.fan_out], runs[self.fan_out:]
                if level + 1 == len(self.levels):
                    self.levels.append([])
                self.levels[level + 1].append(self._write(reduce(DataFrame.unionAll, map(self.spark.table, merged))))
                for name in merged:
                    self.spark.sql(f"DROP TABLE {name}")
        return added

    def _write(self, run: DataFrame) -> str:
        name = f"{self.database}.run_{uuid.uuid4().hex}"
        (run.repartition(self.buckets, *_KEY).write
            .bucketBy(self.buckets, *_KEY).sortBy(*_KEY).format("parquet").saveAsTable(name))
        return name

    def close(self) -> None:
        """Remove the runs and everything else in their database."""
        self.spark.sql(f"DROP DATABASE {self.database} CASCADE")


def line_key(line: Column) -> Column:
    """The line without outer white space (ASCII), with A-Z lower-cased."""
    bare = F.btrim(line, F.lit(_SPACES))
    ascii_only = F.octet_length(bare) == F.char_length(bare)
    return F.when(ascii_only, F.lower(bare)).otherwise(F.translate(bare, _UPPER, _UPPER.lower()))


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def drop_repeated_lines(documents: DataFrame, text: str = "text", doc_id: str = "doc_id",
                        least: int = 10, batches: int = 4) -> DataFrame:
    """Take out of every text the lines that a document with a smaller id holds too.

    Lines are equal if they are after trimming ASCII white space and lower-casing
    A-Z; those shorter than ``least`` code points then are left alone. A
    document keeps its own repeats of a line it is the first to hold. The other
    lines stay as they are, joined by ``\\n``; a null text becomes an empty one.
    Adds ``n_lines`` (before dropping) and ``n_dropped``, replacing columns of
    these names.

    Ids are numbers. Rows with the same id count as one document, so a repeated
    row keeps and loses the same lines. A row without an id neither loses lines
    nor takes them from others. ``batches`` only sets how much is handled at once.
    """
    spark = documents.sparkSession
    ids = documents.select(F.col(doc_id).cast("double").alias("id")).where("id is not null")
    bounds = sorted(set(ids.approxQuantile("id", [b / batches for b in range(1, batches)], 0.01)))
    row = F.xxhash64(F.col(text))  # tells rows with the same id apart
    lines = (
        documents.where(F.col(doc_id).isNotNull())
        .select(F.col(doc_id).alias("doc"), row.alias("row"), F.posexplode(_lines(F.col(text))).alias("pos", "line"))
        .select("doc", "row", "pos", line_key(F.col("line")).alias("key"))
        .where(F.char_length("key") >= least)
        .select("doc", "row", "pos", F.xxhash64("key").alias("h1"), F.hash("key").alias("h2"),
                sum([(F.col("doc") > b).cast("int") for b in bounds], F.lit(0)).alias("batch"))
    )
    runs = LineRuns(spark)
    stored = f"{runs.database}.lines"
    lines.write.partitionBy("batch").format("parquet").saveAsTable(stored)
    lines = spark.table(stored)
    dropped = []
    for batch in range(len(bounds) + 1):
        own = lines.where(F.col("batch") == batch)
        new = runs.add(own.groupBy(*_KEY).agg(F.min("doc").alias("first")))
        # With the document in the join key, a line that everyone has is spread over all tasks.
        later = own.join(new.withColumnRenamed("first", "doc"), [*_KEY, "doc"], "left_anti")
        dropped.append(cut_lineage(later.groupBy("doc", "row").agg(F.collect_list("pos").alias("_dropped"))))
    runs.close()

    cuts = reduce(DataFrame.unionAll, dropped).select(F.col("doc").alias("_doc"), F.col("row").alias("_row"), "_dropped")
    joined = documents.join(cuts, (F.col(doc_id) == F.col("_doc")) & (row == F.col("_row")), "left")
    split = joined.withColumn("_lines", _lines(F.col(text)))
    stay = F.array_except(F.sequence(F.lit(0), F.size("_lines") - 1), "_dropped")
    kept = F.array_join(F.transform(stay, lambda i: F.get("_lines", i)), "\n")
    return split.withColumns({
        text: F.when(F.col("_dropped").isNull(), F.coalesce(F.col(text), F.lit(""))).otherwise(kept),
        "n_lines": F.size("_lines").cast("bigint"),
        "n_dropped": F.coalesce(F.size("_dropped"), F.lit(0)).cast("bigint"),
    }).drop("_doc", "_row", "_dropped", "_lines")
