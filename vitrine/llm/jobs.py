"""Corpus jobs over a folder of tables: one function of ``(spark, tables_dir)`` per job."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm import (
    centroids, decontamination, embedding_duplicate, language, lines, mixing, near_duplicate, quality_model, quality_rules,
    search, secrets, stats, toxicity, urls,
)
from vitrine.session import cut_lineage
from vitrine.sources.tables import table_path


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: how many words lie in passages of benchmark items, and a digest of those items."""
    found = decontamination.find_benchmark_matches(
        _table(spark, tables_dir, "documents").select("doc_id", "text"), _table(spark, tables_dir, "benchmark"))
    matches = F.col("benchmark_matches")
    report = found.select(
        "doc_id",
        F.col("benchmark_n_words").alias("n_words"),
        decontamination.covered_words(matches).alias("n_hit"),
        decontamination.matched_items(matches).alias("items"),
    )
    return report.select(
        "doc_id", "n_words", "n_hit",
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: how many secrets of each basic kind its text holds, and where all secrets lie."""
    found = secrets.find_secrets(_table(spark, tables_dir, "documents").select("doc_id", "text"))
    kinds = [r.kind for r in secrets.BASE_RULES]
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("bigint")
    base = F.filter("secrets", lambda s: s["kind"].isin(kinds))
    return found.select(
        "doc_id",
        *[count(kind).alias(f"n_{kind}") for kind in kinds],
        F.sha2(secrets.spans_text(base), 256).alias("base_sha256"),
        secrets.spans_text(F.col("secrets")).alias("spans"),
    )


def line_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its lines, how many of them an earlier document holds, and a digest of the text without those."""
    kept = lines.drop_repeated_lines(_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def source_mixing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its size in words, its source's size and target, and the words that the mix takes of it."""
    sized = cut_lineage(_table(spark, tables_dir, "documents").select(
        "doc_id", "source", mixing.word_count(F.col("text")).alias("size")))
    mixed = mixing.mix_sources(sized, F.col("size"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


#: Which parts of the web the corpus takes.
URL_POLICY = (
    urls.UrlRule("allow", "org", "/"),
    urls.UrlRule("block", "example.org", "/es/"),
    urls.UrlRule("block", "example.org", "/en/1"),
    urls.UrlRule("allow", "com", "/fr/"),
    urls.UrlRule("block", "com", "/de/"),
)


def url_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per page: host and path of its URL, the policy rule that fits it, and whether the page may be used."""
    judged = urls.judge_urls(_table(spark, tables_dir, "pages"), URL_POLICY)
    return judged.select("page_id", "host", "path", "rule", "verdict")


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: the counts that quality rules read, and whether it breaks a base rule or a proven cutoff."""
    measured = cut_lineage(_table(spark, tables_dir, "documents").select(
        "doc_id", "lang", stats.text_stats(F.col("text")).alias("stats")))
    good = quality_rules.labelled_good(measured, _table(spark, tables_dir, "labels"))
    cutoffs = quality_rules.choose_cutoffs(good, "stats", "lang")
    return measured.select(
        "doc_id", "stats.n_words", "stats.word_chars", "stats.n_symbols", "stats.n_dup_lines", "stats.n_repeat_words",
        quality_rules.fails_base_rules(F.col("stats")).alias("base_failed"),
        quality_rules.passes(F.col("stats"), F.col("lang"), cutoffs).alias("kept"))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: size of its shingle set, its group of near-duplicates, and whether it is the one to keep."""
    groups = near_duplicate.near_duplicate_groups(_table(spark, tables_dir, "documents"))
    return groups.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def _fold(doc_id: str, folds: int) -> Column:
    """Which of the folds a document is in, from a checksum of its id."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit("")).cast("binary")) % folds


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its language as learned from the labelled documents of four of five folds."""
    documents = _table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    held_out = _fold("doc_id", 5) == 0
    model = language.learn_languages(documents.where(~held_out))
    found = language.identify_languages(documents.select("doc_id", "text"), model)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", F.col("lang_score").alias("score"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: the probability that its text is good, learned from good and unlabelled texts of four of five folds."""
    held_out = _fold("doc_id", 5) == 0
    measured = cut_lineage(_table(spark, tables_dir, "documents").select("doc_id", stats.text_stats(F.col("text")).alias("stats")))
    model = quality_model.learn_quality(measured.where(~held_out), _table(spark, tables_dir, "labels").where(~held_out))
    score = F.col("quality_score")
    return quality_model.score_quality(measured, model).select(
        "doc_id", held_out.alias("held_out"), score.alias("score"), (score >= 0.3).cast("int").alias("predicted"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: the probability that its text is toxic, learned from the labelled texts of two of three folds."""
    documents = _table(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = _fold("doc_id", 3) == 1
    model = toxicity.learn_toxicity(documents.where(~held_out), _table(spark, tables_dir, "labels").where(~held_out))
    score = F.col("toxicity")
    return toxicity.score_toxicity(documents, model).select(
        "doc_id", held_out.alias("held_out"), score.alias("score"), (score >= 0.7).cast("int").alias("predicted"))


def centroid_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per vector: its cluster, how far it is from the centroid, and the same summed over its cluster and over all."""
    found = centroids.cluster_vectors(_table(spark, tables_dir, "embeddings"))
    inertia = {r.cluster: r.n for r in found.members.groupBy("cluster").agg(F.sum("distance").alias("n")).collect()}
    rows = [(number, inertia.get(number), sum(inertia.values()), hashlib.sha256(",".join(map(str, c)).encode()).hexdigest())
            for number, c in enumerate(found.centroids)]
    about = spark.createDataFrame(rows, "cluster int, cluster_inertia bigint, inertia bigint, centroid_sha256 string")
    return found.members.join(F.broadcast(about), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def ranked_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per benchmark item: the ten documents that its text finds best, with their scores."""
    return search.rank_documents(
        _table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark")).select("item_id", "rank", "doc_id", "score")


def embedding_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per vector: how many others point almost the same way, its group, and whether it is the one to keep."""
    groups = embedding_duplicate.embedding_groups(_table(spark, tables_dir, "embeddings"))
    return groups.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
