"""Text jobs over the catalogue: cleaning, tokens, stems, vocabulary and TF-IDF.

Documents are the distinct catalogue rows; the document text is the title,
one space and the description.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrine.functions.html import strip_html as strip_html_col
from vitrine.functions.stem import french_stem
from vitrine.functions.text import combined_text, normalised_key, remove_numbers as remove_numbers_col, tokenize
from vitrine.operators import catalogue as cat
from vitrine.operators import text as tx
from vitrine.operators.ranking import lookup_join
from vitrine.plans.dataset import create_split_dataset
from vitrine.session import cut_lineage, new_output_path
from vitrine.sources.tables import Tables, table_path
from vitrine.sources.vocabulary import (
    read_vocabulary_json,
    read_vocabulary_table,
    write_vocabulary_json,
    write_vocabulary_table,
)


def _documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    listings = cat.distinct_listings(Tables(spark, tables_dir).catalogue)
    return listings.select("row_id", combined_text(F.col("designation"), F.col("description")).alias("text"))


def strip_html(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visible text of titles and descriptions, entities decoded; NULL stays NULL."""
    listings = cat.distinct_listings(Tables(spark, tables_dir).catalogue)
    return listings.select(
        "row_id",
        strip_html_col(F.col("designation")).alias("designation"),
        strip_html_col(F.col("description")).alias("description"),
    )


def remove_numbers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Combined text with digit runs (and one adjoining white space per side) replaced by a space."""
    docs = _documents(spark, tables_dir)
    return docs.select("row_id", remove_numbers_col(F.col("text")).alias("text"))


def tokenize_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lower-case word tokens of each listing's combined text, in order."""
    return tx.document_tokens(_documents(spark, tables_dir), "row_id")


TOKENIZE_TEXT_SQL = r"""
SELECT DISTINCT row_id,
  regexp_extract_all(lower(coalesce(designation, '') || ' ' || coalesce(description, '')), '[\p{L}\p{N}_]{2,}') AS tokens
FROM catalogue
"""


def _token_counts(documents: DataFrame) -> DataFrame:
    return tx.token_counts(tx.document_tokens(documents, "row_id"), "row_id")


def stem_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct token with its French Snowball stem and document frequency."""
    counts = _token_counts(_documents(spark, tables_dir))
    n_docs = counts.groupBy(F.col("term").alias("token")).agg(F.count(F.lit(1)).alias("n_docs"))
    return n_docs.select("token", french_stem(F.col("token")).alias("stem"), "n_docs")


def term_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stemmed term counts per listing (the bag-of-words view)."""
    return tx.stemmed_counts(tx.document_tokens(_documents(spark, tables_dir), "row_id"), "row_id").select("row_id", "term", "n")


def fit_vocabulary_idf(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vocabulary of raw tokens over all distinct listings with df and smoothed idf."""
    docs = _documents(spark, tables_dir)
    return tx.fit_vocabulary(_token_counts(docs), docs.count())


DOC_TERMS_CTE = r"""
docs AS (SELECT DISTINCT row_id, coalesce(designation, '') || ' ' || coalesce(description, '') AS text FROM catalogue),
toks AS (SELECT row_id, unnest(regexp_extract_all(lower(text), '[\p{L}\p{N}_]{2,}')) AS term FROM docs),
tf AS (SELECT row_id, term, count(*) AS n FROM toks GROUP BY 1, 2),
vocab AS (
  SELECT term, (row_number() OVER (ORDER BY term) - 1)::INTEGER AS term_index, count(*) AS df,
         ln((1 + (SELECT count(*) FROM docs)) / (1 + count(*))) + 1 AS idf
  FROM tf GROUP BY term)
"""

FIT_VOCABULARY_IDF_SQL = f"WITH {DOC_TERMS_CTE} SELECT term, term_index, df, idf FROM vocab"

TFIDF_VECTORS_SQL = f"""
WITH {DOC_TERMS_CTE},
raw AS (SELECT tf.row_id, v.term_index, tf.n * v.idf AS w FROM tf JOIN vocab v USING (term))
SELECT row_id, term_index, w / sqrt(sum(w * w) OVER (PARTITION BY row_id)) AS weight FROM raw
"""


def _tfidf(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    docs = _documents(spark, tables_dir)
    counts = cut_lineage(_token_counts(docs))
    vocab = tx.fit_vocabulary(counts, docs.count())
    return tx.tfidf(counts, vocab, "row_id"), vocab, docs


def tfidf_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per listing and term: count * idf, L2-normalised."""
    weights, _, _ = _tfidf(spark, tables_dir)
    return weights


def sparse_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One sparse TF-IDF row per listing with ascending indices; empty listings kept."""
    weights, vocab, docs = _tfidf(spark, tables_dir)
    size = vocab.count()
    rows = tx.sparse_rows(weights, docs, "row_id")
    return rows.select("row_id", F.lit(size).cast("int").alias("size"), "indices", "values")


def cleaned_documents(rows: DataFrame) -> DataFrame:
    """The rows with ``text`` in place of title and description: HTML stripped per field, fields combined, numbers removed."""
    text = combined_text(strip_html_col(F.col("designation")), strip_html_col(F.col("description")))
    return rows.select(*[c for c in rows.columns if c not in ("designation", "description")], remove_numbers_col(text).alias("text"))


def cleaned_terms(rows: DataFrame) -> DataFrame:
    """The rows with the stemmed terms of their cleaned text in place of title and description, stored for any number of uses."""
    return cut_lineage(tx.with_stem_counts(cleaned_documents(rows)))


def train_vocabulary(documents: DataFrame, train_value: str = "train") -> DataFrame:
    """``term, term_index, df, idf`` of the train rows among :func:`cleaned_terms` with their split."""
    train = documents.where(F.col("split") == train_value)
    return cut_lineage(tx.fit_vocabulary(train.select(F.explode("terms").alias("term")), train.count()))


def fit_text_features(split_rows: DataFrame, train_value: str = "train") -> tuple[DataFrame, DataFrame]:
    """Fit stemmed TF-IDF on the train rows and transform every row.

    Returns ``(features, vocabulary)`` with features ``row_id, split, indices,
    values`` (one row per input row) and vocabulary ``term, term_index, df, idf``.
    """
    documents = cleaned_terms(split_rows.select("row_id", "split", "designation", "description"))
    vocab = train_vocabulary(documents, train_value)
    return tx.with_features(documents, vocab), vocab


def transform_text_features(rows: DataFrame, vocabulary: DataFrame, key: str = "row_id") -> DataFrame:
    """Featurise ``key, designation, description`` rows with a saved vocabulary."""
    return tx.with_features(tx.with_stem_counts(cleaned_documents(rows.select(key, "designation", "description"))), vocabulary)


def text_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full text feature job on the split table; saves the train-fitted vocabulary."""
    split_rows = create_split_dataset(spark, tables_dir)
    features, vocab = fit_text_features(split_rows)
    write_vocabulary_table(vocab, new_output_path(spark, "text-vocabulary"))
    return features


def column_features(table: DataFrame, key: str, columns: list[str]) -> tuple[DataFrame, DataFrame]:
    """``(features, vocabulary)`` of a caller's own table: its text columns cleaned one by one and joined by a space.

    Features are ``key, indices, values``, one row per table row; the vocabulary is fitted on all rows.
    """
    clean = [F.coalesce(remove_numbers_col(strip_html_col(F.col(c))), F.lit("")) for c in columns]
    docs = table.select(F.col(key).alias("row_id"), F.concat_ws(" ", *clean).alias("text"))
    counts = cut_lineage(tx.stemmed_counts(tx.document_tokens(docs, "row_id"), "row_id"))
    vocab = cut_lineage(tx.fit_vocabulary(counts, table.count()))
    features = tx.sparse_rows(tx.tfidf(counts, vocab, "row_id"), docs, "row_id")
    return features.withColumnRenamed("row_id", key), vocab


def text_features_any_columns(spark: SparkSession, tables_dir: str, table: str = "pages", key: str = "page_id",
                              columns: tuple[str, ...] = ("url", "html")) -> DataFrame:
    """Text features of any table's columns; saves the vocabulary with its idf for later use."""
    features, vocab = column_features(spark.read.parquet(table_path(tables_dir, table)), key, list(columns))
    write_vocabulary_table(vocab, new_output_path(spark, f"{table}-vocabulary"))
    return features


def vocabulary_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the vocabulary as a table and as two JSON documents, then restore it."""
    vocab = fit_vocabulary_idf(spark, tables_dir)
    base = new_output_path(spark, "vocabulary")
    write_vocabulary_table(vocab, f"{base}/table")
    write_vocabulary_json(vocab, f"{base}/term_index.json", f"{base}/idf.json")
    restored = read_vocabulary_json(spark, f"{base}/term_index.json", f"{base}/idf.json")
    table = read_vocabulary_table(spark, f"{base}/table").select("term", "df")
    return restored.join(table, "term").select("term", "term_index", "df", "idf")


def category_top_terms(spark: SparkSession, tables_dir: str, top: int = 10) -> DataFrame:
    """Ten terms with the highest mean TF-IDF weight per category.

    Sums are aggregated per (category, term) with map-side combining; the
    ``row_number() <= top`` filter lets Spark keep only a per-task top list
    before the shuffle (window group limit).
    """
    t = Tables(spark, tables_dir)
    weights, vocab, _ = _tfidf(spark, tables_dir)
    labelled = cat.resolved_labels(t.product_labels, t.category_codes).select("row_id", "prdtypecode")
    listings = cat.distinct_listings(t.catalogue).select("row_id").join(labelled, "row_id")
    sizes = listings.groupBy("prdtypecode").agg(F.count(F.lit(1)).alias("_n"))
    sums = (
        weights.join(listings, "row_id")
        .groupBy("prdtypecode", "term_index")
        .agg(F.sum("weight").alias("_sum"))
        .join(F.broadcast(sizes), "prdtypecode")  # one row per category
        .withColumn("mean_weight", F.col("_sum") / F.col("_n"))
    )
    w = Window.partitionBy("prdtypecode").orderBy(F.col("mean_weight").desc(), F.col("term_index"))
    ranked = sums.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top)
    return ranked.join(vocab.select("term_index", "term"), "term_index").select(
        F.col("prdtypecode").alias("category_id"), F.col("rank").cast("int").alias("rank"), "term", "mean_weight"
    )


def duplicate_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Different products listed with the same normalised title and description."""
    listings = cat.distinct_listings(Tables(spark, tables_dir).catalogue)
    pairs = listings.select(
        normalised_key(combined_text(F.col("designation"), F.col("description"))).alias("group_key"),
        "productid",
    ).where(F.col("productid").isNotNull()).distinct()
    groups = (
        pairs.groupBy("group_key")
        .agg(F.count(F.lit(1)).alias("group_size"), F.min("productid").alias("first_productid"))
        .where(F.col("group_size") > 1)
    )
    return lookup_join(pairs, groups, "group_key").select("group_key", "productid", "group_size", "first_productid")


DUPLICATE_LISTINGS_SQL = r"""
WITH p AS (
  SELECT DISTINCT trim(regexp_replace(lower(coalesce(designation, '') || ' ' || coalesce(description, '')),
                                      '[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')) AS group_key, productid
  FROM (SELECT DISTINCT * FROM catalogue) WHERE productid IS NOT NULL),
g AS (SELECT group_key, count(*) AS group_size, min(productid) AS first_productid FROM p GROUP BY 1 HAVING count(*) > 1)
SELECT p.group_key, p.productid, g.group_size, g.first_productid FROM p JOIN g USING (group_key)
"""


def vocabulary_size_estimate(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of the distinct token count, with the exact document count."""
    docs = _documents(spark, tables_dir)
    tokens = docs.select(F.explode(tokenize(F.col("text"))).alias("token"))
    n_docs = docs.count()
    return tokens.agg(F.approx_count_distinct("token", rsd).cast("double").alias("distinct_tokens")).select(
        F.lit(n_docs).cast("long").alias("documents"), "distinct_tokens"
    )

CATEGORY_TOP_TERMS_SQL = f"""WITH {DOC_TERMS_CTE},
raw AS (SELECT tf.row_id, v.term, tf.n * v.idf AS w FROM tf JOIN vocab v USING (term)),
wt AS (SELECT row_id, term, w / sqrt(sum(w * w) OVER (PARTITION BY row_id)) AS weight FROM raw),
labels1 AS (SELECT row_id, min(prdtypecode) AS prdtypecode FROM product_labels
            WHERE prdtypecode IS NOT NULL GROUP BY row_id HAVING count(DISTINCT prdtypecode) = 1),
lst AS (SELECT DISTINCT c.row_id, l.prdtypecode FROM catalogue c JOIN labels1 l USING (row_id)
        WHERE l.prdtypecode IN (SELECT category_id FROM category_codes)),
sizes AS (SELECT prdtypecode, count(*) AS n FROM lst GROUP BY 1),
sums AS (SELECT lst.prdtypecode, wt.term, sum(weight) AS s FROM wt JOIN lst USING (row_id) GROUP BY 1, 2),
rk AS (SELECT sums.prdtypecode, term, s / n AS mean_weight,
              row_number() OVER (PARTITION BY sums.prdtypecode ORDER BY s / n DESC, term) AS rank
       FROM sums JOIN sizes USING (prdtypecode))
SELECT prdtypecode AS category_id, CAST(rank AS INTEGER) AS rank, term, mean_weight FROM rk WHERE rank <= 10"""
