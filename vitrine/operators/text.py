"""Text operators: tokens, stems, term counts, vocabulary and TF-IDF.

Documents are ``(doc key, text)`` rows. Terms are kept as a long table
``(doc, term, n)``, or as lists in the document's own row, which need no
shuffle; the vocabulary is a table ``term, term_index, df, idf``. A small
vocabulary is sent to all tasks, a larger one is joined.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.functions import arrow_udf

from vitrine.functions.stem import french_stem, french_stem_counts
from vitrine.functions.text import tokenize
from vitrine.operators.ranking import is_small, lookup_join, with_global_rank
from vitrine.session import cut_lineage, ship_package


def document_tokens(docs: DataFrame, key: str, text_col: str = "text") -> DataFrame:
    """``key, tokens``: lower-case word tokens of each document, in order."""
    return docs.select(key, tokenize(F.col(text_col)).alias("tokens"))


def token_rows(tokens: DataFrame, key: str, tokens_col: str = "tokens", term_col: str = "term") -> DataFrame:
    """``key, term``: one row per token (empty documents vanish).

    A plain ``explode`` would have Spark look for empty lists first, and clean and split every text a second time for that.
    """
    return tokens.select(key, F.explode_outer(tokens_col).alias(term_col)).where(F.col(term_col).isNotNull())


def token_counts(tokens: DataFrame, key: str, tokens_col: str = "tokens", term_col: str = "term") -> DataFrame:
    """``key, term, n``: occurrences of each token per document (empty documents vanish)."""
    return token_rows(tokens, key, tokens_col, term_col).groupBy(key, term_col).agg(F.count(F.lit(1)).alias("n"))


def stem_table(terms: DataFrame, term_col: str = "term") -> DataFrame:
    """``token, stem`` for the distinct values of ``term_col``; each token is stemmed once."""
    distinct = terms.select(F.col(term_col).alias("token")).distinct()
    return distinct.select("token", french_stem(F.col("token")).alias("stem"))


def stemmed_counts(tokens: DataFrame, key: str) -> DataFrame:
    """``key, term, n`` of ``key, tokens`` rows, with stems as terms.

    Rows are dealt out by document alone, so what is computed per document next finds them together.
    """
    rows = token_rows(cut_lineage(tokens), key, term_col="token")  # the stems and the join both read them; texts are parsed once
    mapped = lookup_join(rows, stem_table(rows, "token"), "token")
    return mapped.select(key, F.col("stem").alias("term")).repartition(key).groupBy(key, "term").agg(F.count(F.lit(1)).alias("n"))


def fit_vocabulary(counts: DataFrame, n_docs: int) -> DataFrame:
    """``term, term_index, df, idf`` from ``(doc, term, n)`` rows over ``n_docs`` documents.

    idf = ln((1 + n_docs) / (1 + df)) + 1. term_index is the term's 0-based
    position in code point order (UTF-8 byte order is code point order).
    """
    df = counts.groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    df = df.withColumn("idf", F.log((F.lit(1.0) + F.lit(float(n_docs))) / (F.lit(1.0) + F.col("df"))) + 1.0)
    ranked = with_global_rank(df, [F.col("term")], "_pos")
    return ranked.select(
        "term", (F.col("_pos") - 1).cast("int").alias("term_index"), "df", "idf"
    )


def tfidf(counts: DataFrame, vocabulary: DataFrame, key: str) -> DataFrame:
    """``key, term_index, weight``: count * idf, L2-normalised per document.

    Terms missing from the vocabulary are dropped.
    """
    joined = lookup_join(counts, vocabulary.select("term", "term_index", "idf"), "term")
    raw = joined.select(key, "term_index", (F.col("n") * F.col("idf")).alias("_raw"))
    norm = F.sqrt(F.sum(F.col("_raw") * F.col("_raw")).over(Window.partitionBy(key)))
    return raw.select(key, "term_index", (F.col("_raw") / norm).alias("weight"))


def sparse_rows(weights: DataFrame, docs: DataFrame, key: str) -> DataFrame:
    """One row per document: ascending ``indices`` and matching ``values``; empty
    documents get empty arrays."""
    packed = weights.groupBy(key).agg(
        F.sort_array(F.collect_list(F.struct("term_index", "weight"))).alias("_pairs")
    )
    return docs.select(key).join(packed, key, "left").select(
        key,
        F.coalesce(F.col("_pairs.term_index"), F.array().cast("array<int>")).alias("indices"),
        F.coalesce(F.col("_pairs.weight"), F.array().cast("array<double>")).alias("values"),
    )


def with_stem_counts(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The rows with ``terms, counts`` in place of their text: its distinct stems and how often each occurs."""
    found = docs.withColumn("_found", french_stem_counts(tokenize(F.col(text_col))))
    return found.select(*[c for c in docs.columns if c != text_col], "_found.terms", "_found.counts")


def with_features(docs: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """The rows with ``indices, values`` in place of ``terms, counts``: count * idf, L2-normalised, by ascending index.

    Terms missing from the vocabulary are dropped.
    """
    vocabulary = cut_lineage(vocabulary.select("term", "term_index", "idf"))
    kept = [c for c in docs.columns if c not in ("terms", "counts")]
    if is_small(vocabulary):
        found = docs.withColumn("_found", _weigher(vocabulary)("terms", "counts"))
        return found.select(*kept, "_found.indices", "_found.values")
    docs = cut_lineage(docs.withColumn("_doc", F.monotonically_increasing_id()))
    pairs = docs.select("_doc", F.explode(F.arrays_zip("terms", "counts")).alias("_pair"))
    weights = tfidf(pairs.select("_doc", F.col("_pair.terms").alias("term"), F.col("_pair.counts").alias("n")), vocabulary, "_doc")
    return docs.join(sparse_rows(weights, docs, "_doc"), "_doc").select(*kept, "indices", "values")


def _weigher(vocabulary: DataFrame):
    """A function of the columns ``terms, counts`` that gives ``indices, values`` by a small vocabulary."""
    ship_package(vocabulary.sparkSession)
    sent = vocabulary.sparkSession.sparkContext.broadcast(vocabulary.orderBy("term_index").toArrow().combine_chunks())

    @arrow_udf("struct<indices: array<int>, values: array<double>>")
    def weigh(terms: pa.Array, counts: pa.Array) -> pa.Array:
        known, n = sent.value, len(terms)
        place = pc.fill_null(pc.index_in(terms.flatten(), value_set=known["term"].combine_chunks()), -1).to_numpy()
        row = np.repeat(np.arange(n), pc.list_value_length(terms).to_numpy())
        row, place, count = (x[place >= 0] for x in (row, place, counts.flatten().to_numpy()))
        order = np.argsort(row * len(known) + place)
        row, place = row[order], place[order]
        weight = count[order] * known["idf"].to_numpy()[place]
        weight /= np.sqrt(np.bincount(row, weight * weight, minlength=n))[row]
        ends = pa.array(np.searchsorted(row, np.arange(n + 1)), pa.int32())
        index = pa.array(known["term_index"].to_numpy()[place], pa.int32())
        return pa.StructArray.from_arrays(
            [pa.ListArray.from_arrays(ends, index), pa.ListArray.from_arrays(ends, pa.array(weight))], ["indices", "values"])

    return weigh
