"""Ranked lexical search: hashed max-sketches bound every document's score, exact scoring follows where a bound allows it.

1. The index holds a sketch per document: terms are hashed to slots, and a slot keeps the highest
   number of occurrences among its terms.
2. For a block of queries, a lookup in the slots of their terms gives an upper bound of every
   document's score for every query. The documents with the highest bounds are scored exactly.
3. The last of the best scores so far is a query's threshold. Every document whose bound reaches it is
   scored exactly, so the ranking is that of a search through all texts.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrine.llm.arrow import text_function
from vitrine.llm.words import letters_and_digits, slices, split_words
from vitrine.session import cut_lineage, ship_package

SHARD_BYTES = 2 << 20
#: A peak of this many occurrences stands for any number from there on.
MOST = 255
#: Cells of the table of slots by documents that a lookup holds at a time.
CELLS = 4_000_000
#: Up to so many pairs of a document and a query are sent to all workers; more of them are shuffled with the texts.
SENT_PAIRS = 1_000_000


def _sketch(texts: pa.Array) -> pa.Array:
    """Number of terms, the slots in use (two bytes each) and the peak of each slot (one byte)."""
    words = split_words(texts, letters_and_digits())
    # Text number and the first 44 bits of the hash. Two terms that agree in these only raise a peak.
    keys = np.sort((words.text_of().astype(np.uint64) << np.uint64(44)) | (words.hashes() >> np.uint64(20)))
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)
    occurrences, slots = np.diff(np.append(first, len(keys))), keys[first] >> np.uint64(28)
    first = np.flatnonzero(np.concatenate([[True], slots[1:] != slots[:-1]])) if len(slots) else first
    peaks = np.minimum(np.maximum.reduceat(occurrences, first), MOST).astype(np.uint8) if len(first) else np.zeros(0, np.uint8)
    slots = slots[first]
    ends = np.searchsorted(slots >> np.uint64(16), np.arange(len(texts) + 1, dtype=np.uint64)).astype(np.int32)
    binary = lambda values, width: pa.Array.from_buffers(
        pa.binary(), len(texts), [None, pa.py_buffer(ends * np.int32(width)), pa.py_buffer(values.tobytes())])
    return pa.StructArray.from_arrays(
        [pa.array(words.counts, pa.int64()), binary(slots.astype(np.uint16), 2), binary(peaks, 1)], ["n_terms", "slots", "peaks"])


def index_documents(documents: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """(doc_id, n_terms, slots, peaks) for every document with a term.

    Terms are runs of ASCII letters and digits and non-ASCII characters, A-Z lower-cased; a null text has none.
    """
    sketch = text_function(lambda: _sketch, "struct<n_terms:bigint,slots:binary,peaks:binary>", SHARD_BYTES)
    return documents.select(F.col(doc_id).alias("doc_id"), sketch(F.col(text)).alias("s")).select("doc_id", "s.*").where("n_terms > 0")


class Queries:
    """The terms of a block of queries, with their numbers in a common vocabulary."""

    def __init__(self, items: list[tuple]):
        self.ids = [item for item, _ in items]
        words = split_words(pa.array([text for _, text in items], pa.string()), letters_and_digits())
        hashes = words.hashes()
        self.vocabulary = np.unique(hashes)
        pairs, self.repeats = np.unique(
            words.text_of() * max(1, len(self.vocabulary)) + np.searchsorted(self.vocabulary, hashes), return_counts=True)
        self.term = pairs % max(1, len(self.vocabulary))
        self.first = np.searchsorted(pairs // max(1, len(self.vocabulary)), np.arange(len(items) + 1))
        self.slots, self.slot = np.unique((self.vocabulary >> np.uint64(48)).astype(np.int64), return_inverse=True)

    def numbers(self, hashes: np.ndarray) -> np.ndarray:
        """Each hash's number in the vocabulary, -1 for foreign terms."""
        if not len(self.vocabulary):
            return np.full(len(hashes), -1)
        near = np.minimum(np.searchsorted(self.vocabulary, hashes), len(self.vocabulary) - 1)
        return np.where(self.vocabulary[near] == hashes, near, -1)

    def weigh(self, documents: int, terms: int, holding: dict[int, int]) -> None:
        """Take over the number of documents, of all their terms, and of the documents holding each term."""
        self.documents, self.terms = documents, terms
        rarity = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * holding.get(t, 0) + 1)))
                           for t in range(len(self.vocabulary))], np.int64)
        self.weight = self.repeats * rarity[self.term]

    def saturated(self, occurrences: np.ndarray, n_terms: np.ndarray) -> np.ndarray:
        """What occurrences count in a document of so many terms: more for every further one, but ever less."""
        length = 25 + 75 * n_terms * self.documents // self.terms
        return 1_000_000_000 * occurrences // (1000 * occurrences + 8 * length)


def _statistics(queries: Queries):
    """Documents holding each query term, by number; documents with a term under -1 and their terms under -2."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        holding, documents, terms = np.zeros(len(queries.vocabulary), np.int64), 0, 0
        for batch in batches:
            for texts in slices(batch.column(0), SHARD_BYTES):
                words = split_words(texts, letters_and_digits())
                number, text = queries.numbers(words.hashes()), words.text_of()
                known = number >= 0
                held = np.unique(text[known] * len(holding) + number[known]) % max(1, len(holding))
                holding += np.bincount(held, minlength=len(holding))
                documents, terms = documents + int((words.counts > 0).sum()), terms + int(words.counts.sum())
        some = np.flatnonzero(holding)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.append(some, [-1, -2])), pa.array(np.append(holding[some], [documents, terms]))], ["term", "n"])

    return count


def _score_bounds(queries: Queries, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Ids of some documents, and for every query (row) and document (column) what the score can be at most."""
    column = np.full(1 << 16, -1)
    column[queries.slots] = np.arange(len(queries.slots))
    at_once = max(1, CELLS // max(1, len(queries.slots)))
    for batch in batches:
        for begin in range(0, len(batch), at_once):
            part = batch.slice(begin, at_once)
            slots, peaks = (np.frombuffer(b"".join(part.column(c).to_pylist()), t) for c, t in (("slots", np.uint16), ("peaks", np.uint8)))
            used = np.array([len(p) for p in part.column("peaks").to_pylist()])
            document, asked = np.repeat(np.arange(len(part)), used), column[slots]
            document, peaks, asked = document[asked >= 0], peaks[asked >= 0].astype(np.int64), asked[asked >= 0]
            n_terms = part.column("n_terms").to_numpy()[document]
            table = np.zeros((len(queries.slots), len(part)), np.int64)
            table[asked, document] = queries.saturated(np.where(peaks == MOST, n_terms, peaks), n_terms)
            bounds = np.zeros((len(queries.ids), len(part)), np.int64)
            for item, (a, b) in enumerate(zip(queries.first, queries.first[1:])):
                for slot, weight in zip(queries.slot[queries.term[a:b]], queries.weight[a:b]):
                    bounds[item] += weight * table[slot]
            yield part.column("doc_id"), bounds


def _highest_bounds(queries: Queries, top: int):
    """Per query the documents of a task with the highest bounds."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: list[list[tuple]] = [[] for _ in queries.ids]
        for ids, bounds in _score_bounds(queries, batches):
            few = min(top, bounds.shape[1])
            highest = np.argpartition(-bounds, few - 1, axis=1)[:, :few]
            for item, columns in enumerate(highest):
                found = [(int(bounds[item, c]), ids[int(c)].as_py()) for c in columns if bounds[item, c] > 0]
                best[item] = sorted(best[item] + found, key=lambda f: -f[0])[:top]
        rows = [(item, doc, bound) for item, found in enumerate(best) for bound, doc in found]
        yield pa.RecordBatch.from_arrays(
            [pa.array([r[k] for r in rows], t) for k, t in enumerate((pa.int32(), pa.int64(), pa.int64()))], ["query", "doc_id", "bound"])

    return find


def _reaching(queries: Queries, thresholds: np.ndarray):
    """The documents that may reach the threshold of a query, each with those queries."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, bounds in _score_bounds(queries, batches):
            document, item = np.nonzero((bounds >= thresholds[:, None]).T)
            some, first = np.unique(document, return_index=True)
            lists = pa.ListArray.from_arrays(pa.array(np.append(first, len(item)), pa.int32()), pa.array(item, pa.int32()))
            yield pa.RecordBatch.from_arrays([ids.take(pa.array(some)), lists], ["doc_id", "queries"])

    return find


def _exact_scores(queries: Queries):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            begin = 0
            for texts in slices(batch.column("text"), SHARD_BYTES):
                words = split_words(texts, letters_and_digits())
                number, rows = queries.numbers(words.hashes()), []
                for k, asked in enumerate(batch.column("queries").slice(begin, len(texts)).to_pylist()):
                    held = number[words.first[k]:words.first[k + 1]]
                    occurrences = np.bincount(held[held >= 0], minlength=len(queries.vocabulary))
                    value = queries.saturated(occurrences, words.counts[k])
                    for item in asked:
                        a, b = queries.first[item], queries.first[item + 1]
                        rows.append((item, begin + k, int((queries.weight[a:b] * value[queries.term[a:b]]).sum())))
                item, row, total = np.array(rows, np.int64).reshape(-1, 3).T
                yield pa.RecordBatch.from_arrays(
                    [pa.array(item.astype(np.int32)), batch.column("doc_id").take(pa.array(row)), pa.array(total)], ["query", "doc_id", "score"])
                begin += len(texts)

    return score


def _blocks(benchmark: DataFrame, item: str, text: str, block_bytes: int) -> Iterator[Queries]:
    """The queries in blocks of bounded size, read one partition at a time."""
    joined = benchmark.groupBy(F.col(item).alias("item")).agg(F.concat_ws(" ", F.array_sort(F.collect_set(text))).alias("text"))
    block, size = [], 0
    for row in joined.toLocalIterator():
        if block and size + len(row["text"]) > block_bytes:
            yield Queries(block)
            block, size = [], 0
        block.append((row["item"], row["text"]))
        size += len(row["text"])
    if block:
        yield Queries(block)


def _ranked(scores: DataFrame, top: int, by: str) -> DataFrame:
    order = Window.partitionBy("query").orderBy(F.desc(by), F.asc_nulls_last("doc_id"))
    return scores.where(F.col(by) > 0).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)


def rank_documents(
    documents: DataFrame, items: DataFrame, text: str = "text", doc_id: str = "doc_id", item: str = "item_id", item_text: str = "text",
    top: int = 10, block_bytes: int = 1 << 20, index: DataFrame | None = None,
) -> DataFrame:
    """(item, rank, doc_id, score): the ``top`` documents with a score above 0 for every item's text as a query.

    A term counts more the rarer it is among the documents, and in short documents; all of it is
    integer arithmetic, so reruns agree to the last digit. Equal scores rank by ascending id, documents
    without an id last. Items and documents without terms have no results; rows that share an item id are one
    query. A repeated document ranks as often as it is there. ``index`` is that of the same documents, made here if not given.

    Items are searched in blocks of ``block_bytes`` of text; a worker holds one at a time.
    """
    spark = documents.sparkSession
    ship_package(spark)
    texts = documents.select(F.col(doc_id).cast("bigint").alias("doc_id"), F.col(text).alias("text"))
    index = cut_lineage(index_documents(texts)) if index is None else index
    named, results = items.select(F.col(item).alias(item)), []
    for queries in _blocks(items, item, item_text, block_bytes):
        counts = texts.select("text").mapInArrow(_statistics(queries), "term bigint, n bigint").groupBy("term").agg(F.sum("n").alias("n"))
        holding = {r.term: r.n for r in counts.collect()}
        if not holding.get(-2):
            break
        queries.weigh(holding[-1], holding[-2], holding)

        def exact(candidates: DataFrame) -> DataFrame:
            asked = cut_lineage(candidates).withColumnRenamed("doc_id", "asked_id")
            pairs = asked.agg(F.sum(1 + F.size("queries"))).first()[0] or 0
            asked = F.broadcast(asked) if pairs <= SENT_PAIRS else asked
            met = texts.join(asked, F.col("doc_id").eqNullSafe(F.col("asked_id"))).select("doc_id", "text", "queries")
            return _ranked(met.mapInArrow(_exact_scores(queries), "query int, doc_id bigint, score bigint"), top, "score")

        hopeful = _ranked(index.mapInArrow(_highest_bounds(queries, top), "query int, doc_id bigint, bound bigint"), top, "bound")
        least = exact(hopeful.groupBy("doc_id").agg(F.collect_set("query").alias("queries"))).groupBy("query").agg(
            F.count(F.lit(1)).alias("n"), F.min("score").alias("score")).where(F.col("n") >= top).collect()
        thresholds = np.ones(len(queries.ids), np.int64)
        for row in least:
            thresholds[row["query"]] = row["score"]
        reaching = index.mapInArrow(_reaching(queries, thresholds), "doc_id bigint, queries array<int>")
        reaching = reaching.groupBy("doc_id").agg(F.array_distinct(F.flatten(F.collect_list("queries"))).alias("queries"))
        names = spark.createDataFrame(list(enumerate(queries.ids)), f"query int, {item} {named.schema[0].dataType.simpleString()}")
        results.append(cut_lineage(exact(reaching).join(F.broadcast(names), "query").select(item, "rank", "doc_id", "score")))
    empty = items.select(item, F.lit(0).alias("rank"), F.lit(0).cast("bigint").alias("doc_id"), F.lit(0).cast("bigint").alias("score")).where("false")
    for found in results:
        empty = empty.union(found)
    return empty
