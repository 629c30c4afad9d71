"""Find benchmark passages in training documents with suffix arrays.

Every task holds a shard of the documents and builds a word-level suffix array
over it: the start positions of all word sequences, sorted by the words that
follow. Each suffix of each benchmark item is binary-searched in that array,
which gives every place where it occurs, and each hit is then followed word by
word to its longest verbatim match. The documents are never shuffled; only the
benchmark travels, in blocks of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.llm.arrow import text_function
from vitrine.llm.words import letters_and_digits, split_words
from vitrine.session import cut_lineage

_MATCH = "struct<start:bigint,end:bigint,item_start:bigint,items:array<string>>"
_FOUND = f"struct<n_words:bigint,matches:array<{_MATCH}>>"
_FOUND_ARROW = pa.struct([
    ("n_words", pa.int64()),
    ("matches", pa.list_(pa.struct([
        ("start", pa.int64()), ("end", pa.int64()), ("item_start", pa.int64()), ("items", pa.list_(pa.string())),
    ]))),
])


class BenchmarkBlock:
    """Search form of some benchmark items: their words as small numbers, and one row per suffix to look up.

    Items with the same words are looked up once and reported under all their ids.
    """

    def __init__(self, items: list[tuple[str | None, str]], window: int):
        words = split_words(pa.array([text for _, text in items], pa.string()), letters_and_digits())
        hashes = words.hashes()
        ids: dict[bytes, list[str | None]] = {}
        for k, (item, _) in enumerate(items):
            if words.counts[k]:
                ids.setdefault(hashes[words.first[k]:words.first[k + 1]].tobytes(), []).append(item)
        self.ids = list(ids.values())
        self.vocabulary = np.unique(hashes)
        self.bits = max(1, int(len(self.vocabulary)).bit_length())
        self.packed = min(63 // self.bits, window)
        numbers, owner, start, length = [], [], [], []
        at = 0
        for k, content in enumerate(ids):
            n = len(content) // 8
            numbers += [np.searchsorted(self.vocabulary, np.frombuffer(content, np.uint64)) + 1, [-1]]
            firsts = np.arange(max(1, n - window + 1))
            start.append(at + firsts)
            owner.append(np.full(len(firsts), k))
            length.append(np.full(len(firsts), min(n, window)))
            at += n + 1
        pad = np.full(window + self.packed, -1)
        self.numbers = np.concatenate([*numbers, pad]).astype(np.int64)
        self.item_at = np.cumsum([0, *(len(c) // 8 + 1 for c in ids)])
        join = lambda parts: np.concatenate(parts) if parts else np.zeros(0, np.int64)
        self.start, self.owner, self.length = join(start), join(owner), join(length)
        self.shortest = min([*self.length, self.packed])
        known = np.minimum(self.length, self.packed)
        self.low = np.zeros(len(self.start), np.int64)
        for k in range(self.packed):
            word = np.where(k < known, self.numbers[self.start + k], 0)
            self.low = (self.low << self.bits) | word
        self.high = self.low | ((np.int64(1) << (self.bits * (self.packed - known))) - 1)

    def search(self, texts: pa.Array) -> pa.Array:
        """Word count and longest verbatim matches of every text."""
        words = split_words(texts, letters_and_digits())
        hashes, n = words.hashes(), len(texts)
        if not len(self.start) or not len(hashes):
            return _found(words.counts, [None] * n)
        near = np.minimum(np.searchsorted(self.vocabulary, hashes), len(self.vocabulary) - 1)
        # One 0 after each text, so that no match runs into the next text.
        first = words.first + np.arange(n + 1)
        numbers = np.zeros(first[-1] + len(self.numbers) + 1, np.int64)
        numbers[np.arange(len(hashes)) + words.text_of()] = np.where(self.vocabulary[near] == hashes, near + 1, 0)

        # The suffix array. A suffix that begins with words foreign to the block matches nothing and is left out.
        suffixes = np.flatnonzero(numbers)
        for k in range(1, self.shortest):
            suffixes = suffixes[numbers[suffixes + k] != 0]
        keys = np.zeros(len(suffixes), np.int64)
        for k in range(self.packed):
            keys = (keys << self.bits) | numbers[suffixes + k]
        order = np.argsort(keys)
        suffixes, keys = suffixes[order], keys[order]

        lo, hi = np.searchsorted(keys, self.low, "left"), np.searchsorted(keys, self.high, "right")
        found = hi - lo
        query = np.repeat(np.arange(len(found)), found)
        at = suffixes[np.arange(len(query)) + np.repeat(lo - np.cumsum(found) + found, found)]
        for k in range(self.packed, int(self.length.max())):
            same = (k >= self.length[query]) | (numbers[at + k] == self.numbers[self.start[query] + k])
            query, at = query[same], at[same]

        # Of matches that continue one another, only the first stays, followed to its end.
        start = self.start[query]
        fresh = (start == self.item_at[self.owner[query]]) | (at == 0) | (numbers[at - 1] != self.numbers[start - 1])
        query, at, start = query[fresh], at[fresh], start[fresh]
        length = self.length[query]
        going = np.arange(len(query))
        while len(going):
            going = going[numbers[at[going] + length[going]] == self.numbers[start[going] + length[going]]]
            length[going] += 1
        text = np.searchsorted(first, at, side="right") - 1
        matches: list[list[dict] | None] = [None] * n
        for t, s, e, o, i in zip(text.tolist(), (at - first[text]).tolist(), (at - first[text] + length).tolist(),
                                 self.owner[query].tolist(), (start - self.item_at[self.owner[query]]).tolist()):
            if matches[t] is None:
                matches[t] = []
            matches[t].append({"start": s, "end": e, "item_start": i, "items": self.ids[o]})
        return _found(words.counts, matches)


def _found(counts: np.ndarray, matches: list[list[dict] | None]) -> pa.Array:
    lists = pa.array([m or [] for m in matches], _FOUND_ARROW.field("matches").type)
    return pa.StructArray.from_arrays([pa.array(counts, pa.int64()), lists], fields=list(_FOUND_ARROW))


def _blocks(benchmark: DataFrame, item: str, text: str, block_bytes: int) -> Iterator[list[tuple[str | None, str]]]:
    """The items in blocks of bounded size, read one partition at a time; one empty block if there are none."""
    block, size, any_block = [], 0, False
    for row in benchmark.select(F.col(item).cast("string"), F.coalesce(F.col(text), F.lit(""))).toLocalIterator():
        if block and size + len(row[1]) > block_bytes:
            yield block
            block, size, any_block = [], 0, True
        block.append((row[0], row[1]))
        size += len(row[1])
    if block or not any_block:
        yield block


def find_benchmark_matches(
    documents: DataFrame,
    benchmark: DataFrame,
    text: str = "text",
    item: str = "item_id",
    item_text: str = "text",
    window: int = 10,
    block_bytes: int = 16 << 20,
    shard_bytes: int = 4 << 20,
) -> DataFrame:
    """Add ``benchmark_matches`` and ``benchmark_n_words`` to the documents.

    Words are runs of ASCII letters and digits and non-ASCII characters, with
    A-Z lower-cased. A match is a verbatim run of at least ``window`` words of an
    item, or the whole of a shorter item, as long as it goes on in both texts:
    first word and end in the document, first word in the item, ids of all items
    with those words. Null and empty texts have no words and match nothing; a
    null item id counts as an item without a name. Rows are kept as they are,
    repeated ones included, and other columns do not matter. An existing column
    of either new name is replaced.

    A benchmark larger than ``block_bytes`` is searched block by block, with a
    checkpoint between the passes, so a worker holds one block at a time.
    """
    spark = documents.sparkSession
    parts = []
    for k, items in enumerate(_blocks(benchmark, item, item_text, block_bytes)):
        block = spark.sparkContext.broadcast(BenchmarkBlock(items, window))
        search = text_function(lambda block=block: block.value.search, _FOUND, shard_bytes)
        if k:
            documents = cut_lineage(documents)
        parts.append(f"_found_{k}")
        documents = documents.withColumn(parts[-1], search(F.col(text)))
    return documents.withColumns({
        "benchmark_matches": F.concat(*[F.col(p)["matches"] for p in parts]),
        "benchmark_n_words": F.col(parts[0])["n_words"],
    }).drop(*parts)


def covered_words(matches: Column) -> Column:
    """How many words the matches cover, each word once."""
    spans = F.array_sort(F.transform(matches, lambda m: F.struct(m["start"].alias("start"), m["end"].alias("end"))))
    none = F.struct(F.lit(0).cast("bigint").alias("end"), F.lit(0).cast("bigint").alias("n"))
    return F.aggregate(
        spans, none,
        lambda seen, m: F.struct(
            F.greatest(seen["end"], m["end"]).alias("end"),
            (seen["n"] + F.greatest(F.lit(0), m["end"] - F.greatest(seen["end"], m["start"]))).alias("n"),
        ),
        lambda seen: seen["n"],
    )


def matched_items(matches: Column) -> Column:
    """Ids of the items that occur, each once, sorted as strings."""
    return F.array_sort(F.array_distinct(F.flatten(F.transform(matches, lambda m: m["items"]))))


def remove_contaminated(documents: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """The documents without a benchmark match, with their own columns; options as in the search."""
    found = find_benchmark_matches(documents, benchmark, **options)
    return found.where(F.size("benchmark_matches") == 0).select(*documents.columns)
