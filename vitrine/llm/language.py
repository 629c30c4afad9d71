"""Tell the language of a text by cross-parsing.

Every language has a suffix automaton of some labelled text. A text is parsed
by it into the longest phrases that occur there: the automaton follows the
text until no stretch of the reference goes on that way, and a new phrase
begins. The language that needs the fewest phrases, weighed by what a phrase costs
in a reference of that length, explains the text best.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrine.llm.arrow import text_function
from vitrine.llm.words import letters_and_digits, text_buffers

#: Set in a transition that begins a new phrase.
_NEW = 1 << 30
#: Long texts are parsed in pieces side by side; each begins a phrase.
_PIECE = 512


def _letters() -> np.ndarray:
    table = letters_and_digits()
    table[ord("0"):ord("9") + 1] = 0
    return table


def suffix_automaton(text: bytes) -> list[dict[int, int]]:
    """Transitions of the smallest automaton that follows all substrings of ``text`` from state 0."""
    after: list[dict[int, int]] = [{}]
    shorter, length, last = [-1], [0], 0
    for c in text:
        new = len(after)
        after.append({})
        length.append(length[last] + 1)
        shorter.append(0)
        at, last = last, new
        while at >= 0 and c not in after[at]:
            after[at][c] = new
            at = shorter[at]
        if at >= 0:
            target = after[at][c]
            if length[target] > length[at] + 1:  # split off the part of the target that the shorter strings reach
                copy = len(after)
                after.append(dict(after[target]))
                length.append(length[at] + 1)
                shorter.append(shorter[target])
                shorter[target] = copy
                while at >= 0 and after[at].get(c) == target:
                    after[at][c] = copy
                    at = shorter[at]
                target = copy
            shorter[new] = target
    return after


@dataclass
class LanguageModel:
    """One transition table per language, all over the same byte classes; class 0 is everything but letters."""

    languages: list[str]
    classes: np.ndarray
    width: int
    tables: list[np.ndarray]
    phrase_bits: np.ndarray

    @classmethod
    def fit(cls, references: dict[str, bytes]) -> LanguageModel:
        letters = _letters()
        texts = {name: letters[np.frombuffer(text, np.uint8)] for name, text in sorted(references.items())}
        used = np.unique(np.concatenate([np.zeros(1, np.uint8), *texts.values()]))
        number = np.full(256, len(used), np.int64)  # letters that no reference has
        number[used] = np.arange(len(used))
        tables = []
        for text in texts.values():
            after = suffix_automaton(number[text].tolist())
            # Where a phrase can't go on, the byte begins the next one; one unknown to the language is a phrase alone.
            unknown = len(after)
            first = np.array([after[0].get(c, unknown) for c in range(len(used) + 1)], np.int32)
            table = np.tile(first | _NEW, (len(after) + 1, 1))
            table[0] = first
            for state, row in enumerate(after):
                for c, target in row.items():
                    table[state, c] = target
            tables.append(table.ravel())
        bits = np.log2([max(2, len(t)) for t in texts.values()])
        return cls(list(texts), number[letters], len(used) + 1, tables, bits)

    def costs(self, texts: pa.Array) -> np.ndarray:
        """For every text and language, the bits of all phrases, per byte of text."""
        raw, offsets = text_buffers(texts)
        codes = np.append(self.classes[raw], 0)
        sizes = np.diff(offsets)
        pieces = -(-sizes // _PIECE)
        owner = np.repeat(np.arange(len(sizes)), pieces)
        inner = np.arange(len(owner)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        start = offsets[owner] + inner * _PIECE
        length = np.minimum(_PIECE, offsets[owner + 1] - start)
        order = np.argsort(-length, kind="stable")
        owner, start, length = owner[order], start[order], length[order]
        going = np.searchsorted(-length, -np.arange(_PIECE), side="left")  # pieces longer than each step
        out = np.zeros((len(sizes), len(self.languages)))
        for k, table in enumerate(self.tables):
            state, phrases = np.zeros(len(owner), np.int32), np.ones(len(owner), np.int32)
            for step in range(_PIECE):
                n = going[step]
                if not n:
                    break
                target = table[state[:n] * self.width + codes[start[:n] + step]]
                phrases[:n] += target >> 30
                state[:n] = target & (_NEW - 1)
            out[:, k] = np.bincount(owner, phrases, len(sizes)) * self.phrase_bits[k]
        return out / np.maximum(sizes, 1)[:, None]

    def identify(self, texts: pa.Array) -> pa.Array:
        """The language of the least cost, and how much less that is than the next best, from 0 to 1."""
        costs = self.costs(texts)
        best = costs.argmin(axis=1)
        two = np.sort(np.column_stack([costs, np.full(len(costs), np.inf)]), axis=1)[:, :2]
        lead = 1 - two[:, 0] / np.maximum(two[:, 1], 1e-12)
        return pa.StructArray.from_arrays(
            [pa.array([self.languages[b] for b in best], pa.string()), pa.array(np.clip(lead, 0, 1))], ["language", "lead"])


def learn_languages(samples: DataFrame, text: str = "text", lang: str = "lang", order: Column | None = None,
                    excerpts: int = 20, excerpt_chars: int = 500) -> LanguageModel | None:
    """Fit a model on a bounded sample: from the middle of each of the first ``excerpts`` texts per language, ``excerpt_chars``.

    Texts are taken in the order of a hash, so reruns agree. Rows without text or language
    teach nothing; None if no row is left.
    """
    order = F.xxhash64(text) if order is None else order
    middle = F.substring(F.col(text), F.greatest(F.lit(1), ((F.char_length(text) - excerpt_chars) / 2).cast("int")), F.lit(excerpt_chars))
    taken = (
        samples.where(F.col(lang).isNotNull() & F.col(text).isNotNull())
        .select(F.col(lang).alias("lang"), middle.alias("text"), order.alias("order"))
        .withColumn("turn", F.row_number().over(Window.partitionBy("lang").orderBy("order", "text")))
        .where(F.col("turn") <= excerpts).orderBy("lang", "turn").select("lang", "text").collect())
    references: dict[str, bytes] = {}
    for row in taken:
        references[row.lang] = references.get(row.lang, b"") + row.text.encode() + b" "
    return LanguageModel.fit(references) if references else None


def identify_languages(documents: DataFrame, model: LanguageModel | None, text: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``lang_score``, replacing columns of these names.

    Null texts and those without a letter are ``und`` with score 0, as is everything without a model.
    """
    if model is None:
        return documents.withColumns({"lang_pred": F.lit("und"), "lang_score": F.lit(0.0)})
    shared = documents.sparkSession.sparkContext.broadcast(model)
    found = text_function(lambda: shared.value.identify, "struct<language:string,lead:double>")(F.col(text))
    lettered = F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))
    return documents.withColumn("_found", found).withColumns({
        "lang_pred": F.when(lettered, F.col("_found.language")).otherwise("und"),
        "lang_score": F.when(lettered, F.col("_found.lead")).otherwise(0.0),
    }).drop("_found")
