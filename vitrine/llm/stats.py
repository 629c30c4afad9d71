"""Counts that describe a text: words, symbols, repeated lines and passages, letter case."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from vitrine.llm.arrow import text_function
from vitrine.llm.words import mix, non_spaces, split_words, window_hashes

#: Characters of markup and tables, rare in prose.
SYMBOLS = b"#*$%&|<>"
WINDOW = 8

FIELDS = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words",
          "n_distinct_words", "n_upper", "n_digits", "n_commas", "n_marks")


def _among(characters: bytes) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(characters)] = True
    return table


_UPPER, _DIGITS = _among(bytes(range(65, 91))), _among(bytes(range(48, 58)))
_CHARACTER = np.ones(256, bool)
_CHARACTER[[32, *range(9, 14), *range(128, 192)]] = False  # white space, and bytes that only continue a character
_LINES = np.arange(256, dtype=np.uint8)
_LINES[0], _LINES[10] = 255, 0


def _own(hashes: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Hashes that are equal only within a text."""
    return mix(hashes + (text.astype(np.uint64) + np.uint64(1)) * np.uint64(0xD6E8FEB86659FD93))


def _distinct(hashes: np.ndarray, text: np.ndarray, n: int) -> np.ndarray:
    """Number of different hashes in each text."""
    if not len(hashes):
        return np.zeros(n, np.int64)
    values, where = np.unique(_own(hashes, text), return_index=True)
    return np.bincount(text[where], minlength=n)


def describe(texts: pa.Array) -> pa.Array:
    """A struct of counts, named by ``FIELDS``, for every text."""
    n = len(texts)
    words = split_words(texts, non_spaces(lower=False))
    raw = words.data  # a zero byte reads 255 here, and white space 0
    of, hashes = words.text_of(), words.hashes()

    def count(flags: np.ndarray) -> np.ndarray:
        sums = np.zeros(len(flags) + 1, np.int64)
        np.cumsum(flags, out=sums[1:])
        return sums[words.offsets[1:]] - sums[words.offsets[:-1]]

    lines = split_words(texts, _LINES)
    with_word = np.searchsorted(words.starts, lines.ends) > np.searchsorted(words.starts, lines.starts)
    line_of = lines.text_of()[with_word]
    n_lines = np.bincount(line_of, minlength=n)

    # Words in windows that occur again in the same text.
    windows = window_hashes(hashes, WINDOW)
    inside = np.flatnonzero(of[:len(windows)] == of[WINDOW - 1:][:len(windows)]) if len(windows) else np.zeros(0, int)
    keys = _own(windows[inside], of[inside])
    ordered = np.sort(keys)
    again = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    change = np.zeros(len(hashes) + WINDOW + 1, np.int64)
    if len(again):
        near = np.minimum(np.searchsorted(again, keys), len(again) - 1)
        repeated = inside[again[near] == keys]
        change[repeated] += 1
        change[repeated + WINDOW] -= 1
    covered = np.cumsum(change)[:len(hashes)] > 0

    columns = {
        "n_words": words.counts,
        "word_chars": count(_CHARACTER[raw] & (raw != 0)),
        "n_symbols": count(_among(SYMBOLS)[raw]),
        "n_lines": n_lines,
        "n_dup_lines": n_lines - _distinct(lines.hashes()[with_word], line_of, n),
        "n_repeat_words": np.bincount(of[covered], minlength=n),
        "n_distinct_words": _distinct(hashes, of, n),
        "n_upper": count(_UPPER[raw]),
        "n_digits": count(_DIGITS[raw]),
        "n_commas": count(_among(b",.;:")[raw]),
        "n_marks": count(_among(b"!?")[raw]),
    }
    return pa.StructArray.from_arrays([pa.array(columns[f], pa.int64()) for f in FIELDS], list(FIELDS))


def text_stats(text: Column) -> Column:
    """The counts of ``describe`` as a struct column; all 0 for null and empty texts."""
    returns = ",".join(f"{f}:bigint" for f in FIELDS)
    return text_function(lambda: describe, f"struct<{returns}>")(text)


def share(part: Column, whole: Column) -> Column:
    """``part / whole``, 0 where there is nothing."""
    return F.when(whole > 0, part / whole).otherwise(F.lit(0.0))
