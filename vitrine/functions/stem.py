"""French Snowball stemmer, written from the published algorithm description
(snowballstem.org, "French stemming algorithm"), plus its pandas UDF.

Jobs stem each distinct token once, of the table or of a batch of rows, so the
Python work grows with the vocabulary, not with the text.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf
from pyspark.sql.pandas.functions import arrow_udf
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructType

from vitrine.session import ship_package

# The algorithm's vowels.
VOWELS = frozenset("aeiouyâàëéêèïîôûù")
# Letters after which a final 's' is kept in the residual step.
KEEP_WITH_S = frozenset("aiouès")

# Step 1 suffixes, grouped by the action applied.
_STEP1 = {
    "plain_r2": ("ance", "iqUe", "isme", "able", "iste", "eux",
                 "ances", "iqUes", "ismes", "ables", "istes"),
    "ator": ("atrice", "ateur", "ation", "atrices", "ateurs", "ations"),
    "logie": ("logie", "logies"),
    "usion": ("usion", "ution", "usions", "utions"),
    "ence": ("ence", "ences"),
    "ement": ("ement", "ements"),
    "ite": ("ité", "ités"),
    "if": ("if", "ive", "ifs", "ives"),
    "eaux": ("eaux",),
    "aux": ("aux",),
    "euse": ("euse", "euses"),
    "issement": ("issement", "issements"),
    "amment": ("amment",),
    "emment": ("emment",),
    "ment": ("ment", "ments"),
}
_STEP1_BY_SUFFIX = {s: group for group, suffixes in _STEP1.items() for s in suffixes}
_STEP1_ORDER = sorted(_STEP1_BY_SUFFIX, key=len, reverse=True)

# Step 2a: verb suffixes beginning with i.
_STEP2A = sorted(
    ("îmes", "ît", "îtes", "i", "ie", "ies", "ir", "ira", "irai", "iraIent", "irais", "irait",
     "iras", "irent", "irez", "iriez", "irions", "irons", "iront", "is", "issaIent", "issais",
     "issait", "issant", "issante", "issantes", "issants", "isse", "issent", "isses", "issez",
     "issiez", "issions", "issons", "it"),
    key=len, reverse=True,
)
# Step 2b: other verb suffixes.
_STEP2B_ION = ("ions",)
_STEP2B_E = ("é", "ée", "ées", "és", "èrent", "er", "era", "erai", "eraIent", "erais", "erait",
             "eras", "erez", "eriez", "erions", "erons", "eront", "ez", "iez")
_STEP2B_A = ("âmes", "ât", "âtes", "a", "ai", "aIent", "ais", "ait", "ant", "ante", "antes",
             "ants", "as", "asse", "assent", "asses", "assiez", "assions")
_STEP2B_ORDER = sorted(_STEP2B_ION + _STEP2B_E + _STEP2B_A, key=len, reverse=True)
# Step 4 residual suffixes.
_STEP4_ORDER = sorted(("ion", "ier", "ière", "Ier", "Ière", "e"), key=len, reverse=True)
# Step 5 endings whose last letter is dropped.
_UNDOUBLE = ("enn", "onn", "ett", "ell", "eill")
# Word starts that define RV as the rest of the word.
_RV_PREFIXES = ("par", "col", "tap")


def _is_vowel(ch: str) -> bool:
    return ch in VOWELS


def _prelude(word: str) -> str:
    """Mark u, i, y that act as consonants, and diaereses, with upper case / H."""
    chars = list(word)
    c = 0
    while True:
        applied = False
        for p in range(c, len(chars)):
            ch = chars[p]
            nxt = chars[p + 1] if p + 1 < len(chars) else ""
            after = chars[p + 2] if p + 2 < len(chars) else ""
            if _is_vowel(ch) and nxt == "u" and after and _is_vowel(after):
                chars[p + 1] = "U"
            elif _is_vowel(ch) and nxt == "i" and after and _is_vowel(after):
                chars[p + 1] = "I"
            elif _is_vowel(ch) and nxt == "y":
                chars[p + 1] = "Y"
            elif ch == "ë":
                chars[p:p + 1] = ["H", "e"]
            elif ch == "ï":
                chars[p:p + 1] = ["H", "i"]
            elif ch == "y" and nxt and _is_vowel(nxt):
                chars[p] = "Y"
            elif ch == "q" and nxt == "u":
                chars[p + 1] = "U"
            else:
                continue
            c = p
            applied = True
            break
        if not applied:
            return "".join(chars)


def _regions(w: str) -> tuple[int, int, int]:
    n = len(w)
    if n >= 3 and _is_vowel(w[0]) and _is_vowel(w[1]):
        rv = 3
    elif w.startswith(_RV_PREFIXES):
        rv = 3
    else:
        rv = n
        for i in range(1, n):
            if _is_vowel(w[i]):
                rv = i + 1
                break

    def after_vowel_consonant(start: int) -> int:
        i = start
        while i < n and not _is_vowel(w[i]):
            i += 1
        while i < n and _is_vowel(w[i]):
            i += 1
        return i + 1 if i < n else n

    r1 = after_vowel_consonant(0)
    r2 = after_vowel_consonant(r1)
    return rv, r1, r2


def _ends(w: str, suffixes) -> str | None:
    for s in suffixes:
        if w.endswith(s):
            return s
    return None


def _standard_suffix(w: str, rv: int, r1: int, r2: int) -> tuple[str, bool]:
    """Step 1. Returns the word and whether the step counts as having succeeded."""
    suf = _ends(w, _STEP1_ORDER)
    if suf is None:
        return w, False
    group = _STEP1_BY_SUFFIX[suf]
    s = len(w) - len(suf)
    stem = w[:s]
    if group == "plain_r2":
        return (stem, True) if s >= r2 else (w, False)
    if group == "ator":
        if s < r2:
            return w, False
        if stem.endswith("ic"):
            stem = stem[:-2] if len(stem) - 2 >= r2 else stem[:-2] + "iqU"
        return stem, True
    if group == "logie":
        return (stem + "log", True) if s >= r2 else (w, False)
    if group == "usion":
        return (stem + "u", True) if s >= r2 else (w, False)
    if group == "ence":
        return (stem + "ent", True) if s >= r2 else (w, False)
    if group == "ement":
        if s < rv:
            return w, False
        w = stem
        tail = _ends(w, ("ièr", "Ièr", "eus", "abl", "iqU", "iv"))
        if tail is not None:
            t = len(w) - len(tail)
            if tail == "iv":
                if t >= r2:
                    w = w[:t]
                    if w.endswith("at") and len(w) - 2 >= r2:
                        w = w[:-2]
            elif tail == "eus":
                if t >= r2:
                    w = w[:t]
                elif t >= r1:
                    w = w[:t] + "eux"
            elif tail in ("abl", "iqU"):
                if t >= r2:
                    w = w[:t]
            elif t >= rv:
                w = w[:t] + "i"
        return w, True
    if group == "ite":
        if s < r2:
            return w, False
        w = stem
        tail = _ends(w, ("abil", "ic", "iv"))
        if tail is not None:
            t = len(w) - len(tail)
            if tail == "abil":
                w = w[:t] if t >= r2 else w[:t] + "abl"
            elif tail == "ic":
                w = w[:t] if t >= r2 else w[:t] + "iqU"
            elif t >= r2:
                w = w[:t]
        return w, True
    if group == "if":
        if s < r2:
            return w, False
        w = stem
        if w.endswith("at") and len(w) - 2 >= r2:
            w = w[:-2]
            if w.endswith("ic"):
                w = w[:-2] if len(w) - 2 >= r2 else w[:-2] + "iqU"
        return w, True
    if group == "eaux":
        return stem + "eau", True
    if group == "aux":
        return (stem + "al", True) if s >= r1 else (w, False)
    if group == "euse":
        if s >= r2:
            return stem, True
        if s >= r1:
            return stem + "eux", True
        return w, False
    if group == "issement":
        if s >= r1 and s >= 1 and not _is_vowel(w[s - 1]):
            return stem, True
        return w, False
    if group == "amment":
        return (stem + "ant" if s >= rv else w), False
    if group == "emment":
        return (stem + "ent" if s >= rv else w), False
    # ment, ments: deleted after a vowel in RV; step 2 runs either way
    if s >= 1 and _is_vowel(w[s - 1]) and s - 1 >= rv:
        return stem, False
    return w, False


def _i_verb_suffix(w: str, rv: int) -> tuple[str, bool]:
    for suf in _STEP2A:
        s = len(w) - len(suf)
        if s >= rv and w.endswith(suf):
            if s - 1 >= rv and w[s - 1] != "H" and not _is_vowel(w[s - 1]):
                return w[:s], True
            return w, False
    return w, False


def _verb_suffix(w: str, rv: int, r2: int) -> tuple[str, bool]:
    for suf in _STEP2B_ORDER:
        s = len(w) - len(suf)
        if s >= rv and w.endswith(suf):
            if suf in _STEP2B_ION:
                return (w[:s], True) if s >= r2 else (w, False)
            w = w[:s]
            if suf in _STEP2B_A and w.endswith("e") and len(w) - 1 >= rv:
                w = w[:-1]
            return w, True
    return w, False


def _residual_suffix(w: str, rv: int, r2: int) -> str:
    if w.endswith("s") and len(w) >= 2:
        before = w[:-1]
        if before.endswith("Hi") or before[-1] not in KEEP_WITH_S:
            w = before
    for suf in _STEP4_ORDER:
        s = len(w) - len(suf)
        if s >= rv and w.endswith(suf):
            if suf == "ion":
                if s >= r2 and s - 1 >= rv and w[s - 1] in "st":
                    return w[:s]
                return w
            if suf == "e":
                return w[:s]
            return w[:s] + "i"
    return w


def _un_double(w: str) -> str:
    return w[:-1] if w.endswith(_UNDOUBLE) else w


def _un_accent(w: str) -> str:
    i = len(w)
    while i > 0 and not _is_vowel(w[i - 1]):
        i -= 1
    if i < len(w) and i > 0 and w[i - 1] in "éè":
        return w[: i - 1] + "e" + w[i:]
    return w


def _postlude(w: str) -> str:
    out = []
    i = 0
    while i < len(w):
        ch = w[i]
        if ch == "I":
            out.append("i")
        elif ch == "U":
            out.append("u")
        elif ch == "Y":
            out.append("y")
        elif ch == "H":
            nxt = w[i + 1] if i + 1 < len(w) else ""
            if nxt == "e":
                out.append("ë")
                i += 1
            elif nxt == "i":
                out.append("ï")
                i += 1
        else:
            out.append(ch)
        i += 1
    return "".join(out)


@lru_cache(maxsize=1 << 17)
def stem_word(word: str) -> str:
    """Stem one lower-case word with the French Snowball rules. Frequent words are remembered."""
    w = _prelude(word)
    rv, r1, r2 = _regions(w)
    w, done = _standard_suffix(w, rv, r1, r2)
    if not done:
        w, done = _i_verb_suffix(w, rv)
    if not done:
        w, done = _verb_suffix(w, rv, r2)
    if done:
        if w.endswith("Y"):
            w = w[:-1] + "i"
        elif w.endswith("ç"):
            w = w[:-1] + "c"
    else:
        w = _residual_suffix(w, rv, r2)
    w = _un_double(w)
    w = _un_accent(w)
    return _postlude(w)


@pandas_udf(StringType())
def _stem_udf(words: pd.Series) -> pd.Series:
    return words.map(stem_word, na_action="ignore")


def french_stem(token: Column) -> Column:
    """Column form of :func:`stem_word`. Apply it to distinct tokens and join back."""
    ship_package()
    return _stem_udf(token)


@arrow_udf(StructType().add("terms", ArrayType(StringType())).add("counts", ArrayType(IntegerType())))
def _stem_counts_udf(tokens: pa.Array) -> pa.Array:
    n, lengths = len(tokens), pc.fill_null(pc.list_value_length(tokens), 0).to_numpy(zero_copy_only=False)
    words = tokens.flatten().dictionary_encode()
    stems = pa.array([stem_word(w) for w in words.dictionary.to_pylist()], pa.string()).dictionary_encode()
    found = stems.indices.to_numpy()[words.indices.to_numpy()]
    size = max(1, len(stems.dictionary))
    pairs, counts = np.unique(np.repeat(np.arange(n), lengths) * size + found, return_counts=True)
    ends = pa.array(np.searchsorted(pairs, np.arange(n + 1) * size), pa.int32())
    terms = stems.dictionary.take(pa.array(pairs % size))
    return pa.StructArray.from_arrays(
        [pa.ListArray.from_arrays(ends, terms), pa.ListArray.from_arrays(ends, pa.array(counts, pa.int32()))], ["terms", "counts"])


def french_stem_counts(tokens: Column) -> Column:
    """``terms, counts``: the distinct stems of a list of tokens, and how many tokens have each."""
    ship_package()
    return _stem_counts_udf(tokens)
