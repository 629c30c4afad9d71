"""Documents with everything that may go wrong in a table, made up for the tests."""

from __future__ import annotations

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, start long, items string, size string"

WORDS = "the old mill by the river ground corn for every farm along the valley until the flood of that winter".split()
PROSE = " ".join(WORDS)
LONG = " ".join(f"{w}{i % 97}" for i in range(3000) for w in ("stone", "Bridge", "über", "naïve"))


def rows() -> list[tuple]:
    """Null and empty texts, white space only, one word, repeats, ties, a very long text; columns with clashing names."""
    texts = [None, "", " \n\t ", "word", PROSE, PROSE, PROSE + ".", LONG, "\n".join([PROSE] * 3), "\x00 zero \x00 bytes 😀 é", PROSE.upper()]
    found = [(i, t, "en" if i % 2 else None, None if i % 5 == 0 else f"s{i % 3}", 0, i, "x", "big") for i, t in enumerate(texts)]
    return [*found, found[4], found[1], (None, PROSE, None, None, None, None, None, None), (None, None, "en", "s1", 0, 0, "", "")]


def frame(spark):
    return spark.createDataFrame(rows(), SCHEMA)


def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def lower(text: str) -> str:
    """A-Z to a-z, nothing else."""
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text)
