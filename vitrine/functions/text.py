"""Column expressions for listing text. All run inside the JVM (codegen)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode letters, Unicode digits and underscore, two or more in a row.
TOKEN_PATTERN = r"[\p{L}\p{N}_]{2,}"
# A run of ASCII digits with at most one Unicode white-space character on each side.
NUMBER_PATTERN = r"(?U)\s?[0-9]+\s?"


def combined_text(designation: Column, description: Column) -> Column:
    """Title, one space, description; missing parts become empty text."""
    return F.concat(F.coalesce(designation, F.lit("")), F.lit(" "), F.coalesce(description, F.lit("")))


def remove_numbers(text: Column) -> Column:
    """Replace each digit run, with one adjoining white space per side, by one space."""
    return F.regexp_replace(text, NUMBER_PATTERN, " ")


def tokenize(text: Column) -> Column:
    """Lower-case word tokens in text order (runs of 2+ letters, digits or '_')."""
    return F.regexp_extract_all(F.lower(text), F.lit(TOKEN_PATTERN), 0)


def normalised_key(text: Column) -> Column:
    """Lower-cased text with white-space runs collapsed to one space and trimmed."""
    collapsed = F.regexp_replace(F.lower(text), r"(?U)\s+", " ")
    return F.regexp_replace(collapsed, r"^ | $", "")


def json_object(body: Column, schema: str) -> Column:
    """``body`` parsed as one JSON object of ``schema``; NULL for anything else, also for text after the object.

    Spark's parser stops after the first value, so the body is parsed inside a list and again inside an object. No text
    after its own object can continue both: a bracket that closes one breaks the other, and a comma makes a second element.
    """
    found = F.from_json(F.concat(F.lit('{"v":['), body, F.lit("]}")), f"v array<struct<{schema.replace(' ', ':', 1)}>>")["v"]
    whole = F.from_json(F.concat(F.lit('{"v":'), body, F.lit(',"end":1}')), "end int")["end"] == 1
    return F.when((F.size(found) == 1) & whole, F.get(found, 0))
