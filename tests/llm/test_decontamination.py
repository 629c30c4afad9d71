from __future__ import annotations

import random
import re

import odd_documents as odd
from pyspark.sql import functions as F

from vitrine.llm import decontamination as D

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def brute_force(text: str | None, items: list[tuple], window: int) -> tuple[int, int, list[str]]:
    words = WORD.findall(odd.lower(text or ""))
    hit, found = set(), set()
    for item, item_text in items:
        of = WORD.findall(odd.lower(item_text or ""))
        for k in range(max(1, len(of) - window + 1) if of else 0):
            part = of[k:k + window]
            for at in range(len(words) - len(part) + 1):
                if words[at:at + len(part)] == part:
                    hit |= set(range(at, at + len(part)))
                    found.add(item)
    return len(words), len(hit), sorted(found)


def found(docs, benchmark, **options):
    matches = F.col("benchmark_matches")
    return D.find_benchmark_matches(docs, benchmark, **options).select(
        "text", F.col("benchmark_n_words"), D.covered_words(matches), D.matched_items(matches)).collect()


def test_equals_brute_force_in_one_and_in_many_blocks(spark):
    rng = random.Random(4)
    say = lambda n: " ".join(rng.choice(["aa", "b", "Cc", "é9", "dd,", "- ", "e"]) for _ in range(n))
    items = [(str(k), say(rng.choice([1, 3, 5, 9, 20]))) for k in range(12)] + [("13", None), ("14", "?!")]
    items.append(("15", items[0][1]))
    benchmark = spark.createDataFrame([(int(k), t) for k, t in items], "item_id long, text string").coalesce(1)
    docs = spark.createDataFrame([(say(rng.randrange(60)),) for _ in range(60)] + [(items[4][1],), ("",), (None,)], "text string")
    for options in ({}, {"block_bytes": 40}):
        for text, *got in found(docs, benchmark, window=4, **options):
            assert tuple(got) == brute_force(text, items, 4), text


def test_matches_are_followed_to_their_end(spark):
    docs = spark.createDataFrame([("x one two three four five y one two three",)], "text string")
    benchmark = spark.createDataFrame([(1, "zero one two three four five six")], "item_id long, text string")
    row = D.find_benchmark_matches(docs, benchmark, window=3).first()
    assert sorted((m.start, m.end, m.item_start) for m in row.benchmark_matches) == [(1, 6, 1), (7, 10, 1)]


def test_odd_rows_and_empty_tables(spark):
    benchmark = spark.createDataFrame([(None, odd.PROSE), (2, None)], "item_id long, text string")
    docs = odd.frame(spark)
    kept = D.remove_contaminated(docs, benchmark)
    assert kept.columns == docs.columns
    assert {r.text for r in kept.collect()} == {None, "", " \n\t ", "word", odd.LONG, "\x00 zero \x00 bytes 😀 é"}
    assert D.remove_contaminated(docs, benchmark.limit(0)).count() == docs.count()
    assert D.remove_contaminated(odd.empty(spark), benchmark).count() == 0
