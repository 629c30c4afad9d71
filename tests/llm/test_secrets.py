"""All credentials here are made up."""

from __future__ import annotations

import random
import re

import odd_documents as odd

from vitrine.llm import secrets as S

PARTS = ["password", "PassWd", "token", "api_key", "APIKEY", "secret", " ", "=", ":", '"', "'", "==", "AKIA",
         "ABCDEFGHIJ0123456789", "abcdef0123456789", "deadbeef", "é", "xyz", "\n", "-", "_", "."]


def by_regex(text: bytes) -> list[tuple[int, int, int]]:
    found = []
    for number, rule in enumerate(S.BASE_RULES):
        pattern = rule.pattern.replace("{24,}", "+").encode()
        least = 24 if rule.kind == "hex" else rule.least
        found += [(m.start(), number, m.end()) for m in re.finditer(pattern, text) if len(m[rule.group]) >= least]
    return sorted(found)


def test_automaton_equals_regular_expressions():
    scanner, rng = S.SecretScanner(S.BASE_RULES), random.Random(2)
    for _ in range(3000):
        text = "".join(rng.choice(PARTS) for _ in range(rng.randrange(14))).encode()
        assert scanner.find(text) == by_regex(text), text


def test_minimal_automaton():
    first, _, sets = S.compile_automaton(["ab|ac", "a[bc]"])
    assert first[ord("a")][ord("b")] is first[ord("a")][ord("c")]
    assert sets[first[ord("a")][ord("b")][256]] == {0, 1}


def test_spans_count_code_points_and_masks_join(spark):
    key = "AKIA" + "Q" * 16
    docs = spark.createDataFrame([(f"é token = {'ab' * 12} end {key}",), ("clean",), (None,)], "text string")
    rows = S.find_secrets(docs).collect()
    assert [(s.kind, s.start, s.end) for s in rows[0].secrets] == [("assign", 2, 34), ("hex", 10, 34), ("access", 39, 59)]
    assert rows[1].secrets == rows[2].secrets == []
    assert [r.text for r in S.mask_secrets(docs).collect()] == ["é [secret] end [secret]", "clean", None]


def test_further_formats(spark):
    made_up = ["-----BEGIN RSA PRIVATE KEY-----", "ghp_" + "a1B2" * 9, "xoxb-" + "1234-" * 4 + "a", ".".join(["eyJ" + "x" * 20] * 2 + ["s" * 9])]
    docs = spark.createDataFrame([(f"< {t} >",) for t in made_up], "text string")
    assert [[s.kind for s in r.secrets] for r in S.find_secrets(docs).collect()] == [["private_key"], ["code_host"], ["chat"], ["web_token"]]


def test_odd_rows(spark):
    assert all(r.secrets == [] for r in S.find_secrets(odd.frame(spark)).collect())
    assert S.mask_secrets(odd.empty(spark)).count() == 0
