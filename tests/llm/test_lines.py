from __future__ import annotations

import random

import odd_documents as odd

from vitrine.llm import lines as L


def key(line: str) -> str:
    return odd.lower(line.strip(" \t\n\x0b\f\r"))


def brute_force(docs: list[tuple]) -> list[tuple]:
    first: dict[str, int] = {}
    for doc, text in docs:
        for line in (text or "").split("\n"):
            if doc is not None:
                first[key(line)] = min(first.get(key(line), doc), doc)
    out = []
    for doc, text in docs:
        lines = (text or "").split("\n")
        kept = [x for x in lines if doc is None or len(key(x)) < 10 or first[key(x)] == doc]
        out.append((doc, "\n".join(kept), len(lines), len(lines) - len(kept)))
    return sorted(out, key=str)


def result(df) -> list[tuple]:
    return sorted((tuple(r) for r in df.select("doc_id", "text", "n_lines", "n_dropped").collect()), key=str)


def test_equals_brute_force_through_merged_runs(spark):
    rng = random.Random(1)
    pool = [f"{'Ää Line' if k % 3 else ' a line of text'} number {k}{' ' * (k % 2)}" for k in range(40)] + ["short", "", "SHORT"]
    docs = [(k, "\n".join(rng.choice(pool) for _ in range(rng.randrange(8)))) for k in range(80)]
    docs += [docs[3], (5, "another text\nunder a used id"), (None, pool[0]), (90, None)]
    df = spark.createDataFrame(docs, "doc_id long, text string")
    assert result(L.drop_repeated_lines(df, batches=6)) == brute_force(docs)


def test_odd_rows_and_empty_table(spark):
    docs = [(r[0], r[1]) for r in odd.rows()]
    assert result(L.drop_repeated_lines(odd.frame(spark))) == brute_force(docs)
    assert L.drop_repeated_lines(odd.empty(spark)).count() == 0


def test_a_batch_meets_merged_runs(spark, monkeypatch):
    met = []

    class Runs(L.LineRuns):
        def add(self, firsts):
            met.append([len(runs) for runs in self.levels])
            return super().add(firsts)

    monkeypatch.setattr(L, "LineRuns", Runs)
    docs = [(k, f"a line of every document\nthe line number {k % 15}\nonly document {k} has this") for k in range(40)]
    assert result(L.drop_repeated_lines(spark.createDataFrame(docs, "doc_id long, text string"))) == brute_force(docs)
    assert met[-1] == [1, 1]
