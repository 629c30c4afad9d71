"""Find credentials in texts with one deterministic automaton for all rules.

The rules' regular expressions are joined into one nondeterministic automaton,
made deterministic by subset construction and minimised. The result is one
transition array per state. Each text is read once, from its last byte to its
first, by the automaton of the reversed rules: it tells at every byte which
rules have a match that begins there. Only those few places are then followed
forward to the end of their longest match.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from dataclasses import dataclass
from itertools import accumulate
from operator import getitem, itemgetter
from re import _constants as sre
from re import _parser as regex_parser

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.llm.arrow import text_function
from vitrine.llm.words import text_buffers


@dataclass(frozen=True)
class SecretRule:
    """A kind of secret. A match counts if group ``group`` of it has at least ``least`` bytes."""

    kind: str
    pattern: str
    least: int = 0
    group: int = 0


#: Assigned values, cloud access keys and long hexadecimal strings.
BASE_RULES = (
    SecretRule("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 6, 2),
    SecretRule("access", r"AKIA[A-Z0-9]+", 20),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)

#: Formats with a fixed mark of their own: private keys, code-hosting and chat tokens, signed web tokens.
FORMAT_RULES = (
    SecretRule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    SecretRule("code_host", r"gh[opsu]_[A-Za-z0-9]+", 40),
    SecretRule("chat", r"xox[abprs]-[A-Za-z0-9-]+", 20),
    SecretRule("web_token", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+", 40),
)


class _Nfa:
    """States with byte-set edges and free edges, built from parsed regular expressions."""

    def __init__(self):
        self.edges: list[list[tuple[frozenset[int], int]]] = []
        self.free: list[list[int]] = []

    def state(self) -> int:
        self.edges.append([])
        self.free.append([])
        return len(self.edges) - 1

    def add(self, parsed: Iterable, start: int, fold: bool, backward: bool) -> int:
        """Append what ``parsed`` matches after ``start``; the state where it ends."""
        items = list(parsed)
        for op, value in reversed(items) if backward else items:
            if op is sre.SUBPATTERN:
                _, on, _, inner = value
                start = self.add(inner, start, fold or bool(on & re.IGNORECASE), backward)
            elif op is sre.BRANCH:
                end = self.state()
                for branch in value[1]:
                    self.free[self.add(branch, start, fold, backward)].append(end)
                start = end
            elif op is sre.MAX_REPEAT:
                least, most, inner = value
                for _ in range(least):
                    start = self.add(inner, start, fold, backward)
                if most is sre.MAXREPEAT:
                    loop = self.state()
                    self.free[start].append(loop)
                    self.free[self.add(inner, loop, fold, backward)].append(loop)
                    start = loop
                else:
                    end = self.state()
                    self.free[start].append(end)
                    for _ in range(most - least):
                        start = self.add(inner, start, fold, backward)
                        self.free[start].append(end)
                    start = end
            else:
                end = self.state()
                self.edges[start].append((_bytes(op, value, fold), end))
                start = end
        return start

    def closure(self, states: Iterable[int]) -> frozenset[int]:
        seen, todo = set(), list(states)
        while todo:
            if (s := todo.pop()) not in seen:
                seen.add(s)
                todo += self.free[s]
        return frozenset(seen)


def _bytes(op, value, fold: bool) -> frozenset[int]:
    """The bytes that a single-character item of a parsed expression accepts."""
    if op is sre.IN:
        found = frozenset().union(*(_bytes(o, v, fold) for o, v in value))
    elif op is sre.RANGE:
        found = frozenset(range(value[0], value[1] + 1))
    elif op is sre.LITERAL:
        found = frozenset([value])
    else:
        raise ValueError(f"rules are built from literals, sets, groups, choices and repeats, not {op}")
    return found | {ord(chr(b).swapcase()) for b in found if b < 128} if fold else found


def compile_automaton(patterns: list[str], backward: bool = False) -> tuple[list, list | None, list[frozenset[int]]]:
    """One minimal automaton for all patterns: its first row, the row without a way on, and the sets of patterns accepted.

    A row is a list of the next row for each byte, followed by the number of the
    set of patterns that have a match ending with the byte just read. Forward,
    matches begin at the first byte read. Backward, texts are read from the end
    and a match may begin (that is, end in the text) anywhere.
    """
    nfa = _Nfa()
    first = nfa.state()
    accepts = {nfa.add(regex_parser.parse(p), first, False, backward): i for i, p in enumerate(patterns)}

    # Bytes that no rule tells apart share a column.
    sets = sorted({s for edges in nfa.edges for s, _ in edges}, key=sorted)
    columns: dict[tuple, list[int]] = {}
    for b in range(256):
        columns.setdefault(tuple(b in s for s in sets), []).append(b)
    examples = [group[0] for group in columns.values()]

    numbers = {nfa.closure([first]): 0}
    table: list[list[int]] = []
    for states in (todo := list(numbers)):  # subset construction; the list grows as sets are found
        row = []
        for b in examples:
            after = {t for s in states for chars, t in nfa.edges[s] if b in chars}
            target = nfa.closure(after | {first} if backward else after)
            if target not in numbers:
                numbers[target] = len(numbers)
                todo.append(target)
            row.append(numbers[target])
        table.append(row)
    accepted = [frozenset(accepts[s] for s in states if s in accepts) for states in numbers]

    kinds = sorted(set(accepted) | {frozenset()}, key=sorted)
    steps = np.array(table)
    block = np.array([kinds.index(a) for a in accepted])
    while True:  # minimisation: split blocks until all states of a block agree on the next blocks
        signature = np.column_stack([block, block[steps]])
        _, where, finer = np.unique(signature, axis=0, return_index=True, return_inverse=True)
        finer = finer.ravel()
        if len(where) == len(np.unique(block)):
            break
        block = finer
    rows: list[list] = [[] for _ in where]
    column = np.zeros(256, int)
    for c, group in enumerate(columns.values()):
        column[group] = c
    for number, state in enumerate(where):
        rows[number] += [rows[finer[t]] for t in steps[state][column]] + [kinds.index(accepted[state])]
    dead = next((r for r in rows if not r[256] and all(after is r for after in r[:256])), None)
    return rows[finer[0]], dead, kinds


class SecretScanner:
    """The compiled rules."""

    def __init__(self, rules: tuple[SecretRule, ...]):
        self.rules = rules
        self.backward, _, self.sets = compile_automaton([r.pattern for r in rules], backward=True)
        self.forward = [compile_automaton([r.pattern])[:2] for r in rules]
        self.exact = [re.compile(r.pattern.encode()) for r in rules]

    def find(self, text: bytes) -> list[tuple[int, int, int]]:
        """Start, rule number and end of the leftmost non-overlapping matches of each rule, in bytes."""
        begins = bytes(map(itemgetter(256), accumulate(reversed(text), getitem, initial=self.backward)))
        found, free_from = [], [0] * len(self.rules)
        for back in np.flatnonzero(np.frombuffer(begins, np.uint8))[::-1].tolist():
            start = len(text) - back
            for rule in self.sets[begins[back]]:
                if start >= free_from[rule]:
                    end = free_from[rule] = self._longest(rule, text, start)
                    match = self.exact[rule].fullmatch(text, start, end)
                    if len(match[self.rules[rule].group]) >= self.rules[rule].least:
                        found.append((start, rule, end))
        return sorted(found)

    def _longest(self, rule: int, text: bytes, start: int) -> int:
        (row, dead), end = self.forward[rule], start
        for at in range(start, len(text)):
            row = row[text[at]]
            if row[256]:
                end = at + 1
            elif row is dead:
                break
        return end


def find_secrets(documents: DataFrame, text: str = "text",
                 rules: tuple[SecretRule, ...] = BASE_RULES + FORMAT_RULES) -> DataFrame:
    """Add ``secrets``: the spans of all matches, by start and then in the order of the rules.

    Of each kind, matches are the leftmost ones that don't overlap, each as long
    as it can be; ``start`` and ``end`` (exclusive) count code points. Matches of
    different kinds may overlap. Null and empty texts have an empty list. Rows
    and other columns stay as they are; an existing ``secrets`` is replaced.
    """
    returns = "array<struct<kind:string,start:bigint,end:bigint>>"

    def make():
        scanner = SecretScanner(rules)

        def scan(texts: pa.Array) -> pa.Array:
            data, offsets = text_buffers(texts)
            out = []
            for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
                raw = data[a:b].tobytes()
                spans = scanner.find(raw)
                if spans and not raw.isascii():
                    points = np.cumsum((data[a:b] & 0xC0) != 0x80)
                    spans = [(int(points[s]) - 1, k, int(points[e - 1])) for s, k, e in spans]
                out.append([{"kind": rules[k].kind, "start": s, "end": e} for s, k, e in spans])
            return pa.array(out, pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])))

        return scan

    return documents.withColumn("secrets", text_function(make, returns)(F.col(text)))


def mask_secrets(documents: DataFrame, text: str = "text", mask: str = "[secret]", **options) -> DataFrame:
    """The documents with every found secret replaced by ``mask``, overlapping ones by one mask together."""
    found = find_secrets(documents, text, **options)
    step = lambda seen, s: F.when(
        s["start"] >= seen["at"],
        F.struct(F.concat(seen["text"], F.substring(F.col(text), seen["at"] + 1, s["start"] - seen["at"]), F.lit(mask)).alias("text"),
                 s["end"].cast("int").alias("at")),
    ).otherwise(F.struct(seen["text"].alias("text"), F.greatest(seen["at"], s["end"].cast("int")).alias("at")))
    begin = F.struct(F.lit("").alias("text"), F.lit(0).alias("at"))
    cut = F.transform("secrets", lambda s: F.struct(s["start"].cast("int").alias("start"), s["end"].alias("end")))
    masked = F.aggregate(cut, begin, step, lambda seen: F.concat(seen["text"], F.substring(F.col(text), seen["at"] + 1, F.length(text))))
    return found.withColumn(text, F.when(F.size("secrets") > 0, masked).otherwise(F.col(text))).select(*documents.columns)


def spans_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
