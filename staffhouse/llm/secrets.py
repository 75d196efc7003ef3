"""Finds secrets in texts with one automaton for all rules.

The regular expressions of the rules become one nondeterministic automaton,
subset construction makes it deterministic, and minimisation shrinks it to a
table that maps (state, byte) to the next state.  A text is read once, one table
step a byte, however many rules there are.  Where the automaton says that a rule
matches, the rule's own expression gives the limits of the match.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from re import _constants as op
from re import _parser

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    """A kind of secret.

    ``pattern`` is an expression over bytes, without anchors, look-around or back
    references.  A match counts only if ``group`` (0: all of it) has ``least`` bytes
    or more; a shorter one is dropped but still uses up its text.
    """

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


RULES = (
    Rule(
        "assign",
        r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        least=6,
    ),
    Rule("access", r"AKIA[A-Z0-9]+", least=20),
    Rule("hex", r"[0-9a-f]{24,}"),
    Rule("pem", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"),
)


class _Fragments:
    """Builds the nondeterministic automaton from parsed expressions."""

    def __init__(self):
        self.steps: list[tuple[frozenset, int] | None] = []
        self.jumps: list[list[int]] = []

    def state(self) -> int:
        self.steps.append(None)
        self.jumps.append([])
        return len(self.steps) - 1

    def add(self, items, start: int, any_case: bool = False) -> int:
        """Append the parsed ``items`` after ``start``; returns the state behind them."""
        for kind, value in items:
            if kind in (op.LITERAL, op.IN):
                start = self._byte(self._bytes([(kind, value)] if kind is op.LITERAL else value, any_case), start)
            elif kind is op.SUBPATTERN:
                start = self.add(value[3], start, any_case or bool(value[1] & re.IGNORECASE))
            elif kind is op.BRANCH:
                ends = [self.add(way, self._after(start), any_case) for way in value[1]]
                start = self.state()
                for end in ends:
                    self.jumps[end].append(start)
            elif kind in (op.MAX_REPEAT, op.MIN_REPEAT):
                start = self._repeat(*value, start, any_case)
            else:
                raise ValueError(f"{kind} has no place in a rule")
        return start

    def _after(self, start: int) -> int:
        new = self.state()
        self.jumps[start].append(new)
        return new

    def _byte(self, accepted: frozenset, start: int) -> int:
        here, there = self._after(start), self.state()
        self.steps[here] = (accepted, there)
        return there

    def _repeat(self, least: int, most: int, items, start: int, any_case: bool) -> int:
        for _ in range(least):
            start = self.add(items, start, any_case)
        if most is op.MAXREPEAT:
            loop = self._after(start)
            self.jumps[self.add(items, loop, any_case)].append(loop)
            return self._after(loop)
        end = self.state()
        for _ in range(most - least):
            self.jumps[start].append(end)
            start = self.add(items, self._after(start), any_case)
        self.jumps[start].append(end)
        return end

    @staticmethod
    def _bytes(members, any_case: bool) -> frozenset:
        found: set[int] = set()
        for kind, value in members:
            if kind is op.LITERAL:
                found.add(value)
            elif kind is op.RANGE:
                found.update(range(value[0], value[1] + 1))
            elif kind is not op.NEGATE:
                raise ValueError(f"{kind} has no place in a rule")
        if any_case:
            found |= {ord(chr(b).swapcase()) for b in found if chr(b).isascii() and chr(b).isalpha()}
        return frozenset(range(256)) - found if members[0][0] is op.NEGATE else frozenset(found)


@dataclass(frozen=True)
class Automaton:
    """The transitions of a minimal deterministic automaton.

    ``columns`` maps each byte to a column, shared by bytes that no rule tells apart.
    A state is the offset of its row in ``table``, which holds the next state for each
    column.  States from ``accepting`` on match the rules that ``matched`` names.
    """

    columns: bytes
    table: np.ndarray
    accepting: int
    matched: dict[int, tuple[int, ...]]


def compile_rules(rules: tuple[Rule, ...]) -> Automaton:
    """One minimal deterministic automaton that follows every rule from every place of a text."""
    parts = _Fragments()
    root = parts.state()
    ends = {parts.add(_parser.parse(rule.pattern), parts._after(root)): k for k, rule in enumerate(rules)}

    @np.vectorize(otypes=[object])
    def reach(state: int) -> frozenset:
        seen, waiting = {state}, [state]
        while waiting:
            for other in parts.jumps[waiting.pop()]:
                if other not in seen:
                    seen.add(other)
                    waiting.append(other)
        return frozenset(s for s in seen if parts.steps[s] or s in ends)

    closures = reach(np.arange(len(parts.steps)))
    starts = closures[root]

    # Subset construction; bytes that no rule tells apart share a column.
    sets = [step[0] for step in parts.steps if step]
    signatures = [tuple(byte in accepted for accepted in sets) for byte in range(256)]
    columns = {signature: byte for byte, signature in enumerate(signatures)}
    column_of = [list(columns).index(signature) for signature in signatures]
    numbers, waiting, rows = {starts: 0}, [starts], []
    for subset in waiting:
        row = []
        for byte in columns.values():
            after = starts.union(*(closures[parts.steps[s][1]] for s in subset if parts.steps[s] and byte in parts.steps[s][0]))
            if after not in numbers:
                numbers[after] = len(numbers)
                waiting.append(after)
            row.append(numbers[after])
        rows.append(row)
    following = np.array(rows)
    accepts = [tuple(sorted(ends[s] for s in subset if s in ends)) for subset in waiting]

    # Minimisation: split blocks of states until equal blocks lead to equal blocks.
    # Blocks are numbered so that those which match a rule come last.
    kinds = sorted(set(accepts), key=lambda kind: (len(kind) > 0, kind))
    block = np.array([kinds.index(kind) for kind in accepts])
    while True:
        _, first, refined = np.unique(
            np.column_stack([block, block[following]]), axis=0, return_index=True, return_inverse=True
        )
        refined = refined.ravel()
        if len(first) == block.max() + 1:
            break
        block = refined
    first = np.array([np.flatnonzero(block == b)[0] for b in range(block.max() + 1)])
    # The scan begins in state 0.
    order = np.argsort([(len(accepts[s]) > 0) * 2 + (block[s] != block[0]) for s in first], kind="stable")
    place = np.argsort(order)
    table = place[block[following[first[order]]]] * len(columns)
    matched = {len(columns) * k: accepts[first[b]] for k, b in enumerate(order) if accepts[first[b]]}
    return Automaton(bytes(column_of), table.ravel(), min(matched), matched)


class SecretScanner:
    """Finds the matches of all rules in one reading of a text."""

    def __init__(self, rules: tuple[Rule, ...], automaton: Automaton):
        self._rules = rules
        self._automaton, self._table = automaton, automaton.table.tolist()
        self._expressions = [re.compile(rule.pattern.encode()) for rule in rules]

    def scan(self, text: str | None) -> list[tuple[str, int, int]]:
        """(kind, start, end) of every secret by start, in characters, the end exclusive.

        The matches of one rule are leftmost and don't overlap.
        """
        data = (text or "").encode("utf-8", "surrogatepass")
        table, accepting, state = self._table, self._automaton.accepting, 0
        resume, found = [0] * len(self._rules), []
        for place, column in enumerate(data.translate(self._automaton.columns)):
            state = table[state + column]
            if state >= accepting:
                for rule in self._automaton.matched[state]:
                    if place >= resume[rule]:
                        resume[rule] = self._take(data, rule, resume[rule], found)
        found.sort()
        return self._in_characters(data, found, len(text or ""))

    def _take(self, data: bytes, number: int, begin: int, found: list) -> int:
        """Keep the next match from ``begin`` on; returns where the one after it may start."""
        match = self._expressions[number].search(data, begin)
        if not match:
            return len(data)
        rule = self._rules[number]
        if len(match[rule.group]) >= rule.least:
            found.append((match.start(), number, match.end()))
        return match.end()

    def _in_characters(self, data: bytes, found: list, length: int) -> list[tuple[str, int, int]]:
        spans, at, characters = [], 0, 0
        for start, number, end in found:
            if length != len(data):
                characters += len(data[at:start].decode("utf-8", "surrogatepass"))
                at = start
                # Matches may hold other characters where a rule allows them.
                size = len(data[start:end].decode("utf-8", "surrogatepass"))
            else:
                characters, size = start, end - start
            spans.append((self._rules[number].kind, characters, characters + size))
        return spans


def find_secrets(documents: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Add ``secrets``, an array of (kind, start, end); it replaces a column so named.

    Reads the whole of ``text``.  A null or empty text has none.
    """
    automaton = compile_rules(rules)

    @F.pandas_udf("array<struct<kind:string,start:long,end:long>>")
    def scan(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        scanner = SecretScanner(rules, automaton)
        for texts in batches:
            yield pd.Series(
                [[dict(zip(("kind", "start", "end"), span, strict=True)) for span in scanner.scan(text)] for text in texts],
                dtype=object,
            )

    return documents.withColumn("secrets", scan(F.col("text")))


def document_secrets(spark, folder: str) -> DataFrame:
    """Counts, digest and places of the secrets in every document."""
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    found = find_secrets(documents).select("doc_id", "secrets")

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of_kind(*kinds):
        return F.filter("secrets", lambda s: s["kind"].isin(*kinds))

    kinds = ("assign", "access", "hex")
    return found.select(
        "doc_id",
        *[F.size(of_kind(kind)).cast("long").alias(f"n_{kind}") for kind in kinds],
        F.sha2(listed(of_kind(*kinds)), 256).alias("base_sha256"),
        listed(F.col("secrets")).alias("spans"),
    )
