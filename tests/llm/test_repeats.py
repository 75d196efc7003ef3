"""Repeated stretches of words against a search of all starts and periods."""

from __future__ import annotations

import numpy as np

from staffhouse.llm.repeats import collapse_runs, find_runs, frequent_parts


def _all_runs(words):
    found = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start + period
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            if end - start >= max(6, 4 * period):
                found.setdefault((start, end - start), period)
            start = max(start + 1, end - period + 1)
    return sorted([(start, length, period) for (start, length), period in found.items()], key=lambda r: (r[0], r[2]))


def test_runs_equal_those_of_all_starts_and_periods():
    random = np.random.default_rng(5)
    for size in [*range(40), 90, 200] * 12:
        words = random.integers(0, random.integers(1, 5), size).tolist()
        if size > 20:
            at, period = random.integers(0, size // 2), random.integers(1, 8)
            for k in range(at + period, min(size, at + period * random.integers(3, 9))):
                words[k] = words[k - period]
        assert find_runs(words) == _all_runs(words)


def test_only_parts_of_frequent_words_are_searched():
    rare = [f"w{k}" for k in range(500)]
    assert list(frequent_parts(rare)) == []
    assert list(frequent_parts([*rare, *"abc" * 5, "x", *"ab" * 3, *rare])) == [(500, 515)]


def test_one_word_said_very_often():
    assert find_runs(["so"] * 50_000) == [(0, 50_000, 1)]
    assert find_runs([*"ab"] * 20_000) == [(0, 40_000, 2)]


def test_collapsed_texts_and_odd_rows(spark):
    texts = [None, "", " \n\t", "no no no no no no", "no no no no no", "a b a b a b a b  c\x1cd", "ä ß " * 5 + "end", "one"]
    rows = [(k, text, "x", 1) for k, text in enumerate(texts)] + [(7, "one", "x", 1), (None, "n " * 9, None, None)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, runs string, collapsed int")
    found = [(r["doc_id"], [tuple(run) for run in r["runs"]], r["collapsed"]) for r in collapse_runs(documents).collect()]
    assert sorted(found, key=repr) == sorted(
        [
            (0, [], ""), (1, [], ""), (2, [], ""), (3, [(0, 6, 1)], "no"), (4, [], "no no no no no"),
            (5, [(0, 8, 2)], "a b c\x1cd"), (6, [(0, 10, 2)], "ä ß end"), (7, [], "one"), (7, [], "one"), (None, [(0, 9, 1)], "n"),
        ],
        key=repr,
    )
    assert collapse_runs(documents.limit(0)).count() == 0
