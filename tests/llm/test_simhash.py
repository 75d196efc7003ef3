"""Fingerprints and their components against plain Python over all pairs."""

from __future__ import annotations

import itertools
import re
from collections import Counter

import numpy as np
import xxhash

from staffhouse.llm import simhash


def _print(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[k : k + 3]) for k in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def _components(ids, prints):
    groups = [{k} for k in range(len(ids))]
    for a, b in itertools.combinations(range(len(ids)), 2):
        if (prints[a] ^ prints[b]).bit_count() <= 3 and groups[a] is not groups[b]:
            groups[a] |= groups[b]
            for k in groups[b]:
                groups[k] = groups[a]
    return [min((ids[k] for k in group if ids[k] is not None), default=None) for group in groups]


def test_documents_with_odd_rows(spark):
    words = [f"Word{k}" for k in range(300)]
    near = [" ".join([*words[:k], "other", *words[k + 1 :]]) for k in range(0, 300, 11)]
    texts = [None, "", " \n", "one", "ONE", "one two", "É é É É", " ".join(words), *near, *near[:3], "a b c " * 9]
    rows = [(k, text, 1, "x") for k, text in enumerate(texts)] + [(3, "one", 1, "x"), (None, "one", None, None)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, print long, component_id string")
    ids, prints = [row[0] for row in rows], [_print(row[1]) for row in rows]
    expected = Counter(zip(ids, [f"{p:016x}" for p in prints], _components(ids, prints), strict=True))
    assert Counter(tuple(row) for row in simhash.similar_fingerprints(documents).collect()) == expected
    assert simhash.similar_fingerprints(documents.limit(0)).count() == 0


def test_all_close_fingerprints_are_found(spark, monkeypatch):
    random = np.random.default_rng(8)
    prints = []
    for centre in random.integers(0, 2**63, 40).tolist() + [0, 2**64 - 1]:
        for flips in [0, 1, 2, 3, 3, 3, 4, 4, 5, 7] * 2:
            prints.append(centre ^ sum(1 << int(bit) for bit in random.choice(64, flips, replace=False)))
    texts = [str(value) for value in prints]
    monkeypatch.setattr(simhash, "fingerprint", lambda text, width: np.uint64(int(text)).view(np.int64).item())
    documents = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    found = {row["doc_id"]: row["component_id"] for row in simhash.similar_fingerprints(documents).collect()}
    assert [found[k] for k in range(len(prints))] == _components(range(len(prints)), prints)


def test_a_long_text_is_hashed_in_pieces(monkeypatch):
    text = " ".join(str(k % 97 * k) for k in range(5000))
    monkeypatch.setattr(simhash, "_SHINGLES_AT_A_TIME", 700)
    assert simhash.fingerprint(text.encode()) % 2**64 == _print(text)
