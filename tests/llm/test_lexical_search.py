"""Ranked search against scores of all documents in plain Python."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np

from staffhouse.llm import lexical_search
from staffhouse.llm.lexical_search import rank_documents


def _terms(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lowered)


def _ranking(documents, queries, limit=10):
    counted = [(doc_id, Counter(terms)) for doc_id, text in documents if (terms := _terms(text))]
    total = sum(sum(terms.values()) for _, terms in counted)
    rows = []
    for item_id, text in set(queries):
        scores = []
        for doc_id, terms in counted:
            m, score = 10 + 90 * sum(terms.values()) * len(counted) // total, 0
            for term in set(_terms(text)) & set(terms):
                holding = sum(term in other for _, other in counted)
                weight = math.floor(1000 * math.log((2 * len(counted) + 2) / (2 * holding + 1)))
                score += weight * (10**9 * terms[term] // (1000 * terms[term] + 8 * m))
            if score:
                scores.append((-score, doc_id is None, doc_id))
        best = sorted(scores, key=lambda s: (s[0], s[1], s[2] or 0))[:limit]
        rows += [(item_id, rank, doc_id, -score) for rank, (score, _, doc_id) in enumerate(best, start=1)]
    return Counter(rows)


def _tables(spark):
    random = np.random.default_rng(3)
    odds = 1 / np.arange(1, 301)
    words = np.array([f"W{k}" for k in range(290)] + ["é", "É", "ß1", "a_b", "x\x7fy", "日本", "-", "it's", "7", "Q"])
    texts = [" ".join(random.choice(words, random.integers(1, 120), p=odds / odds.sum())) for _ in range(600)]
    documents = [*enumerate([*texts, *texts[:20], None, "", "...", "w1 " * 3000])]
    documents += [documents[3], (None, texts[5])]
    queries = [*enumerate([*texts[:9], texts[0] + " " + texts[40], None, "", "unheard", "w1"])]
    queries += [queries[2], (2, texts[7]), (None, texts[8])]
    return (
        documents,
        queries,
        spark.createDataFrame([(*row, 1, 1) for row in documents], "doc_id long, text string, n int, rank int"),
        spark.createDataFrame([(*row, 1) for row in queries], "item_id long, text string, score int"),
    )


def test_ranks_equal_those_of_all_scores(spark, monkeypatch):
    documents, queries, stored, asked = _tables(spark)
    expected = _ranking(documents, queries)
    assert Counter(tuple(row) for row in rank_documents(stored, asked).collect()) == expected
    monkeypatch.setattr(lexical_search, "QUERY_BYTES", 2000)
    assert Counter(tuple(row) for row in rank_documents(stored, asked).collect()) == expected


def test_bounds_cover_every_document_below_a_node():
    random = np.random.default_rng(4)
    sizes = random.integers(1, 30, 500)
    terms = np.concatenate([np.sort(random.choice(200, size, replace=False)) for size in sizes])
    vectors = lexical_search.Vectors(np.arange(500), sizes, terms, random.integers(1, 10**6, len(terms)))
    weights = random.integers(0, 20_000, 200)
    scale = np.sqrt(np.maximum(weights, 1))
    waiting = [(lexical_search.BallTree(vectors, scale))]
    chosen = np.sort(random.choice(200, 25, replace=False))
    query = lexical_search.Query(chosen, weights[chosen])

    def best(node):
        if node.leaf:
            places, held = node.shared(query)
            found = int((node.leaf[1][:, places] @ query.weights[held]).max())
        else:
            found = max(map(best, node.children))
        assert node.bound(query, scale) >= found
        return found

    exact = vectors.sums(vectors.values * np.where(np.isin(terms, chosen), weights[terms], 0))
    assert best(waiting[0]) == exact.max()


def test_empty_tables(spark):
    _, _, documents, queries = _tables(spark)
    assert rank_documents(documents.limit(0), queries).count() == 0
    assert rank_documents(documents, queries.limit(0)).count() == 0
