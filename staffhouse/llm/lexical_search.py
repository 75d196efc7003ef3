"""Ranks all documents for each of a set of queries by the terms that they share.

A score is an inner product: each term of a query has a weight, which falls with the
number of documents that hold it, and each document has a component for each of its
terms, which grows with the term's occurrences and falls with the document's length.
The documents of a task are kept in ball trees.  A node knows the centre of its
documents and the radius around it, which bound every score below the node.  Nodes are
opened from the highest bound down, until none can hold a better document than those
found.  Bounds are rounded up, and scores are computed in integers, so results are exact.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from heapq import heappop, heappush, heapreplace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from staffhouse.llm.batches import RowBuffer, rows_of
from staffhouse.session import materialize

# Bytes of query text that go to every task at once; further queries take another pass.
QUERY_BYTES = 16 << 20
# Letters, digits and everything beyond ASCII make terms; A-Z are lower-cased.
_TERM_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32 for b in range(256)
)
_TREE_DOCUMENTS = 4096
_LEAF_DOCUMENTS = 32


def terms_of(text: bytes | None) -> list[bytes]:
    """All terms of a text, repeats included."""
    return (text or b"").translate(_TERM_BYTES).split()


class Query(NamedTuple):
    """Term numbers in ascending order, and the weight of each."""

    terms: np.ndarray
    weights: np.ndarray


class Vectors(NamedTuple):
    """Sparse document vectors: an id and a size each, then all terms and components in a row."""

    ids: np.ndarray
    sizes: np.ndarray
    terms: np.ndarray
    values: np.ndarray

    def part(self, chosen: np.ndarray) -> Vectors:
        inside = np.repeat(chosen, self.sizes)
        return Vectors(self.ids[chosen], self.sizes[chosen], self.terms[inside], self.values[inside])

    def sums(self, products: np.ndarray) -> np.ndarray:
        return np.add.reduceat(products, np.cumsum(self.sizes) - self.sizes)


class BallTree:
    """A node over some documents, each of which has a term at least."""

    def __init__(self, vectors: Vectors, scale: np.ndarray):
        self.terms, place = np.unique(vectors.terms, return_inverse=True)
        values = vectors.values * scale[vectors.terms]
        self.centre = np.bincount(place, values) / len(vectors.ids)
        norms, size = vectors.sums(values * values), self.centre @ self.centre
        apart = norms - 2 * vectors.sums(values * self.centre[place]) + size
        # Generous against rounding, which is below 1e-12 of these sums.
        self.radius = math.sqrt(max(apart.max(), 0) + 1e-9 * (norms.max() + size))
        self.children: list[BallTree] = []
        self.leaf = None
        if len(vectors.ids) <= _LEAF_DOCUMENTS:
            table = np.zeros((len(vectors.ids), len(self.terms)), np.int64)
            table[np.repeat(np.arange(len(vectors.ids)), vectors.sizes), place] = vectors.values
            self.leaf = vectors.ids, table
            return

        def products(row: int) -> np.ndarray:
            start = int(vectors.sizes[:row].sum())
            pivot = np.zeros(len(self.terms))
            pivot[place[start : start + vectors.sizes[row]]] = values[start : start + vectors.sizes[row]]
            return vectors.sums(values * pivot[place])

        # Along the line between two documents far apart, half of them go to either side.
        one = products(int(apart.argmax()))
        other = products(int((norms - 2 * one).argmax()))
        near = np.zeros(len(vectors.ids), bool)
        near[np.argsort(one - other, kind="stable")[: len(near) // 2]] = True
        self.children = [BallTree(vectors.part(near), scale), BallTree(vectors.part(~near), scale)]

    def shared(self, query: Query) -> tuple[np.ndarray, np.ndarray]:
        """Places of the query's terms among the node's, and which terms these are."""
        places = np.searchsorted(self.terms, query.terms)
        held = self.terms[np.minimum(places, len(self.terms) - 1)] == query.terms
        return places[held], held

    def bound(self, query: Query, scale: np.ndarray) -> float:
        """No document below scores more."""
        places, held = self.shared(query)
        if not len(places):
            return 0.0
        wanted = query.weights[held] / scale[query.terms[held]]
        return (wanted @ self.centre[places] + math.sqrt(wanted @ wanted) * self.radius) * (1 + 1e-9)


def search_tree(tree: BallTree, query: Query, scale: np.ndarray, best: list, limit: int) -> None:
    """Bring ``best``, a heap of the ``limit`` best (score, no id, -doc_id), up to date."""
    waiting = [(-tree.bound(query, scale), 0, tree)]
    added = 0
    while waiting:
        bound, _, node = heappop(waiting)
        if -bound < (best[0][0] if len(best) == limit else 1):
            return
        for child in node.children:
            added += 1
            heappush(waiting, (-child.bound(query, scale), added, child))
        if node.leaf:
            ids, table = node.leaf
            places, held = node.shared(query)
            scores = table[:, places] @ query.weights[held]
            for row in np.flatnonzero(scores >= (best[0][0] if len(best) == limit else 1)):
                doc_id = ids[row]
                found = (int(scores[row]), doc_id is not None, -(doc_id or 0))
                if len(best) < limit:
                    heappush(best, found)
                elif found > best[0]:
                    heapreplace(best, found)


def _count_terms(documents: DataFrame, numbers: dict[bytes, int]) -> DataFrame:
    """Per document with a term: doc_id, its number of terms, and those in ``numbers`` with their occurrences."""
    schema = pa.schema(
        [("doc_id", pa.int64()), ("n", pa.int64()), ("terms", pa.list_(pa.int32())), ("times", pa.list_(pa.int64()))]
    )

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = RowBuffer(schema)
        for doc_id, text in rows_of(batches):
            words = terms_of(text)
            if words:
                known = {numbers[word]: times for word, times in Counter(words).items() if word in numbers}
                yield from out.add(doc_id, len(words), list(known), list(known.values()))
        yield from out.flush()

    texts = documents.selectExpr("cast(doc_id as long) as doc_id", "cast(text as binary) as text")
    return texts.mapInArrow(count, "doc_id long, n long, terms array<int>, times array<long>")


def _vectors(rows: list[tuple], documents: int, terms: int) -> Vectors:
    """Vectors of counted documents, given how many documents and terms there are in all."""
    sizes = np.array([len(row[2]) for row in rows])
    times = np.concatenate([row[3] for row in rows]).astype(np.int64)
    length = np.repeat([10 + 90 * row[1] * documents // terms for row in rows], sizes)
    values = 1_000_000_000 * times // (1000 * times + 8 * length)
    return Vectors(np.array([row[0] for row in rows], object), sizes, np.concatenate([row[2] for row in rows]), values)


def _rank_block(documents: DataFrame, queries: list[tuple], limit: int) -> DataFrame:
    """The best documents for a list of (query id, text), as rows (query, doc_id, score)."""
    words = [sorted(set(terms_of(text))) for _, text in queries]
    numbers = {word: number for number, word in enumerate(sorted(set().union(*words)))}
    counted = materialize(_count_terms(documents, numbers), "term-counts")
    totals = counted.agg(F.count(F.lit(1)), F.coalesce(F.sum("n"), F.lit(0))).first()
    holding = np.zeros(len(numbers), np.int64)
    for row in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        holding[row["term"]] = row["count"]
    weights = np.array([math.floor(1000 * math.log((2 * totals[0] + 2) / (2 * n + 1))) for n in holding], np.int64)
    # A term's weight is shared between both sides of the product, which keeps the radii small.
    scale = np.sqrt(np.maximum(weights, 1))
    wanted = []
    for query in words:
        terms = np.array([numbers[word] for word in query], np.int64)
        wanted.append(Query(terms, weights[terms]))
    schema = pa.schema([("query", pa.int32()), ("doc_id", pa.int64()), ("score", pa.int64())])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: list[list] = [[] for _ in wanted]

        def look_through(rows: list[tuple]) -> None:
            if rows:
                tree = BallTree(_vectors(rows, *totals), scale)
                for query, best in zip(wanted, found, strict=True):
                    if len(query.terms):
                        search_tree(tree, query, scale, best, limit)

        rows = []
        for row in rows_of(batches):
            if row[2]:
                rows.append(row)
            if len(rows) == _TREE_DOCUMENTS:
                look_through(rows)
                rows = []
        look_through(rows)
        out = RowBuffer(schema)
        for number, best in enumerate(found):
            for score, has_id, negative in best:
                yield from out.add(number, -negative if has_id else None, score)
        yield from out.flush()

    ids = documents.sparkSession.createDataFrame(
        [(number, query_id) for number, (query_id, _) in enumerate(queries)], "query int, item_id long"
    )
    best = counted.mapInArrow(search, "query int, doc_id long, score long")
    order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    ranked = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= limit)
    return ranked.join(F.broadcast(ids), "query").select("item_id", "rank", "doc_id", "score")


def rank_documents(documents: DataFrame, queries: DataFrame, limit: int = 10) -> DataFrame:
    """The ``limit`` best documents for each query: item_id, rank from 1, doc_id and score.

    ``documents`` needs doc_id and text, ``queries`` item_id and text; other columns are
    ignored.  Equal scores rank by doc_id, a null one last.  Documents that share no term
    with a query are not ranked for it, so a query without terms has no rows.  Repeated
    rows of ``queries`` count once; one id with two texts is ranked for each of them.
    Repeated documents each take a rank.

    Queries are sent to all tasks, ``QUERY_BYTES`` of text at a time.
    """
    queries = queries.selectExpr("cast(item_id as long) as item_id", "cast(text as binary) as text").distinct()
    size = queries.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // QUERY_BYTES + 1
    ranked = None
    for block in range(blocks):
        chosen = queries.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        found = _rank_block(documents, [tuple(row) for row in chosen.collect()], limit)
        ranked = found if ranked is None else ranked.union(found)
    return ranked


def benchmark_matches(spark, folder: str) -> DataFrame:
    """The ten documents closest to each benchmark item."""
    documents, items = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "benchmark"))
    return rank_documents(documents, items)
