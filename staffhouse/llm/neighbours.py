"""Approximate nearest neighbours from several shifted space-filling curves.

Each curve orders all vectors by the Hilbert key of a random projection, shifted by a
random offset, so that near vectors tend to be neighbours on some curve.  A query
looks at a window around its own place on every curve; the windows' vectors are
compared exactly and the best of all curves stay.  How wide a window must be depends
on the vectors, so it is measured: a few queries are compared with every vector, and
the window is as wide as the wanted share of their true neighbours needs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from staffhouse.llm.hilbert import hilbert_keys
from staffhouse.operators.keys import sequential_index
from staffhouse.session import materialize

_DIMENSIONS, _BITS = 10, 6
# Vectors that one task compares with their queries at a time.
_CELL = 2048


def usable_vectors(embeddings: DataFrame, vector: str = "embedding") -> DataFrame:
    """Rows (vec_id, vector) that can be compared, one for each vec_id.

    Leaves out vectors that are null, zero or hold a null or non-finite component.  Of several vectors with one vec_id the smallest stays.
    """
    numbers = F.transform(F.col(vector), lambda x: x.cast("double"))
    infinite = F.lit(float("inf"))
    finite = F.forall(numbers, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < infinite))
    some = F.exists(numbers, lambda x: x != 0)
    good = embeddings.where(F.col("vec_id").isNotNull() & F.coalesce(finite & some, F.lit(False)))
    return good.groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(F.min(numbers).alias("vector"))


def _matrix(vectors: pd.Series) -> np.ndarray:
    return np.stack(vectors.to_numpy()).astype(np.float64)


def _by_length(rows: pd.DataFrame) -> Iterator[tuple[int, pd.DataFrame]]:
    """Rows whose vectors have equally many components: only these can be compared."""
    yield from rows.groupby(rows["vector"].map(len))


def _nearest(queries: pd.DataFrame, ids: np.ndarray, vectors: np.ndarray, count: int) -> pd.DataFrame:
    """The best ``count`` of ``vectors`` for each query, ties to the smaller id."""
    order = np.argsort(ids, kind="stable")
    ids, vectors = ids[order], vectors[order]
    wanted = _matrix(queries["vector"])
    norms = np.linalg.norm(vectors, axis=1)
    rows = []
    for query, vector in zip(queries["vec_id"], wanted, strict=True):
        scores = vectors @ vector / (norms * np.linalg.norm(vector))
        scores[ids == query] = -np.inf
        best = np.argsort(-scores, kind="stable")[:count]
        rows += [(query, ids[k], scores[k]) for k in best if scores[k] > -np.inf]
    return pd.DataFrame(rows, columns=["query_id", "vec_id", "score"])


def _best(found: DataFrame, count: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    distinct = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    return distinct.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


_FOUND = "query_id long, vec_id long, score double"


def compare_with_all(queries: pd.DataFrame, candidates: DataFrame, count: int) -> DataFrame:
    """The true nearest neighbours of a few queries, from one reading of all candidates."""

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for length, alike in _by_length(batch):
                asked = queries[queries["vector"].map(len) == length]
                if len(asked):
                    yield _nearest(asked, alike["vec_id"].to_numpy(), _matrix(alike["vector"]), count)

    return _best(candidates.select("vec_id", "vector").mapInPandas(compare, _FOUND), count)


def _curve_places(vectors: DataFrame, curves: int, seed: int) -> DataFrame:
    """Rows (curve, vec_id, place), place being the vector's number on that curve.

    Vectors of each length have curves of their own.
    """

    def keys(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for length, alike in chain.from_iterable(map(_by_length, batches)):
            points = _matrix(alike["vector"])
            points /= np.linalg.norm(points, axis=1, keepdims=True)
            random = np.random.default_rng(seed)
            for curve in range(curves):
                axes = random.normal(size=(length, _DIMENSIONS))
                shift = random.uniform(-0.25, 0.25, _DIMENSIONS)
                # A projected component is within 4 nearly always; the rest go to the border.
                cells = np.clip((points @ axes / 8 + 0.5 + shift / 2) * 2**_BITS, 0, 2**_BITS - 1)
                yield pd.DataFrame(
                    {
                        "curve": length * curves + curve,
                        "key": hilbert_keys(cells.astype(np.int64), _BITS),
                        "vec_id": alike["vec_id"],
                    }
                )

    keyed = vectors.select("vec_id", "vector").mapInPandas(keys, "curve int, key long, vec_id long")
    return sequential_index(keyed, ["curve", "key", "vec_id"], "place", start=0)


def _window(places: DataFrame, truth: list, recall: float) -> int:
    """How far from a query its true neighbours stand on their nearest curve, for a share of them."""
    pairs = places.sparkSession.createDataFrame(truth, "query_id long, vec_id long")
    own = places.select("curve", F.col("vec_id").alias("query_id"), F.col("place").alias("_own"))
    apart = (
        places.join(F.broadcast(pairs), "vec_id")
        .join(own, ["curve", "query_id"])
        .groupBy("query_id", "vec_id")
        .agg(F.min(F.abs(F.col("place") - F.col("_own"))).alias("apart"))
    )
    # As many rows as there are measured pairs.
    return int(np.quantile([row["apart"] for row in apart.select("apart").collect()], recall, method="higher"))


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    count: int = 5,
    curves: int = 8,
    recall: float = 0.94,
    measured_queries: int = 100,
    seed: int = 5,
) -> DataFrame:
    """The ``count`` nearest vectors of each query by cosine: query_id, rank, vec_id, score.

    ``vectors`` has one usable vector for each vec_id, as ``usable_vectors`` returns
    them, and ``queries`` holds the vec_ids to search for.  A query never finds itself.
    The window is measured on ``measured_queries`` of them, so that ``recall`` of
    their true neighbours lie inside.  Vectors spread evenly in many dimensions have wide windows,
    up to all rows, and then the search costs as much as a full comparison.
    """
    vectors = materialize(vectors.join(queries.withColumn("asked", F.lit(True)), "vec_id", "left"), "vectors")
    # Of equal vectors only the smallest ids can be among the nearest.
    same = Window.partitionBy("vector").orderBy("vec_id")
    offered = vectors.withColumn("_copy", F.row_number().over(same)).where(F.col("_copy") <= count + 1)
    offered = materialize(offered.select("vec_id", "vector"), "vectors")
    asked = vectors.where("asked").select("vec_id", "vector")
    sample = asked.orderBy(F.xxhash64("vec_id", F.lit(seed))).limit(measured_queries).toPandas()
    truth = compare_with_all(sample, offered, count).select("query_id", "vec_id").collect() if len(sample) else []
    if not truth:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")

    places = _curve_places(offered.union(asked).dropDuplicates(["vec_id"]), curves, seed)
    places = materialize(places, "curves")
    window = _window(places, [tuple(row) for row in truth], recall)
    cell = F.floor(F.col("place") / _CELL).alias("cell")
    held = places.join(offered, "vec_id").select("curve", cell, "vec_id", "vector")
    reached = F.explode(
        F.sequence(
            F.floor(F.greatest(F.col("place") - window, F.lit(0)) / _CELL), F.floor((F.col("place") + window) / _CELL)
        )
    ).alias("cell")
    looking = places.join(asked, "vec_id").select("curve", reached, "vec_id", "vector")
    looking = looking.toDF("on_curve", "at_cell", "vec_id", "vector")

    def compare(queries: pd.DataFrame, cell: pd.DataFrame) -> pd.DataFrame:
        if not len(queries) or not len(cell):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        return _nearest(queries, cell["vec_id"].to_numpy(), _matrix(cell["vector"]), count)

    pairs = looking.groupBy("on_curve", "at_cell").cogroup(held.groupBy("curve", "cell"))
    found = pairs.applyInPandas(compare, _FOUND)
    return _best(found, count).select("query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score")


def embedding_neighbours(spark, folder: str) -> DataFrame:
    """The five nearest other vectors of every fiftieth one."""
    vectors = usable_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))
    return nearest_neighbours(vectors, vectors.where("vec_id % 50 = 0").select("vec_id"))
