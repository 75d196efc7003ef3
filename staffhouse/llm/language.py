"""Language identification by the nearest centroid of character n-grams.

A text becomes a TF-IDF vector of hashed character bigrams and trigrams, of length
one.  Each language has several centroids, clustered from labelled texts, because
one language comes in many kinds of text.  The centroid with the largest cosine
gives the language; a text far from every centroid is rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from staffhouse.llm.batches import bound_batches, rows_of
from staffhouse.session import broadcast_if_small, materialize

FEATURES = 4096
UNKNOWN = "und"


def ngram_counts(text: str) -> np.ndarray:
    """How often each hashed bigram and trigram occurs, in lower case, with signs read as blanks."""
    codes = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    codes = np.concatenate([[32], codes, [32]]).astype(np.uint32)
    codes[(codes < 97) | ((codes > 122) & (codes < 170))] = 32
    pairs = codes[:-1] * np.uint32(0x9E3779B1) + codes[1:]
    triples = pairs[:-1] * np.uint32(0x85EBCA77) + codes[2:]
    shift = np.uint32(33 - FEATURES.bit_length())
    hashed = np.concatenate([pairs * np.uint32(0xC2B2AE3D), triples * np.uint32(0x27D4EB2F)]) >> shift
    return np.bincount(hashed, minlength=FEATURES)


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=-1, keepdims=True), 1e-12)


@dataclass(frozen=True)
class LanguageModel:
    """Centroids (rows of length one) with their languages, and the weight of each n-gram."""

    languages: list[str]
    centroids: np.ndarray
    idf: np.ndarray
    nearest_allowed: float

    def predict(self, text: str) -> tuple[str, float, bool]:
        """The language, the cosine to its centroid, and whether that is too low to believe."""
        vector = _unit(np.log1p(ngram_counts(text)) * self.idf)
        cosines = self.centroids @ vector
        best = int(np.argmax(cosines))
        score = float(np.clip(cosines[best], 0, 1))
        return self.languages[best], score, score < self.nearest_allowed


def _clustered(vectors: np.ndarray, count: int) -> np.ndarray:
    """Centroids by spherical k-means, started from vectors far from each other."""
    centres = vectors[:1]
    while len(centres) < min(count, len(vectors)):
        farthest = np.argmin((vectors @ centres.T).max(axis=1))
        centres = np.vstack([centres, vectors[farthest]])
    for _ in range(20):
        nearest = np.argmax(vectors @ centres.T, axis=1)
        centres = _unit(np.vstack([vectors[nearest == k].sum(axis=0) for k in np.unique(nearest)]))
    return centres


def fit_language_model(
    labelled: DataFrame, max_rows: int = 4000, centroids: int = 4, rejected_share: float = 0.15
) -> LanguageModel:
    """Learn from the columns doc_id, text and lang; rows without text or language are skipped.

    The fit reads at most ``max_rows`` texts, as many of each language, chosen by a
    hash of doc_id.  A text is rejected later if its cosine is below ``rejected_share``
    of the median that the learned texts reach.
    """
    bound_batches(labelled.sparkSession)
    usable = labelled.where("lang is not null and text is not null")
    sizes = materialize(usable.groupBy("lang").agg(F.count(F.lit(1)).alias("_rows")), "languages")
    languages = sizes.count()
    each = max(1, max_rows // max(1, languages))
    # Twice the rows needed, by hash: the sort below then never sees a whole language.
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 40)) * F.col("_rows") < F.lit(float(1 << 40)) * (2 * each + 100)
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = (
        usable.select("doc_id", "lang")
        .join(broadcast_if_small(sizes, rows=languages), "lang")
        .where(draw)
        .withColumn("_place", F.row_number().over(order))
        .where(F.col("_place") <= each)
        .select("doc_id", "lang")
        .distinct()
    )
    schema = pa.schema([("lang", pa.string()), ("counts", pa.binary())])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, text in rows_of(batches):
            counts = np.minimum(ngram_counts(text), 65535).astype(np.uint16).tobytes()
            yield pa.RecordBatch.from_pylist([{"lang": lang, "counts": counts}], schema)

    rows = (
        usable.select("doc_id", "lang", "text")
        .join(F.broadcast(chosen), ["doc_id", "lang"], "left_semi")
        .select("lang", "text")
        .mapInArrow(count, "lang string, counts binary")
        .limit(2 * max_rows)
        .collect()
    )
    if not rows:
        return LanguageModel([UNKNOWN], np.zeros((1, FEATURES), np.float32), np.ones(FEATURES, np.float32), 0.0)
    rows.sort(key=lambda row: (row["lang"], bytes(row["counts"])))
    counts = np.stack([np.frombuffer(row["counts"], np.uint16) for row in rows]).astype(np.float32)
    idf = np.log((1 + len(rows)) / (1 + np.count_nonzero(counts, axis=0))).astype(np.float32) + 1
    vectors = _unit(np.log1p(counts) * idf)
    names = np.array([row["lang"] for row in rows])
    learned, centres = [], []
    for name in np.unique(names):
        found = _clustered(vectors[names == name], centroids)
        learned += [str(name)] * len(found)
        centres.append(found)
    centres = np.vstack(centres).astype(np.float32)
    typical = float(np.median((vectors @ centres.T).max(axis=1)))
    return LanguageModel(learned, centres, idf, rejected_share * typical)


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add lang_pred, score and rejected, which replace columns so named.

    A text that is null or has no letter is ``und`` with score 0, and rejected.
    """
    bound_batches(documents.sparkSession)
    kinds = [("lang_pred", pa.string()), ("score", pa.float64()), ("rejected", pa.bool_())]

    @F.arrow_udf("lang_pred string, score double, rejected boolean")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        # A few texts at a time become Python objects, however many a batch holds.
        for texts in batches:
            rows = []
            for start in range(0, len(texts), 256):
                for text in texts.slice(start, 256).to_pylist():
                    rows.append(model.predict(text) if text is not None else (UNKNOWN, 0.0, True))
            yield pa.array([dict(zip(("lang_pred", "score", "rejected"), row, strict=True)) for row in rows], pa.struct(kinds))

    lettered = F.when(F.col("text").rlike(r"\p{L}"), F.col("text"))
    found = documents.withColumn("_language", predict(lettered))
    return found.withColumns({name: F.col(f"_language.{name}") for name in ("lang_pred", "score", "rejected")}).drop(
        "_language"
    )


def held_out(doc_id: Column) -> Column:
    """One document in five, by the checksum of its id, is never learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def document_languages(spark, folder: str) -> DataFrame:
    """The language of every document, learned from the labels of those not held out."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    model = fit_language_model(documents.where(~held_out(F.col("doc_id"))))
    return identify_languages(documents.select("doc_id", "text"), model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score", "rejected"
    )
