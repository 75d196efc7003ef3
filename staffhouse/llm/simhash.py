"""Finds documents whose SimHash fingerprints differ in a few bits.

The eight bytes of a fingerprint are read as a ring.  Where two fingerprints differ in
three bits at most, there is a byte from which any ``n`` bytes onward differ in no more
than ``3 * n / 8`` bits: two bytes in none, five bytes in one.  So the first two of five
bytes are equal, and two of the other three.  These four bytes and their place are the
key on which fingerprints meet.  Those that meet must also keep the budget of six, seven
and then all eight bytes.

Equal fingerprints are one node throughout, so copies are never paired with each other.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staffhouse.llm.batches import RowBuffer, rows_of
from staffhouse.llm.components import connected_components
from staffhouse.session import materialize

MOST_BITS = 3
_LOWER = bytes(byte + 32 if 65 <= byte <= 90 else byte for byte in range(256))
_SHINGLES_AT_A_TIME = 1 << 16
# Bits that the first bytes of a chain may differ in, all eight last.
_BUDGETS = [(np.uint64(2**64 - 2 ** (64 - 8 * n)), MOST_BITS * n // 8) for n in (5, 6, 7, 8)]


def fingerprint(text: bytes | None, width: int = 3, seed: int = 42) -> int:
    """The 64 bits that more than half of the text's word shingles have set in their hash."""
    words = (text or b"").translate(_LOWER).split()
    width = min(width, len(words))
    shingles = zip(*(islice(words, k, None) for k in range(width)), strict=False)
    ones, count = np.zeros(64, np.int64), max(len(words) - width + 1, 0)
    while hashes := [
        xxhash.xxh64_intdigest(b" ".join(shingle), seed) for shingle in islice(shingles, _SHINGLES_AT_A_TIME)
    ]:
        octets = np.array(hashes, ">u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(octets, axis=1).sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > count).view(">i8")[0])


def _chains(prints: DataFrame) -> DataFrame:
    """Rows (key, ring): the fingerprint from each byte onward, under each key it can meet others on."""
    turned = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(start).alias("start"),
                    F.shiftleft("print", 8 * start)
                    .bitwiseOR(F.shiftrightunsigned("print", 64 - 8 * start) if start else F.lit(0))
                    .alias("ring"),
                )
                for start in range(8)
            ]
        )
    ).alias("chain")
    # Which of the bytes 3 to 5 may differ, and the bits of the other four.
    masks = F.explode(F.array(*[F.lit(0xFFFFFFFFFF ^ (0xFF << shift)) for shift in (0, 8, 16)])).alias("mask")
    rings = prints.select(turned).select("chain.*", masks)
    octets = F.shiftrightunsigned("ring", 24).bitwiseAND(F.col("mask"))
    return rings.select(F.xxhash64("start", "mask", octets).alias("key"), "ring", "start")


def _spanning(a: list[int], b: list[int]) -> Iterator[tuple[int, int]]:
    """The links that join what earlier ones have not joined yet."""
    parent: dict[int, int] = {}

    def root(node: int) -> int:
        while (above := parent.get(node, node)) != node:
            parent[node] = node = parent.get(above, above)
        return node

    for one, other in zip(a, b, strict=True):
        if (low := root(one)) != (high := root(other)):
            parent[high] = low
            yield one, other


def _close_rings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links (a, b) between fingerprints of one key, from rows sorted by key.

    A key's rows may go on in the next batch, so its last ones are kept until it ends.
    """
    schema = pa.schema([("a", pa.int64()), ("b", pa.int64())])
    kept = np.empty((3, 0), np.int64)

    def links(rows: np.ndarray, new_from: int) -> pa.RecordBatch:
        key, ring, start = rows
        pairs, step = ([], []), 1
        places = np.arange(len(key))
        while len(places := places[places + step < len(key)]):
            places = places[key[places] == key[places + step]]
            tested = places[places + step >= new_from]
            differing = (ring[tested] ^ ring[tested + step]).view(np.uint64)
            for mask, budget in _BUDGETS:
                fits = np.bitwise_count(differing & mask) <= budget
                tested, differing = tested[fits], differing[fits]
            back = (start[tested] * 8).astype(np.uint64)
            for side, place in zip(pairs, (tested, tested + step), strict=True):
                bits = ring[place].view(np.uint64)
                straight = np.where(back > 0, bits >> back | bits << (np.uint64(64) - back) % np.uint64(64), bits)
                side.append(straight.view(np.int64))
            step += 1
        found = [np.concatenate(side).tolist() if side else [] for side in pairs]
        columns = [*zip(*_spanning(*found), strict=True)] or [[], []]
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], schema=schema)

    for batch in batches:
        if batch.num_rows:
            rows = np.concatenate([kept, [column.to_numpy() for column in batch.columns]], axis=1)
            yield links(rows, kept.shape[1])
            kept = rows[:, np.searchsorted(rows[0], rows[0, -1]) :]


def similar_fingerprints(documents: DataFrame, width: int = 3) -> DataFrame:
    """Group documents by links between fingerprints that differ in ``MOST_BITS`` bits at most.

    ``documents`` needs doc_id and text; other columns are ignored.  Returns one row per
    input row: doc_id, fingerprint (16 hexadecimal digits) and component_id, the smallest
    doc_id reachable over links.  A text with fewer words than ``width`` is one shingle.
    A null, empty or blank text has the fingerprint zero and links like any other.  A null
    doc_id is never the smallest unless all are null.
    """
    schema = pa.schema([("doc_id", pa.int64()), ("print", pa.int64())])

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = RowBuffer(schema)
        for doc_id, text in rows_of(batches):
            yield from out.add(doc_id, fingerprint(text, width))
        yield from out.flush()

    texts = documents.selectExpr("cast(doc_id as long) as doc_id", "cast(text as binary) as text")
    prints = materialize(texts.mapInArrow(describe, "doc_id long, print long"), "fingerprints")
    classes = materialize(prints.groupBy("print").agg(F.min("doc_id").alias("least")), "fingerprints")
    meeting = _chains(classes).repartition("key").sortWithinPartitions("key")
    links = materialize(meeting.mapInArrow(_close_rings, "a long, b long"), "links")
    roots = connected_components(links)
    placed = classes.join(roots.withColumnRenamed("node", "print"), "print", "left").select(
        "print", "least", F.coalesce("root", "print").alias("root")
    )
    named = placed.join(placed.groupBy("root").agg(F.min("least").alias("component_id")), "root")
    named = materialize(named.select("print", "component_id"), "components")
    return prints.join(named, "print").select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id"
    )


def documents_by_fingerprint(spark, folder: str) -> DataFrame:
    """Fingerprint and component of every document."""
    return similar_fingerprints(spark.read.parquet(f"{folder}/documents.parquet"))
