"""Joins documents whose sets of word shingles have a high Jaccard similarity.

The join is exact.  Shingle hashes are spread over segments, and each segment
keeps the XOR of its hashes: the document's parity sketch.  A shingle that only
one of two documents has can change one segment at most, so the number of
segments that differ never exceeds the size of the symmetric difference.  Two
documents similar enough to link differ in at most ``d`` shingles, ``d``
following from their sizes.  With more than ``d`` segments they must agree on
one, and an ordinary equi-join on segments finds every such pair.  A second, finer parity
sketch, with up to two thousand bits, rules out nearly all pairs that only come close.  Only sets that are left in a pair are read again in full
and compared.

Equal sets are one node throughout, so copies are never paired with each other.
"""

from __future__ import annotations

import math
from bisect import bisect_right
from collections.abc import Iterator
from functools import cache, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staffhouse.llm.batches import RowBuffer, bound_batches, rows_of
from staffhouse.llm.components import connected_components
from staffhouse.llm.shingles import ShingleHasher, mix
from staffhouse.operators.keys import ROW_ID, with_row_id
from staffhouse.session import broadcast_if_small, materialize, temporary_tables

# Lower ends of the size bands; one band is about half as wide again as it is high.
_BANDS = [1]
while _BANDS[-1] < 2**40:
    _BANDS.append(_BANDS[-1] * 3 // 2 + 1)

# Columns of the sketch in which each shingle flips one bit, 64 bits each.
_PARITY = [f"p{word}" for word in range(32)]
# Sets from this size on are compared by the whole sketch, as they fill a shorter one.
_LARGE = 1024


@cache
def _segments(band: int, percent: int) -> tuple[int, int]:
    """Number of segments of a band, and how many empty ones a document may leave out.

    Linked documents of the band differ in ``d`` shingles at most.  With
    ``d + 1 + spare`` segments they agree on more than ``spare`` of them.  Unless
    both documents have more than ``spare`` empty segments, one that they agree
    on holds shingles, and the empty ones need no row.
    """
    smallest, largest = _BANDS[band] * percent // 100, _BANDS[band + 1] - 1
    differing = 2 * largest * (100 - percent) // (100 + percent)
    spare = 0
    if differing:
        for _ in range(8):
            count = differing + 1 + spare
            empty = count * math.exp(-smallest / count)
            spare = math.ceil(empty + 3 * math.sqrt(empty))
    return differing + 1 + spare, spare


def _segment_keys(hashes: np.ndarray, percent: int) -> np.ndarray:
    """Join keys of a set: one for each segment, in each band where it can have partners."""
    own = bisect_right(_BANDS, len(hashes)) - 1
    keys = []
    for band in (own, own + 1):
        if band > own and len(hashes) * 100 < _BANDS[band] * percent:
            break
        count, spare = _segments(band, percent)
        # The hashes are sorted and a segment is a range of them, so each is one slice.
        segment = ((hashes >> np.uint64(32)) * np.uint64(count)) >> np.uint64(32)
        starts = np.flatnonzero(np.append(True, segment[1:] != segment[:-1]))
        parities = np.bitwise_xor.reduceat(hashes, starts)
        segment = segment[starts]
        if count - len(starts) > spare:
            full = np.zeros(count, np.uint64)
            full[segment] = parities
            segment, parities = np.arange(count, dtype=np.uint64), full
        keys.append(mix(parities ^ mix(segment + np.uint64(band + 1 << 40))))
    return np.concatenate(keys).view(np.int64)


def _set_id(hashes: np.ndarray) -> int:
    """One 64-bit name for equal sets."""
    return int(mix(np.add.reduce(mix(hashes), keepdims=True) + np.uint64(len(hashes))).view(np.int64)[0])


def _parity_bits(hashes: np.ndarray) -> list[int]:
    bits = 64 * len(_PARITY)
    flips = np.bincount((hashes & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1
    return np.packbits(flips.astype(np.uint8)).view(np.int64).tolist()


def shingle_sets(documents: DataFrame, width: int) -> DataFrame:
    """One row per document: physical row, doc_id, set_id (null: no words), n_shingles, parity bits."""
    names = ["file", "row", "doc_id", "set_id", "n_shingles", *_PARITY]
    schema = pa.schema([(name, pa.int64()) for name in names])

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, out = ShingleHasher(width), RowBuffer(schema)
        for *row, text in rows_of(batches):
            hashes = hasher(text)
            if len(hashes):
                yield from out.add(*row, _set_id(hashes), len(hashes), *_parity_bits(hashes))
            else:
                yield from out.add(*row, None, 0, *[0] * len(_PARITY))
        yield from out.flush()

    columns = ", ".join(f"{name} long" for name in names)
    return documents.select(f"{ROW_ID}.*", F.col("doc_id").cast("long"), "text").mapInArrow(describe, columns)


def _segment_members(documents: DataFrame, width: int, percent: int) -> DataFrame:
    """Rows (key, hub, set_id): the sets that share a segment with a smaller one, the hub.

    A task sends each set once however many copies it holds, and sorted keys are
    read as a stream, so neither copies nor a frequent segment fill any memory.
    """
    sent = pa.schema([("key", pa.int64()), ("set_id", pa.int64())])
    found = pa.schema([("key", pa.int64()), ("hub", pa.int64()), ("set_id", pa.int64())])

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, seen = ShingleHasher(width), set()
        keys, ids, waiting = [], [], 0
        for (text,) in rows_of(batches):
            hashes = hasher(text)
            if not len(hashes) or (name := _set_id(hashes)) in seen:
                continue
            seen.add(name)
            keys.append(_segment_keys(hashes, percent))
            ids.append(np.full(len(keys[-1]), name, np.int64))
            waiting += len(keys[-1])
            if waiting > 50_000:
                yield pa.RecordBatch.from_arrays([np.concatenate(keys), np.concatenate(ids)], schema=sent)
                keys, ids, waiting = [], [], 0
        if keys:
            yield pa.RecordBatch.from_arrays([np.concatenate(keys), np.concatenate(ids)], schema=sent)

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last_key = hub = None
        for batch in batches:
            if not batch.num_rows:
                continue
            key, name = (column.to_numpy() for column in batch.columns)
            first = np.append(key[0] != last_key, key[1:] != key[:-1])
            starts = np.flatnonzero(first)
            run = np.cumsum(first) - 1
            hubs = np.where(run < 0, hub if hub is not None else 0, name[starts][run] if len(starts) else 0)
            other = hubs != name
            yield pa.RecordBatch.from_arrays([key[other], hubs[other], name[other]], schema=found)
            last_key, hub = key[-1], hubs[-1]

    return (
        documents.select("text")
        .mapInArrow(send, "key long, set_id long")
        .repartition("key")
        .sortWithinPartitions("key", "set_id")
        .mapInArrow(meet, "key long, hub long, set_id long")
    )


def _full_sets(documents: DataFrame, sets: DataFrame, pairs: DataFrame, width: int) -> DataFrame:
    """Rows (set_id, hashes) of all sets in ``pairs``, read from one document each."""
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("set_id")).distinct()
    holders = (
        sets.join(wanted, "set_id", "left_semi")
        .groupBy("set_id")
        .agg(F.min(F.struct("file", "row")).alias(ROW_ID))
    )
    # Measured first: if the rows are few, only these texts leave the scan.
    holders = broadcast_if_small(materialize(holders, "holders"))
    texts = documents.select(ROW_ID, "text").join(holders, ROW_ID)
    schema = pa.schema([("set_id", pa.int64()), ("hashes", pa.list_(pa.int64()))])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, out = ShingleHasher(width), RowBuffer(schema, 64)
        for name, text in rows_of(batches):
            yield from out.add(name, hasher(text).view(np.int64))
        yield from out.flush()

    return texts.select("set_id", "text").mapInArrow(read, "set_id long, hashes array<long>")


def _verified(pairs: DataFrame, documents: DataFrame, sets: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose sets reach the similarity."""
    with temporary_tables(documents.sparkSession):
        return _compared(materialize(pairs, "pairs"), documents, sets, width, percent)


def _compared(pairs: DataFrame, documents: DataFrame, sets: DataFrame, width: int, percent: int) -> DataFrame:
    full = materialize(_full_sets(documents, sets, pairs, width), "sets")
    left = full.select(F.col("set_id").alias("a"), F.col("hashes").alias("_a"))
    right = full.select(F.col("set_id").alias("b"), F.col("hashes").alias("_b"))
    common = F.size(F.array_intersect("_a", "_b")).cast("long")
    verified = (
        pairs.join(left, "a")
        .join(right, "b")
        .select("a", "b", common.alias("_common"), (F.size("_a") + F.size("_b")).alias("_total"))
        .where(F.col("_common") * 100 >= (F.col("_total") - F.col("_common")) * percent)
        .select("a", "b")
    )
    return materialize(verified, "links", lasting=True)


def _folded(words: int) -> list[Column]:
    """The sketch with only so many words, each the parity of those it stands for."""
    return [
        reduce(Column.bitwiseXOR, [F.col(p) for p in _PARITY[word::words]]).alias(_PARITY[word]) for word in range(words)
    ]


def _may_link(percent: int, words: int) -> Column:
    """Whether the sizes and parity bits of the sets ``a`` and ``b`` leave room for a link.

    The bits that differ are no more than the shingles that differ, so no link is lost.
    """
    size, other = F.col("a.n"), F.col("b.n")
    flipped = sum((F.bit_count(F.col(f"a.{p}").bitwiseXOR(F.col(f"b.{p}"))) for p in _PARITY[:words]), F.lit(0))
    return (F.least(size, other) * 100 >= F.greatest(size, other) * percent) & (
        flipped * (100 + percent) <= (size + other) * (100 - percent)
    )


def _hub_pairs(shared: DataFrame, facts: DataFrame, percent: int) -> DataFrame:
    """The pairs (hub, set_id) of ``shared``, once each, where a link is possible; named a and b."""
    words = len(_PARITY) // 2
    facts = facts.select("set_id", "n", *_folded(words))
    return (
        shared.select("hub", F.col("set_id").alias("member"))
        .distinct()
        .join(facts.alias("a"), F.col("hub") == F.col("a.set_id"))
        .join(facts.alias("b"), F.col("member") == F.col("b.set_id"))
        .where(_may_link(percent, words))
        .select(F.col("hub").alias("a"), F.col("member").alias("b"))
    )


def _open_members(members: DataFrame, roots: DataFrame) -> DataFrame:
    """Rows (key, set_id, root) of the segments whose sets are not all in one component yet."""
    placed = members.join(roots.withColumnRenamed("node", "set_id"), "set_id", "left").select(
        "key", "set_id", F.coalesce("root", "set_id").alias("root")
    )
    split = placed.groupBy("key").agg(F.min("root").alias("_lo"), F.max("root").alias("_hi")).where("_lo != _hi")
    return materialize(placed.join(split.select("key"), "key", "left_semi"), "segments")


def _pairs_across(members: DataFrame, facts: DataFrame, percent: int) -> DataFrame:
    """All pairs of one segment but different components, where a link is possible."""
    found = []
    # A short sketch travels with the segments of small sets, the whole one with those of
    # large sets and of others that are near enough in size to link with them.
    for words, sizes, larger in (
        (8, F.col("n") < _LARGE, F.lit(True)),
        (len(_PARITY), F.col("n") * 100 >= _LARGE * percent, F.greatest("a.n", "b.n") >= _LARGE),
    ):
        known = members.join(facts.where(sizes).select("set_id", "n", *_folded(words)), "set_id")
        a, b = known.alias("a"), known.alias("b")
        pairs = a.join(
            b,
            (F.col("a.key") == F.col("b.key"))
            & (F.col("a.set_id") < F.col("b.set_id"))
            & (F.col("a.root") != F.col("b.root"))
            & larger
            & _may_link(percent, words),
        )
        pairs = pairs.select(F.col("a.set_id").alias("hub"), F.col("b.set_id").alias("set_id")).distinct()
        found.append(materialize(pairs, "pairs"))
    return _hub_pairs(found[0].union(found[1]), facts, percent)


def _row() -> Column:
    """What orders the documents of a component; the least one stands for it."""
    return F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "file", "row")


def _named_sets(documents: DataFrame, sets: DataFrame, width: int, percent: int) -> DataFrame:
    """Rows (set_id, _component): the least document of each set's component."""
    shared = materialize(_segment_members(documents, width, percent), "segments")

    facts = sets.where("set_id is not null").groupBy("set_id").agg(
        F.first("n_shingles").alias("n"), *[F.first(p).alias(p) for p in _PARITY]
    )
    # Each set is tested against the smallest one of each of its segments first.  That joins
    # most of what belongs together; the rest is compared pair by pair, across components only.
    links = _verified(_hub_pairs(shared, facts, percent), documents, sets, width, percent)
    roots = connected_components(links)
    members = shared.select("key", "set_id").union(shared.select("key", F.col("hub").alias("set_id")).distinct())
    members = _open_members(members, roots)
    more = _verified(_pairs_across(members, facts, percent), documents, sets, width, percent)
    if not more.isEmpty():
        roots = connected_components(links.union(more))

    classes = sets.where("set_id is not null").groupBy("set_id").agg(F.min(_row()).alias("_least"))
    placed = materialize(
        classes.join(roots.withColumnRenamed("node", "set_id"), "set_id", "left").select(
            "set_id", "_least", F.coalesce("root", "set_id").alias("_root")
        ),
        "components",
    )
    least = placed.groupBy("_root").agg(F.min("_least").alias("_component"))
    return placed.join(least, "_root").select("set_id", "_component")


def similar_documents(documents: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Group documents by the links between them.

    ``documents`` needs doc_id and text; other columns are ignored.  Two documents
    link when ``100 * common shingles >= percent * all their shingles``.  Returns one
    row per input row: doc_id, n_shingles, component_id (the smallest doc_id reachable
    over links), first (whether the row stands for its component) and the row's
    physical id.  A null, empty or blank text has no shingles, links with nothing and
    is its own component.  Copies link with each other, repeated rows too.  A null
    doc_id is never the smallest unless all are null.
    """
    bound_batches(documents.sparkSession)
    documents = with_row_id(documents)
    sets = materialize(shingle_sets(documents, width), "shingles")
    with temporary_tables(documents.sparkSession):
        named = materialize(_named_sets(documents, sets, width, percent), "components", lasting=True)
    component = F.when(F.col("set_id").isNull(), _row()).otherwise(F.col("_component"))
    return sets.join(named, "set_id", "left").select(
        "doc_id",
        "n_shingles",
        component["doc_id"].alias("component_id"),
        ((component["file"] == F.col("file")) & (component["row"] == F.col("row"))).alias("first"),
        F.struct("file", "row").alias(ROW_ID),
    )


def drop_similar(documents: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``documents`` with one row for each component, columns unchanged."""
    rows = with_row_id(documents)
    with temporary_tables(documents.sparkSession):
        found = similar_documents(rows, width, percent).where("not first").select(ROW_ID)
        dropped = materialize(found, "dropped", lasting=True)
    return rows.join(broadcast_if_small(dropped), ROW_ID, "left_anti").select(*documents.columns)


def documents_by_similarity(spark, folder: str) -> DataFrame:
    """Components of documents that share nine tenths of their three-word shingles."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    return similar_documents(documents, width=3, percent=90).select("doc_id", "n_shingles", "component_id")
