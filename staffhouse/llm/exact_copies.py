"""Finds documents whose texts are equal up to white space.

Texts never cross the network.  Blocks of documents send their sorted hashes, as
Golomb-Rice coded gaps, to the owner of each hash range.  An owner answers every
block with a bitmap of the hashes that other blocks hold too.  Only the documents
under suspicion are then shuffled, and compared by byte length and SHA-256 digest.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staffhouse.operators.keys import ROW_ID, with_row_id
from staffhouse.session import broadcast_if_small, materialize

HASH_BITS = 48
# Documents in a block, as a power of two, and hashes that one owner receives, about.
_BLOCK_BITS = 19
_OWNER_HASHES = 1 << 20


def rice_encode(values: np.ndarray) -> tuple[int, bytes, bytes]:
    """Sorted distinct integers as (remainder bits, unary quotients, remainders) of their gaps."""
    gaps = np.diff(values, prepend=0)
    bits = max(int(values[-1]) // len(values), 1).bit_length() - 1
    stops = np.zeros(int(np.sum((gaps >> bits) + 1)), np.uint8)
    stops[np.cumsum((gaps >> bits) + 1) - 1] = 1
    as_bits = np.unpackbits(gaps.astype(">u8").view(np.uint8)).reshape(-1, 64)
    return bits, np.packbits(stops).tobytes(), np.packbits(as_bits[:, 64 - bits :]).tobytes()


def rice_decode(count: int, bits: int, quotients: bytes, remainders: bytes) -> np.ndarray:
    """The integers that ``rice_encode`` was given."""
    stops = np.flatnonzero(np.unpackbits(np.frombuffer(quotients, np.uint8)))[:count]
    gaps = (np.diff(stops, prepend=-1) - 1) << bits
    if bits:
        as_bits = np.zeros((count, 64), np.uint8)
        coded = np.unpackbits(np.frombuffer(remainders, np.uint8), count=count * bits)
        as_bits[:, 64 - bits :] = coded.reshape(count, bits)
        gaps += np.packbits(as_bits).view(">u8").astype(np.int64)
    return np.cumsum(gaps)


def normalised_text(text: Column) -> Column:
    """White-space runs become one blank; a missing text is an empty one."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def _suspects(prints: DataFrame) -> DataFrame:
    """Add ``suspect``: some other row may have the same text."""
    owner_bits = max(3, (prints.count() // _OWNER_HASHES).bit_length())
    shift = HASH_BITS - owner_bits

    def send(block: pd.DataFrame) -> pd.DataFrame:
        hashes = np.unique(block["hash"].to_numpy())
        rows = []
        for part in np.split(hashes, np.flatnonzero(np.diff(hashes >> shift)) + 1):
            low = int(part[0]) >> shift
            rows.append((low, *block[["file", "part"]].iloc[0], len(part), *rice_encode(part - (low << shift))))
        return pd.DataFrame(rows, columns=["owner", "file", "part", "n", "bits", "quotients", "remainders"])

    def answer(messages: pd.DataFrame) -> pd.DataFrame:
        lists = [
            rice_decode(*row)
            for row in messages[["n", "bits", "quotients", "remainders"]].itertuples(index=False)
        ]
        values, counts = np.unique(np.concatenate(lists), return_counts=True)
        shared = values[counts > 1]
        return messages[["file", "part", "owner"]].assign(
            bitmap=[np.packbits(np.isin(held, shared, assume_unique=True)).tobytes() for held in lists]
        )

    def judge(block: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        hashes, place, counts = np.unique(block["hash"].to_numpy(), return_inverse=True, return_counts=True)
        owners, sizes = np.unique(hashes >> shift, return_counts=True)
        bitmaps = dict(zip(answers["owner"], answers["bitmap"], strict=True))
        shared = [
            np.unpackbits(np.frombuffer(bitmaps[owner], np.uint8), count=size)
            for owner, size in zip(owners, sizes, strict=True)
        ]
        return block.assign(suspect=((counts > 1) | (np.concatenate(shared) > 0))[place])

    message = "owner long, file long, part long, n long, bits int, quotients binary, remainders binary"
    answers = (
        prints.select("file", "part", "hash")
        .groupBy("file", "part")
        .applyInPandas(send, message)
        .groupBy("owner")
        .applyInPandas(answer, "file long, part long, owner long, bitmap binary")
    )
    columns = ", ".join(f"{name} {kind}" for name, kind in prints.dtypes)
    return (
        prints.groupBy("file", "part")
        .cogroup(answers.groupBy("file", "part"))
        .applyInPandas(judge, f"{columns}, suspect boolean")
    )


def find_copies(documents: DataFrame) -> DataFrame:
    """Tell for every document which one stands for its text.

    ``documents`` needs doc_id and text; other columns are ignored.  Texts are equal
    when they are identical after each run of white space became one blank; a null
    text counts as empty.  Returns one row per input row: doc_id, keep_id (the smallest
    doc_id of the equal texts), group_size, kept, text_sha256 and the row's physical id.
    Exactly one row of a group is kept, even where rows repeat whole; a null doc_id is
    kept only if the group has no other.
    """
    text = normalised_text(F.col("text"))
    prints = materialize(
        with_row_id(documents)
        .select(
            F.col("doc_id").cast("long").alias("doc_id"),
            F.col(f"{ROW_ID}.file").alias("file"),
            F.col(f"{ROW_ID}.row").alias("row"),
            F.sha2(text, 256).alias("text_sha256"),
            F.octet_length(text).cast("long").alias("length"),
        )
        .withColumns(
            {
                "part": F.shiftright("row", _BLOCK_BITS),
                "hash": F.conv(F.substring("text_sha256", 1, HASH_BITS // 4), 16, 10).cast("long"),
            }
        ),
        "fingerprints",
    )
    judged = materialize(_suspects(prints), "suspects")
    same = ["text_sha256", "length"]
    groups = materialize(
        judged.where("suspect")
        .groupBy(*same)
        .agg(
            F.min(F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "file", "row")).alias("first"),
            F.count(F.lit(1)).alias("group_size"),
        ),
        "copies",
    )
    row_id = F.struct("file", "row").alias(ROW_ID)
    alone = judged.where("not suspect").select(
        "doc_id",
        F.col("doc_id").alias("keep_id"),
        F.lit(1).cast("long").alias("group_size"),
        F.lit(True).alias("kept"),
        "text_sha256",
        row_id,
    )
    grouped = (
        judged.where("suspect")
        .join(groups, same)
        .select(
            "doc_id",
            F.col("first.doc_id").alias("keep_id"),
            "group_size",
            ((F.col("first.file") == F.col("file")) & (F.col("first.row") == F.col("row"))).alias("kept"),
            "text_sha256",
            row_id,
        )
    )
    return alone.union(grouped)


def drop_copies(documents: DataFrame) -> DataFrame:
    """``documents`` with one row for each text, columns unchanged."""
    rows = with_row_id(documents)
    dropped = materialize(find_copies(rows).where("not kept").select(ROW_ID), "dropped")
    return rows.join(broadcast_if_small(dropped), ROW_ID, "left_anti").select(*documents.columns)


def document_copies(spark, folder: str) -> DataFrame:
    """Every document with the one that stays of its equal texts."""
    return find_copies(spark.read.parquet(f"{folder}/documents.parquet")).drop(ROW_ID)
