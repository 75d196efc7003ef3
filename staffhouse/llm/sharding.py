"""Puts documents into shards that all have the corpus's mixture of sources.

Each source's documents are shuffled and numbered.  A document's number as a share
of its source says how far through the source it stands.  Sorted by that share, the
sources lie interleaved in proportion, and every even cut of the order is a sample
with the same mixture.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staffhouse.operators.keys import ROW_ID, sequential_index, with_row_id
from staffhouse.session import materialize


def shard_documents(documents: DataFrame, shards: int = 8, seed: int = 7) -> DataFrame:
    """Assign every row a shard from 0 and its slot there, without gaps from 0.

    ``documents`` needs doc_id, source and text; other columns are ignored.  Shards
    differ by one row at most, and so do the rows that a source has in each of them.
    Returns doc_id, source, size (UTF-8 bytes and one for the end; a null text has
    none), text_crc32 (a null text counts as empty), shard and slot.  A null source is
    one more source.  The same rows and seed always give the same shards, except that
    rows with the same doc_id may change places.
    """
    text = F.coalesce("text", F.lit(""))
    rows = with_row_id(documents).select(
        F.col("doc_id").cast("long").alias("doc_id"),
        "source",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"),
        F.xxhash64("doc_id", F.lit(seed)).alias("_shuffled"),
        ROW_ID,
    )
    numbered = sequential_index(rows, ["source", "_shuffled", "doc_id", ROW_ID], "_number").drop(ROW_ID)
    sources = materialize(
        numbered.groupBy(F.col("source").alias("_source")).agg(
            F.min("_number").alias("_first"), F.count(F.lit(1)).alias("_rows")
        ),
        "sources",
    )
    total = sources.agg(F.coalesce(F.sum("_rows"), F.lit(0))).first()[0]
    share = (F.col("_number") - F.col("_first") + 0.5) / F.col("_rows")
    spread = numbered.join(sources, F.col("source").eqNullSafe(F.col("_source"))).withColumn("_share", share)
    placed = sequential_index(
        spread.select("doc_id", "source", "size", "text_crc32", "_share", "_number"),
        ["_share", F.xxhash64("source", F.lit(seed)), "_number"],
        "_place",
        start=0,
    )
    shard = F.floor(F.col("_place") * shards / F.lit(max(total, 1)))
    # The first place of a shard is the least one that the division gives to it.
    begin = F.ceil(F.col("shard").cast("long") * total / F.lit(shards))
    return placed.withColumn("shard", shard.cast("int")).select(
        "doc_id", "source", "size", "text_crc32", "shard", (F.col("_place") - begin).cast("long").alias("slot")
    )


def document_shards(spark, folder: str) -> DataFrame:
    """All documents in eight shards of equally many rows."""
    return shard_documents(spark.read.parquet(f"{folder}/documents.parquet"), shards=8).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "source",
    )
