"""Key operators: first-wins primary keys, gap-free numbering and key remapping.

None of them puts all rows of one key, one file or one group of copies into a
single task.  First-wins picks the earliest line per key with a partially
aggregated minimum, so a key held by a third of all rows is combined on the
map side.  Numbering sorts by a total order (ties between identical copies
broken by a per-row id), so range partitioning can split any hot group.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from staffhouse.session import materialize

# monotonically_increasing_id puts the partition index above bit 33.
_PARTITION_SHIFT = 33
_ROW_MASK = (1 << _PARTITION_SHIFT) - 1

ROW_ID = "_row_id"
ROW_ID_TYPE = "struct<file:bigint,row:bigint>"


# Plan steps that hand on a row of a stored table once at most.
_ROW_BY_ROW = re.compile(r"[ +:-]*(Project|Filter|SubqueryAlias|Relation) ")


def _is_stored(df: DataFrame) -> bool:
    """Whether ``df`` reads one stored table without repeating any of its rows."""
    plan = df._jdf.queryExecution().analyzed().toString()
    return all(_ROW_BY_ROW.match(line) for line in plan.splitlines())


def _physical_id() -> Column:
    # The file is named by a 64-bit hash of its path: two longs per row travel
    # through the key-check shuffle instead of a path string.
    return F.struct(
        F.xxhash64(F.col("_metadata.file_path")).alias("file"), F.col("_metadata.row_index").alias("row")
    )


def with_row_id(df: DataFrame) -> DataFrame:
    """Tag each physical row with its file (hashed) and row position.

    Identical copies of a line get distinct ids, which lets exactly one copy
    win a key.  The id comes from the Parquet scan itself, so every read of
    the same files agrees on it, across task retries and across the two
    branches of a self-join.  Any other frame, such as one that explodes or joins
    stored rows and so may repeat them, is first written to the shared folder.
    """
    if ROW_ID in df.columns:
        return df
    if _is_stored(df):
        try:
            return df.withColumn(ROW_ID, _physical_id())
        except AnalysisException:  # a stored table of another format
            pass
    return materialize(df, "lines").withColumn(ROW_ID, _physical_id())


def first_per_key(
    candidates: DataFrame, key: str, order: Sequence[str], name: str = "_first", repeated: bool = False
) -> DataFrame:
    """The earliest row per non-null ``key`` under ``order``.

    Returns one row per key with a struct column ``name`` holding the
    ``order`` values of the winning row.  The minimum is aggregated partially
    on the map side, so a hot key costs one row per map task in the shuffle.
    With ``repeated`` only keys of more than one row are returned.
    """
    firsts = (
        candidates.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.min(F.struct(*[F.col(c) for c in order])).alias(name), F.count(F.lit(1)).alias("_rows"))
    )
    return (firsts.where("_rows > 1") if repeated else firsts).drop("_rows")


def sequential_index(
    df: DataFrame, order: Sequence[str | Column], name: str = "_seq", start: int = 1
) -> DataFrame:
    """Number rows ``start, start+1, ...`` in ``order``, without gaps.

    ``order`` must be a total order over the rows.  The rows are range
    partitioned and sorted, then numbered inside each partition; a table of
    per-partition counts (one row per partition) gives each partition its
    offset.  No step sees more than one partition of data rows, and the
    result does not depend on how the input was split.
    """
    ordered = df.orderBy(*order).withColumn("_pos", F.monotonically_increasing_id())
    ordered = materialize(ordered)
    part = F.shiftright("_pos", _PARTITION_SHIFT).alias("_part")
    counts = ordered.groupBy(part).agg(F.count(F.lit(1)).alias("_rows"))
    offsets = counts.select(
        "_part",
        (
            F.coalesce(
                F.sum("_rows").over(
                    Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
                ),
                F.lit(0),
            )
        ).alias("_offset"),
    )
    # One row per partition: the size bound that makes the broadcast safe.
    return (
        ordered.withColumn("_part", F.shiftright("_pos", _PARTITION_SHIFT))
        .join(F.broadcast(offsets), "_part")
        .withColumn(
            name,
            F.col("_offset") + (F.col("_pos").bitwiseAND(F.lit(_ROW_MASK))) + F.lit(start),
        )
        .drop("_part", "_pos", "_offset")
    )


def remap_keys(df: DataFrame, key_map: DataFrame, key: str, old: str, new: str) -> DataFrame:
    """Rewrite ``key`` of ``df`` through ``key_map`` (``old`` to ``new``).

    Rows whose key is NULL or absent from the map keep their value.  The map
    holds one row per old key; a hot key on ``df``'s side is split by the
    adaptive skew-join handling.
    """
    mapping = key_map.select(F.col(old).alias("_old_key"), F.col(new).alias("_new_key"))
    return (
        df.join(mapping, df[key] == mapping["_old_key"], "left")
        .withColumn(key, F.coalesce(F.col("_new_key"), F.col(key)))
        .drop("_old_key", "_new_key")
    )
