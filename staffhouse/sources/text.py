"""Plain-text report export: one line per row, in the report's order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffhouse.operators.keys import sequential_index


def write_lines(lines: DataFrame, path: str, column: str = "line") -> None:
    """Write one text line per row of a sorted frame.

    A sorted frame is range partitioned, and part files are numbered in
    partition order, so reading the files by name gives the report order.
    """
    lines.select(F.col(column).alias("value")).write.mode("overwrite").text(path)


def read_lines(spark: SparkSession, path: str, column: str = "line") -> DataFrame:
    """Lines of a text export in the order they were written, with the part file each came from."""
    return _placed_lines(spark, path, column).orderBy(*_PLACE).drop("_block", "_line")


def read_numbered_lines(spark: SparkSession, path: str, column: str = "line") -> DataFrame:
    """Lines of a text export with their position, from 1."""
    return sequential_index(_placed_lines(spark, path, column), _PLACE, "position").select("position", column)


_PLACE = ["file_name", "_block", "_line"]


def _placed_lines(spark: SparkSession, path: str, column: str) -> DataFrame:
    return spark.read.text(path).select(
        F.col("value").alias(column),
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_line"),
    )
