"""The warehouse store: typed tables kept as Parquet folders under one root.

Tables are addressed by name (``Company``, ``Employee``, ``Performance``,
``Absences``, ``rejects`` and report tables).  Writes append by default, as
a loader that re-reads its files would; ``overwrite`` replaces a table.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

REJECTS = "rejects"


@dataclass(frozen=True)
class WarehouseStore:
    """A folder of Parquet tables."""

    spark: SparkSession
    root: str

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    def exists(self, name: str) -> bool:
        """Whether a write of the table, or of one of its partitions, was ever completed.

        A write that was stopped leaves a folder without Spark's success marker.
        """
        return bool(self._found(f"{name}/{{_SUCCESS,*/_SUCCESS}}"))

    def written(self, name: str) -> list[str]:
        """The folders within ``name`` whose writes were completed."""
        return [status.getPath().getParent().getName() for status in self._found(f"{name}/*/_SUCCESS")]

    def _found(self, pattern: str) -> list:
        paths = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self.path(pattern))
        fs = paths.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        return list(fs.globStatus(paths) or [])

    def ensure(self, name: str, schema: T.StructType) -> None:
        """Create ``name`` as an empty table with ``schema`` unless it exists."""
        if not self.exists(name):
            self.spark.createDataFrame([], schema).write.mode("append").parquet(self.path(name))

    def write(self, df: DataFrame, name: str, mode: str = "append") -> None:
        if mode not in ("append", "overwrite"):
            raise ValueError("mode must be 'append' or 'overwrite'")
        df.write.mode(mode).parquet(self.path(name))

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))
