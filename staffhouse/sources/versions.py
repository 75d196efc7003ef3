"""A warehouse whose tables change together, one version at a time.

Each write goes to a folder of its own that is never changed again.  A version lists
the folders that make up every table, and comes into force when that short list has
been written.  Readers thus see all tables of one version.  A load that stops before
leaves the version before it in force, with a few folders that no version names.

One writer at a time is assumed, as for any Parquet table.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from staffhouse.sources.warehouse import WarehouseStore

VERSIONS = "_versions"


class VersionedWarehouse:
    """Named tables under one root, readable in every version published so far."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self._store = WarehouseStore(spark, root)

    def versions(self) -> list[int]:
        """Numbers of the complete versions, oldest first."""
        return sorted(int(folder) for folder in self._store.written(VERSIONS))

    def latest(self) -> int:
        """The version in force; 0 before the first."""
        return max(self.versions(), default=0)

    def folders(self, version: int | None = None) -> dict[str, list[str]]:
        """The folders of each table in a version (default: the one in force)."""
        version = self.latest() if version is None else version
        tables: dict[str, list[str]] = {}
        if version:
            for row in self._store.read(f"{VERSIONS}/{version}").orderBy("place").collect():
                tables.setdefault(row["table_name"], []).append(row["folder"])
        return tables

    def read(self, name: str, version: int | None = None) -> DataFrame:
        """A table as it is in a version."""
        return self.read_folders(self.folders(version)[name])

    def read_folders(self, folders: list[str]) -> DataFrame:
        return self.spark.read.parquet(*[self._store.path(folder) for folder in folders])

    def register(self, version: int | None = None) -> None:
        """Let SQL text in this session find the tables of a version by name, in any letter case."""
        for name, folders in self.folders(version).items():
            self.read_folders(folders).createOrReplaceTempView(name)

    def draft(self) -> "Draft":
        """Begin the next version; it starts as a copy of the one in force."""
        return Draft(self, self._store, self.latest())


class Draft:
    """The next version of a warehouse, which nobody reads before it is published."""

    def __init__(self, warehouse: VersionedWarehouse, store: WarehouseStore, base: int):
        self._warehouse, self._store, self.base = warehouse, store, base
        self.tables = warehouse.folders(base)

    def _stage(self, df: DataFrame, name: str) -> str:
        folder = f"{name}/{uuid.uuid4().hex}"
        self._store.write(df, folder)
        return folder

    def append(self, name: str, df: DataFrame) -> None:
        """Add rows to a table, or create it with them."""
        self.tables[name] = [*self.tables.get(name, []), self._stage(df, name)]

    def replace(self, name: str, df: DataFrame) -> None:
        """Give a table new contents; ``df`` may read the old ones."""
        self.tables[name] = [self._stage(df, name)]

    def exists(self, name: str) -> bool:
        return name in self.tables

    def read(self, name: str) -> DataFrame:
        """A table as the next version will hold it."""
        return self._warehouse.read_folders(self.tables[name])

    def publish(self) -> int:
        """Put the new version into force and return its number."""
        if self._warehouse.latest() != self.base:
            raise RuntimeError(f"version {self.base + 1} was published by another load")
        rows = [(name, folder) for name, folders in self.tables.items() for folder in folders]
        listed = self._warehouse.spark.createDataFrame(
            [(place, *row) for place, row in enumerate(rows)], "place long, table_name string, folder string"
        )
        # What a stopped attempt left of the same list is replaced.
        self._store.write(listed.coalesce(1), f"{VERSIONS}/{self.base + 1}", mode="overwrite")
        return self.base + 1
