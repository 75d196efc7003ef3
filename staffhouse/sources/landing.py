"""The landing zone: raw delivered lines before any validation.

A landing zone is a folder holding one Parquet table per kind of data:
``deliveries`` (one row per delivered file, with its header line and arrival
time) and ``company``, ``employee``, ``performance`` and ``absences`` (one row
per data line, tagged with its ``delivery_id`` and 1-based ``line_no``).
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from staffhouse.schema import LANDING_SCHEMAS, SPECS

LANDING_TABLES = ("deliveries", "company", "employee", "performance", "absences")


@dataclass
class Landing:
    """Lazy DataFrames over the five landing tables."""

    deliveries: DataFrame
    company: DataFrame
    employee: DataFrame
    performance: DataFrame
    absences: DataFrame
    _profile: dict | None = field(default=None, repr=False)

    def _delivery_profile(self) -> dict:
        if self._profile is None:
            self._profile = delivery_profile(self.deliveries)
        return self._profile

    @property
    def delivery_count(self) -> int:
        """Number of delivered files.  Bounds every per-delivery table."""
        return self._delivery_profile()["deliveries"]

    def has_keyless_files(self, table_name: str) -> bool:
        """True when some conforming file of ``table_name`` lacks the key column."""
        return bool(self._delivery_profile().get(table_name))

    def lines(self, table_name: str) -> DataFrame:
        """Landing lines that feed the warehouse table ``table_name``."""
        return getattr(self, SPECS[table_name].landing)


def delivery_profile(deliveries: DataFrame) -> dict:
    """Delivery count and which tables have files without their key column.

    One small job over the deliveries table (one row per delivered file).
    """
    from pyspark.sql import functions as F

    from staffhouse.operators.headers import conforms, header_names

    names = header_names()
    aggs = [F.count(F.lit(1)).alias("deliveries")]
    for table_name, spec in SPECS.items():
        if spec.key_header:
            keyless = conforms(names, spec) & ~F.array_contains(names, spec.key_header)
            aggs.append(F.max(keyless.cast("int")).alias(table_name))
    return deliveries.agg(*aggs).first().asDict()


def landing_with(deliveries: DataFrame, table_name: str, lines: DataFrame, profile: dict | None = None) -> Landing:
    """A landing view holding only ``lines`` for ``table_name`` (a stream or one batch)."""
    spark = lines.sparkSession
    tables = {
        name: spark.createDataFrame([], LANDING_SCHEMAS[name]) for name in LANDING_TABLES if name != "deliveries"
    }
    tables[SPECS[table_name].landing] = lines
    return Landing(deliveries=deliveries, _profile=profile, **tables)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_landing_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One landing table read with its declared schema (no inference pass)."""
    schema = LANDING_SCHEMAS[name]
    return spark.read.schema(schema).parquet(table_path(folder, name))


def read_landing(spark: SparkSession, folder: str) -> Landing:
    """Open the landing zone stored under ``folder``."""
    return Landing(**{name: read_landing_table(spark, folder, name) for name in LANDING_TABLES})
