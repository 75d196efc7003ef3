"""Shared fixtures: one local Spark session and helpers to build landing zones."""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from staffhouse.schema import LANDING_SCHEMAS
from staffhouse.session import RECOMMENDED_CONF
from staffhouse.sources.landing import read_landing


@pytest.fixture(scope="session")
def spark():
    builder = (
        SparkSession.builder.master("local[4]")
        .appName("staffhouse-tests")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="staffhouse-test-ckpt-"))
    yield session


@pytest.fixture(scope="session")
def data_dir() -> str:
    """Folder holding the sample landing zones sf0.001, sf0.01, sf0.1 and odd."""
    return os.environ["TEST_DATA_DIR"]


def write_landing(spark, folder: str, tables: dict[str, list[tuple]]):
    """Write landing tables built from Python rows to ``folder`` and open them."""
    for name, schema in LANDING_SCHEMAS.items():
        rows = tables.get(name, [])
        spark.createDataFrame(rows, schema).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    return read_landing(spark, folder)


def at(day: int, hour: int = 0) -> dt.datetime:
    """An arrival instant in January 2024."""
    return dt.datetime(2024, 1, day, hour, 0)


def canonical(value):
    """A hashable, order-free form of a result value for multiset comparison."""
    if hasattr(value, "asDict"):
        return tuple(sorted((k, canonical(v)) for k, v in value.asDict().items()))
    if isinstance(value, dict):
        return tuple(sorted((k, canonical(v)) for k, v in value.items()))
    if isinstance(value, list):
        return tuple(sorted((canonical(v) for v in value), key=repr))
    if isinstance(value, tuple):
        return tuple(canonical(v) for v in value)
    if isinstance(value, float) and math.isnan(value):
        return "NaN"
    return value


def multiset(rows) -> list:
    return sorted((tuple(canonical(v) for v in row) for row in rows), key=repr)
