"""Loads that were stopped early, text order over several files, and parents before children."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from staffhouse.functions.parsing import parse_hire_instant, whole_number
from staffhouse.plans.restart import RestartableLoad
from staffhouse.schema import SPECS
from staffhouse.sources import text
from staffhouse.sources.warehouse import WarehouseStore

from .conftest import at, write_landing

EMPLOYEE_HEADER = ";".join(SPECS["Employee"].header)


def _employee(key, name, delivery, line):
    return (key, name, "30", "Female", "Single", "3", 1, "Full-time", "01/02/2005 10:00", "1000", delivery, line)


@pytest.fixture(scope="module")
def landing(spark, tmp_path_factory):
    """Three files send the same employee; the first one is registered for another table."""
    deliveries = [
        (1, "a.csv", "Performance", EMPLOYEE_HEADER, at(1)),
        (2, "b.csv", "Employee", EMPLOYEE_HEADER, at(2)),
        (3, "c.csv", "Employee", EMPLOYEE_HEADER, at(3)),
    ]
    employees = [_employee(7, name, n, 1) for n, name in ((1, "First"), (2, "Second"), (3, "Third"))]
    folder = str(tmp_path_factory.mktemp("landing"))
    return write_landing(spark, folder, {"deliveries": deliveries, "employee": employees})


def _names(store):
    return sorted(row["name"] for row in store.read("Employee").select("name").collect())


@pytest.mark.parametrize("table", ["_steps", "_progress", "Employee", "rejects"])
def test_load_resumes_after_a_first_write_was_stopped(spark, landing, tmp_path, table):
    os.makedirs(tmp_path / table / "_temporary" / "0")
    store = WarehouseStore(spark, str(tmp_path))
    assert not store.exists(table)
    assert RestartableLoad(landing, store, deliveries_per_step=1).run()
    assert len(_names(store)) == 1


def test_text_lines_come_back_in_order_from_several_files(spark, tmp_path):
    path = str(tmp_path / "report")
    lines = spark.range(1000).select(F.format_string("line %04d", "id").alias("line"))
    text.write_lines(lines.repartitionByRange(5, "line").sortWithinPartitions("line"), path)
    found = text.read_lines(spark, path).collect()
    assert len({row["file_name"] for row in found}) > 1
    assert [row["line"] for row in found] == [f"line {k:04d}" for k in range(1000)]


def test_trailing_line_breaks_are_no_part_of_a_value(spark):
    rows = spark.createDataFrame([("41", "1/2/2005 3:04"), ("41\n", "1/2/2005 3:04\n"), ("41\r", "1/2/2005 3:04\r")], "n string, d string")
    found = rows.select(whole_number("n").alias("n"), parse_hire_instant("d").alias("d")).collect()
    assert [tuple(row) for row in found] == [(41, dt.datetime(2005, 2, 1, 3, 4)), (None, None), (None, None)]
