"""Versioned loads: new files, stopped runs, late employees and refreshed reports."""

from __future__ import annotations

import pytest

from staffhouse.plans import daily
from staffhouse.plans.reports import standard_reports
from staffhouse.schema import SPECS
from staffhouse.sources.delimited import landing_lines, parse_deliveries
from staffhouse.sources.versions import VERSIONS, VersionedWarehouse
from staffhouse.sources.warehouse import WarehouseStore

from .conftest import at, multiset, write_landing

FILES = "delivery_id long, batch_file string, target string, received_at timestamp_ntz, content string"
EMPLOYEE = ";".join(SPECS["Employee"].header)


def _employee_line(key, name="Ann", company=1, salary=1000):
    return f"{key};{name};30;Female;Single;3;{company};Full-time;01/02/2005 10:00;{salary}"


@pytest.fixture
def loaded(spark, tmp_path):
    """Two employees of one company, a review of each, and one of an employee yet unknown."""
    deliveries = [
        (1, "c.csv", "Company", "Company_ID;Company_Name;Country", at(1)),
        (2, "e.csv", "Employee", EMPLOYEE, at(2)),
        (3, "p.csv", "Performance", "Employee_ID;Performance_Score;Performance_Bonus", at(3)),
    ]
    people = [
        (k, "Ann", "30", "Female", "Single", "3", 1, "Full-time", "01/02/2005 10:00", "1000", 2, k) for k in (1, 2)
    ]
    reviews = [(1, 70.0, 1000.0, 3, 1), (2, 70.0, 2000.0, 3, 2), (9, 70.0, 4000.0, 3, 3), (9, 70.0, 4000.0, 3, 3)]
    tables = {"deliveries": deliveries, "company": [(1, "One", "FR", 1, 1)], "employee": people, "performance": reviews}
    warehouse = VersionedWarehouse(spark, str(tmp_path / "warehouse"))
    daily.publish_full_load(write_landing(spark, str(tmp_path / "landing"), tables), warehouse)
    return warehouse


@pytest.fixture
def files(spark):
    contents = [
        (11, "c2.csv", "Company", "Company_ID;Company_Name;Country\n1;Again;FR\n2;Two;DE\n2;Late;DE\nx;Bad;DE\n"),
        (12, "e2.csv", "Employee", "\n".join([EMPLOYEE, _employee_line(9, "Cy", 2), _employee_line(2), "1;2"])),
        (13, "e3.csv", "Employee", EMPLOYEE.split(";", 1)[1] + "\n" + _employee_line("", "No key").split(";", 1)[1]),
        (14, "p2.csv", "Performance", "Employee_ID;Performance_Score;Performance_Bonus\n9;50;3000\n77;50;1\n;50;\n"),
        (15, "a2.csv", "Absences", "Employee_ID;Absence_Days\n1;3\n2;two\n"),
    ]
    return spark.createDataFrame([(k, name, target, at(9), text) for k, name, target, text in contents], FILES)


def _counts(frame):
    return {row["table_name"]: tuple(row)[1:] for row in frame.collect()}


def test_new_files_are_checked_against_stored_rows(loaded, files):
    assert _counts(daily.load_new_files(files, loaded)) == {
        "Company": (4, 1, 3, 2), "Employee": (4, 2, 2, 4), "Performance": (3, 2, 1, 4), "Absences": (2, 1, 1, 1)
    }
    keys = {row["employee_id"]: row["name"] for row in loaded.read("Employee").collect()}
    assert keys == {1: "Ann", 2: "Ann", 9: "Cy", 2**62: "No key"}
    rejects = loaded.read("rejects").where("delivery_id > 10").select("batch_file", "line_no", "reason")
    assert multiset(rejects.collect()) == multiset(
        [
            ("c2.csv", 1, "key"), ("c2.csv", 3, "key"), ("c2.csv", 4, "value"), ("e2.csv", 2, "key"),
            ("e2.csv", 3, "fields"), ("p2.csv", 2, "orphan"), ("a2.csv", 2, "value"),
        ]
    )
    assert loaded.read("hires_in_period").first()[0] == 0 and loaded.read("bonus_listing").count() == 3


def test_a_second_run_adds_nothing(loaded, files):
    daily.load_new_files(files, loaded)
    again = _counts(daily.load_new_files(files, loaded))
    assert again == {"Company": (0, 0, 0, 2), "Employee": (0, 0, 0, 4), "Performance": (0, 0, 0, 4), "Absences": (0, 0, 0, 1)}
    assert loaded.versions() == [1, 2]


@pytest.mark.parametrize("stop_at", ["Employee", "Performance", "rejects", "bonus_listing", VERSIONS])
def test_a_stopped_run_leaves_the_version_in_force(loaded, files, monkeypatch, stop_at):
    before = {name: multiset(loaded.read(name).collect()) for name in SPECS}
    write = WarehouseStore.write

    def failing(self, df, name, mode="append"):
        if name.split("/")[0] == stop_at:
            raise OSError("disk full")
        write(self, df, name, mode)

    with monkeypatch.context() as patched:
        patched.setattr(WarehouseStore, "write", failing)
        with pytest.raises(OSError):
            daily.load_new_files(files, loaded)
    assert {name: multiset(loaded.read(name).collect()) for name in SPECS} == before
    assert _counts(daily.load_new_files(files, loaded))["Employee"] == (4, 2, 2, 4)
    assert {name: multiset(loaded.read(name, version=1).collect()) for name in SPECS} == before


@pytest.mark.parametrize("written", range(9))
def test_a_stopped_reload_replaces_no_table(spark, loaded, tmp_path, monkeypatch, written):
    before = {name: multiset(loaded.read(name).collect()) for name in SPECS}
    write, done = WarehouseStore.write, []

    def failing(self, df, name, mode="append"):
        if len(done) == written:
            raise OSError("disk full")
        done.append(name)
        write(self, df, name, mode)

    monkeypatch.setattr(WarehouseStore, "write", failing)
    with pytest.raises(OSError):
        daily.publish_full_load(write_landing(spark, str(tmp_path / "none"), {}), loaded)
    assert {name: multiset(loaded.read(name).collect()) for name in SPECS} == before


def test_sql_text_reads_one_version(spark, loaded, files):
    daily.load_new_files(files, loaded)
    text = "SELECT count(*) FROM employee JOIN COMPANY USING (company_id)"
    for version, rows in ((1, 2), (2, 4), (None, 4)):
        loaded.register(version)
        assert spark.sql(text).first()[0] == rows


def test_two_loads_cannot_publish_the_same_version(loaded):
    one, other = loaded.draft(), loaded.draft()
    one.publish()
    with pytest.raises(RuntimeError):
        other.publish()


def test_waiting_lines_load_once_their_employee_is_known(loaded, files):
    assert daily.load_waiting_lines(loaded).count() == 0
    daily.load_new_files(files, loaded)
    found = daily.load_waiting_lines(loaded)
    assert [tuple(row) for row in found.collect()] == [("Performance", 3, 3, 9)] * 2
    assert loaded.read("Performance").count() == 6
    assert loaded.read("rejects").where("reason = 'orphan'").select("delivery_id", "line_no").collect() == [(14, 2)]
    assert daily.load_waiting_lines(loaded).count() == 0 and loaded.versions() == [1, 2, 3]


def _recomputed(warehouse):
    tables = [warehouse.read(name) for name in ("Company", "Employee", "Performance", "Absences")]
    reports = standard_reports(*tables)
    names = {"company_headcount_salary": 2, "bonus_by_demographic": 3, "absences_by_month": 1}
    rows = []
    for name, groups in names.items():
        for row in reports[name]().collect():
            texts = [None if value is None else str(value) for value in row[:groups]] + [None] * (3 - groups)
            rows.append((name, *texts, None if row[-1] is None else float(row[-1])))
    return multiset(rows)


def _values(report):
    return multiset(report.select("report", "group_1", "group_2", "group_3", "value").collect())
