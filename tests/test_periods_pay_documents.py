"""Absence periods, pay gaps, reviews as of their arrival, free-form documents and key ranges, on made-up rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from staffhouse.plans import reports
from staffhouse.sources import documents

from .conftest import multiset


def _day(day):
    return dt.date(2025, 3, day)


def test_periods_merge_lines_that_touch(spark):
    lines = [
        (1, 3, _day(1)), (1, 3, _day(1)), (1, 1, _day(2)), (1, 2, _day(4)), (1, 1, _day(7)), (1, 20, _day(9)),
        (1, 1, _day(12)), (1, 2, _day(29)), (2, 1, _day(1)), (2, 0, _day(2)), (2, -1, _day(3)), (2, None, _day(3)),
        (2, 4, None), (None, 4, _day(5)),
    ]
    absences = spark.createDataFrame(lines, "employee_id long, absence_days int, absence_date date")
    assert multiset(reports.absence_periods(absences).collect()) == multiset(
        [(1, _day(1), _day(5), 5, 4), (1, _day(7), _day(7), 1, 1), (1, _day(9), _day(30), 22, 3), (2, _day(1), _day(1), 1, 1)]
    )


def test_pay_gap_uses_exact_medians(spark):
    pay = [
        (1, "Female", 10), (1, " f ", 20), (1, "FEMALE", 1000), (1, "Male", 30), (1, "m", 50), (1, "x", 7), (1, None, 7),
        (1, "male", None), (2, "M", 0), (2, "F", 5), (3, "F", 5), (4, None, 5), (None, "F", 5), (9, "F", 5),
    ]
    employees = spark.createDataFrame(pay, "company_id long, sex string, salary int")
    companies = spark.createDataFrame([(k, "Same") for k in (1, 2, 3, 4, 5)], "company_id long, company_name string")
    assert multiset(reports.pay_gap_by_company(employees, companies).collect()) == multiset(
        [(1, "Same", 3, 2, 20.0, 40.0, 50.0), (2, "Same", 1, 1, 5.0, 0.0, None), (3, "Same", 1, 0, 5.0, None, None)]
    )


def test_documents_keep_fields_nobody_expected(spark, tmp_path):
    lines = [
        ("Employee", ["Name", "Hire_Date", "it's\\new"], ["Ann", "2/3/2005 4:05", "-1.50"]),
        ("Employee", ["Name", "SALARY", "Name"], ["NaN", "007", "second"]),
        ("Employee", ["Name", "Hire_Date"], ["", "31/02/2005 10:00"]),
        ("Employee", ["Name", "Hire_Date"], ["one field"]),
        ("Company", ["name"], ["1e5"]),
    ]
    parsed = spark.createDataFrame(lines, "target string, names array<string>, fields array<string>")
    documents.write_collections(documents.line_documents(parsed), str(tmp_path))
    stored = documents.read_collections(spark, str(tmp_path))
    assert multiset(documents.collection_fields(stored).collect()) == multiset(
        [
            ("Employee", "Name", 3, 1, 0), ("Employee", "Hire_Date", 2, 1, 0), ("Employee", "it's\\new", 1, 1, 1),
            ("Employee", "SALARY", 1, 1, 1), ("Company", "name", 1, 1, 0),
        ]
    )
    fields = [documents.document_field(name) for name in ("Name", "it's\\new", "SALARY")]
    hired = documents.document_field("Hire_Date", "timestamp_ntz")
    found = stored.where("collection = 'Employee'").select(*fields, hired).collect()
    assert multiset(found) == multiset(
        [("Ann", "-1.50", None, dt.datetime(2005, 3, 2, 4, 5)), (None, None, "007", None), (None, None, None, None)]
    )
