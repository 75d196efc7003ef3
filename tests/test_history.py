"""Record versions, incremental loads, repeated files, quoted files and far dates, on made-up rows."""

from __future__ import annotations

import datetime as dt
from staffhouse.plans.load import load_employee
from staffhouse.sources.delimited import landing_lines, parse_deliveries

from .conftest import at, write_landing

EMPLOYEES = "Employee_ID;Name;Age;Sex;Marital_Status;Grade;Company_ID;Contract_Type;Hire_Date;salary"
KEYLESS = EMPLOYEES.removeprefix("Employee_ID;")
REVIEWS = "Employee_ID;Performance_Score;Performance_Bonus"
ABSENCES = "Employee_ID;Absence_Days;Absence_Date"


def _employee(id_, name, delivery, line, age="40"):
    return (id_, name, age, "Male", "Single", "3", 1, "Contract", "1/1/2010 0:00", "100", delivery, line)


def test_quoted_files_keep_every_line(spark):
    content = '﻿Company_Name;Company_ID;Country\r\n"Alder; ""Sons""";1;Norway\r\n  \r\n;2;"two\nlines"\r\nOak "Ltd";x;Chile\r\nElm;4\r\n'
    files = [
        (1, "a.csv", "Company", at(1), content),
        (2, "b.csv", "Company", at(2), "Company_Name;Country"),
        (3, "c.csv", "Company", at(3), ""),
    ]
    schema = "delivery_id long, batch_file string, target string, received_at timestamp_ntz, content string"
    deliveries, lines = parse_deliveries(spark.createDataFrame(files, schema))
    assert [r["header"] for r in deliveries.orderBy("delivery_id").collect()] == [
        "Company_Name;Company_ID;Country",
        "Company_Name;Country",
        "",
    ]
    assert [tuple(r) for r in landing_lines(lines, "Company").orderBy("line_no").collect()] == [
        (1, 'Alder; "Sons"', "Norway", 1, 1, None),
        (2, None, "two\nlines", 1, 2, None),
        (None, 'Oak "Ltd"', "Chile", 1, 3, "value"),
        (4, "Elm", None, 1, 4, "fields"),
    ]


def test_hot_source_id_needs_no_shuffle_of_lines(spark, tmp_path):
    """Most lines repeat one id; the table of repeated keys is small and is broadcast."""
    employees = [_employee(7, "hot", 1, n) for n in range(1, 5001)] + [_employee(n, "x", 1, 5000 + n) for n in range(10, 60)]
    tables = {"deliveries": [(1, "e.csv", "Employee", EMPLOYEES, at(1))], "employee": employees}
    flagged = load_employee(write_landing(spark, str(tmp_path), tables)).flagged
    assert flagged.where("reason is null").count() == 51
    flagged.collect()
    plan = flagged._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" not in plan.split("== Initial Plan ==")[0]
