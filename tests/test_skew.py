"""A hot employee id: the orphan check's join is split across tasks.

One employee holds most absence lines (made up for the test).  With the
skew thresholds lowered to this size, adaptive execution must split the
hot partition of the lines' side instead of giving it to one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F
from staffhouse.plans.load import load_absences, load_employee
from staffhouse.plans.reports import absence_totals_by_employee

from .conftest import at, write_landing

EMP_HEADER = "Employee_ID;Name;Age;Sex;Marital_Status;Grade;Company_ID;Contract_Type;Hire_Date;salary"


def test_hot_employee_is_split(spark, tmp_path):
    employees = [
        (i, f"person_{i}", "40", "Male", "Single", "3", 1, "Contract", "1/1/2010 0:00", "100", 1, i)
        for i in range(1, 201)
    ]
    absences = [(7, 1, "2025-01-02", 2, n) for n in range(1, 20001)]
    absences += [(i, 2, "2025-02-03", 2, 20000 + i) for i in range(1, 401)]
    landing = write_landing(
        spark,
        str(tmp_path / "landing"),
        {
            "deliveries": [
                (1, "employee.csv", "Employee", EMP_HEADER, at(1)),
                (2, "absences.csv", "Absences", "Employee_ID;Absence_Days;Absence_Date", at(2)),
            ],
            "employee": employees,
            "absences": absences,
        },
    )
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "16",
    }
    previous = {k: spark.conf.get(k, None) for k in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        absences_load = load_absences(landing, load_employee(landing))
        flagged = absences_load.flagged
        rows = flagged.collect()
        plan = flagged._jdf.queryExecution().executedPlan().toString()
        assert "skew=true" in plan
        assert len(rows) == 20400
        assert sum(1 for r in rows if r["reason"] == "orphan") == 200
        totals = {r["employee_id"]: r["total_days"] for r in absence_totals_by_employee(absences_load.accepted).collect()}
        assert totals[7] == 20000 + 2
        assert dt.date(2025, 1, 2) == absences_load.accepted.where(F.col("employee_id") == 7).agg(F.min("absence_date")).first()[0]
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def test_lines_of_known_employees_are_not_shuffled(spark, tmp_path):
    # Made-up rows: more employees than a broadcast may take, and one unknown id.
    landing = write_landing(
        spark,
        str(tmp_path / "landing"),
        {
            "deliveries": [
                (1, "employee.csv", "Employee", EMP_HEADER, at(1)),
                (2, "absences.csv", "Absences", "Employee_ID;Absence_Days;Absence_Date", at(2)),
            ],
            "employee": [
                (i * 7919, f"person_{i}", "40", "Male", "Single", "3", 1, "Contract", "1/1/2010 0:00", "100", 1, i)
                for i in range(1, 5001)
            ],
            "absences": [(7919, 1, "2025-01-02", 2, n) for n in range(1, 2001)] + [(5, 1, "2025-01-02", 2, 2001)],
        },
    )
    employees = load_employee(landing).materialized()
    previous = {k: spark.conf.get(k, None) for k in ("spark.sql.autoBroadcastJoinThreshold",)}
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "4k")
        flagged = load_absences(landing, employees).flagged
        rows = flagged.collect()
        plan = flagged._jdf.queryExecution().executedPlan().toString()
    finally:
        for key, value in previous.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
    assert "Exchange hashpartitioning" not in plan
    assert [r["employee_id"] for r in rows if r["reason"] == "orphan"] == [5]
    assert len(rows) == 2001
