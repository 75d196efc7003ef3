"""Jobs on one small invented landing zone, with the rows that they should return written out."""

from __future__ import annotations

import datetime as dt

import pytest

from staffhouse import jobs
from staffhouse.schema import SPECS

from .conftest import at, multiset, write_landing

HEADERS = {name: ";".join(spec.header) for name, spec in SPECS.items()}


def _employee(key, name, sex, company, hired, salary, line, delivery=2):
    return (key, name, "30", sex, "Single", "3", company, "Full-time", hired, salary, delivery, line)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    february = dt.datetime(2024, 2, 10)
    tables = {
        "deliveries": [
            (1, "c.csv", "Company", HEADERS["Company"], at(1)),
            (2, "e.csv", "Employee", HEADERS["Employee"], at(2)),
            (3, "p.csv", "Performance", HEADERS["Performance"], at(3)),
            (4, "a.csv", "Absences", HEADERS["Absences"], at(4)),
            (5, "a.csv", "Absences", HEADERS["Absences"], february),
            (6, "x.csv", "Absences", "Employee_ID", february),
        ],
        "company": [(10, "Ash", "FR", 1, 1), (11, "Elm", None, 1, 2), (11, "Again", "FR", 1, 3)],
        "employee": [
            _employee(1, "Ann", "Female", 10, "01/02/2005 10:00", "1000", 1),
            _employee(2, "Bob", "Male", 10, "03/02/2005 10:00", "2001", 2),
            _employee(3, None, None, 11, "n/a", None, 3),
            _employee(4, "Dee", "Male", 99, "05/06/2007 00:00", "5", 4),
            _employee(5, "Eve", "Male", 10, "01/01/2001 00:00", "many", 5),
        ],
        "performance": [
            (1, 50.0, 1500.0, 3, 1), (1, 50.0, 1500.0, 3, 1), (2, 50.0, 1000.25, 3, 2), (2, 50.0, None, 3, 3),
            (3, 50.0, None, 3, 4), (4, 50.0, 9.0, 3, 5), (5, 50.0, 1.0, 3, 6), (None, 50.0, 1.0, 3, 7),
        ],
        "absences": [
            (1, 2, "2024-01-01", 4, 1), (1, 3, "2023-11-20", 4, 2), (2, None, "2024-01-03", 4, 3), (4, 7, None, 4, 4),
            (1, 2, "2024-01-01", 5, 1), (77, 1, "2024-01-01", 5, 2), (1, 1, "2024-01-01", 6, 1), (1, 1, "2024-01-01", 6, 1),
        ],
    }
    path = str(tmp_path_factory.mktemp("landing"))
    write_landing(spark, path, tables)
    return path


EXPECTED = {
    "bonus_by_company": [
        (10, "FR", "Ash", 4, (1500.0 + 1500.0 + 1000.25) / 3, 1500.0),
        (11, None, "Elm", 1, None, None),
    ],
    "absence_days_by_company": [(10, "FR", "Ash", 7, 2)],
    "employee_activity_profile": [
        (1, 10, 2, 1500.0, 3, 7), (2, 10, 2, 1000.25, 1, 0), (3, 11, 1, None, 0, 0), (4, 99, 1, 9.0, 1, 7),
    ],
    "late_absence_lines": [(2024, 1, 3, 1, 45), (2024, 2, 1, 1, 40)],
    "redelivered_files": [("Absences", "a.csv", 2, 4, 2)],
    "reject_summary": [
        ("Company", "key", 1, 1), ("Employee", "type", 1, 1), ("Performance", "orphan", 1, 1),
        ("Absences", "header", 2, 1), ("Absences", "orphan", 1, 1),
    ],
    "hires_by_company_month": [(10, 2005, 2, 2), (99, 2007, 6, 1)],
    "bonus_listing_named": [
        ("Ann", "Female", 30, "3", 1500.0), ("Ann", "Female", 30, "3", 1500.0), ("Bob", "Male", 30, "3", 1000.25),
        ("Dee", "Male", 30, "3", 9.0), ("Bob", "Male", 30, "3", None), (None, None, 30, "3", None),
    ],
    "jdbc_roundtrip": [
        (1, "Ann", 30, "Female", "Single", "3", 10, "Full-time", dt.date(2005, 2, 1), 1000),
        (2, "Bob", 30, "Male", "Single", "3", 10, "Full-time", dt.date(2005, 2, 3), 2001),
        (3, None, 30, None, "Single", "3", 11, "Full-time", None, None),
        (4, "Dee", 30, "Male", "Single", "3", 99, "Full-time", dt.date(2007, 6, 5), 5),
    ],
}


@pytest.mark.parametrize("name", sorted(EXPECTED))
def test_job_returns_the_rows_written_out(spark, folder, name):
    assert multiset(getattr(jobs, name)(spark, folder).collect()) == multiset(EXPECTED[name])


def test_refused_lines_per_month_of_arrival(spark, folder):
    found = {tuple(row) for row in jobs.reject_trend_by_month(spark, folder).collect()}
    assert {row[-1] for row in found if "orphan" in row and "Absences" in row} == {1} and len(found) == 5


def test_report_lines_as_people_read_them(spark, folder):
    found = sorted(tuple(row) for row in jobs.standard_reports_text(spark, folder).collect())
    lines = {number: [line for report, _, line in found if report == number] for number in range(1, 6)}
    assert len(lines[1]) == 2 and "1500.5" in lines[1][0] and "Non disponible" in lines[1][1]
    assert lines[2] == ["Total employés : 2"]
    assert lines[3] == [
        "Sexe: Female, Âge: 30, Grade: 3, Bonus Moyen: 1500.0",
        "Sexe: Male, Âge: 30, Grade: 3, Bonus Moyen: 504.62",
        "Sexe: None, Âge: 30, Grade: 3, Bonus Moyen: Non disponible",
    ]
    assert lines[4][2:4] == ["Nom: Bob, Sexe: Male, Âge: 30, Grade: 3, Bonus: 1000.25", "Nom: Dee, Sexe: Male, Âge: 30, Grade: 3, Bonus: 9.0"]
    assert lines[5] == ["Mois: None, Total Absences: 7", "Mois: 1, Total Absences: 4", "Mois: 11, Total Absences: 3"]
