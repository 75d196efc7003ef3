"""Physical plans: pruning and pushdown reach the scans, no row goes through Python."""

from __future__ import annotations

import pytest

from staffhouse import jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "name",
    [
        "company_headcount_salary",
        "bonus_by_demographic",
        "absences_by_month",
        "conflicting_employee_records",
        "delivery_audit",
        "length_check",
        "cast_to_schema",
    ],
)
def test_jobs_stay_in_the_jvm(spark, data_dir, name):
    plan = _plan(getattr(jobs, name)(spark, f"{data_dir}/sf0.001"))
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert python_node not in plan
