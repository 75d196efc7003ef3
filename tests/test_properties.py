"""Properties that hold whatever the data or the partitioning."""

from __future__ import annotations

import pytest

from staffhouse.operators.keys import sequential_index
from staffhouse.sources.landing import read_landing


@pytest.fixture(scope="module")
def odd_landing(spark, data_dir):
    return read_landing(spark, f"{data_dir}/odd")


def test_numbering_does_not_depend_on_partitioning(spark):
    rows = [(i % 7, i // 7, i) for i in range(500)] + [(3, 3, 10_000)] * 40
    df = spark.createDataFrame(rows, "a int, b int, c int")
    results = []
    for partitions in ("1", "5", "13"):
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
        numbered = sequential_index(df.repartition(int(partitions)), ["a", "b", "c"], name="n")
        results.append(sorted((r["a"], r["b"], r["c"], r["n"]) for r in numbered.collect()))
    spark.conf.set("spark.sql.shuffle.partitions", "4")
    assert results[0] == results[1] == results[2]
    assert [r[3] for r in results[0]] == list(range(1, 541))


def test_report_suite_stores_all_five_reports(spark, data_dir):
    from staffhouse import jobs

    sample = f"{data_dir}/sf0.001"
    outcome = {r["report_name"]: (r["succeeded"], r["row_count"]) for r in jobs.report_suite(spark, sample).collect()}
    assert set(outcome) == {
        "company_headcount_salary",
        "hires_in_period",
        "bonus_by_demographic",
        "bonus_listing",
        "absences_by_month",
    }
    for name, (succeeded, rows) in outcome.items():
        assert succeeded
        assert rows == getattr(jobs, name)(spark, sample).count()
