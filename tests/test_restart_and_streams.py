"""Restartable and continuous loads end where one uninterrupted batch load ends.

The landing rows are the invented edge-case rows of ``test_warehouse_edge``.
"""

from __future__ import annotations

import os
import shutil

import pytest
from staffhouse.plans.restart import MOST_STEPS, plan_steps
from staffhouse.schema import LINEAGE, SPECS

from .conftest import at, multiset, write_landing


def _table(df, table_name):
    return multiset(df.select(*SPECS[table_name].columns, *LINEAGE).collect())


def _rejects(df):
    return multiset(df.select("table_name", "delivery_id", "batch_file", "line_no", "reason").collect())


def _release(files, incoming, start, end):
    for i in range(start, end):
        src = files[i]
        name = next(f for f in sorted(os.listdir(src)) if f.endswith(".parquet"))
        target = f"{incoming}/{i:04d}.parquet"
        shutil.copyfile(f"{src}/{name}", target)
        os.utime(target, (1_000_000 + i, 1_000_000 + i))


def test_steps_do_not_grow_with_the_deliveries(spark, tmp_path):
    # Made-up deliveries of one company line each.
    count = 100
    landing = write_landing(
        spark,
        str(tmp_path / "landing"),
        {
            "deliveries": [(k, f"company_{k}.csv", "Company", "Company_ID;Company_Name;Country", at(1)) for k in range(count)],
            "company": [(k, f"company {k}", "France", k, 1) for k in range(count)],
        },
    )
    steps = plan_steps(landing, 1).groupBy("step").count().collect()
    assert sorted(row["step"] for row in steps) == list(range(MOST_STEPS))
    assert sum(row["count"] for row in steps) == count
