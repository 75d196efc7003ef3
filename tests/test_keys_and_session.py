"""Key remapping keeps children attached; session helpers check their bounds."""

from __future__ import annotations

import os
from urllib.parse import urlparse

from pyspark.sql import functions as F

from staffhouse.operators.keys import remap_keys, sequential_index, with_row_id
from staffhouse.session import broadcast_if_small, materialize, temporary_tables


def test_remap_rewrites_known_ids_and_keeps_the_rest(spark):
    # Made-up ids: 10 and 20 are renumbered, 30 has no entry, one child has no id.
    key_map = spark.createDataFrame([(10, 1), (20, 2)], "old_employee_id long, new_employee_id long")
    children = spark.createDataFrame(
        [(10, "a"), (10, "b"), (20, "c"), (30, "d"), (None, "e")], "employee_id long, tag string"
    )
    got = {r["tag"]: r["employee_id"] for r in remap_keys(children, key_map, "employee_id", "old_employee_id", "new_employee_id").collect()}
    assert got == {"a": 1, "b": 1, "c": 2, "d": 30, "e": None}


def test_numbering_gives_copies_consecutive_numbers(spark):
    rows = [(1, 5)] * 3 + [(1, 4), (2, 1)]
    df = spark.createDataFrame(rows, "d long, line long").withColumn("copy", F.monotonically_increasing_id())
    numbered = sorted((r["d"], r["line"], r["n"]) for r in sequential_index(df, ["d", "line", "copy"], "n", start=101).collect())
    assert numbered == [(1, 4, 101), (1, 5, 102), (1, 5, 103), (1, 5, 104), (2, 1, 105)]


def test_rows_made_from_one_stored_row_get_their_own_ids(spark, tmp_path):
    spark.range(3).write.parquet(str(tmp_path / "stored"))
    stored = spark.read.parquet(str(tmp_path / "stored"))
    exploded = stored.select("id", F.explode(F.array(F.lit(1), F.lit(2))).alias("part"))
    for rows, count in ((stored.where("id >= 0"), 3), (exploded, 6), (stored.union(stored), 6), (exploded.join(stored, "id"), 6)):
        assert with_row_id(rows).select("_row_id").distinct().count() == count


def test_broadcast_only_within_the_counted_bound(spark):
    small = spark.range(10)
    marked = broadcast_if_small(small, rows=10, max_rows=100)
    plan = marked.join(spark.range(1000), "id")._jdf.queryExecution().optimizedPlan().toString()
    assert "broadcast" in plan.lower()
    unmarked = broadcast_if_small(small, rows=1000, max_rows=100)
    plan = unmarked.join(spark.range(1000), "id")._jdf.queryExecution().optimizedPlan().toString()
    assert "strategy=broadcast" not in plan.lower()


def test_sized_conf_scales_with_input():
    from staffhouse.session import sized_conf

    small = sized_conf(2 << 30, cores=8)
    assert small["spark.sql.shuffle.partitions"] == "16"
    large = sized_conf(100 << 40, cores=8000)
    assert int(large["spark.sql.shuffle.partitions"]) == 409600
    assert large["spark.sql.files.maxPartitionBytes"] == str(256 << 20)


def test_temporary_tables_go_and_lasting_ones_stay(spark):
    def folder(table):
        return os.path.dirname(urlparse(table.inputFiles()[0]).path)

    with temporary_tables(spark):
        with temporary_tables(spark):
            inner = folder(materialize(spark.range(3)))
            lasting = materialize(spark.range(4), lasting=True)
        assert not os.path.exists(inner)
        assert lasting.count() == 4
        result = materialize(lasting.where("id > 1"), lasting=True)
        lasting = folder(lasting)
    assert not os.path.exists(lasting)
    assert sorted(row["id"] for row in result.collect()) == [2, 3]
