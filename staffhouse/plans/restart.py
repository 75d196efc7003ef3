"""A warehouse load that can stop after any step and resume where it stopped.

The deliveries of each table are taken in load order (received_at, then
delivery_id) and cut into steps of ``deliveries_per_step`` files, or of more where
that would make too many steps: each reads the keys stored before it and starts
several jobs, so their number must not grow with the deliveries.  Lines
whose delivery is unknown or names another table go with the table's last
step.  Tables load in warehouse order, parents first, so children are
checked against the complete Employee table, exactly as one uninterrupted
load checks them.

Each step writes its accepted rows to ``<table>/_step=<n>`` and its refused
lines to ``rejects/_step=<table>-<n>``, overwriting those folders, and only
then records the step in ``_progress``.  A restart skips recorded steps; a
step that was stopped half-way is simply run again and replaces whatever it
had written.  Keys kept by earlier steps reject later repeats, and generated
keys continue from the ones already written, so the finished tables equal
those of one uninterrupted load.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from staffhouse.operators.keys import with_row_id
from staffhouse.plans.load import (
    load_absences,
    load_company,
    load_employee,
    load_performance,
)
from staffhouse.schema import ABSENCES, COMPANY, EMPLOYEE, LINEAGE, LOAD_ORDER, PERFORMANCE, SPECS
from staffhouse.session import broadcast_if_small
from staffhouse.sources.landing import Landing, delivery_profile, landing_with
from staffhouse.sources.warehouse import REJECTS, WarehouseStore

STEPS = "_steps"
PROGRESS = "_progress"
STEP = "_step"
MOST_STEPS = 8  # of one table; a stop loses at most this part of its work


def plan_steps(landing: Landing, deliveries_per_step: int) -> DataFrame:
    """Assign each delivery that has lines in a table to a step of that table, in load order.

    One row per table and delivery: table_name, delivery_id, step.  A delivery
    counts for every table that holds lines of it, whatever its target says, so
    the first line of a key is the same for any step size.  Steps hold
    ``deliveries_per_step`` deliveries, or an equal share if a table has more than
    ``MOST_STEPS`` times as many.
    """
    arrivals = landing.deliveries.select("delivery_id", "received_at")
    used = reduce(
        DataFrame.unionByName,
        [
            landing.lines(name).select(F.lit(name).alias("table_name"), "delivery_id").distinct()
            for name in SPECS
        ],
    )
    order = Window.partitionBy("table_name").orderBy("received_at", "delivery_id")
    share = F.ceil(F.count(F.lit(1)).over(Window.partitionBy("table_name")) / MOST_STEPS)
    size = F.greatest(F.lit(deliveries_per_step), share)
    step = F.floor((F.row_number().over(order) - 1) / size).cast("int")
    return used.join(arrivals, "delivery_id").select("table_name", "delivery_id", step.alias("step"))


def _step_lines(landing: Landing, steps: DataFrame, table_name: str, step: int, last: int) -> DataFrame:
    """Landing lines of one step; the last step also takes lines of unplanned deliveries.

    A step's delivery ids are one short value per file, so they are fetched and
    filtered with ``IN``, which reaches the Parquet scan and skips row groups of
    other deliveries.
    """
    lines = landing.lines(table_name)
    if SPECS[table_name].key:
        # Physical row ids come from the scan, before any join hides them.
        lines = with_row_id(lines)
    planned = steps.where(F.col("table_name") == table_name)
    if step < last:
        ids = [r["delivery_id"] for r in planned.where(F.col("step") == step).select("delivery_id").collect()]
        return lines.where(F.col("delivery_id").isin(ids))
    earlier = planned.where(F.col("step") < step).select("delivery_id")
    return lines.join(broadcast_if_small(earlier, rows=landing.delivery_count), "delivery_id", "left_anti")


class RestartableLoad:
    """Runs the warehouse load step by step into ``store``."""

    def __init__(self, landing: Landing, store: WarehouseStore, deliveries_per_step: int = 16):
        self.landing = landing
        self.store = store
        spark = store.spark
        if not store.exists(STEPS):
            store.write(plan_steps(landing, deliveries_per_step), STEPS, mode="overwrite")
        self.steps = store.read(STEPS)
        self.last = {r["table_name"]: r["last"] for r in self.steps.groupBy("table_name").agg(F.max("step").alias("last")).collect()}
        self.profile = delivery_profile(landing.deliveries)
        self.spark = spark
        self._tops: dict[str, int] = {}

    def _top(self, table_name: str) -> int:
        """Largest source key in the landing table, computed once per run."""
        if table_name not in self._tops:
            key = SPECS[table_name].key
            self._tops[table_name] = self.landing.lines(table_name).agg(F.max(key)).first()[0] or 0
        return self._tops[table_name]

    def _done(self) -> set[tuple[str, int]]:
        if not self.store.exists(PROGRESS):
            return set()
        return {(r["table_name"], r["step"]) for r in self.store.read(PROGRESS).collect()}

    def _earlier(self, table_name: str, step: int) -> DataFrame | None:
        if not self.store.exists(table_name):
            return None
        return self.store.read(table_name).where(F.col(STEP) < step)

    def _keyed(self, table_name: str, step: int, lines: DataFrame, loader):
        key = SPECS[table_name].key
        top = self._top(table_name)
        earlier = self._earlier(table_name, step)
        held, key_start = None, top + 1
        if earlier is not None:
            held = earlier.where(F.col(key) <= top).select(key, *LINEAGE)
            generated = earlier.where(F.col(key) > top).agg(F.max(key)).first()[0]
            key_start = (generated or top) + 1
        landing = landing_with(self.landing.deliveries, table_name, lines, self.profile)
        return loader(landing, held=held, key_start=key_start)

    def _run_step(self, table_name: str, step: int) -> None:
        lines = _step_lines(self.landing, self.steps, table_name, step, self.last.get(table_name, 0))
        if table_name == COMPANY:
            result = self._keyed(table_name, step, lines, load_company)
        elif table_name == EMPLOYEE:
            result = self._keyed(table_name, step, lines, load_employee)
        else:
            if self.store.exists(EMPLOYEE):
                employees = self.store.read(EMPLOYEE)
            else:
                employees = self.spark.createDataFrame([], "employee_id long")
            landing = landing_with(self.landing.deliveries, table_name, lines, self.profile)
            loader = load_performance if table_name == PERFORMANCE else load_absences
            result = loader(landing, employees)
        result = result.materialized()
        result.accepted.write.mode("overwrite").parquet(f"{self.store.path(table_name)}/{STEP}={step}")
        result.rejects.write.mode("overwrite").parquet(f"{self.store.path(REJECTS)}/{STEP}={table_name}-{step}")
        marker = self.spark.createDataFrame([(table_name, step)], "table_name string, step int")
        self.store.write(marker, PROGRESS, mode="append")

    def run(self, max_steps: int | None = None) -> bool:
        """Run pending steps in order; stop after ``max_steps``.  True when all are done."""
        done = self._done()
        executed = 0
        for table_name in LOAD_ORDER:
            for step in range(self.last.get(table_name, 0) + 1):
                if (table_name, step) in done:
                    continue
                if max_steps is not None and executed >= max_steps:
                    return False
                self._run_step(table_name, step)
                executed += 1
        ensure_empty_tables(self.store)
        return True


def ensure_empty_tables(store: WarehouseStore) -> None:
    """Create any warehouse table that a load left without rows, so readers find it."""
    for table_name in (COMPANY, EMPLOYEE, PERFORMANCE, ABSENCES):
        if not store.exists(table_name):
            spec = SPECS[table_name]
            schema = spec.typed
            for name in LINEAGE:
                schema = schema.add(name, "long")
            store.ensure(table_name, schema)
