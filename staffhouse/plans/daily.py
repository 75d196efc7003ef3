"""Loading a warehouse version by version: all at first, then only what was delivered since.

``publish_full_load`` puts everything that the landing zone holds into one version.
``load_new_files`` adds whole delivered files to the stored tables, checked against what
these hold.  ``load_waiting_lines`` takes up reviews and absences that came before their
employee.  Each publishes one new version, so a run that stops changes nothing and can
simply be repeated, and a repeated run finds nothing left to do.

A table ``received`` lists the deliveries that a version contains.  Lines refused for an
unknown employee also keep their values, in a table ``waiting`` beside each child table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staffhouse.operators.conformance import REASON
from staffhouse.plans.load import LoadResult, load_absences, load_company, load_employee, load_performance
from staffhouse.plans.reports import standard_reports
from staffhouse.plans.warehouse import WarehouseLoad, evaluate_load
from staffhouse.schema import ABSENCES, COMPANY, EMPLOYEE, LANDING_SCHEMAS, LINEAGE, PERFORMANCE, SPECS, TableSpec
from staffhouse.session import materialize
from staffhouse.sources.delimited import landing_lines, parse_deliveries
from staffhouse.sources.landing import Landing
from staffhouse.sources.versions import Draft, VersionedWarehouse
from staffhouse.sources.warehouse import REJECTS
from staffhouse.streaming.loads import GENERATED_KEY_BASE

RECEIVED = "received"
CHILDREN = (PERFORMANCE, ABSENCES)


def waiting_table(name: str) -> str:
    """The table of ``name``'s lines that wait for their employee."""
    return f"{name}_waiting"


def _waiting(result: LoadResult) -> DataFrame:
    return result.flagged.where(F.col(REASON) == "orphan").select(*result.spec.columns, *LINEAGE)


def _store_load(put, load: WarehouseLoad, deliveries: DataFrame) -> None:
    """Write a load with ``put``, one of a draft's ``append`` and ``replace``; parents come first."""
    for result in load.results():
        put(result.spec.name, result.accepted)
        if result.spec.name in CHILDREN:
            put(waiting_table(result.spec.name), _waiting(result))
    put(REJECTS, load.rejects())
    put(RECEIVED, deliveries)


def publish_full_load(landing: Landing, warehouse: VersionedWarehouse) -> int:
    """Replace the contents of the warehouse by a load of the whole landing zone."""
    draft = warehouse.draft()
    _store_load(draft.replace, evaluate_load(landing), landing.deliveries)
    return draft.publish()


def _among(stored: DataFrame, key: str, lines: DataFrame) -> DataFrame:
    """The stored rows whose key occurs in ``lines``, so that history is scanned but not shuffled."""
    return stored.join(lines.select(key).where(F.col(key).isNotNull()).distinct(), key, "left_semi")


def _load_parent(draft: Draft, landing: Landing, spec: TableSpec, loader) -> LoadResult:
    """New lines of a keyed table, against the keys that it holds."""
    if not draft.exists(spec.name):
        return loader(landing, key_start=GENERATED_KEY_BASE).materialized()
    stored = draft.read(spec.name)
    held = _among(stored.select(spec.key, *LINEAGE), spec.key, landing.lines(spec.name))
    top = stored.where(F.col(spec.key) >= GENERATED_KEY_BASE).agg(F.max(spec.key)).first()[0]
    return loader(landing, held=held, key_start=GENERATED_KEY_BASE if top is None else top + 1).materialized()


def _load_child(known: DataFrame, landing: Landing, spec: TableSpec, loader) -> LoadResult:
    return loader(landing, _among(known, "employee_id", landing.lines(spec.name))).materialized()


def _misread(lines: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Lines that do not fit their columns, in the layout of the rejects; the fault is their reason."""
    return lines.where("fault is not null").join(deliveries.select("delivery_id", "batch_file"), "delivery_id").select(
        "table_name", "delivery_id", "batch_file", "line_no", F.col("fault").alias(REASON)
    )


def write_standard_reports(draft: Draft) -> None:
    """Compute the five standard reports over all rows of the draft's tables."""
    tables = [draft.read(name) for name in (COMPANY, EMPLOYEE, PERFORMANCE, ABSENCES)]
    for name, build in standard_reports(*tables).items():
        draft.replace(name, build())


def load_new_files(files: DataFrame, warehouse: VersionedWarehouse) -> DataFrame:
    """Add the files that the warehouse has not received yet, and write the standard reports anew.

    ``files`` has delivery_id, batch_file, target, received_at and content.  A line is
    refused by the rules of the full load, a key that is stored already included; a line
    that does not fit its columns is refused with its fault as the reason.  Lines of files
    without a key column get new keys from 2^62.  Without new files nothing is published.

    Returns one row per table: table_name, input_rows, accepted_rows, rejected_rows and
    stored_rows, the rows of the table afterwards.
    """
    draft = warehouse.draft()
    if draft.exists(RECEIVED):
        files = files.join(draft.read(RECEIVED).select("delivery_id"), "delivery_id", "left_anti")
    parsed, lines = parse_deliveries(files)
    deliveries, lines = materialize(parsed, "deliveries"), materialize(lines, "delivered-lines")
    # Typed once: the key check, the loads and the rejects all read these lines again.
    named = {
        name: materialize(landing_lines(lines.where(F.col("target") == name), name), "landed-lines").withColumn(
            "table_name", F.lit(name)
        )
        for name in SPECS
    }
    if not deliveries.isEmpty():
        sound = {
            SPECS[name].landing: rows.where("fault is null").select(*LANDING_SCHEMAS[SPECS[name].landing].names)
            for name, rows in named.items()
        }
        landing = Landing(deliveries=deliveries, **sound)
        company = _load_parent(draft, landing, SPECS[COMPANY], load_company)
        employee = _load_parent(draft, landing, SPECS[EMPLOYEE], load_employee)
        known = employee.accepted.select("employee_id")
        if draft.exists(EMPLOYEE):
            known = known.union(draft.read(EMPLOYEE).select("employee_id"))
        performance = _load_child(known, landing, SPECS[PERFORMANCE], load_performance)
        absences = _load_child(known, landing, SPECS[ABSENCES], load_absences)
        _store_load(draft.append, WarehouseLoad(company, employee, performance, absences), deliveries)
        faults = [_misread(rows, deliveries) for rows in named.values()]
        draft.append(REJECTS, reduce(DataFrame.unionByName, faults))
        write_standard_reports(draft)
        draft.publish()
    return _run_counts(warehouse, draft, lines)


def _run_counts(warehouse: VersionedWarehouse, draft: Draft, lines: DataFrame) -> DataFrame:
    """Per table: the lines of a run, how many were accepted and refused, and the rows stored now."""
    arrived = {row["target"]: row["count"] for row in lines.groupBy("target").count().collect()}
    before = warehouse.folders(draft.base)
    rows = []
    for name in SPECS:
        stored = draft.read(name).count() if draft.exists(name) else 0
        new = [folder for folder in draft.tables.get(name, []) if folder not in before.get(name, [])]
        accepted = warehouse.read_folders(new).count() if new else 0
        rows.append((name, arrived.get(name, 0), accepted, arrived.get(name, 0) - accepted, stored))
    return warehouse.spark.createDataFrame(
        rows, "table_name string, input_rows long, accepted_rows long, rejected_rows long, stored_rows long"
    )


def load_waiting_lines(warehouse: VersionedWarehouse) -> DataFrame:
    """Load the reviews and absences whose employee has arrived since they were refused.

    They leave the rejects in the same version.  Returns one row per line loaded:
    table_name, delivery_id, line_no and employee_id.
    """
    draft = warehouse.draft()
    employees = draft.read(EMPLOYEE).select("employee_id")
    loaded = []
    for name in CHILDREN:
        waiting = draft.read(waiting_table(name))
        known = _among(employees, "employee_id", waiting)
        found = materialize(waiting.join(known, "employee_id", "left_semi").select(*waiting.columns), "recovered")
        loaded.append(found.select(F.lit(name).alias("table_name"), *LINEAGE, "employee_id"))
        draft.append(name, found)
        draft.replace(waiting_table(name), waiting.join(known, "employee_id", "left_anti").select(*waiting.columns))
    lines = loaded[0].union(loaded[1])
    if not lines.isEmpty():
        # All copies of a line name the same employee, so they leave together.
        left = lines.select("table_name", *LINEAGE).distinct().withColumn(REASON, F.lit("orphan"))
        rejects = draft.read(REJECTS)
        draft.replace(REJECTS, rejects.join(left, left.columns, "left_anti").select(*rejects.columns))
        draft.publish()
    return lines
