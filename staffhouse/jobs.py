"""Runnable jobs: each takes a session and a landing-zone folder, returns a DataFrame.

These are the entry points a scheduler calls.  Each opens the landing zone
under ``landing_dir``, runs the loads it depends on and returns its result.
Jobs that must write tables write them under a fresh folder inside the
shared ``spark.checkpoint.dir`` and return what they read back.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffhouse.functions import parse_hire_instant
from staffhouse.operators.headers import header_conformance as _header_conformance
from staffhouse.operators.keys import remap_keys
from staffhouse.operators.nested import lookup_nested
from staffhouse.plans import audits, daily, history, refresh, reports
from staffhouse.plans.load import (
    LoadResult,
    load_absences,
    load_company,
    load_employee,
    load_performance,
)
from staffhouse.plans.restart import RestartableLoad
from staffhouse.plans.warehouse import plan_warehouse_load, run_warehouse_load, stored_counts
from staffhouse.schema import ABSENCES, COMPANY, EMPLOYEE, EMPLOYEE_SPEC, PERFORMANCE, SPECS
from staffhouse.session import new_run_folder
from staffhouse.sources import delimited, documents, jdbc, text
from staffhouse.sources.landing import Landing, landing_with, read_landing, table_path
from staffhouse.sources.versions import VersionedWarehouse
from staffhouse.sources.warehouse import REJECTS, WarehouseStore


def _landing(spark: SparkSession, landing_dir: str) -> Landing:
    return read_landing(spark, landing_dir)


def _store(spark: SparkSession, purpose: str) -> WarehouseStore:
    return WarehouseStore(spark, new_run_folder(spark, purpose))


def _columns(result: LoadResult) -> list[str]:
    return result.spec.columns


def _write_load(store: WarehouseStore, result: LoadResult) -> DataFrame:
    """Write one table load and its rejects as concurrent jobs; return the stored table's columns."""
    with ThreadPoolExecutor(max_workers=2) as pool:
        writes = [
            pool.submit(store.write, result.accepted, result.spec.name),
            pool.submit(store.write, result.rejects, REJECTS),
        ]
        for write in writes:
            write.result()
    return store.read(result.spec.name).select(*_columns(result))


# Loads ------------------------------------------------------------------------


def company_load(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Validate company lines into the Company table; refused lines go to rejects."""
    landing = _landing(spark, landing_dir)
    return _write_load(_store(spark, "company-load"), load_company(landing).materialized())


def employee_load(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Validate and type employee lines into the Employee table; refused lines go to rejects."""
    landing = _landing(spark, landing_dir)
    return _write_load(_store(spark, "employee-load"), load_employee(landing).materialized())


def performance_load(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Load review lines, refusing bad headers and reviews of unknown employees."""
    landing = _landing(spark, landing_dir)
    employee = load_employee(landing)
    return _write_load(_store(spark, "performance-load"), load_performance(landing, employee).materialized())


def absences_load(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Load absence lines, refusing bad headers and absences of unknown employees."""
    landing = _landing(spark, landing_dir)
    employee = load_employee(landing)
    return _write_load(_store(spark, "absences-load"), load_absences(landing, employee).materialized())


def warehouse_load(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Load all four tables, parents first, into an empty warehouse; counts per table."""
    landing = _landing(spark, landing_dir)
    store = _store(spark, "warehouse")
    run_warehouse_load(landing, store)
    return stored_counts(store, landing)


def warehouse_reload_overwrite(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Rebuild the warehouse from the whole landing zone, twice; the second run changes nothing."""
    landing = _landing(spark, landing_dir)
    warehouse = VersionedWarehouse(spark, new_run_folder(spark, "warehouse-overwrite"))
    daily.publish_full_load(landing, warehouse)
    daily.publish_full_load(landing, warehouse)
    return stored_counts(warehouse, landing)


def warehouse_load_restart(spark: SparkSession, landing_dir: str, deliveries_per_step: int = 8) -> DataFrame:
    """Run the warehouse load in steps, stopping twice and resuming; counts per table.

    The first run stops after two steps and the second after two more; the
    third finishes.  The tables then equal one uninterrupted load.
    """
    landing = _landing(spark, landing_dir)
    store = _store(spark, "warehouse-restart")
    RestartableLoad(landing, store, deliveries_per_step).run(max_steps=2)
    RestartableLoad(landing, store, deliveries_per_step).run(max_steps=2)
    finished = RestartableLoad(landing, store, deliveries_per_step).run()
    if not finished:
        raise RuntimeError("the restartable load did not finish")
    return stored_counts(store, landing)


def delimited_file_landing(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The data lines of all delivered files as received, in the columns of their landing tables.

    Columns that a line's target lacks are NULL; ``fault`` tells which lines do not fit.
    """
    files = spark.read.parquet(table_path(landing_dir, "delivered_files"))
    _, lines = delimited.parse_deliveries(files)
    landed = None
    for name in SPECS:
        part = delimited.landing_lines(lines.where(F.col("target") == name), name).withColumn("target", F.lit(name))
        landed = part if landed is None else landed.unionByName(part, allowMissingColumns=True)
    return landed


def employee_load_incremental(
    spark: SparkSession, landing_dir: str, loaded_before: str = "2026-01-01 00:00:00"
) -> DataFrame:
    """Employees added by the deliveries that arrived since ``loaded_before``.

    The earlier deliveries are loaded first, then the others as a run of their own.
    """
    landing = _landing(spark, landing_dir)
    early = landing.deliveries.where(F.col("received_at") < F.lit(loaded_before).cast("timestamp_ntz"))
    early_lines = landing.employee.join(early, "delivery_id", "left_semi")
    store = _store(spark, "employee-incremental")
    history.load_new_employees(landing_with(early, EMPLOYEE, early_lines), store)
    return history.employees_of_run(store, history.load_new_employees(landing, store))


def _loaded_warehouse(spark: SparkSession, landing_dir: str, purpose: str) -> tuple[VersionedWarehouse, DataFrame]:
    """A warehouse holding the landing zone as its first version, and the files delivered since."""
    warehouse = VersionedWarehouse(spark, new_run_folder(spark, purpose))
    daily.publish_full_load(_landing(spark, landing_dir), warehouse)
    return warehouse, spark.read.parquet(table_path(landing_dir, "delivered_files"))


def daily_delivery_run(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Add newly delivered files to a loaded warehouse and renew its reports; counts per table."""
    warehouse, files = _loaded_warehouse(spark, landing_dir, "daily-run")
    return daily.load_new_files(files, warehouse)


def warehouse_versions(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Rows of the four tables in each version, as SQL text finds them: the full load, then the new files."""
    warehouse, files = _loaded_warehouse(spark, landing_dir, "versions")
    daily.load_new_files(files, warehouse)
    counts = None
    for version in warehouse.versions():
        warehouse.register(version)
        for name in SPECS:
            rows = spark.sql(f"SELECT {version} AS version, '{name}' AS table_name, count(*) AS row_count FROM {name}")
            counts = rows if counts is None else counts.union(rows)
    return counts


def late_employee_recovery(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Reviews and absences loaded after all, because new files brought their employee."""
    warehouse, files = _loaded_warehouse(spark, landing_dir, "recovery")
    daily.load_new_files(files, warehouse)
    return daily.load_waiting_lines(warehouse)


def standard_reports_refresh(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The grouped standard reports, made for a loaded warehouse and brought up to date with new files."""
    warehouse, files = _loaded_warehouse(spark, landing_dir, "refresh")
    refresh.refresh_grouped_reports(warehouse)
    daily.load_new_files(files, warehouse)
    return refresh.refresh_grouped_reports(warehouse)


def redelivery_cleanup(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Remove rows of repeated files and lines from the stored reviews and absences; counts per table."""
    landing = _landing(spark, landing_dir)
    warehouse = VersionedWarehouse(spark, new_run_folder(spark, "redelivery-cleanup"))
    employee = load_employee(landing).materialized()
    draft = warehouse.draft()
    for load in (load_performance, load_absences):
        result = load(landing, employee)
        draft.append(result.spec.name, result.accepted)
    draft.publish()
    children = [SPECS[PERFORMANCE], SPECS[ABSENCES]]
    counts = [
        (name, before, before - after, after)
        for name, before, after in history.remove_repeats(warehouse, landing.deliveries, children)
    ]
    return spark.createDataFrame(
        counts, "table_name string, rows_before bigint, rows_removed bigint, rows_after bigint"
    )


def employee_history(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Every version of each employee's record with the period in which it was valid."""
    return history.employee_history(_landing(spark, landing_dir))


def reviews_as_of_arrival(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Every accepted review beside its employee's record at the time the review arrived."""
    landing = _landing(spark, landing_dir)
    reviews = load_performance(landing, load_employee(landing)).accepted
    return history.reviews_as_of_arrival(reviews, landing.deliveries, history.employee_history(landing))


# Conformance audits -----------------------------------------------------------


def header_conformance(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Per delivered file: does its header carry exactly the expected columns?"""
    return _header_conformance(_landing(spark, landing_dir).deliveries)


def cast_to_schema(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Employee ages and salaries read as integers, flagging values that are not."""
    return audits.cast_to_schema(_landing(spark, landing_dir).employee)


def hire_date_parse(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Employee hire text read as an instant and a date."""
    return audits.hire_date_parse(_landing(spark, landing_dir).employee)


def length_check(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Company and employee text values longer than their columns allow."""
    landing = _landing(spark, landing_dir)
    return audits.length_check(landing.company, landing.employee)


def primary_key_check(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Lines refused because an earlier line holds their source key."""
    landing = _landing(spark, landing_dir)
    return audits.primary_key_check(load_company(landing), load_employee(landing))


def foreign_key_check(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Review and absence lines whose employee was not accepted."""
    landing = _landing(spark, landing_dir)
    employee = load_employee(landing)
    return audits.foreign_key_check(load_performance(landing, employee), load_absences(landing, employee))


def reject_quarantine(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The rejects table of a warehouse load: every refused line with its reason."""
    landing = _landing(spark, landing_dir)
    store = _store(spark, "rejects")
    run_warehouse_load(landing, store)
    return store.read(REJECTS)


def reject_summary(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Refused lines per table and reason."""
    landing = _landing(spark, landing_dir)
    return audits.reject_summary(plan_warehouse_load(landing).rejects())


def reject_trend_by_month(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Refused lines per table, reason and month of arrival."""
    landing = _landing(spark, landing_dir)
    return audits.reject_trend_by_month(plan_warehouse_load(landing).rejects(), landing.deliveries)


def surrogate_keys(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Keys generated for accepted lines of files that lack the key column."""
    landing = _landing(spark, landing_dir)
    return audits.surrogate_keys(load_company(landing), load_employee(landing))


def child_key_remap(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Renumber accepted employees in load order and rewrite reviews and absences."""
    landing = _landing(spark, landing_dir)
    # Evaluated once: the key map and both children's checks read it.
    employee = load_employee(landing).materialized()
    key_map = audits.employee_key_map(employee)
    store = _store(spark, "key-remap")
    store.write(key_map, "employee_key_map")
    key_map = store.read("employee_key_map")
    for child in (load_performance(landing, employee), load_absences(landing, employee)):
        rewritten = remap_keys(child.accepted, key_map, "employee_id", "old_employee_id", "new_employee_id")
        store.write(rewritten, child.spec.name)
    return key_map


def conflicting_employee_records(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Employee ids re-sent with different values, and the fields that differ."""
    return audits.conflicting_employee_records(_landing(spark, landing_dir))


def delivery_audit(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Per delivered file: landing rows, accepted and rejected."""
    landing = _landing(spark, landing_dir)
    return audits.delivery_audit(plan_warehouse_load(landing), landing.deliveries)


def redelivered_files(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Files delivered more than once and the duplicate rows they add."""
    return audits.redelivered_files(_landing(spark, landing_dir))


# Reports ------------------------------------------------------------------------


def _employees_and_companies(landing: Landing) -> tuple[DataFrame, DataFrame]:
    """Accepted employees and companies for reports that never read employee ids."""
    employees = load_employee(landing, number_keyless=False).accepted
    return employees, load_company(landing).accepted


def company_headcount_salary(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Headcount and mean salary per country and company name, largest first."""
    employees, companies = _employees_and_companies(_landing(spark, landing_dir))
    return reports.company_headcount_salary(employees, companies)


def company_headcount_salary_asc(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The headcount report with equal headcounts listing the lowest mean first."""
    employees, companies = _employees_and_companies(_landing(spark, landing_dir))
    return reports.company_headcount_salary(employees, companies, lowest_mean_first=True)


def company_headcount_salary_ci(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The headcount report with names and countries compared ignoring case."""
    employees, companies = _employees_and_companies(_landing(spark, landing_dir))
    return reports.company_headcount_salary(employees, companies, ignore_case=True)


def company_salary_labelled(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The headcount report with means rounded for display and labelled when missing."""
    employees, companies = _employees_and_companies(_landing(spark, landing_dir))
    return reports.company_salary_labelled(reports.company_headcount_salary(employees, companies))


def report_text_export(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Write the labelled headcount report as text lines; return the lines read back."""
    employees, companies = _employees_and_companies(_landing(spark, landing_dir))
    labelled = reports.company_salary_labelled(reports.company_headcount_salary(employees, companies))
    path = new_run_folder(spark, "report-text")
    text.write_lines(reports.report_text_lines(labelled), path)
    return text.read_lines(spark, path).select("line")


def _hiring(landing_dir: str, spark: SparkSession, report) -> DataFrame:
    landing = _landing(spark, landing_dir)
    employees, companies = _employees_and_companies(landing)
    return report(employees, companies, reports.hiring_company_name(companies))


def hires_in_period(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Hires from 2005-01-01 to 2005-05-31 at the companies named like company 10."""
    return _hiring(landing_dir, spark, reports.hires_in_period)


def hires_in_months(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Hires in January to May 2005 at the companies named like company 10."""
    return _hiring(landing_dir, spark, reports.hires_in_months)


def hires_between_instants(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Hires between 2005-01-01 00:00 and 2005-05-31 00:00, time of day included."""
    return _hiring(landing_dir, spark, reports.hires_between_instants)


def hires_grouped_count(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The instant-based hire count, with no row when nothing matches."""
    return _hiring(landing_dir, spark, reports.hires_grouped_count)


def hires_by_company_month(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Hires per company and calendar month."""
    landing = _landing(spark, landing_dir)
    return reports.hires_by_company_month(load_employee(landing, number_keyless=False).accepted)


def _employees_and_reviews(landing: Landing) -> tuple[DataFrame, DataFrame]:
    employee = load_employee(landing)
    return employee.accepted, load_performance(landing, employee).accepted


def bonus_by_demographic(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Mean bonus per sex, age and grade, highest first."""
    employees, reviews = _employees_and_reviews(_landing(spark, landing_dir))
    return reports.bonus_by_demographic(employees, reviews)


def bonus_by_demographic_nested(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Mean bonus per sex, age and grade with the group key as one record."""
    employees, reviews = _employees_and_reviews(_landing(spark, landing_dir))
    return reports.bonus_by_demographic(employees, reviews, nested=True)


def bonus_listing(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Every review with its employee's id, sex, age and grade, highest bonus first."""
    employees, reviews = _employees_and_reviews(_landing(spark, landing_dir))
    return reports.bonus_listing(employees, reviews)


def bonus_listing_named(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Every review with its employee's name, sex, age and grade, highest bonus first."""
    employees, reviews = _employees_and_reviews(_landing(spark, landing_dir))
    return reports.bonus_listing_named(employees, reviews)


def bonus_by_company(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Review count, mean and largest bonus per company."""
    landing = _landing(spark, landing_dir)
    employee = load_employee(landing)
    reviews = load_performance(landing, employee).accepted
    return reports.bonus_by_company(reviews, employee.accepted, load_company(landing).accepted)


def employee_reviews_nested(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Each accepted employee with the array of its reviews, empty when none."""
    employees, reviews = _employees_and_reviews(_landing(spark, landing_dir))
    reviews = reviews.select(
        "employee_id",
        F.col("performance_score").alias("Performance_Score"),
        F.col("performance_bonus").alias("Performance_Bonus"),
    )
    nested = lookup_nested(
        employees.select("employee_id", "name"),
        reviews,
        "employee_id",
        ["Performance_Score", "Performance_Bonus"],
        "reviews",
    )
    return nested.select(
        F.col("employee_id").alias("Employee_ID"), F.col("name").alias("Name"), "reviews"
    )


def reviews_unwound(spark: SparkSession, landing_dir: str) -> DataFrame:
    """One row per review with its employee's id and name.

    Unwinding the nested lookup equals the inner join of employees and
    reviews, so the join is planned directly: no per-employee array is built.
    """
    employees, reviews = _employees_and_reviews(_landing(spark, landing_dir))
    joined = reviews.where(F.col("employee_id").isNotNull()).join(
        employees.select("employee_id", "name"), "employee_id"
    )
    return joined.select(
        F.col("employee_id").alias("Employee_ID"),
        F.col("name").alias("Name"),
        F.col("performance_score").alias("Performance_Score"),
        F.col("performance_bonus").alias("Performance_Bonus"),
    )


def _absences(landing: Landing) -> DataFrame:
    return load_absences(landing, load_employee(landing)).accepted


def absences_by_month(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Absence days per calendar month of the absence date, largest first."""
    return reports.absences_by_month(_absences(_landing(spark, landing_dir)))


def absences_by_year_month(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Absence days and lines per calendar year and month of the absence date."""
    return reports.absences_by_year_month(_absences(_landing(spark, landing_dir)))


def absences_by_serial_month(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Absence totals by the month of the day count read as a day serial."""
    return reports.absences_by_serial_month(_absences(_landing(spark, landing_dir)))


def absence_totals_by_employee(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Per employee: absence lines, days, first and last date."""
    return reports.absence_totals_by_employee(_absences(_landing(spark, landing_dir)))


def absent_employees_by_month_approx(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Estimated distinct absent employees per calendar month."""
    return reports.absent_employees_by_month_approx(_absences(_landing(spark, landing_dir)))


def absence_periods(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Continuous periods of absence per employee."""
    return reports.absence_periods(_absences(_landing(spark, landing_dir)))


def pay_gap_by_company(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Median salaries of women and men per company, and the gap between them."""
    return reports.pay_gap_by_company(*_employees_and_companies(_landing(spark, landing_dir)))


def late_absence_lines(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Lateness of dated absence lines per month of arrival."""
    landing = _landing(spark, landing_dir)
    return reports.late_absence_lines(_absences(landing), landing.deliveries)


def absence_days_by_company(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Absence days and absent employees per company."""
    landing = _landing(spark, landing_dir)
    employee = load_employee(landing)
    absences = load_absences(landing, employee).accepted
    return reports.absence_days_by_company(absences, employee.accepted, load_company(landing).accepted)


def employee_activity_profile(spark: SparkSession, landing_dir: str) -> DataFrame:
    """One row per accepted employee with review and absence summaries."""
    landing = _landing(spark, landing_dir)
    employee = load_employee(landing)
    return reports.employee_activity_profile(
        employee.accepted,
        load_performance(landing, employee).accepted,
        load_absences(landing, employee).accepted,
    )


# Exports -------------------------------------------------------------------------


def employee_document_export(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Export every employee landing line as a JSON document and read them back."""
    landing = _landing(spark, landing_dir)
    docs = landing.employee.withColumn("hire_date", parse_hire_instant("hire_date"))
    path = new_run_folder(spark, "employee-documents")
    documents.write_documents(docs, path)
    return documents.read_documents(spark, path, docs.schema)


def document_store_load(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Store delivered lines as documents without a declared schema; return the fields of each collection."""
    files = spark.read.parquet(table_path(landing_dir, "delivered_files"))
    _, lines = delimited.parse_deliveries(files)
    path = new_run_folder(spark, "document-store")
    documents.write_collections(documents.line_documents(lines), path)
    return documents.collection_fields(documents.read_collections(spark, path))


def absences_document_readback(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Store accepted absences as JSON documents and read them back."""
    absences = _absences(_landing(spark, landing_dir)).select(*SPECS[ABSENCES].columns)
    path = new_run_folder(spark, "absence-documents")
    documents.write_documents(absences, path)
    return documents.read_documents(spark, path, SPECS[ABSENCES].typed)


# Text columns of the Employee table with their declared database types.
EMPLOYEE_DDL_TYPES = (
    "name VARCHAR(100), sex VARCHAR(10), marital_status VARCHAR(10), "
    "grade VARCHAR(10), contract_type VARCHAR(50)"
)


def jdbc_roundtrip(
    spark: SparkSession,
    landing_dir: str,
    url: str | None = None,
    properties: dict[str, str] | None = None,
    num_partitions: int = 8,
) -> DataFrame:
    """Copy accepted employees to a relational database and read them back in key ranges.

    Without a ``url`` an in-memory embedded Derby database is used.  It lives
    inside the JVM that opens it, so it only serves sessions whose tasks run
    in that JVM (local mode); a cluster passes the URL of a real server.
    """
    landing = _landing(spark, landing_dir)
    employees = load_employee(landing).accepted.select(*EMPLOYEE_SPEC.columns)
    column_types = EMPLOYEE_DDL_TYPES
    if url is None:
        url = f"jdbc:derby:memory:staffhouse_{uuid.uuid4().hex};create=true"
        properties = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
        # Spark binds Derby text as CLOB, so Derby keeps its default text type.
        column_types = None
    table = "EMPLOYEE"
    jdbc.write_table(employees, url, table, properties, mode="overwrite", column_types=column_types)
    bounds = jdbc.key_bounds(employees, "employee_id", num_partitions)
    back = jdbc.read_table_in_ranges(spark, url.replace(";create=true", ""), table, "employee_id", bounds, properties)
    renamed = back.select([F.col(c).alias(c.lower()) for c in back.columns])
    return renamed.select([F.col(f.name).cast(f.dataType) for f in EMPLOYEE_SPEC.typed.fields])


# Report suite --------------------------------------------------------------------


def report_suite(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Load the warehouse, then run and store the five standard reports.

    A report that fails is recorded and the others still run.
    Columns: report_name, succeeded, row_count.
    """
    landing = _landing(spark, landing_dir)
    store = _store(spark, "report-suite")
    run_warehouse_load(landing, store)
    companies = store.read(COMPANY)
    employees = store.read(EMPLOYEE)
    reviews = store.read(PERFORMANCE)
    absences = store.read(ABSENCES)
    suite = reports.standard_reports(companies, employees, reviews, absences)
    outcomes = []
    for report_name, build in suite.items():
        try:
            store.write(build(), report_name, mode="overwrite")
            outcomes.append((report_name, True, store.read(report_name).count()))
        except Exception:  # a failing report is recorded; the rest still run
            outcomes.append((report_name, False, None))
    return spark.createDataFrame(outcomes, "report_name string, succeeded boolean, row_count bigint")


def standard_reports_text(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Write the five standard reports as text, one output each; returns report, position and line."""
    landing = _landing(spark, landing_dir)
    employee = load_employee(landing).materialized()
    employees, companies = employee.accepted, load_company(landing).accepted
    reviews = load_performance(landing, employee).accepted
    absences = load_absences(landing, employee).accepted
    headcount = reports.company_salary_labelled(reports.company_headcount_salary(employees, companies))
    hires = reports.hires_grouped_count(employees, companies, reports.hiring_company_name(companies))
    texts = [
        reports.report_text_lines(headcount),
        reports.hires_text_line(hires),
        reports.bonus_text_lines(reports.bonus_by_demographic(employees, reviews)),
        reports.bonus_listing_text_lines(reports.bonus_listing_named(employees, reviews)),
        reports.absence_text_lines(reports.absences_by_month(absences)),
    ]
    folder, written = new_run_folder(spark, "standard-reports"), None
    for number, lines in enumerate(texts, start=1):
        path = f"{folder}/{number}"
        text.write_lines(lines, path)
        read = text.read_numbered_lines(spark, path).select(F.lit(number).alias("report"), "position", "line")
        written = read if written is None else written.union(read)
    return written
