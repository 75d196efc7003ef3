"""Loading landing lines into the typed warehouse tables.

Each table load reads its landing lines, tags them with their delivery,
runs the conformance checks in order and keeps one ``reason`` per line:
NULL for accepted lines, else the first failing check.  The flagged result
is checkpointed once before it is written, so the warehouse table and the
rejects are two filters of one evaluation: every landing line lands in
exactly one of them.  Reports can use the lazy result directly.

Parents load before children: reviews and absences are checked against the
employees accepted in the same run.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staffhouse.functions import (
    is_missing_text,
    nan_to_null,
    parse_hire_instant,
    parse_iso_date,
    whole_number,
)
from staffhouse.operators.conformance import (
    LOAD_ORDER,
    REASON,
    add_reason,
    attach_delivery,
    flag_orphans,
    resolve_first_wins,
    too_long,
)
from staffhouse.operators.keys import ROW_ID, sequential_index
from staffhouse.schema import (
    ABSENCES_SPEC,
    COMPANY_SPEC,
    EMPLOYEE_SPEC,
    LINEAGE,
    PERFORMANCE_SPEC,
    TableSpec,
)
from staffhouse.session import materialize
from staffhouse.sources.landing import Landing

# Extra columns the flagged frames carry besides the typed table columns.
TRACE_COLUMNS = ("batch_file", "received_at", ROW_ID, REASON, "kept_delivery_id", "kept_line_no")


@dataclass(frozen=True)
class LoadResult:
    """Outcome of loading one table: every landing line with its reason."""

    spec: TableSpec
    flagged: DataFrame
    extra: tuple[str, ...] = ()

    @property
    def accepted(self) -> DataFrame:
        """Accepted rows: the typed table columns, extra columns, delivery and line."""
        return self.flagged.where(F.col(REASON).isNull()).select(
            *self.spec.columns, *self.extra, *LINEAGE
        )

    @property
    def rejects(self) -> DataFrame:
        """Refused lines in the rejects table layout."""
        return self.flagged.where(F.col(REASON).isNotNull()).select(
            F.lit(self.spec.name).alias("table_name"),
            "delivery_id",
            "batch_file",
            "line_no",
            REASON,
        )

    def materialized(self) -> "LoadResult":
        """The same result evaluated once, so every later use sees one outcome."""
        return LoadResult(self.spec, materialize(self.flagged, "flagged"), self.extra)


def _finish(rows: DataFrame, spec: TableSpec, extra: tuple[str, ...] = ()) -> DataFrame:
    keep = [*spec.columns, *extra, *LINEAGE, *TRACE_COLUMNS, "has_key"]
    for name in ("kept_delivery_id", "kept_line_no"):
        if name not in rows.columns:
            rows = rows.withColumn(name, F.lit(None).cast("long"))
    return rows.select(*keep)


def _number_keyless(rows: DataFrame, spec: TableSpec, lines: DataFrame, start: int | None = None) -> DataFrame:
    """Give accepted lines from key-less files the ids M+1, M+2, ... in load order.

    M is the largest source key anywhere in the landing table, so generated
    ids never collide with a source id.  Two copies of a line get
    consecutive ids.  ``rows`` must hold only accepted lines of key-less
    files: they take no part in the key check.
    """
    if start is None:
        top = lines.agg(F.max(spec.key).alias("m")).first()["m"]
        start = (top or 0) + 1
    return (
        sequential_index(rows, [*LOAD_ORDER, ROW_ID], name="_seq", start=start)
        .withColumn(spec.key, F.col("_seq"))
        .drop("_seq")
        .withColumn("kept_delivery_id", F.lit(None).cast("long"))
        .withColumn("kept_line_no", F.lit(None).cast("long"))
    )


def _load_keyed(
    landing: Landing,
    spec: TableSpec,
    checks,
    typed,
    extra=(),
    held=None,
    key_start=None,
    number_keyless=True,
    prepare=None,
) -> LoadResult:
    """Shared plan of the keyed tables: delivery tags, row checks, key rule, typing.

    Lines of key-less files take no part in the key check; when such files
    exist they are numbered separately and joined back by a union.
    """
    lines = landing.lines(spec.name)
    rows = attach_delivery(lines, landing.deliveries, spec, landing.delivery_count)
    if prepare is not None:
        rows = prepare(rows)
    for failed, reason in checks(rows):
        rows = add_reason(rows, failed, reason)
    if landing.has_keyless_files(spec.name) and number_keyless:
        # The flag comes first: where it decides, no check is worked out for this filter.
        keyless = ~F.col("has_key") & F.col(REASON).isNull()
        numbered = _number_keyless(rows.where(keyless), spec, lines, key_start)
        rows = resolve_first_wins(rows.where(~keyless), spec.key, held).unionByName(numbered)
    else:
        rows = resolve_first_wins(rows, spec.key, held)
    if typed:
        rows = rows.select(*[c for c in rows.columns if c not in typed], *typed.values())
    return LoadResult(spec, _finish(rows, spec, extra), extra)


def load_company(landing: Landing, held: DataFrame | None = None, key_start: int | None = None) -> LoadResult:
    """Company lines: header, then length, then first-wins key checks.

    ``held`` lists keys kept by earlier loads; ``key_start`` is the first id
    for lines without a key column (default: one above the landing maximum).
    """

    def checks(rows: DataFrame):
        return [(too_long(COMPANY_SPEC), "length")]

    return _load_keyed(landing, COMPANY_SPEC, checks, typed={}, held=held, key_start=key_start)


def _with_employee_values(rows: DataFrame) -> DataFrame:
    """Read age, salary and the hire instant once; the checks and the typed columns reuse them."""
    return rows.select(
        "*",
        whole_number("age").alias("_age"),
        whole_number("salary").alias("_salary"),
        parse_hire_instant("hire_date").alias("_hire"),
    )


def employee_checks(rows: DataFrame):
    """Type and length checks of employee lines, in the order they apply."""
    bad_age = ~is_missing_text("age") & F.col("_age").isNull()
    bad_salary = ~is_missing_text("salary") & F.col("_salary").isNull()
    return [
        (bad_age | bad_salary, "type"),
        (too_long(EMPLOYEE_SPEC), "length"),
    ]


def employee_typed_columns() -> dict:
    """Typed employee columns, from the values read by ``_with_employee_values``."""
    return {
        "age": F.col("_age").alias("age"),
        "salary": F.col("_salary").alias("salary"),
        "hire_instant": F.col("_hire").alias("hire_instant"),
        "hire_date": F.to_date("_hire").alias("hire_date"),
    }


def checked_employee_lines(landing: Landing) -> DataFrame:
    """Typed employee lines that pass the header, type and length checks, before the key rule."""
    rows = attach_delivery(landing.employee, landing.deliveries, EMPLOYEE_SPEC, landing.delivery_count)
    rows = _with_employee_values(rows)
    for failed, reason in employee_checks(rows):
        rows = add_reason(rows, failed, reason)
    typed = employee_typed_columns()
    return rows.where(F.col(REASON).isNull()).select(*[c for c in rows.columns if c not in typed], *typed.values())


def load_employee(
    landing: Landing,
    held: DataFrame | None = None,
    key_start: int | None = None,
    number_keyless: bool = True,
) -> LoadResult:
    """Employee lines: header, type, length, then first-wins key checks.

    Ages and salaries become integers; day-first hire text becomes a date
    (``hire_instant`` keeps the time of day).  Bad hire text gives NULL and
    the line stays.  ``held`` and ``key_start`` as for ``load_company``.
    With ``number_keyless=False`` lines of files without a key column keep
    a NULL id: the same rows are accepted, without the ordering pass that
    numbers them.  Only for results that never look at employee ids.
    """
    return _load_keyed(
        landing,
        EMPLOYEE_SPEC,
        employee_checks,
        typed=employee_typed_columns(),
        extra=("hire_instant",),
        held=held,
        key_start=key_start,
        number_keyless=number_keyless,
        prepare=_with_employee_values,
    )


def _load_child(landing: Landing, spec: TableSpec, typed: dict, known_ids: DataFrame) -> LoadResult:
    rows = attach_delivery(landing.lines(spec.name), landing.deliveries, spec, landing.delivery_count)
    rows = flag_orphans(rows, known_ids)
    rows = rows.select(*[c for c in rows.columns if c not in typed], *typed.values())
    return LoadResult(spec, _finish(rows, spec))


def _known_ids(employees: "LoadResult | DataFrame") -> DataFrame:
    """Accepted employee ids from a load result or from a stored Employee table."""
    table = employees.accepted if isinstance(employees, LoadResult) else employees
    return table.select("employee_id")


def load_performance(landing: Landing, employees: "LoadResult | DataFrame") -> LoadResult:
    """Review lines: header check, then reviews of unknown employees fail 'orphan'.

    NaN scores and bonuses become NULL.  Repeated lines all load.
    """
    typed = {
        "performance_score": nan_to_null("performance_score").alias("performance_score"),
        "performance_bonus": nan_to_null("performance_bonus").alias("performance_bonus"),
    }
    return _load_child(landing, PERFORMANCE_SPEC, typed, _known_ids(employees))


def load_absences(landing: Landing, employees: "LoadResult | DataFrame") -> LoadResult:
    """Absence lines: header check, then absences of unknown employees fail 'orphan'.

    The absence date is optional: a file without the column, or text that is
    not a real yyyy-MM-dd date, gives NULL and the line stays.
    """
    typed = {
        "absence_date": F.when(F.col("has_absence_date"), parse_iso_date("absence_date")).alias(
            "absence_date"
        ),
    }
    return _load_child(landing, ABSENCES_SPEC, typed, _known_ids(employees))

