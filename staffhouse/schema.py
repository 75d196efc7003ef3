"""Table specifications of the workforce warehouse.

Each warehouse table has a spec: the column names a delivered file's header
must carry, which of them may be left out, the character limits of text
columns and the typed columns written to the warehouse.  Landing tables use
lower-case column names; header names keep the delivered spelling, which is
case-sensitive.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

COMPANY = "Company"
EMPLOYEE = "Employee"
PERFORMANCE = "Performance"
ABSENCES = "Absences"

# Load order of the warehouse: parents before children.
LOAD_ORDER = (COMPANY, EMPLOYEE, PERFORMANCE, ABSENCES)

# Reasons a landing line can be refused, in the order the checks run.
REASONS = ("header", "type", "length", "key", "orphan")

# Columns that identify a landing line and its delivery.
LINEAGE = ("delivery_id", "line_no")


@dataclass(frozen=True)
class TableSpec:
    """Describes one warehouse table and the landing table that feeds it."""

    name: str
    landing: str
    header: tuple[str, ...]
    optional: tuple[str, ...] = ()
    key: str | None = None
    lengths: dict[str, int] = field(default_factory=dict)
    typed: T.StructType = field(default_factory=T.StructType)

    @property
    def required(self) -> tuple[str, ...]:
        return tuple(c for c in self.header if c not in self.optional)

    @property
    def key_header(self) -> str | None:
        """Header name of the source key column, if the table has one."""
        if self.key is None:
            return None
        return next(h for h in self.header if h.lower() == self.key)

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.typed.fields]


# Header names exactly as delivered files spell them, per table.
COMPANY_SPEC = TableSpec(
    name=COMPANY,
    landing="company",
    header=("Company_ID", "Company_Name", "Country"),
    optional=("Company_ID",),
    key="company_id",
    lengths={"company_name": 100, "country": 100},
    typed=T.StructType(
        [
            T.StructField("company_id", T.LongType()),
            T.StructField("company_name", T.StringType()),
            T.StructField("country", T.StringType()),
        ]
    ),
)

EMPLOYEE_SPEC = TableSpec(
    name=EMPLOYEE,
    landing="employee",
    header=(
        "Employee_ID",
        "Name",
        "Age",
        "Sex",
        "Marital_Status",
        "Grade",
        "Company_ID",
        "Contract_Type",
        "Hire_Date",
        "salary",
    ),
    optional=("Employee_ID",),
    key="employee_id",
    lengths={
        "name": 100,
        "sex": 10,
        "marital_status": 10,
        "grade": 10,
        "contract_type": 50,
    },
    typed=T.StructType(
        [
            T.StructField("employee_id", T.LongType()),
            T.StructField("name", T.StringType()),
            T.StructField("age", T.IntegerType()),
            T.StructField("sex", T.StringType()),
            T.StructField("marital_status", T.StringType()),
            T.StructField("grade", T.StringType()),
            T.StructField("company_id", T.LongType()),
            T.StructField("contract_type", T.StringType()),
            T.StructField("hire_date", T.DateType()),
            T.StructField("salary", T.IntegerType()),
        ]
    ),
)

PERFORMANCE_SPEC = TableSpec(
    name=PERFORMANCE,
    landing="performance",
    header=("Employee_ID", "Performance_Score", "Performance_Bonus"),
    typed=T.StructType(
        [
            T.StructField("employee_id", T.LongType()),
            T.StructField("performance_score", T.DoubleType()),
            T.StructField("performance_bonus", T.DoubleType()),
        ]
    ),
)

ABSENCES_SPEC = TableSpec(
    name=ABSENCES,
    landing="absences",
    header=("Employee_ID", "Absence_Days", "Absence_Date"),
    optional=("Absence_Date",),
    typed=T.StructType(
        [
            T.StructField("employee_id", T.LongType()),
            T.StructField("absence_days", T.IntegerType()),
            T.StructField("absence_date", T.DateType()),
        ]
    ),
)

SPECS = {
    COMPANY: COMPANY_SPEC,
    EMPLOYEE: EMPLOYEE_SPEC,
    PERFORMANCE: PERFORMANCE_SPEC,
    ABSENCES: ABSENCES_SPEC,
}

# Landing schemas: raw text and numbers as delivered, plus lineage.
_LINEAGE_FIELDS = [
    T.StructField("delivery_id", T.LongType()),
    T.StructField("line_no", T.LongType()),
]

LANDING_SCHEMAS = {
    "deliveries": T.StructType(
        [
            T.StructField("delivery_id", T.LongType()),
            T.StructField("batch_file", T.StringType()),
            T.StructField("target", T.StringType()),
            T.StructField("header", T.StringType()),
            T.StructField("received_at", T.TimestampNTZType()),
        ]
    ),
    "company": T.StructType(
        [
            T.StructField("company_id", T.LongType()),
            T.StructField("company_name", T.StringType()),
            T.StructField("country", T.StringType()),
        ]
        + _LINEAGE_FIELDS
    ),
    "employee": T.StructType(
        [
            T.StructField("employee_id", T.LongType()),
            T.StructField("name", T.StringType()),
            T.StructField("age", T.StringType()),
            T.StructField("sex", T.StringType()),
            T.StructField("marital_status", T.StringType()),
            T.StructField("grade", T.StringType()),
            T.StructField("company_id", T.LongType()),
            T.StructField("contract_type", T.StringType()),
            T.StructField("hire_date", T.StringType()),
            T.StructField("salary", T.StringType()),
        ]
        + _LINEAGE_FIELDS
    ),
    "performance": T.StructType(
        [
            T.StructField("employee_id", T.LongType()),
            T.StructField("performance_score", T.DoubleType()),
            T.StructField("performance_bonus", T.DoubleType()),
        ]
        + _LINEAGE_FIELDS
    ),
    "absences": T.StructType(
        [
            T.StructField("employee_id", T.LongType()),
            T.StructField("absence_days", T.IntegerType()),
            T.StructField("absence_date", T.StringType()),
        ]
        + _LINEAGE_FIELDS
    ),
}

# The rejects table: one row per refused landing line.
REJECTS_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("delivery_id", T.LongType()),
        T.StructField("batch_file", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("reason", T.StringType()),
    ]
)
