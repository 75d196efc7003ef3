"""Header conformance: does a delivered file carry exactly the expected columns?

A header line is split on ';' into names that are compared as a set,
case-sensitively and without trimming.  Optional columns may be left out
but are never reported missing.  The checks run on the ``deliveries`` table,
one row per file, so they cost nothing next to the data lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staffhouse.schema import SPECS, TableSpec


def header_names(header: Column | str = "header") -> Column:
    """Column names of a delivered header line."""
    header = F.col(header) if isinstance(header, str) else header
    return F.split(header, ";", -1)


def _array(values: tuple[str, ...]) -> Column:
    return F.array(*[F.lit(v) for v in values]).cast("array<string>")


def missing_names(names: Column, spec: TableSpec) -> Column:
    """Required names the header lacks, sorted ascending."""
    return F.array_sort(F.array_except(_array(spec.required), names))


def extra_names(names: Column, spec: TableSpec) -> Column:
    """Header names the table does not expect, sorted ascending."""
    return F.array_sort(F.array_except(names, _array(spec.header)))


def conforms(names: Column, spec: TableSpec) -> Column:
    """True when the header holds exactly the expected set of names."""
    return (F.size(missing_names(names, spec)) == 0) & (F.size(extra_names(names, spec)) == 0)


def header_conformance(deliveries: DataFrame) -> DataFrame:
    """One row per delivery: whether its header fits its target table.

    Columns: delivery_id, target, accepted, missing, extra.  A delivery whose
    target names no known table is not accepted and lists all its names as
    extra.
    """
    names = header_names()
    missing = F.lit(None).cast("array<string>")
    extra = F.lit(None).cast("array<string>")
    for table_name, spec in SPECS.items():
        is_target = F.col("target") == F.lit(table_name)
        missing = F.when(is_target, missing_names(names, spec)).otherwise(missing)
        extra = F.when(is_target, extra_names(names, spec)).otherwise(extra)
    missing = F.coalesce(missing, F.array().cast("array<string>"))
    extra = F.coalesce(extra, F.array_sort(F.array_distinct(names)))
    known = F.col("target").isin(*SPECS)
    return (
        deliveries.select("delivery_id", "target", missing.alias("missing"), extra.alias("extra"))
        .withColumn(
            "accepted",
            known & (F.size("missing") == 0) & (F.size("extra") == 0),
        )
        .select("delivery_id", "target", "accepted", "missing", "extra")
    )


def delivery_status(deliveries: DataFrame, spec: TableSpec) -> DataFrame:
    """Per delivery, what loading its lines into ``spec``'s table needs to know.

    Columns: delivery_id, batch_file, received_at, header_ok, has_key and
    has_<column> for each optional column.
    """
    names = header_names()
    cols = [
        "delivery_id",
        "batch_file",
        "received_at",
        conforms(names, spec).alias("header_ok"),
    ]
    key_header = spec.key_header
    cols.append(
        (F.array_contains(names, key_header) if key_header else F.lit(False)).alias("has_key")
    )
    for optional in spec.optional:
        if optional != key_header:
            cols.append(F.array_contains(names, optional).alias(f"has_{optional.lower()}"))
    return deliveries.select(*cols)
