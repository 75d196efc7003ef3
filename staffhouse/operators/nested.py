"""Nested lookups and their flattening.

``lookup_nested`` attaches to each left row the array of its matching right
rows, empty when there are none; ``unwind`` turns such an array back into
one row per element, dropping rows whose array is empty.  Unwinding a
lookup gives the inner join, which is the cheaper plan whenever the nested
form is not itself the wanted output.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def lookup_nested(
    left: DataFrame, right: DataFrame, key: str, fields: Sequence[str], name: str
) -> DataFrame:
    """Attach ``right``'s matching rows to each ``left`` row as an array of structs.

    Right rows with a NULL key match nothing.  The array of one key is built
    in one task: this form suits keys with a bounded number of matches.
    """
    element = F.struct(*[F.col(f) for f in fields])
    grouped = (
        right.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.collect_list(element).alias(name))
    )
    empty = F.array().cast(grouped.schema[name].dataType)
    return left.join(grouped, key, "left").withColumn(name, F.coalesce(F.col(name), empty))


def unwind(df: DataFrame, array_column: str) -> DataFrame:
    """One row per element of ``array_column``, its fields as columns; empty arrays vanish."""
    element_type = df.schema[array_column].dataType.elementType
    others = [c for c in df.columns if c != array_column]
    exploded = df.select(*others, F.explode(array_column).alias("_element"))
    return exploded.select(*others, *[F.col(f"_element.{f.name}").alias(f.name) for f in element_type.fields])
