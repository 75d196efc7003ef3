"""Document export and read-back.

``write_documents`` exports rows of a known table as JSON, one document per line.  NULL
fields are left out; reading back with a declared schema turns every absent field into
NULL again.

Collections hold documents that share no schema.  Each document is one variant value, so
every field keeps its name and type, whatever other documents of the collection look like.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from staffhouse.functions import parse_hire_instant

# A number as text: digits, perhaps with a sign and a decimal fraction.
_NUMBER = r"\A[+-]?[0-9]+(?:\.[0-9]+)?\z"


def write_documents(df: DataFrame, path: str, mode: str = "append") -> None:
    """Write ``df`` as JSON Lines under ``path``, omitting NULL fields."""
    df.write.mode(mode).option("ignoreNullFields", "true").json(path)


def read_documents(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read JSON documents with ``schema``; fields a document lacks read as NULL."""
    return spark.read.schema(schema).option("mode", "PERMISSIVE").json(path)


def line_documents(lines: DataFrame) -> DataFrame:
    """Rows (collection, document) of parsed delivery lines, which have target, names and fields.

    A document has one field for each name of its file's header, spelled as there; a name
    that the header repeats counts once, with its first value.  Empty fields and 'NaN' are
    null.  ``Hire_Date`` of employees becomes an instant, or null where it is none.  Lines
    with more or fewer fields than names are left out.
    """
    names = F.array_distinct("names")

    def value(name: Column) -> Column:
        text = F.get("fields", F.array_position("names", name).cast("int") - 1)
        text = F.when(~text.isin("", "NaN"), text)
        hired = (name == "Hire_Date") & (F.col("target") == "Employee")
        return F.when(hired, parse_hire_instant(text).cast("variant")).otherwise(text.cast("variant"))

    document = F.to_variant_object(F.map_from_arrays(names, F.transform(names, value)))
    return lines.where(F.size("names") == F.size("fields")).select(
        F.col("target").alias("collection"), document.alias("document")
    )


def write_collections(documents: DataFrame, path: str) -> None:
    """Add documents to the collections under ``path``, one folder each."""
    documents.write.mode("append").partitionBy("collection").parquet(path)


def read_collections(spark: SparkSession, path: str) -> DataFrame:
    """All documents under ``path``, as rows (document, collection)."""
    return spark.read.parquet(path)


def document_field(name: str, kind: str = "string", document: str = "document") -> Column:
    """A field of each document, null where the document lacks it or it is no ``kind``.

    ``name`` may hold single or double quotes, but not both.
    """
    quote = '"' if "'" in name else "'"
    if quote in name:
        raise ValueError(f"a field path cannot name {name}")
    return F.try_variant_get(document, f"$[{quote}{name}{quote}]", kind)


def collection_fields(documents: DataFrame) -> DataFrame:
    """The fields that each collection holds, letter case mattering.

    Columns: collection, field, documents (that have the field, null or not), filled (where
    it is not null) and numbers (where it is a number).
    """
    fields = documents.lateralJoin(documents.sparkSession.tvf.variant_explode(F.col("document").outer()))
    text = F.try_variant_get("value", "$", "string")
    return fields.groupBy("collection", F.col("key").alias("field")).agg(
        F.count(F.lit(1)).alias("documents"),
        F.count_if(~F.is_variant_null("value")).alias("filled"),
        F.count_if(text.rlike(_NUMBER)).alias("numbers"),
    )
