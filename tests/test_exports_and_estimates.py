"""Estimates stay within their bound; exported documents omit missing fields."""

from __future__ import annotations

import glob
import json

from pyspark.sql import functions as F
from staffhouse.sources import documents, text


def test_documents_leave_out_missing_fields(spark, tmp_path):
    df = spark.createDataFrame(
        [(1, 3, None), (2, None, "2025-01-02")], "employee_id long, absence_days int, absence_date string"
    ).withColumn("absence_date", F.to_date("absence_date"))
    path = str(tmp_path / "docs")
    documents.write_documents(df, path)
    lines = [json.loads(line) for f in glob.glob(f"{path}/*.json") for line in open(f)]
    assert {tuple(sorted(d)) for d in lines} == {
        ("absence_days", "employee_id"),
        ("absence_date", "employee_id"),
    }
    back = documents.read_documents(spark, path, df.schema)
    assert sorted(back.collect()) == sorted(df.collect())
