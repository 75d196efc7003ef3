"""Reading delivered ';' files: headers in any order, numbering, odd lines.

The file contents are made up for the test.
"""

from __future__ import annotations

import datetime as dt

import numpy as np

from staffhouse.sources import delimited
from staffhouse.sources.delimited import landing_lines, parse_deliveries, read_delimited_deliveries


def _write(path, lines):
    path.write_text("\n".join(lines) + "\n", encoding="utf-8")
    return str(path)


def test_reads_files_by_their_own_headers(spark, tmp_path):
    first = _write(
        tmp_path / "a.csv",
        [
            "Company_ID;Company_Name;Country",
            "1;Alder;Norway",
            "2;Birch;",
            "x;Cedar;Chile",
        ],
    )
    second = _write(
        tmp_path / "b.csv",
        [
            "Country;Company_Name",
            "Kenya;Dogwood",
            "Kenya;Dogwood",
            "Peru",
            "Chile;Elm;extra",
        ],
    )
    deliveries, lines = read_delimited_deliveries(spark, [first, second], "Company", first_delivery_id=10)
    got_d = {r["delivery_id"]: r for r in deliveries.collect()}
    assert sorted(got_d) == [10, 11]
    assert got_d[10]["header"] == "Company_ID;Company_Name;Country"
    assert got_d[11]["batch_file"] == "b.csv"
    assert got_d[11]["target"] == "Company"
    assert isinstance(got_d[10]["received_at"], dt.datetime)
    rows = sorted((tuple(r) for r in lines.collect()), key=repr)
    assert rows == sorted(
        [
            (1, "Alder", "Norway", 10, 1),
            (2, "Birch", None, 10, 2),
            (None, "Cedar", "Chile", 10, 3),
            (None, "Dogwood", "Kenya", 11, 1),
            (None, "Dogwood", "Kenya", 11, 2),
            (None, None, "Peru", 11, 3),
            (None, "Elm", "Chile", 11, 4),
        ],
        key=repr,
    )


def test_numbering_follows_file_order_across_blocks(spark, tmp_path):
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        data = ["Employee_ID;Absence_Days;Absence_Date"] + [f"{i};{i % 30};2025-01-{1 + i % 28:02d}" for i in range(1, 3001)]
        path = _write(tmp_path / "big.csv", data)
        _, lines = read_delimited_deliveries(spark, path, "Absences")
        rows = lines.select("employee_id", "line_no").collect()
        assert len(rows) == 3000
        assert all(r["employee_id"] == r["line_no"] for r in rows)
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def _lines_of(content):
    """Read a file character by character: the fields of every line that is not blank."""
    lines, fields, field, raw, quoted, place = [], [], "", "", False, 0
    while place <= len(content):
        character = content[place : place + 1]
        if quoted and content[place : place + 2] == '""':
            field, raw, place = field + '"', raw + '""', place + 1
        elif quoted and character == '"':
            quoted = False
            raw += character
        elif quoted:
            field, raw = field + character, raw + character
        elif character == '"' and (not raw or raw.endswith(";")):
            quoted, raw = True, raw + character
        elif character == ";":
            fields, field, raw = [*fields, field], "", raw + character
        elif character in ("\r", "\n", ""):
            if raw.strip():
                lines.append([*fields, field])
            fields, field, raw = [], "", ""
        else:
            field, raw = field + character, raw + character
        place += 1
    return lines


def test_quoted_line_breaks_across_blocks(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(delimited, "_PIECES_IN_BLOCK", 3)
    random = np.random.default_rng(6)
    # Made-up fields, with quotes and line breaks where delivered files may have them.
    fields = ["", "a", "b c", 'in"side', '"q"', '"a;b"', '"two\nlines"', '"\n\n;\r\n"', '"say ""so""\n"', '"x"y', '"\n"""', " "]
    contents = []
    for _ in range(150):
        lines = [";".join(random.choice(fields, random.integers(1, 5))) for _ in range(random.integers(0, 25))]
        contents.append("".join(line + random.choice(["\n", "\r\n", "\r", "\n \n"]) for line in lines))
    schema = "delivery_id long, batch_file string, target string, received_at timestamp_ntz, content string"
    rows = [(k, f"{k}", "Company", dt.datetime(2025, 1, 1), text) for k, text in enumerate(contents)]
    deliveries, lines = parse_deliveries(spark.createDataFrame(rows, schema))
    found = {row["delivery_id"]: [row["header"].split(";")] for row in deliveries.collect()}
    assert len(found) == len(contents)
    data = {(row["delivery_id"], row["line_no"]): row["fields"] for row in lines.collect()}
    for k, text in enumerate(contents):
        expected = _lines_of(text)
        assert ";".join(found[k][0]) == ";".join(expected[0] if expected else [])
        assert [data.pop((k, n)) for n in range(1, len(expected))] == expected[1:]
    assert not data

    # One large file, which Spark splits at places that may lie inside quotes.
    text = "a;b\n" + "".join(contents)
    (tmp_path / "large.csv").write_bytes(text.encode())
    monkeypatch.setattr(delimited, "landing_lines", lambda lines, _: lines.withColumn("fault", lines.names))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "700")
    try:
        _, lines = read_delimited_deliveries(spark, str(tmp_path / "large.csv"), "Company")
        assert [row["fields"] for row in lines.orderBy("line_no").collect()] == _lines_of(text)[1:]
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_every_text_is_picked_from_its_line_once(spark):
    # A made-up line.
    names = ["Company_ID", "Company_Name", "Country"]
    lines = spark.createDataFrame(
        [(1, 1, names, ["7", "Acme", ""])], "delivery_id long, line_no long, names array<string>, fields array<string>"
    )
    landed = landing_lines(lines, "Company")
    plan = landed._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("array_position(") <= len(names)
    assert [tuple(row) for row in landed.collect()] == [(7, "Acme", None, 1, 1, None)]


def test_lines_are_not_shuffled_to_meet_their_headers(spark):
    text = "Company_ID;Company_Name;Country\n" + "".join(f"{i};Firm {i};Norway\n" for i in range(500))
    files = spark.createDataFrame(
        [(i, f"{i}.csv", "Company", dt.datetime(2024, 1, i), text) for i in range(1, 4)],
        "delivery_id long, batch_file string, target string, received_at timestamp_ntz, content string",
    )
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "100")
        _, lines = parse_deliveries(files)
        assert lines.count() == 1500
        plan = lines._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
    assert "Exchange hashpartitioning" not in plan
