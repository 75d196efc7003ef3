"""Parsing and measure functions on small invented values, including odd ones."""

from __future__ import annotations

import datetime as dt
import re
from fractions import Fraction

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from staffhouse.functions import (
    bad_whole_number,
    day_serial_month,
    exact_mean,
    exact_sum,
    labelled,
    month_range,
    nan_to_null,
    parse_hire_instant,
    parse_iso_date,
    plain_decimal_text,
    round_half_even,
    whole_number,
)


def test_whole_number_cases(spark):
    rows = [
        ("41",), ("41.0",), ("-3",), ("+7",), ("007",), ("2500.00",), ("abc",), ("1 200",),
        ("12,5",), ("4 2",), ("",), ("NaN",), (None,), ("41.",), ("41.5",), (" 41",),
        ("2147483647",), ("2147483648",), ("-2147483648",),
    ]
    df = spark.createDataFrame(rows, "v string")
    got = {
        r["v"]: (r["n"], r["bad"])
        for r in df.select("v", whole_number("v").alias("n"), bad_whole_number("v").alias("bad")).collect()
    }
    assert got["41"] == (41, False)
    assert got["41.0"] == (41, False)
    assert got["-3"] == (-3, False)
    assert got["+7"] == (7, False)
    assert got["007"] == (7, False)
    assert got["2500.00"] == (2500, False)
    for bad in ("abc", "1 200", "12,5", "4 2", "41.", "41.5", " 41", "2147483648"):
        assert got[bad] == (None, True), bad
    assert got[""] == (None, False)
    assert got["NaN"] == (None, False)
    assert got[None] == (None, False)
    assert got["2147483647"] == (2147483647, False)
    assert got["-2147483648"] == (-2147483648, False)


WHOLE = re.compile(r"^[+-]?[0-9]+(\.0+)?$")


def python_whole_number(text):
    if text is None or not WHOLE.match(text):
        return None
    value = int(text.split(".")[0])
    return value if -(2**31) <= value < 2**31 else None


@settings(max_examples=60, deadline=None)
@given(st.lists(st.text(alphabet="0123456789+-. ,aN", max_size=12), min_size=1, max_size=30))
def test_whole_number_matches_reference_rule(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "v string")
    got = [r["n"] for r in df.select(whole_number("v").alias("n")).collect()]
    assert got == [python_whole_number(t) for t in texts]


def test_hire_instant_forms(spark):
    rows = [
        ("2/3/2005 4:05",), ("02/03/2005 04:05",), ("31/02/2005 10:00",), ("13/13/2005 10:00",),
        ("2005-03-01",), ("n/a",), (None,), ("01/01/2005 24:00",), ("1/1/05 1:00",), ("31/05/2005 09:30",),
    ]
    df = spark.createDataFrame(rows, "v string")
    got = {r["v"]: r["t"] for r in df.select("v", parse_hire_instant("v").alias("t")).collect()}
    assert got["2/3/2005 4:05"] == dt.datetime(2005, 3, 2, 4, 5)
    assert got["02/03/2005 04:05"] == dt.datetime(2005, 3, 2, 4, 5)
    assert got["31/05/2005 09:30"] == dt.datetime(2005, 5, 31, 9, 30)
    for bad in ("31/02/2005 10:00", "13/13/2005 10:00", "2005-03-01", "n/a", None, "01/01/2005 24:00", "1/1/05 1:00"):
        assert got[bad] is None, bad
    assert dict(df.select(parse_hire_instant("v").alias("t")).dtypes)["t"] == "timestamp_ntz"


def test_iso_dates(spark):
    rows = [("2025-02-28",), ("2025-02-30",), ("31/12/2025",), ("",), ("yesterday",), (None,), ("2024-02-29",)]
    df = spark.createDataFrame(rows, "v string")
    got = {r["v"]: r["d"] for r in df.select("v", parse_iso_date("v").alias("d")).collect()}
    assert got["2025-02-28"] == dt.date(2025, 2, 28)
    assert got["2024-02-29"] == dt.date(2024, 2, 29)
    for bad in ("2025-02-30", "31/12/2025", "", "yesterday", None):
        assert got[bad] is None


def test_day_serial_month(spark):
    df = spark.createDataFrame([(0,), (1,), (2,), (32,), (33,), (-1,), (None,)], "d int")
    got = [r["m"] for r in df.select(day_serial_month("d").alias("m")).collect()]
    assert got == [12, 12, 1, 1, 2, 12, None]


def test_month_range():
    assert month_range(2005, 1, 5) == (dt.date(2005, 1, 1), dt.date(2005, 6, 1))
    assert month_range(2005, 12, 12) == (dt.date(2005, 12, 1), dt.date(2006, 1, 1))


def test_nan_to_null(spark):
    df = spark.createDataFrame([(1.5,), (float("nan"),), (None,)], "x double")
    assert [r["y"] for r in df.select(nan_to_null("x").alias("y")).collect()] == [1.5, None, None]


@settings(max_examples=25, deadline=None)
@given(st.lists(st.floats(min_value=1.0, max_value=1e6, allow_nan=False), min_size=1, max_size=40))
def test_exact_mean_uses_exact_total_and_is_split_independent(spark, values):
    df = spark.createDataFrame([(i % 3, v) for i, v in enumerate(values)], "g int, x double")
    whole = df.agg(exact_sum("x").alias("s"), F.count("x").alias("n")).select(exact_mean("s", "n").alias("m"))
    parts = df.groupBy("g").agg(exact_sum("x").alias("s"), F.count("x").alias("n"))
    merged = parts.agg(F.sum("s").alias("s"), F.sum("n").alias("n")).select(exact_mean("s", "n").alias("m"))
    # The exact total, rounded once to a double, divided by the count.
    expected = float(sum(Fraction(v) * 2**52 for v in values)) / 2**52 / len(values)
    assert whole.first()["m"] == merged.first()["m"] == expected


def test_exact_mean_of_nothing_is_null(spark):
    df = spark.createDataFrame([(None,)], "x double")
    out = df.agg(exact_sum("x").alias("s"), F.count("x").alias("n")).select(exact_mean("s", "n").alias("m"))
    assert out.first()["m"] is None


def test_display_rounding_and_label(spark):
    df = spark.createDataFrame([(1234.567,), (2.5,), (3000.0,), (2.675,), (None,)], "x double")
    r = round_half_even("x", 2)
    got = [
        (row["r"], row["t"])
        for row in df.select(r.alias("r"), labelled(plain_decimal_text(r)).alias("t")).collect()
    ]
    assert got == [
        (1234.57, "1234.57"),
        (2.5, "2.5"),
        (3000.0, "3000.0"),
        (2.68, "2.68"),
        (None, "Non disponible"),
    ]


def python_hire_instant(text):
    match = re.fullmatch(r"([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ([0-9]{1,2}):([0-9]{1,2})", text or "")
    if not match:
        return None
    d, m, y, hh, mm = (int(g) for g in match.groups())
    try:
        return dt.datetime(y, m, d, hh, mm)
    except ValueError:
        return None


@settings(max_examples=40, deadline=None)
@given(
    st.lists(
        st.tuples(
            st.integers(0, 35),
            st.integers(0, 14),
            st.integers(1990, 2030),
            st.integers(0, 25),
            st.integers(0, 61),
            st.booleans(),
        ),
        min_size=1,
        max_size=25,
    )
)
def test_hire_instant_matches_reference_rule(spark, parts):
    texts = [
        (f"{d:02d}/{m:02d}/{y} {h:02d}:{mi:02d}" if pad else f"{d}/{m}/{y} {h}:{mi}")
        for d, m, y, h, mi, pad in parts
    ]
    df = spark.createDataFrame([(t,) for t in texts], "v string")
    got = [r["t"] for r in df.select(parse_hire_instant("v").alias("t")).collect()]
    assert got == [python_hire_instant(t) for t in texts]


def test_delivered_dates_are_read_with_cheap_steps(spark):
    # Splits by an expression and a date format per value took most of a load's time.
    df = spark.range(1).select(F.col("id").cast("string").alias("v"))
    read = df.select(parse_hire_instant("v"), parse_iso_date("v"))
    plan = read._jdf.queryExecution().optimizedPlan().toString().lower()
    assert "substring_index(" in plan
    assert " split(" not in plan and "(split(" not in plan
    assert "to_date(" not in plan and "gettimestamp(" not in plan


def python_iso_date(text):
    if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", text or ""):
        return None
    try:
        return dt.date.fromisoformat(text)
    except ValueError:
        return None


@settings(max_examples=40, deadline=None)
@given(st.lists(st.tuples(st.integers(1990, 2030), st.integers(0, 13), st.integers(0, 32)), min_size=1, max_size=25))
def test_iso_date_matches_reference_rule(spark, parts):
    texts = [f"{y:04d}-{m:02d}-{d:02d}" for y, m, d in parts]
    df = spark.createDataFrame([(t,) for t in texts], "v string")
    got = [r["d"] for r in df.select(parse_iso_date("v").alias("d")).collect()]
    assert got == [python_iso_date(t) for t in texts]


def test_header_conformance_matches_set_rule(spark):
    import random

    from staffhouse.operators.headers import header_conformance
    from staffhouse.schema import SPECS

    rng = random.Random(7)
    rows, expected = [], {}
    for i in range(200):
        target = rng.choice(list(SPECS))
        spec = SPECS[target]
        names = [n for n in spec.header if rng.random() > 0.15]
        if rng.random() < 0.2:
            names.append(rng.choice(["Department", "SALARY", "employee_id", ""]))
        if names and rng.random() < 0.1:
            names[0] = names[0].upper()
        rng.shuffle(names)
        header = ";".join(names)
        rows.append((i, "f.csv", target, header, None))
        got_names = set(header.split(";"))
        missing = sorted(set(spec.required) - got_names)
        extra = sorted(got_names - set(spec.header))
        expected[i] = (not missing and not extra, missing, extra)
    deliveries = spark.createDataFrame(
        rows, "delivery_id long, batch_file string, target string, header string, received_at timestamp_ntz"
    )
    got = {r["delivery_id"]: (r["accepted"], r["missing"], r["extra"]) for r in header_conformance(deliveries).collect()}
    assert got == expected
