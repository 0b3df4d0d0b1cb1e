"""Column expressions on hand-written odd values."""

from __future__ import annotations

import pytest

from sharedcare.functions import (
    clean_search,
    cost_per_bene,
    cost_per_patient,
    lenient_double,
    lenient_int,
    valid_npi,
    zip5,
)

NUMBERS = [
    ("12.7", 12, 12.7),
    ("-12.7", -12, -12.7),
    (".5", 0, 0.5),
    (" 12 ", 12, 12.0),
    ("\t57\t", 57, 57.0),
    ("23.0", 23, 23.0),
    ("1e2", 100, 100.0),
    ("1.2E+5", 120000, 120000.0),
    ("1e400", None, None),
    ("3000000000", None, 3e9),
    ("-2147483648.5", -2147483648, -2147483648.5),
    ("NaN", None, None),
    ("Infinity", None, None),
    ("1,204", None, None),
    ("9,5", None, None),
    ("$1,200.00", None, None),
    ("<11", None, None),
    ("n/a", None, None),
    ("1d", None, None),
    ("0x10", None, None),
    ("-", None, None),
    ("", None, None),
    (None, None, None),
]


def test_number_readings(spark):
    df = spark.createDataFrame([(t,) for t, _, _ in NUMBERS], "x string")
    got = df.select("x", lenient_int("x").alias("i"), lenient_double("x").alias("d")).collect()
    for row, (text, want_int, want_double) in zip(got, NUMBERS):
        assert row["x"] == text
        assert row["i"] == want_int, text
        if want_double is None:
            assert row["d"] is None, text
        else:
            assert row["d"] == pytest.approx(want_double), text


def test_readings_independent_of_ansi_mode(spark):
    df = spark.createDataFrame([(t,) for t, _, _ in NUMBERS], "x string")
    before = spark.conf.get("spark.sql.ansi.enabled")
    try:
        spark.conf.set("spark.sql.ansi.enabled", "false")
        off = [r[0] for r in df.select(lenient_int("x")).collect()]
        spark.conf.set("spark.sql.ansi.enabled", "true")
        on = [r[0] for r in df.select(lenient_int("x")).collect()]
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)
    assert off == on


def test_cost_per_patient_truncates(spark):
    df = spark.createDataFrame(
        [("999.99", "2"), ("10000.99", "10"), ("5000", "4"), ("500", "0"), ("abc", "5"), ("800", None), ("1e3", " 3 ")],
        "a string, b string",
    )
    assert [r[0] for r in df.select(cost_per_patient("a", "b")).collect()] == [99, 200, 250, None, None, None, 66]


def test_cost_per_bene(spark):
    df = spark.createDataFrame([(10000.99, 10), (1.0, 0), (None, 3)], "a double, b int")
    got = [r[0] for r in df.select(cost_per_bene("a", "b")).collect()]
    assert got[0] == pytest.approx(1000.099) and got[1] is None and got[2] is None


def test_zip_and_npi(spark):
    df = spark.createDataFrame(
        [("021011234", "1234567890"), ("021", " 1234567890"), (None, "123456789"), ("02101", None)],
        "z string, n string",
    )
    got = df.select(zip5("z"), valid_npi("n")).collect()
    assert [tuple(r) for r in got] == [("02101", True), ("021", False), (None, False), ("02101", False)]


def test_clean_search(spark):
    values = ["`Urology`", " `Urology`\t", "Urology ", "` Urology `", "`Urology", "``", "`", "urology", None, ""]
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = [r[0] for r in df.select(clean_search("s")).collect()]
    assert got == ["Urology", "Urology", "Urology", "Urology", "`Urology", "", "`", "urology", None, ""]
