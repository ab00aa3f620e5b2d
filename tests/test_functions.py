"""Column helpers: clinical time parsing, hashing and reference/age rules."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from medlake.functions import (
    age_years,
    birth_year,
    parse_clinical_time,
    quantity_value,
    record_hash,
    reference_form,
    reference_id,
)

TIMES = [
    ("2024-03-05", dt.datetime(2024, 3, 5)),
    ("2024-3-5", dt.datetime(2024, 3, 5)),
    ("2024-01-01T23:59:00Z", dt.datetime(2024, 1, 1, 23, 59)),
    ("2024-03-05T23:30:00-05:00", dt.datetime(2024, 3, 6, 4, 30)),
    ("2024-03-05T10:15", dt.datetime(2024, 3, 5, 10, 15)),
    ("2024-03-05T10:15Z", dt.datetime(2024, 3, 5, 10, 15)),
    ("2024-03-05T10:15:30.5+01:00", dt.datetime(2024, 3, 5, 9, 15, 30, 500000)),
    ("2024-03-05T10:15:30", dt.datetime(2024, 3, 5, 10, 15, 30)),
    ("2024-03", None),
    ("2024", None),
    ("2024-02-30", None),
    ("2023-02-29", None),
    ("T10:15:30", None),
    ("", None),
    (" 2024-03-05", None),
    ("2024-03-05 10:15:30", None),
    ("2024-03-05T25:00:00Z", None),
    (None, None),
]


def test_parse_clinical_time(spark):
    df = spark.createDataFrame([(t,) for t, _ in TIMES], "t string")
    got = [r.p for r in df.select(parse_clinical_time("t").alias("p")).collect()]
    assert got == [want for _, want in TIMES]


HASHES = [
    (("Doe", "female", "1980-07-01", "Boston", "MA"), "4121b66632124b1dfe3e003245581f47"),
    (("Doe", "female", "1980-07-01", "New York", "MA"), "a313443d0cc0c7d3b20bc2a9526a9b8a"),
    (("Roe", "male", "1975", "Lima", None), "13cc55066175adcb2af7bd508ad987ca"),
    ((None, None, None, None, None), "d41d8cd98f00b204e9800998ecf8427e"),
]


def test_record_hash_matches_known_digests(spark):
    df = spark.createDataFrame([v for v, _ in HASHES], "a string, b string, c string, d string, e string")
    h = record_hash([(F.col(c), T.StringType()) for c in "abcde"])
    assert [r.h for r in df.select(h.alias("h")).collect()] == [want for _, want in HASHES]


def test_record_hash_null_safe_keeps_positions(spark):
    df = spark.createDataFrame([("Lima", None), (None, "Lima")], "a string, b string")
    cols = [(F.col("a"), T.StringType()), (F.col("b"), T.StringType())]
    plain = [r.h for r in df.select(record_hash(cols).alias("h")).collect()]
    safe = [r.h for r in df.select(record_hash(cols, null_safe=True).alias("h")).collect()]
    assert plain[0] == plain[1] and safe[0] != safe[1]


def test_record_hash_renders_timestamps_to_seconds(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 1, 23, 59, 0, 123456),)], "t timestamp")
    got = df.select(record_hash([(F.col("t"), T.TimestampType())]).alias("h")).first().h
    assert got == df.select(F.md5(F.lit("2024-01-01 23:59:00")).alias("h")).first().h


def test_record_hash_needs_columns():
    with pytest.raises(ValueError):
        record_hash([])


def test_reference_helpers(spark):
    refs = ["Patient/5", "patient/5", "Group/7", "http://x/Patient/5", "urn:uuid:1", "Patient", None, "Patient/a/b", "1/2"]
    df = spark.createDataFrame([(r,) for r in refs], "r string")
    rows = df.select(reference_id("r").alias("id"), reference_form("r").alias("f")).collect()
    assert [r.id for r in rows] == ["5", "5", "7", "", None, None, None, "a", "2"]
    assert [r.f for r in rows] == ["patient", "other_type", "other_type", "absolute_url", "urn", "other", "missing", "other", "other"]


def test_age_years(spark):
    births = ["1980-07-01", "1975", "1980-07", "1980-13", "1980-02-30", "80", "1980-7-1", None, "2030-01-01"]
    df = spark.createDataFrame([(b,) for b in births], "b string")
    got = [r.a for r in df.select(age_years("b", dt.date(2026, 4, 18)).alias("a")).collect()]
    assert got == [46, 51, 46, None, None, None, None, None, -4]


def test_only_decimal_text_is_a_number_and_a_line_end_spoils_times_and_years(spark):
    values = ["2024-03-01\n", "1980\n", "5d", "0x1p3", "NaN", "Infinity", "1e3", "-.5", "7."]
    rows = spark.createDataFrame([(v,) for v in values], "v string").select(
        parse_clinical_time("v").alias("t"), birth_year("v").alias("y"), quantity_value("v").alias("q")
    )
    got = rows.collect()
    assert all(r.t is None and r.y is None for r in got)
    assert [r.q for r in got] == [None, 1980.0, None, None, None, None, 1000.0, -0.5, 7.0]
