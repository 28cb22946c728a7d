"""Column expressions: crew splitting, duration conversion and date reading."""

from __future__ import annotations

import datetime as dt
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from docframe.functions import (
    activity_date,
    date_layout,
    duration_kind,
    duration_seconds,
    duration_seconds_or_zero,
    duration_seconds_strict,
    member_count,
    register_functions,
    split_members,
)

DURATIONS = [
    ("6:30", 23400),
    ("06:05", 21900),
    ("1:02:59", 3720),
    ("25:99", 95940),
    ("-1:30", -1800),
    ("+1:+5", 3900),
    ("596524:00", 2147486400),
    ("7", 0),
    ("", 0),
    (None, 0),
    (" 1:30", None),
    ("1:", None),
    (":30", None),
    ("1.5:00", None),
    ("a:b", None),
    ("1:30 ", None),
    ("٣:15", None),
]


def _one(spark, expr, values, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_duration_examples(spark):
    got = _one(spark, duration_seconds, [d for d, _ in DURATIONS])
    assert got == [s for _, s in DURATIONS]
    zero = _one(spark, duration_seconds_or_zero, [d for d, _ in DURATIONS])
    assert zero == [0 if s is None else s for _, s in DURATIONS]


def test_duration_kinds(spark):
    got = _one(spark, duration_kind, [None, "", "7", "6:30", "1:02:59", "a:b", " 1:30"])
    assert got == ["null", "empty", "no_colon", "hours_minutes", "extra_parts", "unreadable", "unreadable"]


def test_strict_duration_fails_on_unreadable(spark):
    df = spark.createDataFrame([("a:b",)], "v string")
    with pytest.raises(Exception, match="unreadable duration"):
        df.select(duration_seconds_strict("v")).collect()


def test_registered_sql_function(spark):
    register_functions(spark)
    row = spark.sql("SELECT duration_seconds('6:30') AS a, duration_seconds('a:b') AS b, duration_seconds_or_zero('a:b') AS c").first()
    assert (row.a, row.b, row.c) == (23400, None, 0)


def _py_seconds(d):
    if d is None or ":" not in d:
        return 0
    parts = d.split(":")
    def ok(t):
        return re.fullmatch(r"[+-]?[0-9]+", t, flags=re.ASCII) is not None

    if ok(parts[0]) and ok(parts[1]):
        return int(parts[0]) * 3600 + int(parts[1]) * 60
    return None


@settings(max_examples=25, deadline=None)
@given(st.lists(st.one_of(st.none(), st.text(alphabet="0123456789:+- a.٣", max_size=9)), min_size=1, max_size=30))
def test_duration_matches_plain_statement(spark, values):
    assert _one(spark, duration_seconds, values) == [_py_seconds(v) for v in values]


def test_split_members_edge_cases(spark):
    crews = [
        "Ada One  Bo Two",
        "  Ada One   ",
        "Ada One ",
        "Ada One\t\tBo Two",
        "Ada One, Bo Two",
        "Ada One  Ada One",
        "Ada One\tBo Two",
        "   ",
        None,
        "Ada One\n\nAda One",
    ]
    got = _one(spark, split_members, crews)
    assert got == [
        ["Ada One", "Bo Two"],
        ["Ada One"],
        ["Ada One "],
        ["Ada One", "Bo Two"],
        ["Ada One, Bo Two"],
        ["Ada One", "Ada One"],
        ["Ada One\tBo Two"],
        [],
        None,
        ["Ada One", "Ada One"],
    ]
    assert _one(spark, member_count, crews) == [2, 1, 1, 2, 1, 2, 1, 0, 0, 2]


@settings(max_examples=25, deadline=None)
@given(st.lists(st.one_of(st.none(), st.text(alphabet="ab \t\n\x0b\f\r ,", max_size=12)), min_size=1, max_size=30))
def test_split_matches_plain_statement(spark, crews):
    sep = re.compile(r"[ \t\n\x0b\f\r]{2,}")
    expected = [None if c is None else [m for m in sep.split(c) if m != ""] for c in crews]
    assert _one(spark, split_members, crews) == expected


def test_activity_dates(spark):
    texts = ["1998-12-07T00:00:00.000", "1998-12-07", "12/07/1998", "2001-02-30", " 1998-12-07", "", None, "1998-12-07T25"]
    assert _one(spark, activity_date, texts) == [dt.date(1998, 12, 7)] * 3 + [None] * 5
    assert _one(spark, date_layout, texts) == ["iso_timestamp", "iso_date", "us_date"] + [None] * 5
