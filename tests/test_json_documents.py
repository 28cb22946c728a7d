"""The strict JSON reader. Every document here is made up for the test."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from docframe.schemas import ACTIVITY_SCHEMA
from docframe.sources import check_activity_payloads, classify_site_payloads, decode_activity_payloads, parse_site_payloads
from docframe.sources.json_documents import json_document, scan_document, utc_timestamp

ACTIVITIES = {
    '[{"eva":1}] trailing': ("rejected", "invalid_json", None),
    '[{"eva":1}][{"eva":2}]': ("rejected", "invalid_json", None),
    '[{"eva":1},]': ("rejected", "invalid_json", None),
    '[{"eva":01}]': ("rejected", "invalid_json", None),
    '[{"purpose":NaN}]': ("rejected", "invalid_json", None),
    '[{"purpose":"a\tb"}]': ("rejected", "invalid_json", None),
    "﻿[]": ("rejected", "invalid_json", None),
    "": ("rejected", "invalid_json", None),
    "7": ("rejected", "not_array", None),
    " \n[ ]\t": ("empty", None, []),
    '[{"eva":1,"eva":2,"purpose":[],"purpose":"last"}]': ("accepted", None, [(2, "last")]),
    '[{"purpose":6.50},{"purpose":1e3},{"purpose":-0.0},{"purpose":12345678901234567890.10}]': ("accepted", None, [(None, "6.50"), (None, "1e3"), (None, "-0.0"), (None, "12345678901234567890.10")]),
    '[{"eva":"+0012","purpose":"\\ud800 \\ud83d\\ude42"}]': ("accepted", None, [(12, "� 🙂")]),
    '[{"eva":-2147483648},{"eva":"2147483647"}]': ("accepted", None, [(-(2**31), None), (2**31 - 1, None)]),
    '[{"eva":2147483648}]': ("rejected", "bad_eva", None),
    '[{"eva":1.0}]': ("rejected", "bad_eva", None),
    '[{"eva":"١"}]': ("rejected", "bad_eva", None),
    '[{"eva":"' + "9" * 5000 + '"}]': ("rejected", "bad_eva", None),
    '[{"purpose":{}, "Eva":1}, 5]': ("rejected", "non_object_element", None),
}


def test_activity_bodies(spark):
    df = spark.createDataFrame(list(enumerate(ACTIVITIES)), "payload_id long, body string")
    checked = check_activity_payloads(df)
    got = {r["body"]: (r["verdict"], r["reason"]) for r in checked.collect()}
    assert got == {body: want[:2] for body, want in ACTIVITIES.items()}
    rows = {i: [] for i, want in enumerate(ACTIVITIES.values()) if want[2]}
    for r in decode_activity_payloads(checked).orderBy("payload_id", "position").collect():
        rows[r["payload_id"]].append((r["eva"], r["purpose"]))
    assert rows == {i: want[2] for i, want in enumerate(ACTIVITIES.values()) if want[2]}


SITES = {
    '[{"center":"A"}] x': [(None, None, None, None)],
    '[{"center":1.50,"status":true,"status":"S"}]': [("1.50", "S", None, None)],
    '[{"center":{"a":1},"status":["x"],"last_update":5,"location":"here"}]': [(None, None, None, None)],
    '[{"last_update":"12:30"},{"last_update":"2014-02-30"}]': [(None, None, None, None)] * 2,
    '[{"last_update":"2014-03-01"},{"last_update":"2014-03-01T01:00:00+01:00"}]': [(None, None, dt.datetime(2014, 3, 1), None)] * 2,
    '﻿ {"location":{"latitude":1.0,"longitude":[]},"Center":"x"} ': [(None, None, None, "1.0")],
    "[]": [],
    "[[]]": [(None, None, None, None)],
}


def test_site_bodies(spark):
    df = spark.createDataFrame(list(enumerate(SITES)), "payload_id long, body string")
    got = {i: [] for i in range(len(SITES))}
    for r in parse_site_payloads(classify_site_payloads(df)).orderBy("payload_id", "position").collect():
        got[r["payload_id"]].append((r["center"], r["status"], r["last_update"], r["latitude"]))
    assert got == dict(enumerate(SITES.values()))


def test_times_without_a_zone_are_utc_in_any_session(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        row = spark.createDataFrame([("2014-03-01T00:00:00.000",)], "t string").select(F.unix_timestamp(utc_timestamp(F.col("t")))).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert row[0] == dt.datetime(2014, 3, 1, tzinfo=dt.timezone.utc).timestamp()


def test_empty_table_and_nulls(spark):
    df = spark.createDataFrame([(None,), ("[null]",)], "body string").withColumn("d", json_document(F.col("body"), ACTIVITY_SCHEMA))
    got = {r["body"]: r["d"] for r in df.collect()}
    assert got[None] is None and got["[null]"]["elements"][0]["record"] is None and got["[null]"]["elements"][0]["text"] == "null"
    assert df.where("false").count() == 0


@pytest.mark.parametrize("depth", [100, 200_000])
def test_deep_nesting_ends(depth):
    kind, whole, _ = scan_document("[" * depth + "]" * depth)
    assert kind == "array" and whole == (depth == 100)


values = st.recursive(st.none() | st.booleans() | st.integers() | st.floats(allow_nan=False, allow_infinity=False) | st.text(), lambda x: st.lists(x, max_size=4) | st.dictionaries(st.text(max_size=3), x, max_size=4), max_leaves=12)


@settings(max_examples=150, deadline=None)
@given(values, st.sampled_from([None, 0, 2]), st.integers(0, 200))
def test_documents_are_whole_unless_cut(value, indent, cut):
    text = json.dumps(value, indent=indent)
    kind, whole, found = scan_document(f" {text}\n")
    assert whole and kind == ("array" if isinstance(value, list) else "object" if isinstance(value, dict) else "other")
    if isinstance(value, list):
        assert [json.loads(text[start - 1 : end - 1]) for _, start, end in found] == value
        cut = min(cut, len(text) - 1)
        _, whole, kept = scan_document(text[:cut])
        objects = [(v, end) for v, _, end in found if isinstance(v, dict) and end <= cut + 1]
        assert not whole and [v for v, _, _ in kept if isinstance(v, dict)] == [v for v, _ in objects]
