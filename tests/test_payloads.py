"""Payload validation, import and ingest over hand-made payload rows.

Every payload body here is made up for the test.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from docframe.plans import activities as A
from docframe.plans import payloads as P
from docframe.plans import reports as R
from docframe.schemas import ACTIVITY_FIELDS
from docframe.sources import Collection
from tests.conftest import write_table

PAYLOAD_SCHEMA = "payload_id bigint, endpoint_id bigint, fetched_at timestamp, body string"
RECORD_SCHEMA = "_id string, eva int, country string, crew string, vehicle string, date string, duration string, purpose string"
T = dt.datetime(2020, 1, 1)

BODIES = {
    1: '[{"eva": 1, "crew": "A  B", "vehicle": "ISS", "duration": "6:30"}, {"eva": "2", "country": "USA"}]',
    2: '  [{"eva": 3, "purpose": 7, "country": true}]  ',
    3: '[{"eva": 4, "extra": 1}]',
    4: '[{"eva": "12a"}]',
    5: '[{"eva": 5, "crew": ["A", "B"]}]',
    6: '[{"eva": 6}, null]',
    7: '[{"eva": 7',
    8: "[]",
    9: None,
    10: '{"eva": 8}',
    11: '[{"eva": 4294967296}]',
    12: '[{"eva": 3.5}]',
}


@pytest.fixture()
def payload_dir(spark, data_dir):
    rows = [(pid, 1, T + dt.timedelta(hours=pid), body) for pid, body in BODIES.items()]
    rows.append((1, 1, T + dt.timedelta(hours=1), BODIES[1]))  # a redelivered fetch
    write_table(spark, data_dir, "eva_payloads", rows, PAYLOAD_SCHEMA)
    write_table(spark, data_dir, "eva_records", [("5f0000000000000000000001", 1, "USA", "Old  Crew", "ISS", "", "1:00", "")], RECORD_SCHEMA)
    return data_dir


def test_validation_verdicts(spark, payload_dir):
    got = {r.payload_id: (r.verdict, r.reason, r.elements, r.accepted_records) for r in P.eva_payload_validation(spark, payload_dir).collect()}
    assert got == {
        1: ("accepted", None, 2, 2),
        2: ("accepted", None, 1, 1),
        3: ("rejected", "unknown_key", 1, 0),
        4: ("rejected", "bad_eva", 1, 0),
        5: ("rejected", "bad_field", 1, 0),
        6: ("rejected", "non_object_element", 2, 0),
        7: ("rejected", "invalid_json", None, 0),
        8: ("empty", None, 0, 0),
        9: ("empty", None, None, 0),
        10: ("rejected", "not_array", None, 0),
        11: ("rejected", "bad_eva", 1, 0),
        12: ("rejected", "bad_eva", 1, 0),
    }


def test_bad_elements(spark, payload_dir):
    got = {(r.payload_id, r.position): r.reason for r in P.eva_payload_bad_elements(spark, payload_dir).collect()}
    assert got == {(3, 0): "unknown_key", (4, 0): "bad_eva", (5, 0): "bad_field", (6, 1): "non_object_element", (11, 0): "bad_eva", (12, 0): "bad_eva"}


def test_import_decodes_accepted_payloads_once(spark, payload_dir):
    got = sorted(tuple(r) for r in P.import_activities(spark, payload_dir).select("payload_id", "position", *ACTIVITY_FIELDS).collect())
    assert got == [
        (1, 0, 1, None, "A  B", "ISS", None, "6:30", None),
        (1, 1, 2, "USA", None, None, None, None, None),
        (2, 0, 3, "true", None, None, None, None, "7"),
    ]


def test_restartable_import_equals_plain_import(spark, payload_dir, tmp_path):
    target = str(tmp_path / "collection")
    payloads = spark.read.parquet(f"{payload_dir}/eva_payloads.parquet")
    first = P.import_restartable(spark, payloads, target, chunks=4, max_chunks=1)
    assert first == 1
    while P.import_restartable(spark, payloads, target, chunks=4, max_chunks=1) > 0:
        pass
    assert P.import_restartable(spark, payloads, target) == 0
    restarted = sorted(tuple(r) for r in spark.read.parquet(target).select("payload_id", "position", *ACTIVITY_FIELDS).collect())
    plain = sorted(tuple(r) for r in P.import_activities(spark, payload_dir).select("payload_id", "position", *ACTIVITY_FIELDS).collect())
    assert restarted == plain


def test_replace_keeps_collection_when_nothing_accepted(spark, data_dir):
    write_table(spark, data_dir, "eva_payloads", [(1, 1, T, "[]"), (2, 1, T, '[{"bad": 1}]')], PAYLOAD_SCHEMA)
    write_table(spark, data_dir, "eva_records", [("5f0000000000000000000001", 9, "USA", "X  Y", "ISS", "", "1:00", "")], RECORD_SCHEMA)
    target = Collection(f"{data_dir}/target")
    out = P.import_activities_replace(spark, data_dir, target=target).collect()
    assert [r.eva for r in out] == [9]
    assert not target.exists(spark)


def test_stats_fail_before_writing(spark, data_dir):
    write_table(
        spark, data_dir, "eva_records",
        [("5f0000000000000000000001", 1, "USA", "A  B", "ISS", "", "a:b", ""), ("5f0000000000000000000002", 2, "USA", "", "ISS", "", "x:y", "")],
        RECORD_SCHEMA,
    )
    results = Collection(f"{data_dir}/results")
    with pytest.raises(Exception, match="unreadable duration"):
        A.crew_duration_stats(spark, data_dir, results=results).collect()
    assert not results.exists(spark)
    zero = A.crew_duration_stats_zero(spark, data_dir, results=results).collect()
    assert [(r.crew, r.nr_iss_evas, r.max_duration) for r in zero] == [("A", 1, 0), ("B", 1, 0)]
    again = A.crew_duration_stats_zero(spark, data_dir, results=results).collect()
    assert len(again) == 4  # a rerun appends a second copy
    replaced = A.crew_stats_replace_results(spark, data_dir, results=results).collect()
    assert len(replaced) == 2


SITE_BODIES = {
    1: '\ufeff[{"center": "A", "facility": "f1", "status": "Active", "last_update": "2014-03-01T00:00:00.000", "location": {"latitude": "1.5"}}]',
    2: '[{"center": 5, "facility": "f2", "last_update": "not a date", "zzz": 1}, {"facility": "f3", "status": true}]',
    3: '[{"center": "A"}, null]',
    4: '[{"center": "A", "facil',
    5: "[]",
    6: None,
    7: '{"center": "B", "facility": "f4"}',
}


def test_site_payload_ingest(spark, data_dir):
    rows = [(pid, 2, T, body) for pid, body in SITE_BODIES.items()]
    write_table(spark, data_dir, "site_payloads", rows, PAYLOAD_SCHEMA)
    report = {r.payload_id: (r.outcome, r.nr_rows) for r in P.site_payload_parse_report(spark, data_dir).collect()}
    assert report == {1: ("parsed", 1), 2: ("parsed", 2), 3: ("collapsed", 1), 4: ("collapsed", 1), 5: ("empty", 0), 6: ("missing", 0), 7: ("parsed", 1)}
    ingested = {(r.payload_id, r.position): r for r in P.site_payload_ingest(spark, data_dir).collect()}
    assert len(ingested) == 6
    first = ingested[(1, 0)]
    assert (first.center, first.latitude, first.last_update) == ("A", "1.5", dt.datetime(2014, 3, 1))
    assert (ingested[(2, 0)].center, ingested[(2, 0)].last_update, ingested[(2, 1)].status) == ("5", None, "true")
    assert ingested[(3, 0)].center is None and ingested[(4, 0)].facility is None
    report = R.sites_report(spark, data_dir).where("report = 'sites_per_center'").orderBy("position").collect()
    assert [(r.position, r.center, r.nr_sites) for r in report] == [(1, None, 3), (2, "5", 1), (3, "A", 1), (4, "B", 1)]


def test_endpoint_fetch_reads_file_urls(spark, data_dir, tmp_path):
    doc = tmp_path / "doc.json"
    doc.write_text('[{"eva": 1}]')
    rows = [(1, "activities", doc.as_uri(), T, True), (2, "sites", (tmp_path / "missing.json").as_uri(), T, True), (3, "sites", "file:///nowhere", T, False)]
    write_table(spark, data_dir, "endpoints", rows, "endpoint_id bigint, dataset string, url string, added_at timestamp, enabled boolean")
    got = {r.endpoint_id: (r.body, r.error is None) for r in P.fetch_endpoint_payloads(spark, data_dir).collect()}
    assert got == {1: ('[{"eva": 1}]', True), 2: (None, False)}


def test_upserts(spark, payload_dir):
    merged = P.activities_upsert_by_eva(spark, payload_dir).collect()
    by_eva = {}
    for r in merged:
        by_eva.setdefault(r.eva, []).append(r.source)
    assert by_eva[1] == ["payload"] and by_eva[2] == ["payload"] and by_eva[3] == ["payload"]
    assert len(merged) == 3


# Site bodies with hand-made damage: timestamps that are not dates, a lone object, a
# collapsed body and a clean one.
DAMAGE_BODIES = {
    1: '[{"center": "A", "last_update": "not a date", "occupied": "2014-03-01T00:00:00.000"},'
    ' {"center": null, "last_update": "also not", "record_date": "2015-01-01T00:00:00.000"}, {"facility": 7}]',
    2: '{"occupied": "never", "center": "B"}',
    3: '[{"last_update": "not a date"}, null]',
    4: '[{"last_update": "2014-03-01T00:00:00.000", "location": {"latitude": "1"}}]',
    5: None,
}


def test_site_payload_field_damage(spark, data_dir):
    rows = [(pid, 10 + pid, T, body) for pid, body in DAMAGE_BODIES.items()]
    write_table(spark, data_dir, "site_payloads", rows, PAYLOAD_SCHEMA)
    got = {(r.payload_id, r.endpoint_id, r.field): (r.values_given, r.values_nulled) for r in P.site_payload_field_damage(spark, data_dir).collect()}
    assert got == {(1, 11, "last_update"): (2, 2), (2, 12, "occupied"): (1, 1)}
    monthly = {
        (r.endpoint_id, r.month, r.field): (r.values_given, r.values_nulled, r.nulled_share)
        for r in P.site_field_damage_by_endpoint(spark, data_dir).collect()
    }
    month = T.date()
    assert monthly == {
        (11, month, "center"): (1, 0, 0.0),
        (11, month, "last_update"): (2, 2, 1.0),
        (11, month, "occupied"): (1, 0, 0.0),
        (11, month, "record_date"): (1, 0, 0.0),
        (11, month, "facility"): (1, 0, 0.0),
        (12, month, "occupied"): (1, 1, 1.0),
        (12, month, "center"): (1, 0, 0.0),
        (14, month, "last_update"): (1, 0, 0.0),
        (14, month, "location"): (1, 0, 0.0),
    }


# Made-up payloads and stored activities: a number stored twice with equal values, a
# number stored with other values, a new number and records without a number.
OVERLAP_BODIES = {
    1: '[{"eva": 1, "country": "USA", "crew": "A  B", "vehicle": "ISS", "date": "", "duration": "6:30"},'
    ' {"eva": "2", "country": "USA"}, {"eva": 3}, {"country": "USA"}]',
    2: '[{"eva": 2, "country": "Russia", "crew": null}, {"eva": 1, "country": "USA"}]',
    3: '[{"eva": 1, "extra": 1}]',
}
OVERLAP_STORED = [
    ("5f0000000000000000000001", 1, "USA", "A  B", "ISS", "", "6:30", None),
    ("5f0000000000000000000002", 1, "USA", "A  B", "ISS", "", "6:30", None),
    ("5f0000000000000000000003", 2, "Russia", None, None, None, None, None),
    ("5f0000000000000000000004", 2, "USA", "C", None, None, None, None),
    ("5f0000000000000000000005", None, "USA", None, None, None, None, None),
]


def _overlap_brute_force(records, stored):
    numbers = {s[1] for s in stored if s[1] is not None}
    rows = {tuple(s[1:]) for s in stored if s[1] is not None}
    out = {}
    for r in records:
        key = tuple(getattr(r, c) for c in ACTIVITY_FIELDS)
        kind = 0 if r.eva is None else 2 if key in rows else 3 if r.eva in numbers else 1
        counts = out.setdefault(r.payload_id, [0] * 5)
        counts[0] += 1
        counts[kind + 1] += 1
    return {k: tuple(v) for k, v in out.items()}


def test_eva_payload_overlap(spark, data_dir):
    rows = [(pid, 1, T + dt.timedelta(hours=pid), body) for pid, body in OVERLAP_BODIES.items()]
    write_table(spark, data_dir, "eva_payloads", rows, PAYLOAD_SCHEMA)
    write_table(spark, data_dir, "eva_records", OVERLAP_STORED, RECORD_SCHEMA)
    cols = ["records", "no_number", "new_numbers", "equal_in_collection", "different_in_collection"]
    got = {r.payload_id: tuple(r[c] for c in cols) for r in P.eva_payload_overlap(spark, data_dir).collect()}
    assert got == {1: (4, 1, 1, 1, 1), 2: (2, 0, 0, 1, 1)}
    assert got == _overlap_brute_force(P.accepted_records(spark, data_dir).collect(), OVERLAP_STORED)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_eva_payload_overlap_on_stored_tables(spark, tables_root, folder):
    sf_small = f"{tables_root}/{folder}"
    cols = ["records", "no_number", "new_numbers", "equal_in_collection", "different_in_collection"]
    got = {r.payload_id: tuple(r[c] for c in cols) for r in P.eva_payload_overlap(spark, sf_small).collect()}
    stored = [tuple(r) for r in spark.read.parquet(f"{sf_small}/eva_records.parquet").select("_id", *ACTIVITY_FIELDS).collect()]
    assert got == _overlap_brute_force(P.accepted_records(spark, sf_small).collect(), stored)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_upsert_on_stored_tables_equals_brute_force(spark, tables_root, folder):
    from collections import Counter

    sf_small = f"{tables_root}/{folder}"
    incoming = P.accepted_records(spark, sf_small).collect()
    stored = spark.read.parquet(f"{sf_small}/eva_records.parquet").collect()
    newest = {}
    for r in incoming:
        if r.eva is not None:
            rank = (r.fetched_at, r.payload_id, r.position)
            if r.eva not in newest or rank > newest[r.eva][0]:
                newest[r.eva] = (rank, r)
    expected = Counter(("collection", s._id, None, None, *(s[c] for c in ACTIVITY_FIELDS)) for s in stored if s.eva not in newest)
    payload_rows = [r for _, r in newest.values()] + [r for r in incoming if r.eva is None]
    expected.update(("payload", None, r.payload_id, r.position, *(r[c] for c in ACTIVITY_FIELDS)) for r in payload_rows)
    got = Counter(tuple(r) for r in P.activities_upsert_by_eva(spark, sf_small).collect())
    assert got == expected


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_site_field_damage_agrees_with_ingest(spark, tables_root, folder):
    import json
    from collections import Counter

    from docframe.schemas import SITE_FIELDS

    src = f"{tables_root}/{folder}"
    parsed = {r.payload_id for r in P.site_payload_parse_report(spark, src).collect() if r.outcome == "parsed"}
    bodies = {r.payload_id: r.body for r in P.site_payloads(spark, src).collect() if r.payload_id in parsed}
    ingested = {(r.payload_id, r.position): r for r in P.site_payload_ingest(spark, src).collect()}
    fields = [f for f in SITE_FIELDS if f != "location"]
    expected = Counter()
    for pid, body in bodies.items():
        doc = json.loads(body.removeprefix("\ufeff"))
        for pos, element in enumerate(doc if isinstance(doc, list) else [doc]):
            for f in fields:
                if element.get(f) is not None and ingested[(pid, pos)][f] is None:
                    expected[(pid, f)] += 1
    got = {(r.payload_id, r.field): r.values_nulled for r in P.site_payload_field_damage(spark, src).collect() if r.field != "location"}
    assert got == dict(expected) and got


def test_monthly_field_damage_sums_the_payloads(spark, sf_small):
    from collections import Counter

    per_payload = Counter()
    for r in P.site_payload_field_damage(spark, sf_small).collect():
        per_payload[(r.endpoint_id, r.field)] += r.values_nulled
    monthly = Counter()
    for r in P.site_field_damage_by_endpoint(spark, sf_small).collect():
        assert r.nulled_share == r.values_nulled / r.values_given
        if r.values_nulled:
            monthly[(r.endpoint_id, r.field)] += r.values_nulled
    assert monthly == per_payload and monthly


def test_tasks_parse_few_bodies_however_many_were_fetched(spark, monkeypatch):
    monkeypatch.setattr(P, "_BODIES", 1000)
    rows = spark.range(0, 500, 1, 1).select((F.col("id") % 400).alias("payload_id"), F.repeat(F.lit("x"), 100).alias("body"))
    parts = P.one_per_payload(rows).groupBy(F.spark_partition_id()).count().collect()
    assert sum(r["count"] for r in parts) == 400 and max(r["count"] for r in parts) < 40


def _rows_in_tasks(df):
    return [r["count"] for r in df.groupBy(F.spark_partition_id()).count().collect()]


def test_validation_of_many_payloads_is_dealt_over_many_tasks(spark, data_dir, monkeypatch):
    monkeypatch.setattr(P, "_BODIES", 1000)
    rows = [(pid, 1, T, BODIES[1 + pid % 4]) for pid in range(300)]
    write_table(spark, data_dir, "eva_payloads", rows + rows[:50], PAYLOAD_SCHEMA)
    verdicts = P.eva_payload_validation(spark, data_dir)
    parts = _rows_in_tasks(verdicts)
    assert sum(parts) == 300 and max(parts) < 60
    assert {(r.verdict, r.reason): r["count"] for r in verdicts.groupBy("verdict", "reason").count().collect()} == {
        ("accepted", None): 150, ("rejected", "unknown_key"): 75, ("rejected", "bad_eva"): 75,
    }


def test_overlap_of_many_payloads_is_dealt_over_many_tasks(spark, data_dir, monkeypatch):
    monkeypatch.setattr(P, "_BODIES", 1000)
    write_table(spark, data_dir, "eva_payloads", [(pid, 1, T, OVERLAP_BODIES[1 + pid % 2]) for pid in range(200)], PAYLOAD_SCHEMA)
    write_table(spark, data_dir, "eva_records", OVERLAP_STORED, RECORD_SCHEMA)
    assert max(_rows_in_tasks(P.activity_payloads(spark, data_dir))) < 40
    cols = ["records", "no_number", "new_numbers", "equal_in_collection", "different_in_collection"]
    got = P.eva_payload_overlap(spark, data_dir).groupBy(*cols).count().collect()
    assert {tuple(r)[:5]: r["count"] for r in got} == {(4, 1, 1, 1, 1): 100, (2, 0, 0, 1, 1): 100}


def test_site_reports_of_many_payloads_are_dealt_over_many_tasks(spark, data_dir, monkeypatch):
    monkeypatch.setattr(P, "_BODIES", 1000)
    write_table(spark, data_dir, "site_payloads", [(pid, 2, T, SITE_BODIES[1 + pid % 2]) for pid in range(200)], PAYLOAD_SCHEMA)
    assert max(_rows_in_tasks(P.site_payloads(spark, data_dir))) < 40
    report = R.sites_report(spark, data_dir).where("report = 'sites_per_center'").orderBy("position").collect()
    assert [(r.center, r.nr_sites) for r in report] == [(None, 100), ("5", 100), ("A", 100)]
