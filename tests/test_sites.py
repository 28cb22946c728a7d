"""Site jobs over small hand-made tables, including odd rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Row

from docframe.plans import sites as S
from docframe.schemas import SITE_SCHEMA
from tests.conftest import write_table

T0 = dt.datetime(2013, 1, 1)


def site(center, facility, status="Active", link=("http://x",), updated=T0, contact=None, phone=None, zipcode=None, location=None):
    url_link = None if link is None else Row(url=link[0])
    return (center, "Public", facility, None, status, url_link, None, updated, "US", contact, phone, location, "C", "S", zipcode, None, None, None)


def _sites(spark, data_dir, rows):
    write_table(spark, data_dir, "sites", rows, SITE_SCHEMA)


def test_reports_on_odd_rows(spark, data_dir):
    rows = [
        site("A", "f1"),
        site("A", "f1"),  # exact copy counts twice
        site(" A", "f2", status=" Active"),
        site("a", "f3", status="ACTIVE", link=None),
        site(None, "f4", link=(None,), updated=T0 - dt.timedelta(seconds=1)),
        site(None, None, status=None, updated=None),
        site("B", "f5", location=Row(latitude="N/A", longitude="1", human_address='{"zip": "12345"}'), zipcode="12345-1"),
    ]
    _sites(spark, data_dir, rows)
    per_center = [tuple(r) for r in S.sites_per_center(spark, data_dir).collect()]
    assert per_center == [(None, 2), ("A", 2), (" A", 1), ("B", 1), ("a", 1)]
    linked = sorted(r.facility for r in S.active_sites_with_link(spark, data_dir).collect())
    assert linked == ["f1", "f1", "f4", "f5"]  # an empty link structure still passes
    recent = [r.facility for r in S.recent_active_sites(spark, data_dir, year=2013, k=3).collect()]
    assert recent == ["f1", "f1", "f5"]  # the bound itself passes, one second before does not
    contacts = S.center_contacts(spark, data_dir).collect()
    assert [r.center for r in contacts] == [None, "A", "B"]
    flat = S.sites_flatten(spark, data_dir)
    assert flat.columns[-2:] == ["latitude", "longitude"] and "location" not in flat.columns
    assert flat.where("facility = 'f5'").first().latitude == "N/A"
    issues = {r.facility: r.issue for r in S.site_zipcode_check(spark, data_dir).collect()}
    assert issues == {"f5": "bad_format"}
    normalized = {r.center_key: (r.nr_sites, r.spellings) for r in S.sites_per_center_normalized(spark, data_dir).collect()}
    assert normalized[None] == (2, 0) and normalized["a"] == (4, 3)


def test_latest_version_and_sample(spark, data_dir):
    rows = [site("A", "f1", updated=T0), site("A", "f1", status="Inactive", updated=T0 + dt.timedelta(days=1))]
    rows += [site("B", f"g{i}") for i in range(30)]
    _sites(spark, data_dir, rows)
    latest = {r.facility: (r.status, r.versions) for r in S.sites_latest_version(spark, data_dir).collect()}
    assert latest["f1"] == ("Inactive", 2)
    sample = S.sites_stratified_sample(spark, data_dir, k=10, seed=3).collect()
    per_center = {}
    for r in sample:
        per_center.setdefault(r.center, []).append(r.sample_rank)
    assert sorted(per_center["A"]) == [1, 2] and sorted(per_center["B"]) == list(range(1, 11))
    again = S.sites_stratified_sample(spark, data_dir, k=10, seed=3).collect()
    assert sorted(map(tuple, sample)) == sorted(map(tuple, again))


def test_filters_reach_the_scan(spark, sf_small):
    plan = S.recent_active_sites(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "last_update" in plan and "TakeOrderedAndProject" in plan


def test_preview_renders_text(spark, data_dir):
    long_name = "Bldg 000-000001 Antenna Array North"
    _sites(spark, data_dir, [site("A", long_name, updated=dt.datetime(2014, 3, 1, 5, 6, 7)), site(None, "f2", link=(None,))])
    cut = {r.center: r for r in S.sites_preview(spark, data_dir, n=20, truncate=True).collect()}
    assert cut["A"].facility == long_name[:17] + "..." and cut["A"].last_update == "2014-03-01 05:06:07"
    assert cut["A"].url_link == "{http://x}" and cut["null"].url_link == "{null}" and cut["A"].occupied == "null"
    whole = {r.center: r for r in S.sites_preview(spark, data_dir, n=1, truncate=False).collect()}
    assert len(whole) == 1 and all(len(v) <= 40 for v in whole[next(iter(whole))])
    assert S.sites_preview(spark, data_dir, n=20, truncate=False).where(f"facility = '{long_name}'").count() == 1
