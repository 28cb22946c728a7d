"""Replacing collections, job workspaces, and the runs that end in a report. All documents are made up for the test."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from docframe.operators import numbered
from docframe.plans import activities as A
from docframe.plans import payloads as P
from docframe.plans import reports as R
from docframe.schemas import ACTIVITY_SCHEMA, FLAT_SITE_COLUMNS
from docframe.session import Workspace, shared_dir
from docframe.sources import Collection, collections
from tests.conftest import write_table
from tests.test_payloads import BODIES, PAYLOAD_SCHEMA, RECORD_SCHEMA, SITE_BODIES, T


def left_over(spark, before: set[str]) -> set[str]:
    """Names, without their random ends, of the folders added to the shared one."""
    return {name.rsplit("-", 1)[0] for name in set(os.listdir(shared_dir(spark).removeprefix("file:"))) - before}


def values(spark, c: Collection) -> list[int]:
    return sorted(r[0] for r in c.read(spark).collect())


def test_replacing_reads_and_swaps_the_same_collection(spark, tmp_path):
    c = Collection(f"{tmp_path}/c")
    assert c.replace(spark.range(3)).earlier is None
    report = c.replace(c.read(spark).select((F.col("id") + 10).alias("id")))
    assert values(spark, c) == [10, 11, 12] and report.rows == 3
    assert values(spark, Collection(report.earlier)) == [0, 1, 2]
    assert not c.replace(spark.range(0), keep_when_empty=True).written and values(spark, c) == [10, 11, 12]
    assert c.replace(spark.range(0)).written and values(spark, c) == []


@pytest.mark.parametrize("failing", [0, 1, 2])
def test_a_failing_rename_keeps_the_old_rows(spark, tmp_path, monkeypatch, failing):
    c, calls, rename = Collection(f"{tmp_path}/c"), [], collections.publish
    c.replace(spark.range(3))

    def publish(session, source, final):
        calls.append(final)
        if len(calls) == failing + 1:
            raise OSError("the store is gone")
        rename(session, source, final)

    monkeypatch.setattr(collections, "publish", publish)
    with pytest.raises(OSError):
        c.replace(spark.range(5))
    assert values(spark, c) == ([0, 1, 2] if failing < 2 else [0, 1, 2, 3, 4])
    monkeypatch.setattr(collections, "publish", rename)
    c.replace(spark.range(1))
    assert values(spark, c) == [0]


def test_a_failing_computation_keeps_the_old_rows(spark, tmp_path):
    c = Collection(f"{tmp_path}/c")
    c.replace(spark.range(3))
    with pytest.raises(Exception, match="broken"):
        c.replace(spark.range(5).select(F.when(F.col("id") > 3, F.raise_error(F.lit("broken")).cast("long")).otherwise(F.col("id")).alias("id")))
    assert values(spark, c) == [0, 1, 2] and os.listdir(tmp_path) == ["c"]


def test_a_stop_between_the_renames_loses_nothing(spark, tmp_path):
    c = Collection(f"{tmp_path}/c")
    c.replace(spark.range(3))
    os.rename(c.path, c._set_aside())
    assert c.exists(spark) and values(spark, c) == [0, 1, 2]
    c.append(spark.range(3, 4))
    assert values(spark, c) == [0, 1, 2, 3] and os.listdir(tmp_path) == ["c"]


def test_workspaces_are_gone_after_the_job_even_if_it_fails(spark):
    with pytest.raises(ValueError), Workspace(spark, "job") as kept:
        assert kept.store(spark.range(4)).count() == 4
        raise ValueError
    assert not os.path.exists(kept.base.removeprefix("file:"))


def test_rows_are_numbered_over_all_tasks(spark):
    df = spark.range(1000).select((F.col("id") * 7 % 1000).alias("x"), F.lit("clash").alias("position"))
    with Workspace(spark, "numbers") as kept:
        rows = numbered(df.repartition(8), [F.desc("x")], kept).collect()
        assert {r["x"]: r["position"] for r in rows} == {x: 1000 - x for x in range(1000)}
        assert numbered(df.limit(0), [F.desc("x")], kept).count() == 0


def test_reports_from_files_equal_those_from_payloads(spark, data_dir, tmp_path):
    write_table(spark, data_dir, "site_payloads", [(pid, 2, T, body) for pid, body in SITE_BODIES.items()], PAYLOAD_SCHEMA)
    folder = tmp_path / "files"
    for pid, body in SITE_BODIES.items():
        if body is not None:
            (folder / str(pid)).mkdir(parents=True)
            (folder / str(pid) / "document.json").write_text(body.replace(", ", ",\n"), encoding="utf-8")
    before = set(os.listdir(shared_dir(spark).removeprefix("file:")))
    from_files, from_payloads = (Counter(map(tuple, df.collect())) for df in (R.site_files_report(spark, str(folder)), R.sites_report(spark, data_dir)))
    assert from_files == from_payloads and left_over(spark, before) == {"site_reports"}
    recent = [r for r in from_files if r[0] == "recent_active_sites"]
    assert [(r[1], r[3 + FLAT_SITE_COLUMNS.index("facility")]) for r in recent] == [(1, "f1")]


def test_recent_sites_break_ties_by_their_other_columns(spark):
    rows = spark.range(40).select(
        *[F.lit("Active").alias(c) if c == "status" else F.lit(dt.datetime(2020, 1, 1)).alias(c) if c == "last_update" else F.lit(None).cast("struct<url:string>").alias(c) if c == "url_link"
          else F.when(F.col("id") > 0, F.format_string("%02d", "id")).alias(c) if c == "city" else F.lit(None).cast("string").alias(c) for c in FLAT_SITE_COLUMNS]
    )
    with Workspace(spark, "ties") as kept:
        out = R.stacked_site_reports(rows, kept, k=5).where("report = 'recent_active_sites'").orderBy("position").collect()
    assert [(r["position"], r["city"]) for r in out] == [(1, None), (2, "01"), (3, "02"), (4, "03"), (5, "04")]


def test_import_run_report(spark, data_dir):
    write_table(spark, data_dir, "site_payloads", [(pid, pid % 2, T, body) for pid, body in SITE_BODIES.items()] * 2, PAYLOAD_SCHEMA)
    write_table(spark, data_dir, "eva_payloads", [(pid, 7, T, body) for pid, body in BODIES.items()], PAYLOAD_SCHEMA)
    sites, activities = Collection(f"{data_dir}/s"), Collection(f"{data_dir}/a")
    before = set(os.listdir(shared_dir(spark).removeprefix("file:")))
    got = {(r[0], r[1]): tuple(r)[2:] for r in R.import_run_report(spark, data_dir, sites, activities).collect()}
    assert got == {("sites", 0): (3, 1, 0, 1, 1, 2), ("sites", 1): (4, 0, 1, 1, 2, 2), ("activities", 7): (12, 1, 1, 8, 2, 3)}
    assert sites.read(spark).count() == 6 and activities.read(spark).count() == 3 and left_over(spark, before) == {"import_run"}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_every_payload_of_a_run_has_one_outcome(spark, tables_root, folder):
    src = f"{tables_root}/{folder}"
    rows = R.import_run_report(spark, src).collect()
    assert all(r["payloads"] == r["missing"] + r["empty"] + r["refused"] + r["imported"] for r in rows)
    assert sum(r["records"] for r in rows if r["dataset"] == "activities") == P.import_activities(spark, src).count()


def test_nothing_accepted_leaves_the_collection_untouched(spark, data_dir):
    write_table(spark, data_dir, "site_payloads", [], PAYLOAD_SCHEMA)
    write_table(spark, data_dir, "eva_payloads", [(1, 1, T, "[]"), (2, 1, T, '[{"bad":1}]')], PAYLOAD_SCHEMA)
    activities = Collection(f"{data_dir}/a")
    assert [tuple(r) for r in R.import_run_report(spark, data_dir, activities=activities).collect()] == [("activities", 1, 2, 0, 1, 1, 0, 0)]
    assert not activities.exists(spark)


def test_statistics_after_an_import_into_the_collection_itself(spark, data_dir):
    stored = [("5f0000000000000000000001", 1, "USA", "A  C", "ISS", "", "1:00", "")]
    write_table(spark, data_dir, "eva_records", stored, RECORD_SCHEMA)
    write_table(spark, data_dir, "eva_payloads", [(1, 1, T, BODIES[1])], PAYLOAD_SCHEMA)
    own = Collection(f"{data_dir}/own")
    own.append(spark.createDataFrame([stored[0][1:]], ACTIVITY_SCHEMA))
    want = {"A": 2, "B": 1, "C": 1}
    for collection in (own, None):
        assert {r["crew"]: r["nr_iss_evas"] for r in P.crew_stats_after_import(spark, data_dir, collection).collect()} == want
    assert own.read(spark).count() == 3


def test_results_survive_a_failing_replacement(spark, data_dir):
    write_table(spark, data_dir, "eva_records", [("5f0000000000000000000001", 1, "USA", "A  B", "ISS", "", "1:00", "")], RECORD_SCHEMA)
    results = Collection(f"{data_dir}/results")
    for _ in range(2):
        assert A.crew_stats_replace_results(spark, data_dir, results).count() == 2
