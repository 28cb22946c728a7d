"""Streaming jobs over small tables arriving as files, including a stop and restart."""

from __future__ import annotations

import os
import time

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from docframe import streaming as S
from docframe.operators import prefix_max
from docframe.sources import Collection

RECORD_SCHEMA = "_id string, eva int, country string, crew string, vehicle string, date string, duration string, purpose string"


def _arrive(spark, rows, folder, name):
    df = spark.createDataFrame(rows, RECORD_SCHEMA).coalesce(1)
    df.write.mode("overwrite").parquet(f"{folder}/_tmp_{name}")
    for f in os.listdir(f"{folder}/_tmp_{name}"):
        if f.endswith(".parquet"):
            os.rename(f"{folder}/_tmp_{name}/{f}", f"{folder}/src/{name}.parquet")
    time.sleep(0.05)


def _run(query):
    query.awaitTermination()
    assert query.exception() is None


def test_stats_dedup_and_days_across_restart(spark, tmp_path):
    base = str(tmp_path)
    os.makedirs(f"{base}/src")
    first = [
        ("5f0000000000000000000001", 1, "USA", "A  B", "ISS", "2020-01-10", "1:00", ""),
        ("5f0000000000000000000002", 1, "USA", "A  B", "ISS", "2020-01-10", "1:00", ""),
        ("5f0000000000000000000003", 2, "USA", "A", "ISS", "2020-03-01", "2:00", ""),
    ]
    second = [
        ("5f0000000000000000000004", 1, "USA", "A  B", "ISS", "2020-01-10", "1:00", ""),
        ("5f0000000000000000000005", 3, "USA", "B", "Orbiter", "2020-01-05", "x:y", ""),
        ("5f0000000000000000000006", 4, "USA", "B", "ISS", "2020-02-20", "0:30", ""),
    ]
    results = Collection(f"{base}/results")
    schema = spark.createDataFrame([], RECORD_SCHEMA).schema

    def start_all():
        return [
            S.crew_stats_stream(S.table_stream(spark, f"{base}/src", schema), results, f"{base}/ck1"),
            S.eva_records_dedup_stream(S.table_stream(spark, f"{base}/src", schema), f"{base}/passed", f"{base}/dedup_progress", f"{base}/ck2"),
            S.activities_per_day_stream(S.table_stream(spark, f"{base}/src", schema), f"{base}/days", f"{base}/progress", f"{base}/ck3"),
        ]

    _arrive(spark, first, base, "a")
    for q in start_all():
        _run(q)
    _arrive(spark, second, base, "b")
    for q in start_all():
        _run(q)
    stats = {r.crew: (r.nr_iss_evas, r.max_duration, r.min_duration, r.average_duration) for r in results.read(spark).collect()}
    assert stats == {"A": (4, 7200, 3600, 4500.0), "B": (4, 3600, 1800, 3150.0)}
    passed = sorted(r._id[-1] for r in S.batch_table(spark, f"{base}/passed").collect())
    assert passed == ["1", "3", "5", "6"]
    days = S.batch_table(spark, f"{base}/days").groupBy("activity_date").sum("documents").collect()
    got = {str(r[0]): r[1] for r in days}
    # after 2020-03-01 the watermark is 2020-01-31, so the fourth and fifth documents are late
    assert got == {"2020-01-10": 2, "2020-03-01": 1, "2020-02-20": 1}
    progress = S.batch_table(spark, f"{base}/progress").groupBy().sum("discarded_late").first()[0]
    assert progress == 2


def test_each_batch_is_deduplicated_once(spark, tmp_path):
    base, read = str(tmp_path), spark.sparkContext.accumulator(0)
    os.makedirs(f"{base}/src")

    @F.udf("string")
    def counted(purpose):
        read.add(1)
        return purpose

    _arrive(spark, [(f"{i:024d}", i % 3, "USA", "A", "ISS", "2020-01-10", "1:00", "x") for i in range(9)], base, "a")
    stream = S.table_stream(spark, f"{base}/src", spark.createDataFrame([], RECORD_SCHEMA).schema)
    _run(S.eva_records_dedup_stream(stream.withColumn("purpose", counted("purpose")), f"{base}/passed", f"{base}/progress", f"{base}/ck"))
    assert S.batch_table(spark, f"{base}/passed").count() == 3 and read.value == 9


def test_each_batch_is_read_once_for_its_days(spark, tmp_path):
    base, read = str(tmp_path), spark.sparkContext.accumulator(0)
    os.makedirs(f"{base}/src")

    @F.udf("string")
    def counted(date):
        read.add(1)
        return date

    for name in range(3):
        _arrive(spark, [(f"{10 * name + i:024d}", i, "USA", "A", "ISS", f"2020-0{i + 1}-10", "1:00", "x") for i in range(9)], base, name)
    stream = S.table_stream(spark, f"{base}/src", spark.createDataFrame([], RECORD_SCHEMA).schema)
    _run(S.activities_per_day_stream(stream.withColumn("date", counted("date")), f"{base}/days", f"{base}/progress", f"{base}/ck"))
    assert S.batch_table(spark, f"{base}/days").groupBy().sum("documents").first()[0] == 11 and read.value == 27


def test_days_of_odd_documents(spark, tmp_path):
    base = str(tmp_path)
    os.makedirs(f"{base}/src")

    def documents(*rows):
        return [(i, 1, "USA", "A", vehicle, date, "1:00", "") for i, vehicle, date in rows]

    # A missing _id comes first, so its day makes most January days late.
    first = documents(
        ("b", "ISS", "2020-01-05"), (None, None, "2020-03-01"), ("c", "ISS", "2020-01-31"), ("c", "ISS", "2020-01-30"), ("d", None, "no date"),
        ("e", "Orbiter", "2020-06-01"), ("e", "Orbiter", "2020-06-01"), ("f", "ISS", "2020-02-10"), ("g", "ISS", None), ("h", "ISS", "2020-05-02"),
    )
    second = documents(("i", "ISS", "2020-05-01"), ("j", "ISS", "2020-05-02"), ("k", "ISS", None))
    third = documents(("l", "ISS", None))
    schema = spark.createDataFrame([], RECORD_SCHEMA).schema

    def run():
        return S.activities_per_day_stream(S.table_stream(spark, f"{base}/src", schema), f"{base}/days", f"{base}/progress", f"{base}/ck")

    for name, rows in (("a", first), ("b", second), ("c", third), ("d", [])):
        _arrive(spark, rows, base, name)
        _run(run())
    days = {(r.batch, str(r.activity_date)): (r.documents, r.station_documents) for r in spark.read.parquet(f"{base}/days").collect()}
    assert days == {
        (0, "2020-03-01"): (1, 0), (0, "2020-01-31"): (1, 1), (0, "2020-06-01"): (2, 0),
        (0, "2020-05-02"): (1, 1), (1, "2020-05-02"): (1, 1),
    }
    progress = {r.batch: (str(r.max_day), r.max_id, r.discarded_late, r.discarded_undated) for r in spark.read.parquet(f"{base}/progress").collect()}
    assert progress == {0: ("2020-06-01", "h", 3, 2), 1: ("2020-05-02", "k", 1, 1), 2: ("None", "l", 0, 1), 3: ("None", None, None, None)}
    _arrive(spark, documents(("k", "ISS", "2020-06-02")), base, "e")
    with pytest.raises(StreamingQueryException, match="not in _id order"):
        run().awaitTermination()


def test_the_latest_day_before_each_row_is_the_same_in_any_number_of_slices(spark):
    rows = spark.createDataFrame([(None, 3), ("a", None), ("b", 1), ("c", 5), ("d", 4), ("e", 9)], "at string, v int")
    for slices in (1, 3):
        got = {r["at"]: r["seen"] for r in prefix_max(rows, "at", F.col("v"), "seen", slices).collect()}
        assert got == {None: None, "a": 3, "b": 3, "c": 3, "d": 5, "e": 5}
