"""Physical plans: filters reach the scan, only needed columns are read, no Python in hot paths."""

from __future__ import annotations

from pyspark.sql import functions as F

from docframe.functions import register_functions
from docframe.operators import explode_members, member_stats
from docframe.plans import activities as A
from docframe.plans import sites as S
from docframe.plans.common import bound_records


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_station_statistics_push_the_filter_and_prune_columns(spark, sf_small):
    register_functions(spark)
    kept = bound_records(spark, sf_small).where(F.col("vehicle").contains("ISS"))
    rows = explode_members(kept, "crew", "member").withColumn(
        "duration_seconds", F.call_function("duration_seconds_strict", F.col("duration"))
    )
    plan = _plan(member_stats(rows, ["member"], "duration_seconds", "nr_iss_evas"))
    assert "StringContains(vehicle,ISS)" in plan
    assert "ReadSchema: struct<crew:string,vehicle:string,duration:string>" in plan
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_sample_limits_each_center_before_the_shuffle(spark, sf_small):
    plan = _plan(S.sites_stratified_sample(spark, sf_small))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_top_k_plans_as_one_step(spark, sf_small):
    assert "TakeOrderedAndProject" in _plan(A.member_total_time_top(spark, sf_small).drop("rank"))
