"""Jobs that put the activities of a member or a vehicle in order: career logs and unusual durations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docframe.functions import activity_date, duration_seconds, duration_seconds_or_zero, is_station, split_members
from docframe.operators import first_per_key, running_sums
from docframe.plans.common import SQL_ACTIVITY_DATE, SQL_MEMBERS, SQL_SECONDS, SQL_SECONDS_ZERO, records
from docframe.session import Workspace, run_dir
from docframe.sources import Collection


def career_log(activities: DataFrame, kept: Workspace, days: int = 365, slices: int | None = None) -> DataFrame:
    """Running figures over each member's activities: ``activity_number``, ``total_seconds`` and ``year_seconds``.

    ``activities`` has one row per ``member`` and ``eva`` with ``activity_date`` and ``duration_seconds``. The
    first two figures run in order of date and number. ``year_seconds`` adds up all activities of the last
    ``days`` days, the day itself included: what was reached by the end of that day less what was
    reached before the period began. Both are looked up among running sums of whole days, in which a
    member with very many activities is shared among tasks.
    """
    logged = running_sums(activities.withColumn("_one", F.lit(1)), ["member"], ["activity_date", "eva"], {"activity_number": "_one", "total_seconds": "duration_seconds"}, kept, slices)
    logged = kept.store(logged.drop("_one"))
    daily = logged.groupBy("member", "activity_date").agg(F.sum("duration_seconds").alias("_seconds"))
    ends = daily.select("member", F.col("activity_date").alias("_day"), F.lit(0).alias("_ask"), "_seconds", "activity_date")
    starts = daily.select("member", F.date_sub("activity_date", days).alias("_day"), F.lit(1).alias("_ask"), F.lit(0).cast("long").alias("_seconds"), "activity_date")
    reached = running_sums(ends.unionByName(starts), ["member"], ["_day", "_ask"], {"_reached": "_seconds"}, kept, slices)
    within = reached.groupBy("member", "activity_date").agg(F.sum(F.when(F.col("_ask") == 0, F.col("_reached")).otherwise(-F.col("_reached"))).alias("year_seconds"))
    return logged.join(within, ["member", "activity_date"])


def member_career_log(spark: SparkSession, data_dir: str, log: Collection | None = None) -> DataFrame:
    """Each member's station activities in date order with running count, running time and time within a year.

    Of several documents with one activity number the last inserted counts. Activities without a readable
    day are left out, and a member listed twice in one counts once.
    """
    columns = ["_id", "eva", "crew", "vehicle", "date", "duration"]
    current = first_per_key(records(spark, data_dir).where(F.col("eva").isNotNull()).select(*columns), ["eva"], [F.col("_id")])
    dated = current.where(is_station("vehicle")).withColumn("activity_date", activity_date("date")).where(F.col("activity_date").isNotNull())
    rows = dated.select(F.explode(F.array_distinct(split_members("crew"))).alias("member"), "eva", "activity_date", duration_seconds_or_zero("duration").alias("duration_seconds"))
    log = log or Collection(f"{run_dir(spark, 'career_log')}/log")
    with Workspace(spark, "career_log") as kept:
        log.replace(career_log(rows, kept).select("member", "eva", "activity_date", "activity_number", "duration_seconds", "total_seconds", "year_seconds"))
    return log.read(spark)


MEMBER_CAREER_LOG_SQL = f"""WITH c AS (SELECT * FROM eva_records WHERE eva IS NOT NULL QUALIFY row_number() OVER (PARTITION BY eva ORDER BY _id DESC) = 1),
d AS (SELECT eva, crew, {SQL_ACTIVITY_DATE} AS activity_date, {SQL_SECONDS_ZERO} AS duration_seconds FROM c WHERE contains(vehicle, 'ISS')),
m AS (SELECT DISTINCT m.member, eva, activity_date, duration_seconds FROM d, unnest({SQL_MEMBERS}) AS m(member) WHERE activity_date IS NOT NULL)
SELECT member, eva, activity_date, row_number() OVER o AS activity_number, duration_seconds,
  CAST(sum(duration_seconds) OVER (PARTITION BY member ORDER BY activity_date, eva ROWS UNBOUNDED PRECEDING) AS BIGINT) AS total_seconds,
  CAST(sum(duration_seconds) OVER (PARTITION BY member ORDER BY activity_date RANGE BETWEEN INTERVAL 364 DAYS PRECEDING AND CURRENT ROW) AS BIGINT) AS year_seconds
FROM m WINDOW o AS (PARTITION BY member ORDER BY activity_date, eva)"""


def quartile_fences(values: DataFrame, group: str, value: str, kept: Workspace, width: int = 3, slices: int | None = None) -> DataFrame:
    """Per group the bounds of usual values: ``width`` quartile distances below the first and above the third quartile.

    Quartiles are exact: the values at a quarter and at three quarters of the group's sorted rows. Equal
    values are counted first; then running counts over the sorted distinct values, shared among tasks
    however large a group is, tell where the quartiles lie. Null is a group.
    """
    counted = kept.store(values.groupBy(group, value).agg(F.count(F.lit(1)).alias("_n")))
    totals = counted.groupBy(F.col(group).alias("_g")).agg(F.sum("_n").alias("_total"))
    upto = running_sums(counted, [group], [value], {"_upto": "_n"}, kept, slices)
    placed = upto.join(totals, F.col(group).eqNullSafe(F.col("_g"))).groupBy(group)
    quartiles = placed.agg(*[F.min(F.when(4 * F.col("_upto") >= q * F.col("_total"), F.col(value))).alias(f"_q{q}") for q in (1, 3)])
    reach = width * (F.col("_q3") - F.col("_q1"))
    return quartiles.select(group, (F.col("_q1") - reach).alias("low"), (F.col("_q3") + reach).alias("high"))


def duration_outliers(spark: SparkSession, data_dir: str, found: Collection | None = None) -> DataFrame:
    """Activities whose duration lies far outside what is usual for their vehicle, with the usual bounds."""
    seconds = F.when(F.col("duration").contains(":"), duration_seconds("duration"))
    examined = records(spark, data_dir).select("_id", "vehicle", "duration", seconds.alias("duration_seconds")).where(F.col("duration_seconds").isNotNull())
    found = found or Collection(f"{run_dir(spark, 'duration_outliers')}/found")
    with Workspace(spark, "duration_outliers") as kept:
        fences = kept.store(quartile_fences(examined, "vehicle", "duration_seconds", kept)).withColumnRenamed("vehicle", "_v")
        judged = examined.join(fences, F.col("vehicle").eqNullSafe(F.col("_v"))).drop("_v")
        found.replace(judged.where((F.col("duration_seconds") < F.col("low")) | (F.col("duration_seconds") > F.col("high"))))
    return found.read(spark)


DURATION_OUTLIERS_SQL = f"""WITH d AS (SELECT _id, vehicle, duration, {SQL_SECONDS} AS duration_seconds FROM eva_records WHERE contains(duration, ':')),
n AS (SELECT *, row_number() OVER (PARTITION BY vehicle ORDER BY duration_seconds) AS place, count(*) OVER (PARTITION BY vehicle) AS n FROM d WHERE duration_seconds IS NOT NULL),
q AS (SELECT *, max(CASE WHEN place = (n + 3) // 4 THEN duration_seconds END) OVER (PARTITION BY vehicle) AS q1,
  max(CASE WHEN place = (3 * n + 3) // 4 THEN duration_seconds END) OVER (PARTITION BY vehicle) AS q3 FROM n)
SELECT _id, vehicle, duration, duration_seconds, q1 - 3 * (q3 - q1) AS low, q3 + 3 * (q3 - q1) AS high
FROM q WHERE duration_seconds < q1 - 3 * (q3 - q1) OR duration_seconds > q3 + 3 * (q3 - q1)"""
