"""Shared pieces of the jobs: table access, station member rows and SQL fragments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docframe.functions import (
    duration_seconds,
    duration_seconds_or_zero,
    duration_seconds_strict,
)
from docframe.operators import explode_members
from docframe.schemas import ACTIVITY_SCHEMA, bind
from docframe.session import read_table
from docframe.sources import Collection


def records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The activity collection with its document id."""
    return read_table(spark, data_dir, "eva_records")


def sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored site table."""
    return read_table(spark, data_dir, "sites")


def activity_collection(data_dir: str) -> Collection:
    """The activity collection of a data folder as a readable collection."""
    return Collection(f"{data_dir.rstrip('/')}/eva_records.parquet")


def seconds_column(on_invalid: str):
    """Duration conversion by policy: ``error`` fails, ``zero`` counts 0, ``null`` keeps null."""
    return {
        "error": duration_seconds_strict,
        "zero": duration_seconds_or_zero,
        "null": duration_seconds,
    }[on_invalid]


def station_member_rows(activities: DataFrame, marker: str = "ISS", on_invalid: str = "zero") -> DataFrame:
    """Member rows of station activities with ``duration_seconds``.

    The station filter runs first (and reaches the Parquet scan); the conversion runs on
    member rows only, so a bad duration on a discarded row is harmless.
    """
    kept = activities.where(F.col("vehicle").contains(marker))
    rows = explode_members(kept, "crew", "member")
    return rows.withColumn("duration_seconds", seconds_column(on_invalid)("duration"))


def bound_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The activity collection bound to the seven-field record, ``_id`` left out."""
    return bind(activity_collection(data_dir).read(spark), ACTIVITY_SCHEMA)


def shuffle_width(spark: SparkSession) -> int:
    """The session's shuffle width, used to size range slices."""
    return max(int(spark.conf.get("spark.sql.shuffle.partitions") or 8), 1)


# SQL fragments for the reference queries (DuckDB dialect over views named like the tables).
SQL_MEMBER_SEPARATOR = r"'[ \t\n\x0B\f\r]{2,}'"
SQL_MEMBERS = f"list_filter(regexp_split_to_array(crew, {SQL_MEMBER_SEPARATOR}), lambda x: x <> '')"
SQL_SECONDS = """CASE WHEN duration IS NULL OR NOT contains(duration, ':') THEN CAST(0 AS BIGINT)
  WHEN regexp_full_match(split_part(duration, ':', 1), '[+-]?[0-9]+')
   AND regexp_full_match(split_part(duration, ':', 2), '[+-]?[0-9]+')
  THEN CAST(split_part(duration, ':', 1) AS BIGINT) * 3600 + CAST(split_part(duration, ':', 2) AS BIGINT) * 60
  END"""
SQL_SECONDS_ZERO = f"coalesce({SQL_SECONDS}, 0)"
SQL_ACTIVITY_DATE = """CASE
  WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}[.][0-9]{3}') THEN try_strptime(substr(date, 1, 10), '%Y-%m-%d')::DATE
  WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(date, '%Y-%m-%d')::DATE
  WHEN regexp_full_match(date, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN try_strptime(date, '%m/%d/%Y')::DATE
  END"""
SQL_DURATION_KIND = """CASE WHEN duration IS NULL THEN 'null' WHEN duration = '' THEN 'empty'
       WHEN NOT contains(duration, ':') THEN 'no_colon'
       WHEN regexp_full_match(split_part(duration, ':', 1), '[+-]?[0-9]+')
        AND regexp_full_match(split_part(duration, ':', 2), '[+-]?[0-9]+')
       THEN CASE WHEN len(string_split(duration, ':')) = 2 THEN 'hours_minutes' ELSE 'extra_parts' END
       ELSE 'unreadable' END"""
SQL_STATION_MEMBER_ROWS = f"""station_member_rows AS (
  SELECT r.*, m.member, {SQL_SECONDS_ZERO} AS secs
  FROM eva_records r, unnest({SQL_MEMBERS}) AS m(member)
  WHERE contains(r.vehicle, 'ISS'))"""
SQL_MEMBER_ROWS = f"""member_rows AS (
  SELECT r.*, m.member, {SQL_SECONDS_ZERO} AS secs
  FROM eva_records r, unnest({SQL_MEMBERS}) AS m(member))"""
