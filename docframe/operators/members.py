"""Crew member rows and per-member statistics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docframe.functions import split_members


def with_member_list(df: DataFrame, crew: str = "crew", name: str = "members") -> DataFrame:
    """Append the list of member names of each row's crew text."""
    return df.withColumn(name, split_members(crew))


def explode_members(
    df: DataFrame, crew: str = "crew", member: str = "member", position: str | None = None
) -> DataFrame:
    """One row per member name of each row's crew text; a null crew gives no rows.

    With ``position`` the 0-based place of the name among the kept names is added.
    Names are not trimmed or de-duplicated: a name listed twice gives two rows.
    """
    members = split_members(crew)
    if position is None:
        return df.select("*", F.explode(members).alias(member))
    return df.select("*", F.posexplode(members).alias(position, member))


def member_stats(df: DataFrame, keys: list[str], seconds: Column | str, count_name: str) -> DataFrame:
    """Row count, maximum, rounded mean and minimum of seconds per key.

    The mean is rounded to a whole number with halves away from zero and stays a double.
    Aggregates are combinable, so Spark aggregates partially before the shuffle and a hot
    key costs no more than any other.
    """
    s = F.col(seconds) if isinstance(seconds, str) else seconds
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias(count_name),
        F.max(s).alias("max_duration"),
        F.round(F.avg(s)).alias("average_duration"),
        F.min(s).alias("min_duration"),
    )
