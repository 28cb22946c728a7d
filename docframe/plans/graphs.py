"""Jobs over the graph of crew members linked by shared activities.

Nodes are distinct member texts; two members are linked when at least one document
lists both, and the link weight is the number of such documents. Links are built per
document from its own distinct names, so the work per row is bounded by that
document's crew list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docframe.functions import split_members
from docframe.operators.graph import connected_components, hop_distances, symmetric, weighted_rank
from docframe.plans.common import records
from docframe.session import shared_dir, stored


def member_links(activities: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Nodes (``id``) and weighted links (``src``, ``dst``, ``w``, both directions) of the member graph."""
    names = activities.select(F.array_sort(F.array_distinct(split_members("crew"))).alias("m"))
    nodes = names.select(F.explode("m").alias("id")).distinct()
    pairs = F.flatten(
        F.transform("m", lambda a: F.transform(F.filter("m", lambda b: b != a), lambda b: F.named_struct(F.lit("src"), a, F.lit("dst"), b)))
    )
    links = names.select(F.explode(pairs).alias("e")).groupBy("e.src", "e.dst").agg(F.count(F.lit(1)).alias("w"))
    return nodes, links


def crew_partner_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each member with the smallest member text of its component and the component size."""
    shared_dir(spark)
    nodes, links = member_links(records(spark, data_dir))
    labels = connected_components(stored(nodes, "member_nodes"), stored(symmetric(links), "member_links"))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("component_size"))
    out = labels.join(sizes, "label")
    return out.select(F.col("id").alias("member"), F.col("label").alias("component"), "component_size")



def crew_partner_distance(spark: SparkSession, data_dir: str, source: str = "Maren Tulvesk") -> DataFrame:
    """Fewest shared-activity links from ``source`` to every member reachable from it."""
    shared_dir(spark)
    nodes, links = member_links(records(spark, data_dir))
    dist = hop_distances(stored(nodes, "member_nodes"), stored(symmetric(links), "member_links"), source)
    return dist.select(F.col("id").alias("member"), F.col("hops").cast("int").alias("hops"))


def crew_partner_rank(spark: SparkSession, data_dir: str, damping: float = 0.85) -> DataFrame:
    """Weighted PageRank of members over shared-activity links, with each member's partner count."""
    shared_dir(spark)
    nodes, links = member_links(records(spark, data_dir))
    links = stored(links, "member_links")
    ranks = weighted_rank(stored(nodes, "member_nodes"), links, damping)
    partners = links.groupBy(F.col("src").alias("id")).agg(F.count(F.lit(1)).alias("partners"))
    out = ranks.join(partners, "id", "left")
    return out.select(F.col("id").alias("member"), "rank", F.coalesce("partners", F.lit(0)).cast("long").alias("partners"))
