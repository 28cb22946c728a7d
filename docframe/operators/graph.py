"""Iterative graph algorithms over node and edge DataFrames.

Every round is a join plus a combinable aggregation, so a node with a very large
neighbourhood is reduced map-side and its join key is split by adaptive execution.
Each round is written as a table below the shared folder named by
``spark.checkpoint.dir`` and read back, which cuts the lineage: a lost executor
recomputes at most one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from docframe.session import Rounds


def symmetric(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Both directions of every undirected edge, without self loops or repeats."""
    fwd = edges.select(F.col(src).alias("src"), F.col(dst).alias("dst"))
    both = fwd.unionByName(fwd.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    return both.where(F.col("src") != F.col("dst")).distinct()


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label every node with the smallest node id of its connected component.

    ``nodes`` has column ``id``; ``edges`` has ``src`` and ``dst`` in both directions.
    Every node points to a parent with a smaller id, itself at first. In a round each node
    finds the smallest grandparent among its neighbours and offers it to itself and to its
    own parent, so whole trees are hooked onto smaller ones, and then skips to its grandparent
    (FastSV; Zhang, Azad and Hu, 2020). Rounds grow with the logarithm of the longest chain;
    they end when no grandparent changes.
    """
    rounds = Rounds(nodes.sparkSession, "components", keep=3)
    state = rounds.write(nodes.select("id", F.col("id").alias("parent"), F.col("id").alias("grand")))
    while True:
        seen = edges.join(state.select(F.col("id").alias("dst"), F.col("grand").alias("_near")), "dst")
        nearest = seen.groupBy(F.col("src").alias("id")).agg(F.min("_near").alias("_near"))
        known = state.join(nearest, "id", "left")
        offers = known.select(
            F.explode(
                F.array(
                    F.struct("id", F.least("grand", "_near").alias("parent"), F.col("grand").alias("_old")),
                    F.struct(F.col("parent").alias("id"), F.col("_near").alias("parent"), F.lit(None).alias("_old")),
                )
            ).alias("o")
        ).select("o.*")
        parents = offers.groupBy("id").agg(F.min("parent").alias("parent"), F.max("_old").alias("_old"))
        above = parents.select(F.col("id").alias("_up"), F.col("parent").alias("grand"))
        step = parents.join(above, parents["parent"] == above["_up"]).select("id", "parent", "grand", "_old")
        seen_change = Observation()
        step = rounds.write(step.observe(seen_change, F.sum((F.col("grand") != F.col("_old")).cast("long")).alias("changed")))
        state = step.drop("_old")
        if not seen_change.get["changed"]:
            return state.select("id", F.col("grand").alias("label"))


def hop_distances(nodes: DataFrame, edges: DataFrame, source, max_rounds: int = 10_000) -> DataFrame:
    """Fewest edges from ``source`` to every reachable node (breadth-first, one round per hop).

    Each round's new frontier is written as a table, and the visited set is the union
    of those tables, so no round re-reads more than the tables themselves; adaptive
    execution broadcasts a small frontier and shuffles a large one.
    """
    rounds = Rounds(nodes.sparkSession, "hops", keep=1 << 30)
    visited = rounds.write(nodes.where(F.col("id") == F.lit(source)).select("id", F.lit(0).alias("hops")))
    frontier = visited
    hop = 0
    while hop < max_rounds:
        hop += 1
        reached = edges.join(frontier.select(F.col("id").alias("src")), "src").select(F.col("dst").alias("id"))
        fresh = reached.distinct().join(visited, "id", "left_anti").select("id", F.lit(hop).alias("hops"))
        fresh = rounds.write(fresh)
        if fresh.limit(1).count() == 0:
            return visited
        visited = visited.unionByName(fresh)
        frontier = fresh
    raise RuntimeError(f"search did not finish within {max_rounds} rounds")


def weighted_rank(
    nodes: DataFrame,
    edges: DataFrame,
    damping: float = 0.85,
    tol: float = 1e-11,
    max_rounds: int = 1000,
    rounds_per_job: int = 8,
) -> DataFrame:
    """Stationary rank of a weighted random walk with teleport (PageRank).

    ``edges`` has ``src``, ``dst`` and weight ``w`` in both directions. A node without
    edges spreads its rank evenly over all nodes. Because that spread is the same as
    the teleport, the ranks are the normalized solution of the system without it:
    ``x = (1 - d)/n + d * P'x`` (Langville and Meyer, "Deeper inside PageRank", 2004).
    Rounds of that system need no scalar from the previous round, so several rounds
    are chained into one job, and the shuffle of the edge shares is reused by all of
    them. The share table holds every edge and one self row per node (no target), so a
    round is one inner join of the previous values with it: an edge row gives the flow
    to its target, a self row carries the node's own previous value, and both are
    summed per node in one combinable aggregation. Each round reads the previous one
    once, so a job's plan grows linearly with its rounds, and both sides of the inner
    join can be split when a node has a very large neighbourhood. Each job's result is
    written as a table; the write observes the sum and the L1 change of its last
    round, and jobs stop when the change, relative to the sum, falls below ``tol``.
    """
    n = nodes.count()
    if n == 0:
        return nodes.select("id", F.lit(0.0).alias("rank"))
    out_weight = edges.groupBy("src").agg(F.sum("w").alias("_W"))
    rounds = Rounds(nodes.sparkSession, "rank", keep=3)
    flows = edges.join(out_weight, "src").select("src", "dst", (F.col("w") / F.col("_W")).alias("p"))
    no_target = F.lit(None).cast(edges.schema["dst"].dataType)
    selves = nodes.select(F.col("id").alias("src"), no_target.alias("dst"), F.lit(None).cast("double").alias("p"))
    share = rounds.write(flows.unionByName(selves))
    rounds.keep_first()
    base = (1.0 - damping) / n
    step = rounds.write(nodes.select("id", F.lit(1.0 / n).alias("_x"), F.lit(0.0).alias("_p")))
    total = 1.0
    done = 0
    while done < max_rounds:
        for _ in range(min(rounds_per_job, max_rounds - done)):
            joined = step.select(F.col("id").alias("src"), "_x").join(share, "src")
            own = F.col("dst").isNull()
            entries = joined.select(
                F.when(own, F.col("src")).otherwise(F.col("dst")).alias("id"),
                F.when(own, F.lit(0.0)).otherwise(F.col("_x") * F.col("p")).alias("_c"),
                F.when(own, F.col("_x")).alias("_prev"),
            )
            step = entries.groupBy("id").agg((F.lit(base) + F.lit(damping) * F.sum("_c")).alias("_x"), F.max("_prev").alias("_p"))
            done += 1
        obs = Observation()
        step = rounds.write(step.observe(obs, F.sum("_x").alias("total"), F.sum(F.abs(F.col("_x") - F.col("_p"))).alias("change")))
        total, change = obs.get["total"], obs.get["change"]
        if change < tol * total:
            break
    return step.select("id", (F.col("_x") / F.lit(total)).alias("rank"))
