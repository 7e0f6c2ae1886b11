"""Graph algorithms on membership tables, without materialising pairwise edges.

Many racing graphs link entities that share a group (two drivers in the same
team in the same race). Expanding every group into all its pairs grows
quadratically with the group; instead the graph is kept bipartite - entity
to group - and each iteration moves information entity -> group -> entity
with two aggregations. Iterations are driven from the driver by a single
convergence count, and each iteration's state is checkpointed to the shared
checkpoint folder, which both bounds the lineage and lets a lost executor be
recovered from the last iteration instead of the first.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.sources import ensure_checkpoint_dir


def _persist(df: DataFrame) -> DataFrame:
    return df.checkpoint(eager=True)


def connected_components(membership: DataFrame, node: str, group: Sequence[str]) -> DataFrame:
    """``(node, component)``: the smallest node id of each connected component.

    Two nodes are connected when they share a group. Each node points to a smaller node of its component,
    at first to itself. In every round it may move to the smallest node that its groups point to, takes the
    node it pointed to along, and also skips to where that one points. So distances halve, and a chain of n
    links takes about log n rounds. Pointers only ever move to smaller nodes, so the rounds end by themselves.
    """
    ensure_checkpoint_dir(membership.sparkSession)
    group = list(group)
    edges = _persist(membership.select(node, *group).distinct())
    labels = _persist(edges.select(node).distinct().withColumn("component", F.col(node)))
    while True:
        smallest = edges.join(labels, node).groupBy(*group).agg(F.min("component").alias("_to"))
        near = edges.join(smallest, group).groupBy(node).agg(F.min("_to").alias("_to")).join(labels, node)
        beyond = labels.select(F.col(node).alias("component"), F.col("component").alias("_to"))
        nothing = F.lit(None).cast(labels.schema["component"].dataType)
        moves = (
            near.select(node, "_to", F.col("component").alias("_old"))
            .unionByName(near.select(F.col("component").alias(node), "_to", nothing.alias("_old")))
            .unionByName(labels.join(beyond, "component").select(node, "_to", nothing.alias("_old")))
        )
        # The comparison is part of the checkpointed step, so the convergence test only scans it.
        moved = moves.groupBy(node).agg(F.min("_to").alias("component"), F.min("_old").alias("_old"))
        moved = _persist(moved.select(node, "component", (F.col("component") != F.col("_old")).alias("_changed")))
        labels = moved.select(node, "component")
        if moved.where("_changed").isEmpty():
            return labels


def bfs_hops(membership: DataFrame, node: str, group: Sequence[str], source, max_hops: int = 1000) -> DataFrame:
    """``(node, hops)``: shortest number of shared-group links from ``source`` to every reachable node."""
    spark = membership.sparkSession
    ensure_checkpoint_dir(spark)
    group = list(group)
    edges = _persist(membership.select(node, *group).distinct())
    visited = _persist(
        edges.where(F.col(node) == F.lit(source)).select(node).distinct().withColumn("hops", F.lit(0))
    )
    frontier = visited
    for hop in range(1, max_hops + 1):
        groups = edges.join(frontier.select(node), node, "left_semi").select(*group).distinct()
        reached = edges.join(groups, group, "left_semi").select(node).distinct()
        new = _persist(reached.join(visited, node, "left_anti").withColumn("hops", F.lit(hop)))
        if new.isEmpty():
            return visited.withColumn("hops", F.col("hops").cast("int"))
        visited = _persist(visited.unionByName(new))
        frontier = new
    raise RuntimeError(f"nodes were still reached at {max_hops} hops; allow more")
