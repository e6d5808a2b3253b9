"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlens.sources.storage import Workspace


def connected_components(edges: DataFrame, space: Workspace, name: str = "edges") -> DataFrame:
    """``node`` and ``component`` (its component's smallest node) for every node with an edge to a smaller one.

    ``edges`` has two long columns; direction, repeats, nulls and self-loops
    don't matter.  Each round links every node's larger neighbours to its
    smallest neighbour and then every node's smaller neighbours to the
    smallest of them (alternating large-star and small-star steps), until all
    components are stars.  Rounds grow with the logarithm of the graph, and
    no task holds a component.  Each round's edges are a written table, so a
    lost executor costs no more than the current round.  Joins are sort-merge joins:
    both sides grow with the graph, and a broadcast would pass one through the driver.
    """
    a, b = edges.columns
    current = (edges.where(F.col(a) != F.col(b))
               .select(F.greatest(a, b).alias("node"), F.least(a, b).alias("component")).distinct())
    current = space.write(current, f"{name}-0")
    step = 0
    while not _is_starry(current):
        step += 1
        current = space.write(_star_round(current), f"{name}-{step}")
    return current


def _is_starry(edges: DataFrame) -> bool:
    """Whether every node has one edge at most and no centre is itself a leaf."""
    ends = (edges.select("node", F.lit(1).alias("up"), F.lit(0).alias("down"))
            .unionAll(edges.select(F.col("component"), F.lit(0), F.lit(1))))
    tangled = ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down")).where("up + down > 1")
    return tangled.isEmpty()


def _star_round(edges: DataFrame) -> DataFrame:
    both = edges.unionAll(edges.select(F.col("component"), F.col("node"))).toDF("node", "other")
    nearest = both.groupBy("node").agg(F.min("other").alias("least")).select("node", F.least("node", "least").alias("least"))
    large = (both.where("other > node").join(nearest.hint("merge"), "node")
             .select(F.col("other").alias("node"), F.col("least").alias("component")).distinct())
    lowest = large.groupBy("node").agg(F.min("component").alias("least"))
    moved = (large.join(lowest.hint("merge"), "node").where("component != least")
             .select(F.col("component").alias("node"), F.col("least").alias("component")))
    return moved.unionAll(lowest.toDF("node", "component")).distinct()


def smallest_reachable(members: DataFrame, edges: DataFrame, space: Workspace) -> DataFrame:
    """``node`` and ``component_id``, the smallest ``first_id`` among the nodes its links reach.

    ``members`` has one row per ``node`` with its own ``first_id``; nodes
    without links keep that.
    """
    roots = connected_components(edges, space)
    rooted = members.join(roots.hint("merge"), "node", "left").select("node", "first_id", F.coalesce("component", "node").alias("root"))
    smallest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return rooted.join(smallest.hint("merge"), "root").select("node", "component_id")
