"""Connected components of the graph of movies watched back to back.

Uses the alternating Large-Star / Small-Star algorithm (Kiveris, Lattanzi,
Mirrokni, Rastogi, Vassilvitskii: "Connected Components in MapReduce and
Beyond", SoCC 2014), which converges in O(log^2 n) rounds. Every round is a
few aggregations and joins over the edge list; no node's neighbourhood is ever
collected in one place. Each round's edges are checkpointed into the session's
checkpoint folder, which cuts the growing lineage and lets a long run survive
lost executors. Rounds go on until one leaves the edges unchanged, however many that takes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playback.plans.workspace import shared_dir


def _normalised(edges: DataFrame) -> DataFrame:
    """Undirected edges as (a, b) with a < b, without repeats or self-loops."""
    return (
        edges.where(F.col("a") != F.col("b"))
        .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
        .distinct()
    )


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.select(F.col("a").alias("u"), F.col("b").alias("v")).unionByName(
        edges.select(F.col("b").alias("u"), F.col("a").alias("v"))
    )


def large_star(edges: DataFrame) -> DataFrame:
    """Connect every neighbour larger than a node to the smallest node of its neighbourhood."""
    both = _both_ways(edges)
    smallest = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    return _normalised(both.where(F.col("v") > F.col("u")).join(smallest, "u").select(F.col("v").alias("a"), F.col("m").alias("b")))


def small_star(edges: DataFrame) -> DataFrame:
    """Connect a node and its smaller neighbours to the smallest of them."""
    down = edges.select(F.col("b").alias("u"), F.col("a").alias("v"))  # v < u
    smallest = down.groupBy("u").agg(F.min("v").alias("m"))
    joined = down.join(smallest, "u")
    members = joined.select(F.col("v").alias("a"), F.col("m").alias("b")).unionByName(
        joined.select(F.col("u").alias("a"), F.col("m").alias("b"))
    )
    return _normalised(members)


def _summary(edges: DataFrame) -> tuple:
    """Number of edges and order-free sums of two hashes of them: equal for equal edge sets."""
    halves = [F.sum(F.xxhash64(F.lit(seed), "a", "b").cast("decimal(38,0)")) for seed in (0, 1)]
    return tuple(edges.agg(F.count(F.lit(1)), *halves).first())


def connected_components(pairs: DataFrame, src: str, dst: str) -> DataFrame:
    """``node, component_id, component_size`` for every node of the undirected graph ``pairs``.

    ``component_id`` is the smallest node reachable from the node; self-loops add
    the node but no connection.
    """
    shared_dir(pairs.sparkSession)
    links = (
        pairs.select(F.col(src).alias("a"), F.col(dst).alias("b"))
        .where(F.col("a").isNotNull() & F.col("b").isNotNull())
        .distinct()
        .checkpoint()
    )
    nodes = links.select(F.col("a").alias("node")).unionByName(links.select(F.col("b").alias("node"))).distinct()
    edges, before = _normalised(links), None
    while (now := _summary(edges)) != before:
        edges, before = small_star(large_star(edges)).checkpoint(), now
    # Converged edges form stars around each component's smallest node.
    centre = edges.select(F.col("b").alias("node"), F.col("a").alias("component_id"))
    labelled = nodes.join(centre, "node", "left").select(
        "node", F.coalesce("component_id", "node").alias("component_id")
    )
    sizes = labelled.groupBy("component_id").agg(F.count(F.lit(1)).alias("component_size"))
    return labelled.join(sizes, "component_id").select("node", "component_id", "component_size")
