"""Connected components of an undirected graph given as an edge list.

Alternating *large-star* and *small-star* rounds (Kiveris, Lattanzi,
Mirrokni, Rastogi and Vassilvitskii, "Connected Components in MapReduce
and Beyond", SoCC 2014) rewire the edges until every component is a star
around its smallest node, which takes O(log^2 n) rounds however long the
chains are.  Each round is a few aggregations and joins whose keys are
nodes, with map-side partial minima, so a hub node does not hold a task.
Edges are checkpointed to the cluster's checkpoint folder after every
round, which keeps lineage short and lets a lost executor cost one round.

Edges are kept as ``(a, b)`` with ``a > b``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.session import reliable_checkpoint


def _normalise(edges: DataFrame, src: str, dst: str) -> DataFrame:
    return (
        edges.select(F.greatest(src, dst).alias("a"), F.least(src, dst).alias("b"))
        .filter(F.col("a") != F.col("b"))
        .distinct()
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every neighbour larger than u to the smallest node of u's neighbourhood."""
    both = edges.select(F.col("a").alias("u"), F.col("b").alias("v")).unionByName(
        edges.select(F.col("b").alias("u"), F.col("a").alias("v"))
    )
    low = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return (
        both.filter(F.col("v") > F.col("u"))
        .join(low, "u")
        .select(F.col("v").alias("a"), F.col("m").alias("b"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Link u and its smaller neighbours to the smallest of them."""
    low = edges.groupBy("a").agg(F.min("b").alias("m"))
    linked = edges.join(low, "a")
    to_min = linked.select(F.col("b").alias("a"), F.col("m").alias("b")).filter(F.col("a") != F.col("b"))
    centre = low.select("a", F.col("m").alias("b"))
    return to_min.unionByName(centre).distinct()


def connected_components(
    edges: DataFrame, src: str = "src", dst: str = "dst", max_rounds: int = 200
) -> DataFrame:
    """``(node, component)`` where component is the smallest node id reachable."""
    current = reliable_checkpoint(_normalise(edges, src, dst))
    for _ in range(max_rounds):
        nxt = reliable_checkpoint(_small_star(_large_star(current)))
        same = nxt.count() == current.count() and nxt.join(current, ["a", "b"], "left_anti").isEmpty()
        current = nxt
        if same:
            break
    else:
        raise RuntimeError(f"connected components did not converge in {max_rounds} rounds")
    stars = current.select(F.col("a").alias("node"), F.col("b").alias("component"))
    centres = current.select(F.col("b").alias("node"), F.col("b").alias("component"))
    return stars.unionByName(centres).distinct()
