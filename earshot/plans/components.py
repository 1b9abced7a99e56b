"""Distributed connected components for graphs of any size.

Star contraction (Kiveris et al., "Connected Components in MapReduce and Beyond", 2014) needs a number of iterations
that grows with the logarithm of a component's size, not with its diameter. Skew from high-degree nodes is handled by
partial aggregation before each shuffle, or by salting.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earshot.plans.skew import lookup_join
from earshot.plans.workspace import materialize, materialize_measured, release


def _toward_stars(links: DataFrame, smallest: DataFrame) -> DataFrame:
    """Run one large-star step followed by one small-star step."""
    large_star_edges = materialize(
        lookup_join(
            links, smallest.selectExpr("node AS low", "component"), "low", "inner"
        )
        .selectExpr("high", "component AS low")
        .distinct()
    )
    min_neighbours = large_star_edges.groupBy("high").agg(F.min("low").alias("lowest"))
    joined = lookup_join(large_star_edges, min_neighbours, "high", "inner")
    small_star_edges = materialize(
        joined.selectExpr(
            "if(low = lowest, high, low) AS high", "lowest AS low"
        ).distinct()
    )
    release(large_star_edges)
    return small_star_edges


def connected_components(links: DataFrame) -> DataFrame:
    """Return ``node, component`` for both endpoints of every ``high > low`` edge.

    Each component is identified by its smallest node.
    """
    links = materialize(links.select("high", "low"))
    while True:
        adjacency = links.selectExpr(
            "stack(2, high, low, low, high) AS (node, neighbour)"
        )
        labels, metrics = materialize_measured(
            adjacency.groupBy("node").agg(
                F.expr("least(node, min(neighbour)) AS component"),
                F.max("neighbour").alias("greatest"),
            ),
            # A component has converged when its smallest node is the only neighbour of every other node.
            unfinished=F.expr("max(component < node AND greatest != component)"),
        )
        if not metrics["unfinished"]:
            release(links)
            return labels.drop("greatest")
        previous_links = links
        links = _toward_stars(links, labels)
        release(previous_links, labels)
