"""Connected components over integer ids using alternating large-star and small-star steps (Kiveris et al., SoCC 2014).

Every step is either an aggregation with a map-side combine or a join whose skewed keys Spark can split. No task ever
holds an entire component, or even all neighbours of a single node.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopgraph.llm.runtime import CheckpointScope
from shopgraph.operators.skew import skew_safe_join


def find_components(checkpoints: CheckpointScope, links: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for every node connected to another by the ``(one, other)`` edges in ``links``.

    The component id is the lowest reachable node id.
    """
    edges = links.filter("one <> other").selectExpr(
        "greatest(one, other) AS high", "least(one, other) AS low"
    )
    while True:
        symmetric_edges = edges.selectExpr(
            "stack(2, high, low, low, high) AS (node, neighbour)"
        )
        neighbour_stats = checkpoints.save(
            symmetric_edges.groupBy("node").agg(
                F.expr("least(node, min(neighbour)) AS lowest"),
                F.max("neighbour").alias("top"),
            ),
            # At convergence, a node with a lower neighbour has no other neighbours.
            unfinished=F.expr("count_if(lowest < node AND top <> lowest)"),
        )
        if not neighbour_stats.measures["unfinished"]:
            return neighbour_stats.rows.selectExpr("node", "lowest AS component")

        min_neighbours = neighbour_stats.rows.selectExpr("node AS low", "lowest")
        large_star = (
            skew_safe_join(edges, min_neighbours, "low")
            .selectExpr("high", "lowest AS low")
            .distinct()
        )
        small_star = skew_safe_join(
            large_star,
            large_star.groupBy("high").agg(F.min("low").alias("lowest")),
            "high",
        )
        edges = checkpoints.save(
            small_star.selectExpr(
                "IF(low = lowest, high, low) AS high", "lowest AS low"
            ).distinct()
        ).rows


def with_component_id(df: DataFrame, components: DataFrame) -> DataFrame:
    """Add each ``node``'s ``component`` from the output of ``find_components``. Isolated nodes use their own id."""
    return skew_safe_join(df, components, "node", "left").withColumn(
        "component", F.coalesce("component", "node")
    )
