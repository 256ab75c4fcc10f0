"""Graph algorithms for hierarchies of arbitrary depth, including those with cycles.

Each pass is checkpointed to shared scratch storage, so query plans stay short and executor loss repeats only one pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopgraph.operators.frames import union_all
from shopgraph.operators.skew import skew_safe_join
from shopgraph.sources.scratch import Scratch

# Number of joins between checkpoints. Higher values mean fewer passes but longer query plans.
JUMPS_PER_PASS = 3
# Level propagation only doubles its stride if that produces at most this many paths per input edge.
MAX_CHAINS_PER_EDGE = 8

_PATH_SEGMENT_COLUMNS = "top, lowest, landing, depth, product, ending"


def resolve_roots(nodes: DataFrame) -> DataFrame:
    """Resolve the root of each node in ``(node, parent, factor)`` by following parents. ``node`` must be unique.

    Returns one row per node with its ``parent``, any extra input columns, and the following:

    * ``ending`` is ``root`` if the path ends at a node without a parent, ``orphan`` if it ends at a node whose parent
      is missing, and ``cycle`` if it enters a cycle.
    * ``top`` is the last node on the path, or the minimum node of the cycle.
    * ``depth`` is the number of hops to that end, and ``product`` multiplies the path's factors, excluding a root's.
    * ``landing`` is set only for paths that enter a cycle. Its values are exactly the nodes that lie on cycles.

    Uses pointer jumping: each row describes a path segment, and each jump appends the next node's segment. Segments
    grow fourfold per pass, so the number of passes is logarithmic in the depth.
    """
    scratch = Scratch(nodes.sparkSession)
    unresolved_count = F.count_if(F.isnull("ending"))
    initial_segments_df = nodes.selectExpr(
        "* EXCEPT (factor)",
        "node AS top",
        "node AS lowest",
        "parent AS landing",
        "0L AS depth",
        "IF(parent IS NULL, 1D, factor) AS product",
        "IF(parent IS NULL, 'root', NULL) AS ending",
    )
    segments = scratch.save(initial_segments_df, unfinished=unresolved_count)
    resolved_dfs: list[DataFrame] = []
    while segments.measures["unfinished"]:
        next_segments_df = union_all([*resolved_dfs, segments.rows]).selectExpr(
            "node AS via", f"struct({_PATH_SEGMENT_COLUMNS}) AS onward"
        )
        resolved_dfs.append(segments.rows.filter("landing IS NULL"))
        active_df = segments.rows.filter("landing IS NOT NULL")
        for _ in range(JUMPS_PER_PASS):
            active_df = _pointer_jump(active_df, next_segments_df)
        segments = scratch.save(active_df, unfinished=unresolved_count)
    return union_all([*resolved_dfs, segments.rows]).drop("lowest")


def _pointer_jump(active_df: DataFrame, next_segments_df: DataFrame) -> DataFrame:
    """Append the next segment to each path. If both have the same minimum node, the path has completed a cycle."""
    # Rows resolved earlier in the pass join on their own node, which avoids the skew a null join key would cause.
    joined_df = skew_safe_join(
        active_df.withColumn("via", F.expr("coalesce(landing, node)")),
        next_segments_df,
        "via",
        "left",
    )
    can_advance = "landing IS NOT NULL AND onward IS NOT NULL"
    return joined_df.selectExpr(
        f"* EXCEPT (via, onward, {_PATH_SEGMENT_COLUMNS})",
        "CASE WHEN ending IS NOT NULL OR onward IS NULL THEN top"
        " WHEN lowest = onward.lowest THEN lowest ELSE onward.top END AS top",
        f"IF({can_advance}, least(lowest, onward.lowest), lowest) AS lowest",
        f"IF({can_advance}, onward.landing, NULL) AS landing",
        f"IF({can_advance}, depth + onward.depth + 1, depth) AS depth",
        f"IF({can_advance}, product * onward.product, product) AS product",
        "CASE WHEN ending IS NOT NULL THEN ending WHEN onward IS NULL THEN 'orphan'"
        " WHEN lowest = onward.lowest THEN 'cycle' ELSE onward.ending END AS ending",
    )


def transitive_closure(edges: DataFrame) -> DataFrame:
    """Return ``(parent, child, depth)`` for each pair connected by the distinct ``(parent, child)`` edges.

    ``depth`` is the shortest path length. Any shortest path longer than n starts with a shortest path of length exactly
    n, so each pass joins only those paths to the closure found so far, doubling the depth covered.
    """
    scratch = Scratch(edges.sparkSession)
    max_depth = F.max("depth")
    new_paths = scratch.save(
        edges.selectExpr("parent", "child", "1 AS depth"), deepest=max_depth
    )
    closure_df, covered_depth = new_paths.rows, 1
    while new_paths.measures["deepest"] == covered_depth:
        frontier_df = new_paths.rows.filter(F.col("depth") == covered_depth).selectExpr(
            "parent", "child AS via"
        )
        extended_df = (
            skew_safe_join(
                frontier_df, closure_df.withColumnRenamed("parent", "via"), "via"
            )
            .groupBy("parent", "child")
            .agg((F.min("depth") + covered_depth).alias("depth"))
        )
        new_paths = scratch.save(
            extended_df.join(closure_df, ["parent", "child"], "left_anti"),
            deepest=max_depth,
        )
        closure_df = closure_df.unionByName(new_paths.rows)
        covered_depth = covered_depth * 2
    return closure_df


def longest_path_levels(edges: DataFrame) -> DataFrame:
    """Return ``(node, level)``, where ``level`` is the length of the longest ``(parent, child)`` path to the node.

    The level is null for nodes on or downstream of a cycle.

    Levels are exact up to a cap, which each pass raises by propagating them along paths of a fixed length, the
    *stride*. Once no node is one level below the cap, the nodes at the cap will always reach it, so they must be
    reachable from a cycle. The stride keeps doubling unless that would create too many paths, as it would through a
    node with many parents and children.
    """
    scratch = Scratch(edges.sparkSession)
    paths = scratch.save(edges)
    max_paths = MAX_CHAINS_PER_EDGE * paths.row_count
    endpoints_df = paths.rows.selectExpr(
        "stack(2, parent, 0, child, 1) AS (node, level)"
    )
    levels_df = _max_level_per_node(endpoints_df)
    stride = 1
    level_cap = 1
    can_double = True
    while True:
        propagated_df = skew_safe_join(
            paths.rows, levels_df.withColumnRenamed("node", "parent"), "parent"
        )
        level_cap += stride
        updated_levels = scratch.save(
            _max_level_per_node(
                levels_df.union(propagated_df.select("child", F.col("level") + stride))
            ),
            is_open=F.expr(
                f"any(level = {level_cap}) AND any(level = {level_cap - 1})"
            ),
        )
        levels_df = updated_levels.rows
        if not updated_levels.measures["is_open"]:
            return levels_df.withColumn("level", F.nullif("level", F.lit(level_cap)))
        can_double = can_double and _count_joinable_pairs(paths.rows) <= max_paths
        if can_double:
            doubled_df = skew_safe_join(
                paths.rows.toDF("parent", "via"), paths.rows.toDF("via", "child"), "via"
            )
            paths = scratch.save(doubled_df.select("parent", "child").distinct())
            stride = 2 * stride


def _max_level_per_node(levels_df: DataFrame) -> DataFrame:
    return levels_df.groupBy("node").agg(F.max("level").alias("level"))


def _count_joinable_pairs(paths_df: DataFrame) -> float:
    """Count the rows that an end-to-start self-join of the paths would produce, without running the join."""
    endpoints_df = paths_df.selectExpr(
        "stack(2, parent, 1D, 0D, child, 0D, 1D) AS (node, leaving, arriving)"
    )
    pair_counts_df = endpoints_df.groupBy("node").agg(
        F.expr("sum(leaving) * sum(arriving) AS pairs")
    )
    return pair_counts_df.agg(F.sum("pairs")).first()[0]


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add ``component``: the minimum node connected to each row's ``node`` by undirected ``(one, other)`` edges.

    Each pass attaches every node to its smallest neighbour, if smaller than itself, contracts each resulting tree into
    its root, and repeats on the edges left between trees. Any two passes at least halve a component's node count.
    """
    scratch = Scratch(edges.sparkSession)
    labelled_df = nodes.withColumn("component", F.col("node"))
    while True:
        canonical_edges_df = edges.filter("one <> other").selectExpr(
            "least(one, other) AS one", "greatest(one, other) AS other"
        )
        distinct_edges = scratch.save(canonical_edges_df.distinct())
        if not distinct_edges.row_count:
            return labelled_df
        endpoints_df = distinct_edges.rows.selectExpr(
            "stack(2, other, one, one, NULL) AS (node, parent)"
        )
        parents_df = endpoints_df.groupBy("node").agg(
            F.min("parent").alias("parent"), F.lit(1.0).alias("factor")
        )
        roots_df = resolve_roots(parents_df).filter("depth > 0").select("node", "top")
        labelled_df = _contract(labelled_df, "component", roots_df)
        edges = _contract(
            _contract(distinct_edges.rows, "one", roots_df), "other", roots_df
        )


def _contract(df: DataFrame, column: str, roots_df: DataFrame) -> DataFrame:
    joined_df = skew_safe_join(
        df, roots_df.withColumnRenamed("node", column), column, "left"
    )
    return joined_df.withColumn(column, F.coalesce("top", column)).select(*df.columns)
