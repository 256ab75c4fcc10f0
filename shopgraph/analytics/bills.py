"""Multi-level bill of materials (BOM) analytics. Units of measure, alternatives and expiry dates are ignored."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopgraph.extracts.bills import positions, get_parent_child_parts
from shopgraph.extracts.orders import deduplicate_order_lines
from shopgraph.operators.hierarchy import (
    resolve_roots,
    longest_path_levels,
    transitive_closure,
)
from shopgraph.operators.similarity import find_similar_sets
from shopgraph.operators.skew import skew_safe_join, with_match_flag


def _resolve_ancestors(bom: DataFrame) -> DataFrame:
    """Return each BOM position with its part, its parent and where its ancestor chain ends (root, orphan or cycle)."""
    nodes = positions(bom).selectExpr(
        "bom_uuid AS node", "parent_uuid AS parent", "quantity AS factor", "part_id"
    )
    return resolve_roots(nodes)


def explode_bom(bom: DataFrame) -> DataFrame:
    """Return every root position and its descendants, with the quantity required per unit of finished product."""
    rooted = _resolve_ancestors(bom).filter("ending = 'root'")
    return with_match_flag(
        rooted, rooted.selectExpr("parent AS node"), "node", "has_children"
    ).selectExpr(
        "node AS bom_uuid",
        "top AS root_uuid",
        "int(depth) AS depth",
        "part_id",
        "product AS total_quantity",
        "NOT has_children AS is_leaf",
    )


def find_unrooted_positions(bom: DataFrame) -> DataFrame:
    """Return the positions that are unreachable from any root, with the orphan or cycle that disconnects them."""
    unrooted = _resolve_ancestors(bom).filter("ending <> 'root'")
    reason_expr = """CASE
        WHEN ending = 'orphan' THEN IF(node = top, 'orphan', 'below_orphan')
        ELSE IF(is_on_cycle, 'in_cycle', 'below_cycle')
    END"""
    flagged = with_match_flag(
        unrooted, unrooted.selectExpr("landing AS node"), "node", "is_on_cycle"
    )
    return flagged.selectExpr(
        "node AS bom_uuid", f"{reason_expr} AS reason", "top AS anchor_uuid"
    )


def compute_where_used(bom: DataFrame) -> DataFrame:
    """Return every assembly and product that contains each part, across BOM trees, with the minimum depth."""
    closure = transitive_closure(get_parent_child_parts(bom))
    components = closure.filter("depth = 1").selectExpr("child AS parent")
    return with_match_flag(closure, components, "parent", "is_component").selectExpr(
        "child AS part_id",
        "parent AS used_in_part_id",
        "depth AS min_depth",
        "NOT is_component AS is_top",
    )


def compute_low_level_codes(bom: DataFrame) -> DataFrame:
    """Compute the deepest BOM level at which each part is used, which determines the MRP netting order."""
    levels = longest_path_levels(get_parent_child_parts(bom))
    return levels.selectExpr(
        "node AS part_id", "level AS low_level_code", "level IS NULL AS is_cyclic"
    )


def compute_material_requirements(bom: DataFrame, salesorder: DataFrame) -> DataFrame:
    """Compute gross monthly requirements for leaf materials.

    A product with several BOM trees uses the one with the lowest uuid. Both demand and BOM quantities are aggregated
    per product before the join, so a high-volume product's tree is not duplicated for every order line.
    """
    exploded = explode_bom(bom)
    roots_by_product = exploded.filter("depth = 0").groupBy(
        F.col("part_id").alias("product_id")
    )
    unit_requirements = (
        exploded.filter(
            "is_leaf AND depth > 0 AND part_id IS NOT NULL AND total_quantity IS NOT NULL"
        )
        .groupBy("root_uuid", "part_id")
        .agg(F.sum("total_quantity").alias("unit_need"))
    )
    unit_requirements = skew_safe_join(
        unit_requirements,
        roots_by_product.agg(F.min("root_uuid").alias("root_uuid")),
        "root_uuid",
    )
    demand = (
        deduplicate_order_lines(salesorder)
        .filter("order_qty > 0 AND order_due_date IS NOT NULL")
        .groupBy("product_id", F.trunc("order_due_date", "month").alias("due_month"))
        .agg(F.sum("order_qty").alias("ordered"), F.count("*").alias("lines"))
    )
    return (
        skew_safe_join(unit_requirements, demand, "product_id")
        .groupBy("part_id", "due_month")
        .agg(
            F.expr("sum(ordered * unit_need) AS required_qty"),
            F.sum("lines").alias("line_count"),
        )
    )


def find_similar_boms(
    bom: DataFrame, threshold: Fraction = Fraction(7, 10), min_components: int = 3
) -> DataFrame:
    """Find pairs of parts with similar sets of direct components, as candidates for a shared BOM."""
    pairs = find_similar_sets(
        get_parent_child_parts(bom).selectExpr("parent AS owner", "child AS item"),
        threshold,
        min_components,
    )
    return pairs.toDF("part_a", "part_b", "shared_components", "similarity")
