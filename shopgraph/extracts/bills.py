"""Bill of materials (BOM) extracts.

The ``bom`` table is an adjacency list. A row with children is a BOM header, a row with a parent is a component, and
a row can be both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopgraph.extracts.masters import unit_or_default
from shopgraph.functions.parsing import leading_integer, to_decimal, to_number
from shopgraph.functions.text import stripped, trimmed_or_null
from shopgraph.operators.frames import min_row_per_key
from shopgraph.operators.skew import skew_safe_join


def _get_parent_ids(bom: DataFrame) -> DataFrame:
    return (
        bom.selectExpr("parent_uuid AS bom_uuid")
        .filter("bom_uuid IS NOT NULL")
        .distinct()
    )


def get_bom_headers(bom: DataFrame) -> DataFrame:
    """Return the distinct rows referenced as a parent. Missing parents collapse into a single all-null row."""
    candidate_headers = bom.selectExpr(
        "bom_uuid", "bom_uuid AS bom_id", "trim(part_no) AS for_part_id"
    )
    return (
        skew_safe_join(_get_parent_ids(bom), candidate_headers, "bom_uuid", "left")
        .drop("bom_uuid")
        .distinct()
    )


def get_bom_components(bom: DataFrame) -> DataFrame:
    """Return rows that have a parent and a part, with sequence number and quantity parsed. Duplicates are kept."""
    return bom.filter("parent_uuid IS NOT NULL AND part_no IS NOT NULL").select(
        F.col("bom_uuid").alias("bom_component_id"),
        F.col("parent_uuid").alias("bom_id"),
        F.trim("part_no").alias("child_part_id"),
        leading_integer("seq").alias("component_no"),
        to_decimal("quantity").alias("quantity"),
        unit_or_default("unit").alias("uom"),
        F.lit(None).cast("double").alias("scrap_rate"),
        trimmed_or_null("group_code").alias("alt_group"),
        trimmed_or_null("part_type").alias("part_type"),
        F.lit("").alias("effective_from"),
        F.coalesce("expire_datetime", "valid_datetime").alias("effective_to"),
        F.coalesce("spec", F.lit("")).alias("note"),
    )


def build_bom_edges(
    bom: DataFrame, keep_duplicates: bool = False
) -> dict[str, DataFrame]:
    """Build distinct non-null ``(src_id, dst_id)`` edges by type: part to BOM, BOM to component, component to part.

    ``keep_duplicates`` skips deduplication, which avoids a shuffle for callers that deduplicate the edges themselves.
    """

    def select_edges(df: DataFrame, src_expr: str, dst_expr: str) -> DataFrame:
        edges = df.selectExpr(f"{src_expr} AS src_id", f"{dst_expr} AS dst_id").dropna()
        return edges if keep_duplicates else edges.distinct()

    return {
        "HAS_BOM": select_edges(
            skew_safe_join(bom, _get_parent_ids(bom), "bom_uuid", "left_semi"),
            "trim(part_no)",
            "bom_uuid",
        ),
        "INCLUDES_COMPONENT": select_edges(bom, "parent_uuid", "bom_uuid"),
        "CONSUMES_CHILD_PART": select_edges(bom, "bom_uuid", "trim(part_no)"),
    }


def positions(bom: DataFrame) -> DataFrame:
    """Deduplicate by ``bom_uuid`` so each row has one parent, and return its ``part_id`` and ``quantity`` per parent."""
    order_cols = ["parent_uuid", "part_no", "quantity"]
    deduplicated = min_row_per_key(
        bom.filter("bom_uuid IS NOT NULL").select("bom_uuid", *order_cols),
        ["bom_uuid"],
        order_cols,
    )
    return deduplicated.select(
        "bom_uuid",
        "parent_uuid",
        stripped("part_no").alias("part_id"),
        to_number("quantity").alias("quantity"),
    )


def get_parent_child_parts(bom: DataFrame) -> DataFrame:
    """Return the distinct direct ``(parent, child)`` part number pairs across all BOM trees."""

    def select_parts(key_col: str, part_alias: str) -> DataFrame:
        return (
            bom.select(
                F.col(key_col).alias("bill"), stripped("part_no").alias(part_alias)
            )
            .dropna()
            .distinct()
        )

    return (
        skew_safe_join(
            select_parts("bom_uuid", "parent"),
            select_parts("parent_uuid", "child"),
            "bill",
        )
        .drop("bill")
        .distinct()
    )
