"""Extract graph nodes (one row per node, with its properties) and edges from the planning database tables."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopgraph.extracts import bills, masters, orders
from shopgraph.functions.parsing import to_integer
from shopgraph.functions.text import stripped
from shopgraph.graph import catalog
from shopgraph.graph.catalog import NodeLabel
from shopgraph.operators.frames import min_row_per_key
from shopgraph.sources.inputs import Inputs


def _normalize_keyed_rows(
    df: DataFrame, key_column: str, name: str = "node_key"
) -> DataFrame:
    """Trim the key column, rename it to ``name`` and drop rows where it is blank.

    Empty strings in other columns become null, consistent with empty cells in node files.
    """
    value_columns = [
        F.expr(f"nullif({column}, '') AS {column}" if dtype == "string" else column)
        for column, dtype in df.dtypes
        if column != key_column
    ]
    return df.select(stripped(key_column).alias(name), *value_columns).filter(
        f"{name} IS NOT NULL"
    )


def _deduplicate_by_key(
    df: DataFrame, key_column: str, **property_columns: str
) -> DataFrame:
    """Rename the given columns to their property names and keep the first row per key, ordered by those columns."""
    renamed_df = _normalize_keyed_rows(df, key_column).selectExpr(
        "node_key",
        *[f"{column} AS {name}" for name, column in property_columns.items()],
    )
    return min_row_per_key(renamed_df, ["node_key"], list(property_columns))


def _extract_parts(inputs: Inputs) -> DataFrame:
    parts_df = masters.parts(inputs["material"])
    return _deduplicate_by_key(
        parts_df,
        "part_id",
        name="part_name",
        partType="part_type",
        partSpec="part_spec",
        uom="uom",
    )


def _extract_boms(inputs: Inputs) -> DataFrame:
    return _deduplicate_by_key(
        bills.get_bom_headers(inputs["bom"]), "bom_id", forPartId="for_part_id"
    )


def _extract_bom_components(inputs: Inputs) -> DataFrame:
    return _deduplicate_by_key(
        bills.get_bom_components(inputs["bom"]),
        "bom_component_id",
        bomId="bom_id",
        childPartId="child_part_id",
        sequence="component_no",
        quantity="quantity",
        uom="uom",
        effectiveTo="effective_to",
        altGroup="alt_group",
        partType="part_type",
        note="note",
    )


def _extract_sales_orders(inputs: Inputs) -> DataFrame:
    return orders.aggregate_sales_orders(
        _normalize_keyed_rows(inputs["salesorder"], "order_no", name="order_no")
    ).selectExpr(
        "sales_order_id AS node_key",
        "order_no AS orderNo",
        "date(order_date) AS orderDate",
        "order_requested_due_date AS orderRequestedDueDate",
        "customer_id AS customerCode",
        "currency",
        "sales_order_status AS salesOrderStatus",
    )


def _extract_order_items(inputs: Inputs) -> DataFrame:
    order_lines_df = orders.deduplicate_order_lines(inputs["salesorder"]).withColumn(
        "lineNo", to_integer("seq_no")
    )
    return order_lines_df.selectExpr(
        "item_id AS node_key",
        "lineNo",
        "nullif(product_no, '') AS partId",
        "order_qty AS qtyOrdered",
        "order_due_date AS dueDate",
    )


def _extract_work_orders(inputs: Inputs) -> DataFrame:
    return orders.get_planned_work_orders(
        inputs["kanban_produceinstruction"]
    ).selectExpr(
        "work_order_id AS node_key",
        "work_order_id AS workOrderNo",
        "status",
        "request_quantity AS qtyPlanned",
    )


def _extract_processes(inputs: Inputs) -> DataFrame:
    return _deduplicate_by_key(
        masters.get_processes(inputs["mfg_process"]),
        "process_id",
        name="name",
        isOutsourced="is_outsourced",
        createDatetime="create_datetime",
        updateDatetime="update_datetime",
    )


def _extract_work_centers(inputs: Inputs) -> DataFrame:
    return _deduplicate_by_key(
        masters.get_work_centers(inputs["workcenter"]),
        "work_center_id",
        name="work_center_name",
        region="region_code",
        calendarId="calendar_id",
    )


_NODE_EXTRACTORS: dict[NodeLabel, tuple[str, Callable[[Inputs], DataFrame]]] = {
    catalog.PART: ("material", _extract_parts),
    catalog.BOM: ("bom", _extract_boms),
    catalog.BOM_COMPONENT: ("bom", _extract_bom_components),
    catalog.SALES_ORDER: ("salesorder", _extract_sales_orders),
    catalog.ORDER_ITEM: ("salesorder", _extract_order_items),
    catalog.WORK_ORDER: ("kanban_produceinstruction", _extract_work_orders),
    catalog.PROCESS: ("mfg_process", _extract_processes),
    catalog.WORK_CENTER: ("workcenter", _extract_work_centers),
}

# Edge endpoints that are guaranteed to exist, because the same source row produces both the edge and the node.
IMPLIED_ENDPOINTS = {
    catalog.HAS_ITEM: (catalog.SALES_ORDER, catalog.ORDER_ITEM),
    catalog.REQUIRED_PART: (catalog.ORDER_ITEM,),
    catalog.CREATES_WORK_ORDER: (catalog.WORK_ORDER,),
    catalog.HAS_BOM: (catalog.BOM,),
}


def extract_nodes(inputs: Inputs, label: NodeLabel) -> DataFrame | None:
    """Return ``node_key`` and a subset of the label's properties, or ``None`` if no input table provides the label."""
    table_name, extractor = _NODE_EXTRACTORS.get(label, (None, None))
    return extractor(inputs) if table_name in inputs else None


def extract_edges(inputs: Inputs, with_repeats: bool = False) -> dict[str, DataFrame]:
    """Return a ``(src_id, dst_id)`` DataFrame for each relationship type that the input tables provide."""
    edges_by_type = {}
    if "salesorder" in inputs or "kanban_produceinstruction" in inputs:
        edges_by_type |= orders.build_order_edges(
            inputs["salesorder"], inputs["kanban_produceinstruction"]
        )
    if "bom" in inputs:
        edges_by_type |= bills.build_bom_edges(inputs["bom"], with_repeats)
    return edges_by_type
