"""Write planning database extracts to an import folder, and reconcile row counts after that folder is loaded."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopgraph.extracts import bills, masters, orders
from shopgraph.extracts.orders import ITEM_DUE_RANGE, ORDER_DUE_RANGE, DueDateRange
from shopgraph.graph import catalog, tables
from shopgraph.graph.catalog import LABELS, RELATIONS
from shopgraph.graph.extracted import extract_edges
from shopgraph.graph.model import StoredGraph
from shopgraph.operators.frames import names_frame, union_all
from shopgraph.session import run_concurrently
from shopgraph.sources.csv_files import camel_case, write_csv
from shopgraph.sources.inputs import Inputs
from shopgraph.sources.store import Snapshot


def write_extracts(
    planning: Inputs,
    folder: str,
    order_range: DueDateRange = ORDER_DUE_RANGE,
    item_range: DueDateRange = ITEM_DUE_RANGE,
) -> list[str]:
    """Overwrite the node and edge files extracted from the planning database, and return their labels and types."""
    salesorder = planning["salesorder"]
    instructions = planning["kanban_produceinstruction"]
    node_dfs = {
        catalog.SALES_ORDER: orders.aggregate_sales_orders(
            order_range.lines(salesorder)
        ),
        catalog.ORDER_ITEM: orders.get_sales_order_items(item_range.lines(salesorder)),
        catalog.WORK_ORDER: orders.get_work_orders_for_lines(
            instructions, item_range.lines(salesorder)
        ),
        catalog.PART: masters.parts(planning["material"]),
        catalog.BOM: bills.get_bom_headers(planning["bom"]),
        catalog.BOM_COMPONENT: bills.get_bom_components(planning["bom"]),
        catalog.PROCESS: masters.get_processes(planning["mfg_process"]),
        catalog.WORK_CENTER: masters.get_work_centers(planning["workcenter"]),
    }
    edge_dfs = extract_edges(planning)
    outputs = {
        f"nodes/n_{label.name}": df.toDF(*map(camel_case, df.columns))
        for label, df in node_dfs.items()
    }
    outputs |= {
        f"edges/{name}": df.toDF(*RELATIONS[name].file_headers)
        for name, df in edge_dfs.items()
    }
    # The loader keeps the last line for each key, so sort to make the line order independent of the shuffle.
    writes = [
        partial(write_csv, df.orderBy(*df.columns), f"{folder}/{name}.csv")
        for name, df in outputs.items()
    ]
    run_concurrently(planning.spark, *writes)
    return [label.name for label in node_dfs] + list(edge_dfs)


def reconcile_row_counts(
    inputs: Inputs, snapshot: Snapshot, names: Sequence[str]
) -> DataFrame:
    """Count the rows read, dropped and stored for each node label or relationship type."""
    stored_nodes = StoredGraph(snapshot).node_keys(
        [label for label in LABELS if label.name in names]
    )
    flagged_dfs = [names_frame(inputs.spark, "file_name", names)]
    for input_df, type_col, quarantine_table, stored_df in (
        (inputs["node_rows"], "node_label", tables.REJECTED_NODES, stored_nodes),
        (
            inputs["edge_rows"],
            "rel_type",
            tables.REJECTED_EDGES,
            snapshot.read(tables.EDGES),
        ),
    ):
        dropped_df = input_df.join(
            snapshot.read(quarantine_table), ["row_no", type_col], "left_semi"
        )
        for df, flag_col in (
            (input_df, "is_read"),
            (dropped_df, "is_dropped"),
            (stored_df, "is_stored"),
        ):
            flagged_dfs.append(
                df.selectExpr(f"{type_col} AS file_name", f"true AS {flag_col}")
            )
    return (
        union_all(flagged_dfs)
        .filter(F.col("file_name").isin(*names))
        .groupBy("file_name")
        .agg(
            F.count_if("is_read").alias("rows_read"),
            F.count_if("is_dropped").alias("rows_dropped"),
            F.count_if("is_stored").alias("rows_stored"),
        )
    )
