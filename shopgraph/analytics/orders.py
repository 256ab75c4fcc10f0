"""Sales order analytics: fulfilment, lot traceability and status reconciliation with the planning database."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopgraph.analytics.flow import compute_work_order_progress
from shopgraph.extracts.orders import (
    get_item_work_orders,
    deduplicate_order_lines,
    get_planned_work_orders,
)
from shopgraph.functions.clock import utc_day
from shopgraph.functions.text import stripped, strip_columns
from shopgraph.graph.catalog import FOR_WORK_ORDER
from shopgraph.graph.model import Graph
from shopgraph.operators.frames import union_all
from shopgraph.operators.hierarchy import connected_components
from shopgraph.operators.skew import skew_safe_join, grid_join
from shopgraph.session import run_concurrently
from shopgraph.sources.scratch import save


def compute_item_fulfilment(
    graph: Graph, salesorder: DataFrame, instructions: DataFrame, today: date
) -> DataFrame:
    """Classify each order line by whether all of its work orders finished, and whether they did so by the due date."""
    finish_dates = compute_work_order_progress(graph).select(
        "work_order_id", utc_day("completed_at").alias("finished_on")
    )
    item_progress = (
        skew_safe_join(
            get_item_work_orders(instructions), finish_dates, "work_order_id", "left"
        )
        .groupBy("item_id")
        .agg(
            F.count("*").alias("work_orders"),
            F.count("finished_on").alias("finished_work_orders"),
            F.expr(
                "IF(count(*) = count(finished_on), max(finished_on), NULL) AS finished_on"
            ),
        )
    )
    item_state = (
        F.when(F.isnull("work_orders"), "unplanned")
        .when(F.expr("finished_on > due_date"), "late")
        .when(F.isnotnull("finished_on"), "on_time")
        .when(F.col("due_date") < today, "overdue")
        .otherwise("open")
    )
    order_lines = deduplicate_order_lines(salesorder).selectExpr(
        "item_id", "order_due_date AS due_date"
    )
    order_lines = order_lines.join(item_progress, "item_id", "left")
    return order_lines.withColumn("item_state", item_state).fillna(
        0, ["work_orders", "finished_work_orders"]
    )


def lot_to_customer_trace(
    graph: Graph, salesorder: DataFrame, instructions: DataFrame
) -> DataFrame:
    """Trace each warehouse lot to the work orders, sales orders and customers that a recall would affect."""
    lots = (
        graph.attribute_values(lot_id="lotId")
        .withColumn("lot_id", stripped("lot_id"))
        .dropna()
    )
    work_order_lots = (
        skew_safe_join(graph.event_targets(FOR_WORK_ORDER), lots, "event_id")
        .drop("event_id")
        .distinct()
    )
    order_lines = salesorder.select(
        *strip_columns(
            item_id="oid", order_no="order_no", customer_code="customer_code"
        )
    )
    order_lines = order_lines.dropna(subset=["item_id", "order_no"]).distinct()
    customers = (
        skew_safe_join(get_item_work_orders(instructions), order_lines, "item_id")
        .drop("item_id")
        .distinct()
    )
    # A standing work order has many lots and many customers, so the join is skewed on both sides.
    work_order_lots, customers = run_concurrently(
        graph.spark, lambda: save(work_order_lots).rows, lambda: save(customers).rows
    )
    unmatched_lots = skew_safe_join(
        work_order_lots,
        customers.select("work_order_id").distinct(),
        "work_order_id",
        "left_anti",
    )
    traced_lots = union_all(
        [grid_join(work_order_lots, customers, ["work_order_id"]), unmatched_lots]
    )
    return traced_lots.select("lot_id", "work_order_id", "order_no", "customer_code")


def find_status_mismatches(graph: Graph, instructions: DataFrame) -> DataFrame:
    """Find work orders whose planning database status is missing or differs from the status derived from events."""
    trace_status_expr = """CASE
        WHEN completed_at IS NOT NULL THEN 'completed'
        WHEN last_event_at IS NOT NULL THEN 'in_progress'
        ELSE 'released'
    END"""
    return (
        get_planned_work_orders(instructions)
        .join(compute_work_order_progress(graph), "work_order_id", "full")
        .selectExpr(
            "work_order_id",
            "status AS source_status",
            f"{trace_status_expr} AS trace_status",
            "last_event_at",
        )
        .filter("NOT source_status <=> trace_status")
    )


def find_linked_order_groups(
    salesorder: DataFrame, instructions: DataFrame
) -> DataFrame:
    """Group sales orders into connected components linked by shared work orders.

    Orders that share an item or a work order are linked to the lowest order number among them (the *leader*) instead
    of pairwise. This yields the same components with no more edges than input rows.
    """
    order_lines = salesorder.select(
        *strip_columns(order_no="order_no", item_id="oid")
    ).filter("order_no IS NOT NULL")
    item_leaders = order_lines.groupBy("item_id").agg(
        F.min("order_no").alias("item_leader")
    )
    item_work_orders = save(
        skew_safe_join(get_item_work_orders(instructions), item_leaders, "item_id")
    ).rows
    work_order_leaders = item_work_orders.groupBy("work_order_id").agg(
        F.min("item_leader").alias("leader")
    )

    item_edges = skew_safe_join(
        order_lines,
        item_work_orders.select("item_id", "item_leader").distinct(),
        "item_id",
    )
    work_order_edges = skew_safe_join(
        item_work_orders, work_order_leaders, "work_order_id"
    )
    edges = item_edges.select("order_no", "item_leader").union(
        work_order_edges.select("item_leader", "leader")
    )

    # Count each work order once, in its leader's component.
    work_order_counts = order_lines.selectExpr("order_no AS node", "0 AS led").union(
        work_order_leaders.selectExpr("leader", "1")
    )
    orders = work_order_counts.groupBy("node").agg(F.sum("led").alias("led"))
    orders = save(connected_components(orders, edges.toDF("one", "other"))).rows
    group_sizes = orders.groupBy("component").agg(
        F.count("*").alias("group_orders"), F.sum("led").alias("group_work_orders")
    )
    return skew_safe_join(orders, group_sizes, "component").selectExpr(
        "node AS order_no", "component AS group_id", "group_orders", "group_work_orders"
    )
