"""Entry points that run each analytics report on a data directory.

``data_dir`` contains the raw tables. Reports that only need the graph also accept the directory of a stored graph,
which avoids deriving it again. The others need rows that the graph does not store, and fail if their source tables
are missing.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from shopgraph.analytics import (
    bills,
    estimates,
    flow,
    orders,
    production,
    scheduling,
    traces,
)
from shopgraph.graph.model import DerivedGraph, open_graph
from shopgraph.sources.inputs import Inputs

# Default reference time for "recent" and "overdue". It is fixed so that reports are reproducible.
AS_OF = datetime(2026, 1, 1)

_ORDER_TABLES = ("salesorder", "kanban_produceinstruction")


def thread_timeline(
    spark: SparkSession, data_dir: str, thread_id: str | None = None
) -> DataFrame:
    """List each thread's events in chronological order, optionally filtered by thread ID."""
    return traces.build_timeline(open_graph(spark, data_dir), thread_id)


def event_context(
    spark: SparkSession, data_dir: str, event_id: str | None = None
) -> DataFrame:
    """List events with their agent, system, work order, segment and receipts, optionally filtered by event ID."""
    return traces.get_event_context(open_graph(spark, data_dir), event_id)


def expected_next(
    spark: SparkSession, data_dir: str, thread_id: str | None = None
) -> DataFrame:
    """List the event types that each thread's last event should trigger, optionally filtered by thread ID."""
    return traces.expected_next(open_graph(spark, data_dir), thread_id)


def transition_conformance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count event transitions and check them against the designed process, including rules that never fired."""
    return traces.compute_transition_conformance(open_graph(spark, data_dir))


def thread_conformance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each thread by the fraction of its transitions that conform to the designed process."""
    return traces.compute_thread_conformance(open_graph(spark, data_dir))


def thread_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the observed process variants with their frequency and mean duration."""
    return traces.compute_thread_variants(open_graph(spark, data_dir))


def segment_cycle_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cycle times per product segment, from check-in to check-out."""
    return flow.compute_segment_cycle_times(open_graph(spark, data_dir))


def segment_queue_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute work order queue times per product segment to identify bottlenecks."""
    return flow.compute_segment_queue_times(open_graph(spark, data_dir))


def work_in_progress_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the work orders opened, closed and still in progress on each day."""
    return flow.compute_daily_wip(open_graph(spark, data_dir))


def routing_order_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find segments that were started out of routing sequence."""
    return flow.find_routing_order_violations(open_graph(spark, data_dir))


def routing_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find skipped and off-routing operations in completed work orders."""
    return flow.compute_routing_completeness(open_graph(spark, data_dir))


def outsourced_receipt_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether the goods on each outsourced receipt reached the warehouse, and how long they took."""
    return flow.compute_outsourced_receipt_status(open_graph(spark, data_dir))


def order_reported_qty(
    spark: SparkSession, data_dir: str, order_no: str | None = None
) -> DataFrame:
    """Sum reported production by sales order and work order, optionally filtered by order number."""
    return production.compute_order_reported_qty(open_graph(spark, data_dir), order_no)


def stale_steps(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    days: int = 7,
    limit: int = 50,
) -> DataFrame:
    """List up to ``limit`` production steps with no recent report, along with the total count of such steps."""
    return production.stale_steps(open_graph(spark, data_dir), as_of, days, limit)


def work_center_output(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Rank work centers by reported quantity, and include the quantity for the last seven days."""
    return production.compute_work_center_output(open_graph(spark, data_dir), as_of)


def work_center_rolling_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each work center's daily reported quantity and its rolling seven-day total."""
    return production.compute_work_center_rolling_output(open_graph(spark, data_dir))


def process_scrap_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report good quantity, scrap and scrap rate per process and month."""
    return production.compute_monthly_process_scrap(open_graph(spark, data_dir))


def operator_output_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each operator's output, scrap and reported hours per month."""
    return production.compute_monthly_operator_output(open_graph(spark, data_dir))


def cycle_time_against_standard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the actual seconds per piece at each segment with the recorded and standard cycle times."""
    return production.compare_cycle_time_to_standard(open_graph(spark, data_dir))


def part_routing_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each part's current routing with its segments, processes and standard times."""
    return production.build_part_routing_sheet(open_graph(spark, data_dir))


def reported_qty_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile quantities between production reports and check-out events."""
    return production.reconcile_reported_qty(open_graph(spark, data_dir))


def work_center_planned_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each work center's planned hours per calendar day."""
    return scheduling.compute_planned_load(open_graph(spark, data_dir))


def schedule_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find double bookings: steps whose planned intervals overlap at the same work center."""
    return scheduling.find_overlapping_bookings(open_graph(spark, data_dir))


def schedule_adherence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the steps in each operations schedule that were reported by their planned end time."""
    return scheduling.compute_schedule_adherence(open_graph(spark, data_dir))


def order_item_fulfilment(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Classify each order line as unplanned, open, overdue, on time or late."""
    tables = Inputs.from_folder(spark, data_dir, *_ORDER_TABLES, "shop_events")
    instructions = tables["kanban_produceinstruction"]
    return orders.compute_item_fulfilment(
        DerivedGraph(tables), tables["salesorder"], instructions, as_of.date()
    )


def lot_to_customer_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each warehouse lot to the orders and customers that a recall would affect."""
    tables = Inputs.from_folder(spark, data_dir, *_ORDER_TABLES, "shop_events")
    return orders.lot_to_customer_trace(
        DerivedGraph(tables), tables["salesorder"], tables["kanban_produceinstruction"]
    )


def work_order_status_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find work orders whose status differs between the planning database and the shop floor."""
    tables = Inputs.from_folder(
        spark, data_dir, "kanban_produceinstruction", "shop_events"
    )
    return orders.find_status_mismatches(
        DerivedGraph(tables), tables["kanban_produceinstruction"]
    )


def linked_order_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group sales orders that share work orders, to show which orders a single delay could affect."""
    tables = Inputs.from_folder(spark, data_dir, *_ORDER_TABLES)
    return orders.find_linked_order_groups(
        tables["salesorder"], tables["kanban_produceinstruction"]
    )


def bom_explosion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode every bill of materials (BOM) through all levels, with quantities per finished product."""
    return bills.explode_bom(Inputs.from_folder(spark, data_dir, "bom")["bom"])


def bom_unrooted_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find BOM rows that are unreachable from any product because of a missing parent or a cycle."""
    return bills.find_unrooted_positions(
        Inputs.from_folder(spark, data_dir, "bom")["bom"]
    )


def bom_where_used(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the assemblies and products that contain each part at any BOM level."""
    return bills.compute_where_used(Inputs.from_folder(spark, data_dir, "bom")["bom"])


def bom_low_level_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each part's low-level code: the deepest BOM level at which any product uses it."""
    return bills.compute_low_level_codes(
        Inputs.from_folder(spark, data_dir, "bom")["bom"]
    )


def material_requirements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute gross monthly requirements for leaf-level materials from sales orders."""
    tables = Inputs.from_folder(spark, data_dir, "bom", "salesorder")
    return bills.compute_material_requirements(tables["bom"], tables["salesorder"])


def similar_boms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products and assemblies that share at least 70% of their direct components."""
    return bills.find_similar_boms(Inputs.from_folder(spark, data_dir, "bom")["bom"])


def approx_active_threads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of active threads and work orders per day, per month and overall."""
    return estimates.estimate_active_threads(open_graph(spark, data_dir))


def approx_transition_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate wait time quantiles between consecutive event types to identify bottlenecks."""
    return estimates.estimate_transition_quantiles(open_graph(spark, data_dir))


def approx_busiest_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: threads, work orders, segments and agents that each account for at least 1% of events."""
    return estimates.find_heavy_hitters(open_graph(spark, data_dir))
