"""Production flow metrics derived from shop-floor events: durations, work in progress (WIP) and outsourced goods."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopgraph.functions.clock import SECONDS_PER_HOUR, seconds_between, utc_day
from shopgraph.graph.catalog import (
    AT_SEGMENT,
    CHECK_IN,
    CHECK_OUT,
    COMPLETE_WORK_ORDER,
    CREATES_WORK_ORDER,
    FOR_WORK_ORDER,
    HAS_ROUTING,
    HAS_SEGMENT,
    PART,
    PRODUCES,
    RECEIPT,
    REQUIRED_PART,
    ROUTING,
    SEGMENT,
    USES,
    EventRelation,
)
from shopgraph.graph.model import Graph
from shopgraph.operators.frames import matching
from shopgraph.operators.ordered import OrderedGroups
from shopgraph.operators.skew import skew_safe_join, grid_join
from shopgraph.sources.scratch import save


def get_operation_runs(graph: Graph) -> DataFrame:
    """Return the direct links from a check-in to a check-out, with their duration in ``seconds``."""
    is_run = (F.col("from_type") == CHECK_IN) & (F.col("to_type") == CHECK_OUT)
    return (
        graph.links()
        .filter(is_run)
        .withColumn("seconds", seconds_between("from_at", "to_at"))
    )


def compute_work_order_progress(graph: Graph) -> DataFrame:
    """Compute ``first_event_at``, ``last_event_at`` and ``completed_at`` (null if open) per work order with events."""
    return (
        graph.members(FOR_WORK_ORDER)
        .groupBy("work_order_id")
        .agg(
            F.min("occurred_at").alias("first_event_at"),
            F.max("occurred_at").alias("last_event_at"),
            F.expr(
                f"min(occurred_at) FILTER (WHERE event_type = '{COMPLETE_WORK_ORDER}') AS completed_at"
            ),
        )
    )


def compute_segment_cycle_times(graph: Graph) -> DataFrame:
    """Compute run duration statistics per check-out segment. The median and p90 are exact nearest-rank percentiles."""
    segments = graph.event_targets(AT_SEGMENT).withColumnRenamed(
        "event_id", "dst_event_id"
    )
    duration_counts = save(
        skew_safe_join(get_operation_runs(graph), segments, "dst_event_id")
        .groupBy("segment_id", "seconds")
        .count()
    )
    cumulative_counts = OrderedGroups(
        duration_counts.rows, "segment_id", ["seconds"], duration_counts.row_count
    ).with_sums_before(shorter=F.col("count"))
    totals = duration_counts.rows.groupBy("segment_id").agg(
        F.sum("count").alias("run_count")
    )
    return (
        skew_safe_join(cumulative_counts, totals, "segment_id")
        .groupBy("segment_id", "run_count")
        .agg(
            F.expr("sum(seconds * count) / run_count AS mean_seconds"),
            F.expr(
                "max(seconds) FILTER (WHERE 2 * shorter < run_count) AS median_seconds"
            ),
            F.expr(
                "max(seconds) FILTER (WHERE 10 * shorter < 9 * run_count) AS p90_seconds"
            ),
            F.max("seconds").alias("max_seconds"),
        )
    )


def compute_daily_wip(graph: Graph) -> DataFrame:
    """Count the work orders opened, closed and still open on each day, including days with no activity."""
    wip_changes = (
        compute_work_order_progress(graph)
        .select(
            utc_day("first_event_at").alias("opened_on"),
            utc_day("completed_at").alias("closed_on"),
        )
        .selectExpr(
            "stack(2, opened_on, 1, 0, closed_on, 0, 1) AS (busy_day, opened, closed)"
        )
        .filter("busy_day IS NOT NULL")
    )
    daily_counts = wip_changes.groupBy("busy_day").agg(
        F.sum("opened").alias("opened"), F.sum("closed").alias("closed")
    )
    # An unpartitioned window is safe here: the input has one row per day, regardless of the number of work orders.
    day_window = Window.orderBy("busy_day")
    return (
        daily_counts.withColumn(
            "open_at_end", F.sum(F.expr("opened - closed")).over(day_window)
        )
        .withColumn(
            "quiet_until",
            F.coalesce(F.lead("busy_day").over(day_window) - 1, "busy_day"),
        )
        .withColumn("work_day", F.expr("explode(sequence(busy_day, quiet_until))"))
        .selectExpr(
            "work_day",
            "IF(work_day = busy_day, opened, 0) AS opened",
            "IF(work_day = busy_day, closed, 0) AS closed",
            "open_at_end",
        )
    )


def find_routing_order_violations(graph: Graph) -> DataFrame:
    """Find segments that a work order started strictly after a segment that comes later in its routing."""
    check_ins = graph.events_with(
        [FOR_WORK_ORDER, AT_SEGMENT], event_type=CHECK_IN
    ).dropna()
    starts = check_ins.groupBy("work_order_id", "segment_id").agg(
        F.min("occurred_at").alias("started_at")
    )
    sequences = (
        graph.described_nodes(SEGMENT)
        .selectExpr("segment_id", "sequence AS seq")
        .dropna()
    )
    starts = save(skew_safe_join(starts, sequences, "segment_id"))
    # Break ties on start time by ascending sequence, so simultaneous starts never count as a violation.
    ordered_starts = OrderedGroups(
        starts.rows,
        "work_order_id",
        ["started_at", "seq", "segment_id"],
        starts.row_count,
    )
    return (
        ordered_starts.with_maxima_before(highest_earlier_seq=F.col("seq"))
        .filter("highest_earlier_seq > seq")
        .select(
            "work_order_id", "segment_id", "seq", "started_at", "highest_earlier_seq"
        )
    )


def compute_segment_queue_times(graph: Graph) -> DataFrame:
    """Compute queue time per segment, from a work order's last event at the previous segment to its first at this one.

    Segments are ordered by the work order's arrival time. If it arrives before its last event at the previous segment,
    the handover is counted as overlapped and excluded from the wait statistics.
    """
    visits = (
        graph.events_with([FOR_WORK_ORDER, AT_SEGMENT])
        .dropna()
        .groupBy("work_order_id", "segment_id")
    )
    visits = save(
        visits.agg(
            F.min("occurred_at").alias("reached_at"),
            F.max("occurred_at").alias("left_at"),
        )
    )
    handovers = OrderedGroups(
        visits.rows, "work_order_id", ["reached_at", "segment_id"], visits.row_count
    ).with_next(next_segment_id="segment_id", next_reached_at="reached_at")
    return (
        handovers.filter("next_segment_id IS NOT NULL")
        .withColumn(
            "hours", seconds_between("left_at", "next_reached_at") / SECONDS_PER_HOUR
        )
        .groupBy(F.col("next_segment_id").alias("segment_id"))
        .agg(
            F.count("*").alias("handovers"),
            F.expr("count_if(hours < 0) AS overlapped"),
            F.expr("avg(hours) FILTER (WHERE hours >= 0) AS mean_wait_hours"),
            F.expr("max(hours) FILTER (WHERE hours >= 0) AS max_wait_hours"),
        )
    )


def compute_outsourced_receipt_status(graph: Graph) -> DataFrame:
    """Return each outsourced goods receipt with its first issue, first warehouse arrival, state and lead time."""
    receipt_times = (
        graph.event_edges(PRODUCES, USES)
        .groupBy(F.col("target_id").alias("receipt_id"))
        .agg(
            F.expr(
                f"min(occurred_at) FILTER (WHERE rel_type = '{PRODUCES.type}') AS produced_at"
            ),
            F.expr(
                f"min(occurred_at) FILTER (WHERE rel_type = '{USES.type}') AS used_at"
            ),
        )
    )
    state_expr = """CASE
        WHEN produced_at IS NULL AND used_at IS NULL THEN 'no_events'
        WHEN used_at IS NULL THEN 'awaiting_warehouse'
        WHEN produced_at IS NULL THEN 'never_issued'
        WHEN used_at < produced_at THEN 'used_early'
        ELSE 'matched'
    END"""
    return (
        graph.described_nodes(RECEIPT)
        .join(receipt_times, "receipt_id", "full")
        .selectExpr(
            "receipt_id",
            "vendorId AS vendor_id",
            "produced_at",
            "used_at",
            f"{state_expr} AS receipt_state",
        )
        .withColumn(
            "lead_hours", seconds_between("produced_at", "used_at") / SECONDS_PER_HOUR
        )
    )


def compute_routing_completeness(graph: Graph) -> DataFrame:
    """Compare each completed work order with its part's current routing, listing skipped and off-routing segments.

    If there are several current routings, use the one with the most worked segments, breaking ties by lowest id.
    """
    is_closing_event = F.col("event_type").isin(CHECK_OUT, COMPLETE_WORK_ORDER)
    closing_edges = save(
        graph.event_edges(FOR_WORK_ORDER, AT_SEGMENT).filter(is_closing_event)
    ).rows

    def select_targets(relation: EventRelation, event_type: str) -> DataFrame:
        matched_edges = matching(
            closing_edges, rel_type=relation.type, event_type=event_type
        )
        return matched_edges.selectExpr("event_id", f"target_id AS {relation.column}")

    completed = (
        select_targets(FOR_WORK_ORDER, COMPLETE_WORK_ORDER)
        .select("work_order_id")
        .distinct()
    )
    check_outs = skew_safe_join(
        select_targets(FOR_WORK_ORDER, CHECK_OUT),
        completed,
        "work_order_id",
        "left_semi",
    )
    worked_segments = save(
        grid_join(check_outs, select_targets(AT_SEGMENT, CHECK_OUT), ["event_id"])
        .drop("event_id")
        .distinct()
    ).rows

    parts = (
        graph.follow(completed, CREATES_WORK_ORDER, REQUIRED_PART)
        .select("work_order_id", "part_id")
        .distinct()
    )
    current_routings = (
        graph.described_nodes(ROUTING)
        .filter("isCurrentRouting = 'Y'")
        .select("routing_id")
    )
    part_routings = skew_safe_join(
        graph.edges(HAS_ROUTING, known=[PART, ROUTING]),
        current_routings,
        "routing_id",
        "left_semi",
    )
    candidate_routings = (
        skew_safe_join(parts, part_routings, "part_id").drop("part_id").distinct()
    )
    candidate_segments = graph.follow(candidate_routings, HAS_SEGMENT, optional=True)
    worked_flags = worked_segments.withColumn("is_worked", F.lit(True))
    flagged_segments = save(
        candidate_segments.join(worked_flags, ["work_order_id", "segment_id"], "left")
    ).rows

    routing_scores = flagged_segments.groupBy("work_order_id", "routing_id").agg(
        F.count("is_worked").alias("hits")
    )
    best_routings = routing_scores.groupBy("work_order_id").agg(
        F.expr("min(struct(-hits, routing_id)).routing_id AS routing_id")
    )
    expected_segments = flagged_segments.join(
        best_routings, ["work_order_id", "routing_id"], "left_semi"
    )
    off_routing = worked_segments.join(
        expected_segments, ["work_order_id", "segment_id"], "left_anti"
    )
    off_routing = skew_safe_join(
        off_routing, best_routings, "work_order_id", "left_semi"
    )

    def collect_segment_ids(df: DataFrame, output_col: str) -> DataFrame:
        return df.groupBy("work_order_id").agg(
            F.sort_array(F.collect_list("segment_id")).alias(output_col)
        )

    worked_counts = worked_segments.groupBy("work_order_id").agg(
        F.count("*").alias("worked_count")
    )
    for detail in (
        worked_counts,
        best_routings,
        collect_segment_ids(expected_segments.filter("is_worked IS NULL"), "skipped"),
        collect_segment_ids(off_routing, "off_routing"),
    ):
        completed = completed.join(detail, "work_order_id", "left")
    array_exprs = [
        f"IF(routing_id IS NULL, NULL, coalesce({column}, array())) AS {column}"
        for column in ("skipped", "off_routing")
    ]
    return completed.selectExpr(
        "work_order_id",
        "coalesce(worked_count, 0) AS worked_count",
        "routing_id",
        *array_exprs,
    )
