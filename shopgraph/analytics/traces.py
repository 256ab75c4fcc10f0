"""Shop floor event traces per thread, and conformance checks against the designed process."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopgraph.functions.clock import seconds_between
from shopgraph.graph import design, links
from shopgraph.graph.catalog import (
    AT_SEGMENT,
    BY_AGENT,
    FOR_WORK_ORDER,
    IN_THREAD,
    PRODUCES,
    RECEIPT,
    RECORDED_IN,
    SEGMENT,
    SYSTEM,
    USES,
)
from shopgraph.graph.events import EVENT_COLUMNS
from shopgraph.graph.links import DESIGNED, SORTABLE_EVENT_SQL
from shopgraph.graph.model import Graph
from shopgraph.operators.frames import matching
from shopgraph.operators.skew import skew_safe_join, sparse_key_join
from shopgraph.sources.scratch import save


def build_timeline(graph: Graph, thread_id: str | None = None) -> DataFrame:
    """Return each thread's events numbered chronologically from 1, optionally filtered by ``thread_id``."""
    thread_events = graph.for_reuse(
        matching(graph.members(IN_THREAD), thread_id=thread_id)
    )
    numbered_events = links.order_thread_events(
        thread_events, graph.rough_event_count
    ).with_position("event_no")
    return numbered_events.select("thread_id", "event_no", *EVENT_COLUMNS)


def get_event_context(graph: Graph, event_id: str | None = None) -> DataFrame:
    """Enrich events with their agent, system, work order, segment and receipts, optionally filtered by ``event_id``.

    An event with multiple edge targets produces one row per combination.
    """
    events = graph.events_with(
        [BY_AGENT, RECORDED_IN, FOR_WORK_ORDER, AT_SEGMENT, PRODUCES, USES],
        event_id=event_id,
    )
    receipts = save(graph.described_nodes(RECEIPT).select("receipt_id", "status")).rows
    for role in ("produced", "used"):
        events = sparse_key_join(
            events,
            receipts.toDF(f"{role}_receipt_id", f"{role}_status"),
            f"{role}_receipt_id",
        )
    dimensions = [
        graph.agents().select("agent_id", "agent_role"),
        graph.described_nodes(SYSTEM).selectExpr("system_name", "type AS system_type"),
        graph.described_nodes(SEGMENT).selectExpr(
            "segment_id", "sequence AS segment_seq"
        ),
    ]
    for dimension in dimensions:
        events = skew_safe_join(events, dimension, dimension.columns[0], "left")
    return events.select(
        *EVENT_COLUMNS,
        *(
            "agent_id",
            "agent_role",
            "system_name",
            "system_type",
            "work_order_id",
            "segment_id",
            "segment_seq",
        ),
        *("produced_receipt_id", "produced_status", "used_receipt_id", "used_status"),
    )


def expected_next(graph: Graph, thread_id: str | None = None) -> DataFrame:
    """Return the event types that each thread's last event should trigger.

    ``actual_next`` is only set when that event has a successor in another thread.
    """
    last_events = graph.thread_ends(thread_id).join(
        design.get_expected_next_types(graph.rules()), "from_type"
    )
    return last_events.selectExpr(
        "thread_id",
        "from_type AS current_type",
        "expected_next",
        "to_type AS actual_next",
    )


def compute_transition_conformance(graph: Graph) -> DataFrame:
    """Count links by source and target event type, with their cause and their share of the source type's links.

    Rules that never fired are included with a count of 0.
    """
    rules = graph.rules()
    observed_links = graph.links().selectExpr(
        "from_type", "to_type", "1L AS link_count"
    )
    counts = (
        observed_links.unionByName(
            rules.selectExpr("from_type", "to_type", "0L AS link_count")
        )
        .groupBy("from_type", "to_type")
        .agg(F.sum("link_count").alias("link_count"))
    )
    share = F.try_divide(
        "link_count", F.sum("link_count").over(Window.partitionBy("from_type"))
    )
    return links.add_link_cause(counts, rules).select(
        "from_type", "to_type", "cause", "link_count", share.alias("share")
    )


def compute_thread_conformance(graph: Graph) -> DataFrame:
    """Compute each thread's time range and the fraction of its transitions that match a trigger rule."""
    transitions = links.add_link_cause(
        links.link_to_next_event(graph.members(IN_THREAD), graph.rough_event_count),
        graph.rules(),
    )
    thread_stats = transitions.groupBy("thread_id").agg(
        F.count("*").alias("event_count"),
        F.min("from_at").alias("first_at"),
        F.max("from_at").alias("last_at"),
        F.count_if(F.col("cause") == DESIGNED).alias("designed_links"),
    )
    return thread_stats.selectExpr(
        "*",
        "event_count - 1 - designed_links AS unspecified_links",
        "try_divide(designed_links, event_count - 1) AS conformance",
    )


def compute_thread_variants(graph: Graph) -> DataFrame:
    """Group threads into variants by the order in which their event types first occur.

    Each thread is pre-aggregated to one row per event type before ``collect_list``, so the array size is bounded
    regardless of thread length.
    """
    event_type_stats = (
        graph.members(IN_THREAD)
        .groupBy("thread_id", "event_type")
        .agg(
            F.expr(f"min({SORTABLE_EVENT_SQL}) AS debut"),
            F.count("*").alias("events"),
            F.max("occurred_at").alias("until"),
        )
    )
    thread_stats = event_type_stats.groupBy("thread_id").agg(
        F.expr(
            "array_join(sort_array(collect_list(debut)).event_type, '>') AS variant"
        ),
        F.sum("events").alias("events"),
        seconds_between("min(debut.occurred_at)", "max(until)").alias("seconds"),
    )
    return thread_stats.groupBy("variant").agg(
        F.count("*").alias("thread_count"),
        F.sum("events").alias("event_count"),
        F.avg("seconds").alias("mean_seconds"),
    )
