"""Streams that summarise activity: hourly output, agents' sessions, and outsourced goods reaching the warehouse."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopgraph.functions.clock import (
    SECONDS_PER_HOUR,
    period_index,
    seconds_between,
    shift_timestamp,
    utc_hour,
)
from shopgraph.functions.json_objects import json_members, get_last_member
from shopgraph.functions.parsing import to_number
from shopgraph.graph.events import accepted_rows
from shopgraph.operators import upsert
from shopgraph.operators.skew import grid_join, prefilter_by_keys
from shopgraph.operators.upsert import CHANGE_COLUMN, DELETE, INSERT, UPDATE
from shopgraph.sources.store import Table, Transaction
from shopgraph.streaming.runner import StreamJob

_HOURLY_KEY_COLUMNS = {
    "hour_start": "timestamp",
    "source_system": "string",
    "event_type": "string",
}
COUNTED_EVENTS = Table(
    "counted_events",
    {"event_id": "string", **_HOURLY_KEY_COLUMNS, "report_qty": "double"},
    key=["event_id"],
)
HOURLY_OUTPUT = Table(
    "hourly_output",
    {**_HOURLY_KEY_COLUMNS, "event_count": "bigint", "report_qty": "double"},
    key=list(_HOURLY_KEY_COLUMNS),
)

_ACTIVITY_COLUMNS = {
    "occurred_at": "timestamp",
    "agent_id": "string",
    "event_id": "string",
}
ACTIVITIES = Table("agent_activities", _ACTIVITY_COLUMNS, key=list(_ACTIVITY_COLUMNS))
SESSIONS = Table(
    "agent_sessions",
    {
        "agent_id": "string",
        "session_start": "timestamp",
        "session_end": "timestamp",
        "activity_count": "bigint",
    },
    key=["agent_id", "session_start"],
)

_MOVEMENT_COLUMNS = {
    "occurred_at": "timestamp",
    "receipt_id": "string",
    "is_issue": "boolean",
    "event_id": "string",
}
_MATCH_COLUMNS = {
    "receipt_id": "string",
    "issue_event_id": "string",
    "issued_at": "timestamp",
    "arrival_event_id": "string",
    "arrived_at": "timestamp",
}
RECEIPT_MOVEMENTS = Table(
    "receipt_moves",
    _MOVEMENT_COLUMNS,
    key=list(_MOVEMENT_COLUMNS),
    sorted_by=["occurred_at"],
)
RECEIPT_MATCHES = Table(
    "receipt_matches",
    {**_MATCH_COLUMNS, "lead_hours": "double"},
    key=list(_MATCH_COLUMNS),
)


def hourly_output() -> StreamJob:
    """Count events and sum quantities per hour, system and type, using the first accepted row for each event ID."""

    def prepare(raw: DataFrame) -> DataFrame:
        events = accepted_rows(raw).withColumn(
            "quantity", get_last_member(json_members("attrs"), "reportQty")["value"]
        )
        return events.select(
            "row_no",
            "event_id",
            utc_hour("occurred_at").alias("hour_start"),
            F.col("system_name").alias("source_system"),
            "event_type",
            to_number("quantity").alias("report_qty"),
        )

    def process_batch(txn: Transaction, events: DataFrame) -> None:
        deduplicated = upsert.fold(
            events,
            ["event_id"],
            dict.fromkeys([*_HOURLY_KEY_COLUMNS, "report_qty"], upsert.FIRST_ROW),
        )
        txn.merge(COUNTED_EVENTS, deduplicated)
        increments = (
            txn.changes(COUNTED_EVENTS)
            .groupBy(*_HOURLY_KEY_COLUMNS)
            .agg(
                F.count("*").alias("event_count"),
                F.expr("coalesce(sum(report_qty), 0) AS report_qty"),
            )
        )
        txn.merge(
            HOURLY_OUTPUT,
            increments,
            {"event_count": upsert.SUM, "report_qty": upsert.SUM},
        )

    return StreamJob("shop_events", process_batch, prepare)


def agent_sessions(gap: timedelta = timedelta(minutes=60)) -> StreamJob:
    """Sessionize each agent's activities, ending a session after at least ``gap`` of inactivity.

    Activities are stored only for deduplication. New ones are merged into the stored sessions' boundaries and counts.
    """

    def prepare(raw: DataFrame) -> DataFrame:
        return accepted_rows(raw).select(*_ACTIVITY_COLUMNS).dropna()

    def process_batch(txn: Transaction, activities: DataFrame) -> None:
        txn.merge(ACTIVITIES, activities.distinct())
        # Activities in the same gap-sized time bucket always share a session. Pre-aggregating to one interval per
        # bucket bounds an agent's row count by the time range, regardless of event volume.
        intervals = (
            txn.changes(ACTIVITIES)
            .groupBy("agent_id", period_index("occurred_at", gap).alias("period"))
            .agg(
                F.min("occurred_at").alias("session_start"),
                F.max("occurred_at").alias("session_end"),
                F.count("*").alias("activity_count"),
            )
        )
        new_intervals = txn.scratch.save(intervals.drop("period"))
        cutoffs = txn.scratch.save(
            new_intervals.rows.groupBy("agent_id").agg(
                shift_timestamp("min(session_start)", -gap).alias("reach")
            )
        )
        stored_sessions = prefilter_by_keys(
            txn.read(SESSIONS), cutoffs.rows, ["agent_id"], cutoffs.row_count
        )
        affected_sessions = (
            stored_sessions.join(cutoffs.rows, "agent_id")
            .filter("session_end > reach")
            .drop("reach")
        )
        combined = affected_sessions.withColumn("is_stored", F.lit(True)).unionByName(
            new_intervals.rows.withColumn("is_stored", F.lit(False))
        )
        txn.write(SESSIONS, _compute_session_changes(combined, gap))

    return StreamJob("shop_events", process_batch, prepare)


def _compute_session_changes(intervals: DataFrame, gap: timedelta) -> DataFrame:
    """Merge stored and new intervals less than ``gap`` apart into sessions.

    Each session's first interval is upserted with the session's totals, and its other stored intervals are deleted.
    """
    agent_window = Window.partitionBy("agent_id").orderBy(
        "session_start", F.desc("is_stored")
    )
    previous_expiry = F.max(shift_timestamp("session_end", gap)).over(
        agent_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    session_window = Window.partitionBy("agent_id", "session_no")
    change_type_sql = f"""CASE
        WHEN NOT is_first THEN IF(is_stored, '{DELETE}', NULL)
        WHEN NOT is_stored THEN '{INSERT}'
        WHEN span_count > 1 THEN '{UPDATE}'
    END"""
    return (
        intervals.withColumn(
            "is_first",
            F.coalesce(F.col("session_start") >= previous_expiry, F.lit(True)),
        )
        .withColumn("session_no", F.count_if("is_first").over(agent_window))
        .select(
            "agent_id",
            "session_start",
            "is_first",
            "is_stored",
            F.max("session_end").over(session_window).alias("session_end"),
            F.sum("activity_count").over(session_window).alias("activity_count"),
            F.count("*").over(session_window).alias("span_count"),
        )
        .withColumn(CHANGE_COLUMN, F.expr(change_type_sql))
    )


def receipt_matching(within: timedelta = timedelta(hours=72)) -> StreamJob:
    """Match each receipt's issue events to its arrivals up to ``within`` later, regardless of ingestion order."""

    def prepare(raw: DataFrame) -> DataFrame:
        movements = accepted_rows(raw).selectExpr(
            "coalesce(produced_receipt_id, used_receipt_id) AS receipt_id",
            "produced_receipt_id IS NOT NULL AS is_issue",
            "event_id",
            "occurred_at",
        )
        return movements.filter("receipt_id IS NOT NULL")

    def process_batch(txn: Transaction, movements: DataFrame) -> None:
        event_micros = F.unix_micros("occurred_at")
        batch = txn.scratch.save(
            movements.distinct(), oldest=F.min(event_micros), newest=F.max(event_micros)
        )
        txn.expect_batch(batch.row_count)
        txn.merge(RECEIPT_MOVEMENTS, batch.rows)
        if not txn.added_rows(RECEIPT_MOVEMENTS):
            return
        new_movements = txn.changes(RECEIPT_MOVEMENTS).drop(CHANGE_COLUMN)
        window_micros = within // timedelta(microseconds=1)
        time_bounds = (
            batch.measures["oldest"] - window_micros,
            batch.measures["newest"] + window_micros,
        )
        time_filter = F.col("occurred_at").between(
            *[F.timestamp_micros(F.lit(bound)) for bound in time_bounds]
        )
        stored_movements = prefilter_by_keys(
            txn.base.read(RECEIPT_MOVEMENTS, keys_where=time_filter),
            new_movements,
            ["receipt_id"],
            batch.row_count,
        )
        combined = new_movements.withColumn("is_new", F.lit(True)).unionByName(
            stored_movements.withColumn("is_new", F.lit(False))
        )
        txn.append(
            RECEIPT_MATCHES, _find_new_matches(txn.scratch.save(combined).rows, within)
        )

    return StreamJob("shop_events", process_batch, prepare)


def _find_new_matches(movements: DataFrame, within: timedelta) -> DataFrame:
    """Return matches with at least one new row, so each is written only once, by the batch that completes it.

    The join key includes a time bucket of length ``within``, so that rows far apart in time are never compared.
    """
    time_bucket = period_index("occurred_at", within)
    issues = movements.filter("is_issue").withColumn(
        "period", F.explode(F.array(time_bucket, time_bucket + 1))
    )
    issues = issues.withColumn(
        "is_new", F.expr("explode(IF(is_new, array(true, false), array(true)))")
    )
    arrivals = movements.filter("NOT is_issue").withColumn("period", time_bucket)
    join_keys = ["receipt_id", "period", "is_new"]
    candidate_pairs = grid_join(
        issues.selectExpr(
            *join_keys, "event_id AS issue_event_id", "occurred_at AS issued_at"
        ),
        arrivals.selectExpr(
            *join_keys, "event_id AS arrival_event_id", "occurred_at AS arrived_at"
        ),
        join_keys,
    )
    matches = candidate_pairs.filter(
        F.col("arrived_at").between(
            F.col("issued_at"), shift_timestamp("issued_at", within)
        )
    )
    return matches.withColumn(
        "lead_hours", seconds_between("issued_at", "arrived_at") / SECONDS_PER_HOUR
    )
