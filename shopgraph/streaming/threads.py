"""Streaming jobs that maintain thread links, the latest event per thread, and alerts for missing check-outs.

Each job tracks processed events and thread memberships in its own state tables and processes only the rows that a
batch adds to them. It can therefore share a store with a graph or with other jobs. The tables are sorted by lookup
key, so a small batch reads only the pages for its own events and threads instead of scanning the full history.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopgraph.functions.clock import period_index, shift_timestamp
from shopgraph.graph import design, events, links, merging, tables
from shopgraph.graph.catalog import CHECK_IN, CHECK_OUT, IN_THREAD
from shopgraph.graph.links import SORTABLE_EVENT_SQL
from shopgraph.graph.merging import ThreadChanges
from shopgraph.operators import upsert
from shopgraph.operators.frames import union_all
from shopgraph.operators.skew import skew_safe_join
from shopgraph.operators.upsert import (
    CHANGE_COLUMN,
    DELETE,
    INSERT,
    UPDATE,
    MergePolicy,
)
from shopgraph.session import run_concurrently
from shopgraph.sources.store import Table, Transaction
from shopgraph.streaming.runner import StreamJob

THREAD_LINKS = Table(
    "thread_links",
    dict.fromkeys(["thread_id", "src_event_id", "dst_event_id", "cause"], "string"),
    key=["src_event_id", "thread_id"],
)
THREAD_BOARD = Table(
    "thread_board",
    {
        "thread_id": "string",
        "event_count": "bigint",
        "last_event_id": "string",
        "last_type": "string",
        "last_at": "timestamp",
        "expected_next": "array<string>",
    },
    key=["thread_id"],
    sorted_by=["thread_id"],
)
# Check-ins with no matching check-out yet. Rows with is_overdue set are the active alerts.
OPEN_CHECK_INS = Table(
    "open_check_ins",
    {
        "thread_id": "string",
        "event_id": "string",
        "checked_in_at": "timestamp",
        "deadline": "timestamp",
        "is_overdue": "boolean",
    },
    key=["thread_id", "event_id"],
    sorted_by=["is_overdue", "thread_id"],
)

CHECK_OUT_TIMEOUT = timedelta(hours=8)
# Store key for the event-time high-water mark, in microseconds. Deadlines expire based only on this value.
EVENT_CLOCK = "event_clock"

_LATEST_EVENT_POLICY = MergePolicy(
    upsert.LAST_ROW.fold,
    "IF((new.last_at, new.last_event_id) > (stored.last_at, stored.last_event_id), new.{column}, stored.{column})",
    upsert.LAST_ROW.alone,
)


ThreadUpdater = Callable[[ThreadChanges], None]


def build_thread_job(**updaters: ThreadUpdater) -> StreamJob:
    """Build a job that records each batch's new events and thread memberships, then runs the named updaters."""
    owner = "_and_".join(sorted(updaters))
    events_table = replace(tables.EVENTS, name=f"{owner}_events")
    members_table = replace(
        tables.EVENT_EDGES,
        name=f"{owner}_members",
        key=["target_id", "event_id"],
        split_by=None,
    )

    def prepare_batch(raw_df: DataFrame) -> DataFrame:
        return events.accepted_rows(raw_df).select("row_no", *events.REQUIRED_FIELDS)

    def apply_batch(txn: Transaction, accepted_df: DataFrame) -> None:
        for name in updaters:
            if txn.marks.setdefault(f"owner:{name}", owner) != owner:
                raise ValueError(
                    f"In this store, {name} belongs to the job for {txn.marks[f'owner:{name}']}"
                )
        batch = txn.scratch.save(accepted_df)
        txn.expect_batch(batch.row_count)
        merging.merge_events_and_edges(
            txn, batch, [IN_THREAD], events_table, members_table
        )
        run_concurrently(
            txn.spark,
            *[
                partial(updater, ThreadChanges(txn, members_table))
                for updater in updaters.values()
            ],
        )

    return StreamJob("shop_events", apply_batch, prepare_batch)


def build_combined_thread_job(rules: DataFrame) -> StreamJob:
    """Build a single job that maintains the thread links, thread board and alerts."""
    return build_thread_job(
        links=partial(relink, rules=rules),
        board=partial(update_board, rules=rules),
        alerts=update_alerts,
    )


def relink(threads: ThreadChanges, rules: DataFrame) -> None:
    """Link each new event to its successor and repoint its predecessor's link to it. No other links are written."""
    txn, tails = threads.txn, threads.reopened_tails()
    changed_df = links.thread_links(
        tails.rows, tails.row_count, leads_to_new="is_new"
    ).filter("is_new OR leads_to_new")
    change_type = F.when(F.col("is_new"), INSERT).otherwise(UPDATE)
    txn.write(
        THREAD_LINKS,
        links.add_link_cause(changed_df, rules).withColumn(CHANGE_COLUMN, change_type),
    )


def update_board(threads: ThreadChanges, rules: DataFrame) -> None:
    """Upsert the event count, latest event and expected next event types for each thread with new events."""
    txn = threads.txn
    updates_df = (
        threads.arrivals()
        .groupBy("thread_id")
        .agg(
            F.count("*").alias("event_count"),
            F.expr(f"max({SORTABLE_EVENT_SQL}) AS latest"),
        )
        .selectExpr("thread_id", "event_count", "latest.*")
        .withColumnsRenamed(
            {
                "occurred_at": "last_at",
                "event_id": "last_event_id",
                "event_type": "last_type",
            }
        )
    )
    policies = {
        "event_count": upsert.SUM,
        **dict.fromkeys(
            ["last_event_id", "last_type", "last_at"], _LATEST_EVENT_POLICY
        ),
    }
    next_types_df = design.get_expected_next_types(rules).withColumnRenamed(
        "from_type", "last_type"
    )
    changes_df = txn.compare(THREAD_BOARD, updates_df, policies).join(
        next_types_df, "last_type", "left"
    )
    txn.write(
        THREAD_BOARD,
        changes_df.withColumn("expected_next", F.coalesce("expected_next", F.array())),
    )


def update_alerts(
    threads: ThreadChanges, within: timedelta = CHECK_OUT_TIMEOUT
) -> None:
    """Insert new open check-ins, delete those with a matching check-out, and flag those past their deadline."""
    txn = threads.txn
    new_events_df = threads.arrivals()
    min_micros, max_micros = new_events_df.agg(
        F.min(F.unix_micros("occurred_at")), F.max(F.unix_micros("occurred_at"))
    ).first()
    if max_micros is None:
        return
    txn.marks[EVENT_CLOCK] = max(max_micros, txn.marks.get(EVENT_CLOCK, max_micros))

    new_check_ins_df = new_events_df.filter(F.col("event_type") == CHECK_IN).select(
        "thread_id",
        "event_id",
        F.col("occurred_at").alias("checked_in_at"),
        shift_timestamp("occurred_at", within).alias("deadline"),
    )
    # An active alert can only change if its thread has new events.
    alerts_df = threads.earlier_rows(OPEN_CHECK_INS).filter("is_overdue")
    check_ins_df = union_all(
        [alerts_df, txn.read(OPEN_CHECK_INS).filter("NOT is_overdue"), new_check_ins_df]
    )
    # Check-outs from earlier batches can only match new check-ins, so read only the time range those could match.
    time_range = [
        F.timestamp_micros(F.lit(bound))
        for bound in (min_micros, max_micros + within // timedelta(microseconds=1))
    ]
    prior_events_df = threads.earlier_members().filter(
        F.col("occurred_at").between(*time_range)
    )
    check_outs_df = prior_events_df.unionByName(new_events_df).filter(
        F.col("event_type") == CHECK_OUT
    )

    change_type_sql = f"""CASE
        WHEN is_answered THEN IF(was_overdue IS NULL, NULL, '{DELETE}')
        WHEN was_overdue IS NULL THEN '{INSERT}'
        WHEN is_overdue AND NOT was_overdue THEN '{UPDATE}'
    END"""
    changes_df = (
        _with_check_out_flag(check_ins_df, check_outs_df, within)
        .withColumnRenamed("is_overdue", "was_overdue")
        .withColumn("is_overdue", F.unix_micros("deadline") < txn.marks[EVENT_CLOCK])
        .withColumn(CHANGE_COLUMN, F.expr(change_type_sql))
    )
    txn.write(OPEN_CHECK_INS, changes_df)


def _with_check_out_flag(
    check_ins_df: DataFrame, check_outs_df: DataFrame, within: timedelta
) -> DataFrame:
    """Add ``is_answered``, indicating whether the same thread has a later check-out by the check-in's deadline.

    To avoid a many-to-many join, time is bucketed into periods of length ``within``. Any later check-out in the
    check-in's own period meets the deadline, so only that period's last one matters. Every check-out in the next
    period follows the check-in, so only the first one matters.
    """
    period_bounds_df = check_outs_df.groupBy(
        "thread_id", period_index("occurred_at", within).alias("period")
    ).agg(
        F.expr("max(struct(occurred_at, event_id)) AS last_out"),
        F.min("occurred_at").alias("first_out_at"),
    )
    candidates_df = (
        period_bounds_df.selectExpr(
            "thread_id",
            "stack(2, period, last_out, NULL, period - 1, NULL, first_out_at) AS (period, own, following)",
        )
        .groupBy("thread_id", "period")
        .agg(F.max("own").alias("own"), F.min("following").alias("following"))
    )
    check_ins_df = check_ins_df.withColumn(
        "period", period_index("checked_in_at", within)
    )
    has_check_out_sql = (
        "own > struct(checked_in_at AS occurred_at, event_id) OR following <= deadline"
    )
    joined_df = skew_safe_join(
        check_ins_df, candidates_df, ["thread_id", "period"], "left"
    )
    return joined_df.withColumn("is_answered", F.expr(has_check_out_sql))
