"""Build NEXT links from each event to the next one in its thread, ordered by time and then by id as a string."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopgraph.operators.frames import aggregate_sorted
from shopgraph.operators.key_filter import MATCH_ALL_FILTER, BloomFilter
from shopgraph.operators.ordered import OrderedGroups
from shopgraph.operators.skew import skew_safe_join

THREAD_SORT_COLUMNS = ("occurred_at", "event_id")
LINK_COLUMNS = (
    "src_event_id",
    "dst_event_id",
    "from_type",
    "to_type",
    "from_at",
    "to_at",
)

# A struct that sorts in thread order and also includes the event type.
SORTABLE_EVENT_SQL = "struct(occurred_at, event_id, event_type)"

# Link causes: DESIGNED if the two event types match a rule (regardless of its guard), otherwise UNSPECIFIED.
DESIGNED, UNSPECIFIED = "triggers", "unspecified"


def order_thread_events(members: DataFrame, row_count: int) -> OrderedGroups:
    """Prepare distinct ``(thread_id, event_id)`` rows, with type and time, for window functions over each thread."""
    return OrderedGroups(members, "thread_id", THREAD_SORT_COLUMNS, row_count)


def link_to_next_event(members: DataFrame, row_count: int, **also: str) -> DataFrame:
    """Link each event to the next one in its thread. The destination columns are null for a thread's last event."""
    linked_df = order_thread_events(members, row_count).with_next(
        dst_event_id="event_id", to_type="event_type", to_at="occurred_at", **also
    )
    return linked_df.withColumnsRenamed(
        {
            "event_id": "src_event_id",
            "event_type": "from_type",
            "occurred_at": "from_at",
        }
    )


def thread_links(members: DataFrame, row_count: int, **also: str) -> DataFrame:
    """Return one row per thread and pair of consecutive events."""
    return link_to_next_event(members, row_count, **also).filter(
        "dst_event_id IS NOT NULL"
    )


def deduplicate_links(
    thread_links_df: DataFrame, multi_thread_filter: BloomFilter = MATCH_ALL_FILTER
) -> DataFrame:
    """Return one row per event pair, with the number of threads in which they are consecutive as ``thread_count``.

    ``multi_thread_filter`` must match every event that belongs to multiple threads. Only links from matching events
    can be duplicates, so only those are shuffled.
    """
    key_columns = ["src_event_id"]
    counts_df = (
        multi_thread_filter.matching(thread_links_df, key_columns)
        .groupBy(*LINK_COLUMNS)
        .agg(F.count("*").alias("thread_count"))
    )
    if multi_thread_filter is MATCH_ALL_FILTER:
        return counts_df
    return counts_df.unionByName(
        multi_thread_filter.others(thread_links_df, key_columns).selectExpr(
            *LINK_COLUMNS, "1L AS thread_count"
        )
    )


def add_link_cause(links: DataFrame, rules: DataFrame) -> DataFrame:
    """Add a ``cause`` column based on whether each link's ``from_type`` and ``to_type`` match a rule."""
    rule_causes_df = rules.selectExpr("from_type", "to_type", f"'{DESIGNED}' AS cause")
    return links.join(rule_causes_df, ["from_type", "to_type"], "left").fillna(
        {"cause": UNSPECIFIED}
    )


def reopened_tails(
    stored_df: DataFrame, incoming_df: DataFrame, superseded_df: DataFrame | None = None
) -> DataFrame:
    """Return the tail of each thread that may need relinking, with incoming events flagged by ``is_new``.

    A tail runs from the last stored event before the earliest incoming event to the end of the thread. Earlier history
    is reduced to that one event before the shuffle, so long threads are not re-sorted for every batch.
    ``superseded_df`` holds the stored rows of events that arrive again with a different time. The tails also cover
    their old positions.
    """
    affected_df = (
        incoming_df if superseded_df is None else incoming_df.unionByName(superseded_df)
    )
    cutoffs_df = affected_df.groupBy("thread_id").agg(
        F.min("occurred_at").alias("reopened_at")
    )
    joined_df = skew_safe_join(stored_df, cutoffs_df, "thread_id")
    keyed_df = joined_df.withColumn(
        "reopened_id", F.expr("IF(occurred_at >= reopened_at, event_id, NULL)")
    )
    latest_df = aggregate_sorted(
        keyed_df,
        ["thread_id", "reopened_id"],
        F.expr(f"max({SORTABLE_EVENT_SQL}) AS event"),
    )
    tails_df = latest_df.selectExpr("thread_id", "event.*", "false AS is_new")
    return tails_df.unionByName(incoming_df.withColumn("is_new", F.lit(True)))
