"""Event storage optimized for lookups by type and time, or by id.

Events are partitioned by day and sorted by type and time within each partition, so a lookup prunes partitions and
skips row groups using their statistics. Bloom filters let a lookup by id skip nearly all row groups too.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopgraph.functions.clock import to_utc, utc_day
from shopgraph.graph.events import EVENT_COLUMNS
from shopgraph.graph.model import Graph
from shopgraph.sources.store import Store, Table

EVENTS_BY_DAY = Table(
    "events_by_day",
    {
        "event_id": "string",
        "event_type": "string",
        "occurred_at": "timestamp",
        "event_day": "date",
        "thread_id": "string",
    },
    key=["event_id"],
    split_by="event_day",
    is_gathered=True,
    sorted_by=["event_type", "occurred_at"],
    write_options={
        "parquet.bloom.filter.enabled#event_id": "true",
        "parquet.bloom.filter.adaptive.enabled": "true",
    },
)


def store_events(graph: Graph, store: Store) -> None:
    """Insert the graph's events that are not yet in the store."""
    events_df = graph.events().selectExpr(
        *EVENT_COLUMNS, "first_thread_id AS thread_id"
    )
    with store.transaction() as txn:
        txn.merge(
            EVENTS_BY_DAY, events_df.withColumn("event_day", utc_day("occurred_at"))
        )


def find_by_type(
    store: Store, event_type: str, start: datetime, end: datetime
) -> DataFrame:
    """Return the stored events of one type from ``start`` (inclusive) to ``end`` (exclusive)."""
    start, end = to_utc(start), to_utc(end)
    return store.read(EVENTS_BY_DAY).filter(
        F.col("event_day").between(start.date(), end.date())
        & (F.col("event_type") == event_type)
        & (F.col("occurred_at") >= start)
        & (F.col("occurred_at") < end)
    )


def find_by_id(store: Store, event_id: str) -> DataFrame:
    """Return the stored event with the given id, or an empty DataFrame if there is none."""
    return store.read(EVENTS_BY_DAY).filter(F.col("event_id") == event_id)
