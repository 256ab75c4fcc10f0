"""Incrementally load deliveries into the stored graph and log what each delivery changed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopgraph.graph import merging, tables
from shopgraph.graph.model import StoredGraph
from shopgraph.operators.frames import literal_frame, union_all
from shopgraph.operators.upsert import CHANGE_COLUMN, DELETE, INSERT
from shopgraph.plans.load import merge_inputs
from shopgraph.sources.inputs import INCREMENTAL_SCHEMAS, Inputs
from shopgraph.sources.store import Store, Table, Transaction

DELIVERY_LOG = Table(
    "delivery_log",
    {
        "load_no": "int",
        "table_name": "string",
        "row_count": "bigint",
        "added": "bigint",
        "removed": "bigint",
    },
    key=["load_no", "table_name"],
)

# Store metadata keys for the loaded deliveries, in the order applied, and the version committed by the last one.
DELIVERIES = "deliveries"
DELIVERED_VERSION = "delivered_version"


def list_deliveries(inputs: Inputs) -> list[int]:
    """Return the distinct ``load_no`` values in the inputs, in ascending order."""
    load_numbers = union_all(
        inputs[name].select("load_no") for name in INCREMENTAL_SCHEMAS
    ).distinct()
    return sorted(load_no for (load_no,) in load_numbers.collect())


def load_deliveries(inputs: Inputs, store: Store) -> DataFrame:
    """Apply each delivery that is not yet in the store as its own version, and return the full delivery log.

    The planning database and the process definition are loaded with the first delivery. A delivery may contain
    late-arriving rows or arrive out of order. The resulting graph still matches a full load, only the affected keys
    and threads are recomputed, and the log records what changed at the time the delivery was applied.
    """
    for load_no in list_deliveries(inputs):
        if load_no not in store.snapshot().marks.get(DELIVERIES, []):
            with store.transaction() as txn:
                _apply_delivery(
                    txn, inputs.delivered_where(F.col("load_no") == load_no), load_no
                )
    return store.read(DELIVERY_LOG)


def _apply_delivery(txn: Transaction, delivery: Inputs, load_no: int) -> None:
    _track_change_counts(txn)
    if DELIVERIES in txn.marks:
        merge_inputs(txn, delivery.only(INCREMENTAL_SCHEMAS), merging.patch_links)
    else:
        merge_inputs(txn, delivery, merging.replace_links)

    changes = [
        (name, txn.tally[f"{INSERT} {name}"], txn.tally[f"{DELETE} {name}"])
        for name in tables.TABLE_NAMES
    ]
    deltas = literal_frame(
        txn.spark, changes, "table_name string, added bigint, removed bigint"
    )
    combined = union_all(
        [
            _get_previous_row_counts(txn),
            deltas.withColumn("row_count", F.expr("added - removed")),
        ]
    )
    counts = combined.groupBy("table_name").agg(
        *[
            F.expr(f"coalesce(sum({name}), 0) AS {name}")
            for name in ("row_count", "added", "removed")
        ]
    )
    txn.append(DELIVERY_LOG, counts.withColumn("load_no", F.lit(load_no)))
    txn.marks |= {
        DELIVERIES: [*txn.marks.get(DELIVERIES, []), load_no],
        DELIVERED_VERSION: txn.version,
    }


def _track_change_counts(txn: Transaction) -> None:
    """Register write-time counters for each table's inserts and deletes, to avoid reading the rows back."""
    for table, filters in tables.TABLE_NAME_FILTERS.items():
        conditions = {
            f"{change_type} {name}": f"{CHANGE_COLUMN} = '{change_type}' AND {predicate}"
            for name, predicate in filters.items()
            for change_type in (INSERT, DELETE)
        }
        txn.count_writes(table, conditions)


def _get_previous_row_counts(txn: Transaction) -> DataFrame:
    """Return each table's row count before a delivery, from the log unless another job has since written the store."""
    if txn.marks.get(DELIVERED_VERSION) != txn.base.version:
        return StoredGraph(txn.base).table_counts()
    return (
        txn.read(DELIVERY_LOG)
        .filter(F.col("load_no") == txn.marks[DELIVERIES][-1])
        .select("table_name", "row_count")
    )
