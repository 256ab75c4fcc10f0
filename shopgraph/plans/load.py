"""Full load: merge all inputs into the stored graph in a single transaction."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import partial

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame

from shopgraph.graph import edges, events, merging, nodes, tables
from shopgraph.graph.catalog import LABELS
from shopgraph.graph.model import StoredGraph
from shopgraph.operators.frames import union_all
from shopgraph.operators.skew import build_duplicate_key_filter
from shopgraph.session import run_concurrently
from shopgraph.sources.inputs import PLANNING_SCHEMAS, Inputs
from shopgraph.sources.scratch import MaterializedFrame
from shopgraph.sources.store import Store, Transaction


def load(inputs: Inputs, store: Store) -> StoredGraph:
    """Upsert the inputs into the stored graph and rebuild the links of all threads. Changes commit atomically."""
    with store.transaction() as txn:
        merge_inputs(txn, inputs, merging.replace_links)
    return StoredGraph(txn)


def merge_inputs(
    txn: Transaction, inputs: Inputs, relink: Callable[[Transaction], None]
) -> None:
    """Run all merge steps, starting each as soon as its dependencies are ready.

    Stub nodes, which are referenced only by events, are created before edges are resolved. Otherwise the load would
    not be idempotent: a rerun would resolve edges that the first run had rejected.
    """
    has_static_inputs = any(
        name in inputs for name in (*PLANNING_SCHEMAS, "node_rows", "edge_rows")
    )
    # Both branches depend on the logged event batch, and each blocks on the future only when it needs the result.
    with ThreadPoolExecutor(1) as pool:
        batch_future = pool.submit(
            inheritable_thread_target(txn.spark)(partial(_log_events, txn, inputs))
        )

        def get_stub_keys() -> DataFrame | None:
            return (
                events.get_referenced_keys(batch_future.result().mentions)
                if batch_future.result()
                else None
            )

        def merge_traces() -> None:
            merging.merge_design(txn, inputs)
            if batch_future.result():
                merging.merge_traces(txn, batch_future.result(), relink)
            else:
                relink(txn)

        merge_static = (
            _merge_nodes_and_edges if has_static_inputs else _merge_stub_nodes
        )
        run_concurrently(
            txn.spark, merge_traces, partial(merge_static, txn, inputs, get_stub_keys)
        )


def _log_events(txn: Transaction, inputs: Inputs) -> merging.EventBatch | None:
    return (
        merging.log_event_rows(txn, inputs["shop_events"])
        if "shop_events" in inputs
        else None
    )


def _merge_nodes_and_edges(
    txn: Transaction, inputs: Inputs, stubs: Callable[[], DataFrame | None]
) -> None:
    """Read each node and edge source once, then concurrently merge the nodes and resolve edges against their keys."""

    def materialize_union(*frames: DataFrame | None) -> DataFrame | None:
        return (
            txn.scratch.save(union_all(frames)).rows
            if frames and frames[0] is not None
            else None
        )

    *node_sources, stub_keys, edge_rows = run_concurrently(
        txn.spark,
        lambda: merging.parse_nodes(txn, inputs),
        lambda: materialize_union(*nodes.get_extract_sources(inputs, LABELS)),
        lambda: materialize_union(stubs()),
        lambda: txn.scratch.save(edges.edge_rows(inputs)),
    )
    node_sources = [source for source in node_sources if source is not None]
    node_keys = union_all(
        df.select("node_label", "node_key")
        for df in (*node_sources, stub_keys)
        if df is not None
    )

    def merge_nodes() -> None:
        duplicate_filter = build_duplicate_key_filter(
            node_keys, node_keys.count(), txn.scratch.save
        )
        merging.merge_deduplicated_nodes(
            txn,
            nodes.deduplicate_nodes(node_sources, LABELS, stub_keys, duplicate_filter),
            LABELS,
        )

    run_concurrently(
        txn.spark, merge_nodes, lambda: merging.merge_edges(txn, edge_rows, node_keys)
    )


def _merge_stub_nodes(
    txn: Transaction, inputs: Inputs, stubs: Callable[[], DataFrame | None]
) -> None:
    """Insert stub nodes for the keys referenced by events, and retry previously rejected edges against them."""
    if (referenced_keys := stubs()) is not None:
        stub_keys = merging.insert_stubs(txn, referenced_keys)
        if txn.written_rows(tables.REJECTED_EDGES):
            merging.merge_edges(
                txn, MaterializedFrame(edges.edge_rows(inputs), 0), stub_keys
            )
