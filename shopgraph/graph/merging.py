"""Steps that merge inputs into a stored graph, shared by batch and streaming loads.

Every step is idempotent. Conflicts are resolved by ``row_no`` rather than by arrival order, so rows can be merged in
any order.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property, partial

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from shopgraph.graph import design, edges, events, links, nodes, tables
from shopgraph.graph.catalog import (
    EVENT_RELATIONS,
    IN_THREAD,
    LABELS,
    STUB_LABELS,
    EventRelation,
    NodeLabel,
)
from shopgraph.graph.model import StoredGraph
from shopgraph.operators import upsert
from shopgraph.operators.frames import union_all, coalesce_if_small
from shopgraph.operators.key_filter import MATCH_ALL_FILTER, BloomFilter
from shopgraph.operators.skew import (
    MAX_LISTED_HASHES,
    skew_safe_join,
    find_hot_keys,
    is_small,
    prefilter_by_keys,
    build_duplicate_key_filter,
)
from shopgraph.operators.upsert import CHANGE_COLUMN, INSERT, UPDATE
from shopgraph.session import run_concurrently
from shopgraph.sources.inputs import LINEAGE_COLUMNS, Inputs
from shopgraph.sources.scratch import MaterializedFrame
from shopgraph.sources.store import Table, Transaction


def merge_design(txn: Transaction, inputs: Inputs) -> None:
    """Merge event types, then merge the trigger rules against all stored types."""
    if "event_types" in inputs:
        txn.merge(
            tables.EVENT_TYPES,
            design.event_types(inputs["event_types"]),
            design.TYPE_MERGE_POLICIES,
        )
    if "trigger_rules" in inputs:
        rules_df = design.rules(inputs["trigger_rules"], txn.read(tables.EVENT_TYPES))
        txn.merge(tables.RULES, rules_df, design.RULE_MERGE_POLICIES)


@dataclass(frozen=True)
class NodeBatch:
    """A batch with one row per ``(node_label, node_key)``, plus the subset of rows for each label present."""

    rows: DataFrame
    by_label: Mapping[NodeLabel, DataFrame]


def materialize_node_batch(
    txn: Transaction, nodes_df: DataFrame, labels: Sequence[NodeLabel]
) -> NodeBatch:
    """Materialize the rows of multiple labels once, so each label's table can be merged without recomputing them."""
    if len(labels) == 1:
        return NodeBatch(nodes_df, {labels[0]: nodes_df})
    label_filters = {label: f"node_label = '{label.name}'" for label in labels}
    count_exprs = {
        label.name: F.expr(f"count_if({label_filters[label]})") for label in labels
    }
    materialized = txn.scratch.save(nodes_df, split_by="node_label", **count_exprs)
    by_label = {
        label: coalesce_if_small(
            materialized.rows.filter(label_filters[label]),
            materialized.measures[label.name],
        )
        for label in labels
        if materialized.measures[label.name]
    }
    return NodeBatch(materialized.rows, by_label)


def merge_nodes(
    txn: Transaction, inputs: Inputs, labels: Sequence[NodeLabel] = LABELS
) -> None:
    """Merge extracts and node files into the stored nodes, and quarantine rejected lines.

    Node files take precedence over extracts.
    """
    sources = [
        parse_nodes(txn, inputs, labels),
        *nodes.get_extract_sources(inputs, labels),
    ]
    merge_deduplicated_nodes(txn, nodes.deduplicate_nodes(sources, labels), labels)


def parse_nodes(
    txn: Transaction, inputs: Inputs, labels: Sequence[NodeLabel] = LABELS
) -> DataFrame:
    """Parse and log the node file lines once, quarantine the rejected lines and return the valid ones."""
    compared_df = txn.compare(tables.NODE_LOG, nodes.parse_node_rows(inputs, labels))
    parsed_df = txn.scratch.save(compared_df).rows
    run_concurrently(
        txn.spark,
        lambda: txn.write(tables.NODE_LOG, parsed_df),
        lambda: txn.merge(
            tables.REJECTED_NODES,
            parsed_df.filter("reason IS NOT NULL").drop(CHANGE_COLUMN),
        ),
    )
    return nodes.get_valid_lines(
        parsed_df, labels, is_new=f"{CHANGE_COLUMN} IS NOT NULL"
    )


def merge_deduplicated_nodes(
    txn: Transaction, deduplicated_df: DataFrame, labels: Sequence[NodeLabel]
) -> None:
    """Merge the output of ``nodes.deduplicate_nodes`` into each label's table."""

    def merge_label(label: NodeLabel, label_df: DataFrame) -> None:
        txn.merge(
            tables.NODES[label],
            nodes.to_typed_nodes(label_df, label),
            nodes.get_merge_policies(label),
        )

    batch = materialize_node_batch(txn, deduplicated_df, labels)
    run_concurrently(
        txn.spark,
        *[
            partial(merge_label, label, label_df)
            for label, label_df in batch.by_label.items()
        ],
    )


def insert_stubs(txn: Transaction, keys: DataFrame) -> DataFrame:
    """Insert a stub for each distinct ``(node_label, node_key)`` not yet stored. Return all the keys, materialized."""

    def insert_label_stubs(label: NodeLabel, label_keys_df: DataFrame) -> None:
        stubs_df = label_keys_df.selectExpr(
            f"node_key AS {label.id_column}", "false AS in_extract", "0 AS file_rows"
        )
        txn.merge(tables.NODES[label], stubs_df)

    batch = materialize_node_batch(txn, keys, STUB_LABELS)
    run_concurrently(
        txn.spark,
        *[
            partial(insert_label_stubs, label, label_keys_df)
            for label, label_keys_df in batch.by_label.items()
        ],
    )
    return batch.rows


def merge_edges(
    txn: Transaction, edge_rows: MaterializedFrame, new_nodes_df: DataFrame
) -> None:
    """Merge edges whose endpoints are stored or in the materialized ``new_nodes_df``, and quarantine the other rows.

    Rows rejected only for a missing node are retried on every load, so the edge is added once the node exists.
    """
    retryable_df = txn.read(tables.REJECTED_EDGES).filter(
        F.col("reason").isin(*edges.RETRYABLE_REASONS)
    )
    retry_df = retryable_df.selectExpr(
        "* EXCEPT (reason)", "true AS is_listed", "true AS was_waiting"
    )
    candidates = MaterializedFrame(
        union_all([edge_rows.rows, retry_df]),
        edge_rows.row_count + txn.written_rows(tables.REJECTED_EDGES),
    )
    node_keys_df = new_nodes_df.select(*nodes.NODE_KEY)
    if stored_labels := [
        label for label in LABELS if txn.base.written_rows(tables.NODES[label])
    ]:
        stored_keys_df = StoredGraph(txn.base).written_keys(stored_labels)
        if txn.is_large(*tables.NODES.values()) and txn.is_few(
            2 * candidates.row_count, *tables.NODES.values()
        ):
            stored_keys_df = _filter_referenced_nodes(stored_keys_df, candidates)
        node_keys_df = node_keys_df.unionByName(stored_keys_df)
    fast_path_df = None
    if not is_small(txn.spark, candidates.row_count):
        fast_path_df, candidates = _split_fast_path_edges(txn, candidates, node_keys_df)
        node_keys_df = _filter_referenced_nodes(node_keys_df, candidates)
    validated_df = txn.scratch.save(
        edges.add_rejection_reason(
            candidates.rows, txn.scratch.save(node_keys_df.distinct()).rows
        )
    ).rows
    valid_edges_df = edges.deduplicate_edges(validated_df.filter("reason IS NULL"))
    if fast_path_df is not None:
        valid_edges_df = valid_edges_df.unionByName(fast_path_df)
    quarantine_updates_df = validated_df.filter(
        "reason IS NOT NULL OR was_waiting"
    ).dropDuplicates(list(tables.REJECTED_EDGES.key))
    run_concurrently(
        txn.spark,
        lambda: txn.merge(tables.EDGES, valid_edges_df, edges.EDGE_MERGE_POLICIES),
        lambda: txn.merge(
            tables.REJECTED_EDGES,
            quarantine_updates_df,
            {"reason": upsert.LAST_ROW},
            "reason IS NULL",
        ),
    )


def _filter_referenced_nodes(
    node_keys_df: DataFrame, edge_rows: MaterializedFrame
) -> DataFrame:
    """Filter node keys to the endpoints of ``edge_rows``. The result may include Bloom filter false positives."""
    return BloomFilter.of(
        edges.get_endpoints(edge_rows.rows), 2 * edge_rows.row_count
    ).matching(node_keys_df, nodes.NODE_KEY)


def _split_fast_path_edges(
    txn: Transaction, candidates: MaterializedFrame, node_keys_df: DataFrame
) -> tuple[DataFrame, MaterializedFrame]:
    """Return the edges that need no join or deduplication, and the remaining rows. Only keys are shuffled."""
    edge_keys_df = edges.add_endpoint_keys(candidates.rows).select(*edges.EDGE_KEY)
    unknown_endpoints, duplicate_filter = run_concurrently(
        txn.spark,
        lambda: txn.scratch.save(
            edges.find_unknown_endpoints(candidates.rows, node_keys_df)
        ),
        lambda: build_duplicate_key_filter(
            edge_keys_df, candidates.row_count, txn.scratch.save
        ),
    )
    flagged_df = edges.add_fast_path_flag(
        candidates.rows,
        BloomFilter.of(unknown_endpoints.rows, unknown_endpoints.row_count),
        duplicate_filter,
    )
    # Retried rows cannot take the fast path, because they must also be removed from the quarantine table.
    is_fast_path = F.expr("is_plain AND was_waiting IS NULL")
    return edges.build_fast_path_edges(
        flagged_df.filter(is_fast_path)
    ), txn.scratch.save(flagged_df.filter(~is_fast_path).drop("is_plain"))


def quarantine_events(txn: Transaction, raw_df: DataFrame) -> None:
    """Quarantine rejected event rows with their rejection reason."""
    txn.merge(tables.REJECTED_EVENTS, events.get_rejected_rows(raw_df))


@dataclass(frozen=True)
class EventBatch:
    """Newly logged accepted rows and their materialized ``events.get_first_references`` result."""

    accepted: MaterializedFrame
    mentions: DataFrame


def log_event_rows(txn: Transaction, raw_df: DataFrame) -> EventBatch:
    """Parse event rows into the event log, and return the accepted rows that were not already logged."""
    if txn.written_rows(tables.EVENT_LOG):
        _append_to_log(txn, raw_df)
    else:
        txn.merge(tables.EVENT_LOG, events.parse_event_rows(raw_df))
    txn.expect_batch(txn.added_rows(tables.EVENT_LOG))
    accepted_df = (
        txn.changes(tables.EVENT_LOG)
        .filter("occurred_at IS NOT NULL")
        .drop(CHANGE_COLUMN, "line_hash", "rejected")
    )
    first_references = txn.scratch.save(events.get_first_references(accepted_df))
    return EventBatch(
        MaterializedFrame(accepted_df, txn.added_rows(tables.EVENT_LOG)),
        first_references.rows,
    )


def _append_to_log(txn: Transaction, raw_df: DataFrame) -> None:
    """Append rows above the log's ``row_no`` high-water mark. The log is read only if other rows need merging."""
    may_be_logged = F.isnull("row_no") | (
        F.col("row_no") <= txn.last_row_no_of(tables.EVENT_LOG)
    )
    overlap_observation = Observation()
    new_rows_df = raw_df.observe(
        overlap_observation, F.count_if(may_be_logged).alias("rows")
    ).filter(~may_be_logged)
    txn.append(tables.EVENT_LOG, events.parse_event_rows(new_rows_df))
    if overlap_observation.get["rows"]:
        txn.merge(
            tables.EVENT_LOG, events.parse_event_rows(raw_df.filter(may_be_logged))
        )


def _collect_exception_rows(
    txn: Transaction, conflict_filter: BloomFilter
) -> MaterializedFrame:
    """Return a superset of the newly logged rows that are rejected, have malformed attributes or are ``is_contested``.

    Several steps need only these rows, so they are materialized in a single pass over the batch.
    """
    logged_df = conflict_filter.flagged(
        txn.changes(tables.EVENT_LOG).drop(CHANGE_COLUMN, "line_hash"),
        ["event_id"],
        "is_contested",
    )
    if conflict_filter is MATCH_ALL_FILTER:
        return MaterializedFrame(logged_df, txn.added_rows(tables.EVENT_LOG))
    return txn.scratch.save(
        logged_df.filter(
            F.expr("is_contested OR occurred_at IS NULL") | events.has_malformed_attrs()
        )
    )


def _quarantine_logged_events(txn: Transaction, logged_df: DataFrame) -> None:
    rejected_df = logged_df.filter("occurred_at IS NULL")
    quarantine_events(txn, rejected_df.select("row_no", "rejected.*", *LINEAGE_COLUMNS))


def build_contested_variants(
    accepted: MaterializedFrame,
    relations: Sequence[EventRelation],
    conflict_filter: BloomFilter,
) -> DataFrame:
    """Apply ``events.build_variants`` to the materialized accepted rows whose ids match ``conflict_filter``."""
    hot_ids = find_hot_keys(accepted.rows.select("event_id"), accepted.row_count)
    return events.build_variants(
        conflict_filter.matching(accepted.rows, ["event_id"]), relations, hot_ids
    )


def _build_new_event_variants(
    accepted: MaterializedFrame,
    relations: Sequence[EventRelation],
    conflict_filter: BloomFilter,
) -> DataFrame:
    """Build variants for ids outside ``conflict_filter``. Each is unique and not yet stored, so it is a plain insert."""
    return upsert.with_change_type(
        events.build_variants_for_unique_ids(
            conflict_filter.others(accepted.rows, ["event_id"]), relations
        ),
        INSERT,
    )


def merge_events_and_edges(
    txn: Transaction,
    accepted: MaterializedFrame,
    relations: Sequence[EventRelation] = EVENT_RELATIONS,
    event_table: Table = tables.EVENTS,
    edge_table: Table = tables.EVENT_EDGES,
) -> None:
    """Upsert events from accepted rows, keeping any stored type and time, and add their edges for ``relations``."""
    conflict_filter = txn.contested_keys(event_table, accepted)
    compared_df = txn.compare(
        event_table,
        build_contested_variants(accepted, relations, conflict_filter),
        events.EVENT_MERGE_POLICIES,
    )
    variants_df = txn.scratch.save(compared_df).rows.unionByName(
        _build_new_event_variants(accepted, relations, conflict_filter)
    )
    run_concurrently(
        txn.spark,
        lambda: _add_event_edges(txn, variants_df, relations, edge_table),
        lambda: txn.write(event_table, variants_df.filter("is_first")),
    )


def _merge_logged_events(
    txn: Transaction,
    accepted: MaterializedFrame,
    conflict_filter: BloomFilter,
    conflicting_rows: MaterializedFrame,
) -> None:
    """Merge newly logged rows. A row that precedes all stored rows of its event restates the event and its edges.

    ``conflicting_rows`` is the subset of accepted rows whose ids match ``conflict_filter``.
    """
    conflicting_variants_df = build_contested_variants(
        conflicting_rows, EVENT_RELATIONS, MATCH_ALL_FILTER
    )
    with_counts_df = conflicting_variants_df.selectExpr(
        "*", "accepted_rows AS logged_rows", "first_row_no AS first_in_batch"
    )
    is_restated = (
        f"is_first AND {CHANGE_COLUMN} = '{UPDATE}' AND first_row_no = first_in_batch"
    )
    compared_df = txn.compare(
        tables.EVENTS, with_counts_df, events.LOGGED_EVENT_MERGE_POLICIES
    )
    materialized = txn.scratch.save(
        compared_df, restated=F.expr(f"count_if({is_restated})")
    )
    if restated_count := materialized.measures["restated"]:
        restated_df = materialized.rows.filter(is_restated).select(
            *events.EVENT_COLUMNS
        )
        stored_edges_df = txn.lookup(
            tables.EVENT_EDGES,
            MaterializedFrame(restated_df.select("event_id"), restated_count),
        )
        updated_edges_df = skew_safe_join(
            stored_edges_df.select(*tables.EVENT_EDGES.key), restated_df, "event_id"
        )
        txn.write(tables.EVENT_EDGES, upsert.with_change_type(updated_edges_df, UPDATE))
    new_variants_df = _build_new_event_variants(
        accepted, EVENT_RELATIONS, conflict_filter
    ).withColumn("logged_rows", F.col("accepted_rows"))
    variants_df = materialized.rows.drop("first_in_batch").unionByName(new_variants_df)
    run_concurrently(
        txn.spark,
        lambda: _add_event_edges(txn, variants_df, EVENT_RELATIONS, tables.EVENT_EDGES),
        lambda: txn.write(tables.EVENTS, variants_df.filter("is_first")),
    )


def _add_event_edges(
    txn: Transaction,
    variants_df: DataFrame,
    relations: Sequence[EventRelation],
    table: Table,
) -> None:
    """Insert the event edges that are not already in the table.

    A new event with a single variant cannot produce duplicate edges. This covers nearly all events, so their edges are
    written without a shuffle. Only the remaining edges are deduplicated and compared with the table.
    """
    is_fast_path = f"{CHANGE_COLUMN} <=> '{INSERT}' AND NOT varies"
    fast_path_df = upsert.with_change_type(
        events.build_event_edges(variants_df.filter(is_fast_path), relations), INSERT
    )
    candidates_df = events.build_event_edges(
        variants_df.filter(f"NOT ({is_fast_path})"), relations
    ).distinct()
    compared_df = txn.compare(
        table,
        candidates_df,
        within=[relation.type for relation in relations if table.split_by],
    )
    txn.write(table, fast_path_df.unionByName(compared_df))


def merge_attributes(
    txn: Transaction, accepted_df: DataFrame, lone: DataFrame | None = None
) -> None:
    """Patch the stored attributes, and quarantine the rows of ``accepted_df`` whose ``attrs`` is malformed.

    Rows in ``lone`` must have unique ids with no stored attributes, so their attributes are inserted directly.
    """

    def apply_patches() -> None:
        changes_df = txn.compare(
            tables.ATTRIBUTES,
            events.build_attribute_patches(accepted_df),
            events.ATTRIBUTE_MERGE_POLICIES,
        )
        if lone is not None:
            changes_df = changes_df.unionByName(
                upsert.with_change_type(
                    events.build_patches_for_unique_ids(lone), INSERT
                )
            )
        txn.write(tables.ATTRIBUTES, changes_df)

    run_concurrently(
        txn.spark,
        apply_patches,
        lambda: txn.merge(
            tables.UNREADABLE_ATTRS, events.unreadable_attrs(accepted_df)
        ),
    )


def merge_traces(
    txn: Transaction, batch: EventBatch, relink: Callable[[Transaction], None]
) -> None:
    """Merge the events, attributes, threads and agents in newly logged rows, and call ``relink`` to update NEXT."""
    conflict_filter = txn.contested_keys(
        tables.EVENTS, batch.accepted, details=tables.ATTRIBUTES
    )
    if conflict_filter is not MATCH_ALL_FILTER:
        conflict_filter = conflict_filter.kept_by(txn.scratch.save)
    exception_rows = _collect_exception_rows(txn, conflict_filter)
    accepted_exceptions_df = exception_rows.rows.filter("occurred_at IS NOT NULL")

    def merge_and_link() -> None:
        _merge_logged_events(
            txn,
            batch.accepted,
            conflict_filter,
            MaterializedFrame(
                accepted_exceptions_df.filter("is_contested"), exception_rows.row_count
            ),
        )
        relink(txn)

    run_concurrently(
        txn.spark,
        merge_and_link,
        lambda: merge_attributes(
            txn,
            accepted_exceptions_df,
            lone=conflict_filter.others(batch.accepted.rows, ["event_id"]),
        ),
        lambda: txn.merge(
            tables.AGENTS, events.agents(batch.mentions), events.AGENT_MERGE_POLICIES
        ),
        lambda: txn.merge(tables.THREADS, batch.mentions.select("thread_id").dropna()),
        lambda: _quarantine_logged_events(txn, exception_rows.rows),
    )


def replace_links(txn: Transaction) -> None:
    """Rebuild the NEXT links for all stored threads using the stored rules."""
    graph = StoredGraph(txn)
    multi_thread_filter = build_duplicate_key_filter(
        graph.members(IN_THREAD).select("event_id"),
        graph.rough_event_count,
        txn.scratch.save,
    )
    txn.replace(
        tables.NEXT,
        links.add_link_cause(
            links.deduplicate_links(graph.thread_links(), multi_thread_filter),
            graph.rules(),
        ),
    )


@dataclass(frozen=True)
class ThreadChanges:
    """The changes that a transaction made to the threads in an event edge table."""

    txn: Transaction
    table: Table = tables.EVENT_EDGES

    def arrivals(self, *changes: str) -> DataFrame:
        """Return one row per thread and inserted or restated event, optionally filtered to the given change types."""
        changes_df = self.txn.changes(self.table)
        return _to_thread_members(
            changes_df.filter(F.col(CHANGE_COLUMN).isin(*changes))
            if changes
            else changes_df
        )

    @cached_property
    def _thread_ids(self) -> MaterializedFrame:
        """The ids of the changed threads, deduplicated for large batches because they are broadcast."""
        ids_df = self.arrivals().select("thread_id")
        row_count = self.txn.added_rows(self.table)
        return (
            MaterializedFrame(ids_df, row_count)
            if row_count <= MAX_LISTED_HASHES
            else self.txn.scratch.save(ids_df.distinct())
        )

    def earlier_rows(self, table: Table, thread_column: str = "thread_id") -> DataFrame:
        """Return a superset of the table's rows for the changed threads, as of the start of the transaction.

        For a large table, only the pages containing those threads are read.
        """
        thread_ids = MaterializedFrame(
            self._thread_ids.rows.toDF(thread_column), self._thread_ids.row_count
        )
        if self.txn.is_large(table):
            return self.txn.base.lookup(table, thread_ids)
        return prefilter_by_keys(
            self.txn.base.read(table),
            thread_ids.rows,
            [thread_column],
            thread_ids.row_count,
        )

    def earlier_members(self) -> DataFrame:
        """Return the events that the changed threads contained before this transaction."""
        return _to_thread_members(self.earlier_rows(self.table, "target_id"))

    def reopened_tails(self) -> MaterializedFrame:
        """Return ``links.reopened_tails`` with an ``is_gone`` flag on the superseded rows of restated events."""
        stored_df = self.earlier_members()
        incoming_df = self.arrivals()
        if not self.txn.has_superseded(self.table):
            # The incoming rows were just written, so only the stored part of the tails needs to be materialized.
            stored_tails = self.txn.scratch.save(
                links.reopened_tails(stored_df, incoming_df).filter("NOT is_new")
            )
            tails_df = stored_tails.rows.unionByName(
                incoming_df.withColumn("is_new", F.lit(True))
            )
            return MaterializedFrame(
                tails_df.withColumn("is_gone", F.lit(False)),
                stored_tails.row_count + self.txn.added_rows(self.table),
            )
        join_keys = ["thread_id", "event_id"]
        restated_df = self.arrivals(UPDATE).selectExpr(*join_keys, "true AS has_moved")
        tails_df = links.reopened_tails(
            stored_df, incoming_df, stored_df.join(restated_df, join_keys, "left_semi")
        )
        is_superseded = "has_moved IS NOT NULL AND NOT is_new AS is_gone"
        return self.txn.scratch.save(
            tails_df.join(restated_df, join_keys, "left").selectExpr(
                "* EXCEPT (has_moved)", is_superseded
            )
        )


def _to_thread_members(event_edges_df: DataFrame) -> DataFrame:
    thread_edges_df = event_edges_df.filter(F.col("rel_type") == IN_THREAD.type)
    return thread_edges_df.selectExpr("target_id AS thread_id", *events.EVENT_COLUMNS)


def patch_links(txn: Transaction) -> None:
    """Incrementally update the stored links for the events that this transaction added to threads or restated.

    Links are computed for each affected thread tail before and after the change. The delta is applied to each pair's
    ``thread_count``, and pairs that no longer occur in any thread are deleted. If no links have been stored yet, this
    falls back to a full rebuild.
    """
    if not txn.written_rows(tables.NEXT):
        replace_links(txn)
        return
    tails = ThreadChanges(txn).reopened_tails()
    signed_link_dfs = run_concurrently(
        txn.spark,
        lambda: links.thread_links(
            tails.rows.filter("NOT is_gone"), tails.row_count
        ).withColumn("step", F.lit(1)),
        lambda: links.thread_links(
            tails.rows.filter("NOT is_new"), tails.row_count
        ).withColumn("step", F.lit(-1)),
    )
    deltas_df = (
        union_all(signed_link_dfs)
        .groupBy(*links.LINK_COLUMNS)
        .agg(F.sum("step").alias("thread_count"))
    )
    changed_links_df = links.add_link_cause(
        deltas_df.filter("thread_count <> 0"), txn.read(tables.RULES)
    )
    non_key_columns = [
        name for name in tables.NEXT.columns if name not in tables.NEXT.key
    ]
    policies = dict.fromkeys(non_key_columns, upsert.LAST_ROW) | {
        "thread_count": upsert.SUM
    }
    if txn.has_superseded(tables.EVENT_EDGES):
        # The same pair can be removed with its old timestamps and re-added with new ones, so combine rows by key.
        changed_links_df = upsert.fold(
            changed_links_df, tables.NEXT.key, policies, "thread_count"
        )
    txn.merge(tables.NEXT, changed_links_df, policies, "thread_count <= 0")
