"""Jobs that each load one part of the graph from a folder of raw tables.

Each job merges into the store at ``graph_dir`` and returns the stored result. Jobs are idempotent.
If ``graph_dir`` is omitted, the job loads into a new store in scratch space.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from shopgraph.graph import (
    catalog,
    design,
    edges,
    events,
    history,
    links,
    merging,
    nodes,
    tables,
)
from shopgraph.graph.catalog import (
    EVENT_RELATIONS,
    IN_THREAD,
    LABELS,
    STUB_LABELS,
    STUB_RELATIONS,
    NodeLabel,
)
from shopgraph.graph.model import DerivedGraph, Graph, StoredGraph, open_graph
from shopgraph.operators.frames import union_all
from shopgraph.operators.skew import skew_safe_join
from shopgraph.session import run_concurrently
from shopgraph.sources.inputs import Inputs
from shopgraph.sources.scratch import save
from shopgraph.sources.store import Transaction, open_store

logger = logging.getLogger(__name__)


def load_process_design(
    spark: SparkSession, data_dir: str, graph_dir: str | None = None
) -> DataFrame:
    """Load event types and trigger rules. Returns each type with its outgoing rules, or nulls if it has none."""
    with open_store(spark, graph_dir).transaction() as txn:
        merging.merge_design(txn, Inputs.from_folder(spark, data_dir))
    graph = StoredGraph(txn)
    return graph.event_types().join(
        graph.rules().withColumnRenamed("from_type", "event_type"), "event_type", "left"
    )


def load_static_nodes(
    spark: SparkSession, data_dir: str, graph_dir: str | None = None
) -> DataFrame:
    """Load the node files for all labels. Returns one row per node and property, treating the key as a property."""
    with open_store(spark, graph_dir).transaction() as txn:
        merging.merge_nodes(
            txn, Inputs.from_folder(spark, data_dir).only(["node_rows"])
        )
    return union_all(
        nodes.to_property_rows(txn.read(table), label)
        for label, table in tables.NODES.items()
    )


def _upsert_label(
    spark: SparkSession, data_dir: str, graph_dir: str | None, label: NodeLabel
) -> DataFrame:
    with open_store(spark, graph_dir).transaction() as txn:
        merging.merge_nodes(txn, Inputs.from_folder(spark, data_dir), [label])
    return txn.read(tables.NODES[label]).select(
        *label.columns, "in_extract", "file_rows"
    )


def upsert_part_nodes(
    spark: SparkSession, data_dir: str, graph_dir: str | None = None
) -> DataFrame:
    """Upsert parts from the material master and apply manual amendments. ``origin`` gives each part's source."""
    return _upsert_label(spark, data_dir, graph_dir, catalog.PART).selectExpr(
        "part_id",
        "name",
        "partType AS part_type",
        "partSpec AS part_spec",
        "uom",
        "CASE WHEN NOT in_extract THEN 'file' WHEN file_rows = 0 THEN 'extract' ELSE 'both' END AS origin",
    )


def upsert_bom_component_nodes(
    spark: SparkSession, data_dir: str, graph_dir: str | None = None
) -> DataFrame:
    """Upsert BOM components and apply amendments. A blank keeps the existing value; an invalid number nulls it."""
    return _upsert_label(spark, data_dir, graph_dir, catalog.BOM_COMPONENT).selectExpr(
        "bom_component_id",
        "bomId AS bom_id",
        "childPartId AS child_part_id",
        "sequence AS seq",
        "quantity",
        "uom",
        "effectiveFrom AS effective_from",
        "effectiveTo AS effective_to",
    )


def upsert_work_order_nodes(
    spark: SparkSession, data_dir: str, graph_dir: str | None = None
) -> DataFrame:
    """Upsert work orders from active instructions and apply amendments, rejecting amendments with an invalid date."""
    return _upsert_label(spark, data_dir, graph_dir, catalog.WORK_ORDER).selectExpr(
        "work_order_id",
        "status",
        "qtyPlanned AS qty_planned",
        "partId AS part_id",
        "startDate AS start_date",
        "dueDate AS due_date",
    )


def upsert_sales_order_nodes(
    spark: SparkSession, data_dir: str, graph_dir: str | None = None
) -> DataFrame:
    """Upsert sales orders from order lines and apply amendments to dates and customers."""
    return _upsert_label(spark, data_dir, graph_dir, catalog.SALES_ORDER).selectExpr(
        "sales_order_id",
        "orderDate AS order_date",
        "customerCode AS customer_code",
        "orderRequestedDueDate AS requested_due_date",
    )


def upsert_order_item_nodes(
    spark: SparkSession, data_dir: str, graph_dir: str | None = None
) -> DataFrame:
    """Upsert order items from order lines and apply amendments to parts, quantities and due dates."""
    return _upsert_label(spark, data_dir, graph_dir, catalog.ORDER_ITEM).toDF(
        "item_id",
        "line_no",
        "part_id",
        "qty_ordered",
        "due_date",
        "in_extract",
        "amendments",
    )


def upsert_bom_nodes(
    spark: SparkSession, data_dir: str, graph_dir: str | None = None
) -> DataFrame:
    """Upsert BOM headers with their parent parts, and merge in manually maintained versions, sites and notes."""
    return _upsert_label(spark, data_dir, graph_dir, catalog.BOM).toDF(
        "bom_id",
        "version",
        "site_id",
        "note",
        "for_part_id",
        "in_extract",
        "amendments",
    )


def upsert_production_reports(
    spark: SparkSession, data_dir: str, graph_dir: str | None = None
) -> DataFrame:
    """Upsert production reports, merging duplicates and partial updates into one typed row per report."""
    return _upsert_label(spark, data_dir, graph_dir, catalog.REPORT).selectExpr(
        "report_id",
        "qty",
        "quantityScrapped AS quantity_scrapped",
        "actualStartTime AS actual_start_time",
        "actualEndTime AS actual_end_time",
        "file_rows AS merged_rows",
    )


def load_static_edges(
    spark: SparkSession, data_dir: str, graph_dir: str | None = None
) -> DataFrame:
    """Load static edges whose endpoints both exist in the store or the inputs, and quarantine the remaining rows."""
    inputs = Inputs.from_folder(spark, data_dir)
    with open_store(spark, graph_dir).transaction() as txn:
        node_keys_df = txn.scratch.save(DerivedGraph(inputs).node_keys(LABELS)).rows
        merging.merge_edges(
            txn, txn.scratch.save(edges.edge_rows(inputs)), node_keys_df
        )
    return txn.read(tables.EDGES).drop("first_row_no")


def load_events(
    spark: SparkSession, data_dir: str, graph_dir: str | None = None
) -> DataFrame:
    """Validate event rows and merge them into the event table, keeping each ID's first row. Logs the accepted count."""
    raw_df = Inputs.from_folder(spark, data_dir)["shop_events"]
    observation = Observation()
    with open_store(spark, graph_dir).transaction() as txn:

        def merge_events() -> None:
            batch_df = events.deduplicate_events(
                events.accepted_rows(raw_df)
            ).withColumn("batch_rows", F.col("accepted_rows"))
            changes_df = txn.compare(
                tables.EVENTS, batch_df, events.EVENT_MERGE_POLICIES
            )
            txn.write(
                tables.EVENTS,
                changes_df.observe(observation, F.sum("batch_rows").alias("rows")),
            )

        run_concurrently(
            spark, merge_events, lambda: merging.quarantine_events(txn, raw_df)
        )
    logger.info("Accepted %d event rows", observation.get["rows"] or 0)
    return txn.read(tables.EVENTS).selectExpr(
        *events.EVENT_COLUMNS, "first_thread_id AS thread_id", "accepted_rows"
    )


def load_event_edges(
    spark: SparkSession, data_dir: str, graph_dir: str | None = None
) -> DataFrame:
    """Load edges from events to threads, work orders, segments, agents, systems and outsourced goods receipts."""
    graph = DerivedGraph(Inputs.from_folder(spark, data_dir))
    with open_store(spark, graph_dir).transaction() as txn:
        target_columns = [relation.column for relation in EVENT_RELATIONS]
        accepted = txn.scratch.save(
            graph.event_rows().select("row_no", *events.EVENT_COLUMNS, *target_columns)
        )
        merging.merge_events_and_edges(txn, accepted)
    return txn.read(tables.EVENT_EDGES).select("event_id", "rel_type", "target_id")


def load_agents(
    spark: SparkSession, data_dir: str, graph_dir: str | None = None
) -> DataFrame:
    """Create the agents referenced by events, each with its first-seen role. Returns them with their event counts."""
    accepted_df = events.accepted_rows(
        Inputs.from_folder(spark, data_dir)["shop_events"]
    )
    with open_store(spark, graph_dir).transaction() as txn:
        txn.merge(tables.AGENTS, events.agents(accepted_df))
    event_counts_df = accepted_df.groupBy("agent_id").agg(
        F.count_distinct("event_id").alias("event_count")
    )
    return txn.read(tables.AGENTS).join(event_counts_df, "agent_id")


def merge_event_attrs(
    spark: SparkSession, data_dir: str, graph_dir: str | None = None
) -> DataFrame:
    """Merge each event's free-form attributes across its rows. The last value wins, and a JSON null deletes the key."""
    with open_store(spark, graph_dir).transaction() as txn:
        merging.merge_attributes(
            txn,
            events.accepted_rows(Inputs.from_folder(spark, data_dir)["shop_events"]),
        )
    return StoredGraph(txn).attributes()


def create_stub_nodes(
    spark: SparkSession, data_dir: str, graph_dir: str | None = None
) -> DataFrame:
    """Insert key-only nodes for event references missing from files and extracts. Returns them with event counts."""
    inputs = Inputs.from_folder(spark, data_dir)
    # Only an event with multiple variants can reference a node twice, so only those events need grouping by ID.
    references_df = (
        events.explode_node_references(
            DerivedGraph(inputs).event_variants(STUB_RELATIONS)
        )
        .groupBy(
            "node_label", "node_key", F.expr("IF(varies, event_id, NULL) AS varying_id")
        )
        .agg(F.count("*").alias("mentions"), F.min("occurred_at").alias("occurred_at"))
    )
    referenced_nodes_df = references_df.groupBy("node_label", "node_key").agg(
        F.expr("sum(IF(varying_id IS NULL, mentions, 1)) AS event_count"),
        F.min("occurred_at").alias("first_seen_at"),
    )
    source_keys_df = nodes.get_source_keys(inputs, STUB_LABELS).distinct()
    stubs = save(
        referenced_nodes_df.join(
            source_keys_df, ["node_label", "node_key"], "left_anti"
        )
    )
    with open_store(spark, graph_dir).transaction() as txn:
        merging.insert_stubs(txn, stubs.rows)
    return stubs.rows


def link_next_events(
    spark: SparkSession, data_dir: str, graph_dir: str | None = None
) -> DataFrame:
    """Rebuild the NEXT links for every thread, and classify each link as designed or unspecified.

    Threads come from the union of the store and ``data_dir``, and stored events keep their type and time. If neither
    contains events, the stored link pairs are kept. Rules in ``data_dir`` replace the stored rules.
    """
    source = open_graph(spark, data_dir)
    with open_store(spark, graph_dir).transaction() as txn:
        stored = StoredGraph(txn)
        links_df, _ = run_concurrently(
            spark,
            lambda: _build_next_links(source, stored),
            lambda: _replace_design(txn, source),
        )
        txn.replace(tables.NEXT, links.add_link_cause(links_df, stored.rules()))
    return txn.read(tables.NEXT).select("src_event_id", "dst_event_id", "cause")


def _replace_design(txn: Transaction, source: Graph) -> None:
    if isinstance(source, StoredGraph):
        if source.snapshot.written_rows(tables.RULES):
            txn.merge(tables.EVENT_TYPES, source.snapshot.read(tables.EVENT_TYPES))
            txn.replace(tables.RULES, source.snapshot.read(tables.RULES))
        return
    merging.merge_design(txn, source.inputs.only(["event_types"]))
    if "trigger_rules" in source.inputs:
        event_types_df = (
            source.event_types()
            if "event_types" in source.inputs
            else txn.read(tables.EVENT_TYPES)
        )
        txn.replace(
            tables.RULES, design.rules(source.inputs["trigger_rules"], event_types_df)
        )


def _build_next_links(source: Graph, stored: StoredGraph) -> DataFrame:
    if not stored.snapshot.written_rows(tables.EVENT_EDGES):
        return (
            links.deduplicate_links(source.thread_links())
            if source.rough_event_count
            else stored.links()
        )
    stored_events_df = stored.events().selectExpr(
        "event_id", "event_type AS known_type", "occurred_at AS known_at"
    )
    incoming_df = skew_safe_join(
        source.members(IN_THREAD), stored_events_df, "event_id", "left"
    ).selectExpr(
        "thread_id",
        "event_id",
        "coalesce(known_type, event_type)",
        "coalesce(known_at, occurred_at)",
    )
    members = save(stored.members(IN_THREAD).union(incoming_df).distinct())
    return links.deduplicate_links(links.thread_links(members.rows, members.row_count))


def node_change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each property's value history from the node files, with the rows that set and superseded each value."""
    return history.compute_property_changes(
        Inputs.from_folder(spark, data_dir, "node_rows")
    )
