"""Graph API used by reports and checks, either read from a store or derived from raw tables on demand.

Node key columns are named after the label's ``id_column``, so a traversal is a chain of joins on column names.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Collection, Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopgraph.functions.text import stripped, strip_columns
from shopgraph.graph import design, edges, events, links, nodes, tables
from shopgraph.graph.catalog import (
    EVENT_RELATIONS,
    HAS_SEGMENT,
    IN_THREAD,
    LABELS,
    RELATIONS,
    STUB_RELATIONS,
    EventRelation,
    NodeLabel,
    Relation,
)
from shopgraph.graph.events import EVENT_COLUMNS
from shopgraph.graph.extracted import IMPLIED_ENDPOINTS
from shopgraph.operators.frames import (
    aggregate_sorted,
    matching,
    names_frame,
    union_all,
)
from shopgraph.operators.key_filter import MATCH_ALL_FILTER, BloomFilter
from shopgraph.operators.skew import (
    skew_safe_join,
    find_hot_keys,
    prefilter_by_keys,
    with_match_flag,
)
from shopgraph.sources.inputs import SCHEMAS, Inputs, get_lineage_columns
from shopgraph.sources.scratch import save
from shopgraph.sources.store import Snapshot, Store


class Graph(ABC):
    """Interface exposing nodes, edges, the process design and event traces as lazy DataFrames."""

    spark: SparkSession

    @abstractmethod
    def nodes(self, label: NodeLabel) -> DataFrame:
        """Return one row per node, with its key and typed properties."""

    @abstractmethod
    def node_keys(self, labels: Sequence[NodeLabel]) -> DataFrame:
        """Return one ``(node_label, node_key)`` row per node with any of the given labels."""

    @abstractmethod
    def edges(self, relation: Relation, known: Collection[NodeLabel] = ()) -> DataFrame:
        """Return one row per edge, with both endpoint keys, plus ``seq`` for routing segments.

        ``known`` lists endpoints that the caller already joins to existing nodes, so they need no existence check.
        """

    @abstractmethod
    def event_types(self) -> DataFrame:
        """Return the declared event types: ``event_type``, ``label_zh_tw`` and ``description``."""

    @abstractmethod
    def rules(self) -> DataFrame:
        """Return the trigger rules: ``from_type``, ``to_type``, ``guard``, ``guard_zh`` and ``notes``."""

    @abstractmethod
    def event_rows(self) -> DataFrame:
        """Return all accepted event rows, including duplicates."""

    @abstractmethod
    def events(self) -> DataFrame:
        """Return one row per event: ``event_id``, ``event_type``, ``occurred_at``, ``first_thread_id``, row counts."""

    @abstractmethod
    def event_edges(self, *relations: EventRelation) -> DataFrame:
        """Return one row per outgoing event edge: ``rel_type``, the event's ID, type and time, and ``target_id``."""

    @abstractmethod
    def attributes(self) -> DataFrame:
        """Return one ``(event_id, attr_key, attr_value)`` row per event attribute."""

    @abstractmethod
    def attribute_values(self, **keys: str) -> DataFrame:
        """Pivot attributes to columns by ``event_id``, e.g. ``qty="reportQty"``. Events with none may be omitted."""

    @abstractmethod
    def agents(self) -> DataFrame:
        """Return one row per agent referenced by events: ``agent_id``, ``agent_role`` and ``first_row_no``."""

    @abstractmethod
    def thread_ends(self, thread_id: str | None = None) -> DataFrame:
        """Return the ``from_type`` of each thread's last event, with each linked ``to_type``, for one or all threads.

        An outgoing link can only come from another thread that shares the event. If there is none, ``to_type`` is null.
        """

    @property
    @abstractmethod
    def rough_event_count(self) -> int:
        """Approximate event count, used to size samples."""

    def described_nodes(self, label: NodeLabel) -> DataFrame:
        """Like ``nodes``, but may omit stub nodes, which property lookups do not need."""
        return self.nodes(label)

    def node(self, label: NodeLabel, key: str) -> DataFrame:
        """Return the node with the given key, or an empty DataFrame if there is none."""
        return self.nodes(label).filter(F.col(label.id_column) == key)

    def keys(self, label: NodeLabel) -> DataFrame:
        """Return the keys of all nodes with the given label."""
        return self.node_keys([label]).selectExpr(f"node_key AS {label.id_column}")

    def existing(self, df: DataFrame, label: NodeLabel) -> DataFrame:
        """Filter to rows that reference an existing node with the given label."""
        return skew_safe_join(df, self.keys(label), label.id_column, "left_semi")

    def for_reuse(self, df: DataFrame) -> DataFrame:
        """Prepare one of the graph's DataFrames for repeated reads, materializing it if needed."""
        return df

    def follow(
        self, df: DataFrame, *path: Relation, optional: bool = False
    ) -> DataFrame:
        """Traverse relations in either direction from rows of existing nodes, returning one row per matching path.

        Each hop joins on the endpoint keys already in ``df``. An optional hop with no matching edge yields nulls.
        """
        for relation in path:
            join_labels = [
                label
                for label in (relation.source, relation.target)
                if label.id_column in df.columns
            ]
            if not join_labels:
                raise ValueError(f"The rows reach neither end of {relation.name}")
            hop_df = self.edges(relation, known=join_labels)
            df = skew_safe_join(
                df,
                hop_df,
                [label.id_column for label in join_labels],
                "left" if optional else "inner",
            )
        return df

    def members(self, relation: EventRelation) -> DataFrame:
        """Return one row per event and target of a relation, with the target ID in ``relation.column``."""
        return self.event_edges(relation).selectExpr(
            f"target_id AS {relation.column}", *EVENT_COLUMNS
        )

    def event_targets(self, relation: EventRelation) -> DataFrame:
        """Return ``members`` without the event type and time."""
        return self.members(relation).select("event_id", relation.column)

    def events_with(
        self, relations: Sequence[EventRelation], **filters: str | None
    ) -> DataFrame:
        """Return events with every combination of their targets (null if absent). ``filters`` match on ID or type."""
        events_df = matching(self.events().select(*EVENT_COLUMNS), **filters)
        return save(
            events.join_targets(
                events_df, [self.event_targets(relation) for relation in relations]
            )
        ).rows

    def thread_links(self) -> DataFrame:
        """Return one row per thread and pair of consecutive events, with both events' IDs, types and times."""
        return links.thread_links(self.members(IN_THREAD), self.rough_event_count)

    def links(self) -> DataFrame:
        """Return the distinct event pairs in ``thread_links``."""
        return links.deduplicate_links(self.thread_links())


def _rename_edge_columns(edges_df: DataFrame, relation: Relation) -> DataFrame:
    properties = ["seq"] if relation == HAS_SEGMENT else []
    return edges_df.selectExpr(
        f"src_id AS {relation.source.id_column}",
        f"dst_id AS {relation.target.id_column}",
        *properties,
    )


def _get_last_events(members_df: DataFrame) -> DataFrame:
    last_df = members_df.groupBy("thread_id").agg(
        F.expr(f"max({links.SORTABLE_EVENT_SQL}) AS event")
    )
    return last_df.selectExpr(
        "thread_id", "event.event_id AS src_event_id", "event.event_type AS from_type"
    )


def _add_next_types(last_df: DataFrame, links_df: DataFrame) -> DataFrame:
    next_df = skew_safe_join(
        links_df, last_df.select("src_event_id").distinct(), "src_event_id", "left_semi"
    )
    joined_df = skew_safe_join(
        last_df,
        next_df.select("src_event_id", "to_type").distinct(),
        "src_event_id",
        "left",
    )
    return joined_df.drop("src_event_id")


class DerivedGraph(Graph):
    """Graph derived on demand from inputs, as if they were loaded. Stores nothing and computes only what is read."""

    def __init__(self, inputs: Inputs):
        self.spark = inputs.spark
        self.inputs = inputs

    def nodes(self, label: NodeLabel) -> DataFrame:
        nodes_df = nodes.deduplicate_nodes(
            nodes.get_node_sources(self.inputs, [label]), [label], self._stubs([label])
        )
        return nodes.to_typed_nodes(nodes_df, label).select(*label.columns)

    def described_nodes(self, label: NodeLabel) -> DataFrame:
        nodes_df = nodes.deduplicate_nodes(
            nodes.get_node_sources(self.inputs, [label]), [label]
        )
        return nodes.to_typed_nodes(nodes_df, label).select(*label.columns)

    def node_keys(self, labels: Sequence[NodeLabel]) -> DataFrame:
        source_keys_df = nodes.get_source_keys(self.inputs, labels)
        stubs_df = self._stubs(labels)
        return (
            source_keys_df if stubs_df is None else source_keys_df.unionByName(stubs_df)
        ).distinct()

    def existing(self, df: DataFrame, label: NodeLabel) -> DataFrame:
        # Only parse the events if some key is missing from the node files and extracts.
        source_keys_df = nodes.get_source_keys(self.inputs, [label]).selectExpr(
            f"node_key AS {label.id_column}"
        )
        flagged = save(
            with_match_flag(df, source_keys_df, label.id_column, "_known"),
            known=F.count_if("_known"),
        )
        matches = [flagged.rows.filter("_known")]
        if (
            flagged.measures["known"] < flagged.row_count
            and (stubs_df := self._stubs([label])) is not None
        ):
            stub_keys_df = stubs_df.selectExpr(f"node_key AS {label.id_column}")
            matches.append(
                skew_safe_join(
                    flagged.rows.filter("NOT _known"),
                    stub_keys_df,
                    label.id_column,
                    "left_semi",
                )
            )
        return union_all(matches).drop("_known")

    def for_reuse(self, df: DataFrame) -> DataFrame:
        return save(df).rows

    def edges(self, relation: Relation, known: Collection[NodeLabel] = ()) -> DataFrame:
        keyed_df = edges.add_endpoint_keys(
            edges.edge_rows(self.inputs, relation)
        ).dropna(subset=["src_key", "dst_key"])
        df = _rename_edge_columns(edges.deduplicate_edges(keyed_df), relation)
        implied = (
            ()
            if get_lineage_columns(self.inputs["edge_rows"])
            else IMPLIED_ENDPOINTS.get(relation, ())
        )
        for endpoint in (relation.source, relation.target):
            if endpoint not in (*known, *implied):
                df = skew_safe_join(
                    df, self.keys(endpoint), endpoint.id_column, "left_semi"
                ).select(*df.columns)
        return df

    def event_types(self) -> DataFrame:
        return design.event_types(self.inputs["event_types"]).select(
            *design.TYPE_COLUMNS
        )

    def rules(self) -> DataFrame:
        return design.rules(self.inputs["trigger_rules"], self.event_types()).select(
            *design.RULE_COLUMNS
        )

    def event_rows(self) -> DataFrame:
        return self._accepted

    def events(self) -> DataFrame:
        return events.deduplicate_events(self._accepted)

    def event_variants(self, relations: Sequence[EventRelation]) -> DataFrame:
        """Return the output of ``events.build_variants``, from which edges can be built without a join."""
        return events.build_variants(self._accepted, relations, self._hot_event_ids)

    def event_edges(self, *relations: EventRelation) -> DataFrame:
        edges_df = events.build_event_edges(self.event_variants(relations), relations)
        return edges_df if len(relations) == 1 else edges_df.distinct()

    def event_targets(self, relation: EventRelation) -> DataFrame:
        return self._accepted.select("event_id", relation.column).dropna().distinct()

    def events_with(
        self, relations: Sequence[EventRelation], **filters: str | None
    ) -> DataFrame:
        # An event whose rows all have the same targets has a single combination, so only the other events need joins.
        columns = [relation.column for relation in relations]
        df = save(
            matching(self.event_variants(relations), **filters).select(
                *EVENT_COLUMNS, *columns, "varies"
            )
        ).rows
        varying_df = df.filter("varies")
        target_dfs = [
            varying_df.select("event_id", column).dropna().distinct()
            for column in columns
        ]
        combinations_df = save(
            events.join_targets(
                varying_df.select(*EVENT_COLUMNS).distinct(), target_dfs
            )
        ).rows
        return df.filter("NOT varies").drop("varies").unionByName(combinations_df)

    def attributes(self) -> DataFrame:
        return (
            events.build_attribute_patches(self._accepted)
            .filter("attr_value IS NOT NULL")
            .drop("last_row_no")
        )

    def attribute_values(self, **keys: str) -> DataFrame:
        return events.attribute_values(self._accepted, keys)

    def agents(self) -> DataFrame:
        return events.agents(self._accepted)

    def thread_ends(self, thread_id: str | None = None) -> DataFrame:
        members = save(
            (self if thread_id is None else self._around(thread_id)).members(IN_THREAD)
        )
        last_df = save(
            _get_last_events(matching(members.rows, thread_id=thread_id))
        ).rows
        # Only sort the few threads that contain another thread's last event.
        end_events_df = last_df.groupBy(F.col("src_event_id").alias("event_id")).agg(
            F.expr("IF(count(*) = 1, min(thread_id), NULL) AS sole_thread")
        )
        shared_df = skew_safe_join(members.rows, end_events_df, "event_id").filter(
            "NOT thread_id <=> sole_thread"
        )
        to_link = save(
            skew_safe_join(
                members.rows,
                shared_df.select("thread_id").distinct(),
                "thread_id",
                "left_semi",
            )
        )
        return _add_next_types(
            last_df, links.thread_links(to_link.rows, to_link.row_count)
        )

    def _around(self, thread_id: str) -> DerivedGraph:
        """Build a subgraph from all rows of the events in this thread or in any thread sharing an event with it."""
        raw_df = self.inputs["shop_events"].select(
            "*", *strip_columns(event="event_id", thread="thread_id")
        )
        reachable_df = raw_df.filter(F.col("thread") == thread_id)
        for key in ("event", "thread", "event"):
            keys = save(reachable_df.select(key).distinct())
            reachable_df = prefilter_by_keys(
                raw_df.dropna(subset=key), keys.rows, [key], keys.row_count
            )
        return DerivedGraph(
            Inputs.of(
                self.spark, shop_events=save(reachable_df.drop("event", "thread")).rows
            )
        )

    @cached_property
    def rough_event_count(self) -> int:
        return self.inputs["shop_events"].count()

    @cached_property
    def _accepted(self) -> DataFrame:
        return events.accepted_rows(self.inputs["shop_events"])

    @cached_property
    def _hot_event_ids(self) -> list[str]:
        return find_hot_keys(
            self.inputs["shop_events"].select(stripped("event_id")),
            self.rough_event_count,
        )

    def _stubs(self, labels: Sequence[NodeLabel]) -> DataFrame | None:
        label_names = {label.name for label in labels}
        relations = [
            relation for relation in STUB_RELATIONS if relation.target in label_names
        ]
        return (
            events.get_referenced_keys(self._accepted, relations) if relations else None
        )


class StoredGraph(Graph):
    """Graph backed by one snapshot of a store. Loads committed later do not affect its results."""

    def __init__(self, snapshot: Snapshot):
        self.spark = snapshot.spark
        self.snapshot = snapshot

    def nodes(self, label: NodeLabel) -> DataFrame:
        return self.snapshot.read(tables.NODES[label]).select(*label.columns)

    def node_keys(self, labels: Sequence[NodeLabel]) -> DataFrame:
        return self.written_keys(labels).distinct()

    def written_keys(self, labels: Sequence[NodeLabel]) -> DataFrame:
        """Like ``node_keys``, but may contain duplicates."""
        # Nodes are never deleted, so superseded rows still have valid keys and need not be filtered out.
        return union_all(
            self.snapshot.history(tables.NODES[label]).selectExpr(
                f"'{label.name}' AS node_label", f"{label.id_column} AS node_key"
            )
            for label in labels
        )

    def keys(self, label: NodeLabel) -> DataFrame:
        return self.nodes(label).select(label.id_column)

    def edges(self, relation: Relation, known: Collection[NodeLabel] = ()) -> DataFrame:
        return _rename_edge_columns(
            self.snapshot.read(tables.EDGES, [relation.type]), relation
        )

    def event_types(self) -> DataFrame:
        return self.snapshot.read(tables.EVENT_TYPES).select(*design.TYPE_COLUMNS)

    def rules(self) -> DataFrame:
        return self.snapshot.read(tables.RULES).select(*design.RULE_COLUMNS)

    def event_rows(self) -> DataFrame:
        return (
            self.snapshot.read(tables.EVENT_LOG)
            .filter("occurred_at IS NOT NULL")
            .drop("line_hash", "rejected")
        )

    def events(self) -> DataFrame:
        return self.snapshot.read(tables.EVENTS).drop("logged_rows")

    def event_edges(self, *relations: EventRelation) -> DataFrame:
        return self.snapshot.read(
            tables.EVENT_EDGES, [relation.type for relation in relations]
        )

    def attributes(self) -> DataFrame:
        return (
            self.snapshot.read(tables.ATTRIBUTES)
            .filter("attr_value IS NOT NULL")
            .drop("last_row_no")
        )

    def attribute_values(self, **keys: str) -> DataFrame:
        key = F.col("attr_key")
        value = F.col("attr_value")
        agg_exprs = [
            F.max(F.when(key == attr_key, value)).alias(name)
            for name, attr_key in keys.items()
        ]
        return aggregate_sorted(
            self.attributes().filter(key.isin(*keys.values())), ["event_id"], *agg_exprs
        )

    def agents(self) -> DataFrame:
        return self.snapshot.read(tables.AGENTS)

    def links(self) -> DataFrame:
        has_stored_links = tables.NEXT.name in self.snapshot.folders
        return (
            self.snapshot.read(tables.NEXT).drop("cause")
            if has_stored_links
            else super().links()
        )

    def thread_ends(self, thread_id: str | None = None) -> DataFrame:
        last = save(
            _get_last_events(matching(self.members(IN_THREAD), thread_id=thread_id))
        )
        return _add_next_types(
            last.rows,
            prefilter_by_keys(
                self.links(), last.rows, ["src_event_id"], last.row_count
            ),
        )

    def event_summaries(self, id_filter: BloomFilter = MATCH_ALL_FILTER) -> DataFrame:
        """Return events with ``edge_count``, ``attr_count`` and ``report_qty`` (as a string).

        ``id_filter`` is a Bloom filter on event IDs, so the result may include false positives.
        """
        edges_df = id_filter.matching(self.event_edges(*EVENT_RELATIONS), ["event_id"])
        edge_counts_df = edges_df.groupBy("event_id").agg(
            F.count("*").alias("edge_count")
        )
        attr_summary_df = (
            id_filter.matching(self.attributes(), ["event_id"])
            .groupBy("event_id")
            .agg(
                F.count("*").alias("attr_count"),
                F.expr(
                    "max(IF(attr_key = 'reportQty', attr_value, NULL)) AS report_qty"
                ),
            )
        )
        events_df = id_filter.matching(self.events(), ["event_id"]).join(
            edge_counts_df, "event_id"
        )
        return events_df.join(attr_summary_df, "event_id", "left").fillna(
            0, ["attr_count"]
        )

    def with_origin(self, events_df: DataFrame) -> DataFrame:
        """Add the source folder, file and line of each event's first row, or nulls if it did not come from a file."""
        file_rows_df = self.event_rows().filter("file_path IS NOT NULL")
        lineage_df = file_rows_df.selectExpr(
            "event_id", "row_no AS first_row_no", *get_lineage_columns(file_rows_df)
        )
        return events_df.join(lineage_df, ["event_id", "first_row_no"], "left")

    @property
    def rough_event_count(self) -> int:
        return self.snapshot.written_rows(tables.EVENTS)

    def table(self, name: str) -> DataFrame:
        """Read a graph table by its name in ``tables.TABLE_NAMES``."""
        readers = (
            (LABELS, self.nodes),
            (RELATIONS.values(), self.edges),
            (EVENT_RELATIONS, self.members),
        )
        for definitions, reader in readers:
            for definition in definitions:
                if definition.name == name:
                    return reader(definition)
        table = tables.DEDICATED_TABLES[name]
        custom_readers = {
            tables.EVENT_TYPES: self.event_types,
            tables.RULES: self.rules,
            tables.EVENTS: self.events,
        }
        return (
            custom_readers[table]()
            if table in custom_readers
            else self.snapshot.read(table)
        )

    def table_counts(self) -> DataFrame:
        """Return ``(table_name, row_count)`` for every graph table, including empty ones."""
        df = tables.read_table_name_per_row(
            self.snapshot.read, self.snapshot.written_rows, "1L AS row_count"
        )
        zero_counts_df = names_frame(
            self.spark, "table_name", tables.TABLE_NAMES
        ).withColumn("row_count", F.lit(0))
        return (
            df.unionByName(zero_counts_df)
            .groupBy("table_name")
            .agg(F.sum("row_count").alias("row_count"))
        )


def open_graph(spark: SparkSession, folder: str) -> Graph:
    """Open the graph stored in a folder, or else derive one from its raw tables. Raises if the folder has neither."""
    if Store(spark, folder).snapshot().version:
        return open_stored_graph(spark, folder)
    inputs = Inputs.from_folder(spark, folder)
    if not any(name in inputs for name in SCHEMAS):
        raise FileNotFoundError(
            f"{folder} holds neither a stored graph nor any raw table"
        )
    return DerivedGraph(inputs)


def open_stored_graph(spark: SparkSession, folder: str) -> StoredGraph:
    """Open the latest version of the graph stored in a folder. Raises if there is none."""
    snapshot = Store(spark, folder).snapshot()
    if not any(
        table.name in snapshot.folders
        for table in (*tables.GRAPH_TABLES, tables.ATTRIBUTES)
    ):
        raise FileNotFoundError(f"No graph is stored in {folder}")
    return StoredGraph(snapshot)
