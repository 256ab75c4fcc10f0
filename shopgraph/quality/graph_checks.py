"""Graph checks for referential integrity and for conformance of event traces to the designed process."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopgraph.functions.json_objects import json_members
from shopgraph.functions.text import stripped
from shopgraph.graph import design
from shopgraph.graph.catalog import (
    BOM_COMPONENT,
    CHECK_OUT,
    CONSUMES_CHILD_PART,
    HAS_STEP,
    IN_THREAD,
    INCLUDES_COMPONENT,
    RECEIVE_OUTSOURCED,
    STEP,
    STEP_AT_CENTER,
    STEP_OF_SEGMENT,
    STEP_OF_WORK_ORDER,
    NodeLabel,
    Relation,
)
from shopgraph.graph.events import EVENT_COLUMNS
from shopgraph.graph.model import Graph
from shopgraph.operators.frames import aggregate_sorted, empty_frame
from shopgraph.operators.key_filter import BloomFilter
from shopgraph.operators.ordered import OrderedGroups
from shopgraph.operators.skew import skew_safe_join, with_match_flag
from shopgraph.sources.scratch import MaterializedFrame, save

# Attribute keys that would shadow an event's own fields, and the keys allowed for each event type.
RESERVED_ATTRS = ("eventId", "eventType", "occurredAt", "threadId")
ALLOWED_ATTRS = {
    CHECK_OUT: ("isFinalSegment", "isOutsourced", "reportQty"),
    "ReceiveProductionToWarehouse": ("locationId", "lotId"),
    RECEIVE_OUTSOURCED: ("locationId", "lotId"),
    "InspectLot": ("verdict",),
}


def _find_unlinked_nodes(
    graph: Graph, label: NodeLabel, **required_relations: Relation
) -> DataFrame:
    """Return the label's nodes that are missing any required relation, with one flag column per relation."""
    nodes_df = graph.keys(label)
    for flag, relation in required_relations.items():
        nodes_df = with_match_flag(
            nodes_df, graph.edges(relation, known=[label]), label.id_column, flag
        )
    flagged_df = nodes_df.selectExpr(
        label.id_column, *[f"NOT {flag} AS {flag}" for flag in required_relations]
    )
    return flagged_df.filter(" OR ".join(required_relations))


def unlinked_components(graph: Graph) -> DataFrame:
    """Return BOM components that are missing an edge from a BOM or an edge to a part."""
    return _find_unlinked_nodes(
        graph,
        BOM_COMPONENT,
        missing_bom=INCLUDES_COMPONENT,
        missing_part=CONSUMES_CHILD_PART,
    )


def find_unlinked_steps(graph: Graph) -> DataFrame:
    """Return steps missing a schedule, work order, segment or work center. Reports by that dimension omit them."""
    return _find_unlinked_nodes(
        graph,
        STEP,
        missing_schedule=HAS_STEP,
        missing_work_order=STEP_OF_WORK_ORDER,
        missing_segment=STEP_OF_SEGMENT,
        missing_work_center=STEP_AT_CENTER,
    )


def unlinked_events(graph: Graph) -> DataFrame:
    """Return events that have no work order in any of their rows, or no segment in any of their rows."""
    event_rows = graph.for_reuse(
        graph.event_rows().select(
            "event_id", "event_type", "row_no", "work_order_id", "segment_id"
        )
    )
    candidate_ids = save(
        event_rows.filter("work_order_id IS NULL OR segment_id IS NULL").select(
            "event_id"
        )
    )
    flagged_df = aggregate_sorted(
        BloomFilter.of(candidate_ids.rows, candidate_ids.row_count).matching(
            event_rows, ["event_id"]
        ),
        ["event_id"],
        F.min_by("event_type", "row_no").alias("event_type"),
        F.expr("count(work_order_id) = 0 AS missing_work_order"),
        F.expr("count(segment_id) = 0 AS missing_segment"),
    )
    return flagged_df.filter("missing_work_order OR missing_segment")


def undeclared_events(graph: Graph) -> DataFrame:
    """Return events whose type is not declared in the designed process."""
    return (
        graph.events()
        .join(graph.event_types(), "event_type", "left_anti")
        .select(*EVENT_COLUMNS)
    )


def find_conflicting_events(graph: Graph) -> DataFrame:
    """Return event IDs with more than one type, time or thread, which keep-first deduplication would hide.

    Multiple distinct counts expand the input rows, so they are only computed for the few IDs whose rows differ.
    """
    fields_by_alias = {
        "type_count": "event_type",
        "time_count": "occurred_at",
        "thread_count": "thread_id",
    }
    versions = graph.event_rows().groupBy("event_id", *fields_by_alias.values()).count()
    conflicting_ids = (
        versions.groupBy("event_id")
        .agg(F.expr("sum(count) > max(count) AS differs"))
        .filter("differs")
    )
    return (
        skew_safe_join(versions, conflicting_ids, "event_id", "left_semi")
        .groupBy("event_id")
        .agg(
            F.sum("count").alias("accepted_rows"),
            *[
                F.count_distinct(field).alias(alias)
                for alias, field in fields_by_alias.items()
            ],
        )
    )


def time_regressions(graph: Graph) -> DataFrame:
    """Return out-of-order rows, whose timestamp is earlier than that of the previous row to arrive in their thread."""
    event_rows = graph.event_rows().select(
        "thread_id", "row_no", "event_id", "occurred_at"
    )
    consecutive_pairs = OrderedGroups(
        event_rows, "thread_id", ["row_no"], graph.rough_event_count
    ).with_next(next_row_no="row_no", next_event_id="event_id", next_at="occurred_at")
    return consecutive_pairs.filter("next_at < occurred_at").selectExpr(
        "next_row_no AS row_no",
        "thread_id",
        "next_event_id AS event_id",
        "next_at AS occurred_at",
        "row_no AS previous_row_no",
        "occurred_at AS previous_occurred_at",
    )


def attr_problems(
    graph: Graph, allowed: Mapping[str, Sequence[str]] = ALLOWED_ATTRS
) -> DataFrame:
    """Report ``attrs`` values that are not JSON objects, and keys that are reserved or not allowed for the type."""
    # Represent a non-object value as a single null key, so that one pass finds both kinds of problem.
    attr_keys = F.coalesce(
        F.array_distinct(json_members("attrs")["key"]), F.expr("array(string(NULL))")
    )
    exploded_df = (
        graph.event_rows()
        .filter(stripped("attrs").isNotNull())
        .withColumn("attr_key", F.explode(attr_keys))
    )
    key, is_allowed = F.col("attr_key"), F.lit(False)
    for event_type, allowed_keys in allowed.items():
        is_allowed |= (F.col("event_type") == event_type) & key.isin(*allowed_keys)
    finding = (
        F.when(key.isNull(), "not_an_object")
        .when(key.isin(*RESERVED_ATTRS), "reserved_key")
        .when(~is_allowed, "unknown_key")
    )
    return exploded_df.select(
        "row_no", "event_id", finding.alias("finding"), key
    ).filter("finding IS NOT NULL")


def _parse_rule_guards(graph: Graph) -> MaterializedFrame:
    """Materialize the rules with their parsed guards, and collect the attribute keys that the guards reference."""
    return save(design.parse_guards(graph.rules()), tested=F.collect_set("guard_key"))


@dataclass(frozen=True)
class GuardContext:
    """Rules with parsed guards, and the events' attribute ``values``, with one column per ``tested`` attribute."""

    rules: DataFrame
    tested: Mapping[str, str]
    values: DataFrame | None

    @classmethod
    def of(cls, graph: Graph) -> GuardContext:
        """Build the context from a graph's rules. ``values`` is None if no guard references an attribute."""
        rules = _parse_rule_guards(graph)
        keys_by_column = {
            f"tested_{index}": key for index, key in enumerate(rules.measures["tested"])
        }
        return cls(
            rules.rows,
            keys_by_column,
            graph.attribute_values(**keys_by_column) if keys_by_column else None,
        )

    def saved(self) -> GuardContext:
        """Return the context with ``values`` materialized for reuse across checks."""
        return replace(self, values=save(self.values).rows) if self.tested else self


def _with_actual_value(df: DataFrame, guards: GuardContext) -> DataFrame:
    """Add ``actual_value``, the value of the ``guard_key`` attribute for each row's ``event_id``."""
    if guards.tested:
        df = skew_safe_join(df, guards.values, "event_id", "left")
    value_exprs = [
        F.when(F.col("guard_key") == key, F.col(column))
        for column, key in guards.tested.items()
    ]
    return df.withColumn(
        "actual_value", F.coalesce(*value_exprs, F.lit(None).cast("string"))
    )


def _find_satisfied_guards(graph: Graph, guards: GuardContext) -> MaterializedFrame:
    """Return the distinct ``(event_id, guard_key, guard_value)`` rows where an event's attribute satisfies a guard."""
    keys_by_column = guards.tested
    if not keys_by_column:
        return MaterializedFrame(
            empty_frame(
                graph.spark, "event_id string, guard_key string, guard_value string"
            ),
            0,
        )
    key_value_structs = [
        F.struct(F.lit(key).alias("guard_key"), F.col(column).alias("guard_value"))
        for column, key in keys_by_column.items()
    ]
    event_attrs = guards.values.select(
        "event_id", F.inline(F.array(*key_value_structs))
    )
    return save(
        event_attrs.join(
            guards.rules, ["guard_key", "guard_value"], "left_semi"
        ).select(*event_attrs.columns)
    )


def broken_guards(graph: Graph, guards: GuardContext | None = None) -> DataFrame:
    """Return links that match a rule whose guard is unsupported or not satisfied by the source event."""
    guards = guards or GuardContext.of(graph)
    guarded_links = graph.links().join(
        guards.rules.filter("guard IS NOT NULL"), ["from_type", "to_type"]
    )
    guarded_links = guarded_links.withColumnRenamed("src_event_id", "event_id")
    finding_sql = """CASE
        WHEN guard_key IS NULL THEN 'unsupported'
        WHEN actual_value IS NULL THEN 'missing_key'
        WHEN actual_value <> guard_value THEN 'wrong_value'
    END"""
    return (
        _with_actual_value(guarded_links, guards)
        .selectExpr(
            "event_id AS src_event_id",
            "dst_event_id",
            "guard",
            f"{finding_sql} AS finding",
            "actual_value",
        )
        .filter("finding IS NOT NULL")
    )


def missing_successors(graph: Graph, guards: GuardContext | None = None) -> DataFrame:
    """Return events whose expected successor never occurs later in their thread.

    Each event is compared only with its thread's latest event of the expected type, which avoids sorting threads.
    """
    guards = guards or GuardContext.of(graph)
    members = graph.for_reuse(graph.members(IN_THREAD))
    latest_by_type = members.groupBy(
        "thread_id", F.col("event_type").alias("to_type")
    ).agg(F.expr("max(struct(occurred_at, event_id)) AS latest"))
    supported_rules = guards.rules.filter("guard IS NULL OR guard_key IS NOT NULL")
    expected_df = members.join(
        supported_rules.withColumnRenamed("from_type", "event_type"), "event_type"
    )
    # Use a Bloom filter to drop rows whose guard definitely fails before the shuffle.
    satisfied_guards = _find_satisfied_guards(graph, guards)
    expected_df = BloomFilter.of(
        satisfied_guards.rows, satisfied_guards.row_count
    ).flagged(expected_df, satisfied_guards.rows.columns, "may_hold")
    expected_df = expected_df.filter("guard IS NULL OR may_hold")
    unmatched_df = skew_safe_join(
        expected_df, latest_by_type, ["thread_id", "to_type"], "left"
    ).filter("latest IS NULL OR latest <= struct(occurred_at, event_id)")
    return (
        skew_safe_join(
            unmatched_df,
            satisfied_guards.rows.withColumn("holds", F.lit(True)),
            satisfied_guards.rows.columns,
            "left",
        )
        .filter("guard IS NULL OR holds")
        .selectExpr("thread_id", *EVENT_COLUMNS, "to_type AS expected_type")
    )
