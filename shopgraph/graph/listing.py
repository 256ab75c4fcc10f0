"""Flatten a stored graph into one DataFrame of nodes, edges and properties, for inspecting and comparing loads."""

from __future__ import annotations

from pyspark.sql import DataFrame

from shopgraph.graph import design, tables
from shopgraph.graph.catalog import INTEGER, LABELS, TEXT, TIME
from shopgraph.graph.model import StoredGraph
from shopgraph.graph.nodes import VALUE_COLUMNS, unpivot_properties_sql
from shopgraph.operators.frames import union_all

_UTC_TIME_SQL = (
    "TIMESTAMP_NTZ '1970-01-01' + INTERVAL 1 MICROSECOND * unix_micros(occurred_at)"
)

# Maps each stored table that has properties to its (name, SQL expression, kind) tuples.
_PROPERTIES = {
    **{
        tables.NODES[label]: [
            (prop.name, prop.name, prop.kind)
            for prop in label.properties
            if prop.headers
        ]
        for label in LABELS
    },
    tables.EVENT_TYPES: [(name, name, TEXT) for name in design.TYPE_COLUMNS[1:]],
    tables.RULES: [(name, name, TEXT) for name in design.RULE_COLUMNS[2:]],
    tables.EVENTS: [
        ("eventType", "event_type", TEXT),
        ("occurredAt", _UTC_TIME_SQL, TIME),
        ("threadId", "first_thread_id", TEXT),
    ],
    tables.AGENTS: [("role", "agent_role", TEXT)],
    tables.EDGES: [("sequence", "seq", INTEGER)],
    tables.NEXT: [("cause", "cause", TEXT)],
}


def flatten_graph(graph: StoredGraph) -> DataFrame:
    """Return one ``exists`` property row per node and edge, plus one row per non-null property or attribute.

    For edges, ``node_key`` is the source and ``target_key`` is the target.
    """
    property_dfs = [
        graph.snapshot.read(table).selectExpr(
            f"{name_expr} AS table_name",
            f"{table.key[0]} AS node_key",
            f"{table.key[1] if len(table.key) > 1 else 'string(NULL)'} AS target_key",
            unpivot_properties_sql(
                [("exists", "NULL", TEXT), *_PROPERTIES.get(table, [])]
            ),
        )
        for table, name_expr in tables.TABLE_NAME_EXPRS.items()
    ]
    attributes_df = graph.attributes().selectExpr(
        "'Event' AS table_name",
        "event_id AS node_key",
        "'attrs.' || attr_key AS property",
        "attr_value AS text_value",
    )
    has_value = " OR ".join(f"{column} IS NOT NULL" for column in VALUE_COLUMNS)
    return union_all([*property_dfs, attributes_df]).filter(
        f"property = 'exists' OR {has_value}"
    )
