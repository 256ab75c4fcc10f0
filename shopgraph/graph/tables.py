"""Table definitions for the stored graph and its quarantine tables."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from shopgraph.graph.catalog import (
    EVENT_RELATIONS,
    LABELS,
    RELATIONS,
    EventRelation,
    Relation,
)
from shopgraph.graph.design import RULE_COLUMNS, TYPE_COLUMNS
from shopgraph.graph.events import FIELDS
from shopgraph.operators.frames import union_all
from shopgraph.sources.inputs import LINEAGE_COLUMNS
from shopgraph.sources.store import Table


def _string_columns(*names: str) -> dict[str, str]:
    return dict.fromkeys(names, "string")


def _row_version_columns(*names: str) -> dict[str, str]:
    """Define a version column per column: the number of the row that set it, so late-arriving older rows are ignored."""
    return {f"{name}_row_no": "bigint" for name in names}


def _define_log_table(
    name: str, content_columns: dict[str, str], **extra_columns: str
) -> Table:
    """Define a table of input lines, keyed by row number and content so that reloading is idempotent."""
    # Strings in arrival order compress better without delta encoding.
    options = {"parquet.writer.version": "v1"}
    return Table(
        name,
        {"row_no": "bigint", **content_columns, **extra_columns, **LINEAGE_COLUMNS},
        key=["row_no", *content_columns],
        write_options=options,
    )


_ROW_RANGE_COLUMNS = {"first_row_no": "bigint", "last_row_no": "bigint"}

NODES = {
    label: Table(
        f"nodes/{label.name}",
        _string_columns(label.id_column)
        | {prop.name: prop.kind for prop in label.properties}
        | _row_version_columns(*[prop.name for prop in label.properties])
        | {"in_extract": "boolean", "file_rows": "bigint", **_ROW_RANGE_COLUMNS},
        key=[label.id_column],
    )
    for label in LABELS
}
# Each relationship type is stored in its own directories. They share a schema, so one job merges all of them.
EDGES = Table(
    "edges",
    _string_columns("rel_type", "src_id", "dst_id")
    | {"seq": "bigint", "first_row_no": "bigint"},
    key=["src_id", "dst_id", "rel_type"],
    split_by="rel_type",
)

EVENT_TYPES = Table(
    "event_types",
    _string_columns(*TYPE_COLUMNS) | _row_version_columns(*TYPE_COLUMNS[1:]),
    key=["event_type"],
)
RULES = Table(
    "rules",
    _string_columns(*RULE_COLUMNS) | {"last_row_no": "bigint"},
    key=["from_type", "to_type"],
)

_EVENT_SCHEMA = _string_columns("event_id", "event_type") | {"occurred_at": "timestamp"}
EVENTS = Table(
    "events",
    _EVENT_SCHEMA
    | _string_columns("first_thread_id")
    | {"accepted_rows": "bigint", **_ROW_RANGE_COLUMNS, "logged_rows": "bigint"},
    key=["event_id"],
    sorted_by=["event_id"],
)
# Event types and timestamps are denormalized onto edges and links, so traces can be read without a join.
EVENT_EDGES = Table(
    "event_edges",
    _string_columns("rel_type") | _EVENT_SCHEMA | _string_columns("target_id"),
    key=["event_id", "target_id", "rel_type"],
    split_by="rel_type",
    sorted_by=["target_id"],
)
NEXT = Table(
    "next",
    _string_columns("src_event_id", "dst_event_id", "cause", "from_type", "to_type")
    | {"from_at": "timestamp", "to_at": "timestamp", "thread_count": "bigint"},
    key=["src_event_id", "dst_event_id"],
)
# A deleted attribute is kept as a tombstone (null value), so a row older than the deletion cannot restore it.
ATTRIBUTES = Table(
    "event_attributes",
    _string_columns("event_id", "attr_key", "attr_value") | {"last_row_no": "bigint"},
    key=["event_id", "attr_key"],
)
THREADS = Table("threads", _string_columns("thread_id"), key=["thread_id"])
AGENTS = Table(
    "agents",
    _string_columns("agent_id", "agent_role") | {"first_row_no": "bigint"},
    key=["agent_id"],
)

# Every parsed event row. Rejected rows have a null timestamp and keep their raw fields.
EVENT_LOG = _define_log_table(
    "event_log",
    {"line_hash": "bigint"},
    **_EVENT_SCHEMA,
    **_string_columns(
        *[relation.column for relation in EVENT_RELATIONS], "agent_role", "attrs"
    ),
    rejected=f"struct<{', '.join(f'{field}: string' for field in FIELDS)}>",
)
NODE_LOG = _define_log_table("node_log", _string_columns("node_label", "node_key"))
REJECTED_EVENTS = _define_log_table(
    "rejected_events", _string_columns(*FIELDS), reason="string"
)
UNREADABLE_ATTRS = _define_log_table(
    "unreadable_attrs", _string_columns("event_id", "attrs")
)
REJECTED_NODES = _define_log_table(
    "rejected_nodes", _string_columns("node_label", "cells"), reason="string"
)
REJECTED_EDGES = _define_log_table(
    "rejected_edges",
    _string_columns("rel_type", "src_id", "dst_id", "seq"),
    reason="string",
)
MALFORMED_LINES = Table(
    "malformed_lines",
    LINEAGE_COLUMNS | _string_columns("line_text", "reason"),
    key=[*LINEAGE_COLUMNS, "line_text"],
)
_FINDING_SCHEMA = _string_columns("folder_name", "file_path", "finding", "header_name")
FILE_FINDINGS = Table(
    "file_findings",
    _FINDING_SCHEMA | {"line_count": "bigint"},
    key=list(_FINDING_SCHEMA),
)

GRAPH_TABLES = (
    *NODES.values(),
    EDGES,
    EVENT_TYPES,
    RULES,
    EVENTS,
    EVENT_EDGES,
    NEXT,
    THREADS,
    AGENTS,
)
QUARANTINE_TABLES = (
    REJECTED_EVENTS,
    UNREADABLE_ATTRS,
    REJECTED_NODES,
    REJECTED_EDGES,
    MALFORMED_LINES,
    FILE_FINDINGS,
)
ALL_TABLES = (*GRAPH_TABLES, ATTRIBUTES, EVENT_LOG, NODE_LOG, *QUARANTINE_TABLES)

# Graph tables with dedicated storage, keyed by the logical table name used in reports.
DEDICATED_TABLES = {
    "EventType": EVENT_TYPES,
    "Event": EVENTS,
    "Thread": THREADS,
    "Agent": AGENTS,
    "EventType-TRIGGERS-EventType": RULES,
    "Event-NEXT-Event": NEXT,
}
TABLE_NAMES = (
    *[label.name for label in LABELS],
    *[relation.name for relation in (*RELATIONS.values(), *EVENT_RELATIONS)],
    *DEDICATED_TABLES,
)


def _table_name_expr(relations: Sequence[Relation | EventRelation]) -> str:
    map_entries = ", ".join(
        f"'{relation.type}', '{relation.name}'" for relation in relations
    )
    return f"map({map_entries})[rel_type]"


# Maps each stored graph table to a SQL expression for a row's logical table name.
TABLE_NAME_EXPRS = {
    **{table: f"'{label.name}'" for label, table in NODES.items()},
    EDGES: _table_name_expr(list(RELATIONS.values())),
    EVENT_EDGES: _table_name_expr(EVENT_RELATIONS),
    **{table: f"'{name}'" for name, table in DEDICATED_TABLES.items()},
}
# The inverse: maps each stored table to its logical table names and the SQL predicates that select their rows.
TABLE_NAME_FILTERS = {
    **{table: {label.name: "true"} for label, table in NODES.items()},
    EDGES: {
        relation.name: f"rel_type = '{relation.type}'"
        for relation in RELATIONS.values()
    },
    EVENT_EDGES: {
        relation.name: f"rel_type = '{relation.type}'" for relation in EVENT_RELATIONS
    },
    **{table: {name: "true"} for name, table in DEDICATED_TABLES.items()},
}


def read_table_name_per_row(
    read_table: Callable[[Table], DataFrame],
    get_size: Callable[[Table], int],
    *extra_exprs: str,
) -> DataFrame:
    """Return the logical ``table_name`` and ``extra_exprs`` for each row of the graph tables, skipping empty tables."""
    tables_to_read = [table for table in TABLE_NAME_EXPRS if get_size(table)] or [
        EVENTS
    ]
    return union_all(
        read_table(table).selectExpr(
            f"{TABLE_NAME_EXPRS[table]} AS table_name", *extra_exprs
        )
        for table in tables_to_read
    )
