"""Raw input checks that report data a load would drop, deduplicate or ignore."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopgraph.extracts.orders import get_active_instructions
from shopgraph.functions.parsing import to_instant
from shopgraph.functions.text import stripped
from shopgraph.graph import catalog, edges, events, nodes
from shopgraph.graph.catalog import FILE_RELATIONS, LABELS
from shopgraph.graph.model import DerivedGraph
from shopgraph.operators.frames import union_all
from shopgraph.sources.inputs import Inputs
from shopgraph.sources.scratch import save

# Event fields that are used as keys and should have no leading or trailing whitespace.
KEY_FIELDS = (
    "event_id",
    "thread_id",
    "work_order_id",
    "product_segment_id",
    "agent_id",
    "doc_id",
)

# Labels whose keys should be unique within the node files.
UNIQUE_LABELS = (
    catalog.SALES_ORDER,
    catalog.ORDER_ITEM,
    catalog.PART,
    catalog.WORK_ORDER,
    catalog.WORK_CENTER,
    catalog.REPORT,
    catalog.SEGMENT,
    catalog.SYSTEM,
    catalog.RECEIPT,
)


def find_event_row_issues(raw_events: DataFrame) -> DataFrame:
    """Return ``(row_no, field, problem)`` for each missing required field, invalid timestamp and untrimmed key."""
    is_invalid_timestamp = (
        to_instant("occurred_at").isNull() & stripped("occurred_at").isNotNull()
    )
    checks = [
        *[
            (field, "missing", stripped(field).isNull())
            for field in events.REQUIRED_FIELDS
        ],
        ("occurred_at", "bad_time", is_invalid_timestamp),
        *[(field, "padded", stripped(field) != F.col(field)) for field in KEY_FIELDS],
    ]
    # Concatenate findings into one string. It is empty for valid rows, so only the few invalid rows are exploded.
    findings = F.concat_ws(
        " ",
        *[
            F.when(condition, f"{field}:{problem}")
            for field, problem, condition in checks
        ],
    )
    return raw_events.withColumn("findings", findings).selectExpr(
        "row_no",
        "explode(str_to_map(nullif(findings, ''), ' ', ':')) AS (field, problem)",
    )


def find_duplicate_keys(inputs: Inputs) -> DataFrame:
    """Return keys that appear in more than one row of the same input, before a load deduplicates them."""
    key_specs = {
        "salesorder": (inputs["salesorder"], catalog.ORDER_ITEM.name, "oid"),
        "material": (inputs["material"], catalog.PART.name, "part_no"),
        "kanban_produceinstruction": (
            get_active_instructions(inputs["kanban_produceinstruction"]),
            catalog.WORK_ORDER.name,
            "work_order_no",
        ),
        "workcenter": (
            inputs["workcenter"],
            catalog.WORK_CENTER.name,
            "work_center_id",
        ),
        "event_types": (inputs["event_types"], "EventType", "event_type"),
        "shop_events": (
            events.accepted_rows(inputs["shop_events"]),
            "Event",
            "event_id",
        ),
    }
    key_dfs = [
        df.select(F.lit(table), F.lit(label), stripped(key_column)).toDF(
            "input_table", "node_label", "node_key"
        )
        for table, (df, label, key_column) in key_specs.items()
    ]
    valid_node_rows = nodes.parse_node_rows(inputs, UNIQUE_LABELS).filter(
        "reason IS NULL"
    )
    return (
        union_all(
            [
                *key_dfs,
                valid_node_rows.selectExpr(
                    "'node_rows' AS input_table", "node_label", "node_key"
                ),
            ]
        )
        .filter("node_key IS NOT NULL")
        .groupBy("input_table", "node_label", "node_key")
        .agg(F.count("*").alias("row_count"))
        .filter("row_count > 1")
    )


def find_header_issues(inputs: Inputs) -> DataFrame:
    """Report unknown labels, missing key headers and unknown headers in the node files, with affected row counts."""
    header_counts = (
        inputs["node_rows"]
        .groupBy("node_label", F.map_keys("cells").alias("headers"))
        .count()
    )

    def build_lookup_sql(headers_by_label: dict[str, list[str]]) -> str:
        entries = [
            f"'{name}', array({', '.join(map(repr, headers))})"
            for name, headers in headers_by_label.items()
        ]
        return f"map({', '.join(entries)})[node_label]"

    key_headers_sql = build_lookup_sql(
        {label.name: label.key_headers for label in LABELS}
    )
    known_headers_sql = build_lookup_sql(
        {label.name: label.headers(inputs.files_hold_extracts) for label in LABELS}
    )
    findings_sql = """IF(
        key_headers IS NULL,
        array(struct('unknown_label', string(NULL))),
        concat(
            IF(arrays_overlap(headers, key_headers), array(), array(struct('no_key_header', string(NULL)))),
            transform(array_except(headers, known_headers), header -> struct('unknown_header' AS col1, header AS col2))
        )
    )"""
    return (
        header_counts.selectExpr(
            "*",
            f"{key_headers_sql} AS key_headers",
            f"{known_headers_sql} AS known_headers",
        )
        .selectExpr(
            "node_label", "count", f"inline({findings_sql}) AS (finding, header_name)"
        )
        .groupBy("node_label", "finding", "header_name")
        .agg(F.sum("count").alias("row_count"))
    )


def rejected_edges(inputs: Inputs) -> DataFrame:
    """Return the rejected edge file rows with their raw values and the rejection reason."""
    endpoint_labels = {
        endpoint
        for relation in FILE_RELATIONS
        for endpoint in (relation.source, relation.target)
    }
    labels = [
        label
        for label in LABELS
        if label in endpoint_labels or inputs.files_hold_extracts
    ]
    node_keys = save(DerivedGraph(inputs).node_keys(labels)).rows
    rejected_df = edges.add_rejection_reason(
        edges.read_edge_file_rows(inputs), node_keys
    ).filter("reason IS NOT NULL")
    return rejected_df.select("row_no", "rel_type", "src_id", "dst_id", "reason")
