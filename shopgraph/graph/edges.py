"""Build static edges from edge files and extracts. Edge rows never create nodes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopgraph.functions.parsing import to_integer
from shopgraph.functions.text import strip_columns
from shopgraph.graph.catalog import FILE_RELATIONS, HAS_SEGMENT, RELATIONS, Relation
from shopgraph.graph.extracted import extract_edges
from shopgraph.operators import upsert
from shopgraph.operators.frames import union_all
from shopgraph.operators.key_filter import BloomFilter
from shopgraph.operators.skew import skew_safe_join
from shopgraph.sources.inputs import Inputs, get_lineage_columns

EDGE_ROW_COLUMNS = ("row_no", "rel_type", "src_id", "dst_id", "seq")
EDGE_KEY = ("rel_type", "src_key", "dst_key")
EDGE_MERGE_POLICIES = upsert.first_row_policies("seq")
# Rows rejected for these reasons can still produce an edge once their nodes are loaded.
RETRYABLE_REASONS = ("both_unknown", "source_unknown", "target_unknown")

_ENDPOINT_ATTRS = {"src": "source", "dst": "target"}


def read_edge_file_rows(inputs: Inputs) -> DataFrame:
    """Read the edge file rows, adding ``is_listed`` to flag relationship types that edge files may supply.

    An import folder replaces the planning database as the source, so its rows may supply every type.
    """
    lineage_cols = get_lineage_columns(inputs["edge_rows"])
    allowed_types_sql = ", ".join(
        f"'{relation.type}'"
        for relation in (RELATIONS.values() if lineage_cols else FILE_RELATIONS)
    )
    return inputs["edge_rows"].selectExpr(
        *EDGE_ROW_COLUMNS,
        *lineage_cols,
        f"rel_type IN ({allowed_types_sql}) AS is_listed",
    )


def edge_rows(inputs: Inputs, relation: Relation | None = None) -> DataFrame:
    """Return all candidate edge rows, optionally for a single relation. Rows from extracts have a null ``row_no``."""
    extracted_edges = (
        {} if relation in FILE_RELATIONS else extract_edges(inputs, with_repeats=True)
    )
    candidates_df = union_all(
        [read_edge_file_rows(inputs)]
        + [
            pairs_df.selectExpr("*", f"'{rel_type}' AS rel_type", "true AS is_listed")
            for rel_type, pairs_df in extracted_edges.items()
        ]
    )
    return (
        candidates_df.filter(f"is_listed AND rel_type = '{relation.type}'")
        if relation
        else candidates_df
    )


def add_endpoint_keys(df: DataFrame) -> DataFrame:
    """Add the stripped ``src_key`` and ``dst_key`` columns."""
    return df.select("*", *strip_columns(src_key="src_id", dst_key="dst_id"))


def _get_endpoint_label(endpoint: str) -> Column:
    map_entries_sql = ", ".join(
        f"'{rel_type}', '{getattr(relation, _ENDPOINT_ATTRS[endpoint]).name}'"
        for rel_type, relation in RELATIONS.items()
    )
    return F.expr(f"map({map_entries_sql})[rel_type]")


def get_endpoints(df: DataFrame) -> DataFrame:
    """Return ``(node_label, node_key)`` for both endpoints of each row, skipping unknown types and blank keys."""
    endpoint_structs = [
        F.struct(
            _get_endpoint_label(endpoint).alias("node_label"),
            F.col(f"{endpoint}_key").alias("node_key"),
        )
        for endpoint in _ENDPOINT_ATTRS
    ]
    return add_endpoint_keys(df).select(F.inline(F.array(*endpoint_structs))).dropna()


def find_unknown_endpoints(df: DataFrame, node_keys_df: DataFrame) -> DataFrame:
    """Return distinct endpoints with no matching node. Unlike a join, the aggregation shuffles a key once per task."""
    combined_df = union_all(
        [get_endpoints(df), node_keys_df.withColumn("is_node", F.lit(True))]
    )
    grouped_df = combined_df.groupBy("node_label", "node_key").agg(
        F.max("is_node").alias("is_node")
    )
    return grouped_df.filter("is_node IS NULL").drop("is_node")


def add_fast_path_flag(
    df: DataFrame, unknown_filter: BloomFilter, duplicate_filter: BloomFilter
) -> DataFrame:
    """Add ``is_plain``, which is true only for rows guaranteed to produce a valid edge with no duplicates.

    ``unknown_filter`` must contain every unknown endpoint, and ``duplicate_filter`` every duplicated ``EDGE_KEY``.
    """
    flagged_df = duplicate_filter.flagged(
        add_endpoint_keys(df), EDGE_KEY, "is_repeated"
    )
    is_fast_path = F.expr("is_listed <=> true AND NOT is_repeated")
    for endpoint in _ENDPOINT_ATTRS:
        node_cols = [f"{endpoint}_label", f"{endpoint}_key"]
        flagged_df = unknown_filter.flagged(
            flagged_df.withColumn(node_cols[0], _get_endpoint_label(endpoint)),
            node_cols,
            f"{endpoint}_unknown",
        )
        is_fast_path &= F.expr(
            f"{endpoint}_label IS NOT NULL AND {endpoint}_key IS NOT NULL AND NOT {endpoint}_unknown"
        )
    return flagged_df.select(*df.columns, is_fast_path.alias("is_plain"))


def add_rejection_reason(df: DataFrame, node_keys_df: DataFrame) -> DataFrame:
    """Add the endpoint keys and a rejection ``reason`` (null if valid). ``node_keys_df`` must have one row per node."""
    df = add_endpoint_keys(df)
    for endpoint in _ENDPOINT_ATTRS:
        df = df.withColumn(f"{endpoint}_label", _get_endpoint_label(endpoint))
        nodes_df = node_keys_df.selectExpr(
            f"node_key AS {endpoint}_key",
            f"node_label AS {endpoint}_label",
            f"true AS {endpoint}_found",
        )
        df = skew_safe_join(
            df, nodes_df, [f"{endpoint}_key", f"{endpoint}_label"], "left"
        )
    reason_sql = """CASE
        WHEN NOT is_listed THEN 'unknown_type'
        WHEN src_key IS NULL OR dst_key IS NULL THEN 'blank_id'
        WHEN src_found IS NULL AND dst_found IS NULL THEN 'both_unknown'
        WHEN src_found IS NULL THEN 'source_unknown'
        WHEN dst_found IS NULL THEN 'target_unknown'
    END"""
    return df.selectExpr(
        "* EXCEPT (is_listed, src_label, src_found, dst_label, dst_found)",
        f"{reason_sql} AS reason",
    )


def deduplicate_edges(df: DataFrame) -> DataFrame:
    """Keep one edge per type and key pair. Routing-to-segment edges take ``seq`` from their first row, even if null."""
    return upsert.fold(
        _parse_edge_rows(df), ["rel_type", "src_id", "dst_id"], EDGE_MERGE_POLICIES
    )


def build_fast_path_edges(df: DataFrame) -> DataFrame:
    """Build the same output as ``deduplicate_edges`` without a shuffle. All input rows must satisfy ``is_plain``."""
    return upsert.aggregate_unique_rows(
        _parse_edge_rows(add_endpoint_keys(df)),
        ["rel_type", "src_id", "dst_id"],
        EDGE_MERGE_POLICIES,
    )


def _parse_edge_rows(df: DataFrame) -> DataFrame:
    keyed_df = df.selectExpr(
        "row_no", "rel_type", "src_key AS src_id", "dst_key AS dst_id", "seq"
    )
    has_seq = F.col("rel_type") == HAS_SEGMENT.type
    return keyed_df.withColumns(
        {
            "seq": F.when(has_seq, to_integer("seq")),
            "row_no": F.when(has_seq, F.col("row_no")),
        }
    )
