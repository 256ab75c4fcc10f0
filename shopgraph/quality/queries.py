"""Entry points for running checks on a folder of raw tables. Graph checks also accept a stored graph folder."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from shopgraph.graph.model import open_graph
from shopgraph.quality import graph_checks, input_checks
from shopgraph.sources.inputs import Inputs


def check_event_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find raw event rows with a missing required field, an invalid timestamp or an untrimmed key."""
    return input_checks.find_event_row_issues(
        Inputs.from_folder(spark, data_dir, "shop_events")["shop_events"]
    )


def check_unique_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find keys that are duplicated within an input but must be unique in the graph."""
    return input_checks.find_duplicate_keys(Inputs.from_folder(spark, data_dir))


def check_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find renamed and unknown headers in the node files, and count the affected rows."""
    return input_checks.find_header_issues(
        Inputs.from_folder(spark, data_dir, "node_rows")
    )


def check_rejected_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the edge file rows that a load would reject, with the rejection reason."""
    return input_checks.rejected_edges(Inputs.from_folder(spark, data_dir, "edge_rows"))


def check_bom_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find components that are not linked to both a BOM and a part."""
    return graph_checks.unlinked_components(open_graph(spark, data_dir))


def check_step_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find production steps that are missing a link to a schedule, work order, segment or work center."""
    return graph_checks.find_unlinked_steps(open_graph(spark, data_dir))


def check_event_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find events that are missing a link to a work order or product segment."""
    return graph_checks.unlinked_events(open_graph(spark, data_dir))


def check_event_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find events whose type is not declared in the designed process."""
    return graph_checks.undeclared_events(open_graph(spark, data_dir))


def check_conflicting_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find event IDs that were resent with a different type, timestamp or thread."""
    return graph_checks.find_conflicting_events(open_graph(spark, data_dir))


def check_time_regressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find event rows whose timestamp is earlier than that of the previous row in their thread."""
    return graph_checks.time_regressions(open_graph(spark, data_dir))


def check_attrs(
    spark: SparkSession,
    data_dir: str,
    allowed: Mapping[str, Sequence[str]] = graph_checks.ALLOWED_ATTRS,
) -> DataFrame:
    """Find malformed event attributes, reserved keys, and keys that ``allowed`` does not list for the event type."""
    return graph_checks.attr_problems(open_graph(spark, data_dir), allowed)


def check_guards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find event transitions that occurred even though their rule's guard was not satisfied."""
    return graph_checks.broken_guards(open_graph(spark, data_dir))


def check_missing_successors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find events whose expected successor never occurs later in their thread."""
    return graph_checks.missing_successors(open_graph(spark, data_dir))
