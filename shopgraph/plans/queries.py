"""Entry points for multi-step jobs that run on a folder of raw tables. Output folders default to scratch space."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from shopgraph.graph import events, links, merging, tables
from shopgraph.graph.catalog import IN_THREAD
from shopgraph.graph.listing import flatten_graph
from shopgraph.graph.model import StoredGraph, open_graph, open_stored_graph
from shopgraph.operators.key_filter import BloomFilter
from shopgraph.operators.skew import skew_safe_join, prefilter_by_keys
from shopgraph.plans import (
    check_run,
    deliveries,
    event_store,
    extract_folder,
    import_files,
)
from shopgraph.plans.export import export_tables
from shopgraph.plans.import_files import (
    DESIGN_FILE_FORMAT,
    EXTRACT_IMPORT_FORMAT,
    MANUAL_IMPORT_FORMAT,
    TERMINAL_FILE_FORMAT,
    TERMINAL_FOLDER_NAME,
)
from shopgraph.plans.load import load
from shopgraph.sources import csv_lines
from shopgraph.sources.csv_records import read_folders
from shopgraph.sources.inputs import DESIGN_SCHEMAS, SCHEMAS, Inputs
from shopgraph.sources.scratch import save, scratch_path
from shopgraph.sources.store import Store, open_store

# Inputs required to build events, threads and links.
_TRACE_INPUTS = ("shop_events", *DESIGN_SCHEMAS)


def load_graph(
    spark: SparkSession, data_dir: str, graph_dir: str | None = None
) -> DataFrame:
    """Build or update the stored graph from extracts, files, design and events, and return row counts per table."""
    return load(
        Inputs.from_folder(spark, data_dir), open_store(spark, graph_dir)
    ).table_counts()


def load_graph_incremental(
    spark: SparkSession, data_dir: str, graph_dir: str | None = None
) -> DataFrame:
    """Apply pending deliveries to the stored graph, and report the changes per delivery and table."""
    return deliveries.load_deliveries(
        Inputs.from_folder(spark, data_dir), open_store(spark, graph_dir)
    )


def load_extract_folder(
    spark: SparkSession,
    data_dir: str,
    import_dir: str | None = None,
    graph_dir: str | None = None,
) -> DataFrame:
    """Write all extracts to an import folder, load that folder, and reconcile the row counts of its files."""
    import_dir = import_dir or scratch_path(spark, "import")
    extract_names = extract_folder.write_extracts(
        Inputs.from_folder(spark, data_dir), import_dir
    )
    lines = read_folders(spark, import_dir)
    inputs, graph = import_files.load_files(
        lines, EXTRACT_IMPORT_FORMAT, open_store(spark, graph_dir)
    )
    return extract_folder.reconcile_row_counts(inputs, graph.snapshot, extract_names)


def _read_import_lines(
    spark: SparkSession, data_dir: str, import_dirs: str | None
) -> DataFrame:
    if import_dirs:
        return read_folders(spark, import_dirs)
    return Inputs.from_folder(spark, data_dir, "import_csv_lines")["import_csv_lines"]


def _read_terminal_lines(
    spark: SparkSession, data_dir: str, terminal_dir: str | None
) -> DataFrame:
    if terminal_dir:
        return import_files.read_terminal_folder(spark, terminal_dir)
    return import_files.normalize_terminal_lines(
        Inputs.from_folder(spark, data_dir, "event_csv_lines")["event_csv_lines"]
    )


def load_import_folder(
    spark: SparkSession,
    data_dir: str,
    graph_dir: str | None = None,
    import_dirs: str | None = None,
) -> DataFrame:
    """Load folders of manually maintained node, edge, design and event files, and return the flattened graph.

    ``import_dirs`` is a folder or a glob pattern. If omitted, the files archived in ``data_dir`` are loaded.
    """
    lines = _read_import_lines(spark, data_dir, import_dirs)
    return flatten_graph(
        import_files.load_files(
            lines, MANUAL_IMPORT_FORMAT, open_store(spark, graph_dir)
        )[1]
    )


def check_import_files(
    spark: SparkSession, data_dir: str, import_dirs: str | None = None
) -> DataFrame:
    """Report unknown files, missing or ignored headers and malformed lines before a load, with the lines affected."""
    return csv_lines.file_findings(
        MANUAL_IMPORT_FORMAT.describe(_read_import_lines(spark, data_dir, import_dirs))
    )


def read_event_csv(
    spark: SparkSession,
    data_dir: str,
    graph_dir: str | None = None,
    terminal_dir: str | None = None,
) -> DataFrame:
    """Read offline terminal event exports with differing layouts into one DataFrame, keeping event fields as strings.

    Malformed lines are quarantined in the store. Files missing a required header are recorded there and logged.
    If ``terminal_dir`` is omitted, the files archived in ``data_dir`` are read.
    """
    lines = _read_terminal_lines(spark, data_dir, terminal_dir)
    file_metadata = save(TERMINAL_FILE_FORMAT.describe(lines)).rows
    with open_store(spark, graph_dir).transaction() as txn:
        import_files.record_file_issues(txn, lines, file_metadata)
    field_exprs = [f"cells['{name}'] AS {name}" for name in events.FIELDS]
    return csv_lines.parse_records(lines, file_metadata).selectExpr(
        "file_path AS file_name", "line_no", *field_exprs
    )


def load_terminal_events(
    spark: SparkSession,
    data_dir: str,
    graph_dir: str | None = None,
    terminal_dir: str | None = None,
) -> DataFrame:
    """Merge offline terminal exports into a stored graph, and return all events of the affected threads.

    New rows are numbered after all stored rows. If ``graph_dir`` is omitted, the graph comes from ``data_dir``.
    """
    lines = _read_terminal_lines(spark, data_dir, terminal_dir)
    store = _resolve_graph(spark, data_dir, graph_dir).snapshot.store
    inputs, graph = import_files.load_files(
        lines, TERMINAL_FILE_FORMAT, store, merging.patch_links
    )

    affected_threads = save(
        events.accepted_rows(inputs["shop_events"]).select("thread_id").distinct()
    )
    candidates = prefilter_by_keys(
        graph.members(IN_THREAD),
        affected_threads.rows,
        ["thread_id"],
        affected_threads.row_count,
    )
    members = save(
        skew_safe_join(candidates, affected_threads.rows, "thread_id", "left_semi")
    )
    event_filter = BloomFilter.of(
        members.rows.select("event_id"), members.row_count
    ).kept_by(save)
    causes = event_filter.matching(
        graph.snapshot.read(tables.NEXT), ["src_event_id"]
    ).select(*tables.NEXT.key, "cause")
    event_links = links.link_to_next_event(members.rows, members.row_count).join(
        causes, list(tables.NEXT.key), "left"
    )
    summaries = graph.with_origin(graph.event_summaries(event_filter))
    return skew_safe_join(
        event_links.withColumnRenamed("src_event_id", "event_id"), summaries, "event_id"
    ).selectExpr(
        "thread_id",
        *events.EVENT_COLUMNS,
        f"folder_name <=> '{TERMINAL_FOLDER_NAME}' AS from_terminal",
        *("dst_event_id AS next_event_id", "cause", "edge_count", "report_qty"),
    )


def relink_stored_graph(
    spark: SparkSession,
    data_dir: str,
    graph_dir: str | None = None,
    import_dirs: str | None = None,
) -> DataFrame:
    """Merge revised event types and rules into a stored graph, rebuild its links, and return their old and new causes.

    Only design files are read, from ``import_dirs`` if given and otherwise from any archive in ``data_dir``. Existing
    rules are not deleted. If ``graph_dir`` is omitted, the graph comes from ``data_dir``.
    """
    previous_graph = _resolve_graph(spark, data_dir, graph_dir)
    input_graph = open_graph(spark, data_dir)
    with previous_graph.snapshot.store.transaction() as txn:
        if (
            import_dirs
            or not isinstance(input_graph, StoredGraph)
            and "import_csv_lines" in input_graph.inputs
        ):
            lines = DESIGN_FILE_FORMAT.own_lines(
                _read_import_lines(spark, data_dir, import_dirs)
            )
            merging.merge_design(
                txn,
                import_files.ingest_files(
                    txn, lines, DESIGN_FILE_FORMAT, txn.scratch.save
                ),
            )
        merging.replace_links(txn)
    rebuilt_links = txn.read(tables.NEXT).withColumnRenamed("cause", "new_cause")
    return links.add_link_cause(rebuilt_links, previous_graph.rules()).selectExpr(
        *tables.NEXT.key,
        "from_type",
        "to_type",
        "cause AS old_cause",
        "new_cause AS cause",
    )


def event_store_lookup(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    event_type: str = "OperationCheckOut",
    start: datetime = datetime(2025, 10, 1),
    end: datetime = datetime(2025, 11, 1),
    event_id: str | None = None,
) -> DataFrame:
    """Write all events to the event store, then query it by ``event_id`` if given, or else by type and time range."""
    write_store = open_store(spark, store_dir)
    event_store.store_events(open_graph(spark, data_dir), write_store)
    read_store = Store(spark, write_store.root)
    if event_id is None:
        matches = event_store.find_by_type(read_store, event_type, start, end)
    else:
        matches = event_store.find_by_id(read_store, event_id)
    return matches.select("event_id", "occurred_at", "event_day", "thread_id")


def _open_or_load_graph(
    spark: SparkSession, data_dir: str, needed: Iterable[str] = SCHEMAS
) -> StoredGraph:
    """Open the graph stored in ``data_dir``. If the folder contains raw tables, load the ``needed`` ones first."""
    graph = open_graph(spark, data_dir)
    return (
        graph
        if isinstance(graph, StoredGraph)
        else load(graph.inputs.only(needed), open_store(spark))
    )


def _resolve_graph(
    spark: SparkSession, data_dir: str, graph_dir: str | None
) -> StoredGraph:
    return (
        open_stored_graph(spark, graph_dir)
        if graph_dir
        else _open_or_load_graph(spark, data_dir, _TRACE_INPUTS)
    )


def run_graph_checks(
    spark: SparkSession, data_dir: str, output_folder: str | None = None
) -> DataFrame:
    """Check the graph in ``data_dir``, write the findings and return their counts. Raw tables are loaded first."""
    graph = _open_or_load_graph(spark, data_dir, check_run.CHECKED_INPUTS)
    return check_run.run_checks(graph, output_folder or scratch_path(spark, "findings"))


def export_graph_tables(
    spark: SparkSession, data_dir: str, output_folder: str | None = None
) -> DataFrame:
    """Export each graph table as plain Parquet for other tools, and list the tables with their columns and sizes."""
    return export_tables(
        _open_or_load_graph(spark, data_dir),
        output_folder or scratch_path(spark, "tables"),
    )
