"""Export the stored graph as plain Parquet that can be read without knowing about store versions."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from shopgraph.graph.model import StoredGraph
from shopgraph.graph.tables import TABLE_NAMES
from shopgraph.operators.frames import literal_frame
from shopgraph.session import run_concurrently
from shopgraph.sources import files
from shopgraph.sources.parquet import write_with_metrics

ATTRIBUTES_TABLE_NAME = "EventAttribute"
# Downstream tools use the _SUCCESS marker to detect that a table is complete.
_SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}


def export_tables(graph: StoredGraph, output_folder: str) -> DataFrame:
    """Export all tables and the event attributes from one snapshot, and return their schemas, row counts and folders.

    Each export goes to a new folder (``export-0001``, ``export-0002`` and so on), so earlier exports stay intact for
    concurrent readers.
    """
    previous = [
        name
        for name in files.list_names(graph.spark, output_folder)
        if name.removeprefix("export-").isdigit()
    ]
    run_dir = f"export-{max((int(name.removeprefix('export-')) for name in previous), default=0) + 1:04d}"

    def export_table(name: str) -> tuple[str, str, int, str]:
        df = graph.attributes() if name == ATTRIBUTES_TABLE_NAME else graph.table(name)
        row_count, _ = write_with_metrics(
            df, f"{output_folder}/{run_dir}/{name}", options=_SUCCESS_MARKER_OPTIONS
        )
        table_schema = ", ".join(f"{column} {dtype}" for column, dtype in df.dtypes)
        return name, table_schema, row_count, f"{run_dir}/{name}"

    manifest = run_concurrently(
        graph.spark,
        *[
            partial(export_table, name)
            for name in (*TABLE_NAMES, ATTRIBUTES_TABLE_NAME)
        ],
    )
    schema = "table_name string, table_schema string, row_count bigint, folder string"
    return literal_frame(graph.spark, manifest, schema)
