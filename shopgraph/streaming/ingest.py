"""Streaming jobs that merge event files and node files into the stored graph."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopgraph.graph import merging
from shopgraph.graph.catalog import NodeLabel
from shopgraph.graph.tables import NEXT
from shopgraph.plans.import_files import MANUAL_IMPORT_FORMAT, FileFormat, ingest_files
from shopgraph.plans.load import merge_inputs
from shopgraph.sources.inputs import Inputs
from shopgraph.sources.store import Transaction
from shopgraph.streaming.runner import StreamJob


def event_ingest(keep_links: bool = False) -> StreamJob:
    """Merge events, their edges and attributes, and the nodes that they reference.

    Existing links are kept up to date. With ``keep_links``, links are also built for a store that has none.
    """

    def update_links(txn: Transaction) -> None:
        if keep_links or NEXT.name in txn.folders:
            merging.patch_links(txn)

    return StreamJob(
        "shop_events",
        lambda txn, raw: merge_inputs(
            txn, Inputs.of(txn.spark, shop_events=raw), update_links
        ),
    )


def with_csv_source(
    job: StreamJob, file_format: FileFormat = MANUAL_IMPORT_FORMAT
) -> StreamJob:
    """Adapt a job to consume the raw lines of complete CSV files. Files not for its input table are ignored."""
    file_format = file_format.only(job.source)

    def process_batch(txn: Transaction, lines: DataFrame) -> None:
        matching_lines = txn.scratch.save(file_format.own_lines(lines)).rows
        job.apply(
            txn,
            job.prepare(
                ingest_files(txn, matching_lines, file_format, txn.scratch.save)[
                    job.source
                ]
            ),
        )

    return StreamJob("import_csv_lines", process_batch)


def node_upsert(labels: Sequence[NodeLabel]) -> StreamJob:
    """Upsert node file rows for the given labels into their stored tables, and quarantine rejected rows."""
    return StreamJob(
        "node_rows",
        apply=lambda txn, lines: merging.merge_nodes(
            txn, Inputs.of(txn.spark, node_rows=lines), labels
        ),
        prepare=lambda lines: lines.filter(
            F.col("node_label").isin([label.name for label in labels])
        ),
    )
