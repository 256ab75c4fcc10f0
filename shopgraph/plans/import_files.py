"""Load CSV import folders and offline terminal exports into a stored graph.

An import folder may contain any of the following paths, matched ignoring ASCII case. Each may also be a directory of
part files, each with its own header::

    nodes/n_<Label>.csv
    edges/r_<Source>_<type>_<Target>.csv                     or in relations/; the type without its underscores
    e_eventType.csv, e_triggers.csv, e_event.csv             or in event/

Files have no row numbers, so the store assigns them. A file is identified by its folder, path and content hash. New
files get the next free ranges, ordered by folder and path, and previously ingested files reuse their original range.
Reloading a file is therefore idempotent, even after later loads, while an edited file is treated as new and overrides
its previous version.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopgraph.graph import events, merging, tables
from shopgraph.graph.catalog import HAS_SEGMENT, LABELS, RELATIONS, NodeLabel, Relation
from shopgraph.graph.model import StoredGraph
from shopgraph.operators.ordered import OrderedGroups
from shopgraph.plans.load import merge_inputs
from shopgraph.session import run_concurrently
from shopgraph.sources import csv_lines
from shopgraph.sources.csv_files import camel_case
from shopgraph.sources.csv_lines import Field, Layout, ascii_lower
from shopgraph.sources.csv_records import read_folders
from shopgraph.sources.inputs import LINEAGE_COLUMNS, Inputs
from shopgraph.sources.scratch import MaterializedFrame, save
from shopgraph.sources.store import Store, Table, Transaction

logger = logging.getLogger(__name__)

_SOURCE_COLUMNS = ("folder_name", "source_path")
INGESTED_FILES = Table(
    "known_files",
    dict.fromkeys([*_SOURCE_COLUMNS, "content"], "string")
    | {"first_row_no": "bigint", "last_row_no": "bigint"},
    key=["content", *_SOURCE_COLUMNS],
)
# Placeholder folder name for terminal files, which do not belong to an import folder.
TERMINAL_FOLDER_NAME = "(terminals)"

# Map a part file to its parent directory, so that all parts are treated as one source file.
_SOURCE_PATH_SQL = r"regexp_replace(file_path, r'(?i)(\.csv)/[^/]+\.csv\z', '$1')"

_EVENTS_LAYOUT = Layout(
    "shop_events",
    [Field(n, [camel_case(n)], n in events.REQUIRED_FIELDS) for n in events.FIELDS],
)
_EVENT_TYPES_LAYOUT = Layout(
    "event_types",
    [
        Field("event_type", ["name", "eventType"], required=True),
        Field("event_type_zh_tw", ["label_zh_tw", "eventType_zh_tw"]),
        Field("description", ["description"]),
    ],
)
_TRIGGER_RULES_LAYOUT = Layout(
    "trigger_rules",
    [
        Field("from_type", ["fromType"], required=True),
        Field("to_type", ["toType"], required=True),
        *[Field(name, [name]) for name in ("guard", "guard_zh", "notes")],
    ],
)


@dataclass(frozen=True)
class FileFormat:
    """Defines which files to read and how to parse them.

    A layout's ``kind`` is the target input name, optionally followed by a node label or relationship type.
    """

    layouts: Mapping[str, Layout]
    # SQL expression that computes a file's key in ``layouts``.
    layout_key: str = ascii_lower(_SOURCE_PATH_SQL)
    ignore_case: bool = True
    with_extracts: bool = False

    def describe(self, lines: DataFrame) -> DataFrame:
        return csv_lines.describe_files(
            lines, self.layouts, F.expr(self.layout_key), self.ignore_case
        )

    def only(self, *input_names: str) -> FileFormat:
        """Return a copy restricted to the layouts that populate the given inputs."""
        return replace(
            self,
            layouts={
                key: layout
                for key, layout in self.layouts.items()
                if layout.kind.startswith(input_names)
            },
        )

    def own_lines(self, lines: DataFrame) -> DataFrame:
        """Filter to the lines of files that match one of this format's layouts."""
        return lines.filter(F.expr(self.layout_key).isin(*self.layouts))


def _node_layout(label: NodeLabel, with_extracts: bool) -> Layout:
    properties = [prop for prop in label.properties if prop.headers or with_extracts]
    key_field = Field(label.key_headers[0], label.key_headers, required=True)
    return Layout(
        f"node_rows/{label.name}",
        [
            key_field,
            *[Field(prop.name, prop.accepted_headers(True)) for prop in properties],
        ],
    )


def _edge_layout(relation: Relation) -> Layout:
    endpoint_fields = [
        Field("src_id", relation.source.key_headers, True),
        Field("dst_id", relation.target_headers, True),
    ]
    return Layout(
        f"edge_rows/{relation.type}",
        endpoint_fields
        + [Field("seq", ["sequence", "seq"])] * (relation == HAS_SEGMENT),
    )


def _build_folder_format(with_extracts: bool) -> FileFormat:
    layouts = {
        f"nodes/n_{label.name}.csv": _node_layout(label, with_extracts)
        for label in LABELS
    }
    for relation in RELATIONS.values():
        file_name = f"r_{relation.source.name}_{relation.type.replace('_', '')}_{relation.target.name}.csv"
        paths = [f"edges/{file_name}", f"relations/{file_name}"] + [
            f"edges/{relation.type}.csv"
        ] * with_extracts
        layouts |= dict.fromkeys(paths, _edge_layout(relation))
    for file_name, layout in {
        "e_eventType.csv": _EVENT_TYPES_LAYOUT,
        "e_triggers.csv": _TRIGGER_RULES_LAYOUT,
        "e_event.csv": _EVENTS_LAYOUT,
    }.items():
        layouts |= dict.fromkeys([file_name, f"event/{file_name}"], layout)
    return FileFormat(
        {path.lower(): layout for path, layout in layouts.items()},
        with_extracts=with_extracts,
    )


MANUAL_IMPORT_FORMAT = _build_folder_format(with_extracts=False)
DESIGN_FILE_FORMAT = MANUAL_IMPORT_FORMAT.only(
    _EVENT_TYPES_LAYOUT.kind, _TRIGGER_RULES_LAYOUT.kind
)
# Also reads properties specific to the planning database, fractional seconds, and edges/<TYPE>.csv.
EXTRACT_IMPORT_FORMAT = _build_folder_format(with_extracts=True)
# Terminal files always contain events, regardless of file name, and their headers are case-sensitive.
TERMINAL_FILE_FORMAT = FileFormat(
    {"events": _EVENTS_LAYOUT}, layout_key="'events'", ignore_case=False
)


def normalize_terminal_lines(lines: DataFrame) -> DataFrame:
    """Convert ``(file_name, line_no, line_text)`` rows to the schema used for import folder lines."""
    return lines.selectExpr(
        f"'{TERMINAL_FOLDER_NAME}' AS folder_name",
        "file_name AS file_path",
        "line_no",
        "line_text",
    )


def read_terminal_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read the lines of all terminal files under a folder."""
    return normalize_terminal_lines(
        read_folders(spark, folder).withColumnRenamed("file_path", "file_name")
    )


def load_files(
    lines: DataFrame,
    file_format: FileFormat,
    store: Store,
    relink: Callable[[Transaction], None] = merging.replace_links,
) -> tuple[Inputs, StoredGraph]:
    """Merge files into the stored graph in one transaction, and return the parsed inputs and the updated graph."""
    with store.transaction() as txn:
        inputs = ingest_files(txn, lines, file_format)
        merge_inputs(txn, inputs, relink)
    return inputs, StoredGraph(txn)


def ingest_files(
    txn: Transaction,
    lines: DataFrame,
    file_format: FileFormat,
    materialize: Callable[[DataFrame], MaterializedFrame] = save,
) -> Inputs:
    """Assign row numbers, parse the files and record their issues. Return inputs persisted by ``materialize``."""
    file_metadata = txn.scratch.save(file_format.describe(lines))

    def parse_files() -> DataFrame:
        records = csv_lines.parse_records(
            lines, _assign_row_numbers(txn, file_metadata), "first_row_no"
        )
        return materialize(
            records.withColumn("row_no", F.expr("first_row_no + line_no - 2"))
        ).rows

    records, _ = run_concurrently(
        txn.spark,
        parse_files,
        lambda: record_file_issues(txn, lines, file_metadata.rows),
    )

    def select_input_rows(input_name: str, *columns: str) -> DataFrame:
        return records.filter(F.col("kind").startswith(input_name)).selectExpr(
            "row_no", "1 AS load_no", *columns, *LINEAGE_COLUMNS
        )

    def cell_exprs(*names: str) -> list[str]:
        return [f"cells['{name}'] AS {name}" for name in names]

    kind_suffix_sql = "substring_index(kind, '/', -1)"
    frames = {
        "node_rows": select_input_rows(
            "node_rows", f"{kind_suffix_sql} AS node_label", "cells"
        ),
        "edge_rows": select_input_rows(
            "edge_rows",
            f"{kind_suffix_sql} AS rel_type",
            *cell_exprs("src_id", "dst_id", "seq"),
        ),
        **{
            layout.kind: select_input_rows(
                layout.kind, *cell_exprs(*[field.name for field in layout.fields])
            )
            for layout in (_EVENTS_LAYOUT, _EVENT_TYPES_LAYOUT, _TRIGGER_RULES_LAYOUT)
        },
    }
    input_names = {layout.kind.split("/")[0] for layout in file_format.layouts.values()}
    return Inputs.of(txn.spark, file_format.with_extracts, **frames).only(input_names)


def record_file_issues(
    txn: Transaction, lines: DataFrame, file_metadata: DataFrame
) -> None:
    """Quarantine malformed lines, store file and header findings, and log a warning if any are new."""
    run_concurrently(
        txn.spark,
        lambda: txn.merge(
            tables.MALFORMED_LINES, csv_lines.malformed_lines(lines, file_metadata)
        ),
        lambda: txn.merge(tables.FILE_FINDINGS, csv_lines.file_findings(file_metadata)),
    )
    for table in (tables.MALFORMED_LINES, tables.FILE_FINDINGS):
        if txn.added_rows(table):
            logger.warning(
                "%d new rows in %s/%s",
                txn.added_rows(table),
                txn.store.root,
                table.name,
            )


def _assign_row_numbers(
    txn: Transaction, file_metadata: MaterializedFrame
) -> DataFrame:
    """Add ``first_row_no``, the row number of line 2, to each file with a recognized layout.

    Part files are numbered consecutively, and the content hash does not depend on how lines are split across them.
    """
    part_files = file_metadata.rows.filter("kind IS NOT NULL").selectExpr(
        "*",
        f"{_SOURCE_PATH_SQL} AS source_path",
        "greatest(last_line_no - 1, 0) AS span",
    )
    hash_inputs_sql = "min(header), max(header), sum(span), sum(digest), max(IF(file_path = source_path, ordered_digest, 0))"
    source_files = part_files.groupBy(*_SOURCE_COLUMNS).agg(
        F.expr(f"sha2(concat_ws('|', {hash_inputs_sql}), 256) AS content"),
        F.sum("span").alias("span"),
    )
    unseen_files = source_files.join(
        txn.read(INGESTED_FILES), list(INGESTED_FILES.key), "left_anti"
    )
    new_files = txn.scratch.save(unseen_files.withColumn("everything", F.lit(0)))
    with_offsets = OrderedGroups(
        new_files.rows, "everything", _SOURCE_COLUMNS, new_files.row_count
    ).with_sums_before(before=F.col("span"))
    offset_sql = f"{txn.last_row_no}L + before"
    txn.append(
        INGESTED_FILES,
        with_offsets.selectExpr(
            "*",
            f"{offset_sql} + 1 AS first_row_no",
            f"{offset_sql} + span AS last_row_no",
        ),
    )

    range_starts = (
        txn.read(INGESTED_FILES)
        .join(source_files, list(INGESTED_FILES.key), "left_semi")
        .select(*_SOURCE_COLUMNS, "first_row_no")
    )
    cumulative_span = F.sum("span").over(
        Window.partitionBy(*_SOURCE_COLUMNS).orderBy("file_path")
    )
    numbered_parts = part_files.join(range_starts, list(_SOURCE_COLUMNS))
    return txn.scratch.save(
        numbered_parts.withColumn(
            "first_row_no", F.expr("first_row_no - span") + cumulative_span
        )
    ).rows
