"""Tests for loading import folders and terminal files, using Python's csv module as the reference parser.

All hand-written files, including the malformed ones, are synthetic test data.
"""

from __future__ import annotations

import csv
import re
from collections import defaultdict
from itertools import groupby
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from shopgraph.definitions import load_job_sql, expand_macros
from shopgraph.graph import catalog, tables
from shopgraph.graph.model import open_stored_graph
from shopgraph.plans import queries
from shopgraph.plans.import_files import MANUAL_IMPORT_FORMAT, TERMINAL_FILE_FORMAT
from shopgraph.plans.load import load
from shopgraph.sources.csv_lines import Layout
from shopgraph.sources.csv_records import read_folders
from shopgraph.sources.inputs import LINEAGE_COLUMNS
from shopgraph.sources.scratch import save
from shopgraph.streaming.queries import stream_event_csv_files
from tests import datasets
from tests.comparison import assert_same_rows, collect_sorted_rows, run_sql
from tests.rows import event, inputs, node, write_files


def parse_cells(line: str) -> list[str] | None:
    is_well_formed = line and re.fullmatch(
        r'(?:(?:"(?:[^"]|"")*+"|[^",]*+),)+', f"{line},"
    )
    return (
        (next(csv.reader([line])) if '"' in line else line.split(","))
        if is_well_formed
        else None
    )


def parse_header(lines: list[dict]) -> list[str] | None:
    return (
        parse_cells(lines[0]["line_text"].removeprefix("\ufeff"))
        if lines[0]["line_no"] == 1
        else None
    )


def find_column_index(
    alias: str, header: list[str], ignore_case: bool = True
) -> int | None:
    indices = [index for index, name in enumerate(header) if name == alias]
    indices += [
        index
        for index, name in enumerate(header)
        if ignore_case and name.lower() == alias.lower()
    ]
    return next(iter(indices), None)


def parse_expected_records(
    lines: list[dict], layout: Layout, ignore_case: bool
) -> list[dict]:
    """Parse one file's lines into records keyed by field name."""
    header = parse_header(lines)

    def get_cell(cells: list[str], alias: str) -> str | None:
        return dict(enumerate(cells)).get(find_column_index(alias, header, ignore_case))

    return [
        {
            field.name: next(
                filter(None, (get_cell(cells, alias) for alias in field.aliases)), None
            )
            for field in layout.fields
        }
        for line in lines[1:]
        if header and (cells := parse_cells(line["line_text"]))
    ]


def read_lines_by_file(
    data_dir: str, table_name: str, *key_columns: str
) -> dict[tuple, list[dict]]:
    lines = pq.read_table(f"{data_dir}/{table_name}.parquet").sort_by(
        [(column, "ascending") for column in (*key_columns, "line_no")]
    )
    return {
        file: list(file_lines)
        for file, file_lines in groupby(
            lines.to_pylist(), lambda line: tuple(map(line.get, key_columns))
        )
    }


def write_tables(
    source_dir: str, target_dir: Path, rows_by_table: dict[str, list[dict]]
) -> str:
    """Write a folder of raw tables containing only the given rows, with row_no assigned in list order."""
    datasets.write_empty_dataset(source_dir, target_dir)
    for name, rows in rows_by_table.items():
        numbered_rows = [
            row | {"row_no": row_no, "load_no": 1} for row_no, row in enumerate(rows)
        ]
        schema = pq.read_schema(f"{source_dir}/{name}.parquet")
        pq.write_table(
            pa.Table.from_pylist(numbered_rows, schema), target_dir / f"{name}.parquet"
        )
    return str(target_dir)


@pytest.fixture(scope="module")
def imported_dir(odd_dir, tmp_path_factory) -> str:
    """Write the records from the archived import folders as raw tables and return their directory."""
    rows_by_table = defaultdict(list)
    for (_, path), lines in read_lines_by_file(
        odd_dir, "import_csv_lines", "folder_name", "file_path"
    ).items():
        if layout := MANUAL_IMPORT_FORMAT.layouts.get(path.lower()):
            table_name, _, entity_type = layout.kind.partition("/")
            for record in parse_expected_records(lines, layout, ignore_case=True):
                rows_by_table[table_name].append(
                    record
                    | {
                        "node_label": entity_type,
                        "rel_type": entity_type,
                        "cells": record,
                    }
                )
    return write_tables(odd_dir, tmp_path_factory.mktemp("imported"), rows_by_table)


def test_imported_graph_matches_reference_sql(spark, odd_dir, imported_dir, store):
    listing_df = save(queries.load_import_folder(spark, odd_dir, store.root)).rows

    def assert_listing_matches(condition: str, sql: str, *columns: str) -> None:
        expected = run_sql(sql, imported_dir)
        assert expected.num_rows
        assert_same_rows(
            listing_df.filter(condition)
            .selectExpr(*columns)
            .toDF(*expected.column_names),
            expected,
        )

    counts_df = open_stored_graph(spark, store.root).table_counts()
    # Import folders may supply every edge type.
    full_load_sql = load_job_sql("load_graph").replace(
        "USING (rel_type, from_files)", "USING (rel_type)"
    )
    assert_same_rows(counts_df, run_sql(full_load_sql, imported_dir))
    listed_counts_df = (
        listing_df.filter("property = 'exists'")
        .groupBy("table_name")
        .agg(F.count("*").alias("row_count"))
    )
    assert_same_rows(listed_counts_df, counts_df.filter("row_count > 0"))
    assert_listing_matches(
        f"property <> 'exists' AND table_name IN {tuple(label.name for label in catalog.LABELS)}",
        load_job_sql("load_static_nodes") + " WHERE property <> 'key'",
        "* EXCEPT (target_key)",
    )
    assert_listing_matches(
        "property = 'cause'",
        load_job_sql("link_next_events"),
        "node_key",
        "target_key",
        "text_value",
    )
    attribute_columns = ["node_key", "substring(property, 7)", "text_value"]
    assert_listing_matches(
        "property LIKE 'attrs.%'", load_job_sql("merge_event_attrs"), *attribute_columns
    )
    event_times_df = listing_df.filter("property = 'occurredAt'").selectExpr(
        "node_key AS event_id", "time_value AS occurred_at"
    )
    assert_same_rows(
        event_times_df,
        run_sql(
            expand_macros("SELECT event_id, occurred_at FROM happenings"), imported_dir
        ),
    )


def test_archived_file_findings_match_reference_parser(spark, odd_dir):
    expected = set()
    for file, lines in read_lines_by_file(
        odd_dir, "import_csv_lines", "folder_name", "file_path"
    ).items():
        layout, header = MANUAL_IMPORT_FORMAT.layouts.get(
            file[1].lower()
        ), parse_header(lines)
        data_lines = [
            line["line_text"]
            for line in lines
            if line["line_no"] > 1 and line["line_text"]
        ]
        if not (layout and header):
            expected.add(
                (
                    *file,
                    "no_header" if layout else "unknown_file",
                    None,
                    len(data_lines),
                )
            )
            continue
        unmapped_columns = dict(enumerate(header))
        for field in layout.fields:
            indices = {find_column_index(alias, header) for alias in field.aliases} - {
                None
            }
            unmapped_columns = {
                index: name
                for index, name in unmapped_columns.items()
                if index not in indices
            }
            if field.required and not indices:
                expected.add(
                    (*file, "missing_header", field.aliases[0], len(data_lines))
                )
        expected |= {
            (*file, "ignored_header", name, len(data_lines))
            for name in unmapped_columns.values()
            if name
        }
        if malformed_count := sum(parse_cells(line) is None for line in data_lines):
            expected.add((*file, "malformed_lines", None, malformed_count))
    actual = collect_sorted_rows(queries.check_import_files(spark, odd_dir))
    assert (set(actual), len(actual)) == (expected, len(expected))


def test_files_read_from_disk_match_archived_lines(spark, odd_dir, tmp_path):
    archived = read_lines_by_file(
        odd_dir, "import_csv_lines", "folder_name", "file_path"
    )
    contents = {
        "/".join(file): "".join(f"{line['line_text']}\r\n" for line in lines)
        for file, lines in archived.items()
    }
    actual_df = read_folders(spark, f"{write_files(tmp_path, contents)}/*")
    expected_df = spark.read.parquet(f"{odd_dir}/import_csv_lines.parquet")
    text_without_bom = F.when(
        F.col("line_no") == 1, F.regexp_replace("line_text", "^\ufeff", "")
    ).otherwise(F.col("line_text"))
    assert_same_rows(actual_df, expected_df.withColumn("line_text", text_without_bom))


def test_streamed_event_files_match_reference_sql(spark, odd_dir, imported_dir):
    streamed_df = save(stream_event_csv_files(spark, odd_dir)).rows
    for job in ("stream_ingest_events", "load_events"):
        expected = run_sql(load_job_sql(job), imported_dir)
        assert_same_rows(streamed_df.select(expected.column_names), expected)
    lines_df = spark.read.parquet(f"{odd_dir}/import_csv_lines.parquet")
    lineage_df = streamed_df.join(lines_df, ["folder_name", "file_path", "line_no"])
    assert (
        lineage_df.filter(
            "contains(line_text, event_id) AND contains(line_text, thread_id)"
        ).count()
        == streamed_df.count()
    )


def test_terminal_rows_merge_after_existing_rows(spark, odd_dir, tmp_path):
    table_names = ("shop_events", "event_types", "trigger_rules")
    rows_by_table = {
        name: pq.read_table(f"{odd_dir}/{name}.parquet").sort_by("row_no").to_pylist()
        for name in table_names
    }
    stored_count = len(rows_by_table["shop_events"])
    for lines in read_lines_by_file(odd_dir, "event_csv_lines", "file_name").values():
        rows_by_table["shop_events"] += parse_expected_records(
            lines, TERMINAL_FILE_FORMAT.layouts["events"], ignore_case=False
        )
    sql = f"""
        SELECT thread_order.thread_id, event_id, thread_order.event_type, thread_order.occurred_at,
               row_no >= {stored_count} AS from_terminal, next_id AS next_event_id, cause,
               (SELECT count(*) FROM belongs WHERE belongs.event_id = first_rows.event_id) AS edge_count,
               attr_value AS report_qty
        FROM thread_order JOIN first_rows USING (event_id)
        LEFT JOIN links ON src_event_id = event_id AND dst_event_id = next_id
        LEFT JOIN (FROM attributes WHERE attr_key = 'reportQty') USING (event_id)
        WHERE thread_order.thread_id IN (SELECT thread_id FROM accepted WHERE row_no >= {stored_count})
    """
    expected = run_sql(
        expand_macros(sql), write_tables(odd_dir, tmp_path, rows_by_table)
    )
    assert_same_rows(queries.load_terminal_events(spark, odd_dir), expected)


def test_terminal_events_are_inserted_between_stored_events_idempotently(
    spark, store, tmp_path
):
    stored_events = [event("a", "01:00Z"), event("c", "03:00Z")]
    load(
        inputs(spark, shop_events=stored_events, node_rows=[node("Part", id="P")]),
        store,
    )
    lines = [
        "T,b,2025-10-07T02:00Z,Late",
        "T,a,2025-10-07T09:00Z,Late",
        "T,d,soon,Late",
    ]
    csv_text = "\n".join(["threadId,eventId,occurredAt,eventType", *lines])
    folder = write_files(
        tmp_path / "terminals", {"t1.csv": csv_text, "t2.csv": "eventid\nx"}
    )

    def merge_terminal_events() -> tuple[list[tuple], dict]:
        threads_df = queries.load_terminal_events(
            spark, store.root, terminal_dir=folder
        )
        result_df = threads_df.select(
            "event_id", "event_type", "from_terminal", "next_event_id"
        )
        return collect_sorted_rows(result_df), store.snapshot().folders

    first_run = merge_terminal_events()
    assert first_run[0] == [
        ("a", "Step", False, "b"),
        ("b", "Late", True, "c"),
        ("c", "Step", False, None),
    ]
    assert merge_terminal_events() == first_run
    assert store.read(tables.NODES[catalog.PART]).count() == 1
    rejected_df = store.read(tables.REJECTED_EVENTS).select(
        "file_path", "line_no", "reason"
    )
    assert collect_sorted_rows(rejected_df) == [
        ("t1.csv", 4, "bad_time"),
        ("t2.csv", 2, "missing_event_id"),
    ]
    assert (
        store.read(tables.FILE_FINDINGS)
        .filter("file_path = 't2.csv' AND finding = 'missing_header'")
        .count()
        == 4
    )


def test_loads_both_layouts_and_records_error_lineage(spark, store, tmp_path):
    contents = {
        "old/nodes/N_PART.csv": 'PartId,partName,partType\nP1,first,Make\n ,nameless\nP2,"un"closed\n',
        "old/relations/r_part_hasBOM_BOM.csv": "id,id2\nP1,B1\nP1,B2\n",
        "old/e_event.csv": "eventId,eventType,occurredAt,threadId\nE1,In,2025-10-07T01:00+01:00,T\n",
        "recent/nodes/n_BOM.csv": "bomId\nB1\n",
        "recent/nodes/n_Part.csv": "partid,partId,name\nignored,P1,second\n",
        "recent/edges/r_ProductSegment_realizes_Process.csv": "segmentId,process\nS,X\n\nS,Y\n",
        "recent/event/e_triggers.csv": "\nIn,In\n",
        "recent/n_Part.csv": "partId\nP3\n",
    }
    folder_glob = f"{write_files(tmp_path / 'imports', contents)}/*"
    expected_findings = [
        ("old", "nodes/N_PART.csv", "ignored_header", "partType", 3),
        ("old", "nodes/N_PART.csv", "malformed_lines", None, 1),
        (
            "recent",
            "edges/r_ProductSegment_realizes_Process.csv",
            "ignored_header",
            "process",
            2,
        ),
        (
            "recent",
            "edges/r_ProductSegment_realizes_Process.csv",
            "missing_header",
            "processId",
            2,
        ),
        ("recent", "event/e_triggers.csv", "no_header", None, 1),
        ("recent", "n_Part.csv", "unknown_file", None, 1),
        ("recent", "nodes/n_Part.csv", "ignored_header", "partid", 1),
    ]
    assert (
        collect_sorted_rows(queries.check_import_files(spark, "", folder_glob))
        == expected_findings
    )

    listing_df = queries.load_import_folder(spark, "", store.root, folder_glob)
    assert collect_sorted_rows(
        listing_df.filter("table_name LIKE 'Part%'").drop("number_value", "time_value")
    ) == [
        ("Part", "P1", None, "exists", None),
        ("Part", "P1", None, "name", "second"),
        ("Part-HAS_BOM-BOM", "P1", "B1", "exists", None),
    ]
    event_times_df = listing_df.filter("property = 'occurredAt'").selectExpr(
        "string(time_value)"
    )
    assert collect_sorted_rows(event_times_df) == [("2025-10-07 00:00:00",)]
    assert collect_sorted_rows(store.read(tables.FILE_FINDINGS)) == expected_findings
    quarantine_tables = (
        tables.REJECTED_NODES,
        tables.MALFORMED_LINES,
        tables.REJECTED_EDGES,
    )
    assert [
        collect_sorted_rows(store.read(table).select(*LINEAGE_COLUMNS, "reason"))
        for table in quarantine_tables
    ] == [
        [("old", "nodes/N_PART.csv", 3, "blank_key")],
        [("old", "nodes/N_PART.csv", 4, "malformed")],
        [
            ("old", "relations/r_part_hasBOM_BOM.csv", 3, "target_unknown"),
            *[
                (
                    "recent",
                    "edges/r_ProductSegment_realizes_Process.csv",
                    line_no,
                    "blank_id",
                )
                for line_no in (2, 4)
            ],
        ],
    ]


def test_reloading_part_files_with_different_partitioning_is_idempotent(
    spark, store, tmp_path, set_conf
):
    def make_part_csv(part_no: int) -> str:
        lines = [
            f"E{part_no}-{line},Step,2025-10-07T{part_no:02d}:0{line}Z,T,{{broken"
            for line in range(3)
        ]
        return "\n".join(
            ["eventId,eventType,occurredAt,threadId,attrs", *lines, "rejected"]
        )

    folder = write_files(
        tmp_path / "import",
        {f"e_event.csv/part-{n:02d}.csv": make_part_csv(n) for n in range(12)},
    )
    versions = []
    for max_partition_kb in ("12", "2"):
        set_conf(
            {
                "spark.sql.files.maxPartitionBytes": max_partition_kb + "000",
                "spark.sql.files.openCostInBytes": "1000",
            }
        )
        queries.load_import_folder(spark, "", store.root, folder)
        versions.append(store.snapshot().folders)
    assert versions[0] == versions[1]
    event_rows_df = (
        open_stored_graph(spark, store.root)
        .event_rows()
        .select("row_no", "occurred_at")
    )
    timestamps = [timestamp for _, timestamp in collect_sorted_rows(event_rows_df)]
    assert len(timestamps) == 36 and timestamps == sorted(timestamps)


def test_revised_design_files_update_causes_of_existing_links(
    spark, odd_dir, imported_dir
):
    relinked_df = save(queries.relink_stored_graph(spark, odd_dir)).rows
    old_links_df = relinked_df.selectExpr(
        "src_event_id", "dst_event_id", "old_cause AS cause"
    )
    assert_same_rows(old_links_df, run_sql(load_job_sql("link_next_events"), odd_dir))

    def query_row_set(sql: str, data_dir: str) -> set[tuple]:
        return set(collect_sorted_rows(run_sql(expand_macros(sql), data_dir)))

    declared_types = query_row_set("FROM declared", odd_dir) | query_row_set(
        "FROM declared", imported_dir
    )
    imported_rules = query_row_set(
        "SELECT @strip(from_type) AS one, @strip(to_type) AS other FROM trigger_rules",
        imported_dir,
    )
    rules = query_row_set("SELECT from_type, to_type FROM rules", odd_dir)
    rules |= {pair for pair in imported_rules if {pair[:1], pair[1:]} <= declared_types}
    causes = collect_sorted_rows(
        relinked_df.select("from_type", "to_type", "cause").distinct()
    )
    assert causes == [
        (*row[:2], "triggers" if row[:2] in rules else "unspecified") for row in causes
    ]
