"""Tests for CSV files, CSV line parsing, databases and scratch space. The malformed lines are synthetic."""

from __future__ import annotations

import os
import uuid
from datetime import date
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from shopgraph.sources.csv_files import (
    export_csv,
    select_distinct_ids,
    read_csv,
    write_csv,
)
from shopgraph.sources.csv_lines import (
    Field,
    Layout,
    describe_files,
    file_findings,
    malformed_lines,
    parse_records,
)
from shopgraph.sources.csv_records import read_folders
from shopgraph.sources.inputs import SCHEMAS, Inputs
from shopgraph.sources.scratch import Scratch, get_checkpoint_dir
from tests.comparison import assert_same_rows, collect_sorted_rows
from tests.rows import make_df, table, write_files

EDGE_CASE_TEXTS = [
    None,
    "",
    " a ",
    "007",
    "NULL",
    '"',
    'a,"b"',
    "a\r\nb",
    "\n",
    "\\",
    '\\"',
    "#",
    "\x00",
    "備註",
    "x" * 70_000,
]


def test_csv_round_trip_preserves_edge_case_strings(spark, tmp_path):
    df = make_df(
        spark,
        "left_cell string, right_cell string",
        [(a, b) for a in EDGE_CASE_TEXTS for b in EDGE_CASE_TEXTS],
    )
    assert_same_rows(export_csv(df, str(tmp_path / "out.csv")), df)
    assert read_csv(spark, str(tmp_path / "out.csv")).columns == [
        "leftCell",
        "rightCell",
    ]


def test_overwrite_with_empty_dataframe_leaves_only_header(spark, tmp_path):
    df = make_df(spark, "id string", [("1",), (None,)])
    path = tmp_path / "out.csv"
    assert write_csv(df, str(path)) == read_csv(spark, str(path)).count() == 2
    assert write_csv(df.filter("false"), str(path)) == 0
    assert [part_file.read_text() for part_file in path.glob("*.csv")] == ["id\n"]


def test_select_distinct_ids_returns_trimmed_strings(spark):
    ids_df = make_df(spark, "ItemId string", zip([" 007", "007\u3000", "", None, "7"]))
    assert collect_sorted_rows(select_distinct_ids([(ids_df, "itemid")])) == [
        ("007",),
        ("7",),
    ]
    with pytest.raises(ValueError, match="No column"):
        select_distinct_ids([(ids_df, "item_id")])


def test_lines_are_parsed_with_per_file_headers(spark):
    files = {
        "plain": [
            "\ufeffeventId,attrs,attrs",
            '007,"{""a"":1,\n""b"":2}",second',
            "",
            "short",
            '"",\\,x,surplus',
        ],
        "reordered": [
            'note,"attrs",eventId',
            "x, NULL ,E2",
            'x,un"quoted,E3',
            '"unclosed,E4',
            '"a"b,c,E5',
        ],
        "renamed": ["EventID,attrs", "E6,a"],
        "broken": ['"eventId,attrs', "E7,a"],
    }
    rows = [
        ("", name, line_no, line)
        for name, lines in files.items()
        for line_no, line in enumerate(lines, 1)
    ]
    lines_df = make_df(spark, SCHEMAS["import_csv_lines"], rows)
    layout = Layout(
        "events",
        [Field("event_id", ["eventId"], required=True), Field("attrs", ["attrs"])],
    )
    file_metadata = describe_files(
        lines_df, {"any": layout}, F.lit("any"), ignore_case=False
    )
    assert collect_sorted_rows(
        parse_records(lines_df, file_metadata).select(
            "file_path", "line_no", "cells.event_id", "cells.attrs"
        )
    ) == [
        ("plain", 2, "007", '{"a":1,\n"b":2}'),
        ("plain", 4, "short", None),
        ("plain", 5, None, "\\"),
        ("renamed", 2, None, "a"),
        ("reordered", 2, "E2", " NULL "),
    ]
    malformed_df = malformed_lines(lines_df, file_metadata).select(
        "file_path", "line_no"
    )
    assert collect_sorted_rows(malformed_df) == [
        ("broken", 1),
        *[("reordered", n) for n in (3, 4, 5)],
    ]
    assert collect_sorted_rows(file_findings(file_metadata).drop("folder_name")) == [
        ("broken", "no_header", None, 1),
        ("plain", "ignored_header", "attrs", 3),
        ("renamed", "ignored_header", "EventID", 1),
        ("renamed", "missing_header", "eventId", 1),
        ("reordered", "ignored_header", "note", 4),
        ("reordered", "malformed_lines", None, 3),
    ]


@pytest.mark.parametrize("split_bytes", ["134217728", "700"])
def test_multiline_record_numbering_is_independent_of_split_size(
    spark, tmp_path, set_conf, split_bytes
):
    set_conf({"spark.sql.files.maxPartitionBytes": split_bytes})
    samples = ["plain,1", '"two\nlines",x', "", 'a,"never closed', 'b,"quoted"']
    samples += ['"one\n\n""two""\r\n","three\n"', 'a"b', "z"]
    records = [
        f"{index},{sample}" if sample else ""
        for index, sample in enumerate(samples * 40)
    ]
    write_files(
        tmp_path / "a+b 100%",
        {"nodes/第一.csv": "\r\n".join(records), "small.csv": "id\n7\n"},
    )
    expected = [
        ("nodes/第一.csv", line_no, record) for line_no, record in enumerate(records, 1)
    ]
    expected += [("small.csv", 1, "id"), ("small.csv", 2, "7")]
    assert collect_sorted_rows(read_folders(spark, f"{tmp_path}/*")) == [
        ("a+b 100%", *row) for row in expected
    ]


@pytest.fixture
def database_url(spark, tmp_path) -> str:
    """Return the JDBC URL of an empty in-memory Derby database in the Spark JVM."""
    spark.sparkContext._jvm.System.setProperty(
        "derby.stream.error.file", str(tmp_path / "derby.log")
    )
    return f"jdbc:derby:memory:test_{uuid.uuid4().hex};create=true"


def test_missing_table_is_empty_but_missing_directory_raises(spark, tmp_path):
    assert Inputs.from_folder(spark, str(tmp_path))["bom"].count() == 0
    with pytest.raises(FileNotFoundError):
        Inputs.from_folder(spark, str(tmp_path / "mistyped"))


def test_scratch_uses_checkpoint_dir_and_deletes_only_its_subdirectory(spark):
    checkpoint_dir = get_checkpoint_dir(spark).removeprefix("file:")
    with Scratch(spark) as scratch:
        scratch_dir = scratch.path("").removeprefix("file:")
        assert scratch.save(spark.range(3)).row_count == 3
        assert scratch_dir.startswith(checkpoint_dir) and os.listdir(scratch_dir)
    assert os.path.exists(checkpoint_dir) and not os.path.exists(scratch_dir)


def test_cluster_requires_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(cluster_session)
