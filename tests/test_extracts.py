"""Test declarative extract jobs and the standalone work order extract."""

from __future__ import annotations

import json

import pytest

from shopgraph.extracts import declared, queries
from shopgraph.sources.csv_files import read_csv
from tests.comparison import assert_same_rows, collect_sorted_rows
from tests.rows import inputs, table

IDS_EXTRACT = {"name": "ids", "sql": "SELECT oid FROM salesorder", "output": "ids.csv"}
DEPENDENT_EXTRACT = {
    "name": "user",
    "depends_on": ["ids"],
    "cte_from_csv": {"path": "./ids.csv", "column": "OID", "batch_size": 800},
    "sql": "SELECT * FROM ids_cte",
    "output": "user.csv",
}
INDEPENDENT_EXTRACT = {
    "name": "other",
    "sql": "SELECT * FROM salesorder WHERE false",
    "output": "other.csv",
}


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs the given job configs on two sales order rows and reports output row counts by job."""
    tables = inputs(
        spark,
        salesorder=[{"oid": "007", "order_no": "a"}, {"oid": "007", "order_no": "b"}],
    )

    def run_jobs(*job_configs: dict, **options) -> dict[str, int]:
        (tmp_path / "jobs.json").write_text(json.dumps({"jobs": job_configs}))
        report_df = queries.run_job_file(
            tables, tmp_path / "jobs.json", str(tmp_path), **options
        )
        return {
            name: rows_written
            for name, rows_written, _ in collect_sorted_rows(report_df)
        }

    return run_jobs


def test_job_reads_ids_from_upstream_output(spark, tmp_path, run):
    assert run(DEPENDENT_EXTRACT, IDS_EXTRACT) == {"ids": 2, "user": 1}
    assert collect_sorted_rows(read_csv(spark, str(tmp_path / "user.csv"))) == [
        ("007",)
    ]


def test_selected_jobs_run_with_or_without_their_dependencies(run):
    assert run(
        DEPENDENT_EXTRACT,
        IDS_EXTRACT,
        INDEPENDENT_EXTRACT,
        only=["user"],
        with_dependencies=True,
    ) == {"ids": 2, "user": 1}
    assert run(DEPENDENT_EXTRACT, IDS_EXTRACT, INDEPENDENT_EXTRACT, only=["user"]) == {
        "user": 1
    }


def test_inline_sql_overrides_sql_file_and_binds_parameters_as_literals(
    spark, tmp_path, run
):
    sql = "WITH one AS (SELECT * FROM salesorder WHERE order_no = :no) SELECT :quoted AS a, '{x}' AS b FROM one;"
    run(
        {
            **IDS_EXTRACT,
            "sql": sql,
            "sql_file": "absent.sql",
            "params": {"no": "a", "quoted": "' OR ''='"},
        }
    )
    assert collect_sorted_rows(read_csv(spark, str(tmp_path / "ids.csv"))) == [
        ("' OR ''='", "{x}")
    ]


def test_deduplicates_rows_before_selecting_columns(run):
    assert run(
        {
            **IDS_EXTRACT,
            "sql": "FROM salesorder",
            "drop_duplicate_rows": True,
            "select_columns": ["oid"],
        }
    ) == {"ids": 2}


@pytest.mark.parametrize(
    ("entries", "options", "message"),
    [
        ([IDS_EXTRACT], {"only": ["typo"]}, "Unknown jobs"),
        ([DEPENDENT_EXTRACT], {}, "Unknown dependencies"),
        ([DEPENDENT_EXTRACT, {**IDS_EXTRACT, "depends_on": ["user"]}], {}, "cycle"),
        ([IDS_EXTRACT, IDS_EXTRACT], {}, "twice"),
        ([{**IDS_EXTRACT, "select_colums": ["oid"]}], {}, "select_colums"),
        ([], {}, "no jobs"),
    ],
)
def test_invalid_config_fails_before_any_job_runs(
    tmp_path, run, entries, options, message
):
    with pytest.raises(ValueError, match=message):
        run(*entries, **options)
    assert not list(tmp_path.glob("*.csv"))


@pytest.mark.parametrize(
    "fault", [{"output": None}, {"sql": None}, {"sql": "SELECT typo FROM salesorder"}]
)
def test_job_failure_skips_only_downstream_jobs(tmp_path, run, fault):
    run(IDS_EXTRACT)
    with pytest.raises(declared.ExtractsFailed) as exc_info:
        run(IDS_EXTRACT | fault, DEPENDENT_EXTRACT, INDEPENDENT_EXTRACT)
    assert [outcome.rows_written for outcome in exc_info.value.outcomes] == [
        None,
        None,
        0,
    ]
    assert not (tmp_path / "user.csv").exists()


def test_empty_output_raises_only_with_fail_on_empty(run):
    assert run(INDEPENDENT_EXTRACT) == {"other": 0}
    with pytest.raises(declared.ExtractsFailed, match="empty"):
        run(INDEPENDENT_EXTRACT, fail_on_empty=True)


def test_reads_yaml_job_file(tmp_path):
    pytest.importorskip("yaml")
    (tmp_path / "jobs.yaml").write_text(
        "jobs:\n  - name: one\n    sql_file: sql/one.sql\n    output: one.csv\n"
    )
    assert (
        declared.read_job_file(tmp_path / "jobs.yaml")["one"].sql_file
        == tmp_path / "sql" / "one.sql"
    )


def test_default_job_file_output_matches_python_extracts(spark, awkward_dir, tmp_path):
    queries.run_declared_extracts(spark, awkward_dir, str(tmp_path))
    extracts = {
        "SalesOrder": queries.extract_sales_orders,
        "SalesOrderItem": queries.extract_sales_order_items,
        "WorkOrder": queries.extract_work_orders,
        "Process": queries.extract_processes,
        "WorkCenter": queries.extract_work_centers,
    }
    for label, extract in extracts.items():
        extract(spark, awkward_dir, f"{tmp_path}/{label}.csv")
        assert_same_rows(
            read_csv(spark, f"{tmp_path}/nodes/n_{label}.csv"),
            read_csv(spark, f"{tmp_path}/{label}.csv"),
        )


@pytest.fixture
def instructions(spark):
    base_row = {"order_oid": "01", "schedule_type": 1, "is_mark_as_delete": "Y"}
    rows = [
        {**base_row, "work_order_no": work_order_no}
        for work_order_no in ("W2", None, "W10", "W2")
    ]
    return table(
        spark,
        "kanban_produceinstruction",
        [*rows, {**base_row, "work_order_no": "W3", "order_oid": "1"}],
    )


def test_unique_work_orders_are_sorted_with_nulls_last(tmp_path, instructions):
    (tmp_path / "in.csv").write_text("note,SALESORDERITEMID\nx, 01\n")
    queries.write_unique_work_orders(
        instructions, str(tmp_path / "in.csv"), str(tmp_path / "out"), 1, "Y"
    )
    lines = [
        line
        for part_file in sorted((tmp_path / "out").glob("*.csv"))
        for line in part_file.read_text().splitlines()[1:]
    ]
    assert lines == ["W10,W10,released,", "W2,W2,released,", ",,released,"]


@pytest.mark.parametrize(
    ("content", "error"),
    [
        (None, FileNotFoundError),
        ("oid\n01\n", ValueError),
        ('salesOrderItemId\n" "\n', ValueError),
    ],
)
def test_unique_work_orders_require_input_ids(tmp_path, instructions, content, error):
    if content:
        (tmp_path / "in.csv").write_text(content)
    with pytest.raises(error):
        queries.write_unique_work_orders(
            instructions, str(tmp_path / "in.csv"), str(tmp_path / "out")
        )
