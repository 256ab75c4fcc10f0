"""End-to-end CLI tests covering arguments, outputs and exit codes."""

from __future__ import annotations

import pytest

from shopgraph import cli
from shopgraph.extracts.queries import JOB_FILES_DIR
from shopgraph.jobs import JOBS
from shopgraph.sources.store import Store
from shopgraph.streaming.activity import HOURLY_OUTPUT
from tests.rows import event, table


@pytest.fixture
def shell(spark, monkeypatch):
    """Return a function that runs a CLI command using the test SparkSession."""
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    monkeypatch.delenv(cli.SOURCE_ENV_VAR, raising=False)
    return lambda command: cli.main(command.split())


def test_list_prints_all_jobs_with_descriptions(shell, capsys):
    assert shell("list") == 0
    assert len(capsys.readouterr().out.splitlines()) == 2 * len(JOBS)


def test_run_parses_typed_job_parameters(spark, shell, graph_dir, small_dir, tmp_path):
    assert (
        shell(
            f"run stale_steps {graph_dir} as_of=2025-12-01 limit=3 --output {tmp_path}/stale"
        )
        == 0
    )
    assert spark.read.parquet(f"{tmp_path}/stale").count() == 3
    assert (
        shell(
            f"run extract_sales_orders {small_dir} window=1999-01-01..2000-01-01 --output {tmp_path}/none"
        )
        == 0
    )
    assert spark.read.parquet(f"{tmp_path}/none").count() == 0
    assert shell(f"run stale_steps {graph_dir} typo=1") == 1


def test_extracts_order_items_before_dependent_work_orders(
    shell, small_dir, tmp_path, monkeypatch
):
    extract_command = f"extract --jobs {JOB_FILES_DIR}/node_files.toml --output-folder {tmp_path} --only n_WorkOrder"
    assert shell(f"{extract_command} --include-deps") == 1
    monkeypatch.setenv(cli.SOURCE_ENV_VAR, small_dir)
    assert shell(extract_command) == 1
    assert shell(f"{extract_command} --include-deps") == 0
    assert sorted(path.name for path in (tmp_path / "nodes").iterdir()) == [
        "n_SalesOrderItem.csv",
        "n_WorkOrder.csv",
    ]
    assert (
        shell(
            f"work-orders --csv-in {tmp_path}/nodes/n_SalesOrderItem.csv --csv-out {tmp_path}/unique.csv"
        )
        == 0
    )


def test_check_fails_when_graph_is_missing_or_has_findings(
    spark, shell, tmp_path, capsys
):
    table(spark, "shop_events", [event("a", "01:00Z")]).write.parquet(
        f"{tmp_path}/raw/shop_events.parquet"
    )
    check_command = (
        f"check --graph {tmp_path}/graph --output-folder {tmp_path}/findings"
    )
    assert shell(check_command) == 1
    assert "No graph is stored" in capsys.readouterr().err
    assert shell(f"load --source {tmp_path}/raw --graph {tmp_path}/graph") == 0
    assert shell(check_command) == 1
    assert spark.read.parquet(f"{tmp_path}/findings/check_event_types").count() == 1


def test_stream_processes_available_data_and_exits(spark, shell, tmp_path):
    table(spark, "shop_events", [event("a", "01:00Z")]).write.parquet(f"{tmp_path}/in")
    path_args = (
        f"--inbox {tmp_path}/in --store {tmp_path}/out --checkpoint {tmp_path}/progress"
    )
    assert shell(f"stream hourly-output {path_args}") == 0
    assert Store(spark, f"{tmp_path}/out").read(HOURLY_OUTPUT).count() == 1
