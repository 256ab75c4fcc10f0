"""Command-line interface. Run ``python -m shopgraph --help`` to list the commands."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
import os
import sys
from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime
from functools import partial
from typing import Any

from pyspark.sql import DataFrame

from shopgraph.extracts import declared
from shopgraph.extracts.orders import FORMAL_SCHEDULE, NOT_DELETED, DueDateRange
from shopgraph.extracts.queries import run_job_file, write_unique_work_orders
from shopgraph.graph.catalog import LABELS
from shopgraph.graph.merging import patch_links
from shopgraph.graph.model import open_stored_graph
from shopgraph.jobs import JOBS
from shopgraph.plans import import_files
from shopgraph.plans.check_run import run_checks
from shopgraph.plans.deliveries import load_deliveries
from shopgraph.plans.load import load
from shopgraph.session import build_session
from shopgraph.sources.csv_records import read_folders
from shopgraph.sources.database import Database, Split
from shopgraph.sources.inputs import Inputs
from shopgraph.sources.store import Store
from shopgraph.streaming import activity, ingest, runner, threads
from shopgraph.streaming.queries import snapshot_trigger_rules

# Environment variable used when --source is omitted, which keeps credentials off the command line.
SOURCE_ENV_VAR = "SHOPGRAPH_SOURCE"
MAX_DISPLAY_ROWS = 250

_STREAM_JOBS: dict[str, Callable[[], runner.StreamJob]] = {
    "events": partial(ingest.event_ingest, keep_links=True),
    "nodes": partial(ingest.node_upsert, LABELS),
    "hourly-output": activity.hourly_output,
    "sessions": activity.agent_sessions,
    "receipts": activity.receipt_matching,
}
_CSV_FORMATS = {
    "csv": import_files.MANUAL_IMPORT_FORMAT,
    "terminal-csv": import_files.TERMINAL_FILE_FORMAT,
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code. Exits with 1 if a job or check fails, and 2 on a usage error."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("shopgraph").setLevel(logging.INFO)
    try:
        return options.command(options) or 0
    except (declared.ExtractsFailed, FileNotFoundError, ValueError) as error:
        print(f"{type(error).__name__}: {error}", file=sys.stderr)
        return 1


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="shopgraph", description="Build and query the manufacturing graph."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, reads_source: bool = False
    ) -> Callable:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        add_arg = subparser.add_argument
        if reads_source:
            add_arg(
                "--source",
                help=f"a folder of Parquet tables or a JDBC URL; by default ${SOURCE_ENV_VAR}",
            )
            add_arg(
                "--split",
                nargs=5,
                action="append",
                default=[],
                metavar=("TABLE", "COLUMN", "LOW", "HIGH", "READERS"),
                help="read a database table in parallel ranges of a column",
            )
        return add_arg

    add_command("list", _cmd_list)

    add_arg = add_command("run", _cmd_run)
    add_arg("job", choices=JOBS, metavar="job")
    add_arg(
        "data_dir",
        help="a folder of raw tables or, for reports and checks, a stored graph",
    )
    add_arg(
        "settings", nargs="*", metavar="name=value", help="the job's further parameters"
    )
    add_arg(
        "--output",
        help="write the whole result to this new Parquet folder instead of showing its first rows",
    )

    add_arg = add_command("extract", _cmd_extract, reads_source=True)
    add_arg("--jobs", required=True, help="the job file")
    add_arg(
        "--output-folder", default=".", help="where relative paths of the job file lie"
    )
    add_arg(
        "--table",
        action="append",
        help="a database table that queries use under its own column names",
    )
    add_arg(
        "--only",
        action="extend",
        type=lambda names: names.split(","),
        default=[],
        help="job names, comma-separated",
    )
    add_arg(
        "--include-deps",
        action="store_true",
        help="also run what the selected jobs depend on",
    )
    add_arg(
        "--fail-on-empty", action="store_true", help="fail if any output has no rows"
    )
    add_arg("--list", action="store_true", help="only print the job names")

    add_arg = add_command("work-orders", _cmd_work_orders, reads_source=True)
    add_arg("--csv-in", required=True, help="a CSV with a salesOrderItemId column")
    add_arg("--csv-out", required=True)
    add_arg("--schedule-type", type=int, default=FORMAL_SCHEDULE)
    add_arg(
        "--delete-flag",
        default=NOT_DELETED,
        help="the value of is_mark_as_delete to keep",
    )

    add_arg = add_command("load", _cmd_load, reads_source=True)
    add_arg("--graph", required=True, help="the folder of the stored graph")
    add_arg(
        "--import-folder",
        nargs="+",
        help="load these folders of CSV files instead of the source",
    )
    add_arg(
        "--with-extracts",
        action="store_true",
        help="also read what only the planning database's extracts hold",
    )
    add_arg(
        "--terminal-folder",
        help="load this folder of offline terminals' exports instead of the source",
    )
    add_arg(
        "--output",
        help="write the whole report to this new Parquet folder instead of showing its first rows",
    )
    add_arg(
        "--incremental",
        action="store_true",
        help="apply only the deliveries that the graph lacks, one by one",
    )

    add_arg = add_command("check", _cmd_check)
    add_arg("--graph", required=True, help="the folder of the stored graph")
    add_arg("--output-folder", required=True, help="where the findings go")

    add_arg = add_command("stream", _cmd_stream)
    add_arg("job", choices=[*_STREAM_JOBS, "threads"])
    add_arg(
        "--inbox",
        required=True,
        help="the folder in which files arrive; for csv, an import folder or a pattern",
    )
    add_arg(
        "--format",
        choices=["parquet", "json", *_CSV_FORMATS],
        default="parquet",
        help="csv reads the files of import folders, and terminal-csv reads files of any name as events",
    )
    add_arg("--store", required=True, help="the folder of the tables to keep current")
    add_arg(
        "--checkpoint", required=True, help="a shared folder for the stream's progress"
    )
    add_arg(
        "--rules-from",
        help="for the threads job: a stored graph or folder of raw tables with the trigger rules",
    )
    add_arg(
        "--every",
        help="keep running and look for files this often, as in '1 minute'; by default stop when caught up",
    )
    return parser


def _write_or_show(df: DataFrame, output: str | None = None) -> None:
    if output:
        df.write.parquet(output)
    else:
        df.show(MAX_DISPLAY_ROWS, truncate=False)


def _open_source(
    options: argparse.Namespace, table_names: Sequence[str] | None = None
) -> Inputs:
    source = options.source or os.environ.get(SOURCE_ENV_VAR)
    if not source:
        raise ValueError(f"Give --source or set {SOURCE_ENV_VAR}")
    spark = build_session()
    if not source.startswith("jdbc:"):
        return Inputs.from_folder(spark, source)
    splits = {
        table: Split(column, lower, upper, int(num_partitions))
        for table, column, lower, upper, num_partitions in options.split
    }
    database = Database(source)
    return (
        database.inputs(spark, table_names, splits)
        if table_names
        else database.planning_inputs(spark, splits)
    )


def _get_job_parameters(job: Callable) -> dict[str, Any]:
    """Return a job's optional parameters mapped to their default values."""
    return {
        parameter.name: parameter.default
        for parameter in list(inspect.signature(job).parameters.values())[2:]
    }


def _parse_parameter_value(default: Any, text: str) -> Any:
    if isinstance(default, DueDateRange):
        start, end = map(date.fromisoformat, text.split(".."))
        return DueDateRange(start, end)
    parsers = ((datetime, datetime.fromisoformat), (int, int), (Mapping, json.loads))
    return next(
        (parse for value_type, parse in parsers if isinstance(default, value_type)), str
    )(text)


def _cmd_list(_: argparse.Namespace) -> None:
    """List the available jobs and their parameters."""
    for name, job in JOBS.items():
        print(name, *[f"[{parameter}=]" for parameter in _get_job_parameters(job)])
        print("   ", inspect.getdoc(job).splitlines()[0])


def _cmd_run(options: argparse.Namespace) -> None:
    """Run a job by name."""
    job, job_kwargs = JOBS[options.job], {}
    defaults = _get_job_parameters(job)
    for name, _, raw_value in (setting.partition("=") for setting in options.settings):
        if name not in defaults:
            raise ValueError(f"{options.job} has no parameter {name!r}")
        job_kwargs[name] = _parse_parameter_value(defaults[name], raw_value)
    _write_or_show(job(build_session(), options.data_dir, **job_kwargs), options.output)


def _cmd_extract(options: argparse.Namespace) -> None:
    """Run the extracts defined in a job file."""
    if options.list:
        print(*declared.read_job_file(options.jobs), sep="\n")
        return
    tables = _open_source(options, options.table)
    report = run_job_file(
        tables,
        options.jobs,
        options.output_folder,
        options.only,
        options.include_deps,
        options.fail_on_empty,
    )
    _write_or_show(report)


def _cmd_work_orders(options: argparse.Namespace) -> None:
    """Write one row per work order for the order items listed in a CSV file."""
    instructions = _open_source(options)["kanban_produceinstruction"]
    work_orders = write_unique_work_orders(
        instructions,
        options.csv_in,
        options.csv_out,
        options.schedule_type,
        options.delete_flag,
    )
    print(f"{work_orders.count()} work orders are in {options.csv_out}")


def _cmd_load(options: argparse.Namespace) -> None:
    """Merge raw tables, the planning database, import folders or terminal exports into a stored graph."""
    spark = build_session()
    store = Store(spark, options.graph)
    if options.import_folder:
        file_format = (
            import_files.EXTRACT_IMPORT_FORMAT
            if options.with_extracts
            else import_files.MANUAL_IMPORT_FORMAT
        )
        _, graph = import_files.load_files(
            read_folders(spark, *options.import_folder), file_format, store
        )
    elif options.terminal_folder:
        lines = import_files.read_terminal_folder(spark, options.terminal_folder)
        _, graph = import_files.load_files(
            lines, import_files.TERMINAL_FILE_FORMAT, store, patch_links
        )
    elif options.incremental:
        load_log = load_deliveries(_open_source(options), store)
        _write_or_show(
            load_log.orderBy(["load_no", "table_name"], ascending=[False, True]),
            options.output,
        )
        return
    else:
        graph = load(_open_source(options), store)
    _write_or_show(graph.table_counts().orderBy("table_name"), options.output)


def _cmd_check(options: argparse.Namespace) -> int:
    """Run data quality checks on a stored graph and write the findings."""
    summary = run_checks(
        open_stored_graph(build_session(), options.graph), options.output_folder
    )
    _write_or_show(summary.orderBy("check_name"))
    return 0 if summary.filter("NOT passed").isEmpty() else 1


def _cmd_stream(options: argparse.Namespace) -> None:
    """Stream incoming files into stored tables. The threads job maintains links, the thread board and overdue alerts."""
    spark = build_session()
    if options.job != "threads":
        job = _STREAM_JOBS[options.job]()
    elif options.rules_from:
        job = threads.build_combined_thread_job(
            snapshot_trigger_rules(spark, options.rules_from)
        )
    else:
        raise ValueError("The threads job needs --rules-from")
    store = Store(spark, options.store)
    trigger = (
        {"processingTime": options.every} if options.every else {"availableNow": True}
    )
    if options.format in _CSV_FORMATS:
        job = ingest.with_csv_source(job, _CSV_FORMATS[options.format])
        query = runner.watch_csv_files(
            job, options.inbox, store, options.checkpoint, **trigger
        )
    else:
        input_stream = runner.read_input_stream(
            spark, job.source, options.inbox, options.format
        )
        query = runner.start(job, input_stream, store, options.checkpoint, **trigger)
    query.awaitTermination()
