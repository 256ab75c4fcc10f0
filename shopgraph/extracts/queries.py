"""Extract jobs that run against a folder of source tables.

Each job overwrites its CSV output and returns the written data. The output path defaults to a scratch location.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopgraph.extracts import bills, declared, masters, orders
from shopgraph.extracts.orders import (
    FORMAL_SCHEDULE,
    ITEM_DUE_RANGE,
    NOT_DELETED,
    ORDER_DUE_RANGE,
    DueDateRange,
)
from shopgraph.graph.catalog import RELATIONS
from shopgraph.operators.frames import literal_frame, union_all
from shopgraph.session import run_concurrently
from shopgraph.sources.csv_files import export_csv, select_distinct_ids, read_csv
from shopgraph.sources.inputs import Inputs
from shopgraph.sources.scratch import scratch_path

JOB_FILES_DIR = Path(__file__).parent / "job_files"


def _export(df: DataFrame, output: str | None) -> DataFrame:
    return export_csv(df, output or scratch_path(df.sparkSession, "extract.csv"))


def _export_edges(
    spark: SparkSession, edges: Mapping[str, DataFrame], output_folder: str | None
) -> DataFrame:
    folder = output_folder or scratch_path(spark, "edges")

    def export_edge_file(rel_type: str) -> DataFrame:
        written_df = export_csv(
            edges[rel_type],
            f"{folder}/{rel_type}.csv",
            RELATIONS[rel_type].file_headers,
        )
        return written_df.select(F.lit(rel_type).alias("rel_type"), "src_id", "dst_id")

    return union_all(
        run_concurrently(
            spark, *[partial(export_edge_file, rel_type) for rel_type in edges]
        )
    )


def extract_sales_orders(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    window: DueDateRange = ORDER_DUE_RANGE,
) -> DataFrame:
    """Write one row for each sales order that has a line due in the window."""
    return _export(
        orders.aggregate_sales_orders(
            window.lines(Inputs.from_folder(spark, data_dir)["salesorder"])
        ),
        output,
    )


def extract_sales_order_items(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    window: DueDateRange = ITEM_DUE_RANGE,
) -> DataFrame:
    """Write the distinct order lines that are due in the window."""
    return _export(
        orders.get_sales_order_items(
            window.lines(Inputs.from_folder(spark, data_dir)["salesorder"])
        ),
        output,
    )


def extract_work_orders(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    window: DueDateRange = ITEM_DUE_RANGE,
) -> DataFrame:
    """Write every active instruction for an order line due in the window, with its status."""
    tables = Inputs.from_folder(spark, data_dir)
    work_orders_df = orders.get_work_orders_for_lines(
        tables["kanban_produceinstruction"], window.lines(tables["salesorder"])
    )
    return _export(work_orders_df, output)


def write_unique_work_orders(
    instructions_df: DataFrame,
    items_csv: str,
    output: str | None,
    schedule_type: int = FORMAL_SCHEDULE,
    delete_flag: str = NOT_DELETED,
) -> DataFrame:
    """Write one row per work order for the ``salesOrderItemId`` values in ``items_csv``, sorted by work order number.

    Raises an error if the file or column is missing or the file has no IDs, since the output would be empty.
    """
    items_df = read_csv(instructions_df.sparkSession, items_csv)
    item_ids_df = select_distinct_ids([(items_df, "salesOrderItemId")])
    if item_ids_df.isEmpty():
        raise ValueError(f"{items_csv} holds no order item id")
    active_df = orders.filter_by_item_ids(
        orders.get_active_instructions(instructions_df, schedule_type, delete_flag),
        item_ids_df,
    )
    deduped_df = orders.work_orders(orders.deduplicate_instructions(active_df))
    return _export(deduped_df.orderBy(F.asc_nulls_last("work_order_no")), output)


def extract_work_orders_unique(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    items_csv: str | None = None,
    schedule_type: int = FORMAL_SCHEDULE,
    delete_flag: str = NOT_DELETED,
) -> DataFrame:
    """Write one row per work order for the order lines in ``items_csv``, which defaults to a new item extract."""
    if items_csv is None:
        items_csv = scratch_path(spark, "items.csv")
        extract_sales_order_items(spark, data_dir, items_csv)
    instructions_df = Inputs.from_folder(spark, data_dir)["kanban_produceinstruction"]
    return write_unique_work_orders(
        instructions_df, items_csv, output, schedule_type, delete_flag
    )


def extract_parts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the material master as part rows, with decoded types and a default unit."""
    return _export(
        masters.parts(Inputs.from_folder(spark, data_dir)["material"]), output
    )


def extract_processes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the process master as a node file."""
    return _export(
        masters.get_processes(Inputs.from_folder(spark, data_dir)["mfg_process"]),
        output,
    )


def extract_work_centers(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the work center master as a node file."""
    return _export(
        masters.get_work_centers(Inputs.from_folder(spark, data_dir)["workcenter"]),
        output,
    )


def extract_boms(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the bill of materials (BOM) headers: the rows that other rows reference as their parent."""
    return _export(
        bills.get_bom_headers(Inputs.from_folder(spark, data_dir)["bom"]), output
    )


def extract_bom_components(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the component lines of all BOMs."""
    return _export(
        bills.get_bom_components(Inputs.from_folder(spark, data_dir)["bom"]), output
    )


def extract_bom_edges(
    spark: SparkSession, data_dir: str, output_folder: str | None = None
) -> DataFrame:
    """Write the three edge files that link parts, BOMs and components."""
    return _export_edges(
        spark,
        bills.build_bom_edges(Inputs.from_folder(spark, data_dir)["bom"]),
        output_folder,
    )


def extract_order_edges(
    spark: SparkSession, data_dir: str, output_folder: str | None = None
) -> DataFrame:
    """Write the three edge files that link orders to items, and items to parts and work orders."""
    tables = Inputs.from_folder(spark, data_dir)
    edges = orders.build_order_edges(
        tables["salesorder"], tables["kanban_produceinstruction"]
    )
    return _export_edges(spark, edges, output_folder)


def run_job_file(
    tables: Inputs,
    job_file: str | Path,
    output_folder: str,
    only: Sequence[str] = (),
    with_dependencies: bool = False,
    fail_on_empty: bool = False,
) -> DataFrame:
    """Run all or selected jobs from a job file and return the number of rows each wrote."""
    jobs = declared.read_job_file(job_file)
    jobs = declared.select_jobs(jobs, only or jobs, with_dependencies)
    results = declared.run_jobs(jobs, tables, output_folder, fail_on_empty)
    report_rows = [
        (result.job_name, result.rows_written, result.rows_written == 0)
        for result in results
    ]
    return literal_frame(
        tables.spark,
        report_rows,
        "job_name string, rows_written bigint, is_empty boolean",
    )


def run_declared_extracts(
    spark: SparkSession, data_dir: str, output_folder: str | None = None
) -> DataFrame:
    """Run the five standard extracts in ``job_files/node_files.toml`` in dependency order and return row counts."""
    folder = output_folder or scratch_path(spark, "extracts")
    return run_job_file(
        Inputs.from_folder(spark, data_dir), JOB_FILES_DIR / "node_files.toml", folder
    )


def extract_by_merged_id_sets(
    spark: SparkSession, data_dir: str, output_folder: str | None = None
) -> DataFrame:
    """Write the types of parts that are ordered or used in a BOM, as configured in ``job_files/parts_in_use.toml``."""
    folder = output_folder or scratch_path(spark, "extracts")
    jobs = declared.read_job_file(JOB_FILES_DIR / "parts_in_use.toml")
    declared.run_jobs(jobs, Inputs.from_folder(spark, data_dir), folder)
    return read_csv(spark, declared.resolve_path(jobs["parts_in_use"].output, folder))
