"""The raw input tables that the graph is built from."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from functools import cache, partial

from pyspark.sql import Column, DataFrame, SparkSession

from shopgraph.operators.frames import empty_frame
from shopgraph.session import apply_defaults
from shopgraph.sources import files
from shopgraph.sources.store import VERSIONS_FOLDER

# Planning database tables. They are unordered and have no enforced keys.
PLANNING_SCHEMAS = {
    "salesorder": (
        "oid string, order_no string, seq_no string, product_no string, order_qty double, order_due_date date, "
        "create_datetime timestamp_ntz, customer_code string"
    ),
    "kanban_produceinstruction": (
        "work_order_no string, order_oid string, request_quantity double, schedule_type int, "
        "is_mark_as_delete string, actual_start_time string, actual_end_time string"
    ),
    "material": "part_no string, part_name string, part_type string, part_spec string, produce_unit string",
    "bom": (
        "bom_uuid string, parent_uuid string, part_no string, seq string, quantity string, unit string, "
        "group_code string, part_type string, expire_datetime string, valid_datetime string, spec string"
    ),
    "mfg_process": (
        "process_id string, process_name string, create_datetime timestamp_ntz, update_datetime timestamp_ntz"
    ),
    "workcenter": "work_center_id string, work_center_name string, region_code string, calendar_id string",
}

# Process design tables. Here and below, row_no is unique and gives the ingestion order.
DESIGN_SCHEMAS = {
    "event_types": "row_no bigint, event_type string, event_type_zh_tw string, description string",
    "trigger_rules": "row_no bigint, from_type string, to_type string, guard string, guard_zh string, notes string",
}

# Rows from event, node and edge files. load_no identifies the batch in which a row was loaded.
INCREMENTAL_SCHEMAS = {
    "shop_events": (
        "row_no bigint, load_no int, event_id string, event_type string, occurred_at string, thread_id string, "
        "sales_order_id string, work_order_id string, product_segment_id string, agent_id string, "
        "agent_role string, source_system string, doc_id string, attrs string"
    ),
    "node_rows": "row_no bigint, load_no int, node_label string, cells map<string,string>",
    "edge_rows": "row_no bigint, load_no int, rel_type string, src_id string, dst_id string, seq string",
}

SCHEMAS = {
    **PLANNING_SCHEMAS,
    **DESIGN_SCHEMAS,
    **INCREMENTAL_SCHEMAS,
    "event_csv_lines": "file_name string, line_no bigint, line_text string",
    "import_csv_lines": "folder_name string, file_path string, line_no bigint, line_text string",
}

# The source file and line of a row. Only rows read from CSV files have these columns.
LINEAGE_COLUMNS = {"folder_name": "string", "file_path": "string", "line_no": "bigint"}


def get_lineage_columns(df: DataFrame) -> list[str]:
    """Return the ``LINEAGE_COLUMNS`` present in the DataFrame."""
    return [name for name in df.columns if name in LINEAGE_COLUMNS]


class Inputs:
    """Raw tables by name. Each is loaded on first access, and a missing table is returned as an empty DataFrame.

    ``files_hold_extracts`` indicates that the node and edge files include extracts from the planning database, as in
    an import folder. The extracts' headers and relationship types are then also read from the files.
    """

    def __init__(
        self,
        spark: SparkSession,
        loaders: Mapping[str, Callable[[], DataFrame]],
        files_hold_extracts: bool = False,
    ):
        self.spark = apply_defaults(spark)
        self.files_hold_extracts = files_hold_extracts
        self._openers = {name: cache(loader) for name, loader in loaders.items()}

    @classmethod
    def of(
        cls, spark: SparkSession, files_hold_extracts: bool = False, **tables: DataFrame
    ) -> Inputs:
        """Create inputs from existing DataFrames."""
        return cls(
            spark,
            {name: partial(tables.get, name) for name in tables},
            files_hold_extracts,
        )

    @classmethod
    def from_folder(
        cls, spark: SparkSession, folder: str, *required_tables: str
    ) -> Inputs:
        """Create inputs from a folder with one ``<table>.parquet`` file or folder per table.

        ``required_tables`` lists the tables without which a job's output would be misleadingly empty. A stored graph's
        folder is rejected because the raw rows cannot be recovered from it.
        """
        if not files.exists(spark, folder):
            raise FileNotFoundError(folder)
        entries = files.list_names(spark, folder)
        table_names = [
            name.removesuffix(".parquet")
            for name in entries
            if name.endswith(".parquet")
        ]
        if VERSIONS_FOLDER in entries and not table_names:
            raise ValueError(
                f"{folder} holds a stored graph, but this job reads raw tables"
            )
        if missing_tables := [
            name for name in required_tables if name not in table_names
        ]:
            raise FileNotFoundError(
                f"{folder} lacks the tables {', '.join(missing_tables)}"
            )

        def read_table(name: str) -> DataFrame:
            reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
            return reader.parquet(f"{folder}/{name}.parquet")

        return cls(spark, {name: partial(read_table, name) for name in table_names})

    @property
    def names(self) -> list[str]:
        """The names of the supplied tables."""
        return list(self._openers)

    def __contains__(self, name: str) -> bool:
        return name in self._openers

    def __getitem__(self, name: str) -> DataFrame:
        return (
            self._openers[name]()
            if name in self
            else empty_frame(self.spark, SCHEMAS[name])
        )

    def only(self, table_names: Iterable[str]) -> Inputs:
        """Return a copy containing only the given tables."""
        loaders = {name: self._openers[name] for name in table_names if name in self}
        return Inputs(self.spark, loaders, self.files_hold_extracts)

    def delivered_where(self, condition: Column) -> Inputs:
        """Return a copy with the incremental (event, node and edge) tables filtered by ``condition``."""

        def filter_table(name: str) -> DataFrame:
            return (
                self[name].filter(condition)
                if name in INCREMENTAL_SCHEMAS
                else self[name]
            )

        return Inputs(
            self.spark,
            {name: partial(filter_table, name) for name in self.names},
            self.files_hold_extracts,
        )
