"""Helpers for building small input tables. All rows, including invalid ones, are synthetic test data."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from pathlib import Path

import pyarrow
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shopgraph.sources.inputs import SCHEMAS, Inputs


def make_df(
    spark: SparkSession, schema: str, rows: Iterable[tuple | Mapping]
) -> DataFrame:
    """Create a DataFrame from tuples or mappings. Columns missing from a mapping are null."""
    struct_type = StructType.fromDDL(schema)
    records = [
        row if isinstance(row, Mapping) else dict(zip(struct_type.names, row))
        for row in rows
    ]
    return spark.createDataFrame(
        pyarrow.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def table(
    spark: SparkSession, name: str, rows: Iterable[Mapping], first_row_no: int = 1
) -> DataFrame:
    """Create an input table with sequential `row_no` values and `load_no` 1, unless a row overrides them."""
    numbered_rows = [
        {"row_no": row_no, "load_no": 1, **row}
        for row_no, row in enumerate(rows, first_row_no)
    ]
    return make_df(spark, SCHEMAS[name], numbered_rows)


def inputs(
    spark: SparkSession, first_row_no: int = 1, **tables: Iterable[Mapping]
) -> Inputs:
    """Create an `Inputs` instance with only the given tables."""
    return Inputs.of(
        spark,
        **{
            name: table(spark, name, rows, first_row_no)
            for name, rows in tables.items()
        },
    )


def event(
    event_id: str,
    time_of_day: str,
    thread_id: str = "T",
    event_type: str = "Step",
    **fields: object,
) -> dict:
    """Build an event row at the given time on 2025-10-07."""
    occurred_at = f"2025-10-07T{time_of_day}"
    return dict(
        event_id=event_id,
        event_type=event_type,
        occurred_at=occurred_at,
        thread_id=thread_id,
        **fields,
    )


def node(label: str, **cells: str | None) -> dict:
    """Build a node file row."""
    return {"node_label": label, "cells": cells}


def make_edge_row(
    rel_type: str, src_id: str, dst_id: str, seq: str | None = None
) -> dict:
    """Build an edge file row."""
    return {"rel_type": rel_type, "src_id": src_id, "dst_id": dst_id, "seq": seq}


def write_files(base_dir: Path, contents: Mapping[str, str]) -> str:
    """Write text files, keyed by path relative to `base_dir`, and return the directory path."""
    for relative_path, content in contents.items():
        (base_dir / relative_path).parent.mkdir(parents=True, exist_ok=True)
        (base_dir / relative_path).write_bytes(content.encode())
    return str(base_dir)
