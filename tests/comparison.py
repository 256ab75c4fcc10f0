"""Helpers for order-insensitive comparison of result rows, with floating-point tolerance."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from datetime import datetime
from typing import Any

import duckdb
import pyarrow
import pytest
from pyspark.sql import DataFrame, DataFrameWriter

from shopgraph.sources.inputs import SCHEMAS


def run_sql(statement: str, data_dir: str) -> pyarrow.Table:
    """Run a DuckDB statement against the Parquet tables in ``data_dir`` and return the result."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return connection.sql(statement).to_arrow_table()


def _normalize_value(value: Any) -> Any:
    if isinstance(value, datetime) and value.tzinfo:
        return (value - value.utcoffset()).replace(tzinfo=None)
    if isinstance(value, dict):
        return repr(value)
    return tuple(value) if isinstance(value, list) else value


def _sort_key(row: tuple) -> tuple:
    """Sort by exact values before floats, whose low-order bits may differ between the compared results."""
    exact_values = [
        (False, 0) if value is None or isinstance(value, float) else (True, value)
        for value in row
    ]
    return exact_values, [
        float(f"{value:.9g}") if isinstance(value, float) else -math.inf
        for value in row
    ]


def collect_sorted_rows(result: DataFrame | pyarrow.Table) -> list[tuple]:
    """Collect rows as sorted tuples, normalizing timestamps to timezone-naive UTC."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    columns = [
        [_normalize_value(value) for value in column.to_pylist()]
        for column in table.columns
    ]
    return sorted(zip(*columns), key=_sort_key)


def _is_close(left: Any, right: Any) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return type(left) is type(right) and left == right


def assert_same_rows(
    actual: DataFrame | pyarrow.Table, expected: DataFrame | pyarrow.Table
) -> None:
    """Assert that both results have the same columns and rows, ignoring row order."""
    names = [
        result.columns if isinstance(result, DataFrame) else result.column_names
        for result in (actual, expected)
    ]
    assert names[0] == names[1]
    actual_rows = collect_sorted_rows(actual)
    expected_rows = collect_sorted_rows(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} != {expected_row} ({len(actual_rows)}, {len(expected_rows)} rows)"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def get_final_plan(df: DataFrame) -> str:
    """Return the physical plan, which is the final adaptive (AQE) plan if the DataFrame has been collected."""
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def on_each_write(inspect: Callable[[DataFrame], None]) -> Iterator[None]:
    """Call ``inspect`` on the DataFrame before each Parquet or CSV write, where jobs do most of their work."""

    def wrap_write(write_method: Callable) -> Callable:
        def wrapper(writer: DataFrameWriter, *args, **kwargs) -> None:
            inspect(writer._df)
            write_method(writer, *args, **kwargs)

        return wrapper

    with pytest.MonkeyPatch.context() as monkeypatch:
        for name in ("parquet", "csv"):
            monkeypatch.setattr(
                DataFrameWriter, name, wrap_write(getattr(DataFrameWriter, name))
            )
        yield
