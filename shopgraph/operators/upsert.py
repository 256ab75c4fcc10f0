"""Upserts: aggregate a batch to one row per key, then compare it with the stored table.

Spark rows are unordered, so arrival order is always an explicit column.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopgraph.operators.frames import aggregate_sorted, quoted

# The change type column and its values. It is null for a row that leaves the table unchanged.
CHANGE_COLUMN = "_change"
INSERT = "insert"
UPDATE = "update"
DELETE = "delete"


@dataclass(frozen=True)
class MergePolicy:
    """How a column's value is merged. All fields are SQL templates in which ``{column}`` is the column name."""

    # The aggregate over one key's rows in a batch; ``{order}`` is their arrival order.
    fold: str
    # The merged value when the key already exists, in terms of the ``stored`` and ``new`` rows.
    combine: str
    # The non-aggregate equivalent of ``fold`` for a key with a single row.
    alone: str

    def aggregate(self, column: str, order_col: str = "row_no") -> str:
        """Return the SQL expression that aggregates the column within a batch."""
        return self.fold.format(column=quoted(column), order=order_col)


_VALUE_IF_ORDERED = "IF({order} IS NULL, NULL, {column})"
FIRST_ROW = MergePolicy(
    "min_by({column}, {order})", "stored.{column}", _VALUE_IF_ORDERED
)
LAST_ROW = MergePolicy("max_by({column}, {order})", "new.{column}", _VALUE_IF_ORDERED)
FIRST_NON_NULL = MergePolicy(
    "min_by({column}, IF({column} IS NULL, NULL, {order}))",
    "coalesce(stored.{column}, new.{column})",
    _VALUE_IF_ORDERED,
)
LAST_NON_NULL = MergePolicy(
    "max_by({column}, IF({column} IS NULL, NULL, {order}))",
    "coalesce(new.{column}, stored.{column})",
    _VALUE_IF_ORDERED,
)
GREATEST = MergePolicy(
    "max({column})", "greatest(stored.{column}, new.{column})", "{column}"
)
SUM = MergePolicy("sum({column})", "stored.{column} + new.{column}", "{column}")

# A key's first and last ``row_no`` (the columns must be named first_row_no and last_row_no) and its row count.
# Counts are only summed when a batch lies entirely before or after the stored rows. An overlapping batch is treated
# as a replay, so reloading a file, even with lines appended, does not double-count rows.
FIRST_ROW_NO = MergePolicy(
    "min(row_no)", "least(stored.{column}, new.{column})", "row_no"
)
LAST_ROW_NO = MergePolicy("max(row_no)", GREATEST.combine, "row_no")
_ROW_RANGES_DISJOINT = (
    "new.first_row_no > stored.last_row_no OR new.last_row_no < stored.first_row_no"
)
ROW_COUNT = MergePolicy(
    "count(row_no)",
    f"IF({_ROW_RANGES_DISJOINT}, {SUM.combine}, {GREATEST.combine})",
    "bigint(isnotnull(row_no))",
)


def first_row_policies(*columns: str) -> dict[str, MergePolicy]:
    """Return policies that keep the values of the row with the lowest ``row_no``, regardless of batch order."""
    policy = replace(
        FIRST_ROW,
        combine="IF(new.first_row_no < stored.first_row_no, new.{column}, stored.{column})",
    )
    return dict.fromkeys(columns, policy) | {"first_row_no": FIRST_ROW_NO}


def last_row_policies(*columns: str) -> dict[str, MergePolicy]:
    """Return policies that keep the values of the row with the highest ``row_no``, regardless of batch order."""
    policy = replace(
        LAST_ROW,
        combine="IF(new.last_row_no < stored.last_row_no, stored.{column}, new.{column})",
    )
    return dict.fromkeys(columns, policy) | {"last_row_no": LAST_ROW_NO}


def last_provided_policies(*columns: str) -> dict[str, MergePolicy]:
    """Return policies that keep the last value provided for each column, regardless of batch order.

    ``<column>_row_no`` records the row that provided the value, even if that value was later parsed as null.
    """
    policies = {}
    for column in columns:
        row_no_col = f"{column}_row_no"
        is_later = (
            f"new.{row_no_col} >= coalesce(stored.{row_no_col}, new.{row_no_col})"
        )
        policies[column] = replace(
            LAST_NON_NULL, combine=f"IF({is_later}, new.{{column}}, stored.{{column}})"
        )
        order_if_provided = f"IF({quoted(column)} IS NULL, NULL, {{order}})"
        policies[row_no_col] = MergePolicy(
            f"max({order_if_provided})", GREATEST.combine, order_if_provided
        )
    return policies


def fold(
    rows: DataFrame,
    keys: Sequence[str],
    policies: Mapping[str, MergePolicy],
    order_col: str = "row_no",
) -> DataFrame:
    """Aggregate to one row per key and one column per policy. Partial aggregation keeps hot key shuffles small."""
    agg_exprs = [
        F.expr(f"{policy.aggregate(name, order_col)} AS {quoted(name)}")
        for name, policy in policies.items()
    ]
    return aggregate_sorted(rows, keys, *agg_exprs)


def aggregate_unique_rows(
    rows: DataFrame,
    keep_cols: Sequence[str],
    policies: Mapping[str, MergePolicy],
    order_col: str = "row_no",
) -> DataFrame:
    """Compute the result of ``fold`` without a shuffle for rows with unique keys, passing ``keep_cols`` through."""
    exprs = {
        quoted(name): policy.alone.format(column=quoted(name), order=order_col)
        for name, policy in policies.items()
    }
    return rows.selectExpr(
        *map(quoted, keep_cols), *[f"{expr} AS {name}" for name, expr in exprs.items()]
    )


def compare(
    stored: DataFrame | None,
    rows: DataFrame,
    keys: Sequence[str],
    policies: Mapping[str, MergePolicy] | None = None,
    delete_when: str = "false",
) -> DataFrame:
    """Compute the changes from upserting a batch with unique keys; ``stored`` is ``None`` if the table is empty.

    Every batch row is returned with ``CHANGE_COLUMN``. Columns with a policy hold the merged value, and the others
    pass through. Without policies, new keys are inserted and nothing else changes. A key whose merged row
    satisfies ``delete_when`` is deleted, or not inserted. Key comparison is null-safe.
    """
    if stored is None:
        return rows.withColumn(
            CHANGE_COLUMN, F.expr(f"IF({delete_when}, NULL, '{INSERT}')")
        )
    merge_sql = {
        quoted(name): policy.combine.format(column=quoted(name))
        for name, policy in (policies or {}).items()
    }
    columns = [quoted(name) for name in rows.columns]
    join_cond = " AND ".join(
        f"new.{quoted(key)} <=> stored.{quoted(key)}" for key in keys
    )
    is_unchanged = (
        " AND ".join(
            f"(({expr}) <=> stored.{name})" for name, expr in merge_sql.items()
        )
        or "true"
    )
    joined = rows.alias("new").join(
        stored.selectExpr("*", "true AS _found").alias("stored"),
        F.expr(join_cond),
        "left",
    )
    exprs = [
        (
            f"IF(_found, {merge_sql[name]}, new.{name}) AS {name}"
            if name in merge_sql
            else f"new.{name}"
        )
        for name in columns
    ]
    merged = joined.selectExpr(*exprs, "_found", f"{is_unchanged} AS _same")
    change_type = f"""CASE
        WHEN {delete_when} THEN IF(_found, '{DELETE}', NULL)
        WHEN _found IS NULL THEN '{INSERT}'
        WHEN NOT _same THEN '{UPDATE}'
    END"""
    return merged.selectExpr(*columns, f"{change_type} AS {CHANGE_COLUMN}")


def compute_changes(
    stored: DataFrame, rows: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Diff a table against its replacement, returning a row for every key with its change type in ``CHANGE_COLUMN``."""
    before, after = (
        df.select(F.struct(*stored.columns).alias("row")) for df in (stored, rows)
    )
    join_cond = " AND ".join(
        f"stored.row.{quoted(key)} <=> new.row.{quoted(key)}" for key in keys
    )
    change_type = f"""CASE
        WHEN stored.row IS NULL THEN '{INSERT}'
        WHEN new.row IS NULL THEN '{DELETE}'
        WHEN stored.row <> new.row THEN '{UPDATE}'
    END"""
    joined = before.alias("stored").join(after.alias("new"), F.expr(join_cond), "full")
    return joined.selectExpr(
        "coalesce(new.row, stored.row) AS kept", f"{change_type} AS {CHANGE_COLUMN}"
    ).select("kept.*", CHANGE_COLUMN)


def with_change_type(rows: DataFrame, change_type: str) -> DataFrame:
    """Tag all rows with the same change type, for callers that already know it."""
    return rows.withColumn(CHANGE_COLUMN, F.lit(change_type))
