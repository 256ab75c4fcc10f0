"""Prefix sums over arbitrarily large groups, using only Spark's built-in functions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from shopgraph.llm.runtime import CheckpointScope
from shopgraph.operators.skew import skew_safe_join


def with_prefix_sums(
    scope: CheckpointScope,
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    **sum_cols: str,
) -> DataFrame:
    """For each ``output_name=input_column`` keyword, add the exclusive prefix sum of that column within each group.

    Rows are range-partitioned, so a large group spans many tasks. A row's prefix sum is the group's total over earlier
    partitions plus the sum of the preceding rows in its own partition. The partitioned data is checkpointed because
    range boundaries are sampled and both consumers must see the same ones. ``group_cols`` must not contain nulls, and
    ``order_cols`` must have no ties within a group.
    """
    partitioned = scope.save(
        df.repartitionByRange(*group_cols, *order_cols).withColumn(
            "_range", F.spark_partition_id()
        )
    ).rows

    def sum_preceding(column: str, window: WindowSpec) -> Column:
        return F.coalesce(
            F.sum(column).over(window.rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        )

    # This window processes one row per range partition, regardless of group size.
    across_partitions = Window.partitionBy(*group_cols).orderBy("_range")
    totals = partitioned.groupBy("_range", *group_cols).agg(
        *[F.sum(column).alias(name) for name, column in sum_cols.items()]
    )
    offsets = totals.withColumns(
        {name: sum_preceding(name, across_partitions) for name in sum_cols}
    )

    within_partition = Window.partitionBy("_range", *group_cols).orderBy(*order_cols)
    prefix_sums = {
        name: F.col(name) + sum_preceding(column, within_partition)
        for name, column in sum_cols.items()
    }
    return (
        skew_safe_join(partitioned, offsets, ["_range", *group_cols])
        .withColumns(prefix_sums)
        .drop("_range")
    )
