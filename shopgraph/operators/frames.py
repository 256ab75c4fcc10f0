"""Helpers for selecting columns and combining DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

# Below this many rows, task startup overhead exceeds processing time.
MIN_ROWS_PER_TASK = 25_000


def quoted(name: str) -> str:
    """Backtick-quote a column name so it is safe in expressions, even if it contains dots or spaces."""
    return "`" + name.replace("`", "``") + "`"


def find_column(columns: Sequence[str], name: str) -> str | None:
    """Return the exact match for ``name``, falling back to the first case-insensitive match and then to ``None``."""
    if name in columns:
        return name
    return next((column for column in columns if column.lower() == name.lower()), None)


def select_existing(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Select the given columns in order, skipping missing ones. Matching is case-sensitive."""
    existing = set(df.columns)
    return df.select(*[quoted(name) for name in columns if name in existing])


def drop_existing(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Drop the given columns. Unlike ``DataFrame.drop``, matching is case-sensitive."""
    to_drop = set(columns)
    return select_existing(df, [name for name in df.columns if name not in to_drop])


def matching(df: DataFrame, **values: str | None) -> DataFrame:
    """Filter to rows whose columns equal the given values. A value of ``None`` skips that filter."""
    for name, value in values.items():
        if value is not None:
            df = df.filter(F.col(name) == value)
    return df


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    dfs = list(dfs)
    if len(dfs) <= 1:
        return dfs[0]
    # Each union analyses its whole subplan, so a balanced tree is much faster than a chain for dozens of DataFrames.
    mid = len(dfs) // 2
    return union_all(dfs[:mid]).unionByName(
        union_all(dfs[mid:]), allowMissingColumns=True
    )


def empty_frame(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so it can prune the plan branches that read it."""
    fields = StructType.fromDDL(schema).fields
    select_list = ", ".join(
        f"CAST(NULL AS {field.dataType.simpleString()}) AS {quoted(field.name)}"
        for field in fields
    )
    return spark.sql(f"SELECT {select_list} WHERE false")


def literal_frame(spark: SparkSession, rows: Sequence[tuple], schema: str) -> DataFrame:
    """Create a small DataFrame (e.g. one row per job or table) from plan literals, which need no Python worker."""
    literals = F.array(*[F.struct(*map(F.lit, row)) for row in rows]).cast(
        ArrayType(StructType.fromDDL(schema))
    )
    return spark.range(1, numPartitions=1).select(F.inline(literals))


def names_frame(spark: SparkSession, column: str, names: Sequence[str]) -> DataFrame:
    """Create a DataFrame with one row per name, for reports that must also list entries with no data."""
    return literal_frame(spark, [(name,) for name in names], f"{column} string")


def coalesce_if_small(df: DataFrame, row_count: int) -> DataFrame:
    """Coalesce ``df`` if ``row_count`` is too small to keep all cores busy; otherwise return it unchanged."""
    num_partitions = row_count // MIN_ROWS_PER_TASK + 1
    return (
        df.coalesce(num_partitions)
        if num_partitions < df.sparkSession.sparkContext.defaultParallelism
        else df
    )


def with_column_no_pushdown(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column like ``withColumn``, but stop downstream filters from re-evaluating its expensive expression.

    Filters are pushed below projections but not below generators, so the value passes through a one-row ``explode``.
    """
    return df.withColumn(name, expr).withColumn(name, F.explode(F.array(name)))


def aggregate_sorted(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Run ``groupBy(keys).agg(...)`` for string or struct aggregates, for which Spark uses sort-based aggregation.

    Sorting is fast when the eight-byte sort prefix resolves comparisons, but ids such as ``MO25-000123`` share their
    prefix. Grouping by a hash of the keys first produces the same groups and makes the prefix selective.
    """
    return (
        df.groupBy(F.xxhash64(*keys).alias("_key_hash"), *keys)
        .agg(*aggregates)
        .drop("_key_hash")
    )


def min_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row per key in ascending ``order_by`` order, nulls last. The remaining columns break ties.

    Uses an aggregate rather than a window, so each task reduces a hot key to one row before the shuffle.
    """
    values = [
        *order_by,
        *(name for name in df.columns if name not in (*keys, *order_by)),
    ]
    sort_fields = ", ".join(
        f"isnull({quoted(name)}), {quoted(name)}" for name in values
    )
    min_rows_df = aggregate_sorted(
        df, keys, F.expr(f"min(struct({sort_fields})) AS _lowest")
    )
    return min_rows_df.select(
        *[name if name in keys else f"_lowest.{quoted(name)}" for name in df.columns]
    )
