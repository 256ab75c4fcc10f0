"""Skew-resistant joins and group lookups, for data in which one key holds a large share of the rows."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from shopgraph.operators.frames import quoted, union_all
from shopgraph.operators.key_filter import MATCH_ALL_FILTER, BloomFilter, fingerprint
from shopgraph.sources.scratch import MaterializedFrame

# Rows sampled per shuffle partition, and the number of occurrences in the sample at which a key counts as hot.
# Together they flag a key once it holds about a quarter of an average partition's rows.
SAMPLES_PER_PARTITION = 32
HOT_SAMPLE_COUNT = 8
MAX_SAMPLES = 200_000

# A single task can handle this many rows, so hot key detection is skipped for inputs up to this size.
SINGLE_TASK_ROWS_SETTING = "spark.shopgraph.singleTaskRows"
SINGLE_TASK_ROWS = 100_000

# Up to the first limit, keys are broadcast as individual hashes, at about 80 bytes of memory per key. Up to the
# second, they are broadcast as a Bloom filter, at about 3 bytes per key.
MAX_LISTED_HASHES = 50_000
MAX_BROADCAST_HASHES = 8_000_000

# In a many-to-many join, each grid cell joins about this many of a key's rows from each side.
CELL_ROWS = 500
GRID_CELL_COLUMNS = ("_line", "_column")


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions."""
    partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def is_small(spark: SparkSession, row_count: int) -> bool:
    """Return whether an input is so small that profiling it would cost more than a better plan saves."""
    return row_count <= int(
        spark.conf.get(SINGLE_TASK_ROWS_SETTING, str(SINGLE_TASK_ROWS))
    )


def sample_size(spark: SparkSession, row_count: int) -> int:
    """Return the sample size for hot key detection. It scales with shuffle partitions and is 0 for a small input."""
    if is_small(spark, row_count):
        return 0
    return min(get_shuffle_partitions(spark) * SAMPLES_PER_PARTITION, MAX_SAMPLES)


def find_hot_keys(keys: DataFrame, row_count: int) -> list:
    """Return the non-null values of a single-column DataFrame that would skew a shuffle, based on a bounded sample.

    The result only selects between equivalent plans, so a wrong estimate affects performance but not correctness.
    """
    size = sample_size(keys.sparkSession, row_count)
    if not size:
        return []
    sample = (
        keys.sample(min(1.0, size / row_count), seed=0)
        .orderBy(F.rand(0))
        .limit(2 * size)
    )
    counts = Counter(key for (key,) in sample.collect() if key is not None)
    return sorted(key for key, count in counts.items() if count >= HOT_SAMPLE_COUNT)


def enable_skew_split(df: DataFrame, key: str) -> DataFrame:
    """Return the same rows in a form that lets AQE split the skewed partitions of a join on a string or integer key.

    Spark only splits a skewed join if both sides come directly from a shuffle. A side that was just grouped by the
    join key needs no shuffle, so all rows of a hot key end up in one task. Wrapping the key in a no-op expression
    hides the existing partitioning from the planner.
    """
    is_integer = isinstance(df.schema[key].dataType, IntegralType)
    return df.withColumn(
        key, F.expr(f"{quoted(key)} ^ 0Y" if is_integer else f"concat({quoted(key)})")
    )


def skew_safe_join(
    left: DataFrame, right: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join so that hot keys can be split across tasks. Spark still broadcasts a side it measures to be small."""
    keys = [on] if isinstance(on, str) else list(on)
    return enable_skew_split(left, keys[0]).join(
        enable_skew_split(right, keys[0]), keys, how
    )


def sparse_key_join(df: DataFrame, lookup_df: DataFrame, key: str) -> DataFrame:
    """Left join on a mostly null key. Rows with a null key bypass the join, and ``df`` is read twice."""
    joined_df = skew_safe_join(df.filter(F.isnotnull(key)), lookup_df, key, "left")
    return df.filter(F.isnull(key)).unionByName(joined_df, allowMissingColumns=True)


def grid_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], cell_rows: int = CELL_ROWS
) -> DataFrame:
    """Inner equi-join on many-to-many keys, salting both sides to balance tasks by output size.

    AQE only sees a join's input size, which for such keys can be tiny.
    """
    left, right = grid_cells(left, right, keys, cell_rows)
    return left.join(right, [*keys, *GRID_CELL_COLUMNS]).drop(*GRID_CELL_COLUMNS)


def grid_cells(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    cell_size: int,
    row_size_sql: str = "1",
) -> tuple[DataFrame, DataFrame]:
    """Salt both sides with ``GRID_CELL_COLUMNS`` so each left/right pair with the same key shares exactly one cell.

    Each key gets a grid with one line per ``cell_size`` of left rows and one column per ``cell_size`` of right rows.
    A left row is replicated across one line and a right row across one column. Both sides are read twice.
    """
    quoted_keys = list(map(quoted, keys))
    sizes = left.selectExpr(
        *quoted_keys, f"{row_size_sql} AS _left", "0 AS _right"
    ).union(right.selectExpr(*quoted_keys, "0", row_size_sql))
    grid_dims = sizes.groupBy(*keys).agg(
        F.expr(f"ceil(sum(_left) / {cell_size}) AS _lines"),
        F.expr(f"ceil(sum(_right) / {cell_size}) AS _columns"),
    )

    def assign_cells(df: DataFrame, salt_col: str, replica_col: str) -> DataFrame:
        salted_df = skew_safe_join(
            df, grid_dims.filter("_lines > 0 AND _columns > 0"), keys
        ).selectExpr(
            "* EXCEPT (_lines, _columns)",
            f"pmod(xxhash64({', '.join(map(quoted, df.columns))}), {salt_col}s) AS {salt_col}",
            f"explode(sequence(0, {replica_col}s - 1)) AS {replica_col}",
        )
        # An explicit partition count prevents AQE from coalescing the small inputs back into one task.
        return salted_df.repartition(
            get_shuffle_partitions(df.sparkSession), *keys, *GRID_CELL_COLUMNS
        )

    return assign_cells(left, *GRID_CELL_COLUMNS), assign_cells(
        right, *reversed(GRID_CELL_COLUMNS)
    )


def with_match_flag(
    df: DataFrame, lookup_df: DataFrame, key: str, flag_col: str
) -> DataFrame:
    """Add a boolean column indicating whether each row's key exists in ``lookup_df``. No rows are added or dropped."""
    lookup_keys = (
        lookup_df.select(key).dropna().distinct().withColumn(flag_col, F.lit(True))
    )
    return skew_safe_join(df, lookup_keys, key, "left").withColumn(
        flag_col, F.isnotnull(flag_col)
    )


def prefilter_by_keys(
    large_df: DataFrame, keys_df: DataFrame, keys: Sequence[str], key_count: int
) -> DataFrame:
    """Return a superset of the rows of ``large_df`` whose keys occur in ``keys_df``, without shuffling ``large_df``.

    Use this before an exact join of a batch with a much larger table. The key hashes are broadcast if ``key_count``,
    the row count of ``keys_df``, is low enough. Otherwise ``large_df`` is returned as is for the exact join to shuffle.
    """
    if key_count > MAX_BROADCAST_HASHES:
        return large_df
    if key_count > MAX_LISTED_HASHES:
        return BloomFilter.of(keys_df.select(*keys), key_count).matching(large_df, keys)
    hashes = keys_df.select(F.xxhash64(*keys).alias("_wanted_hash"))
    return large_df.join(
        F.broadcast(hashes), F.xxhash64(*keys) == F.col("_wanted_hash"), "left_semi"
    )


def build_duplicate_key_filter(
    keys: DataFrame,
    row_count: int,
    persist: Callable[[DataFrame], MaterializedFrame],
    existing: DataFrame | None = None,
) -> BloomFilter:
    """Build a Bloom filter of the keys that are duplicated or also in ``existing``, shuffling only their fingerprints.

    Rows with any other key need no aggregation or join. For a small input, the filter matches every key.
    """
    if is_small(keys.sparkSession, row_count):
        return MATCH_ALL_FILTER
    key_hash = fingerprint(keys.columns).alias("fingerprint")
    if existing is None:
        counts = keys.groupBy(key_hash).count()
    else:
        all_keys = union_all([keys.withColumn("is_given", F.lit(True)), existing])
        counts = all_keys.groupBy(key_hash).agg(
            F.expr("IF(any(is_given), count(*), 0) AS count")
        )
    duplicates = persist(counts.filter("count > 1").drop("count"))
    return BloomFilter.of_fingerprints(duplicates.rows, duplicates.row_count)
