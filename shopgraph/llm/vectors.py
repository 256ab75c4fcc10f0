"""Helpers for validating, partitioning and reading embeddings for vector search."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from shopgraph.llm.arrays import flatten_lists
from shopgraph.llm.runtime import CheckpointScope
from shopgraph.sources.scratch import MaterializedFrame

MAX_TASKS = 100_000

# Spark orders NaN above infinity, so one comparison rules out both.
_IS_VALID_VECTOR = (
    "forall(embedding, x -> abs(x) < double('inf')) AND exists(embedding, x -> x <> 0)"
)


def save_valid_vectors(
    checkpoints: CheckpointScope, vectors: DataFrame
) -> MaterializedFrame:
    """Checkpoint the finite, non-zero ``(vec_id, embedding)`` rows, deduplicated to the minimum embedding per id.

    The ``values`` metric is the total number of components across the saved vectors.
    """
    embedding_type = (
        "array<float>"
        if vectors.select("embedding").dtypes[0][1] == "array<float>"
        else "array<double>"
    )
    typed_df = vectors.select(
        F.col("vec_id").cast("bigint"), F.col("embedding").cast(embedding_type)
    )
    valid_df = typed_df.filter(f"vec_id IS NOT NULL AND {_IS_VALID_VECTOR}")
    deduped_df = valid_df.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
    return checkpoints.save(
        deduped_df, values=F.expr("coalesce(sum(size(embedding)), 0)")
    )


def group_round_robin(df: DataFrame, group_col: str, num_groups: int) -> GroupedData:
    """Group by ``length`` and ``group_col``, assigning its ids (below ``num_groups``) to partitions round-robin.

    These groups are small but expensive to process. Hash partitioning would put several in one task, and adaptive
    query execution would coalesce all of them into one.
    """
    num_partitions = min(num_groups, MAX_TASKS)
    partitioned_df = df.withColumn(
        "task", F.expr(f"int({group_col} % {num_partitions})")
    ).repartitionById(num_partitions, "task")
    return partitioned_df.groupBy("task", group_col, "length")


def to_embedding_matrix(table: pa.Table) -> np.ndarray:
    """Convert a non-empty table's equal-length ``embedding`` vectors to a float64 matrix with one row per vector."""
    return (
        flatten_lists(table["embedding"]).reshape(table.num_rows, -1).astype(np.float64)
    )


def inner_products(
    left: np.ndarray,
    right: np.ndarray,
    left_indices: np.ndarray,
    right_indices: np.ndarray,
) -> np.ndarray:
    """Compute the inner product of ``left[left_indices[i]]`` and ``right[right_indices[i]]`` for each ``i``.

    Components are summed sequentially, so identical vectors tie exactly regardless of their position in a matrix.
    """
    products = np.empty(len(left_indices))
    chunk_size = max(1, 2**15 // left.shape[1])
    for start in range(0, len(left_indices), chunk_size):
        chunk = slice(start, start + chunk_size)
        products[chunk] = np.cumsum(
            left[left_indices[chunk]] * right[right_indices[chunk]], axis=1
        )[:, -1]
    return products
