"""Exact nearest neighbour search by inner product, as a block matrix join on int8-quantised vectors.

Queries and candidates are hash-partitioned into blocks, and each pair of a query block and a candidate block forms a
*tile*. A tile multiplies the int8 codes and uses a proven quantisation error bound to get lower and upper bounds on
each true product. A pair is pruned only if ``k`` others are guaranteed to score higher, and the remaining pairs are
rescored in double precision. A heap merge then combines each query's per-tile results. No true neighbour can be
pruned, so the result matches brute-force search.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import batched, chain, groupby, islice
from operator import itemgetter, neg

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopgraph.llm.arrays import (
    SLICE_ROWS,
    to_list_array,
    positions_in_runs,
    run_offsets,
)
from shopgraph.llm.runtime import CheckpointScope, prepare, save_result
from shopgraph.llm.vectors import (
    group_round_robin,
    inner_products,
    to_embedding_matrix,
    save_valid_vectors,
)

# Approximate number of vector components per block: 65,536 vectors of dimension 64, or 32 MB as doubles.
BLOCK_VALUES = 4 * 1024 * 1024
# Number of query-candidate pairs whose bounds are computed at a time within a tile.
_PAIRS_PER_BATCH = 1024 * 1024
_MAX_CODE = 127
# Slack in the error bound for floating-point rounding, relative to the product of the two norms.
_ROUNDING_TOLERANCE = 1e-10

_TOP_K_SCHEMA = pa.schema(
    {
        "query_id": pa.int64(),
        "vec_ids": pa.list_(pa.int64()),
        "scores": pa.list_(pa.float64()),
    }
)
_RANKED_SCHEMA = pa.schema(
    {
        "query_id": pa.int64(),
        "rank": pa.int32(),
        "vec_id": pa.int64(),
        "score": pa.float64(),
    }
)


def find_nearest_neighbours(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    exclude_own_id: bool = True,
    block_values: int = BLOCK_VALUES,
) -> DataFrame:
    """Return each query's top ``k`` candidates by inner product: ``query_id``, 1-based ``rank``, ``vec_id``, ``score``.

    Ties are broken by the smaller ``vec_id``, and a query with fewer than ``k`` candidates gets them all. Only vectors
    of the same dimension are compared. Rows with a null id are ignored, as are vectors that are null, empty, all zero
    or contain a null or non-finite component. Rows are deduplicated by id, keeping the lowest vector. If either input
    is empty, no rows are returned.
    """
    if k < 1:
        raise ValueError("k must be positive")

    def search_tile(tile: pa.Table) -> pa.Table:
        return _search_tile(tile, k, exclude_own_id)

    def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _merge_top_k(batches, k)

    with CheckpointScope(prepare(queries.sparkSession)) as checkpoints:
        valid_queries = save_valid_vectors(checkpoints, queries)
        valid_candidates = save_valid_vectors(checkpoints, candidates)
        grid_rows = valid_queries.measures["values"] // block_values + 1
        parallelism = checkpoints.spark.sparkContext.defaultParallelism
        grid_cols = max(
            valid_candidates.measures["values"] // block_values + 1,
            math.ceil(parallelism / grid_rows),
        )
        # Replicate each query to every tile in its grid row, and each candidate to every tile in its grid column.
        row_index = f"pmod(xxhash64(vec_id), {grid_rows})"
        col_index = f"pmod(xxhash64(vec_id), {grid_cols})"
        query_tiles = (
            f"sequence({row_index} * {grid_cols}, ({row_index} + 1) * {grid_cols} - 1)"
        )
        candidate_tiles = (
            f"sequence({col_index}, {grid_rows * grid_cols - 1}, {grid_cols})"
        )
        replicated = valid_queries.rows.selectExpr(
            "*", "true AS is_query", f"explode({query_tiles}) AS tile"
        ).union(
            valid_candidates.rows.selectExpr(
                "*", "false", f"explode({candidate_tiles})"
            )
        )
        tiles = group_round_robin(
            replicated.withColumn("length", F.size("embedding")),
            "tile",
            grid_rows * grid_cols,
        )
        tile_top_k = tiles.applyInArrow(
            search_tile, "query_id bigint, vec_ids array<bigint>, scores array<double>"
        )
        by_query = tile_top_k.repartition("query_id").sortWithinPartitions("query_id")
        return save_result(
            by_query.mapInArrow(
                merge_partition,
                "query_id bigint, rank int, vec_id bigint, score double",
            )
        ).rows


@dataclass(frozen=True)
class QuantisedVectors:
    """Vectors approximated as ``codes * scales``, with their L2 norms (``lengths``) and quantisation error norms."""

    codes: np.ndarray
    scales: np.ndarray
    lengths: np.ndarray
    errors: np.ndarray

    @classmethod
    def of(cls, vectors: np.ndarray) -> QuantisedVectors:
        max_abs = np.abs(vectors).max(axis=1)
        scaled = vectors / max_abs[:, None] * _MAX_CODE
        scales = max_abs / _MAX_CODE
        codes = np.rint(scaled).astype(np.int8)
        norms, errors = (
            np.linalg.norm(matrix, axis=1) * scales
            for matrix in (scaled, scaled - codes)
        )
        return cls(codes, scales, norms, errors + _ROUNDING_TOLERANCE * norms)

    @cached_property
    def _widened(self) -> np.ndarray:
        """The codes as floats, since NumPy's matmul is only fast on floats. The dtype keeps dot products exact."""
        return self.codes.astype(
            np.float32 if self.codes.shape[1] * _MAX_CODE**2 < 2**24 else np.float64
        )

    def product_bounds(self, other: QuantisedVectors) -> tuple[np.ndarray, np.ndarray]:
        """Return lower and upper bounds on each pair's inner product, using the Cauchy-Schwarz inequality."""
        estimate = (self._widened @ other._widened.T) * np.outer(
            self.scales, other.scales
        )
        error = np.stack([self.errors, self.lengths + self.errors], axis=1) @ np.stack(
            [other.lengths, other.errors]
        )
        return estimate - error, estimate + error


def _search_tile(tile: pa.Table, k: int, exclude_own_id: bool) -> pa.Table:
    """Return each query's top ``k`` candidates within a tile, in descending order of score."""
    query_rows = tile.filter(tile["is_query"])
    candidate_rows = tile.filter(pc.invert(tile["is_query"]))
    if not query_rows.num_rows or not candidate_rows.num_rows:
        return _TOP_K_SCHEMA.empty_table()
    all_query_ids = query_rows["vec_id"].to_numpy()
    all_queries = to_embedding_matrix(query_rows)
    vec_ids = candidate_rows["vec_id"].to_numpy()
    candidates = to_embedding_matrix(candidate_rows)
    quantised = QuantisedVectors.of(candidates)
    batch_size = max(1, _PAIRS_PER_BATCH // len(candidates))
    batches = []

    for start in range(0, len(all_queries), batch_size):
        query_ids = all_query_ids[start : start + batch_size]
        queries = all_queries[start : start + batch_size]
        lower, upper = QuantisedVectors.of(queries).product_bounds(quantised)
        # Prune against k + 1 candidates when excluding self-matches, since one of them may be the query itself.
        effective_k = min(k + exclude_own_id, len(candidates))
        threshold = np.partition(lower, -effective_k, axis=1)[:, -effective_k, None]
        query_idx, candidate_idx = np.nonzero(~(upper < threshold))
        if exclude_own_id:
            is_not_self = query_ids[query_idx] != vec_ids[candidate_idx]
            query_idx, candidate_idx = (
                query_idx[is_not_self],
                candidate_idx[is_not_self],
            )

        scores = inner_products(queries, candidates, query_idx, candidate_idx)
        top_k = np.lexsort((vec_ids[candidate_idx], -scores, query_idx))[
            positions_in_runs(query_idx) < k
        ]
        offsets = run_offsets(query_idx[top_k])
        list_arrays = [
            to_list_array(offsets, values)
            for values in (vec_ids[candidate_idx[top_k]], scores[top_k])
        ]
        batches.append(
            pa.record_batch(
                [query_ids[query_idx[top_k][offsets[:-1]]], *list_arrays],
                schema=_TOP_K_SCHEMA,
            )
        )
    return pa.Table.from_batches(batches)


def _merge_top_k(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    """Merge each query's sorted per-tile results in a streaming pass, retaining at most ``k`` neighbours."""

    def iter_ranked_rows() -> Iterator[tuple[int, int, int, float]]:
        rows = chain.from_iterable(batch.to_pylist() for batch in batches)
        for query_id, tile_results in groupby(rows, itemgetter("query_id")):
            top_k: list[tuple[float, int]] = []
            for row in tile_results:
                top_k = list(
                    islice(
                        heapq.merge(
                            top_k, zip(map(neg, row["scores"]), row["vec_ids"])
                        ),
                        k,
                    )
                )
            yield from (
                (query_id, rank, vec_id, -neg_score)
                for rank, (neg_score, vec_id) in enumerate(top_k, 1)
            )

    for rows in batched(iter_ranked_rows(), SLICE_ROWS):
        yield pa.record_batch(list(map(list, zip(*rows))), schema=_RANKED_SCHEMA)
