"""Near-duplicate detection for embeddings using sharded HNSW indexes.

1. Deduplicate identical vectors into one node, then hash-partition the nodes into shards of bounded size. This spreads
   dense clusters across shards.
2. Build an index per shard and increase its beam width until it finds probe queries that lie exactly at the threshold.
3. Process each pair of shards in one task, where each shard queries the other's index. Recall is first checked against
   brute force on a sample of the queries, and the beam width is increased until it meets the target.
4. Verify candidates by cosine similarity in double precision. A task emits only each node's link count and a spanning
   forest of the links, so the pairs within a cluster are never shuffled.
5. Merge the forests into connected components.
"""

from __future__ import annotations

import io
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopgraph.llm.arrays import run_offsets
from shopgraph.llm.components import find_components, with_component_id
from shopgraph.llm.hnsw import MAX_NEIGHBOURS, HnswIndex
from shopgraph.llm.runtime import CheckpointScope, prepare, save_result
from shopgraph.llm.vectors import (
    group_round_robin,
    inner_products,
    to_embedding_matrix,
    save_valid_vectors,
)
from shopgraph.operators.skew import skew_safe_join

# Approximate upper bounds on the number of vectors and the total number of vector elements per shard.
SHARD_ROWS = 25_000
SHARD_VALUES = 4 * 1024 * 1024
MIN_SHARDS = 4

INITIAL_BEAM_WIDTH = 16
BEAM_GROWTH = 1.5
RECALL_SAMPLE_SIZE = 256

# The index uses single precision, so searches use a slightly lower threshold to allow for rounding error.
_SEARCH_MARGIN = 1e-4
_FOREST_SCHEMA = pa.schema(dict.fromkeys(["node", "root", "n_links"], pa.int64()))


def find_near_duplicate_vectors(
    vectors: DataFrame,
    threshold: float = 0.9,
    recall: float = 0.98,
    shard_rows: int = SHARD_ROWS,
) -> DataFrame:
    """Return each row's ``vec_id``, ``n_links``, ``component_id`` (the lowest id in its component) and ``kept``.

    Two vectors of the same dimension are linked if the search finds the pair and their cosine similarity is at least
    ``threshold``. ``recall`` is the target for a single search direction; a link is lost only if the searches from both
    endpoints miss it.

    Rows with a null id, and vectors that are null, empty, all zero or contain a null or non-finite element, have no
    links and are kept. Rows with a duplicate id count once, using the lowest vector for that id, and share the same
    result. Empty input returns no rows.
    """
    if not (0 < threshold <= 1 and 0 <= recall <= 1):
        raise ValueError("The threshold and the recall must lie between 0 and 1")
    with CheckpointScope(prepare(vectors.sparkSession)) as checkpoints:
        valid_vectors = save_valid_vectors(checkpoints, vectors).rows.withColumn(
            "digest", F.xxhash64("embedding")
        )
        distinct_vectors = valid_vectors.groupBy("digest", "embedding").agg(
            F.min("vec_id").alias("node"), F.count("*").alias("copies")
        )
        nodes = checkpoints.save(
            distinct_vectors, values=F.expr("coalesce(sum(size(embedding)), 0)")
        )
        num_shards = max(
            MIN_SHARDS,
            nodes.row_count // shard_rows + 1,
            nodes.measures["values"] // SHARD_VALUES + 1,
        )
        indexes = checkpoints.save(
            _build_shard_indexes(nodes.rows, num_shards, threshold, recall)
        ).rows
        forests = checkpoints.save(
            _build_spanning_forests(indexes, num_shards, threshold, recall)
        ).rows

        labelled_nodes = with_component_id(
            nodes.rows,
            find_components(
                checkpoints, forests.selectExpr("node AS one", "root AS other")
            ),
        )
        node_results = labelled_nodes.join(
            forests.groupBy("node").agg(F.sum("n_links").alias("n_links")),
            "node",
            "left",
        )
        vector_results = skew_safe_join(
            valid_vectors, node_results, ["digest", "embedding"]
        )
        result_df = skew_safe_join(
            vectors.select(F.col("vec_id").cast("bigint")),
            vector_results,
            "vec_id",
            "left",
        ).selectExpr(
            "vec_id",
            "coalesce(n_links, 0) + coalesce(copies - 1, 0) AS n_links",
            "coalesce(component, vec_id) AS component_id",
        )
        return save_result(
            result_df.withColumn("kept", F.expr("vec_id <=> component_id"))
        ).rows


def _build_shard_indexes(
    nodes: DataFrame, num_shards: int, threshold: float, recall: float
) -> DataFrame:
    def build_index(rows: pa.Table) -> pa.Table:
        index = _Shard.build(rows, threshold, recall).to_bytes()
        return (
            rows.select(["shard", "length"])
            .slice(0, 1)
            .append_column("index", [[index]])
        )

    sharded_nodes = nodes.selectExpr(
        "*", f"pmod(xxhash64(node), {num_shards}) AS shard", "size(embedding) AS length"
    )
    return group_round_robin(sharded_nodes, "shard", num_shards).applyInArrow(
        build_index, "shard bigint, length int, index binary"
    )


def _build_spanning_forests(
    indexes: DataFrame, num_shards: int, threshold: float, recall: float
) -> DataFrame:
    def link_shard_pair(rows: pa.Table) -> pa.Table:
        if rows.num_rows == 1 and rows["shard"][0] != rows["partner"][0]:
            return _FOREST_SCHEMA.empty_table()
        shards = [
            _Shard.from_bytes(index)
            for index in rows.sort_by("shard")["index"].to_pylist()
        ]
        return _build_spanning_forest(shards[0], shards[-1], threshold, recall)

    high = "greatest(shard, partner)"
    low = "least(shard, partner)"
    shard_pairs = indexes.selectExpr(
        "*", f"explode(sequence(0L, {num_shards - 1})) AS partner"
    )
    keyed_pairs = shard_pairs.withColumn(
        "meeting", F.expr(f"{high} * ({high} + 1) div 2 + {low}")
    )
    grouped_pairs = group_round_robin(
        keyed_pairs, "meeting", num_shards * (num_shards + 1) // 2
    )
    return grouped_pairs.applyInArrow(
        link_shard_pair, "node bigint, root bigint, n_links bigint"
    )


@dataclass(frozen=True)
class _Shard:
    nodes: np.ndarray
    copies: np.ndarray
    # Scaled by powers of two, which keeps cosine similarities bit-identical and prevents squared norms from overflowing.
    vectors: np.ndarray
    squares: np.ndarray
    graph: HnswIndex
    beam: int

    @classmethod
    def build(cls, rows: pa.Table, threshold: float, recall: float) -> _Shard:
        rows = rows.sort_by([("digest", "ascending"), ("node", "ascending")])
        vectors = to_embedding_matrix(rows)
        vectors = np.ldexp(
            vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
        )
        squared_norms = inner_products(
            vectors, vectors, np.arange(len(vectors)), np.arange(len(vectors))
        )
        graph = HnswIndex.build(vectors / np.sqrt(squared_norms)[:, None])
        beam = tune_beam_width(
            graph,
            _generate_probe_queries(graph.vectors, threshold),
            threshold,
            recall,
            INITIAL_BEAM_WIDTH,
        )
        return cls(
            rows["node"].to_numpy(),
            rows["copies"].to_numpy(),
            vectors,
            squared_norms,
            graph,
            beam,
        )

    def to_bytes(self) -> bytes:
        buffer = io.BytesIO()
        np.savez(
            buffer,
            self.nodes,
            self.copies,
            self.vectors,
            self.squares,
            self.beam,
            *self.graph.layers,
        )
        return buffer.getvalue()

    @classmethod
    def from_bytes(cls, data: bytes) -> _Shard:
        nodes, copies, vectors, squared_norms, beam, *layers = np.load(
            io.BytesIO(data)
        ).values()
        return cls(
            nodes,
            copies,
            vectors,
            squared_norms,
            HnswIndex(vectors / np.sqrt(squared_norms)[:, None], layers),
            int(beam),
        )


def _sample_recall_queries(vectors: np.ndarray) -> np.ndarray:
    """Return an evenly spaced sample of the vectors, which are assumed to be in random order."""
    return vectors[:: math.ceil(len(vectors) / RECALL_SAMPLE_SIZE)]


def _generate_probe_queries(unit_vectors: np.ndarray, threshold: float) -> np.ndarray:
    """Rotate sampled vectors in random directions until their cosine similarity to the original equals the threshold.

    Duplicates may be too rare to appear in a sample of real queries. These probes simulate the most distant duplicates
    possible.
    """
    origins = _sample_recall_queries(unit_vectors).astype(np.float64)
    orthogonal = np.random.default_rng(0).normal(size=origins.shape)
    orthogonal -= origins * (orthogonal * origins).sum(axis=1, keepdims=True)
    orthogonal /= np.maximum(
        np.linalg.norm(orthogonal, axis=1, keepdims=True), np.finfo(float).tiny
    )
    return threshold * origins + math.sqrt(1 - threshold**2) * orthogonal


def tune_beam_width(
    graph: HnswIndex, queries: np.ndarray, threshold: float, recall: float, beam: int
) -> int:
    """Increase the beam width from ``beam`` until mean recall against brute force reaches ``recall``, and return it."""
    min_similarity = threshold - _SEARCH_MARGIN
    ground_truth = (
        queries.astype(np.float32) @ graph.vectors.T >= threshold - _SEARCH_MARGIN / 2
    )
    queries, ground_truth = (
        queries[ground_truth.any(axis=1)],
        ground_truth[ground_truth.any(axis=1)],
    )
    while len(queries) and beam < len(graph.vectors):
        hits = np.concatenate(
            [
                query_idx[ground_truth[query_idx, node_idx]]
                for query_idx, node_idx in graph.within(queries, min_similarity, beam)
            ]
        )
        if (
            np.mean(
                np.bincount(hits, minlength=len(queries)) / ground_truth.sum(axis=1)
            )
            >= recall
        ):
            break
        beam = math.ceil(beam * BEAM_GROWTH)
        # A beam this wide visits most nodes anyway, so fall back to brute force.
        if beam * MAX_NEIGHBOURS >= len(graph.vectors):
            beam = len(graph.vectors)
    return beam


def _find_verified_links(
    left: _Shard, right: _Shard, threshold: float, recall: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each verified link between two shards, or within one shard, once, as left and right node indices."""
    # One bit per pair tracks the results of earlier searches. Memory pages that hold no link are never touched.
    seen_bitmap = np.zeros(len(left.nodes) * len(right.nodes) // 8 + 1, np.uint8)
    for query_shard, index_shard in (
        [(left, right)] if left is right else [(left, right), (right, left)]
    ):
        beam = tune_beam_width(
            index_shard.graph,
            _sample_recall_queries(query_shard.graph.vectors),
            threshold,
            recall,
            index_shard.beam,
        )
        for hits in index_shard.graph.within(
            query_shard.graph.vectors, threshold - _SEARCH_MARGIN, beam
        ):
            left_idx, right_idx = hits if query_shard is left else hits[::-1]
            if left is right:
                left_idx, right_idx = (
                    np.minimum(left_idx, right_idx)[left_idx != right_idx],
                    np.maximum(left_idx, right_idx)[left_idx != right_idx],
                )
            pair_ids = np.sort(left_idx * len(right.nodes) + right_idx)
            pair_ids = pair_ids[run_offsets(pair_ids)[:-1]]
            pair_ids = pair_ids[seen_bitmap[pair_ids >> 3] >> (pair_ids & 7) & 1 == 0]
            np.add.at(
                seen_bitmap, pair_ids >> 3, (1 << (pair_ids & 7)).astype(np.uint8)
            )

            left_idx, right_idx = np.divmod(pair_ids, len(right.nodes))
            dot_products = inner_products(
                left.vectors, right.vectors, left_idx, right_idx
            )
            is_link = (
                dot_products
                / np.sqrt(left.squares[left_idx] * right.squares[right_idx])
                >= threshold
            )
            yield left_idx[is_link], right_idx[is_link]


def _build_spanning_forest(
    left: _Shard, right: _Shard, threshold: float, recall: float
) -> pa.Table:
    """Return the tree root and the number of linked vectors for each node with links between the two shards."""
    shards = [left] if left is right else [left, right]
    nodes = np.concatenate([shard.nodes for shard in shards])
    copies = np.concatenate([shard.copies for shard in shards])
    roots = np.arange(len(nodes))
    link_counts = np.zeros(len(nodes), np.int64)
    for left_idx, right_idx in _find_verified_links(left, right, threshold, recall):
        right_idx = right_idx + len(nodes) - len(right.nodes)
        np.add.at(link_counts, left_idx, copies[right_idx])
        np.add.at(link_counts, right_idx, copies[left_idx])
        roots = _union_roots(roots, left_idx, right_idx)
    linked_idx = np.flatnonzero(link_counts)
    return pa.table(
        [nodes[linked_idx], nodes[roots[linked_idx]], link_counts[linked_idx]],
        schema=_FOREST_SCHEMA,
    )


def _union_roots(
    roots: np.ndarray, left_idx: np.ndarray, right_idx: np.ndarray
) -> np.ndarray:
    """Merge the trees at both ends of each link (union-find) and return each node's root."""
    while (is_disjoint := roots[left_idx] != roots[right_idx]).any():
        left_idx = roots[left_idx[is_disjoint]]
        right_idx = roots[right_idx[is_disjoint]]
        np.minimum.at(
            roots, np.maximum(left_idx, right_idx), np.minimum(left_idx, right_idx)
        )
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots
