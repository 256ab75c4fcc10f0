"""Test nearest-neighbour search and embedding deduplication against brute-force matrix products."""

from __future__ import annotations

import numpy as np
import pytest

from shopgraph.llm.embedding_dedup import find_near_duplicate_vectors, tune_beam_width
from shopgraph.llm.hnsw import HnswIndex
from shopgraph.llm.nearest import QuantisedVectors, find_nearest_neighbours
from tests.comparison import collect_sorted_rows
from tests.llm.corpus import (
    reference_connected_components,
    make_invalid_vectors,
    vectors,
)


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def round_to_float32(matrix: np.ndarray) -> np.ndarray:
    return matrix.astype(np.float32).astype(np.float64)


@pytest.mark.parametrize("length", [1, 64, 1500])
def test_quantisation_bounds_hold_and_are_tight(length):
    rng = np.random.default_rng(length)
    left, right = (
        rng.normal(size=(60, length)) * 10.0 ** rng.integers(-20, 20, (60, 1))
        for _ in range(2)
    )
    lower, upper = QuantisedVectors.of(left).product_bounds(QuantisedVectors.of(right))
    assert (lower <= left @ right.T).all() and (left @ right.T <= upper).all()
    assert (
        upper - lower
        < 0.05 * np.outer(*(np.linalg.norm(matrix, axis=1) for matrix in (left, right)))
    ).all()


def test_neighbours_match_brute_force_across_blocks_with_ties(spark):
    rng = np.random.default_rng(9)
    matrix = round_to_float32(
        rng.normal(size=(900, 16)) * rng.uniform(0.1, 3, (900, 1))
    )
    matrix[::3] = matrix[0]
    valid_rows = list(enumerate(matrix.tolist()))
    vectors_df = vectors(
        spark,
        [
            *valid_rows,
            valid_rows[20],
            *make_invalid_vectors(1000, 16),
            (2000, [1.0, 2.0]),
            (2001, [3.0, 1.0]),
        ],
    )
    neighbours_df = find_nearest_neighbours(
        vectors_df.filter("vec_id % 10 = 0 OR vec_id > 900"),
        vectors_df,
        k=7,
        block_values=1000,
    )

    expected = []
    for query_id in range(0, 900, 10):
        scores = (matrix * matrix[query_id]).sum(axis=1)
        top_k_ids = [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable").tolist()
            if vec_id != query_id
        ][:7]
        expected += [
            (query_id, rank, vec_id, pytest.approx(scores[vec_id], 1e-12))
            for rank, vec_id in enumerate(top_k_ids, 1)
        ]
    assert collect_sorted_rows(neighbours_df) == [
        *expected,
        (2000, 1, 2001, 5.0),
        (2001, 1, 2000, 5.0),
    ]


@pytest.mark.parametrize("rows", [[], [(1, [1.0])]], ids=["no rows", "one row"])
def test_handles_fewer_than_two_vectors(spark, rows):
    assert (
        find_nearest_neighbours(vectors(spark, rows), vectors(spark, rows), k=3).count()
        == 0
    )
    assert collect_sorted_rows(find_near_duplicate_vectors(vectors(spark, rows))) == [
        (1, 0, 1, True)
    ] * len(rows)


def test_tuning_increases_beam_width_when_recall_is_low():
    rng = np.random.default_rng(10)
    embeddings = normalize_rows(rng.normal(size=(3000, 48)))
    index = HnswIndex.build(embeddings)
    queries = normalize_rows(embeddings + rng.normal(size=embeddings.shape) * 0.04)

    def measure_recall(beam_width: int) -> float:
        return (
            sum(
                (query_ids + 1000 == neighbour_ids).sum()
                for query_ids, neighbour_ids in index.within(
                    queries[1000:], 0.9, beam_width
                )
            )
            / 2000
        )

    tuned_width = tune_beam_width(index, queries[500:1000], 0.9, recall=0.99, beam=1)
    assert [len(layer) for layer in index.layers] == [3000, 187, 11]
    assert (
        measure_recall(1) < 0.9
        and measure_recall(tuned_width) > 0.97
        and tuned_width < 100
    )


def test_duplicate_groups_match_brute_force_with_dense_cluster_exact_duplicates_and_chain(
    spark,
):
    rng = np.random.default_rng(11)
    base_vectors = rng.normal(size=(900, 32))
    angles = np.arange(8) * 0.4
    chain = np.pad(
        np.stack([np.cos(angles), np.sin(angles)], axis=1), ((0, 0), (0, 30))
    )
    cluster = base_vectors[0] + rng.normal(size=(500, 32)) * 0.1
    near_duplicates = (
        base_vectors[1:200] + rng.normal(size=(199, 32)) * rng.uniform(0, 0.6, (199, 1))
    ) * 5
    matrix = round_to_float32(
        rng.permutation(
            np.vstack(
                [
                    base_vectors,
                    chain,
                    cluster,
                    near_duplicates,
                    np.tile(base_vectors[1], (40, 1)),
                ]
            )
        )
    )

    adjacency = (normalize_rows(matrix) @ normalize_rows(matrix).T >= 0.9) & ~np.eye(
        len(matrix), dtype=bool
    )
    components = reference_connected_components(
        range(len(matrix)), np.argwhere(adjacency).tolist()
    )
    expected = [
        (vec_id, int(adjacency[vec_id].sum()), component_id, vec_id == component_id)
        for vec_id, component_id in sorted(components.items())
    ]
    singletons = [
        (vec_id, 0, vec_id, True) for vec_id in (None, *range(5000, 5006), 6000)
    ]

    valid_rows = list(enumerate(matrix.tolist()))
    vectors_df = vectors(
        spark,
        [
            *valid_rows,
            valid_rows[-1],
            *make_invalid_vectors(5000, 32),
            (6000, [1.0, 0.0]),
        ],
    )
    assert collect_sorted_rows(
        find_near_duplicate_vectors(vectors_df, shard_rows=400)
    ) == [singletons[0], *expected, expected[-1], *singletons[1:]]
