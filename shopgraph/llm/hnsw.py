"""Hierarchical navigable small-world (HNSW) index over one shard's unit vectors (Malkov and Yashunin, TPAMI 2020).

Inserts and searches are batched, so each traversal step takes only a few vectorized operations. Nodes arrive in random
order, so each upper layer can simply be a prefix of the nodes in the layer below.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property

import numpy as np

from shopgraph.llm.arrays import lengths_to_offsets, positions_in_runs, concat_ranges

# Number of links created for a new node (M in the paper). A node keeps at most 2 * M links, and one in M nodes is
# promoted to the next layer.
MAX_NEIGHBOURS = 16
BUILD_BEAM_WIDTH = 64
SEARCH_BATCH_SIZE = 256

_NO_NODE = -1
# A beam entry is packed into one integer that sorts by distance: the distance bits, the node, and an expanded flag.
_EMPTY_ENTRY = np.iinfo(np.int64).max


def _pack_beam_entries(similarities: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    return (np.float32(2) - similarities).view(np.int32).astype(
        np.int64
    ) << 32 | nodes.astype(np.int64) << 1


def _unpack_nodes(entries: np.ndarray) -> np.ndarray:
    return entries.astype(np.int32) >> 1


def _unpack_similarities(entries: np.ndarray) -> np.ndarray:
    """Return the similarity of each beam entry, or NaN for an empty entry."""
    return np.float32(2) - (entries >> 32).astype(np.int32).view(np.float32)


class HnswIndex:
    """HNSW graph. ``layers[0]`` holds every node's adjacency list, and each higher layer covers fewer nodes."""

    def __init__(self, vectors: np.ndarray, layers: list[np.ndarray]):
        self.vectors = vectors.astype(np.float32)
        self.layers = layers

    @classmethod
    def build(cls, vectors: np.ndarray) -> HnswIndex:
        """Build an index by inserting all vectors, from the top layer down."""
        layer_sizes = [len(vectors)]
        while layer_sizes[-1] >= 2 * MAX_NEIGHBOURS:
            layer_sizes.append(layer_sizes[-1] // MAX_NEIGHBOURS)
        graph = cls(vectors, [])
        for size in reversed(layer_sizes):
            graph.layers.insert(
                0, np.full((size, 2 * MAX_NEIGHBOURS), _NO_NODE, np.int32)
            )
            num_inserted = 1
            while num_inserted < size:
                new_nodes = np.arange(
                    num_inserted,
                    min(size, 2 * num_inserted, num_inserted + SEARCH_BATCH_SIZE),
                )
                graph._insert(new_nodes)
                num_inserted += len(new_nodes)
        return graph

    def within(
        self, queries: np.ndarray, min_similarity: float, beam_width: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Run a range search, yielding batches of query and node indices with similarity of at least ``min_similarity``.

        Beam search finds each query's nearest nodes, then every hit is expanded to its neighbours, so the beam width
        does not limit the number of hits per query. A beam at least as wide as the graph falls back to brute force.
        """
        for start in range(0, len(queries), SEARCH_BATCH_SIZE):
            batch = queries[start : start + SEARCH_BATCH_SIZE].astype(np.float32)
            if beam_width >= len(self.vectors):
                query_idx, node_idx = np.nonzero(
                    batch @ self.vectors.T >= min_similarity
                )
            else:
                beams = self._search(
                    self.layers[0], batch, self._descend(batch), beam_width
                )
                query_idx, slots = np.nonzero(
                    _unpack_similarities(beams) >= min_similarity
                )
                query_idx, node_idx = self._spread(
                    batch,
                    query_idx,
                    _unpack_nodes(beams[query_idx, slots]),
                    min_similarity,
                )
            yield start + query_idx, node_idx

    def _compare(self, queries: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        return np.matmul(self.vectors.take(nodes, axis=0), queries[:, :, None])[:, :, 0]

    def _descend(self, queries: np.ndarray) -> np.ndarray:
        """Greedily search the upper layers and return each query's entry point into the bottom layer."""
        entry_points = np.zeros(len(queries), np.int32)
        for layer in self.layers[:0:-1]:
            entry_points = _unpack_nodes(
                self._search(layer, queries, entry_points, 1)[:, 0]
            )
        return entry_points

    def _search(
        self,
        layer: np.ndarray,
        queries: np.ndarray,
        entry_points: np.ndarray,
        beam_width: int,
    ) -> np.ndarray:
        """Run a best-first search and return each query's final beam."""
        results = np.full((len(queries), beam_width), _EMPTY_ENTRY)
        results[:, :1] = _pack_beam_entries(
            self._compare(queries, entry_points[:, None]), entry_points[:, None]
        )
        # The extra last column is a sentinel for missing neighbours.
        visited = np.zeros((len(queries), len(layer) + 1), bool)
        active = np.arange(len(queries))
        beams = results.copy()
        visited[:, _NO_NODE] = visited[active, entry_points] = True
        while len(active):
            rows = np.arange(len(active))
            best = (beams & 1).argmin(axis=1)
            neighbours = layer[_unpack_nodes(beams[rows, best])]
            beams[rows, best] |= 1
            candidates = _pack_beam_entries(
                self._compare(queries, neighbours), neighbours
            )
            candidates[visited[active[:, None], neighbours]] = _EMPTY_ENTRY
            visited[active[:, None], neighbours] = True
            beams = np.sort(np.hstack([beams, candidates]), axis=1)[:, :beam_width]
            is_done = np.bitwise_and.reduce(beams, axis=1) & 1 == 1
            if is_done.any():
                results[active[is_done]] = beams[is_done]
                active = active[~is_done]
                beams = beams[~is_done]
                queries = queries[~is_done]
        return results

    def _insert(self, new_nodes: np.ndarray) -> None:
        """Insert nodes into the current bottom layer.

        Nodes in the same batch cannot reach each other through the graph yet, so they are compared directly.
        """
        layer = self.layers[0]
        vectors = self.vectors[new_nodes]
        entry_points = self._descend(vectors)
        graph_candidates = self._search(
            layer,
            vectors,
            np.where(entry_points < new_nodes[0], entry_points, 0),
            BUILD_BEAM_WIDTH,
        )
        batch_candidates = _pack_beam_entries(vectors @ vectors.T, new_nodes[None, :])
        batch_candidates[np.triu_indices(len(new_nodes))] = _EMPTY_ENTRY
        selected = self._diverse(
            np.sort(np.hstack([graph_candidates, batch_candidates]), axis=1)[
                :, :BUILD_BEAM_WIDTH
            ],
            MAX_NEIGHBOURS,
        )
        layer[new_nodes, :MAX_NEIGHBOURS] = _unpack_nodes(selected)

        rows, columns = np.nonzero(selected != _EMPTY_ENTRY)
        order = np.lexsort(
            (selected[rows, columns], _unpack_nodes(selected[rows, columns]))
        )
        self._link_back(
            _unpack_nodes(selected[rows, columns])[order], new_nodes[rows][order]
        )

    def _link_back(self, targets: np.ndarray, sources: np.ndarray) -> None:
        """Add reverse links and prune overflowing adjacency lists. Links must be sorted by target, then distance."""
        layer = self.layers[0]
        max_degree = 2 * MAX_NEIGHBOURS
        (nodes, rows), ranks = np.unique(
            targets, return_inverse=True
        ), positions_in_runs(targets)
        adjacency = np.hstack(
            [
                layer[nodes],
                np.full(
                    (len(nodes), min(ranks.max() + 1, max_degree)), _NO_NODE, np.int32
                ),
            ]
        )
        fits = ranks < max_degree
        adjacency[
            rows[fits], (adjacency != _NO_NODE).sum(axis=1)[rows[fits]] + ranks[fits]
        ] = sources[fits]
        overflow_rows = np.flatnonzero(adjacency[:, max_degree] != _NO_NODE)
        for start in range(0, len(overflow_rows), SEARCH_BATCH_SIZE):
            batch = overflow_rows[start : start + SEARCH_BATCH_SIZE]
            candidates = _pack_beam_entries(
                self._compare(self.vectors[nodes[batch]], adjacency[batch]),
                adjacency[batch],
            )
            candidates[adjacency[batch] == _NO_NODE] = _EMPTY_ENTRY
            adjacency[batch, :max_degree] = _unpack_nodes(
                self._diverse(np.sort(candidates, axis=1), max_degree)
            )
        layer[nodes] = adjacency[:, :max_degree]

    def _diverse(self, candidates: np.ndarray, count: int) -> np.ndarray:
        """Select neighbours from sorted candidates, preferring those closer to the node than to any already selected."""
        vectors = self.vectors.take(_unpack_nodes(candidates), axis=0)
        similarities = _unpack_similarities(candidates)
        dominates = vectors @ vectors.transpose(0, 2, 1) > similarities[:, None, :]
        is_pruned = candidates == _EMPTY_ENTRY
        for i in range(candidates.shape[1] - 1):
            is_pruned[:, i + 1 :] |= dominates[:, i, i + 1 :] & ~is_pruned[:, i, None]
        return np.take_along_axis(
            candidates, np.argsort(is_pruned, axis=1, kind="stable")[:, :count], axis=1
        )

    @cached_property
    def _both_ways(self) -> tuple[np.ndarray, np.ndarray]:
        """The bottom layer as an undirected graph in CSR form: offsets and neighbours."""
        sources, columns = np.nonzero(self.layers[0] != _NO_NODE)
        targets = self.layers[0][sources, columns]
        nodes = np.concatenate([sources, targets])
        neighbours = np.concatenate([targets, sources])
        return (
            lengths_to_offsets(np.bincount(nodes, minlength=len(self.vectors))),
            neighbours[np.argsort(nodes)],
        )

    def _spread(
        self,
        queries: np.ndarray,
        query_idx: np.ndarray,
        hits: np.ndarray,
        min_similarity: float,
    ) -> tuple[np.ndarray, ...]:
        """Expand the hits breadth-first through neighbours that meet ``min_similarity``. Hits must be sorted by query."""
        offsets, neighbours = self._both_ways
        matched_queries, starts = np.unique(query_idx, return_index=True)
        results = []
        for query, frontier in zip(matched_queries, np.split(hits, starts[1:])):
            visited = np.zeros(len(self.vectors), bool)
            query_hits = [frontier]
            visited[frontier] = True
            while len(frontier):
                prev_visited = visited.copy()
                visited[
                    neighbours[
                        concat_ranges(
                            offsets[frontier], offsets[frontier + 1] - offsets[frontier]
                        )
                    ]
                ] = True
                candidates = np.flatnonzero(visited != prev_visited)
                frontier = candidates[
                    self.vectors[candidates] @ queries[query] >= min_similarity
                ]
                query_hits.append(frontier)
            results.append(np.concatenate(query_hits))
        return np.repeat(matched_queries, list(map(len, results))), np.concatenate(
            [np.empty(0, np.int64), *results]
        )
