"""Near-duplicate detection using MinHash LSH over word shingles.

1. One-permutation hashing builds a signature from a single hash per shingle, and optimal densification fills its empty
   bins (Shrivastava, ICML 2017). Each band of the signature is hashed to an LSH bucket.
2. Documents with identical shingle sets collapse into one node, so exact duplicates add no comparisons.
3. Each bucket's centre is the member with the most collisions across all its buckets, and so the most likely original.
   Buckets that share a centre form a star graph, whose members are compared with that centre only.
4. A star misses pairs that are similar to each other but not to the centre. So if a star still spans several connected
   components, each member outside the largest (an *outsider*) is compared with the other members, unless an upper
   bound on its shingle overlap rules out further edges. These comparisons run in grid cells of bounded size, which
   emit only the edges that merge components. The components therefore include every match that an all-pairs
   comparison within each bucket would find.

Every edge is verified against the full sets of 64-bit shingle hashes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from shopgraph.llm.arrays import (
    flatten_lists,
    lists_of,
    lengths_to_offsets,
    run_offsets,
    split_batches,
)
from shopgraph.llm.components import find_components, with_component_id
from shopgraph.llm.runtime import (
    CheckpointScope,
    prepare,
    save_result,
    select_text_bytes,
    unique_column_name,
    with_lookup,
)
from shopgraph.llm.words import hash_windows, mix_hashes, hash_words
from shopgraph.operators.skew import GRID_CELL_COLUMNS, skew_safe_join, grid_cells
from shopgraph.session import run_concurrently
from shopgraph.sources.scratch import MaterializedFrame

# Approximate shingle count for each side (members and outsiders) of a grid cell. Each row adds a fixed overhead.
SHINGLES_PER_CELL = 200_000
_ROW_OVERHEAD_SHINGLES = 50


@dataclass(frozen=True)
class MinHashConfig:
    """Shingling, similarity and LSH parameters for near-duplicate detection."""

    shingle_words: int = 5
    # Minimum Jaccard similarity for two documents to be near duplicates.
    threshold: float = 0.75
    band_rows: int = 5
    # False negative rate: the probability that a pair exactly at the threshold shares no bucket. Sets the band count.
    miss_chance: float = 2e-5
    seed: int = 0

    def __post_init__(self) -> None:
        if not (
            0 < self.threshold <= 1
            and 0 < self.miss_chance < 1
            and min(self.shingle_words, self.band_rows) > 0
        ):
            raise ValueError(f"Unusable settings: {self}")

    @cached_property
    def bands(self) -> int:
        band_miss_probability = 1 - self.threshold**self.band_rows
        return (
            math.ceil(math.log(self.miss_chance, band_miss_probability))
            if band_miss_probability
            else 1
        )

    @cached_property
    def _share(self) -> Fraction:
        """The minimum intersection size of two similar sets, as a fraction of the sum of their sizes."""
        threshold = Fraction(self.threshold).limit_denominator(10_000)
        return threshold / (1 + threshold)

    def is_similar(self, overlap: str, size: str, other_size: str) -> str:
        """Return a SQL predicate that tests the Jaccard threshold using exact integer arithmetic."""
        return f"{self._share.denominator}L * {overlap} >= {self._share.numerator}L * ({size} + {other_size})"

    def reaches(self, overlaps: np.ndarray, size_sums: np.ndarray) -> np.ndarray:
        """Test the Jaccard threshold element-wise. This is the NumPy equivalent of ``is_similar``."""
        return self._share.denominator * overlaps >= self._share.numerator * size_sums

    def shingles(self, text: bytes) -> np.ndarray:
        """Return a text's sorted, distinct shingle hashes. A text shorter than ``shingle_words`` is one shingle."""
        word_hashes = hash_words(text.lower().split())
        hashes = np.sort(
            mix_hashes(
                hash_windows(word_hashes, min(self.shingle_words, len(word_hashes)))
            )
        )
        return hashes[run_offsets(hashes)[:-1]]

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """Return the minimum hash per bin of a non-empty set. Empty bins copy the first filled bin they probe."""
        min_indices = np.searchsorted(shingles, self._bin_starts)
        is_filled = min_indices < np.append(min_indices[1:], len(shingles))
        filled_bins = np.flatnonzero(is_filled)
        empty_bins = np.flatnonzero(~is_filled)
        min_indices[empty_bins] = min_indices[
            filled_bins[self._probe_ranks[empty_bins][:, filled_bins].argmin(axis=1)]
        ]
        return shingles[min_indices]

    def buckets(self, shingles: np.ndarray) -> np.ndarray:
        """Return one LSH bucket per band, or no buckets for an empty set."""
        if not len(shingles):
            return np.empty(0, np.int64)
        return (
            (self.signature(shingles) * self._bin_factors)
            .reshape(self.bands, -1)
            .sum(axis=1)
            .view(np.int64)
        )

    @cached_property
    def _bin_starts(self) -> np.ndarray:
        num_bins = self.bands * self.band_rows
        return np.array(
            [bin_index * 2**64 // num_bins for bin_index in range(num_bins)], np.uint64
        )

    @cached_property
    def _probe_ranks(self) -> np.ndarray:
        """Entry ``[i, j]`` is the rank of bin ``j`` in the probe sequence of bin ``i``. Shared by all documents."""
        ranks = np.arange(len(self._bin_starts), dtype=np.uint16)
        return np.random.default_rng(self.seed).permuted(
            np.tile(ranks, (len(ranks), 1)), axis=1
        )

    @cached_property
    def _bin_factors(self) -> np.ndarray:
        return np.random.default_rng(self.seed).integers(
            0, 2**64, len(self._bin_starts), np.uint64
        ) | np.uint64(1)


def find_near_duplicate_groups(
    docs: DataFrame, settings: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles``, ``component_id`` (the lowest id in its component) and ``kept``.

    Only ASCII letters are lowercased. A text that is null or has no words has no shingles and matches nothing. A row
    with a null id matches nothing and is kept. Duplicate rows each get the same result, and different texts that
    share an id are each evaluated under that id. An empty input returns no rows.
    """
    return _compute_and_save_groups(docs, settings).rows


def drop_near_duplicates(
    docs: DataFrame, settings: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Drop the rows whose id ``find_near_duplicate_groups`` marks as a duplicate, preserving all input columns."""
    groups = _compute_and_save_groups(docs, settings)
    lookup_col = unique_column_name(docs, "copy")
    duplicate_ids = groups.rows.filter("NOT kept").select("doc_id")
    return with_lookup(
        docs, duplicate_ids, lookup_col, groups.measures["copies"], "left_anti"
    )


def _compute_and_save_groups(
    docs: DataFrame, settings: MinHashConfig
) -> MaterializedFrame:
    texts = select_text_bytes(docs)
    with CheckpointScope(prepare(docs.sparkSession)) as checkpoints:
        sketches = checkpoints.save(_compute_sketches(texts, settings)).rows
        is_matchable = F.expr("doc_id IS NOT NULL AND n_shingles > 0")
        nodes = checkpoints.save(
            sketches.filter(is_matchable)
            .groupBy("digest", F.col("n_shingles").alias("size"))
            .agg(F.min("doc_id").alias("node"), F.any_value("buckets").alias("buckets"))
        ).rows

        components = _cluster_nodes(checkpoints, texts, nodes, settings)
        labels = with_component_id(nodes.select("digest", "node"), components).drop(
            "node"
        )
        clustered = skew_safe_join(
            sketches.filter(is_matchable), labels, "digest"
        ).select("doc_id", "n_shingles", "component")
        all_docs = clustered.union(
            sketches.filter(~is_matchable).select("doc_id", "n_shingles", "doc_id")
        )
        result = all_docs.selectExpr(
            "doc_id",
            "n_shingles",
            "component AS component_id",
            "doc_id <=> component AS kept",
        )
        return save_result(result, copies=F.expr("count_if(NOT kept)"))


def _cluster_nodes(
    checkpoints: CheckpointScope,
    texts: DataFrame,
    nodes: DataFrame,
    settings: MinHashConfig,
) -> DataFrame:
    members = nodes.select("node", "size", F.explode("buckets").alias("bucket"))
    shared_buckets = (
        members.groupBy("bucket")
        .agg(F.expr("count(*) - 1 AS others"))
        .filter("others > 0")
    )
    collisions = checkpoints.save(
        skew_safe_join(members, shared_buckets, "bucket")
    ).rows
    candidates = checkpoints.save(
        collisions.groupBy("node").agg(F.sum("others").alias("meetings"))
    )
    candidate_texts = with_lookup(
        texts,
        candidates.rows.selectExpr("node AS doc_id"),
        "node",
        candidates.row_count,
        "left_semi",
    )
    shingle_sets, stars = run_concurrently(
        checkpoints.spark,
        lambda: checkpoints.save(_compute_shingle_sets(candidate_texts, settings)).rows,
        lambda: checkpoints.save(
            _build_candidate_stars(collisions, candidates.rows)
        ).rows,
    )
    components = find_components(
        checkpoints,
        checkpoints.save(_verify_star_edges(stars, shingle_sets, settings)).rows,
    )

    unresolved = checkpoints.save(
        _filter_multi_component_stars(with_component_id(stars, components))
    )
    if not unresolved.row_count:
        return components
    mergeable = checkpoints.save(
        _prune_by_overlap_bound(unresolved.rows, shingle_sets, settings)
    )
    if not mergeable.row_count:
        return components
    missed_edges = checkpoints.save(
        _find_outsider_links(
            checkpoints.save(_flag_outsiders(mergeable.rows, shingle_sets)).rows,
            settings,
        )
    )
    return (
        find_components(checkpoints, missed_edges.rows.union(components))
        if missed_edges.row_count
        else components
    )


def _compute_sketches(texts: DataFrame, settings: MinHashConfig) -> DataFrame:
    def sketch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            shingle_sets = [
                settings.shingles(text) for text in batch["text"].to_pylist()
            ]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_shingles": list(map(len, shingle_sets)),
                    "digest": [
                        xxh3_128_digest(shingles.tobytes()) for shingles in shingle_sets
                    ],
                    "buckets": lists_of(
                        [settings.buckets(shingles) for shingles in shingle_sets]
                    ),
                }
            )

    return texts.mapInArrow(
        sketch_partition,
        "doc_id bigint, n_shingles bigint, digest binary, buckets array<bigint>",
    )


def _compute_shingle_sets(texts: DataFrame, settings: MinHashConfig) -> DataFrame:
    def shingle_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            shingle_sets = [
                settings.shingles(text).view(np.int64)
                for text in batch["text"].to_pylist()
            ]
            yield pa.record_batch(
                {"node": batch["doc_id"], "shingles": lists_of(shingle_sets)}
            )

    return texts.mapInArrow(shingle_partition, "node bigint, shingles array<bigint>")


def _build_candidate_stars(
    collisions: DataFrame, collision_counts: DataFrame
) -> DataFrame:
    """Pair each ``centre`` with every ``node`` in its buckets, including itself."""
    centre_expr = F.expr("min(struct(-meetings, node)).node AS centre")
    centres = (
        skew_safe_join(collisions, collision_counts, "node")
        .groupBy("bucket")
        .agg(centre_expr)
    )
    return (
        skew_safe_join(collisions, centres, "bucket")
        .select("centre", "node", "size")
        .distinct()
    )


def _verify_star_edges(
    stars: DataFrame, shingle_sets: DataFrame, settings: MinHashConfig
) -> DataFrame:
    """Return the star edges ``(one, other)`` whose full shingle sets meet the Jaccard threshold."""
    with_node_shingles = skew_safe_join(
        stars.filter("node <> centre"), shingle_sets, "node"
    )
    pairs = skew_safe_join(
        with_node_shingles, shingle_sets.toDF("centre", "central"), "centre"
    )
    is_match = settings.is_similar(
        "size(array_intersect(shingles, central))", "size(shingles)", "size(central)"
    )
    return pairs.filter(is_match).selectExpr("node AS one", "centre AS other")


def _filter_multi_component_stars(members: DataFrame) -> DataFrame:
    """Return the members of stars that span more than one component."""
    star_flags = members.groupBy("centre").agg(
        F.expr("min(component) < max(component) AS is_divided")
    )
    return skew_safe_join(
        members, star_flags.filter("is_divided"), "centre", "left_semi"
    )


def _prune_by_overlap_bound(
    members: DataFrame, shingle_sets: DataFrame, settings: MinHashConfig
) -> DataFrame:
    """Return the members that could still match a node in another component.

    A node's overlap with any such node is at most the number of its shingles that occur in other components. This
    bound prunes large groups of documents that collide only because of boilerplate, without generating their pairs.
    """
    member_sets = skew_safe_join(
        shingle_sets, members.select("node", "component").distinct(), "node"
    )
    shingles = member_sets.select(
        "node", "component", F.explode("shingles").alias("shingle")
    )
    shingle_flags = shingles.groupBy("shingle").agg(
        F.expr("min(component) < max(component) AS is_shared")
    )
    shared_shingles = skew_safe_join(
        shingles, shingle_flags.filter("is_shared"), "shingle", "left_semi"
    )
    with_shared_counts = skew_safe_join(
        members,
        shared_shingles.groupBy("node").agg(F.count("*").alias("shared")),
        "node",
    )
    return with_shared_counts.filter(settings.is_similar("shared", "size", "shared"))


def _flag_outsiders(members: DataFrame, shingle_sets: DataFrame) -> DataFrame:
    """Join members to their shingle sets and set ``is_outsider`` for those outside their star's largest component."""
    component_sizes = members.groupBy("centre", "component").count()
    largest_components = component_sizes.groupBy("centre").agg(
        F.expr("max(struct(count, component)).component AS largest"),
        F.count("*").alias("parts"),
    )
    with_largest = skew_safe_join(
        members, largest_components.filter("parts > 1"), "centre"
    )
    return skew_safe_join(with_largest, shingle_sets, "node").selectExpr(
        "centre",
        "node",
        "component",
        "size",
        "shingles",
        "component <> largest AS is_outsider",
    )


def _find_outsider_links(members: DataFrame, settings: MinHashConfig) -> DataFrame:
    """Return enough ``(one, other)`` edges to merge all components that are connected by an outsider's matches."""

    def find_cell_edges(cell_members: pa.Table, cell_outsiders: pa.Table) -> pa.Table:
        edges = (
            _find_merging_links(cell_members, cell_outsiders, settings)
            if cell_members.num_rows and cell_outsiders.num_rows
            else []
        )
        return pa.table(
            list(np.array(edges, np.int64).reshape(-1, 2).T), ["one", "other"]
        )

    sides = grid_cells(
        members,
        members.filter("is_outsider"),
        ["centre"],
        SHINGLES_PER_CELL,
        f"size + {_ROW_OVERHEAD_SHINGLES}",
    )
    # Re-alias the columns so that Spark can disambiguate the two sides of the cogroup.
    grouped_members, grouped_outsiders = (
        side.toDF(*side.columns).groupBy("centre", *GRID_CELL_COLUMNS) for side in sides
    )
    return grouped_members.cogroup(grouped_outsiders).applyInArrow(
        find_cell_edges, "one bigint, other bigint"
    )


def _find_merging_links(
    members: pa.Table, outsiders: pa.Table, settings: MinHashConfig
) -> list[tuple[int, int]]:
    """Compare a cell's outsiders with its members on full shingle sets and return the edges that merge components."""
    combined = pa.concat_tables([members, outsiders], promote_options="default")
    num_members = members.num_rows
    sizes = pc.list_value_length(combined["shingles"]).to_numpy().astype(np.int64)
    offsets = lengths_to_offsets(sizes)
    labels = combined["component"].to_numpy().copy()
    unique_shingles, shingle_ids = np.unique(
        flatten_lists(combined["shingles"]), return_inverse=True
    )
    outsider_mask = np.zeros(len(unique_shingles), np.int32)
    edges = []
    for row in range(num_members, combined.num_rows):
        if (labels[:num_members] == labels[row]).all():
            continue
        outsider_shingle_ids = shingle_ids[offsets[row] : offsets[row + 1]]
        outsider_mask[outsider_shingle_ids] = 1
        overlaps = np.add.reduceat(
            outsider_mask.take(shingle_ids[: offsets[num_members]]),
            offsets[:num_members],
        )
        outsider_mask[outsider_shingle_ids] = 0
        for label in np.setdiff1d(
            labels[:num_members][
                settings.reaches(overlaps, sizes[:num_members] + sizes[row])
            ],
            labels[row],
        ):
            edges.append((labels[row], label))
            labels[labels == label] = labels[row]
    return edges
