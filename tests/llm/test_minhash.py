"""Tests for MinHash near-duplicate grouping against a brute-force pairwise comparison."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest

from shopgraph.llm import minhash
from shopgraph.llm.minhash import (
    MinHashConfig,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tests.comparison import collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    reference_connected_components,
    random_words,
    words_of,
)


def brute_force_clusters(texts: list[str | None]) -> list[tuple]:
    tokenized = [words_of(text, lower=True) for text in texts]
    shingle_sets = [
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}
        for words in tokenized
    ]
    pairs = combinations(enumerate(shingle_sets), 2)
    edges = [
        (src, dst)
        for (src, a), (dst, b) in pairs
        if a and 100 * len(a & b) >= 75 * len(a | b)
    ]
    components = reference_connected_components(range(len(texts)), edges)
    return [
        (doc_id, len(shingle_sets[doc_id]), min_id, doc_id == min_id)
        for doc_id, min_id in sorted(components.items())
    ]


def test_groups_match_brute_force(spark):
    rng = random.Random(2)
    base_words = random_words(rng, 400)
    boundary_words = random_words(rng, 104)
    passage = random_words(rng, 60)
    texts = [base_words[start : start + 120] for start in range(0, 280, 14)]
    texts += [boundary_words, boundary_words[:79], boundary_words[26:]]
    texts += [passage + random_words(rng, rng.randrange(1, 40)) for _ in range(60)]
    for _ in range(8):
        original = random_words(rng, rng.randrange(30, 300))
        texts += [
            [word if rng.random() > 0.02 else "edit" for word in original]
            for _ in range(6)
        ]
    texts = (
        [" ".join(words) for words in texts]
        + ["Same  THREE words", "same three\nwords"] * 40
        + EDGE_CASE_TEXTS * 2
    )
    rng.shuffle(texts)
    assert collect_sorted_rows(
        find_near_duplicate_groups(documents(spark, enumerate(texts)))
    ) == brute_force_clusters(texts)


def test_links_bucket_members_similar_only_to_each_other(spark):
    single_band_config = MinHashConfig(band_rows=1, miss_chance=0.5)
    rng = random.Random(3)
    while True:
        prefix, suffix = random_words(rng, 40), random_words(rng, 60)
        texts = [
            " ".join(words)
            for words in (prefix, prefix + suffix, prefix + suffix + ["more"])
        ]
        if (
            len(
                {
                    single_band_config.buckets(
                        single_band_config.shingles(text.encode())
                    ).item()
                    for text in texts
                }
            )
            == 1
        ):
            break
    groups_df = find_near_duplicate_groups(
        documents(spark, enumerate(texts)), single_band_config
    )
    assert collect_sorted_rows(groups_df.select("doc_id", "component_id")) == [
        (0, 0),
        (1, 1),
        (2, 1),
    ]


def test_documents_sharing_only_boilerplate_are_never_paired(spark, monkeypatch):
    rng = random.Random(4)
    boilerplate = random_words(rng, 60)
    monkeypatch.delattr(minhash, "grid_cells")
    docs_df = documents(
        spark,
        [
            (doc_id, " ".join(boilerplate + random_words(rng, 30)))
            for doc_id in range(300)
        ],
    )
    assert find_near_duplicate_groups(docs_df).filter("kept").count() == 300


@pytest.mark.parametrize("size", [8, 60, 3000])
def test_signatures_estimate_jaccard_similarity_regardless_of_empty_bins(size):
    config = MinHashConfig()
    rng = np.random.default_rng(size)
    estimates = []
    for _ in range(200):
        hashes = rng.integers(0, 2**64, size, np.uint64)
        superset = np.sort(hashes)
        subset = np.sort(hashes[: size * 3 // 4])
        estimates.append(
            np.mean(config.signature(superset) == config.signature(subset))
        )
    assert np.mean(estimates) == pytest.approx(0.75, abs=0.015)


def test_deduplication_preserves_columns_and_handles_null_and_duplicate_ids(spark):
    docs_df = documents(
        spark,
        [
            (1, "a b"),
            (1, "a b"),
            (2, "A B"),
            (2, "A B"),
            (None, "a b"),
            (3, None),
            (4, None),
        ],
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_sorted_rows(deduplicated_df.select("doc_id")) == [
        (None,),
        (1,),
        (1,),
        (3,),
        (4,),
    ]


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicate_groups(documents(spark, [])).count() == 0
