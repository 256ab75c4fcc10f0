"""Tests for connected components, prefix sums, sampling and lookup joins."""

from __future__ import annotations

import random
from collections import Counter
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from shopgraph.llm.components import find_components
from shopgraph.llm.prefix_sums import with_prefix_sums
from shopgraph.llm.runtime import CheckpointScope, with_lookup
from shopgraph.llm.sampling import bounded_sample
from tests.comparison import get_final_plan, collect_sorted_rows
from tests.llm.corpus import reference_connected_components
from tests.rows import make_df


def test_finds_components_in_path_star_and_random_graphs(spark):
    rng = random.Random(1)
    edges = list(pairwise(rng.sample(range(-100, 100), 200)))
    edges += [(1500, node) for node in range(1000, 2000)]
    edges += [
        (rng.randrange(3000, 3300), rng.randrange(3000, 3300)) for _ in range(170)
    ]
    nodes = {node for edge in edges if edge[0] != edge[1] for node in edge}
    with CheckpointScope(spark) as checkpoints:
        actual = collect_sorted_rows(
            find_components(
                checkpoints, make_df(spark, "one bigint, other bigint", edges)
            )
        )
    assert actual == sorted(
        reference_connected_components(
            nodes, [edge for edge in edges if edge[0] != edge[1]]
        ).items()
    )


def test_prefix_sums_for_group_spanning_multiple_range_partitions(spark, set_conf):
    set_conf({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rows = [
        ("hot" if number % 3 else f"g{number % 7}", number, number % 11)
        for number in range(600)
    ]
    totals, expected = Counter(), []
    for group, number, amount in rows:
        expected.append((number, totals[group]))
        totals[group] += amount
    with CheckpointScope(spark) as checkpoints:
        input_df = make_df(spark, "name string, number int, amount int", rows)
        summed_df = with_prefix_sums(
            checkpoints, input_df, ["name"], ["number"], before="amount"
        )
        assert collect_sorted_rows(summed_df.select("number", "before")) == expected


def test_sample_is_bounded_keeps_rare_labels_and_is_independent_of_partitioning(spark):
    df = spark.range(5000).selectExpr(
        "id AS doc_id", "repeat('x', 100) AS text", "id < 20 AS label", "1D AS weight"
    )
    sample = bounded_sample(df, max_rows=400, max_bytes=20_000).toArrow()
    label_counts = Counter(sample["label"].to_pylist())
    assert label_counts[True] == 20 and 60 < label_counts[False] < 140
    assert sum(sample["weight"].to_pylist()) == pytest.approx(5000, rel=0.4)
    assert (
        bounded_sample(df.repartition(5), max_rows=400, max_bytes=20_000)
        .toArrow()
        .equals(sample)
    )


@pytest.mark.parametrize(
    ("row_count", "join"), [(10, "BroadcastHashJoin"), (10**9, "ShuffledHashJoin")]
)
def test_lookup_is_broadcast_only_when_row_count_is_small(spark, row_count, join):
    docs_df = spark.range(3).toDF("doc_id")
    lookup_df = spark.range(2).select(F.col("id").alias("doc_id"), F.lit(7).alias("n"))
    joined_df = with_lookup(docs_df, lookup_df, "found", row_count).select(
        "doc_id", "found.n"
    )
    assert join in get_final_plan(joined_df)
    assert collect_sorted_rows(joined_df) == [(0, 7), (1, 7), (2, None)]
