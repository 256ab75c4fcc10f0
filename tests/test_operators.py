"""Tests comparing the generic operators with plain Python on random data, including hot keys and deep hierarchies."""

from __future__ import annotations

import math
import random
from collections import defaultdict
from datetime import datetime, timedelta
from fractions import Fraction
from itertools import combinations, groupby, pairwise

import pytest
from pyspark.sql import functions as F

from shopgraph.operators import hierarchy, upsert
from shopgraph.operators.frames import drop_existing, min_row_per_key, select_existing
from shopgraph.operators.intervals import with_overlap_count
from shopgraph.operators.ordered import OrderedGroups
from shopgraph.operators.similarity import find_similar_sets
from shopgraph.operators.skew import (
    MAX_BROADCAST_HASHES,
    skew_safe_join,
    find_hot_keys,
    prefilter_by_keys,
)
from tests.comparison import get_final_plan, collect_sorted_rows
from tests.rows import make_df


@pytest.fixture
def dice() -> random.Random:
    return random.Random(7)


def test_columns_are_dropped_and_selected_by_exact_name(spark):
    df = make_df(spark, "`a.b` int, B int, c int", [(1, 2, 3)])
    assert drop_existing(df, ["b", "c", "unknown"]).columns == ["a.b", "B"]
    assert select_existing(df, ["c", "unknown", "a.b"]).columns == ["c", "a.b"]


def test_min_row_per_key_returns_entire_row_and_sorts_nulls_last(spark):
    df = make_df(
        spark,
        "key string, a int, b int",
        [("k", None, 1), ("k", 2, None), ("k", 2, 9), (None, 5, 5)],
    )
    assert collect_sorted_rows(min_row_per_key(df, ["key"], ["a", "b"])) == [
        (None, 5, 5),
        ("k", 2, 9),
    ]


def test_ordered_groups_match_per_group_sort(spark, dice):
    keys = (
        ["hot"] * 900 + ["熱"] * 400 + [f"k{dice.randrange(200)}" for _ in range(700)]
    )
    rows = sorted(
        (key, dice.randrange(3), f"E{i}", dice.randrange(1000))
        for i, key in enumerate(keys)
    )
    shuffled_df = make_df(
        spark, "key string, at int, id string, value int", rows
    ).repartition(3)
    groups = OrderedGroups(shuffled_df, "key", ["at", "id"], len(rows))

    positions, successors, maxima = [], [], []
    for _, group_rows in groupby(rows, key=lambda row: row[0]):
        group_rows = list(group_rows)
        for index, row in enumerate(group_rows):
            positions.append((*row, index + 1))
            successors.append(
                (
                    *row,
                    group_rows[index + 1][2] if index + 1 < len(group_rows) else None,
                )
            )
            maxima.append(
                (
                    *row,
                    max(
                        (prior_row[3] for prior_row in group_rows[:index]), default=None
                    ),
                )
            )
    assert collect_sorted_rows(groups.with_position("place")) == positions
    assert collect_sorted_rows(groups.with_next(next_id="id")) == successors
    assert (
        collect_sorted_rows(groups.with_maxima_before(highest=F.col("value"))) == maxima
    )


def test_hot_key_with_identical_timestamps_is_spread_across_partitions(spark, set_conf):
    set_conf({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    df = spark.range(100_000).selectExpr(
        "'hot' AS key", "timestamp_seconds(0) AS at", "id"
    )
    with_next_df = OrderedGroups(df, "key", ["at", "id"], 100_000).with_next(
        next_id="id"
    )
    partition_counts = collect_sorted_rows(
        with_next_df.filter("next_id = id + 1").groupBy(F.spark_partition_id()).count()
    )
    assert sum(count for _, count in partition_counts) == 99_999
    assert max(count for _, count in partition_counts) < 25_000


def test_skew_safe_join_to_aggregate_splits_skewed_partition(spark, set_conf):
    set_conf(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
        }
    )
    ids_df = spark.range(200_000, numPartitions=8)
    skewed_df = ids_df.selectExpr(
        "IF(id % 2 = 0, 'hot', string(id)) AS key", "md5(string(id))"
    )
    joined_df = skew_safe_join(skewed_df, skewed_df.groupBy("key").count(), "key")
    assert joined_df.toArrow().num_rows == 200_000
    assert "skew=true" in get_final_plan(joined_df)
    assert find_hot_keys(skewed_df.select("key"), 200_000) == ["hot"]


def test_prefilter_applies_only_within_broadcast_limit(spark):
    large_df = spark.range(100)
    keys_df = spark.range(3)
    assert collect_sorted_rows(prefilter_by_keys(large_df, keys_df, ["id"], 3)) == [
        (0,),
        (1,),
        (2,),
    ]
    assert (
        prefilter_by_keys(large_df, keys_df, ["id"], MAX_BROADCAST_HASHES + 1)
        is large_df
    )


@pytest.mark.parametrize(
    ("policy", "choose"),
    [
        (upsert.FIRST_ROW, lambda values: values[0]),
        (upsert.LAST_ROW, lambda values: values[-1]),
        (upsert.FIRST_NON_NULL, lambda values: next(filter(None, values), None)),
        (
            upsert.LAST_NON_NULL,
            lambda values: next(filter(None, reversed(values)), None),
        ),
        (upsert.GREATEST, lambda values: max(filter(None, values), default=None)),
    ],
)
def test_merging_two_batches_equals_applying_rows_in_order(spark, dice, policy, choose):
    rows = [
        (row_no, dice.choice([None, *range(40)]), dice.choice([None, None, "a", "b"]))
        for row_no in range(120)
    ]
    values_by_key = defaultdict(list)
    for _, key, value in rows:
        values_by_key[key].append(value)

    existing_df, incoming_df = (
        upsert.fold(
            make_df(spark, "row_no long, key int, value string", batch[::-1]),
            ["key"],
            {"value": policy},
        )
        for batch in (rows[:60], rows[60:])
    )
    changes_df = upsert.compare(existing_df, incoming_df, ["key"], {"value": policy})
    merged = dict(collect_sorted_rows(existing_df)) | {
        key: value for key, value, change in collect_sorted_rows(changes_df) if change
    }
    assert merged == {key: choose(values) for key, values in values_by_key.items()}


def test_resolve_roots_finds_roots_orphans_and_cycles_at_any_depth(spark, dice):
    nodes = [f"n{i}" for i in range(700)]
    dice.shuffle(nodes)
    chain = nodes[:300]
    ring = nodes[300:370]
    others = nodes[370:]
    parents = (
        dict(zip(chain, [None, *chain]))
        | dict(zip(ring, ring[1:] + ring[:1]))
        | {"self": "self"}
    )
    parents |= {
        node: dice.choice([*nodes, *["missing", "", "self"] * 10]) for node in others
    }
    factors = {node: dice.choice([0.5, 1.0, 2.0]) for node in parents} | {
        chain[250]: None
    }

    nodes_df = make_df(
        spark,
        "node string, parent string, factor double",
        [(n, parents[n], factors[n]) for n in parents],
    )
    resolved = {row.node: row for row in hierarchy.resolve_roots(nodes_df).collect()}
    assert resolved.keys() == parents.keys()
    cycle_nodes = set()
    for node, row in resolved.items():
        path = [node]
        while parents[path[-1]] in parents and parents[path[-1]] not in path:
            path.append(parents[path[-1]])
        if (next_parent := parents[path[-1]]) in path:
            cycle_nodes |= set(cycle := path[path.index(next_parent) :])
            assert (row.ending, row.top) == ("cycle", min(cycle))
        elif next_parent is None:
            path_factors = [factors[path_node] for path_node in path[:-1]]
            product = None if None in path_factors else math.prod(path_factors)
            assert (row.ending, row.top, row.depth, row.product) == (
                "root",
                path[-1],
                len(path_factors),
                product,
            )
        else:
            assert (row.ending, row.top) == ("orphan", path[-1])
    assert {row.landing for row in resolved.values()} - {None} == cycle_nodes


def shortest_path_lengths(edges) -> dict[tuple[str, str], int]:
    depths, frontier = dict.fromkeys(edges, 1), set(edges)
    while frontier:
        next_depths = {
            (ancestor, dst): depths[ancestor, via] + 1
            for ancestor, via in frontier
            for src, dst in edges
            if src == via
        }
        frontier = next_depths.keys() - depths.keys()
        depths = next_depths | depths
    return depths


def test_transitive_closure_and_levels_handle_shortcut_edges_and_cycles(spark, dice):
    edges = {(f"p{level}", f"p{level + 1}") for level in range(17)}
    edges |= {
        (f"p{low}", f"p{high}")
        for low, high in (sorted(dice.sample(range(9, 40), 2)) for _ in range(30))
    }
    edges |= {("x", "y"), ("y", "x"), ("y", "below"), ("p3", "below"), ("self", "self")}
    edges_df = make_df(spark, "parent string, child string", edges)
    path_lengths = shortest_path_lengths(edges)
    assert collect_sorted_rows(hierarchy.transitive_closure(edges_df)) == sorted(
        (*pair, depth) for pair, depth in path_lengths.items()
    )

    levels = {node: 0 for edge in edges for node in edge}
    for _ in levels:
        for parent, child in edges:
            levels[child] = max(levels[child], levels[parent] + 1)
    reachable_from_cycle = {
        child for parent, child in path_lengths if (parent, parent) in path_lengths
    }
    assert dict(
        collect_sorted_rows(hierarchy.longest_path_levels(edges_df))
    ) == levels | dict.fromkeys(reachable_from_cycle)


@pytest.mark.parametrize(
    ("length", "fan"), [(500, 0), (3, 3000)], ids=["long chain", "hub"]
)
def test_longest_path_levels_scale_to_deep_chains_and_high_fanout(spark, length, fan):
    expected = {f"p{level}": level for level in range(length + 1)}
    edges = list(pairwise(expected))
    for i in range(fan):
        edges += [(f"above{i}", "p2"), ("p2", f"below{i}")]
        expected |= {f"above{i}": 0, f"below{i}": 3}
    assert (
        dict(
            collect_sorted_rows(
                hierarchy.longest_path_levels(
                    make_df(spark, "parent string, child string", edges)
                )
            )
        )
        == expected
    )


def test_connected_components_of_long_path_star_and_isolated_nodes(spark, dice):
    nodes = [f"n{i}" for i in range(260)]
    dice.shuffle(nodes)
    path = nodes[:150]
    star = sorted(nodes[150:250])
    isolated = nodes[250:]
    edges = [*zip(path, path[1:]), *[(star[-1], leaf) for leaf in star]]
    components_df = hierarchy.connected_components(
        make_df(spark, "node string", zip(nodes)),
        make_df(spark, "one string, other string", edges),
    )
    expected = (
        dict.fromkeys(path, min(path))
        | dict.fromkeys(star, star[0])
        | dict(zip(isolated, isolated))
    )
    assert dict(collect_sorted_rows(components_df)) == expected


@pytest.mark.parametrize("threshold", [Fraction(7, 10), Fraction(1, 2)])
def test_find_similar_sets_matches_brute_force_jaccard(spark, dice, threshold):
    sets = {}
    for cluster in range(25):
        base_items = {
            "rivet",
            *[f"i{i}" for i in dice.sample(range(60), dice.randrange(1, 14))],
        }
        for variant in range(6):
            sets[f"{cluster}-{variant}"] = base_items ^ {
                f"i{dice.randrange(60)}" for _ in range(dice.randrange(4))
            }
    expected = [
        (a, b, len(sets[a] & sets[b]), len(sets[a] & sets[b]) / len(sets[a] | sets[b]))
        for a, b in combinations(
            sorted(name for name in sets if len(sets[name]) >= 3), 2
        )
        if len(sets[a] & sets[b]) >= threshold * len(sets[a] | sets[b])
    ]
    members_df = make_df(
        spark,
        "owner string, item string",
        [(name, item) for name in sets for item in sets[name]],
    )
    assert len(expected) > 100
    assert (
        collect_sorted_rows(find_similar_sets(members_df, threshold, min_size=3))
        == expected
    )


def test_overlap_counts_with_identical_and_adjacent_intervals(spark, dice):
    dst_transition_day = datetime(2025, 3, 9)
    hours = [dst_transition_day + timedelta(hours=hour) for hour in range(9)]
    intervals = [sorted(dice.sample(hours, 2)) for _ in range(300)]
    rows = [
        (dice.choice("aaab"), f"s{i}", *interval)
        for i, interval in enumerate(intervals)
    ]
    expected = [
        (
            group,
            name,
            start,
            end,
            sum(
                other[0] == group and other[2] < end and start < other[3]
                for other in rows
            )
            - 1,
        )
        for group, name, start, end in rows
    ]
    intervals_df = make_df(
        spark,
        "center string, name string, start timestamp_ntz, finish timestamp_ntz",
        rows,
    )
    assert collect_sorted_rows(
        with_overlap_count(intervals_df, "center", "name", "start", "finish")
    ) == sorted(expected)
