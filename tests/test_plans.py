"""Query plan tests for scan, shuffle and join sizes, where an inefficient plan would still return correct rows."""

from __future__ import annotations

import random
from collections.abc import Iterator
from dataclasses import replace
from fractions import Fraction

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopgraph.analytics import traces
from shopgraph.graph import links, tables
from shopgraph.graph.catalog import ISSUE_RECEIPT
from shopgraph.graph.merging import ThreadChanges
from shopgraph.graph.model import DerivedGraph, open_graph
from shopgraph.operators import similarity
from shopgraph.operators.skew import grid_join
from tests.comparison import collect_sorted_rows
from tests.rows import event, make_df, inputs, node


@pytest.fixture(autouse=True)
def no_automatic_broadcasts(set_conf):
    set_conf({"spark.sql.autoBroadcastJoinThreshold": "-1"})


def collect_plan_metric(df: DataFrame, operator_text: str, metric: str) -> list[int]:
    """Execute `df` and return `metric` for each final-plan operator whose description contains `operator_text`."""

    def walk_plan(plan) -> Iterator:
        yield plan
        if plan.nodeName() == "AdaptiveSparkPlan":
            yield from walk_plan(plan.executedPlan())
        elif plan.nodeName().endswith("QueryStage"):
            yield from walk_plan(plan.plan())
        for index in range(plan.children().size()):
            yield from walk_plan(plan.children().apply(index))

    df.collect()
    operators = [
        op
        for op in walk_plan(df._jdf.queryExecution().executedPlan())
        if operator_text in op.simpleString(9)
    ]
    return [
        op.metrics().apply(metric).value()
        for op in operators
        if op.metrics().contains(metric)
    ]


def test_grid_join_distributes_hot_key_across_tasks(spark):
    skewed_df = spark.range(400).selectExpr(
        "IF(id < 390, 'hot', string(id)) AS key", "id"
    )
    left = skewed_df.toDF("key", "a")
    right = skewed_df.toDF("key", "b")
    joined_df = grid_join(left, right, ["key"], cell_rows=50).withColumn(
        "task", F.spark_partition_id()
    )
    rows_per_task = [
        count for _, count in collect_sorted_rows(joined_df.groupBy("task").count())
    ]
    assert (
        sum(rows_per_task)
        == joined_df.select("a", "b").distinct().count()
        == 390**2 + 10
    )
    assert max(rows_per_task) < sum(rows_per_task) / 3


def test_boms_with_common_parts_produce_few_candidate_pairs(spark, monkeypatch):
    rng, candidate_dfs = random.Random(1), []
    members = [
        (str(owner), str(item))
        for owner in range(2000)
        for item in rng.sample(range(200), 10)
    ]
    original_fn = similarity.candidate_pairs
    monkeypatch.setattr(
        similarity,
        "candidate_pairs",
        lambda *args: candidate_dfs.append(original_fn(*args)) or candidate_dfs[0],
    )
    assert (
        similarity.find_similar_sets(
            make_df(spark, "owner string, item string", members), Fraction(7, 10)
        ).count()
        == 0
    )
    assert candidate_dfs[0].count() < 10_000


def test_receipt_joins_skip_rows_without_a_receipt(spark):
    event_rows = [
        event(
            f"e{n}", "01:00", event_type=ISSUE_RECEIPT if n < 3 else "Step", doc_id="R"
        )
        for n in range(50)
    ]
    graph = DerivedGraph(
        inputs(
            spark,
            shop_events=event_rows,
            node_rows=[node("OutsourcedGoodsReceipt", id="R")],
        )
    )
    context_df = traces.get_event_context(graph)
    assert (
        max(
            collect_plan_metric(
                context_df, "Join [produced_receipt_id", "numOutputRows"
            )
        )
        == 3
    )
    assert not any(
        collect_plan_metric(context_df, "Join [used_receipt_id", "numOutputRows")
    )


def test_thread_ends_links_only_threads_sharing_the_last_event(
    spark, graph_dir, monkeypatch
):
    member_dfs, original_fn = [], links.thread_links
    monkeypatch.setattr(
        links,
        "thread_links",
        lambda members, count: member_dfs.append(members)
        or original_fn(members, count),
    )
    event_rows = [
        event(f"{thread}{hour}", f"0{hour}:00", thread)
        for thread in "TUVW"
        for hour in (1, 3)
    ]
    graph = DerivedGraph(
        inputs(
            spark,
            shop_events=[
                *event_rows,
                event("T3", "03:00", "U"),
                event("T1", "01:00", "V"),
            ],
        )
    )
    assert collect_sorted_rows(graph.thread_ends("T")) == [("T", "Step", "Step")]
    assert collect_sorted_rows(member_dfs.pop().select("thread_id").distinct()) == [
        ("U",)
    ]
    assert traces.expected_next(open_graph(spark, graph_dir)).count() and not member_dfs


def test_small_batch_scan_size_is_independent_of_history_size(spark, store):
    def make_thread_edges(start: int, stop: int) -> DataFrame:
        columns = [
            "'IN_THREAD' AS rel_type",
            "'e' || id AS event_id",
            "md5(string(id div 5)) AS target_id",
        ]
        return spark.range(start, stop, numPartitions=1).selectExpr(*columns)

    rows_read = []
    for history_size in (30_000, 300_000):
        table = replace(tables.EVENT_EDGES, name=f"edges_{history_size}")
        with store.transaction() as txn:
            txn.append(table, make_thread_edges(2, history_size))
        with store.transaction() as txn:
            txn.expect_batch(2)
            txn.append(table, make_thread_edges(0, 2))
            existing_df = ThreadChanges(txn, table).earlier_members()
            rows_read.append(
                max(collect_plan_metric(existing_df, "FileScan", "numOutputRows"))
            )
            assert collect_sorted_rows(existing_df.select("event_id")) == [
                ("e2",),
                ("e3",),
                ("e4",),
            ]
    assert rows_read[0] == rows_read[1] <= 1024


def test_large_batch_broadcasts_only_distinct_thread_ids(spark, store):
    columns = ["'IN_THREAD' AS rel_type", "'e' || id AS event_id"]
    with store.transaction() as txn:
        txn.append(
            tables.EVENT_EDGES,
            spark.range(100).selectExpr(*columns, "string(id) AS target_id"),
        )
    with store.transaction() as txn:
        txn.append(
            tables.EVENT_EDGES,
            spark.range(100, 60_000).selectExpr(
                *columns, "string(id % 40) AS target_id"
            ),
        )
        existing_df = ThreadChanges(txn).earlier_members()
        assert collect_plan_metric(
            existing_df, "BroadcastExchange", "numOutputRows"
        ) == [40]
        assert existing_df.count() == 40
