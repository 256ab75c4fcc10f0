"""Tests for parameters and edge cases of reports and checks that their SQL definitions do not cover."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from shopgraph.analytics import production, queries, traces
from shopgraph.graph.model import DerivedGraph
from shopgraph.quality import graph_checks
from tests.comparison import (
    assert_same_rows,
    get_final_plan,
    on_each_write,
    collect_sorted_rows,
)
from tests.rows import make_edge_row, event, inputs, node


@pytest.mark.parametrize("folder", ["small_dir", "graph_dir"])
@pytest.mark.parametrize(
    ("report", "key"),
    [
        (queries.thread_timeline, "thread_id"),
        (queries.expected_next, "thread_id"),
        (queries.event_context, "event_id"),
        (queries.order_reported_qty, "order_no"),
    ],
)
def test_single_key_report_matches_filtered_full_report(
    spark, request, report, key, folder
):
    data_dir = request.getfixturevalue(folder)
    full_df = spark.createDataFrame(report(spark, data_dir).toArrow())
    value = full_df.agg(F.max(key)).first()[0]
    assert value is not None
    assert_same_rows(
        report(spark, data_dir, value), full_df.filter(F.col(key) == value)
    )


def test_stored_timeline_pushes_down_thread_filter_and_prunes_partitions(
    spark, graph_dir, set_conf
):
    set_conf({"spark.sql.maxMetadataStringLength": "1000"})
    plan = get_final_plan(queries.thread_timeline(spark, graph_dir, "T1"))
    assert "EqualTo(target_id,T1)" in plan.split("PushedFilters")[1]
    assert "= IN_THREAD" in plan.split("PartitionFilters")[1]


def test_derived_timeline_prunes_unused_columns(spark, small_dir):
    read_schema = "ReadSchema: struct<row_no:bigint,event_id:string,event_type:string,occurred_at:string,thread_id:string>"
    plans = []
    with on_each_write(lambda df: plans.append(get_final_plan(df))):
        plans.append(get_final_plan(queries.thread_timeline(spark, small_dir)))
    [plan] = [plan for plan in plans if "shop_events" in plan]
    assert plan.count(read_schema) == plan.count("ReadSchema")


def test_last_event_can_have_successor_in_another_thread(spark):
    graph = DerivedGraph(
        inputs(
            spark,
            shop_events=[
                event("a", "01:00Z", "T", "In"),
                event("a", "09:00Z", "U"),
                event("b", "02:00Z", "U", "Out"),
            ],
            event_types=[{"event_type": name} for name in ("In", "Out", "Check")],
            trigger_rules=[
                {"from_type": "In", "to_type": name}
                for name in ("Out", "Check", "Undeclared")
            ],
        )
    )
    assert collect_sorted_rows(traces.expected_next(graph)) == [
        ("T", "In", ("Check", "Out"), "Out")
    ]


def test_stale_steps_respects_as_of_days_and_limit(spark):
    report_times = {
        "K1": "2025-03-07 00:00:00",
        "K2": "2025-03-06 23:59:59",
        "K3": "2030-01-01 00:00:00",
        "K4": None,
    }
    graph = DerivedGraph(
        inputs(
            spark,
            node_rows=[
                *[node("ProductionKanban", id=step) for step in (*report_times, "K5")],
                *[
                    node("ProductionReport", id=f"R{step}", actualStartTime=time)
                    for step, time in report_times.items()
                ],
            ],
            edge_rows=[
                make_edge_row("RELATES_TO", f"R{step}", step) for step in report_times
            ],
        )
    )
    stale_df = production.stale_steps(
        graph, as_of=datetime(2025, 3, 10), days=3, limit=2
    )
    assert collect_sorted_rows(stale_df) == [
        ("K2", None, None, 3),
        ("K4", None, None, 3),
    ]


def test_attribute_allowlist_does_not_override_reserved_keys(spark):
    graph = DerivedGraph(
        inputs(
            spark,
            shop_events=[
                event("a", "01:00Z", attrs='{"x":1,"y":null,"y":2,"threadId":3}')
            ],
        )
    )
    assert collect_sorted_rows(
        graph_checks.attr_problems(graph, {"Step": ["x", "threadId"]})
    ) == [
        (1, "a", "reserved_key", "threadId"),
        (1, "a", "unknown_key", "y"),
    ]
