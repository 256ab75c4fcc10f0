"""Tests for the models' holdout metrics, recomputed independently of their reports, and their cold-start behaviour."""

from __future__ import annotations

import json
import math
import statistics
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta

import pytest

from shopgraph.definitions import expand_macros
from shopgraph.graph.catalog import CHECK_IN, CHECK_OUT
from shopgraph.graph.model import DerivedGraph
from shopgraph.learning import queries
from shopgraph.learning.late_orders import forecast_late_orders
from shopgraph.learning.next_event import forecast_next_types
from shopgraph.learning.run_duration import forecast_run_durations
from shopgraph.learning.unusual_threads import rank_anomalous_threads
from tests.comparison import collect_sorted_rows, run_sql
from tests.rows import event, inputs, table


def query_links(condition: str, columns: str, data_dir: str) -> list[tuple]:
    return collect_sorted_rows(
        run_sql(
            expand_macros(f"SELECT {columns} FROM links WHERE {condition}"), data_dir
        )
    )


def test_next_event_model_beats_most_frequent_successor_baseline(
    spark, medium_dir, tmp_path
):
    predictions = collect_sorted_rows(
        queries.predict_next_event_type(
            spark, medium_dir, report_path=f"{tmp_path}/report.json"
        )
    )
    holdout_rows = query_links(
        "to_at >= '2025-12-01'",
        "src_event_id, dst_event_id, from_type, to_type",
        medium_dir,
    )
    assert [row[:4] for row in predictions] == holdout_rows

    successor_counts = defaultdict(Counter)
    for from_type, to_type in query_links(
        "to_at < '2025-12-01'", "from_type, to_type", medium_dir
    ):
        successor_counts[from_type][to_type] += 1
        successor_counts[None][to_type] += 1
    most_frequent = {
        from_type: min(counts, key=lambda name: (-counts[name], name))
        for from_type, counts in successor_counts.items()
    }
    baseline = statistics.mean(
        actual == most_frequent.get(from_type, most_frequent[None])
        for *_, from_type, actual in holdout_rows
    )
    accuracy = statistics.mean(
        actual == predicted for *_, actual, predicted in predictions
    )
    assert accuracy > baseline + 0.02
    report = json.loads((tmp_path / "report.json").read_text())
    assert report == pytest.approx(
        {"accuracy": accuracy, "baseline_accuracy": baseline}
    )


def test_run_duration_model_beats_median_baseline(spark, medium_dir, tmp_path):
    (tmp_path / "report.json").write_text("the report of an earlier run")
    predictions = collect_sorted_rows(
        queries.predict_run_duration(
            spark, medium_dir, report_path=f"{tmp_path}/report.json"
        )
    )
    run_condition = f"from_type = '{CHECK_IN}' AND to_type = '{CHECK_OUT}'"
    holdout_rows = query_links(
        f"{run_condition} AND to_at >= '2025-12-01'",
        "src_event_id, dst_event_id, seconds",
        medium_dir,
    )
    assert [row[:3] for row in predictions] == holdout_rows

    training_rows = query_links(
        f"{run_condition} AND to_at < '2025-12-01'", "seconds", medium_dir
    )
    median = statistics.median(seconds for (seconds,) in training_rows)
    error = statistics.mean(
        abs(math.log1p(predicted) - math.log1p(actual))
        for *_, actual, predicted in predictions
    )
    baseline = statistics.mean(
        abs(math.log1p(median) - math.log1p(actual)) for *_, actual, _ in predictions
    )
    assert error < 0.8 * baseline
    report = json.loads((tmp_path / "report.json").read_text())
    assert report == pytest.approx(
        {"mean_log_error": error, "baseline_mean_log_error": baseline}, rel=0.01
    )


def test_late_work_orders_score_higher(spark, medium_dir, tmp_path):
    predictions = collect_sorted_rows(
        queries.predict_late_work_orders(
            spark, medium_dir, report_path=f"{tmp_path}/report.json"
        )
    )
    late_scores, on_time_scores = (
        [score for *_, is_late, score in predictions if is_late == label]
        for label in (True, False)
    )
    auc = statistics.mean(
        (pos > neg) + (pos == neg) / 2 for pos in late_scores for neg in on_time_scores
    )
    assert auc > 0.8
    assert all(0 <= score <= 1 for score in late_scores + on_time_scores)
    assert json.loads((tmp_path / "report.json").read_text()) == pytest.approx(
        {"area_under_roc": auc}
    )


def test_models_return_defaults_without_training_data(spark):
    cutoff = datetime(2025, 1, 1)
    run_events = [
        event("a", "01:00Z", "T", CHECK_IN),
        event("b", "01:01Z", "T", CHECK_OUT),
    ]
    graph = DerivedGraph(inputs(spark, shop_events=run_events))
    assert collect_sorted_rows(forecast_next_types(graph, cutoff).predictions) == [
        ("a", "b", CHECK_IN, CHECK_OUT, None)
    ]
    assert collect_sorted_rows(forecast_run_durations(graph, cutoff).predictions) == [
        ("a", "b", 60.0, 0.0)
    ]

    active_instruction = {
        "work_order_no": "W",
        "order_oid": "1",
        "schedule_type": 2,
        "is_mark_as_delete": "N",
    }
    intervals = [
        ("2025-03-01 00:00:00", "2025-03-02 23:59:59"),
        ("2025-03-02 00:00:00", "2025-03-03 00:00:00"),
    ]
    instructions = [
        {**active_instruction, "actual_start_time": start, "actual_end_time": end}
        for start, end in intervals
    ]
    order_lines_df = table(
        spark, "salesorder", [{"oid": "1", "order_due_date": date(2025, 3, 2)}]
    )
    forecast = forecast_late_orders(
        table(spark, "kanban_produceinstruction", instructions), order_lines_df, cutoff
    )
    assert (collect_sorted_rows(forecast.predictions), forecast.quality) == (
        [("W", "1", True, 0.5)],
        {"area_under_roc": None},
    )


def test_injected_anomalies_rank_above_normal_and_long_threads(spark):
    def make_thread(
        thread_id: str,
        event_types=(CHECK_IN, CHECK_OUT) * 2,
        gap_minutes: int = 30,
        quantity: int = 10,
    ) -> list[dict]:
        return [
            {
                **event(
                    f"{thread_id}-{index}",
                    "",
                    thread_id,
                    event_type,
                    product_segment_id="S",
                ),
                "occurred_at": (
                    datetime(2025, 10, 7) + timedelta(minutes=index * gap_minutes)
                ).isoformat(),
                "attrs": (
                    json.dumps({"reportQty": quantity})
                    if event_type == CHECK_OUT
                    else None
                ),
            }
            for index, event_type in enumerate(event_types)
        ]

    rows = [
        row
        for n in range(150)
        for row in make_thread(f"usual{n}", gap_minutes=25 + n % 11, quantity=8 + n % 5)
    ]
    rows += make_thread("long", event_types=(CHECK_IN, CHECK_OUT) * 150)
    rows += make_thread("order", event_types=(CHECK_IN, CHECK_IN, CHECK_OUT))
    rows += make_thread("wait", gap_minutes=2000) + make_thread(
        "quantity", quantity=9000
    )
    ranked_df = rank_anomalous_threads(DerivedGraph(inputs(spark, shop_events=rows)))
    ranking = collect_sorted_rows(
        ranked_df.select("review_rank", "thread_id", "main_aspect")
    )
    assert [rank for rank, *_ in ranking] == list(range(1, 155))
    assert {row[1:] for row in ranking[:3]} == {
        (name, name) for name in ("order", "wait", "quantity")
    }
