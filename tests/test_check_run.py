"""Test running all data quality checks on a stored graph. All rows, including invalid ones, are synthetic."""

from __future__ import annotations

import pytest

from shopgraph.graph import tables
from shopgraph.plans.check_run import CHECKS, run_checks
from shopgraph.plans.load import load
from tests.comparison import assert_same_rows, collect_sorted_rows
from tests.rows import event, inputs


@pytest.mark.parametrize(
    ("guard", "broken", "missing"),
    [("ok=true", 2, 1), (None, 0, 2)],
    ids=["guarded", "plain"],
)
def test_checks_share_guard_evaluation_and_count_findings_on_write(
    spark, store, tmp_path, monkeypatch, guard, broken, missing
):
    first_event_attrs = {
        "T": '{"ok":true}',
        "U": '{"ok":false}',
        "V": None,
        "W": '{"ok":true}',
        "X": "{broken",
    }
    events = [
        event(f"{thread}1", "01:00Z", thread, "A", attrs=attrs)
        for thread, attrs in first_event_attrs.items()
    ]
    events += [
        *events,
        event(None, "01:00Z"),
        *[event(f"{thread}2", "02:00Z", thread, "B") for thread in "TUV"],
    ]
    event_types = [{"event_type": name} for name in "AB"]
    rules = [{"from_type": "A", "to_type": "B", "guard": guard}]
    graph = load(
        inputs(spark, shop_events=events, event_types=event_types, trigger_rules=rules),
        store,
    )

    tables_read = []
    original_read = graph.snapshot.read
    monkeypatch.setattr(
        graph.snapshot,
        "read",
        lambda table, *args: tables_read.append(table) or original_read(table, *args),
    )
    summary_df = run_checks(graph, f"{tmp_path}/findings")
    results = {
        name: (count, passed) for name, count, passed in collect_sorted_rows(summary_df)
    }
    read_counts = tables_read.count(tables.RULES), tables_read.count(tables.ATTRIBUTES)

    assert results.keys() == CHECKS.keys() and results["check_bom_links"] == (0, True)
    for name, expected in (
        ("check_guards", broken),
        ("check_missing_successors", missing),
    ):
        assert results[name] == (expected, expected == 0)
        assert_same_rows(
            spark.read.parquet(f"{tmp_path}/findings/{name}"), CHECKS[name](graph)
        )
    assert read_counts == (1, 1 if guard else 0)
    assert not summary_df.inputFiles()
