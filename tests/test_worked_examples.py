"""Test reports and data quality checks on small datasets against manually calculated results."""

from __future__ import annotations

from datetime import date, datetime

from shopgraph.analytics import bills, estimates, flow, orders, production, traces
from shopgraph.graph.catalog import (
    CHECK_IN,
    CHECK_OUT,
    COMPLETE_WORK_ORDER,
    ISSUE_RECEIPT,
    RECEIVE_OUTSOURCED,
)
from shopgraph.graph.history import compute_property_changes
from shopgraph.graph.model import DerivedGraph
from shopgraph.quality import graph_checks
from tests.comparison import collect_sorted_rows
from tests.rows import make_edge_row, event, inputs, node, table


def build_graph(spark, **tables) -> DerivedGraph:
    return DerivedGraph(inputs(spark, **tables))


def at(hour: int, day: int = 7) -> datetime:
    return datetime(2025, 10, day, hour)


def make_event_on_day(
    day: int, event_id: str, work_order_id: str, event_type: str = "Step", **fields: str
) -> dict:
    row = event(
        event_id, "", event_type=event_type, work_order_id=work_order_id, **fields
    )
    return row | {"occurred_at": f"2025-10-{day:02d}T01:00Z"}


def make_design_tables(*rules: tuple[str, str, str | None]) -> dict:
    return {
        "event_types": [{"event_type": name} for rule in rules for name in rule[:2]],
        "trigger_rules": [
            dict(zip(("from_type", "to_type", "guard"), rule)) for rule in rules
        ],
    }


def make_active_schedule_row(
    work_order_no: str, order_oid: str | None, **fields: str
) -> dict:
    return dict(
        work_order_no=work_order_no,
        order_oid=order_oid,
        schedule_type=2,
        is_mark_as_delete="N",
        **fields,
    )


def test_transition_conformance_deduplicates_across_threads_and_includes_unused_rules(
    spark,
):
    events = [
        event(event_id, "01:00", thread, event_id[0])
        for thread in "TU"
        for event_id in ("A1", "B1")
    ]
    events += [event("A2", "01:00", "V", "A"), event("X1", "02:00", "V", "X")]
    graph = build_graph(
        spark,
        shop_events=events,
        **make_design_tables(("A", "B", "x=1"), ("B", "C", None)),
    )
    assert collect_sorted_rows(traces.compute_transition_conformance(graph)) == [
        ("A", "B", "triggers", 1, 0.5),
        ("A", "X", "unspecified", 1, 0.5),
        ("B", "C", "triggers", 0, None),
    ]


def test_reported_quantities_count_once_per_path(spark):
    reports = {
        "R1": ("4", "2025-12-25 00:00:00"),
        "R2": ("1", "2025-12-24 23:59:59"),
        "R3": (None, None),
    }
    graph = build_graph(
        spark,
        salesorder=[{"order_no": "SO", "oid": oid} for oid in "12"],
        kanban_produceinstruction=[
            make_active_schedule_row("W1", "1"),
            make_active_schedule_row("W1", "2"),
            make_active_schedule_row("W2", "1"),
            make_active_schedule_row("stepless", "1"),
        ],
        workcenter=[{"work_center_id": name} for name in ("C1", "C2", "C3", "idle")],
        node_rows=[node("ProductionKanban", id=step) for step in ("K1", "K2")]
        + [
            node("ProductionReport", id=name, qty=qty, actualEndTime=end)
            for name, (qty, end) in reports.items()
        ],
        edge_rows=[
            make_edge_row("BELONGS_TO_WORK_ORDER", *pair)
            for pair in (("K1", "W1"), ("K2", "W2"))
        ]
        + [
            make_edge_row("RELATES_TO", *pair)
            for pair in (("R1", "K1"), ("R1", " K1"), ("R2", "K1"), ("R3", "K2"))
        ]
        + [
            make_edge_row("SCHEDULED_AT_WORK_CENTER", *pair)
            for pair in (("K1", "C2"), ("K1", "C1"), ("K2", "C3"))
        ],
    )
    assert collect_sorted_rows(production.compute_order_reported_qty(graph)) == [
        ("SO", "W1", 10.0),
        ("SO", "W2", 0.0),
    ]
    output_df = production.compute_work_center_output(graph, datetime(2026, 1, 1))
    assert collect_sorted_rows(output_df) == [
        ("C1", 5.0, 4.0, 1),
        ("C2", 5.0, 4.0, 2),
        ("C3", 0.0, 0.0, 3),
    ]
    assert collect_sorted_rows(graph_checks.find_unlinked_steps(graph)) == [
        (step, True, False, True, False) for step in ("K1", "K2")
    ]


def test_detects_guard_violations_and_missing_successors(spark):
    attrs_by_thread = {"T": '{"ok":true}', "U": '{"ok":"True"}', "V": None}
    events = [
        event(f"{thread}1", "01:00", thread, "A", attrs=attrs)
        for thread, attrs in attrs_by_thread.items()
    ]
    events += [event(f"{thread}2", "01:00", thread, "B") for thread in attrs_by_thread]
    events += [
        event("T3", "02:00", "T", "C"),
        event("T1", "09:00", "W", "A"),
        event("T0", "01:00", "W", "B"),
    ]
    graph = build_graph(
        spark,
        shop_events=events,
        **make_design_tables(("A", "B", " ok=true "), ("B", "C", "n > 1")),
    )
    assert collect_sorted_rows(graph_checks.broken_guards(graph)) == [
        ("T2", "T3", "n > 1", "unsupported", None),
        ("U1", "U2", "ok=true", "wrong_value", "True"),
        ("V1", "V2", "ok=true", "missing_key", None),
    ]
    assert collect_sorted_rows(graph_checks.missing_successors(graph)) == [
        ("W", "T1", "A", at(1), "B")
    ]


def test_time_regressions_apply_utc_offsets_and_skip_rejected_rows(spark):
    event_times = ["05:00Z", "13:00+08:00", "25:00Z", "09:00+08:00", "02:00Z"]
    graph = build_graph(
        spark,
        shop_events=[event("same", time) for time in event_times]
        + [event("x", "00:00Z", "U")],
    )
    assert collect_sorted_rows(graph_checks.time_regressions(graph)) == [
        (4, "T", "same", at(1), 2, at(5))
    ]


def test_bom_explosion_uses_lowest_root_id_and_unlinked_components_are_detected(spark):
    bom_items = [
        ("r1", None, "Bike", "9"),
        ("w", "r1", "Wheel", "2"),
        ("s", "w", "Spoke", "30"),
        ("s2", "r1", "Spoke", "1"),
        ("x", "r1", "Bell", "some"),
        ("r2", None, "Bike", "1"),
        ("y", "r2", "Spoke", "1000"),
        ("z", "gone", "Spoke", "1"),
    ]
    bom = [
        dict(zip(("bom_uuid", "parent_uuid", "part_no", "quantity"), row))
        for row in bom_items
    ]
    month_start = date(2025, 3, 1)
    month_end = date(2025, 3, 31)
    demand = [
        ("1", 2.0, month_end),
        ("2", 1.0, month_start),
        ("3", -5.0, month_start),
        ("4", 1.0, None),
    ]
    order_lines = [
        {"oid": oid, "product_no": " Bike", "order_qty": qty, "order_due_date": due}
        for oid, qty, due in demand
    ]
    requirements_df = bills.compute_material_requirements(
        table(spark, "bom", bom), table(spark, "salesorder", order_lines)
    )
    assert collect_sorted_rows(requirements_df) == [
        ("Spoke", date(2025, 3, 1), 183.0, 2)
    ]
    graph = build_graph(
        spark, bom=bom, material=[{"part_no": name} for name in ("Wheel", "Spoke")]
    )
    assert collect_sorted_rows(graph_checks.unlinked_components(graph)) == [
        ("x", False, True),
        ("z", True, False),
    ]


def test_cycle_times_use_exact_percentiles_of_consecutive_check_in_out_pairs(spark):
    events = [event("between", "01:05", "T50")]
    for minutes in (0, 10, 20, 30, 50):
        events.append(event(f"in{minutes}", "01:00", f"T{minutes}", CHECK_IN))
        events.append(
            event(
                f"out{minutes}",
                f"01:{minutes:02d}",
                f"T{minutes}",
                CHECK_OUT,
                product_segment_id="S",
            )
        )
    cycle_times_df = flow.compute_segment_cycle_times(
        build_graph(spark, shop_events=events)
    )
    assert collect_sorted_rows(cycle_times_df) == [
        ("S", 4, 900.0, 600.0, 1800.0, 1800.0)
    ]


def test_queue_times_and_routing_order_violations(spark):
    check_ins = [
        ("S30", 1),
        ("S30", 2),
        ("S10", 5),
        ("S10", 7),
        ("S40", 6),
        ("unnumbered", 9),
    ]
    events = [
        event(
            f"e{hour}",
            f"0{hour}:00",
            "T",
            CHECK_IN,
            work_order_id="W",
            product_segment_id=segment,
        )
        for segment, hour in check_ins
    ]
    segments = [
        node("ProductSegment", id=f"S{sequence}", sequence=sequence)
        for sequence in ("10", "30", "40")
    ]
    graph = build_graph(spark, shop_events=events, node_rows=segments)
    expected_queue_times = [
        ("S10", 1, 0, 3.0, 3.0),
        ("S40", 1, 1, None, None),
        ("unnumbered", 1, 0, 3.0, 3.0),
    ]
    assert (
        collect_sorted_rows(flow.compute_segment_queue_times(graph))
        == expected_queue_times
    )
    assert collect_sorted_rows(flow.find_routing_order_violations(graph)) == [
        ("W", "S10", 10, at(5), 30)
    ]


def test_daily_wip_includes_days_without_events_and_never_reopens_work_orders(spark):
    events = [
        make_event_on_day(1, "a", "W1"),
        make_event_on_day(3, "b", "W1", COMPLETE_WORK_ORDER),
        make_event_on_day(9, "c", "W1"),
    ]
    events.append(make_event_on_day(1, "d", "W2"))
    expected_wip = [
        (date(2025, 10, 1), 2, 0, 2),
        (date(2025, 10, 2), 0, 0, 2),
        (date(2025, 10, 3), 0, 1, 1),
    ]
    assert (
        collect_sorted_rows(
            flow.compute_daily_wip(build_graph(spark, shop_events=events))
        )
        == expected_wip
    )


def test_classifies_each_outsourced_receipt_status(spark):
    issue_hours = {"ok": 1, "early": 5, "away": 1}
    arrival_hours = {"ok": 1, "early": 3, "stray": 2}
    events = [
        event(f"i{doc}", f"0{hour}:00", event_type=ISSUE_RECEIPT, doc_id=doc)
        for doc, hour in issue_hours.items()
    ]
    events += [
        event(f"a{doc}", f"0{hour}:00", event_type=RECEIVE_OUTSOURCED, doc_id=doc)
        for doc, hour in arrival_hours.items()
    ]
    graph = build_graph(
        spark,
        shop_events=events,
        node_rows=[node("OutsourcedGoodsReceipt", id="quiet", vendorId="V")],
    )
    assert collect_sorted_rows(
        flow.compute_outsourced_receipt_status(graph).drop("produced_at", "used_at")
    ) == [
        ("away", None, "awaiting_warehouse", None),
        ("early", None, "used_early", -2.0),
        ("ok", None, "matched", 0.0),
        ("quiet", "V", "no_events", None),
        ("stray", None, "never_issued", None),
    ]


def test_order_reports_reconcile_sales_orders_with_shop_events(spark):
    lines_by_oid = {
        "1": ("A", 5),
        "2": ("B", 4),
        "3": ("C", 1),
        "4": ("D", 1),
        "5": ("E", 20),
    }
    order_lines = [
        {"oid": oid, "order_no": order_no, "order_due_date": date(2025, 10, day)}
        for oid, (order_no, day) in lines_by_oid.items()
    ]
    started_fields = {"actual_start_time": "2025-10-01 00:00:00"}
    schedule_rows = [make_active_schedule_row("W1", oid) for oid in "123"] + [
        make_active_schedule_row("W2", oid, **started_fields) for oid in "35"
    ]
    salesorder_df = table(spark, "salesorder", order_lines)
    instructions_df = table(spark, "kanban_produceinstruction", schedule_rows)
    events = [
        make_event_on_day(5, "a", "W1", COMPLETE_WORK_ORDER),
        make_event_on_day(2, "b", "W2", attrs='{"lotId":" L "}'),
    ]
    graph = build_graph(
        spark,
        shop_events=[
            *events,
            make_event_on_day(3, "c", "stock", attrs='{"lotId":"L"}'),
        ],
    )

    fulfilment_df = orders.compute_item_fulfilment(
        graph, salesorder_df, instructions_df, date(2025, 10, 20)
    ).drop("due_date", "finished_on")
    assert collect_sorted_rows(fulfilment_df) == [
        ("1", 1, 1, "on_time"),
        ("2", 1, 1, "late"),
        ("3", 2, 1, "overdue"),
        ("4", 0, 0, "unplanned"),
        ("5", 1, 0, "open"),
    ]
    lot_trace_df = orders.lot_to_customer_trace(
        graph, salesorder_df, instructions_df
    ).drop("customer_code")
    assert collect_sorted_rows(lot_trace_df) == [
        ("L", "W2", "C"),
        ("L", "W2", "E"),
        ("L", "stock", None),
    ]
    expected_mismatches = [
        ("W1", "released", "completed", at(1, day=5)),
        ("stock", None, "in_progress", at(1, day=3)),
    ]
    assert (
        collect_sorted_rows(orders.find_status_mismatches(graph, instructions_df))
        == expected_mismatches
    )
    groups = collect_sorted_rows(
        orders.find_linked_order_groups(salesorder_df, instructions_df)
    )
    assert groups == [
        (order, "D", 1, 0) if order == "D" else (order, "A", 4, 2) for order in "ABCDE"
    ]


def test_routing_completeness_uses_current_routing_with_most_completed_segments(spark):
    routings = {
        "R0": ("N", "ABX"),
        "R1": ("Y", "A"),
        "R2": ("Y", "ABC"),
        "R3": ("Y", "ABD"),
    }
    events = [
        make_event_on_day(1, f"done {name}", name, COMPLETE_WORK_ORDER)
        for name in ("W", "stock")
    ]
    events += [
        make_event_on_day(2, event_id, "W", CHECK_OUT, product_segment_id=event_id[0])
        for event_id in ("A", "A2", "B", "X")
    ]
    graph = build_graph(
        spark,
        shop_events=events,
        salesorder=[{"oid": "1", "product_no": "P"}],
        kanban_produceinstruction=[
            make_active_schedule_row("W", "1"),
            make_active_schedule_row("unfinished", "1"),
        ],
        material=[{"part_no": "P"}],
        node_rows=[
            node("ProductionRouting", id=name, isCurrentRouting=flag)
            for name, (flag, _) in routings.items()
        ]
        + [node("ProductSegment", id=name) for name in "CD"],
        edge_rows=[
            make_edge_row("HAS_PRODUCTION_ROUTING", "P", name) for name in routings
        ]
        + [
            make_edge_row("HAS_ORDERED_SEGMENT", name, segment)
            for name, (_, segments) in routings.items()
            for segment in segments
        ],
    )
    assert collect_sorted_rows(flow.compute_routing_completeness(graph)) == [
        ("W", 3, "R2", ("C",), ("X",)),
        ("stock", 0, None, None, None),
    ]


def test_property_history_records_only_typed_value_changes(spark):
    node_rows = [
        node("ProductionReport", id="R", qty=qty)
        for qty in ("x", "2e1", "20", "", "n/a", "n/a", "20")
    ]
    changes_df = compute_property_changes(inputs(spark, node_rows=node_rows)).select(
        "from_row_no", "to_row_no", "number_value"
    )
    assert collect_sorted_rows(changes_df) == [
        (2, 5, 20.0),
        (5, 7, None),
        (7, None, 20.0),
    ]


def test_heavy_hitters_have_no_false_negatives_at_low_thresholds(spark):
    graph = build_graph(
        spark, shop_events=[event(f"e{i}", "01:00", f"T{i}") for i in range(8000)]
    )
    for min_share in (1e-4, 1e-7):
        assert (
            estimates.find_heavy_hitters(graph, min_share)
            .filter("field = 'thread_id' AND row_estimate = 1")
            .count()
            == 8000
        )
