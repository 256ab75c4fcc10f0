"""Tests for loading into a stored graph: merge rules, quarantine tables, idempotency, deliveries and import folders."""

from __future__ import annotations

from datetime import date, datetime

import pytest

from shopgraph.graph import catalog, merging, queries, tables
from shopgraph.graph.model import StoredGraph, open_graph
from shopgraph.plans import event_store
from shopgraph.plans.deliveries import load_deliveries
from shopgraph.plans.import_files import EXTRACT_IMPORT_FORMAT, load_files
from shopgraph.plans.load import load
from shopgraph.plans.queries import (
    export_graph_tables,
    load_extract_folder,
    run_graph_checks,
)
from shopgraph.sources.csv_records import read_folders
from shopgraph.sources.inputs import Inputs
from shopgraph.sources.store import Store
from tests.comparison import assert_same_rows, get_final_plan, collect_sorted_rows
from tests.rows import make_edge_row, event, inputs, node, table, write_files
from tests.traffic import traffic_of


def read_links(store: Store) -> list[tuple]:
    return collect_sorted_rows(
        store.read(tables.NEXT).select("src_event_id", "dst_event_id", "cause")
    )


def test_node_upsert_keeps_overwrites_or_clears_properties(spark, store):
    active_instruction = {
        "work_order_no": "W1",
        "schedule_type": 2,
        "is_mark_as_delete": "N",
        "request_quantity": 9.0,
    }
    initial_rows = [
        node(
            "WorkOrder",
            woId="W2",
            qtyPlanned="5",
            partId="",
            partNo=" P ",
            dueDate="2025-01-02 10:00:00",
        )
    ]
    update_rows = [
        node("WorkOrder", id=" W1", qtyPlanned="n/a", status=""),
        node("WorkOrder", workOrderId="W2", qtyPlanned="", status="held"),
        node("WorkOrder", workOrderId="W2", status="never seen", dueDate="2025-02-30"),
        node("WorkOrder", workOrderId=" ", id="W3"),
    ]
    batches = inputs(
        spark, node_rows=initial_rows, kanban_produceinstruction=[active_instruction]
    ), inputs(spark, 10, node_rows=update_rows)
    for batch in batches:
        with store.transaction() as txn:
            merging.merge_nodes(txn, batch, [catalog.WORK_ORDER])
    assert collect_sorted_rows(
        StoredGraph(txn).nodes(catalog.WORK_ORDER).drop("startDate", "workOrderNo")
    ) == [
        ("W1", "released", None, None, None),
        ("W2", "held", " P ", 5.0, date(2025, 1, 2)),
    ]
    assert collect_sorted_rows(
        txn.read(tables.REJECTED_NODES).select("row_no", "reason")
    ) == [(12, "bad_date"), (13, "blank_key")]


def test_second_load_merges_into_first_and_is_idempotent(spark, store):
    first_batch = inputs(
        spark,
        shop_events=[
            event(
                "E2",
                "02:00Z",
                agent_id="A",
                attrs='{"a":1,"b":2}',
                product_segment_id="stub",
            ),
            event("E10", "10:00+08:00", event_type="Start"),
            event("E3", "25:00Z"),
        ],
        node_rows=[node("ProductionRouting", id="R")],
        edge_rows=[
            make_edge_row("HAS_ORDERED_SEGMENT", "R", "stub"),
            make_edge_row("HAS_ORDERED_SEGMENT", "R", "late", "20.7"),
        ],
    )
    second_batch = inputs(
        spark,
        first_row_no=10,
        shop_events=[
            event(
                "E2",
                "00:00Z",
                "U",
                "Other",
                agent_id="A",
                agent_role="Operator",
                attrs='{"a":null,"c":3}',
            ),
            event("E4", "03:00Z", "U", attrs="{broken"),
        ],
        node_rows=[node("ProductSegment", id="late")],
        edge_rows=[
            make_edge_row("HAS_ORDERED_SEGMENT", "R", name, "99")
            for name in ("stub", "late", "never")
        ],
        event_types=[{"event_type": "Start"}, {"event_type": "Step"}],
        trigger_rules=[{"from_type": "Start", "to_type": "Step"}],
    )
    load(first_batch, store)
    assert read_links(store) == [("E10", "E2", "unspecified")]

    graph = load(second_batch, store)
    assert read_links(store) == [("E10", "E2", "triggers"), ("E2", "E4", "unspecified")]
    assert collect_sorted_rows(graph.events())[1][:5] == (
        "E2",
        "Step",
        datetime(2025, 10, 7, 2),
        "T",
        2,
    )
    assert collect_sorted_rows(graph.attributes()) == [
        ("E2", "b", "2"),
        ("E2", "c", "3"),
    ]
    assert collect_sorted_rows(graph.agents()) == [("A", None, 1)]
    assert collect_sorted_rows(graph.edges(catalog.HAS_SEGMENT)) == [
        ("R", "late", 20),
        ("R", "stub", None),
    ]
    assert collect_sorted_rows(
        store.read(tables.REJECTED_EDGES).select("dst_id", "reason")
    ) == [("never", "target_unknown")]
    assert collect_sorted_rows(
        store.read(tables.REJECTED_EVENTS).select("event_id", "reason")
    ) == [("E3", "bad_time")]
    assert collect_sorted_rows(
        store.read(tables.UNREADABLE_ATTRS).select("event_id")
    ) == [("E4",)]

    reloaded_graph = load(second_batch, store)
    for stored_table in tables.ALL_TABLES:
        assert_same_rows(
            reloaded_graph.snapshot.read(stored_table),
            graph.snapshot.read(stored_table),
        )


@pytest.mark.parametrize(
    "job",
    [
        queries.load_events,
        queries.load_event_edges,
        queries.load_agents,
        queries.merge_event_attrs,
        queries.load_process_design,
        queries.upsert_production_reports,
        queries.upsert_bom_component_nodes,
        queries.create_stub_nodes,
    ],
)
def test_job_rerun_writes_no_rows(spark, small_dir, store, job):
    job(spark, small_dir, store.root)
    first_snapshot = store.snapshot()
    job(spark, small_dir, store.root)
    assert any(first_snapshot.folders.values())
    assert store.snapshot().folders == first_snapshot.folders


def test_every_event_row_is_either_accepted_or_quarantined(
    spark, awkward_dir, store, caplog
):
    caplog.set_level("INFO", "shopgraph")
    accepted_count = sum(
        row[-1]
        for row in collect_sorted_rows(
            queries.load_events(spark, awkward_dir, store.root)
        )
    )
    quarantined_count = store.read(tables.REJECTED_EVENTS).count()
    assert (
        accepted_count + quarantined_count
        == Inputs.from_folder(spark, awkward_dir)["shop_events"].count()
    )
    assert f"Accepted {accepted_count} event rows" in caplog.text


def get_link_changes(change_log_df) -> list[tuple]:
    return collect_sorted_rows(
        change_log_df.filter("table_name = 'Event-NEXT-Event'").drop("table_name")
    )


def test_deliveries_resume_after_failure(spark, store, monkeypatch):
    shared_events = [
        event(event_id, time, thread_id)
        for thread_id in "TU"
        for event_id, time in (("a", "01:00Z"), ("c", "03:00Z"))
    ]
    late_events = [
        event("b", "02:00Z", "T", load_no=2),
        event("b", "02:00Z", "U", load_no=5),
    ]
    deliveries = inputs(spark, shop_events=shared_events + late_events)

    def raise_connection_error(_):
        raise ConnectionError

    with monkeypatch.context() as patched, pytest.raises(ConnectionError):
        patched.setattr(merging, "patch_links", raise_connection_error)
        load_deliveries(deliveries, store)
    assert collect_sorted_rows(store.read(tables.EVENTS).select("event_id")) == [
        ("a",),
        ("c",),
    ]

    # The a -> c link is retained as long as either thread still contains it.
    expected = [(1, 1, 1, 0), (2, 3, 2, 0), (5, 2, 0, 1)]
    assert get_link_changes(load_deliveries(deliveries, store)) == expected
    assert get_link_changes(load_deliveries(deliveries, store)) == expected
    assert store.snapshot().version == 3
    assert read_links(store) == [("a", "b", "unspecified"), ("b", "c", "unspecified")]


def test_deliveries_to_large_store_match_full_load(
    spark, small_dir, graph_dir, store, monkeypatch
):
    monkeypatch.setattr("shopgraph.sources.store.MIN_ROWS_TO_NARROW", 1)
    load_deliveries(Inputs.from_folder(spark, small_dir), store)
    full_load_store = Store(spark, graph_dir)
    for stored_table in tables.ALL_TABLES:
        assert_same_rows(store.read(stored_table), full_load_store.read(stored_table))


def test_out_of_order_delivery_matches_full_load(spark, store):
    rows = [event("a", "05:00Z", load_no=2), event("a", "01:00Z"), event("b", "02:00Z")]
    assert get_link_changes(
        load_deliveries(inputs(spark, shop_events=rows), store)
    ) == [(1, 1, 1, 0), (2, 1, 1, 1)]
    assert read_links(store) == [("b", "a", "unspecified")]


def test_delivery_changes_are_counted_without_rescanning(spark, store, tmp_path):
    rows = [event(f"e{i}", "01:00Z", agent_id="A") for i in range(100)]
    # The duplicate and incomplete rows are synthetic test data.
    rows += [
        rows[0] | {"row_no": 1},
        event("e1", "02:00Z", "U"),
        event(None, "01:00Z"),
        event("x", "01:00Z", None),
    ]
    with traffic_of(spark) as full_load_metrics:
        full_load_graph = load(
            inputs(spark, shop_events=rows), Store(spark, f"{tmp_path}/whole")
        )
    with traffic_of(spark) as delivery_metrics:
        change_log_df = load_deliveries(inputs(spark, shop_events=rows), store)
    assert collect_sorted_rows(change_log_df) == [
        (1, name, count, count, 0)
        for name, count in collect_sorted_rows(full_load_graph.table_counts())
    ]
    assert delivery_metrics.rows_read - full_load_metrics.rows_read < len(rows)


def test_loads_manually_maintained_import_folder(spark, store, tmp_path):
    contents = {
        "nodes/n_Part.csv": '\ufeffpartNo,partName,partType\r\n007,first,Make\r\n007,"側板, ""new""",\r\n',
        "nodes/n_SalesOrderItem.csv/b 第二.csv": "salesOrderItemId,requiredQuantity\nI1,2\n",
        "nodes/n_SalesOrderItem.csv/a.csv": "salesOrderItemId,requiredQuantity\nI1,1\n",
        "nodes/n_Operator.csv": "operatorId,name,employeeNo",
        "edges/r_SalesOrderItem_requiredPart_Part.csv": "salesOrderItemId,PartId\nI1,007\nI1,7\n",
        "event/e_eventType.csv": "eventType,eventType_zh_tw,description\nIn,進,\nOut,出,\n",
        "event/e_triggers.csv": "fromType,toType,guard\nIn,Out,\n",
        "event/e_event.csv": (
            "threadId,eventId,eventType,occurredAt,attrs\n"
            'T,E2,Out,2025-10-07T02:00:00Z,"{""reportQty"":10,""ok"":true}"\n'
            "T,E1,In,2025-10-07T01:00:00Z,\n"
            "T,E1,Out,2025-10-07T03:00:00Z,\n"
        ),
    }
    _, graph = load_files(
        read_folders(spark, write_files(tmp_path / "import", contents)),
        EXTRACT_IMPORT_FORMAT,
        store,
    )
    assert collect_sorted_rows(graph.node(catalog.PART, "007")) == [
        ("007", '側板, "new"', None, "Make", None)
    ]
    assert collect_sorted_rows(
        graph.nodes(catalog.ORDER_ITEM).select("item_id", "qtyOrdered")
    ) == [("I1", 2.0)]
    assert collect_sorted_rows(graph.edges(catalog.REQUIRED_PART)) == [("I1", "007")]
    assert collect_sorted_rows(graph.attributes()) == [
        ("E2", "ok", "true"),
        ("E2", "reportQty", "10"),
    ]
    assert read_links(store) == [("E1", "E2", "triggers")]


def test_extract_and_load_is_idempotent_with_different_partitioning(
    spark, awkward_dir, store, tmp_path, set_conf
):
    def extract_and_load() -> tuple[list[tuple], dict]:
        load_report = collect_sorted_rows(
            load_extract_folder(spark, awkward_dir, f"{tmp_path}/import", store.root)
        )
        return load_report, store.snapshot().folders

    first_run = extract_and_load()
    set_conf(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "3",
        }
    )
    assert extract_and_load() == first_run


def test_relinking_with_changed_rules_removes_stale_links(spark, store, tmp_path):
    def relink(**rows_by_table) -> list[tuple]:
        for name, rows in rows_by_table.items():
            table(spark, name, rows).write.parquet(
                f"{tmp_path}/raw/{name}.parquet", mode="overwrite"
            )
        return collect_sorted_rows(
            queries.link_next_events(spark, f"{tmp_path}/raw", store.root)
        )

    assert relink(shop_events=[event("a", "01:00Z"), event("c", "03:00Z")]) == [
        ("a", "c", "unspecified")
    ]
    assert relink(
        shop_events=[event("a", "01:00Z"), event("b", "02:00Z")],
        event_types=[{"event_type": "Step"}],
        trigger_rules=[{"from_type": "Step", "to_type": "Step"}],
    ) == [("a", "b", "triggers")]


def test_event_store_prunes_day_partitions_and_looks_up_by_id(spark, graph_dir, store):
    graph = open_graph(spark, graph_dir)
    event_store.store_events(graph, store)
    events_df = event_store.find_by_type(
        store, catalog.CHECK_OUT, datetime(2025, 10, 1), datetime(2025, 10, 9)
    )
    first_row = collect_sorted_rows(events_df)[0]
    assert "PartitionFilters: [isnotnull(event_day" in get_final_plan(events_df)
    assert collect_sorted_rows(event_store.find_by_id(store, first_row[0])) == [
        first_row
    ]


def test_checks_overwrite_findings_without_modifying_graph(spark, graph_dir, tmp_path):
    spark.range(10_000).write.parquet(f"{tmp_path}/check_attrs")
    version = Store(spark, graph_dir).snapshot().version
    for name, count, passed in collect_sorted_rows(
        run_graph_checks(spark, graph_dir, str(tmp_path))
    ):
        assert (spark.read.parquet(f"{tmp_path}/{name}").count(), passed) == (
            count,
            count == 0,
        )
        assert count < 10_000
    assert Store(spark, graph_dir).snapshot().version == version


def test_export_includes_all_tables_and_attributes_and_is_repeatable(
    spark, graph_dir, tmp_path
):
    graph = open_graph(spark, graph_dir)
    for export_name in ("export-0001", "export-0002"):
        report_df = export_graph_tables(spark, graph_dir, str(tmp_path)).select(
            "table_name", "row_count"
        )
        assert_same_rows(
            report_df.filter("table_name <> 'EventAttribute'"), graph.table_counts()
        )
        assert_same_rows(
            spark.read.parquet(f"{tmp_path}/{export_name}/ProductionReport"),
            graph.nodes(catalog.REPORT),
        )
        assert_same_rows(
            spark.read.parquet(f"{tmp_path}/{export_name}/EventAttribute"),
            graph.attributes(),
        )
