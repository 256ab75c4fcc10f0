"""Tests for reruns on an existing store: replayed, late and out-of-order rows, and stored graphs as job input."""

from __future__ import annotations

import random

import pytest

from shopgraph.graph import catalog, events, merging, queries, tables
from shopgraph.graph.model import StoredGraph
from shopgraph.jobs import JOBS
from shopgraph.plans.deliveries import load_deliveries
from shopgraph.plans.load import load, merge_inputs
from shopgraph.plans.queries import relink_stored_graph
from shopgraph.sources.store import Store
from tests.comparison import assert_same_rows, collect_sorted_rows
from tests.rows import make_edge_row, event, inputs, node, table, write_files

RAW_TABLE_JOBS = [
    name
    for name, job in JOBS.items()
    if job.__module__.split(".")[1] in ("analytics", "quality", "learning")
    and "open_graph" not in job.__code__.co_names
]


def test_replaying_old_batch_does_not_revert_corrections(spark, store):
    old_batch = inputs(
        spark,
        node_rows=[node("ProductionReport", id="R", qty="5", quantityScrapped="1")],
        shop_events=[event("a", "01:00Z", attrs='{"qty":5,"lot":"L"}')],
        event_types=[{"event_type": "Step", "description": "old"}],
        trigger_rules=[{"from_type": "Step", "to_type": "Step", "guard": "a=1"}],
        material=[{"part_no": "P", "part_name": "extracted", "produce_unit": "KG"}],
    )
    new_batch = inputs(
        spark,
        first_row_no=10,
        node_rows=[
            node("ProductionReport", id="R", qty="9", quantityScrapped="?"),
            node("Part", id="P", name="kept"),
        ],
        shop_events=[event("a", "01:00Z", attrs='{"qty":9,"lot":null}')],
        event_types=[{"event_type": "Step", "description": "new"}],
        trigger_rules=[{"from_type": "Step", "to_type": "Step"}],
    )
    for batch in (old_batch, new_batch, old_batch):
        with store.transaction() as txn:
            merging.merge_nodes(txn, batch, [catalog.REPORT, catalog.PART])
            merging.merge_attributes(txn, events.accepted_rows(batch["shop_events"]))
            merging.merge_design(txn, batch)
    graph = StoredGraph(txn)
    assert txn.folders == txn.base.folders
    assert collect_sorted_rows(
        graph.nodes(catalog.REPORT).select("qty", "quantityScrapped")
    ) == [(9.0, None)]
    assert collect_sorted_rows(graph.nodes(catalog.PART).select("name", "uom")) == [
        ("kept", "KG")
    ]
    assert collect_sorted_rows(graph.attributes()) == [("a", "qty", "9")]
    assert collect_sorted_rows(graph.event_types().select("description")) == [("new",)]
    assert collect_sorted_rows(graph.rules().select("guard")) == [("",)]


@pytest.mark.parametrize("rows_to_narrow", [10**6, 1], ids=["small", "large"])
def test_out_of_order_incremental_loads_match_full_load(
    spark, store, tmp_path, monkeypatch, rows_to_narrow
):
    monkeypatch.setattr("shopgraph.sources.store.MIN_ROWS_TO_NARROW", rows_to_narrow)
    rng = random.Random(rows_to_narrow)

    def pick(*values: str) -> str:
        return rng.choice(values)

    def make_random_event() -> dict:
        fields = {
            "agent_id": pick("A", "B"),
            "agent_role": pick(*"xyz"),
            "attrs": pick('{"k":1}', '{"k":null}', ""),
        }
        return event(
            f"e{rng.randrange(25)}",
            f"0{rng.randrange(9)}:00Z",
            pick(*"TUV"),
            pick("In", "Out"),
            **fields,
        )

    incremental_data = {
        "shop_events": [make_random_event() for _ in range(70)],
        "node_rows": [
            node("ProductSegment", id=pick(*"123"), sequence=pick("", "x", *"456"))
            for _ in range(20)
        ],
        "edge_rows": [
            make_edge_row("HAS_ORDERED_SEGMENT", "R", pick(*"1234"), pick(*"789"))
            for _ in range(20)
        ],
    }
    for rows in incremental_data.values():
        rows[:] = [
            row | {"row_no": row_no, "load_no": rng.randint(1, 3)}
            for row_no, row in enumerate(rows, 10)
        ]
    initial_data = {
        "node_rows": [node("ProductionRouting", id="R")],
        "event_types": [{"event_type": "In"}, {"event_type": "Out"}],
        "trigger_rules": [{"from_type": "In", "to_type": "Out"}],
    }

    load(inputs(spark, **initial_data), store)
    for load_no in (2, 3, 1):
        batch = {
            name: [row for row in rows if row["load_no"] == load_no]
            for name, rows in incremental_data.items()
        }
        log_df = load_deliveries(inputs(spark, **batch), store)
    all_data = (
        initial_data
        | incremental_data
        | {"node_rows": initial_data["node_rows"] + incremental_data["node_rows"]}
    )
    full_load = load(inputs(spark, **all_data), Store(spark, f"{tmp_path}/whole"))
    for stored_table in tables.ALL_TABLES:
        assert_same_rows(
            store.read(stored_table), full_load.snapshot.read(stored_table)
        )
    assert_same_rows(
        log_df.filter("load_no = 1").select("table_name", "row_count"),
        full_load.table_counts(),
    )


def test_relinking_preserves_and_relabels_stored_links(spark, store, tmp_path):
    event_rows = [
        event("a", "01:00Z"),
        event("b", "02:00Z"),
        event("c", "03:00Z", event_type="New"),
    ]
    load(
        inputs(spark, shop_events=event_rows, event_types=[{"event_type": "Step"}]),
        store,
    )
    unspecified_links = [("a", "b", "unspecified"), ("b", "c", "unspecified")]
    assert (
        collect_sorted_rows(queries.link_next_events(spark, store.root, store.root))
        == unspecified_links
    )

    rules_df = table(spark, "trigger_rules", [{"from_type": "Step", "to_type": "Step"}])
    rules_df.write.parquet(f"{tmp_path}/rules/trigger_rules.parquet")
    relabelled_df = queries.link_next_events(spark, f"{tmp_path}/rules", store.root)
    assert collect_sorted_rows(relabelled_df) == [
        ("a", "b", "triggers"),
        unspecified_links[1],
    ]

    design_files = {
        "e_eventType.csv": "name\nNew",
        "event/E_TRIGGERS.csv": "fromType,toType\nStep,New\nStep,new",
    }
    revision_dir = write_files(
        tmp_path / "revision", design_files | {"e_event.csv": "never,read"}
    )
    relinked_df = relink_stored_graph(
        spark, store.root, import_dirs=revision_dir
    ).select("src_event_id", "old_cause", "cause")
    assert collect_sorted_rows(relinked_df) == [
        ("a", "triggers", "triggers"),
        ("b", "unspecified", "triggers"),
    ]
    folders_before = store.snapshot().folders
    relink_stored_graph(spark, store.root, import_dirs=revision_dir)
    assert store.snapshot().folders == folders_before
    with pytest.raises(FileNotFoundError, match="No graph"):
        relink_stored_graph(spark, store.root, graph_dir=revision_dir)


@pytest.mark.parametrize("name", RAW_TABLE_JOBS)
def test_raw_table_job_rejects_stored_graph(spark, graph_dir, name):
    with pytest.raises(ValueError, match="holds a stored graph"):
        JOBS[name](spark, graph_dir)


@pytest.mark.parametrize(
    "name",
    ["lot_to_customer_trace", "bom_explosion", "check_event_rows", "check_guards"],
)
def test_job_raises_when_input_tables_are_missing(spark, tmp_path, name):
    with pytest.raises(FileNotFoundError):
        JOBS[name](spark, str(tmp_path))


def test_overlapping_dirty_batches_do_not_duplicate_rows_or_attributes(
    spark, store, monkeypatch
):
    monkeypatch.setattr("shopgraph.sources.store.MIN_ROWS_TO_NARROW", 1)
    # The malformed rows are synthetic test data.
    rows = [
        event("a", "08:00Z", agent_id="P", attrs='{"x":1,"y":1}'),
        event(None, "08:01Z", agent_id="rejected"),
        event("b", "08:02Z", agent_id="P", agent_role="Clerk", attrs="{broken"),
        event("a", "08:03Z", "U", attrs='{"x":null,"y":2}'),
        event(
            "c",
            "08:04Z",
            agent_id="T",
            agent_role="Operator",
            work_order_id="T",
            attrs='{"x":3}',
        ),
        event("d", "08:05Z", agent_id="T", agent_role="Clerk", attrs='{"x":4}'),
        event("e", "never", attrs="{broken"),
        event("f", "08:06Z", attrs="[]", row_no=0),
    ]
    with store.transaction() as txn:
        initial_batch = inputs(
            spark, shop_events=[event("c", "08:04Z", attrs='{"x":0,"z":0}')]
        )
        merging.merge_attributes(
            txn, events.accepted_rows(initial_batch["shop_events"])
        )
    for batch in (rows[:3], [], rows):
        with store.transaction() as txn:
            merge_inputs(txn, inputs(spark, shop_events=batch), relink=lambda txn: None)

    graph = StoredGraph(txn)
    assert collect_sorted_rows(txn.read(tables.EVENT_LOG).select("row_no")) == [
        (row_no,) for row_no in range(8)
    ]
    assert collect_sorted_rows(graph.events().select("event_id", "accepted_rows")) == [
        ("a", 2),
        *[(event_id, 1) for event_id in "bcdf"],
    ]
    assert collect_sorted_rows(graph.attributes()) == [
        ("a", "y", "2"),
        ("c", "x", "3"),
        ("c", "z", "0"),
        ("d", "x", "4"),
    ]
    assert collect_sorted_rows(graph.agents()) == [("P", None, 1), ("T", "Operator", 5)]
    assert collect_sorted_rows(txn.read(tables.THREADS)) == [("T",), ("U",)]
    assert collect_sorted_rows(graph.node_keys(catalog.STUB_LABELS)) == [
        ("WorkOrder", "T")
    ]
    assert collect_sorted_rows(txn.read(tables.REJECTED_EVENTS).select("row_no")) == [
        (2,),
        (7,),
    ]
    assert collect_sorted_rows(
        txn.read(tables.UNREADABLE_ATTRS).select("event_id")
    ) == [("b",), ("f",)]
