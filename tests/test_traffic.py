"""Tests that bound the per-row shuffle, collect and I/O volume of loads. All rows are synthetic."""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrame

from shopgraph.graph import merging, tables
from shopgraph.graph.model import DerivedGraph, StoredGraph
from shopgraph.graph.queries import load_event_edges
from shopgraph.operators import upsert
from shopgraph.operators.key_filter import BloomFilter
from shopgraph.operators.skew import prefilter_by_keys
from shopgraph.plans.export import export_tables
from shopgraph.plans.load import load, merge_inputs
from shopgraph.plans.queries import load_terminal_events
from shopgraph.quality import graph_checks
from shopgraph.sources.csv_records import read_folders
from shopgraph.sources.inputs import Inputs
from shopgraph.sources.store import Store, Table
from shopgraph.streaming import activity, threads
from tests.comparison import collect_sorted_rows
from tests.rows import make_df, write_files
from tests.traffic import traffic_of

# IDs are long and random so that every copy a job transfers shows up clearly in the byte metrics.
ROWS = 20_000
LONG_ID_SQL = "sha2(string(id), 256)"
ALL_IDS_BYTES = ROWS * 64


def shop_events(spark, start: int = 0, num_rows: int = ROWS) -> DataFrame:
    """Generate events one second apart, eight per thread. Every hundredth event has a null product_segment_id."""
    return spark.range(start, start + num_rows, numPartitions=2).selectExpr(
        *(
            "id AS row_no",
            "1 AS load_no",
            f"{LONG_ID_SQL} AS event_id",
            "'Step' AS event_type",
        ),
        "replace(string(TIMESTAMP_NTZ '2025-10-07' + INTERVAL 1 SECOND * id), ' ', 'T') || 'Z' AS occurred_at",
        *(
            "'T' || (id div 8) AS thread_id",
            "string(NULL) AS sales_order_id",
            "'W' AS work_order_id",
        ),
        *(
            "IF(id % 100 = 0, NULL, 'S') AS product_segment_id",
            "'A' AS agent_id",
            "'Operator' AS agent_role",
        ),
        *(
            "'Desk' AS source_system",
            "string(NULL) AS doc_id",
            """'{"qty":1,"qty":2}' AS attrs""",
        ),
    )


def merge_without_relink(store: Store, events_df: DataFrame) -> StoredGraph:
    with store.transaction() as txn:
        merge_inputs(
            txn, Inputs.of(store.spark, shop_events=events_df), relink=lambda txn: None
        )
    return StoredGraph(txn)


@pytest.fixture(autouse=True)
def only_tiny_tables_are_broadcast(set_conf):
    set_conf({"spark.sql.autoBroadcastJoinThreshold": "32k"})


def test_prefilter_with_many_keys_collects_few_bytes_per_key(spark):
    filtered_df = prefilter_by_keys(
        spark.range(800_000), spark.range(400_000), ["id"], 400_000
    )
    with traffic_of(spark) as metrics:
        [(match_count, total_count)] = collect_sorted_rows(
            filtered_df.selectExpr("count_if(id < 400000)", "count(*)")
        )
    assert match_count == 400_000 and total_count < 404_000
    assert metrics.collected < 4 * 400_000


@pytest.mark.parametrize("max_blocks", [4, 1000], ids=["overfull", "roomy"])
def test_bloom_filter_splits_rows_without_false_negatives(
    spark, monkeypatch, max_blocks
):
    monkeypatch.setattr("shopgraph.operators.key_filter.MAX_BLOCKS", max_blocks)
    df = spark.range(3000).selectExpr("id", "nullif(string(id), '7') AS name")
    bloom = BloomFilter.of(df.filter("id < 600").select("name"), 600)
    matched = collect_sorted_rows(bloom.matching(df, ["name"]))
    unmatched = collect_sorted_rows(bloom.others(df, ["name"]))
    assert bloom.blocks.count() <= max_blocks
    assert matched[:600] == collect_sorted_rows(df)[:600]
    assert unmatched and sorted(matched + unmatched) == collect_sorted_rows(df)


def test_table_sized_batch_is_merged_without_collecting_keys(spark, store, monkeypatch):
    monkeypatch.setattr("shopgraph.sources.store.MIN_ROWS_TO_NARROW", 1)
    monkeypatch.setattr("shopgraph.sources.store.MAX_BROADCAST_BYTES", 0)
    table = Table("numbers", {"id": "bigint", "load_no": "int"}, key=["id"])
    for load_no, start in enumerate((0, 199_000)):
        batch_df = spark.range(start, start + 200_000).selectExpr(
            "id", f"{load_no} AS load_no"
        )
        with traffic_of(spark) as metrics, store.transaction() as txn:
            txn.merge(table, batch_df, {"load_no": upsert.LAST_ROW})
    assert collect_sorted_rows(store.read(table).groupBy("load_no").count()) == [
        (0, 199_000),
        (1, 200_000),
    ]
    assert metrics.collected < 200_000


def test_unique_events_are_stored_without_shuffle_and_exported_compactly(
    spark, store, tmp_path
):
    with traffic_of(spark) as load_metrics:
        graph = merge_without_relink(store, shop_events(spark))
    assert collect_sorted_rows(
        graph.attributes().groupBy("attr_key", "attr_value").count()
    ) == [("qty", "2", ROWS)]
    assert load_metrics.shuffled < 0.5 * ALL_IDS_BYTES
    with traffic_of(spark) as export_metrics:
        summary_df = export_tables(graph, f"{tmp_path}/tables")
    large_tables_df = (
        summary_df.filter(f"row_count > {ROWS // 2}").groupBy("row_count").count()
    )
    assert collect_sorted_rows(large_tables_df) == [(ROWS - ROWS // 100, 1), (ROWS, 6)]
    assert export_metrics.written < 0.75 * 7 * ALL_IDS_BYTES


def test_unlinked_events_check_shuffles_only_events_with_incomplete_rows(spark):
    graph = DerivedGraph(Inputs.of(spark, shop_events=shop_events(spark)))
    with traffic_of(spark) as metrics:
        assert (
            len(collect_sorted_rows(graph_checks.unlinked_events(graph))) == ROWS // 100
        )
    assert metrics.shuffled < 0.2 * ALL_IDS_BYTES


def test_only_duplicate_and_dangling_edges_are_joined_to_nodes(spark, store):
    label_expr = "IF(id = 0, 'ProductionKanban', 'ProductionReport') AS node_label"
    nodes_df = spark.range(ROWS).selectExpr(
        "id AS row_no", "1 AS load_no", label_expr, f"map('id', {LONG_ID_SQL}) AS cells"
    )
    source_ids_df = spark.range(1, ROWS + 20).selectExpr(
        "id AS row_no", f"IF(id < {ROWS + 10}, id, 1) AS id"
    )
    endpoint_exprs = [f"{LONG_ID_SQL} AS src_id", "sha2('0', 256) AS dst_id"]
    edges_df = source_ids_df.selectExpr(
        "row_no",
        "1 AS load_no",
        "'RELATES_TO' AS rel_type",
        *endpoint_exprs,
        "string(NULL) AS seq",
    )
    with traffic_of(spark) as metrics:
        load(Inputs.of(spark, node_rows=nodes_df, edge_rows=edges_df), store)
    assert store.read(tables.EDGES).count() == ROWS - 1
    assert collect_sorted_rows(
        store.read(tables.REJECTED_EDGES).groupBy("reason").count()
    ) == [("source_unknown", 10)]
    assert metrics.shuffled < 3.5 * ALL_IDS_BYTES


def test_large_micro_batch_is_shuffled_only_for_linking(spark, store, monkeypatch):
    monkeypatch.setattr("shopgraph.sources.store.MIN_ROWS_TO_NARROW", 1)
    rules_df = make_df(
        spark, "from_type string, to_type string", [("Step", "Step")]
    ).hint("broadcast")
    job = threads.build_thread_job(
        links=lambda changes: threads.relink(changes, rules_df)
    )
    for start in (4, ROWS + 4):
        with traffic_of(spark) as metrics, store.transaction() as txn:
            job.apply(txn, job.prepare(shop_events(spark, start)))
    assert store.read(threads.THREAD_LINKS).count() == 2 * ROWS - (2 * ROWS // 8 + 1)
    assert metrics.shuffled < 2.1 * ALL_IDS_BYTES


def test_load_terminal_events_does_not_shuffle_unrelated_threads(
    spark, store, tmp_path
):
    load(Inputs.of(spark, shop_events=shop_events(spark)), store)
    csv_text = (
        "eventId,eventType,occurredAt,threadId\nlate,Step,2025-10-07T00:00:03Z,T0\n"
    )
    input_dir = write_files(tmp_path / "terminals", {"one.csv": csv_text})
    with traffic_of(spark) as metrics:
        rows = collect_sorted_rows(
            load_terminal_events(spark, store.root, store.root, input_dir)
        )
    assert [row[0] for row in rows] == ["T0"] * 9
    assert metrics.shuffled < 0.5 * ALL_IDS_BYTES


def test_links_of_single_thread_events_are_not_reshuffled(spark, store):
    merge_without_relink(store, shop_events(spark))
    with traffic_of(spark) as metrics, store.transaction() as txn:
        merging.replace_links(txn)
    assert collect_sorted_rows(
        store.read(tables.NEXT).groupBy("thread_count").count()
    ) == [(1, ROWS - ROWS // 8)]
    assert metrics.shuffled < 2 * ALL_IDS_BYTES


def test_only_files_with_multiline_records_are_sorted(spark, tmp_path):
    csv_text = "".join(
        f"{long_id}\n"
        for (long_id,) in collect_sorted_rows(spark.range(ROWS).selectExpr(LONG_ID_SQL))
    )
    input_dir = write_files(
        tmp_path, {"plain.csv": csv_text, "notes.csv": 'note\n"two\nlines"\n'}
    )
    with traffic_of(spark) as metrics:
        records_df = read_folders(spark, input_dir)
    assert collect_sorted_rows(records_df.groupBy("file_path").count()) == [
        ("notes.csv", 2),
        ("plain.csv", ROWS),
    ]
    assert metrics.shuffled < 1.7 * ALL_IDS_BYTES


def test_edges_of_unique_events_are_not_shuffled(spark, tmp_path):
    shop_events(spark).write.parquet(f"{tmp_path}/shop_events.parquet")
    with traffic_of(spark) as metrics:
        edges_df = load_event_edges(spark, str(tmp_path))
    assert edges_df.count() == 5 * ROWS - ROWS // 100
    assert metrics.shuffled < 0.5 * ALL_IDS_BYTES


def test_sessions_are_updated_without_collecting_a_key_per_activity(
    spark, store, monkeypatch
):
    monkeypatch.setattr("shopgraph.sources.store.MIN_ROWS_TO_NARROW", 1)
    job = activity.agent_sessions()
    for start in (0, 99_900):
        with traffic_of(spark) as metrics, store.transaction() as txn:
            job.apply(txn, job.prepare(shop_events(spark, start, 100_000)))
    assert collect_sorted_rows(
        store.read(activity.SESSIONS).select("agent_id", "activity_count")
    ) == [("A", 199_900)]
    assert metrics.collected < 200_000


def test_in_order_event_batches_have_bounded_read_amplification(
    spark, store, monkeypatch
):
    monkeypatch.setattr("shopgraph.sources.store.MIN_ROWS_TO_NARROW", 1)
    with traffic_of(spark) as first_batch_metrics:
        merge_without_relink(store, shop_events(spark))
    with traffic_of(spark) as second_batch_metrics:
        graph = merge_without_relink(store, shop_events(spark, ROWS))
    assert collect_sorted_rows(
        graph.event_summaries().groupBy("attr_count").count()
    ) == [(1, 2 * ROWS)]
    assert first_batch_metrics.rows_read < 8 * ROWS
    assert second_batch_metrics.rows_read < 12 * ROWS
