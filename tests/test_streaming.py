"""Tests for streaming jobs with restarts, replayed batches and late-arriving rows."""

from __future__ import annotations

from datetime import datetime
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from shopgraph.definitions import load_job_sql
from shopgraph.graph import tables
from shopgraph.graph.catalog import (
    CHECK_IN,
    CHECK_OUT,
    ISSUE_RECEIPT,
    RECEIVE_OUTSOURCED,
    STEP,
    WORK_ORDER,
)
from shopgraph.graph.model import StoredGraph
from shopgraph.plans.load import load
from shopgraph.sources import files
from shopgraph.sources.inputs import Inputs
from shopgraph.sources.store import Store, Table
from shopgraph.streaming import activity, ingest, queries, runner, threads
from tests.comparison import assert_same_rows, collect_sorted_rows, run_sql
from tests.rows import event, make_df, inputs, node, table, write_files


class StreamHarness:
    """Send batches to a streaming job, starting the query from its checkpoint for each batch and stopping it after."""

    def __init__(self, spark, base_dir: Path, job: runner.StreamJob):
        self.spark = spark
        self.folder = base_dir
        self.job = job
        self.store = Store(spark, f"{base_dir}/store")
        self.rows_sent = 0

    def send(self, *rows: dict) -> None:
        table(self.spark, self.job.source, rows, self.rows_sent).write.parquet(
            f"{self.folder}/inbox", mode="append"
        )
        self.rows_sent += len(rows)
        self.catch_up()

    def catch_up(self) -> None:
        stream_df = runner.read_input_stream(
            self.spark, self.job.source, f"{self.folder}/inbox"
        )
        runner.start(
            self.job,
            stream_df,
            self.store,
            f"{self.folder}/checkpoint",
            availableNow=True,
        ).awaitTermination()

    def stored(self, stored_table: Table, *columns: str) -> list[tuple]:
        return collect_sorted_rows(
            self.store.read(stored_table).select(*columns or "*")
        )


def at(hour: int, minute: int = 0) -> datetime:
    return datetime(2025, 10, 7, hour, minute)


def test_late_event_relinks_thread_and_only_increments_board_count(spark, tmp_path):
    rules_df = make_df(spark, "from_type string, to_type string", [("Step", "Late")])
    harness = StreamHarness(
        spark, tmp_path, threads.build_combined_thread_job(rules_df)
    )
    harness.send(event("a", "01:00Z"), event("c", "03:00Z"))
    assert harness.stored(threads.THREAD_LINKS) == [("T", "a", "c", "unspecified")]
    harness.send(event("b", "02:00Z", event_type="Late"), event("a", "09:00Z"))
    assert harness.stored(threads.THREAD_LINKS) == [
        ("T", "a", "b", "triggers"),
        ("T", "b", "c", "unspecified"),
    ]
    assert harness.stored(threads.THREAD_BOARD) == [
        ("T", 3, "c", "Step", at(3), ("Late",))
    ]


def test_alerts_fire_on_event_time_and_clear_on_late_arriving_check_outs(
    spark, tmp_path
):
    harness = StreamHarness(
        spark, tmp_path, threads.build_thread_job(alerts=threads.update_alerts)
    )
    harness.send(
        event("in", "07:00Z", "T", CHECK_IN),
        event("in2", "07:00Z", "U", CHECK_IN),
        event("before", "07:00Z", "U", CHECK_OUT),
        event("tick", "15:00Z", "V"),
    )
    assert harness.stored(threads.OPEN_CHECK_INS, "event_id", "is_overdue") == [
        ("in", False),
        ("in2", False),
    ]
    harness.send(event("too late", "15:00:00.000001Z", "U", CHECK_OUT))
    assert harness.stored(threads.OPEN_CHECK_INS, "event_id", "is_overdue") == [
        ("in", True),
        ("in2", True),
    ]
    harness.send(
        event("just in time", "15:00Z", "T", CHECK_OUT),
        event("answered", "14:00Z", "U", CHECK_IN),
    )
    assert harness.stored(threads.OPEN_CHECK_INS, "event_id", "is_overdue") == [
        ("in2", True)
    ]


def test_late_activity_merges_sessions_but_exact_one_hour_gap_splits_them(
    spark, tmp_path
):
    def make_activities(*times: str) -> list[dict]:
        return [event(time, time, agent_id="A") for time in times]

    harness = StreamHarness(spark, tmp_path, activity.agent_sessions())
    harness.send(*make_activities("01:00", "02:30", "03:30"))
    assert len(harness.stored(activity.SESSIONS)) == 3
    harness.send(*make_activities("01:45", "00:30", "01:00"))
    assert harness.stored(activity.SESSIONS) == [
        ("A", at(0, 30), at(2, 30), 4),
        ("A", at(3, 30), at(3, 30), 1),
    ]


def test_receipts_match_once_regardless_of_ingestion_order(spark, tmp_path):
    issue = event("issue", "01:00Z", event_type=ISSUE_RECEIPT, doc_id="R")
    times = {
        "early": "07T00:59Z",
        "same": "07T01:00Z",
        "last": "10T01:00Z",
        "late": "10T01:00:01Z",
    }
    arrivals = [
        {
            **issue,
            "event_id": event_id,
            "event_type": RECEIVE_OUTSOURCED,
            "occurred_at": f"2025-10-{time}",
        }
        for event_id, time in times.items()
    ]
    harness = StreamHarness(spark, tmp_path, activity.receipt_matching())
    harness.send(*arrivals[:2])
    harness.send(issue, issue)
    harness.send(issue, *arrivals)
    assert harness.stored(
        activity.RECEIPT_MATCHES, "arrival_event_id", "lead_hours"
    ) == [("last", 72.0), ("same", 0.0)]


@pytest.mark.parametrize(
    "is_published", [False, True], ids=["before publishing", "after publishing"]
)
@pytest.mark.parametrize(
    ("job", "totals", "count"),
    [
        (activity.hourly_output, activity.HOURLY_OUTPUT, "event_count"),
        (activity.agent_sessions, activity.SESSIONS, "activity_count"),
    ],
    ids=["hourly output", "sessions"],
)
def test_restart_after_failure_counts_events_exactly_once(
    spark, tmp_path, monkeypatch, job, totals, count, is_published
):
    original_publish = files.publish_text

    def inject_failure(*args) -> None:
        if is_published:
            original_publish(*args)
        raise ConnectionError

    harness = StreamHarness(spark, tmp_path, job())
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(files, "publish_text", inject_failure)
        harness.send(event("a", "01:00Z", agent_id="A"))
    harness.send(event("a", "01:00Z", agent_id="A"), event("b", "01:10Z", agent_id="A"))
    assert harness.stored(totals, count) == [(2,)]
    assert harness.store.snapshot().version == 2


def test_partial_updates_merge_across_batches(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, ingest.node_upsert([STEP]))
    harness.send(
        node(
            STEP.name, id="K", isControl="Y", quantityPlanned="5", quantityCompleted="1"
        ),
        node("Part", id="P"),
    )
    harness.send(
        node(STEP.name, id="K", quantityPlanned="n/a"),
        node(STEP.name, id="K", isControl="N", expectEndDatetime="x"),
    )
    columns = ["step_id", "isControl", "quantityPlanned", "quantityCompleted"]
    assert harness.stored(tables.NODES[STEP], *columns) == [("K", "Y", None, 1.0)]
    assert harness.stored(tables.REJECTED_NODES, "reason") == [("bad_time",)]


def test_csv_event_ingest_supports_both_layouts_and_is_idempotent(
    spark, store, tmp_path
):
    def run_stream(checkpoint_name: str) -> None:
        job = ingest.with_csv_source(ingest.event_ingest(keep_links=True))
        input_glob = f"{tmp_path}/in box/*"
        runner.watch_csv_files(
            job, input_glob, store, f"{tmp_path}/{checkpoint_name}", availableNow=True
        ).awaitTermination()

    header_suffix = (
        "workOrderId,productSegmentId,agentId,agentRole,sourceSystem,docId,attrs"
    )
    first_file_lines = [
        f"eventId,eventType,occurredAt,threadId,salesOrderId,{header_suffix}",
        'a,Step,2025-10-07T01:00Z,T,SO,007,,A,Operator,,,"{""x"":1,\n""y"":2}"',
        'broken,"Step',
        "c,Step,2025-10-07T02:00Z,,,,,,,,,",
    ]
    second_file_lines = [
        f"eventId,eventType,occurredAt,threadId,{header_suffix}",
        "b,Step,2025-10-07T02:00Z,T",
        'a,Other,2025-10-07T09:00Z,T,,,,,,,"{""x"":null}"',
    ]
    write_files(
        tmp_path / "in box",
        {
            "site[2]/event/e_event.csv": "\n".join(first_file_lines),
            "site[2]/notes.csv": "x\n1",
        },
    )
    run_stream("checkpoint")
    write_files(
        tmp_path / "in box", {"site1/e_event.csv": "\r\n".join(second_file_lines)}
    )
    run_stream("checkpoint")

    graph = StoredGraph(store.snapshot())
    columns = ["event_id", "event_type", "folder_name", "line_no", "accepted_rows"]
    origins_df = graph.with_origin(graph.events()).select(columns)
    assert collect_sorted_rows(origins_df) == [
        ("a", "Step", "site[2]", 2, 2),
        ("b", "Step", "site1", 2, 1),
    ]
    assert collect_sorted_rows(
        graph.links().select("src_event_id", "dst_event_id")
    ) == [("a", "b")]
    assert collect_sorted_rows(
        graph.nodes(WORK_ORDER).select("work_order_id", "status")
    ) == [("007", None)]
    assert collect_sorted_rows(graph.attributes()) == [("a", "y", "2")]
    assert collect_sorted_rows(store.read(tables.THREADS)) + collect_sorted_rows(
        graph.agents()
    ) == [("T",), ("A", "Operator", 1)]
    assert collect_sorted_rows(
        store.read(tables.REJECTED_EVENTS).select("line_no", "reason")
    ) == [(4, "missing_thread_id")]
    assert collect_sorted_rows(
        store.read(tables.MALFORMED_LINES).select("file_path", "line_no")
    ) == [("event/e_event.csv", 3)]

    run_stream("new checkpoint")
    assert store.snapshot().folders == graph.snapshot.folders


def test_thread_jobs_share_a_store_with_a_graph_and_with_each_other(spark, store):
    input_tables = inputs(
        spark, shop_events=[event("a", "01:00Z"), event("b", "02:00Z")]
    )
    rules_df = make_df(spark, "from_type string, to_type string", [])
    load(input_tables, store)
    runner.replay(
        threads.build_thread_job(links=partial(threads.relink, rules=rules_df)),
        input_tables,
        store,
        1,
    )
    runner.replay(
        threads.build_thread_job(board=partial(threads.update_board, rules=rules_df)),
        input_tables,
        store,
        1,
    )
    assert collect_sorted_rows(store.read(threads.THREAD_LINKS)) == [
        ("T", "a", "b", "unspecified")
    ]
    assert collect_sorted_rows(store.read(threads.THREAD_BOARD)) == [
        ("T", 2, "b", "Step", at(2), ())
    ]
    with pytest.raises(StreamingQueryException, match="belongs to"):
        runner.replay(
            threads.build_combined_thread_job(rules_df), input_tables, store, 1
        )


@pytest.mark.parametrize("batches", [1, 5])
def test_thread_tables_are_independent_of_micro_batch_boundaries(
    spark, awkward_dir, tmp_path, batches
):
    job = threads.build_combined_thread_job(
        queries.snapshot_trigger_rules(spark, awkward_dir)
    )
    snapshot = runner.replay(
        job,
        Inputs.from_folder(spark, awkward_dir),
        Store(spark, str(tmp_path)),
        batches,
    )
    results = {
        "stream_relink_next": snapshot.read(threads.THREAD_LINKS),
        "stream_thread_state": snapshot.read(threads.THREAD_BOARD),
        "stream_overdue_check_ins": snapshot.read(threads.OPEN_CHECK_INS)
        .filter("is_overdue")
        .drop("is_overdue"),
    }
    for name, result_df in results.items():
        assert_same_rows(result_df, run_sql(load_job_sql(name), awkward_dir))


@pytest.mark.parametrize(
    "name", ["stream_agent_sessions", "stream_hourly_output", "stream_receipt_matching"]
)
def test_backfill_of_large_store_is_idempotent(
    spark, small_dir, tmp_path, monkeypatch, name
):
    monkeypatch.setattr("shopgraph.sources.store.MIN_ROWS_TO_NARROW", 1)
    for num_batches in (2, 1):
        result_df = getattr(queries, name)(spark, small_dir, str(tmp_path), num_batches)
        assert_same_rows(result_df, run_sql(load_job_sql(name), small_dir))
