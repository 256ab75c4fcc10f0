"""Entry points that replay each streaming job over the archived rows in a folder of raw tables.

Each returns the table's state after the last batch, which does not depend on how the rows are batched.
Without ``store_dir`` the tables are kept in scratch space. To stream from a live folder, see ``runner.start``.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from shopgraph.graph.catalog import STEP
from shopgraph.graph.events import EVENT_COLUMNS
from shopgraph.graph.model import StoredGraph, open_graph
from shopgraph.sources.inputs import LINEAGE_COLUMNS, Inputs
from shopgraph.sources.scratch import save
from shopgraph.sources.store import Snapshot, open_store
from shopgraph.streaming import activity, ingest, threads
from shopgraph.streaming.runner import REPLAY_BATCHES, StreamJob, replay


def _replay(
    spark: SparkSession,
    job: StreamJob,
    data_dir: str,
    store_dir: str | None,
    batches: int,
) -> Snapshot:
    return replay(
        job,
        Inputs.from_folder(spark, data_dir, job.source),
        open_store(spark, store_dir),
        batches,
    )


def snapshot_trigger_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Materialize the trigger rules of a stored graph or a folder of raw tables so they stay fixed during a stream."""
    return save(open_graph(spark, folder).rules()).rows


def stream_ingest_events(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Merge incoming events into the stored graph and return each event with its edge and attribute counts."""
    graph = StoredGraph(
        _replay(spark, ingest.event_ingest(), data_dir, store_dir, batches)
    )
    return graph.event_summaries().selectExpr(
        *EVENT_COLUMNS,
        "first_thread_id AS thread_id",
        "edge_count",
        "attr_count",
        "report_qty",
    )


def stream_event_csv_files(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Merge incoming event CSV files into the stored graph and return each event with its lineage columns."""
    graph = StoredGraph(
        _replay(
            spark,
            ingest.with_csv_source(ingest.event_ingest()),
            data_dir,
            store_dir,
            batches,
        )
    )
    return graph.with_origin(graph.event_summaries()).selectExpr(
        *(*EVENT_COLUMNS, "first_thread_id AS thread_id", *LINEAGE_COLUMNS),
        *("accepted_rows", "edge_count", "attr_count", "report_qty"),
    )


def stream_upsert_kanbans(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Upsert partial updates from incoming node files into the kanban table."""
    graph = StoredGraph(
        _replay(spark, ingest.node_upsert([STEP]), data_dir, store_dir, batches)
    )
    return graph.nodes(STEP).selectExpr(
        "step_id AS kanban_id",
        "isControl AS is_control",
        "isTaktPoint AS is_takt_point",
        "isMarkAsDelete AS is_mark_as_delete",
        "expectStartDatetime AS expect_start_datetime",
        "expectEndDatetime AS expect_end_datetime",
        "quantityPlanned AS quantity_planned",
        "quantityCompleted AS quantity_completed",
    )


def stream_relink_next(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Maintain each thread's chain of links, handling late, duplicate and out-of-order events."""
    job = threads.build_thread_job(
        links=partial(threads.relink, rules=snapshot_trigger_rules(spark, data_dir))
    )
    return _replay(spark, job, data_dir, store_dir, batches).read(threads.THREAD_LINKS)


def stream_thread_state(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Maintain a state table of each thread's latest event and the event types expected next."""
    job = threads.build_thread_job(
        board=partial(
            threads.update_board, rules=snapshot_trigger_rules(spark, data_dir)
        )
    )
    return _replay(spark, job, data_dir, store_dir, batches).read(threads.THREAD_BOARD)


def stream_overdue_check_ins(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Alert on check-ins with no check-out within eight hours, retracting the alert if the check-out arrives late."""
    snapshot = _replay(
        spark,
        threads.build_thread_job(alerts=threads.update_alerts),
        data_dir,
        store_dir,
        batches,
    )
    return snapshot.read(threads.OPEN_CHECK_INS).filter("is_overdue").drop("is_overdue")


def stream_hourly_output(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Maintain hourly event counts and quantities per source system and type, deduplicating redelivered events."""
    return _replay(spark, activity.hourly_output(), data_dir, store_dir, batches).read(
        activity.HOURLY_OUTPUT
    )


def stream_agent_sessions(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Maintain each agent's sessions with a one-hour inactivity gap. A late event can merge sessions."""
    return _replay(spark, activity.agent_sessions(), data_dir, store_dir, batches).read(
        activity.SESSIONS
    )


def stream_receipt_matching(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Match outsourced goods receipts with their arrivals in the warehouse within 72 hours."""
    return _replay(
        spark, activity.receipt_matching(), data_dir, store_dir, batches
    ).read(activity.RECEIPT_MATCHES)
