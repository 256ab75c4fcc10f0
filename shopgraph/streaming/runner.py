"""Run streaming jobs on a folder of incoming files, processing each micro-batch exactly once."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shopgraph.operators.frames import MIN_ROWS_PER_TASK
from shopgraph.operators.ordered import OrderedGroups
from shopgraph.operators.skew import skew_safe_join
from shopgraph.session import run_concurrently
from shopgraph.sources import files
from shopgraph.sources.csv_lines import FILE_KEY_COLUMNS
from shopgraph.sources.csv_records import read_files
from shopgraph.sources.inputs import SCHEMAS, Inputs
from shopgraph.sources.parquet import write_with_metrics
from shopgraph.sources.scratch import Scratch
from shopgraph.sources.store import Snapshot, Store, Transaction

REPLAY_BATCHES = 3
# Files beyond this limit are deferred to the next micro-batch.
FILES_PER_BATCH = 1000

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


@dataclass(frozen=True)
class StreamJob:
    """A streaming job's source and micro-batch processing logic."""

    # The input table that defines the schema of the incoming files.
    source: str
    # Merges one micro-batch into the store.
    apply: Callable[[Transaction, DataFrame], None]
    # Transforms the stream before foreachBatch. Columns dropped here are pruned from the scan.
    prepare: Callable[[DataFrame], DataFrame] = lambda df: df


def read_input_stream(
    spark: SparkSession,
    source: str,
    input_dir: str,
    file_format: str = "parquet",
    **options: str,
) -> DataFrame:
    """Stream Parquet or JSON files recursively from a folder, using the input table's declared schema."""
    reader = (
        spark.readStream.format(file_format)
        .schema(SCHEMAS[source])
        .option("recursiveFileLookup", True)
    )
    return reader.options(**options).load(input_dir)


def watch_csv_files(
    job: StreamJob, folders: str, store: Store, checkpoint: str, **trigger: str | bool
) -> StreamingQuery:
    """Start a job that consumes the lines of CSV files arriving under a folder or a glob of folders.

    The stream carries only file paths. Each micro-batch then reads its files in full, using each file's own header.
    """

    def process_batch(txn: Transaction, paths_df: DataFrame) -> None:
        if paths := [path for (path,) in paths_df.collect()]:
            job.apply(txn, read_files(txn.spark, paths, folders, txn.scratch.save))

    reader = (
        store.spark.readStream.format("binaryFile")
        .schema(_BINARY_FILE_SCHEMA)
        .option("recursiveFileLookup", True)
    )
    reader = reader.options(
        pathGlobFilter="*.[cC][sS][vV]", maxFilesPerTrigger=FILES_PER_BATCH
    )
    return start(
        StreamJob(job.source, process_batch),
        reader.load(folders).select("path"),
        store,
        checkpoint,
        **trigger,
    )


def start(
    job: StreamJob,
    input_stream: DataFrame,
    store: Store,
    checkpoint: str,
    **trigger: str | bool,
) -> StreamingQuery:
    """Start a job on a stream, or resume it from its checkpoint. ``trigger`` is passed to Spark unchanged.

    Spark may redeliver a batch after a restart. The store commits each query's last batch ID in the same version as
    the batch's rows, so already committed batches are detected and skipped.
    """

    def process_batch_once(batch: DataFrame, batch_id: int) -> None:
        progress_key = f"stream:{store.spark.sparkContext.getLocalProperty('sql.streaming.queryId')}"
        if batch_id <= store.snapshot().marks.get(progress_key, -1):
            return
        with store.transaction() as txn:
            job.apply(txn, batch)
            txn.marks[progress_key] = batch_id

    writer = (
        job.prepare(input_stream)
        .writeStream.foreachBatch(process_batch_once)
        .option("checkpointLocation", checkpoint)
    )
    return (writer.trigger(**trigger) if trigger else writer).start()


def replay(
    job: StreamJob, inputs: Inputs, store: Store, num_batches: int = REPLAY_BATCHES
) -> Snapshot:
    """Backfill a store by replaying an archived table through a streaming job in arrival order."""
    spark = store.spark
    with Scratch(spark) as scratch:
        df = inputs[job.source]
        numbered = (
            df if "row_no" in df.columns else _assign_row_no_per_file(df, scratch)
        )
        staged_folders = _stage_batches(numbered, num_batches, scratch)
        input_dir = scratch.path("inbox")
        files.make_folder(spark, input_dir)
        query = start(
            job,
            read_input_stream(spark, job.source, input_dir),
            store,
            scratch.path("checkpoint"),
        )
        try:
            for batch_index, folder in enumerate(staged_folders):
                files.move(spark, folder, f"{input_dir}/{batch_index}")
                query.processAllAvailable()
        finally:
            query.stop()
    return store.snapshot()


def _assign_row_no_per_file(lines: DataFrame, scratch: Scratch) -> DataFrame:
    """Assign one ``row_no`` per file, ordered by folder and path, so that no file is split across batches."""
    file_keys = scratch.save(
        lines.select(*FILE_KEY_COLUMNS).distinct().withColumn("everything", F.lit(0))
    )
    numbered_files = OrderedGroups(
        file_keys.rows, "everything", FILE_KEY_COLUMNS, file_keys.row_count
    ).with_position("row_no")
    return skew_safe_join(
        lines, scratch.save(numbered_files.drop("everything")).rows, FILE_KEY_COLUMNS
    )


def _stage_batches(df: DataFrame, num_batches: int, scratch: Scratch) -> list[str]:
    """Write consecutive ``row_no`` ranges to separate staging folders, with enough files to use every core."""
    quantiles = F.percentile_approx(
        "row_no", [batch_index / num_batches for batch_index in range(num_batches)], 100
    )
    row_count, quantiles = df.agg(F.count("*"), quantiles).first()
    bounds = sorted({-(2**63), *(quantiles or [])[1:], 2**63})
    rows_per_file = max(
        row_count // num_batches // scratch.spark.sparkContext.defaultParallelism,
        MIN_ROWS_PER_TASK,
    )

    def stage_batch(low: int, high: int) -> str:
        folder = scratch.path(f"from_{low}")
        batch = df.filter(F.col("row_no").between(low, high - 1))
        write_with_metrics(batch, folder, options={"maxRecordsPerFile": rows_per_file})
        return folder

    return run_concurrently(
        scratch.spark,
        *[partial(stage_batch, low, high) for low, high in pairwise(bounds)],
    )
