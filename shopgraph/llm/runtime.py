"""Shared Spark utilities for the corpus operators: shipping code to executors, checkpointing and lookup joins."""

from __future__ import annotations

import io
import threading
import zipfile
from collections.abc import Iterator
from importlib import resources
from importlib.resources.abc import Traversable
from pathlib import Path
from urllib.parse import urlparse
from weakref import WeakSet

from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopgraph.session import apply_defaults, overridden
from shopgraph.sources import files
from shopgraph.sources.scratch import MaterializedFrame, Scratch, scratch_path

# Lookup tables up to this measured size are broadcast. Above it, both sides of the join are shuffled.
MAX_BROADCAST_BYTES = 32 * 1024 * 1024
BROADCAST_ROW_BYTES = 96

# The JVM (off-heap) and each Python worker buffer several Arrow batches at once. Spark's default is 64 MB per batch.
_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_prepare_lock = threading.Lock()
_prepared_contexts: WeakSet[SparkContext] = WeakSet()


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the library's settings and ship its source to the executors so that Python workers can import it."""
    with _prepare_lock:
        if spark.sparkContext not in _prepared_contexts:
            zip_buffer = io.BytesIO()
            with zipfile.ZipFile(zip_buffer, "w", zipfile.ZIP_DEFLATED) as archive:
                for name, source in _iter_source_files(
                    resources.files("shopgraph"), "shopgraph"
                ):
                    archive.writestr(name, source)
            path = scratch_path(spark, "shopgraph-workers.zip")
            files.write_bytes(spark, path, zip_buffer.getvalue())
            spark.sparkContext.addPyFile(files.full_uri(spark, path))
            _prepared_contexts.add(spark.sparkContext)
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, "4m")
    return apply_defaults(spark)


def _iter_source_files(folder: Traversable, prefix: str) -> Iterator[tuple[str, bytes]]:
    for entry in folder.iterdir():
        if entry.is_dir():
            yield from _iter_source_files(entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{prefix}/{entry.name}", entry.read_bytes()


class CheckpointScope(Scratch):
    """Shared scratch storage for a job's checkpoints. Saving a checkpoint cleans up its upstream shuffle files."""

    def __init__(self, spark: SparkSession):
        super().__init__(apply_defaults(spark), heavy_rows=True)

    def save(
        self, df: DataFrame, split_by: str | None = None, **measures: Column
    ) -> MaterializedFrame:
        with overridden(self.spark, _SHUFFLE_CLEANUP_KEY, "true"):
            return super().save(df, split_by, **measures)


def save_result(df: DataFrame, **measures: Column) -> MaterializedFrame:
    """Materialize an operator's result for the application's lifetime, so that its checkpoints can be deleted."""
    return CheckpointScope(df.sparkSession).save(df, **measures)


def read_vocabulary_file(spark: SparkSession, path: str) -> str:
    """Read a tokenizer file from the driver's local disk or, given a URI, from any file system Spark supports."""
    return (
        files.read_text(spark, path)
        if urlparse(path).scheme
        else Path(path).read_text(encoding="utf-8")
    )


def select_text_bytes(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select ``doc_id``, ``text`` as UTF-8 bytes (empty if null), and any extra columns."""
    text = F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary")
    return docs.select(F.col("doc_id").cast("bigint"), text.alias("text"), *extra_cols)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to the lowercase ``name`` until it matches no column of ``df``, ignoring case."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_lookup(
    docs: DataFrame,
    lookup_df: DataFrame,
    struct_col: str,
    row_count: int,
    how: str = "left",
) -> DataFrame:
    """Join a narrow lookup table that is unique on ``doc_id``, adding the matching row as the struct ``struct_col``.

    ``row_count`` is the measured number of rows, or of array elements if the rows contain arrays. It selects between a
    broadcast join and a shuffle hash join, so the documents are never sorted.
    """
    build_side = lookup_df.select(F.struct("*").alias(struct_col))
    build_side = build_side.hint(
        "broadcast"
        if row_count * BROADCAST_ROW_BYTES <= MAX_BROADCAST_BYTES
        else "shuffle_hash"
    )
    return docs.join(build_side, F.col("doc_id") == F.col(f"{struct_col}.doc_id"), how)
