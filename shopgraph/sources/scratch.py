"""Materialize intermediate results in the cluster's shared checkpoint directory so that they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession

from shopgraph.operators.frames import coalesce_if_small
from shopgraph.sources.files import ManagedFolder
from shopgraph.sources.parquet import write_with_metrics

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"

# For rows that can hold megabytes of text or hashes. Dictionary encoding does not help with these, and page size
# checks must start at the first row.
_LARGE_ROW_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.enable.dictionary": "false",
    "parquet.writer.version": "v1",
    "parquet.block.size": str(16 * 1024 * 1024),
    "parquet.page.size.row.check.min": "1",
}


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the configured checkpoint directory, falling back to the system temp directory in local mode only."""
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_CONF, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    master = spark.sparkContext.master
    if master != "local" and not master.startswith("local["):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_CONF} to a folder that all executors can reach"
        )
    return tempfile.gettempdir()


@dataclass(frozen=True)
class MaterializedFrame:
    """A DataFrame that was written and read back, with the metrics observed during the write."""

    rows: DataFrame
    row_count: int
    measures: dict[str, Any] = field(default_factory=dict)


class Scratch:
    """A private temporary folder for one job.

    When used as a context manager, it is deleted on leaving the block. Otherwise it is kept until the application
    exits, so that lazily evaluated results can still read from it. Set ``heavy_rows`` if individual rows may be large
    or expensive to process.
    """

    def __init__(self, spark: SparkSession, heavy_rows: bool = False):
        self.spark = spark
        self._heavy_rows = heavy_rows
        self._folder = ManagedFolder(spark, get_checkpoint_dir(spark))

    def __enter__(self) -> Scratch:
        return self

    def __exit__(self, *_: object) -> None:
        self._folder.remove()

    def path(self, name: str) -> str:
        """Return a path inside the scratch folder."""
        return f"{self._folder.path}/{name}"

    def save(
        self, frame: DataFrame, split_by: str | None = None, **measures: Column
    ) -> MaterializedFrame:
        """Materialize a DataFrame and truncate its lineage. ``measures`` are aggregates computed in the same pass.

        Unlike a checkpoint, a Parquet table gives the optimizer accurate size statistics, and supports column pruning
        as well as partition pruning on ``split_by``.
        """
        path = self.path(uuid.uuid4().hex)
        options = _LARGE_ROW_WRITE_OPTIONS if self._heavy_rows else None
        row_count, metric_values = write_with_metrics(
            frame, path, measures, split_by, options
        )
        saved_df = self.spark.read.schema(frame.schema).parquet(path)
        return MaterializedFrame(
            saved_df if self._heavy_rows else coalesce_if_small(saved_df, row_count),
            row_count,
            metric_values,
        )


def save(frame: DataFrame, **measures: Column) -> MaterializedFrame:
    """Materialize a DataFrame and keep it until the application exits."""
    return Scratch(frame.sparkSession).save(frame, **measures)


def scratch_path(spark: SparkSession, name: str) -> str:
    """Return a unique path for temporary output that is deleted when the application exits."""
    return Scratch(spark).path(name)
