"""Write the library's internal Parquet datasets."""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from shopgraph.session import overridden

# Spark's default timestamp type (INT96) has no statistics, so timestamp filters could not skip row groups.
_TIMESTAMP_TYPE_CONF = "spark.sql.parquet.outputTimestampType"
# No reader checks for a _SUCCESS marker in these datasets.
_NO_SUCCESS_FILE_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}
# These options roughly halve the size of the graph tables compared with Spark's defaults.
_COMPACT_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.writer.version": "v2",
    "parquet.block.size": str(16 * 1024 * 1024),
}


def write_with_metrics(
    df: DataFrame,
    path: str,
    metrics: Mapping[str, Column] | None = None,
    partition_by: str | None = None,
    options: Mapping[str, Any] | None = None,
) -> tuple[int, dict[str, Any]]:
    """Write a new Parquet dataset and return its row count and aggregate ``metrics``, computed in the same pass."""
    observation = Observation()
    aggregates = [metric.alias(name) for name, metric in (metrics or {}).items()]
    writer = df.observe(
        observation, F.expr("count(*) AS _row_count"), *aggregates
    ).write
    with overridden(df.sparkSession, _TIMESTAMP_TYPE_CONF, "TIMESTAMP_MICROS"):
        writer.options(
            **{**_NO_SUCCESS_FILE_OPTIONS, **_COMPACT_WRITE_OPTIONS, **(options or {})}
        ).parquet(path, partitionBy=partition_by)
    metric_values = dict(observation.get)
    return metric_values.pop("_row_count"), metric_values
