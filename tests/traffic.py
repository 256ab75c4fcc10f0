"""Measure how much data a Spark job reads, shuffles, writes and collects."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession

# Approximate upper bound on the metadata overhead in each task result.
_TASK_REPORT_BYTES = 10_000


@dataclass
class IOMetrics:
    """Bytes shuffled, written and collected, and rows read from files, summed across all stages."""

    shuffled: int = 0
    written: int = 0
    collected: int = 0
    rows_read: int = 0


def _iter_stages_newest_first(spark: SparkSession) -> Iterator:
    sc = spark.sparkContext
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    empty_quantiles = sc._gateway.new_array(sc._jvm.double, 0)
    empty_status_filter = sc._jvm.java.util.ArrayList()
    stages = (
        sc._jsc.sc()
        .statusStore()
        .stageList(None, False, False, empty_quantiles, empty_status_filter)
        .iterator()
    )
    while stages.hasNext():
        yield stages.next()


@contextmanager
def traffic_of(spark: SparkSession) -> Iterator[IOMetrics]:
    """Yield I/O metrics for the stages run inside the block. The metrics are populated when the block exits."""
    metrics = IOMetrics()
    baseline_stage_id = next(
        (stage.stageId() for stage in _iter_stages_newest_first(spark)), -1
    )
    yield metrics
    for stage in _iter_stages_newest_first(spark):
        if stage.stageId() <= baseline_stage_id:
            break
        metrics.shuffled += stage.shuffleWriteBytes()
        metrics.rows_read += stage.inputRecords()
        metrics.written += stage.outputBytes()
        metrics.collected += max(
            stage.resultSize() - _TASK_REPORT_BYTES * stage.numCompleteTasks(), 0
        )
