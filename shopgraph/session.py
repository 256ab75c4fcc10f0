"""Spark session configuration and a helper for running independent actions concurrently."""

from __future__ import annotations

import threading
from collections import Counter
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# These settings only affect performance and memory use. Results do not depend on them or on the session time zone.
RUNTIME_DEFAULTS = {
    # Split skewed join partitions at a low threshold, even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "3",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
    # Prefer a shuffled hash join to a sort-merge join when every build-side partition is within this size at runtime.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Rows are far larger in memory than on disk. Based on file size alone, Spark would broadcast millions of rows.
    "spark.sql.sources.fileCompressionFactor": "10",
    # For the same reason, a task that sorts or aggregates a larger input split would spill.
    "spark.sql.files.maxPartitionBytes": "16m",
    # The JVM does not JIT-compile longer methods, and interpreting them is slower than skipping whole-stage codegen.
    "spark.sql.codegen.hugeMethodLimit": "8000",
}

MAX_CONCURRENT_ACTIONS = 8

_overrides_lock = threading.Lock()
_override_ref_counts: Counter[tuple[SparkSession, str]] = Counter()
_original_conf_values: dict[tuple[SparkSession, str], str] = {}


def apply_defaults(spark: SparkSession) -> SparkSession:
    """Apply each setting in ``RUNTIME_DEFAULTS`` that is not already set on the session."""
    for name, value in RUNTIME_DEFAULTS.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
    return spark


@contextmanager
def overridden(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a config that Spark only supports at session level, while any thread is inside the block.

    Overrides are reference-counted. The original value is restored when the last thread exits, so later queries on the
    session are unaffected.
    """
    with _overrides_lock:
        if not _override_ref_counts[spark, name]:
            _original_conf_values[spark, name] = spark.conf.get(name)
            spark.conf.set(name, value)
        _override_ref_counts[spark, name] += 1
    try:
        yield
    finally:
        with _overrides_lock:
            _override_ref_counts[spark, name] -= 1
            if not _override_ref_counts[spark, name]:
                del _override_ref_counts[spark, name]
                spark.conf.set(name, _original_conf_values.pop((spark, name)))


def build_session(
    app_name: str = "shopgraph", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. The master and resource sizing come from ``spark-submit`` or ``settings``."""
    builder = (
        SparkSession.builder.appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        # Every micro-batch runs the same plans, so caching their generated classes avoids recompilation.
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config(map=dict(settings or {}))
    )
    return apply_defaults(builder.getOrCreate())


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent actions concurrently and return their results in argument order.

    This lets one job's last tasks overlap with another's first. All actions finish before the first failure is raised.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
