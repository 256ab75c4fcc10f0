"""Approximate event feed statistics, computed with fixed-size mergeable sketches."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopgraph.functions.clock import seconds_between, utc_day
from shopgraph.graph.model import Graph

# 2^14 registers keep the standard error of distinct counts below 1%.
HLL_PRECISION = 14
# Quantiles have a relative rank error of at most 1/2000.
QUANTILE_ACCURACY = 2000
# A frequent-items sketch tracking n keys has a count error below 3/n of the row count. Spark caps n at one million.
MIN_TRACKED_KEYS = 6000
MAX_TRACKED_KEYS = 1_000_000
# Sketches are first merged into this many groups, so that no single task receives a sketch from every input split.
MERGE_GROUPS = 64

# Event file fields checked for heavy hitters, mapped to their column names in the accepted event rows.
KEY_FIELDS = {
    "thread_id": "thread_id",
    "work_order_id": "work_order_id",
    "product_segment_id": "segment_id",
    "agent_id": "agent_id",
}


def estimate_active_threads(graph: Graph) -> DataFrame:
    """Estimate distinct threads and work orders per day, per month and overall by rolling up daily HLL sketches."""
    daily_sketches = (
        graph.event_rows()
        .groupBy(utc_day("occurred_at").alias("day"))
        .agg(
            F.count("*").alias("row_count"),
            F.hll_sketch_agg("thread_id", HLL_PRECISION).alias("threads"),
            F.hll_sketch_agg("work_order_id", HLL_PRECISION).alias("work_orders"),
        )
    )
    periods_expr = "stack(3, 'day', day, 'month', trunc(day, 'month'), 'all', NULL) AS (grain, period_start)"
    # Emit the overall row even when there are no events.
    overall_placeholder = graph.spark.sql("SELECT 'all' AS grain, 0L AS row_count")
    return (
        daily_sketches.selectExpr("*", periods_expr)
        .unionByName(overall_placeholder, allowMissingColumns=True)
        .groupBy("grain", "period_start")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.hll_sketch_estimate(F.hll_union_agg("threads")).alias("thread_estimate"),
            F.hll_sketch_estimate(F.hll_union_agg("work_orders")).alias(
                "work_order_estimate"
            ),
        )
    )


def estimate_transition_quantiles(graph: Graph) -> DataFrame:
    """Estimate the p50, p90 and p99 wait time for each pair of consecutive event types."""
    quantiles = F.percentile_approx(
        seconds_between("from_at", "to_at"), [0.5, 0.9, 0.99], QUANTILE_ACCURACY
    )
    transitions = (
        graph.links()
        .groupBy("from_type", "to_type")
        .agg(F.count("*").alias("link_count"), quantiles.alias("waits"))
    )
    return transitions.selectExpr(
        "* EXCEPT (waits)",
        "waits[0] AS p50_seconds",
        "waits[1] AS p90_seconds",
        "waits[2] AS p99_seconds",
    )


def find_heavy_hitters(graph: Graph, min_share: float = 0.01) -> DataFrame:
    """Find the threads, work orders, segments and agents that occur in at least ``min_share`` of rows, in one pass.

    There are no false negatives, but keys with a share as low as ``0.75 * min_share`` may also be returned. Sketches
    are sized from ``min_share``. Falls back to exact counts if the required size exceeds ``MAX_TRACKED_KEYS``.
    """
    sketch_size = max(MIN_TRACKED_KEYS, math.ceil(16 / min_share))
    counts = (
        _estimate_key_counts(graph, sketch_size, int(2 / min_share))
        if sketch_size <= MAX_TRACKED_KEYS
        else _compute_exact_key_counts(graph)
    )
    return counts.filter(
        F.isnotnull("key_value")
        & (F.col("row_estimate") >= 0.75 * min_share * F.col("total_rows"))
    )


def _estimate_key_counts(graph: Graph, sketch_size: int, top_k: int) -> DataFrame:
    partial_sketches = (
        graph.event_rows()
        .groupBy(F.pmod(F.spark_partition_id(), F.lit(MERGE_GROUPS)))
        .agg(
            F.count("*").alias("rows"),
            *[
                F.expr(f"approx_top_k_accumulate({column}, {sketch_size}) AS {field}")
                for field, column in KEY_FIELDS.items()
            ],
        )
    )
    # Group by a constant so that tasks with no input emit no row. A global aggregate would emit an unreadable sketch.
    merged_sketches = partial_sketches.groupBy(F.lit("all")).agg(
        F.sum("rows").alias("total_rows"),
        *[
            F.expr(f"approx_top_k_combine({field}, {sketch_size}) AS {field}")
            for field in KEY_FIELDS
        ],
    )
    stack_args = ", ".join(
        f"'{field}', approx_top_k_estimate({field}, {top_k})" for field in KEY_FIELDS
    )
    top_keys = merged_sketches.selectExpr(
        "total_rows", f"stack({len(KEY_FIELDS)}, {stack_args}) AS (field, top)"
    )
    return top_keys.selectExpr(
        "field", "inline(top) AS (key_value, row_estimate)", "total_rows"
    )


def _compute_exact_key_counts(graph: Graph) -> DataFrame:
    stack_args = ", ".join(
        f"'{field}', {column}" for field, column in KEY_FIELDS.items()
    )
    keys = graph.event_rows().selectExpr(
        f"stack({len(KEY_FIELDS)}, {stack_args}) AS (field, key_value)"
    )
    total_rows = F.lit(graph.event_rows().count()).cast("bigint")
    return keys.groupBy("field", "key_value").agg(
        F.count("*").alias("row_estimate"), total_rows.alias("total_rows")
    )
