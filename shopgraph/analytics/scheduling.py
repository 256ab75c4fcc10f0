"""Scheduling analytics: planned work center load, overlapping bookings and schedule adherence."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopgraph.analytics.production import join_reports_to_edges
from shopgraph.functions.clock import SECONDS_PER_HOUR, seconds_between_times
from shopgraph.graph.catalog import (
    HAS_STEP,
    REPORT_ON_STEP,
    SCHEDULE,
    STEP,
    STEP_AT_CENTER,
)
from shopgraph.graph.model import Graph
from shopgraph.operators.intervals import split_by_day, with_overlap_count
from shopgraph.operators.skew import skew_safe_join


def _get_planned_steps(graph: Graph) -> DataFrame:
    steps = graph.nodes(STEP).filter("NOT isMarkAsDelete <=> 'Y'")
    return steps.selectExpr(
        "step_id",
        "expectStartDatetime AS planned_start",
        "expectEndDatetime AS planned_end",
    )


def get_bookings(graph: Graph) -> DataFrame:
    """Return one row per step and assigned work center, for non-deleted steps with a valid planned interval."""
    bookings = graph.follow(
        _get_planned_steps(graph).filter("planned_start < planned_end"), STEP_AT_CENTER
    )
    return bookings.select("work_center_id", "step_id", "planned_start", "planned_end")


def compute_planned_load(graph: Graph) -> DataFrame:
    """Aggregate step count and planned hours by work center and calendar day. Hours of concurrent steps are summed."""
    return (
        split_by_day(get_bookings(graph), "planned_start", "planned_end")
        .groupBy("work_center_id", F.col("day").alias("plan_day"))
        .agg(
            F.count("*").alias("step_count"),
            (F.sum("seconds") / SECONDS_PER_HOUR).alias("planned_hours"),
        )
    )


def find_overlapping_bookings(graph: Graph) -> DataFrame:
    """Return the bookings that overlap others at the same work center, with their overlap count."""
    bookings = with_overlap_count(
        get_bookings(graph), "work_center_id", "step_id", "planned_start", "planned_end"
    )
    return bookings.filter("overlap_count > 0")


def compute_schedule_adherence(graph: Graph) -> DataFrame:
    """Count the steps in each operations schedule whose latest report was at or before their planned end time."""
    finish_times = (
        join_reports_to_edges(graph, REPORT_ON_STEP)
        .groupBy("step_id")
        .agg(F.max("report_time").alias("finished"))
    )
    delays = _get_planned_steps(graph).join(finish_times, "step_id", "left")
    delays = delays.select(
        "step_id", seconds_between_times("planned_end", "finished").alias("delay")
    )
    schedule_stats = (
        skew_safe_join(graph.edges(HAS_STEP, known=[SCHEDULE, STEP]), delays, "step_id")
        .groupBy("schedule_id")
        .agg(
            F.count("*").alias("step_count"),
            F.count("delay").alias("measured_steps"),
            F.expr("count_if(delay <= 0) AS on_time_steps"),
            F.expr(
                f"avg(IF(delay > 0, delay, NULL)) / {SECONDS_PER_HOUR} AS mean_late_hours"
            ),
        )
    )
    schedules = graph.nodes(SCHEDULE).selectExpr(
        "schedule_id", "scheduleStatus AS schedule_status"
    )
    count_cols = ["step_count", "measured_steps", "on_time_steps"]
    return schedules.join(schedule_stats, "schedule_id", "left").fillna(0, count_cols)
