"""Output metrics derived from production reports. A *step* is a kanban card: one operation of a work order."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopgraph.functions.clock import (
    SECONDS_PER_HOUR,
    seconds_between_times,
    timestamp_ntz_literal,
)
from shopgraph.functions.parsing import to_number
from shopgraph.graph.catalog import (
    ACTUAL_DATA_BOX,
    AT_SEGMENT,
    CHECK_OUT,
    CREATES_WORK_ORDER,
    FOR_WORK_ORDER,
    HAS_ACTUAL_DATA_BOX,
    HAS_ITEM,
    HAS_PROCESS_DATA_BOX,
    HAS_ROUTING,
    HAS_SEGMENT,
    OPERATOR,
    PROCESS,
    PROCESS_DATA_BOX,
    REALIZES,
    REPORT,
    REPORT_BY_OPERATOR,
    REPORT_FOR_SEGMENT,
    REPORT_ON_STEP,
    ROUTING,
    SEGMENT,
    STEP,
    STEP_AT_CENTER,
    STEP_OF_SEGMENT,
    STEP_OF_WORK_ORDER,
    WORK_ORDER,
    Relation,
)
from shopgraph.graph.model import Graph
from shopgraph.operators.frames import matching
from shopgraph.operators.ordered import with_rank
from shopgraph.operators.skew import skew_safe_join
from shopgraph.sources.scratch import save


def _sum_or_zero(expr: str) -> Column:
    """Sum a SQL expression, returning 0 if there are no non-null values."""
    return F.expr(f"coalesce(sum({expr}), 0)")


def join_reports_to_edges(graph: Graph, relation: Relation) -> DataFrame:
    """Join production reports to the edges of ``relation``, returning one row per edge.

    Target nodes are not validated, so callers should join the result to existing nodes or edges. ``report_time`` is
    the end time, falling back to the start time. ``seconds`` is the duration, or null if unknown or not positive.
    """
    seconds = seconds_between_times("actualStartTime", "actualEndTime")
    reports = graph.nodes(REPORT).withColumns(
        {
            "report_time": F.coalesce("actualEndTime", "actualStartTime"),
            "seconds": F.when(seconds > 0, seconds),
        }
    )
    return skew_safe_join(
        graph.edges(relation, known=[REPORT, relation.target]), reports, "report_id"
    )


def _report_month() -> Column:
    return F.expr("trunc(date(report_time), 'month') AS report_month")


def compute_order_reported_qty(graph: Graph, order_no: str | None = None) -> DataFrame:
    """Sum reported quantity per sales order and work order, for work orders that have steps.

    A work order's quantity is counted once for each item that links it to the sales order.
    """
    step_totals = (
        join_reports_to_edges(graph, REPORT_ON_STEP)
        .groupBy("step_id")
        .agg(F.sum("qty").alias("qty"))
    )
    steps = skew_safe_join(
        graph.edges(STEP_OF_WORK_ORDER, known=[WORK_ORDER]),
        step_totals,
        "step_id",
        "left",
    )
    work_order_totals = steps.groupBy("work_order_id").agg(
        _sum_or_zero("qty").alias("qty")
    )
    item_work_orders = graph.follow(
        matching(graph.edges(HAS_ITEM), sales_order_id=order_no), CREATES_WORK_ORDER
    )
    return (
        skew_safe_join(item_work_orders, work_order_totals, "work_order_id")
        .groupBy(
            F.col("sales_order_id").alias("order_no"),
            F.col("work_order_id").alias("work_order_no"),
        )
        .agg(F.sum("qty").alias("reported_qty"))
    )


def stale_steps(graph: Graph, as_of: datetime, days: int, limit: int) -> DataFrame:
    """Return the first ``limit`` steps with no report since ``days`` days before ``as_of``, ranked by step id.

    Each row includes ``stale_total``, the number of stale steps before the limit is applied.
    """
    is_recent = F.col("report_time") >= timestamp_ntz_literal(
        as_of - timedelta(days=days)
    )
    recently_reported = (
        join_reports_to_edges(graph, REPORT_ON_STEP)
        .filter(is_recent)
        .select("step_id")
        .distinct()
    )
    stale = save(graph.keys(STEP).join(recently_reported, "step_id", "left_anti"))
    limited_steps = stale.rows.orderBy("step_id").limit(limit)

    work_orders = limited_steps.join(
        graph.edges(STEP_OF_WORK_ORDER, known=[STEP, WORK_ORDER]), "step_id"
    )
    work_orders = graph.existing(work_orders, WORK_ORDER).groupBy("step_id")
    segments = limited_steps.join(
        graph.edges(STEP_OF_SEGMENT, known=[STEP, SEGMENT]), "step_id"
    )
    segments = skew_safe_join(
        segments, graph.described_nodes(SEGMENT), "segment_id"
    ).groupBy("step_id")
    return (
        limited_steps.join(
            work_orders.agg(F.min("work_order_id").alias("work_order_no")),
            "step_id",
            "left",
        )
        .join(segments.agg(F.min("sequence").alias("seq")), "step_id", "left")
        .withColumn("stale_total", F.lit(stale.row_count).cast("bigint"))
    )


def _compute_daily_work_center_output(
    graph: Graph, *extra_group_cols: Column
) -> DataFrame:
    """Sum ``qty`` per work center and ``report_day``. A step scheduled at two work centers counts toward both."""
    center_reports = skew_safe_join(
        join_reports_to_edges(graph, REPORT_ON_STEP),
        graph.edges(STEP_AT_CENTER),
        "step_id",
    )
    report_day = F.expr("date(report_time) AS report_day")
    return center_reports.groupBy("work_center_id", report_day, *extra_group_cols).agg(
        _sum_or_zero("qty").alias("qty")
    )


def compute_work_center_output(graph: Graph, as_of: datetime) -> DataFrame:
    """Rank work centers by total reported quantity, with the quantity reported since seven days before ``as_of``."""
    is_recent = F.col("report_time") >= timestamp_ntz_literal(as_of - timedelta(days=7))
    center_totals = (
        _compute_daily_work_center_output(graph, is_recent.alias("is_recent"))
        .groupBy("work_center_id")
        .agg(
            _sum_or_zero("qty").alias("reported_qty"),
            _sum_or_zero("IF(is_recent, qty, NULL)").alias("qty_7d"),
        )
    )
    # Floating-point sums vary slightly between runs, so round before ranking to keep tie-breaking deterministic.
    return with_rank(
        center_totals,
        "output_rank",
        F.round("reported_qty", 3),
        tie_breaker="work_center_id",
    )


def compute_work_center_rolling_output(graph: Graph) -> DataFrame:
    """Compute each work center's daily quantity and its rolling sum over seven calendar days, for days with reports."""
    rolling_window = (
        Window.partitionBy("work_center_id")
        .orderBy(F.unix_date("report_day"))
        .rangeBetween(-6, 0)
    )
    daily_output = _compute_daily_work_center_output(graph).filter(
        "report_day IS NOT NULL"
    )
    return daily_output.withColumnRenamed("qty", "day_qty").withColumn(
        "qty_7d", F.sum("day_qty").over(rolling_window)
    )


def compute_monthly_process_scrap(graph: Graph) -> DataFrame:
    """Sum good and scrapped quantity per process and month. A report counts once for each process it is linked to."""
    process_reports = (
        skew_safe_join(
            join_reports_to_edges(graph, REPORT_FOR_SEGMENT),
            graph.edges(REALIZES),
            "segment_id",
        )
        .select("process_id", "report_id", _report_month(), "qty", "quantityScrapped")
        .distinct()
    )
    monthly_totals = process_reports.groupBy("process_id", "report_month").agg(
        F.count("*").alias("report_count"),
        _sum_or_zero("qty").alias("good_qty"),
        _sum_or_zero("quantityScrapped").alias("scrapped_qty"),
    )
    total_qty = F.expr("good_qty + scrapped_qty")
    return monthly_totals.withColumn(
        "scrap_rate", F.when(total_qty > 0, F.col("scrapped_qty") / total_qty)
    )


def compute_monthly_operator_output(graph: Graph) -> DataFrame:
    """Sum output, scrap and reported hours per operator and month. A shared report counts in full for each operator."""
    monthly_totals = (
        join_reports_to_edges(graph, REPORT_BY_OPERATOR)
        .filter("report_time IS NOT NULL")
        .groupBy("operator_id", _report_month())
        .agg(
            F.count("*").alias("report_count"),
            _sum_or_zero("qty").alias("good_qty"),
            _sum_or_zero("quantityScrapped").alias("scrapped_qty"),
            (_sum_or_zero("seconds") / SECONDS_PER_HOUR).alias("reported_hours"),
        )
    )
    operators = graph.nodes(OPERATOR).selectExpr("operator_id", "name AS operator_name")
    return monthly_totals.join(operators, "operator_id").select(
        *monthly_totals.columns[:2], "operator_name", *monthly_totals.columns[2:]
    )


def compare_cycle_time_to_standard(graph: Graph) -> DataFrame:
    """Compare each segment's observed seconds per unit with its latest recorded and minimum standard cycle times."""
    observed_times = (
        join_reports_to_edges(graph, REPORT_FOR_SEGMENT)
        .filter("qty > 0 AND seconds IS NOT NULL")
        .groupBy("segment_id")
        .agg(
            F.count("*").alias("report_count"),
            F.expr("sum(seconds) / sum(qty) AS observed_seconds"),
        )
        .join(graph.keys(SEGMENT), "segment_id", "left_semi")
    )
    data_box_edges = graph.edges(HAS_ACTUAL_DATA_BOX, known=[SEGMENT, ACTUAL_DATA_BOX])
    latest_first_key = "struct(isnull(modifiedAt), TIMESTAMP_NTZ '1970-01-01' - modifiedAt, actual_box_id)"
    recorded_times = (
        skew_safe_join(data_box_edges, graph.nodes(ACTUAL_DATA_BOX), "actual_box_id")
        .groupBy("segment_id")
        .agg(F.expr(f"min_by(cycleTime, {latest_first_key}) AS recorded_seconds"))
    )
    process_cycle_times = (
        graph.follow(graph.nodes(PROCESS_DATA_BOX), HAS_PROCESS_DATA_BOX)
        .groupBy("process_id")
        .agg(F.min("cycleTime").alias("cycleTime"))
    )
    standard_times = (
        skew_safe_join(
            graph.edges(REALIZES, known=[SEGMENT, PROCESS]),
            process_cycle_times,
            "process_id",
        )
        .groupBy("segment_id")
        .agg(F.min("cycleTime").alias("standard_seconds"))
    )
    return (
        observed_times.join(recorded_times, "segment_id", "left")
        .join(standard_times, "segment_id", "left")
        .withColumn(
            "ratio",
            F.expr(
                "IF(standard_seconds > 0, observed_seconds / standard_seconds, NULL)"
            ),
        )
    )


def build_part_routing_sheet(graph: Graph) -> DataFrame:
    """List the segments of each part's current routing, with their processes and standard times where available."""
    routings = graph.follow(
        graph.nodes(ROUTING).filter("isCurrentRouting = 'Y'").select("routing_id"),
        HAS_ROUTING,
    )
    segments = skew_safe_join(
        routings, graph.edges(HAS_SEGMENT, known=[ROUTING, SEGMENT]), "routing_id"
    )
    segments = skew_safe_join(segments, graph.nodes(SEGMENT), "segment_id")
    segments = graph.follow(segments, REALIZES, HAS_PROCESS_DATA_BOX, optional=True)
    return skew_safe_join(
        segments, graph.nodes(PROCESS_DATA_BOX), "data_box_id", "left"
    ).selectExpr(
        "part_id",
        "routing_id",
        "segment_id",
        "coalesce(seq, sequence) AS seq",
        "process_id",
        "data_box_id",
        "cycleTime AS cycle_time",
        "WaitingTime AS waiting_time",
        "changeOverTime AS change_over_time",
    )


def reconcile_reported_qty(graph: Graph, tolerance: float = 0.001) -> DataFrame:
    """Reconcile production report quantities with check-out event quantities, per work order and segment."""
    step_reports = join_reports_to_edges(graph, REPORT_ON_STEP)
    work_order_reports = skew_safe_join(
        step_reports, graph.edges(STEP_OF_WORK_ORDER), "step_id"
    )
    reports = graph.follow(
        work_order_reports.select("report_id", "qty", "work_order_id").distinct(),
        REPORT_FOR_SEGMENT,
    )

    check_outs = graph.events_with(
        [FOR_WORK_ORDER, AT_SEGMENT], event_type=CHECK_OUT
    ).dropna()
    quantities = graph.attribute_values(qty="reportQty").withColumn(
        "qty", to_number("qty")
    )
    check_outs = skew_safe_join(check_outs, quantities, "event_id", "left")

    columns = ["work_order_id", "segment_id", "qty"]
    combined = reports.selectExpr(*columns, "true AS is_report").union(
        check_outs.selectExpr(*columns, "false")
    )
    totals = combined.groupBy("work_order_id", "segment_id").agg(
        F.expr("count_if(is_report) AS report_count"),
        F.expr("count_if(NOT is_report) AS event_count"),
        _sum_or_zero("IF(is_report, qty, NULL)").alias("report_qty"),
        _sum_or_zero("IF(is_report, NULL, qty)").alias("event_qty"),
    )
    is_within_tolerance = F.expr("abs(report_qty - event_qty)") < tolerance
    return totals.withColumn(
        "agrees", F.expr("report_count > 0 AND event_count > 0") & is_within_tolerance
    )
