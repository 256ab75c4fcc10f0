"""Time interval operators that avoid pairwise self-joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopgraph.functions.clock import seconds_between_times
from shopgraph.operators.ordered import OrderedGroups
from shopgraph.sources.scratch import save


def with_overlap_count(
    intervals: DataFrame, group_col: str, id_col: str, start_col: str, end_col: str
) -> DataFrame:
    """Add ``overlap_count``: the number of other non-empty intervals in the group that each interval overlaps.

    Intervals that only share an endpoint do not overlap. ``id_col`` identifies an interval within its group.

    Uses a sweep line: the count is the number of intervals that started before this one's end, minus those that had
    ended by its start, minus one for itself. Both terms are running counts over the group's sorted endpoints.
    """
    materialized = save(intervals)
    endpoints_df = materialized.rows.selectExpr(
        "*", f"stack(2, {start_col}, 1, {end_col}, 0) AS (moment, is_start)"
    )
    running_counts_df = OrderedGroups(
        endpoints_df,
        group_col,
        ["moment", "is_start", id_col],
        2 * materialized.row_count,
    ).with_sums_before(started=F.col("is_start"), ended=F.expr("1 - is_start"))
    return running_counts_df.groupBy(*intervals.columns).agg(
        F.expr("sum(IF(is_start = 1, -ended, started)) - 1 AS overlap_count")
    )


def split_by_day(intervals: DataFrame, start_col: str, end_col: str) -> DataFrame:
    """Split each non-empty time interval into one row per ``day`` it covers, with its ``seconds`` on that day."""
    daily_df = intervals.withColumn(
        "day", F.expr(f"explode(sequence(date({start_col}), date({end_col})))")
    )
    seconds = seconds_between_times(
        f"greatest({start_col}, CAST(day AS timestamp_ntz))",
        f"least({end_col}, CAST(day + 1 AS timestamp_ntz))",
    )
    return daily_df.withColumn("seconds", seconds).filter("seconds > 0")
