"""Predict an operation's duration from the information available at check-in.

Log duration is modelled as a global median plus additive effects for the thread, the segment and the agent.
Each effect is the median residual after the preceding terms, shrunk toward zero when it is based on few runs.
Unseen segments and agents therefore fall back to the global median, and fitting takes one aggregation per term.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import functions as F

from shopgraph.analytics.flow import get_operation_runs
from shopgraph.functions.clock import to_utc
from shopgraph.graph.catalog import CHECK_IN
from shopgraph.graph.model import Graph
from shopgraph.learning.forecast import Forecast
from shopgraph.operators import upsert
from shopgraph.operators.skew import skew_safe_join
from shopgraph.sources.scratch import save

# Maps each term's column to the run count at which its effect gets half weight. Only long-lived threads have enough.
EFFECT_SHRINKAGE = {"thread_id": 50.0, "segment_id": 0.5, "agent_id": 5.0}
MEDIAN_ACCURACY = 1000


def forecast_run_durations(graph: Graph, cutoff: datetime) -> Forecast:
    """Train on runs that were checked out before the cutoff, and predict the durations of the rest."""
    check_in_rows = graph.event_rows().filter(F.col("event_type") == CHECK_IN)
    check_ins = upsert.fold(
        check_in_rows,
        ["event_id"],
        dict.fromkeys(EFFECT_SHRINKAGE, upsert.FIRST_NON_NULL),
    )
    check_ins = check_ins.withColumnRenamed("event_id", "src_event_id")
    examples = skew_safe_join(
        get_operation_runs(graph), check_ins, "src_event_id", "left"
    )
    examples = save(
        examples.select(
            F.col("src_event_id").alias("check_in_id"),
            F.col("dst_event_id").alias("check_out_id"),
            F.col("seconds").alias("actual_seconds"),
            (F.col("to_at") < to_utc(cutoff)).alias("is_training"),
            *EFFECT_SHRINKAGE,
        ),
        median=F.expr(
            f"percentile_approx(IF(is_training, log1p(actual_seconds), NULL), 0.5, {MEDIAN_ACCURACY})"
        ),
    )

    baseline = F.lit(examples.measures["median"] or 0.0)
    estimates = examples.rows.withColumn("estimate", baseline)
    for column, shrinkage in EFFECT_SHRINKAGE.items():
        median_residual = F.percentile_approx(
            F.expr("log1p(actual_seconds) - estimate"), 0.5, MEDIAN_ACCURACY
        )
        effect = median_residual * F.count("*") / (F.count("*") + shrinkage)
        effects = save(
            estimates.filter("is_training").groupBy(column).agg(effect.alias("effect"))
        ).rows
        estimates = skew_safe_join(estimates, effects, column, "left")
        estimates = estimates.withColumn(
            "estimate", F.expr("estimate + coalesce(effect, 0)")
        ).drop("effect")

    scored = save(
        estimates.filter("NOT is_training").selectExpr(
            "check_in_id",
            "check_out_id",
            "actual_seconds",
            "greatest(expm1(estimate), 0) AS predicted_seconds",
        ),
        mean_log_error=F.expr(
            "avg(abs(log1p(predicted_seconds) - log1p(actual_seconds)))"
        ),
        baseline_mean_log_error=F.avg(F.abs(baseline - F.log1p("actual_seconds"))),
    )
    return Forecast(scored.rows, scored.measures)
