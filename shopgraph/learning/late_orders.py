"""Logistic regression that predicts, at a work order's start, whether it will finish after its order line is due."""

from __future__ import annotations

from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopgraph.extracts.orders import get_active_instructions, deduplicate_order_lines
from shopgraph.functions.clock import seconds_between_times, timestamp_ntz_literal
from shopgraph.functions.parsing import to_time
from shopgraph.functions.text import strip_columns
from shopgraph.learning.forecast import Forecast
from shopgraph.operators.skew import skew_safe_join
from shopgraph.sources.scratch import save

SECONDS_PER_DAY = 86400
REG_PARAM = 0.001
MAX_ITERATIONS = 15


def forecast_late_orders(
    instructions: DataFrame, salesorder: DataFrame, cutoff: datetime
) -> Forecast:
    """Train on finished work orders that started before the cutoff, and score the later ones from 0 to 1."""
    examples = save(
        _build_examples(instructions, salesorder).withColumn(
            "is_training", F.col("started") < timestamp_ntz_literal(cutoff)
        ),
        late_share=F.expr("avg(IF(is_training, label, NULL))"),
    )
    test_df = examples.rows.filter("NOT is_training")
    late_rate = examples.measures["late_share"]
    if late_rate in (None, 0, 1):
        # A classifier needs both classes in the training set, so fall back to a constant score.
        scored = test_df.withColumn(
            "late_score", F.lit(0.5 if late_rate is None else late_rate)
        )
    else:
        train_df = examples.rows.filter("is_training").select(
            "label", array_to_vector("features").alias("features")
        )
        model = LogisticRegression(regParam=REG_PARAM, maxIter=MAX_ITERATIONS).fit(
            train_df
        )
        terms = [
            F.col("features")[i] * float(weight)
            for i, weight in enumerate(model.coefficients)
        ]
        scored = test_df.withColumn(
            "late_score", 1 / (1 + F.exp(-sum(terms, F.lit(model.intercept))))
        )

    scored = save(
        scored.drop("started", "features", "is_training"), late_share=F.avg("label")
    )
    has_both_classes = scored.measures["late_share"] not in (None, 0, 1)
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="late_score")
    auc = evaluator.evaluate(scored.rows) if has_both_classes else None
    return Forecast(scored.rows.drop("label"), {"area_under_roc": auc})


def _build_examples(instructions: DataFrame, salesorder: DataFrame) -> DataFrame:
    """Build one row per work order and order line with a due date. Only ``is_late`` and ``label`` use the end time."""
    active_instructions = get_active_instructions(instructions).select(
        *strip_columns(work_order_id="work_order_no", item_id="order_oid"),
        to_time("actual_start_time").alias("started"),
        to_time("actual_end_time").alias("ended"),
        "request_quantity",
    )
    work_orders = (
        active_instructions.dropna(
            subset=["work_order_id", "item_id", "started", "ended"]
        )
        .groupBy("work_order_id", "item_id")
        .agg(
            F.min("started").alias("started"),
            F.max("ended").alias("ended"),
            F.max("request_quantity").alias("quantity"),
        )
    )
    order_lines = deduplicate_order_lines(salesorder).filter(
        "order_due_date IS NOT NULL"
    )
    days_until_due = (
        seconds_between_times("started", "CAST(order_due_date + 1 AS timestamp_ntz)")
        / SECONDS_PER_DAY
    )
    features = F.array(
        _signed_log(days_until_due),
        _signed_log(F.col("quantity")),
        _signed_log(F.col("order_qty")),
    )
    is_late = F.expr("date(ended) > order_due_date")
    return skew_safe_join(work_orders, order_lines, "item_id").select(
        "work_order_id",
        "item_id",
        "started",
        features.alias("features"),
        is_late.alias("is_late"),
        is_late.cast("double").alias("label"),
    )


def _signed_log(value: Column) -> Column:
    """Apply a signed log transform to dampen outliers such as distant due dates and huge quantities. Nulls become 0."""
    return F.coalesce(F.signum(value) * F.log1p(F.abs(value)), F.lit(0.0))
