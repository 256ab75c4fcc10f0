"""Predict the type of the next event.

The model is a lookup table of the most frequent successor for each context, backing off to a coarser context when
the data is too sparse. Training is one aggregation, and model size scales with the number of contexts, not events.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopgraph.functions.clock import to_utc
from shopgraph.functions.parsing import to_number
from shopgraph.graph.model import Graph
from shopgraph.learning.forecast import Forecast
from shopgraph.operators.skew import skew_safe_join
from shopgraph.sources.scratch import save

FLAG_ATTRIBUTES = ("isFinalSegment", "isOutsourced", "verdict")
QUANTITY_ATTRIBUTE = "reportQty"
# Quantities are bucketed on a log scale, with this many buckets per doubling.
NUM_QUANTITY_BUCKETS = 6
# A context with attributes is only used if its most frequent successor leads by this many standard errors.
MIN_LEAD = 2.0

# The features that define a context, from finest to coarsest. The baseline uses only the last two sets.
BACKOFF_FEATURE_SETS = (
    ("from_type", *FLAG_ATTRIBUTES, "quantity_class"),
    ("from_type", *FLAG_ATTRIBUTES),
    ("from_type",),
    (),
)


def forecast_next_types(graph: Graph, cutoff: datetime) -> Forecast:
    """Train on links that ended before the cutoff, and predict the rest using only their source event."""
    examples = save(
        _build_examples(graph)
        .withColumn("is_training", F.col("to_at") < to_utc(cutoff))
        .drop("to_at")
    ).rows
    model = save(_most_frequent_successors(examples.filter("is_training"))).rows

    test_df = examples.filter("NOT is_training")
    prediction_columns = []
    for level, features in enumerate(BACKOFF_FEATURE_SETS):
        prediction_columns.append(f"guess_{level}")
        keyed_df = test_df.withColumn("situation", _context_key(features))
        test_df = skew_safe_join(
            keyed_df,
            model.withColumnRenamed("to_type", prediction_columns[-1]),
            "situation",
            "left",
        )
    scored = save(
        test_df.selectExpr(
            "src_event_id",
            "dst_event_id",
            "from_type AS current_type",
            "to_type AS actual_type",
            f"coalesce({', '.join(prediction_columns)}) AS predicted_type",
            f"coalesce({', '.join(prediction_columns[-2:])}) AS baseline_type",
        ),
        accuracy=F.expr("avg(int(predicted_type <=> actual_type))"),
        baseline_accuracy=F.expr("avg(int(baseline_type <=> actual_type))"),
    )
    return Forecast(scored.rows.drop("baseline_type"), scored.measures)


def _build_examples(graph: Graph) -> DataFrame:
    attributes = graph.attribute_values(
        **{key: key for key in (*FLAG_ATTRIBUTES, QUANTITY_ATTRIBUTE)}
    )
    attributes = attributes.withColumnRenamed("event_id", "src_event_id")
    quantity_bucket = F.floor(
        F.log2(to_number(QUANTITY_ATTRIBUTE)) * NUM_QUANTITY_BUCKETS
    ).alias("quantity_class")
    return skew_safe_join(graph.links(), attributes, "src_event_id", "left").select(
        "src_event_id",
        "dst_event_id",
        "from_type",
        "to_type",
        "to_at",
        *FLAG_ATTRIBUTES,
        quantity_bucket,
    )


def _context_key(features: Sequence[str]) -> Column:
    return F.to_json(F.array(*[F.col(name).cast("string") for name in features]))


def _most_frequent_successors(train_df: DataFrame) -> DataFrame:
    """Return ``(situation, to_type)`` for contexts at any level with a sufficient lead. Ties go to the lowest name."""
    levels = [
        F.struct(_context_key(features), F.lit(MIN_LEAD if len(features) > 1 else 0.0))
        for features in BACKOFF_FEATURE_SETS
    ]
    counts = (
        train_df.groupBy(*BACKOFF_FEATURE_SETS[0], "to_type")
        .count()
        .select(
            F.inline(F.array(*levels)).alias("situation", "needed_lead"),
            "to_type",
            "count",
        )
        .groupBy("situation", "needed_lead", "to_type")
        .agg(F.sum("count").alias("count"))
    )
    # Each window partition has only one row per event type.
    frequency_window = Window.partitionBy("situation").orderBy(
        F.desc("count"), "to_type"
    )
    ranked = counts.withColumns(
        {
            "place": F.row_number().over(frequency_window),
            "second": F.lead("count", default=0).over(frequency_window),
        }
    )
    top_successors = ranked.filter(
        "place = 1 AND count - second >= needed_lead * sqrt(count + second)"
    )
    return top_successors.select("situation", "to_type")
