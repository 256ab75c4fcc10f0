"""Unsupervised anomaly detection for threads.

Normal behaviour is estimated from all threads: transition frequencies between event types, wait times per transition,
and reported quantities per segment. Each score component is the thread's maximum surprisal, in nats, minus the
surprisal expected by chance from that many observations. Long threads are therefore not penalized for their length.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopgraph.functions.clock import seconds_between, shift_timestamp
from shopgraph.functions.parsing import to_number
from shopgraph.graph import links
from shopgraph.graph.catalog import AT_SEGMENT, IN_THREAD
from shopgraph.graph.model import Graph
from shopgraph.operators.frames import union_all
from shopgraph.operators.ordered import with_rank
from shopgraph.operators.skew import skew_safe_join
from shopgraph.sources.scratch import save

# A thread is considered ended once its last event is this much older than the latest event in the feed.
INACTIVITY_TIMEOUT = timedelta(days=7)
# Event types are never blank, so the empty string is a safe end-of-thread sentinel.
THREAD_END = ""
# Probability floor for transitions that match a rule.
MIN_DESIGNED_SHARE = 0.05
# Floor on the spread of log values, so that small changes in near-constant values do not get extreme scores.
MIN_SPREAD = 0.25
# Degrees of freedom of the Student's t distribution used to convert deviations to surprisal.
TAIL_DEGREES_OF_FREEDOM = 8
# The interquartile range of a normal distribution, in standard deviations.
NORMAL_IQR = 1.349

SCORE_COMPONENTS = ("order", "wait", "quantity")


def rank_anomalous_threads(graph: Graph) -> DataFrame:
    """Return every thread with its three component scores, their sum, the largest component, and its 1-based rank."""
    event_links = links.link_to_next_event(
        graph.members(IN_THREAD), graph.rough_event_count
    )
    transitions = save(
        event_links.drop("dst_event_id").fillna({"to_type": THREAD_END}),
        newest=F.max(F.unix_micros("from_at")),
    )
    is_recent = (
        F.unix_micros(shift_timestamp("from_at", INACTIVITY_TIMEOUT))
        > transitions.measures["newest"]
    )
    is_open_thread_end = (F.col("to_type") == THREAD_END) & is_recent

    wait_times = transitions.rows.withColumn(
        "value", F.log1p(seconds_between("from_at", "to_at"))
    )
    surprisals = union_all(
        [
            transitions.rows.selectExpr("thread_id", "true AS is_event"),
            _score_transition_anomalies(
                transitions.rows.filter(~is_open_thread_end), graph.rules()
            ),
            _score_value_anomalies(wait_times, ["from_type", "to_type"], "wait"),
            _score_value_anomalies(
                _get_log_quantities(graph, transitions.rows), ["segment_id"], "quantity"
            ),
        ]
    )
    threads = surprisals.groupBy("thread_id").agg(
        F.count("is_event").alias("event_count"),
        *[
            F.expr(
                f"greatest(max(`{name}`) - ln(count(`{name}`)), 0) AS {name}_surprise"
            )
            for name in SCORE_COMPONENTS
        ],
    )
    scored = threads.withColumn(
        "unusual_score", sum(F.col(f"{name}_surprise") for name in SCORE_COMPONENTS)
    )
    contributions = [
        F.expr(f"struct({name}_surprise AS surprise, '{name}' AS aspect)")
        for name in SCORE_COMPONENTS
    ]
    scored = scored.withColumn(
        "main_aspect",
        F.when(F.col("unusual_score") > 0, F.greatest(*contributions)["aspect"]),
    )
    return with_rank(
        scored, "review_rank", F.col("unusual_score"), tie_breaker="thread_id"
    )


def _score_transition_anomalies(transitions: DataFrame, rules: DataFrame) -> DataFrame:
    """Score each transition, including a thread's end, by its negative log probability given the source type."""
    pair_counts = links.add_link_cause(
        transitions.groupBy("from_type", "to_type").count(), rules
    )
    probability = F.col("count") / F.sum("count").over(Window.partitionBy("from_type"))
    probability = F.greatest(
        probability, F.when(F.col("cause") == links.DESIGNED, MIN_DESIGNED_SHARE)
    )
    surprisals = pair_counts.select(
        "from_type", "to_type", (-F.log(probability)).alias("order")
    )
    return skew_safe_join(transitions, surprisals, ["from_type", "to_type"]).select(
        "thread_id", "order"
    )


def _get_log_quantities(graph: Graph, transitions: DataFrame) -> DataFrame:
    """Return the signed logarithm of each reported quantity, with the thread and segment of its event."""
    quantity = to_number("text")
    quantities = graph.attribute_values(text="reportQty").withColumn(
        "value", F.signum(quantity) * F.log1p(F.abs(quantity))
    )
    segments = (
        graph.event_targets(AT_SEGMENT)
        .groupBy("event_id")
        .agg(F.min("segment_id").alias("segment_id"))
    )
    quantities = quantities.join(segments, "event_id", "left").fillna(
        {"segment_id": ""}
    )
    thread_quantities = skew_safe_join(
        transitions.selectExpr("thread_id", "src_event_id AS event_id"),
        quantities,
        "event_id",
    )
    return save(thread_quantities.select("thread_id", "segment_id", "value")).rows


def _score_value_anomalies(
    df: DataFrame, group_columns: Sequence[str], output_column: str
) -> DataFrame:
    """Score each ``value`` by its deviation from the group median, scaled by the IQR for robustness to outliers."""
    df = df.filter("value IS NOT NULL")
    group_quartiles = df.groupBy(*group_columns).agg(
        F.percentile_approx("value", [0.25, 0.5, 0.75], 1000).alias("quartiles")
    )
    spread = f"greatest((quartiles[2] - quartiles[0]) / {NORMAL_IQR}, {MIN_SPREAD})"
    surprisal = f"{(TAIL_DEGREES_OF_FREEDOM + 1) / 2} * log1p(pow((value - quartiles[1]) / {spread}, 2) / {TAIL_DEGREES_OF_FREEDOM})"
    return skew_safe_join(df, save(group_quartiles).rows, group_columns).select(
        "thread_id", F.expr(surprisal).alias(output_column)
    )
