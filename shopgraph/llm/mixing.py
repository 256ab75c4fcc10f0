"""Weighted mixing of data sources, using only Spark's built-in functions.

Each source gets a word budget and is repeated for as many full epochs as fit. For the final, partial epoch its
documents are ordered by a seeded hash, and a distributed prefix sum finds the exact word at which the budget runs out.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopgraph.llm.prefix_sums import with_prefix_sums
from shopgraph.llm.runtime import (
    CheckpointScope,
    save_result,
    unique_column_name,
    with_lookup,
)
from shopgraph.llm.words import NON_WHITESPACE_PATTERN, WHITESPACE_PATTERN
from shopgraph.operators.skew import skew_safe_join
from shopgraph.session import run_concurrently
from shopgraph.sources.scratch import MaterializedFrame

Weights = Sequence[float] | Mapping[str | None, float]


def plan_mixture(
    docs: DataFrame,
    weights: Weights,
    total_share: float = 1.0,
    max_epochs: float = 1.0,
    seed: int = 0,
) -> DataFrame:
    """Compute how many words to sample from each document, given ``doc_id``, ``source`` and ``text``.

    ``weights`` is either a mapping from source to weight, where unlisted sources get 0, or a sequence that is cycled
    over the sources in code point order. The total budget is ``total_share`` of all words. Each target is capped at
    ``max_epochs`` times its source's size, and any shortfall is redistributed to the other sources by weight.

    Returns ``doc_id``, ``size``, ``source_size``, the source's ``target``, the words ``taken`` across all epochs, and
    ``source``. Per source, ``taken`` sums to the rounded target and is deterministic for the given rows and ``seed``.

    A null source is treated as a separate source and sorts last. A null or empty text has size 0 and contributes no
    words. Rows are deduplicated by id, keeping the lowest by source and size. Rows with a null id are dropped because
    they cannot be ordered. An empty input returns no rows.
    """
    return _compute_and_save_plan(docs, weights, total_share, max_epochs, seed).rows


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    total_share: float = 1.0,
    max_epochs: float = 1.0,
    seed: int = 0,
) -> DataFrame:
    """Apply the plan from ``plan_mixture``, emitting each row once per epoch that samples it, with ``epoch`` added.

    At most one row per source has its text truncated, after the last word within the budget. Rows that contribute no
    words are dropped. Rows with a duplicate id each follow that id's plan.
    """
    plan = _compute_and_save_plan(docs, weights, total_share, max_epochs, seed)
    plan_col = unique_column_name(docs, "plan")
    selected = plan.rows.filter("taken > 0").select("doc_id", "size", "taken")
    mixed = with_lookup(docs, selected, plan_col, plan.row_count, "inner")
    mixed = mixed.withColumn(
        "epoch",
        F.expr(
            f"explode(sequence(0, int(({plan_col}.taken - 1) div {plan_col}.size)))"
        ),
    )
    remaining_words = F.expr(f"{plan_col}.taken - epoch * {plan_col}.size")
    prefix_pattern = F.concat(
        F.lit(rf"\A(?:{WHITESPACE_PATTERN}*+{NON_WHITESPACE_PATTERN}++){{1,"),
        remaining_words.cast("string"),
        F.lit("}+"),
    )
    text = F.when(
        remaining_words < F.col(f"{plan_col}.size"),
        F.regexp_substr("text", prefix_pattern),
    ).otherwise(F.col("text"))
    return mixed.withColumn("text", text).drop(plan_col)


def _compute_and_save_plan(
    docs: DataFrame, weights: Weights, total_share: float, max_epochs: float, seed: int
) -> MaterializedFrame:
    weight_values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not weight_values or min(*weight_values, total_share, max_epochs) < 0:
        raise ValueError(
            "A mix needs weights, and neither they, its share nor its epochs can be negative"
        )
    word_count = F.coalesce(
        F.regexp_count("text", F.lit(f"{NON_WHITESPACE_PATTERN}+")), F.lit(0)
    ).cast("bigint")
    with_sizes = docs.select(
        F.col("doc_id").cast("bigint"),
        F.col("source").cast("string"),
        word_count.alias("size"),
    )
    deduplicated = (
        with_sizes.filter("doc_id IS NOT NULL")
        .groupBy("doc_id")
        .agg(F.expr("min(struct(source, size)) AS lowest"))
    )
    # source_key is a non-null join key that preserves source order and sorts the null source last.
    keyed = deduplicated.selectExpr(
        "doc_id", "lowest.*", "coalesce(concat('0', lowest.source), '1') AS source_key"
    )

    with CheckpointScope(docs.sparkSession) as checkpoints:
        doc_sizes = checkpoints.save(keyed).rows
        sources = doc_sizes.groupBy("source_key", "source").agg(
            F.sum("size").alias("source_size")
        )
        with_sort_key = doc_sizes.withColumn("draw", F.xxhash64(F.lit(seed), "doc_id"))
        targets, with_offsets = run_concurrently(
            checkpoints.spark,
            lambda: _targets(
                checkpoints,
                _with_source_weights(checkpoints, sources, weights),
                total_share,
                max_epochs,
            ),
            lambda: with_prefix_sums(
                checkpoints,
                with_sort_key,
                ["source_key"],
                ["draw", "doc_id"],
                words_before="size",
            ),
        )
        budget = "bigint(round(target))"
        epoch_size = "greatest(source_size, 1)"
        taken_expr = f"({budget} div {epoch_size}) * size + least(size, greatest(0, {budget} % {epoch_size} - words_before)) AS taken"
        with_targets = skew_safe_join(with_offsets, targets, "source_key")
        return save_result(
            with_targets.selectExpr(
                "doc_id", "size", "source_size", "target", taken_expr, "source"
            )
        )


def _with_source_weights(
    checkpoints: CheckpointScope, sources: DataFrame, weights: Weights
) -> DataFrame:
    """Add each source's ``weight``. Ranking uses a prefix sum, as sources can be high-cardinality (e.g. web hosts)."""
    if isinstance(weights, Mapping):
        weight_cases = [
            F.when(F.col("source").eqNullSafe(source), float(weight))
            for source, weight in weights.items()
        ]
        return sources.withColumn("weight", F.coalesce(*weight_cases, F.lit(0.0)))
    ranked = with_prefix_sums(
        checkpoints, sources.withColumn("one", F.lit(1)), [], ["source_key"], rank="one"
    )
    weight_array = F.lit([float(weight) for weight in weights])
    return ranked.withColumn(
        "weight", F.get(weight_array, (F.col("rank") % len(weights)).cast("int"))
    )


def _targets(
    checkpoints: CheckpointScope,
    sources: DataFrame,
    total_share: float,
    max_epochs: float,
) -> DataFrame:
    """Compute each source's target by water-filling: its weight times a common level, capped at its limit.

    Sources saturate in order of limit / weight. For each source, assuming that exactly the preceding ones are
    saturated gives a lower bound on the level, which is exact for the first unsaturated source. The level is therefore
    the maximum of these bounds, so no iterative redistribution is needed.
    """
    with_limits = sources.withColumn("limit", F.col("source_size") * float(max_epochs))
    materialized = checkpoints.save(
        with_limits,
        words=F.expr("coalesce(sum(source_size), 0)"),
        weight=F.sum("weight"),
    )
    active_sources = materialized.rows.filter("weight > 0").withColumn(
        "full_at", F.col("limit") / F.col("weight")
    )
    cumulative = with_prefix_sums(
        checkpoints,
        active_sources,
        [],
        ["full_at", "source_key"],
        spent="limit",
        weight_spent="weight",
    )
    remaining_weight = F.greatest(
        F.lit(materialized.measures["weight"]) - F.col("weight_spent"), "weight"
    )
    level = cumulative.agg(
        F.max(
            (total_share * materialized.measures["words"] - F.col("spent"))
            / remaining_weight
        )
    ).first()[0]
    target = F.least("limit", F.col("weight") * (level or 0.0))
    return materialized.rows.select("source_key", "source_size", target.alias("target"))
