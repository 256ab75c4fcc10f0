"""Tests for source mixing against a reference that redistributes the word budget iteratively."""

from __future__ import annotations

import random
from collections import Counter
from itertools import cycle

import pytest

from shopgraph.llm.mixing import mix_sources, plan_mixture
from tests.comparison import collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, random_words, words_of


def reference_mixing_targets(sizes: dict[str | None, int]) -> dict[str | None, float]:
    weights = dict(
        zip(
            sorted(sizes, key=lambda source: (source is None, source)), cycle([5, 2, 1])
        )
    )
    budget, targets = 1.5 * sum(sizes.values()), {}
    while True:
        allocations = {
            source: budget * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        capped_sources = [
            source for source in weights if allocations[source] > 2 * sizes[source]
        ]
        if not capped_sources:
            return targets | allocations
        for source in capped_sources:
            targets[source] = 2 * sizes[source]
            budget -= targets[source]
            del weights[source]


def test_each_source_meets_its_target_regardless_of_partitioning(spark, set_conf):
    rng = random.Random(17)
    sources = rng.choices(
        ["hot", "", "B", "a", "é", "\uffff", "🙂", None],
        [12, 1, 4, 1, 6, 1, 3, 2],
        k=400,
    )
    texts = EDGE_CASE_TEXTS + [
        " ".join(random_words(rng, rng.randrange(80))) for _ in sources
    ]
    rows = [
        (doc_id, text, None, source)
        for doc_id, (text, source) in enumerate(zip(texts, sources))
    ]
    rows.append((999, " ", None, "wordless"))
    sizes = Counter()
    for _, text, _, source in rows:
        sizes[source] += len(words_of(text))
    targets = reference_mixing_targets(sizes)

    docs_df = documents(spark, [*rows, rows[20], (None, "no id", None, "hot")])
    plan = collect_sorted_rows(plan_mixture(docs_df, [5, 2, 1], 1.5, 2))
    sampled_by_source = Counter()
    assert [row[:4] for row in plan] == [
        (doc_id, len(words_of(text)), sizes[source], pytest.approx(targets[source]))
        for doc_id, text, _, source in rows
    ]
    for _, size, _, _, sampled_words, source in plan:
        assert 0 <= sampled_words <= 2 * size
        sampled_by_source[source] += sampled_words
    assert all(
        abs(sampled_by_source[source] - target) <= 0.5
        for source, target in targets.items()
    )

    set_conf({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    assert (
        collect_sorted_rows(plan_mixture(docs_df.repartition(5), [5, 2, 1], 1.5, 2))
        == plan
    )


def test_mixture_repeats_epochs_and_truncates_last_text_to_budget(spark):
    long_text = "\n".join(map(str, range(100_000)))
    docs_df = documents(
        spark,
        [
            (1, long_text, "en", "book"),
            (2, long_text, "en", "unwanted"),
            (3, None, "en", "book"),
        ],
    )
    mixed_df = mix_sources(docs_df, {"book": 1}, total_share=0.75, max_epochs=3)
    assert mixed_df.columns == [*docs_df.columns, "epoch"]
    assert collect_sorted_rows(mixed_df.select("doc_id", "epoch", "text")) == [
        (1, 0, long_text),
        (1, 1, long_text[: long_text.index("\n50000")]),
    ]


def test_handles_empty_input_and_rejects_negative_weights(spark):
    assert mix_sources(documents(spark, []), [1]).count() == 0
    with pytest.raises(ValueError, match="negative"):
        plan_mixture(documents(spark, []), [-1])
