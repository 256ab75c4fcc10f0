"""Test substring deduplication against a brute-force index of all word n-grams."""

from __future__ import annotations

import random

from shopgraph.llm.substring_dedup import remove_repeated_spans, find_repeated_spans
from tests.comparison import collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, random_words, words_of


def brute_force_dedup(texts: list[str | None], window_size: int) -> list[tuple]:
    first_doc_by_ngram, expected = {}, []
    for doc_id, words in enumerate(map(words_of, texts)):
        removed = set()
        for start in range(len(words) - window_size + 1):
            if (
                first_doc_by_ngram.setdefault(
                    tuple(words[start : start + window_size]), doc_id
                )
                < doc_id
            ):
                removed.update(range(start, start + window_size))
        expected.append(
            (
                doc_id,
                len(removed),
                [word for pos, word in enumerate(words) if pos not in removed],
            )
        )
    return expected


def run_spark_dedup(spark, texts: list[str | None], window_size: int) -> list[tuple]:
    deduped_df = remove_repeated_spans(
        documents(spark, enumerate(texts)), window_size
    ).select("doc_id", "n_removed", "text")
    return [
        (doc_id, n_removed, words_of(text))
        for doc_id, n_removed, text in collect_sorted_rows(deduped_df)
    ]


def test_dedup_matches_brute_force_on_overlapping_periodic_and_skewed_text(spark):
    rng = random.Random(5)
    source_words = random_words(rng, 1500)
    hot_passage = random_words(rng, 55)
    texts = [
        random_words(rng, rng.randrange(30))
        + hot_passage
        + random_words(rng, rng.randrange(30))
        for _ in range(50)
    ]
    for length in [49, 50, 51] * 5 + [rng.randrange(20, 400) for _ in range(70)]:
        start = rng.randrange(len(source_words) - length)
        texts.append(
            random_words(rng, rng.randrange(40))
            + source_words[start : start + length]
            + random_words(rng, rng.randrange(40))
        )
    texts += [["again"] * length for length in (30, 49, 50, 200)]
    texts += [["tick", "tock"] * 90, hot_passage * 3, ["tock", "tick"] * 40]
    texts = (
        [" ".join(words) for words in texts]
        + EDGE_CASE_TEXTS * 2
        + [" ".join(random_words(rng, 40_000))] * 2
    )
    rng.shuffle(texts)
    assert run_spark_dedup(spark, texts, 50) == brute_force_dedup(texts, 50)


def test_dedup_matches_brute_force_on_small_vocabulary_without_broadcast(
    spark, monkeypatch
):
    monkeypatch.setattr("shopgraph.llm.runtime.MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr("shopgraph.operators.skew.MAX_BROADCAST_HASHES", 0)
    rng = random.Random(6)
    texts = [
        " ".join(random_words(rng, rng.randrange(200), vocabulary=3)) for _ in range(60)
    ]
    assert run_spark_dedup(spark, texts, 10) == brute_force_dedup(texts, 10)


def test_spans_are_maximal_and_remaining_whitespace_is_preserved(spark):
    later_doc = (2, "x\ta b\nc d e f y\n\nz ")
    docs_df = documents(
        spark,
        [
            (0, "a b c"),
            (1, " d e f "),
            later_doc,
            later_doc,
            (None, "a b c"),
            (3, "A b c"),
            (4, None),
        ],
    )
    assert collect_sorted_rows(find_repeated_spans(docs_df, 3)) == [(2, 1, 7)]
    deduped_df = remove_repeated_spans(docs_df, 3)
    assert deduped_df.columns == [*docs_df.columns, "n_removed"]
    texts = [
        text for _, text in collect_sorted_rows(deduped_df.select("doc_id", "text"))
    ]
    assert texts == [
        "a b c",
        "a b c",
        " d e f ",
        "x\ty\n\nz ",
        "x\ty\n\nz ",
        "A b c",
        None,
    ]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_spans(documents(spark, [])).count() == 0
