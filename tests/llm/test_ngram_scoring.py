"""Tests for backoff automaton scores against the smoothing formula applied to raw n-gram counts."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from shopgraph.llm.automaton import HEAPS_EXPONENT, BackoffAutomaton, NgramLevel
from shopgraph.llm.ngram_scoring import score_documents
from tests.comparison import collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, random_words, words_of

END = None


def reference_ngram_scores(
    rows: list[tuple], order: int, smoothing: float
) -> list[tuple]:
    def extract_ngrams(text: str | None) -> list[tuple]:
        tokens = [END, *words_of(text, lower=True), END]
        return [
            tuple(tokens[max(i - order + 1, 0) : i + 1]) for i in range(1, len(tokens))
        ]

    train_ngrams = [
        ngram
        for _, text, lang in rows
        if lang == "train"
        for ngram in extract_ngrams(text)
    ]
    counts = Counter(ngram[i:] for ngram in train_ngrams for i in range(len(ngram)))
    unigram_denominator = (
        len(train_ngrams) + len({ngram[-1] for ngram in train_ngrams}) + 1
    )

    def compute_probability(ngram: tuple) -> float:
        if len(ngram) == 1:
            return (counts[ngram] + 1) / unigram_denominator
        context_count = counts[ngram[:-1]]
        backoff_prob = compute_probability(ngram[1:])
        prior = smoothing * context_count**HEAPS_EXPONENT
        return (
            (counts[ngram] + prior * backoff_prob) / (context_count + prior)
            if context_count
            else backoff_prob
        )

    expected = []
    for doc_id, text, lang in rows:
        doc_ngrams = extract_ngrams(text)
        in_vocab_count = sum(counts[ngram[-1:]] > 0 for ngram in doc_ngrams)
        scores = [
            sum(
                math.log10(compute_probability(ngram[-length:])) for ngram in doc_ngrams
            )
            for length in (1, order)
        ]
        expected.append(
            (
                doc_id,
                lang == "train",
                len(doc_ngrams),
                in_vocab_count,
                len(train_ngrams),
                *map(pytest.approx, scores),
            )
        )
    return expected


@pytest.mark.parametrize("order", [1, 2, 4])
def test_scores_match_reference_formula(spark, order):
    rng = random.Random(8)
    texts = EDGE_CASE_TEXTS * 2 + [
        " ".join(random_words(rng, rng.randrange(150), rng.choice([4, 40, 900])))
        for _ in range(80)
    ]
    rows = [
        (doc_id, text, rng.choice(["train", "train", "test", None]))
        for doc_id, text in enumerate(texts)
    ]
    rows = [(None, "no id", "train"), *rows, rows[-1]]
    scored_df = score_documents(
        documents(spark, rows), F.col("lang") == "train", order, smoothing=2.0
    )
    assert collect_sorted_rows(scored_df) == reference_ngram_scores(rows, order, 2.0)


def test_transition_probabilities_sum_to_one_for_every_state():
    # Counts for the single text "a a b". The vocabulary is the end token, a, b and an out-of-vocabulary token.
    counts = np.array([1, 2, 1, 0])
    bigrams = NgramLevel(
        np.array([0, 1, 1, 2]),
        np.array([1, 1, 2, 0]),
        np.array([1, 1, 2, 0]),
        np.ones(4, int),
    )
    automaton = BackoffAutomaton(
        counts, (counts + 1) / 8, [bigrams], order=2, end=0, smoothing=0.5
    )
    for state in range(4):
        next_states, scores = automaton.step(np.full(4, state), np.arange(4))
        assert (10**scores).sum() == pytest.approx(1)
        assert next_states.tolist() == [1, 2, 3, 0]


def test_handles_empty_training_set_and_empty_input(spark):
    assert collect_sorted_rows(
        score_documents(documents(spark, [(1, "a b")]), F.lit(False))
    ) == [(1, False, 3, 0, 0, 0.0, 0.0)]
    assert score_documents(documents(spark, [])).count() == 0
