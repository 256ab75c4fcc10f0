"""Tests for language identification and toxicity scoring on held-out texts. Languages and toxic words are synthetic."""

from __future__ import annotations

import random

import numpy as np
import pytest

from shopgraph.llm import text_cnn
from shopgraph.llm.language_id import (
    FtrlConfig,
    fit_temperature,
    fit_language_model,
    identify_languages,
    filter_by_language_score,
    count_ngrams,
)
from shopgraph.llm.toxicity import (
    find_best_threshold,
    fit_toxicity_model,
    score_toxicity,
)
from tests.comparison import collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents
from tests.rows import make_df

SYLLABLES = {
    "aa": "ka ri to mu sen la".split(),
    "bb": "ak ir ot um nes al".split(),
    "cc": "да но ми ру".split(),
}


def generate_words(rng: random.Random, language: str, count: int) -> list[str]:
    return [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(count)
    ]


def generate_labeled_documents(rng: random.Random, count: int) -> list[tuple]:
    languages = rng.choices(list(SYLLABLES), [6, 3, 1], k=count)
    return [
        (doc_id, " ".join(generate_words(rng, lang, rng.randint(4, 60))), lang)
        for doc_id, lang in enumerate(languages)
    ]


@pytest.fixture(scope="module")
def language_model(spark):
    rows = generate_labeled_documents(random.Random(12), 400)
    edge_case_rows = [
        rows[0],
        (None, "kari", "aa"),
        (900, None, "zz"),
        (901, "123", "zz"),
        (902, "kari", None),
    ]
    return fit_language_model(
        documents(spark, rows + edge_case_rows), FtrlConfig(max_rows=240)
    )


def test_identifies_language_of_held_out_texts(spark, language_model):
    rng = random.Random(13)
    mixed_language_text = " ".join(
        generate_words(rng, "aa", 3) + generate_words(rng, "cc", 100_000)
    )
    rows = [
        *generate_labeled_documents(rng, 200),
        (None, mixed_language_text, "cc"),
        (500, "KARI TOMU SENLA", "aa"),
    ]
    actual = collect_sorted_rows(
        identify_languages(documents(spark, rows), language_model).select(
            "lang", "lang_pred", "score"
        )
    )
    assert language_model.languages == ("aa", "bb", "cc")
    assert all(
        lang == predicted and 0.5 < score <= 1 for lang, predicted, score in actual
    )


def test_texts_without_letters_are_undetermined_and_filtered_out(spark, language_model):
    docs_df = documents(spark, enumerate([None, "", "12 + 3 🙂 \u0301", "kari tomu"]))
    actual = collect_sorted_rows(
        identify_languages(docs_df, language_model).select(
            "doc_id", "lang_pred", "score"
        )
    )
    assert actual[:3] == [(doc_id, "und", 0.0) for doc_id in range(3)]
    assert collect_sorted_rows(
        filter_by_language_score(docs_df, language_model)
    ) == collect_sorted_rows(docs_df.filter("doc_id = 3"))
    edge_cases_df = identify_languages(
        documents(spark, enumerate(EDGE_CASE_TEXTS)), language_model
    )
    assert edge_cases_df.filter("score BETWEEN 0 AND 1").count() == len(EDGE_CASE_TEXTS)


def test_model_without_labels_predicts_undetermined_and_keeps_texts_with_letters(spark):
    model = fit_language_model(documents(spark, []))
    docs_df = documents(spark, [(1, "kari"), (2, "1")])
    assert (
        collect_sorted_rows(
            identify_languages(docs_df, model).select("lang_pred", "score")
        )
        == [("und", 0.0)] * 2
    )
    assert collect_sorted_rows(
        filter_by_language_score(docs_df, model).select("doc_id")
    ) == [(1,)]
    assert identify_languages(documents(spark, []), model).count() == 0


def test_stronger_l1_penalty_gives_sparser_weights(spark, language_model):
    sparse_model = fit_language_model(
        documents(spark, generate_labeled_documents(random.Random(12), 400)),
        FtrlConfig(max_rows=240, l1=2.0),
    )
    assert (
        0
        < np.count_nonzero(sparse_model.weights)
        < np.count_nonzero(language_model.weights) / 2
    )


def test_ngrams_do_not_cross_word_or_text_boundaries():
    counts, has_letter = count_ngrams([b"Ab, ab", None, b"a"])
    # First text: a, b, _a, ab, b_, _ab and ab_ twice each. Second: no n-grams. Third: a, _a, a_ and _a_.
    assert (counts.offsets.tolist(), counts.values.tolist()) == (
        [0, 7, 7, 11],
        [2] * 7 + [1] * 4,
    )
    assert has_letter.tolist() == [True, False, True]


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(14)
    logits = rng.normal(size=(5000, 3)) * 2
    labels = (logits + rng.gumbel(size=logits.shape)).argmax(axis=1)
    assert fit_temperature(4 * logits, labels) == pytest.approx(4, rel=0.1)


def test_detects_toxic_words_at_any_position_in_held_out_texts(spark):
    rng, rows, labels = random.Random(15), [], []
    for doc_id, text, lang in generate_labeled_documents(rng, 1500):
        words = text.split()
        if is_toxic := rng.random() < 0.3:
            words.insert(
                rng.randrange(len(words)),
                rng.choice(["blorgish,", "Snarf", "snarf!", "blorging"]),
            )
        rows.append((doc_id, " ".join(words), lang))
        labels.append((doc_id, int(is_toxic)))
    edge_case_labels = [labels[0], (None, 1), (5, None), (9999, 1)]
    labels_df = make_df(
        spark, "doc_id bigint, toxic int", labels[:1200] + edge_case_labels
    )
    model = fit_toxicity_model(documents(spark, rows), labels_df)
    assert set(model.thresholds) == set(SYLLABLES)

    toxic_suffix_row = (
        2000,
        " ".join(generate_words(rng, "aa", 50_000)) + " blorged snarf",
        "new",
    )
    scored_df = score_toxicity(
        documents(
            spark,
            [*rows[1200:], toxic_suffix_row, (2001, None), (2002, ""), (None, "kari")],
        ),
        model,
    )
    actual = collect_sorted_rows(
        scored_df.selectExpr("doc_id", "int(flagged)", "score")
    )
    assert [row[:2] for row in actual] == [
        (None, 0),
        *labels[1200:],
        (2000, 1),
        (2001, 0),
        (2002, 0),
    ]
    assert actual[-1][2] == actual[-2][2]


def test_uses_every_labeled_text_for_training_or_calibration_with_small_max_rows(spark):
    rng, rows, labels = random.Random(17), [], []
    unique_words = ["".join(rng.choices("bcdfghjpqvwxz", k=9)) for _ in range(900)]
    for doc_id, word in enumerate(unique_words):
        is_toxic = doc_id % 4 == 0
        rows.append(
            (
                doc_id,
                " ".join([word, *generate_words(rng, "aa", 12), *["snarf"] * is_toxic]),
                word,
            )
        )
        labels.append((doc_id, int(is_toxic)))
    labels_df = make_df(spark, "doc_id bigint, toxic int", labels[:800])
    model = fit_toxicity_model(documents(spark, rows), labels_df, max_rows=70)

    # Each text has a unique word and language. Training embeds the word; calibration adds a threshold for the language.
    trained_words = {
        word
        for word in unique_words
        if model.network.table[
            text_cnn.text_to_embedding_indices(word.encode())[:, 0], 1
        ].all()
    }
    assert sorted([*trained_words, *model.thresholds]) == sorted(unique_words[:800])
    assert model.base_rate == 200.5 / 802
    assert [
        (doc_id, int(model.score(text.encode()) >= 0.5))
        for doc_id, text, _ in rows[800:]
    ] == labels[800:]


@pytest.mark.parametrize("labels", [[], [(3, 0)]], ids=["no labels", "one label"])
def test_flags_nothing_when_trained_without_toxic_labels(spark, labels):
    docs_df = documents(spark, enumerate(EDGE_CASE_TEXTS))
    model = fit_toxicity_model(
        docs_df, make_df(spark, "doc_id bigint, toxic int", labels)
    )
    assert score_toxicity(docs_df, model).filter(
        "score > 0 AND NOT flagged"
    ).count() == len(EDGE_CASE_TEXTS)
    assert score_toxicity(documents(spark, []), model).count() == 0


def test_threshold_is_tuned_only_with_enough_samples():
    scores = np.array([0.02] * 10 + [0.2] * 10)
    labels = np.repeat([0, 1], 10)
    assert 0.02 < find_best_threshold(scores, labels, np.ones(20), fallback=0.5) <= 0.2
    assert (
        find_best_threshold(scores[:12], labels[:12], np.ones(12), fallback=0.5) == 0.5
    )


def test_wide_filters_learn_word_order():
    rng = random.Random(16)
    labels = np.arange(400) % 2
    phrases = [
        generate_words(rng, "aa", 3)
        + (["you", "donkey"] if label else ["donkey", "you"])
        + ["la"]
        for label in labels
    ]
    texts = [
        text_cnn.text_to_embedding_indices(" ".join(words).encode())
        for words in phrases
    ]
    network = text_cnn.train(texts[:300], labels[:300], batches=1500)
    assert (
        np.mean(
            [
                (network.logit(text) > 0) == label
                for text, label in zip(texts[300:], labels[300:])
            ]
        )
        > 0.95
    )
