"""Tests for the positive-unlabelled toxicity classifier. The "toxic" words are synthetic."""

from random import Random

import numpy as np
import pytest

from tallyhouse.frames import create_literal_df
from tallyhouse.llm import toxicity
from tallyhouse.llm.words import Words
from tests.llm import plain
from tests.support import assert_rows_equal, collect_tuples

STEMS = ("grumb", "Snarl", "zörk")
ENDINGS = ("", "s", "ing", "ed", "ish")
LABEL_SCHEMA = "doc_id long, toxic int"


def text(rng: Random, is_toxic: bool) -> str:
    toxic_words = [rng.choice(STEMS) + rng.choice(ENDINGS) for _ in range(2 * is_toxic)]
    return ", ".join(
        [plain.generate_text(rng, rng.randint(5, 80), vocabulary=800), *toxic_words]
    )


@pytest.fixture(scope="module")
def corpus(spark):
    """Build a corpus in which every fifth document is toxic."""
    rng = Random(0)
    rows = [(doc_id, text(rng, doc_id % 5 == 0)) for doc_id in range(2000)]
    return plain.documents(
        spark,
        [*rows, *rows[:20], (None, "no id"), *enumerate(plain.EDGE_CASE_TEXTS, 3000)],
    )


@pytest.fixture(scope="module")
def model(spark, corpus):
    """Train a model with only a quarter of the toxic documents labelled, leaving most positives unlabelled."""
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(500)] + [
        (0, 1),
        (None, 0),
        (600, None),
        (9999, 0),
    ]
    return toxicity.train_from_labels(
        corpus,
        plain.with_conflicting_columns(create_literal_df(spark, labels, LABEL_SCHEMA)),
    )


def test_generalizes_to_unseen_texts_and_inflections(model):
    rng = Random(1)
    assert (
        model.scores(
            [text(rng, True) for _ in range(200)] + ["GRUMBLERS, snarlier zörkest"]
        ).min()
        > 0.5
    )
    assert (
        model.scores([text(rng, False) for _ in range(800)]).max() < toxicity.THRESHOLD
    )


def test_max_examples_limits_training_but_not_scoring(spark, corpus):
    positives_df = create_literal_df(
        spark, [(doc_id,) for doc_id in range(0, 1000, 5)], "doc_id long"
    )
    sampled_model = toxicity.train(corpus, positives_df, prior=0.2, max_examples=150)
    scores = collect_tuples(toxicity.score(corpus, sampled_model).dropna())
    is_correct = [(doc_id % 5 == 0) == (score > 0.5) for doc_id, score in scores]
    assert len(is_correct) == corpus.count() - 1 and np.mean(is_correct) > 0.97


def test_repeated_insult_outranks_rare_words_shared_by_long_toxic_texts(spark):
    rng = Random(3)
    jargon = " ".join(f"{number}x" for number in range(100, 200))
    rows = [
        (doc_id, plain.generate_text(rng, 40, vocabulary=50)) for doc_id in range(100)
    ]
    rows += [
        (doc_id, f"{plain.generate_text(rng, 40, vocabulary=50)} grumb grumb grumb")
        for doc_id in (100, 101)
    ]
    rows += [
        (doc_id, f"{plain.generate_text(rng, 3000, vocabulary=50)} {jargon}")
        for doc_id in (102, 103, 104)
    ]
    positives_df = create_literal_df(
        spark, [(doc_id,) for doc_id in range(100, 105)], "doc_id long"
    )
    model = toxicity.train(
        plain.documents(spark, rows), positives_df, prior=5 / len(rows), max_cues=4
    )
    insult_score, jargon_score = model.scores(["grumb grumb grumb", jargon])
    assert jargon_score < toxicity.THRESHOLD < insult_score


def test_edge_case_rows_are_scored_and_retained_with_all_columns(spark, model):
    rows = [
        *enumerate(plain.EDGE_CASE_TEXTS),
        (None, "fine"),
        (3, "one"),
        (20, plain.generate_text(Random(2), 200_000, 800)),
    ]
    docs_df = plain.documents(
        spark,
        [*rows, (None, "grumb snarl"), (21, "fine " * 5000 + "grumb snarl zörk " * 9)],
    )
    assert all(
        0 <= score <= 1 for _, score in collect_tuples(toxicity.score(docs_df, model))
    )
    assert_rows_equal(toxicity.drop_toxic(docs_df, model), plain.documents(spark, rows))


@pytest.mark.parametrize("labels", [[], [(1, 0)], [(12345, 1)]])
def test_scores_are_zero_without_positive_examples(spark, labels):
    docs_df = plain.documents(spark, [(1, "grumb"), (2, None)])
    untrained_model = toxicity.train_from_labels(
        docs_df, create_literal_df(spark, labels, LABEL_SCHEMA)
    )
    assert_rows_equal(toxicity.score(docs_df, untrained_model), [(1, 0.0), (2, 0.0)])


def test_risk_gradient_matches_finite_differences_with_non_negative_correction():
    positive_weights = np.array([0.25, 0.25, 0, 0])
    unlabelled_weights = np.array([0, 0, 0.5, 0.5])

    def numerical_gradient(risk_fn, margins):
        return [
            (risk_fn(margins + step) - risk_fn(margins - step)) / 2e-6
            for step in 1e-6 * np.eye(4)
        ]

    def negative_class_risk(margins):
        return (unlabelled_weights - positive_weights) @ (1 / (1 + np.exp(-margins)))

    normal_margins = np.array([0.5, -1, 2, 0])
    overfit_margins = np.array([3.0, 3, -3, -3])
    total_gradient = numerical_gradient(
        lambda margins: negative_class_risk(margins)
        + positive_weights @ (1 / (1 + np.exp(margins))),
        normal_margins,
    )
    assert (
        negative_class_risk(overfit_margins) < 0 < negative_class_risk(normal_margins)
    )
    assert np.allclose(
        toxicity.risk_gradient(normal_margins, positive_weights, unlabelled_weights),
        total_gradient,
    )
    assert np.allclose(
        -toxicity.risk_gradient(overfit_margins, positive_weights, unlabelled_weights),
        numerical_gradient(negative_class_risk, overfit_margins),
    )


def test_word_hashes_ignore_case_punctuation_and_position():
    words = Words.of(["Über—all,über", "", " 日本 ÜBERall"])
    hashes = words.hashes().tolist()
    assert words.bounds.tolist() == [0, 3, 3, 6]
    assert (
        hashes[0] == hashes[2] == words.hashes(np.array([5]), length=4)[0]
        and len(set(hashes)) == 5
    )
