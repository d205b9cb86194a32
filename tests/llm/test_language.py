"""Tests for GRU gradients and for language identification on synthetic languages."""

import numpy as np
import pytest

from shopstrata.llm.gru import PADDING, ByteGru
from shopstrata.llm.language import LanguageModel
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_by_id,
    make_documents,
    generate_text,
)
from tests.support import assert_rows

# The first two languages have the same letter frequencies and differ only in letter order.
SYLLABLES = {"on": "abc def", "back": "cba fed", "far": "日 本 語"}


@pytest.fixture(scope="module")
def model(spark):
    languages = ["on"] * 200 + ["back"] * 20 + ["far"] * 20
    rows = [
        (n, generate_text(n, 30, SYLLABLES[lang]), lang)
        for n, lang in enumerate(languages)
    ]
    invalid_rows = [(-1, "abc", None), (-2, None, "none"), (-3, "123", "digits")]
    return LanguageModel.train(
        make_documents(spark, *rows, *invalid_rows), training_rows=90, steps=60
    )


def test_backpropagation_agrees_with_finite_differences():
    def compute_loss():
        label_probs = network.probabilities(windows)[:, labels, np.arange(3)]
        return -np.log(label_probs[windows.T != PADDING]).mean()

    rng = np.random.default_rng(0)
    network = ByteGru(
        *(5 * weights.astype(np.float64) for weights in ByteGru.random(3, 4, rng))
    )
    windows = rng.integers(0, 5, (3, 7), np.uint8)
    labels = np.array([2, 0, 1])
    windows[0, 4:] = PADDING
    for parameter, gradient in zip(
        network, network.gradients(windows, labels), strict=True
    ):
        perturbation = rng.normal(0, 1e-7, parameter.shape)
        loss_before = compute_loss()
        parameter += perturbation
        assert compute_loss() - loss_before == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-3
        )


def test_classifies_unseen_texts_by_byte_sequence(spark, model):
    languages = [*SYLLABLES] * 10
    rows = [
        (n, generate_text(-n, 8, SYLLABLES[lang]), "wrong")
        for n, lang in enumerate(languages)
    ]
    predictions_df = model.identify(make_documents(spark, *rows))
    assert_rows(predictions_df.select("doc_id", "lang_pred"), *enumerate(languages))


def test_prediction_uses_full_text_not_just_prefix(spark, model):
    text = f"{generate_text(1, 3000, SYLLABLES['on'])} {generate_text(2, 7000, SYLLABLES['back'])}"
    prediction = model.identify(make_documents(spark, (1, text))).first()
    assert (prediction.lang_pred, prediction.score) == (
        "back",
        pytest.approx(0.7, abs=0.08),
    )


def test_only_texts_without_letters_are_undetermined(spark, model):
    predictions = collect_by_id(
        model.identify(make_documents(spark, *EDGE_CASE_ROWS, (1, "12 + ³")))
    )
    assert {
        doc_id for doc_id, row in predictions.items() if row.lang_pred not in SYLLABLES
    } == {-1, -2, -3, 1}
    assert predictions[1][1:] == ("und", 0)
    assert all(0 <= row.score <= 1 for row in predictions.values())


def test_predicts_undetermined_without_training_data(spark):
    untrained_model = LanguageModel.train(make_documents(spark))
    assert_rows(
        untrained_model.identify(make_documents(spark, (1, "abc"))).select("lang_pred"),
        ("und",),
    )
    assert_rows(untrained_model.identify(make_documents(spark)))
