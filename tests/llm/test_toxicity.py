"""Test the toxicity classifier on synthetic texts with made-up insults."""

import pytest

from shopstrata.llm import toxicity
from shopstrata.llm.toxicity import ToxicityModel
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_by_id,
    make_documents,
    generate_text,
)
from tests.support import assert_rows, frame

INSULTS = ("blorf", "snürk")
LABELS = "doc_id bigint, toxic int"


@pytest.fixture(scope="module")
def model(spark):
    rows = [(n, f"{generate_text(n)} {INSULTS[n % 2] * (n < 40)}") for n in range(240)]
    labels = [
        *((n, int(n < 40)) for n in range(240)),
        (-6, 0),
        (-1, 0),
        (-2, None),
        (None, 1),
    ]
    return ToxicityModel.train(
        make_documents(spark, *rows, *EDGE_CASE_ROWS), frame(spark, LABELS, *labels)
    )


def test_detects_insults_case_insensitively_and_at_end_of_long_text(spark, model):
    texts = ["BLORF!!", "you snürks", f"{generate_text('long', 100_000)} blorf"]
    scores = model.score(make_documents(spark, *enumerate(texts))).collect()
    assert all(row.score >= 0.7 for row in scores)


def test_non_toxic_edge_case_rows_get_low_scores(spark, model):
    scores = model.score(make_documents(spark, *EDGE_CASE_ROWS)).collect()
    assert len(scores) == len(EDGE_CASE_ROWS)
    assert all(0 <= row.score < 0.3 for row in scores)


def test_ngrams_do_not_cross_document_boundaries(spark, model):
    rows = [(1, "xb"), (2, "lo"), (3, "rfx"), (4, "")]
    scores = collect_by_id(
        model.score(frame(spark, "doc_id bigint, text string", *rows).coalesce(1))
    )
    assert len({row.score for row in scores.values()}) == 1


def test_duplicated_toxic_text_does_not_dominate_feature_selection(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "FEATURES", 100)
    toxic_text = generate_text("rant", 200, "qu zy wx vj gh")
    texts = [f"{generate_text(n)} {'blorf' * (n < 20)}" for n in range(200)]
    texts += [f"{toxic_text} {n}" for n in range(100)]
    labels_df = frame(spark, LABELS, *((n, int(not 20 <= n < 200)) for n in range(300)))
    trained_model = ToxicityModel.train(
        make_documents(spark, *enumerate(texts)), labels_df
    )
    assert trained_model.score(make_documents(spark, (1, "blorf"))).first().score >= 0.7


def test_model_without_training_data_returns_neutral_score(spark):
    untrained_model = ToxicityModel.train(make_documents(spark), frame(spark, LABELS))
    assert_rows(untrained_model.score(make_documents(spark, (1, "blorf"))), (1, 0.5))
    assert_rows(untrained_model.score(make_documents(spark)))
