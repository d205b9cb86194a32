"""Test the PII regex patterns, CRF and tagger. All addresses and numbers are synthetic."""

import re
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shopstrata.llm.crf import Crf
from shopstrata.llm.pii import SPANS_TYPE, PiiTagger, format_spans
from shopstrata.llm.pii_examples import generate_synthetic_examples
from shopstrata.llm.pii_patterns import pattern_spans, has_valid_digits
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_by_id,
    make_documents,
    generate_text,
)
from tests.support import assert_rows, frame

PLAIN_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
PARTS = [
    *"a_@.+- (0𠮷",
    "@b.c",
    "255.",
    "256.",
    "1.2.",
    "007",
    "4111111111111111",
    "+1 555",
]


@pytest.fixture(scope="module")
def tagger(spark):
    rows = [
        (n, f"{generate_text(n, 9).capitalize()}, {generate_text(-n, 5)}. ")
        for n in range(200)
    ]
    return PiiTagger.train(
        generate_synthetic_examples(make_documents(spark, *rows, *EDGE_CASE_ROWS))
    )


@settings(deadline=None, database=None, max_examples=600)
@given(st.lists(st.sampled_from(PARTS), min_size=8).map("".join))
def test_linear_search_matches_reference_regexes(text):
    assert pattern_spans(text) == [
        (kind, *match.span())
        for kind, pattern in PLAIN_PATTERNS.items()
        for match in re.finditer(pattern, text)
        if has_valid_digits(kind, match[0])
    ]


@pytest.mark.parametrize(
    ("kind", "good", "bad"),
    [
        ("ip", "0255.0.10.99", "1.256.1.1"),
        ("ip", "0" * 5000 + ".1.1.1", "1" * 5000 + ".1.1.1"),
        ("card", "4111-1111 1111 1111", "4111111111111112"),
        ("card", "0" * 13, "0" * 12),
        ("card", "0" * 19, "0" * 20),
        ("phone", "+1 (555) 01-000", "+1 (555) 01-00"),
        ("phone", "+" + "1" * 15, "+" + "1" * 16),
    ],
)
def test_digit_validation_accepts_only_valid_matches(kind, good, bad):
    assert has_valid_digits(kind, good)
    assert not has_valid_digits(kind, bad)


def test_crf_decoding_and_gradients_match_brute_force():
    def score_paths():
        prev_tags = np.where(is_start, 0, np.roll(paths, 1, axis=1))
        emission_scores = crf.emissions[features].sum(axis=0)[np.arange(7), paths]
        return (emission_scores + crf.transitions[prev_tags, paths]).sum(axis=1)

    def compute_loss():
        return np.logaddexp.reduce(score_paths()) - score_paths()[1000]

    rng = np.random.default_rng(1)
    paths = np.array(list(product(range(3), repeat=7)))
    crf = Crf(rng.normal(size=(9, 3)), rng.normal(0, 2, (3, 3)))
    features = rng.integers(0, 9, (2, 7))
    is_start = np.array([1, 0, 1, 1, 0, 0, 0], bool)
    assert (
        crf.decode(features, is_start).tolist()
        == paths[score_paths().argmax()].tolist()
    )
    gradients = crf.gradients(features, is_start, paths[1000])
    for parameter, gradient in zip(crf, gradients, strict=True):
        delta = rng.normal(0, 1e-7, parameter.shape)
        prev_loss = compute_loss()
        parameter += delta
        assert compute_loss() - prev_loss == pytest.approx(
            (gradient * delta).sum(), rel=1e-3
        )


def test_tagger_detects_alternate_formats_and_ignores_non_pii(spark, tagger):
    expected_kinds = {
        "someone [at] example [dot] org": "email",
        "(202) 555-0143": "phone",
        "202-555-0178": "phone",
        "192[.]0[.]2[.]44": "ip",
        "4111.1111.1111.1111": "card",
        **dict.fromkeys(["4111111111111112", "300.1.1.1", "2026-06-19 10:30:00"]),
        **dict.fromkeys(["v2.4.1", "1,200"]),
    }
    texts = [
        f"𠮷 {generate_text(value, 5)} {value} {generate_text(0, 3)}."
        for value in expected_kinds
    ]
    results = collect_by_id(tagger.find(make_documents(spark, *enumerate(texts))))
    for n, (value, kind) in enumerate(expected_kinds.items()):
        assert not results[n].pattern_spans
        spans = [
            (span.kind, texts[n][span.start : span.end]) for span in results[n].spans
        ]
        assert spans == ([(kind, value)] if kind else [])


def test_long_text_has_correct_offsets_and_edge_cases_have_no_spans(spark, tagger):
    text = "é " * 400_000 + "call (202) 555-0143 or +1 202 555 0100 or a@example.org"
    spans_df = tagger.find(make_documents(spark, (1, text), *EDGE_CASE_ROWS))
    assert_rows(
        spans_df.select("doc_id", format_spans("spans")),
        (1, "email:800042:800055,phone:800005:800019,phone:800023:800038"),
        *((row[0], "") for row in EDGE_CASE_ROWS),
    )


def test_tagger_learns_custom_entity_type_from_labelled_data(spark):
    rows = [
        (f"id AB-{100 + n} {generate_text(n, 4)}", [("badge", 3, 9)]) for n in range(20)
    ]
    labelled_df = frame(
        spark, f"text string, spans {SPANS_TYPE}", *rows, ("plain 12", None), (None, [])
    )
    assert PiiTagger.train(labelled_df).tag(["see XY-987 too", ""]) == [
        [("badge", 4, 10)],
        [],
    ]


def test_empty_input_returns_no_spans(spark):
    assert_rows(
        PiiTagger.train(generate_synthetic_examples(make_documents(spark))).find(
            make_documents(spark)
        )
    )
