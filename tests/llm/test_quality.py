"""Test the quality filter, and check its Kneser-Ney model against a reference implementation."""

import math
from collections import Counter, defaultdict
from functools import cache

import pytest
from pyspark.sql import functions as F

from shopstrata.llm.kneser_ney import KneserNey, estimate_discounts
from shopstrata.llm.quality import score_quality
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_by_id,
    make_documents,
    generate_text,
)
from tests.support import frame

ORDER = 4
SYLLABLES = "ta ne ri so lu mi ka do pe x q é zz y w v j 1 2 3 4 5 6 7"
REFERENCE_TEXTS = [generate_text(n, 40, SYLLABLES) for n in range(8)]


def extract_ngrams(text):
    symbols = ["start"] * (ORDER - 1) + list(text.encode()) + ["end"]
    return list(zip(*(symbols[shift:] for shift in range(ORDER)), strict=False))


def make_reference_perplexity():
    counts = {
        ORDER: Counter(
            ngram for text in REFERENCE_TEXTS for ngram in extract_ngrams(text)
        )
    }
    for n in range(ORDER - 1, 0, -1):
        counts[n] = Counter(ngram[1:] for ngram in counts[n + 1])
    counts_by_context = defaultdict(list)
    discounts = {}
    for n, ngram_counts in counts.items():
        counts_of_counts = Counter(ngram_counts.values())
        discounts[n] = [
            0,
            *estimate_discounts([counts_of_counts[freq] for freq in (1, 2, 3, 4)]),
        ]
        for ngram, count in ngram_counts.items():
            counts_by_context[ngram[:-1]].append(count)

    @cache
    def probability(ngram):
        if not ngram:
            return 1 / 256
        backoff_prob = probability(ngram[1:])
        context_counts = counts_by_context[ngram[:-1]]
        order_discounts = discounts[len(ngram)]
        ngram_count = counts[len(ngram)][ngram]
        backoff_mass = sum(order_discounts[min(count, 3)] for count in context_counts)
        return (
            (
                ngram_count
                - order_discounts[min(ngram_count, 3)]
                + backoff_mass * backoff_prob
            )
            / sum(context_counts)
            if context_counts
            else backoff_prob
        )

    def perplexity(text):
        neg_log_probs = [
            -math.log(probability(ngram)) for ngram in extract_ngrams(text)
        ]
        return math.exp(sum(neg_log_probs) / len(neg_log_probs))

    return perplexity


@pytest.fixture(scope="module")
def model(spark):
    return KneserNey.train(make_documents(spark, *enumerate(REFERENCE_TEXTS)), ORDER)


def test_estimates_discounts_from_counts_of_counts():
    assert estimate_discounts([40, 20, 10, 5]) == [0.5, 1.25, 2.0]


def test_next_byte_probabilities_sum_to_one(spark, model):
    contexts = [
        int.from_bytes(b"\x01" + context) for context in (b" ta", b"?ta", b"???")
    ]
    ngrams_df = spark.range(256).withColumn("before", F.explode(F.lit(contexts)))
    probabilities_df = model.probabilities(
        ngrams_df.withColumn("gram", F.expr("before * 256L + id"))
    )
    sums = [
        row[1]
        for row in probabilities_df.groupBy("before").sum("probability").collect()
    ]
    assert sums == pytest.approx([1, 1, 1])


@pytest.mark.parametrize("broadcast_grams", [0, 300])
def test_perplexities_match_reference_regardless_of_broadcast_size(
    spark, model, broadcast_grams
):
    # One text has more positions than are processed in a single chunk.
    rows = [
        *EDGE_CASE_ROWS,
        *enumerate([REFERENCE_TEXTS[0], generate_text("new"), "tane riso " * 220_000]),
    ]
    results = collect_by_id(
        model.perplexities(make_documents(spark, *rows), broadcast_grams)
    )
    reference_perplexity = make_reference_perplexity()
    expected = {doc_id: reference_perplexity(text) for doc_id, text, *_ in rows if text}
    assert results.pop(-1).perplexity is results.pop(-2).perplexity is None
    assert {n: row.perplexity for n, row in results.items()} == pytest.approx(
        expected, rel=1e-5
    )


def test_drops_junk_using_per_language_thresholds(spark):
    clean_rows = [(n, generate_text(n), "en") for n in range(40)]
    duplicate_rows = [(100 + n, generate_text(0), "en") for n in range(60)]
    unknown_lang_rows = [
        (200 + n, generate_text(n, 60, "qu zy wx vj"), None) for n in range(9)
    ]
    junk_rows = [
        (300, generate_text(300).upper(), "en"),
        (301, unknown_lang_rows[0][1], "en"),
        (302, ""),
        (303, None),
    ]
    trusted_df = frame(
        spark, "doc_id bigint", *zip([*range(25), *range(100, 160), None, 999])
    )
    scores = collect_by_id(
        score_quality(
            make_documents(
                spark, *clean_rows, *duplicate_rows, *unknown_lang_rows, *junk_rows
            ),
            trusted_df,
        )
    )
    assert {doc_id for doc_id, row in scores.items() if not row.kept} == {
        300,
        301,
        302,
        303,
    }
    assert len(scores) == 113


def test_drops_duplicate_and_near_duplicate_junk_that_dominates_a_language(spark):
    # The junk is synthetic: text that is uppercased either entirely or only at the end.
    junk_text = generate_text("junk", 200).upper()
    junk_duplicates = [*[junk_text] * 50, *(f"{junk_text} {n}" for n in range(50))]
    languages = [
        ("well trusted", "ta ne ri so lu mi ka do pe", 30),
        ("known by heart", " ".join(a + b for a in "bcfghlmnprst" for b in "aeiou"), 8),
        ("one trusted text", "ab ec id of ug", 1),
        (None, "ta ne ri so lu mi", 0),
    ]
    rows, trusted_ids, clean_ids = [], [], set()
    for lang, syllables, num_trusted in languages:
        first_id = len(rows)
        texts = [generate_text(n, 200, syllables) for n in range(40)]
        partial_junk = f"{generate_text('milder', 100, syllables)} {generate_text('end', 30).upper()}"
        rows += [
            (n, text, lang)
            for n, text in enumerate([*texts, partial_junk, *junk_duplicates], first_id)
        ]
        trusted_ids += range(first_id, first_id + num_trusted)
        clean_ids.update(range(first_id, first_id + len(texts)))
    scores_df = score_quality(
        make_documents(spark, *rows), frame(spark, "doc_id bigint", *zip(trusted_ids))
    )
    assert {row.doc_id for row in scores_df.collect() if row.kept} == clean_ids


def test_untrusted_texts_do_not_affect_threshold_when_language_has_trusted_texts(spark):
    clean_rows = [(n, generate_text(n), "en") for n in range(40)]
    # The junk is synthetic and contains no duplicates or near-duplicates.
    junk_rows = [(n, generate_text(n).upper(), "en") for n in range(100, 200)]
    trusted_df = frame(spark, "doc_id bigint", *zip(range(25)))
    baseline_scores = collect_by_id(
        score_quality(make_documents(spark, *clean_rows), trusted_df)
    )
    scores_with_junk = collect_by_id(
        score_quality(make_documents(spark, *clean_rows, *junk_rows), trusted_df)
    )
    assert {
        doc_id: row for doc_id, row in scores_with_junk.items() if row.kept
    } == baseline_scores
