"""Tests for Sainte-Lague apportionment and data mixing.

Apportionment is checked against a seat-by-seat reference, and mixes against hand-computed targets.
"""

from collections import Counter
from fractions import Fraction
from random import Random

import pytest

from shopstrata.llm.apportionment import allocate_sainte_lague
from shopstrata.llm.mixing import mix_documents, plan_mix
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents, generate_text
from tests.support import assert_rows, frame

# Word counts by source: 3,400 in total, ten per document. The weights are 5, 2, 1 and 5, in order.
SIZES = {"B": 100, "a": 300, "é": 2000, None: 1000}
SOURCES = [source for source, size in SIZES.items() for _ in range(size // 10)]
ROWS = [(n, generate_text(n, 10), "en", source) for n, source in enumerate(SOURCES)]


def test_sainte_lague_allocates_seats_by_highest_quotient(spark):
    rng, parties, expected = Random(1), [], []
    for election in range(60):
        votes = [1, *rng.choices([0, 1, 3, 3, 10, 500], k=rng.randrange(9))]
        seats, allocations = rng.choice([0, 1, 2, 7, 300]), [0] * len(votes)
        for _ in range(seats):
            allocations[
                max(
                    range(len(votes)),
                    key=lambda p: Fraction(votes[p], 2 * allocations[p] + 1),
                )
            ] += 1
        parties += [
            (election, party, count, seats) for party, count in enumerate(votes)
        ]
        expected += [(election, *party_quota) for party_quota in enumerate(allocations)]
    votes_df = frame(
        spark, "election int, party int, votes bigint, seats bigint", *parties
    )
    quotas_df = allocate_sainte_lague(votes_df, ["election"], "party", "votes", "seats")
    assert_rows(quotas_df.select("election", "party", "quota"), *expected)


@pytest.mark.parametrize(
    ("weights", "share", "targets"),
    [
        ((5, 2, 1), 1, [300, 775, 387.5, 1937.5]),
        ((5, 2, 1), 1.5, [300, 900, 900, 3000]),
        ((1,), 4, [300, 900, 6000, 3000]),
        ({"é": 3, None: 1}, 0.5, [0, 0, 1275, 425]),
    ],
)
def test_each_source_meets_target_within_tolerance(spark, weights, share, targets):
    plan = plan_mix(make_documents(spark, *ROWS), weights, share).collect()
    assert len(plan) == len(ROWS)
    for (source, size), target in zip(SIZES.items(), targets, strict=True):
        source_rows = [row for row in plan if row.source == source]
        assert {(row.source_size, round(row.target, 6)) for row in source_rows} == {
            (size, target)
        }
        assert sum(row.taken for row in source_rows) == pytest.approx(target, abs=0.5)
        assert all(0 <= row.taken <= 3 * row.size for row in source_rows)


@pytest.mark.parametrize("share", [1, 3])
def test_small_sources_meet_targets_with_skewed_source_sizes(spark, share):
    small_sources = {
        "word": [1],
        "even": [100] * 4,
        "uneven": [1, 2, 3, 5, 8, 13, 21, 34, 55, 89],
    }
    sizes = [
        (source, size)
        for source, doc_sizes in small_sources.items()
        for size in doc_sizes
    ]
    sizes += [("large", 2**17)] * 64
    rows = [(n, "a " * size, "en", source) for n, (source, size) in enumerate(sizes)]
    plan = plan_mix(make_documents(spark, *rows), (1,), share).collect()
    assert {row.taken / row.size for row in plan if row.source in small_sources} == {3}
    assert sum(row.taken for row in plan) == share * sum(size for _, size in sizes)


def test_sampling_depends_on_seed_not_partitioning(spark):
    docs_df = make_documents(spark, *ROWS)
    baseline = plan_mix(docs_df, (5, 2, 1)).collect()
    assert_rows(plan_mix(docs_df.repartition(7), (5, 2, 1)), *baseline)
    assert set(plan_mix(docs_df, (5, 2, 1), seed=1).collect()) != set(baseline)


def test_mixed_documents_are_unmodified_and_match_planned_copy_counts(spark):
    docs_df = make_documents(spark, *ROWS, *EDGE_CASE_ROWS[:7], EDGE_CASE_ROWS[-1])
    copies_by_id = {
        row.doc_id: row.copies for row in plan_mix(docs_df, (5, 2, 1)).collect()
    }
    expected = Counter({row: copies_by_id[row.doc_id] for row in docs_df.collect()})
    assert_rows(mix_documents(docs_df, (5, 2, 1)), *expected.elements())


def test_blank_documents_contribute_no_words_and_duplicates_count_separately(spark):
    plan_df = plan_mix(
        make_documents(spark, *EDGE_CASE_ROWS[:3], *EDGE_CASE_ROWS[7:9]), (1,)
    )
    expected_blank_rows = [(doc_id, 0, 0) for doc_id in (-1, -2, -3)]
    assert_rows(
        plan_df.select("doc_id", "size", "taken"),
        *expected_blank_rows,
        *[(-8, 60, 60)] * 2
    )
    blank_plan_df = plan_mix(make_documents(spark, *EDGE_CASE_ROWS[:3]), (1,))
    assert_rows(blank_plan_df.select("doc_id", "target", "taken"), *expected_blank_rows)
