"""Tests for exact deduplication against a Python reference that groups by normalised text."""

import re
from collections import defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from shopstrata.llm import exact_dedup
from shopstrata.llm.exact_dedup import (
    drop_exact_duplicates,
    find_exact_duplicates,
    find_heavy_hitters,
)
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents, generate_text
from tests.support import assert_rows

ROWS = [
    *EDGE_CASE_ROWS,
    *((100 + n, "hot" + " \t\n"[n % 3] * (1 + n % 2) + "text") for n in range(40)),
    *enumerate(["a b", "a  b", " a b", "a b ", "A b", "a b", generate_text("no id")]),
    *((200 + n, generate_text(n % 25)) for n in range(40)),
]


def expected_groups():
    ids_by_digest = defaultdict(list)
    for doc_id, text, *_ in ROWS:
        normalised_text = re.sub("[ \t-\r]+", " ", text or "")
        ids_by_digest[sha256(normalised_text.encode()).hexdigest()].append(doc_id)
    return {
        digest: (min(set(ids) - {None}), ids) for digest, ids in ids_by_digest.items()
    }


@pytest.mark.parametrize("counters", [3, 1024])
def test_assigns_duplicate_groups_regardless_of_which_digests_are_broadcast(
    spark, counters
):
    assert_rows(
        find_exact_duplicates(make_documents(spark, *ROWS), counters),
        *(
            (doc_id, canonical_id, len(ids), doc_id == canonical_id, digest)
            for digest, (canonical_id, ids) in expected_groups().items()
            for doc_id in ids
        ),
    )


def test_keeps_one_complete_row_per_duplicate_group(spark):
    docs_df = make_documents(spark, *ROWS)
    canonical_ids = {canonical_id for canonical_id, _ in expected_groups().values()}
    expected = {row for row in docs_df.collect() if row.doc_id in canonical_ids}
    assert_rows(drop_exact_duplicates(docs_df, counters=3), *expected)


def test_merged_summaries_retain_heavy_hitters_within_size_limit(spark, monkeypatch):
    monkeypatch.setattr(exact_dedup, "ROWS_PER_SUMMARY", 50)
    monkeypatch.setattr(exact_dedup, "MERGED_SUMMARIES", 4)
    # One heavy hitter is evenly distributed; the other is concentrated in a single ID range.
    value_expr = F.expr(
        "CASE WHEN id % 4 = 0 THEN -1 WHEN id < 300 THEN -2 ELSE id % 97 END"
    )
    heavy_hitters = find_heavy_hitters(
        spark.range(1000).select(value_expr.alias("value")), "value", 4
    ).collect()
    assert len(heavy_hitters) <= 4
    assert {-1, -2} <= {row.value for row in heavy_hitters}


def test_empty_input_has_no_duplicate_groups(spark):
    assert_rows(find_exact_duplicates(make_documents(spark)))
