"""Tests for the bounded filtering and sampling helpers that the operators rely on."""

import pytest
from pyspark.sql import functions as F

from shopstrata.llm import corpus
from tests.llm.corpus import make_documents
from tests.support import assert_rows, frame


@pytest.mark.parametrize(
    "bitmap_rows", [1, corpus.BITMAP_ROWS], ids=["crowded", "roomy"]
)
def test_id_filters_are_exact_regardless_of_bitmap_saturation(
    spark, monkeypatch, bitmap_rows
):
    monkeypatch.setattr(corpus, "BITMAP_ROWS", bitmap_rows)
    selected_ids = [None, *range(0, 300, 3)]
    other_ids = [n for n in range(300) if n % 3]
    docs_df = make_documents(
        spark, *((doc_id, "text") for doc_id in selected_ids + other_ids)
    )
    ids_df = frame(spark, "doc_id bigint", *zip([*selected_ids, *selected_ids, -1]))
    assert_rows(
        corpus.filter_by_ids(docs_df, ids_df).select("doc_id"), *zip(selected_ids)
    )
    assert_rows(corpus.exclude_ids(docs_df, ids_df).select("doc_id"), *zip(other_ids))


def test_bounded_sample_reaches_limit_and_is_independent_of_partitioning(spark):
    baseline = corpus.bounded_sample(
        spark.range(5000, numPartitions=2), "id", 40
    ).collect()
    assert len(baseline) == 40
    assert_rows(
        corpus.bounded_sample(spark.range(5000, numPartitions=7), "id", 40), *baseline
    )


def test_select_most_frequent_respects_limit_with_ties(spark):
    counts_df = spark.range(100).select(
        F.expr("IF(id < 3, 1000 + id, 5)").alias("count")
    )
    assert_rows(
        corpus.select_most_frequent(counts_df, "count", 50), (1000,), (1001,), (1002,)
    )
    assert corpus.select_most_frequent(counts_df, "count", 100).count() == 100
