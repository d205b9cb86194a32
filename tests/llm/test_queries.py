"""Test the queries on sample data against reference SQL or ground-truth labels."""

import pytest
from pyspark.sql import functions as F

from shopstrata.llm import queries
from shopstrata.llm.corpus import read_table
from tests.support import assert_same_rows, run_reference_sql


def fraction_matching(df, condition):
    return df.agg(F.avg(F.expr(condition).cast("int"))).first()[0]


@pytest.mark.parametrize("name", ["nearest_vectors", "exact_dedup", "near_dedup"])
def test_query_matches_reference_sql(spark, sample_dir, name):
    assert_same_rows(
        getattr(queries, name)(spark, sample_dir).toArrow(),
        run_reference_sql(name, sample_dir),
    )


def test_toxicity_is_accurate_on_held_out_data(spark, sample_dir):
    scores_df = queries.toxicity(spark, sample_dir).filter("held_out")
    labelled_df = scores_df.join(read_table(spark, sample_dir, "labels"), "doc_id")
    assert fraction_matching(labelled_df.filter("toxic = 1"), "predicted = 1") > 0.7
    assert fraction_matching(labelled_df.filter("toxic = 0"), "predicted = 0") > 0.97


def test_language_id_is_accurate_on_held_out_data(spark, sample_dir):
    predictions_df = queries.language_id(spark, sample_dir).filter("held_out")
    labelled_df = predictions_df.join(
        read_table(spark, sample_dir, "documents"), "doc_id"
    )
    assert fraction_matching(labelled_df, "lang_pred = lang") > 0.98


def test_keeps_high_quality_and_drops_most_low_quality_documents(spark, sample_dir):
    scores_df = queries.quality(spark, sample_dir)
    labelled_df = scores_df.join(read_table(spark, sample_dir, "labels"), "doc_id")
    assert fraction_matching(labelled_df.filter("quality = 1"), "kept") > 0.99
    assert fraction_matching(labelled_df.filter("quality = 0"), "kept") < 0.2


def test_pii_is_reported_only_in_texts_with_digits_or_at_sign(spark, sample_dir):
    spans_df = queries.personal_data(spark, sample_dir).filter("spans != ''")
    flagged_df = spans_df.join(read_table(spark, sample_dir, "documents"), "doc_id")
    assert fraction_matching(flagged_df, "text RLIKE '[0-9@]'") == 1
    assert fraction_matching(flagged_df, "base_sha256 = sha2(spans, 256)") > 0.9


def test_token_counting_does_not_shuffle(spark, sample_dir, capsys):
    queries.token_counts(spark, sample_dir).explain()
    assert "Exchange" not in capsys.readouterr().out
