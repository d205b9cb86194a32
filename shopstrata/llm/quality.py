"""Quality filtering by perplexity under a language model trained on trusted text.

Low-quality text has a higher perplexity than the baseline for its language. The baseline comes from
quantiles over the language's trusted texts, so low-quality documents cannot skew it. The limit is
set a margin above the baseline, so that nothing is dropped from a clean corpus.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopstrata.llm.corpus import filter_by_ids, stored, select_clean_texts, exclude_ids
from shopstrata.llm.kneser_ney import KneserNey
from shopstrata.llm.near_dedup import find_near_duplicates
from shopstrata.operators.picks import get_earliest_by_key

# Histogram resolution for log perplexity. Quantiles are exact up to rounding to these bins.
BINS_PER_NAT = 1000


@dataclass(frozen=True)
class PerplexityThreshold:
    """Per-language perplexity limit, defined as `factor` times the higher of two quantiles.

    The first quantile is over the language's trusted texts. The model overfits when these are few,
    so the second is over a held-out half, scored by a model trained on the other half. If either
    half has fewer than `least_bytes`, the second falls back to a quantile over all texts in the
    language, counting each near-duplicate group once. Identical texts count once in every quantile.

    A text may exceed the limit by `allowance` nats in total, so that a single unusual string does
    not get it rejected.
    """

    corpus_quantile: float = 0.5
    trusted_quantile: float = 0.9
    factor: float = 1.15
    allowance: float = 120
    held_out_quantile: float = 0.5
    least_bytes: int = 1000


DEFAULT_THRESHOLD = PerplexityThreshold()


def score_quality(
    docs: DataFrame,
    trusted_ids: DataFrame,
    threshold: PerplexityThreshold = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Return `doc_id`, `lang`, `perplexity`, the language's `limit` and `kept` for each document.

    The model is trained on all documents with a trusted `doc_id`; if there are none, it treats all
    texts as equally likely. A null `lang` is a separate language. Null and empty texts have no
    perplexity and are rejected. Rows with the same id, including null, are scored as one document
    under their minimum `lang`. Identical texts in the same language get the same result.
    """
    trusted_docs = stored(
        select_clean_texts(
            filter_by_ids(docs, trusted_ids), F.col("lang").cast("string")
        )
    )
    model = KneserNey.train(trusted_docs)
    metadata_rows = docs.select("doc_id", F.col("lang").cast("string")).unionByName(
        trusted_ids.select("doc_id", F.lit(True).alias("trusted")),
        allowMissingColumns=True,
    )
    doc_metadata = metadata_rows.groupBy(
        F.col("doc_id").cast("bigint").alias("described_id")
    ).agg(F.min("lang").alias("lang"), F.bool_or("trusted").alias("trusted"))
    scores = stored(
        model.perplexities(docs).join(
            doc_metadata, F.col("doc_id").eqNullSafe(F.col("described_id"))
        )
    )
    excess_nats = F.log(F.col("perplexity") / F.col("limit")) * F.col("positions")
    passes_filter = F.coalesce(excess_nats <= threshold.allowance, F.lit(False))
    with_limits = scores.join(
        _compute_perplexity_limits(docs, trusted_docs, scores, threshold),
        _is_same_language(),
        "left",
    )
    return with_limits.select(
        "doc_id", "lang", "perplexity", "limit", passes_filter.alias("kept")
    )


def drop_low_quality(
    docs: DataFrame,
    trusted_ids: DataFrame,
    threshold: PerplexityThreshold = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Drop the documents that `score_quality` rejects, preserving all columns."""
    return exclude_ids(
        docs, score_quality(docs, trusted_ids, threshold).filter(~F.col("kept"))
    )


def _compute_perplexity_limits(
    docs: DataFrame,
    trusted_docs: DataFrame,
    scores: DataFrame,
    threshold: PerplexityThreshold,
) -> DataFrame:
    """Return the perplexity `limit` for each `language`."""
    baselines = stored(_compute_held_out_quantiles(trusted_docs, scores, threshold))
    fallback_scores = scores.dropna(subset="perplexity").join(
        baselines, _is_same_language(), "left_anti"
    )
    if not fallback_scores.isEmpty():
        baselines = baselines.union(
            _estimate_quantiles(
                _deduplicate_scores(docs, fallback_scores), threshold.corpus_quantile
            )
        )
    quantiles = baselines.union(
        _estimate_quantiles(scores.filter("trusted"), threshold.trusted_quantile)
    )
    return stored(
        quantiles.groupBy("language").agg(
            (F.max("usual") * threshold.factor).alias("limit")
        )
    )


def _compute_held_out_quantiles(
    trusted_docs: DataFrame, scores: DataFrame, threshold: PerplexityThreshold
) -> DataFrame:
    """Return the held-out perplexity quantile for each language with enough trusted text."""
    # Split by text hash so that duplicates of a held-out text cannot leak into the training set.
    hashed = trusted_docs.withColumn("draw", F.xxhash64("text"))
    held_out = F.col("draw") < 0
    eligible_languages = (
        hashed.select("lang", "draw", F.octet_length("text").alias("bytes"))
        .distinct()
        .groupBy("lang")
        .agg(
            F.sum(F.when(held_out, F.col("bytes"))).alias("held"),
            F.sum(F.when(~held_out, F.col("bytes"))).alias("learned"),
        )
        .filter(F.col("held") >= threshold.least_bytes)
        .filter(F.col("learned") >= threshold.least_bytes)
    )
    held_out_scores = KneserNey.train(hashed.filter(~held_out)).perplexities(
        hashed.filter(held_out)
    )
    scores_with_lang = held_out_scores.join(
        scores.select("described_id", "lang"),
        F.col("doc_id").eqNullSafe(F.col("described_id")),
    )
    quantiles = _estimate_quantiles(scores_with_lang, threshold.held_out_quantile)
    return quantiles.join(eligible_languages, _is_same_language(), "left_semi")


def _deduplicate_scores(docs: DataFrame, scores: DataFrame) -> DataFrame:
    """Keep the score with the lowest `doc_id` per language and near-duplicate group."""
    components = (
        find_near_duplicates(filter_by_ids(docs, scores))
        .select("doc_id", "component_id")
        .distinct()
    )
    joined = scores.drop("doc_id").join(
        components, F.col("doc_id").eqNullSafe(F.col("described_id"))
    )
    return get_earliest_by_key(joined, ["lang", "component_id"], ["doc_id"])


def _estimate_quantiles(scores: DataFrame, quantile: float) -> DataFrame:
    """Return each language's perplexity quantile as `usual`.

    Uses a histogram that has only a few thousand bins regardless of input size.
    """
    bin_id = F.round(F.log("perplexity") * BINS_PER_NAT)
    # Costs are integers, so identical texts have exactly the same perplexity.
    unique_scores = (
        scores.dropna(subset="perplexity")
        .select("lang", "positions", "perplexity")
        .distinct()
    )
    histogram = unique_scores.groupBy(
        F.col("lang").alias("language"), bin_id.alias("step")
    ).count()
    lang_window = Window.partitionBy("language")
    cdf = F.sum("count").over(lang_window.orderBy("step")) / F.sum("count").over(
        lang_window
    )
    return (
        histogram.withColumn("reached", cdf)
        .filter(F.col("reached") >= quantile)
        .groupBy("language")
        .agg(F.exp(F.min("step") / BINS_PER_NAT).alias("usual"))
    )


def _is_same_language() -> Column:
    return F.col("lang").eqNullSafe(F.col("language"))
