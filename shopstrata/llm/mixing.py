"""Mix sources to target weights, at single-word granularity regardless of corpus size.

The word budget is allocated to sources, and then to each source's shards, by the Sainte-Lague
highest-quotient method. Each shard concatenates its documents in a seeded order and samples its
word quota from a seeded start offset, wrapping around as many times as the quota requires.

A source with n documents has sqrt(n) shards, so a window partition holds at most about sqrt(n) of
its rows. Only the table with one row per source is processed in a single task.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopstrata.llm.apportionment import allocate_sainte_lague
from shopstrata.llm.corpus import WHITESPACE_CHARS
from shopstrata.session import materialize

# A mapping of source to weight (0 if missing), or a list cycled over the sources in sorted order.
Weights = Mapping[str | None, float] | Sequence[float]


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    fraction: float = 1.0,
    max_repeats: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Return `doc_id`, `size`, `source_size`, `target`, `taken`, `source` and `copies` per row.

    Sizes are word counts. The budget is `fraction` of all words, split across sources by weight.
    Each source is capped at `max_repeats` passes, and any shortfall is redistributed to the others
    by weight. `taken` is a document's sampled word count, including repeats, and `copies` is that
    amount rounded to whole documents.

    Null is treated as its own source and sorts last. Texts with no words are never sampled.
    Duplicate rows count as separate documents. The result is deterministic for the same rows and
    seed, regardless of partitioning.
    """
    word_count = F.regexp_count(
        F.col("text").cast("string"), F.lit(f"[^{WHITESPACE_CHARS}]+")
    )
    size = F.coalesce(word_count, F.lit(0)).cast("bigint")
    doc_sizes = materialize(
        docs.select("doc_id", F.col("source").cast("string"), size.alias("size"))
    )
    sources = materialize(
        _allocate_source_quotas(
            _compute_source_targets(doc_sizes, weights, fraction, max_repeats)
        )
    )

    sharded = (
        doc_sizes.join(sources, doc_sizes["source"].eqNullSafe(sources["source"]))
        .drop(sources["source"])
        .withColumn("draw", F.xxhash64(F.lit(seed), "doc_id", "size"))
        .withColumn("shard", F.pmod("draw", F.ceil(F.sqrt("source_documents"))))
    )
    shards = sharded.groupBy("place", "shard", "source_quota").agg(
        F.sum("size").alias("words")
    )
    # With highest-quotient allocation, no shard starts another pass until all shards of its source
    # finish the current one. A source quota within the repeat cap thus keeps each shard within it.
    quotas = allocate_sainte_lague(shards, ["place"], "shard", "words", "source_quota")
    shard_window = (
        Window.partitionBy("place", "shard")
        .orderBy("draw", "doc_id", "size")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    with_offsets = sharded.withColumn(
        "offset", F.sum("size").over(shard_window) - F.col("size")
    )
    copies = F.coalesce(F.round(F.try_divide("taken", "size")).cast("int"), F.lit(0))
    return (
        with_offsets.join(quotas, ["place", "shard"])
        .withColumn("taken", _sampled_word_count(seed))
        .select("doc_id", "size", "source_size", "target", "taken", "source")
        .withColumn("copies", copies)
    )


def mix_documents(
    docs: DataFrame,
    weights: Weights,
    fraction: float = 1.0,
    max_repeats: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Return each document unchanged, repeated according to its `copies` from `plan_mix`.

    Rows with the same id, including null, each use the rounded mean of their copy counts.
    """
    plan = plan_mix(docs, weights, fraction, max_repeats, seed)
    copy_counts = plan.groupBy(F.col("doc_id").alias("wanted_id")).agg(
        F.round(F.avg("copies")).cast("int").alias("copies")
    )
    return (
        docs.select(F.struct("*").alias("document"), "doc_id")
        .join(
            copy_counts.filter("copies > 0"),
            F.col("doc_id").eqNullSafe(F.col("wanted_id")),
        )
        .withColumn("copy", F.explode(F.sequence(F.lit(1), "copies")))
        .select("document.*")
    )


def _compute_source_targets(
    doc_sizes: DataFrame, weights: Weights, fraction: float, max_repeats: int
) -> DataFrame:
    sources = (
        doc_sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"), F.count("*").alias("source_documents"))
        .withColumn(
            "place", F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
        )
        .withColumns(
            {
                "weight": _source_weight(weights),
                "most": F.col("source_size") * max_repeats,
            }
        )
    )
    # Sources reach their caps in this order. Each source's `rate` is the words per unit of weight
    # if only the preceding sources are capped. None overestimates and one is exact, so use the max.
    cap_window = Window.orderBy(
        F.try_divide("most", "weight").asc_nulls_last(), "place"
    )
    capped_words = F.sum("most").over(cap_window) - F.col("most")
    remaining_weight = F.sum("weight").over(
        Window.orderBy(
            F.try_divide("most", "weight").desc_nulls_first(), F.desc("place")
        )
    )
    global_window = Window.partitionBy()
    rate = F.try_divide(
        F.sum("source_size").over(global_window) * fraction - capped_words,
        remaining_weight,
    )
    uncapped_target = F.coalesce(F.max("rate").over(global_window), F.lit(0)) * F.col(
        "weight"
    )
    return sources.withColumn("rate", rate).withColumn(
        "target", F.least(uncapped_target, "most")
    )


def _source_weight(weights: Weights) -> Column:
    if isinstance(weights, Mapping):
        cases = [
            F.when(F.col("source").eqNullSafe(name), value)
            for name, value in weights.items()
        ]
        return F.coalesce(*cases, F.lit(0)).cast("double")
    return F.lit([float(value) for value in weights])[F.col("place") % len(weights)]


def _allocate_source_quotas(sources: DataFrame) -> DataFrame:
    total = F.round(F.sum("target").over(Window.partitionBy())).cast("bigint")
    quotas = allocate_sainte_lague(
        sources.withColumn("total", total), [], "place", "target", "total"
    )
    return quotas.withColumn("source_quota", F.least("quota", "most")).drop("quota")


def _sampled_word_count(seed: int) -> Column:
    """Count the document's words in its shard's sampled range, including repeats."""
    shard_size = F.col("words")
    doc_size = F.col("size")

    def count_words_before(position: Column) -> Column:
        doc_position = F.greatest(position % shard_size - F.col("offset"), F.lit(0))
        return F.call_function("div", position, shard_size) * doc_size + F.least(
            doc_position, doc_size
        )

    start = F.pmod(F.xxhash64(F.lit(seed), "source", "shard"), shard_size)
    end = start + F.col("quota")
    return F.when(
        doc_size > 0, count_words_before(end) - count_words_before(start)
    ).otherwise(0)
