"""Interpolated modified Kneser-Ney model over byte n-grams, stored and applied as Spark DataFrames.

See Chen and Goodman, "An empirical study of smoothing techniques for language modeling" (1998).
Bytes need no vocabulary and work for any script. Each n-gram is encoded as a single integer, a
leading 1 followed by its bytes, so contexts and suffixes are extracted with bit shifts and masks.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopstrata.llm.batches import map_batches
from shopstrata.llm.corpus import select_most_frequent, stored, select_clean_texts

ORDER = 5

# Maximum number of frequent n-grams whose costs are broadcast to keep hot keys out of joins.
MAX_BROADCAST_NGRAMS = 2**17

# Costs (negative log probabilities) are integer millionths of a nat, so sums are order-independent.
COST_SCALE = 10**6

# Fallback discounts for counts of 1, 2 and 3+, used when there is too little text to estimate them.
DEFAULT_DISCOUNTS = (0.5, 1.0, 1.5)

# Start-of-text and end-of-text markers. Neither byte occurs in valid UTF-8.
_BEFORE, _END = 0xFE, 0xFF
_POSITIONS_PER_BATCH = 2**21


@dataclass(frozen=True)
class KneserNey:
    """Byte n-gram model. `contexts` has one row per context, with up to 256 next-byte counts."""

    contexts: DataFrame
    discounts: dict[int, Sequence[float]]
    order: int

    @classmethod
    def train(cls, training_docs: DataFrame, order: int = ORDER) -> KneserNey:
        """Train on the full text of the documents. Empty input gives a uniform distribution."""
        if not 2 <= order <= 7:
            raise ValueError("the order must be from 2 to 7")
        counts = _compute_adjusted_counts(
            _count_ngrams(select_clean_texts(training_docs), order), order
        )
        count, ngram = F.col("count"), F.col("gram")
        next_byte_counts = F.map_from_entries(
            F.collect_list(F.struct(_last_byte(ngram), count))
        )
        contexts = stored(
            counts.groupBy("order", F.shiftright(ngram, 8).alias("context")).agg(
                F.sum(count).alias("total"),
                next_byte_counts.alias("followers"),
                *(
                    F.count_if(count == freq).alias(f"seen_{freq}")
                    for freq in (1, 2, 3, 4)
                ),
            )
        )
        counts_by_order = (
            contexts.groupBy("order")
            .sum("seen_1", "seen_2", "seen_3", "seen_4")
            .collect()
        )
        discounts = {row.order: estimate_discounts(row[1:]) for row in counts_by_order}
        return cls(
            contexts,
            dict.fromkeys(range(1, order + 1), DEFAULT_DISCOUNTS) | discounts,
            order,
        )

    def probabilities(self, ngrams: DataFrame) -> DataFrame:
        """Add the conditional `probability` of each `gram`'s last byte, with one join per order."""
        scored = ngrams.withColumn("probability", F.lit(1 / 256))
        for order in range(1, self.order + 1):
            contexts = self.contexts.where(F.col("order") == order)
            # Low orders are small enough to broadcast: there are only 256 one-byte contexts.
            contexts = F.broadcast(contexts) if order <= 2 else contexts
            d1, d2, d3_plus = self.discounts[order]
            count = F.try_element_at("followers", _last_byte(F.col("gram")))
            discounted_count = count - F.when(count == 1, d1).when(
                count == 2, d2
            ).otherwise(d3_plus)
            correction = (d1 - d3_plus) * F.col("seen_1") + (d2 - d3_plus) * F.col(
                "seen_2"
            )
            backoff = F.coalesce(
                (correction + d3_plus * F.size("followers")) / F.col("total"), F.lit(1)
            )
            interpolated = F.coalesce(
                discounted_count / F.col("total"), F.lit(0)
            ) + backoff * F.col("probability")
            scored = (
                scored.withColumn("context", F.shiftright(_ngram_suffix(order), 8))
                .join(contexts, "context", "left")
                .select(*ngrams.columns, interpolated.alias("probability"))
            )
        return scored

    def perplexities(
        self, docs: DataFrame, max_broadcast_ngrams: int = MAX_BROADCAST_NGRAMS
    ) -> DataFrame:
        """Return `positions` (bytes plus the end marker) and `perplexity` for each `doc_id`.

        Perplexity is null for empty text. Rows with the same id, including null, are scored
        together. Each distinct n-gram in the corpus is scored once. Costs of frequent n-grams are
        broadcast and summed map-side, and the rest are joined. Both paths give the same totals.
        """
        texts = select_clean_texts(docs)
        order = self.order
        cost = F.round(-F.log("probability") * COST_SCALE).cast("bigint")
        scored_ngrams = self.probabilities(_count_ngrams(texts, order))
        costs = stored(scored_ngrams.select("gram", "count", cost.alias("cost")))
        top_ngrams = (
            select_most_frequent(costs, "count", max_broadcast_ngrams)
            .select("gram", "cost")
            .toArrow()
        )
        broadcast_costs = docs.sparkSession.sparkContext.broadcast(
            (
                pd.Index(top_ngrams["gram"].to_numpy()),
                np.append(top_ngrams["cost"].to_numpy(), 0),
            )
        )
        cost_terms = map_batches(
            texts,
            lambda batch: _iter_cost_terms(batch, order, *broadcast_costs.value),
            "doc_id bigint, has_text boolean, gram bigint, positions bigint, known_cost bigint",
        )
        total_cost = F.sum(F.coalesce("known_cost", F.col("positions") * F.col("cost")))
        positions = F.sum("positions")
        perplexity = F.when(
            F.bool_or("has_text"), F.exp(total_cost / positions / COST_SCALE)
        )
        return (
            cost_terms.join(costs, "gram", "left")
            .groupBy("doc_id")
            .agg(positions.alias("positions"), perplexity.alias("perplexity"))
        )


def estimate_discounts(count_of_counts: Sequence[int]) -> Sequence[float]:
    """Estimate an order's three discounts from the number of n-grams seen 1, 2, 3 and 4 times."""
    if not all(count_of_counts):
        return DEFAULT_DISCOUNTS
    base = count_of_counts[0] / (count_of_counts[0] + 2 * count_of_counts[1])
    discounts = [
        k - (k + 1) * base * count_of_counts[k] / count_of_counts[k - 1]
        for k in (1, 2, 3)
    ]
    return discounts if min(discounts) > 0 else DEFAULT_DISCOUNTS


def _ngram_suffix(order: int) -> Column:
    return F.col("gram").bitwiseAND(256**order - 1) + 256**order


def _last_byte(ngram: Column) -> Column:
    return ngram.bitwiseAND(255).cast("smallint")


def _compute_adjusted_counts(counts: DataFrame, order: int) -> DataFrame:
    """Return raw counts for the highest order and continuation counts for the lower orders."""
    extensions = [
        F.struct(
            F.lit(n).alias("order"),
            _ngram_suffix(n).alias("gram"),
            _ngram_suffix(n + 1).alias("longer"),
        )
        for n in range(1, order)
    ]
    distinct_extensions = counts.select(F.inline(F.array(extensions))).distinct()
    continuation_counts = distinct_extensions.groupBy("order", "gram").count()
    return continuation_counts.unionByName(counts.withColumn("order", F.lit(order)))


def _count_ngrams(texts: DataFrame, order: int) -> DataFrame:
    def count_batch(batch: pa.RecordBatch) -> Iterator[tuple]:
        for ngrams in _iter_ngrams(batch["text"], order):
            yield np.unique(ngrams, return_counts=True)

    partial_counts = map_batches(
        texts, count_batch, "gram bigint, count bigint", 4 * _POSITIONS_PER_BATCH
    )
    return stored(partial_counts.groupBy("gram").agg(F.sum("count").alias("count")))


def _iter_ngrams(texts: pa.Array, order: int) -> Iterator[np.ndarray]:
    """Yield the n-grams ending at each byte and each end marker, in chunks of bounded size."""
    start_padding = bytes([_BEFORE] * (order - 1))
    end_marker = bytes([_END])
    joined = (end_marker + start_padding).join(texts.cast(pa.binary()).to_pylist())
    data = b"".join([start_padding, joined, end_marker, bytes(8 - order)])
    windows = np.ndarray(len(data) - 7, ">u8", data, strides=(1,))
    for start in range(0, len(windows), _POSITIONS_PER_BATCH):
        ngrams = (
            windows[start : start + _POSITIONS_PER_BATCH] >> (64 - 8 * order)
            | 256**order
        )
        yield ngrams[ngrams.astype(np.uint8) != _BEFORE].view(np.int64)


def _iter_cost_terms(
    batch: pa.RecordBatch, order: int, known_ngrams: pd.Index, costs: np.ndarray
) -> Iterator[tuple]:
    """Yield, per document and chunk, one row summing known costs and one per unknown n-gram."""
    docs = batch.select(["doc_id"]).append_column(
        "has_text", pc.not_equal(batch["text"], "")
    )
    first_row = 0
    for ngrams in _iter_ngrams(batch["text"], order):
        ends = np.flatnonzero(ngrams.astype(np.uint8) == _END) + 1
        starts = np.append(0, ends[ends < len(ngrams)])
        chunk_docs = docs.slice(first_row, len(starts))
        first_row += len(ends)

        cost_indices = known_ngrams.get_indexer(ngrams)
        misses = np.flatnonzero(cost_indices < 0)
        doc_indices = np.searchsorted(starts, misses, "right") - 1
        hit_counts = np.diff(starts, append=len(ngrams)) - np.bincount(
            doc_indices, minlength=len(starts)
        )
        cost_sums = np.add.reduceat(costs[cost_indices], starts)
        # A negative join key matches no n-gram. Salt it so these rows do not skew the join.
        yield *chunk_docs.columns, -1 - cost_sums - starts, hit_counts, cost_sums

        rare_ngrams = pa.table({"row": doc_indices, "gram": ngrams[misses]}).group_by(
            ["row", "gram"], False
        )
        for counts in rare_ngrams.aggregate([([], "count_all")]).to_batches():
            rare_columns = counts["gram"], counts["count_all"], pa.nulls(len(counts))
            yield *chunk_docs.take(counts["row"]).columns, *rare_columns
