"""Toxicity scoring with a linear classifier over naive Bayes-weighted character n-grams.

Based on Wang and Manning, "Baselines and bigrams" (ACL 2012). Each n-gram in a text is a logistic
regression feature whose value is its log-count ratio: how much more likely it is in toxic texts
than in others. Only n-grams significantly associated with toxicity are selected, so weak signals do
not accumulate over a long clean text, and adding clean text cannot offset toxic content.

N-grams are extracted from each lowercased word, padded with a space on both sides.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstrata.llm.batches import code_points, map_batches, sorted_distinct
from shopstrata.llm.corpus import bounded_sample, stored, select_clean_texts

SHORTEST_GRAM, LONGEST_GRAM = 3, 12

# Maximum number of labelled training rows and of selected n-gram features.
TRAINING_ROWS = 10_000
FEATURES = 8192

# A selected n-gram's ratio must exceed MIN_LOG_COUNT_RATIO by more than this many standard errors.
STANDARD_ERRORS = 2
MIN_LOG_COUNT_RATIO = 1.0

# L2 regularisation strength, relative to the loss summed over all rows.
L2_PENALTY = 20.0
TRAINING_STEPS = 400

# A 64-bit key packs an n-gram hash with this many low bits for its row index within a batch.
_ROW_BITS = 20
_FILTER_BITS = 20
_SHINGLE_WORDS = 5
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_POSITIONS_PER_BATCH = 2**15


@dataclass(frozen=True)
class ToxicityModel:
    """Classifier holding sorted n-gram hashes, weights scaled by log-count ratio, and a bias."""

    grams: np.ndarray
    weights: np.ndarray
    bias: float = 0.0

    @classmethod
    def train(
        cls, docs: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS
    ) -> ToxicityModel:
        """Train on the full texts of up to `training_rows` rows of `labels` (`doc_id`, `toxic`).

        Null labels are ignored. Exact duplicates and most near-duplicates count once per label.
        Without training data, every text scores 0.5.
        """
        valid_labels = labels.select("doc_id", F.col("toxic").cast("boolean")).dropna()
        sample = F.broadcast(bounded_sample(valid_labels, "doc_id", training_rows))
        examples = stored(
            _deduplicate_examples(select_clean_texts(docs).join(sample, "doc_id"))
        )
        nb_model = cls(*_compute_log_count_ratios(examples))

        def extract_features(batch: pa.RecordBatch) -> Iterator[tuple]:
            rows, features = nb_model.features(batch["text"])
            offsets = np.searchsorted(rows, np.arange(batch.num_rows + 1))
            yield batch["toxic"], pa.ListArray.from_arrays(offsets, features)

        vectors = map_batches(
            examples, extract_features, "toxic boolean, features array<smallint>"
        )
        vector_counts = (
            vectors.groupBy("toxic", "features").count().orderBy("toxic", "features")
        )
        params = _fit_logistic(
            vector_counts.limit(training_rows).toArrow(), nb_model.weights
        )
        return cls(nb_model.grams, *params)

    def score(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id` and a full-text `score` from 0 to 1 for every row, including duplicates.

        Null or empty texts have no n-grams, so their score depends only on the bias.
        """

        def score_batch(batch: pa.RecordBatch) -> Iterator[tuple]:
            rows, features = self.features(batch["text"])
            logits = (
                np.bincount(rows, self.weights[features], batch.num_rows) + self.bias
            )
            yield batch["doc_id"], _sigmoid(logits)

        return map_batches(
            select_clean_texts(docs), score_batch, "doc_id bigint, score double"
        )

    def features(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return sorted (row, feature) index pairs for the model's n-grams found in `texts`."""
        rows, ngrams = _extract_distinct_ngrams(texts, self._filter)
        in_vocab = np.isin(ngrams, self.grams)
        rows = rows[in_vocab]
        features = np.searchsorted(self.grams, ngrams[in_vocab])
        row_order = np.argsort(rows, kind="stable")
        return rows[row_order], features[row_order]

    @cached_property
    def _filter(self) -> np.ndarray:
        prefix_mask = np.zeros(2**_FILTER_BITS, bool)
        prefix_mask[self.grams >> (64 - _ROW_BITS - _FILTER_BITS)] = True
        return prefix_mask


def _deduplicate_examples(examples: DataFrame) -> DataFrame:
    """Keep one text per label and MinHash, so duplicates cannot dominate feature selection."""
    starts = F.sequence(
        F.lit(1), F.greatest(F.size("words") - _SHINGLE_WORDS + 1, F.lit(1))
    )
    hashes = F.transform(
        starts, lambda start: F.xxhash64(F.slice("words", start, _SHINGLE_WORDS))
    )
    return (
        examples.withColumn("words", F.split("text", r"\s+"))
        .groupBy("toxic", F.array_min(hashes))
        .agg(F.min("text").alias("text"))
        .select("text", "toxic")
    )


def _extract_distinct_ngrams(
    texts: pa.Array, prefix_mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return distinct (row, n-gram hash) pairs, filtered by hash prefix and sorted by hash."""
    padded = [f" {text.lower()} " for text in texts.to_pylist()]
    ends = np.cumsum(list(map(len, padded)))
    joined = "".join(padded)
    key_batches = []
    for base in range(0, len(joined), _POSITIONS_PER_BATCH):
        codepoints = code_points(
            joined[base : base + _POSITIONS_PER_BATCH + LONGEST_GRAM]
        )
        keys = [
            hashes >> _ROW_BITS << _ROW_BITS
            | ends.searchsorted(base + starts, "right").view("u8")
            for starts, hashes in _iter_char_ngrams(codepoints, prefix_mask)
        ]
        key_batches.append(sorted_distinct(np.concatenate(keys)))
    keys = sorted_distinct(np.concatenate(key_batches))
    return (keys & 2**_ROW_BITS - 1).view(np.int64), (keys >> _ROW_BITS).view(np.int64)


def _iter_char_ngrams(
    codepoints: np.ndarray, prefix_mask: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each size, yield start offsets and hashes of within-word n-grams that pass the mask."""
    in_word = _build_word_character_mask().take(codepoints, mode="clip")
    codepoints = codepoints * in_word
    hashes = np.ones(len(codepoints) + 1, np.uint64)
    is_valid = np.ones(len(codepoints) + 1, bool)
    for size in range(1, LONGEST_GRAM + 1):
        hashes = (hashes[:-1] + codepoints[size - 1 :]) * _HASH_MULTIPLIER
        is_valid = is_valid[:-1] & (in_word[size - 2 : -1] if size > 2 else True)
        if size >= SHORTEST_GRAM:
            prefixes = (hashes >> (64 - _FILTER_BITS)).view(np.int64)
            starts = np.flatnonzero(prefix_mask.take(prefixes) & is_valid)
            yield starts, hashes[starts]


@cache
def _build_word_character_mask() -> np.ndarray:
    """Build a mask of word characters. The last entry covers all code points beyond the BMP."""
    bmp_mask = (
        char.isalnum() if char.isascii() else unicodedata.category(char)[0] not in "CPZ"
        for char in map(chr, range(2**16))
    )
    return np.array([*bmp_mask, True])


def _compute_log_count_ratios(examples: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted hashes of the most predictive n-grams and their log-count ratios."""

    def count_ngrams(batch: pa.RecordBatch) -> Iterator[tuple]:
        rows, ngrams = _extract_distinct_ngrams(
            batch["text"], np.ones(2**_FILTER_BITS, bool)
        )
        starts = np.flatnonzero(np.diff(ngrams, prepend=-1))
        toxic_counts = np.add.reduceat(
            np.asarray(batch["toxic"])[rows], starts, dtype=np.int64
        )
        yield ngrams[starts], toxic_counts, np.diff(
            starts, append=len(ngrams)
        ) - toxic_counts

    partial = map_batches(
        examples, count_ngrams, "gram bigint, toxic bigint, clean bigint", 2**20
    )
    sum_exprs = [F.sum(name).alias(name) for name in ("toxic", "clean")]
    counts = stored(partial.groupBy("gram").agg(*sum_exprs))
    totals = counts.agg(*sum_exprs).fillna(0).first()
    # Smooth counts in proportion to the class totals, so that an unseen n-gram has ratio 0.
    odds = (totals.toxic + 1) / (totals.clean + 1)
    smoothed_toxic = F.col("toxic") + odds**0.5
    smoothed_clean = F.col("clean") + odds**-0.5
    ratio = F.log(smoothed_toxic / smoothed_clean / odds)
    lower_bound = ratio - STANDARD_ERRORS * F.sqrt(
        1 / smoothed_toxic + 1 / smoothed_clean
    )
    top_k = (
        counts.filter(lower_bound > MIN_LOG_COUNT_RATIO)
        .orderBy(lower_bound.desc(), "gram")
        .limit(FEATURES)
    )
    selected = top_k.select("gram", ratio.alias("ratio")).toArrow().sort_by("gram")
    return selected["gram"].to_numpy(), selected["ratio"].to_numpy()


def _fit_logistic(
    vector_counts: pa.Table, ratios: np.ndarray
) -> tuple[np.ndarray, float]:
    """Fit a class-balanced logistic regression using accelerated gradient descent.

    Return the weights scaled by `ratios`, and the bias.
    """
    vectors = vector_counts["features"].combine_chunks()
    rows = vectors.value_parent_indices().to_numpy()
    features = vectors.flatten().to_numpy()
    toxic = vector_counts["toxic"].to_numpy()
    counts = vector_counts["count"].to_numpy()
    counts = counts * np.where(
        toxic, (counts[~toxic].sum() + 1) / (counts[toxic].sum() + 1), 1
    )
    # Model the bias as an extra unregularised feature that is present in every row.
    rows = np.append(rows, np.arange(len(toxic)))
    features = np.append(features, np.full(len(toxic), len(ratios)))
    scales = np.append(ratios, 1)
    penalties = np.append(np.full(len(ratios), L2_PENALTY), 0)
    values = scales[features]

    # Each weight's step size is the inverse of a bound on the loss curvature along that coordinate.
    row_sums = np.bincount(rows, values, len(toxic)) * counts
    step_sizes = 1 / (
        np.bincount(features, values * row_sums[rows], len(scales)) / 4 + L2_PENALTY
    )
    weights = lookahead = np.zeros(len(scales))
    for step in range(TRAINING_STEPS):
        errors = (
            _sigmoid(np.bincount(rows, lookahead[features] * values, len(toxic)))
            - toxic
        )
        gradient = np.bincount(features, (errors * counts)[rows], len(scales)) * scales
        new_weights = lookahead - step_sizes * (gradient + penalties * lookahead)
        weights, lookahead = new_weights, new_weights + step / (step + 3) * (
            new_weights - weights
        )
    return weights[:-1] * ratios, float(weights[-1])


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2
