"""Language identification with a bidirectional recurrent network over bytes.

Texts are split into windows, which allows batched inference and keeps memory use proportional to
text size. The network predicts a probability per language for every byte of every window, and these
are mean-pooled over each document.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstrata.llm.adam import optimize_with_adam
from shopstrata.llm.batches import map_batches
from shopstrata.llm.corpus import stored, select_clean_texts, hash_to_uniform
from shopstrata.llm.gru import PADDING, ByteGru

UNDETERMINED = "und"

WINDOW_BYTES = 64
HIDDEN_UNITS = 16

# Maximum number of training documents, and the length of the excerpt sampled from each.
TRAINING_ROWS = 8192
EXCERPT_CHARACTERS = 512

TRAINING_STEPS = 250
WINDOWS_PER_STEP = 64
LEARNING_RATE = 0.03

_WINDOWS_PER_BATCH = 512
_LETTER_PATTERN = r"\p{L}"


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    network: ByteGru

    @classmethod
    def train(
        cls,
        docs: DataFrame,
        training_rows: int = TRAINING_ROWS,
        steps: int = TRAINING_STEPS,
        hidden_units: int = HIDDEN_UNITS,
        seed: int = 0,
    ) -> LanguageModel:
        """Train a `lang` classifier on up to `training_rows` documents, roughly class-balanced.

        Rows with no label or no letters are ignored. If none remain, the model classifies every
        text as undetermined.
        """
        sample = _sample_training_data(docs, training_rows)
        rng = np.random.default_rng(seed)
        if not len(sample):
            return cls([UNDETERMINED], ByteGru.random(1, hidden_units, rng))
        languages, labels = np.unique(sample["lang"].to_numpy(), return_inverse=True)
        windows, text_indices = _split_into_windows(sample["text"].combine_chunks())
        network = ByteGru.random(len(languages), hidden_units, rng)

        def compute_gradients() -> ByteGru:
            batch_indices = rng.integers(len(windows), size=WINDOWS_PER_STEP)
            return network.gradients(
                windows[batch_indices], labels[text_indices[batch_indices]]
            )

        optimize_with_adam(network, compute_gradients, steps, LEARNING_RATE)
        return cls(languages.tolist(), network)

    def identify(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id`, `lang_pred` and its probability `score` per row, including duplicates.

        Text that is null or has no letters is undetermined, with a score of 0. Ties go to the
        language that sorts first by code point.
        """

        def predict_batch(batch: pa.RecordBatch) -> Iterator[tuple]:
            probs = self.probabilities(batch["text"])
            has_letter = np.asarray(batch["has_letter"])
            predictions = np.array(self.languages, object)[probs.argmax(axis=1)]
            score = probs.max(axis=1) * has_letter
            yield batch["doc_id"], np.where(
                has_letter, predictions, UNDETERMINED
            ), score

        texts = select_clean_texts(docs).withColumn(
            "has_letter", F.col("text").rlike(_LETTER_PATTERN)
        )
        return map_batches(
            texts, predict_batch, "doc_id bigint, lang_pred string, score double"
        )

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return each text's language probabilities averaged over its bytes, or zeros if empty."""
        windows, text_indices = _split_into_windows(texts)
        sums = np.zeros((len(texts), len(self.languages)))
        for start in range(0, len(windows), _WINDOWS_PER_BATCH):
            batch_slice = slice(start, start + _WINDOWS_PER_BATCH)
            window_sums = self.network.probabilities(windows[batch_slice]).sum(axis=0)
            np.add.at(sums, text_indices[batch_slice], window_sums.T.astype(np.float64))
        return sums / np.maximum(sums.sum(axis=1, keepdims=True), 0.5)


def _split_into_windows(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the texts as padded byte windows, along with each window's source text index."""
    encoded = texts.cast(pa.binary()).to_pylist()
    padded = [text + bytes([PADDING]) * (-len(text) % WINDOW_BYTES) for text in encoded]
    text_indices = np.repeat(
        np.arange(len(padded)), [len(text) // WINDOW_BYTES for text in padded]
    )
    return (
        np.frombuffer(b"".join(padded), np.uint8).reshape(-1, WINDOW_BYTES),
        text_indices,
    )


def _sample_training_data(docs: DataFrame, training_rows: int) -> pa.Table:
    labelled = select_clean_texts(docs, F.col("lang").cast("string")).dropna(
        subset="lang"
    )
    lang_counts = stored(labelled.groupBy("lang").count())
    top_languages = lang_counts.orderBy(F.desc("count"), "lang").limit(training_rows)
    # Approximate each document's rank in a random ordering of the documents in its language.
    approx_rank = hash_to_uniform("doc_id") * F.col("count")
    max_offset = F.greatest(F.length("text") - EXCERPT_CHARACTERS, F.lit(0))
    start = F.pmod(F.hash("doc_id"), max_offset + 1) + 1
    return (
        labelled.join(F.broadcast(top_languages), "lang")
        .filter(approx_rank <= training_rows / max(lang_counts.count(), 1))
        .withColumn("text", F.substr("text", start, F.lit(EXCERPT_CHARACTERS)))
        .filter(F.col("text").rlike(_LETTER_PATTERN))
        .orderBy(approx_rank, "lang", "text")
        .limit(training_rows)
        .toArrow()
    )
