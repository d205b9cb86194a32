"""PII detection with regex patterns, plus a trained tagger for formats that the patterns miss.

The tagger is a conditional random field (CRF) over word-shape features. It uses BIO tagging: each
token begins a span of a given PII kind, is inside one, or is outside any span.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopstrata.llm.adam import optimize_with_adam
from shopstrata.llm.batches import map_batches
from shopstrata.llm.corpus import bounded_sample, stored, select_clean_texts
from shopstrata.llm.crf import Crf
from shopstrata.llm.pii_patterns import PII_KINDS, Span, pattern_spans, has_valid_digits
from shopstrata.llm.word_shapes import FEATURE_BITS, Tokens, tokenize

SPANS_TYPE = "array<struct<kind: string, start: bigint, end: bigint>>"

# Maximum number of labelled rows used for training.
TRAINING_ROWS = 4000

TRAINING_STEPS = 50
LEARNING_RATE = 0.4
L2_PENALTY = 0.1

# Approximate characters per tagging batch. Longer texts are split, at a line break if possible.
PASSAGE_CHARACTERS = 2**19


@dataclass(frozen=True)
class PiiTagger:
    """BIO tagger for PII. Label 0 is O; labels 2k + 1 and 2k + 2 are B and I for the k-th kind."""

    kinds: list[str]
    field: Crf

    @classmethod
    def train(
        cls, labelled_df: DataFrame, training_rows: int = TRAINING_ROWS
    ) -> PiiTagger:
        """Train on at most `training_rows` short rows of `text` and `spans`, of any span kinds.

        Null `spans` are treated as empty. A tagger trained on no rows predicts no spans.
        """
        valid_df = stored(labelled_df.select("text", "spans").dropna(subset="text"))
        rows = bounded_sample(valid_df, "text", training_rows).collect()
        spans, offset = [], 0
        for text, row_spans in rows:
            spans += [
                Span(kind, offset + start, offset + end)
                for kind, start, end in row_spans or ()
            ]
            offset += len(text) + 1
        kinds = [*PII_KINDS, *sorted({span.kind for span in spans} - set(PII_KINDS))]

        tokens = tokenize("\n".join(row.text for row in rows))
        labels = np.zeros(len(tokens.starts), np.intp)
        for kind, *bounds in spans:
            start, stop = np.searchsorted(tokens.starts, bounds)
            labels[start:stop] = (
                2 * kinds.index(kind) + 1 + (np.arange(stop - start) > 0)
            )
        crf = Crf.blank(2**FEATURE_BITS, 2 * len(kinds) + 1)

        def compute_gradients() -> list[np.ndarray]:
            grads = crf.gradients(tokens.features, tokens.opens, labels)
            return [
                grad + L2_PENALTY * weights
                for grad, weights in zip(grads, crf, strict=True)
            ]

        optimize_with_adam(crf, compute_gradients, TRAINING_STEPS, LEARNING_RATE)
        return cls(kinds, crf)

    def find(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id`, `pattern_spans` and all `spans` for every row, including duplicates.

        Spans are sorted by kind and start. Pattern matches are always kept. Predicted spans are
        added if they pass digit validation and overlap no pattern match. Null texts have no spans.
        """
        tagger_bc = docs.sparkSession.sparkContext.broadcast(self)

        def detect_spans(batch: pa.RecordBatch) -> Iterator[tuple]:
            texts = batch["text"].to_pylist()
            matches = list(map(pattern_spans, texts))
            predicted = tagger_bc.value.tag(texts)
            yield batch["doc_id"], matches, list(
                map(tagger_bc.value.merge, texts, matches, predicted)
            )

        schema = f"doc_id bigint, pattern_spans {SPANS_TYPE}, spans {SPANS_TYPE}"
        return map_batches(select_clean_texts(docs), detect_spans, schema)

    def tag(self, texts: Sequence[str]) -> list[list[Span]]:
        """Return the spans from the highest-scoring label sequence for each full text."""
        passages = [
            (row, *chunk)
            for row, text in enumerate(texts)
            for chunk in _split_into_passages(text)
        ]
        batch_ids = (
            np.cumsum([len(passage) + 1 for _, _, passage in passages])
            // PASSAGE_CHARACTERS
        )
        spans_by_text: list[list[Span]] = [[] for _ in texts]
        for _, indices in groupby(range(len(passages)), batch_ids.__getitem__):
            rows, offsets, chunks = zip(*(passages[i] for i in indices), strict=True)
            bounds = np.cumsum([0, *(len(chunk) + 1 for chunk in chunks)])
            for kind, start, end in self._spans(tokenize("\n".join(chunks))):
                chunk_idx = np.searchsorted(bounds, start, "right") - 1
                shift = offsets[chunk_idx] - int(bounds[chunk_idx])
                spans_by_text[rows[chunk_idx]].append(
                    Span(kind, start + shift, end + shift)
                )
        return spans_by_text

    def merge(
        self, text: str, matches: list[Span], predicted: list[Span]
    ) -> list[Span]:
        if not predicted:
            return matches
        match_mask = np.zeros(len(text), bool)
        for _, start, end in matches:
            match_mask[start:end] = True
        accepted = [
            Span(kind, start, end)
            for kind, start, end in predicted
            if not match_mask[start:end].any()
            and has_valid_digits(kind, text[start:end])
        ]
        return sorted(
            matches + accepted,
            key=lambda span: (self.kinds.index(span.kind), span.start),
        )

    def _spans(self, tokens: Tokens) -> Iterator[Span]:
        labels = self.field.decode(tokens.features, tokens.opens)
        pii_idx = np.flatnonzero(labels)
        kind_ids, inside = np.divmod(labels[pii_idx] - 1, 2)
        same_line = np.diff(tokens.lines[pii_idx], prepend=0) == 0
        adjacent = same_line & (np.diff(pii_idx, prepend=-2) == 1)
        first_idx = np.flatnonzero(
            ~(adjacent & (inside == 1) & (np.diff(kind_ids, prepend=-1) == 0))
        )
        last_idx = np.roll(first_idx, -1) - 1
        starts = tokens.starts[pii_idx[first_idx]].tolist()
        ends = tokens.ends[pii_idx[last_idx]].tolist()
        return map(
            Span, [self.kinds[kind_id] for kind_id in kind_ids[first_idx]], starts, ends
        )


def _split_into_passages(text: str) -> Iterator[tuple[int, str]]:
    start = 0
    while len(text) - start > PASSAGE_CHARACTERS:
        min_end, max_end = start + PASSAGE_CHARACTERS // 2, start + PASSAGE_CHARACTERS
        split_points = (text.rfind(separator, min_end, max_end) for separator in "\n ")
        end = next((pos for pos in split_points if pos >= 0), max_end)
        yield start, text[start:end]
        start = end
    yield start, text[start:]


def format_spans(spans_col: str) -> Column:
    """Format a column of spans as comma-separated kind:start:end entries."""
    formatted = F.transform(
        spans_col, lambda span: F.concat_ws(":", *map(span.getField, Span._fields))
    )
    return F.array_join(formatted, ",")
