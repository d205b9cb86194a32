"""A linear-chain conditional random field (Lafferty, McCallum and Pereira, 2001).

Sequences are concatenated into one token array and processed together, longest first. Each
vectorized operation handles the n-th token of every sequence that has one, so no padding is needed.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np


class Crf(NamedTuple):
    """CRF emission and transition weights.

    Methods take `features`, the feature ids with shape (template, token), and `is_start`, a mask of
    each sequence's first token. Every sequence starts with an implicit transition from label 0.
    """

    emissions: np.ndarray  # shape: (feature, label)
    transitions: np.ndarray  # shape: (previous label, label)

    @classmethod
    def blank(cls, num_features: int, num_labels: int) -> Crf:
        return cls(
            np.zeros((num_features, num_labels), np.float32),
            np.zeros((num_labels, num_labels), np.float32),
        )

    def decode(self, features: np.ndarray, is_start: np.ndarray) -> np.ndarray:
        """Return each token's label on its sequence's best path, using Viterbi decoding."""
        scores = self._scores(features)
        steps = _steps(is_start)
        trellis: list[np.ndarray] = []
        for tokens in steps:
            if trellis:
                path_scores = (
                    trellis[-1][:, None, : len(tokens)] + self.transitions[:, :, None]
                )
                incoming_scores = path_scores.max(axis=0)
            else:
                incoming_scores = self.transitions[0, :, None]
            trellis.append(
                np.add(incoming_scores, scores.take(tokens, axis=0).T, order="C")
            )

        labels = np.zeros(len(is_start), np.intp)
        next_labels = np.zeros(0, np.intp)
        for tokens, step_scores in zip(reversed(steps), reversed(trellis), strict=True):
            step_scores[:, : len(next_labels)] += self.transitions.take(
                next_labels, axis=1
            )
            labels[tokens] = next_labels = step_scores.argmax(axis=0)
        return labels

    def gradients(
        self, features: np.ndarray, is_start: np.ndarray, labels: np.ndarray
    ) -> Crf:
        """Compute gradients of the negative log-likelihood: expected minus observed counts."""
        scores = self._scores(features).astype(np.float64)
        steps = _steps(is_start)
        exp_scores = np.exp(scores - scores.max(axis=1, keepdims=True))
        exp_trans = np.exp(self.transitions)
        forward = _normalise_rows(exp_scores * exp_trans[0])
        backward = np.ones_like(exp_scores)
        for tokens in steps[1:]:
            forward[tokens] = _normalise_rows(
                forward[tokens - 1] @ exp_trans * exp_scores[tokens]
            )
        for tokens in reversed(steps[1:]):
            backward[tokens - 1] = _normalise_rows(
                (backward[tokens] * exp_scores[tokens]) @ exp_trans.T
            )
        grad_scores = _normalise_rows(forward * backward)
        grad_scores[np.arange(len(labels)), labels] -= 1

        non_starts = np.flatnonzero(~is_start)
        left = forward[non_starts - 1]
        right = backward[non_starts] * exp_scores[non_starts]
        grad_transitions = exp_trans * (
            left.T @ (right / (left @ exp_trans * right).sum(axis=1)[:, None])
        )
        np.subtract.at(
            grad_transitions, (labels[non_starts - 1], labels[non_starts]), 1
        )
        grad_transitions[0] += grad_scores[is_start].sum(axis=0)
        grad_emissions = [
            sum(
                np.bincount(template, grad_label, len(self.emissions))
                for template in features
            )
            for grad_label in np.ascontiguousarray(grad_scores.T)
        ]
        return Crf(np.stack(grad_emissions, axis=1), grad_transitions)

    def _scores(self, features: np.ndarray) -> np.ndarray:
        scores = self.emissions.take(features[0], axis=0)
        for template in features[1:]:
            scores += self.emissions.take(template, axis=0)
        return scores


def _steps(is_start: np.ndarray) -> list[np.ndarray]:
    """Return the token indices at each time step, ordered by descending sequence length."""
    starts = np.flatnonzero(is_start)
    lengths = np.diff(starts, append=len(is_start))
    starts = starts[np.argsort(-lengths, kind="stable")]
    active_counts = len(starts) - np.cumsum(np.bincount(lengths))
    return [starts[:count] + step for step, count in enumerate(active_counts[:-1])]


def _normalise_rows(weights: np.ndarray) -> np.ndarray:
    return weights / weights.sum(axis=1, keepdims=True)
