"""A bidirectional GRU that labels every byte in a batch of equal-length windows.

Based on Cho et al. (2014). Both directions are computed in one vectorized operation: weights and
states have a direction axis, and the second direction reads the windows in reverse.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np

# Pads short windows. This byte never occurs in UTF-8, and padded positions are masked out.
PADDING = 0xFF


class _StepActivations(NamedTuple):
    """Activations for one time step, each of shape (direction, window, unit)."""

    before: np.ndarray
    keep: np.ndarray
    reset: np.ndarray
    recalled: np.ndarray
    candidate: np.ndarray
    state: np.ndarray


class ByteGru(NamedTuple):
    """GRU parameters. The gate axis is ordered update (`keep`), reset, candidate."""

    inputs: np.ndarray  # shape: (gate, direction * byte, unit)
    recurrent: np.ndarray  # shape: (gate, direction, unit, unit)
    outputs: np.ndarray  # shape: (direction, label, unit)
    bias: np.ndarray  # shape: (label, 1)

    @classmethod
    def random(cls, num_labels: int, units: int, rng: np.random.Generator) -> ByteGru:
        shapes = [
            (3, 2 * 256, units),
            (3, 2, units, units),
            (2, num_labels, units),
            (num_labels, 1),
        ]
        return cls(*(rng.normal(0, 0.1, shape).astype(np.float32) for shape in shapes))

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return probabilities of shape (position, label, window), with 0 at padded positions."""
        return self._label((step.state for step in self._steps(windows)), windows)

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> ByteGru:
        """Compute gradients of the mean cross-entropy loss by backpropagation through time."""
        steps = list(self._steps(windows))
        states = np.stack([step.state for step in steps])
        valid_mask = windows.T != PADDING
        grad_logits = self._label(states, windows)
        grad_logits[:, labels, np.arange(len(windows))] -= valid_mask
        grad_logits /= valid_mask.sum()
        grad_by_direction = np.stack([grad_logits, grad_logits[::-1]], axis=1)
        grad_from_outputs = grad_by_direction.mT @ self.outputs

        grad_input_proj = np.empty((len(steps), 3, *states.shape[1:]), states.dtype)
        grad_recurrent = np.zeros_like(self.recurrent)
        grad_next = np.zeros_like(states[0])
        for t, step in reversed(list(enumerate(steps))):
            grad_state = grad_next + grad_from_outputs[t]
            grad_gates = grad_input_proj[t]
            grad_gates[2] = grad_state * (1 - step.keep) * (1 - step.candidate**2)
            grad_gates[1] = (
                grad_gates[2] * step.recalled * 2 * step.reset * (1 - step.reset)
            )
            grad_update = grad_state * (step.before - step.candidate)
            grad_gates[0] = grad_update * 2 * step.keep * (1 - step.keep)
            grad_hidden_proj = np.stack(
                [grad_gates[0], grad_gates[1], grad_gates[2] * step.reset]
            )
            grad_recurrent += step.before.mT @ grad_hidden_proj
            grad_next = grad_state * step.keep + (
                grad_hidden_proj @ self.recurrent.mT
            ).sum(axis=0)

        indices = _to_input_indices(windows).ravel()
        grad_by_unit = grad_input_proj.transpose(1, 4, 0, 2, 3).reshape(
            3, -1, len(indices)
        )
        grad_inputs = np.array(
            [
                [np.bincount(indices, unit, 2 * 256) for unit in gate]
                for gate in grad_by_unit
            ]
        )
        grad_outputs = (grad_by_direction @ states).sum(axis=0)
        return ByteGru(
            grad_inputs.mT,
            grad_recurrent,
            grad_outputs,
            grad_logits.sum(axis=(0, 2))[:, None],
        )

    def _steps(self, windows: np.ndarray) -> Iterator[_StepActivations]:
        state = np.zeros((2, len(windows), self.inputs.shape[-1]), self.inputs.dtype)
        for indices in _to_input_indices(windows):
            input_proj = self.inputs.take(indices, axis=1)
            hidden_proj = state @ self.recurrent
            # For speed, update in place and compute sigmoid(2x) as (1 + tanh(x)) / 2.
            gates, candidate = input_proj[:2], input_proj[2]
            gates += hidden_proj[:2]
            np.tanh(gates, out=gates)
            gates += 1
            gates *= 0.5
            candidate += gates[1] * hidden_proj[2]
            np.tanh(candidate, out=candidate)
            prev_state, state = state, state - candidate
            state *= gates[0]
            state += candidate
            yield _StepActivations(
                prev_state, gates[0], gates[1], hidden_proj[2], candidate, state
            )

    def _label(self, states: Iterable[np.ndarray], windows: np.ndarray) -> np.ndarray:
        direction_logits = np.stack([self.outputs @ state.mT for state in states])
        logits = direction_logits[:, 0] + direction_logits[::-1, 1] + self.bias
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return exp_logits * ((windows.T != PADDING) / exp_logits.sum(axis=1))[:, None]


def _to_input_indices(windows: np.ndarray) -> np.ndarray:
    """Return the input embedding index for each (position, direction, window)."""
    forward = windows.T.astype(np.intp)
    return np.ascontiguousarray(np.stack([forward, forward[::-1] + 256], axis=1))
