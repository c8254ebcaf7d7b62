"""A bidirectional GRU that predicts class probabilities for every byte in a window.

The cell follows Cho et al., "Learning Phrase Representations using RNN Encoder-Decoder" (2014). The gates and
candidate state use the softsign activation, x / (1 + |x|), because on CPUs without wide SIMD units, tanh or exp
would take longer than the rest of the network combined.

Windows are stored as columns of a byte matrix, so each time step processes the whole batch.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

PADDING = 256

_DIRECTIONS = (slice(None), slice(None, None, -1))
_CACHE_LINE = 64
# Preallocated so NumPy does not convert Python scalars at every time step.
_ONE = np.array(1, np.float32)
_HALF = np.array(0.5, np.float32)


class _StepActivations(NamedTuple):
    before: np.ndarray
    keep: np.ndarray
    reset: np.ndarray
    recalled: np.ndarray
    proposal: np.ndarray
    state: np.ndarray


class ByteNetwork(NamedTuple):
    """GRU weights. `inputs` and `recurrent` are indexed by direction, then by (update gate, reset gate, candidate)."""

    inputs: np.ndarray
    recurrent: np.ndarray
    outputs: np.ndarray
    bias: np.ndarray

    @classmethod
    def untrained(
        cls, classes: int, hidden: int, random: np.random.Generator
    ) -> ByteNetwork:
        input_weights = random.normal(0, 0.3, (2, 3, PADDING + 1, hidden))
        # Bias the update gates so the units' initial memory timescales range from 1 to about 20 bytes.
        input_weights[:, 0] += np.geomspace(0.5, 10, hidden) - 1
        # Padding saturates the update gate, so states and gradients pass through unchanged.
        input_weights[:, 0, PADDING] = 1e20
        recurrent_weights = random.normal(0, hidden**-0.5, (2, 3, hidden, hidden))
        output_weights = random.normal(0, hidden**-0.5, (2, classes, hidden))
        return cls(
            *(
                param.astype(np.float32)
                for param in (
                    input_weights,
                    recurrent_weights,
                    output_weights,
                    np.zeros((classes, 1)),
                )
            )
        )

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return class probabilities indexed by (position, class, window), with zeros at padded positions."""
        return self._classify(
            windows, [self._run(direction, windows) for direction in range(2)]
        )

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> ByteNetwork:
        """Compute gradients of the mean per-byte cross-entropy using backpropagation through time."""
        activations = [
            [
                _StepActivations(*map(np.copy, step))
                for step in self._run(direction, windows)
            ]
            for direction in range(2)
        ]
        is_byte = windows != PADDING
        logit_grads = self._classify(windows, activations)
        logit_grads[:, labels, np.arange(len(labels))] -= is_byte
        logit_grads /= is_byte.sum()
        direction_grads = [
            self._unwind(
                direction,
                windows[time_order],
                activations[direction],
                logit_grads[time_order],
            )
            for direction, time_order in enumerate(_DIRECTIONS)
        ]
        return ByteNetwork(
            *map(np.stack, zip(*direction_grads)), logit_grads.sum(axis=(0, 2))[:, None]
        )

    def _run(self, direction: int, windows: np.ndarray) -> Iterator[_StepActivations]:
        """Yield one direction's activations per step. Buffers are reused, so each step is valid only until the next."""
        input_weights = self.inputs[direction]
        recurrent_weights = self.recurrent[direction]
        buffers = _aligned_zeros(
            (8, windows.shape[1], recurrent_weights.shape[-1]), recurrent_weights.dtype
        )
        input_proj = buffers[:3]
        gates = buffers[:2]
        recurrent_proj = buffers[3:6]
        scratch = buffers[3:5]
        (
            update_gate,
            reset_gate,
            candidate,
            _,
            _,
            recurrent_candidate,
            prev_state,
            state,
        ) = buffers
        for symbols in windows[_DIRECTIONS[direction]].astype(np.intp):
            prev_state, state = state, prev_state
            input_weights.take(symbols, axis=1, out=input_proj, mode="clip")
            np.matmul(prev_state, recurrent_weights, out=recurrent_proj)
            gates += recurrent_proj[:2]
            _gate_activation_in_place(gates, scratch)
            candidate += np.multiply(reset_gate, recurrent_candidate, out=state)
            _softsign_in_place(candidate, state)
            np.subtract(prev_state, candidate, out=state)
            state *= update_gate
            state += candidate
            yield _StepActivations(
                prev_state,
                update_gate,
                reset_gate,
                recurrent_candidate,
                candidate,
                state,
            )

    def _classify(self, windows: np.ndarray, activations: list) -> np.ndarray:
        direction_logits = np.empty(
            (2, *windows.shape, len(self.bias)), self.bias.dtype
        )
        for output_weights, logits, time_order, steps in zip(
            self.outputs.mT.copy(), direction_logits, _DIRECTIONS, activations
        ):
            for step_logits, step in zip(logits[time_order], steps):
                np.matmul(step.state, output_weights, out=step_logits)
        scores = np.add(*direction_logits, out=direction_logits[0]).mT.copy()
        scores += self.bias
        scores -= scores.max(axis=1, keepdims=True)
        np.exp(scores, out=scores)
        scores *= (windows != PADDING)[:, None] / scores.sum(axis=1, keepdims=True)
        return scores

    def _unwind(
        self,
        direction: int,
        windows: np.ndarray,
        steps: list[_StepActivations],
        logit_grads: np.ndarray,
    ) -> tuple[np.ndarray, ...]:
        """Backpropagate through one direction and return its input, recurrent and output weight gradients."""
        prev_states, update_gate, reset_gate, recurrent_candidate, candidate, states = (
            map(np.stack, zip(*steps))
        )
        # Partial derivatives of each state with respect to its three input and three recurrent projections.
        candidate_deriv = (1 - update_gate) * (1 - np.abs(candidate)) ** 2
        gate_derivs = [
            (prev_states - candidate) * _gate_derivative(update_gate),
            candidate_deriv * recurrent_candidate * _gate_derivative(reset_gate),
        ]
        input_proj_grads = np.stack([*gate_derivs, candidate_deriv], 1)
        recurrent_proj_grads = np.stack([*gate_derivs, candidate_deriv * reset_gate], 1)

        output_state_grads = logit_grads.mT @ self.outputs[direction]
        transposed_weights = self.recurrent[direction].mT.copy()
        state_grad = np.zeros_like(states[0])
        for t in reversed(range(len(steps))):
            state_grad += output_state_grads[t]
            input_proj_grads[t] *= state_grad
            recurrent_proj_grads[t] *= state_grad
            state_grad = state_grad * update_gate[t] + (
                recurrent_proj_grads[t] @ transposed_weights
            ).sum(axis=0)

        input_weights = self.inputs[direction]
        flat_indices = (
            np.arange(input_weights.size)
            .reshape(input_weights.shape)[:, windows]
            .swapaxes(0, 1)
        )
        input_weight_grads = (
            np.bincount(
                flat_indices.ravel(), input_proj_grads.ravel(), input_weights.size
            )
            .reshape(input_weights.shape)
            .astype(input_weights.dtype)
        )
        return (
            input_weight_grads,
            (prev_states.mT[:, None] @ recurrent_proj_grads).sum(axis=0),
            (logit_grads @ states).sum(axis=0),
        )


def train_network(
    windows: np.ndarray,
    labels: np.ndarray,
    hidden: int,
    num_steps: int,
    batch_size: int = 64,
    learning_rate: float = 0.03,
) -> ByteNetwork:
    """Train a network on windows and their class indices, using Adam and class-balanced sampling."""
    rng = np.random.default_rng(0)
    class_sizes = np.bincount(labels)
    network = ByteNetwork.untrained(len(class_sizes), hidden, rng)
    first_moments, second_moments = (
        [np.zeros_like(param) for param in network] for _ in range(2)
    )
    batches = rng.choice(
        len(labels),
        (num_steps, batch_size),
        p=1 / (class_sizes[labels] * len(class_sizes)),
    )
    for step, batch_indices in enumerate(batches, 1):
        gradients = network.gradients(windows[:, batch_indices], labels[batch_indices])
        norm = max(1.0, sum(float((grad**2).sum()) for grad in gradients) ** 0.5)
        step_size = (
            learning_rate
            * min(1.0, 2 * (1 - (step - 1) / num_steps))
            * (1 - 0.99**step) ** 0.5
            / (1 - 0.9**step)
        )
        for weights, gradient, first_moment, second_moment in zip(
            network, gradients, first_moments, second_moments
        ):
            first_moment += 0.1 * (gradient / norm - first_moment)
            second_moment += 0.01 * ((gradient / norm) ** 2 - second_moment)
            weights -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
    return network


def _aligned_zeros(shape: tuple[int, ...], dtype: np.dtype) -> np.ndarray:
    """Allocate a zeroed, cache-line-aligned array so SIMD loads and stores do not span two cache lines."""
    num_bytes = math.prod(shape) * dtype.itemsize
    buffer = np.zeros(num_bytes + _CACHE_LINE, np.uint8)
    return (
        buffer[-buffer.ctypes.data % _CACHE_LINE :][:num_bytes]
        .view(dtype)
        .reshape(shape)
    )


def _softsign_in_place(values: np.ndarray, scratch: np.ndarray) -> None:
    np.abs(values, out=scratch)
    scratch += _ONE
    values /= scratch


def _gate_activation_in_place(values: np.ndarray, scratch: np.ndarray) -> None:
    """Apply softsign in place, rescaled to the range (0, 1)."""
    _softsign_in_place(values, scratch)
    values *= _HALF
    values += _HALF


def _gate_derivative(gate: np.ndarray) -> np.ndarray:
    return 2 * np.minimum(gate, 1 - gate) ** 2
