"""A gated recurrent unit (GRU) language model with a class-factored softmax, for training and scoring in one task.

A *stream* concatenates the tokens of several documents, each terminated by ``EOS_ID``. It is split into a batch of
sequences and processed in windows of a few time steps. The hidden state carries over between windows and is reset
only after ``EOS_ID``. Window activations have shape (steps, features, batch).
"""

import math
from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from starmart.llm.arrays import offsets

EOS_ID = 0
MAX_BATCH_SIZE = 256
TRAINING_WINDOW_SIZE = 16
SCORING_WINDOW_SIZE = 64
# Limit the batch size to keep sequences about this long, so that a short stream still yields many updates.
_MIN_SEQUENCE_LENGTH = 1024


class Weights(NamedTuple):
    """Views into the flat parameter vector that tasks exchange and optimisers update."""

    embedding: np.ndarray
    input: np.ndarray
    gate_bias: np.ndarray
    recurrent: np.ndarray
    classes: np.ndarray
    class_bias: np.ndarray
    symbols: np.ndarray
    symbol_bias: np.ndarray


class _ForwardCache(NamedTuple):
    """Activations from a window's forward pass, cached for the backward pass."""

    embedded: np.ndarray
    before: np.ndarray
    recalled: np.ndarray
    gates: np.ndarray
    states: np.ndarray


def _softmax(logits: np.ndarray, targets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Overwrite logits with unnormalised probabilities; return the column sums and target log probabilities."""
    logits -= logits.max(axis=0)
    target_logits = logits[targets, np.arange(len(targets))]
    normalisers = np.exp(logits, out=logits).sum(axis=0)
    return normalisers, target_logits - np.log(normalisers)


class Adam:
    """The Adam optimiser for a flat parameter vector, with gradients clipped to a norm of 1."""

    def __init__(self, values: np.ndarray, rate: float):
        self.values = values.copy()
        self._rate = rate
        self._updates = 0
        self._mean = np.zeros_like(values)
        self._square = np.zeros_like(values)

    def update(self, gradient: np.ndarray) -> None:
        self._updates += 1
        # The epsilon keeps the moments of unused weights from decaying into slow subnormal numbers.
        gradient = gradient / max(1.0, float(np.linalg.norm(gradient))) + 1e-15
        self._mean += 0.1 * (gradient - self._mean)
        self._square += 0.01 * (gradient * gradient - self._square)
        step_size = (
            self._rate * math.sqrt(1 - 0.99**self._updates) / (1 - 0.9**self._updates)
        )
        self.values -= step_size * self._mean / (np.sqrt(self._square) + 1e-6)


class GRUNetwork:
    """A GRU architecture with externally stored weights, where P(token) = P(class) * P(token | class).

    Args:
        counts: Token frequencies, with ``EOS_ID`` first and the rest in roughly descending order. Classes are
            contiguous token ranges with equal sums of sqrt(count), so frequent tokens fall in small classes.
    """

    def __init__(self, counts: np.ndarray, hidden: int, embedded: int, classes: int):
        self._counts, self._hidden = counts + 1.0, hidden
        sqrt_counts = np.sqrt(self._counts)
        bins = (
            (np.cumsum(sqrt_counts) - sqrt_counts) * classes // sqrt_counts.sum()
        ).astype(int)
        _, class_starts, class_ids = np.unique(
            bins, return_index=True, return_inverse=True
        )
        self._class_bounds = np.append(class_starts, len(counts))
        self._class_of = class_ids.astype(np.int16)
        self._shapes = Weights(
            embedding=(len(counts), embedded),
            input=(3 * hidden, embedded),
            gate_bias=(3 * hidden, 1),
            recurrent=(3 * hidden, hidden),
            classes=(len(class_starts), hidden),
            class_bias=(len(class_starts), 1),
            symbols=(len(counts), hidden),
            symbol_bias=(len(counts), 1),
        )
        self._offsets = offsets([math.prod(shape) for shape in self._shapes])

    def _unpack(self, flat: np.ndarray) -> Weights:
        return Weights(
            *(
                flat[a:b].reshape(shape)
                for (a, b), shape in zip(pairwise(self._offsets), self._shapes)
            )
        )

    def initial_weights(self, seed: int = 0) -> np.ndarray:
        """Return randomly initialised weights that predict the unigram distribution."""
        params = np.zeros(self._offsets[-1], np.float32)
        rng = np.random.default_rng(seed)
        weights = self._unpack(params)
        for matrix, std in (
            (weights.embedding, 0.1),
            (weights.input, 0.25),
            (weights.recurrent, 0.1),
        ):
            matrix[:] = rng.normal(0, std, matrix.shape)
        # Initialise the update gate biases for memory timescales from a few steps to dozens.
        weights.gate_bias[: self._hidden, 0] = np.linspace(0, 4, self._hidden)
        weights.class_bias[:, 0] = np.log(np.bincount(self._class_of, self._counts))
        weights.symbol_bias[:, 0] = np.log(self._counts)
        return params

    def _forward(
        self, weights: Weights, inputs: np.ndarray, state: np.ndarray
    ) -> _ForwardCache:
        hidden_size = self._hidden
        embedded = weights.embedding.take(inputs, axis=0)
        gates = weights.input @ embedded.transpose(0, 2, 1)
        gates += weights.gate_bias
        hidden_proj = np.empty_like(gates)
        prev_states, states = np.empty((2, len(inputs), *state.shape), state.dtype)
        for step, state_mask in enumerate((inputs != EOS_ID).astype(state.dtype)):
            state = np.multiply(state, state_mask, out=prev_states[step])
            np.matmul(weights.recurrent, state, out=hidden_proj[step])
            sigmoid_gates = gates[step, : 2 * hidden_size]
            candidate = gates[step, 2 * hidden_size :]
            sigmoid_gates += hidden_proj[step, : 2 * hidden_size]
            sigmoid_gates *= 0.5
            np.tanh(sigmoid_gates, out=sigmoid_gates)
            sigmoid_gates *= 0.5
            sigmoid_gates += 0.5
            candidate += (
                sigmoid_gates[hidden_size:] * hidden_proj[step, 2 * hidden_size :]
            )
            np.tanh(candidate, out=candidate)
            state = np.add(
                candidate,
                sigmoid_gates[:hidden_size] * (state - candidate),
                out=states[step],
            )
        return _ForwardCache(embedded, prev_states, hidden_proj, gates, states)

    def _backward(
        self,
        weights: Weights,
        grads: Weights,
        inputs: np.ndarray,
        cache: _ForwardCache,
        d_states: np.ndarray,
    ) -> None:
        """Backpropagate hidden state gradients into ``grads``, truncating at the start of the window."""
        hidden_size = self._hidden
        d_gates, d_hidden_proj = np.empty((2, *cache.gates.shape), d_states.dtype)
        state_mask = (inputs != EOS_ID).astype(d_states.dtype)
        d_next = 0
        for step in reversed(range(len(inputs))):
            update, reset, candidate = cache.gates[step].reshape(3, hidden_size, -1)
            d_update, d_reset, d_candidate = d_gates[step].reshape(3, hidden_size, -1)
            d_state = d_states[step] + d_next
            d_carry = d_state * update
            d_state -= d_carry
            np.multiply(d_state, 1 - candidate * candidate, out=d_candidate)
            np.multiply(d_state, cache.states[step] - candidate, out=d_update)
            d_candidate_proj = np.multiply(
                d_candidate, reset, out=d_hidden_proj[step, 2 * hidden_size :]
            )
            np.multiply(
                d_candidate_proj * (1 - reset),
                cache.recalled[step, 2 * hidden_size :],
                out=d_reset,
            )
            d_hidden_proj[step, : 2 * hidden_size] = d_gates[step, : 2 * hidden_size]
            d_next = (d_carry + weights.recurrent.T @ d_hidden_proj[step]) * state_mask[
                step
            ]
        grads.recurrent[:] = (d_hidden_proj @ cache.before.transpose(0, 2, 1)).sum(
            axis=0
        )
        grads.input[:] = (d_gates @ cache.embedded).sum(axis=0)
        grads.gate_bias[:, 0] = d_gates.sum(axis=0).sum(axis=1)
        for feature, d_embedded in enumerate(
            (weights.input.T @ d_gates).transpose(1, 0, 2)
        ):
            grads.embedding[:, feature] = np.bincount(
                inputs.ravel(), d_embedded.ravel(), len(grads.embedding)
            )

    def _predict(
        self,
        weights: Weights,
        states: np.ndarray,
        targets: np.ndarray,
        grads: Weights | None = None,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the log probability of each target in a window, or 0 for padding (negative targets).

        If ``grads`` is given, also write the output layer gradients to it and return the hidden state gradients.
        """
        valid_indices = np.flatnonzero(targets >= 0)
        order = valid_indices[
            np.argsort(self._class_of[targets.ravel()[valid_indices]], kind="stable")
        ]
        tokens = targets.ravel()[order]
        classes = self._class_of[tokens]
        features = (
            states.transpose(0, 2, 1).reshape(-1, self._hidden).take(order, axis=0)
        )
        log_probs = np.zeros(len(order))
        d_features = np.zeros_like(features)

        def apply_layer(
            weight_name: str,
            bias_name: str,
            outputs: slice,
            rows: slice,
            labels: np.ndarray,
        ) -> None:
            layer = getattr(weights, weight_name)[outputs]
            logits = layer @ features[rows].T
            logits += getattr(weights, bias_name)[outputs]
            normalisers, label_log_probs = _softmax(logits, labels)
            log_probs[rows] += label_log_probs
            if grads:
                logits *= 1 / normalisers
                logits[
                    labels, np.arange(len(labels))
                ] -= 1  # The buffer now holds the gradient of the logits.
                getattr(grads, weight_name)[outputs] = logits @ features[rows]
                getattr(grads, bias_name)[outputs, 0] = logits.sum(axis=1)
                d_features[rows] += logits.T @ layer

        apply_layer("classes", "class_bias", slice(None), slice(None), classes)
        row_bounds = np.searchsorted(
            classes, np.arange(len(self._class_bounds))
        ).tolist()
        for (first, last), (start, stop) in zip(
            pairwise(self._class_bounds.tolist()), pairwise(row_bounds)
        ):
            if last - first > 1 and start < stop:
                apply_layer(
                    "symbols",
                    "symbol_bias",
                    slice(first, last),
                    slice(start, stop),
                    tokens[start:stop] - first,
                )
        all_log_probs = np.zeros(targets.size)
        d_states = np.zeros((targets.size, self._hidden), d_features.dtype)
        all_log_probs[order] = log_probs
        if grads:
            d_states[order] = d_features
        return all_log_probs.reshape(targets.shape), d_states.reshape(
            *targets.shape, -1
        ).transpose(0, 2, 1)

    def gradient(
        self,
        params: np.ndarray,
        inputs: np.ndarray,
        targets: np.ndarray,
        state: np.ndarray,
    ) -> tuple[float, np.ndarray, np.ndarray]:
        """Return the negative log-likelihood of one window, its gradient, and the final hidden state."""
        gradient = np.zeros_like(params)
        weights = self._unpack(params)
        grads = self._unpack(gradient)
        cache = self._forward(weights, inputs, state)
        log_probs, d_states = self._predict(weights, cache.states, targets, grads)
        self._backward(weights, grads, inputs, cache, np.ascontiguousarray(d_states))
        return -log_probs.sum(), gradient, cache.states[-1]

    def train(self, optimiser: Adam, stream: np.ndarray) -> None:
        """Train for one pass over a stream, using backpropagation through time truncated at each window."""
        batch_size = min(MAX_BATCH_SIZE, math.ceil(len(stream) / _MIN_SEQUENCE_LENGTH))
        bounds = np.arange(batch_size + 1) * len(stream) // batch_size
        state = np.zeros((self._hidden, batch_size), np.float32)
        for _, inputs, targets in _iter_windows(stream, bounds, TRAINING_WINDOW_SIZE):
            _, gradient, state = self.gradient(
                optimiser.values, inputs, targets, state[:, : inputs.shape[1]]
            )
            optimiser.update(gradient / (batch_size * TRAINING_WINDOW_SIZE))

    def log_probabilities(
        self, params: np.ndarray, stream: np.ndarray, steps: int = SCORING_WINDOW_SIZE
    ) -> np.ndarray:
        """Return each token's natural log probability, conditioned on all preceding tokens in its document."""
        weights = self._unpack(params)
        log_probs = np.zeros(len(stream))
        starts = np.append(0, np.flatnonzero(stream == EOS_ID) + 1)
        bounds = np.unique(
            starts[
                np.searchsorted(
                    starts,
                    np.arange(MAX_BATCH_SIZE + 1) * len(stream) // MAX_BATCH_SIZE,
                )
            ]
        )
        state = np.zeros((self._hidden, len(bounds) - 1), params.dtype)
        for positions, inputs, targets in _iter_windows(stream, bounds, steps):
            states = self._forward(weights, inputs, state[:, : inputs.shape[1]]).states
            log_probs[positions[targets >= 0]] = self._predict(
                weights, states, targets
            )[0][targets >= 0]
            state = states[-1]
        return log_probs


def _iter_windows(
    stream: np.ndarray, bounds: np.ndarray, steps: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the stream positions, inputs and targets of each window over the sequences delimited by ``bounds``.

    Sequences are sorted longest first and dropped from the batch once exhausted. Targets are padded with -1.
    """
    order = np.argsort(-np.diff(bounds), kind="stable")
    starts = bounds[:-1][order]
    ends = bounds[1:][order]
    for offset in range(0, ends[0] - starts[0], steps):
        num_active = np.count_nonzero(starts + offset < ends)
        positions = starts[:num_active] + np.arange(offset, offset + steps)[:, None]
        # Index -1 wraps to the stream's trailing EOS_ID, which serves as the input for the first token.
        inputs = stream[np.minimum(positions, ends[:num_active]) - 1].astype(np.intp)
        yield positions, inputs, np.where(
            positions < ends[:num_active], stream.take(positions, mode="clip"), -1
        )
