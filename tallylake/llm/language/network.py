"""A bidirectional GRU (Cho et al., 2014) that classifies every byte in a window.

Each time step is vectorized across both directions and a batch of windows. Arrays use the axis order
(time, gate, direction, window, unit), omitting axes that do not apply.
"""

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np

# Padding byte for partial windows. It never occurs in valid UTF-8.
PAD = 0xFF

_UPDATE, _RESET, _CANDIDATE = range(3)
_ADAM_DECAYS = (0.9, 0.99)


class Weights(NamedTuple):
    """Per-gate byte embeddings and recurrent weights, plus the output layer's weights and bias."""

    inputs: np.ndarray
    recurrent: np.ndarray
    output: np.ndarray
    bias: np.ndarray


def init_weights(units: int, n_labels: int, rng: np.random.Generator) -> Weights:
    """Initialize small random weights, biasing the update gates towards retaining the previous state."""
    inputs = rng.normal(0, 0.2, (3, 2, 256, units))
    inputs[_UPDATE] -= 0.5
    recurrent = rng.normal(0, 0.5 / np.sqrt(units), (3, 2, units, units))
    output = rng.normal(0, 1 / np.sqrt(units), (2, n_labels, units))
    return Weights(
        *(
            array.astype(np.float32)
            for array in (inputs, recurrent, output, np.zeros((n_labels, 1)))
        )
    )


def label_probabilities(weights: Weights, windows: np.ndarray) -> np.ndarray:
    """Return label probabilities of shape (time, label, window) for input bytes of shape (window, time)."""
    return _softmax(
        weights, _compute_hidden_states(weights, _encode_bidirectional(windows))
    )


def loss_and_gradients(
    weights: Weights, windows: np.ndarray, labels: np.ndarray
) -> tuple[float, Weights]:
    """Compute mean cross-entropy over non-padding bytes, and its gradients by backpropagation through time."""
    input_ids = _encode_bidirectional(windows)
    tape = []
    states = _compute_hidden_states(weights, input_ids, tape)
    loss_weights = ((windows.T != PAD) / np.count_nonzero(windows != PAD)).astype(
        states.dtype
    )
    target_index = (slice(None), labels, np.arange(len(labels)))

    d_logits = _softmax(weights, states)
    loss = -float((loss_weights * np.log(d_logits[target_index] + 1e-30)).sum())
    d_logits[target_index] -= 1
    d_logits *= loss_weights[:, None]
    d_direction_logits = np.stack([d_logits, d_logits[::-1]], axis=1)
    d_states = d_direction_logits.swapaxes(2, 3) @ weights.output

    d_inputs = np.empty((len(states), 3, *states.shape[1:]), states.dtype)
    d_recurrent = np.zeros_like(weights.recurrent)
    d_state = np.zeros_like(states[0])
    for time in reversed(range(len(states))):
        (update, reset, candidate), candidate_hidden_proj, prev_state = tape[time]
        d_state += d_states[time]
        d_gates = d_inputs[time]
        d_gates[_CANDIDATE] = d_state * update * (1 - candidate**2)
        d_gates[_UPDATE] = (
            d_state * (candidate - prev_state) * 2 * update * (1 - update)
        )
        d_gates[_RESET] = (
            d_gates[_CANDIDATE] * candidate_hidden_proj * 2 * reset * (1 - reset)
        )
        d_hidden_proj = d_gates.copy()
        d_hidden_proj[_CANDIDATE] *= reset
        d_recurrent += prev_state.swapaxes(1, 2) @ d_hidden_proj
        d_state = d_state * (1 - update) + (
            d_hidden_proj @ weights.recurrent.swapaxes(2, 3)
        ).sum(axis=0)

    grads_by_unit = d_inputs.transpose(1, 4, 0, 2, 3).reshape(-1, input_ids.size)
    grads_by_input_id = np.array(
        [np.bincount(input_ids.ravel(), grads, 2 * 256) for grads in grads_by_unit],
        states.dtype,
    )
    d_embeddings = grads_by_input_id.reshape(3, -1, 2, 256).transpose(0, 2, 3, 1)
    return loss, Weights(
        d_embeddings,
        d_recurrent,
        (d_direction_logits @ states).sum(axis=0),
        d_logits.sum(axis=(0, 2))[:, None],
    )


def train(
    weights: Weights,
    batches: Iterable[tuple[np.ndarray, np.ndarray]],
    learning_rates: Iterable[float],
) -> None:
    """Update ``weights`` in place with Adam, consuming one (windows, labels) batch per learning rate."""
    first_moments, second_moments = (
        [np.zeros_like(param) for param in weights] for _ in range(2)
    )
    for step, (lr, (windows, labels)) in enumerate(
        zip(learning_rates, batches, strict=False), start=1
    ):
        _, gradients = loss_and_gradients(weights, windows, labels)
        bias_corrected_lr = (
            lr * np.sqrt(1 - _ADAM_DECAYS[1] ** step) / (1 - _ADAM_DECAYS[0] ** step)
        )
        for param, gradient, first_moment, second_moment in zip(
            weights, gradients, first_moments, second_moments, strict=True
        ):
            first_moment += (1 - _ADAM_DECAYS[0]) * (gradient - first_moment)
            second_moment += (1 - _ADAM_DECAYS[1]) * (gradient**2 - second_moment)
            param -= bias_corrected_lr * first_moment / (np.sqrt(second_moment) + 1e-7)


def _encode_bidirectional(windows: np.ndarray) -> np.ndarray:
    """Return embedding indices for both directions. The backward sequence is reversed and uses its own 256 rows."""
    forward_ids = windows.T.astype(np.intp)
    return np.ascontiguousarray(
        np.stack([forward_ids, forward_ids[::-1] + 256], axis=1)
    )


def _compute_hidden_states(
    weights: Weights, input_ids: np.ndarray, tape: list | None = None
) -> np.ndarray:
    """Return the hidden state after each time step. If given, ``tape`` records activations for backpropagation."""
    units = weights.inputs.shape[-1]
    embeddings = weights.inputs.reshape(3, 2 * 256, units)
    states = np.empty((*input_ids.shape, units), embeddings.dtype)
    prev_state = np.zeros_like(states[0])
    for step_input_ids, state in zip(input_ids, states, strict=True):
        gates = embeddings.take(step_input_ids, axis=1)
        hidden_proj = prev_state @ weights.recurrent
        # (1 + tanh x) / 2 equals sigmoid(2x) and is much faster than an exponential and a division.
        sigmoid_gates = gates[:_CANDIDATE]
        sigmoid_gates += hidden_proj[:_CANDIDATE]
        np.tanh(sigmoid_gates, out=sigmoid_gates)
        sigmoid_gates += 1
        sigmoid_gates *= 0.5
        update, reset, candidate = gates
        candidate += reset * hidden_proj[_CANDIDATE]
        np.tanh(candidate, out=candidate)
        np.subtract(candidate, prev_state, out=state)
        state *= update
        state += prev_state
        if tape is not None:
            tape.append((gates, hidden_proj[_CANDIDATE], prev_state))
        prev_state = state
    return states


def _softmax(weights: Weights, states: np.ndarray) -> np.ndarray:
    direction_logits = weights.output @ states.swapaxes(2, 3)
    scores = direction_logits[:, 0] + direction_logits[::-1, 1] + weights.bias
    scores -= scores.max(axis=1, keepdims=True)
    np.exp(scores, out=scores)
    scores /= scores.sum(axis=1, keepdims=True)
    return scores
