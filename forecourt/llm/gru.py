"""A bidirectional GRU (Cho et al., 2014) that predicts a class distribution for every byte in a window.

Both directions are computed in the same vectorized operations. Hidden states have shape (direction, window, unit), and
the three gates (update, reset, candidate) are stacked along an additional leading axis.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

# Pads a window past the end of its text. Its input weights stay zero, so it leaves the initial hidden state unchanged.
PADDING_ID = 256
VOCAB_SIZE = PADDING_ID + 1


class Weights(NamedTuple):
    inputs: np.ndarray  # gate, direction * VOCAB_SIZE + token id, unit
    recurrent: np.ndarray  # gate, direction, unit, unit
    outputs: np.ndarray  # direction, class, unit
    bias: np.ndarray  # class, 1


class _Step(NamedTuple):
    previous: np.ndarray
    gates: np.ndarray
    recalled: np.ndarray
    proposal: np.ndarray
    state: np.ndarray


def init_weights(n_classes: int, units: int, rng: np.random.Generator) -> Weights:
    def normal(scale: float, *shape: int) -> np.ndarray:
        return rng.normal(0, scale, shape).astype(np.float32)

    inputs = normal(0.1, 3, 2 * VOCAB_SIZE, units)
    # Initialize update gates from open to nearly closed, so units cover timescales from characters to whole phrases.
    inputs[0] += np.linspace(1, -4, units, dtype=np.float32)
    inputs[:, PADDING_ID::VOCAB_SIZE] = 0
    recurrent = normal(0.5 / units**0.5, 3, 2, units, units)
    outputs = normal(1 / units**0.5, 2, n_classes, units)
    return Weights(inputs, recurrent, outputs, np.zeros((n_classes, 1), np.float32))


def _input_weight_indices(windows: np.ndarray) -> np.ndarray:
    """Return the input weight row index for each (step, direction, window)."""
    forward = windows.T.astype(np.intp)
    return np.stack([forward, forward[::-1] + VOCAB_SIZE], axis=1)


def _unroll(weights: Weights, indices: np.ndarray) -> Iterator[_Step]:
    """Run the forward pass, yielding each time step. This is the hot path, so arithmetic is done in place."""
    state = np.zeros(
        (*indices.shape[1:], weights.inputs.shape[-1]), weights.inputs.dtype
    )
    for step_indices in indices:
        input_proj = weights.inputs.take(step_indices, axis=1, mode="clip")
        hidden_proj = state @ weights.recurrent
        gates, candidate = input_proj[:2], input_proj[2]
        gates += hidden_proj[:2]
        _sigmoid_in_place(gates)
        candidate += gates[1] * hidden_proj[2]
        np.tanh(candidate, out=candidate)
        prev_state, state = state, candidate - state
        state *= gates[0]
        state += prev_state
        yield _Step(prev_state, gates, hidden_proj[2], candidate, state)


def _sigmoid_in_place(values: np.ndarray) -> None:
    """Apply the logistic sigmoid in place."""
    values *= 0.5
    np.tanh(values, out=values)
    values *= 0.5
    values += 0.5


def _compute_class_probabilities(
    weights: Weights, steps: Iterator[_Step] | list[_Step]
) -> np.ndarray:
    output_proj = np.stack(
        [weights.outputs @ step.state.swapaxes(1, 2) for step in steps]
    )
    logits = output_proj[:, 0] + output_proj[::-1, 1] + weights.bias
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def probabilities(weights: Weights, windows: np.ndarray) -> np.ndarray:
    """Map token ids of shape (window, position) to class probabilities of shape (position, class, window)."""
    return _compute_class_probabilities(
        weights, _unroll(weights, _input_weight_indices(windows))
    )


def compute_gradients(
    weights: Weights, windows: np.ndarray, labels: np.ndarray
) -> Weights:
    """Backpropagate the mean cross-entropy loss through time. `labels` holds the class of each token in `windows`."""
    indices = _input_weight_indices(windows)
    steps = list(_unroll(weights, indices))
    valid_mask = (windows.T != PADDING_ID)[:, None]
    one_hot = labels.T[:, None] == np.arange(len(weights.bias))[:, None]
    d_logits = (
        (_compute_class_probabilities(weights, steps) - one_hot)
        * valid_mask
        / int(valid_mask.sum())
    )
    d_output_projs = np.stack([d_logits, d_logits[::-1]], axis=1)

    d_recurrent = np.zeros_like(weights.recurrent)
    d_outputs = np.zeros_like(weights.outputs)
    d_state = np.zeros_like(steps[0].state)
    d_input_projs = np.empty((len(steps), 3, *d_state.shape), d_state.dtype)
    recurrent_transposed = np.ascontiguousarray(weights.recurrent.swapaxes(2, 3))
    for step, d_output_proj, d_input_proj in zip(
        steps[::-1], d_output_projs[::-1], d_input_projs[::-1], strict=True
    ):
        update, reset = step.gates
        d_outputs += d_output_proj @ step.state
        d_state += d_output_proj.swapaxes(1, 2) @ weights.outputs
        d_input_proj[2] = d_state * update * (1 - step.proposal**2)
        d_input_proj[1] = d_input_proj[2] * step.recalled
        d_input_proj[0] = d_state * (step.proposal - step.previous)
        d_input_proj[:2] *= step.gates * (1 - step.gates)
        d_hidden_proj = d_input_proj.copy()
        d_hidden_proj[2] *= reset
        d_recurrent += step.previous.swapaxes(1, 2) @ d_hidden_proj
        d_state = d_state * (1 - update) + (d_hidden_proj @ recurrent_transposed).sum(
            axis=0
        )

    flat_indices = (
        np.arange(weights.inputs.size)
        .reshape(weights.inputs.shape)
        .take(indices, axis=1)
    )
    d_inputs = np.bincount(
        flat_indices.ravel(), d_input_projs.swapaxes(0, 1).ravel(), weights.inputs.size
    )
    d_inputs = d_inputs.reshape(weights.inputs.shape).astype(d_state.dtype)
    d_inputs[:, PADDING_ID::VOCAB_SIZE] = 0
    return Weights(d_inputs, d_recurrent, d_outputs, d_logits.sum(axis=(0, 2))[:, None])


def train(
    weights: Weights,
    batches: Iterator[tuple[np.ndarray, np.ndarray]],
    steps: int,
    lr: float = 0.03,
) -> None:
    """Train the weights in place with Adam, decaying the learning rate towards zero."""
    moments1, moments2 = ([np.zeros_like(param) for param in weights] for _ in range(2))
    for step in range(1, steps + 1):
        step_size = (
            lr
            * min(1, 2 * (steps - step + 1) / steps)
            * (1 - 0.99**step) ** 0.5
            / (1 - 0.9**step)
        )
        for param, grad, m, v in zip(
            weights,
            compute_gradients(weights, *next(batches)),
            moments1,
            moments2,
            strict=True,
        ):
            m += 0.1 * (grad - m)
            v += 0.01 * (grad**2 - v)
            param -= step_size * m / (np.sqrt(v) + 1e-8)
