"""Forward and backward passes for a bidirectional GRU with attention pooling.

Inputs have shape (steps, windows, features). Internally, windows are on the last axis so that each
gate is a contiguous block, and both directions are computed together along the second axis.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

Weights = dict[str, np.ndarray]


def init_weights(n_inputs: int, n_hidden: int, rng: np.random.Generator) -> Weights:
    """Initialize random weights. Each direction's rows are ordered update, reset, candidate."""

    def sample_normal(*shape: int) -> np.ndarray:
        return rng.normal(0, shape[-1] ** -0.5, shape).astype(np.float32)

    return {
        "input": sample_normal(2, 3 * n_hidden, n_inputs),
        "recurrent": sample_normal(2, 3 * n_hidden, n_hidden),
        "bias": np.zeros((2, 3 * n_hidden, 1), np.float32),
        "attention": sample_normal(2 * n_hidden),
        "output": sample_normal(2 * n_hidden),
        "output_bias": np.zeros(1, np.float32),
    }


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def logits(weights: Weights, inputs: np.ndarray, mask: np.ndarray) -> np.ndarray:
    """Return the logit for each window, attending only to steps where ``mask`` is true."""
    states = np.stack([state for state, *_ in _steps(weights, inputs)])
    return _attention_pool(weights, _concat_directions(states), mask)[0]


def compute_gradients(
    weights: Weights, inputs: np.ndarray, mask: np.ndarray, labels: np.ndarray
) -> tuple[Weights, np.ndarray]:
    """Return the gradients of the mean cross-entropy loss with respect to weights and inputs."""
    activations = list(_steps(weights, inputs))
    states = _concat_directions(np.stack([state for state, *_ in activations]))
    window_logits, attention, values = _attention_pool(weights, states, mask)

    d_logits = ((sigmoid(window_logits) - labels) / len(labels)).astype(inputs.dtype)
    d_values = attention * d_logits
    d_scores = d_values * (values - (attention * values).sum(axis=0))
    grads = {name: np.zeros_like(value) for name, value in weights.items()}
    grads["output_bias"] += d_logits.sum()
    grads["output"] += np.einsum("thw,tw->h", states, d_values)
    grads["attention"] += np.einsum("thw,tw->h", states, d_scores)
    d_states = weights["output"][:, None] * d_values[:, None]
    d_states += weights["attention"][:, None] * d_scores[:, None]
    d_forward_states, d_backward_states = np.split(d_states, 2, axis=1)
    d_states = np.stack([d_forward_states, d_backward_states[::-1]], axis=1)

    d_state = np.zeros_like(d_states[0])
    d_inputs = np.zeros_like(inputs)
    for step in reversed(range(len(activations))):
        _, prev_state, update, reset, candidate, candidate_proj = activations[step]
        d_state = d_state + d_states[step]
        d_candidate = d_state * update * (1 - candidate**2)
        d_update = d_state * (candidate - prev_state) * update * (1 - update)
        d_reset = d_candidate * candidate_proj * reset * (1 - reset)
        d_input_proj = np.concatenate([d_update, d_reset, d_candidate], axis=1)
        d_hidden_proj = np.concatenate([d_update, d_reset, d_candidate * reset], axis=1)
        grads["input"] += d_input_proj @ inputs[[step, ~step]]
        grads["recurrent"] += d_hidden_proj @ prev_state.mT
        grads["bias"] += d_input_proj.sum(axis=2, keepdims=True)
        d_forward, d_backward = d_input_proj.mT @ weights["input"]
        d_inputs[step] += d_forward
        d_inputs[~step] += d_backward
        d_state = d_state * (1 - update) + weights["recurrent"].mT @ d_hidden_proj
    return grads, d_inputs


class Adam:
    """Adam optimizer (Kingma and Ba, 2015) with the default decay rates. Updates weights in place."""

    def __init__(self, weights: Weights):
        self._weights, self._steps = weights, 0
        self._means = {name: np.zeros_like(value) for name, value in weights.items()}
        self._squares = {name: np.zeros_like(value) for name, value in weights.items()}

    def step(self, grads: Weights, learning_rate: float) -> None:
        """Apply one optimization step to the weights."""
        self._steps += 1
        learning_rate *= (1 - 0.999**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        for name, grad in grads.items():
            self._means[name] += 0.1 * (grad - self._means[name])
            self._squares[name] += 0.001 * (grad**2 - self._squares[name])
            self._weights[name] -= (
                learning_rate
                * self._means[name]
                / (np.sqrt(self._squares[name]) + 1e-8)
            )


def _steps(weights: Weights, inputs: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield each step's hidden state for both directions and the activations needed for backprop."""
    n_hidden = weights["recurrent"].shape[2]
    state = np.zeros((2, n_hidden, inputs.shape[1]), inputs.dtype)
    for step in range(len(inputs)):
        input_proj = weights["input"] @ inputs[[step, ~step]].mT + weights["bias"]
        hidden_proj = weights["recurrent"] @ state
        gates = sigmoid(input_proj[:, : 2 * n_hidden] + hidden_proj[:, : 2 * n_hidden])
        update = gates[:, :n_hidden]
        reset = gates[:, n_hidden:]
        candidate_proj = hidden_proj[:, 2 * n_hidden :]
        candidate = np.tanh(input_proj[:, 2 * n_hidden :] + reset * candidate_proj)
        prev_state = state
        state = state + update * (candidate - state)
        yield state, prev_state, update, reset, candidate, candidate_proj


def _concat_directions(states: np.ndarray) -> np.ndarray:
    """Concatenate the forward and backward hidden states at each position in the window."""
    return np.concatenate([states[:, 0], states[::-1, 1]], axis=1)


def _attention_pool(
    weights: Weights, states: np.ndarray, mask: np.ndarray
) -> tuple[np.ndarray, ...]:
    scores = np.where(mask, weights["attention"] @ states, -np.inf)
    attention = np.exp(scores - scores.max(axis=0))
    attention /= attention.sum(axis=0)
    values = weights["output"] @ states
    return (attention * values).sum(axis=0) + weights["output_bias"], attention, values
