"""A bidirectional GRU with attention pooling, and its gradients."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

Weights = dict[str, np.ndarray]


class _StepCache(NamedTuple):
    """Activations of one time step in both directions, cached for backpropagation."""

    inputs: np.ndarray
    before: np.ndarray
    gates: np.ndarray
    recalled: np.ndarray
    proposal: np.ndarray


def init_weights(
    input_size: int, hidden_size: int, rng: np.random.Generator
) -> Weights:
    """Initialize the weights. The first axis is the direction: forward, then backward."""

    def scaled_normal(*shape: int) -> np.ndarray:
        return (rng.standard_normal(shape) / np.sqrt(shape[-1])).astype(np.float32)

    return {
        "input": scaled_normal(2, 3 * hidden_size, input_size),
        "recurrent": scaled_normal(2, 3 * hidden_size, hidden_size),
        "bias": np.zeros((2, 3 * hidden_size, 1), np.float32),
        # Projects a hidden state to its word's attention score and logit.
        "readout": scaled_normal(2, 2, hidden_size) / 4,
        "offset": np.zeros(1, np.float32),
    }


class ForwardPass:
    """A forward pass over windows of input vectors, shaped (time step, window, feature).

    ``logits`` holds one logit per window. Within a step the windows are the last axis, so that
    every gate is a contiguous block, and both directions advance in the same array operations.
    """

    def __init__(
        self, weights: Weights, windows: np.ndarray, for_training: bool = False
    ):
        self._weights = weights
        self._steps = []
        self._states = []
        seq_len, batch_size, _ = windows.shape
        hidden_size = weights["recurrent"].shape[2]
        state = np.zeros((2, hidden_size, batch_size), windows.dtype)
        readouts = np.empty((seq_len, 2, 2, batch_size), windows.dtype)
        for t in range(seq_len):
            inputs = windows[[t, seq_len - 1 - t]]
            input_proj = weights["input"] @ inputs.swapaxes(1, 2) + weights["bias"]
            hidden_proj = weights["recurrent"] @ state
            gates = sigmoid(
                input_proj[:, : 2 * hidden_size] + hidden_proj[:, : 2 * hidden_size]
            )
            update = gates[:, :hidden_size]
            reset = gates[:, hidden_size:]
            candidate_proj = hidden_proj[:, 2 * hidden_size :]
            candidate = np.tanh(
                input_proj[:, 2 * hidden_size :] + reset * candidate_proj
            )
            prev_state = state
            state = candidate + update * (state - candidate)
            readouts[t] = weights["readout"] @ state
            if for_training:
                self._steps.append(
                    _StepCache(inputs, prev_state, gates, candidate_proj, candidate)
                )
                self._states.append(state)
        attention_scores, self._verdicts = (
            readouts[:, 0] + readouts[::-1, 1]
        ).swapaxes(0, 1)
        attention = np.exp(attention_scores - attention_scores.max(axis=0))
        self._attention = attention / attention.sum(axis=0)
        self._pooled = (self._attention * self._verdicts).sum(axis=0)
        self.logits = self._pooled + weights["offset"]

    def gradients(self, d_logits: np.ndarray) -> tuple[Weights, np.ndarray]:
        """Backpropagate ``d_logits`` through time and return the weight and input gradients."""
        weights, seq_len = self._weights, len(self._steps)
        accumulated_names = ("input", "recurrent", "bias", "readout")
        grads = {name: np.zeros_like(weights[name]) for name in accumulated_names}
        grads["offset"] = d_logits.sum(keepdims=True)
        d_word_logits = d_logits * self._attention
        d_outputs = np.stack(
            [d_word_logits * (self._verdicts - self._pooled), d_word_logits], axis=1
        )
        d_readouts = np.stack([d_outputs, d_outputs[::-1]], axis=1)
        d_windows = np.zeros(
            (seq_len, *self._steps[0].inputs.shape[1:]), d_word_logits.dtype
        )
        d_state = np.zeros_like(self._states[0])
        for t in reversed(range(seq_len)):
            inputs, prev_state, gates, candidate_proj, candidate = self._steps[t]
            update, reset = np.split(gates, 2, axis=1)
            grads["readout"] += d_readouts[t] @ self._states[t].swapaxes(1, 2)
            d_state = d_state + weights["readout"].swapaxes(1, 2) @ d_readouts[t]
            d_candidate = d_state * (1 - update) * (1 - candidate**2)
            d_gates = np.concatenate(
                [d_state * (prev_state - candidate), d_candidate * candidate_proj], 1
            )
            d_gates *= gates * (1 - gates)
            d_input_proj = np.concatenate([d_gates, d_candidate], axis=1)
            d_hidden_proj = np.concatenate([d_gates, d_candidate * reset], axis=1)
            grads["input"] += d_input_proj @ inputs
            grads["bias"] += d_input_proj.sum(axis=2, keepdims=True)
            grads["recurrent"] += d_hidden_proj @ prev_state.swapaxes(1, 2)
            d_forward, d_backward = d_input_proj.swapaxes(1, 2) @ weights["input"]
            d_windows[t] += d_forward
            d_windows[seq_len - 1 - t] += d_backward
            d_state = (
                d_state * update + weights["recurrent"].swapaxes(1, 2) @ d_hidden_proj
            )
        return grads, d_windows


class Adam:
    """The Adam optimizer (Kingma and Ba). Updates the given weights in place."""

    def __init__(self, weights: Weights):
        self._weights, self._count = weights, 0
        self._means = {name: np.zeros_like(array) for name, array in weights.items()}
        self._squares = {name: np.zeros_like(array) for name, array in weights.items()}

    def step(self, gradients: Weights, learning_rate: float) -> None:
        """Perform one optimization step."""
        self._count += 1
        for name, gradient in gradients.items():
            self._means[name] += 0.1 * (gradient - self._means[name])
            self._squares[name] += 0.001 * (gradient**2 - self._squares[name])
            mean = self._means[name] / (1 - 0.9**self._count)
            scale = np.sqrt(self._squares[name] / (1 - 0.999**self._count))
            self._weights[name] -= learning_rate * mean / (scale + 1e-6)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    result = np.tanh(0.5 * logits)
    result *= 0.5
    result += 0.5
    return result
