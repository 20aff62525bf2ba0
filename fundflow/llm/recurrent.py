"""Forward and backward passes of a bidirectional GRU (Cho et al. 2014) with attention pooling.

Arrays are laid out as (position, direction, unit, window), so each time step operates on contiguous batches of windows.
"""

from dataclasses import dataclass

import numpy as np

Weights = dict[str, np.ndarray]


def initial_weights(input_size: int, units: int, rng: np.random.Generator) -> Weights:
    """Initialize weights for ``units`` hidden units per direction. Gates are stacked as update, reset, candidate."""
    weights = {
        "input": rng.normal(0, input_size**-0.5, (2, 3 * units, input_size)),
        "recurrent": rng.normal(0, 0.5 * units**-0.5, (2, 3 * units, units)),
        "gate_bias": np.zeros((2, 3 * units, 1)),
        "attention": np.zeros(2 * units),
        "output": rng.normal(0, 0.1, 2 * units),
        "bias": np.zeros(1),
    }
    return {name: values.astype(np.float32) for name, values in weights.items()}


@dataclass
class ForwardPass:
    """Per-window logits and the activations cached for backpropagation."""

    logits: np.ndarray
    inputs: np.ndarray
    gates: np.ndarray
    recalled: np.ndarray
    hidden: np.ndarray
    states: np.ndarray
    attention: np.ndarray


def forward(weights: Weights, embeddings: np.ndarray, mask: np.ndarray) -> ForwardPass:
    """Run both directions over ``embeddings`` (position, input, window) and pool positions where ``mask`` is true."""
    seq_len, _, n_windows = embeddings.shape
    units = weights["recurrent"].shape[2]
    inputs = np.stack([embeddings, embeddings[::-1]], axis=1)
    gates = np.empty((seq_len, 2, 3 * units, n_windows), embeddings.dtype)
    hidden = np.zeros((seq_len + 1, 2, units, n_windows), embeddings.dtype)
    candidate_proj = np.empty_like(hidden[1:])
    for step in range(seq_len):
        gate = np.matmul(weights["input"], inputs[step], out=gates[step])
        gate += weights["gate_bias"]
        hidden_proj = weights["recurrent"] @ hidden[step]
        update_reset = gate[:, : 2 * units]
        candidate = gate[:, 2 * units :]
        update_reset[:] = sigmoid(update_reset + hidden_proj[:, : 2 * units])
        candidate_proj[step] = hidden_proj[:, 2 * units :]
        np.tanh(
            candidate + update_reset[:, units:] * candidate_proj[step], out=candidate
        )
        hidden[step + 1] = candidate + update_reset[:, :units] * (
            hidden[step] - candidate
        )

    states = np.concatenate([hidden[1:, 0], hidden[:0:-1, 1]], axis=1)
    scores = np.where(mask, weights["attention"] @ states, -np.inf)
    attention = np.exp(scores - scores.max(axis=0))
    attention /= attention.sum(axis=0)
    logits = (attention * (weights["output"] @ states)).sum(axis=0) + weights["bias"]
    return ForwardPass(logits, inputs, gates, candidate_proj, hidden, states, attention)


def backward(
    weights: Weights, cache: ForwardPass, d_logits: np.ndarray
) -> tuple[Weights, np.ndarray]:
    """Backpropagate ``d_logits`` and return the loss gradients with respect to the weights and input embeddings."""
    units = weights["recurrent"].shape[2]
    d_values = cache.attention * d_logits
    d_scores = d_values * (
        weights["output"] @ cache.states - (cache.logits - weights["bias"])
    )
    d_states = (
        weights["output"][:, None] * d_values[:, None]
        + weights["attention"][:, None] * d_scores[:, None]
    )
    d_outputs = np.stack([d_states[:, :units], d_states[::-1, units:]], axis=1)

    d_gates = np.empty_like(cache.gates)
    d_hidden_proj = np.empty_like(cache.gates)
    d_hidden = np.zeros_like(cache.hidden[0])
    for step in reversed(range(len(cache.gates))):
        update, reset, candidate = np.split(cache.gates[step], 3, axis=1)
        d_hidden += d_outputs[step]
        d_candidate = d_hidden * (1 - update) * (1 - candidate**2)
        d_update = d_hidden * (cache.hidden[step] - candidate) * update * (1 - update)
        d_reset = d_candidate * cache.recalled[step] * reset * (1 - reset)
        np.concatenate([d_update, d_reset, d_candidate], axis=1, out=d_gates[step])
        np.concatenate(
            [d_update, d_reset, d_candidate * reset], axis=1, out=d_hidden_proj[step]
        )
        d_hidden = (
            d_hidden * update + _transpose(weights["recurrent"]) @ d_hidden_proj[step]
        )

    gradients = {
        "input": (d_gates @ _transpose(cache.inputs)).sum(axis=0),
        "recurrent": (d_hidden_proj @ _transpose(cache.hidden[:-1])).sum(axis=0),
        "gate_bias": d_gates.sum(axis=(0, 3))[..., None],
        "attention": np.einsum("tuw,tw->u", cache.states, d_scores),
        "output": np.einsum("tuw,tw->u", cache.states, d_values),
        "bias": d_logits.sum(keepdims=True),
    }
    d_inputs = _transpose(weights["input"]) @ d_gates
    return gradients, d_inputs[:, 0] + d_inputs[::-1, 1]


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return 0.5 * np.tanh(0.5 * values) + 0.5


def _transpose(matrices: np.ndarray) -> np.ndarray:
    return matrices.swapaxes(-1, -2)


class Adam:
    """Adam optimizer (Kingma and Ba 2015). Updates the weights in place."""

    def __init__(self, weights: Weights, decays: tuple[float, float] = (0.9, 0.99)):
        self.weights = weights
        self.decays = decays
        self.steps = 0
        self.moments = {
            name: (np.zeros_like(values), np.zeros_like(values))
            for name, values in weights.items()
        }

    def step(self, gradients: Weights, learning_rate: float) -> None:
        """Apply one bias-corrected update to the weights."""
        self.steps += 1
        beta1, beta2 = self.decays
        for name, gradient in gradients.items():
            first_moment, second_moment = self.moments[name]
            first_moment += (1 - beta1) * (gradient - first_moment)
            second_moment += (1 - beta2) * (gradient**2 - second_moment)
            denominator = np.sqrt(second_moment / (1 - beta2**self.steps)) + 1e-8
            self.weights[name] -= (
                learning_rate * first_moment / (1 - beta1**self.steps) / denominator
            )
