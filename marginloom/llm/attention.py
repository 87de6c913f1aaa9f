"""Gated attention for multiple instance learning (Ilse, Tomczak and Welling, ICML 2018).

Instances are encoded independently and weighted within their bag by gated attention, then the weighted sum is scored.
Training uses bag-level labels only. Bags are stored contiguously in one matrix and must not be empty.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from marginloom.llm.columns import expand_ranges, lengths_to_offsets

HIDDEN_UNITS = 32
GATE_UNITS = 16
BAGS_PER_STEP = 64
LEARNING_RATE = 0.01
WEIGHT_DECAY = 0.001

Weights = dict[str, np.ndarray]


class Activations(NamedTuple):
    """Outputs of a forward pass. The first four fields are per instance; the rest are per bag."""

    hidden: np.ndarray
    signal: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray
    scores: np.ndarray


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)


def forward(weights: Weights, instances: np.ndarray, sizes: np.ndarray) -> Activations:
    """Run a forward pass, where ``sizes`` holds the number of instances in each bag."""
    starts = lengths_to_offsets(sizes)[:-1]
    hidden = np.tanh(instances @ weights["encoder"] + weights["encoder_bias"])
    signal = np.tanh(hidden @ weights["signal"])
    gate = _sigmoid(hidden @ weights["gate"])
    logits = (signal * gate) @ weights["attention"]
    exp_logits = np.exp(logits - np.repeat(np.maximum.reduceat(logits, starts), sizes))
    attention = exp_logits / np.repeat(np.add.reduceat(exp_logits, starts), sizes)
    pooled = np.add.reduceat(hidden * attention[:, None], starts)
    return Activations(
        hidden,
        signal,
        gate,
        attention,
        pooled,
        _sigmoid(pooled @ weights["output"] + weights["bias"]),
    )


def compute_gradients(
    weights: Weights, instances: np.ndarray, sizes: np.ndarray, labels: np.ndarray
) -> Weights:
    """Compute the gradients of the mean bag-level cross-entropy loss."""
    hidden, signal, gate, attention, pooled, scores = forward(weights, instances, sizes)
    errors = (scores - labels) / len(labels)
    weighted_errors = np.repeat(errors, sizes) * attention
    d_logits = weighted_errors * (
        (hidden - np.repeat(pooled, sizes, axis=0)) @ weights["output"]
    )
    d_product = np.outer(d_logits, weights["attention"])
    d_signal = d_product * gate * (1 - signal**2)
    d_gate = d_product * signal * gate * (1 - gate)
    d_h = (
        np.outer(weighted_errors, weights["output"])
        + d_signal @ weights["signal"].T
        + d_gate @ weights["gate"].T
    )
    d_encoder = d_h * (1 - hidden**2)
    return {
        "encoder": instances.T @ d_encoder,
        "encoder_bias": d_encoder.sum(axis=0),
        "signal": hidden.T @ d_signal,
        "gate": hidden.T @ d_gate,
        "attention": d_logits @ (signal * gate),
        "output": errors @ pooled,
        "bias": errors.sum(keepdims=True),
    }


def init_weights(n_features: int, rng: np.random.Generator) -> Weights:
    """Initialize the weights with a zero output layer, so that every bag scores 0.5."""
    shapes = {
        "encoder": (n_features, HIDDEN_UNITS),
        "signal": (HIDDEN_UNITS, GATE_UNITS),
        "gate": (HIDDEN_UNITS, GATE_UNITS),
        "attention": (GATE_UNITS,),
    }
    weights = {
        name: rng.normal(0, shape[0] ** -0.5, shape).astype(np.float32)
        for name, shape in shapes.items()
    }
    lengths = {"encoder_bias": HIDDEN_UNITS, "output": HIDDEN_UNITS, "bias": 1}
    return weights | {
        name: np.zeros(length, np.float32) for name, length in lengths.items()
    }


@dataclass(frozen=True)
class AttentionModel:
    """Fitted weights and the mean of the training instances. Model size is independent of the training set size."""

    weights: Weights
    mean: np.ndarray

    @classmethod
    def fit(
        cls, instances: np.ndarray, sizes: np.ndarray, labels: np.ndarray, steps: int
    ) -> "AttentionModel":
        """Train with Adam on mini-batches of bags sampled with a fixed seed. With no bags, every score is 0.5."""
        rng = np.random.default_rng(0)
        starts = lengths_to_offsets(sizes)
        weights = init_weights(instances.shape[1], rng)
        mean = (
            instances.sum(axis=0, dtype=np.float64) / max(len(instances), 1)
        ).astype(np.float32)
        first_moment = dict.fromkeys(weights, 0.0)
        second_moment = dict.fromkeys(weights, 0.0)
        for step in range(1, steps + 1 if len(sizes) else 0):
            bags = rng.permutation(len(sizes))[:BAGS_PER_STEP]
            batch = instances[expand_ranges(starts[bags], sizes[bags])] - mean
            step_size = (
                LEARNING_RATE
                * (1 - (step - 1) / steps)
                * (1 - 0.999**step) ** 0.5
                / (1 - 0.9**step)
            )
            for name, grad in compute_gradients(
                weights, batch, sizes[bags], labels[bags].astype(np.float32)
            ).items():
                grad += WEIGHT_DECAY * weights[name] if name == "encoder" else 0
                first_moment[name] = 0.9 * first_moment[name] + 0.1 * grad
                second_moment[name] = 0.999 * second_moment[name] + 0.001 * grad**2
                weights[name] -= (
                    step_size
                    * first_moment[name]
                    / (np.sqrt(second_moment[name]) + 1e-8)
                )
        return cls(weights, mean)

    def apply(self, instances: np.ndarray, sizes: np.ndarray) -> Activations:
        """Score bags with the fitted weights."""
        return forward(self.weights, instances - self.mean, sizes)
