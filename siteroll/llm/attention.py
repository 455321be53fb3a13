"""A network that scores a bag of instances using gated attention.

See Ilse, Tomczak and Welling, "Attention-based Deep Multiple Instance Learning" (2018). A single
layer encodes each instance, and a bag is scored from the attention-weighted sum of its encodings.
Only bags are labeled; instance importance is learned jointly with the rest of the network.
"""

from dataclasses import dataclass
from types import SimpleNamespace

import numpy as np

from siteroll.llm.words import lengths_to_offsets

HIDDEN, GATES = 32, 16
BAGS_PER_STEP = 64
LEARNING_RATE = 0.004
WEIGHT_DECAY = 0.1


@dataclass
class AttentionNetwork:
    """Gated attention classifier. Bags are consecutive ``features`` rows, split by ``sizes``."""

    center: np.ndarray
    scale: np.ndarray
    weights: dict[str, np.ndarray]

    @classmethod
    def untrained(
        cls, input_dim: int, log_odds: float = 0.0, seed: int = 0
    ) -> "AttentionNetwork":
        """Initialize a network that predicts the same ``log_odds`` for every bag."""
        normal = np.random.default_rng(seed).normal
        weights = {
            "encode": normal(0, 0.5 * input_dim**-0.5, (input_dim, HIDDEN)),
            "encode_bias": np.zeros(HIDDEN),
            "content": normal(0, HIDDEN**-0.5, (HIDDEN, GATES)),
            "gate": normal(0, HIDDEN**-0.5, (HIDDEN, GATES)),
            "attend": normal(0, GATES**-0.5, GATES),
            "score": np.zeros(HIDDEN),
            "score_bias": np.array([log_odds]),
        }
        return cls(np.zeros(input_dim), np.ones(input_dim), weights)

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        sizes: np.ndarray,
        labels: np.ndarray,
        epochs: int,
        seed: int,
    ) -> "AttentionNetwork":
        """Minimize cross-entropy on the binary bag ``labels`` using Adam with weight decay."""
        rng = np.random.default_rng(seed)
        network = cls.untrained(features.shape[1], seed=seed)
        sample = features[rng.integers(len(features), size=10_000)].astype(float)
        network.center, network.scale = sample.mean(axis=0), sample.std(axis=0) + 0.05
        offsets = lengths_to_offsets(sizes)
        moment1 = dict.fromkeys(network.weights, 0.0)
        moment2 = dict.fromkeys(network.weights, 0.0)
        num_steps = max(epochs * len(sizes) // BAGS_PER_STEP, 300)
        for step in range(1, num_steps + 1):
            bags = rng.choice(len(sizes), min(BAGS_PER_STEP, len(sizes)), replace=False)
            rows = np.concatenate(
                [np.arange(offsets[bag], offsets[bag + 1]) for bag in bags]
            )
            lr = LEARNING_RATE * min(1, 2 * (1 - (step - 1) / num_steps))
            for name, grad in network.gradients(
                features[rows], sizes[bags], labels[bags]
            ).items():
                moment1[name] = 0.9 * moment1[name] + 0.1 * grad
                moment2[name] = 0.999 * moment2[name] + 0.001 * grad**2
                denom = np.sqrt(moment2[name] / (1 - 0.999**step)) + 1e-8
                update = moment1[name] / (1 - 0.9**step) / denom
                network.weights[name] -= lr * (
                    update + WEIGHT_DECAY * network.weights[name]
                )
        return network

    def forward(self, features: np.ndarray, sizes: np.ndarray) -> SimpleNamespace:
        """Return per-bag ``score``, per-instance ``attention`` and the intermediate activations."""
        weights = self.weights
        offsets = lengths_to_offsets(sizes)[:-1]
        out = SimpleNamespace(inputs=(features - self.center) / self.scale)
        out.encoded = np.tanh(out.inputs @ weights["encode"] + weights["encode_bias"])
        out.content = np.tanh(out.encoded @ weights["content"])
        out.gate = _sigmoid(out.encoded @ weights["gate"])
        logits = (out.content * out.gate) @ weights["attend"]
        exp_logits = np.exp(
            logits - np.repeat(np.maximum.reduceat(logits, offsets), sizes)
        )
        out.attention = exp_logits / np.repeat(
            np.add.reduceat(exp_logits, offsets), sizes
        )
        out.pooled = np.add.reduceat(out.attention[:, None] * out.encoded, offsets)
        out.score = _sigmoid(out.pooled @ weights["score"] + weights["score_bias"])
        return out

    def gradients(
        self, features: np.ndarray, sizes: np.ndarray, labels: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Return the gradient of the mean cross-entropy with respect to each weight."""
        weights = self.weights
        out = self.forward(features, sizes)
        error = (out.score - labels) / len(labels)
        grad_pooled = np.outer(np.repeat(error, sizes), weights["score"])
        centered = out.encoded - np.repeat(out.pooled, sizes, axis=0)
        grad_attn_logits = out.attention * (grad_pooled * centered).sum(axis=1)
        grad_product = np.outer(grad_attn_logits, weights["attend"])
        grad_content = grad_product * out.gate * (1 - out.content**2)
        grad_gate = grad_product * out.content * out.gate * (1 - out.gate)
        grad_encoded = (1 - out.encoded**2) * (
            out.attention[:, None] * grad_pooled
            + grad_content @ weights["content"].T
            + grad_gate @ weights["gate"].T
        )
        return {
            "encode": out.inputs.T @ grad_encoded,
            "encode_bias": grad_encoded.sum(axis=0),
            "content": out.encoded.T @ grad_content,
            "gate": out.encoded.T @ grad_gate,
            "attend": (out.content * out.gate).T @ grad_attn_logits,
            "score": out.pooled.T @ error,
            "score_bias": error.sum(keepdims=True),
        }


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)
