"""Multiple-instance learning with gated attention (Ilse, Tomczak and Welling, 2018).

A bag has one label and many instances. Each instance ``x`` is encoded as ``h = tanh(Wx + b)`` and
gets the attention logit ``w @ (tanh(Vh) * sigmoid(Uh))``. The softmax of those logits weights the
encodings of a bag, and a logistic output layer scores their weighted sum.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from quotelens.llm.arrays import (
    lengths_to_offsets,
    broadcast_segment_reduce,
    offsets_to_segment_ids,
    concat_ranges,
)

_ADAM_DECAYS = (0.9, 0.999)


@dataclass(frozen=True)
class TrainingSettings:
    """Layer sizes and hyperparameters for AdamW (Adam with decoupled weight decay)."""

    encoding_size: int = 32
    attention_size: int = 16
    steps: int = 1200
    bags_per_step: int = 64
    learning_rate: float = 0.01
    weight_decay: float = 0.05
    seed: int = 0


class _ForwardPass(NamedTuple):
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray
    scores: np.ndarray


class AttentionModel(NamedTuple):
    """Gated attention network weights. Bags are passed as an instance matrix and bag offsets."""

    encoder: np.ndarray
    encoder_bias: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def encode(self, instances: np.ndarray) -> np.ndarray:
        """Return the encoding of each instance."""
        return np.tanh(instances @ self.encoder + self.encoder_bias)

    def attend(self, encoded: np.ndarray, offsets: np.ndarray) -> _ForwardPass:
        """Compute within-bag ``attention`` weights, bag ``scores`` and intermediate activations."""
        content = np.tanh(encoded @ self.content)
        gate = _sigmoid(encoded @ self.gate)
        logits = (content * gate) @ self.attention
        exp_logits = np.exp(
            logits - broadcast_segment_reduce(np.maximum, logits, offsets)
        )
        attention = exp_logits / broadcast_segment_reduce(np.add, exp_logits, offsets)
        pooled = np.add.reduceat(attention[:, None] * encoded, offsets[:-1])
        scores = _sigmoid(pooled @ self.output + self.output_bias)
        return _ForwardPass(content, gate, attention, pooled, scores)

    def gradient(
        self, instances: np.ndarray, offsets: np.ndarray, labels: np.ndarray
    ) -> AttentionModel:
        """Compute the gradient of the mean log loss over the bags."""
        encoded = self.encode(instances)
        bag_ids = offsets_to_segment_ids(offsets)
        content, gate, attention, pooled, scores = self.attend(encoded, offsets)
        grad_output = (scores - labels) / len(labels)
        weighted_grad = attention * grad_output[bag_ids]
        grad_logits = weighted_grad * ((encoded - pooled[bag_ids]) @ self.output)
        grad_product = np.outer(grad_logits, self.attention)
        grad_content = grad_product * gate * (1 - content**2)
        grad_gate = grad_product * content * gate * (1 - gate)
        grad_encoded = np.outer(weighted_grad, self.output)
        grad_encoded += grad_content @ self.content.T + grad_gate @ self.gate.T
        grad_preactivation = grad_encoded * (1 - encoded**2)
        return AttentionModel(
            encoder=instances.T @ grad_preactivation,
            encoder_bias=grad_preactivation.sum(axis=0),
            content=encoded.T @ grad_content,
            gate=encoded.T @ grad_gate,
            attention=grad_logits @ (content * gate),
            output=grad_output @ pooled,
            output_bias=grad_output.sum(keepdims=True),
        )


def fit_attention_model(
    instances: np.ndarray,
    offsets: np.ndarray,
    labels: np.ndarray,
    settings: TrainingSettings,
) -> AttentionModel:
    """Train the model on bags labeled 0 or 1.

    If only one class is present, the model always predicts it. With no bags, it always predicts 1.
    """
    rng = np.random.default_rng(settings.seed)
    model = _initialize_model(instances.shape[1], settings, rng)
    if len(np.unique(labels)) < 2:
        constant_logit = np.array([np.inf if labels.all() else -np.inf])
        return model._replace(output=0 * model.output, output_bias=constant_logit)

    # Center the inputs for faster convergence. The mean is folded into the encoder bias at the end.
    feature_means = instances.mean(axis=0, dtype=float)
    bag_sizes = np.diff(offsets)
    first_moments, second_moments = (
        [np.zeros_like(weights) for weights in model] for _ in _ADAM_DECAYS
    )
    for step in range(1, settings.steps + 1):
        bag_ids = rng.integers(len(labels), size=settings.bags_per_step)
        batch = (
            instances[concat_ranges(offsets[bag_ids], bag_sizes[bag_ids])]
            - feature_means
        )
        grads = model.gradient(
            batch, lengths_to_offsets(bag_sizes[bag_ids]), labels[bag_ids]
        )
        learning_rate = settings.learning_rate * (1 - (step - 1) / settings.steps)
        bias_correction1, bias_correction2 = (1 - decay**step for decay in _ADAM_DECAYS)
        for weights, grad, m, v in zip(
            model, grads, first_moments, second_moments, strict=True
        ):
            m += (1 - _ADAM_DECAYS[0]) * (grad - m)
            v += (1 - _ADAM_DECAYS[1]) * (grad**2 - v)
            update = m / bias_correction1 / (np.sqrt(v / bias_correction2) + 1e-8)
            weights -= learning_rate * (update + settings.weight_decay * weights)
    return model._replace(
        encoder_bias=model.encoder_bias - feature_means @ model.encoder
    )


def _initialize_model(
    n_features: int, settings: TrainingSettings, rng: np.random.Generator
) -> AttentionModel:
    def init_weights(*shape: int) -> np.ndarray:
        return rng.standard_normal(shape) / np.sqrt(shape[0])

    encoding_size = settings.encoding_size
    attention_size = settings.attention_size
    return AttentionModel(
        encoder=init_weights(n_features, encoding_size),
        encoder_bias=np.zeros(encoding_size),
        content=init_weights(encoding_size, attention_size),
        gate=init_weights(encoding_size, attention_size),
        attention=init_weights(attention_size),
        output=init_weights(encoding_size),
        output_bias=np.zeros(1),
    )


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)
