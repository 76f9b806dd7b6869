"""Gated attention over the passages of a document, based on Ilse, Tomczak and Welling, "Attention-based Deep
Multiple Instance Learning" (2018).

Labels are at document level only. Each passage is embedded and assigned a gated attention weight within
its document, and the document is scored from the attention-weighted mean of its passage embeddings.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from voltmart.llm.arrays import lengths_to_offsets, owners
from voltmart.llm.passages import FEATURES, PassageBags

EMBEDDING_SIZE, ATTENTION_SIZE = 32, 16
BAGS_PER_STEP = 64
LEARNING_RATE = 0.004
WEIGHT_DECAY = 0.001


class Weights(NamedTuple):
    embedding: np.ndarray
    embedding_bias: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray


class Activations(NamedTuple):
    """Forward pass activations. Fields through ``attention`` are per passage; the rest are per document."""

    inputs: np.ndarray
    embedded: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray
    scores: np.ndarray


@dataclass(frozen=True)
class GatedAttention:
    """A gated attention model with about 14,000 parameters. ``centre`` and ``spread`` standardise the features."""

    weights: Weights
    centre: np.ndarray
    spread: np.ndarray

    @classmethod
    def fit(
        cls, bags: PassageBags, labels: np.ndarray, steps: int, seed: int
    ) -> "GatedAttention":
        """Minimise the log loss with Adam. If either class is missing, return a model with a constant score.

        That score is 0 if all examples are negative, and otherwise 1, since no negative example was seen.
        """
        rng = np.random.default_rng(seed)
        weights = _init_weights(rng)
        if len(np.unique(labels)) < 2:
            weights.output[:], weights.output_bias[:] = 0, 50 if labels.all() else -50
            return cls(
                weights, np.zeros(FEATURES, np.float32), np.ones(FEATURES, np.float32)
            )

        features = bags.features
        mean = features.mean(axis=0, dtype=np.float32)
        variance = (
            np.einsum("ij,ij->j", features, features, dtype=np.float32) / len(features)
            - mean**2
        )
        # A minimum scale stops bytes that are rare in the training data from dominating a score.
        model = cls(weights, mean, np.sqrt(np.maximum(variance, 0)) + 0.1)
        exp_avgs, exp_avg_sqs = (
            [np.zeros_like(param) for param in weights] for _ in range(2)
        )
        for step in range(1, steps + 1):
            batch_idx = rng.integers(len(labels), size=BAGS_PER_STEP)
            step_size = (
                LEARNING_RATE
                * (1 - (step - 1) / steps)
                * (1 - 0.999**step) ** 0.5
                / (1 - 0.9**step)
            )
            grads = model.gradients(bags.take(batch_idx), labels[batch_idx])
            for param, grad, exp_avg, exp_avg_sq in zip(
                weights, grads, exp_avgs, exp_avg_sqs, strict=True
            ):
                grad = grad + WEIGHT_DECAY * param
                exp_avg += 0.1 * (grad - exp_avg)
                exp_avg_sq += 0.001 * (grad**2 - exp_avg_sq)
                param -= step_size * exp_avg / (np.sqrt(exp_avg_sq) + 1e-5)
        return model

    def forward(self, bags: PassageBags) -> Activations:
        weights = self.weights
        bag_starts = lengths_to_offsets(bags.counts)[:-1]
        bag_idx = owners(bags.counts)
        inputs = (bags.features - self.centre) / self.spread
        embedded = np.tanh(inputs @ weights.embedding + weights.embedding_bias)
        content = np.tanh(embedded @ weights.content)
        gate = _sigmoid(embedded @ weights.gate)
        attention_logits = (content * gate) @ weights.attention
        attention = np.exp(
            attention_logits
            - np.maximum.reduceat(attention_logits, bag_starts)[bag_idx]
        )
        attention /= np.add.reduceat(attention, bag_starts)[bag_idx]
        pooled = np.add.reduceat(attention[:, None] * embedded, bag_starts)
        scores = _sigmoid(pooled @ weights.output + weights.output_bias)
        return Activations(inputs, embedded, content, gate, attention, pooled, scores)

    def gradients(self, bags: PassageBags, labels: np.ndarray) -> Weights:
        """Compute the gradient of the mean log loss. Each ``d_x`` is the loss derivative with respect to ``x``."""
        weights = self.weights
        bag_idx = owners(bags.counts)
        inputs, embedded, content, gate, attention, pooled, scores = self.forward(bags)
        d_logits = (scores - labels.astype(scores.dtype)) / len(labels)
        weighted_grad = d_logits[bag_idx] * attention
        d_attention_logits = weighted_grad * (
            (embedded - pooled[bag_idx]) @ weights.output
        )
        d_gated = np.outer(d_attention_logits, weights.attention)
        d_content = d_gated * gate * (1 - content**2)
        d_gate = d_gated * content * gate * (1 - gate)
        d_embedded = (
            np.outer(weighted_grad, weights.output)
            + d_content @ weights.content.T
            + d_gate @ weights.gate.T
        )
        d_projection = d_embedded * (1 - embedded**2)
        return Weights(
            embedding=inputs.T @ d_projection,
            embedding_bias=d_projection.sum(axis=0),
            content=embedded.T @ d_content,
            gate=embedded.T @ d_gate,
            attention=d_attention_logits @ (content * gate),
            output=d_logits @ pooled,
            output_bias=d_logits.sum(keepdims=True),
        )


def _init_weights(rng: np.random.Generator) -> Weights:
    def sample_normal(*shape: int) -> np.ndarray:
        return rng.normal(0, shape[0] ** -0.5, shape).astype(np.float32)

    return Weights(
        embedding=sample_normal(FEATURES, EMBEDDING_SIZE),
        embedding_bias=np.zeros(EMBEDDING_SIZE, np.float32),
        content=sample_normal(EMBEDDING_SIZE, ATTENTION_SIZE),
        gate=sample_normal(EMBEDDING_SIZE, ATTENTION_SIZE),
        attention=sample_normal(ATTENTION_SIZE),
        output=sample_normal(EMBEDDING_SIZE),
        output_bias=np.zeros(1, np.float32),
    )


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)
