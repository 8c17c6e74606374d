"""Shared utilities for the small NumPy classifiers."""

from collections.abc import Callable, Sequence

import numpy as np


def softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def cross_entropy_gradient(logits: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Return the gradient of the mean cross-entropy loss with respect to the logits."""
    grad_logits = softmax(logits)
    grad_logits[np.arange(len(labels)), labels] -= 1
    return grad_logits / len(labels)


def init_weights(rng: np.random.Generator, n_in: int, n_out: int) -> np.ndarray:
    return rng.normal(0, n_in**-0.5, (n_in, n_out)).astype(np.float32)


def train_with_adam(
    weights: Sequence[np.ndarray],
    next_gradients: Callable[[], Sequence[np.ndarray]],
    n_steps: int,
    rate: float,
    decay: float,
) -> None:
    """Train `weights` in place with AdamW (decoupled weight decay), decaying the learning rate linearly to zero."""
    first_moments, second_moments = (
        [np.zeros_like(layer) for layer in weights] for _ in range(2)
    )
    for step in range(1, n_steps + 1):
        for layer, gradient, m, v in zip(
            weights, next_gradients(), first_moments, second_moments, strict=True
        ):
            m += 0.1 * (gradient - m)
            v += 0.01 * (gradient**2 - v)
            update = m / (1 - 0.9**step) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
            layer -= rate * (1 - (step - 1) / n_steps) * (update + decay * layer)
