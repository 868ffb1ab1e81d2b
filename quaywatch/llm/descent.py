"""Gradient descent optimizer for the small NumPy models."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np

Arrays = Sequence[np.ndarray]


def optimize_adam(
    weights: Arrays, gradient_fn: Callable[[], Arrays], steps: int, rate: float
) -> None:
    """Update the weights in place with Adam (Kingma and Ba, 2015), decaying the learning rate linearly to zero."""
    first_moments, second_moments = (
        [np.zeros_like(weight) for weight in weights] for _ in range(2)
    )
    for step in range(1, steps + 1):
        step_size = (
            rate * (1 - (step - 1) / steps) * (1 - 0.99**step) ** 0.5 / (1 - 0.9**step)
        )
        for weight, grad, first_moment, second_moment in zip(
            weights, gradient_fn(), first_moments, second_moments
        ):
            first_moment += 0.1 * (grad - first_moment)
            second_moment += 0.01 * (grad * grad - second_moment)
            weight -= step_size * first_moment / (np.sqrt(second_moment) + 1e-6)
