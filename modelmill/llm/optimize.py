"""Limited-memory BFGS (L-BFGS) for fitting small convex models on size-limited samples."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable

import numpy as np

_HISTORY_SIZE = 6
_SUFFICIENT_DECREASE = 1e-4
_MIN_STEP_SIZE = 1e-8


def minimize(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    x0: np.ndarray,
    tolerance: float = 1e-2,
) -> np.ndarray:
    """Minimize `objective`, which returns a positive loss and its gradient, starting from `x0`.

    Converges when the relative decrease in loss over the last six steps is at most `tolerance`.
    """
    x = x0
    history = deque(maxlen=_HISTORY_SIZE)
    losses = deque(maxlen=_HISTORY_SIZE)
    loss, gradient = objective(x)
    while gradient.any():
        direction = _descent_direction(gradient, history)
        step_size = 1.0
        while True:
            new_loss, new_gradient = objective(x + step_size * direction)
            if new_loss <= loss + _SUFFICIENT_DECREASE * step_size * _dot(
                gradient, direction
            ):
                break
            if (step_size := step_size / 2) < _MIN_STEP_SIZE:
                return x
        delta_x = step_size * direction
        delta_gradient = new_gradient - gradient
        losses.append(loss)
        converged = (
            len(history) == _HISTORY_SIZE and losses[0] - new_loss <= tolerance * loss
        )
        if converged or (curvature := _dot(delta_x, delta_gradient)) <= 0:
            return x + delta_x
        history.append((delta_x, delta_gradient, curvature))
        x = x + delta_x
        loss = new_loss
        gradient = new_gradient
    return x


def _dot(left: np.ndarray, right: np.ndarray) -> float:
    """Compute the dot product without BLAS, whose result depends on the thread count."""
    return float((left * right).sum())


def _descent_direction(gradient: np.ndarray, history: deque) -> np.ndarray:
    if not history:
        return -gradient / _dot(gradient, gradient) ** 0.5
    direction, alphas = -gradient, []
    for delta_x, delta_gradient, curvature in reversed(history):
        alphas.append(_dot(delta_x, direction) / curvature)
        direction -= alphas[-1] * delta_gradient
    _, delta_gradient, curvature = history[-1]
    direction *= curvature / _dot(delta_gradient, delta_gradient)
    for (delta_x, delta_gradient, curvature), alpha in zip(history, reversed(alphas)):
        direction += (alpha - _dot(delta_gradient, direction) / curvature) * delta_x
    return direction
