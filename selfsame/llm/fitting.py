"""Numerical helpers for fitting small models on bounded samples."""

from collections import deque
from collections.abc import Callable

import numpy as np

# Maps a parameter vector to the loss and its gradient.
Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]


def sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))


def minimise(
    objective: Objective,
    initial_params: np.ndarray,
    max_steps: int = 200,
    tolerance: float = 1e-7,
) -> np.ndarray:
    """Return the parameters that minimise a smooth function, using L-BFGS with a backtracking line search."""
    params, history = initial_params, deque(maxlen=10)
    loss, gradient = objective(params)
    for _ in range(max_steps):
        step = -_lbfgs_direction(gradient, history)
        while (trial := objective(params + step))[0] > loss + 1e-4 * (gradient @ step):
            step /= 2
        grad_delta = trial[1] - gradient
        improvement = loss - trial[0]
        if step @ grad_delta > 0:
            history.append((step, grad_delta))
        params, (loss, gradient) = params + step, trial
        if improvement <= tolerance * max(1.0, abs(loss)):
            break
    return params


def _lbfgs_direction(
    gradient: np.ndarray, history: deque[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Multiply the gradient by the inverse Hessian estimated from recent steps and gradient differences."""
    if not history:
        return gradient / max(1.0, float(np.linalg.norm(gradient)))
    direction, alphas = gradient.copy(), []
    for step, grad_delta in reversed(history):
        alphas.append((step @ direction) / (step @ grad_delta))
        direction -= alphas[-1] * grad_delta
    last_step, last_grad_delta = history[-1]
    direction *= (last_step @ last_grad_delta) / (last_grad_delta @ last_grad_delta)
    for step, grad_delta in history:
        direction += (
            alphas.pop() - (grad_delta @ direction) / (step @ grad_delta)
        ) * step
    return direction
