"""OWL-QN: limited-memory quasi-Newton optimisation with an L1 penalty (Andrew and Gao, 2007).

Each objective evaluation is a pass over the data; the only state kept between passes is a few
weight-sized vectors.
"""

from collections import deque
from collections.abc import Callable, Iterator

import numpy as np

HISTORY_SIZE = 20

_MAX_BACKTRACKS = 10
_SUFFICIENT_DECREASE = 1e-4

SmoothObjective = Callable[[np.ndarray], tuple[float, np.ndarray]]


def _pseudo_gradient(
    weights: np.ndarray, gradient: np.ndarray, l1_penalties: np.ndarray
) -> np.ndarray:
    """Return the L1 pseudo-gradient, soft-thresholding the gradient where a weight is zero."""
    thresholded = np.sign(gradient) * (abs(gradient) - l1_penalties).clip(min=0)
    return np.where(
        weights == 0, thresholded, gradient + l1_penalties * np.sign(weights)
    )


def _lbfgs_direction(
    gradient: np.ndarray, history: list[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Compute the L-BFGS search direction from past weight deltas ``s`` and gradient deltas ``y``."""
    history = [(s, y) for s, y in history if s @ y > 1e-18]
    direction, alphas = -gradient, []
    for s, y in reversed(history):
        alphas.append(s @ direction / (s @ y))
        direction = direction - alphas[-1] * y
    for s, y in history[-1:]:
        direction = direction * (s @ y) / (y @ y)
    for s, y in history:
        direction = direction + s * (alphas.pop() - y @ direction / (s @ y))
    return direction


def iterate_owlqn(
    smooth_objective: SmoothObjective,
    weights: np.ndarray,
    l1_penalties: np.ndarray,
    initial_step_size: float = 1.0,
) -> Iterator[tuple[np.ndarray, float]]:
    """Minimise ``smooth_objective(w) + l1_penalties @ abs(w)``.

    Yields the weights and the objective value after each accepted step.
    """
    value, gradient = smooth_objective(weights)
    value += l1_penalties @ abs(weights)
    history = deque(maxlen=HISTORY_SIZE)
    step_size = initial_step_size
    while (pseudo_gradient := _pseudo_gradient(weights, gradient, l1_penalties)).any():
        orthant = np.where(weights == 0, -np.sign(pseudo_gradient), np.sign(weights))
        active_mask = orthant != 0
        direction = _lbfgs_direction(
            pseudo_gradient, [(s * active_mask, y * active_mask) for s, y in history]
        )
        for _ in range(_MAX_BACKTRACKS):
            new_weights = weights + step_size * direction
            new_weights[(l1_penalties > 0) & (np.sign(new_weights) != orthant)] = 0
            new_value, new_gradient = smooth_objective(new_weights)
            new_value += l1_penalties @ abs(new_weights)
            if new_value < value + _SUFFICIENT_DECREASE * min(
                pseudo_gradient @ (new_weights - weights), 0
            ):
                break
            step_size /= 4
        else:
            return
        history.append((new_weights - weights, new_gradient - gradient))
        weights = new_weights
        value = new_value
        gradient = new_gradient
        step_size = 1.0
        yield weights, float(value)
