"""Local solver for quadratic objectives built from sufficient statistics aggregated by Spark."""

import numpy as np

MAX_SWEEPS = 10_000
SWEEP_TOLERANCE = 1e-9


def minimise_quadratic(
    hessian: np.ndarray, linear_term: np.ndarray, l1_penalties: np.ndarray
) -> np.ndarray:
    """Return the w that minimises ``w @ hessian @ w / 2 - linear_term @ w + l1_penalties @ abs(w)``.

    Uses coordinate descent (Friedman, Hastie and Tibshirani, 2010) if any penalty is non-zero.
    """
    weights = np.zeros(len(linear_term))
    active_indices = np.flatnonzero(hessian.diagonal() > 0)
    if not l1_penalties.any():
        scales = hessian.diagonal()[active_indices] ** -0.5
        scaled_hessian = hessian[np.ix_(active_indices, active_indices)] * np.outer(
            scales, scales
        )
        weights[active_indices] = (
            scales
            * np.linalg.lstsq(scaled_hessian, scales * linear_term[active_indices])[0]
        )
        return weights
    for _ in range(MAX_SWEEPS):
        previous_weights = weights.copy()
        for j in active_indices:
            partial_residual = (
                linear_term[j] - hessian[j] @ weights + hessian[j, j] * weights[j]
            )
            weights[j] = (
                np.sign(partial_residual)
                * max(abs(partial_residual) - l1_penalties[j], 0)
                / hessian[j, j]
            )
        if np.allclose(weights, previous_weights, rtol=SWEEP_TOLERANCE, atol=0):
            break
    return weights
