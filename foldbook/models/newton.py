"""The weight update that a regularised Newton solver applies between passes over the data.

Its inputs are a gradient and a Hessian, whose sizes depend on the feature count, not the row count.
With an L1 penalty it uses the proximal Newton method (Lee, Sun and Saunders, 2014).
"""

from __future__ import annotations

import math

import numpy as np

# A fit has converged once the predicted decrease in its objective is below this threshold.
TOLERANCE = 1e-10

_MAX_SHRINKING_STEPS = 20_000


def _scale_to_unit_diagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    scale = np.sqrt(np.where(matrix.diagonal() > 0, matrix.diagonal(), 1))
    return matrix / np.outer(scale, scale), scale


def solve(matrix: np.ndarray, vector: np.ndarray) -> np.ndarray:
    """Solve ``matrix @ x = vector`` by least squares, tolerating constant, collinear or badly scaled features."""
    scaled, scale = _scale_to_unit_diagonal(matrix)
    return np.linalg.lstsq(scaled, vector / scale, rcond=1e-13)[0] / scale


def _minimise_with_l1(
    start: np.ndarray, gradient: np.ndarray, hessian: np.ndarray, l1: np.ndarray
) -> np.ndarray:
    """Minimise a quadratic around ``start`` plus an L1 penalty, using accelerated soft thresholding (FISTA)."""
    hessian, scale = _scale_to_unit_diagonal(hessian)
    start = start * scale
    gradient = gradient / scale
    l1 = l1 / scale
    step_size = 1 / max(np.linalg.eigvalsh(hessian)[-1], 1)
    current = start
    lookahead = start
    momentum_steps = 0
    for _ in range(_MAX_SHRINKING_STEPS):
        updated = lookahead - step_size * (gradient + hessian @ (lookahead - start))
        thresholded = np.sign(updated) * np.maximum(np.abs(updated) - step_size * l1, 0)
        if np.abs(thresholded - lookahead).max() < TOLERANCE:
            return thresholded / scale
        momentum_steps = (
            0
            if (lookahead - thresholded) @ (thresholded - current) > 0
            else momentum_steps + 1
        )
        current, lookahead = thresholded, thresholded + momentum_steps / (
            momentum_steps + 3
        ) * (thresholded - current)
    raise ArithmeticError(
        f"the L1 step did not converge in {_MAX_SHRINKING_STEPS} iterations"
    )


class NewtonFit:
    """Minimises ``mean loss + l2 / 2 * weights ** 2 + l1 * abs(weights)`` with per-weight penalties.

    ``weights`` is the point at which the next pass should evaluate the loss, or the solution once ``converged``.
    """

    def __init__(self, start: np.ndarray, l2: np.ndarray, l1: np.ndarray):
        self.weights, self.converged = start, False
        self._l2, self._l1 = l2, l1
        self._accepted, self._lowest = start, math.inf

    def advance(self, loss: float, gradient: np.ndarray, hessian: np.ndarray) -> None:
        """Update ``weights`` from the mean loss and its derivatives. Halve the last step if the objective increased."""
        weights = self.weights
        objective = loss + self._l2 @ weights**2 / 2 + self._l1 @ np.abs(weights)
        if objective > self._lowest:
            self.weights = (weights + self._accepted) / 2
            return
        gradient = gradient + self._l2 * weights
        hessian = hessian + np.diag(self._l2)
        if self._l1.any():
            self.weights = _minimise_with_l1(weights, gradient, hessian, self._l1)
        else:
            self.weights = weights - solve(hessian, gradient)
        step = self.weights - weights
        change = (
            gradient @ step
            + step @ hessian @ step / 2
            + self._l1 @ (np.abs(self.weights) - np.abs(weights))
        )
        self._accepted, self._lowest, self.converged = (
            weights,
            objective,
            -change < TOLERANCE,
        )
