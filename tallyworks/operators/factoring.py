"""Factor extraction and rotation for exploratory factor analysis.

Both objectives have local optima, so each is optimized from several deterministic starts and the best result is kept.
"""

from itertools import combinations
from typing import NamedTuple

import numpy as np

FULL_COMMUNALITY = 1 - 1e-9

_NUM_EXTRACTION_STARTS = 6
_NUM_ROTATION_STARTS = 24
_MAX_STEPS = 500
_CONVERGENCE_TOLERANCE = 1e-10


class Extraction(NamedTuple):
    """Unrotated loadings and their sum of squared off-diagonal residuals (`misfit`)."""

    misfit: float
    converged: bool
    loadings: np.ndarray


class Rotation(NamedTuple):
    """Rotated loadings and whether the rotation converged (`settled`)."""

    loadings: np.ndarray
    settled: bool


def compute_off_diagonal_residuals(
    correlations: np.ndarray, loadings: np.ndarray
) -> np.ndarray:
    """Return observed minus fitted correlations, with zeros on the diagonal."""
    return (correlations - loadings @ loadings.T) * (1 - np.eye(len(loadings)))


def fit_minres(correlations: np.ndarray, factors: int) -> Extraction:
    """Fit loadings that minimize squared off-diagonal residuals, with communalities <= 1 (Harman and Fukuda 1966)."""
    num_items = len(correlations)
    rng = np.random.default_rng(0)
    candidates = []
    for start in range(_NUM_EXTRACTION_STARTS):
        uniqueness = rng.uniform(0, 1, num_items) if start else np.zeros(num_items)
        eigenvalues, eigenvectors = np.linalg.eigh(correlations - np.diag(uniqueness))
        candidates.append(
            _minimize_residuals(
                correlations,
                eigenvectors[:, -factors:] * np.sqrt(eigenvalues[-factors:].clip(1e-3)),
            )
        )
    return min(candidates, key=lambda fit: (round(fit.misfit, 12), not fit.converged))


def _minimize_residuals(correlations: np.ndarray, loadings: np.ndarray) -> Extraction:
    """Minimize the squared off-diagonal residuals using damped Newton steps.

    When an item's communality constraint (<= 1) is active, its step is projected along the constraint boundary.
    """
    num_items, num_factors = loadings.shape
    item_indices = np.arange(num_items)
    identity = np.eye(num_factors)
    loadings = loadings / np.linalg.norm(loadings, axis=1, keepdims=True).clip(1)
    damping = 0.1
    for _ in range(_MAX_STEPS):
        residuals = compute_off_diagonal_residuals(correlations, loadings)
        loss = np.sum(residuals**2)
        neg_gradient = residuals @ loadings
        lagrange_multipliers = np.where(
            np.sum(loadings**2, 1) >= FULL_COMMUNALITY,
            np.sum(neg_gradient * loadings, 1).clip(0),
            0,
        )
        neg_gradient -= lagrange_multipliers[:, None] * loadings
        if np.abs(neg_gradient).max() < _CONVERGENCE_TOLERANCE:
            return Extraction(loss, True, loadings)

        outer_products = loadings[:, :, None] * loadings[:, None, :]
        blocks = (
            np.einsum("ja,ib->ijab", loadings, loadings)
            - residuals[:, :, None, None] * identity
        )
        blocks[item_indices, item_indices] = (
            loadings.T @ loadings
            - outer_products
            + lagrange_multipliers[:, None, None] * identity
        )
        projection = (
            identity - outer_products * (lagrange_multipliers > 0)[:, None, None]
        )
        hessian = (
            (projection[:, None] @ blocks @ projection)
            .transpose(0, 2, 1, 3)
            .reshape(num_items * num_factors, -1)
        )
        hessian += damping * np.eye(num_items * num_factors)
        try:
            # Require a positive definite Hessian to avoid converging to a saddle point.
            np.linalg.cholesky(hessian)
        except np.linalg.LinAlgError:
            damping *= 4
            continue
        candidate = loadings + np.linalg.solve(hessian, neg_gradient.ravel()).reshape(
            num_items, num_factors
        )
        row_norms = np.linalg.norm(candidate, axis=1)
        candidate /= np.where(lagrange_multipliers > 0, row_norms, row_norms.clip(1))[
            :, None
        ]
        if np.sum(
            compute_off_diagonal_residuals(correlations, candidate) ** 2
        ) <= loss * (1 + 1e-13):
            loadings = candidate
            damping = max(damping / 3, 1e-12)
        else:
            damping *= 4
    return Extraction(loss, False, loadings)


def varimax(loadings: np.ndarray) -> Rotation:
    """Apply varimax rotation with Kaiser normalization (Kaiser 1958).

    Factors are sorted by descending explained variance and signed so that their loadings have a non-negative sum.
    """
    num_items, num_factors = loadings.shape
    row_norms = np.linalg.norm(loadings, axis=1, keepdims=True).clip(1e-150)
    initial_rotations = np.linalg.qr(
        np.random.default_rng(0).normal(
            size=(_NUM_ROTATION_STARTS, num_factors, num_factors)
        )
    )[0]
    candidates = loadings / row_norms @ initial_rotations
    for _ in range(_MAX_STEPS):
        max_angles = np.zeros(_NUM_ROTATION_STARTS)
        for i, j in combinations(range(num_factors), 2):
            # Treating a pair of factors as the complex plane gives the optimal angle in closed form.
            plane = candidates[:, :, i] + 1j * candidates[:, :, j]
            squares = plane * plane
            angle = (
                np.angle(
                    np.sum(squares * squares, 1) - np.sum(squares, 1) ** 2 / num_items
                )
                / 4
            )
            plane *= np.exp(-1j * angle)[:, None]
            candidates[:, :, i], candidates[:, :, j] = plane.real, plane.imag
            max_angles = np.maximum(max_angles, np.abs(angle))
        if max_angles.max() < _CONVERGENCE_TOLERANCE:
            break
    best_index = np.argmax(np.var(candidates**2, axis=1).sum(1))
    best = candidates[best_index] * row_norms
    best = best[:, np.argsort(-np.sum(best**2, 0))]
    return Rotation(
        best * np.where(best.sum(0) < 0, -1, 1),
        bool(max_angles[best_index] < _CONVERGENCE_TOLERANCE),
    )
