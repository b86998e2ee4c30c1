"""Matrix-free solver for the largest eigenpairs of a symmetric matrix.

Implements the block Jacobi-Davidson method (Sleijpen and van der Vorst, 1996). Each matrix product
costs a table scan, so all unconverged eigenpairs are updated together and share each product.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

# Multiplies the matrix by a block of column vectors.
LinearOperator = Callable[[np.ndarray], np.ndarray]

EPSILON = np.finfo(float).eps
# Discrepancies between products above this fraction of the largest eigenvalue are not rounding.
MAX_ROUNDING_ERROR = 1e-12
MIN_RESTART_COLUMNS = 16


def largest_eigenpairs(
    matmat: LinearOperator,
    dim: int,
    k: int,
    max_inner_steps: int = 8,
    max_rounds: int = 500,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top ``k`` eigenvalues in descending order and their unit eigenvectors as columns.

    Each round extracts the best approximations from the search space (Rayleigh-Ritz), locks the
    leading pairs whose residuals have converged to double precision, and expands the space with a
    correction for each remaining pair, computed in at most ``max_inner_steps`` products. Early
    rounds use only two, since their Ritz values are too inaccurate to justify a tighter solve.
    """
    rng = np.random.default_rng(0)
    k = min(k, dim)
    locked = basis = images = np.empty((dim, 0))
    eigenvalues: list[float] = []
    directions = rng.normal(size=(dim, k))
    for round_no in range(max_rounds):
        if len(eigenvalues) == k:
            order = np.argsort(np.negative(eigenvalues), kind="stable")
            return np.array(eigenvalues)[order], locked[:, order]
        new_vectors = _extend_orthonormal_basis(
            np.hstack([locked, basis]), directions, rng
        )
        basis = np.hstack([basis, new_vectors])
        images = np.hstack([images, matmat(new_vectors)])

        ritz_values, basis, images = _rayleigh_ritz(basis, images)
        residuals = _project_out(
            np.hstack([locked, basis]), images - basis * ritz_values
        )
        num_remaining = k - len(eigenvalues)
        scale = max(map(abs, [*eigenvalues, *ritz_values]))
        rounding_error = _estimate_rounding_error(basis, images, scale)
        converged = (
            np.linalg.norm(residuals[:, :num_remaining], axis=0) <= rounding_error
        )
        num_to_lock = int(np.cumprod(converged).sum())
        locked = np.hstack([locked, basis[:, :num_to_lock]])
        eigenvalues = eigenvalues + ritz_values[:num_to_lock].tolist()

        unconverged = np.flatnonzero(~converged)
        deflation_basis = np.hstack([locked, basis[:, num_to_lock:num_remaining]])
        max_steps = min(2 + round_no // 4, max_inner_steps)
        directions = _solve_correction_equations(
            matmat,
            deflation_basis,
            ritz_values[unconverged],
            residuals[:, unconverged],
            max_steps,
        )
        # Restart from the leading Ritz vectors to bound the size of the search space.
        restart_columns = slice(
            num_to_lock, num_to_lock + max(3 * k, MIN_RESTART_COLUMNS)
        )
        basis = basis[:, restart_columns]
        images = images[:, restart_columns]
    raise ArithmeticError(
        f"{len(eigenvalues)} of {k} eigenpairs converged in {max_rounds} rounds"
    )


def minres(
    operator: LinearOperator, rhs: np.ndarray, max_steps: int, tolerance: float
) -> np.ndarray:
    """Solve one symmetric system per column with batched MINRES (Paige and Saunders, 1975).

    Stops once every relative residual is at most ``tolerance``, or after ``max_steps`` iterations.
    """
    initial_norm = residual = np.linalg.norm(rhs, axis=0)
    lanczos = _safe_divide(rhs, initial_norm)
    solution = prev_lanczos = direction = prev_direction = np.zeros_like(rhs)
    beta = sine = prev_sine = np.zeros_like(initial_norm)
    cosine = prev_cosine = np.ones_like(initial_norm)
    for _ in range(max_steps):
        if (abs(residual) <= tolerance * initial_norm).all():
            break
        image = operator(lanczos)
        alpha = (lanczos * image).sum(axis=0)
        image = image - alpha * lanczos - beta * prev_lanczos
        next_beta = np.linalg.norm(image, axis=0)

        # Apply the previous two Givens rotations to the new column of the tridiagonal matrix.
        second_superdiag = prev_sine * beta
        superdiag = sine * alpha + prev_cosine * cosine * beta
        diagonal = cosine * alpha - prev_cosine * sine * beta
        pivot = np.hypot(diagonal, next_beta)
        prev_cosine, prev_sine = cosine, sine
        cosine = _safe_divide(diagonal, pivot)
        sine = _safe_divide(next_beta, pivot)

        next_direction = _safe_divide(
            lanczos - superdiag * direction - second_superdiag * prev_direction, pivot
        )
        solution = solution + cosine * residual * next_direction
        residual = -sine * residual
        prev_direction = direction
        direction = next_direction
        prev_lanczos = lanczos
        lanczos = _safe_divide(image, next_beta)
        beta = next_beta
    return solution


def _solve_correction_equations(
    matmat: LinearOperator,
    deflation_basis: np.ndarray,
    ritz_values: np.ndarray,
    residuals: np.ndarray,
    max_steps: int,
) -> np.ndarray:
    """Approximately solve ``P (A - ritz_value) P t = -residual`` for each Ritz pair.

    ``P`` projects onto the orthogonal complement of ``deflation_basis``.
    """

    def apply_projected_operator(columns: np.ndarray) -> np.ndarray:
        columns = _project_out(deflation_basis, columns)
        return _project_out(deflation_basis, matmat(columns) - columns * ritz_values)

    return minres(apply_projected_operator, -residuals, max_steps, tolerance=0.1)


def _rayleigh_ritz(
    basis: np.ndarray, images: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the Ritz values (descending), vectors and their images for an orthonormal basis."""
    projected_matrix = basis.T @ images
    ritz_values, rotation = np.linalg.eigh((projected_matrix + projected_matrix.T) / 2)
    return ritz_values[::-1], basis @ rotation[:, ::-1], images @ rotation[:, ::-1]


def _estimate_rounding_error(
    basis: np.ndarray, images: np.ndarray, scale: float
) -> float:
    """Estimate the residual attainable in double precision, given a largest eigenvalue ``scale``.

    The error grows with the dimension and with the number of rows summed in each product. The
    latter effect is estimated from the asymmetry of the projected matrix.
    """
    projected_matrix = basis.T @ images
    entry_error = max(
        EPSILON * scale, np.sqrt(np.mean((projected_matrix - projected_matrix.T) ** 2))
    )
    return min(np.sqrt(len(basis)) * entry_error, MAX_ROUNDING_ERROR * scale)


def _extend_orthonormal_basis(
    basis: np.ndarray, directions: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Return new orthonormal vectors that extend ``basis``, up to full rank.

    Linearly dependent directions are replaced with random ones.
    """
    dim, initial_rank = basis.shape
    for direction in directions.T[: dim - initial_rank]:
        orthogonal = _project_out(basis, direction)
        if np.linalg.norm(orthogonal) <= 1e-10 * np.linalg.norm(direction):
            orthogonal = _project_out(basis, rng.normal(size=dim))
        basis = np.column_stack([basis, orthogonal / np.linalg.norm(orthogonal)])
    return basis[:, initial_rank:]


def _project_out(basis: np.ndarray, columns: np.ndarray) -> np.ndarray:
    """Orthogonalise ``columns`` against an orthonormal basis, twice to remove rounding error."""
    for _ in range(2):
        columns = columns - basis @ (basis.T @ columns)
    return columns


def _safe_divide(values: np.ndarray, divisors: np.ndarray) -> np.ndarray:
    """Divide column-wise, returning 0 where the divisor is 0 (an already solved system)."""
    return np.divide(values, divisors, out=np.zeros_like(values), where=divisors > 0)
