"""Rank detection and linear solvers for the coefficient-sized matrices used in model fitting.

The routines use triangular factorizations. ``numpy.linalg.solve`` is deliberately avoided: the threaded LU routine
in OpenBLAS 0.3.30 can deadlock in a process that has forked, as a PySpark application does.
"""

from __future__ import annotations

import numpy as np

from footfall.runtime import register_pickle_by_value

# Thresholds on the fraction of a column's squared norm that earlier columns leave unexplained.
# Below the first the column is linearly dependent; above the second it is independent.
CLEARLY_DEPENDENT = 1e-11
CLEARLY_INDEPENDENT = 1e-3
# Bound on floating-point round-off, relative to the squared norm of each contributing column.
ROUNDOFF_TOLERANCE = 1e-13
# QR works with unsquared norms: a column is collinear if its relative residual norm is below this.
COLLINEARITY_TOLERANCE = 1e-9


def find_independent_columns(gram: np.ndarray, squared_norms: np.ndarray) -> np.ndarray:
    """Return the indices of the columns that are not linear combinations of earlier columns.

    Runs a Cholesky factorization in column order, skipping near-zero pivots. ``squared_norms`` holds each
    column's sum of squares before demeaning by entity. A small column that depends on large ones inherits
    their round-off error, so a borderline pivot is compared with the scale of all contributing columns.
    """
    lower = np.zeros_like(gram)
    independent = []
    for column, squared_norm in enumerate(squared_norms):
        rank = len(independent)
        factor_row = lower[column, :rank]
        pivot = gram[column, column] - factor_row @ factor_row
        if pivot <= CLEARLY_DEPENDENT * squared_norm:
            continue
        if pivot <= CLEARLY_INDEPENDENT * squared_norm:
            weights = _back_substitute(lower[independent, :rank], factor_row)
            if pivot <= ROUNDOFF_TOLERANCE * (weights**2 @ squared_norms[independent]):
                continue
        lower[column:, rank] = (
            gram[column, column:] - lower[column:, :rank] @ factor_row
        ) / np.sqrt(pivot)
        independent.append(column)
    return np.array(independent, dtype=np.intp)


def find_independent_columns_qr(r_factor: np.ndarray) -> list[int]:
    """Return the indices of the independent columns, using Gram-Schmidt in column order on their QR factor R."""
    basis = np.zeros((0, len(r_factor)))
    independent = []
    for i, column in enumerate(r_factor.T):
        residual = column
        for _ in range(2):
            residual = residual - (basis @ residual) @ basis
        if (norm := np.linalg.norm(residual)) > COLLINEARITY_TOLERANCE * np.linalg.norm(
            column
        ):
            basis = np.vstack([basis, residual / norm])
            independent.append(i)
    return independent


def solve(matrix: np.ndarray, rhs: np.ndarray) -> np.ndarray:
    """Solve a positive definite linear system.

    Falls back to the minimum-norm solution if the matrix is singular, as can happen when a fit has no finite optimum.
    """
    try:
        lower = np.linalg.cholesky(matrix)
    except np.linalg.LinAlgError:
        return np.linalg.lstsq(matrix, rhs)[0]
    return solve_cholesky(lower, rhs)


def solve_cholesky(lower: np.ndarray, rhs: np.ndarray) -> np.ndarray:
    """Solve ``lower @ lower.T @ x = rhs``, given the Cholesky factor ``lower``."""
    return _back_substitute(lower, _forward_substitute(lower, rhs))


def solve_upper_triangular(upper: np.ndarray, rhs: np.ndarray) -> np.ndarray:
    return _back_substitute(upper.T, rhs)


def _forward_substitute(lower: np.ndarray, rhs: np.ndarray) -> np.ndarray:
    solution = np.array(rhs, dtype=float)
    for i, row in enumerate(lower):
        solution[i] = (solution[i] - row[:i] @ solution[:i]) / row[i]
    return solution


def _back_substitute(lower: np.ndarray, rhs: np.ndarray) -> np.ndarray:
    """Solve ``lower.T @ x = rhs``. Reversing both axes of ``lower.T`` makes it lower triangular."""
    return _forward_substitute(np.ascontiguousarray(lower.T[::-1, ::-1]), rhs[::-1])[
        ::-1
    ]


register_pickle_by_value(__name__)
