"""Compute the leading eigenvalues and eigenvectors of a symmetric matrix without a full eigendecomposition.

The matrix is reduced to tridiagonal form with Householder reflections. Eigenvalues are then found by bisection on Sturm
counts, and eigenvectors by inverse iteration (Golub and Van Loan, "Matrix Computations", sections 8.3 and 8.4).
"""

from typing import NamedTuple

import numpy as np

_EPSILON = np.finfo(float).eps
# Inverse iteration loses orthogonality when eigenvalues are closer than this fraction of the matrix norm.
_CLUSTER_GAP = 1e-3
# When the shift is accurate to machine precision, one iteration is almost always enough.
_INVERSE_ITERATIONS = 5
# Enough steps to narrow the interval (-2, 2) below the rounding error of the matrix itself.
_BISECTION_STEPS = 80


class Tridiagonal(NamedTuple):
    """A symmetric tridiagonal matrix and the unit Householder vectors that transform it back to the original."""

    diagonal: np.ndarray
    off_diagonal: np.ndarray
    normals: list[np.ndarray]


def leading_eigenpairs(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Return up to ``count`` largest eigenvalues in descending order, and their orthonormal eigenvectors as columns.

    Each vector's largest-magnitude entry is positive. Repeated eigenvalues get an arbitrary basis of their eigenspace.
    """
    count = min(count, len(matrix))
    if not count:
        return np.zeros(0), np.zeros((len(matrix), 0))
    # The infinity norm bounds the spectral radius, so all eigenvalues of the scaled matrix lie in [-1, 1].
    norm = np.abs(matrix).sum(axis=1).max() or 1.0
    tridiagonal = tridiagonalize(matrix / norm)
    eigenvalues = _bisect(tridiagonal, count)
    eigenvectors = _inverse_iteration(tridiagonal, eigenvalues)
    for normal in reversed(tridiagonal.normals):
        tail = eigenvectors[-len(normal) :]
        tail -= 2 * np.outer(normal, normal @ tail)
    return eigenvalues * norm, eigenvectors * np.sign(
        eigenvectors[np.abs(eigenvectors).argmax(axis=0), np.arange(count)]
    )


def tridiagonalize(matrix: np.ndarray) -> Tridiagonal:
    """Reduce to tridiagonal form, using Householder reflections to zero each column below the subdiagonal."""
    work, normals = matrix.astype(float), []
    for column in range(len(work) - 2):
        subcolumn = work[column + 1 :, column]
        submatrix = work[column + 1 :, column + 1 :]
        if np.abs(subcolumn[1:]).max() <= _EPSILON**2:
            continue
        # Give alpha the opposite sign to the first entry to avoid cancellation in the Householder vector.
        alpha = -np.copysign(np.linalg.norm(subcolumn), subcolumn[0])
        normal = subcolumn.copy()
        normal[0] -= alpha
        normal /= np.linalg.norm(normal)
        product = submatrix @ normal
        update = np.outer(normal, 2 * (product - (normal @ product) * normal))
        submatrix -= update + update.T
        subcolumn[0] = alpha
        normals.append(normal)
    return Tridiagonal(work.diagonal().copy(), work.diagonal(-1).copy(), normals)


def sturm_counts(matrix: Tridiagonal, shifts: np.ndarray) -> np.ndarray:
    """Count the eigenvalues below each shift, which equals the number of negative pivots of the shifted matrix."""
    pivots = np.ones(len(shifts))
    counts = np.zeros(len(shifts), int)
    for diagonal_entry, off_diagonal_sq in zip(
        matrix.diagonal, np.append(0, matrix.off_diagonal**2)
    ):
        pivots = diagonal_entry - shifts - off_diagonal_sq / pivots
        pivots[np.abs(pivots) < _EPSILON**2] = -(_EPSILON**2)
        counts += pivots < 0
    return counts


def _bisect(matrix: Tridiagonal, count: int) -> np.ndarray:
    target_ranks = len(matrix.diagonal) - 1 - np.arange(count)
    low = np.full(count, -2.0)
    high = np.full(count, 2.0)
    for _ in range(_BISECTION_STEPS):
        middle = (low + high) / 2
        is_above = sturm_counts(matrix, middle) > target_ranks
        low = np.where(is_above, low, middle)
        high = np.where(is_above, middle, high)
    return (low + high) / 2


def _inverse_iteration(matrix: Tridiagonal, eigenvalues: np.ndarray) -> np.ndarray:
    """Return a unit eigenvector per eigenvalue, reorthogonalized every iteration against earlier ones in its cluster."""
    eigenvectors = np.random.RandomState(0).uniform(
        -1, 1, (len(matrix.diagonal), len(eigenvalues))
    )
    cluster_start = 0
    for index, eigenvalue in enumerate(eigenvalues):
        if index and eigenvalues[index - 1] - eigenvalue > _CLUSTER_GAP:
            cluster_start = index
        cluster_basis = eigenvectors[:, cluster_start:index]
        vector = eigenvectors[:, index]
        # Perturb the shifts of repeated eigenvalues so their solutions do not all converge to the same direction.
        shift = eigenvalue + 4 * _EPSILON * (index - cluster_start)
        for _ in range(_INVERSE_ITERATIONS):
            vector = _solve_shifted(matrix, shift, vector)
            # Orthogonalize twice: the second pass removes the rounding error left by the first.
            vector -= cluster_basis @ (cluster_basis.T @ vector)
            vector -= cluster_basis @ (cluster_basis.T @ vector)
            vector /= np.linalg.norm(vector)
        eigenvectors[:, index] = vector
    return eigenvectors


def _solve_shifted(matrix: Tridiagonal, shift: float, rhs: np.ndarray) -> np.ndarray:
    """Solve ``(matrix - shift * I) x = rhs`` by Gaussian elimination with partial pivoting.

    Each row is stored as three entries starting at the pivot column, followed by its right-hand side.
    """
    diagonal = matrix.diagonal - shift
    off_diagonal = np.append(matrix.off_diagonal, 0)
    upper_rows = []
    row = np.array([diagonal[0], off_diagonal[0], 0, rhs[0]])
    for next_row in np.stack(
        [off_diagonal[:-1], diagonal[1:], off_diagonal[1:], rhs[1:]], axis=1
    ):
        pivot_row, other_row = (
            (row, next_row) if abs(row[0]) >= abs(next_row[0]) else (next_row, row)
        )
        other_row = other_row - other_row[0] / _clamp_pivot(pivot_row[0]) * pivot_row
        upper_rows.append(pivot_row)
        row = np.array([other_row[1], other_row[2], 0, other_row[3]])
    solution = [0.0, 0.0]
    for pivot, superdiag1, superdiag2, rhs_value in reversed([*upper_rows, row]):
        solution.append(
            (rhs_value - superdiag1 * solution[-1] - superdiag2 * solution[-2])
            / _clamp_pivot(pivot)
        )
    return np.array(solution[:1:-1])


def _clamp_pivot(pivot: float) -> float:
    """Clamp the pivot's magnitude to at least machine epsilon, since the shifted matrix is singular by design."""
    return np.copysign(max(abs(pivot), _EPSILON), pivot)
