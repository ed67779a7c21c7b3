"""L2-regularized logistic regression that needs few passes over a sparse matrix."""

from collections.abc import Callable

import numpy as np

# The intercept is fitted as a constant feature with this value, so its penalty is negligible but it stays finite.
_INTERCEPT_SCALE = 10.0
_TOLERANCE = 1e-4
_VALUES_PER_CHUNK = 1 << 16


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margins))


def _fit_dense(
    matrix: np.ndarray,
    labels: np.ndarray,
    importance: np.ndarray,
    penalty: float,
    coef: np.ndarray,
) -> tuple[np.ndarray, float]:
    """Run damped Newton steps from ``coef`` on a matrix with few columns, and return the weights and loss."""

    def compute_loss(weights: np.ndarray) -> float:
        return (
            importance @ np.logaddexp(0, (1 - 2 * labels) * (matrix @ weights))
            + penalty / 2 * weights @ weights
        )

    prev_loss, loss = np.inf, compute_loss(coef)
    while prev_loss - loss > _TOLERANCE**2 * loss:
        probs = sigmoid(matrix @ coef)
        gradient = matrix.T @ (importance * (probs - labels)) + penalty * coef
        hessian = matrix.T * (
            importance * probs * (1 - probs)
        ) @ matrix + penalty * np.eye(len(coef))
        prev_loss = loss
        step = np.linalg.solve(hessian, gradient)
        while (loss := compute_loss(coef - step)) > prev_loss:
            step /= 2
        coef = coef - step
    return coef, loss


def fit_matrix_free(
    matvec: Callable[[np.ndarray], np.ndarray],
    rmatvec: Callable[[np.ndarray], np.ndarray],
    width: int,
    labels: np.ndarray,
    importance: np.ndarray,
    penalty: float,
) -> tuple[np.ndarray, float]:
    """Fit the weights and intercept using only the products ``matvec`` (``X @ v``) and ``rmatvec`` (``X.T @ v``).

    Each iteration computes two products and minimizes the loss over the span of all gradients so far. With the
    L2 penalty, the gradient norm bounds the optimality gap, which provides the stopping criterion.
    """
    basis, basis_margins, basis_coef = [], np.empty((len(labels), 0)), np.empty(0)
    coef = np.zeros(width + 1)
    loss = importance.sum() * np.log(2)
    while True:
        residuals = importance * (sigmoid(basis_margins @ basis_coef) - labels)
        gradient = (
            np.append(rmatvec(residuals), _INTERCEPT_SCALE * residuals.sum())
            + penalty * coef
        )
        for direction in basis:
            gradient -= direction * (direction @ gradient)
        if gradient @ gradient / (2 * penalty) <= _TOLERANCE * loss:
            return coef[:-1], float(_INTERCEPT_SCALE * coef[-1])
        basis.append(new_vector := gradient / np.linalg.norm(gradient))
        basis_margins = np.column_stack(
            [basis_margins, matvec(new_vector[:-1]) + _INTERCEPT_SCALE * new_vector[-1]]
        )
        basis_coef, loss = _fit_dense(
            basis_margins, labels, importance, penalty, np.append(basis_coef, 0)
        )
        coef = sum(weight * direction for weight, direction in zip(basis_coef, basis))


def _sparse_matvec(
    rows: np.ndarray,
    columns: np.ndarray,
    values: np.ndarray,
    vector: np.ndarray,
    size: int,
) -> np.ndarray:
    """Multiply a sparse matrix by a vector in chunks, as the intermediate terms use more memory than the matrix."""
    sums = np.zeros(size)
    for start in range(0, len(values), _VALUES_PER_CHUNK):
        chunk = slice(start, start + _VALUES_PER_CHUNK)
        np.add.at(sums, rows[chunk], values[chunk] * vector.take(columns[chunk]))
    return sums


def fit_logistic(
    matrix: tuple[np.ndarray, np.ndarray, np.ndarray],
    width: int,
    labels: np.ndarray,
    importance: np.ndarray,
    penalty: float,
) -> tuple[np.ndarray, float]:
    """Fit the weights and intercept on an in-memory sparse matrix in COO format (rows, columns, values)."""
    rows, columns, values = matrix
    return fit_matrix_free(
        lambda weights: _sparse_matvec(rows, columns, values, weights, len(labels)),
        lambda residuals: _sparse_matvec(columns, rows, values, residuals, width),
        width,
        labels,
        importance,
        penalty,
    )
