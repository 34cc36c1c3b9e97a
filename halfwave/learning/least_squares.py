"""Least squares for badly scaled rows. The last column of a system is its target.

The error of unpivoted QR decomposition scales with the largest row, so one huge row can destroy the
precision of the others. With row and column pivoting, each row's error scales with its own
magnitude (Powell and Reid, 1969).
"""

import numpy as np

# Up to this magnitude, unpivoted QR keeps at least eight digits of unit-scale rows,
# and is much faster.
_ORDINARY_SIZE = 1e8
_ROUNDING_NOISE = 1e-13


def condense(system: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Merge ``rows`` into a fixed-height system, preserving the combined least-squares solution."""
    stacked = np.vstack([system, rows])
    is_large = np.abs(stacked[:, :-1]).max(axis=1) > _ORDINARY_SIZE
    r_factor = np.linalg.qr(stacked * ~is_large[:, None], mode="r")[: len(system)]
    if not is_large.any():
        return r_factor
    return _triangularize_with_pivoting(np.vstack([stacked[is_large], r_factor]))[0]


def solve(system: np.ndarray) -> np.ndarray:
    """Return the least-squares coefficients of a full-rank system."""
    triangular, order = _triangularize_with_pivoting(system)
    solution = np.empty(len(order))
    solution[order] = np.linalg.solve(triangular[:, order], triangular[:, -1])
    return solution


def _triangularize_with_pivoting(system: np.ndarray) -> tuple[np.ndarray, list[int]]:
    """Return an equivalent square system and the column order that makes it triangular."""
    system, order = system.copy(), []
    n_terms = system.shape[1] - 1
    tol = _ROUNDING_NOISE * np.abs(system[:, :-1]).max(axis=1)
    for step in range(n_terms):
        trailing, trailing_tol = system[step:], tol[step:]
        # Eliminating a duplicate of a huge row leaves only rounding error, which is still huge.
        trailing[np.abs(trailing[:, :-1]).max(axis=1) <= trailing_tol] = 0
        row, column = divmod(int(np.abs(trailing[:, :-1]).argmax()), n_terms)
        if not trailing[row, column]:
            break
        trailing[[0, row]], trailing_tol[[0, row]] = (
            trailing[[row, 0]],
            trailing_tol[[row, 0]],
        )
        householder = trailing[:, column].copy()
        householder[0] += np.copysign(np.linalg.norm(householder), householder[0])
        trailing -= np.outer(
            householder, 2 * (householder @ trailing) / (householder @ householder)
        )
        trailing[1:, column] = 0
        order.append(column)
    return system[:n_terms], order
