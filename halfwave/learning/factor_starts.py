"""Multi-start search for non-negative matrix factorization (NMF) components of a small matrix.

Alternating updates converge to the nearest local optimum. Two initializations help escape a poor
one: *anchor* rows, which span the other rows if any rows do (Gillis and Vavasis, 2014), and the best
components so far with a rarely used one replaced by a poorly reconstructed row.
"""

import numpy as np

_MAX_SWEEPS = 200
_SWEEP_TOLERANCE = 1e-5
# Stop refining when this many updates close less than this fraction of the gap to the target error.
_UPDATES_PER_CHECK = 25
_MIN_PROGRESS = 0.01
# Stop searching after this many consecutive restarts without sufficient improvement.
_PATIENCE = 24


def search_initial_components(
    rows: np.ndarray, current_components: np.ndarray, target: float
) -> np.ndarray:
    """Return the best components found for ``rows``, stopping at a relative error of ``target``."""
    rows, rng = rows / np.linalg.norm(rows), np.random.default_rng(0)
    initializations = current_components, _select_anchor_rows(
        rows, len(current_components)
    )
    best_error, best_components = min(
        (_refine(rows, initial, target) for initial in initializations),
        key=lambda result: result[0],
    )
    n_failed = 0
    while best_error > target and n_failed < _PATIENCE:
        if n_failed % 3 < 2:
            initial = _swap_component(rows, best_components, n_failed, rng)
        else:
            initial = normalize_nonnegative_rows(rng.random(best_components.shape) ** 4)
        candidate_error, candidate = _refine(rows, initial, target)
        n_failed = (
            0
            if best_error - candidate_error > _MIN_PROGRESS * (best_error - target)
            else n_failed + 1
        )
        if candidate_error < best_error:
            best_error = candidate_error
            best_components = candidate
    return best_components


def solve_coefficients(rows: np.ndarray, components: np.ndarray) -> np.ndarray:
    """Solve for the non-negative least squares coefficients, with one column per input row."""
    return solve_nonnegative(components @ components.T, components @ rows.T)


def solve_nonnegative(gram: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """For each column b of ``targets``, minimize x'Gx - 2b'x over x >= 0 by coordinate descent."""
    active_indices = np.flatnonzero(np.diag(gram))
    solution = np.zeros_like(targets)
    solution[active_indices] = np.maximum(
        np.linalg.pinv(gram, 1e-10, hermitian=True)[active_indices] @ targets, 0
    )
    for _ in range(_MAX_SWEEPS):
        previous = solution
        solution = _coordinate_descent_sweep(gram, targets, solution)
        if (
            np.abs(solution - previous) <= _SWEEP_TOLERANCE * solution.max(0, initial=0)
        ).all():
            break
    return solution


def normalize_nonnegative_rows(matrix: np.ndarray) -> np.ndarray:
    """Clip negatives to zero and L2-normalize each row. Rows with no positive values become uniform."""
    clipped = np.maximum(matrix, 0)
    clipped[np.linalg.norm(clipped, axis=1) == 0] = 1
    return clipped / np.linalg.norm(clipped, axis=1, keepdims=True)


def _coordinate_descent_sweep(
    gram: np.ndarray, targets: np.ndarray, initial: np.ndarray
) -> np.ndarray:
    solution = np.maximum(initial, 0)
    for i in np.flatnonzero(np.diag(gram)):
        step = (targets[i] - gram[i] @ solution) / gram[i, i]
        solution[i] = np.maximum(solution[i] + step, 0)
    return solution


def _select_anchor_rows(rows: np.ndarray, n_components: int) -> np.ndarray:
    """Select anchor rows by successive projection.

    Scale each row to sum to 1, then repeatedly pick the row farthest from the span of the anchors.
    """
    residuals = rows / np.maximum(rows.sum(axis=1, keepdims=True), 1e-300)
    anchor_indices = []
    for _ in range(n_components):
        anchor_indices.append(np.square(residuals).sum(axis=1).argmax())
        direction = residuals[anchor_indices[-1]]
        residuals = residuals - np.outer(residuals @ direction, direction) / max(
            direction @ direction, 1e-300
        )
    return normalize_nonnegative_rows(rows[anchor_indices])


def _swap_component(
    rows: np.ndarray, components: np.ndarray, n_failed: int, rng: np.random.Generator
) -> np.ndarray:
    """Replace the least used component with the highest-error row, trying other pairs on retries."""
    coefficients = solve_coefficients(rows, components)
    row_errors = np.square(rows - coefficients.T @ components).sum(axis=1)
    sampling_noise = rng.exponential(size=len(rows)) if n_failed else 1
    candidate = components.copy()
    usage_order = np.square(coefficients).sum(axis=1).argsort()
    candidate[usage_order[n_failed % len(candidate)]] = rows[
        (row_errors / sampling_noise).argmax()
    ]
    return normalize_nonnegative_rows(candidate)


def _refine(
    rows: np.ndarray, components: np.ndarray, target: float
) -> tuple[float, np.ndarray]:
    """Alternately update coefficients and components, extrapolating while the error decreases."""
    coefficients = solve_coefficients(rows, components)
    error = np.square(rows - coefficients.T @ components).sum()
    extrapolated = components
    momentum = 0.5
    previous_error = np.inf
    while error > target and previous_error - error > _MIN_PROGRESS * (error - target):
        previous_error = error
        for _ in range(_UPDATES_PER_CHECK):
            gram = extrapolated @ extrapolated.T
            targets = extrapolated @ rows.T
            new_coefficients = _coordinate_descent_sweep(
                gram, targets, _coordinate_descent_sweep(gram, targets, coefficients)
            )
            gram = new_coefficients @ new_coefficients.T
            targets = new_coefficients @ rows
            new_components = _coordinate_descent_sweep(
                gram, targets, _coordinate_descent_sweep(gram, targets, extrapolated)
            )
            new_error = (
                1 - (new_components * (2 * targets - gram @ new_components)).sum()
            )
            if new_error < error:
                extrapolated = np.maximum(
                    new_components + momentum * (new_components - components), 0
                )
                momentum = min(1.1 * momentum, 1)
                error = new_error
                coefficients = new_coefficients
                components = new_components
            else:
                extrapolated, momentum = components, momentum / 2
    return error, normalize_nonnegative_rows(components)
