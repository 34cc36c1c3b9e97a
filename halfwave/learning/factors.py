"""Non-negative matrix factorization of rectified vectors (Lee and Seung, 1999).

The rectified rows A are approximated by W @ H, with non-negative coefficients W and a few
non-negative components H. Each scan solves W for the current H inside the tasks and aggregates only
W'W and W'A, which determine the next H. W grows with the data, but is therefore never shuffled.
If the error plateaus above the target, the fit restarts from a bounded sample of informative rows.
"""

import logging
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import rand

from halfwave.functions.batches import from_matrix, map_complete_vectors, to_matrix
from halfwave.functions.elements import is_complete
from halfwave.learning.factor_starts import (
    solve_coefficients,
    search_initial_components,
    solve_nonnegative,
    normalize_nonnegative_rows,
)
from halfwave.learning.totals import reduce_over_tasks, sum_over_batches

_log = logging.getLogger(__name__)

_START_UPDATES = 500
_ABSOLUTE_SLACK = 0.0005
# (step size, momentum) pairs, all evaluated in a single scan.
_EXTRAPOLATION_STEPS = ((1, 0), (2, 0), (1.5, 0.5), (2, 0.8), (3, 1), (2, 1.5))
# Converged once _PATIENCE scans reduce the gap to the target by a fraction below _MIN_PROGRESS.
_PATIENCE = 3
_MIN_PROGRESS = 0.01
# Abandon the first initialization sooner, since a restart costs only two scans.
_MIN_FIRST_PROGRESS = 0.7


class Factors(NamedTuple):
    """Unit-norm components, one per row, and their relative squared reconstruction error.

    ``meets_bound`` is true if that error is within the requested slack of the unconstrained error.
    """

    components: np.ndarray
    relative_error: np.ndarray
    meets_bound: np.ndarray

    def predict(self, vectors: DataFrame) -> DataFrame:
        """Filter to complete vectors and add ``mix``, their best reconstruction coefficients."""

        def solve(inputs: np.ndarray) -> pa.Array:
            return from_matrix(
                solve_coefficients(np.maximum(inputs, 0), self.components).T
            )

        dim = self.components.shape[1]
        coefs = map_complete_vectors("embedding", dim, solve, "array<double>")
        return vectors.filter(is_complete("embedding", dim)).withColumn("mix", coefs)

    def loadings(self, spark: SparkSession) -> DataFrame:
        """Return the components as ``(component, pos, loading, relative_error)`` rows."""
        components, positions = np.indices(self.components.shape, np.int32)
        table = {
            "component": components.ravel(),
            "pos": positions.ravel(),
            "loading": self.components.ravel(),
            "relative_error": np.full(self.components.size, self.relative_error),
        }
        return spark.createDataFrame(pa.table(table))


class _ScanResult(NamedTuple):
    """Statistics from one scan for a set of components: W'W, W'A and the error per position."""

    components: np.ndarray
    mix_products: np.ndarray
    data_products: np.ndarray
    error_by_position: np.ndarray

    @property
    def error(self) -> float:
        return max(float(self.error_by_position.sum()), 0.0)


def fit_factors(
    vectors: DataFrame,
    dim: int,
    n_components: int = 8,
    slack: float = 0.03,
    n_sampled: int = 512,
) -> Factors:
    """Rectify and factorize the complete vectors. Return no components if no value is positive.

    The truncated SVD error, computed in the first scan, is a lower bound for any factorization.
    Fitting stops once the error is within ``slack`` of that bound, or a restart no longer helps.
    Restarts are initialized from ``n_sampled`` rows, but evaluated and refined on all rows.
    """
    rows = vectors.filter(is_complete("embedding", dim)).select("embedding")
    gram = sum_over_batches(rows, partial(_gram, dim=dim), (dim, dim))
    if not gram.any():
        return Factors(np.zeros((0, dim)), np.array(0.0), np.array(True))
    bound = _unconstrained_error(gram, n_components)
    target = (1 + slack) * bound + _ABSOLUTE_SLACK

    initial = _select_best_candidate(rows, [_init_components(gram, n_components)], gram)
    best = _optimize_components(rows, gram, initial, target, _MIN_FIRST_PROGRESS)
    n_restarts = 0
    while (gap := best.error - target) > 0:
        sample = _priority_sample_rows(rows, gram, best, n_sampled, seed=n_restarts)
        sample_bound = _unconstrained_error(sample.T @ sample, n_components)
        candidate = search_initial_components(
            sample, best.components, sample_bound + _ABSOLUTE_SLACK / 4
        )
        start = min(
            best,
            _select_best_candidate(rows, [candidate], gram),
            key=lambda scan: scan.error,
        )
        best = _optimize_components(rows, gram, start, target, _MIN_PROGRESS)
        n_restarts = n_restarts + 1
        if best.error - target > (1 - _MIN_PROGRESS) * gap:
            _log.warning(
                "error %.4f stayed above the unconstrained %.4f", best.error, bound
            )
            break
    return Factors(
        best.components, np.array(best.error), np.array(best.error <= target)
    )


def _unconstrained_error(gram: np.ndarray, n_components: int) -> float:
    return np.linalg.eigvalsh(gram)[:-n_components].sum() / np.trace(gram)


def _optimize_components(
    rows: DataFrame,
    gram: np.ndarray,
    best: _ScanResult,
    target: float,
    min_progress: float,
) -> _ScanResult:
    gaps, last_step = [best.error - target], 0.0
    while gaps[-1] > 0 and not _has_converged(gaps, min_progress):
        # Extrapolating each update saves most scans on hard data (Ang and Gillis, 2019).
        current = best.components
        update = _update_components(best) - current
        trials = (
            current + step_size * update + momentum * last_step
            for step_size, momentum in _EXTRAPOLATION_STEPS
        )
        candidates = [
            normalize_nonnegative_rows(trial)
            for trial in trials
            if (trial > 0).any(axis=1).all()
        ]
        best = min(
            best,
            _select_best_candidate(rows, candidates, gram),
            key=lambda scan: scan.error,
        )
        last_step = best.components - current
        gaps.append(best.error - target)
    return best


def _has_converged(gaps: list[float], min_progress: float) -> bool:
    return (
        len(gaps) > _PATIENCE and gaps[-1] > (1 - min_progress) * gaps[-1 - _PATIENCE]
    )


def _priority_sample_rows(
    rows: DataFrame, gram: np.ndarray, scan: _ScanResult, n_sampled: int, seed: int
) -> np.ndarray:
    """Draw a priority sample (Duffield et al., 2007), reweighted to represent all rows.

    Sampling favors rows with a large norm, high leverage or a large residual.
    """
    dim = len(gram)
    trace = np.trace(gram)
    components = scan.components
    eigenvalues, eigenvectors = (
        part[..., -len(components) :] for part in np.linalg.eigh(gram)
    )
    leverage = eigenvectors / np.sqrt(
        len(components) * np.maximum(eigenvalues, 1e-6 * trace)
    )

    def top_by_priority(*parts: np.ndarray) -> np.ndarray:
        entries = np.vstack([*parts, np.zeros((n_sampled + 1, dim + 2))])
        return entries[np.argsort(-entries[:, 0])[: n_sampled + 1]]

    def sample_batch(batch: pa.RecordBatch) -> np.ndarray:
        rectified = np.maximum(to_matrix(batch["embedding"], dim), 0)
        residuals = (
            rectified - solve_coefficients(rectified, components).T @ components
        ) / np.sqrt(scan.error * trace)
        weights = np.square(
            np.hstack([rectified / np.sqrt(trace), rectified @ leverage, residuals])
        ).sum(axis=1)
        return top_by_priority(
            np.column_stack(
                [weights / (1 - batch["draw"].to_numpy()), weights, rectified]
            )
        )

    with_draws = rows.withColumn("draw", rand(seed))
    shape = (n_sampled + 1, dim + 2)
    top = reduce_over_tasks(
        with_draws,
        lambda batches: reduce(top_by_priority, map(sample_batch, batches)),
        shape,
        top_by_priority,
    )
    threshold = top[-1, 0]
    sampled = top[:-1][top[:-1, 0] > 0]
    return sampled[:, 2:] * np.sqrt(np.maximum(threshold / sampled[:, 1:2], 1))


def _gram(batch: pa.RecordBatch, dim: int) -> np.ndarray:
    rectified = np.maximum(to_matrix(batch["embedding"], dim), 0)
    return rectified.T @ rectified


def _init_components(gram: np.ndarray, n_components: int) -> np.ndarray:
    """Initialize with projective NMF (Yuan and Oja, 2005), which needs only A'A and so no scan."""
    gram = gram / np.trace(gram)
    components = np.random.default_rng(0).uniform(0.1, 1, (n_components, len(gram)))
    for _ in range(_START_UPDATES):
        numerator = components @ gram
        denominator = (
            numerator @ components.T @ components
            + components @ components.T @ numerator
        )
        components = np.maximum(
            components * np.sqrt(2 * numerator / (denominator + 1e-300)), 1e-9
        )
    return normalize_nonnegative_rows(components)


def _select_best_candidate(
    rows: DataFrame, candidates: list[np.ndarray], gram: np.ndarray
) -> _ScanResult:
    """Evaluate several sets of components in one scan and return the lowest-error result."""
    n_components, dim = candidates[0].shape

    def compute_products(batch: pa.RecordBatch) -> np.ndarray:
        rectified = np.maximum(to_matrix(batch["embedding"], dim), 0)
        all_coefs = (
            solve_coefficients(rectified, components) for components in candidates
        )
        return np.array(
            [np.hstack([coefs @ coefs.T, coefs @ rectified]) for coefs in all_coefs]
        )

    totals = sum_over_batches(
        rows, compute_products, (len(candidates), n_components, n_components + dim)
    )
    return min(
        map(partial(_evaluate, gram), candidates, totals), key=lambda scan: scan.error
    )


def _evaluate(
    gram: np.ndarray, components: np.ndarray, totals: np.ndarray
) -> _ScanResult:
    mix_products, data_products = np.hsplit(totals, [len(components)])
    explained = (components * (2 * data_products - mix_products @ components)).sum(
        axis=0
    )
    error_by_position = (np.diag(gram) - explained) / np.trace(gram)
    return _ScanResult(components, mix_products, data_products, error_by_position)


def _update_components(scan: _ScanResult) -> np.ndarray:
    """Solve for H given a scan's W, resetting unused components to the highest-error positions."""
    components = solve_nonnegative(scan.mix_products, scan.data_products)
    unused = np.flatnonzero(~components.any(axis=1))
    components[unused, np.resize(np.argsort(-scan.error_by_position), len(unused))] = 1
    return normalize_nonnegative_rows(components)
