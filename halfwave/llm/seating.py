"""Sample per-dish table counts in a Pitman-Yor Chinese restaurant process.

Predictions depend on a seating arrangement only through each dish's customer and table counts, so a
Gibbs step can resample all c customers of a dish at once. Arrangements with t tables have total weight

    S(c, t) * (strength + discount * others) * ... * (strength + discount * (others + t - 1)) * p**t

where S is a generalized Stirling number, ``others`` counts the restaurant's other tables, and p is
the dish's probability in the parent restaurant (Teh, 2006; Buntine and Hutter, 2010).
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

import numpy as np

from halfwave.functions.batches import positions_within_runs, row_slices

# Stirling ratios are exact up to this many customers, and within 2% beyond.
_LOOKUP_TABLE_SIZE = 256
# Enumerate all outcomes up to this count. Above it, narrow to the high-probability range first.
_SMALL_OUTCOME_COUNT = 16
_NEGLIGIBLE_LOG_WEIGHT = -16
# Ranges with more outcomes than this are sampled on an evenly spaced grid.
_MAX_OUTCOMES = 1024


@dataclass(frozen=True)
class PitmanYorPrior:
    """The prior shared by all restaurants with the same context length."""

    discount: float
    strength: float

    def __post_init__(self) -> None:
        if not (0 < self.discount < 1 and self.strength > 0):
            raise ValueError(
                "the discount must lie between 0 and 1, and the strength above 0"
            )

    def draw_tables(
        self,
        customers: np.ndarray,
        other_tables: np.ndarray,
        parent_probs: np.ndarray,
        draws: np.ndarray,
    ) -> np.ndarray:
        """Sample table counts from uniform ``draws``, for dishes with two or more customers."""
        base_weights = (self.strength + self.discount * other_tables) * parent_probs
        weight_increments = self.discount * parent_probs

        def log_weight_ratio(dishes: np.ndarray, tables: np.ndarray) -> np.ndarray:
            """Return the log-weight change from adding a table. Non-increasing in ``tables``."""
            n = customers[dishes]
            tables = np.clip(tables, 1, n - 1)
            new_table_weights = (
                base_weights[dishes] + weight_increments[dishes] * tables
            )
            return np.log(self.stirling_ratio(n, tables) * new_table_weights)

        lows, highs = _find_sampling_ranges(customers, log_weight_ratio)
        strides = (highs - lows) // _MAX_OUTCOMES + 1
        sizes = (highs - lows) // strides + 1
        for batch in row_slices(sizes, 1 << 15):
            dishes = np.repeat(np.arange(batch.start, batch.stop), sizes[batch])
            stride = strides[dishes]
            midpoints = (
                lows[dishes]
                + stride * positions_within_runs(sizes[batch])
                + stride // 2
            )
            log_ratios = stride * log_weight_ratio(dishes, midpoints)
            lows[batch] += strides[batch] * _sample_inverse_cdf(
                log_ratios, sizes[batch], draws[batch]
            )
        return lows

    def stirling_ratio(self, customers: np.ndarray, tables: np.ndarray) -> np.ndarray:
        """Return S(c, t + 1) / S(c, t), for t from 1 to c - 1."""
        ratios = self._exact_ratios.take(
            customers * _LOOKUP_TABLE_SIZE + tables, mode="clip"
        )
        large_indices = np.flatnonzero(customers > _LOOKUP_TABLE_SIZE)
        # The error depends on t / c**d and decays as 1 / c**d, so extrapolate it from the lookup table.
        scale = (_LOOKUP_TABLE_SIZE / customers[large_indices]) ** self.discount
        errors = scale * np.interp(scale * tables[large_indices], *self._last_errors)
        ratios[large_indices] = self._estimate_ratios(
            customers[large_indices], tables[large_indices]
        ) / np.exp(errors)
        return ratios

    def _estimate_ratios(
        self, customers: np.ndarray | int, tables: np.ndarray
    ) -> np.ndarray:
        table_fractions = (tables - self.discount) / (customers - self.discount)
        return np.interp(table_fractions, *self._saddle_points) / tables

    @cached_property
    def _last_errors(self) -> tuple[np.ndarray, np.ndarray]:
        tables = np.arange(1, _LOOKUP_TABLE_SIZE)
        exact = self._exact_ratios[1 - _LOOKUP_TABLE_SIZE :]
        errors = np.log(self._estimate_ratios(_LOOKUP_TABLE_SIZE, tables) / exact)
        return np.append(tables, 2 * _LOOKUP_TABLE_SIZE), np.append(errors, 0)

    @cached_property
    def _exact_ratios(self) -> np.ndarray:
        log_stirling = np.full((_LOOKUP_TABLE_SIZE + 1,) * 2, -1e300)
        tables = np.arange(1, _LOOKUP_TABLE_SIZE + 1)
        np.fill_diagonal(log_stirling, 0)
        for n in range(1, _LOOKUP_TABLE_SIZE):
            existing_table_terms = (
                np.log(n - self.discount * tables[:n]) + log_stirling[n, 1 : n + 1]
            )
            log_stirling[n + 1, 1 : n + 1] = np.logaddexp(
                log_stirling[n, :n], existing_table_terms
            )
        log_stirling[:, 0] = log_stirling[:, 1]
        return np.exp(np.diff(log_stirling)).ravel()

    @cached_property
    def _saddle_points(self) -> tuple[np.ndarray, np.ndarray]:
        """The ratio tends to f / t where t / c = f / (x f'), for f(x) = (1 - (1 - x)**d) / d."""
        one_minus_x = 1 / (1 + np.exp(np.linspace(200, -15, 8192)))
        f_values = (1 - one_minus_x**self.discount) / self.discount
        table_fractions = (
            f_values * one_minus_x ** (1 - self.discount) / (1 - one_minus_x)
        )
        return np.append(table_fractions, 1), np.append(f_values, 0)


def _find_sampling_ranges(
    customers: np.ndarray,
    log_weight_ratio: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> tuple[np.ndarray, np.ndarray]:
    """Find the mode by binary search, then widen the range until both tails are negligible."""
    lows = np.ones_like(customers)
    highs = customers.copy()
    dishes = np.flatnonzero(customers > _SMALL_OUTCOME_COUNT)
    modes, search_highs = lows[dishes], highs[dishes]
    while len(active := np.flatnonzero(modes < search_highs)):
        midpoints = (modes[active] + search_highs[active]) // 2
        is_increasing = log_weight_ratio(dishes[active], midpoints) > 0
        modes[active[is_increasing]], search_highs[active[~is_increasing]] = (
            midpoints[is_increasing] + 1,
            midpoints[~is_increasing],
        )

    for direction, bounds in ((-1, lows), (1, highs)):
        active, step = np.arange(len(dishes)), 2
        while len(active):
            cutoffs = modes[active] + 2 * direction * step
            slopes = direction * log_weight_ratio(
                dishes[active], modes[active] + direction * step
            )
            in_bounds = direction * (bounds[dishes[active]] - cutoffs) > 0
            can_truncate = in_bounds & (step * slopes < _NEGLIGIBLE_LOG_WEIGHT)
            bounds[dishes[active[can_truncate]]] = cutoffs[can_truncate]
            active = active[in_bounds & ~can_truncate]
            step = 2 * step
    return lows, highs


def _sample_inverse_cdf(
    log_ratios: np.ndarray, sizes: np.ndarray, draws: np.ndarray
) -> np.ndarray:
    """For each group of outcomes, return the first index at which the CDF reaches its draw."""
    starts = sizes.cumsum() - sizes
    log_weights = log_ratios.cumsum() - log_ratios
    weights = np.exp(
        log_weights - np.repeat(np.maximum.reduceat(log_weights, starts), sizes)
    )
    cum_weights = np.cumulative_sum(weights, include_initial=True)
    targets = cum_weights[starts] + draws * (
        cum_weights[starts + sizes] - cum_weights[starts]
    )
    return np.clip(np.searchsorted(cum_weights, targets) - 1 - starts, 0, sizes - 1)
