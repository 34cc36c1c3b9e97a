"""One task's partition of a hierarchical Pitman-Yor model, as a Chinese restaurant process.

Each context is a *restaurant*, and each word that follows it is a *dish*. A dish's customers are
assigned to tables, and each table counts as a customer of the same dish in the parent restaurant,
whose context is one word shorter. *Links* are placeholders for parents held by another task. Links
and dishes share one node index, parents first, and per-node arrays have one element for each.
"""

from collections.abc import Callable, Iterable, Sequence
from typing import NamedTuple, Self

import numpy as np

from halfwave.llm.seating import PitmanYorPrior
from halfwave.llm.packing import delta_decode, delta_encode
from halfwave.llm.ranks import rank_keys


class SeatingCounts(NamedTuple):
    """Customer and table counts per dish, plus their per-restaurant totals for each level."""

    customers: np.ndarray
    tables: np.ndarray
    totals: list[tuple[np.ndarray, np.ndarray]]


class _Level(NamedTuple):
    dishes: slice
    sizes: np.ndarray
    parents: np.ndarray
    lone: np.ndarray

    def sums(self, counts: np.ndarray) -> np.ndarray:
        return np.diff(counts[self.dishes].cumsum()[self.sizes.cumsum() - 1], prepend=0)


class RestaurantHierarchy:
    """A restaurant hierarchy stored as flat arrays.

    ``shape`` holds the number of links, followed by the number of restaurants at each level.
    ``parents`` holds the delta-encoded parent index of each dish. Each restaurant has ``sizes``
    stored dishes, plus ``lone`` implicit singleton dishes with one customer at one table.
    """

    def __init__(
        self,
        shape: np.ndarray,
        sizes: np.ndarray,
        parents: np.ndarray,
        lone: np.ndarray,
    ):
        self.arrays = {"shape": shape, "sizes": sizes, "parents": parents, "lone": lone}
        self.n_links = self.n_nodes = int(shape[0])
        self._levels = []
        parents = delta_decode(parents)
        offsets = shape[1:-1].cumsum()
        for level_sizes, level_singletons in zip(
            np.split(sizes, offsets), np.split(lone, offsets)
        ):
            n_dishes = level_sizes.sum()
            dishes = slice(self.n_nodes, self.n_nodes + n_dishes)
            self._levels.append(
                _Level(dishes, level_sizes, parents[:n_dishes], level_singletons)
            )
            self.n_nodes = dishes.stop
            parents = parents[n_dishes:]

    @classmethod
    def of(
        cls, n_links: int, levels: list[tuple[np.ndarray, np.ndarray, np.ndarray]]
    ) -> Self:
        """Build a hierarchy from each level's restaurant sizes, parents and singleton counts."""
        sizes, parents, singletons = map(np.concatenate, zip(*levels))
        shape = np.array([n_links, *(len(level[0]) for level in levels)])
        return cls(shape, sizes, delta_encode(parents), singletons)

    @classmethod
    def grow(
        cls,
        words: np.ndarray,
        links: np.ndarray,
        n_links: int,
        levels: Iterable[tuple[np.ndarray, np.ndarray]],
    ) -> tuple[Self, np.ndarray]:
        """Build a hierarchy from n-grams, and return it with the deepest node of each n-gram.

        ``words`` and ``links`` give each n-gram's word and starting link. Each entry of ``levels``
        holds the indices of the n-grams with a dish at that level, and their restaurant ids.
        """
        nodes = links.copy()
        n_nodes = n_links
        vocab_size = words.max() + 1
        level_arrays = []
        for ngrams, restaurants in levels:
            _, first_indices, ranks = rank_keys(
                restaurants * vocab_size + words[ngrams]
            )
            sizes = np.bincount(restaurants[first_indices])
            sizes = sizes[sizes > 0]
            level_arrays.append(
                (sizes, nodes[ngrams[first_indices]], np.zeros_like(sizes))
            )
            nodes[ngrams] = n_nodes + ranks
            n_nodes += len(first_indices)
        return cls.of(n_links, level_arrays), nodes

    def core(self, external_counts: np.ndarray) -> tuple[Self, np.ndarray, np.ndarray]:
        """Return the small sub-hierarchy that a Gibbs sweep can change.

        Also returns its external customer counts and the indices of its nodes in this hierarchy.
        A dish that represents a single token always has one table, so it need not be stored.
        """
        n_tokens = self._seat(
            external_counts, lambda depth, level, customers: customers
        )[1]
        is_core = n_tokens > 1
        is_singleton = n_tokens == 1
        external_counts = external_counts.copy()
        for level in self._levels:
            is_core[level.parents.compress(is_core[level.dishes])] = True
            np.add.at(
                external_counts, level.parents.compress(is_singleton[level.dishes]), 1
            )
        nodes = np.flatnonzero(is_core)
        core_indices = is_core.cumsum() - 1
        levels = []
        for level in self._levels:
            sizes = level.sums(is_core)
            parents = level.parents.compress(is_core[level.dishes])
            nonempty = np.flatnonzero(sizes > 0)
            levels.append(
                (
                    sizes[nonempty],
                    core_indices[parents],
                    level.sums(is_singleton)[nonempty],
                )
            )
        return (
            self.of(np.count_nonzero(is_core[: self.n_links]), levels),
            external_counts[nodes],
            nodes,
        )

    def first_seating(self, external_counts: np.ndarray) -> SeatingCounts:
        """Return the initial seating with one table per dish, equivalent to Kneser-Ney smoothing.

        ``external_counts`` holds the customers that don't come from this partition's tables:
        observed tokens, or other tasks' tables.
        """
        return self._summed(
            *self._seat(
                external_counts, lambda depth, level, customers: np.sign(customers)
            )
        )

    def seating(self, external_counts: np.ndarray, tables: np.ndarray) -> SeatingCounts:
        """Reconstruct the seating from the given table counts."""
        return self._summed(
            *self._seat(
                external_counts, lambda depth, level, customers: tables[level.dishes]
            )
        )

    def reseat(
        self,
        external_counts: np.ndarray,
        previous: SeatingCounts,
        probs: np.ndarray,
        priors: Sequence[PitmanYorPrior],
        draw_random: Callable[[int], np.ndarray],
    ) -> SeatingCounts:
        """Run one Gibbs sweep, from the longest contexts to the shortest.

        All dishes of a level are sampled at once, each conditioned on its parent's probability in
        ``probs`` and on its restaurant's other tables in the ``previous`` seating.
        """

        def sample_level(
            depth: int, level: _Level, customers: np.ndarray
        ) -> np.ndarray:
            tables = np.sign(customers)
            to_sample = np.flatnonzero(customers > 1)
            restaurants = np.searchsorted(level.sizes.cumsum(), to_sample, side="right")
            other_tables = (
                previous.totals[depth][1][restaurants]
                - previous.tables[level.dishes][to_sample]
            )
            parent_probs = probs[level.parents[to_sample]]
            draws = draw_random(len(to_sample))
            tables[to_sample] = priors[depth].draw_tables(
                customers[to_sample], other_tables, parent_probs, draws
            )
            return tables

        return self._summed(*self._seat(external_counts, sample_level))

    def predict(
        self,
        seating: SeatingCounts,
        link_probs: np.ndarray | float,
        priors: Sequence[PitmanYorPrior],
    ) -> np.ndarray:
        """Return the predictive probability of each dish (word) given its restaurant (context)."""
        probs = np.empty(self.n_nodes)
        probs[: self.n_links] = link_probs
        for level, prior, (n_customers, n_tables) in zip(
            self._levels, priors, seating.totals
        ):
            numerator = probs[level.parents]
            numerator *= np.repeat(
                prior.strength + prior.discount * n_tables, level.sizes
            )
            numerator += seating.customers[level.dishes]
            numerator -= prior.discount * seating.tables[level.dishes]
            probs[level.dishes] = numerator / np.repeat(
                prior.strength + n_customers, level.sizes
            )
        return probs

    def _seat(
        self,
        external_counts: np.ndarray,
        choose_tables: Callable[[int, _Level, np.ndarray], np.ndarray],
    ) -> tuple[np.ndarray, np.ndarray]:
        customers = external_counts.copy()
        tables = np.zeros(self.n_nodes, np.int64)
        for depth, level in reversed(list(enumerate(self._levels))):
            tables[level.dishes] = choose_tables(depth, level, customers[level.dishes])
            np.add.at(customers, level.parents, tables[level.dishes])
        return customers, tables

    def _summed(self, customers: np.ndarray, tables: np.ndarray) -> SeatingCounts:
        totals = [
            (level.sums(customers) + level.lone, level.sums(tables) + level.lone)
            for level in self._levels
        ]
        return SeatingCounts(customers, tables, totals)
