"""Apply BPE merges to a batch of words using an inverted index of pair positions."""

import heapq

import numpy as np

_NONE = -1


class MergeRules:
    """Merge rules in rank order: adjacent symbols ``left`` and ``right`` become ``merged``."""

    def __init__(self, rules: list[tuple[int, int, int]]):
        self.rules = rules
        left, right, merged = np.array(rules, np.int64).reshape(-1, 3).T
        ranks = np.arange(len(rules))
        creation_rank = np.full(np.max([left, right, merged], initial=0) + 1, _NONE)
        creation_rank[merged] = ranks
        inputs_exist = np.maximum(creation_rank[left], creation_rank[right]) < ranks
        if not (inputs_exist & (creation_rank[merged] == ranks)).all():
            raise ValueError(
                "each merge must make a new token from two that exist already"
            )
        pairs = left << 32 | right
        order = pairs.argsort()
        self._pairs = np.append(pairs[order], np.iinfo(np.int64).max)
        self._ranks = np.append(order, _NONE)

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the rank of each symbol pair, or -1 if no rule merges it."""
        pairs = left << 32 | right
        indices = self._pairs.searchsorted(pairs)
        return np.where(self._pairs[indices] == pairs, self._ranks[indices], _NONE)


def apply_merges(
    symbols: np.ndarray, lengths: np.ndarray, merges: MergeRules
) -> tuple[np.ndarray, np.ndarray]:
    """Apply merges within each word of a flat symbol array. Return the new symbols and lengths.

    A merge only creates pairs of higher rank, so one ascending pass over the ranks that occur is
    equivalent to merging each word separately, lowest rank first.
    """
    index = _PairIndex(
        np.insert(symbols.astype(np.int64), lengths.cumsum(), _NONE), merges
    )
    while index.active_ranks:
        index.merge_lowest_rank()
    remaining = index.symbols[~index.absorbed]
    word_ends = np.flatnonzero(remaining == _NONE)
    return remaining[remaining != _NONE], np.diff(word_ends, prepend=-1) - 1


class _PairIndex:
    """A circular doubly linked list of symbols, with the start positions of each rank's pair.

    Every word ends in a separator that belongs to no pair. Positions invalidated by a merge stay
    in the index and are skipped when their rank is processed (lazy deletion).
    """

    def __init__(self, symbols: np.ndarray, merges: MergeRules):
        self.symbols = symbols
        self.absorbed = np.zeros(len(symbols), bool)
        self.active_ranks: list[int] = []
        self._merges = merges
        self._positions: dict[int, list[np.ndarray]] = {}
        self._previous = np.roll(np.arange(len(symbols)), 1)
        self._next = np.roll(np.arange(len(symbols)), -1)
        self._register(np.flatnonzero(symbols != _NONE))

    def merge_lowest_rank(self) -> None:
        rank = heapq.heappop(self.active_ranks)
        left, right, merged = self._merges.rules[rank]
        positions = np.concatenate(self._positions.pop(rank))
        positions = positions[
            (self.symbols[positions] == left)
            & (self.symbols[self._next[positions]] == right)
        ]
        if not len(positions):
            return
        if left == right:
            positions = self._without_overlaps(np.sort(positions))

        right_positions = self._next[positions]
        (
            self.symbols[positions],
            self.symbols[right_positions],
            self.absorbed[right_positions],
        ) = (merged, _NONE, True)
        successors = self._next[right_positions]
        self._next[positions], self._previous[successors] = successors, positions
        # A predecessor that was also merged in this step is already in ``positions``.
        predecessors = self._previous[positions]
        self._register(
            np.concatenate(
                [positions, predecessors[self.symbols[predecessors] != merged]]
            )
        )

    def _without_overlaps(self, positions: np.ndarray) -> np.ndarray:
        """Keep every other pair in a run of identical symbols, starting from the left."""
        indices = np.arange(len(positions))
        is_run_start = np.append(True, self._next[positions[:-1]] != positions[1:])
        return positions[
            (indices - np.maximum.accumulate(indices * is_run_start)) % 2 == 0
        ]

    def _register(self, positions: np.ndarray) -> None:
        ranks = self._merges.ranks(
            self.symbols[positions], self.symbols[self._next[positions]]
        )
        entries = np.sort((ranks << 32 | positions)[ranks != _NONE])
        if not len(entries):
            return
        ranks = entries >> 32
        positions = entries & 0xFFFFFFFF
        starts = [0, *((ranks[1:] != ranks[:-1]).nonzero()[0] + 1).tolist()]
        for rank, start, stop in zip(
            ranks[starts].tolist(), starts, [*starts[1:], len(positions)]
        ):
            if rank not in self._positions:
                self._positions[rank] = []
                heapq.heappush(self.active_ranks, rank)
            self._positions[rank].append(positions[start:stop])
