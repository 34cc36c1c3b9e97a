"""Use a suffix array to find the substrings of a token stream shared by multiple owners."""

import numpy as np
import pyarrow as pa


def suffix_array(tokens: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes of ``tokens`` by their first ``depth`` tokens, using prefix doubling.

    Tokens must be integers in [0, 2**31). Returns the suffix positions in sorted order and the
    dense rank of each: suffixes with the same rank share their first ``depth`` tokens.
    (Manber and Myers, 1993.)
    """
    ranks, prefix_length = tokens.astype(np.int64), 1
    while True:
        step = min(prefix_length, depth - prefix_length)
        next_ranks = ranks[step:] + 1
        keys = ranks << 32
        keys[: len(next_ranks)] |= next_ranks
        suffixes = keys.argsort()
        sorted_ranks = (np.diff(keys[suffixes], prepend=-1) != 0).cumsum() - 1
        prefix_length += step
        if prefix_length == depth:
            return suffixes, sorted_ranks
        ranks[suffixes] = sorted_ranks


def shared_prefixes(
    tokens: np.ndarray, starts: np.ndarray, owner_ids: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Group the suffixes at ``starts`` by their first ``length`` tokens and count their owners.

    Returns one representative per group, as an index into ``starts``, and the group's number of
    distinct ``owner_ids``. A longer repeat consists of overlapping repeats of ``length`` tokens,
    so the suffixes only need to be sorted to that depth.
    """
    codes = pa.array(tokens).dictionary_encode().indices.to_numpy()
    suffixes, ranks = suffix_array(codes, length)
    indices = np.full(len(tokens), -1)
    indices[starts] = np.arange(len(starts))
    selected = np.flatnonzero(indices[suffixes] >= 0)
    indices = indices[suffixes[selected]]
    ranks = ranks[selected]
    pairs = np.sort(ranks << 32 | owner_ids[indices])
    group_starts = np.flatnonzero(np.diff(ranks, prepend=-1) != 0)
    return indices[group_starts], np.add.reduceat(
        np.diff(pairs, prepend=-1) != 0, group_starts, dtype=np.int64
    )
