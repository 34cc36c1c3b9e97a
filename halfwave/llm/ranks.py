"""Number the distinct values of an array, for use inside tasks."""

import numpy as np


def rank_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct non-negative keys in order, where each occurs first, and each key's rank."""
    index_bits = len(keys).bit_length()
    if keys.max(initial=0) >> (63 - index_bits):
        return np.unique(keys, return_index=True, return_inverse=True)
    # Sorting keys with their index in the low bits is five times as fast as sorting by key.
    values = keys << index_bits
    values |= np.arange(len(keys))
    values.sort()
    origins = values & ((1 << index_bits) - 1)
    values >>= index_bits
    is_first = np.ones(len(keys), bool)
    np.not_equal(values[1:], values[:-1], out=is_first[1:])
    firsts = np.flatnonzero(is_first)
    ranks = np.empty(len(keys), np.int32)
    ranks[origins] = is_first.astype(np.int32).cumsum(dtype=np.int32) - 1
    return values[firsts], origins[firsts], ranks.astype(np.int64)
