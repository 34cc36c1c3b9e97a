"""Index and hash the words of a batch of texts with NumPy, for use inside tasks."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from halfwave.functions.batches import positions_within_runs, row_slices

# The increment and the two multipliers of SplitMix64 (Steele, Lea and Flood, 2014).
GOLDEN_RATIO_64 = 0x9E3779B97F4A7C15
_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


def text_slices(texts: pa.Array, max_bytes: int) -> Iterator[slice]:
    """Split a text column into slices of at most ``max_bytes``. A longer text gets its own."""
    return row_slices(pc.binary_length(texts).fill_null(0).to_numpy(), max_bytes)


def text_chunks(batches: Iterable[pa.Array], max_bytes: int) -> Iterator[pa.Array]:
    """Yield the texts of all batches in order, in chunks of at most ``max_bytes``."""
    return (texts[rows] for texts in batches for rows in text_slices(texts, max_bytes))


def to_bytes(texts: pa.Array) -> list[bytes]:
    """Return each text as UTF-8 bytes. Nulls become empty bytes."""
    return (
        texts.cast(pa.large_binary())
        .fill_null(b"")
        .to_numpy(zero_copy_only=False)
        .tolist()
    )


def normalize_whitespace(text: bytes) -> bytes:
    """Return the words of a text, each followed by a single space."""
    return b" ".join([*text.split(), b""])


def mix64(values: np.ndarray) -> np.ndarray:
    """Distribute unsigned 64-bit integers uniformly with a bijective (collision-free) bit mixer."""
    for multiplier in _MULTIPLIERS:
        values = (values ^ (values >> 31)) * np.uint64(multiplier)
    return values ^ (values >> 31)


def sliding_reduce(combine: Callable, values: np.ndarray, width: int) -> np.ndarray:
    """Compute the minimum, maximum or hash of each sliding window of ``width`` values."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = combine(values[:-step], values[step:])
        current_width += step
    return values


def coverage_mask(
    n_positions: int, starts: np.ndarray, stops: np.ndarray
) -> np.ndarray:
    """Return a mask of the positions covered by at least one of the half-open ranges."""
    start_counts, stop_counts = (
        np.bincount(bounds, minlength=n_positions + 1) for bounds in (starts, stops)
    )
    return (start_counts - stop_counts).cumsum()[:n_positions] > 0


class Words:
    """The words of texts from ``normalize_whitespace``, indexed consecutively across all texts."""

    def __init__(self, texts: Sequence[bytes]):
        self._joined = b"".join(texts)
        spaces = np.flatnonzero(np.frombuffer(self._joined, np.uint8) == ord(" "))
        self._offsets = np.concatenate([[0], spaces + 1])
        text_offsets = np.cumsum([0, *map(len, texts)])
        #: The index of each text's first word, followed by the total word count.
        self.text_starts = np.searchsorted(self._offsets, text_offsets)

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start index of every window of ``width`` words within a single text."""
        n_windows = np.maximum(np.diff(self.text_starts) - width + 1, 0)
        return np.repeat(self.text_starts[:-1], n_windows) + positions_within_runs(
            n_windows
        )

    def locate(self, word_indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's text index and its position within that text."""
        text_indices = np.searchsorted(self.text_starts, word_indices, side="right") - 1
        return text_indices, word_indices - self.text_starts[text_indices]

    def cut(self, starts: np.ndarray, stops: np.ndarray) -> list[bytes]:
        """Return the whitespace-normalized text of each half-open range of words."""
        byte_ranges = zip(self._offsets[starts].tolist(), self._offsets[stops].tolist())
        return [self._joined[start:stop] for start, stop in byte_ranges]

    def window_hashes(
        self, width: int, starts: np.ndarray | slice = slice(None)
    ) -> np.ndarray:
        """Return a rolling hash of the ``width`` words at each start, stable across batches."""
        prefix_sums, inverse_powers = self._polynomial
        window_sums = prefix_sums[width:][starts] - prefix_sums[:-width][starts]
        return mix64(window_sums * inverse_powers[:-width][starts])

    @cached_property
    def hashes(self) -> np.ndarray:
        """The hash of each word, stable across batches.

        Nearly all words are fully covered by their first and last eight bytes, which allows
        vectorized hashing. Only longer words are hashed individually.
        """
        padded = bytes(8) + self._joined + bytes(8)
        uint64_view = np.ndarray(len(padded) - 7, "<u8", padded, strides=(1,))
        lengths = np.diff(self._offsets) - 1
        unused_bits = (8 * np.maximum(8 - lengths, 0)).astype(np.uint64)
        prefixes = uint64_view[self._offsets[:-1] + 8] << unused_bits
        suffixes = uint64_view[self._offsets[1:] - 1] >> unused_bits
        hashes = mix64(
            mix64(prefixes)
            + suffixes * np.uint64(GOLDEN_RATIO_64)
            + lengths.astype(np.uint64)
        )
        long_words = np.flatnonzero(lengths > 16)
        hashes[long_words] = np.fromiter(
            map(xxhash.xxh64_intdigest, self.cut(long_words, long_words + 1)), np.uint64
        )
        return hashes

    @cached_property
    def _polynomial(self) -> tuple[np.ndarray, np.ndarray]:
        powers, inverse_powers = (
            np.full(len(self._offsets), base, np.uint64).cumprod()
            for base in (GOLDEN_RATIO_64, pow(GOLDEN_RATIO_64, -1, 2**64))
        )
        return (
            np.cumulative_sum(self.hashes * powers[:-1], include_initial=True),
            inverse_powers,
        )
