"""Compute term-count features for the quality classifier.

There are three feature families, none of which needs a language-specific word list:

- *words*, hashed into a fixed number of columns;
- *word shapes*, in which every letter becomes ``a`` or ``A`` and every digit ``0``;
- *repeat gaps*: the distance to the previous occurrence of a word or trigram, in log2 buckets.
"""

import string

import numpy as np
import pyarrow as pa

from halfwave.llm.words import Words, normalize_whitespace, to_bytes

_N_WORDS, _N_SHAPES, _N_GAPS = 256, 512, 12
_REPEAT_WIDTHS = (1, 3)
#: The number of columns in each feature family, in order.
FAMILY_SIZES = (_N_WORDS, _N_SHAPES, _N_GAPS * len(_REPEAT_WIDTHS))

_SHAPE_TRANSLATION = bytes.maketrans(
    (string.ascii_lowercase + string.ascii_uppercase + string.digits).encode()
    + bytes(range(0xC0, 0x100)),
    b"a" * 26 + b"A" * 26 + b"0" * 10 + b"a" * 64,
)
_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))


def count_terms(texts: pa.Array) -> np.ndarray:
    """Return one row of term counts per full text. A text with no words gets all zeros."""
    normalized = [normalize_whitespace(text) for text in to_bytes(texts)]
    words = Words(normalized)
    shapes = Words(
        [text.translate(_SHAPE_TRANSLATION, _CONTINUATION_BYTES) for text in normalized]
    )
    word_to_text = np.repeat(np.arange(len(normalized)), np.diff(words.text_starts))

    def count_features(
        rows: np.ndarray, columns: np.ndarray, n_columns: int
    ) -> np.ndarray:
        flat_indices = rows * n_columns + (columns % n_columns).astype(np.int64)
        return np.bincount(flat_indices, minlength=len(normalized) * n_columns).reshape(
            -1, n_columns
        )

    gap_counts = (
        count_features(*_repeat_gaps(words, word_to_text, width), _N_GAPS)
        for width in _REPEAT_WIDTHS
    )
    hashed_counts = [
        count_features(word_to_text, words.hashes, _N_WORDS),
        count_features(word_to_text, shapes.hashes, _N_SHAPES),
    ]
    return np.hstack([*hashed_counts, *gap_counts])


def _repeat_gaps(
    words: Words, word_to_text: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each n-gram's text index and the bit length of its repeat gap (0 if first seen)."""
    starts = words.window_starts(width)
    sorted_keys = np.sort(
        words.window_hashes(width, starts) << 31 | starts.astype(np.uint64)
    )
    positions = (sorted_keys & 0x7FFFFFFF).astype(np.int64)
    text_indices = word_to_text[positions]
    is_repeat = (np.diff(sorted_keys >> 31) == 0) & (np.diff(text_indices) == 0)
    gaps = np.zeros(len(starts), np.float32)
    gaps[1:] = np.diff(positions) * is_repeat
    return text_indices, np.minimum(np.frexp(gaps)[1], _N_GAPS - 1)
