"""Task-level detection of repeated word windows by splitting texts into super-k-mers.

A window's *minimizer* is the minimum hash of the short n-grams in it. Identical windows share a
minimizer, as do most adjacent windows. A run of consecutive windows with the same minimizer is a
*super-k-mer*: a single string, only slightly longer than one window (Li et al., 2013).

A *span* is a range of ``length`` words from word ``start`` of the document (``id``, ``digest``).
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard

from halfwave.llm.words import (
    Words,
    mix64,
    sliding_reduce,
    normalize_whitespace,
    text_slices,
    to_bytes,
)

SPAN_SCHEMA = "id bigint, digest bigint, start bigint, length bigint"

_MINIMIZER_WORDS = 4
_CHUNK_BYTES = 1 << 21
_WINDOWS_PER_SORT = 1 << 18
_DICTIONARY_BYTES = 1 << 16


@dataclass(frozen=True)
class Routing:
    """Shuffle settings for super-k-mers. They affect the cost of a search, never its result."""

    n_buckets: int
    hot_minimizers: np.ndarray
    #: A Zstandard dictionary, which compresses a string of a few hundred bytes to half its size.
    dictionary: bytes


def expansion(width: int) -> float:
    """Return the average ratio of a text's size as super-k-mers to its original size."""
    n_windows = (width - min(_MINIMIZER_WORDS, width) + 2) / 2
    return (n_windows + width - 1) / n_windows


def fit_dictionary(samples: list[bytes]) -> bytes:
    """Train a compression dictionary on ``samples``. Return empty bytes if they're insufficient."""
    if sum(map(len, samples)) < _DICTIONARY_BYTES:
        return b""
    try:
        dictionary = zstandard.train_dictionary(
            _DICTIONARY_BYTES, samples, k=50, d=6, level=1
        )
    except zstandard.ZstdError:
        return b""
    return dictionary.as_bytes()


def list_superkmers(
    batches: Iterable[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    """Yield the super-k-mers (``minimizer``, ``text``) to shuffle, assuming no hot minimizers."""
    for _, words, starts, minimizers in _window_blocks(batches, width):
        _, is_first = _count_windows(words, starts, width)
        starts = starts[is_first]
        minimizers = minimizers[is_first]
        first_indices, stops = _find_route_runs(starts, width, minimizers)
        texts = pa.array(words.cut(starts[first_indices], stops), pa.binary())
        yield pa.record_batch(
            {"minimizer": minimizers[first_indices].view(np.int64), "text": texts}
        )


def scatter(
    batches: Iterable[pa.RecordBatch], width: int, routing: Routing
) -> Iterator[pa.RecordBatch]:
    """Convert documents to spans with a ``bucket`` and their compressed words in ``packed``.

    Windows are deduplicated locally first. Local duplicates are already known to repeat, so they
    are emitted as spans without a payload; only the first occurrence is shuffled with its words.
    To avoid skew, windows with a hot minimizer are bucketed individually by their own hash.
    """
    compress = _compressor(routing.dictionary).compress
    for documents, words, starts, routing_keys in _window_blocks(batches, width):
        is_repeated, is_first = _count_windows(words, starts, width)
        local_repeats = _covering_spans(documents, words, starts[is_repeated], width)
        id_hashes = mix64(local_repeats["id"].to_numpy().view(np.uint64))
        yield _assign_buckets(
            local_repeats, id_hashes, [None] * len(local_repeats), routing
        )

        starts = starts[is_first]
        routing_keys = routing_keys[is_first]
        is_hot = np.isin(routing_keys, routing.hot_minimizers)
        routing_keys[is_hot] = words.window_hashes(width, starts[is_hot])
        first_indices, stops = _find_route_runs(starts, width, routing_keys)
        packed = list(map(compress, words.cut(starts[first_indices], stops)))
        spans = _to_document_spans(documents, words, starts[first_indices], stops)
        yield _assign_buckets(
            spans, mix64(routing_keys[first_indices]), packed, routing
        )


def find_repeated_spans_in_bucket(
    batches: Iterable[pa.RecordBatch], width: int, dictionary: bytes
) -> Iterator[pa.RecordBatch]:
    """Yield the spans covered by repeated windows in one bucket.

    Duplicate super-k-mers are emitted as they arrive, so only distinct ones are buffered.
    """
    has_duplicate: dict[bytes | None, bool] = {None: True}
    buffered = []
    for batch in batches:
        is_duplicate = np.empty(len(batch), bool)
        for i, packed in enumerate(batch["packed"].to_pylist()):
            is_duplicate[i] = has_duplicate[packed] = packed in has_duplicate
        spans = batch.select(["id", "digest", "start", "length"])
        buffered.append(spans.filter(~is_duplicate))
        yield spans.filter(is_duplicate)
    del has_duplicate[None]
    distinct_spans = pa.concat_batches(buffered)
    yield distinct_spans.filter(pa.array(has_duplicate.values(), pa.bool_()))

    decompressor = zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(dictionary))
    words = Words(list(map(decompressor.decompress, has_duplicate)))
    starts = words.window_starts(width)
    is_repeated, _ = _count_windows(words, starts, width)
    yield _covering_spans(distinct_spans, words, starts[is_repeated], width)


def _window_blocks(
    batches: Iterable[pa.RecordBatch], width: int
) -> Iterator[tuple[pa.RecordBatch, Words, np.ndarray, np.ndarray]]:
    """Yield (documents, words, window starts, minimizers) for bounded-size blocks of windows."""
    ngram_size = min(_MINIMIZER_WORDS, width)
    for batch in batches:
        for rows in text_slices(batch["text"], _CHUNK_BYTES):
            words = Words(
                [normalize_whitespace(text) for text in to_bytes(batch["text"][rows])]
            )
            minimizers = sliding_reduce(
                np.minimum, words.window_hashes(ngram_size), width - ngram_size + 1
            )
            starts = words.window_starts(width)
            for block in np.array_split(
                starts, max(1, len(starts) // _WINDOWS_PER_SORT)
            ):
                yield batch[rows], words, block, minimizers[block]


def _count_windows(
    words: Words, starts: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return masks of the windows that occur more than once and of the first occurrences.

    Sorting by hash identifies most windows as unique. The rest are sorted by text, so the counts
    are exact even if hashes collide.
    """
    hashes = words.window_hashes(width, starts)
    order = hashes.argsort()
    ties = np.flatnonzero(np.diff(hashes[order]) == 0)
    is_repeated = np.zeros(len(starts), bool)
    is_repeated[order[ties]] = is_repeated[order[ties + 1]] = True
    is_first = ~is_repeated
    candidates = np.flatnonzero(is_repeated)

    texts = pa.array(
        words.cut(starts[candidates], starts[candidates] + width), pa.large_binary()
    )
    ranks = pc.rank(texts, tiebreaker="dense").to_numpy() - 1
    _, first_indices, counts = np.unique(ranks, return_index=True, return_counts=True)
    is_repeated[candidates], is_first[candidates[first_indices]] = (
        counts[ranks] > 1,
        True,
    )
    return is_repeated, is_first


def _find_route_runs(
    starts: np.ndarray, width: int, routing_keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the first index and end position of each run of consecutive windows sharing a key."""
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = (np.diff(starts) != 1) | (np.diff(routing_keys) != 0)
    return np.flatnonzero(is_boundary[:-1]), starts[is_boundary[1:]] + width


def _covering_spans(
    source_rows: pa.RecordBatch, words: Words, starts: np.ndarray, width: int
) -> pa.RecordBatch:
    first_indices, stops = _find_route_runs(starts, width, np.zeros_like(starts))
    return _to_document_spans(source_rows, words, starts[first_indices], stops)


def _to_document_spans(
    source_rows: pa.RecordBatch, words: Words, starts: np.ndarray, stops: np.ndarray
) -> pa.RecordBatch:
    """Convert ranges of ``words`` to document spans. ``source_rows`` has one row per text."""
    row_indices, positions = words.locate(starts)
    return pa.record_batch(
        {
            "id": source_rows["id"].take(row_indices),
            "digest": source_rows["digest"].take(row_indices),
            "start": source_rows["start"].to_numpy()[row_indices] + positions,
            "length": stops - starts,
        }
    )


def _assign_buckets(
    spans: pa.RecordBatch,
    routing_keys: np.ndarray,
    packed: list[bytes | None],
    routing: Routing,
) -> pa.RecordBatch:
    buckets = pa.array((routing_keys % np.uint64(routing.n_buckets)).view(np.int64))
    with_payload = spans.append_column("packed", pa.array(packed, pa.binary()))
    return with_payload.append_column("bucket", buckets)


def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    # In strings this short, a match of under six bytes costs more to encode than its literals.
    params = zstandard.ZstdCompressionParameters.from_level(1, min_match=6, hash_log=17)
    return zstandard.ZstdCompressor(
        dict_data=zstandard.ZstdCompressionDict(dictionary), compression_params=params
    )
