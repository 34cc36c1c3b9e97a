"""Tokenize texts in cached pieces, so that a repeated word is encoded only once.

Texts are split before each space followed by a visible character, and between an ASCII letter and
the sentence punctuation after it. Tokens of a word-level BPE vocabulary never span these splits.
"""

import os
from collections.abc import Callable
from pathlib import Path
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

from halfwave.llm.words import to_bytes

CHUNK_BYTES = 1 << 22
SENTENCE_MARKS = ".,:;!?"

_MAX_KNOWN_BYTES = 24 << 20
# In UTF-8, every non-ASCII whitespace character starts with one of these bytes.
_WHITE_SPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)

# Two adjacent bytes mark a boundary if the flags of the left and right byte share a bit.
_SPACE, _LETTER = 1, 2
_LEFT_BOUNDARY_FLAGS = bytes(
    _SPACE * (byte == 32) + _LETTER * bytes([byte]).isalpha() for byte in range(256)
)
_RIGHT_BOUNDARY_FLAGS = bytes(
    _SPACE * (byte > 32 and byte not in _WHITE_SPACE_LEAD_BYTES)
    + _LETTER * (chr(byte) in SENTENCE_MARKS)
    for byte in range(256)
)

Built = TypeVar("Built")


def tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return a tokenizer file's path; ``directory`` defaults to the ``TOKENIZER_DIR`` env var."""
    return str(Path(directory or os.environ["TOKENIZER_DIR"]) / name)


def added_tokens_are_split_safe(tokenizer_config: dict) -> bool:
    """Return whether a tokenizer's added tokens match the same way in pieces as in whole texts."""
    return not any(
        token["single_word"]
        or token["lstrip"]
        or token["rstrip"]
        or set(token["content"]) & set(f" {SENTENCE_MARKS}")
        for token in tokenizer_config["added_tokens"]
    )


def make_worker_loader(
    spark: SparkSession, path: str, build: Callable[[str], Built]
) -> Callable[[], Built]:
    """Broadcast a tokenizer file and return a loader that runs ``build`` once per Python worker."""
    broadcast = spark.sparkContext.broadcast(
        {"file": Path(path).read_text(encoding="utf-8")}
    )

    def load() -> Built:
        cache = broadcast.value
        if "built" not in cache:
            cache["built"] = build(cache["file"])
        return cache["built"]

    return load


class PieceEncoder:
    """Encodes texts, calling ``encode_pieces`` only for pieces that are not cached.

    The cache is bounded: above 24 MB it keeps only the older half of its entries, which contains
    the frequent words.
    """

    def __init__(self, encode_pieces: Callable[[list[str]], pa.Array]):
        self._encode_pieces = encode_pieces
        self._known = pa.array([], pa.binary())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def __call__(self, texts: pa.Array) -> pa.Array:
        pieces, piece_offsets = _split_into_pieces(to_bytes(texts))
        dict_encoded = pieces.dictionary_encode()
        cache_indices = self._remember(dict_encoded.dictionary)
        token_ids = self._ids.take(cache_indices[dict_encoded.indices.to_numpy()])
        if self._known.nbytes + self._ids.nbytes > _MAX_KNOWN_BYTES:
            n_retained = len(self._known) // 2
            self._known, self._ids = self._known[:n_retained], self._ids[:n_retained]
        pa.default_memory_pool().release_unused()
        return pa.ListArray.from_arrays(
            token_ids.offsets.take(piece_offsets), token_ids.values
        )

    def _remember(self, unique_pieces: pa.Array) -> np.ndarray:
        """Encode and cache any uncached pieces, and return the cache index of every piece."""
        # This argument order builds the hash table from the small batch, not the whole cache.
        matches = pc.index_in(self._known, unique_pieces)
        cache_indices = np.full(len(unique_pieces), -1, np.int32)
        cache_indices[matches.drop_null().to_numpy()] = pc.indices_nonzero(
            matches.is_valid()
        )
        is_miss = cache_indices < 0
        if misses := unique_pieces.filter(is_miss):
            cache_indices[is_miss] = len(self._known) + np.arange(len(misses))
            ids = self._encode_pieces(
                [piece.decode(errors="replace") for piece in to_bytes(misses)]
            )
            self._known = pa.concat_arrays([self._known, misses])
            self._ids = pa.concat_arrays([self._ids, ids])
        return cache_indices


def _split_into_pieces(texts: list[bytes]) -> tuple[pa.Array, np.ndarray]:
    """Return all pieces in order, and each text's first piece index followed by the total count."""
    joined = b"".join(texts)
    left_flags, right_flags = (
        np.frombuffer(joined.translate(table), np.uint8)
        for table in (_LEFT_BOUNDARY_FLAGS, _RIGHT_BOUNDARY_FLAGS)
    )
    shared_flags = left_flags[:-1] & right_flags[1:]
    text_offsets = np.cumsum([0, *map(len, texts)])
    is_boundary = np.zeros(len(joined) + 1, bool)
    is_boundary[:-2] = shared_flags == _SPACE
    is_boundary[1:-1] |= shared_flags == _LETTER
    is_boundary[text_offsets] = True
    boundaries = np.flatnonzero(is_boundary).astype(np.int32)
    buffers = [None, pa.py_buffer(boundaries), pa.py_buffer(joined)]
    pieces = pa.Array.from_buffers(pa.binary(), len(boundaries) - 1, buffers)
    return pieces, np.searchsorted(boundaries, text_offsets)
