"""Encode texts as token ids with the ``tokenizers`` library."""

import json
import re
from collections.abc import Callable
from itertools import chain, compress, pairwise

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer, decoders, pre_tokenizers

from halfwave.functions.batches import from_ragged
from halfwave.llm.pieces import PieceEncoder, added_tokens_are_split_safe

_PIECES_PER_CALL = 32
# Latin, Greek and Cyrillic letters, which the byte-level regex never splits.
_LETTERS = "[A-Za-zÀ-ÖØ-öø-ɏά-ώЀ-ҁ]+"
# BPE model options under which tokens are not simply the result of merging bytes.
_SPECIAL_OPTIONS = (
    "dropout",
    "continuing_subword_prefix",
    "end_of_word_suffix",
    "ignore_merges",
)


def build_encoder(tokenizer_json: str) -> Callable[[pa.Array], pa.Array]:
    """Build a function that encodes texts as lists of ids. Any tokenizer file is supported.

    Byte-level tokenizers that respect word boundaries are only called for uncached words, which
    produces the same ids several times faster.
    """
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode_texts(texts: pa.Array) -> pa.Array:
        strings = texts.fill_null("").to_pylist()
        return pa.array(
            (_ids(tokenizer, text) for text in strings), pa.list_(pa.int32())
        )

    if _respects_word_boundaries(json.loads(tokenizer_json)):
        return PieceEncoder(_make_piece_encoder(tokenizer))
    return encode_texts


def _make_piece_encoder(tokenizer: Tokenizer) -> Callable[[list[str]], pa.Array]:
    """Build an encoder that batches word-initial pieces into a single tokenizer call.

    Token byte lengths are used to map the ids back to their pieces. Plain words also skip the
    pre-tokenizer regex, which costs about as much as the BPE merges.
    """
    sizes = {token_id: len(token) for token, token_id in tokenizer.get_vocab().items()}
    for token_id, token in tokenizer.get_added_tokens_decoder().items():
        sizes[token_id] = len(token.content.encode())
    token_bytes = np.array(
        [sizes.get(token_id, 0) for token_id in range(max(sizes) + 1)]
    )
    merges_only = Tokenizer(tokenizer.model)
    merges_only.pre_tokenizer = pre_tokenizers.ByteLevel(
        add_prefix_space=False, use_regex=False
    )
    word_pattern = _plain_word_pattern(tokenizer)

    def encode_runs(
        encoder: Tokenizer, pieces: list[str], starts: list[int]
    ) -> pa.Array:
        runs = (
            "".join(pieces[start:stop])
            for start, stop in pairwise([*starts, len(pieces)])
        )
        ids = np.fromiter(
            chain.from_iterable(_ids(encoder, run) for run in runs), np.int32
        )
        piece_ends = np.fromiter(map(len, map(str.encode, pieces)), np.int64).cumsum()
        id_ends = token_bytes[ids].cumsum().searchsorted(piece_ends, side="right")
        return from_ragged(ids, np.diff(id_ends, prepend=0))

    def encode_pieces(pieces: list[str]) -> pa.Array:
        is_plain = np.fromiter(map(bool, map(word_pattern.fullmatch, pieces)), bool)
        plain_words = list(compress(pieces, is_plain))
        other_pieces = list(compress(pieces, ~is_plain))
        starts = [
            i
            for i, piece in enumerate(other_pieces)
            if not (i % _PIECES_PER_CALL and piece[0] == " " and piece[1:2].isalnum())
        ]
        encoded = [
            encode_runs(tokenizer, other_pieces, starts),
            encode_runs(
                merges_only,
                plain_words,
                list(range(0, len(plain_words), _PIECES_PER_CALL)),
            ),
        ]
        row_indices = (
            np.where(
                is_plain, len(other_pieces) + is_plain.cumsum(), (~is_plain).cumsum()
            )
            - 1
        )
        return pa.concat_arrays(encoded).take(row_indices)

    return encode_pieces


def _plain_word_pattern(tokenizer: Tokenizer) -> re.Pattern[str]:
    """Build a regex for letters after a space, or a period and newline if no token merges them."""
    decode = decoders.ByteLevel().decode
    tokens = (
        decode([token])
        for token in tokenizer.get_vocab()
        if "." in token or "Ċ" in token
    )
    # An incomplete UTF-8 sequence decodes to U+FFFD.
    cross_boundary = re.compile(rf"(?:{_LETTERS}|\ufffd)\.|\S\n|\n\S")
    return re.compile(
        (" " if any(map(cross_boundary.search, tokens)) else r"(?: |\.\n)") + _LETTERS
    )


def _ids(tokenizer: Tokenizer, text: str) -> list[int]:
    """Encode one text with the batch API, the only one that can skip offset tracking."""
    return tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids


def _respects_word_boundaries(config: dict) -> bool:
    """Return whether this is plain byte-level BPE in which no token crosses a word boundary."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    decode = decoders.ByteLevel().decode
    return (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and "merges" in model
        and not any(model.get(option) for option in _SPECIAL_OPTIONS)
        and all(
            decode([token]).isspace() for token in model["vocab"] if "Ġ" in token[1:]
        )
        and added_tokens_are_split_safe(config)
        and not any(token["content"].isalpha() for token in config["added_tokens"])
    )
