"""Split texts into lowercase tokens and dictionary-encode them (collision-free) within a task."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from halfwave.llm.packing import from_bytes
from halfwave.llm.words import to_bytes

WHITE_SPACE = b" \t\n\v\f\r"
# Per-row overhead added to the text size, so that a chunk of empty texts is bounded too.
ROW_BYTES = 16


class EncodedTokens(NamedTuple):
    """The ``distinct`` tokens, each token's index into them, and the token count of each text."""

    distinct: pa.Array
    codes: np.ndarray
    lengths: np.ndarray


def dictionary_encode_tokens(
    texts: pa.Array, separators: bytes = WHITE_SPACE
) -> EncodedTokens:
    """Split on any byte in ``separators`` and encode the tokens. Only A to Z are lowercased."""
    utf8_texts = to_bytes(texts)
    joined = separators[:1].join([b"", *utf8_texts, b""])
    is_token_byte = bytes(byte not in separators for byte in range(256))
    boundaries = np.flatnonzero(
        np.diff(np.frombuffer(joined.translate(is_token_byte), bool))
    )
    starts, stops = boundaries[::2], boundaries[1::2]
    offsets = np.cumulative_sum(stops - starts, include_initial=True)
    tokens = from_bytes(
        joined.translate(bytes(range(256)).lower(), separators), offsets
    )
    encoded = tokens.dictionary_encode()
    text_starts = np.searchsorted(
        starts, np.cumsum([0, *(len(text) + 1 for text in utf8_texts)])
    )
    return EncodedTokens(
        encoded.dictionary, encoded.indices.to_numpy(), np.diff(text_starts)
    )


def rebatch_by_text_bytes(
    batches: Iterable[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows into chunks that just reach ``target_bytes`` of text. The last may be smaller."""
    pending, remaining_bytes = [], target_bytes
    for batch in batches:
        while len(batch):
            sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
            cumulative_bytes = (sizes.astype(np.int64) + ROW_BYTES).cumsum()
            n_rows = min(
                np.searchsorted(cumulative_bytes, remaining_bytes) + 1, len(batch)
            )
            pending.append(batch[:n_rows])
            batch = batch[n_rows:]
            remaining_bytes = remaining_bytes - cumulative_bytes[n_rows - 1]
            if remaining_bytes <= 0:
                yield pa.concat_batches(pending)
                pending, remaining_bytes = [], target_bytes
    if pending:
        yield pa.concat_batches(pending)
