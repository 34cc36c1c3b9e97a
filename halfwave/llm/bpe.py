"""Byte-level BPE encoding and decoding using the vocabulary in a ``tokenizer.json`` file.

Each task processes its partition in 4 MB chunks, collects the words it has not seen yet, and
applies merges to them in bulk using a pair occurrence index. Only normalization and
pre-tokenization are delegated to the ``tokenizers`` library, so both use the same Unicode tables.
"""

import json
import re
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col
from tokenizers import Tokenizer

from halfwave.functions.batches import from_ragged, row_slices
from halfwave.llm.columns import unused_column_name
from halfwave.llm.pair_index import MergeRules, apply_merges
from halfwave.llm.pieces import (
    CHUNK_BYTES,
    PieceEncoder,
    added_tokens_are_split_safe,
    make_worker_loader,
)
from halfwave.llm.words import text_chunks

_IDS_PER_CHUNK = 1 << 19
_UNSUPPORTED_OPTIONS = ("dropout", "continuing_subword_prefix", "ignore_merges")
# Bytes that a byte-level vocabulary maps to their own code point. The rest map to U+0100 onward.
_VISIBLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))


def encode(documents: DataFrame, tokenizer_file: str) -> DataFrame:
    """Tokenize ``text`` into an ``ids`` column without a shuffle.

    No tokens are inserted, and there is no truncation or padding. Special tokens that appear in the
    text map to their ids. Null or empty text yields an empty list. Duplicate rows are preserved.
    """
    _require_supported(tokenizer_file)
    load_encoder = make_worker_loader(
        documents.sparkSession,
        tokenizer_file,
        lambda content: PieceEncoder(_Encoder(content)),
    )

    @arrow_udf("array<int>")
    def bpe_encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from map(load_encoder(), text_chunks(batches, CHUNK_BYTES))

    return documents.withColumn("ids", bpe_encode("text"))


def decode(df: DataFrame, tokenizer_file: str) -> DataFrame:
    """Decode ``ids`` into a ``decoded`` text column, including special tokens.

    If the file specifies a byte-level decoder, this inverts ``encode`` up to normalization. If it
    has no decoder, tokens are joined with spaces. Null and unknown ids are skipped, and a null list
    yields an empty string.
    """
    _require_supported(tokenizer_file)
    load_decoder = make_worker_loader(df.sparkSession, tokenizer_file, _Decoder)

    @arrow_udf("string")
    def bpe_decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from map(load_decoder(), _id_chunks(batches))

    return df.withColumn("decoded", bpe_decode("ids"))


def round_trip(documents: DataFrame, tokenizer_file: str) -> DataFrame:
    """Encode and decode in a single UDF to avoid passing the ids through the JVM in between.

    Null or empty text yields empty ``ids`` and ``decoded`` values. Text is never truncated, and
    duplicate rows are preserved. Existing ``ids`` and ``decoded`` columns are overwritten.
    """
    _require_supported(tokenizer_file)
    load_codec = make_worker_loader(
        documents.sparkSession,
        tokenizer_file,
        lambda content: (PieceEncoder(_Encoder(content)), _Decoder(content)),
    )

    @arrow_udf("ids array<int>, decoded string")
    def bpe_round_trip(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder, decoder = load_codec()
        for ids in _id_chunks(map(encoder, text_chunks(batches, CHUNK_BYTES))):
            yield pa.StructArray.from_arrays([ids, decoder(ids)], ["ids", "decoded"])

    result_col = unused_column_name(documents, "both")
    fields = {name: col(result_col)[name] for name in ("ids", "decoded")}
    return (
        documents.withColumn(result_col, bpe_round_trip("text"))
        .withColumns(fields)
        .drop(result_col)
    )


def _id_chunks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for ids in batches:
        lengths = ids.value_lengths().fill_null(0).to_numpy()
        yield from (ids[rows] for rows in row_slices(lengths, _IDS_PER_CHUNK))


class _Encoder:
    """Encodes text pieces as lists of token ids."""

    def __init__(self, file_content: str):
        config = json.loads(file_content)
        model = config["model"]
        vocabulary = model["vocab"]
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        self._merges = MergeRules(
            [(vocabulary[a], vocabulary[b], vocabulary[a + b]) for a, b in pairs]
        )

        alphabet = [chr(code) for code in range(max(_byte_by_code_point()) + 1)]
        suffix = model["end_of_word_suffix"] or ""
        self._inner_ids = np.array([vocabulary.get(char, -1) for char in alphabet])
        self._final_ids = np.array(
            [vocabulary.get(char + suffix, -1) for char in alphabet]
        )

        self._added = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        longest_first = sorted(self._added, key=len, reverse=True)
        self._added_pattern = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        empty_model = {
            "added_tokens": [],
            "model": {"type": "BPE", "vocab": {}, "merges": []},
        }
        tokenizer = Tokenizer.from_str(json.dumps(config | empty_model))
        self._normalize = (
            tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        )
        self._split = tokenizer.pre_tokenizer.pre_tokenize_str

    def __call__(self, pieces: list[str]) -> pa.Array:
        words, added_id_by_index, piece_ends = [], {}, []
        for piece in pieces:
            for part in self._added_pattern.split(piece):
                if part in self._added:
                    # Use a single-symbol placeholder so that no merge applies to it.
                    added_id_by_index[len(words)] = self._added[part]
                    words.append("!")
                else:
                    words += [word for word, _ in self._split(self._normalize(part))]
            piece_ends.append(len(words))

        lengths = np.fromiter(map(len, words), np.int64, len(words))
        code_points = np.frombuffer("".join(words).encode("utf-16-le"), "<u2")
        last_indices = lengths.cumsum() - 1
        symbols = self._inner_ids[code_points]
        symbols[last_indices] = self._final_ids[code_points[last_indices]]
        symbols[last_indices[list(added_id_by_index)]] = list(
            added_id_by_index.values()
        )

        ids, lengths = apply_merges(symbols, lengths, self._merges)
        offsets = np.cumulative_sum(lengths, include_initial=True)
        return from_ragged(
            ids.astype(np.int32), np.diff(offsets[piece_ends], prepend=0)
        )


class _Decoder:
    """Decodes lists of token ids into strings."""

    def __init__(self, file_content: str):
        config = json.loads(file_content)
        self._restores_bytes = config["decoder"] is not None
        byte_map = _byte_by_code_point() if self._restores_bytes else {}
        charset = "latin-1" if self._restores_bytes else "utf-8"
        added_tokens = {
            token["id"]: token["content"].encode() for token in config["added_tokens"]
        }
        bytes_by_id = added_tokens | {
            token_id: token.translate(byte_map).encode(charset)
            for token, token_id in config["model"]["vocab"].items()
            if token_id not in added_tokens
        }
        # Out-of-range ids map to the trailing null entry.
        self._spellings = pa.array(
            map(bytes_by_id.get, range(max(bytes_by_id) + 2)), pa.binary()
        )

    def __call__(self, ids: pa.Array) -> pa.Array:
        flat_ids = ids.flatten().fill_null(-1).to_numpy().astype(np.uint64)
        tokens = self._spellings.take(np.minimum(flat_ids, len(self._spellings) - 1))
        lengths = ids.value_lengths().fill_null(0).to_numpy()
        if tokens.null_count:
            rows = np.repeat(np.arange(len(ids)), lengths)
            is_known = tokens.is_valid().to_numpy(zero_copy_only=False)
            tokens = tokens.drop_null()
            lengths = np.bincount(rows[is_known], minlength=len(ids))
        if not self._restores_bytes:
            return pc.binary_join(from_ragged(tokens, lengths), b" ").view(pa.string())
        texts = pc.binary_join(from_ragged(tokens, lengths), b"").to_pylist()
        return pa.array([text.decode(errors="replace") for text in texts], pa.string())


def _byte_by_code_point() -> dict[int, int]:
    """Map each code point in a byte-level vocabulary to the byte it represents."""
    remapped_bytes = sorted(set(range(256)).difference(_VISIBLE_BYTES))
    return {byte: byte for byte in _VISIBLE_BYTES} | dict(
        enumerate(remapped_bytes, start=0x100)
    )


def _require_supported(tokenizer_file: str) -> None:
    config = json.loads(Path(tokenizer_file).read_text(encoding="utf-8"))
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    last_step = pre_tokenizer.get("pretokenizers", [pre_tokenizer])[-1]
    if not (
        model["type"] == "BPE"
        and not any(model.get(option) for option in _UNSUPPORTED_OPTIONS)
        and last_step.get("type") == "ByteLevel"
        and not last_step["add_prefix_space"]
        and (last_step.get("use_regex", True) or model["end_of_word_suffix"])
        and (config["decoder"] or last_step)["type"] == "ByteLevel"
        and added_tokens_are_split_safe(config)
    ):
        raise ValueError(
            f"{tokenizer_file} is not a byte-level BPE that works word by word"
        )
