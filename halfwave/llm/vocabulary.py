"""Encode the words of a corpus as collision-free ids, with no task holding the full vocabulary.

The corpus is split into *chunks*. Each chunk sends its distinct words and their counts to the
vocabulary shards, which aggregate the counts and respond with ids. Frequent words get small ids.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfwave.functions.batches import from_ragged
from halfwave.llm.parcels import (
    MESSAGE_SCHEMA,
    Inbox,
    Route,
    CheckpointedMessages,
    messages_to_rows,
    exchange_messages,
    send_to_self,
)
from halfwave.llm.token_codes import dictionary_encode_tokens, rebatch_by_text_bytes
from halfwave.llm.packing import decompress
from halfwave.llm.words import Words

#: Reserved ids: the end-of-document token, and the token for words unseen in training.
END, UNKNOWN, _FIRST_WORD = range(3)


class EncodedCorpus(NamedTuple):
    """A corpus encoded as ids, with its training set statistics. Counts include end tokens.

    Each chunk has the messages ``tokens`` and ``documents``, which the functions below read.
    """

    chunks: CheckpointedMessages
    n_tokens: int
    n_training_tokens: int
    n_training_types: int
    n_ids: int


def encode_corpus(
    documents: DataFrame, chunk_bytes: int, n_shards: int
) -> EncodedCorpus:
    """Encode the lowercased words of ``documents`` (``doc_id``, ``trains``, ``text``) as ids."""

    def chunk_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for index, batch in enumerate(rebatch_by_text_bytes(batches, chunk_bytes)):
            yield from _emit_chunk_words(
                batch, TaskContext.get().partitionId() << 24 | index, n_shards
            )

    chunk_words = CheckpointedMessages(
        documents.mapInArrow(chunk_partition, MESSAGE_SCHEMA), "words"
    )
    assigned_ids = exchange_messages(
        partial(_assign_ids, n_shards=n_shards), chunk_words.of("words", "counts")
    )
    word_ids = CheckpointedMessages(assigned_ids, "word-ids")

    stat_names = "n_tokens", "n_ends", "n_words", "n_types", "highest_id"
    stats = messages_to_rows(
        chunk_words.of("tally").union(word_ids.of("tally")), *stat_names
    )
    totals = (
        stats.agg(*map(F.sum, stat_names[:-1]), F.max(stat_names[-1])).fillna(0).first()
    )
    n_tokens, n_ends, n_words, n_types, highest_id = totals
    n_training_tokens = n_words + n_ends
    n_training_types = n_types + (n_ends > 0)

    encode_chunk = partial(
        _apply_ids, n_ends=n_ends, n_smoothed=n_training_tokens + n_training_types + 1
    )
    encoded = exchange_messages(
        encode_chunk, chunk_words.of("codes", "documents"), word_ids.of("ids")
    )
    chunks = CheckpointedMessages(encoded, "tokens")
    chunk_words.discard()
    word_ids.discard()
    n_ids = max(highest_id + 1, _FIRST_WORD)
    return EncodedCorpus(chunks, n_tokens, n_training_tokens, n_training_types, n_ids)


def read_tokens(payload: pa.BinaryScalar) -> tuple[np.ndarray, np.ndarray]:
    """Return a chunk's token ids and a mask of those that belong to training documents."""
    flagged_ids = decompress(payload.as_py())
    return flagged_ids >> 1, flagged_ids & 1 == 1


def read_documents(inbox: Inbox) -> pa.RecordBatch:
    """Read a chunk's ``doc_id``, ``trains``, ``n_tokens``, ``n_known`` and ``base_score``.

    ``base_score`` is the unigram log10 probability under add-one smoothed training counts.
    """
    return pa.ipc.open_stream(inbox.payloads("documents")[0].as_py()).read_next_batch()


def sum_by_document(documents: pa.RecordBatch, values: np.ndarray) -> np.ndarray:
    """Sum per-token ``values`` by document. Assumes every document has at least one token."""
    n_tokens = documents["n_tokens"].to_numpy()
    return np.add.reduceat(values, n_tokens.cumsum() - n_tokens)


def _emit_chunk_words(
    batch: pa.RecordBatch, chunk_id: int, n_shards: int
) -> Iterator[pa.RecordBatch]:
    words, codes, lengths = dictionary_encode_tokens(batch["text"])
    is_training = batch["trains"].to_numpy(zero_copy_only=False)
    counts = np.bincount(codes[np.repeat(is_training, lengths)], minlength=len(words))
    joined_words = _joined(pa.concat_arrays([words, pa.array([b""])]), [len(words) + 1])
    hashes = Words(joined_words.to_pylist()).hashes
    route, order = Route.to(hashes % n_shards, chunk_id)
    yield route.numbers("counts", counts[order])
    yield route.payloads("words", _joined(words.take(order), route.lengths))

    inverse_order = np.empty_like(order)
    inverse_order[order] = np.arange(len(order))
    yield from send_to_self(
        chunk_id,
        codes=inverse_order[codes],
        documents=_serialize_batch(
            batch.drop_columns("text").append_column("n_tokens", lengths + 1)
        ),
        tally=np.array(
            [len(codes) + len(batch), is_training.sum(), counts.sum(), 0, 0]
        ),
    )


def _assign_ids(inbox: Inbox, n_shards: int) -> Iterator[pa.RecordBatch]:
    counts, reply_route = inbox.requests("counts", 1)
    words, codes, _ = dictionary_encode_tokens(inbox.payloads("words"))
    totals = np.bincount(codes, counts.ravel()).astype(np.int64)
    sort_keys = [("total", "descending"), ("word", "ascending")]
    order = pc.sort_indices(
        pa.record_batch({"total": totals, "word": words}), sort_keys
    ).to_numpy()
    known_indices = order[: np.count_nonzero(totals)]
    ids = np.full(len(words), UNKNOWN)
    ids[known_indices] = (
        _FIRST_WORD + inbox.address + n_shards * np.arange(len(known_indices))
    )
    yield reply_route.numbers("ids", np.column_stack([ids[codes], totals[codes]]))
    yield from send_to_self(
        inbox.address, tally=np.array([0, 0, 0, len(known_indices), ids.max()])
    )


def _apply_ids(inbox: Inbox, n_ends: int, n_smoothed: int) -> Iterator[pa.RecordBatch]:
    documents = read_documents(inbox)
    ids, counts = np.append(inbox.numbers("ids"), [END, n_ends]).reshape(-1, 2).T
    n_tokens = documents["n_tokens"].to_numpy()
    codes = np.insert(inbox.kept("codes"), (n_tokens - 1).cumsum(), len(ids) - 1)
    is_training = np.repeat(
        documents["trains"].to_numpy(zero_copy_only=False), n_tokens
    )
    unigram_stats = {
        "n_known": np.sign(counts),
        "base_score": np.log10((counts + 1) / n_smoothed),
    }
    for name, values in unigram_stats.items():
        documents = documents.append_column(
            name, sum_by_document(documents, values[codes])
        )
    return send_to_self(
        inbox.address,
        tokens=ids[codes] << 1 | is_training,
        documents=_serialize_batch(documents),
    )


def _joined(words: pa.Array, lengths: np.ndarray) -> pa.Array:
    return pc.binary_join(from_ragged(words, lengths), b" ")


def _serialize_batch(batch: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, batch.schema) as stream:
        stream.write_batch(batch)
    return sink.getvalue().to_pybytes()
