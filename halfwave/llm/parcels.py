"""Shuffle arrays between groups of data, with one row per pair of groups rather than per element.

A message is sent from group ``sender`` to group ``address`` and carries the array named ``kind``.
A group saves an array as state for a later step by sending it to itself.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import reduce
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from halfwave.llm import packing
from halfwave.llm.packing import (
    LARGE_ROW_WRITE_OPTIONS,
    from_bytes,
    pack_varints,
    to_buffer,
    unpack_varints,
)
from halfwave.sinks.scratch import ScratchTable

MESSAGE_SCHEMA = "address bigint, sender bigint, kind string, payload binary"


class Route(NamedTuple):
    """The destination group and length of each consecutive run of rows sent by ``sender``."""

    sender: int
    addresses: np.ndarray
    lengths: np.ndarray

    @classmethod
    def to(cls, addresses: np.ndarray, sender: int) -> tuple[Self, np.ndarray]:
        """Return the route for rows with these addresses, and the order to send the rows in."""
        sorted_keys = np.sort(
            addresses.astype(np.int64) << 32 | np.arange(len(addresses))
        )
        return cls.along(sorted_keys >> 32, sender), sorted_keys & 0xFFFFFFFF

    @classmethod
    def along(cls, addresses: np.ndarray, sender: int) -> Self:
        """Return the route for rows that are already sorted by ascending address."""
        starts = np.flatnonzero(np.diff(addresses, prepend=-1) > 0)
        return cls(sender, addresses[starts], np.diff(starts, append=len(addresses)))

    def numbers(self, kind: str, rows: np.ndarray) -> pa.RecordBatch:
        """Build messages from a 1-D or 2-D array of non-negative integers."""
        width = rows.shape[1] if rows.ndim > 1 else 1
        return self.payloads(kind, pack_varints(rows.ravel(), self.lengths * width))

    def floats(self, kind: str, values: np.ndarray) -> pa.RecordBatch:
        """Build messages of 32-bit floats."""
        offsets = 4 * np.cumulative_sum(self.lengths, include_initial=True)
        return self.payloads(kind, from_bytes(values.astype("<f4"), offsets))

    def payloads(self, kind: str, values: pa.Array) -> pa.RecordBatch:
        """Build one message per address from binary payloads."""
        return pa.record_batch(
            {
                "address": self.addresses,
                "sender": np.full(len(values), self.sender),
                "kind": pa.repeat(kind, len(values)),
                "payload": values,
            }
        )


class Inbox:
    """The messages received by one group. Each kind is read in sender order."""

    def __init__(self, messages: pa.Table):
        self.address: int = messages["address"][0].as_py()
        self._parcels = messages.combine_chunks().to_batches()[0]

    def payloads(self, kind: str) -> pa.Array:
        """Return the raw payload from each sender."""
        return self._of(kind)["payload"]

    def numbers(self, kind: str) -> np.ndarray:
        """Return the concatenated integers from all senders."""
        return unpack_varints(self.payloads(kind))[0]

    def floats(self, kind: str) -> np.ndarray:
        """Return the concatenated floats from all senders."""
        return np.frombuffer(to_buffer(self.payloads(kind))[0].tobytes(), "<f4")

    def requests(self, kind: str, width: int) -> tuple[np.ndarray, Route]:
        """Return the rows from all senders, and the route for replying to each row."""
        messages = self._of(kind)
        numbers, lengths = unpack_varints(messages["payload"])
        reply_route = Route(
            self.address, messages["sender"].to_numpy(), lengths // width
        )
        return numbers.reshape(-1, width), reply_route

    def kept(self, kind: str) -> np.ndarray:
        """Return integers that the group saved with ``send_to_self``."""
        return packing.decompress(self.payloads(kind)[0].as_py())

    def route(self, kind: str) -> Route:
        """Return a route that the group saved with ``send_to_self``."""
        return Route(self.address, *self.kept(kind).reshape(2, -1))

    def _of(self, kind: str) -> pa.RecordBatch:
        indices = pc.indices_nonzero(pc.equal(self._parcels["kind"], kind))
        return self._parcels.take(
            indices.take(pc.sort_indices(self._parcels["sender"].take(indices)))
        )


class CheckpointedMessages(ScratchTable):
    """Messages stored in the shared checkpoint directory."""

    def __init__(self, messages_df: DataFrame, name: str) -> None:
        super().__init__(messages_df, name, LARGE_ROW_WRITE_OPTIONS)

    def of(self, *kinds: str) -> DataFrame:
        """Return the messages of the given kinds."""
        return self.rows.filter(col("kind").isin(*kinds))


def send_to_self(
    address: int, **arrays: np.ndarray | Route | bytes
) -> Iterator[pa.RecordBatch]:
    """Yield messages from a group to itself, carrying integers, routes or raw bytes."""
    self_route = Route(address, np.array([address]), np.array([1]))
    for kind, value in arrays.items():
        content = (
            np.append(value.addresses, value.lengths)
            if isinstance(value, Route)
            else value
        )
        payload = content if isinstance(content, bytes) else packing.compress(content)
        yield self_route.payloads(kind, pa.array([payload]))


def exchange_messages(
    handler: Callable[[Inbox], Iterable[pa.RecordBatch]], *message_dfs: DataFrame
) -> DataFrame:
    """Shuffle messages by address, and return the messages ``handler`` emits for each inbox."""
    return exchange_to_rows(handler, MESSAGE_SCHEMA, *message_dfs)


def exchange_to_rows(
    handler: Callable[[Inbox], Iterable[pa.RecordBatch]],
    schema: str,
    *message_dfs: DataFrame,
) -> DataFrame:
    """Like ``exchange_messages``, for a handler that emits rows of ``schema``."""

    def process_group(messages: pa.Table) -> pa.Table:
        return pa.Table.from_batches(handler(Inbox(messages)))

    return (
        reduce(DataFrame.union, message_dfs)
        .groupBy("address")
        .applyInArrow(process_group, schema)
    )


def messages_to_rows(messages_df: DataFrame, *columns: str) -> DataFrame:
    """Unpack integer rows saved with ``send_to_self`` into a DataFrame for Spark to aggregate."""

    def unpack_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for payload in (payload for batch in batches for payload in batch["payload"]):
            rows = packing.decompress(payload.as_py()).reshape(-1, len(columns))
            yield pa.record_batch(list(rows.T), names=list(columns))

    schema = ", ".join(f"{column} bigint" for column in columns)
    return messages_df.select("payload").mapInArrow(unpack_rows, schema)
