"""Storage format for parsed pages, and the token stream that a task builds from it.

A *packet* is a row holding a few pages from one host, with markup stripped and text compressed.
"""

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard

from halfwave.functions.batches import positions_within_runs, from_ragged
from halfwave.llm.page_zones import Blocks, split_blocks
from halfwave.llm.token_codes import rebatch_by_text_bytes
from halfwave.llm.words import GOLDEN_RATIO_64, Words, mix64, sliding_reduce, to_bytes

PACKETS_SCHEMA = (
    "host bigint, n_bytes bigint, texts binary, page_ids array<bigint>, urls array<string>,"
    " contents array<bigint>, n_blocks array<int>, places array<int>, zones array<tinyint>,"
    " hints array<tinyint>"
)
_CHUNK_BYTES = 1 << 23
_OPENING, _CLOSING = 1, 2


def parse_pages(
    batches: Iterator[pa.RecordBatch], packet_pages: int
) -> Iterator[pa.RecordBatch]:
    """Parse rows of ``page_id``, ``url``, ``host`` and HTML ``text`` into packets.

    Two pages have the same ``contents`` hash if they have the same host and the same blocks.
    """
    for chunk in rebatch_by_text_bytes(batches, _CHUNK_BYTES):
        rows = chunk.sort_by("host")
        pages = [
            split_blocks(html.decode(errors="replace"))
            for html in to_bytes(rows["text"])
        ]
        texts = ["\n".join([*page.texts, ""]).encode() for page in pages]
        hosts = rows["host"].to_numpy()
        index_in_host = positions_within_runs(np.unique(hosts, return_counts=True)[1])
        starts = np.flatnonzero(index_in_host % packet_pages == 0)
        n_pages = np.diff(starts, append=len(rows))
        packet_texts = [
            b"".join(texts[start : start + n]) for start, n in zip(starts, n_pages)
        ]
        n_blocks = np.array([len(page.texts) for page in pages], np.int32)
        content_hashes = np.fromiter(
            map(_content_hash, hosts.tolist(), texts, pages), np.uint64
        )

        def collect_block_field(field: str, dtype: type) -> pa.Array:
            values = np.fromiter(
                chain.from_iterable(getattr(page, field) for page in pages), dtype
            )
            return from_ragged(values, np.add.reduceat(n_blocks, starts))

        yield pa.record_batch(
            {
                "host": hosts[starts],
                "n_bytes": list(map(len, packet_texts)),
                "texts": list(map(zstandard.compress, packet_texts)),
                "page_ids": from_ragged(rows["page_id"], n_pages),
                "urls": from_ragged(rows["url"], n_pages),
                "contents": from_ragged(content_hashes.view(np.int64), n_pages),
                "n_blocks": from_ragged(n_blocks, n_pages),
                "places": collect_block_field("places", np.int32),
                "zones": collect_block_field("zones", np.int8),
                "hints": collect_block_field("hints", np.int8),
            }
        )


def flatten_column(table: pa.Table, column: str) -> pa.Array:
    """Flatten a list column into a single array."""
    return table[column].combine_chunks().flatten()


class PageStream:
    """The concatenated blocks of all pages in a table of packets.

    In the token stream, a block's words follow an opening token and are padded with closing tokens
    to at least ``width`` tokens. A *window* is ``width`` consecutive tokens of one block. Tokens
    match only on the same host and at the same DOM location, so an article excerpt in a sidebar
    does not count as a duplicate.
    """

    def __init__(self, packets: pa.Table, width: int):
        all_text = b"".join(
            map(zstandard.decompress, to_bytes(packets["texts"].combine_chunks()))
        )
        self._texts = all_text.split(b"\n")[:-1]
        self._width = width
        words = Words([text + b" " for text in self._texts])
        #: Per-page arrays.
        self.contents = flatten_column(packets, "contents").to_numpy()
        self.hosts = (
            packets["host"].to_numpy().repeat(pc.list_value_length(packets["contents"]))
        )
        #: Per-block arrays.
        self.pages = np.repeat(
            np.arange(len(self.hosts)), flatten_column(packets, "n_blocks")
        )
        self.zones, self.hints = (
            flatten_column(packets, name).to_numpy() for name in ("zones", "hints")
        )
        self.n_words = np.diff(words.text_starts)
        location_keys = (
            self.hosts[self.pages] + flatten_column(packets, "places").to_numpy()
        )
        self.places = mix64(location_keys.view(np.uint64)).view(np.int64)

        n_tokens = np.maximum(self.n_words + 2, width)
        block_starts = n_tokens.cumsum() - n_tokens
        n_windows = n_tokens - width + 1
        self._word_tokens = np.repeat(
            block_starts + 1, self.n_words
        ) + positions_within_runs(self.n_words)
        #: The hash of each token.
        self.tokens = np.full(n_tokens.sum(), _CLOSING, np.uint64)
        self.tokens[block_starts], self.tokens[self._word_tokens] = (
            _OPENING,
            words.hashes,
        )
        self.tokens += np.repeat(self.places.view(np.uint64), n_tokens)
        #: The first token index and the block index of each window.
        self.windows = np.repeat(block_starts, n_windows) + positions_within_runs(
            n_windows
        )
        self.window_blocks = np.repeat(np.arange(len(n_windows)), n_windows)

    def window_hashes(self) -> np.ndarray:
        """Return a hash of each window that is deterministic across tasks."""
        return sliding_reduce(_combine_hashes, self.tokens, self._width)[
            self.windows
        ].view(np.int64)

    def per_word(self, window_values: np.ndarray) -> np.ndarray:
        """Return, for each word, the maximum value of the windows that contain it."""
        padded = np.zeros(len(self.tokens) + self._width - 1, window_values.dtype)
        padded[self.windows + self._width - 1] = window_values
        return sliding_reduce(np.maximum, padded, self._width)[self._word_tokens]

    def per_block(self, word_values: np.ndarray) -> np.ndarray:
        """Average the word values within each block."""
        starts = self.n_words.cumsum() - self.n_words
        return np.add.reduceat(word_values, starts, dtype=np.float64) / self.n_words

    def per_page(self, block_values: np.ndarray) -> np.ndarray:
        """Sum the block values within each page."""
        return np.bincount(self.pages, block_values, len(self.hosts))

    def joined(self, block_mask: np.ndarray) -> pa.Array:
        """Join each page's selected blocks with newlines."""
        selected_texts = (
            pa.array(self._texts, pa.binary()).filter(block_mask).cast(pa.string())
        )
        return pc.binary_join(
            from_ragged(selected_texts, self.per_page(block_mask).astype(np.int64)),
            "\n",
        )


def _combine_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return mix64(first * np.uint64(GOLDEN_RATIO_64) + second)


def _content_hash(host: int, text: bytes, page: Blocks) -> int:
    return xxhash.xxh3_64_intdigest(f"{host} {page.places}".encode() + text)
