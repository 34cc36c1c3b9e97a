"""Store a corpus as token ids in Parquet, with a layout optimized for selective reads.

A store is a directory with two tables:

- ``tokens`` has one row per document, sorted by ``doc_id`` within and across files: the list
  column ``ids``, its length ``n_tokens``, the ``part`` (file) and the ``offset`` of the first id in
  that part.
- ``parts`` has one row per file, with its range of documents and ``start``, the global offset of
  its first token. It is written last.

Row groups and pages are small and every page is in Parquet's page index. Since ``doc_id``, ``part``
and ``offset`` are all sorted, a filter on them prunes all but a few pages, and a query that doesn't
select ``ids`` reads no token data.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    greatest,
    least,
    lit,
    spark_partition_id,
    xxhash64,
)

from halfwave import files
from halfwave.functions.batches import from_ragged, to_ragged
from halfwave.llm.lookups import MAX_BROADCAST_KEYS
from halfwave.llm.pieces import CHUNK_BYTES, make_worker_loader
from halfwave.llm.tokenizing import build_encoder
from halfwave.llm.words import text_slices
from halfwave.sinks.publish import publish

_ENCODED_SCHEMA = "doc_id bigint, offset bigint, n_tokens bigint, ids array<int>"
_TOKEN_SCHEMA = f"{_ENCODED_SCHEMA}, part int"
_PART_SCHEMA = (
    "part int, first_doc_id bigint, last_doc_id bigint, n_documents bigint, n_tokens bigint,"
    " start bigint"
)


@dataclass(frozen=True)
class StorageLayout:
    """The Parquet encoding, and the row group and page sizes that set the minimum read size.

    ``dictionary`` bit-packs each id to the width needed for the row group's distinct ids. ``delta``
    needs no dictionary page, which suits very small row groups.
    """

    encoding: str = "dictionary"
    row_group_bytes: int = 2 << 20
    page_bytes: int = 128 << 10
    page_rows: int = 256

    def writer_options(self) -> dict[str, str | int | bool]:
        """Return the Parquet writer options. Version 2 delta-encodes non-dictionary integers."""
        if self.encoding not in ("dictionary", "delta"):
            raise ValueError(
                f"encoding must be 'dictionary' or 'delta', not {self.encoding!r}"
            )
        return {
            "compression": "zstd",
            "parquet.compression.codec.zstd.level": 1,
            # No query prunes pages by min/max token id or by size statistics.
            "parquet.column.statistics.enabled#ids.list.element": False,
            "parquet.size.statistics.enabled": False,
            "parquet.writer.version": "PARQUET_2_0",
            "parquet.enable.dictionary": False,
            "parquet.enable.dictionary#ids.list.element": self.encoding == "dictionary",
            "parquet.dictionary.page.size": 4 << 20,
            "parquet.block.size": self.row_group_bytes,
            "parquet.page.size": self.page_bytes,
            "parquet.page.row.count.limit": self.page_rows,
            "parquet.page.size.row.check.min": 1,
            "parquet.page.size.row.check.max": self.page_rows,
        }


@dataclass(frozen=True)
class TokenStore:
    """Reader for the token store at ``path``."""

    spark: SparkSession
    path: str

    def parts(self) -> DataFrame:
        """Return one row per file: ``doc_id`` range, document and token counts, and ``start``."""
        return self.spark.read.schema(_PART_SCHEMA).parquet(f"{self.path}/parts")

    def documents(self) -> DataFrame:
        """Return ``doc_id``, ``start`` (the global token offset), ``n_tokens`` and ``ids``."""
        return self._with_starts(self._tokens())

    def token_range(self, start: int, stop: int) -> DataFrame:
        """Return ``documents`` trimmed to the token positions in ``[start, stop)``.

        The bounds are looked up in the metadata first, so only the id pages in range are read.
        """
        row_start = col("start")
        row_end = col("start") + col("n_tokens")
        overlaps = greatest(row_start, lit(start)) < least(row_end, lit(stop))
        part_bounds = (
            self.parts().filter(overlaps).agg(F.min("part"), F.max("part")).first()
        )
        candidates = self._with_starts(
            self._tokens().filter(col("part").between(*part_bounds))
        )
        doc_id_bounds = (
            candidates.filter(overlaps).agg(F.min("doc_id"), F.max("doc_id")).first()
        )
        in_bounds = col("doc_id").between(*doc_id_bounds) | col("doc_id").isNull()

        slice_start = greatest(row_start, lit(start))
        length = least(row_end, lit(stop)) - slice_start
        ids = F.slice(
            "ids", (slice_start - row_start + 1).cast("int"), length.cast("int")
        )
        return candidates.filter(in_bounds & overlaps).select(
            "doc_id",
            slice_start.alias("start"),
            length.alias("n_tokens"),
            ids.alias("ids"),
        )

    def _tokens(self) -> DataFrame:
        return self.spark.read.schema(_TOKEN_SCHEMA).parquet(f"{self.path}/tokens")

    def _with_starts(self, tokens: DataFrame) -> DataFrame:
        part_starts = self.parts().select("part", "start")
        if part_starts.count() <= MAX_BROADCAST_KEYS:
            part_starts = broadcast(part_starts)
        start = (col("start") + col("offset")).alias("start")
        return tokens.join(part_starts, "part").select(
            "doc_id", start, "n_tokens", "ids"
        )


def write_token_store(
    documents: DataFrame,
    path: str,
    tokenizer_file: str,
    eos_id: int,
    layout: StorageLayout = StorageLayout(),
) -> TokenStore:
    """Tokenize each text without truncation, append ``eos_id``, and write a new store at ``path``.

    The texts are sorted with a single range shuffle, and each partition becomes a file.

    A null or empty text is stored as just ``eos_id``, and every text is one row regardless of
    length. Null ``doc_id`` values sort first. Rows with a duplicate ``doc_id`` are all stored,
    ordered by the hash of their text. Other columns are dropped.
    """
    spark = documents.sparkSession
    files.require_path_absent(spark, f"{path}/parts")
    load_encoder = make_worker_loader(spark, tokenizer_file, build_encoder)

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n_written = 0
        for batch in batches:
            for rows in text_slices(batch["text"], CHUNK_BYTES):
                ids, lengths = to_ragged(load_encoder()(batch["text"][rows]))
                n_tokens = lengths.astype(np.int64) + 1
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][rows],
                        "offset": n_written + n_tokens.cumsum() - n_tokens,
                        "n_tokens": n_tokens,
                        "ids": from_ragged(
                            np.insert(ids, lengths.cumsum(), eos_id), n_tokens
                        ),
                    }
                )
                n_written += n_tokens.sum()

    encoded = (
        documents.select(
            col("doc_id").cast("long").alias("doc_id"), col("text").alias("text")
        )
        .orderBy("doc_id", xxhash64("text"))
        .mapInArrow(encode_partition, _ENCODED_SCHEMA)
        .withColumn("part", spark_partition_id())
    )
    tokens = publish(encoded, f"{path}/tokens", layout.writer_options())
    parts = tokens.groupBy("part").agg(
        F.min("doc_id").alias("first_doc_id"),
        F.max("doc_id").alias("last_doc_id"),
        count("*").alias("n_documents"),
        F.sum("n_tokens").alias("n_tokens"),
    )
    start = F.sum("n_tokens").over(Window.orderBy("part")) - col("n_tokens")
    publish(parts.withColumn("start", start), f"{path}/parts")
    return TokenStore(spark, path)
